"""Tests for the file-based landing area. The malformed payloads and workbooks are synthetic."""

import json
import random

import pytest

from marginbook.plans import manifest
from marginbook.sources import json_pieces, landing, payloads
from marginbook.sources.feeds import read_tables
from marginbook.sources.store import Table
from marginbook.streaming.payloads import stream_payload_ingest
from tests.support import (
    multiset,
    day,
    make_payload,
    make_sale,
    read_output_table,
    make_tenant,
    values,
    write_tables,
)


@pytest.fixture
def folders(tmp_path):
    return str(tmp_path / "responses"), str(tmp_path / "workbooks")


@pytest.fixture
def land(spark, data_dir, folders):
    def write_landing_files(payload_rows=(), workbook_rows=()):
        write_tables(data_dir, feed_payloads=payload_rows, cost_workbooks=workbook_rows)
        responses_df, workbooks_df = read_tables(
            spark, data_dir, "feed_payloads", "cost_workbooks"
        )
        landing.land_responses(responses_df, folders[0])
        landing.land_workbooks(workbooks_df, folders[1])

    return write_landing_files


def generate_corrupted_bodies():
    """Yield JSON arrays with brackets, commas and backslashes in strings, most with one bad byte."""
    rng = random.Random(6)
    notes = ['",]', "\\" * 21, '\\"},{', "ё[", [1, {"a": [2, 3]}], None, True, -1.5e-9]
    for _ in range(300):
        records = [
            {"nmId": n, "note": rng.choice(notes)} for n in range(rng.randrange(6))
        ]
        body = json.dumps(records, ensure_ascii=False, indent=rng.choice([None, 1]))
        offset = rng.randrange(len(body))
        replacement = rng.choice(["", *'",[]{}\\ 7x'])
        yield (
            body
            if rng.random() < 0.3
            else body[:offset] + replacement + body[offset + 1 :]
        )
    padding = " " * 20
    suffixes = ["]", "{},]", "{}," + padding + ",{}]", "{},7]", ",{}]"]
    yield from (f"[{padding}{suffix}" for suffix in suffixes)
    yield from (
        padding + content
        for content in ["", "null", '{"a":1,"b":[{}]}', "[{},{}][{},{}]"]
    )


def test_large_file_chunks_stay_bounded_with_missing_quote(
    spark, land, folders, monkeypatch
):
    monkeypatch.setattr(json_pieces, "PIECE_BYTES", 2000)
    body = make_payload("ledger", [make_sale(1, sku) for sku in range(300)])["body"]
    land(
        [
            make_payload("ledger", body),
            make_payload("ledger", body.replace('"', "", 1), tenant="b"),
        ]
    )
    validated_df = payloads.validate_and_materialize(
        landing.read_responses(spark, folders[0])
    )
    assert validated_df.selectExpr("max(length(body))").first()[0] < 3000
    assert values(payloads.rejected(validated_df), "tenant", "verdict") == multiset(
        ("b", "malformed")
    )
    lines_df = payloads.parse(validated_df, "ledger")
    assert values(lines_df, "record_no", "nm_id") == multiset(
        *((n, str(n)) for n in range(300))
    )


def test_manifest_lists_every_file_and_reads_each_once(
    spark, data_dir, output_dir, tmp_path, land, folders, monkeypatch
):
    read_counts = []
    original_read_bodies = manifest.read_bodies

    def run_check():
        result_df = manifest.check_landing(
            spark, data_dir, folders[0], output_dir, day(1), day(1)
        )
        return values(result_df.drop("load_date"))

    def read_bodies_spy(files_df, landing_dir):
        read_counts.append(files_df.count())
        return original_read_bodies(files_df, landing_dir)

    monkeypatch.setattr(manifest, "read_bodies", read_bodies_spy)
    write_tables(data_dir, tenants=[make_tenant(), make_tenant("b")])
    long_feed = "Ledger/" * 60
    land(
        [
            make_payload("ledger", None),
            *(
                make_payload("storage", body)
                for body in ("[{}]", "[{}]", "[{} ]", "<html>")
            ),
            make_payload("ad_charges", '[{"advertId":7}]'),
            make_payload("ad_charges", '[{"advertId":""}]', tenant="b"),
            make_payload("ledger", "[{", tenant="b"),
            make_payload(long_feed, "[]", tenant="no rates"),
        ]
    )
    unchanged_rows = [
        ("a", "ledger", True, "empty", 1, 0, 0, 0),
        ("a", "storage", True, "partial", 4, 19, 1, 1),
        ("a", "ad_charges", True, "ok", 1, 16, 0, 0),
        ("a", "ad_stats", True, "missing", 0, 0, 0, 0),
        ("b", "ad_charges", True, "ok", 1, 17, 0, 0),
    ]
    assert run_check() == multiset(
        *unchanged_rows,
        ("b", "ledger", True, "failed", 1, 2, 1, 0),
        ("b", "storage", True, "missing", 0, 0, 0, 0),
        ("no rates", long_feed, False, "empty", 1, 2, 0, 0),
    )

    next(tmp_path.glob("responses/feed=ledger/*/*@b.json")).write_text("[{}]")
    next(tmp_path.glob("responses/**/*@no+rates.json")).unlink()
    land([make_payload("storage", "", tenant="b")])
    updated_rows = ("b", "ledger", True, "ok", 1, 4, 0, 0), (
        "b",
        "storage",
        True,
        "empty",
        1,
        0,
        0,
        0,
    )
    assert run_check() == run_check() == multiset(*unchanged_rows, *updated_rows)
    assert (
        read_counts == [9, 2]
        and read_output_table(spark, output_dir, "landing_manifest").count() == 9
    )
