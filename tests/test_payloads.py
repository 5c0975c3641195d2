"""Tests for validating and parsing stored responses. The malformed payloads are synthetic."""

from datetime import datetime
from pathlib import Path

from marginbook.plans import ingest
from marginbook.sources import landing
from marginbook.sources.feeds import read_table
from tests.support import (
    multiset,
    make_payload,
    read_output_table,
    values,
    write_tables,
)

EXPECTED_VERDICTS = {
    ("storage", None): ("empty", 0, 0),
    ("storage", " \r\n null\t"): ("empty", 0, 0),
    ("storage", " [ ] "): ("empty", 0, 0),
    ("storage", "\f"): ("malformed", 0, 0),
    ("storage", '[{"nmId":1}] []'): ("malformed", 0, 0),
    ("storage", '[{"nmId":1}],"x"]'): ("malformed", 0, 0),
    ("storage", '[{}],[{"seal":true}]'): ("malformed", 0, 0),
    ("storage", '[{},{"seal":[1},{"b":null}]}]'): ("malformed", 0, 0),
    ("storage", "[{}],[]"): ("malformed", 0, 0),
    ("storage", "[{}]]"): ("malformed", 0, 0),
    ("storage", '[{"seal":{"a":[1]}},{"seal":""}]'): ("ok", 2, 2),
    ("storage", '[{"nmId":1},]'): ("malformed", 0, 0),
    ("storage", "[{'nmId':1}]"): ("malformed", 0, 0),
    ("storage", '[{"nmId":NaN}]'): ("malformed", 0, 0),
    ("storage", '[{"nmId":01}]'): ("malformed", 0, 0),
    ("storage", '[{"note":"a\tb"}]'): ("malformed", 0, 0),
    ("storage", "[" * 100_000): ("malformed", 0, 0),
    ("storage", "<html>busy</html>"): ("malformed", 0, 0),
    ("storage", '{"nmId":1}'): ("wrong_shape", 0, 0),
    ("storage", '"[{}]"'): ("wrong_shape", 0, 0),
    ("storage", "7"): ("wrong_shape", 0, 0),
    ("storage", "[{},null]"): ("wrong_shape", 0, 0),
    ("storage", '[{},""]'): ("wrong_shape", 0, 0),
    ("storage", "[[{}]]"): ("wrong_shape", 0, 0),
    ("storage", '[{"nm\\u0049d":null,"warehousePrice":1e999},{"NMID":1},{}]'): (
        "ok",
        3,
        2,
    ),
    ("storage", '[{"nmId":1,"note":"' + "x" * 21_000_000 + '"}]'): ("ok", 1, 1),
    ("storage", '[{"nmId":1,"warehousePrice":' + "9" * 1100 + "}]"): ("ok", 1, 0),
    ("catalog", "{}"): ("empty", 0, 0),
    ("catalog", '{"cards":null}'): ("empty", 0, 0),
    ("catalog", "[]"): ("wrong_shape", 0, 0),
    ("catalog", '{"cards":"[{}]"}'): ("wrong_shape", 0, 0),
    ("catalog", '{"cards":{"nmID":1}}'): ("wrong_shape", 0, 0),
    ("catalog", '{"cards":[{"nmID":1,"nmID":2}],"cursor":7}'): ("ok", 1, 1),
    ("other", "[{}]"): ("ok", 1, 0),
}


def test_validates_payloads_and_quarantines_invalid_ones(spark, data_dir, output_dir):
    payloads_by_case = {case: make_payload(*case) for case in EXPECTED_VERDICTS}
    write_tables(data_dir, feed_payloads=list(payloads_by_case.values()))
    validated_rows = ingest.payload_validation(spark, data_dir, output_dir).collect()
    actual = {
        row.payload_id: (row.verdict, row.n_records, row.n_incomplete)
        for row in validated_rows
    }
    assert {
        case: actual[payloads_by_case[case]["payload_id"]] for case in EXPECTED_VERDICTS
    } == EXPECTED_VERDICTS

    expected_rejected = [
        (*case, v)
        for case, (v, _, _) in EXPECTED_VERDICTS.items()
        if v not in ("ok", "empty")
    ]
    quarantine_df = read_output_table(spark, output_dir, "rejected_payloads")
    assert values(quarantine_df, "feed", "body", "verdict") == multiset(
        *expected_rejected
    )


def test_invalid_value_nulls_only_its_own_column(spark, data_dir):
    long_text = '\\"\\\\' * 50_000
    body = rf"""[
        {{"nm_id": 10753985.0, "brand_name": " Ё\"1\" ", "quantity": "3.0", "penalty": 5e-7}},
        {{"nm_id": 1E3, "brand_name": true, "quantity": 1.5, "penalty": 999999999999.999999}},
        {{"nm_id": [1], "brand_name": "[1]", "quantity": "", "penalty": 1e12, "QUANTITY": 4}},
        {{"nm_id": {{"nm_id": 1}}, "brand_name": "", "quantity": 1, "quantity": 2,
          "penalty": "-1"}},
        {{"brand_name": "{long_text}", "quantity": 9223372036854775808, "penalty": false}}
    ]"""
    write_tables(
        data_dir,
        feed_payloads=[make_payload("ledger", body), make_payload("ledger", body[:-9])],
    )
    lines_df = ingest.ingest_ledger_json(spark, data_dir)
    assert values(
        lines_df, "record_no", "nm_id", "brand_name", "quantity", "penalty"
    ) == multiset(
        (0, "10753985.0", ' Ё"1" ', 3, 0.000001),
        (1, "1E3", None, None, 999999999999.999999),
        (2, None, "[1]", None, None),
        (3, None, "", 2, -1),
        (4, None, '"\\' * 50_000, None, None),
    )


def test_ingests_catalog_fee_and_ad_charge_payloads(spark, data_dir):
    cards = [
        {"nmID": "7.0", "subjectName": " Hats"},
        {"nmId": 8},
        {"nmID": 1.5, "subjectName": 3},
    ]
    charges = [
        {"advertId": 1, "updTime": "2025-03-02T01:30:00.25+03:00", "updSum": "-2.5"},
        {"advertId": "", "updTime": "2025-03-02T01:30:00", "paymentType": "Счёт "},
    ]
    payload_rows = [
        make_payload("catalog", {"cards": cards, "cursor": "x"}),
        make_payload(
            "storage", [{"nmId": 7, "warehousePrice": "0.0000005", "total": 9}]
        ),
        make_payload("acceptance", [{"nmId": "7", "total": -4}, {"warehousePrice": 9}]),
        make_payload("ad_charges", charges),
    ]
    write_tables(data_dir, feed_payloads=payload_rows)

    def run_ingest(job):
        return values(job(spark, data_dir).drop("payload_id", "tenant", "load_date"))

    assert run_ingest(ingest.ingest_catalog_json) == multiset(
        (0, 7, " Hats"), (1, None, None), (2, None, "3")
    )
    assert run_ingest(ingest.ingest_fee_json) == multiset(
        (0, "storage", 7, 0.000001),
        (0, "acceptance", 7, -4),
        (1, "acceptance", None, None),
    )
    assert run_ingest(ingest.ingest_ad_charges_json) == multiset(
        (0, 1, datetime(2025, 3, 1, 22, 30, 0, 250_000), None, -2.5),
        (1, None, None, "Счёт ", None),
    )


def test_malformed_nested_ad_stats_do_not_affect_siblings(spark, data_dir):
    valid_app = {
        "nms": [None, 5, '{"nmId": 1}', {"nmId": "7", "sum": 1.5}, [{"nmId": 1}], {}]
    }
    days = [
        None,
        {"apps": valid_app},
        {"apps": "[{}]"},
        [{"apps": [valid_app]}],
        {"apps": [3, {}, valid_app]},
    ]
    body = [
        {"advertId": 1, "days": {"apps": [valid_app]}},
        {"days": days, "advertId": "x"},
    ]
    write_tables(data_dir, feed_payloads=[make_payload("ad_stats", body)])
    result_df = ingest.ingest_ad_stats_json(spark, data_dir).drop(
        "payload_id", "tenant", "load_date"
    )
    assert values(result_df) == multiset(
        (1, 4, 2, 3, None, 7, 1.5), (1, 4, 2, 5, None, None, None)
    )


def test_schema_drift_counts_duplicate_key_once_using_last_value(spark, data_dir):
    body = '[{"a":1,"b":"true","a":"1"},{"a":-1e999,"A":{"a":null},"b":true,"":[],"c":null}]'
    write_tables(data_dir, feed_payloads=[make_payload("storage", body)])
    result_df = ingest.payload_schema_drift(spark, data_dir)
    field_types = [
        ("a", "string"),
        ("a", "number"),
        ("A", "object"),
        ("b", "string"),
        ("b", "boolean"),
    ]
    expected = [
        (*field_type, 1, 0.5)
        for field_type in [*field_types, ("", "array"), ("c", "null")]
    ]
    assert values(
        result_df, "field_name", "json_type", "n_records", "share"
    ) == multiset(*expected)


def test_landing_round_trip_preserves_bodies_and_tenants(spark, data_dir, tmp_path):
    tenants = ["plain", "../up", "a b+c%20@d.json", "Ёж", "_x", "", "_" * 400]
    tenants.append("Общество с ограниченной ответственностью Ромашка")
    write_tables(
        data_dir,
        feed_payloads=[
            make_payload("ledger", "[\r\n{} ]", tenant=tenant) for tenant in tenants
        ],
    )
    payloads_df = read_table(spark, data_dir, "feed_payloads")
    landing_dir = str(tmp_path / "landing area")
    landing.land_responses(payloads_df, landing_dir)
    landing.land_responses(payloads_df, landing_dir)
    assert len(
        [path for path in Path(landing_dir).rglob("*") if path.is_file()]
    ) == len(tenants)
    columns = payloads_df.drop("landed_at").columns
    assert values(landing.read_responses(spark, landing_dir), *columns) == values(
        payloads_df, *columns
    )
