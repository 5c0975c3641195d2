"""Tests for reading CSV reports by byte range. The corrupt files are synthetic."""

import os
import random
import re

import pytest

from marginbook.plans.following import verify_reports
from marginbook.sources.files import materialize
from tests.support import multiset, day, make_report_row, read_output_table, values

OPENER, REST = '2025-03-02;RUB;"', ";1" * 23


def reference_scan(text):
    """Yield (byte offset, text, is_record) per record or unparsed line using a brute-force scan."""

    def is_record(lines):
        unquoted_field = r'[^;"\n]*' if len(lines) > 1 else r'(?:[^;"\n][^;\n]*)?'
        pattern = rf'\d{{4}}-\d\d-\d\d(?:;(?:"(?:[^"]|"")*"|{unquoted_field})){{25}}(?:\r?\n)?'
        return re.fullmatch(pattern, "".join(lines))

    lines, start, offset = re.findall(r"[^\n]*\n|[^\n]+", text), 0, 0
    while start < len(lines):
        spans = (lines[start:end] for end in range(start + 1, len(lines) + 1))
        candidates = (
            s for s in spans if len(s) == 1 or not any(is_record([line]) for line in s)
        )
        record = next(filter(is_record, candidates), None)
        consumed = "".join(record or lines[start : start + 1])
        yield offset, re.sub(r"\r?\n\Z", "", consumed), bool(record)
        start, offset = start + len(record or [None]), offset + len(consumed.encode())


def write_report_file(folder, tenant, content, mode="wb"):
    (folder / f"tenant={tenant}").mkdir(parents=True, exist_ok=True)
    with open(folder / f"tenant={tenant}" / "report.csv", mode) as file:
        file.write(content.encode() if isinstance(content, str) else content)


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "reports"


def test_verify_reports_skips_parsing_intact_files(spark, folder, output_dir):
    write_report_file(folder, "a", f"{make_report_row(1)}\n")
    write_report_file(folder, "empty", "")
    for _ in range(2):
        totals_df = verify_reports(spark, str(folder), output_dir)
        assert values(totals_df, "tenant", "n_rows") == multiset(("a", 1), ("empty", 0))
    assert read_output_table(spark, output_dir, "report_reads").isEmpty()
