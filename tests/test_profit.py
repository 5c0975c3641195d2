"""Test the profit report against three days of manually calculated results."""

import pyarrow.parquet as pq
import pytest

from marginbook.plans import reports
from marginbook.schemas import LEDGER_COUNTS, REPORT_AMOUNTS
from marginbook.sources.feeds import SchemaError, read_table, get_table_path
from tests import worked_example
from tests.support import multiset, day, fetch, values, write_tables

DIMENSION_COLUMNS = ("load_date", "subject", "sku", "residual")
MEASURE_COLUMNS = (
    "sales",
    "storage",
    "ad_cost",
    "payout",
    "tax",
    "vat",
    "cogs",
    "profit_after_vat",
)
EXPECTED = {
    (day(1), "Shirts", 101, False): (2000, 10, 400, 1040, 108, 90, 800, 42),
    (day(1), "Shoes", 102, False): (-500, 0, -100, -270, -27, -22.5, -1000, 779.5),
    (day(1), "Hats", 103, False): (0, 0, 0, 0, 0, 0, 0, 0),
    (day(1), None, 104, False): (0, 7, 0, 0, 0, 0, 0, 0),
    (day(2), None, 0, True): (0, 0, 80, -80, 0, 0, 0, -80),
    (day(2), "Shirts", 101, False): (0, 5, 0, -5, 0, 0, 0, -5),
    (day(2), "Shoes", 102, False): (0, 0, 0, 0, 0, 0, 0, 0),
    (day(2), "Hats", 103, False): (0, 0, 0, 0, 0, 0, 0, 0),
    (day(2), None, 104, False): (0, 7, 0, -7, 0, 0, 0, -7),
    (day(3), "Shirts", 101, False): (0, 10, 0, -10, 0, 0, 0, -10),
    (day(3), "Tops", 101, False): (1000, 10, 0, 790, 54, 45, 400, 291),
    (day(3), "Shoes", 102, False): (0, 0, 0, 0, 0, 0, 0, 0),
    (day(3), "Hats", 103, False): (0, 0, 0, 0, 0, 0, 0, 0),
}


@pytest.fixture
def example(data_dir):
    return write_tables(data_dir, **worked_example.TABLES)


def as_rows(measures_by_key):
    return multiset(*(key + measures for key, measures in measures_by_key.items()))


def test_daily_pnl_matches_worked_example(spark, example):
    report_df = reports.daily_pnl(spark, example)
    assert values(report_df, *DIMENSION_COLUMNS, *MEASURE_COLUMNS) == as_rows(EXPECTED)
    # Check all measures for the three rows with sales: ledger measures first, then derived ones.
    assert values(
        report_df.filter("sales != 0"), *LEDGER_COUNTS, *REPORT_AMOUNTS
    ) == multiset(
        (1, 3, 2, 1, 2000, -900, 2700, 1800, 1600, 150, 0, 0)
        + (10, 400, 1040, 108, 90, 400, 800, 132, 42, 400),
        (0, 0, -1, 1, -500, -450, 0, -450, -300, 0, 50, 20)
        + (0, -100, -270, -27, -22.5, 1000, -1000, 757, 779.5, -200),
        (0, 0, 1, 0, 1000, 0, 900, 900, 800, 0, 0, 0)
        + (10, 0, 790, 54, 45, 400, 400, 336, 291, 200),
    )


def test_conserved_storage_changes_only_the_two_misstated_rows(spark, example):
    corrected = {
        (day(1), None, 104, False): (0, 7, 0, -7, 0, 0, 0, -7),
        (day(3), "Tops", 101, False): (1000, 0, 0, 800, 54, 45, 400, 301),
    }
    report_df = reports.daily_pnl_conserved(spark, example)
    assert values(report_df, *DIMENSION_COLUMNS, *MEASURE_COLUMNS) == as_rows(
        EXPECTED | corrected
    )


def test_rerun_overwrites_only_reprocessed_days(spark, example, output_dir):
    reports.daily_pnl(spark, example, output_dir)
    # Day 3 is now empty, and the first two days are no longer in the feeds.
    write_tables(
        example,
        fetch_log=[fetch(3)],
        ledger_lines=[],
        catalog_pages=[],
        storage_fees=[],
    )
    expected = {key: measures for key, measures in EXPECTED.items() if key[0] != day(3)}
    assert values(
        reports.daily_pnl(spark, example, output_dir),
        *DIMENSION_COLUMNS,
        *MEASURE_COLUMNS
    ) == as_rows(expected)


def test_schema_error_names_table_and_invalid_columns(spark, example):
    path = get_table_path(example, "unit_costs")
    costs = pq.read_table(path)
    pq.write_table(costs.select(["tenant"]).append_column("sku", costs["tenant"]), path)
    with pytest.raises(
        SchemaError, match="unit_costs: .*sku is string.*unit_cost is missing"
    ):
        reports.daily_pnl(spark, example)


def test_read_table_accepts_narrower_types_and_timezone_aware_timestamps(
    spark, data_dir
):
    spark.sql(
        """SELECT 1 AS fetch_id, 'a' AS tenant, DATE '2025-03-01' AS load_date, 'ads' AS feed,
                  200S AS http_status, TIMESTAMP '2025-03-02 02:00:00Z' AS fetched_at, 0 AS extra"""
    ).write.parquet(get_table_path(data_dir, "fetch_log"))
    (row,) = read_table(spark, data_dir, "fetch_log").collect()
    assert row.asDict() == {**fetch(1, feed="ads"), "fetch_id": 1}
