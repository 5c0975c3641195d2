"""Test the code paths for very large or skewed inputs by forcing them on small datasets."""

import random
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from marginbook.analytics import assortment, statements
from marginbook.operators import schedule
from marginbook.operators.profit import build_profit_report
from marginbook.operators.relational import join_lookup, get_latest_records
from marginbook.operators.running import aggregate_preceding_rows
from marginbook.plans import reports
from marginbook.sources.feeds import read_table
from tests import worked_example
from tests.support import (
    multiset,
    day,
    fetch,
    get_final_plan,
    make_sale,
    read_output_table,
    make_tenant,
    values,
    write_tables,
)

LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows share the null key."""
    return spark.range(30_000, numPartitions=6).selectExpr(
        "if(id % 3 = 0, NULL, id % 500) AS key", "id", "hash(id) % 100 AS value"
    )


def test_joining_totals_on_hot_key_uses_skew_join(configure, skewed):
    configure(LARGE_SCALE_SETTINGS)
    assert "skew=true" in get_final_plan(
        join_lookup(skewed, skewed.groupBy("key").count(), ["key"])
    )


def test_report_uses_skew_join_for_high_volume_day(spark, configure, data_dir):
    lines = [make_sale(1, sku) for sku in range(5000)]
    write_tables(
        data_dir, tenants=[make_tenant()], fetch_log=[fetch(1)], ledger_lines=lines
    )
    configure(LARGE_SCALE_SETTINGS)
    plan = get_final_plan(
        build_profit_report(reports.read_profit_inputs(spark, data_dir))
    )
    assert re.search(r"Join\(skew=true\) \[coalesce\(tenant.*load_date", plan)


def test_backfill_scan_filter_excludes_other_tenants_history(spark, monkeypatch):
    monkeypatch.setattr(schedule, "MAX_BROADCAST_DAYS", 0)
    due_days = [*((tenant, day(3)) for tenant in "abc"), ("c", day(1)), ("c", day(2))]
    all_days = [(tenant, day(n)) for tenant in "abc" for n in range(1, 5)]
    days_df, df = (
        spark.createDataFrame(r, ["tenant", "load_date"]) for r in (due_days, all_days)
    )
    assert values(schedule.build_scan_filter(days_df)(df)) == multiset(*due_days)


def test_duplicates_are_dropped_before_shuffle(skewed):
    assert re.search(
        r"WindowGroupLimit.*Partial",
        get_final_plan(get_latest_records(skewed, ["key"], ["id"])),
    )


@pytest.mark.parametrize("combine", [F.sum, F.max])
def test_partitioned_running_aggregates_match_window_function(
    configure, skewed, combine
):
    configure(LARGE_SCALE_SETTINGS)
    order_by = [desc("value"), "id"]
    window = (
        Window.partitionBy("key")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    result_df = aggregate_preceding_rows(
        skewed, ["key"], order_by, combine, "id", "so_far"
    )
    assert values(result_df) == values(
        skewed.withColumn("so_far", combine("id").over(window))
    )


@pytest.mark.parametrize("max_links", [40, 10_000])
def test_finds_connected_components_in_long_chains_and_large_stars(
    spark, data_dir, max_links
):
    chain_skus = random.Random(1).sample(range(1, 301), 300)
    lines = [
        make_sale(1, sku, barcode=str(n + offset))
        for n, sku in enumerate(chain_skus)
        for offset in (1, 2)
    ]
    lines += [make_sale(1, sku, barcode="5", tenant="b") for sku in range(7, 107)]
    lines += [make_sale(1, sku, barcode="0") for sku in (900, 901)]
    lines += [make_sale(1, sku, barcode="9999") for sku in (0, 910, 911)]
    write_tables(data_dir, ledger_lines=lines)
    groups_df = assortment.group_products_by_barcode(
        read_table(spark, data_dir, "ledger_lines"), max_links
    )
    assert values(groups_df) == multiset(
        *(("a", sku, 1, 300, 300 * 2 * 100) for sku in chain_skus),
        *(("b", sku, 7, 100, 10_000) for sku in range(7, 107)),
        *(("a", sku, sku, 1, 100) for sku in (900, 901)),
        *(("a", sku, 910, 2, 200) for sku in (910, 911)),
    )


def test_report_plan_is_distributed_without_python_udfs(spark, sample_dir):
    inputs = reports.read_profit_inputs(spark, sample_dir).between(day(32), day(33))
    plan = get_final_plan(
        statements.rank_top_and_bottom_products(build_profit_report(inputs))
    )
    assert not re.search(
        "Python|Cartesian|NestedLoop|SinglePartition|bonus_type_name", plan
    )
    assert re.search(r"WindowGroupLimit.*Partial", plan)
    daily_scans = re.findall(r"FileScan parquet \[[^\]]*load_date.*", plan)
    assert daily_scans and all("(load_date#" in scan for scan in daily_scans)


@pytest.mark.parametrize(
    "settings", [{}, LARGE_SCALE_SETTINGS, {"spark.sql.adaptive.enabled": "false"}]
)
def test_report_scans_ledger_once(spark, configure, data_dir, settings):
    configure(settings)
    inputs = reports.read_profit_inputs(
        spark, write_tables(data_dir, **worked_example.TABLES)
    )
    plan = get_final_plan(build_profit_report(inputs.on_days(inputs.days)))
    assert len(re.findall(r"FileScan parquet \[[^\]]*supplier_oper_name", plan)) == 1
