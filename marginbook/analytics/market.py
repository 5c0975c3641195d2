"""Market analytics across all sellers, by product category."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
)

from marginbook.functions.dates import month_start, week_start
from marginbook.functions.numbers import (
    cast_decimals_to_double,
    divide_money,
    sum_columns,
)
from marginbook.operators.ledger import is_operation, add_line_measures
from marginbook.operators.relational import join_lookup
from marginbook.operators.running import aggregate_preceding_rows
from marginbook.sources.feeds import read_table
from marginbook.sources.store import OutputStore

# 2^14 registers give a standard error of 0.8% in at most 16 KB per sketch.
SKETCH_BITS = 14

PRICE_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def build_activity_sketches(lines: DataFrame) -> DataFrame:
    """Build mergeable HyperLogLog sketches of the SKUs and orders sold per category and week."""
    sales = add_line_measures(lines.filter(is_operation("sale")))
    return sales.groupBy("subject", week_start("load_date")).agg(
        count("*").alias("n_lines"),
        hll_sketch_agg("sku", SKETCH_BITS).alias("skus"),
        hll_sketch_agg("rid", SKETCH_BITS).alias("orders"),
    )


def roll_up_activity(sketches: DataFrame) -> DataFrame:
    """Merge the sketches to estimate distinct counts at all four grains of the cube."""
    grain = get(
        lit(["subject_week", "subject", "week", "all"]), grouping_id().cast("int")
    )
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(f"approx_{name}")
        for name in ("skus", "orders")
    ]
    return (
        sketches.cube("subject", "week_start")
        .agg(grain.alias("grain"), *sum_columns("n_lines"), *estimates)
        .select(
            "grain", "subject", "week_start", "n_lines", "approx_skus", "approx_orders"
        )
    )


def approx_active_skus(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct SKUs sold and orders per category and week, with subtotals and a total.

    The sketches are written to the ``activity_sketches`` table, which supports other rollups
    without rescanning the ledger.
    """
    sketches = build_activity_sketches(read_table(spark, data_dir, "ledger_lines"))
    table = OutputStore(spark, output_dir).table("activity_sketches")
    return roll_up_activity(table.overwrite(sketches).read())


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles per category and month, for benchmarking a product's price.

    Sale lines are weighted equally. Each quantile is an observed price within 0.1% of the exact
    rank; the count, minimum and maximum are exact.
    """
    price = col("retail_price_withdisc_rub")
    sales = read_table(spark, data_dir, "ledger_lines").filter(
        is_operation("sale") & (price > 0)
    )
    price = price.cast("double")
    price_stats = sales.groupBy(
        col("subject_name").alias("subject"), month_start("load_date")
    ).agg(
        count("*").alias("n_lines"),
        F.min(price).alias("min_price"),
        percentile_approx(price, [*PRICE_QUANTILES.values()], QUANTILE_ACCURACY).alias(
            "bands"
        ),
        F.max(price).alias("max_price"),
    )
    quantile_exprs = [f"bands[{i}] AS {name}" for i, name in enumerate(PRICE_QUANTILES)]
    price_cols = ["min_price", *quantile_exprs, "max_price"]
    return price_stats.selectExpr("subject", "month_start", "n_lines", *price_cols)


def commission_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each seller's commission rate in a category with the category median.

    Sellers are weighted equally in the median. ``n_cheaper`` is the number of sellers with a lower
    rate, and ``excess_commission`` is the amount paid above the median rate.
    """
    lines = read_table(spark, data_dir, "ledger_lines").filter(is_operation("sale"))
    rate = divide_money(F.sum("sales") - F.sum("payable"), F.sum("sales"))
    seller_rates = (
        add_line_measures(lines)
        .filter("subject IS NOT NULL AND sales > 0 AND payable > 0")
        .groupBy("subject", "tenant")
        .agg(*sum_columns("sales"), rate.alias("commission_rate"), lit(1).alias("one"))
    )
    ranked = aggregate_preceding_rows(
        seller_rates,
        ["subject"],
        ["commission_rate", "tenant"],
        F.sum,
        "one",
        "position",
    ).fillna(0, "position")

    tenant_counts = ranked.groupBy("subject").agg(count("*").alias("n_tenants"))
    medians = (
        join_lookup(ranked, tenant_counts, ["subject"])
        .filter("position BETWEEN (n_tenants - 1) DIV 2 AND n_tenants DIV 2")
        .groupBy("subject", "n_tenants")
        .agg(avg("commission_rate").alias("median_rate"))
    )
    rate_ranks = ranked.groupBy("subject", "commission_rate").agg(
        F.min("position").alias("n_cheaper")
    )
    with_ranks = join_lookup(ranked, rate_ranks, ["subject", "commission_rate"], "left")
    with_medians = join_lookup(with_ranks, medians, ["subject"], "left")
    return cast_decimals_to_double(
        with_medians.selectExpr(
            "subject",
            "tenant",
            "sales",
            "commission_rate",
            "median_rate",
            "n_tenants",
            "n_cheaper",
            # The median may have a seventh decimal place; multiply by 2 so rounding doesn't drop it.
            "sales * double(2 * commission_rate - 2 * median_rate) / 2 AS excess_commission",
        )
    )
