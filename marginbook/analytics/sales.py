"""Sales and price trend analytics.

Ledger lines are aggregated by day before any window function runs, so window partition size is
bounded by the number of days, regardless of how many lines a product or tenant has.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    collect_list,
    count_distinct,
    explode,
    expr,
    get,
    lag,
    lit,
    max_by,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    unix_date,
)

from marginbook.functions.dates import calendar_day_window, month_start
from marginbook.functions.numbers import (
    cast_decimals_to_double,
    divide_money,
    safe_ratio,
    sum_or_zero,
    sum_if,
    sum_columns,
)
from marginbook.operators import fetches, ledger
from marginbook.operators.relational import join_lookup
from marginbook.schemas import DAY_KEY, PRODUCT_KEY
from marginbook.sources.feeds import read_table, read_tables

MIN_PRICE_CHANGE = Decimal("0.05")

HISTORY_DAYS = 28
MIN_HISTORY_DAYS = 14
ANOMALY_SPREADS = 5


def brand_size_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly sales and returns by brand and size, which the daily report omits.

    Brand matching is case-insensitive; size matching is exact.
    """
    is_sale_or_return = ledger.is_operation("sale", "return")
    lines = read_table(spark, data_dir, "ledger_lines").filter(is_sale_or_return)
    sum_exprs = sum_columns("sold_qty", "returned_qty", "sales", "payable")
    variant_totals = (
        ledger.add_line_measures(lines)
        .groupBy(
            "tenant", month_start("report_date"), "brand", "size_name", "sku", "barcode"
        )
        .agg(*sum_exprs)
    )
    return cast_decimals_to_double(
        variant_totals.groupBy("tenant", "month_start", "brand", "size_name").agg(
            *sum_exprs,
            count_distinct("sku").alias("n_skus"),
            count_distinct("barcode").alias("n_barcodes"),
        )
    )


def rolling_sku_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 7-day and 28-day sales and week-over-week growth for each product.

    Returns one row per product and day with a sale or return. Windows span calendar days, and days
    without ledger lines count as 0.
    """
    lines = ledger.get_product_lines(
        read_table(spark, data_dir, "ledger_lines"), "sale", "return"
    )

    def rolling_sum(col_name: str, start: int, end: int) -> Column:
        return coalesce(
            F.sum(col_name).over(calendar_day_window(PRODUCT_KEY, start, end)), lit(0)
        )

    daily_totals = lines.groupBy(*PRODUCT_KEY, "load_date").agg(
        *sum_columns("sales", "sold_qty")
    )
    rolling_totals = daily_totals.select(
        *PRODUCT_KEY,
        "load_date",
        "sales",
        rolling_sum("sales", -6, 0).alias("sales_7d"),
        rolling_sum("sales", -13, -7).alias("sales_prior_7d"),
        rolling_sum("sales", -27, 0).alias("sales_28d"),
        rolling_sum("sold_qty", -27, 0).alias("qty_28d"),
    )
    growth = safe_ratio(expr("sales_7d - sales_prior_7d"), "sales_prior_7d")
    return cast_decimals_to_double(rolling_totals.withColumn("growth", growth))


def price_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price changes of 5% or more, with the units sold in the week before and after.

    The daily price is the price at which the most units sold, with ties going to the lower price.
    """
    sales = ledger.get_priced_sales(read_table(spark, data_dir, "ledger_lines"))
    price = col("retail_price_withdisc_rub")
    daily_prices = (
        sales.groupBy(*PRODUCT_KEY, "load_date", price)
        .agg(sum_or_zero("sold_qty").alias("units"))
        .repartition(*PRODUCT_KEY)
        .groupBy(*PRODUCT_KEY, "load_date")
        .agg(
            max_by(price, struct("units", -price)).alias("new_price"),
            *sum_columns("units"),
        )
    )
    product_window = Window.partitionBy(*PRODUCT_KEY).orderBy(unix_date("load_date"))
    units_before = F.sum("units").over(calendar_day_window(PRODUCT_KEY, -7, -1))
    units_after = F.sum("units").over(calendar_day_window(PRODUCT_KEY, 0, 6))
    lagged_prices = daily_prices.select(
        *PRODUCT_KEY,
        "load_date",
        lag("load_date").over(product_window).alias("previous_date"),
        lag("new_price").over(product_window).alias("old_price"),
        "new_price",
        coalesce(units_before, lit(0)).alias("units_before"),
        units_after.alias("units_after"),
    )
    price_delta = col("new_price") - col("old_price")
    changes = lagged_prices.filter(
        F.abs(price_delta) >= col("old_price") * lit(MIN_PRICE_CHANGE)
    )
    price_cols = [
        "old_price",
        "new_price",
        safe_ratio(price_delta, "old_price").alias("price_change"),
    ]
    unit_cols = ["units_before", "units_after"]
    return cast_decimals_to_double(
        changes.select(
            *PRODUCT_KEY, "load_date", "previous_date", *price_cols, *unit_cols
        )
    )


def _doubled_median(values: Column) -> Column:
    """Return twice the median of an array, which stays exact without a seventh decimal place."""
    sorted_values = sort_array(values)
    last_index = size(values) - 1
    return get(sorted_values, shiftright(last_index, 1)) + get(
        sorted_values, shiftright(last_index + 1, 1)
    )


def flag_anomalies(daily_sales: DataFrame) -> DataFrame:
    """Classify daily ``sales`` using the trailing median and median absolute deviation (MAD)."""
    history = collect_list("sales").over(
        calendar_day_window(["tenant"], -HISTORY_DAYS, -1)
    )
    deviations_x2 = transform(
        "history", lambda sales: F.abs(sales * 2 - col("median_x2"))
    )
    threshold_x4 = f"{ANOMALY_SPREADS} * spread_x4"
    return (
        daily_sales.withColumn("history", history)
        .filter(size("history") >= MIN_HISTORY_DAYS)
        .withColumn("median_x2", _doubled_median(col("history")))
        .withColumn("spread_x4", _doubled_median(deviations_x2))
        .withColumn("excess_x4", expr("4 * sales - 2 * median_x2"))
        .selectExpr(
            *DAY_KEY,
            "sales",
            "CAST(size(history) AS bigint) AS n_history",
            "median_x2 / 2D AS median_sales",
            "spread_x4 / 4D AS spread",
            f"""CASE WHEN spread_x4 = 0 OR abs(excess_x4) <= {threshold_x4} THEN 'normal'
                     WHEN excess_x4 > 0 THEN 'high' ELSE 'low' END AS verdict""",
        )
    )


def daily_sales_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag spikes and drops in each tenant's daily sales relative to the previous four weeks.

    Days with no loaded ledger are excluded rather than treated as zero. A day with at least 14
    days of history is ``high`` or ``low`` if it is more than five median absolute deviations from
    the trailing median.
    """
    lines, fetch_log, tenants = read_tables(
        spark, data_dir, "ledger_lines", "fetch_log", "tenants"
    )
    daily_totals = (
        ledger.add_line_measures(lines).groupBy(*DAY_KEY).agg(*sum_columns("sales"))
    )
    daily_sales = join_lookup(
        fetches.get_loaded_days(fetch_log, tenants), daily_totals, DAY_KEY, "left"
    )
    return cast_decimals_to_double(
        flag_anomalies(daily_sales.selectExpr(*DAY_KEY, "coalesce(sales, 0) AS sales"))
    )


def price_volume_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the monthly change in gross sales into volume, price, gained and lost products.

    Returns one row per tenant and month where both that month and the prior month have sales.
    Volume is valued at prior-month prices, and the four effects sum exactly to the change.
    """
    sales = ledger.get_priced_sales(read_table(spark, data_dir, "ledger_lines"))
    monthly_totals = sales.groupBy(*PRODUCT_KEY, month_start("load_date")).agg(
        *sum_columns("sold_qty", "sales")
    )
    # Emit each product-month twice: as the current period and as the next month's prior period.
    month_pairs = (
        monthly_totals.withColumn("ago", explode(lit([0, 1])))
        .groupBy(*PRODUCT_KEY, add_months("month_start", "ago").alias("month_start"))
        .agg(
            expr("sum(sold_qty) FILTER (WHERE ago = 1) AS old_units"),
            expr("sum(sales) FILTER (WHERE ago = 1) AS old_sales"),
            expr("sum(sold_qty) FILTER (WHERE ago = 0) AS new_units"),
            expr("sum(sales) FILTER (WHERE ago = 0) AS new_sales"),
        )
    )
    old_sales = col("old_sales")
    new_sales = col("new_sales")
    sales_at_old_price = divide_money(old_sales * col("new_units"), col("old_units"))
    effects = month_pairs.groupBy("tenant", "month_start").agg(
        sum_or_zero(old_sales).alias("prior_sales"),
        sum_or_zero(new_sales).alias("gross_sales"),
        sum_or_zero(sales_at_old_price - old_sales).alias("volume_effect"),
        sum_or_zero(new_sales - sales_at_old_price).alias("price_effect"),
        sum_if(old_sales.isNull(), new_sales).alias("gained_effect"),
        sum_if(new_sales.isNull(), -old_sales).alias("lost_effect"),
    )
    return cast_decimals_to_double(
        effects.filter("prior_sales > 0 AND gross_sales > 0")
    )
