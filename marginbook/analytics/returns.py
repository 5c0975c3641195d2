"""Refusal and return analytics: rates, time to return and associated costs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct, when

from marginbook.functions.dates import month_start
from marginbook.functions.numbers import (
    cast_decimals_to_double,
    safe_ratio,
    sum_columns,
)
from marginbook.operators.ledger import is_operation, add_line_measures
from marginbook.operators.relational import join_lookup, get_latest_records
from marginbook.operators.running import aggregate_preceding_rows
from marginbook.schemas import PRODUCT_KEY
from marginbook.sources.feeds import read_table

_ORDER_KEY = ["tenant", "rid"]


def buyout_and_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute refusal, buyout and return rates and unit logistics cost per product and month.

    A return may fall in a later month than its sale, so a rate can lie outside 0 to 1.
    """
    product_months = (
        add_line_measures(read_table(spark, data_dir, "ledger_lines"))
        .filter("sku != 0")
        .groupBy(*PRODUCT_KEY, month_start("report_date"))
        .agg(
            *sum_columns(
                "delivered_qty", "refused_qty", "returned_qty", "sold_qty", "logistics"
            )
        )
    )
    rates = {
        "refusal_rate": safe_ratio("refused_qty", "delivered_qty"),
        "buyout_rate": safe_ratio("sold_qty", "delivered_qty"),
        "return_rate": safe_ratio("returned_qty", expr("sold_qty + returned_qty")),
        "logistics_per_unit": safe_ratio("logistics", "sold_qty"),
    }
    return cast_decimals_to_double(product_months.withColumns(rates))


def match_returns(lines: DataFrame) -> DataFrame:
    """Match each return to its order's most recent prior sale, using each line's latest version.

    This is an as-of join implemented as one ordered pass over sales and returns together, which
    avoids row explosion for orders with many of each.
    """
    line_versions = lines.select(
        "rrd_id",
        "landed_at",
        *_ORDER_KEY,
        "load_date",
        "ppvz_for_pay",
        is_operation("sale").alias("is_sale"),
        is_operation("return").alias("is_return"),
    )
    returned_orders = (
        lines.filter(is_operation("return")).select(*_ORDER_KEY).distinct()
    )
    events = get_latest_records(line_versions, ["rrd_id"], ["landed_at"])
    events = events.filter("is_return OR (is_sale AND rid IS NOT NULL)")
    events = join_lookup(events, returned_orders, _ORDER_KEY, "left_semi").withColumn(
        "as_sale", when(col("is_sale"), struct("load_date", "rrd_id", "ppvz_for_pay"))
    )
    matched = aggregate_preceding_rows(
        events, _ORDER_KEY, ["load_date", "rrd_id"], F.max, "as_sale", "sale"
    )
    return matched.filter("is_return").selectExpr(
        "rrd_id AS return_id",
        *_ORDER_KEY,
        "load_date AS return_date",
        "sale.rrd_id AS sale_id",
        "sale.load_date AS sale_date",
        "datediff(load_date, sale.load_date) AS days_to_return",
        "ppvz_for_pay - sale.ppvz_for_pay AS excess_refund",
    )


def return_to_sale_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return to its sale, and compute the days to return and any excess refund.

    The result has one row per return. Sale columns are null if the order has no prior sale, and
    several returns may match the same sale.
    """
    return cast_decimals_to_double(
        match_returns(read_table(spark, data_dir, "ledger_lines"))
    )


def order_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly orders by outcome (kept, returned, refused or open), with logistics costs.

    An order is assigned to the month of its first line. Returned, refused and open orders incur
    logistics costs without revenue. Lines are deduplicated to their latest version.
    """
    lines = get_latest_records(
        read_table(spark, data_dir, "ledger_lines"), ["rrd_id"], ["landed_at"]
    )
    orders = (
        add_line_measures(lines.filter("rid IS NOT NULL"))
        .groupBy(*_ORDER_KEY)
        .agg(
            F.min("load_date").alias("first_date"),
            *sum_columns(
                "sold_qty", "returned_qty", "refused_qty", "payable", "logistics"
            ),
        )
    )
    outcome = expr(
        """CASE WHEN sold_qty > 0 THEN 'kept' WHEN returned_qty > 0 THEN 'returned'
                WHEN refused_qty > 0 THEN 'refused' ELSE 'open' END AS outcome"""
    )
    grouped_orders = orders.groupBy("tenant", month_start("first_date"), outcome)
    return cast_decimals_to_double(
        grouped_orders.agg(
            count("*").alias("n_orders"), *sum_columns("payable", "logistics")
        )
    )
