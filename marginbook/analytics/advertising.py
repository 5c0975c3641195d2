"""Advertising analytics: actual ad cost per product and return on ad spend per campaign."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct

from marginbook.functions.dates import month_start
from marginbook.functions.numbers import (
    cast_decimals_to_double,
    safe_ratio,
    sum_or_zero,
    sum_pro_rata,
    sum_columns,
)
from marginbook.operators import ads, ledger
from marginbook.operators.profit import build_profit_report
from marginbook.operators.relational import join_lookup, union_by_name
from marginbook.plans.reports import read_profit_inputs
from marginbook.schemas import DAY_KEY
from marginbook.sources.feeds import read_tables


def profit_with_actual_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate each product's monthly profit using actual ad spend, not the sales-based allocation.

    ``turns_to_loss`` flags products that appear profitable only because their ad spend is allocated
    to other products.
    """
    inputs = read_profit_inputs(spark, data_dir)
    spend = ads.charged_spend(*read_tables(spark, data_dir, "ad_charges", "ad_stats"))
    actual_spend = join_lookup(spend, inputs.days, DAY_KEY, "left_semi")
    product_months = (
        union_by_name(build_profit_report(inputs), actual_spend)
        .groupBy("tenant", month_start("load_date"), "sku")
        .agg(
            sum_or_zero("ad_cost").alias("allocated_ads"),
            sum_or_zero("spend").alias("actual_ads"),
            sum_or_zero("profit_after_vat").alias("reported_profit"),
        )
    )
    return cast_decimals_to_double(
        product_months.selectExpr(
            "*",
            "reported_profit + allocated_ads - actual_ads AS actual_profit",
            "reported_profit > 0 AND actual_profit < 0 AS turns_to_loss",
        )
    )


def campaign_return_on_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's return on ad spend from same-day sales of the advertised products.

    Sales of a product advertised by several campaigns are attributed pro rata by spend. This does
    not measure causal impact; see ``ad_sales_lift`` for an estimate of incremental sales.
    """
    lines, *ad_feeds = read_tables(
        spark, data_dir, "ledger_lines", "ad_charges", "ad_stats"
    )
    product_day_key = [*DAY_KEY, "sku"]
    placements = (
        ads.charged_spend(*ad_feeds)
        .filter("sku IS NOT NULL AND spend > 0")
        .groupBy(*product_day_key, "advert_id")
        .agg(*sum_columns("spend"))
    )
    sales = ledger.get_product_lines(lines, "sale", "return").select(
        *product_day_key, "sales"
    )
    product_day_totals = (
        union_by_name(placements, sales)
        .groupBy(*product_day_key)
        .agg(sum_or_zero("spend").alias("all_spend"), *sum_columns("sales"))
        .filter("all_spend > 0")
    )
    attributed_sales = sum_pro_rata(col("sales"), col("spend"), col("all_spend"))
    campaigns = (
        join_lookup(placements, product_day_totals, product_day_key)
        .groupBy("tenant", "advert_id")
        .agg(
            count_distinct("load_date").alias("n_days"),
            count_distinct("sku").alias("n_skus"),
            *sum_columns("spend"),
            attributed_sales.alias("credited_sales"),
        )
    )
    return cast_decimals_to_double(
        campaigns.withColumn("return_on_spend", safe_ratio("credited_sales", "spend"))
    )
