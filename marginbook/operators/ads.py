"""Advertising transformations: campaign charges and per-product ad spend."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_distinct

from marginbook.functions.dates import business_date
from marginbook.functions.numbers import sum_or_zero, sum_if, sum_columns
from marginbook.operators.relational import join_lookup, union_by_name
from marginbook.schemas import AMOUNT_TYPE, DAY_KEY

# Payment types funded by the seller rather than by bonuses.
PAID_PAYMENT_TYPES = ("Баланс", "Счёт")

CAMPAIGN_DAY_KEY = [*DAY_KEY, "advert_id"]

# stat_days may contain extra days; only the first element is the requested day.
_REQUESTED_APPS = "get(stat_days, 0).apps"
_REQUESTED_SPEND = f"""
    aggregate({_REQUESTED_APPS}, CAST(0 AS {AMOUNT_TYPE}), (so_far, app) -> coalesce(
        aggregate(app.nms, so_far, (subtotal, nm) -> subtotal + coalesce(nm.spend, 0)), so_far))
"""


def is_paid() -> Column:
    """Return whether a charge was funded by the seller; never null."""
    return col("payment_type").isin(*PAID_PAYMENT_TYPES).eqNullSafe(True)


def flatten_stats(ad_stats: DataFrame) -> DataFrame:
    """Flatten the requested day's stats to ``sku`` and ``spend`` per campaign, app and product."""
    apps = ad_stats.selectExpr(*CAMPAIGN_DAY_KEY, f"explode({_REQUESTED_APPS}) AS app")
    products = apps.selectExpr(*CAMPAIGN_DAY_KEY, "explode(app.nms) AS nm").filter(
        "nm IS NOT NULL"
    )
    return products.selectExpr(*CAMPAIGN_DAY_KEY, "nm.nm_id AS sku", "nm.spend")


def get_charged_campaigns(ad_charges: DataFrame) -> DataFrame:
    """Return the distinct campaigns charged each day, regardless of amount or payment type."""
    return (
        ad_charges.filter("advert_id IS NOT NULL").select(*CAMPAIGN_DAY_KEY).distinct()
    )


def filter_to_charged_campaigns(spend: DataFrame, ad_charges: DataFrame) -> DataFrame:
    """Keep rows for campaigns charged on the same day. Only their spend counts as a cost."""
    return join_lookup(
        spend, get_charged_campaigns(ad_charges), CAMPAIGN_DAY_KEY, "left_semi"
    )


def charged_spend(ad_charges: DataFrame, ad_stats: DataFrame) -> DataFrame:
    """Return the flattened stats of charged campaigns."""
    return flatten_stats(filter_to_charged_campaigns(ad_stats, ad_charges))


def spend_by_product(spend: DataFrame) -> DataFrame:
    """Aggregate flattened stats per product and day."""
    return spend.groupBy(*DAY_KEY, "sku").agg(
        sum_or_zero("spend").alias("ad_spend"),
        count_distinct("advert_id").alias("n_campaigns"),
    )


def combine_charges_and_stats(ad_charges: DataFrame, ad_stats: DataFrame) -> DataFrame:
    """Aggregate charges and stats per campaign and day, for batch or streaming inputs.

    The two feeds are unioned and grouped to avoid the fan-out of a many-to-many join.
    """
    combined = union_by_name(
        ad_charges.selectExpr(
            *CAMPAIGN_DAY_KEY, "payment_type", "upd_sum", "1 AS n_charges"
        ),
        ad_stats.selectExpr(
            *CAMPAIGN_DAY_KEY, f"{_REQUESTED_SPEND} AS spend", "1 AS n_stats"
        ),
    )
    return combined.groupBy(*CAMPAIGN_DAY_KEY).agg(
        sum_or_zero("upd_sum").alias("charged"),
        sum_if(is_paid(), "upd_sum").alias("paid"),
        *sum_columns("spend", "n_charges", "n_stats"),
    )


def campaign_spend(ad_charges: DataFrame, ad_stats: DataFrame) -> DataFrame:
    """Return daily spend per charged campaign. Charges with a null campaign ID have no spend."""
    campaigns = combine_charges_and_stats(
        ad_charges, ad_stats.filter("advert_id IS NOT NULL")
    )
    return campaigns.filter("n_charges > 0").select(*CAMPAIGN_DAY_KEY, "spend")


def daily_ad_totals(ad_charges: DataFrame, ad_stats: DataFrame) -> DataFrame:
    """Count charged campaigns and sum their spend for each day with a charge."""
    return (
        campaign_spend(ad_charges, ad_stats)
        .groupBy(*DAY_KEY)
        .agg(
            count("advert_id").alias("n_campaigns"),
            sum_or_zero("spend").alias("ad_total"),
        )
    )


def paid_by_business_day(ad_charges: DataFrame) -> DataFrame:
    """Sum seller-funded and other charges by the business date on which they were made."""
    charge_date = coalesce(business_date(col("upd_time")), "load_date").alias(
        "business_date"
    )
    return ad_charges.groupBy("tenant", charge_date).agg(
        sum_if(is_paid(), "upd_sum").alias("paid"),
        sum_if(~is_paid(), "upd_sum").alias("not_paid"),
        count("*").alias("n_charges"),
    )
