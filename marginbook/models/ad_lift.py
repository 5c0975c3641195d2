"""Estimate the incremental sales (lift) caused by each ad campaign.

Each advertised product is compared with its own baseline days, which are days without ad spend:

1. One fixed-effects regression over all advertised products, demeaned by product, estimates the
   effect of weekday, trend and price on demand. It includes an ad indicator so that the ad effect
   isn't attributed to the discounts and weekends that coincide with advertising.
2. The product's baseline days set its demand level, which gives the expected units on an ad day.
3. Units sold above that expectation are allocated to the day's campaigns in proportion to spend.

A product with too few baseline days has no baseline of its own. It is assumed to have the same
relative lift as the measured products in its category, and gets a much larger standard error.

This is an observational estimate. It is biased upward if sellers advertise just as demand is about
to rise for reasons the regression doesn't control for.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    date_sub,
    expr,
    isnotnull,
    lag,
    last,
    lead,
    min_by,
    sqrt,
    when,
)

from marginbook.functions.dates import explode_date_range
from marginbook.functions.numbers import (
    cast_decimals_to_double,
    safe_ratio,
    sum_or_zero,
    sum_if,
    sum_columns,
)
from marginbook.models.fitting import linear_combination_sql, fit_ridge, save_parameters
from marginbook.operators import ads, ledger
from marginbook.operators.relational import join_lookup, union_by_name
from marginbook.schemas import PRODUCT_KEY
from marginbook.sources.feeds import read_tables
from marginbook.sources.files import materialize
from marginbook.sources.store import OutputStore

# Minimum number of days without ad spend needed to estimate a product's own baseline.
MIN_BASELINE_DAYS = 3
# Pseudo-count, in units sold, that shrinks each category's lift toward the overall lift.
POOLING_UNITS = 20
# Relative standard error of a baseline derived from the pooled category lift.
POOLED_ERROR = 0.5

# Control variables: demand drivers other than advertising. Monday is the reference weekday.
CONTROLS = {
    "log_price": "ln(price)",
    "trend_per_month": "unix_date(load_date) / 30",
    **{f"weekday_{day}": f"double(weekday(load_date) = {day})" for day in range(1, 7)},
}

_PRODUCT_DAY_KEY = [*PRODUCT_KEY, "load_date"]


def _aggregate_placements(ad_spend: DataFrame) -> DataFrame:
    paid_placements = ad_spend.filter("sku IS NOT NULL AND spend > 0")
    return paid_placements.groupBy(*_PRODUCT_DAY_KEY, "advert_id").agg(
        *sum_columns("spend")
    )


def build_demand_panel(ledger_lines: DataFrame, placements: DataFrame) -> DataFrame:
    """Build a daily panel of units, price and ad spend over each advertised product's active period.

    The active period is inferred from the first and last sale or ad. A baseline day at either end
    is excluded: it was selected for having a sale, so it would bias the baseline upward.
    """
    product_window = Window.partitionBy(*PRODUCT_KEY)
    date_window = product_window.orderBy("load_date")
    passthrough_cols = "sales", "subject"
    sales = ledger.get_priced_sales(ledger_lines).selectExpr(
        *_PRODUCT_DAY_KEY, "sold_qty AS units", *passthrough_cols
    )
    active_days = (
        union_by_name(sales, placements)
        .groupBy(*_PRODUCT_DAY_KEY)
        .agg(
            *sum_columns("units", "spend"),
            safe_ratio(F.sum("sales"), F.sum("units")).alias("price"),
            F.max("subject").alias("subject"),
        )
    )
    first_price = min_by("price", when(isnotnull("price"), col("load_date"))).over(
        product_window
    )
    advertised_products = placements.select(*PRODUCT_KEY).distinct()
    intervals = (
        join_lookup(active_days, advertised_products, PRODUCT_KEY, "left_semi")
        .withColumns(
            {
                "price": coalesce(
                    last("price", ignorenulls=True).over(date_window), first_price
                ),
                "subject": F.max("subject").over(product_window),
                "previous_day": lag("load_date").over(date_window),
                "next_day": lead("load_date").over(date_window),
            }
        )
        .filter("price IS NOT NULL")
    )
    end_date = coalesce(date_sub("next_day", 1), "load_date")
    return (
        intervals.withColumn("day", explode_date_range(col("load_date"), end_date))
        .filter(
            "day > load_date OR spend > 0 OR (isnotnull(previous_day) AND isnotnull(next_day))"
        )
        .selectExpr(
            *PRODUCT_KEY,
            "day AS load_date",
            "price",
            "subject",
            "if(day = load_date, units, 0) AS units",
            "if(day = load_date, spend, 0) AS day_spend",
        )
    )


def _demean_by_product(panel: DataFrame) -> DataFrame:
    """Add the controls and the ad indicator, demeaned by product, and each product's mean units."""
    product_window = Window.partitionBy(*PRODUCT_KEY)
    regressors = {**CONTROLS, "advertised": "double(day_spend > 0)"}
    demeaned_cols = {
        name: expr(sql) - avg(expr(sql)).over(product_window)
        for name, sql in regressors.items()
    }
    return panel.withColumns(
        {**demeaned_cols, "mean_units": avg("units").over(product_window)}
    )


def _estimate_category_lift(ad_days: DataFrame) -> DataFrame:
    """Return the smoothed ratio of actual to expected units on measured ad days, per ``subject``."""
    sold = sum_if(col("measured"), "units").alias("sold")
    expected = sum_if(col("measured"), "own_expected").alias("expected")
    total_sold, total_expected = ad_days.agg(sold, expected).first()
    overall_lift = (total_sold + POOLING_UNITS) / (total_expected + POOLING_UNITS)
    category_lift = (col("sold") + POOLING_UNITS * overall_lift) / (
        col("expected") + POOLING_UNITS
    )
    return (
        ad_days.groupBy("subject")
        .agg(sold, expected)
        .select("subject", category_lift.alias("gain"))
    )


def _with_expected_units(
    demeaned_panel: DataFrame, coefficients: dict[str, float]
) -> DataFrame:
    """Return the ad days with their expected units without ads and the variance of the lift."""
    product_window = Window.partitionBy(*PRODUCT_KEY)
    is_baseline = col("day_spend") == 0
    demand_index = expr(
        f"exp({linear_combination_sql({name: coefficients[name] for name in CONTROLS})})"
    )
    with_totals = demeaned_panel.withColumn("index", demand_index).withColumns(
        {
            "quiet_days": count_if(is_baseline).over(product_window),
            "quiet_units": F.sum(when(is_baseline, col("units"))).over(product_window),
            "quiet_index": F.sum(when(is_baseline, col("index"))).over(product_window),
            "advertised_units": F.sum(when(~is_baseline, col("units"))).over(
                product_window
            ),
            "advertised_index": F.sum(when(~is_baseline, col("index"))).over(
                product_window
            ),
        }
    )
    ad_days = materialize(
        with_totals.filter(~is_baseline).selectExpr(
            "*",
            f"quiet_days >= {MIN_BASELINE_DAYS} AS measured",
            "index * quiet_units / quiet_index AS own_expected",
        )
    )
    return join_lookup(
        ad_days, _estimate_category_lift(ad_days), ["subject"]
    ).selectExpr(
        *_PRODUCT_DAY_KEY,
        "price",
        "units",
        "day_spend",
        "measured",
        "if(measured, own_expected, index * advertised_units / advertised_index / gain) expected",
        # The day's Poisson variance, plus its share of the variance of the baseline estimate.
        f"""units + expected * if(measured, advertised_index / quiet_index,
                                  {POOLED_ERROR**2} * advertised_units / gain) AS variance""",
    )


def estimate_campaign_lift(
    ledger_lines: DataFrame, ad_spend: DataFrame, store: OutputStore
) -> DataFrame:
    """Estimate lift, one row per campaign. Products with no sales contribute spend but no lift."""
    placements = materialize(_aggregate_placements(ad_spend))
    demeaned_panel = materialize(
        _demean_by_product(build_demand_panel(ledger_lines, placements))
    )
    training_df = demeaned_panel.withColumn(
        "relative_units", safe_ratio("units", "mean_units")
    )
    zero_prior = dict.fromkeys([*CONTROLS, "advertised"], 0.0)
    coefficients = fit_ridge(
        training_df, "relative_units", "mean_units", zero_prior, strength=1.0
    )
    save_parameters(store, "ad_lift_model", [coefficients])

    spend_share = safe_ratio("spend", "day_spend")
    is_measured = col("measured")
    lift_units = spend_share * (col("units") - col("expected"))
    campaigns = (
        join_lookup(
            placements,
            _with_expected_units(demeaned_panel, coefficients),
            _PRODUCT_DAY_KEY,
            "left",
        )
        .groupBy("tenant", "advert_id")
        .agg(
            F.min("load_date").alias("first_date"),
            F.max("load_date").alias("last_date"),
            sum_or_zero("spend").alias("spend"),
            sum_if(is_measured, "spend").alias("measured_spend"),
            F.round(sum_or_zero(spend_share * col("units")), 6).alias("actual_units"),
            F.round(sum_or_zero(spend_share * col("expected")), 6).alias(
                "expected_units"
            ),
            F.round(sum_or_zero(lift_units), 6).alias("lift_units"),
            F.round(
                sqrt(sum_or_zero(spend_share * spend_share * col("variance"))), 6
            ).alias("lift_units_error"),
            F.round(sum_or_zero(lift_units * col("price")), 2).alias("lift_sales"),
        )
    )
    return campaigns.withColumn("lift_per_spend", safe_ratio("lift_sales", "spend"))


def ad_sales_lift(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate each campaign's incremental sales, controlling for price, weekday and trend.

    ``lift_units`` is reported with its standard error. ``measured_spend`` is the campaign's spend
    on products with enough baseline days for a direct comparison; lift for the other products is
    estimated from their categories.
    """
    ledger_lines, charges, stats = read_tables(
        spark, data_dir, "ledger_lines", "ad_charges", "ad_stats"
    )
    # Charges can arrive days late, so a day without one isn't a baseline day if the campaign ran.
    campaigns = (
        ads.get_charged_campaigns(charges).select("tenant", "advert_id").distinct()
    )
    ad_spend = ads.flatten_stats(
        join_lookup(stats, campaigns, campaigns.columns, "left_semi")
    )
    return cast_decimals_to_double(
        estimate_campaign_lift(ledger_lines, ad_spend, OutputStore(spark, output_dir))
    )
