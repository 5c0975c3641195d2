"""Fetch log transformations: ingestion status per feed and day."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    row_number,
    unix_date,
)

from marginbook.functions.dates import explode_date_range
from marginbook.functions.numbers import sum_columns
from marginbook.operators.relational import join_lookup
from marginbook.schemas import DAY_KEY

FEEDS = ("ledger", "storage", "acceptance", "ads")


def is_successful_fetch() -> Column:
    """Return whether a request produced data or a valid empty response; never null.

    The ads endpoint signals an empty result with HTTP 400.
    """
    return expr(
        "(http_status IN (200, 204) OR (feed = 'ads' AND http_status = 400)) <=> true"
    )


def is_successful_ledger_fetch() -> Column:
    """Return whether a request was a successful fetch of the ledger feed."""
    return expr("feed = 'ledger' AND http_status IN (200, 204)")


def get_successful_ledger_fetches(fetch_log: DataFrame) -> DataFrame:
    """Return the tenant and day of every successful ledger fetch."""
    return fetch_log.filter(is_successful_ledger_fetch()).select(*DAY_KEY)


def filter_configured_tenants(df: DataFrame, tenants: DataFrame) -> DataFrame:
    """Keep rows for tenants with configured tax rates. Other tenants are excluded from reports."""
    return join_lookup(df, tenants, ["tenant"], "left_semi")


def get_loaded_days(fetch_log: DataFrame, tenants: DataFrame) -> DataFrame:
    """Return the reportable days: those with a successful ledger fetch for a configured tenant."""
    return filter_configured_tenants(
        get_successful_ledger_fetches(fetch_log).distinct(), tenants
    )


def compute_daily_feed_status(
    fetch_log: DataFrame, tenants: DataFrame, end_date: date
) -> DataFrame:
    """Return the best fetch status per feed and day from a tenant's first fetch to ``end_date``."""
    attempts = fetch_log.groupBy(*DAY_KEY, "feed").agg(
        bool_or(col("http_status") == 200).alias("has_data"),
        bool_or(is_successful_fetch()).alias("answered"),
        count("*").alias("n_attempts"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    start_dates = fetch_log.groupBy("tenant").agg(F.min("load_date").alias("first_day"))
    expected_fetches = (
        filter_configured_tenants(start_dates, tenants)
        .select(
            "tenant",
            explode_date_range(col("first_day"), lit(end_date)).alias("load_date"),
        )
        .withColumn("feed", explode(lit(list(FEEDS))))
    )
    return join_lookup(
        expected_fetches, attempts, [*DAY_KEY, "feed"], "left"
    ).selectExpr(
        *DAY_KEY,
        "feed",
        """CASE WHEN has_data THEN 'ok' WHEN answered THEN 'empty'
                WHEN n_attempts > 0 THEN 'failed' ELSE 'missing' END AS status""",
        "coalesce(n_attempts, 0) AS n_attempts",
        "last_fetched_at",
    )


def find_outages(feed_status: DataFrame, end_date: date) -> DataFrame:
    """Find runs of consecutive days on which a feed failed or was never requested."""
    window = Window.partitionBy("tenant", "feed").orderBy("load_date")
    return (
        feed_status.filter("status IN ('failed', 'missing')")
        .withColumn("run", unix_date("load_date") - row_number().over(window))
        .groupBy("tenant", "feed", "run")
        .agg(
            F.min("load_date").alias("first_date"),
            F.max("load_date").alias("last_date"),
            count("*").alias("n_days"),
            count_if(col("status") == "failed").alias("n_failed"),
            *sum_columns("n_attempts"),
        )
        .withColumn("ongoing", col("last_date") == lit(end_date))
        .drop("run")
    )
