"""Streaming jobs for ad charges and campaign statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from marginbook.functions.dates import BUSINESS_UTC_OFFSET_HOURS
from marginbook.functions.numbers import cast_decimals_to_double, sum_or_zero, sum_if
from marginbook.operators.ads import (
    CAMPAIGN_DAY_KEY,
    combine_charges_and_stats,
    is_paid,
)
from marginbook.sources.store import OutputStore
from marginbook.streaming.runner import (
    upsert_streaming_aggregate,
    read_stream,
    read_streams,
)

WINDOW_HOURS = 24
SLIDE_HOURS = 6


def aggregate_charge_windows(ad_charges: DataFrame) -> DataFrame:
    """Sum each seller's charges over sliding windows aligned to the business day."""
    offset_hours = -BUSINESS_UTC_OFFSET_HOURS % SLIDE_HOURS
    window = F.window(
        "upd_time", *(f"{n} hours" for n in (WINDOW_HOURS, SLIDE_HOURS, offset_hours))
    )
    totals = ad_charges.groupBy("tenant", window).agg(
        count("*").alias("n_charges"),
        sum_or_zero("upd_sum").alias("charged"),
        sum_if(is_paid(), "upd_sum").alias("paid"),
    )
    window_bounds = ["window.start AS window_start", "window.end AS window_end"]
    return totals.selectExpr("tenant", *window_bounds, "n_charges", "charged", "paid")


def stream_ad_charge_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each seller's ad charges in 24-hour windows, sliding every 6 hours, to spot overspend.

    The ``ad_charge_windows`` table has one row per seller and window, with bounds in UTC. A
    late-arriving charge still updates all four of its windows.
    """
    output = OutputStore(spark, output_dir)
    windows = aggregate_charge_windows(read_stream(data_dir, output, "ad_charges"))
    key_columns = ["tenant", "window_start"]
    return cast_decimals_to_double(
        upsert_streaming_aggregate(
            windows, output, "ad_charge_windows", key_columns, "window_start"
        )
    )


def stream_charged_campaign_spend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit a campaign's daily spend once both its charge and its statistics have arrived.

    They may arrive in either order. State is one row per campaign and day, regardless of the
    number of charges.
    """
    output = OutputStore(spark, output_dir)
    campaigns = combine_charges_and_stats(
        *read_streams(data_dir, output, "ad_charges", "ad_stats")
    )
    matched = campaigns.filter(
        "advert_id IS NOT NULL AND n_charges > 0 AND n_stats > 0"
    )
    spend = matched.select(*CAMPAIGN_DAY_KEY, "spend", "n_stats")
    return cast_decimals_to_double(
        upsert_streaming_aggregate(
            spend, output, "campaign_spend", CAMPAIGN_DAY_KEY, "load_date"
        )
    )
