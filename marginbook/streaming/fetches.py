"""Streaming jobs for the log of marketplace API requests."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    expr,
    greatest,
    isnull,
    lit,
    unix_date,
    when,
    window,
)

from marginbook.functions.numbers import sum_columns
from marginbook.operators.fetches import is_successful_fetch
from marginbook.operators.relational import join_lookup, union_by_name
from marginbook.schemas import DAY_KEY
from marginbook.sources.files import materialized
from marginbook.sources.store import OutputStore, Table
from marginbook.streaming.runner import (
    catch_up,
    upsert_streaming_aggregate,
    read_stream,
)

# The feeds required to compute a day's full profit, in alphabetical order.
REQUIRED_FEEDS = ("ads", "ledger", "storage")

SESSION_GAP = "10 minutes"
_COUNT_COLUMNS = ["n_fetches", "n_throttled", "n_timeouts"]


def day_readiness(fetch_log: DataFrame) -> DataFrame:
    """Return each account-day's missing feeds, or the time its last required feed arrived."""
    first_success_times = [
        F.min(
            when(is_successful_fetch() & (col("feed") == feed), col("fetched_at"))
        ).alias(feed)
        for feed in REQUIRED_FEEDS
    ]
    required_fetches = fetch_log.filter(col("feed").isin(*REQUIRED_FEEDS))
    days = required_fetches.groupBy(*DAY_KEY).agg(
        *first_success_times, count_if(~is_successful_fetch()).alias("n_failures")
    )
    missing_feeds = concat_ws(
        ",", *(when(isnull(feed), feed) for feed in REQUIRED_FEEDS)
    )
    ready_at = when(missing_feeds == "", greatest(*REQUIRED_FEEDS))
    return days.select(
        *DAY_KEY,
        missing_feeds.alias("waiting_for"),
        ready_at.alias("ready_at"),
        "n_failures",
    )


def stream_day_readiness(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track when each account-day has all of its required feeds, and which are still missing.

    The ``day_readiness`` table is updated after every micro-batch. ``ready_at`` is the time of the
    first successful fetch of the last required feed to arrive.
    """
    output = OutputStore(spark, output_dir)
    readiness = day_readiness(read_stream(data_dir, output, "fetch_log"))
    return upsert_streaming_aggregate(
        readiness, output, "day_readiness", DAY_KEY, "load_date"
    )


def aggregate_fetch_bursts(fetch_log: DataFrame) -> DataFrame:
    """Pre-aggregate fetches into bursts, using tumbling windows of length ``SESSION_GAP``.

    Fetches in the same window always belong to the same session. This leaves at most 144 rows per
    account and day to sort, regardless of request volume.
    """
    windowed = fetch_log.groupBy("tenant", window("fetched_at", SESSION_GAP))
    return windowed.agg(
        F.min("fetched_at").alias("started_at"),
        F.max("fetched_at").alias("ended_at"),
        count("*").alias("n_fetches"),
        count_if(col("http_status") == 429).alias("n_throttled"),
        count_if(isnull("http_status")).alias("n_timeouts"),
    ).drop("window")


def join_spans(spans: DataFrame) -> DataFrame:
    """Merge an account's bursts and sessions that overlap or are at most ``SESSION_GAP`` apart."""
    tenant_window = Window.partitionBy("tenant").orderBy("started_at")
    max_previous_end = F.max("ended_at").over(
        tenant_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "starts",
            col("started_at") > max_previous_end + expr(f"INTERVAL {SESSION_GAP}"),
        )
        .withColumn("session", count_if("starts").over(tenant_window))
        .groupBy("tenant", "session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *sum_columns(*_COUNT_COLUMNS),
        )
        .withColumn("day", col("ended_at").cast("date"))
        .drop("session")
    )


def merge_sessions(sessions: Table, fetch_log: DataFrame, batch: int) -> None:
    """Merge a micro-batch of fetches with stored sessions within ``SESSION_GAP`` of its range."""
    if not sessions.exists():
        sessions.overwrite(join_spans(aggregate_fetch_bursts(fetch_log)), batch)
        return
    time_bounds = fetch_log.groupBy("tenant").agg(
        expr(f"min(fetched_at) - INTERVAL {SESSION_GAP} AS earliest"),
        expr(f"max(fetched_at) + INTERVAL {SESSION_GAP} AS latest"),
    )
    (first_day,) = time_bounds.agg(unix_date(F.min("earliest").cast("date"))).first()
    recent_sessions = sessions.read().filter(unix_date("day") >= lit(first_day))
    candidates = join_lookup(recent_sessions, time_bounds, ["tenant"])
    candidates = candidates.filter("ended_at >= earliest AND started_at <= latest")
    with materialized(candidates.drop("earliest", "latest")) as affected_sessions:
        sessions.replace(
            join_spans(
                union_by_name(affected_sessions, aggregate_fetch_bursts(fetch_log))
            ),
            affected_sessions,
            batch,
        )


def stream_fetch_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each seller's fetches into load runs, with their duration and throttle count.

    Spark's session windows emit a session only once the watermark closes it, and then drop late
    fetches. Here sessions are written immediately, and a late fetch can extend one or merge two.
    """
    output = OutputStore(spark, output_dir)
    layout = {"key": ["day", "tenant", "started_at"], "partition_by": ["day"]}
    sessions = output.table("fetch_sessions", **layout)
    fetch_log = read_stream(data_dir, output, "fetch_log")
    fetches = fetch_log.select("tenant", "fetched_at", "http_status")
    catch_up(fetches, output, "fetch_sessions", partial(merge_sessions, sessions))
    return sessions.read().drop("day")
