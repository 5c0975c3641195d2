"""Determine which days still need to be loaded into each account's report."""

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_and,
    bool_or,
    broadcast,
    call_function,
    coalesce,
    col,
    date_add,
    datediff,
    expr,
    least,
    lit,
    max_by,
    pmod,
    shiftright,
    unix_date,
    when,
)

from marginbook.functions.dates import explode_date_range
from marginbook.operators.relational import join_lookup, union_by_name
from marginbook.schemas import DAY_KEY

# Maximum number of account-days to broadcast for filtering rows during the scan. They are encoded
# as bitmaps, so more are allowed if the number of bitmaps is at most a quarter of this limit.
MAX_BROADCAST_DAYS = 1_000_000


def find_resume_points(
    tenants: DataFrame, report_rows: DataFrame, as_of: date, backfill_days: int
) -> DataFrame:
    """Return each account's latest report date, the date of its last row, and its lag in days."""
    end_dates = report_rows.groupBy("tenant").agg(
        F.max("report_date").alias("last_date"),
        max_by("report_date", "line_no").alias("last_row_date"),
    )
    days_behind = coalesce(datediff(lit(as_of), "last_date") - 1, lit(backfill_days))
    return (
        join_lookup(tenants.select("tenant"), end_dates, ["tenant"], "left")
        .withColumn("days_behind", days_behind)
        .selectExpr(
            "*",
            """CASE WHEN last_date IS NULL THEN 'new' WHEN days_behind > 0 THEN 'behind'
                    ELSE 'current' END AS state""",
        )
    )


def get_pending_days(
    tenants: DataFrame,
    report_dates: DataFrame,
    as_of: date,
    backfill_days: int,
    start_dates: DataFrame | None = None,
) -> DataFrame:
    """Return the days after each account's latest ``report_date`` and before ``as_of``.

    An account with no report date is backfilled by ``backfill_days``, or from its ``first_day`` in
    ``start_dates`` if that is earlier.
    """
    end_dates = report_dates.groupBy("tenant").agg(
        F.max("report_date").alias("last_date")
    )
    backfill_start = lit(as_of - timedelta(days=backfill_days))
    if start_dates is not None:
        tenants = join_lookup(tenants, start_dates, ["tenant"], "left")
        backfill_start = least(backfill_start, "first_day")
    first_pending = coalesce(date_add("last_date", 1), backfill_start)
    return join_lookup(tenants, end_dates, ["tenant"], "left").select(
        "tenant",
        explode_date_range(first_pending, lit(as_of - timedelta(days=1))).alias(
            "load_date"
        ),
        col("last_date").isNull().alias("is_backfill"),
    )


def mark_first_gap(pending_days: DataFrame, loaded_days: DataFrame) -> DataFrame:
    """Add ``stopped_at``: the account's first pending day without ledger data, or null.

    Loading past that day would advance the resume point beyond it and leave a permanent gap.
    """
    joined = join_lookup(
        pending_days,
        loaded_days.selectExpr(*DAY_KEY, "true AS arrived"),
        DAY_KEY,
        "left",
    )
    first_gap = F.min(when(col("arrived").isNull(), col("load_date")))
    return joined.withColumn(
        "stopped_at", first_gap.over(Window.partitionBy("tenant"))
    ).drop("arrived")


def get_loadable_days(plan: DataFrame) -> DataFrame:
    """Return the days from :func:`mark_first_gap` that precede the account's first gap, if any."""
    return plan.filter("stopped_at IS NULL OR load_date < stopped_at").select(*DAY_KEY)


def _day_number() -> Column:
    """Return ``load_date`` as days since the epoch, with a sentinel value for null."""
    return coalesce(unix_date("load_date"), lit(-(2**31)))


def _day_bit() -> Column:
    return call_function("shiftleft", lit(1).cast("bigint"), pmod(_day_number(), 64))


def _build_day_bitmaps(days: DataFrame) -> DataFrame:
    """Encode the days as one bitmap per account and 64-day block, with one bit per day."""
    bitmap_key = col("tenant").alias("bitmap_tenant"), shiftright(
        _day_number(), 6
    ).alias("bitmap_no")
    return days.groupBy(*bitmap_key).agg(bit_or(_day_bit()).alias("bitmap"))


def _can_broadcast(days: DataFrame, n_days: int) -> bool:
    return (
        n_days <= MAX_BROADCAST_DAYS
        or 4 * _build_day_bitmaps(days).count() <= MAX_BROADCAST_DAYS
    )


def _broadcast_join_days(df: DataFrame, days: DataFrame, how: str) -> DataFrame:
    condition = (
        expr("tenant <=> bitmap_tenant")
        & (shiftright(_day_number(), 6) == col("bitmap_no"))
        & (_day_bit().bitwiseAND(col("bitmap")) != 0)
    )
    return df.join(broadcast(_build_day_bitmaps(days)), condition, how)


def filter_by_days(df: DataFrame, days: DataFrame, how: str = "left_semi") -> DataFrame:
    """Return exactly the rows for the given account-days, or all other rows with ``left_anti``.

    Both inputs are scanned more than once. If ``days`` is too large to broadcast, only dates with
    both matching and non-matching rows are shuffled, and their output is clustered by date.
    """
    days = days.select(*DAY_KEY)
    keep_matches = how == "left_semi"
    account_counts = dict(days.groupBy(_day_number()).count().collect())
    if keep_matches:
        df = df.filter(_day_number().isin(list(account_counts)))
    if _can_broadcast(days, sum(account_counts.values())):
        return _broadcast_join_days(df, days, how)
    days = days.withColumn("listed", lit(True)).hint("merge")
    present_days = join_lookup(df.select(*DAY_KEY).distinct(), days, DAY_KEY, "left")
    is_kept = col("listed").isNotNull() == keep_matches
    date_flags = (
        present_days.groupBy(_day_number())
        .agg(bool_or(is_kept), bool_and(is_kept))
        .collect()
    )
    fully_kept = df.filter(
        _day_number().isin([day for day, _, all_kept in date_flags if all_kept])
    )
    partly_kept = df.filter(
        _day_number().isin(
            [day for day, any_kept, all_kept in date_flags if any_kept != all_kept]
        )
    )
    return union_by_name(
        fully_kept,
        join_lookup(partly_kept, days, DAY_KEY, how).hint("rebalance", "load_date"),
    )


def build_scan_filter(days: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Build a pre-aggregation filter that prunes a daily table to roughly the given account-days.

    The filter always prunes other dates. If ``days``, which is counted eagerly, is small enough to
    broadcast, it drops other accounts too. Otherwise, dates that most accounts need pass through
    unfiltered, and only the rest, such as a new account's backfill, are semi-joined to ``days``.
    Callers must therefore still join to ``days`` after aggregating.
    """
    account_counts = dict(days.groupBy("load_date").count().collect())
    exceeds_broadcast_limit = not _can_broadcast(days, sum(account_counts.values()))
    max_count = max(account_counts.values(), default=0)
    common_dates = [
        day
        for day, count in account_counts.items()
        if exceeds_broadcast_limit and 2 * count > max_count
    ]
    join_dates = sorted(set(account_counts) - set(common_dates))
    join_keys = days.select(*DAY_KEY).filter(col("load_date").isin(join_dates))
    use_broadcast = not exceeds_broadcast_limit or _can_broadcast(
        join_keys, sum(account_counts[day] for day in join_dates)
    )

    def apply_filter(df: DataFrame) -> DataFrame:
        matched = df.filter(col("load_date").isin(join_dates))
        if use_broadcast:
            matched = _broadcast_join_days(matched, join_keys, "left_semi")
        else:
            matched = join_lookup(
                matched, join_keys.hint("merge"), DAY_KEY, "left_semi"
            )
        return (
            union_by_name(matched, df.filter(col("load_date").isin(common_dates)))
            if common_dates
            else matched
        )

    return apply_filter
