"""Date and timestamp expressions that are independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import (
    explode,
    expr,
    lit,
    sequence,
    timestamp_add,
    trunc,
    unix_date,
    unix_micros,
    when,
)

# The marketplace's business day uses this fixed UTC offset.
BUSINESS_UTC_OFFSET_HOURS = 3

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_ZONED_TIME = r"\d\d:\d\d:\d\d(?:\.\d++)?(?:Z|[+-]\d\d:\d\d)"


def iso_date(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date, returning null for invalid input."""
    return when(text.rlike(rf"^{_DATE}\z"), text.try_cast("date"))


def utc_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp to a UTC ``timestamp_ntz``.

    Returns null if the input is invalid or doesn't end in ``Z`` or an offset.
    """
    instant = when(text.rlike(rf"^{_DATE}T{_ZONED_TIME}\z"), text.try_cast("timestamp"))
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_add("MICROSECOND", unix_micros(instant), epoch)


def is_before(timestamp_col: str, cutoff: datetime | None) -> Column:
    """Check whether a UTC timestamp is before ``cutoff``; always true if ``cutoff`` is None."""
    return expr(f"{timestamp_col} < TIMESTAMP_NTZ '{cutoff}'") if cutoff else lit(True)


def business_date(timestamp_col: Column) -> Column:
    """Convert a UTC timestamp to the marketplace's business date."""
    return (timestamp_col + expr(f"INTERVAL {BUSINESS_UTC_OFFSET_HOURS} HOURS")).cast(
        "date"
    )


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month").alias("month_start")


def week_start(date_col: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(date_col, "week").alias("week_start")


def explode_date_range(start: Column, end: Column) -> Column:
    """Generate one row per date from ``start`` to ``end`` inclusive, or none if ``start > end``."""
    return explode(when(start <= end, sequence(start, end)))


def calendar_day_window(keys: list[str], start: int, end: int) -> WindowSpec:
    """Build a range window whose bounds are calendar-day offsets from each row's ``load_date``."""
    return (
        Window.partitionBy(*keys)
        .orderBy(unix_date("load_date"))
        .rangeBetween(start, end)
    )
