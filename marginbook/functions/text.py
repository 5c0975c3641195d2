"""Parse string fields from JSON, CSV and spreadsheets into typed values."""

from pyspark.sql import Column

from marginbook.functions.dates import iso_date, utc_time
from marginbook.functions.numbers import decimal_number, whole_number
from marginbook.schemas import MONEY_TYPE

_PARSERS = {
    "string": lambda text: text,
    "bigint": whole_number,
    "date": iso_date,
    "timestamp_ntz": utc_time,
    MONEY_TYPE: decimal_number,
}


def parse_as(text: Column, data_type: str) -> Column:
    """Parse a string column as ``data_type``. Invalid values become null instead of raising."""
    return _PARSERS[data_type](text)
