"""Readers and writers for the landing zone, which stores responses and workbooks as files::

    <responses>/feed=ledger/load_date=2025-05-01/<payload_id>@<tenant>.json
    <workbooks>/uploads/costs@<tenant>.xlsx

The tenant is percent-encoded into the file name, so each day is one folder to list regardless of
the number of tenants. A name too long for one path segment continues in further segments, each
prefixed with ``@``. Executors list and read the files; paths not matching this layout are ignored.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    format_string,
    lit,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    replace,
    try_url_decode,
    url_encode,
)

from marginbook.functions.dates import iso_date
from marginbook.operators.relational import ensure_parallelism
from marginbook.sources.files import materialize
from marginbook.sources.json_pieces import read_bodies
from marginbook.sources.payloads import FEED_FIELDS
from marginbook.sources.task_files import list_files, read_ranges, write_files

MAX_SEGMENT_LENGTH = 200

_NAME_PATTERN = r"([^/]*(?:/@[^/]*)*)"
_RESPONSE_PATH_PATTERN = (
    rf"^feed={_NAME_PATTERN}/load_date=([^/]*)/([^/@]*)@{_NAME_PATTERN}\.json\z"
)
_WORKBOOK_PATH_PATTERN = rf"(?:^|/)[^/@]*@{_NAME_PATTERN}\.(?i:xlsx)\z"


def _encode_name(column: str) -> Column:
    return regexp_replace(url_encode(column), f"(.{{{MAX_SEGMENT_LENGTH}}})", "$1/@")


def _decode_name(pattern: str, group: int) -> Column:
    encoded = replace(regexp_extract("file", pattern, group), lit("/@"))
    return coalesce(try_url_decode(encoded), encoded)


def land_responses(payloads: DataFrame, folder: str) -> None:
    """Write the body of each payload to its own JSON file, which is empty if the body is null."""
    path_parts = (
        _encode_name("feed"),
        col("load_date").cast("string"),
        "payload_id",
        _encode_name("tenant"),
    )
    relative_path = format_string("feed=%s/load_date=%s/%s@%s.json", *path_parts).alias(
        "name"
    )
    content = expr("CAST(coalesce(body, '') AS binary) AS content")
    write_files(ensure_parallelism(payloads).select(relative_path, content), folder)


def list_responses(
    spark: SparkSession, folder: str, dates: Collection[date] | None = None
) -> DataFrame:
    """List landed responses with their ``file``, ``size``, ``modified`` and parsed path fields.

    If ``dates`` is given, only those date partitions are listed. The catalog feed is not daily, so
    it is always listed in full.
    """
    if dates is None:
        files_df = list_files(spark, folder, levels=2)
    else:
        daily_feeds = [feed for feed in FEED_FIELDS if feed != "catalog"]
        partition_paths = (
            f"feed={feed}/load_date={day}" for feed in daily_feeds for day in dates
        )
        files_df = list_files(
            spark, folder, ["feed=catalog", *partition_paths], levels=0
        )
    parsed_df = files_df.select(
        "*",
        regexp_extract("file", _RESPONSE_PATH_PATTERN, 3)
        .try_cast("bigint")
        .alias("payload_id"),
        _decode_name(_RESPONSE_PATH_PATTERN, 4).alias("tenant"),
        iso_date(regexp_extract("file", _RESPONSE_PATH_PATTERN, 2)).alias("load_date"),
        _decode_name(_RESPONSE_PATH_PATTERN, 1).alias("feed"),
    )
    return parsed_df.filter("load_date IS NOT NULL")


def read_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Read the landed payloads of all known feeds, splitting large ones into chunks."""
    files_df = list_responses(spark, folder)
    return read_bodies(files_df.filter(col("feed").isin(*FEED_FIELDS)), folder)


def land_workbooks(uploads: DataFrame, folder: str) -> None:
    """Write each tenant's workbook to a file, preserving the case of its extension."""
    extension = coalesce(regexp_substr("file_name", lit(r"(?i)xlsx\z")), lit("xlsx"))
    relative_path = format_string(
        "uploads/costs@%s.%s", _encode_name("tenant"), extension
    ).alias("name")
    write_files(
        ensure_parallelism(uploads).select(
            relative_path, expr("coalesce(content, X'') AS content")
        ),
        folder,
    )


def list_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """List landed workbooks with their ``file``, ``size``, ``modified`` and ``tenant``."""
    files_df = list_files(spark, folder, levels=0).filter(
        col("file").rlike(_WORKBOOK_PATH_PATTERN)
    )
    return files_df.withColumn("tenant", _decode_name(_WORKBOOK_PATH_PATTERN, 1))


def read_workbooks(files_df: DataFrame, folder: str) -> DataFrame:
    """Read the listed workbooks, returning their ``file``, ``tenant`` and ``content``."""
    byte_ranges = materialize(
        files_df.selectExpr("file", "tenant", "0L AS start", "size AS stop")
    )
    return read_ranges(byte_ranges, folder).drop("start", "stop")
