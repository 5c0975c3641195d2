"""Incrementally sync a typed table with CSV reports that an external process appends to."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import inline

from marginbook.functions.numbers import cast_decimals_to_double, sum_columns
from marginbook.operators.relational import union_by_name
from marginbook.sources.report_follower import ReportFollower
from marginbook.sources.store import OutputStore


def aggregate_account_totals(bookmarks: DataFrame) -> DataFrame:
    """Aggregate file bookmarks into per-account totals and the resume point ``last_date``."""
    combined = union_by_name(
        bookmarks.select("tenant", "n_skipped", "n_waiting"),
        bookmarks.select("tenant", inline("days")),
    )
    return combined.groupBy("tenant").agg(
        *sum_columns("n_rows", "n_skipped"),
        F.max("report_date").alias("last_date"),
        *sum_columns("sold_qty", "sales", "profit_after_vat", "n_waiting"),
    )


def follow_reports(
    spark: SparkSession,
    reports_dir: str,
    output_dir: str | None = None,
    verify: bool = False,
) -> DataFrame:
    """Ingest the lines appended to the sellers' CSV reports since the last run.

    Reads ``<reports_dir>/tenant=<seller>/*.csv`` files of any size. Rewritten or truncated files are
    reloaded in full, and records from deleted files are removed. Under ``followed``, the table
    ``report_records`` holds all records, ``rejected_report_lines`` all other non-header lines, and
    ``resume_points`` the result: each seller's record count, skipped line count, latest date, three
    control totals, and ``n_waiting``, the number of trailing lines that may still become a record.

    Rewrites are detected from the file size, modification time and sampled bytes. ``verify`` also
    compares a checksum of the full contents.
    """
    output = OutputStore(spark, OutputStore(spark, output_dir).path("followed"))
    bookmarks = ReportFollower(output, reports_dir, keep_records=True).catch_up(verify)
    return cast_decimals_to_double(
        output.table("resume_points")
        .overwrite(aggregate_account_totals(bookmarks))
        .read()
    )


def verify_reports(spark: SparkSession, reports_dir: str, output_dir: str) -> DataFrame:
    """Verify the checksums of the reports read by the nightly run, and reload any that changed.

    The next nightly run then resumes from the actual file contents. Returns each seller's totals.
    """
    follower = ReportFollower(OutputStore(spark, output_dir), reports_dir)
    return cast_decimals_to_double(
        aggregate_account_totals(follower.catch_up(verify=True))
    )
