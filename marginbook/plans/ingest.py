"""Ingest raw data into typed tables: saved responses, cost workbooks and existing CSV reports.

Invalid input never fails a load. It is quarantined in a ``rejected_<name>`` table with the reason.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct

from marginbook.functions.numbers import cast_decimals_to_double, sum_or_zero
from marginbook.operators import costs
from marginbook.operators.relational import ensure_parallelism, union_by_name
from marginbook.schemas import REPORT_DIMENSIONS
from marginbook.session import cached, run_concurrently
from marginbook.sources import files, landing, payloads, report_csv, workbooks
from marginbook.sources.feeds import read_table, get_table_path
from marginbook.sources.saved_responses import judge_saved, quarantined
from marginbook.sources.store import OutputStore


def _write_rows_and_rejects(
    output: OutputStore, table_name: str, rows: DataFrame, rejects: DataFrame
) -> DataFrame:
    table = output.table(table_name)
    run_concurrently(
        output.spark,
        lambda: table.overwrite(rows),
        lambda: output.table(f"rejected_{table_name}").overwrite(rejects),
    )
    return table.read()


def _load_responses(
    responses: DataFrame,
    output: OutputStore,
    table_name: str,
    extract_rows: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Validate responses read from files or a table, and write the extracted rows and rejects."""
    validated = judge_saved(responses)
    return _write_rows_and_rejects(
        output, table_name, extract_rows(validated), quarantined(validated, responses)
    )


def load_feed(
    responses: DataFrame,
    output: OutputStore,
    feed: str,
    passthrough_cols: tuple[str, ...] = (),
) -> DataFrame:
    """Parse one feed's responses into the table ``<feed>_records`` and return its rows."""
    feed_responses = responses.filter(col("feed") == feed)
    return _load_responses(
        feed_responses,
        output,
        f"{feed}_records",
        lambda validated: payloads.parse(validated, feed, passthrough_cols),
    )


def round_trip_via_landing(responses: DataFrame) -> DataFrame:
    """Write saved responses to files in a scratch folder and read them back."""
    folder = files.create_scratch_folder(responses.sparkSession)
    landing.land_responses(responses, folder)
    return landing.read_responses(responses.sparkSession, folder)


def load_workbook_files(
    folder: str, output: OutputStore, headers: tuple[str, str] = workbooks.HEADERS
) -> DataFrame:
    """Load a folder of workbooks into the table ``workbook_costs``, one mean cost per product."""
    workbook_files = landing.read_workbooks(
        landing.list_workbooks(output.spark, folder), folder
    )
    with cached(workbooks.read_sheets(workbook_files, headers)) as sheets:
        mean_costs = costs.compute_mean_costs(sheets.filter("problem IS NULL"))
        rejects = sheets.filter("problem IS NOT NULL").select("tenant", "problem")
        return _write_rows_and_rejects(output, "workbook_costs", mean_costs, rejects)


def load_uploads(data_dir: str, output: OutputStore) -> DataFrame:
    """Write the uploaded workbooks to files in a scratch folder and load them from there."""
    folder = files.create_scratch_folder(output.spark)
    landing.land_workbooks(read_table(output.spark, data_dir, "cost_workbooks"), folder)
    return load_workbook_files(folder, output)


def _read_parsed_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_csv.parse_lines(
        ensure_parallelism(read_table(spark, data_dir, "report_lines"))
    )


def read_existing_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid rows of the sellers' existing CSV reports."""
    return report_csv.accepted(_read_parsed_report_lines(spark, data_dir))


def get_existing_report_end_dates(data_dir: str, output: OutputStore) -> DataFrame:
    """Return the latest ``report_date`` of each existing CSV report, cached until any changes."""
    fingerprint = files.get_path_fingerprint(
        output.spark, get_table_path(data_dir, "report_lines")
    )
    table = output.table(f"earlier_report_ends/{fingerprint}")
    if not table.exists():
        rows = read_existing_report_rows(output.spark, data_dir)
        table.create(
            rows.groupBy("tenant").agg(F.max("report_date").alias("report_date"))
        )
    return table.read()


def payload_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate every saved response, so a malformed body isn't mistaken for a day without data.

    Returns one row per response with its verdict, its record count and the number of records missing
    a required key. Invalid bodies are quarantined unchanged in the table ``rejected_payloads``.
    """
    responses = read_table(spark, data_dir, "feed_payloads")
    return _load_responses(
        responses, OutputStore(spark, output_dir), "payloads", payloads.completeness
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feed's field names and JSON types to detect schema drift before it causes nulls.

    Only a record's top-level keys are counted. A renamed field appears as a row with a small
    ``share`` and a recent ``first_date``.
    """
    return payloads.profile_field_types(
        judge_saved(read_table(spark, data_dir, "feed_payloads"))
    )


def ingest_ledger_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land the saved settlement responses as JSON files and load them into a typed table.

    Writes one row per record, including duplicates, to ``ledger_records``. Numbers may be encoded as
    strings; an unparseable value becomes null without affecting the other columns.
    """
    responses = read_table(spark, data_dir, "feed_payloads").filter("feed = 'ledger'")
    lines = load_feed(
        round_trip_via_landing(responses), OutputStore(spark, output_dir), "ledger"
    )
    return cast_decimals_to_double(lines.drop("rid", "bonus_type_name"))


def ingest_catalog_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the saved pages of product cards into one typed table.

    Writes one row per card, including duplicates, to ``catalog_records``.
    """
    responses = read_table(spark, data_dir, "feed_payloads")
    return load_feed(responses, OutputStore(spark, output_dir), "catalog")


def ingest_fee_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the saved storage and acceptance reports into one table of fee lines.

    Writes one row per record to ``fee_records``; the ``feed`` column identifies the fee type.
    """
    feeds = ("storage", "acceptance")

    def parse_fee_lines(validated: DataFrame) -> DataFrame:
        return union_by_name(
            *(payloads.parse(validated, feed, keep=("feed",)) for feed in feeds)
        )

    responses = read_table(spark, data_dir, "feed_payloads").filter(
        col("feed").isin(*feeds)
    )
    output = OutputStore(spark, output_dir)
    return cast_decimals_to_double(
        _load_responses(responses, output, "fee_records", parse_fee_lines)
    )


def ingest_ad_charges_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the saved ad charge histories into a typed table, with timestamps in UTC.

    Writes one row per charge to ``ad_charges_records``. Timestamps without a time zone become null.
    """
    responses = read_table(spark, data_dir, "feed_payloads")
    return cast_decimals_to_double(
        load_feed(responses, OutputStore(spark, output_dir), "ad_charges")
    )


def ingest_ad_stats_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the saved campaign statistics as one row per campaign, day, app and product.

    Writes all days in each response to ``ad_stats_records``; ``day_pos`` 0 is the day that was
    requested.
    """
    responses = read_table(spark, data_dir, "feed_payloads")
    return cast_decimals_to_double(
        load_feed(responses, OutputStore(spark, output_dir), "ad_stats")
    )


def import_cost_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read all sellers' XLSX workbooks in one job and compute each product's mean unit cost.

    Only the first sheet is read, and its two columns are located by header. Costs are written to
    ``workbook_costs``, and invalid workbooks are listed in ``rejected_workbook_costs``.
    """
    return cast_decimals_to_double(
        load_uploads(data_dir, OutputStore(spark, output_dir)).drop("n_costs")
    )


def import_report_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the sellers' existing CSV reports into a typed table without recomputing any values.

    Rows are written to ``report_rows``. Non-header lines without 26 fields or without a leading ISO
    date go to ``rejected_report_rows``.
    """
    output = OutputStore(spark, output_dir)
    parsed = _read_parsed_report_lines(spark, data_dir)
    rows = report_csv.accepted(parsed)
    rejects = report_csv.rejected(parsed)
    return cast_decimals_to_double(
        _write_rows_and_rejects(output, "report_rows", rows, rejects)
    )


def deduplicate_report_rows(report_rows: DataFrame) -> DataFrame:
    """Keep the last row per account and dimensions, with the count and profit of dropped rows."""
    key_cols = ["tenant", *REPORT_DIMENSIONS]
    value_struct = struct(
        *(name for name in report_rows.columns if name not in key_cols)
    )
    aggregated = report_rows.groupBy(*key_cols).agg(
        max_by(value_struct, "line_no").alias("kept"),
        count("*").alias("n_versions"),
        sum_or_zero("profit_after_vat").alias("profit_of_all"),
    )
    return aggregated.selectExpr(
        *key_cols,
        "kept.*",
        "n_versions - 1 AS n_dropped",
        "profit_of_all - coalesce(kept.profit_after_vat, 0) AS profit_dropped",
    )


def repair_report_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Migrate existing CSV reports to a table, removing duplicates written by interrupted runs.

    Writes each account's last row per date, currency, category and product to ``report_history``.
    ``n_dropped`` and ``profit_dropped`` give the count and total profit of the removed duplicates.
    """
    deduplicated = deduplicate_report_rows(read_existing_report_rows(spark, data_dir))
    history = (
        OutputStore(spark, output_dir)
        .table("report_history")
        .overwrite(deduplicated)
        .read()
    )
    metric_cols = [
        "sold_qty",
        "sales",
        "payout",
        "profit_after_vat",
        "n_dropped",
        "profit_dropped",
    ]
    return cast_decimals_to_double(
        history.select("tenant", *REPORT_DIMENSIONS, "line_no", *metric_cols)
    )
