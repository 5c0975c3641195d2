"""Incrementally update the profit report from raw responses and workbooks in the landing area.

Spark's file source would list the landing area on one machine, skip empty files and load large
ones whole. Instead, the executors list it and append new and changed files to an ``arrivals`` log,
which serves as the streaming source. Each batch reads its files once and persists their contents::

    taken_files       every response with its validation verdict
    taken_records     the records parsed from valid responses
    taken_costs       the rows of every workbook
    rejected_files    invalid files, with the rejection reason

Rows in these tables are replaced per file, so only the latest version of a rewritten file counts.
Deleting a file from the landing area has no effect.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit

from marginbook.functions.numbers import cast_decimals_to_double
from marginbook.operators.costs import compute_mean_costs
from marginbook.operators.profit import build_profit_report
from marginbook.operators.relational import (
    join_lookup,
    get_latest_records,
    union_by_name,
)
from marginbook.operators.schedule import build_scan_filter
from marginbook.plans.landed import (
    REPORT_FEEDS,
    answered_days,
    inputs_from_records,
    report_records,
)
from marginbook.plans.reports import get_report_table
from marginbook.schemas import DAY_KEY, TABLE_SCHEMAS, to_ddl
from marginbook.session import run_concurrently
from marginbook.sources import files, landing, payloads, workbooks
from marginbook.sources.feeds import read_table
from marginbook.sources.json_pieces import read_bodies
from marginbook.sources.store import OutputStore, Table
from marginbook.streaming.runner import catch_up

FILES_PER_BATCH = 1_000_000

_WORKBOOK_FEED = "workbook"
_FILE_VERSION_SCHEMA = {"file": "string", "size": "bigint", "modified": "bigint"}
_ARRIVAL_SCHEMA = _FILE_VERSION_SCHEMA | {
    name: TABLE_SCHEMAS["feed_payloads"][name] for name in payloads.PAYLOAD_COLUMNS
}


@dataclass(frozen=True)
class LandingWatcher:
    """Keep the stored profit report in sync with the response and workbook landing directories."""

    output: OutputStore
    tenants: DataFrame
    responses_dir: str
    workbooks_dir: str
    headers: tuple[str, str] = workbooks.HEADERS

    def catch_up(self) -> Table:
        """Process all pending files in micro-batches and return the report table."""
        reader = self.output.spark.readStream.schema(to_ddl(_ARRIVAL_SCHEMA)).option(
            "maxFilesPerTrigger", 1
        )
        catch_up(
            reader.parquet(self._log_arrivals()),
            self.output,
            "landing",
            self._take_batch,
        )
        return get_report_table(self.output)

    def _log_arrivals(self) -> str:
        """Log new and changed files, one Parquet file per batch, and return the log directory."""
        spark = self.output.spark
        log_dir = files.make_folder(spark, self.output.path("arrivals"))
        response_files = landing.list_responses(spark, self.responses_dir)
        listed_files = union_by_name(
            response_files.filter(col("feed").isin(*REPORT_FEEDS)),
            landing.list_workbooks(spark, self.workbooks_dir).withColumn(
                "feed", lit(_WORKBOOK_FEED)
            ),
        )
        logged_files = spark.read.schema(to_ddl(_FILE_VERSION_SCHEMA)).parquet(log_dir)
        with files.materialized(
            join_lookup(
                listed_files, logged_files, list(_FILE_VERSION_SCHEMA), "left_anti"
            )
        ) as new_files:
            if n_files := new_files.count():
                # Partition by tenant so that later batches don't recompute the same tenant's days.
                batches = new_files.repartition(
                    -(-n_files // FILES_PER_BATCH), "tenant"
                )
                writer = batches.write.option("maxRecordsPerFile", FILES_PER_BATCH)
                writer.parquet(log_dir, mode="append")
        return log_dir

    def _by_day(self, name: str) -> Table:
        layout = {"partition_by": ["load_date"], "sort_by": ["feed", "tenant"]}
        return self.output.table(name, key=["load_date", "file"], **layout)

    def _sheets(self) -> Table:
        return self.output.table("taken_costs", key=["file"])

    def _take_batch(self, arrivals: DataFrame, batch_id: int) -> None:
        if not get_report_table(self.output).has_taken(batch_id):
            with files.scratch_scope(arrivals.sparkSession):
                arrivals = files.materialize(
                    get_latest_records(arrivals, ["file"], ["modified"])
                )
                self._keep_contents(arrivals, batch_id)
                self._recompute(arrivals, batch_id)

    def _keep_contents(self, arrivals: DataFrame, batch_id: int) -> None:
        spark = arrivals.sparkSession
        is_workbook = col("feed") == _WORKBOOK_FEED

        def read_sheets() -> DataFrame:
            workbook_files = landing.read_workbooks(
                arrivals.filter(is_workbook), self.workbooks_dir
            )
            return files.materialize(
                workbooks.read_sheets(workbook_files, self.headers)
            )

        def validate_responses() -> DataFrame:
            bodies = read_bodies(arrivals.filter(~is_workbook), self.responses_dir)
            return payloads.validate_and_materialize(bodies)

        sheets, validated = run_concurrently(spark, read_sheets, validate_responses)
        verdicts = validated.select(*_ARRIVAL_SCHEMA, "verdict").distinct()
        invalid_responses = verdicts.filter(
            col("verdict").isin(*payloads.REJECTED_VERDICTS)
        )
        rejected = union_by_name(
            invalid_responses.selectExpr(
                "file", *DAY_KEY, "feed", "verdict AS problem"
            ),
            sheets.filter("problem IS NOT NULL").select("file", "tenant", "problem"),
        )
        run_concurrently(
            spark,
            lambda: self._by_day("taken_records").replace(
                report_records(validated), arrivals, batch_id
            ),
            lambda: self._by_day("taken_files").replace(verdicts, arrivals, batch_id),
            lambda: self._by_day("rejected_files").replace(
                rejected, arrivals, batch_id
            ),
            lambda: self._sheets().replace(
                sheets.filter("problem IS NULL"), arrivals, batch_id
            ),
        )

    def _recompute(self, arrivals: DataFrame, batch_id: int) -> None:
        """Recompute loaded days with new files, or all of a tenant's on a new catalog or workbook."""
        affected_tenants = arrivals.groupBy("tenant").agg(
            expr(f"any(feed IN ('catalog', '{_WORKBOOK_FEED}')) AS all_days"),
            collect_set("load_date").alias("dates"),
        )
        ingested_files = files.materialize(
            join_lookup(
                self._by_day("taken_files").read(), affected_tenants, ["tenant"]
            )
        )
        affected_files = ingested_files.filter(
            "all_days OR array_contains(dates, load_date)"
        )
        days = files.materialize(answered_days(affected_files, self.tenants))
        catalog_pages = ingested_files.filter("feed = 'catalog' AND verdict = 'ok'")
        latest_snapshots = catalog_pages.groupBy("tenant").agg(
            F.max("load_date").alias("load_date")
        )
        stored_records = self._by_day("taken_records").read()
        records = union_by_name(
            build_scan_filter(days)(stored_records.filter("feed != 'catalog'")),
            build_scan_filter(latest_snapshots)(
                stored_records.filter("feed = 'catalog'")
            ),
        )
        costs = compute_mean_costs(
            join_lookup(
                self._sheets().read(), affected_tenants, ["tenant"], "left_semi"
            )
        )
        inputs = inputs_from_records(
            files.materialize(records), days, costs, self.tenants
        )
        get_report_table(self.output).replace(
            build_profit_report(inputs), days, batch_id
        )


def watch_landing(
    spark: SparkSession,
    data_dir: str,
    responses_dir: str,
    workbooks_dir: str,
    output_dir: str | None = None,
    sku_header: str = workbooks.SKU_HEADER,
    cost_header: str = workbooks.COST_HEADER,
) -> DataFrame:
    """Update the stored profit report with all responses and workbooks in the landing area.

    After each batch, the report matches ``report_from_files`` over the files ingested so far. A day
    is reported only once its ledger has arrived, and late files are never dropped. A workbook or
    catalog page recomputes all days for its tenant. Only ``tenants`` is read from ``data_dir``.
    """
    output = OutputStore(spark, output_dir)
    tenants = read_table(spark, data_dir, "tenants")
    watcher = LandingWatcher(
        output, tenants, responses_dir, workbooks_dir, (sku_header, cost_header)
    )
    return cast_decimals_to_double(watcher.catch_up().read())
