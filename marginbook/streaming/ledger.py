"""Streaming aggregation and deduplication of the settlement ledger."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, max_by, struct

from marginbook.functions.numbers import cast_decimals_to_double, sum_columns
from marginbook.operators.ledger import add_line_measures
from marginbook.operators.relational import union_by_name
from marginbook.schemas import DAY_KEY
from marginbook.session import run_concurrently
from marginbook.sizing import sized_to_input
from marginbook.sources.files import materialized
from marginbook.sources.id_ranges import in_ranges_of, line_table, with_id_range
from marginbook.sources.store import OutputStore, Table
from marginbook.streaming.runner import (
    catch_up,
    upsert_streaming_aggregate,
    read_stream,
)

_VERSION_KEY = ["rrd_id", "landed_at"]
_DETAIL_COLUMNS = [
    "nm_id",
    "supplier_oper_name",
    "quantity",
    "ppvz_for_pay",
    "delivery_rub",
]


def stream_ledger_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally aggregate each tenant's daily sales, payables and fees from ledger lines.

    The ``ledger_totals`` table has one row per tenant and ``report_date``. Late lines are never
    dropped. Lines are not deduplicated, so a redelivered line is counted again.
    """
    output = OutputStore(spark, output_dir)
    key_columns = ["tenant", "report_date"]
    lines = add_line_measures(read_stream(data_dir, output, "ledger_lines"))
    daily_totals = lines.groupBy(*key_columns).agg(
        count("*").alias("n_lines"),
        *sum_columns(
            "sold_qty", "sales", "realized", "payable", "logistics", "penalties"
        ),
        F.max("landed_at").alias("last_landed_at"),
    )
    return cast_decimals_to_double(
        upsert_streaming_aggregate(
            daily_totals, output, "ledger_totals", key_columns, "report_date"
        )
    )


def get_latest_line_versions(lines: DataFrame) -> DataFrame:
    """Return the latest version of each line, with its version count and first arrival time."""
    versions = (
        lines.distinct()
        .groupBy("id_range", "rrd_id")
        .agg(
            max_by(struct(*DAY_KEY, "landed_at", *_DETAIL_COLUMNS), "landed_at").alias(
                "newest"
            ),
            F.min("landed_at").alias("first_landed_at"),
            count("*").alias("n_versions"),
        )
    )
    return versions.select("*", "newest.*").select(
        "rrd_id",
        *DAY_KEY,
        "landed_at",
        "first_landed_at",
        "n_versions",
        *_DETAIL_COLUMNS,
        "id_range",
    )


def merge_versions(latest: Table, history: Table, lines: DataFrame, batch: int) -> None:
    """Merge a batch with its lines' earlier versions, updating ``latest`` and ``history``."""
    lines = with_id_range(lines, latest, history)
    matching_history = (
        in_ranges_of(history.read(), lines) if history.exists() else lines.limit(0)
    )
    with materialized(matching_history.distinct()) as prior_versions:
        run_concurrently(
            lines.sparkSession,
            # Most lines are new. Marking only existing lines as replaced keeps reads cheap.
            lambda: latest.replace(
                get_latest_line_versions(union_by_name(lines, prior_versions)),
                prior_versions,
                batch,
            ),
            lambda: history.append(lines, batch),
        )


@sized_to_input
def stream_latest_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the ledger stream, keeping the latest version of each line.

    Corrections can arrive arbitrarily late, so the state is as large as the ledger. It is kept in
    two tables rather than in Spark's state store: the latest lines and the version history.
    """
    output = OutputStore(spark, output_dir)
    latest = line_table(output, "latest_lines")
    history = line_table(output, "line_versions")
    lines = read_stream(data_dir, output, "ledger_lines").select(
        *_VERSION_KEY, *DAY_KEY, *_DETAIL_COLUMNS
    )
    catch_up(lines, output, "latest_lines", partial(merge_versions, latest, history))
    return cast_decimals_to_double(latest.read().drop("id_range"))
