"""Streaming ingestion of saved responses."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from marginbook.functions.numbers import cast_decimals_to_double, sum_columns
from marginbook.operators.relational import union_by_name
from marginbook.schemas import DAY_KEY
from marginbook.session import run_concurrently
from marginbook.sources import files, payloads
from marginbook.sources.saved_responses import judge_saved, quarantined, receipts
from marginbook.sources.store import OutputStore
from marginbook.streaming.runner import catch_up, read_stream

# For each feed, the column whose sum can be reconciled against the marketplace's own figures.
CONTROL_COLUMNS = {
    "ledger": "ppvz_for_pay",
    "storage": "fee",
    "acceptance": "fee",
    "ad_charges": "upd_sum",
    "ad_stats": "spend",
}


def load_batch(tables: OutputStore, responses: DataFrame, batch: int) -> None:
    """Append a batch of responses to the feed, receipt and quarantine tables."""

    def append(table_name: str, df: DataFrame) -> None:
        tables.table(table_name, partition_by=["load_date"]).append(df, batch)

    with files.scratch_scope(responses.sparkSession):
        validated = judge_saved(responses)
        dfs_by_table = {
            feed: payloads.parse(validated, feed) for feed in payloads.FEED_FIELDS
        }
        dfs_by_table |= {
            "receipts": receipts(validated),
            "rejected": quarantined(validated, responses),
        }
        run_concurrently(
            validated.sparkSession,
            *(partial(append, *item) for item in dfs_by_table.items()),
        )


def compute_control_totals(tables: OutputStore) -> DataFrame:
    """Return payload counts, record counts and the loaded amount per tenant, day and feed."""
    feed_amounts = [
        tables.table(feed)
        .read()
        .selectExpr(*DAY_KEY, f"'{feed}' feed", f"{amount_column} control_total")
        for feed, amount_column in CONTROL_COLUMNS.items()
    ]
    combined = union_by_name(tables.table("receipts").read(), *feed_amounts)
    return combined.groupBy(*DAY_KEY, "feed").agg(
        count("payload_id").alias("n_payloads"),
        count_if(col("verdict") == "empty").alias("n_empty"),
        count_if(col("verdict").isin(*payloads.REJECTED_VERDICTS)).alias("n_rejected"),
        *sum_columns("n_records", "control_total"),
    )


def stream_payload_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse incoming responses into one table per feed and return daily control totals.

    The tables are stored under ``feeds``, along with ``receipts`` (every response's validation
    verdict) and ``rejected`` (invalid bodies). Very large bodies are parsed in parallel chunks.
    """
    output = OutputStore(spark, output_dir)
    tables = OutputStore(spark, output.path("feeds"))
    responses = read_stream(data_dir, output, "feed_payloads")
    catch_up(responses, output, "payload_ingest", partial(load_batch, tables))
    return cast_decimals_to_double(compute_control_totals(tables))
