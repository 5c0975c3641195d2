"""Helpers for reading input tables as streams and running queries over all available data."""

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from marginbook.operators.relational import create_empty_df
from marginbook.session import run_concurrently, default_settings
from marginbook.sources import files
from marginbook.sources.feeds import declared_schema, read_table, get_table_path
from marginbook.sources.store import OutputStore, Table

# Target number of micro-batches for a backlog. More are used if batches would be too large.
BACKLOG_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000

_ROWS_PER_WRITER = 500_000

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
# Late data is never dropped, so no watermark evicts state. RocksDB keeps it on disk, off the heap.
_STATE_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
}


class SourceRewrittenError(RuntimeError):
    """Raised when a single-file source has changed since the stream first started."""


def _split_into_files(df: DataFrame, output: OutputStore, name: str) -> Table:
    """Write ``df`` so that each writer task produces one file per micro-batch."""
    n_rows = df.count()
    n_writers = 1 + n_rows // _ROWS_PER_WRITER
    rows_per_file = math.ceil(n_rows / (n_writers * BACKLOG_BATCHES))
    return output.table(name, rows_per_file=rows_per_file).create(
        df.coalesce(n_writers)
    )


def read_stream(data_dir: str, output: OutputStore, name: str) -> DataFrame:
    """Read an input table as a stream with its declared schema.

    A directory is streamed in place as new files arrive. A single file can't grow, so it is split
    once into the output's ``inbox`` and replayed from there. If it is rewritten later, its new rows
    can't be identified and :class:`SourceRewrittenError` is raised.
    """
    spark = output.spark
    source_path = get_table_path(data_dir, name)
    df = read_table(spark, data_dir, name)
    if files.is_file(spark, source_path):
        fingerprint = files.get_path_fingerprint(spark, source_path)
        if set(files.list_names(spark, output.path(f"inbox/{name}"))) - {fingerprint}:
            raise SourceRewrittenError(
                f"{source_path} has changed since this stream began. Land new rows as further files in "
                "a folder, or start over with another output folder."
            )
        inbox = _split_into_files(df, output, f"inbox/{name}/{fingerprint}")
        source_path = inbox.latest_folder()
        df = inbox.read()
    files_per_batch = min(
        math.ceil(files.count_files(df) / BACKLOG_BATCHES) or 1, MAX_FILES_PER_BATCH
    )
    reader = spark.readStream.schema(declared_schema(name))
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(source_path)


def read_streams(data_dir: str, output: OutputStore, *names: str) -> list[DataFrame]:
    """Open several input tables as streams concurrently."""
    tasks = (partial(read_stream, data_dir, output, name) for name in names)
    return run_concurrently(output.spark, *tasks)


def catch_up(
    stream: DataFrame,
    output: OutputStore,
    name: str,
    process_batch: Callable[[DataFrame, int], object],
) -> None:
    """Pass all available data to ``process_batch`` in micro-batches, then stop.

    Progress is checkpointed in ``checkpoints/<name>``. On restart, an unfinished batch is replayed
    with the same ID, so a table that already committed it can skip it. If no data has ever arrived,
    ``process_batch`` is called with an empty batch and ID -1 so that its tables are created.
    """
    query = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", output.path(f"checkpoints/{name}"))
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not files.list_names(output.spark, output.path(f"checkpoints/{name}/commits")):
        process_batch(create_empty_df(output.spark, dict(stream.dtypes)), -1)


def upsert_streaming_aggregate(
    totals: DataFrame,
    output: OutputStore,
    name: str,
    key_columns: list[str],
    time_column: str,
) -> DataFrame:
    """Upsert each batch's updated rows of a streaming aggregate and return the table's contents.

    The table is partitioned by ``day``, derived from the key column ``time_column``, so a batch
    rewrites only the partitions it affects.
    """
    spark = output.spark
    table = output.table(name, key=["day", *key_columns], partition_by=["day"])
    totals = totals.withColumn("day", col(time_column).cast("date"))

    def upsert(updates: DataFrame, batch_id: int) -> None:
        if table.has_taken(batch_id):
            # Already committed to the table, but Spark updates its state only if the batch is computed.
            updates.write.save(format="noop", mode="append")
        else:
            table.replace(updates, batch=batch_id)

    with default_settings(spark, _STATE_SETTINGS):
        catch_up(totals, output, name, upsert)
    return table.read().drop("day")
