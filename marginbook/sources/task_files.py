"""List, read, write and move files in parallel on the executors.

Spark's built-in sources list on one machine, skip empty files and can't read from an offset, and
its writers can't set file names. Every task here is idempotent, so it is safe to retry after an
executor failure. The ``file`` column is always a path relative to the base folder.
"""

import posixpath
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from marginbook.sources import files

# Pickle the task functions by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Estimated cost of opening a file, expressed as the equivalent number of bytes read.
FILE_COST_BYTES = 64 << 10
BYTES_PER_TASK = 32 << 20

_BATCH_BYTES = 1 << 20
_LISTING_SCHEMA = pa.schema(
    {"file": pa.string(), "size": pa.int64(), "modified": pa.int64()}
)

Batches = Iterator[pa.RecordBatch]
_TaskFunction = Callable[[fs.FileSystem, Batches], Batches]


def _open_filesystem(uri: str) -> fs.FileSystem:
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return fs.SubTreeFileSystem("/" + path.lstrip("/"), fs.LocalFileSystem())
    filesystem, path = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{path}"
    )
    return fs.SubTreeFileSystem(path, filesystem)


def map_partitions_in_folder(
    task: _TaskFunction, df: DataFrame, folder: str, schema: StructType | str
) -> DataFrame:
    """Map ``task`` over each partition's Arrow batches, with a filesystem rooted at ``folder``."""
    uri = files.address(df.sparkSession, folder)
    return df.mapInArrow(lambda batches: task(_open_filesystem(uri), batches), schema)


def foreach_partition_in_folder(
    task: Callable[[fs.FileSystem, Iterator[dict]], None], df: DataFrame, folder: str
) -> None:
    """Run ``task`` on each partition's rows, with a filesystem rooted at ``folder``.

    The folder is created if it doesn't exist.
    """

    def process_partition(filesystem: fs.FileSystem, batches: Batches) -> Batches:
        task(filesystem, (row for batch in batches for row in batch.to_pylist()))
        yield from ()

    files.make_folder(df.sparkSession, folder)
    map_partitions_in_folder(process_partition, df, folder, "done boolean").write.save(
        format="noop", mode="append"
    )


def open_files(
    filesystem: fs.FileSystem, batch: pa.RecordBatch
) -> Iterator[tuple[int, dict, pa.NativeFile]]:
    """Yield each row's index, values and open ``file``, skipping files that no longer exist."""
    for index, row in enumerate(batch.to_pylist()):
        try:
            source = filesystem.open_input_file(row["file"])
        except FileNotFoundError:
            continue
        with source:
            yield index, row, source


def inspect_files(
    df: DataFrame,
    folder: str,
    inspect_fn: Callable[[pa.NativeFile, dict], dict],
    added_schema: pa.Schema,
) -> DataFrame:
    """Call ``inspect_fn`` on each row's open ``file`` and append the columns it returns."""

    def inspect_partition(filesystem: fs.FileSystem, batches: Batches) -> Batches:
        def append_columns(
            batch: pa.RecordBatch, results: dict[int, dict]
        ) -> pa.RecordBatch:
            added = pa.RecordBatch.from_pylist(list(results.values()), added_schema)
            original = batch.take(pa.array(results.keys(), pa.int64()))
            return pa.record_batch(
                original.columns + added.columns,
                original.schema.names + added_schema.names,
            )

        for batch in batches:
            results, n_bytes = {}, 0
            for index, row, source in open_files(filesystem, batch):
                results[index] = values = inspect_fn(source, row)
                n_bytes += sum(
                    len(value) for value in values.values() if isinstance(value, bytes)
                )
                if n_bytes >= _BATCH_BYTES:
                    yield append_columns(batch, results)
                    results, n_bytes = {}, 0
            yield append_columns(batch, results)

    return map_partitions_in_folder(
        inspect_partition,
        df,
        folder,
        StructType([*df.schema, *from_arrow_schema(added_schema)]),
    )


def _make_listing_task(recursive: bool) -> _TaskFunction:
    """Build a task that expands each folder (a row with a null ``size``) into its entries."""

    def expand_folders(filesystem: fs.FileSystem, batches: Batches) -> Batches:
        for batch in batches:
            yield batch.filter(batch["size"].is_valid()).cast(_LISTING_SCHEMA)
            for subfolder in batch["file"].filter(batch["size"].is_null()).to_pylist():
                selector = fs.FileSelector(
                    subfolder, allow_not_found=True, recursive=recursive
                )
                entries = [
                    (info.path, info.size, info.mtime_ns)
                    for info in filesystem.get_file_info(selector)
                ]
                for start in range(0, len(entries), 10_000):
                    yield pa.record_batch(
                        list(zip(*entries[start : start + 10_000])), _LISTING_SCHEMA
                    )

    return expand_folders


def list_files(
    spark: SparkSession,
    folder: str,
    roots: Sequence[str] | None = None,
    levels: int = 1,
) -> DataFrame:
    """Recursively list a folder's files as ``file``, ``size`` and ``modified`` (in nanoseconds).

    If ``roots`` is given, only those subfolders are listed, and missing ones are ignored. The
    subfolders at each of the first ``levels`` depths are repartitioned across tasks. Empty files
    are included; paths with a segment that starts with ``.`` or ``_`` are excluded.
    """
    if roots is None and not files.exists(spark, folder):
        raise FileNotFoundError(folder)
    roots = list(roots or [""])
    parallelism = spark.sparkContext.defaultParallelism
    root_path = lit(roots)[col("id").cast("int")].alias("file")
    null_columns = (
        lit(None).cast("bigint").alias(name) for name in ("size", "modified")
    )
    entries = spark.range(0, len(roots), 1, min(len(roots), parallelism)).select(
        root_path, *null_columns
    )
    for level in range(levels + 1):
        partitioned = entries.repartition(parallelism, "file") if level else entries
        entries = map_partitions_in_folder(
            _make_listing_task(level == levels),
            partitioned,
            folder,
            from_arrow_schema(_LISTING_SCHEMA),
        )
        entries = entries.filter(~col("file").rlike("(^|/)[._]"))
    return entries.filter("size IS NOT NULL")


def repartition_by_size(
    ranges: DataFrame, size_expr: str = "stop - start"
) -> DataFrame:
    """Repartition materialized byte ranges, deriving the partition count from their total size."""
    (total_bytes,) = ranges.agg(
        expr(f"coalesce(sum({size_expr} + {FILE_COST_BYTES}), 0)")
    ).first()
    parallelism = ranges.sparkSession.sparkContext.defaultParallelism
    return ranges.repartition(
        max(
            min(parallelism, total_bytes // _BATCH_BYTES),
            total_bytes // BYTES_PER_TASK + 1,
        )
    )


def read_ranges(ranges: DataFrame, folder: str) -> DataFrame:
    """Read the byte range ``[start, stop)`` of each ``file`` into a ``content`` column."""

    def read_range(source: pa.NativeFile, row: dict) -> dict:
        start, stop = (min(row[bound], source.size()) for bound in ("start", "stop"))
        return {"content": source.read_at(stop - start, start)}

    return inspect_files(
        repartition_by_size(ranges),
        folder,
        read_range,
        pa.schema({"content": pa.binary()}),
    )


def _write_file_atomically(
    filesystem: fs.FileSystem, path: str, contents: Iterable[bytes]
) -> None:
    """Write to a temporary file and rename it to ``path``. Do nothing if the file exists."""
    if filesystem.get_file_info(path).is_file:
        return
    parent = posixpath.dirname(path)
    filesystem.create_dir(parent)
    temp_path = f"{parent}/.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path) as stream:
        stream.writelines(contents)
    filesystem.move(temp_path, path)


def write_files(df: DataFrame, folder: str) -> None:
    """Write each row's binary ``content`` to ``<folder>/<name>``, skipping existing files."""

    def write_partition(filesystem: fs.FileSystem, rows: Iterator[dict]) -> None:
        for row in rows:
            _write_file_atomically(filesystem, row["name"], [row["content"]])

    foreach_partition_in_folder(write_partition, df.select("name", "content"), folder)


def write_lines(df: DataFrame, folder: str, order_by: Sequence[str]) -> None:
    """Like :func:`write_files`, but concatenate each file's rows, sorted by ``order_by``."""

    def write_partition(filesystem: fs.FileSystem, rows: Iterator[dict]) -> None:
        for name, lines in groupby(rows, itemgetter("name")):
            _write_file_atomically(filesystem, name, map(itemgetter("content"), lines))

    sorted_df = df.repartition("name").sortWithinPartitions("name", *order_by)
    foreach_partition_in_folder(
        write_partition, sorted_df.select("name", "content"), folder
    )


def _iter_file_chunks(
    batches: Batches, rows_per_file: int
) -> Iterator[tuple[str, int, bytes]]:
    """Yield the ``name``, file index and concatenated ``content`` of each run of adjacent rows."""
    current_name, n_rows = None, 0
    for batch in batches:
        runs, start = pc.run_end_encode(batch["name"]), 0
        contents = batch["content"].to_numpy(zero_copy_only=False)
        for name, run_end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
            if name != current_name:
                current_name, n_rows = name, 0
            while start < run_end:
                file_index, rows_in_file = divmod(n_rows, rows_per_file)
                stop = min(run_end, start + rows_per_file - rows_in_file)
                yield name, file_index, b"".join(contents[start:stop])
                n_rows, start = n_rows + stop - start, stop


def write_parts(
    df: DataFrame, folder: str, header: bytes, rows_per_file: int, suffix: str
) -> None:
    """Write ``content`` to part files in row order. Each partition must be grouped by ``name``.

    Files are named ``<folder>/<name>/part-<partition>-<index><suffix>`` and start with ``header``.
    This avoids Spark's built-in writer, which is slow to start each folder and moves them all
    sequentially on commit.
    """

    def write_partition(filesystem: fs.FileSystem, batches: Batches) -> Batches:
        partition_id = TaskContext.get().partitionId()
        for (name, file_index), chunks in groupby(
            _iter_file_chunks(batches, rows_per_file), itemgetter(0, 1)
        ):
            contents = chain([header], map(itemgetter(2), chunks))
            _write_file_atomically(
                filesystem,
                f"{name}/part-{partition_id:06d}-{file_index:04d}{suffix}",
                contents,
            )
        yield from ()

    files.make_folder(df.sparkSession, folder)
    result = map_partitions_in_folder(
        write_partition, df.select("name", "content"), folder, "done boolean"
    )
    result.write.save(format="noop", mode="append")


def publish_files(df: DataFrame, folder: str) -> None:
    """Move the files in each ``<folder>/<staging>/<name>`` to ``<folder>/<name>``.

    The row's ``prefix`` is prepended to each file name.
    """

    def publish_partition(filesystem: fs.FileSystem, rows: Iterator[dict]) -> None:
        for row in rows:
            filesystem.create_dir(row["name"])
            staging_selector = fs.FileSelector(
                f"{row['staging']}/{row['name']}", allow_not_found=True
            )
            for info in filesystem.get_file_info(staging_selector):
                if not info.base_name.startswith("."):
                    filesystem.move(
                        info.path, f"{row['name']}/{row['prefix']}{info.base_name}"
                    )

    foreach_partition_in_folder(
        publish_partition, df.select("staging", "name", "prefix"), folder
    )
