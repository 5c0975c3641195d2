"""Versioned Parquet tables with atomic commits.

Overwriting partitions in place isn't atomic, can't empty a partition, and would need a folder per
account and day. Instead, each write goes to new folders and is committed by a marker file::

    <table>/rows/table_version=7/write=<id>/    data files, in a subfolder per partition
    <table>/keys/<id>/                          all keys recorded so far, if key tracking is on
    <table>/markers/7.json                      written last; lists every active folder

Readers need only the latest marker, and every row in its folders is current. Updates are
copy-on-write: folders containing a replaced key have their remaining rows rewritten along with the
new rows. A partition that reaches ``MAX_LAYERS`` folders is compacted the same way, so it never
exceeds that limit.

An interrupted write leaves the table unchanged. Files are never modified or deleted, so a DataFrame
is a snapshot of the table at the time it was read. Concurrent writers are not supported.
"""

import json
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Sequence
from contextlib import ExitStack, nullcontext
from dataclasses import asdict, dataclass, field, replace
from typing import Self
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, regexp_extract

from marginbook.operators.relational import join_lookup, create_empty_df, union_by_name
from marginbook.operators.schedule import filter_by_days
from marginbook.schemas import to_ddl
from marginbook.session import run_concurrently, tune_for_many_folders
from marginbook.sources import files

MAX_LAYERS = 4

_VERSION_COLUMN = "table_version"
_ORIGIN_SCHEMA = {_VERSION_COLUMN: "int", "write": "string"}


@dataclass(frozen=True)
class TableLayout:
    """Write options for a table. Each commit marker records them, so readers needn't supply them.

    Attributes:
        key: the columns used to match rows for replacement; need not be unique.
        partition_by: the partition columns, which enable partition pruning.
        sort_by: the sort order within files, so that filters on these columns skip most pages.
        sparse: non-null columns that are mostly 0. Zeros are stored as nulls, which are much
            cheaper to sort and write than wide decimals, and are restored on read.
        rows_per_file: the maximum number of rows per file.
        remembers_keys: whether to track the keys recorded by each write, for :meth:`Table.keys`.
        clustered: whether each input task already holds few partitions, so no shuffle is needed.
    """

    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    sparse: Sequence[str] = ()
    rows_per_file: int | None = None
    remembers_keys: bool = False
    clustered: bool = False

    def write(self, df: DataFrame, folder: str) -> None:
        """Write a DataFrame to a new folder using this layout."""
        if self.sparse:
            df = df.withColumns(
                {name: expr(f"nullif({name}, 0)") for name in self.sparse}
            )
        if self.partition_by and not self.clustered:
            # Rebalancing writes one file per small partition and splits large ones across tasks.
            df = df.hint("rebalance", *self.partition_by)
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        writer = df.write.partitionBy(*self.partition_by)
        if self.rows_per_file:
            writer = writer.option("maxRecordsPerFile", self.rows_per_file)
        with (
            tune_for_many_folders(df.sparkSession)
            if self.partition_by
            else nullcontext()
        ):
            writer.parquet(folder)


@dataclass
class _CommitMarker:
    """Table metadata as of one commit."""

    version: int
    batch: int | None
    columns: dict[str, str]
    layout: TableLayout
    rows: list[str] = field(default_factory=list)
    keys: list[str] = field(default_factory=list)

    @classmethod
    def parse(cls, text: str) -> Self:
        fields = json.loads(text)
        if fields.pop("has_outdated", False):
            raise ValueError(
                "Table lists replaced rows; compact it with the release that wrote it"
            )
        return cls(**{**fields, "layout": TableLayout(**fields["layout"])})


def _find_folders_to_compact(folders: list[str]) -> set[str]:
    """Return the folders of every partition that has reached ``MAX_LAYERS`` folders."""
    partition_by_folder = {
        folder: tuple(folder.split("/")[len(_ORIGIN_SCHEMA) :]) for folder in folders
    }
    folder_counts = Counter(partition_by_folder.values())
    return {
        folder
        for folder in folders
        if folder_counts[partition_by_folder[folder]] >= MAX_LAYERS
    }


@dataclass(frozen=True)
class Table:
    """A versioned Parquet table.

    Writes accept an optional, monotonically increasing ``batch`` ID that makes them idempotent.
    An already committed batch is skipped, so a restarted job can safely replay it.
    """

    spark: SparkSession
    path: str
    layout: TableLayout = TableLayout()

    def version(self) -> int:
        """Find the latest version by binary search. Return 0 if the table was never written."""

        def is_uncommitted(version: int) -> bool:
            return not files.exists(self.spark, self._marker_path(version))

        upper_bound = 1
        while not is_uncommitted(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, upper_bound // 2 + 1, key=is_uncommitted
            )
            - 1
        )

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return files.exists(self.spark, self._marker_path(1))

    def has_taken(self, batch: int) -> bool:
        """Return whether this batch, or a later one, has been committed."""
        last_batch = self._latest().batch if self.exists() else None
        return last_batch is not None and batch <= last_batch

    def latest_folder(self) -> str:
        """Return the path of the most recently written data folder."""
        return "/".join(
            [
                self.path,
                "rows",
                *self._latest().rows[-1].split("/")[: len(_ORIGIN_SCHEMA)],
            ]
        )

    def partitions(self) -> set[str]:
        """Return the folder names of non-empty partitions, such as ``load_date=2025-05-01``."""
        folders = self._latest().rows if self.exists() else []
        return {
            name
            for folder in folders
            for name in folder.split("/")[len(_ORIGIN_SCHEMA) :]
        }

    def read(self) -> DataFrame:
        """Read the latest snapshot of the table."""
        marker = self._latest()
        return self._rows(marker, marker.rows)

    def keys(self) -> DataFrame:
        """Return all tracked keys, including those with no rows, without scanning data files."""
        marker = self._latest()
        if not marker.layout.remembers_keys:
            raise ValueError(f"{self.path} doesn't remember its keys")
        return self._keys(marker).distinct()

    def create(self, df: DataFrame, keys: DataFrame | None = None) -> Self:
        """Create the table from ``df`` if it doesn't already exist."""
        return self if self.exists() else self._write("overwrite", df, keys, None)

    def overwrite(self, df: DataFrame, batch: int | None = None) -> Self:
        """Overwrite the entire table with ``df``."""
        return self._write("overwrite", df, None, batch)

    def append(
        self, df: DataFrame, batch: int | None = None, keys: DataFrame | None = None
    ) -> Self:
        """Append ``df`` and add any given ``keys`` to the tracked keys."""
        return self._write("append", df, keys, batch)

    def replace(
        self, df: DataFrame, keys: DataFrame | None = None, batch: int | None = None
    ) -> Self:
        """Upsert ``df``, replacing all existing rows with matching keys.

        Pass ``keys`` to specify the replaced keys explicitly, including those with no new rows.
        """
        if not self.layout.key:
            raise ValueError(f"{self.path} has no key to replace rows by")
        return self._write("replace", df, keys, batch)

    def compact(self) -> Self:
        """Rewrite the current rows as one version, so that each partition has one folder."""
        layout = replace(self._latest().layout, clustered=False)
        keys = self.keys() if layout.remembers_keys else None
        Table(self.spark, self.path, layout)._write(
            "overwrite", self.read(), keys, None
        )
        return self

    def _marker_path(self, version: int) -> str:
        return f"{self.path}/markers/{version}.json"

    def _latest(self) -> _CommitMarker:
        if not (version := self.version()):
            raise FileNotFoundError(f"No table has been written at {self.path}")
        return _CommitMarker.parse(
            files.read_text(self.spark, self._marker_path(version))
        )

    def _scan(
        self, subfolder: str, folders: list[str], schema: dict[str, str]
    ) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(to_ddl(schema)).option(
            "basePath", f"{self.path}/{subfolder}"
        )
        with tune_for_many_folders(self.spark):
            return reader.parquet(
                *(f"{self.path}/{subfolder}/{folder}" for folder in folders)
            )

    def _keys(self, marker: _CommitMarker) -> DataFrame:
        key_schema = {name: marker.columns[name] for name in marker.layout.key}
        return self._scan("keys", marker.keys, key_schema)

    def _rows(self, marker: _CommitMarker, folders: list[str]) -> DataFrame:
        df = self._scan("rows", folders, marker.columns | _ORIGIN_SCHEMA)
        layout = marker.layout
        # Use "if" rather than coalesce so that Spark folds a later cast into the constant branch.
        zero_fill_exprs = {
            name: f"if({name} IS NULL, 0, {name}) AS {name}" for name in layout.sparse
        }
        return df.selectExpr(
            *(zero_fill_exprs.get(name, name) for name in marker.columns)
        )

    def _store_rows(self, df: DataFrame, version: int) -> list[str]:
        """Write ``df`` and return the new folders: one per partition, or one if unpartitioned."""
        folder = f"{_VERSION_COLUMN}={version}/write={uuid.uuid4().hex}"
        self.layout.write(df, f"{self.path}/rows/{folder}")
        if not self.layout.partition_by:
            return [folder]
        names = files.list_names(self.spark, f"{self.path}/rows/{folder}")
        return [f"{folder}/{name}" for name in sorted(names) if "=" in name]

    def _store_keys(self, marker: _CommitMarker, keys: DataFrame | None) -> list[str]:
        """Merge ``keys`` into the tracked keys and return the folders holding the full set."""
        if keys is None or not self.layout.remembers_keys:
            return marker.keys
        folder = uuid.uuid4().hex
        all_keys = union_by_name(keys.select(*self.layout.key), self._keys(marker))
        all_keys.distinct().write.parquet(f"{self.path}/keys/{folder}")
        return [folder]

    def _folders_with(self, marker: _CommitMarker, keys: DataFrame) -> set[str]:
        """Return the folders containing rows that match ``keys``. Scans only the key columns."""
        key_columns = list(self.layout.key)
        partition_columns = list(self.layout.partition_by[:1])
        df = self._scan("rows", marker.rows, marker.columns | _ORIGIN_SCHEMA)
        folder_pattern = rf".*/({_VERSION_COLUMN}=\d+/write=\w+(?:/[^/]+)?)/"
        df = df.select(*key_columns, col("_metadata.file_path").alias("stored_in"))
        if partition_columns and partition_columns[0] in key_columns:
            # Cast to string because some dates don't round-trip through Python.
            partition = col(*partition_columns).cast("string")
            affected_partitions = [
                value for (value,) in keys.select(partition).distinct().collect()
            ]
            df = df.filter(partition.isin(affected_partitions) | partition.isNull())
        matched_files = (
            join_lookup(df, keys, key_columns, "left_semi")
            .select("stored_in")
            .distinct()
        )
        folders = matched_files.select(
            regexp_extract("stored_in", folder_pattern, 1)
        ).distinct()
        return {unquote(folder) for (folder,) in folders.collect()}

    def _without(self, df: DataFrame, keys: DataFrame) -> DataFrame:
        return join_lookup(df, keys, self.layout.key, "left_anti")

    def _write(
        self, mode: str, df: DataFrame, keys: DataFrame | None, batch: int | None
    ) -> Self:
        if batch is not None and self.has_taken(batch):
            return self
        marker = _CommitMarker(1, batch, dict(df.dtypes), self.layout)
        if self.exists():
            previous = self._latest()
            marker.version, marker.batch = previous.version + 1, (
                previous.batch if batch is None else batch
            )
            if mode != "overwrite":
                if (marker.columns, list(self.layout.key)) != (
                    previous.columns,
                    previous.layout.key,
                ):
                    existing_schema = (
                        f"{previous.columns}, keyed by {previous.layout.key}"
                    )
                    raise ValueError(
                        f"{self.path} has other columns or another key: {existing_schema}"
                    )
                marker.rows, marker.keys = previous.rows, previous.keys

        with ExitStack() as stack:
            folders_to_rewrite = _find_folders_to_compact(marker.rows)
            if is_upsert := mode == "replace" and bool(marker.rows):
                if keys is None:
                    keys = df = stack.enter_context(files.materialized(df))
                distinct_keys = keys.select(*self.layout.key).distinct()
                keys = stack.enter_context(files.materialized(distinct_keys))
                folders_to_rewrite |= self._folders_with(marker, keys)
            if folders_to_rewrite:
                retained_df = self._rows(marker, sorted(folders_to_rewrite))
                if is_upsert:
                    retained_df = self._without(retained_df, keys)
                df = union_by_name(df, retained_df)
            new_folders, marker.keys = run_concurrently(
                df.sparkSession,
                lambda: self._store_rows(df, marker.version),
                lambda: self._store_keys(marker, keys),
            )
        marker.rows = [
            folder for folder in marker.rows if folder not in folders_to_rewrite
        ] + new_folders
        files.create_text(
            self.spark, self._marker_path(marker.version), json.dumps(asdict(marker))
        )
        return self


class DailyTable(Table):
    """A table keyed by account-day. Rows retained during an upsert stay clustered by date."""

    def _without(self, df: DataFrame, keys: DataFrame) -> DataFrame:
        return filter_by_days(df, keys, "left_anti")


class OutputStore:
    """The output folder for a job's tables and files.

    Defaults to a scratch folder that lasts only as long as the Spark application.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or files.create_scratch_folder(spark)

    def path(self, name: str) -> str:
        """Return the path of the named table or subfolder."""
        return f"{self.folder}/{name}"

    def next_folder(self, name: str) -> str:
        """Return the next numbered folder under ``name``, to avoid overwriting earlier results."""
        used_numbers = [
            int(n)
            for n in files.list_names(self.spark, self.path(name))
            if n.isdecimal()
        ]
        return self.path(f"{name}/{max(used_numbers, default=0) + 1:06d}")

    def table(self, name: str, **layout) -> Table:
        """Return the named table. To write to it, pass its :class:`TableLayout` attributes."""
        return Table(self.spark, self.path(name), TableLayout(**layout))
