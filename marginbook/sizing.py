"""Spark tuning that keeps task and broadcast memory constant as the input grows.

Spark sizes both by compressed bytes. In memory, ledger lines take about 20x their Parquet size and
a list of tenant-days about 100x. With default settings, Spark would broadcast millions of days and
split a growing table into a fixed number of partitions until tasks spill.
"""

from collections.abc import Callable
from contextlib import AbstractContextManager
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from marginbook.schemas import TABLE_SCHEMAS
from marginbook.session import (
    INITIAL_PARTITIONS_KEY,
    default_settings,
    get_shuffle_partitions,
)
from marginbook.sources import files
from marginbook.sources.feeds import get_table_path

# Input bytes per initial shuffle partition. Adaptive execution coalesces small partitions.
INPUT_BYTES_PER_PARTITION = 4 << 20

_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16MB",
    "spark.sql.files.openCostInBytes": "1MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16MB",
    # Adaptive execution still broadcasts relations that runtime statistics show to be small.
    "spark.sql.sources.fileCompressionFactor": "100",
}


def tune_for_input_size(
    spark: SparkSession, *paths: str
) -> AbstractContextManager[None]:
    """Temporarily tune the session for the total size of ``paths``, keeping explicit settings."""
    n_bytes = sum(
        files.get_size_bytes(spark, path) for path in paths if files.exists(spark, path)
    )
    n_partitions = max(
        get_shuffle_partitions(spark), n_bytes // INPUT_BYTES_PER_PARTITION
    )
    return default_settings(
        spark, {**_SETTINGS, INITIAL_PARTITIONS_KEY: str(n_partitions)}
    )


def sized_to_input(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to apply :func:`tune_for_input_size` for its input tables until it returns."""

    @wraps(job)
    def wrapper(spark: SparkSession, data_dir: str, *args, **kwargs) -> DataFrame:
        with tune_for_input_size(
            spark, *(get_table_path(data_dir, name) for name in TABLE_SCHEMAS)
        ):
            return job(spark, data_dir, *args, **kwargs)

    return wrapper
