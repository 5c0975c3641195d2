"""Join, union and deduplication helpers that handle null keys and data skew."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, expr, row_number


def create_empty_df(spark: SparkSession, columns: dict[str, str]) -> DataFrame:
    """Create an empty DataFrame with the given column names and types."""
    null_exprs = (
        f"CAST(NULL AS {data_type}) AS `{name}`" for name, data_type in columns.items()
    )
    return spark.range(0).selectExpr(*null_exprs)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls.

    A union followed by a group-by replaces a full outer join of aggregates with a single shuffle.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup table that has one row per key, using null-safe equality.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Spark broadcasts the lookup table
    only if it estimates it to be small enough. Otherwise the null-safe comparison forces a shuffle
    on both sides, even if the lookup table was just grouped by the same keys. Adaptive query
    execution needs those shuffles to split a skewed key across tasks.
    """
    key_aliases = {key: f"lookup_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def upsert_rows(
    target_df: DataFrame, updates_df: DataFrame, keys_df: DataFrame
) -> DataFrame:
    """Drop the rows of ``target_df`` that match a row of ``keys_df`` and append ``updates_df``."""
    return union_by_name(
        join_lookup(target_df, keys_df.distinct(), keys_df.columns, "left_anti"),
        updates_df,
    )


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_by`` values.

    Spark applies the limit within each task before the shuffle, so duplicates don't cause skew.
    """
    window = Window.partitionBy(*keys).orderBy(*(desc(name) for name in order_by))
    ranked = df.withColumn("recency", row_number().over(window))
    return ranked.filter("recency = 1").drop("recency")


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition before expensive parsing, but only if there are fewer partitions than cores."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if df.rdd.getNumPartitions() < n_cores else df
