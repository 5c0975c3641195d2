"""Running aggregates over groups that are too large for one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import desc_nulls_last, isnotnull, lit, spark_partition_id

from marginbook.operators.relational import union_by_name
from marginbook.sources.files import materialize


def aggregate_preceding_rows(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    agg_func: Callable[[str], Column],
    value_col: str,
    into: str,
) -> DataFrame:
    """Add the column ``into`` with the aggregate of ``value_col`` over each row's preceding rows.

    ``agg_func`` must be able to merge its own partial results, as ``F.sum``, ``F.min`` and ``F.max``
    can. The aggregate restarts for each group, and a group's first row gets null.

    A plain window would sort each group in a single task. Instead, the rows are range-partitioned
    into roughly equal partitions, so a large group spans many of them. Each partition then gets one
    carry-over row per group with the aggregate of the preceding partitions. Range boundaries are
    sampled, so the partitioned data is materialized to ensure that every later step and every
    retried task sees the same partitions.
    """
    preceding_frame = (Window.unboundedPreceding, -1)
    partitioned = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "slice", spark_partition_id()
        )
    )
    preceding_partitions = (
        Window.partitionBy(*group_by).orderBy("slice").rowsBetween(*preceding_frame)
    )
    carry_over_rows = (
        partitioned.groupBy(*group_by, "slice")
        .agg(agg_func(value_col).alias(value_col))
        .withColumns(
            {
                value_col: agg_func(value_col).over(preceding_partitions),
                "carried": lit(True),
            }
        )
        .filter(isnotnull(value_col))
    )
    partition_window = Window.partitionBy(*group_by, "slice").orderBy(
        desc_nulls_last("carried"), *order_by
    )
    return (
        union_by_name(partitioned, carry_over_rows)
        .withColumn(
            into,
            agg_func(value_col).over(partition_window.rowsBetween(*preceding_frame)),
        )
        .filter("carried IS NULL")
        .drop("slice", "carried")
    )
