"""Connected components of per-tenant graphs of any size and diameter.

Nearly every tenant's graph is small enough to process in one task. Larger graphs are first
contracted using joins: each iteration merges every node into the node with the smallest hash among
itself and its neighbours. This removes a steady fraction of the nodes for any topology, long chains
included (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    min_by,
    when,
    xxhash64,
)

from marginbook.operators.relational import join_lookup, union_by_name
from marginbook.sources.files import materialize

# Pickle the UDF by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_LINKS_PER_TASK = 500_000


def _label_with_union_find(links: pa.Table) -> pa.Table:
    """Label the connected components of one tenant's graph using union-find."""
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parent
        return node

    for left, right in zip(links["left"].to_pylist(), links["right"].to_pylist()):
        parents[find_root(left)] = find_root(right)
    return pa.table(
        {
            "tenant": pa.repeat(links["tenant"][0], len(parents)),
            "node": pa.array(list(parents), pa.int64()),
            "label": pa.array([find_root(node) for node in parents], pa.int64()),
        }
    )


def _pick_representatives(links: DataFrame, seed: int) -> DataFrame:
    """Map each node to the representative it merges into in this iteration."""
    left_has_lower_hash = xxhash64("left", lit(seed)) < xxhash64("right", lit(seed))
    candidates = links.select(
        "tenant",
        explode(array("left", "right")).alias("node"),
        when(left_has_lower_hash, col("left")).otherwise(col("right")).alias("label"),
    )
    min_hash_label = min_by("label", xxhash64("label", lit(seed)))
    return candidates.groupBy("tenant", "node").agg(min_hash_label.alias("label"))


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the node IDs in ``column`` with their labels, leaving unlabeled nodes unchanged."""
    label_lookup = labels.selectExpr(
        "tenant", f"node AS {column}", "label AS new_label"
    )
    joined = join_lookup(df, label_lookup, ["tenant", column], "left")
    return joined.withColumn(column, coalesce("new_label", column)).drop("new_label")


def _contract_graph(links: DataFrame, labels: DataFrame) -> DataFrame:
    contracted = relabel(relabel(links, "left", labels), "right", labels).filter(
        "left != right"
    )
    sorted_endpoints = ["least(left, right) AS left", "greatest(left, right) AS right"]
    return contracted.selectExpr("tenant", *sorted_endpoints).distinct()


def label_connected_components(
    links: DataFrame, max_links: int = MAX_LINKS_PER_TASK
) -> DataFrame:
    """Convert links ``tenant, left, right`` to ``tenant, node, label``, one row per linked node.

    Nodes in the same component share a label, which is the ID of one of those nodes.
    """
    links = materialize(links)
    contractions = []
    schema = "tenant string, node bigint, label bigint"

    def find_oversized_tenants(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("tenant")
            .count()
            .filter(col("count") > max_links)
            .select("tenant")
        )

    def run_union_find(df: DataFrame) -> DataFrame:
        return materialize(
            df.groupBy("tenant").applyInArrow(_label_with_union_find, schema)
        )

    oversized_tenants = materialize(find_oversized_tenants(links))
    if oversized_tenants.isEmpty():
        return run_union_find(links)
    small_graph_labels = run_union_find(
        join_lookup(links, oversized_tenants, ["tenant"], "left_anti")
    )
    links = join_lookup(links, oversized_tenants, ["tenant"], "left_semi")
    while not find_oversized_tenants(links).isEmpty():
        contractions.append(
            materialize(_pick_representatives(links, seed=len(contractions)))
        )
        links = materialize(_contract_graph(links, contractions[-1]))
    labels = run_union_find(links)
    for representatives in reversed(contractions):
        labels = materialize(relabel(representatives, "label", labels))
    return union_by_name(small_graph_labels, labels)
