"""Connected components of a graph that is too large for a single machine.

Each pass computes the components of every batch of edges locally and contracts them to their roots.
Roots that share a node are connected in a much smaller graph for the next pass. A node with
millions of edges produces only one row per batch, so it never becomes a hot key. Roots are chosen
in a new random order in each pass, which shortens long chains by a roughly constant factor.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, struct

from marginbook.llm.words import mix64
from marginbook.sources.files import materialize


def find_roots(left: np.ndarray, right: np.ndarray, n_nodes: int) -> np.ndarray:
    """For each node from 0 to ``n_nodes - 1``, return the smallest node in its component."""
    roots = np.arange(n_nodes)
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots


def _label_local_components(
    seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        endpoints = np.concatenate(
            [batch["left"].to_numpy(), batch["right"].to_numpy()]
        )
        ranks, first_indices, local_ids = np.unique(
            mix64(endpoints.view(np.uint64) + np.uint64(seed)),
            return_index=True,
            return_inverse=True,
        )
        nodes = endpoints[first_indices]
        roots = find_roots(*local_ids.reshape(2, -1), len(ranks))
        yield pa.record_batch(
            {
                "node": nodes,
                "root": nodes[roots],
                "rank": (ranks[roots] >> 1).view(np.int64),
            }
        )


def label_components(edges: DataFrame) -> DataFrame:
    """Return ``node, label`` with one row for each node in the ``left, right`` edge list.

    Nodes in the same component share a label, which is the id of one of those nodes.
    """
    min_rank_root = F.min(struct("rank", "root")).over(Window.partitionBy("node"))[
        "root"
    ]
    # Roots depend on how edges are batched, so a retried task must see the same batches.
    edges, passes = materialize(edges), []
    while not passes or not edges.isEmpty():
        label_batches = partial(_label_local_components, len(passes))
        roots = edges.mapInArrow(label_batches, "node long, root long, rank long")
        passes.append(
            materialize(roots.select("node", "root", min_rank_root.alias("label")))
        )
        edges = (
            passes[-1]
            .filter("root != label")
            .selectExpr("root AS left", "label AS right")
        )

    labels, *later_passes = (
        pass_df.select("node", "label").distinct() for pass_df in passes
    )
    for merges in later_passes:
        labels = labels.join(merges.toDF("label", "merged"), "label", "left")
        labels = labels.select("node", coalesce("merged", "label").alias("label"))
    return labels
