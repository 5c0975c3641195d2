"""Audit the rows removed by each document filter, for every possible filter order.

Five filters have 32 subsets, so a 32-bit mask encodes which subsets a document passes. A positional
popcount over all masks gives the survivor count of every subset, and the result of any step in any
order is the difference between two of those counts. The corpus is therefore scanned only once, and
each batch of documents shuffles just 32 counts per group and label.
"""

import json
import math
from collections.abc import Iterator, Mapping, Sequence
from functools import partial, reduce
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    from_json,
    inline,
    length,
    lit,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    when,
)

from marginbook.operators.relational import join_lookup
from marginbook.sources.files import materialize

MAX_FILTERS = 5
N_SUBSETS = 1 << MAX_FILTERS


def survival_bitmask(fail_conditions: Sequence[Column]) -> Column:
    """Return a bitmask with bit ``s`` set if the row passes every filter in subset ``s``.

    Filter ``i`` is in subset ``s`` if bit ``i`` of ``s`` is set. Failing a filter clears the bits
    of all subsets that contain it.
    """

    def mask_excluding(index: int) -> int:
        return sum(
            1 << subset for subset in range(N_SUBSETS) if not subset >> index & 1
        )

    masks = (
        when(fails, mask_excluding(index)).otherwise(-1)
        for index, fails in enumerate(fail_conditions)
    )
    return reduce(lambda acc, mask: acc.bitwiseAND(mask), masks)


def positional_popcount(masks: np.ndarray) -> np.ndarray:
    """Count, for each bit position, how many of the unsigned 32-bit masks have that bit set.

    A carry-save adder reduces three masks to a sum of the same weight and a carry of twice that
    weight, across all positions at once. Only the one or two masks left at each weight are unpacked
    into bits (Klarqvist, Muła and Lemire, "Efficient computation of positional population counts
    using SIMD instructions", 2021).
    """
    counts = np.zeros(N_SUBSETS, np.int64)
    positions = np.arange(N_SUBSETS)
    weight = 1
    while len(masks):
        carries = [masks[:0]]
        while n_triples := len(masks) // 3:
            x, y, z = masks[: 3 * n_triples].reshape(3, n_triples)
            partial_sum = x ^ y
            carries.append((x & y) | (partial_sum & z))
            masks = np.concatenate([partial_sum ^ z, masks[3 * n_triples :]])
        counts += weight * (masks[:, None] >> positions & 1).sum(0)
        masks = np.concatenate(carries)
        weight = 2 * weight
    return counts


def _count_survivors(
    n_labels: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the subset survivor counts for each ``part`` in a batch, concatenated across labels."""
    for batch in filter(len, batches):
        groups = batch["part"].dictionary_encode(null_encoding="encode")
        group_ids, masks = groups.indices.to_numpy(), batch["word"].to_numpy().view(
            np.uint32
        )
        label_flags = (
            batch["labels"]
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(-1, n_labels)
        )
        counts = [
            np.concatenate(
                [
                    positional_popcount(masks[rows[has_label]])
                    for has_label in label_flags[rows].T
                ]
            )
            for rows in np.split(
                np.argsort(group_ids), np.bincount(group_ids).cumsum()[:-1]
            )
        ]
        yield pa.record_batch({"part": groups.dictionary, "counts": counts})


def count_subset_survivors(
    df: DataFrame,
    fail_conditions: Sequence[Column],
    group_col: Column | str,
    labels: Sequence[Column] = (),
) -> DataFrame:
    """Count the rows that pass each subset of the filters, grouped by ``group_col``.

    Returns ``part`` (the group key cast to string) and ``survivors``, an array of 32 counts over
    all rows followed by 32 for each label. Subsets are indexed as in :func:`survival_bitmask`.
    """
    if not 1 <= len(fail_conditions) <= MAX_FILTERS:
        raise ValueError(f"an audit takes 1 to {MAX_FILTERS} filters")
    label_flags = array(lit(True), *(label.eqNullSafe(True) for label in labels))
    masks = df.select(group_col, survival_bitmask(fail_conditions), label_flags).toDF(
        "part", "word", "labels"
    )
    batch_counts = masks.withColumn("part", col("part").cast("string")).mapInArrow(
        partial(_count_survivors, len(labels) + 1), "part string, counts array<long>"
    )
    grouped = batch_counts.select("part", posexplode("counts")).groupBy("part", "pos")
    ordered_counts = sort_array(collect_list(struct("pos", "n")))["n"]
    return (
        grouped.agg(F.sum("col").alias("n"))
        .groupBy("part")
        .agg(ordered_counts.alias("survivors"))
    )


def _permutation_steps(filter_names: Sequence[str]) -> Column:
    """Return an array column with one struct per step of every filter permutation.

    ``index`` identifies the step's filter, and ``before`` is the subset of filters already applied.
    """
    steps = [
        {
            "filter_order": [filter_names[index] for index in order],
            "step": n_applied + 1,
            "index": order[n_applied],
            "before": sum(1 << index for index in order[:n_applied]),
        }
        for order in permutations(range(len(filter_names)))
        for n_applied in range(len(filter_names))
    ]
    schema = (
        "array<struct<filter_order array<string>, step int, index int, before int>>"
    )
    return from_json(lit(json.dumps(steps)), schema)


def _removed_in_all_orders(filter_index: int, n_filters: int) -> str:
    """Build a SQL expression for the rows a filter removes, summed over all filter orders.

    Each subset of the other filters is weighted by the number of orders in which exactly that
    subset precedes this filter.
    """
    terms = []
    for before in range(1 << n_filters):
        if not before >> filter_index & 1:
            n_before = before.bit_count()
            after = before | 1 << filter_index
            n_orders = math.factorial(n_before) * math.factorial(
                n_filters - 1 - n_before
            )
            terms.append(f"{n_orders} * (survivors[{before}] - survivors[{after}])")
    return " + ".join(terms)


def audit_filter_orders(
    df: DataFrame,
    fail_conditions: Mapping[str, Column],
    group_col: Column | str,
    labels: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute removal statistics for every step of every filter order, grouped by ``group_col``.

    ``fail_conditions`` maps up to five filter names to the condition under which each removes a
    row. The result has one row per ``part`` (the group key), ``filter_order`` and ``step``
    (1-based), with the name of that step's ``filter`` and these counts:

    - ``kept``: rows remaining after the step.
    - ``removed``: rows removed by the step.
    - ``redundant``: rows that fail the filter but were removed by an earlier step.
    - ``unique_fails``: rows that fail this filter and no other.
    - ``<label>_lost``: rows removed by the step that meet the label's condition.
    - ``shapley``: the filter's removals summed over all orders, which equals its Shapley value
      times the number of orders.

    Null conditions are treated as false, and null group keys form their own group. Duplicate rows
    are counted separately, empty input gives empty output, and only referenced columns are read.
    """
    names, labels = list(fail_conditions), labels or {}
    survivors = count_subset_survivors(
        df, list(fail_conditions.values()), group_col, list(labels.values())
    )
    totals_sql = ", ".join(
        _removed_in_all_orders(index, len(names)) for index in range(len(names))
    )
    steps = survivors.withColumn("totals", F.expr(f"array({totals_sql})"))
    steps = steps.select("*", inline(_permutation_steps(names))).selectExpr(
        "*", "shiftleft(1, index) AS own"
    )

    def removed_after(subset: str) -> str:
        return f"(survivors[{subset}] - survivors[{subset} + own])"

    lost_exprs = (
        removed_after(f"{N_SUBSETS * label_index} + before")
        for label_index in range(1, len(labels) + 1)
    )
    return steps.selectExpr(
        "part",
        "filter_order",
        "step",
        "survivors[before + own] AS kept",
        f"{removed_after('before')} AS removed",
        f"{removed_after('0')} - {removed_after('before')} AS redundant",
        f"{removed_after(f'{(1 << len(names)) - 1} - own')} AS unique_fails",
        *(f"{expr} AS `{label}_lost`" for expr, label in zip(lost_exprs, labels)),
        "totals[index] AS shapley",
        "filter_order[step - 1] AS filter",
    )


def compute_quality_signals(docs: DataFrame, group_col: Column | str) -> DataFrame:
    """Compute the signals used by common quality filters for each ``doc_id, text`` row.

    Returns ``doc_id``, ``part`` (the value of ``group_col``), ``n_words`` and ``n_distinct_words``
    (split on ASCII whitespace, case-sensitive), ``n_chars``, ``n_capitals`` (A-Z), ``has_symbols``
    (any of ``#$%&*|``), and ``is_copy``, which is true if a smaller id anywhere in the table has
    the same text. Texts are compared by SHA-256 and never shuffled. The join key includes the id as
    well as the digest, so a large group of duplicates does not cause skew.

    Null texts are treated as empty, and long texts are not truncated. Each input row produces one
    output row. Rows with a null id or with the same id as the original are not flagged as
    duplicates. Other columns are ignored.
    """
    texts = (
        docs.select("doc_id", group_col, "text")
        .toDF("doc_id", "part", "text")
        .fillna("", "text")
    )
    words = regexp_extract_all("text", lit(r"[^\x20\x09-\x0D]+"), 0)
    signals = materialize(
        texts.withColumn("words", words).select(
            "doc_id",
            "part",
            size("words").cast("long").alias("n_words"),
            size(array_distinct("words")).cast("long").alias("n_distinct_words"),
            length("text").cast("long").alias("n_chars"),
            regexp_count("text", lit("[A-Z]")).cast("long").alias("n_capitals"),
            col("text").rlike("[#$%&*|]").alias("has_symbols"),
            unhex(sha2("text", 256)).alias("digest"),
        )
    )
    originals = signals.groupBy("digest").agg(
        F.expr("min(doc_id) doc_id"), F.expr("true original")
    )
    joined = join_lookup(signals, originals, ["digest", "doc_id"], "left")
    is_duplicate = F.expr("original IS NULL AND doc_id IS NOT NULL")
    return joined.withColumn("is_copy", is_duplicate).drop("digest", "original")
