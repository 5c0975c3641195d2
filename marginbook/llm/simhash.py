"""Near-duplicate detection with 64-bit SimHash fingerprints and pigeonhole blocking.

If fingerprints are split into ``b`` blocks, two that differ in at most ``k`` bits agree on at least
``b - k`` whole blocks. Fingerprints are therefore bucketed by every combination of ``b - k``
blocks, and Hamming distances are verified only within those buckets (Manku, Jain and Das Sarma,
"Detecting near-duplicates for web crawling", 2007).

Fingerprints are deduplicated first. Oversized buckets are split recursively by applying the same
scheme to their unmasked bits, which keeps buckets small without missing any matching pair.
"""

import json
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    from_json,
    isnull,
    lit,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from marginbook.llm.components import find_roots, label_components
from marginbook.llm.tasks import document_key, map_texts
from marginbook.llm.words import positions_within_runs
from marginbook.operators.relational import (
    join_lookup,
    get_latest_records,
    union_by_name,
)
from marginbook.sources.files import materialize

SEED = 42
MATCHING_BLOCKS = 3
_SHINGLES_PER_CHUNK = 50_000


def _simhash(text: bytes, shingle_words: int) -> int:
    normalized = b" ".join(text.lower().split())
    if not normalized:
        return 0
    spaces = np.flatnonzero(np.frombuffer(normalized, np.uint8) == ord(" "))
    boundaries = np.concatenate([[-1], spaces, [len(normalized)]])
    width = min(shingle_words, len(boundaries) - 1)
    starts = boundaries[:-width] + 1
    ends = boundaries[width:]
    bit_counts = np.zeros(64, np.int64)
    for offset in range(0, len(starts), _SHINGLES_PER_CHUNK):
        chunk = slice(offset, offset + _SHINGLES_PER_CHUNK)
        spans = zip(starts[chunk].tolist(), ends[chunk].tolist())
        hashes = np.array(
            [xxh64_intdigest(normalized[start:end], SEED) for start, end in spans],
            ">u8",
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(starts)).tobytes(), signed=True
    )


def simhash_fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the SimHash fingerprint of a text column as a signed long.

    A bit is set if it is set in over half of the XXH64 hashes of the text's word shingles. Words
    are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    ``shingle_words`` words is a single shingle; null text or text without words has fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        return pa.array([_simhash(text, shingle_words) for text in encoded], pa.int64())

    return map_texts(fingerprint_batch, "long", text)


def _refine_mask(mask: int, max_distance: int) -> list[int]:
    """Return finer masks such that near-duplicates matching on ``mask`` match on at least one."""
    free_bits = [1 << bit for bit in range(64) if not mask >> bit & 1]
    n_blocks = min(max_distance + MATCHING_BLOCKS, len(free_bits))
    blocks = [sum(free_bits[index::n_blocks]) for index in range(n_blocks)]
    block_masks = np.array(
        list(map(sum, combinations(blocks, n_blocks - max_distance))), np.uint64
    )
    return (block_masks.view(np.int64) | mask).tolist()


def _build_candidate_buckets(
    fingerprints: DataFrame, max_distance: int, max_bucket: int
) -> DataFrame:
    """Build buckets of 2 to ``max_bucket`` fingerprints that cover every near-duplicate pair."""
    entries, masks, bucket_dfs = (
        fingerprints.withColumn("mask", lit(0).cast("long")),
        [0],
        [],
    )
    while masks:
        refined = json.dumps({mask: _refine_mask(mask, max_distance) for mask in masks})
        refined = from_json(lit(refined), "map<string, array<long>>")[
            col("mask").cast("string")
        ]
        entries = entries.select("fingerprint", explode(refined).alias("mask"))
        entries = entries.withColumn("block", expr("fingerprint & mask"))
        bucket_sizes = entries.groupBy("mask", "block").count()
        oversized = materialize(
            bucket_sizes.filter(col("count") > max_bucket).drop("count")
        )
        within_limit = entries.join(oversized, ["mask", "block"], "left_anti").groupBy(
            "mask", "block"
        )
        bucket_dfs.append(
            within_limit.agg(collect_list("fingerprint").alias("members"))
        )
        entries = entries.join(oversized, ["mask", "block"], "left_semi").distinct()
        masks = [row.mask for row in oversized.select("mask").distinct().collect()]
    return union_by_name(*bucket_dfs).select("members").filter("size(members) > 1")


def _verify_buckets(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Check Hamming distances within each bucket and yield a spanning forest of the matches."""
    for batch in batches:
        members = batch["members"].flatten().to_numpy()
        sizes = batch["members"].value_lengths()
        fingerprints, node_ids = np.unique(members, return_inverse=True)
        positions = positions_within_runs(sizes.to_numpy())
        roots = np.arange(len(fingerprints))
        indices = np.arange(len(members))
        for lag in range(1, positions.max(initial=0) + 1):
            indices = indices[positions[indices] >= lag]
            diff_bits = (members[indices] ^ members[indices - lag]).view(np.uint64)
            matches = indices[np.bitwise_count(diff_bits) <= max_distance]
            endpoints = roots[node_ids[matches]], roots[node_ids[matches - lag]]
            roots = find_roots(*endpoints, len(fingerprints))[roots]
        non_root = roots != np.arange(len(fingerprints))
        yield pa.record_batch(
            {"left": fingerprints[non_root], "right": fingerprints[roots[non_root]]}
        )


def label_fingerprints(
    df: DataFrame, max_distance: int = 2, max_bucket: int = 256
) -> DataFrame:
    """Add a connected-component ``label``, linking ``fingerprint`` values within ``max_distance``.

    ``max_bucket`` only controls when buckets are split further; the result is exact for any value.
    """
    if not 0 <= max_distance <= 6:
        raise ValueError("max_distance must be between 0 and 6 bits")
    fingerprints = df.select("fingerprint").distinct()
    buckets = _build_candidate_buckets(
        fingerprints, max_distance, max(max_bucket, 2**max_distance)
    )
    edges = buckets.mapInArrow(
        partial(_verify_buckets, max_distance), "left long, right long"
    )
    labels = label_components(edges).withColumnRenamed("node", "fingerprint")
    labelled = join_lookup(df, labels, ["fingerprint"], "left")
    return labelled.withColumn("label", coalesce("label", "fingerprint"))


def _label_documents(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprint_col = simhash_fingerprint("text", shingle_words).alias("fingerprint")
    keyed = materialize(docs.select(document_key().alias("key"), fingerprint_col))
    return label_fingerprints(keyed, max_distance)


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return the ``fingerprint`` and group ``component_id`` for each ``doc_id, text`` row.

    Fingerprints within ``max_distance`` bits are linked, and ``component_id`` is the smallest id in
    the connected component. Null texts and texts without words are linked like any other. Duplicate
    rows are preserved. A row with a null id can link other rows but never supplies the component
    id. Long texts are not truncated, empty input gives empty output, and other columns are ignored.
    """
    labelled = _label_documents(docs, shingle_words, max_distance)
    labelled = materialize(labelled.select("key.doc_id", "fingerprint", "label"))
    component_ids = labelled.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    return join_lookup(labelled, component_ids, ["label"]).drop("label")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from :func:`near_duplicate_groups`.

    The row with the smallest id is kept; null ids sort last, and content hashes break ties.
    """
    min_key = F.min(struct(isnull("key.doc_id"), "key"))["key"].alias("key")
    canonical_keys = (
        _label_documents(docs, shingle_words, max_distance)
        .groupBy("label")
        .agg(min_key)
    )
    keyed = docs.select(document_key().alias("key"), struct("*").alias("row"))
    metadata_json = to_json(col("row").withField("text", lit("")))
    deduplicated = get_latest_records(
        keyed.withColumn("others", xxhash64(metadata_json)), ["key"], ["others"]
    )
    return deduplicated.join(canonical_keys, "key", "left_semi").select("row.*")
