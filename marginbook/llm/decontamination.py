"""Detect benchmark contamination in training documents.

Every sequence of ``window`` consecutive words in a benchmark item is a pattern; a shorter item is a
single pattern. Each task searches its documents for all patterns at once (see
:mod:`marginbook.llm.wu_manber`), so the search needs no shuffle. The benchmark's size is checked
first. If it is too large to broadcast, its patterns stay distributed and are matched with a join
(see :mod:`marginbook.llm.benchmark_join`).
"""

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    expr,
    octet_length,
    size,
    sort_array,
    struct,
    try_divide,
)

from marginbook.llm.benchmark_join import find_matches_by_join
from marginbook.llm.tasks import document_key, map_texts, broadcast_by_value
from marginbook.llm.words import SPLIT_ON_PUNCTUATION, Words, word_count
from marginbook.llm.wu_manber import WuManber, pattern_starts
from marginbook.operators.relational import join_lookup
from marginbook.sources.files import materialize

PART_BYTES = 8 << 20


class _BenchmarkIndex:
    """Item index with one searcher per pattern length, so short items don't limit all shifts."""

    def __init__(self, items: pa.Table, window: int):
        self.item_ids = items["item_id"].to_pylist()
        words = Words.split(items["text"].combine_chunks(), SPLIT_ON_PUNCTUATION)
        hashes = words.hashes()
        starts_by_length = pattern_starts(words, window)
        self.searchers = [
            WuManber(words, hashes, starts, length)
            for length, starts in starts_by_length
        ]

    def find(self, texts: pa.Array) -> pa.Array:
        """Return each text's word count, matched word positions and matched item ids."""
        words = Words.split(texts, SPLIT_ON_PUNCTUATION)
        hashes = words.hashes()
        items_by_text = defaultdict(set)
        is_hit = np.zeros(len(hashes), bool)
        for searcher in self.searchers:
            for start, item_indices in searcher.search(words, hashes):
                is_hit[start : start + searcher.length] = True
                items_by_text[words.text_of(start)] |= item_indices
        hits = np.flatnonzero(is_hit)
        positions = hits - words.bounds[words.text_of(hits)]
        ids = [
            {self.item_ids[item] for item in items_by_text[i]} - {None}
            for i in range(len(texts))
        ]
        columns = {
            "n_words": pa.array(words.counts),
            "hits": pa.ListArray.from_arrays(
                np.searchsorted(hits, words.bounds), positions
            ),
            "item_ids": pa.array(ids, pa.list_(pa.string())),
        }
        return pa.record_batch(columns).to_struct_array()


def _search_in_tasks(docs: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """Broadcast the items and return ``key, row, n_words, hits, item_ids`` for each document."""
    broadcast_index = broadcast_by_value(
        items.sparkSession, _BenchmarkIndex(items.toArrow(), window)
    )
    return_type = "struct<n_words long, hits array<long>, item_ids array<string>>"
    matches = map_texts(
        lambda texts: broadcast_index.value.find(texts), return_type, "text"
    )
    rows = docs.select(document_key(), struct("*"), matches).toDF("key", "row", "found")
    return rows.select("key", "row", "found.*")


def _search_benchmark(
    docs: DataFrame, benchmark: DataFrame, window: int, part_bytes: int
) -> DataFrame:
    """Like :func:`_search_in_tasks`, but fall back to a join for a large benchmark."""
    items = (
        benchmark.selectExpr("CAST(item_id AS string)", "text")
        .filter("text != ''")
        .distinct()
    )
    if (items.agg(F.sum(octet_length("text"))).first()[0] or 0) < part_bytes:
        return _search_in_tasks(docs, items, window)
    rows = docs.select(
        document_key(), struct("*"), word_count("text", SPLIT_ON_PUNCTUATION)
    )
    matches = materialize(find_matches_by_join(docs, items, window))
    rows = join_lookup(rows.toDF("key", "row", "n_words"), matches, ["key"], "left")
    return rows.withColumns(
        {name: coalesce(name, array()) for name in ("hits", "item_ids")}
    )


def _is_contaminated(min_share: float) -> Column:
    n_hit = size("hits")
    return (n_hit > 0) & (try_divide(n_hit, "n_words") >= min_share)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_share: float = 0.05,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Search documents (``doc_id, text``) for benchmark items (``item_id, text``).

    Returns ``doc_id``; ``n_words``; ``n_hit``, the number of words covered by any pattern match;
    their ``spans``, each with a zero-based ``first_word`` and ``last_word``; the matched
    ``item_ids`` as sorted strings; and ``contaminated``, which is true if there is a match and at
    least ``min_share`` of the words are covered. A benchmark smaller than ``part_bytes`` is
    broadcast; this threshold doesn't affect the result.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each
    input row produces one output row, even if its id is null or duplicated. Null and empty texts
    have no words, and long texts are not truncated. Item ids are deduplicated; an item with a null
    id still matches words but isn't listed. Empty ``docs`` gives no rows, and an empty benchmark
    gives no hits. Other columns are ignored.
    """
    rows = _search_benchmark(
        docs.select("doc_id", "text"), benchmark, window, part_bytes
    )
    span_starts = expr("filter(hits, (word, at) -> NOT get(hits, at - 1) <=> word - 1)")
    span_ends = expr("filter(hits, (word, at) -> NOT get(hits, at + 1) <=> word + 1)")
    return rows.withColumn("hits", sort_array("hits")).select(
        "row.doc_id",
        "n_words",
        size("hits").cast("long").alias("n_hit"),
        arrays_zip(span_starts.alias("first_word"), span_ends.alias("last_word")).alias(
            "spans"
        ),
        sort_array("item_ids").alias("item_ids"),
        _is_contaminated(min_share).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_share: float = 0.05,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, keeping all columns."""
    rows = _search_benchmark(docs, benchmark, window, part_bytes)
    return rows.filter(~_is_contaminated(min_share)).select("row.*")
