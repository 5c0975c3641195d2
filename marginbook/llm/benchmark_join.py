"""Wu-Manber search for a benchmark that is too large to broadcast.

Only the shift tables are broadcast, and their size is bounded. The candidate windows they produce
are joined to the pattern buckets by hash, and those that match a bucket are then verified word for
word. The documents are therefore read twice, regardless of benchmark size. An undersized shift
table skips fewer windows but never misses a match.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    explode,
    expr,
    flatten,
    inline,
    struct,
)

from marginbook.llm.tasks import document_key, iter_text_chunks, broadcast_by_value
from marginbook.llm.words import SPLIT_ON_PUNCTUATION, Words, split_words
from marginbook.llm.wu_manber import ShiftTable, pattern_starts
from marginbook.operators.relational import join_lookup
from marginbook.sources.files import materialize

# The combined size of all shift tables is at most about twice this many bytes.
MAX_SLOTS = 64 << 20

_CHUNK_SLOTS = 1 << 20
_Batches = Iterator[pa.RecordBatch]


def _map_word_batches(function: Callable[..., _Batches], batches: _Batches) -> _Batches:
    """Apply ``function`` to each chunk of the batches and its tokenized texts."""
    for batch in batches:
        for chunk in iter_text_chunks(batch["text"]):
            yield from function(
                batch[chunk], Words.split(batch["text"][chunk], SPLIT_ON_PUNCTUATION)
            )


def _emit_bucket_keys(window: int, _: pa.RecordBatch, words: Words) -> _Batches:
    hashes = words.hashes()
    for length, starts in pattern_starts(words, window):
        buckets = ShiftTable(length).bucket_keys(hashes, starts).view(np.int64)
        yield pa.record_batch(
            {"length": pa.repeat(length, len(starts)), "bucket": buckets}
        )


def _emit_shift_entries(
    window: int, sizes: dict[int, int], _: pa.RecordBatch, words: Words
) -> _Batches:
    hashes = words.hashes()
    for length, starts in pattern_starts(words, window):
        block_hashes, shifts = ShiftTable(length).entries(hashes, starts)
        slots = (block_hashes & (sizes[length] - 1)).view(np.int64)
        lengths = pa.repeat(length, len(slots))
        yield pa.record_batch({"length": lengths, "slot": slots, "shift": shifts})


def _build_shift_tables(
    items: DataFrame, buckets: DataFrame, window: int
) -> list[ShiftTable]:
    """Build one shift table per pattern length, computing its chunks on the executors."""
    bucket_counts = dict(buckets.groupBy("length").count().collect())
    slots_per_pattern = min(16, MAX_SLOTS / max(sum(bucket_counts.values()), 1))
    tables = {
        length: ShiftTable(length, int(n * slots_per_pattern))
        for length, n in bucket_counts.items()
    }
    sizes = {length: len(table.shifts) for length, table in tables.items()}

    def build_chunk(rows: pa.Table) -> pa.Table:
        shifts = np.full(_CHUNK_SLOTS, 255, np.uint8)
        slots = rows["slot"].to_numpy() % _CHUNK_SLOTS
        np.minimum.at(shifts, slots, rows["shift"].to_numpy().astype(np.uint8))
        return rows.select(["length", "start"])[:1].append_column(
            "shifts", [[shifts.tobytes()]]
        )

    emit_shifts = partial(
        _map_word_batches, partial(_emit_shift_entries, window, sizes)
    )
    entries = items.mapInArrow(
        emit_shifts, "length long, slot long, shift long"
    ).distinct()
    chunk_start = col("slot") - col("slot") % _CHUNK_SLOTS
    chunks = entries.withColumn("start", chunk_start).groupBy("length", "start")
    for row in chunks.applyInArrow(
        build_chunk, "length long, start long, shifts binary"
    ).collect():
        chunk = tables[row.length].shifts[row.start : row.start + _CHUNK_SLOTS]
        np.minimum(chunk, np.frombuffer(row.shifts, np.uint8, len(chunk)), out=chunk)
    return list(tables.values())


def _emit_candidate_matches(
    tables: Broadcast, rows: pa.RecordBatch, words: Words
) -> _Batches:
    hashes = words.hashes()
    for table in tables.value:
        candidate_starts = table.stops(words, hashes)
        text_indices = words.text_of(candidate_starts)
        columns = {
            "key": rows["key"].take(text_indices),
            "length": pa.repeat(table.length, len(candidate_starts)),
            "bucket": table.bucket_keys(hashes, candidate_starts).view(np.int64),
            "first": candidate_starts - words.bounds[text_indices],
        }
        yield pa.record_batch(columns)


def find_matches_by_join(docs: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """Return ``key``, ``hits`` and ``item_ids`` for each document that contains a pattern."""
    items = materialize(items)
    texts = docs.select(document_key().alias("key"), "text")
    emit_buckets = partial(_map_word_batches, partial(_emit_bucket_keys, window))
    buckets = materialize(
        items.mapInArrow(emit_buckets, "length long, bucket long").distinct()
    )
    tables = broadcast_by_value(
        docs.sparkSession, _build_shift_tables(items, buckets, window)
    )

    schema = f"key {texts.dtypes[0][1]}, length long, bucket long, first long"
    raw_candidates = texts.mapInArrow(
        partial(_map_word_batches, partial(_emit_candidate_matches, tables)), schema
    )
    bucket_matches = join_lookup(
        raw_candidates, buckets, ["length", "bucket"], "left_semi"
    ).groupBy("key")
    candidates = materialize(
        bucket_matches.agg(collect_set(struct("first", "length")).alias("windows"))
    )

    words = split_words("text", SPLIT_ON_PUNCTUATION).alias("words")
    phrase = expr(
        "array_join(slice(words, int(first) + 1, int(length)), ' ') AS phrase"
    )
    tokenized = items.select("item_id", words).selectExpr(
        "*", f"least(size(words), {window}) length"
    )
    item_windows = tokenized.withColumn(
        "first", explode(expr("sequence(0, size(words) - length)"))
    )
    patterns = item_windows.groupBy(phrase).agg(
        collect_set("item_id").alias("item_ids")
    )
    windows = texts.join(candidates, "key").select("key", words, "windows")
    windows = windows.select("key", "words", inline("windows"))
    windows = windows.select(
        "key", phrase, expr("sequence(first, first + length - 1) AS hits")
    )
    agg_exprs = (
        array_distinct(flatten(collect_set(name))).alias(name)
        for name in ("hits", "item_ids")
    )
    return join_lookup(windows, patterns, ["phrase"]).groupBy("key").agg(*agg_exprs)
