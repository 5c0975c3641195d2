"""Stupid-backoff language model scores, from count tables joined to the documents' n-grams.

A word's score is its relative frequency after the longest context it has been seen in, multiplied
by a fixed factor for each context word dropped (Brants et al., "Large language models in machine
translation", 2007). The model stays distributed throughout:

1. Documents are stored as blocks of hashed words.
2. Each block is exploded into its distinct n-grams, which are hash-partitioned into shards.
3. Each shard is aggregated into its part of the count table, which is joined back to those n-grams.
4. The counts are regrouped by block, and word scores are summed per document.

Each n-gram is shuffled once per block, regardless of its frequency. N-grams with the same block and
shard are packed into one row as arrays, which halves the shuffle size. Steps 2 and 3 process one
hash range per sweep and clean up their shuffle files, so only a subset of the n-grams is on disk at
any time.

When even one row per block would skew the shard of a frequent n-gram, blocks are salted into lanes.
Each lane is pre-aggregated and does a single count table lookup for all of its blocks.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from marginbook.functions.numbers import sum_or_zero
from marginbook.llm.tasks import iter_text_chunks, get_shuffle_partitions
from marginbook.llm.words import (
    SPLIT_ON_PUNCTUATION,
    Words,
    positions_within_runs,
    extend_hashes,
)
from marginbook.operators.relational import union_by_name
from marginbook.schemas import to_ddl
from marginbook.session import using_settings
from marginbook.sources.files import materialize

BLOCK_BYTES = 4 << 20
WORDS_PER_SHARD = 600_000
BLOCKS_PER_LANE = 100_000

_BLOCK_SCHEMA = "doc_ids array<long>, lengths array<long>, vocabulary binary, words binary, n_words long"
_NGRAM_SCHEMA = "shard long, block long, grams array<long>, counts array<int>"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def _compress_int64(values: np.ndarray) -> bytes:
    """Compress 64-bit integers with zstd, after grouping their bytes by significance."""
    return zstandard.compress(values.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _decompress_int64(packed: pa.Scalar) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packed.as_py()), np.uint8).reshape(
        8, -1
    )
    return byte_planes.T.ravel().view(np.int64)


def _flat(list_column: pa.ChunkedArray) -> np.ndarray:
    return list_column.combine_chunks().flatten().to_numpy()


def _run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.diff(sorted_values, prepend=~sorted_values[:1]))


def _encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_text_chunks(batch["text"], BLOCK_BYTES):
            words = Words.split(batch["text"][chunk], SPLIT_ON_PUNCTUATION)
            encoded = pa.array(words.hashes()).dictionary_encode()
            block = {
                "doc_ids": pa.array(
                    [batch["doc_id"][chunk].to_pylist()], pa.list_(pa.int64())
                ),
                "lengths": [words.counts],
                "vocabulary": [_compress_int64(encoded.dictionary.to_numpy())],
                "words": [_compress_int64(encoded.indices.to_numpy().astype(np.int64))],
                "n_words": [len(encoded)],
            }
            yield pa.record_batch(block)


def _materialize_blocks(docs: DataFrame) -> DataFrame:
    blocks = docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        _encode_blocks, _BLOCK_SCHEMA
    )
    return materialize(blocks.withColumn("block", monotonically_increasing_id()))


def _iter_ngrams(
    block: pa.StructScalar, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the end positions and hashes of within-document n-grams, for n from 1 to ``order``."""
    words = _decompress_int64(block["vocabulary"])[
        _decompress_int64(block["words"])
    ].view(np.uint64)
    positions = positions_within_runs(block["lengths"].values.to_numpy())
    hashes = np.zeros_like(words)
    for context_length in range(order):
        hashes = extend_hashes(np.roll(hashes, 1), words)
        ends = np.flatnonzero(positions >= context_length)
        yield ends, hashes[ends].view(np.int64)


def _explode_ngrams(
    order: int, n_shards: int, wanted: range, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each block's distinct n-grams and their counts, one row per shard in ``wanted``."""

    def assign_shards(ngrams: np.ndarray) -> np.ndarray:
        return ((ngrams >> 32) + (1 << 31)) * n_shards >> 32

    for batch in batches:
        for block in batch.to_struct_array():
            ngrams = np.concatenate(
                [hashes for _, hashes in _iter_ngrams(block, order)]
            )
            shards = assign_shards(ngrams)
            ngrams = ngrams[(shards >= wanted.start) & (shards < wanted.stop)]
            ngrams, counts = np.unique(ngrams, return_counts=True)
            starts = _run_starts(assign_shards(ngrams))
            offsets = np.append(starts, len(ngrams))
            columns = {
                "shard": assign_shards(ngrams[starts]),
                "block": pa.repeat(block["block"], len(starts)),
                "grams": pa.ListArray.from_arrays(offsets, ngrams),
                "counts": pa.ListArray.from_arrays(offsets, counts.astype(np.int32)),
            }
            yield pa.record_batch(columns)


def _schema_with_counts(df: DataFrame, columns: list[str]) -> str:
    """Return the DDL schema of ``columns`` followed by a ``counts`` array column."""
    return to_ddl(dict(df.select(*columns).dtypes) | {"counts": "array<long>"})


def _build_count_table(
    ngrams_df: DataFrame, keys: list[str], min_count: int = 1
) -> DataFrame:
    """Group by ``keys`` and return each group's sorted n-grams with their total counts."""

    def sum_counts(rows: pa.Table) -> pa.Table:
        ngrams = _flat(rows["grams"])
        sort_order = np.argsort(ngrams)
        starts = _run_starts(ngrams[sort_order])
        totals = np.add.reduceat(
            _flat(rows["counts"])[sort_order], starts, dtype=np.int64
        )
        is_frequent = totals >= min_count
        sums = {
            "grams": [ngrams[sort_order[starts[is_frequent]]]],
            "counts": [totals[is_frequent]],
        }
        return pa.table({key: rows[key][:1] for key in keys} | sums)

    return ngrams_df.groupBy(*keys).applyInArrow(
        sum_counts, _schema_with_counts(ngrams_df, [*keys, "grams"])
    )


def _lookup_counts(
    query_df: DataFrame, count_table: DataFrame, keys: list[str], kept: list[str]
) -> DataFrame:
    """Return each row's ``kept`` columns and the counts of its n-grams (0 if not in the table)."""

    def lookup_group(rows: pa.Table, count_rows: pa.Table) -> pa.Table:
        ngrams = _flat(rows["grams"])
        vocab = _flat(count_rows["grams"])
        totals = _flat(count_rows["counts"])
        indices = np.searchsorted(vocab, ngrams)
        counts = np.where(
            np.append(vocab, 0)[indices] == ngrams, np.append(totals, 0)[indices], 0
        )
        count_lists = pa.ListArray.from_arrays(
            rows["grams"].combine_chunks().offsets, counts
        )
        return rows.select(kept).append_column("counts", count_lists)

    cogrouped = query_df.groupBy(*keys).cogroup(count_table.groupBy(*keys))
    return cogrouped.applyInArrow(lookup_group, _schema_with_counts(query_df, kept))


def _join_counts(
    query_df: DataFrame, corpus_df: DataFrame, min_count: int, n_lanes: int
) -> DataFrame:
    """For each block and shard of ``query_df``, return its n-grams' counts in ``corpus_df``."""
    keys = ["shard"]
    if n_lanes == 1:
        return _lookup_counts(
            query_df,
            _build_count_table(corpus_df, keys, min_count),
            keys,
            ["block", *keys],
        )
    salted_keys = [*keys, "lane"]
    salt = pmod(xxhash64("block"), lit(n_lanes))
    query_df = query_df.withColumn("lane", salt)
    corpus_df = corpus_df.withColumn("lane", salt)
    count_table = _build_count_table(
        _build_count_table(corpus_df, salted_keys), keys, min_count
    )
    lane_counts = _lookup_counts(
        _build_count_table(query_df, salted_keys),
        count_table,
        keys,
        [*salted_keys, "grams"],
    )
    return _lookup_counts(query_df, lane_counts, salted_keys, ["block", *keys])


def _collect_block_counts(shard_counts: DataFrame) -> DataFrame:
    """Pack each block's counts from all shards into one row, in hash order."""

    def concat_counts(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("shard")
        totals = pa.array([_compress_int64(_flat(rows["counts"]))])
        return rows.select(["block", "shard"])[:1].append_column("totals", totals)

    return shard_counts.groupBy("block").applyInArrow(
        concat_counts, "block long, shard long, totals binary"
    )


def _count_blocks_and_words(blocks: DataFrame) -> tuple[int, int]:
    """Return the number of blocks and the total number of words."""
    return tuple(blocks.agg(count("*"), sum_or_zero("n_words")).first())


def _score_block(
    block: pa.StructScalar,
    totals: np.ndarray,
    order: int,
    backoff: float,
    size: int,
    leave_one_out: bool,
) -> pa.Table:
    """Sum word scores per document. Set ``leave_one_out`` if the counts include these documents."""
    lengths = block["lengths"].values.to_numpy()
    doc_indices = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    vocab = np.sort(
        np.concatenate([hashes for _, hashes in _iter_ngrams(block, order)])
    )
    vocab = vocab[_run_starts(vocab)]
    context_counts = np.maximum(size - leave_one_out * lengths, 1)[doc_indices]
    scores = 1 / context_counts
    for ends, hashes in _iter_ngrams(block, order):
        sort_order = np.argsort(hashes)
        ends = ends[sort_order]
        ngram_indices = np.searchsorted(vocab, hashes[sort_order])
        ngram_counts = totals[ngram_indices]
        if leave_one_out:
            ngram_doc_keys = ngram_indices * len(lengths) + doc_indices[ends]
            _, inverse, in_doc_counts = np.unique(
                ngram_doc_keys, return_inverse=True, return_counts=True
            )
            ngram_counts -= in_doc_counts[inverse]
        frequency = ngram_counts / np.maximum(context_counts[ends], 1)
        scores[ends] = np.where(ngram_counts > 0, frequency, backoff * scores[ends])
        context_counts[ends] = ngram_counts
        context_counts = np.roll(context_counts, 1)
    doc_scores = np.bincount(doc_indices, np.log10(scores), len(lengths)).astype(
        np.float64
    )
    return pa.table(
        {
            "doc_id": block["doc_ids"].values,
            "n_words": lengths,
            "log10_score": doc_scores,
        }
    )


def score_documents(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
    sweeps: int = 4,
) -> DataFrame:
    """Score ``doc_id, text`` rows and return ``doc_id, n_words, log10_score, perplexity``.

    Counts come from the ``text`` column of ``corpus``. Without a corpus, scoring is leave-one-out:
    each document is scored against all the others, so its own n-grams can't inflate its score. An
    unseen word backs off once more, from a count of one. ``sweeps`` trades run time for disk usage
    and doesn't affect the result.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each
    input row is a separate document and produces one output row, even if its id is null or
    duplicated. A null text or one without words scores 0 and has a null perplexity. Long texts are
    not truncated, empty input gives empty output, and other columns are ignored.
    """
    spark = docs.sparkSession
    leave_one_out = corpus is None
    blocks = _materialize_blocks(docs)
    corpus_blocks = (
        blocks
        if leave_one_out
        else _materialize_blocks(corpus.select(lit(0).alias("doc_id"), "text"))
    )
    n_blocks, n_words = _count_blocks_and_words(
        blocks if leave_one_out else union_by_name(blocks, corpus_blocks)
    )
    corpus_size = (
        n_words if leave_one_out else _count_blocks_and_words(corpus_blocks)[1]
    )
    shards_per_sweep = max(
        get_shuffle_partitions(spark), n_words // (WORDS_PER_SHARD * sweeps) + 1
    )
    n_lanes = n_blocks // BLOCKS_PER_LANE + 1

    sweep_counts = []
    for start in range(0, shards_per_sweep * sweeps, shards_per_sweep):
        explode = partial(
            _explode_ngrams,
            order,
            shards_per_sweep * sweeps,
            range(start, start + shards_per_sweep),
        )
        doc_ngrams = blocks.mapInArrow(explode, _NGRAM_SCHEMA)
        corpus_ngrams = (
            doc_ngrams
            if leave_one_out
            else corpus_blocks.mapInArrow(explode, _NGRAM_SCHEMA)
        )
        # With leave-one-out, prune n-grams that occur once: they can't affect any other document.
        counts = _join_counts(doc_ngrams, corpus_ngrams, 1 + leave_one_out, n_lanes)
        with using_settings(spark, _SHUFFLE_CLEANUP_CONF):
            sweep_counts.append(materialize(_collect_block_counts(counts)))

    def score_group(block_rows: pa.Table, counts: pa.Table) -> pa.Table:
        count_arrays = map(_decompress_int64, counts.sort_by("shard")["totals"])
        totals = np.concatenate([np.empty(0, np.int64), *count_arrays])
        return _score_block(
            block_rows.to_struct_array()[0],
            totals,
            order,
            backoff,
            corpus_size,
            leave_one_out,
        )

    cogrouped = blocks.groupBy("block").cogroup(
        union_by_name(*sweep_counts).groupBy("block")
    )
    scores = cogrouped.applyInArrow(
        score_group, "doc_id long, n_words long, log10_score double"
    )
    return scores.withColumn(
        "perplexity", expr("pow(10, try_divide(-log10_score, n_words))")
    )
