"""Token alignment between two tokenizers, for cross-tokenizer distillation.

Texts are encoded and aligned without a shuffle (see :mod:`marginbook.llm.token_windows`). Links
are then counted by token id pair, with partial aggregation in each task before the shuffle, so
frequent pairs don't cause skew.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    broadcast,
    col,
    expr,
    inline_outer,
    monotonically_increasing_id,
    split,
    struct,
    substring_index,
    transform,
)

from marginbook.functions.numbers import sum_or_zero
from marginbook.llm.encoders import load_encoder
from marginbook.llm.tasks import iter_text_chunks, broadcast_by_value
from marginbook.llm.token_windows import WindowAligner
from marginbook.sources.files import materialize

# Use a broadcast join instead of a shuffle for up to this many pairs (about 40 bytes each).
MAX_BROADCAST_PAIRS = 2_000_000

_ALIGNMENT_SCHEMA = """n_a long, n_b long, n_groups long, n_links long, groups string,
    links array<struct<a_id int, b_id int, n int>>"""


def align_tokens(docs: DataFrame, tokenizer_a: str, tokenizer_b: str) -> DataFrame:
    """Encode each ``doc_id``'s space-prefixed ``text`` with two tokenizers and align the tokens.

    The tokenizers are file paths for :func:`marginbook.llm.encoders.load_encoder`, read on the
    driver. ``n_a`` and ``n_b`` are their token counts. Shared token boundaries split the tokens
    into ``n_groups`` ``groups``, serialized as ids like ``a1,a2|b1;a3|b2,b3``. Each A token is
    linked to every B token that overlaps it by at least one byte. ``n_links`` is the total, and
    ``links`` holds the count per id pair, in ascending order, as ``a_id``, ``b_id`` and ``n``.

    A text has no tokens if it is null, empty, or doesn't round-trip byte for byte through both
    tokenizers. Long texts are not truncated. Each input row produces one output row, even if its id
    is null or duplicated, so empty input gives empty output. Other columns are ignored.
    """
    encoders = broadcast_by_value(
        docs.sparkSession, (load_encoder(tokenizer_a), load_encoder(tokenizer_b))
    )

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = WindowAligner(*encoders.value)
        for batch in batches:
            for chunk in iter_text_chunks(batch["text"]):
                rows = batch[chunk]
                yield pa.record_batch(
                    {"doc_id": rows["doc_id"], **aligner.align(rows["text"])}
                )

    input_df = docs.select("doc_id", "text")
    return input_df.mapInArrow(
        align_batches,
        f"doc_id {input_df.schema[0].dataType.simpleString()}, {_ALIGNMENT_SCHEMA}",
    )


def parse_group_ids(groups: Column | str = "groups") -> Column:
    """Parse ``groups`` from :func:`align_tokens` into an array of (``a_ids``, ``b_ids``) structs."""

    def parse_group(group: Column) -> Column:
        a_ids, b_ids = (
            split(substring_index(group, "|", side), ",") for side in (1, -1)
        )
        return struct(a_ids, b_ids).cast("struct<a_ids array<int>, b_ids array<int>>")

    return transform(array_remove(split(groups, ";"), ""), parse_group)


def count_pairs(aligned: DataFrame) -> DataFrame:
    """Build the corpus translation table: ``a_id``, ``b_id`` and ``n_links`` per linked pair.

    ``best`` flags the pairs with the most links for their B id, including ties. The number of rows
    per B id is bounded by the size of A's vocabulary.
    """
    links = aligned.select(inline_outer("links")).dropna()
    pair_counts = links.groupBy("a_id", "b_id").agg(F.sum("n").alias("n_links"))
    max_links = F.max("n_links").over(Window.partitionBy("b_id"))
    return pair_counts.withColumn("best", col("n_links") == max_links)


def score_links(
    aligned: DataFrame, max_broadcast_pairs: int = MAX_BROADCAST_PAIRS
) -> DataFrame:
    """Replace each row's ``links`` with corpus-wide frequency scores, keeping the other columns.

    ``n_best`` counts the links whose pair is flagged ``best`` by :func:`count_pairs`, and
    ``count_sum`` sums the pair count of every link. Both are 0 for rows without links, and
    overwrite existing columns of the same name. Duplicate rows are each counted. The input is
    materialized once, so drop large columns first.
    """
    other_cols = [aligned[f"`{name}`"] for name in aligned.columns if name != "links"]
    with_row_id = aligned.select(
        monotonically_increasing_id(), struct(*other_cols), "links"
    )
    materialized = materialize(with_row_id.toDF("number", "row", "links"))

    pair_key = "shiftleft(CAST(a_id AS long), 32) + b_id AS pair"
    pair_counts = materialize(
        count_pairs(materialized).selectExpr(pair_key, "n_links", "best")
    )
    if pair_counts.count() <= max_broadcast_pairs:
        pair_counts = broadcast(pair_counts)
    links = materialized.select("number", inline_outer("links")).selectExpr(
        "number", pair_key, "n"
    )
    scores = (
        links.join(pair_counts, "pair", "left")
        .groupBy("number")
        .agg(
            sum_or_zero(expr("if(best, n, 0)")).alias("n_best"),
            sum_or_zero(expr("n * n_links")).alias("count_sum"),
        )
    )
    scored_row = (
        col("row")
        .withField("n_best", scores.n_best)
        .withField("count_sum", scores.count_sum)
    )
    return (
        materialized.join(scores, "number")
        .select(scored_row.alias("row"))
        .select("row.*")
    )
