"""Detect license text in documents using n-gram matching and diagonal voting.

Each word trigram in a document is hashed and joined to the template n-grams; shorter n-grams are
used for templates of fewer than three words. Each match votes for its diagonal, the document
position minus the template position. A verbatim copy puts all its votes on one diagonal, while an
inserted or deleted word shifts the remaining votes to a nearby one, so neighbouring diagonals are
merged. Each candidate run of diagonals is then verified on the words rather than their hashes, and
only the best runs are kept, so a spurious match nearby cannot corrupt a span.

Texts are scanned once and only votes are shuffled. A span is never larger than its document.
"""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    explode_outer,
    expr,
    get,
    inline,
    lag,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from marginbook.llm.license_templates import TEMPLATES, LicenseTemplate
from marginbook.llm.tasks import document_key
from marginbook.llm.words import SPLIT_ON_PUNCTUATION, Words, split_words
from marginbook.sources.files import materialize

NGRAM_SIZE = 3
MAX_TEMPLATE_WORDS = 1_000_000

_WORD_COLUMNS = [f"word_{index}" for index in range(NGRAM_SIZE)]


def _ngram_hash(width: Column, words: Sequence[Column | str]) -> Column:
    """Hash a word n-gram. Trailing nulls do not affect the hash."""
    return xxhash64(width, *words)


def _max_drift(n_words: int, min_score: float) -> int:
    """Return an upper bound on the word insertions allowed at ``min_score``.

    Fewer deletions are allowed than insertions, so the bound covers both.
    """
    max_text_words = (
        1 << 30
    )  # Spark strings are limited to 2 GB, which bounds the word count.
    return math.ceil(n_words / max(min_score, n_words / max_text_words)) - n_words


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> tuple[DataFrame, list[int]]:
    """Return a DataFrame of template n-grams with their offsets, and the distinct n-gram widths."""
    texts = pa.array([template.text for template in templates], pa.string())
    tokenized = Words.split(texts, SPLIT_ON_PUNCTUATION)
    if not (
        templates
        and tokenized.counts.all()
        and tokenized.counts.sum() <= MAX_TEMPLATE_WORDS
    ):
        raise ValueError(
            f"each template needs a word, and all may have {MAX_TEMPLATE_WORDS}"
        )
    rows = []
    for template_id, (template, words) in enumerate(
        zip(templates, tokenized.to_lists().to_pylist())
    ):
        width = min(NGRAM_SIZE, len(words))
        drift = _max_drift(len(words), template.min_score)
        metadata = (
            template_id,
            template.label,
            len(words),
            width,
            drift,
            float(template.min_score),
        )
        rows += [
            (metadata, i, words[i : i + width]) for i in range(len(words) - width + 1)
        ]
    ngrams = spark.createDataFrame(
        rows,
        """template struct<number int, label string, n_words int, width int, drift int,
        min_score double>, offset int, expected array<string>""",
    )
    words = [get("expected", index) for index in range(NGRAM_SIZE)]
    widths = sorted({len(expected) for _, _, expected in rows})
    return ngrams.withColumn("hash", _ngram_hash(col("template.width"), words)), widths


def _scan(
    docs: DataFrame, templates: Sequence[LicenseTemplate]
) -> tuple[DataFrame, DataFrame]:
    """Return per-document word counts, and one vote per n-gram hash match with a template.

    Each vote includes both the document's and the template's words. The word count is carried by a
    sentinel n-gram at position -1.
    """
    template_ngrams, widths = _build_template_ngrams(docs.sparkSession, templates)
    words = docs.select(
        document_key().alias("key"),
        split_words("text", SPLIT_ON_PUNCTUATION).alias("all"),
    )
    padded = words.selectExpr(
        "key", "bigint(size(all)) n_words", "array_prepend(all, '') AS all"
    )
    shifted = (
        F.slice("all", i + 1, size("all")).alias(name)
        for i, name in enumerate(_WORD_COLUMNS)
    )
    ngrams = padded.select(
        "key", "n_words", posexplode(arrays_zip(*shifted)).alias("at", "run")
    )
    ngrams = ngrams.selectExpr("key", "n_words", "at - 1 AS position", "run.*")
    hashes = array(
        *(_ngram_hash(lit(width), _WORD_COLUMNS[:width]) for width in widths)
    )
    hashed = ngrams.withColumn(
        "hash", explode_outer(when(col("position") >= 0, hashes))
    )
    matches = hashed.join(broadcast(template_ngrams), "hash", "left").filter(
        "position < 0 OR offset >= 0"
    )
    matched_words = F.slice(array(*_WORD_COLUMNS), 1, col("template.width"))
    materialized = materialize(
        matches.withColumn("found", matched_words).drop("hash", *_WORD_COLUMNS)
    )
    return materialized.filter("position < 0").select(
        "key", "n_words"
    ), materialized.filter("position >= 0")


def _merge_diagonals(votes: DataFrame) -> DataFrame:
    """Cluster votes by diagonal, starting a new ``stretch`` at gaps above the template's drift."""
    vote = struct(
        "position", "offset", (col("found") == col("expected")).alias("equal")
    )
    diagonals = votes.groupBy(
        "key", "template", expr("position - offset AS diagonal")
    ).agg(collect_set(vote).alias("votes"))
    window = Window.partitionBy("key", "template").orderBy("diagonal")
    is_new_cluster = col("diagonal") - lag("diagonal").over(window) > col(
        "template.drift"
    )
    # All later steps group within a document, so they reuse this partitioning without a shuffle.
    clusters = diagonals.repartition("key").withColumn(
        "stretch", count_if(is_new_cluster).over(window)
    )
    sorted_diagonals = sort_array(collect_list(struct("diagonal", "votes"))).alias(
        "diagonals"
    )
    return clusters.groupBy("key", "template", "stretch").agg(sorted_diagonals)


def _find_candidate_runs(clusters: DataFrame) -> DataFrame:
    """Enumerate each cluster's candidate runs of diagonals (``low`` to ``high``) with their votes.

    Edits shift words by at most the drift in either direction, so a run is at most twice that wide.
    Candidates covering too few distinct template offsets are pruned early, whatever their number of
    votes.
    """

    def has_min_coverage(diagonals_col: str) -> str:
        n_offsets = f"size(array_distinct(flatten({diagonals_col}.votes).offset))"
        return f"{n_offsets} * template.width / template.n_words >= template.min_score"

    lookahead_sql = """transform(diagonals, (d, at) -> filter(
        slice(diagonals, at + 1, least(2 * template.drift + 1, size(diagonals))),
        later -> later.diagonal - d.diagonal <= 2 * template.drift))"""
    starts = clusters.filter(has_min_coverage("diagonals")).withColumn(
        "onward", explode(expr(lookahead_sql))
    )
    run_length = explode(expr("sequence(1, size(onward))"))
    runs = starts.filter(has_min_coverage("onward")).withColumn("n", run_length)
    return runs.selectExpr(
        "key",
        "template",
        "stretch",
        "onward[0].diagonal AS low",
        "onward[n - 1].diagonal AS high",
        "flatten(slice(onward.votes, 1, n)) AS votes",
    )


def _verify_runs(runs: DataFrame) -> DataFrame:
    """Keep runs whose exact word matches cover ``min_score`` of both the template and the span."""

    def covered_indices(field: str) -> str:
        ranges = f"transform(votes, v -> sequence(v.{field}, v.{field} + template.width - 1))"
        return f"array_distinct(flatten({ranges})) AS {field}s"

    run_keys = "key", "template", "stretch", "low", "high"
    exact_matches = runs.withColumn("votes", expr("filter(votes, v -> v.equal)"))
    spans = exact_matches.selectExpr(
        *run_keys, covered_indices("position"), covered_indices("offset")
    ).selectExpr(
        *run_keys,
        "CAST(array_min(positions) AS long) AS first_word",
        "CAST(array_max(positions) - array_min(positions) + 1 AS long) AS n_words",
        "least(size(positions), size(offsets)) AS n_matched",
    )
    scored = spans.withColumn(
        "score", expr("n_matched / greatest(n_words, template.n_words)")
    )
    return scored.filter("n_matched > 0 AND score >= template.min_score")


def _select_best_runs(verified_runs: DataFrame) -> DataFrame:
    """Greedily select each cluster's best-scoring runs whose diagonal ranges do not overlap."""
    run = struct(
        (-col("score")).alias("rank"), "n_words", "first_word", "low", "high", "score"
    )
    ranked_runs = sort_array(collect_list(run)).alias("runs")
    best_runs_sql = """aggregate(runs, slice(runs, 1, 0), (taken, run) -> if(
        exists(taken, other -> other.low <= run.high AND run.low <= other.high),
        taken, concat(taken, array(run))))"""
    clusters = verified_runs.groupBy("key", "template", "stretch").agg(ranked_runs)
    return clusters.select("key", "template", inline(expr(best_runs_sql)))


def scan_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Find all template matches in ``doc_id, text`` rows and return ``doc_id, n_words, spans``.

    Spans are sorted by start, length and template. When matches of one template overlap, the best
    is kept, with ties broken by shorter length and then earlier start. Each span has ``first_word``
    (0-based), ``n_words``, the ``template`` index, its ``label``, and a ``score``: the matched
    fraction of the template or the span, whichever is longer. Words are sequences of ASCII letters,
    digits and non-ASCII characters; matching is case-insensitive for ASCII only.

    Each input row produces one output row, even if its id is null or duplicated, and empty input
    gives empty output. Null and empty texts have no words or spans, long texts are not truncated,
    and other columns are ignored.
    """
    template_id = col("template.number").alias("template")
    span = struct("first_word", "n_words", template_id, "template.label", "score")
    word_counts, votes = _scan(docs, templates)
    best_runs = _select_best_runs(
        _verify_runs(_find_candidate_runs(_merge_diagonals(votes)))
    )
    spans = best_runs.groupBy("key").agg(sort_array(collect_list(span)).alias("spans"))
    joined = word_counts.join(spans, "key", "left")
    return joined.select(
        "key.doc_id", "n_words", coalesce("spans", array()).alias("spans")
    )
