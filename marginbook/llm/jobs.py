"""Jobs that run each corpus operator with production settings on the tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
    when,
)

from marginbook.llm.backoff import score_documents
from marginbook.llm.boilerplate import strip_boilerplate
from marginbook.llm.credential_parts import STRONG_PATTERNS
from marginbook.llm.credentials import scan_credentials
from marginbook.llm.decontamination import find_contamination
from marginbook.llm.filter_audit import audit_filter_orders, compute_quality_signals
from marginbook.llm.license_templates import NAME_TEMPLATES
from marginbook.llm.licenses import scan_licenses
from marginbook.llm.mixing import mix_sources
from marginbook.llm.neighbours import nearest_neighbours
from marginbook.llm.page_diff import extract_main_text
from marginbook.llm.simhash import near_duplicate_groups
from marginbook.llm.token_alignment import align_tokens, score_links
from marginbook.llm.token_counts import fit_token_budget, token_count_deltas
from marginbook.llm.toxicity import ToxicityModel, estimate_prior, train_toxicity
from marginbook.sources.feeds import get_table_path

TOKENIZER_FILE = "byte_bpe_50k.json"
SECOND_TOKENIZER_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 1024
QUERY_SAMPLE_INTERVAL = 50
TOXICITY_THRESHOLD = 0.5


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``pages``, ``embeddings``, ``labels`` or ``benchmark`` table."""
    return spark.read.parquet(get_table_path(data_dir, table_name))


def with_char_count(docs: DataFrame) -> DataFrame:
    """Set ``n_chars`` to the number of characters in ``text``."""
    return docs.withColumn("n_chars", length("text").cast("long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every crawled page."""
    texts = with_char_count(extract_main_text(read(spark, data_dir, "pages")))
    pairing_cols = "neighbour_id", "n_lines", "n_shared_lines"
    return texts.select("page_id", "url", "text", "n_chars", *pairing_cols)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's hex-encoded SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(read(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def _format_labels(spans: Column) -> Column:
    return array_join(sort_array(array_distinct(spans["label"])), ",")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with its licenses; ``score`` is the best match score, or 0 if none.

    The base columns cover only explicit mentions of the MIT, Apache or GPL license names.
    """
    spans = col("spans")
    name_spans = F.filter(spans, lambda span: span["template"] < len(NAME_TEMPLATES))
    return scan_licenses(read(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(name_spans).cast("long").alias("n_base"),
        array_min(name_spans["first_word"]).alias("first_word"),
        array_max(name_spans["first_word"]).alias("last_word"),
        _format_labels(name_spans).alias("base_labels"),
        _format_labels(spans).alias("labels"),
        coalesce(array_max(spans["score"]), lit(0.0)).alias("score"),
    )


def _tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def token_totals(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens and find the truncation point that fits the context window.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = _tokenizer_path(tokenizer_dir, TOKENIZER_FILE)
    fit = fit_token_budget(
        token_count_deltas(spark, "text", tokenizer_path), CONTEXT_TOKENS
    ).alias("fit")
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes")
    over_limit = (col("fit.n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    counts = read(spark, data_dir, "documents").select("doc_id", n_bytes, fit)
    truncation_cols = "fit.fit_chars", "fit.fit_tokens"
    return counts.select(
        "doc_id", "n_bytes", "fit.n_tokens", over_limit, *truncation_cols
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is a multiple of 50."""
    vectors = read(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines repeated within a source from each document, and count the removed lines."""
    docs = read(spark, data_dir, "documents").select("doc_id", "source", "text")
    return with_char_count(strip_boilerplate(docs, count_as="n_deleted_lines"))


def perplexities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out trigram model."""
    return score_documents(read(spark, data_dir, "documents"))


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus to the same token budget, with its sources weighted more evenly."""
    return mix_sources(read(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's benchmark contamination and hash the ids of the matched items."""
    docs = read(spark, data_dir, "documents")
    benchmark = read(spark, data_dir, "benchmark")
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def _is_holdout() -> Column:
    """Return a predicate for the 20% of ids held out from training for evaluation."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a toxicity model on the documents outside the holdout set.

    Negative labels (0) are used only to compute the class prior. If there are none, the prior is
    estimated from the texts.
    """
    train_labels = (
        labels.filter(~_is_holdout())
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    train_docs = docs.filter(~_is_holdout())
    positives = train_labels.filter("toxic = 1")
    prior = train_labels.dropna().agg(avg("toxic")).first()[0] or 0.0
    if prior >= 1:
        prior = estimate_prior(train_docs, positives)
    return train_toxicity(train_docs, positives, prior)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag those in the holdout set."""
    docs = read(spark, data_dir, "documents")
    score = toxicity_model(docs, read(spark, data_dir, "labels")).score()
    scores = docs.select(
        "doc_id", _is_holdout().alias("held_out"), score.alias("score")
    )
    return scores.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def token_alignments(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's tokens across two tokenizers and score the links against the corpus.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    filenames = TOKENIZER_FILE, SECOND_TOKENIZER_FILE
    tokenizer_paths = (
        _tokenizer_path(tokenizer_dir, filename) for filename in filenames
    )
    aligned = align_tokens(read(spark, data_dir, "documents"), *tokenizer_paths)
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    scored = score_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
    count_cols = "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"
    return scored.select("doc_id", *count_cols, "groups_sha256")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per language what five quality filters remove in each of their 120 orders.

    The filters drop short texts (A), repetitive texts (B), texts with many uppercase letters (C),
    texts with markup symbols (D) and exact duplicates (E).
    """
    signals = compute_quality_signals(
        read(spark, data_dir, "documents"), coalesce("lang", lit(""))
    )
    label_aggs = expr("bool_or(quality = 1) AS good"), expr(
        "bool_or(toxic = 1) AS toxic"
    )
    doc_labels = read(spark, data_dir, "labels").groupBy("doc_id").agg(*label_aggs)
    fail_conditions = {
        "A": expr("n_words < 100"),
        "B": expr("100 * n_distinct_words < 80 * n_words"),
        "C": expr("100 * n_capitals > 10 * n_chars"),
        "D": col("has_symbols"),
        "E": col("is_copy"),
    }
    labels = {"good": col("good"), "toxic": col("toxic")}
    audit = audit_filter_orders(
        signals.join(doc_labels, "doc_id", "left"), fail_conditions, "part", labels
    )
    return audit.withColumn("filter_order", array_join("filter_order", "")).drop(
        "filter"
    )


def _format_spans(spans: Column) -> Column:
    formatted = transform(
        spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return array_join(formatted, ",")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the credential spans in each document as ``kind:start:end``.

    The counts and the digest cover only strong matches, which need no supporting match nearby. The
    span of an assigned secret covers the whole assignment, from the name to the end of the value.
    """
    strong_spans = F.filter("spans", lambda span: span["strong"])
    kinds = (pattern.kind for pattern in STRONG_PATTERNS)
    count_exprs = (
        f"bigint(size(filter(spans.kind, k -> k = '{kind}'))) AS n_{kind}"
        for kind in kinds
    )
    return scan_credentials(read(spark, data_dir, "documents")).select(
        "doc_id",
        *map(expr, count_exprs),
        sha2(_format_spans(strong_spans), 256).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
    )


JOBS = [
    page_texts,
    simhash_groups,
    license_labels,
    token_totals,
    embedding_neighbours,
    texts_without_boilerplate,
    perplexities,
    training_mix,
    benchmark_overlap,
    toxicity_scores,
    token_alignments,
    filter_interactions,
    secret_spans,
]
