"""Toxicity classifier trained on confirmed toxic documents and unlabelled text.

Moderators confirm toxic documents but rarely label clean ones, so the classifier is trained
without negatives (see :mod:`marginbook.llm.positive_unlabelled`). Its terms are words and their
four- to eight-byte prefixes, which act as language-independent stems. Spark selects the terms that
are over-represented in toxic documents; the features are their length-normalized frequencies.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    desc,
    expr,
    greatest,
    lit,
    log,
    percentile_approx,
    xxhash64,
)

from marginbook.llm.positive_unlabelled import SparseExamples, fit_weights, sigmoid
from marginbook.llm.tasks import map_texts, iter_text_chunks
from marginbook.llm.words import SPLIT_ON_PUNCTUATION, Words, mix64
from marginbook.operators.relational import get_latest_records
from marginbook.sources.files import materialize

STEM_BYTE_LENGTHS = range(4, 9)
# Cap on a term's count per document during feature selection, to limit the effect of repetition.
MAX_VOTES = 4
# Frequencies are per RATE_WORDS words. Lengths are padded so short texts don't get extreme values.
RATE_WORDS, PADDING_WORDS = 150, 50
L1_PENALTY = 0.003


def _extract_terms(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word positions and term hashes for whole words, then for each prefix length."""
    lengths = words.ends - words.starts
    yield np.arange(len(lengths)), mix64(words.hashes()).view(np.int64)
    for stem_length in STEM_BYTE_LENGTHS:
        positions = np.flatnonzero(lengths >= stem_length)
        yield positions, mix64(words.read(words.starts[positions], stem_length)).view(
            np.int64
        )


def _tokenize(texts: pa.Array) -> Words:
    return Words.split(pc.utf8_lower(texts), SPLIT_ON_PUNCTUATION)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial sums of capped term counts, and document frequencies, by term and label."""
    for batch in batches:
        for chunk in iter_text_chunks(batch["text"]):
            words = _tokenize(batch["text"][chunk])
            for positions, terms in _extract_terms(words):
                doc_terms = pa.table({"text": words.text_of(positions), "term": terms})
                doc_terms = doc_terms.group_by(["text", "term"], False).aggregate(
                    [([], "count_all")]
                )
                capped_counts = {
                    "term": doc_terms["term"],
                    "confirmed": batch["confirmed"][chunk].take(doc_terms["text"]),
                    "votes": pc.min_element_wise(doc_terms["count_all"], MAX_VOTES),
                }
                by_term = pa.table(capped_counts).group_by(["term", "confirmed"], False)
                yield from by_term.aggregate(
                    [("votes", "sum"), ("votes", "count")]
                ).to_batches()


def _select_discriminative_terms(sample: DataFrame, max_terms: int) -> pa.Table:
    """Select the top terms by G-test among those over twice as frequent in confirmed documents."""
    schema = "term long, confirmed boolean, votes_sum long, votes_count long"
    counts = materialize(
        sample.mapInArrow(_count_terms, schema)
        .groupBy("term")
        .agg(
            expr("sum(if(confirmed, votes_sum, 0)) AS toxic"),
            expr("sum(if(confirmed, 0, votes_sum)) AS mixed"),
            expr("sum(if(confirmed, votes_count, 0)) AS n_confirmed"),
        )
    )
    total_toxic, total_unlabelled = (
        total or 1 for total in counts.groupBy().sum("toxic", "mixed").first()
    )
    toxic, unlabelled = col("toxic"), col("mixed")
    pooled_rate = (toxic + unlabelled) / (total_toxic + total_unlabelled)
    g_score = toxic * log(toxic / (pooled_rate * total_toxic))
    g_score += unlabelled * log(
        greatest(unlabelled, lit(1)) / (pooled_rate * total_unlabelled)
    )
    candidates = counts.filter(
        (col("n_confirmed") > 1)
        & (toxic / total_toxic > 2 * unlabelled / total_unlabelled)
    )
    ranked = candidates.select("term", g_score.alias("evidence")).orderBy(
        desc("evidence"), "term"
    )
    return ranked.limit(max_terms).toArrow().sort_by("term")


def _term_frequencies(vocabulary: np.ndarray, texts: pa.Array) -> SparseExamples:
    """Compute the length-normalized frequency of each vocabulary term in each text."""
    words, flat_indices = _tokenize(texts), []
    # Prefilter on the hash's low bits to rule out nearly all words before the slower exact lookup.
    low_bits_mask = (1 << 18) - 1
    prefilter = np.bincount(vocabulary & low_bits_mask, minlength=low_bits_mask + 1) > 0
    for positions, terms in _extract_terms(words):
        matches = np.flatnonzero(prefilter[terms & low_bits_mask])
        matches = matches[np.isin(terms[matches], vocabulary)]
        columns = np.searchsorted(vocabulary, terms[matches])
        flat_indices.append(
            words.text_of(positions[matches]) * len(vocabulary) + columns
        )
    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    rows, columns = np.divmod(flat_indices, len(vocabulary))
    frequencies = counts * RATE_WORDS / (words.counts[rows] + PADDING_WORDS)
    return SparseExamples(len(texts), rows, columns, frequencies)


def _term_frequency_maps(vocabulary: np.ndarray, texts: pa.Array) -> pa.Array:
    frequencies = _term_frequencies(vocabulary, texts)
    offsets = np.searchsorted(frequencies.rows, np.arange(frequencies.size + 1))
    return pa.MapArray.from_arrays(offsets, frequencies.columns, frequencies.values)


def _to_sparse_examples(features: pa.Table) -> SparseExamples:
    maps = features.sort_by("doc_id")["rates"].combine_chunks()
    row_indices = np.repeat(np.arange(len(maps)), np.diff(maps.offsets))
    return SparseExamples(
        len(maps), row_indices, maps.keys.to_numpy(), maps.items.to_numpy()
    )


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model with sorted term hashes and one weight per term, followed by the intercept."""

    vocabulary: np.ndarray
    weights: np.ndarray

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Predict the probability that each text is toxic."""
        return pa.array(
            sigmoid(_term_frequencies(self.vocabulary, texts).margins(self.weights))
        )

    def score(self, text: Column | str = "text") -> Column:
        """Return the toxicity probability as a column.

        Texts are not truncated. Null and empty texts get the lowest score.
        """
        return map_texts(self.probabilities, "double", text)


def _sample_doc_ids(df: DataFrame, sample_size: int, is_confirmed: bool) -> DataFrame:
    ids = (
        df.select("doc_id")
        .dropna()
        .distinct()
        .withColumn("confirmed", lit(is_confirmed))
    )
    return ids.orderBy(xxhash64("doc_id")).limit(sample_size)


def train_toxicity(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    max_confirmed: int = 2_000,
    max_unlabelled: int = 8_000,
    max_terms: int = 512,
) -> ToxicityModel:
    """Train a model on ``docs`` (``doc_id``, ``text``) and the ``doc_id`` of confirmed toxic ones.

    ``prior`` is the fraction of all documents that are toxic. The model is fitted on a
    deterministic sample of at most ``max_confirmed`` confirmed and ``max_unlabelled`` arbitrary
    documents. Only their frequencies for up to ``max_terms`` terms are collected to the driver.

    Rows with a null id aren't sampled, ids are deduplicated, and other columns are ignored. If
    there are no confirmed documents, or no documents at all, every text's score is the prior.
    """
    prior = min(max(prior, 1e-6), 1 - 1e-6)
    sampled_ids = _sample_doc_ids(confirmed, max_confirmed, True).union(
        _sample_doc_ids(docs, max_unlabelled, False)
    )
    sample = docs.select("doc_id", "text").join(broadcast(sampled_ids), "doc_id")
    sample = materialize(get_latest_records(sample, ["doc_id", "confirmed"], ["text"]))

    terms = _select_discriminative_terms(sample, max_terms)
    vocabulary = terms["term"].to_numpy()
    g_scores = terms["evidence"].to_numpy()
    frequencies = map_texts(
        partial(_term_frequency_maps, vocabulary), "map<long, double>", "text"
    )
    features = sample.select(
        "doc_id", "confirmed", frequencies.alias("rates")
    ).toArrow()
    positive = _to_sparse_examples(features.filter(features["confirmed"]))
    unlabelled = _to_sparse_examples(features.filter(pc.invert(features["confirmed"])))

    # Regularize more strongly for terms with low G-test scores and for small samples.
    penalty_factors = (
        g_scores.max(initial=0) / g_scores / np.sqrt(max(positive.size, 1))
    )
    weights = fit_weights(
        positive, unlabelled, prior, L1_PENALTY * prior * penalty_factors
    )
    return ToxicityModel(vocabulary, weights)


def estimate_prior(docs: DataFrame, confirmed: DataFrame) -> float:
    """Estimate the fraction of documents that are toxic, without any negative labels.

    Documents are ranked by a model trained with a prior of 0.5. Almost no clean text scores above
    the median confirmed document, so those that do make up half of all toxic documents (Garg et
    al., "Mixture proportion estimation and PU learning: a modern approach", 2021). An estimate of
    0.5 or more means the model can't separate the classes, so the confirmed fraction is returned
    instead. Returns 0 if there are no confirmed documents.
    """
    ranking_model = train_toxicity(docs, confirmed, 0.5)
    scores = materialize(docs.select("doc_id", ranking_model.score().alias("p")))
    confirmed_scores = scores.join(confirmed, "doc_id", "left_semi")
    n_confirmed, median = confirmed_scores.agg(
        count("*"), percentile_approx("p", 0.5)
    ).first()
    if not n_confirmed:
        return 0.0
    fraction_above = avg((col("p") >= median).cast("int"))
    estimate = (
        scores.agg(fraction_above).first()[0]
        / confirmed_scores.agg(fraction_above).first()[0]
    )
    return max(estimate if estimate < 0.5 else 0, n_confirmed / scores.count())
