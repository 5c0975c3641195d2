import math
import random

import numpy as np
import pyarrow as pa
import pytest

from marginbook.llm import toxicity
from marginbook.llm.jobs import toxicity_model
from marginbook.llm.positive_unlabelled import (
    SparseExamples,
    fit_weights,
    negative_risk,
    sigmoid,
)
from marginbook.llm.toxicity import train_toxicity
from marginbook.llm.words import SPLIT_ON_PUNCTUATION, Words, mix64
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text, words_of

LABEL_SCHEMA = "doc_id long, toxic int"


def text(doc_id):
    """Generate a document's text. Every fifth one contains variants of two made-up toxic terms."""
    rng = random.Random(doc_id)
    toxic_terms = [
        rng.choice(["Grumbl", "snarf"]) + str(rng.randrange(999)) for _ in range(3)
    ]
    return " ".join(
        [generate_text(doc_id, 60, vocabulary=300), *toxic_terms * (doc_id % 5 == 0)]
    )


def make_flagged_examples(size, n_flagged):
    return SparseExamples(
        size, np.arange(n_flagged), np.zeros(n_flagged, int), np.ones(n_flagged)
    )


def test_class_prior_corrects_for_unlabelled_positives():
    weights = fit_weights(
        make_flagged_examples(100, 90),
        make_flagged_examples(1000, 300),
        0.2,
        np.zeros(1),
    )
    assert sigmoid(make_flagged_examples(2, 1).margins(weights)) == pytest.approx(
        [180 / 300, 20 / 700], abs=0.01
    )


def test_negative_risk_stays_non_negative():
    positive = make_flagged_examples(100, 100)
    unlabelled = make_flagged_examples(1000, 150)
    weights = fit_weights(positive, unlabelled, 0.2, np.zeros(1))
    assert (
        negative_risk(positive.margins(weights), unlabelled.margins(weights), 0.2)
        > -0.01
    )


def test_scores_unseen_documents_and_edge_case_rows(spark):
    docs_df = make_documents_df(
        spark, [(n, text(n)) for n in range(600)] + EDGE_CASE_ROWS
    )
    positives_df = spark.createDataFrame(
        [(n,) for n in [*range(0, 200, 5), 5, None]], "doc_id long"
    )
    model = train_toxicity(docs_df, positives_df, prior=0.2, max_unlabelled=500)
    unseen_df = make_documents_df(spark, [(n, text(n)) for n in range(1000, 1200)])
    scores = unseen_df.select("doc_id", model.score()).collect()
    assert all((score >= 0.5) == (n % 5 == 0) for n, score in scores)
    edge_case_scores = [
        score
        for (score,) in make_documents_df(spark, EDGE_CASE_ROWS)
        .select(model.score())
        .collect()
    ]
    assert len(edge_case_scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score < 0.5 for score in edge_case_scores
    )


def test_trains_accurate_model_from_positive_labels_only(spark):
    docs_df = make_documents_df(spark, [(n, text(n)) for n in range(1000)])
    model = toxicity_model(
        docs_df, spark.createDataFrame([(n, 1) for n in range(0, 300, 5)], LABEL_SCHEMA)
    )
    scores = docs_df.select("doc_id", model.score()).collect()
    assert sum((score >= 0.5) == (n % 5 == 0) for n, score in scores) >= 970


def test_scores_match_reference_sum_over_words_and_stems():
    word_hash = Words.split(pa.array(["w7"]), SPLIT_ON_PUNCTUATION).hashes()[0]
    stems = [int.from_bytes(stem, "little") for stem in (b"grum", b"snarf")]
    terms = mix64(np.array([word_hash, *stems], np.uint64)).view(np.int64)
    weights = np.array([0.3, 0.5, 0.7])[np.argsort(terms)]
    model = toxicity.ToxicityModel(np.sort(terms), np.append(weights, -2))

    def reference_score(words):
        weighted_sum = sum(
            0.5 * (word[:4] == "grum") + 0.7 * (word[:5] == "snarf") for word in words
        )
        weighted_sum += 0.3 * words.count("w7")
        margin = (
            weighted_sum * toxicity.RATE_WORDS / (len(words) + toxicity.PADDING_WORDS)
            - 2
        )
        return 1 / (1 + math.exp(-margin))

    texts = [text(n) for n in range(50)] + [doc_text for _, doc_text in EDGE_CASE_ROWS]
    expected = [reference_score(words_of(doc_text)) for doc_text in texts]
    assert model.probabilities(pa.array(texts)).to_pylist() == pytest.approx(expected)


def test_empty_input_produces_no_scores(spark):
    docs_df = make_documents_df(spark, [])
    model = toxicity_model(
        docs_df, spark.createDataFrame([(n, 1) for n in range(9)], LABEL_SCHEMA)
    )
    assert docs_df.select(model.score()).collect() == []


def test_held_out_labels_are_excluded_from_training(spark):
    docs_df = make_documents_df(spark, [(n, text(n)) for n in range(300)])
    labels_df = spark.createDataFrame(
        [(n, int(n % 5 == 0)) for n in range(300)], LABEL_SCHEMA
    )
    model = toxicity_model(docs_df, labels_df.filter("crc32(string(doc_id)) % 5 = 0"))
    assert len(model.vocabulary) == 0 and docs_df.filter(model.score() >= 0.5).isEmpty()
