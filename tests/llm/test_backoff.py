import math
from collections import Counter

import pytest

from marginbook.llm import backoff
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    to_sorted_tuples,
    words_of,
)

ROWS = [(n, generate_text(n, 3 * n, vocabulary=12)) for n in range(40)] + EDGE_CASE_ROWS


def count_ngrams(texts, order):
    """Count n-grams up to ``order``, keyed by word tuple. The empty tuple holds the word count."""
    counts = Counter()
    for words in map(words_of, texts):
        counts[()] += len(words)
        for n in range(1, order + 1):
            counts.update(zip(*(words[offset:] for offset in range(n))))
    return counts


def reference_score(text, counts, held_out_counts, order):
    def score(ngram):
        if not ngram:
            return 1 / max(counts[()] - held_out_counts[()], 1)
        count = counts[ngram] - held_out_counts[ngram]
        return (
            count / (counts[ngram[:-1]] - held_out_counts[ngram[:-1]])
            if count
            else 0.4 * score(ngram[1:])
        )

    words = tuple(words_of(text))
    ngrams = (words[max(end - order, 0) : end] for end in range(1, len(words) + 1))
    return len(words), round(math.fsum(math.log10(score(ngram)) for ngram in ngrams), 4)


def round_scores(scores):
    return to_sorted_tuples(
        (row.doc_id, row.n_words, round(row.log10_score, 4)) for row in scores
    )


@pytest.mark.parametrize("blocks_per_lane", [backoff.BLOCKS_PER_LANE, 3])
def test_leave_one_out_scores_match_reference(spark, monkeypatch, blocks_per_lane):
    monkeypatch.setattr(backoff, "BLOCK_BYTES", 500)
    monkeypatch.setattr(backoff, "BLOCKS_PER_LANE", blocks_per_lane)
    counts = count_ngrams([text for _, text in ROWS], 3)
    actual = backoff.score_documents(make_documents_df(spark, ROWS), sweeps=2).collect()
    expected = (
        (doc_id, *reference_score(text, counts, count_ngrams([text], 3), 3))
        for doc_id, text in ROWS
    )
    assert round_scores(actual) == to_sorted_tuples(expected)
    assert all((row.perplexity is None) == (row.n_words == 0) for row in actual)


def test_hot_key_in_every_block_keeps_group_size_bounded(spark, monkeypatch):
    def flatten_with_size_limit(lists):
        if len(lists) > 60:
            raise MemoryError(f"a group of {len(lists)} rows")
        return lists.combine_chunks().flatten().to_numpy()

    monkeypatch.setattr(backoff, "_flat", flatten_with_size_limit)
    monkeypatch.setattr(backoff, "BLOCK_BYTES", 1)
    docs = make_documents_df(spark, [(n, "the") for n in range(300)])
    with pytest.raises(Exception, match="a group of 300 rows"):
        backoff.score_documents(docs, sweeps=1)
    monkeypatch.setattr(backoff, "BLOCKS_PER_LANE", 20)
    actual = backoff.score_documents(docs, sweeps=1).collect()
    assert [row.perplexity for row in actual] == [1.0] * 300


@pytest.mark.parametrize("blocks_per_lane", [backoff.BLOCKS_PER_LANE, 1])
def test_separate_training_corpus_matches_hand_computed_scores(
    spark, monkeypatch, blocks_per_lane
):
    monkeypatch.setattr(backoff, "BLOCKS_PER_LANE", blocks_per_lane)
    corpus = spark.createDataFrame([("the cat sat",), ("The cat ran",)], "text string")
    docs = make_documents_df(spark, [(1, "the cat sat the dog"), (2, None)])
    actual = sorted(backoff.score_documents(docs, corpus, order=2, sweeps=1).collect())
    expected_score = 2 / 6 * 2 / 2 * 1 / 2 * (0.4 * 2 / 6) * (0.4 * 0.4 / 6)
    assert actual[0][1:] == pytest.approx(
        (5, math.log10(expected_score), expected_score ** (-1 / 5))
    )
    assert actual[1][1:] == (0, 0.0, None)


def test_empty_input_returns_no_rows(spark):
    assert (
        backoff.score_documents(make_documents_df(spark, []), sweeps=1).collect() == []
    )
