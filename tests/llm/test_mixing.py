from collections import Counter

import numpy as np
import pytest

from marginbook.llm.mixing import SourceSizeHistogram, mix_sources
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    to_sorted_tuples,
)

SOURCED_DOCUMENT_SCHEMA = "doc_id long, text string, source string"
SOURCE_SIZES = SourceSizeHistogram(
    np.array([100.0, 900.0, 8100.0]), np.array([2.0, 1.0, 1.0])
)


def test_bisection_reaches_target_entropy_or_epoch_limit():
    assert SOURCE_SIZES.exponent(9200, SOURCE_SIZES.entropy(0.3), 99) == pytest.approx(
        0.3
    )
    assert SOURCE_SIZES.epochs(
        SOURCE_SIZES.exponent(9200, 2.0, 3), 9200
    ) == pytest.approx(3)
    assert (
        SOURCE_SIZES.exponent(9200, 0.1, 99) == 1
        and SOURCE_SIZES.exponent(9200, 5.0, 99) == 0
    )
    assert SOURCE_SIZES.entropy(0) == pytest.approx(2)
    with pytest.raises(ValueError, match="epochs"):
        SOURCE_SIZES.exponent(20_000, None, 2)


def test_quotas_are_filled_by_full_epochs_and_one_partial_epoch(spark):
    sources = ["large"] * 360 + ["small"] * 40 + [None] * 10
    docs_df = make_documents_df(
        spark,
        [(n, generate_text(n, 10), name) for n, name in enumerate(sources)],
        SOURCED_DOCUMENT_SCHEMA,
    )
    weights = np.array([6, 2, 1]) / 9
    settings = {"budget": 2250, "target_entropy": -weights @ np.log2(weights)}
    sampled = mix_sources(docs_df, **settings).collect()

    assert sampled[0].exponent == pytest.approx(0.5)
    assert Counter((row.source, row.epoch) for row in sampled) == {
        ("large", 0): 150,
        ("small", 0): 40,
        ("small", 1): 10,
        (None, 0): 10,
        (None, 1): 10,
        (None, 2): 5,
    }
    assert len({(row.doc_id, row.epoch) for row in sampled}) == len(sampled)
    first_quintile_counts = Counter(row.source for row in sampled if row.position < 0.2)
    assert first_quintile_counts == {"large": 30, "small": 10, None: 5}
    assert to_sorted_tuples(
        mix_sources(docs_df.repartition(5), **settings).collect()
    ) == to_sorted_tuples(sampled)
    assert to_sorted_tuples(
        mix_sources(docs_df, seed=1, **settings).collect()
    ) != to_sorted_tuples(sampled)


def test_sampled_token_counts_match_grid_search_over_exponents(spark):
    rows = [
        (n, generate_text(n, 1 + n % 7), f"source {(n + 1).bit_length()}")
        for n in range(7, 500)
    ]
    source_sizes = Counter(source for _, text, source in rows for _ in text.split())
    token_counts = np.array(list(source_sizes.values()), float)
    mixtures = token_counts ** np.linspace(0, 1, 20_001)[:, None]
    mixtures /= mixtures.sum(1, keepdims=True)
    weights = mixtures[(mixtures * token_counts.sum() / token_counts).max(1) <= 2.5][0]

    mixed_df = mix_sources(
        make_documents_df(spark, rows, SOURCED_DOCUMENT_SCHEMA),
        target_entropy=99,
        max_epochs=2.5,
    )
    sampled_tokens = dict(mixed_df.groupBy("source").sum("n_tokens").collect())
    shortfalls = weights * token_counts.sum() - [
        sampled_tokens[source] for source in source_sizes
    ]
    assert ((-1 < shortfalls) & (shortfalls < 7)).all()


def test_handles_edge_case_rows_and_empty_input(spark):
    sampled = mix_sources(
        make_documents_df(
            spark, [(*row, "a") for row in EDGE_CASE_ROWS], SOURCED_DOCUMENT_SCHEMA
        )
    ).collect()
    assert to_sorted_tuples(row[:2] for row in sampled) == to_sorted_tuples(
        EDGE_CASE_ROWS[3:6] + EDGE_CASE_ROWS[7:]
    )
    assert {(row.epoch, row.weight, row.block) for row in sampled} == {
        (0, 1.0, "extra")
    }
    assert (
        mix_sources(make_documents_df(spark, [], SOURCED_DOCUMENT_SCHEMA)).collect()
        == []
    )
