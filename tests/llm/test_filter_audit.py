import random
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from marginbook.llm import jobs
from marginbook.llm.filter_audit import (
    audit_filter_orders,
    positional_popcount,
    compute_quality_signals,
)
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, to_sorted_tuples


@given(st.lists(st.integers(0, 2**32 - 1), max_size=50), st.integers(1, 200))
def test_positional_popcount_matches_naive_count(words, repeats):
    expected = [repeats * sum(word >> bit & 1 for word in words) for bit in range(32)]
    assert (
        positional_popcount(np.array(words * repeats, np.uint32)).tolist() == expected
    )


def reference_audit(rows, filter_names):
    """Yield the expected audit rows by applying the filters sequentially in every order."""
    for partition in {row[0] for row in rows}:
        docs = [
            (set(failed or "") & set(filter_names), good)
            for key, failed, good in rows
            if key == partition
        ]
        steps, totals = [], Counter()
        for order in permutations(filter_names):
            remaining = docs
            for step, name in enumerate(order, 1):
                removed = [good for failed, good in remaining if name in failed]
                remaining = [doc for doc in remaining if name not in doc[0]]
                redundant = sum(name in failed for failed, _ in docs) - len(removed)
                unique = sum(failed == {name} for failed, _ in docs)
                counts = (
                    len(remaining),
                    len(removed),
                    redundant,
                    unique,
                    removed.count(True),
                )
                steps.append((list(order), step, *counts, name))
                totals[name] += len(removed)
        yield from (
            (partition, *metrics, totals[name], name) for *metrics, name in steps
        )


@pytest.mark.parametrize("names", ["v", "vwx", "vwxyz"])
def test_audit_matches_reference_for_every_filter_order(spark, configure, names):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["hot", "hot", "hot", "", None]),
            "".join(rng.sample("vwxyz", rng.randrange(6))) or None,
            rng.choice([True, False, None]),
        )
        for _ in range(400)
    ] + [("clean", "", True)]
    df = make_documents_df(spark, rows, "word string, part string, labels boolean")
    failures = {name: col("part").contains(name) for name in names}
    audit_df = audit_filter_orders(df, failures, "word", {"good": col("labels")})
    assert to_sorted_tuples(audit_df.collect()) == to_sorted_tuples(
        reference_audit(rows, names)
    )


def test_quality_signals_for_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (907, "a text without an id"),
        (1, "Aa aa\u00a0Aa Aa|\vAa É"),
    ]
    actual = (
        compute_quality_signals(make_documents_df(spark, rows), "site")
        .drop("part")
        .collect()
    )
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        [
            (1, 5, 4, 17, 4, True, False),
            (901, 0, 0, 0, 0, False, False),
            (902, 0, 0, 0, 0, False, True),
            (903, 0, 0, 4, 0, False, False),
            (904, 5, 5, 35, 4, False, False),
            (
                905,
                60_000,
                len(set(EDGE_CASE_ROWS[4][1].split())),
                len(EDGE_CASE_ROWS[4][1]),
                0,
                False,
                False,
            ),
            (None, 5, 5, 20, 0, False, False),
            (None, 0, 0, 0, 0, False, False),
            *[(906, 5, 5, 22, 0, False, False)] * 2,
            (906, 6, 6, 30, 0, False, False),
            (907, 5, 5, 20, 0, False, False),
        ]
    )


def test_texts_at_threshold_pass_and_duplicates_are_detected_across_languages(
    spark, data_dir
):
    def make_text(n_distinct, n_words):
        return " ".join(f"w{n % n_distinct}" for n in range(n_words))

    texts = [
        make_text(80, 100),
        make_text(79, 100),
        make_text(99, 99),
        "A" + "a" * 9,
        "A" + "a" * 8,
    ]
    rows = [
        *((n, text, None) for n, text in enumerate(texts)),
        (9, texts[0], "de"),
        (8, "#", ""),
    ]
    docs_df = make_documents_df(spark, rows, "doc_id long, text string, lang string")
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    labels = [(9, 1, None), (9, 1, 0), (1, None, 1), (77, 1, 1)]
    labels = make_documents_df(spark, labels, "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{data_dir}/labels.parquet")
    audit = jobs.filter_interactions(spark, data_dir).collect()
    first_steps = (row for row in audit if row.step == 1 and row.removed)
    assert len(audit) == 2 * 120 * 5
    assert {
        (r.part, r.filter_order[0], r.removed, r.good_lost, r.toxic_lost)
        for r in first_steps
    } == {
        ("", "A", 4, 0, 0),
        ("", "B", 1, 0, 1),
        ("", "C", 1, 0, 0),
        ("", "D", 1, 0, 0),
        ("de", "E", 1, 1, 0),
    }


def test_handles_empty_input_and_rejects_too_many_filters(spark):
    signals_df = compute_quality_signals(make_documents_df(spark, []), "site")
    assert (
        audit_filter_orders(signals_df, {"copy": col("is_copy")}, "part").collect()
        == []
    )
    with pytest.raises(ValueError, match="1 to 5"):
        audit_filter_orders(signals_df, dict.fromkeys("abcdef", col("is_copy")), "part")
