import pytest

from marginbook.llm import benchmark_join
from marginbook.llm.decontamination import (
    PART_BYTES,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    to_sorted_tuples,
    words_of,
)

ITEM_SCHEMA = "item_id long, text string"


def reference_search(text, items):
    words = words_of(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, words_of(item_text)) for item_id, item_text in items
    ):
        width = min(len(item_words), 13)
        ngrams = {
            tuple(item_words[start : start + width])
            for start in range(len(item_words) - width + 1)
        }
        for start in range(len(words)):
            if item_words and tuple(words[start : start + width]) in ngrams:
                hit_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    is_contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
    return (
        len(words),
        len(hit_positions),
        sorted(hit_positions),
        sorted(map(str, matched_ids - {None})),
        is_contaminated,
    )


@pytest.mark.parametrize("part_bytes", [PART_BYTES, 1000])
def test_search_matches_brute_force(spark, part_bytes):
    items = [
        (n, generate_text(f"item {n}", n, vocabulary=2))
        for n in (4, 9, 12, 13, 14, 100, 300)
    ]
    items += [
        (1, "TWICE"),
        (2, "without, an"),
        (2, "same id"),
        (None, "more"),
        (3, None),
        (5, "?"),
    ]
    rows = [
        (n, generate_text(n, 23 * n, vocabulary=2)) for n in range(40)
    ] + EDGE_CASE_ROWS
    docs = make_documents_df(spark, rows)
    benchmark = make_documents_df(spark, items, ITEM_SCHEMA)
    actual = find_contamination(docs, benchmark, part_bytes=part_bytes).collect()
    assert to_sorted_tuples(
        (
            *row[:3],
            [pos for first, last in row.spans for pos in range(first, last + 1)],
            *row[4:],
        )
        for row in actual
    ) == to_sorted_tuples(
        (doc_id, *reference_search(text, items)) for doc_id, text in rows
    )


def test_large_benchmark_with_saturated_shift_tables_scans_corpus_three_times(
    spark, monkeypatch
):
    monkeypatch.setattr(benchmark_join, "MAX_SLOTS", 4)
    items = [(n, generate_text(f"item {n}", 20)) for n in range(200)]
    rows = [(n, f"{generate_text(n, 30)} {items[n][1][: 10 * n]}") for n in range(15)]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = (
        spark.createDataFrame(rows, DOCUMENT_SCHEMA)
        .coalesce(1)
        .mapInArrow(count_rows_read, DOCUMENT_SCHEMA)
    )
    actual = find_contamination(
        docs, make_documents_df(spark, items, ITEM_SCHEMA), part_bytes=100
    ).collect()
    expected = {doc_id: reference_search(text, items)[1] for doc_id, text in rows}
    assert {row.doc_id: row.n_hit for row in actual} == expected and any(
        expected.values()
    )
    assert rows_read.value == 3 * len(rows)


def test_five_percent_overlap_is_contaminated_and_ngrams_do_not_span_documents(spark):
    item_words = generate_text("item", 13).split()
    texts = [
        [*item_words, generate_text(1, 247)],
        [*item_words, generate_text(1, 248)],
        item_words[:6],
        item_words[6:],
        [],
    ]
    docs = make_documents_df(
        spark, [(n, " ".join(words)) for n, words in enumerate(texts)]
    ).coalesce(1)
    clean_docs = drop_contaminated(
        docs, make_documents_df(spark, [(1, " ".join(item_words))], ITEM_SCHEMA)
    )
    assert clean_docs.columns == docs.columns
    assert sorted(row.doc_id for row in clean_docs.collect()) == [1, 2, 3, 4]


def test_handles_empty_corpus_or_empty_benchmark(spark):
    rows, empty_rows = [(1, "some text")], []
    assert (
        find_contamination(
            make_documents_df(spark, empty_rows),
            make_documents_df(spark, rows, ITEM_SCHEMA),
        ).collect()
        == []
    )
    (row,) = find_contamination(
        make_documents_df(spark, rows),
        make_documents_df(spark, empty_rows, ITEM_SCHEMA),
    ).collect()
    assert tuple(row) == (1, 2, 0, [], [], False)
