import hashlib
import os
import re
from collections import Counter
from functools import cache
from itertools import accumulate

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marginbook.llm import jobs
from marginbook.llm.encoders import load_encoder
from marginbook.llm.token_alignment import (
    align_tokens,
    count_pairs,
    parse_group_ids,
    score_links,
)
from marginbook.llm.token_windows import WindowAligner
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    to_sorted_tuples,
    add_conflicting_columns,
)
from tests.test_scale import LARGE_SCALE_SETTINGS

EDGE_CASE_TEXTS = [
    " ",
    "  two  spaces ",
    "<|endoftext|> <s></s> <0x41>",
    "it's\n\n they'll",
    "日本語 🤷‍♀️",
]


def paths():
    filenames = jobs.TOKENIZER_FILE, jobs.SECOND_TOKENIZER_FILE
    return [
        os.path.join(os.environ["TOKENIZER_DIR"], filename) for filename in filenames
    ]


@cache
def libraries():
    tokenizer_a = Tokenizer.from_file(paths()[0])
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, sentencepiece.SentencePieceProcessor(model_file=paths()[1])


@cache
def encoders():
    return [load_encoder(path) for path in paths()]


@cache
def plain_alignment(text):
    """Return reference groups and links by pairing the two tokenizers' tokens at each byte."""
    tokenizer_a, tokenizer_b = libraries()
    pieces = [
        (
            bytes([int(piece[3:5], 16)])
            if re.fullmatch("<0x..>", piece)
            else piece.replace("▁", " ").encode()
        )
        for piece in tokenizer_b.encode(text or "", out_type=str)
    ]
    if not text or b"".join(pieces) != f" {text}".encode():
        return [], []
    encoded = tokenizer_a.encode(f" {text}", add_special_tokens=False)
    a_ids = encoded.ids
    b_ids = tokenizer_b.encode(text)
    tokenizations = encoded.tokens, pieces
    token_index_by_byte = (
        [i for i, token in enumerate(tokens) for _ in token] for tokens in tokenizations
    )
    links = sorted(set(zip(*token_index_by_byte, strict=True)))
    groups = []
    prev_link = (None, None)
    for link in links:
        if link[0] != prev_link[0] and link[1] != prev_link[1]:
            groups.append(([], []))
        for side, ids in enumerate([a_ids, b_ids]):
            if link[side] != prev_link[side]:
                groups[-1][side].append(ids[link[side]])
        prev_link = link
    return groups, [(a_ids[a], b_ids[b]) for a, b in links]


def spelt(groups):
    return ";".join(
        "|".join(",".join(map(str, side)) for side in group) for group in groups
    )


def reference_rows(rows):
    counts = Counter(link for _, text in rows for link in plain_alignment(text)[1])
    max_counts = Counter()
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    for doc_id, text in rows:
        groups, links = plain_alignment(text)
        token_counts = (sum(len(group[side]) for group in groups) for side in (0, 1))
        n_best = sum(counts[link] == max_counts[link[1]] for link in links)
        scores = n_best, sum(map(counts.get, links))
        yield doc_id, *token_counts, len(groups), len(links), spelt(groups), *scores


@cache
def small_memo():
    return WindowAligner(*encoders(), memo_windows=20)


@given(
    st.lists(
        st.text(st.sampled_from(" \n'the▁é.1") | st.characters(codec="utf-8")),
        min_size=1,
    )
)
@settings(deadline=None, max_examples=300)
def test_windowed_alignment_matches_full_text_alignment(texts):
    actual = pa.table(small_memo().align(pa.array(texts))).to_pylist()
    for text, row in zip(texts, actual, strict=True):
        groups, links = plain_alignment(text)
        assert (row["groups"], row["n_groups"]) == (spelt(groups), len(groups))
        assert {
            (link["a_id"], link["b_id"]): link["n"] for link in row["links"]
        } == Counter(links)


def test_window_alignments_are_cached():
    aligner = WindowAligner(*encoders())
    texts = ["one two one two", "two one three", "three  three"]
    cache_sizes = [
        aligner.align(pa.array([text])) and len(aligner.memo) for text in texts
    ]
    assert cache_sizes == list(accumulate([2, 1, 1]))


def test_very_long_runs_are_encoded_without_splitting():
    texts = [" " * 1_100_000 + "x", "ab" * 40_000]
    expected = [libraries()[0].encode(f" {text}").ids for text in texts]
    assert encoders()[0].encode(texts) == expected


@pytest.mark.parametrize("max_broadcast", [0, 10**6])
def test_edge_case_rows_match_brute_force(spark, configure, max_broadcast):
    configure(LARGE_SCALE_SETTINGS)
    texts = [
        *EDGE_CASE_TEXTS,
        "a lossy ▁ text",
        *(generate_text(n, 30, vocabulary=20) for n in range(20)),
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    scored_df = score_links(
        align_tokens(make_documents_df(spark, rows), *paths()), max_broadcast
    )
    assert to_sorted_tuples(scored_df.collect()) == to_sorted_tuples(
        reference_rows(rows)
    )


def test_parses_group_ids_and_marks_all_tied_pairs_as_best(spark):
    aligned_df = align_tokens(
        make_documents_df(spark, [(1, "unbelievably 12 13"), (2, None)]), *paths()
    )
    actual = dict(aligned_df.select("doc_id", parse_group_ids()).collect())
    assert actual == {1: plain_alignment("unbelievably 12 13")[0], 2: []}
    tied_pairs = (
        count_pairs(aligned_df)
        .filter(f"b_id = {libraries()[1].piece_to_id('1')}")
        .collect()
    )
    assert [(row.n_links, row.best) for row in tied_pairs] == [(1, True)] * 2
    assert (
        score_links(add_conflicting_columns(aligned_df)).first()["odd.name"] == "extra"
    )


def test_handles_empty_input(spark):
    assert (
        score_links(align_tokens(make_documents_df(spark, []), *paths())).collect()
        == []
    )


def test_job_matches_brute_force(spark):
    sf_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = jobs.read(spark, sf_dir, "documents").select("doc_id", "text").collect()
    expected = [
        (
            *leading_fields,
            n_best,
            count_sum,
            groups and hashlib.sha256(groups.encode()).hexdigest(),
        )
        for *leading_fields, groups, n_best, count_sum in reference_rows(rows)
    ]
    assert to_sorted_tuples(
        jobs.token_alignments(spark, sf_dir).collect()
    ) == to_sorted_tuples(expected)
