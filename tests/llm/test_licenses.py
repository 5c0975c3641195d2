import random
from itertools import combinations_with_replacement, product

import pytest

from marginbook.llm import licenses
from marginbook.llm.license_templates import (
    NAME_TEMPLATES,
    NOTICE_TEMPLATES,
    PASSAGE_TEMPLATES,
    LicenseTemplate,
)
from marginbook.llm.licenses import scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    to_sorted_tuples,
    words_of,
)
from tests.support import get_final_plan


def test_exact_phrase_matches_equal_brute_force(spark):
    templates = NAME_TEMPLATES + NOTICE_TEMPLATES
    rng = random.Random(3)
    vocabulary = "MIT mit, License license\nApache general-public CC by NC licenses élicense".split(
        " "
    )
    rows = [
        (n, " ".join(rng.choices(vocabulary, k=n))) for n in range(80)
    ] + EDGE_CASE_ROWS
    rows += [(None, "MIT license mit license")] * 2
    phrases = [words_of(template.text) for template in templates]

    def find_matches(words):
        candidates = (
            (pos, n) for pos in range(len(words)) for n in range(len(phrases))
        )
        return [
            (pos, n)
            for pos, n in candidates
            if words[pos : pos + len(phrases[n])] == phrases[n]
        ]

    actual = scan_licenses(make_documents_df(spark, rows), templates).collect()
    assert to_sorted_tuples(
        (
            row.doc_id,
            row.n_words,
            [(span.first_word, span.template) for span in row.spans],
        )
        for row in actual
    ) == to_sorted_tuples(
        (n, len(words_of(text)), find_matches(words_of(text))) for n, text in rows
    )


def test_edited_passage_matches_as_one_span_and_fragments_do_not_match(spark):
    (grant,) = (
        words_of(template.text)
        for template in PASSAGE_TEMPLATES
        if template.label == "mit"
    )
    edited = [*grant[:20], "two", "more", *grant[20:40], *grant[43:]]
    chunks = [grant[pos : pos + 10] for pos in range(0, len(grant), 10)]
    texts = [edited, grant + grant, grant[:30], sum(reversed(chunks), [])]
    rows = [
        (n, f"{generate_text(n, 10)} {' '.join(words)} the end")
        for n, words in enumerate(texts)
    ]
    actual = sorted(scan_licenses(make_documents_df(spark, rows)).collect())
    size = len(grant)
    assert [
        [(s.label, s.first_word, s.n_words, s.score) for s in row.spans]
        for row in actual
    ] == [
        [("mit", 10, size - 1, (size - 3) / size)],
        [("mit", 10, size, 1.0), ("mit", 10 + size, size, 1.0)],
        [],
        [],
    ]


def get_grant_spans(spark, texts):
    rows = [(n, " ".join(words)) for n, words in enumerate(texts)]
    results = sorted(scan_licenses(make_documents_df(spark, rows)).collect())
    return [[(s.first_word, s.n_words, s.score) for s in row.spans] for row in results]


def test_edit_length_is_limited_only_by_score_threshold(spark):
    (grant,) = (
        words_of(template.text)
        for template in PASSAGE_TEMPLATES
        if template.label == "mit"
    )
    with_insertions = [
        grant[:33] + generate_text(n, n).split() + grant[33:] for n in range(1, 30)
    ]
    with_deletions = [grant[:23] + grant[23 + n :] for n in range(1, 22)]
    assert get_grant_spans(spark, with_insertions) == [
        [(0, n, 67 / n)] for n in range(68, 96)
    ] + [[]]
    assert get_grant_spans(spark, with_deletions) == [
        [(0, n, n / 67)] for n in range(66, 46, -1)
    ] + [[]]


def test_random_edit_scores_match_brute_force(spark):
    """Search every diagonal band, counting words that are in a trigram shared with the template."""
    (grant,) = (
        words_of(template.text)
        for template in PASSAGE_TEMPLATES
        if template.label == "mit"
    )
    rng, texts, expected = random.Random(8), [], []

    def score_span(matches):
        doc_positions, template_positions = (
            {n + offset for n in side for offset in range(3)} for side in zip(*matches)
        )
        length = max(doc_positions) - min(doc_positions) + 1
        return (
            min(doc_positions),
            length,
            min(len(doc_positions), len(template_positions)) / max(length, len(grant)),
        )

    for _ in range(80):
        words = list(grant)
        for _ in range(rng.randrange(16)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randrange(4)] = ["edit"] * rng.randrange(4)
        pairs = product(range(len(words) - 2), range(len(grant) - 2))
        matches = [(i, j) for i, j in pairs if words[i : i + 3] == grant[j : j + 3]]
        bands = combinations_with_replacement(sorted({i - j for i, j in matches}), 2)
        spans = (
            score_span([(i, j) for i, j in matches if low <= i - j <= high])
            for low, high in bands
        )
        best = min(spans, key=lambda span: (-span[2], span[1], span[0]))
        texts.append(words)
        expected.append([best] * (best[2] >= 0.7))
    assert get_grant_spans(spark, texts) == expected and 5 < expected.count([]) < 60


def test_heavily_repeated_phrase_produces_no_candidates(spark):
    docs_df = make_documents_df(spark, [(1, "permission is hereby granted " * 20_000)])
    _, votes_df = licenses._scan(docs_df, PASSAGE_TEMPLATES)
    assert licenses._find_candidate_runs(licenses._merge_diagonals(votes_df)).isEmpty()


def test_texts_are_tokenized_once(spark, monkeypatch):
    plans = []
    original_materialize = licenses.materialize
    monkeypatch.setattr(
        licenses,
        "materialize",
        lambda df: plans.append(get_final_plan(df)) or original_materialize(df),
    )
    plans.append(
        get_final_plan(scan_licenses(make_documents_df(spark, [(1, "MIT license")])))
    )
    assert "".join(plans).count("ArrowEvalPython") == 1


def test_nearby_template_fragments_do_not_change_passage_span(spark):
    (grant,) = (
        words_of(template.text)
        for template in PASSAGE_TEMPLATES
        if template.label == "mit"
    )
    trailing_fragments = (generate_text(0, 15).split() + grant[-3:]) * 2
    middle_fragments = grant[47:50] + grant[25:28]
    assert get_grant_spans(
        spark, [grant + trailing_fragments, grant + middle_fragments + grant]
    ) == [
        [(0, 67, 1.0)],
        [(0, 67, 1.0), (73, 67, 1.0)],
    ]


def test_handles_empty_input_and_rejects_templates_without_words(spark):
    assert scan_licenses(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="needs a word"):
        scan_licenses(make_documents_df(spark, []), [LicenseTemplate("none", "...")])
