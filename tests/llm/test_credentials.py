"""Tests for credential scanning. All keys, passwords, accounts and hosts are fake."""

import hashlib
import random
import re

import pytest
import regex

from marginbook.llm import credentials, jobs
from marginbook.llm.credential_parts import CREDENTIAL_PATTERNS, SCOPE_DELIMITER
from marginbook.llm.credentials import scan_credentials
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, to_sorted_tuples
from tests.support import get_final_plan

FAKE_ACCESS_KEY_ID = "AKIA" + "MADEUP00" * 2
FAKE_SECRET_KEY = "madeUp/Key" * 4
FAKE_HEX_TOKEN = "abc123" * 4
FAKE_UUID = "00000000-1111-2222-3333-abcdefabcdef"

FRAGMENTS = [
    *(
        FAKE_ACCESS_KEY_ID,
        FAKE_ACCESS_KEY_ID[:-1],
        "AKIA",
        FAKE_SECRET_KEY,
        FAKE_UUID,
        FAKE_HEX_TOKEN,
        "f" * 23,
        "😀é",
        "ſecret=abcdefg",
    ),
    *(
        "Password",
        "TOKEN",
        "api_key",
        "secret",
        "pwd",
        "user",
        "host",
        "db://",
        "me:pw@",
        "a.b",
    ),
    *("=", "=", " : ", '"', "'", "abc", "x" * 30, " ", " ", "\n", "\n\n", "\n[next]\n"),
]


def generate_fuzz_rows():
    rng = random.Random(4)
    return [
        (n, "".join(rng.choices(FRAGMENTS, k=n % 90))) for n in range(600)
    ] + EDGE_CASE_ROWS


def get_detected_spans(spark, *texts, **options):
    rows = sorted(
        scan_credentials(
            make_documents_df(spark, list(enumerate(texts))), **options
        ).collect()
    )
    return [
        [(s.kind, texts[doc_id][s.start : s.end]) for s in spans]
        for doc_id, spans in rows
    ]


def test_weak_matches_require_a_nearby_complementary_match(spark):
    cases = {
        f"😀 {FAKE_ACCESS_KEY_ID}\n{FAKE_SECRET_KEY}": [
            ("access", FAKE_ACCESS_KEY_ID),
            ("secret_key", FAKE_SECRET_KEY),
        ],
        "user: bob, pwd: h!2": [("account", "bob"), ("passphrase", "h!2")],
        "db://bob:h2@db.example:54/x": [
            ("url_login", "bob:h2"),
            ("url_host", "db.example:54"),
        ],
        "host=a.example token=abcdef": [
            ("host", "a.example"),
            ("assign", "token=abcdef"),
        ],
        f'token = "{FAKE_HEX_TOKEN}"': [
            ("assign", f'token = "{FAKE_HEX_TOKEN}'),
            ("hex", FAKE_HEX_TOKEN),
        ],
        f"API_KEY: {FAKE_ACCESS_KEY_ID}": [
            ("assign", f"API_KEY: {FAKE_ACCESS_KEY_ID}"),
            ("access", FAKE_ACCESS_KEY_ID),
        ],
        f"client_id=app {FAKE_UUID}": [("account", "app"), ("uuid_key", FAKE_UUID)],
        f"{FAKE_ACCESS_KEY_ID}\n \r\n{FAKE_SECRET_KEY}": [
            ("access", FAKE_ACCESS_KEY_ID)
        ],
        "[one]\nuser=bob\n[two]\npwd=h!2": [],
        f"{FAKE_SECRET_KEY} {FAKE_UUID} pwd=h!2": [],
        f"user=bob https://a.example\n\nhttps://a.example/ {FAKE_SECRET_KEY}": [],
        f"client_id={FAKE_UUID}": [],
        "user=bob pwd=${SECRET} bypass=yes db://bob:${SECRET}@a.example": [],
    }
    assert dict(zip(cases, get_detected_spans(spark, *cases))) == cases


def test_max_distance_is_exact_in_both_directions_across_bucket_boundaries(spark):
    cases = [
        (offset, gap, direction)
        for offset in range(12)
        for gap in (10, 11)
        for direction in (1, -1)
    ]
    texts = [
        " " * offset
        + (" " * gap).join([FAKE_ACCESS_KEY_ID, FAKE_SECRET_KEY][::direction])
        for offset, gap, direction in cases
    ]
    actual = get_detected_spans(spark, *texts, reach=10)
    assert [len(spans) for spans in actual] == [1 + (gap == 10) for _, gap, _ in cases]


def reference_spans(text, max_distance):
    """Yield the expected spans by brute-force pairwise comparison of all candidates."""
    text = text.encode("ascii", "replace").decode()
    scope_boundaries = [
        match.start() for match in regex.finditer(SCOPE_DELIMITER, text, regex.ASCII)
    ]
    candidates = sorted(
        (
            match.start(1),
            rank,
            match.end(1),
            sum(boundary <= match.start(1) for boundary in scope_boundaries),
            rule,
        )
        for rank, rule in enumerate(CREDENTIAL_PATTERNS)
        for match in regex.finditer(
            f"(?:{rule.lead})({rule.pattern})", text, regex.ASCII
        )
        if regex.search(rule.check, match[1], regex.ASCII)
    )
    for start, rank, end, scope, rule in candidates:
        partners = sorted(
            (other_start, other_rule.kind)
            for other_start, _, other_end, other_scope, other_rule in candidates
            if other_rule.role in rule.completed_by
            or rule.role in other_rule.completed_by
            if other_scope == scope
            and 0 <= max(other_start - end, start - other_end) <= max_distance
        )
        if rule.strong or partners:
            yield start, rank, end, partners


def test_linked_spans_match_brute_force(spark):
    rows = generate_fuzz_rows()
    actual = [
        (doc_id, [(*span[:3], list(map(tuple, span.partners))) for span in spans])
        for doc_id, spans in scan_credentials(
            make_documents_df(spark, rows), reach=60
        ).collect()
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (doc_id, list(reference_spans(text or "", 60))) for doc_id, text in rows
    )
    assert sum(bool(partners) for _, spans in actual for *_, partners in spans) > 200


def reference_digest(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
    matches_by_kind = {
        "assign": [
            match
            for match in re.finditer(assignment_pattern, text)
            if len(match[2]) >= 6
        ],
        "access": [
            match for match in re.finditer("AKIA[A-Z0-9]+", text) if len(match[0]) >= 20
        ],
        "hex": [
            match for match in re.finditer("[0-9a-f]+", text) if len(match[0]) >= 24
        ],
    }
    unsorted_spans = (
        (kind, *m.span()) for kind in matches_by_kind for m in matches_by_kind[kind]
    )
    spans = sorted(unsorted_spans, key=lambda span: span[1])
    serialized = ",".join(":".join(map(str, span)) for span in spans)
    return (
        *map(len, matches_by_kind.values()),
        hashlib.sha256(serialized.encode()).hexdigest(),
    )


def test_strong_patterns_match_reference_regexes(spark, data_dir, sample_dir):
    rows = generate_fuzz_rows() + [(700, "secret=token :abcdefg")] * 2
    rows += jobs.read(spark, sample_dir, "documents").select("doc_id", "text").collect()
    make_documents_df(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    actual = jobs.secret_spans(spark, data_dir).drop("spans").collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (doc_id, *reference_digest(text or "")) for doc_id, text in rows
    )


def test_assignment_span_starts_at_variable_name(spark, data_dir):
    text = f"😀 Token = '{FAKE_HEX_TOKEN}' passwd=short"
    make_documents_df(spark, [(1, text)]).write.parquet(f"{data_dir}/documents.parquet")
    spans = "assign:2:35,hex:11:35"
    digest = hashlib.sha256(spans.encode()).hexdigest()
    assert tuple(jobs.secret_spans(spark, data_dir).first()) == (
        1,
        1,
        0,
        1,
        digest,
        spans,
    )


def test_large_credential_dump_links_only_nearby_matches(spark):
    result_df = scan_credentials(
        make_documents_df(spark, [(1, "user=bob pwd=h!2\n" * 20_000)]), reach=20
    )
    max_partners_expr = "array_max(transform(spans, span -> size(span.partners)))"
    assert tuple(result_df.selectExpr("size(spans)", max_partners_expr).first()) == (
        40_000,
        2,
    )


def test_plans_have_no_python_udfs_or_cross_joins(spark, sample_dir, monkeypatch):
    plans = []
    original_materialize = credentials.materialize
    monkeypatch.setattr(
        credentials,
        "materialize",
        lambda df: plans.append(get_final_plan(df)) or original_materialize(df),
    )
    plans.append(get_final_plan(jobs.secret_spans(spark, sample_dir)))
    assert not re.search("Python|Arrow|Pandas|RDD|Cartesian|NestedLoop", "".join(plans))


def test_accepts_empty_input_and_rejects_empty_pattern_list(spark):
    assert scan_credentials(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="needs a part"):
        scan_credentials(make_documents_df(spark, []), parts=[])
