import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from marginbook.llm.components import label_components
from marginbook.llm.simhash import (
    drop_near_duplicates,
    label_fingerprints,
    near_duplicate_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    to_sorted_tuples,
)


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_groups(fingerprints, max_distance):
    """Map each fingerprint to its near-duplicate group by comparing all pairs."""
    groups = {value: {value} for value in fingerprints}
    for left, right in combinations(groups, 2):
        if (
            (left ^ right) % 2**64
        ).bit_count() <= max_distance and left not in groups[right]:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return groups


def partition(pairs):
    groups = {}
    for member, label in pairs:
        groups.setdefault(label, set()).add(member)
    return set(map(frozenset, groups.values()))


ROWS = [
    *((n, generate_text(n % 5, 1500) + f" ending{n}" * (n % 3)) for n in range(30)),
    (30, "Two  WORDS"),
    (31, "two\nwords"),
    *EDGE_CASE_ROWS,
]


def test_groups_match_brute_force(spark):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in ROWS]
    groups = reference_groups([value for _, value in fingerprints], 2)

    def get_group_id(fingerprint):
        ids = {doc_id for doc_id, other in fingerprints if other in groups[fingerprint]}
        return min(ids - {None}, default=None)

    actual = near_duplicate_groups(make_documents_df(spark, ROWS)).collect()
    assert to_sorted_tuples(
        (n, value % 2**64, group) for n, value, group in actual
    ) == to_sorted_tuples((n, value, get_group_id(value)) for n, value in fingerprints)
    assert any(len(group) > 1 for group in groups.values())


@pytest.mark.parametrize("max_distance, max_bucket", [(2, 60), (3, 1000)])
def test_skewed_buckets_do_not_lose_matches(spark, max_distance, max_bucket):
    rng = random.Random(1)
    flip_masks = (sum(1 << bit for bit in rng.sample(range(22), 4)) for _ in range(700))
    fingerprints = {-0x1234_5678_9ABC_DEF0 ^ mask for mask in flip_masks}
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    actual = label_fingerprints(fingerprints_df, max_distance, max_bucket).collect()
    assert partition(actual) == set(
        map(frozenset, reference_groups(fingerprints, max_distance).values())
    )


def test_connected_components_span_multiple_batches(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "150"})
    edges = [(n, n + 1) for n in range(300)] + [(-1, -n) for n in range(2, 300)]
    random.Random(2).shuffle(edges)
    actual = label_components(
        spark.createDataFrame(edges, "left long, right long")
    ).collect()
    assert partition(actual) == {frozenset(range(301)), frozenset(range(-299, 0))}
    assert len(actual) == 600


def test_keeps_one_complete_row_per_group(spark):
    docs_df = make_documents_df(
        spark,
        [
            (7, generate_text(1, 99)),
            (3, generate_text(1, 99)),
            (None, generate_text(1, 99)),
            *EDGE_CASE_ROWS,
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [
        (3, generate_text(1, 99)),
        *(EDGE_CASE_ROWS[i] for i in (0, 3, 4, 5, 7, 9)),
    ]
    assert to_sorted_tuples(
        row[:2] for row in deduplicated_df.collect()
    ) == to_sorted_tuples(expected)


def test_handles_empty_input(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).collect() == []
