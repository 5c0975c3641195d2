"""Small synthetic corpora and pure-Python reference implementations of the tokenization rules."""

import random
import re

DOCUMENT_SCHEMA = "doc_id long, text string"


def generate_text(seed, n_words, vocabulary=5000):
    """Generate random text that is deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


# Null, empty, blank and very long texts, null and duplicate IDs, and a duplicate row.
EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \n\t "),
    (904, "Ünï ÇODE wörds, İKK and_more\x00here 😀"),
    (905, generate_text("long", 60_000)),
    (None, "a text without an id"),
    (None, None),
    (906, "a row that comes twice"),
    (906, "a row that comes twice"),
    (906, "another text under the same id"),
]


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def add_conflicting_columns(df):
    """Add columns whose names collide with the operators' internal columns."""
    column_names = "row key label score block site lines hits found n_words epoch rank place odd.name"
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in column_names.split())
    )


def make_documents_df(spark, rows, schema=DOCUMENT_SCHEMA):
    return add_conflicting_columns(spark.createDataFrame(rows, schema).coalesce(3))


def to_sorted_tuples(rows):
    return sorted(map(tuple, rows), key=repr)
