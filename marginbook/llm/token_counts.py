"""Token counts for every prefix of a text, and token budget queries based on them.

:func:`token_count_deltas` encodes each text once into a compact column that can be persisted. The
other functions read only that column, so trying a different context length needs neither the
tokenizer nor the text.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import substring

from marginbook.llm.prefix_bpe import PrefixTokenCounter
from marginbook.llm.tasks import map_texts, broadcast_by_value

_BUDGET_FIT_TYPE = pa.struct(
    {"n_tokens": pa.int64(), "fit_chars": pa.int64(), "fit_tokens": pa.int64()}
)


def token_count_deltas(
    spark: SparkSession, text: Column | str, tokenizer_file: str
) -> Column:
    """Return delta-encoded prefix token counts as a binary column, one signed byte per character.

    The first ``n`` bytes sum to the exact token count of the first ``n`` characters when encoded
    on their own. ``tokenizer_file`` is a byte-level BPE tokenizer in the JSON format of the
    ``tokenizers`` library, and is read on the driver. No special tokens are added, but one that
    appears literally in a text counts as one token.

    Null is treated as empty text, which produces no bytes. Texts are not truncated. Rows are
    processed independently, so duplicates get equal values and empty input gives empty output.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        counter = broadcast_by_value(spark, PrefixTokenCounter(file.read()))

    def compute_deltas(texts: pa.Array) -> pa.Array:
        deltas = map(counter.value.steps, texts.fill_null("").to_pylist())
        return pa.array(deltas, pa.binary())

    return map_texts(compute_deltas, "binary", text)


def _prefix_counts(steps: bytes | None) -> np.ndarray:
    return np.frombuffer(b"\0" + (steps or b""), np.int8).cumsum(dtype=np.int64)


def _fit_budget_batch(budget: int, column: pa.Array) -> pa.Array:
    results = []
    for counts in map(_prefix_counts, column.to_pylist()):
        n_chars = np.flatnonzero(counts <= budget)[-1]
        results.append((counts[-1], n_chars, counts[n_chars]))
    return pa.array(results, _BUDGET_FIT_TYPE)


def fit_token_budget(steps: Column | str, budget: int) -> Column:
    """Return a struct of the text's ``n_tokens`` and the ``fit_chars`` and ``fit_tokens`` of its
    longest prefix with at most ``budget`` tokens.

    Counts can decrease as a word is completed, so a shorter prefix may still exceed the budget.
    """
    if budget < 0:
        raise ValueError("a token budget can't be negative")
    return_type = "struct<n_tokens long, fit_chars long, fit_tokens long>"
    return map_texts(partial(_fit_budget_batch, budget), return_type, steps)


def tokens_in_prefix(steps: Column | str, n_chars: Column | int) -> Column:
    """Count the tokens in a text's first ``n_chars`` characters, or 0 if ``n_chars`` is null."""
    return fit_token_budget(substring(steps, 1, n_chars), 0)["n_tokens"]
