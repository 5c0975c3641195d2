"""Helpers for running vectorized text functions in Spark tasks, in chunks of bounded size."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, isnotnull, struct, when, xxhash64

PIECE_BYTES = 1 << 20


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = PIECE_BYTES
) -> Iterator[slice]:
    """Split a batch into slices of about ``chunk_bytes`` bytes, without splitting any text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    chunk_ids = (np.cumsum(lengths) - lengths) // chunk_bytes
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(texts)]
    return (slice(start, stop) for start, stop in pairwise(boundaries))


def map_texts(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str
) -> Column:
    """Apply ``func`` to a text column chunk by chunk, as an Arrow UDF of type ``return_type``."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in iter_text_chunks(texts)]
        )

    return arrow_udf(apply, return_type)(text)


class _PickleByValue:
    """Wrapper that unpickles as the wrapped object, serializing its class instead of importing it."""

    def __init__(self, value: Any):
        self.value = value

    def __reduce__(self):
        return cloudpickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_by_value(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an object of bounded size. Each Python worker caches it across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def document_key() -> Column:
    """Build a composite key that identifies documents even if ``doc_id`` is null or duplicated."""
    # A nullable digest matches the stored type, so joins need no cast and no extra shuffle.
    return struct("doc_id", when(isnotnull("text"), xxhash64("text")).alias("digest"))
