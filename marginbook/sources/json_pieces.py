"""Split files containing a large JSON array into smaller arrays (chunks) without parsing them.

A split point is a comma between two elements of the top-level array. A byte's nesting depth, and
whether it is inside a string, depend on all preceding bytes. Each block is therefore summarized for
both starting states (inside and outside a string), a prefix sum over the blocks resolves the actual
state, and each block then finds its first split point (see Langdale and Lemire, "Parsing gigabytes
of JSON per second", 2019). Tasks only process one block or chunk at a time.

The chunks are well-formed, non-empty arrays if and only if the input was a well-formed array.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, first, lead, lit

from marginbook.operators.relational import union_by_name
from marginbook.sources.files import materialize
from marginbook.sources.task_files import (
    inspect_files,
    read_ranges,
    repartition_by_size,
)

# Pickle the task functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PIECE_BYTES = 1 << 20

_WHITESPACE_BYTES = b" \t\n\r"
# All bytes that are valid outside string literals in JSON.
_JSON_SYNTAX_BYTES = (
    _WHITESPACE_BYTES + b'"[]{}:,+-.0123456789eE' + b"true" + b"false" + b"null"
)

_BLOCK_SUMMARY_SCHEMA = pa.schema(
    dict.fromkeys(
        ["n_quotes", "rise_from_outside", "rise_from_inside", "first_byte"], pa.int64()
    )
)
_SPLIT_POINTS_SCHEMA = pa.schema(
    {"cut": pa.int64(), "n_cuts": pa.int64(), "broken": pa.bool_()}
)


def _is_escaped(source: pa.NativeFile, position: int) -> bool:
    """Return whether an odd number of backslashes immediately precedes ``position``."""
    run_start = position
    while run_start and source.read_at(1, run_start - 1) == b"\\":
        preceding = source.read_at(min(run_start, 4096), max(run_start - 4096, 0))
        run_start -= len(preceding) - len(preceding.rstrip(b"\\"))
    return (position - run_start) % 2 == 1


def _read_block(
    source: pa.NativeFile, row: dict
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's bytes, with the running quote parity and depth delta at each byte."""
    block = source.read_at(row["stop"] - row["start"], row["start"])
    if _is_escaped(source, row["start"]):
        block = b"_" + block[1:]
    byte_values = np.frombuffer(
        block.replace(b"\\\\", b"__").replace(b'\\"', b"__"), np.uint8
    )
    delta_by_byte = np.zeros(256, np.int8)
    delta_by_byte[list(b"[{")], delta_by_byte[list(b"]}")] = 1, -1
    return (
        byte_values,
        np.logical_xor.accumulate(byte_values == ord('"')),
        delta_by_byte[byte_values],
    )


def _summarise_block(source: pa.NativeFile, row: dict) -> dict:
    byte_values, quote_parity, depth_deltas = _read_block(source, row)
    return {
        "n_quotes": np.count_nonzero(byte_values == ord('"')),
        "rise_from_outside": depth_deltas[~quote_parity].sum(),
        "rise_from_inside": depth_deltas[quote_parity].sum(),
        "first_byte": next(iter(byte_values.tobytes().lstrip(_WHITESPACE_BYTES)), None),
    }


def _find_split_points(source: pa.NativeFile, row: dict) -> dict:
    byte_values, quote_parity, depth_deltas = _read_block(source, row)
    outside_string = quote_parity == row["in_string"]
    depths = row["depth"] + np.cumsum(depth_deltas * outside_string)
    split_points = np.flatnonzero(
        outside_string & (depths == 1) & (byte_values == ord(","))
    )
    return {
        "cut": row["start"] + split_points[0] if len(split_points) else None,
        "n_cuts": len(split_points),
        "broken": bool(
            byte_values[outside_string].tobytes().translate(None, _JSON_SYNTAX_BYTES)
        ),
    }


def _split_into_chunks(large: DataFrame, folder: str) -> DataFrame:
    """Return the ``start``, ``stop`` and ``first_record`` of each chunk of each ``file``.

    A file that isn't an array is not split. A file containing a byte that is invalid in JSON yields
    a single empty chunk, which is enough for it to be flagged as malformed.
    """
    block_starts = explode(expr(f"sequence(0, size - 1, {PIECE_BYTES}L)")).alias(
        "start"
    )
    blocks = large.select("file", "size", block_starts)
    blocks = blocks.withColumn("stop", expr(f"least(start + {PIECE_BYTES}, size)"))
    file_window = Window.partitionBy("file").orderBy("start")

    def sum_preceding(expression: str) -> Column:
        preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
        return coalesce(F.sum(expr(expression)).over(preceding_window), lit(0))

    block_states = materialize(
        inspect_files(
            repartition_by_size(blocks), folder, _summarise_block, _BLOCK_SUMMARY_SCHEMA
        )
        .withColumn("in_string", sum_preceding("n_quotes") % 2 == 1)
        .withColumn(
            "depth", sum_preceding("if(in_string, rise_from_inside, rise_from_outside)")
        )
        .withColumn("is_array", first("first_byte", True).over(file_window) == ord("["))
    )
    split_points = inspect_files(
        repartition_by_size(block_states),
        folder,
        _find_split_points,
        _SPLIT_POINTS_SCHEMA,
    ).withColumns(
        {
            "n_before": sum_preceding("n_cuts"),
            "broken": F.max("broken").over(Window.partitionBy("file")),
        }
    )
    chunk_starts = """inline(array_compact(array(
        if(start = 0, named_struct('start', 0L, 'first_record', 0L), NULL),
        if(is_array AND NOT broken AND n_cuts > 0,
           named_struct('start', cut + 1, 'first_record', n_before + 1), NULL))))"""
    chunk_stop = coalesce(
        lead("start").over(file_window) - 1, expr("if(broken, 0, size)")
    )
    chunks = split_points.selectExpr("file", "size", "broken", chunk_starts).withColumn(
        "stop", chunk_stop
    )
    return materialize(chunks.drop("size", "broken"))


def read_bodies(listed: DataFrame, folder: str) -> DataFrame:
    """Read each listed ``file`` into a ``body`` column, with one row per chunk for large arrays.

    Each chunk is a standalone JSON array, and ``first_record`` is the index of its first element in
    the original array. That column is null for files that are not split.
    """
    listed = materialize(listed)
    large = listed.filter(col("size") > PIECE_BYTES)
    byte_ranges = listed.selectExpr(
        "*", "0L AS start", "size AS stop", "0L AS first_record"
    )
    if not large.isEmpty():
        small = byte_ranges.filter(col("size") <= PIECE_BYTES)
        byte_ranges = union_by_name(
            small, large.join(_split_into_chunks(large, folder), "file")
        )
    return read_ranges(byte_ranges, folder).selectExpr(
        *listed.columns,
        "if(stop - start < size, first_record, NULL) AS first_record",
        "if(start > 0, '[', '') || CAST(content AS string) || if(stop < size, ']', '') AS body",
    )
