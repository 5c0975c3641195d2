"""Window-based alignment of two tokenizations of the same texts.

An anchor is a byte offset where both tokenizations have a token that starts with a space. No token
crosses an anchor, so the tokens between two anchors (a window) align the same way in any context.
A window is usually one word. Its alignment is cached, keyed by its two sequences of token ids.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marginbook.llm.encoders import Encoder

MAX_CACHED_WINDOWS = 200_000

_A_ENDS, _B_ENDS, _BOTH_END = 1, 2, 3
_CACHE_SCHEMA = pa.schema(
    {
        "window": pa.large_binary(),
        "groups": pa.string(),
        "n_groups": pa.int64(),
        "pairs": pa.list_(pa.int64()),
    }
)


def _lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def _join_strings(parts: pa.Array, offsets: np.ndarray, separator: str) -> pa.Array:
    lists = pa.ListArray.from_arrays(offsets, parts)
    return pc.binary_join(lists, pa.scalar(separator, parts.type))


@dataclass(frozen=True)
class _Tokens:
    """Flattened token ids for a batch of texts; text ``t`` has ``ids[bounds[t]:bounds[t + 1]]``."""

    ids: np.ndarray
    bounds: np.ndarray

    def only(self, mask: np.ndarray) -> "_Tokens":
        """Drop the tokens of texts where ``mask`` is false, keeping those texts as empty entries."""
        counts = np.diff(self.bounds)
        return _Tokens(
            self.ids[np.repeat(mask, counts)], _lengths_to_offsets(counts * mask)
        )


class _EncoderVocabulary:
    """An encoder with per-id lookup tables: byte length, decimal string and leading-space flag."""

    def __init__(self, encoder: Encoder):
        self.encoder = encoder
        self.spelt = encoder.token_bytes
        self.lengths = pc.binary_length(self.spelt).to_numpy()
        self.names = pa.array(np.arange(len(self.spelt))).cast(pa.string())
        self.spaced = pc.starts_with(self.spelt, " ").to_numpy(zero_copy_only=False)

    def encode(self, texts: list[str]) -> _Tokens:
        id_lists = pa.array(self.encoder.encode(texts), pa.list_(pa.int32()))
        return _Tokens(id_lists.values.to_numpy(), id_lists.offsets.to_numpy())

    def spells(self, tokens: _Tokens, expected: pa.Array) -> np.ndarray:
        """Return whether each text's tokens decode to exactly the expected bytes."""
        decoded = _join_strings(self.spelt.take(tokens.ids), tokens.bounds, "")
        return (
            pc.equal(decoded, expected).fill_null(False).to_numpy(zero_copy_only=False)
        )


class WindowAligner:
    """Aligns the tokens of encoders A and B, caching up to ``memo_windows`` windows."""

    def __init__(self, a: Encoder, b: Encoder, memo_windows: int = MAX_CACHED_WINDOWS):
        self.a = _EncoderVocabulary(a)
        self.b = _EncoderVocabulary(b)
        self.memo_windows = memo_windows
        self.memo = pa.RecordBatch.from_pylist([], _CACHE_SCHEMA)

    def _anchors(
        self, a_ids: np.ndarray, b_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return, for A and B, each window's first token index followed by the token count."""
        a_starts = _lengths_to_offsets(self.a.lengths[a_ids])
        b_starts = _lengths_to_offsets(self.b.lengths[b_ids])
        start_counts = np.zeros(a_starts[-1] + 1, np.uint8)
        start_counts[a_starts[np.append(self.a.spaced[a_ids], True)]] += 1
        start_counts[b_starts[np.append(self.b.spaced[b_ids], True)]] += 1
        return np.flatnonzero(start_counts[a_starts] == 2), np.flatnonzero(
            start_counts[b_starts] == 2
        )

    def _windows(self, a: _Tokens, b: _Tokens) -> tuple[pa.Array, np.ndarray]:
        """Return the packed windows (A ids, then bitwise-inverted B ids) and per-text offsets."""
        a_anchors, b_anchors = self._anchors(a.ids, b.ids)
        ids = np.empty(len(a.ids) + len(b.ids), np.int32)
        ids[np.arange(len(a.ids)) + np.repeat(b_anchors[:-1], np.diff(a_anchors))] = (
            a.ids
        )
        ids[np.arange(len(b.ids)) + np.repeat(a_anchors[1:], np.diff(b_anchors))] = (
            ~b.ids
        )
        buffers = [
            None,
            pa.py_buffer((a_anchors + b_anchors) * ids.itemsize),
            pa.py_buffer(ids),
        ]
        windows = pa.Array.from_buffers(pa.large_binary(), len(a_anchors) - 1, buffers)
        return windows, np.searchsorted(a_anchors, a.bounds)

    def _align_new(self, windows: pa.Array) -> pa.RecordBatch:
        """Compute cache entries for windows.

        Between consecutive token boundaries, exactly one A token overlaps one B token.
        """
        packed = _join_strings(windows, np.array([0, len(windows)]), "")[0].as_py()
        ids = np.frombuffer(packed, np.int32)
        a_ids, b_ids = ids[ids >= 0], ~ids[ids < 0]
        a_ends = _lengths_to_offsets(self.a.lengths[a_ids])
        b_ends = _lengths_to_offsets(self.b.lengths[b_ids])
        end_flags = np.zeros(a_ends[-1] + 1, np.uint8)
        end_flags[a_ends] |= _A_ENDS
        end_flags[b_ends] |= _B_ENDS
        ends = np.flatnonzero(end_flags)
        a_next, b_next = (
            np.cumsum(end_flags[ends] & flag > 0) - 1 for flag in (_A_ENDS, _B_ENDS)
        )
        pairs = (
            a_ids[a_next[:-1]].astype(np.int64) * len(self.b.spelt) + b_ids[b_next[:-1]]
        )

        is_shared = end_flags[ends] == _BOTH_END
        a_groups = _join_strings(self.a.names.take(a_ids), a_next[is_shared], ",")
        b_groups = _join_strings(self.b.names.take(b_ids), b_next[is_shared], ",")
        id_offsets = (
            _lengths_to_offsets(pc.binary_length(windows).to_numpy()) // ids.itemsize
        )
        byte_offsets = a_ends[_lengths_to_offsets(ids >= 0)[id_offsets]]
        group_offsets = np.searchsorted(ends[is_shared], byte_offsets)
        groups = _join_strings(
            pc.binary_join_element_wise(a_groups, b_groups, "|"), group_offsets, ";"
        )
        links = pa.ListArray.from_arrays(np.searchsorted(ends, byte_offsets), pairs)
        return pa.record_batch(
            [windows, groups, np.diff(group_offsets), links], schema=_CACHE_SCHEMA
        )

    def _recall(self, windows: pa.Array) -> pa.RecordBatch:
        """Return the cache entry for each window, computing it on a cache miss.

        Frequent windows tend to appear early, so a full cache keeps its oldest entries.
        """
        n_cached = len(self.memo)
        encoded = pa.concat_arrays([self.memo["window"], windows]).dictionary_encode()
        entries = pa.concat_batches(
            [self.memo, self._align_new(encoded.dictionary[n_cached:])]
        )
        self.memo = entries[: self.memo_windows]
        return entries.drop_columns("window").take(encoded.indices[n_cached:])

    def _count_links(self, pairs: np.ndarray, n_links: np.ndarray) -> pa.Array:
        """Count the links per distinct id pair in each text."""
        shape = len(n_links), len(self.a.spelt), len(self.b.spelt)
        text_offsets = np.arange(len(n_links) + 1) * shape[1] * shape[2]
        flat_indices, counts = np.unique(
            np.repeat(text_offsets[:-1], n_links) + pairs, return_counts=True
        )
        _, a_ids, b_ids = np.unravel_index(flat_indices, shape)
        fields = [field.astype(np.int32) for field in (a_ids, b_ids, counts)]
        links = pa.StructArray.from_arrays(fields, ["a_id", "b_id", "n"])
        return pa.ListArray.from_arrays(
            np.searchsorted(flat_indices, text_offsets), links
        )

    def align(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Compute the columns described in :func:`marginbook.llm.token_alignment.align_tokens`."""
        text_list = texts.fill_null("").to_pylist()
        expected = pa.array(
            [f" {text}" if text else None for text in text_list], pa.large_binary()
        )
        a = self.a.encode(text_list)
        b = self.b.encode(text_list)
        is_lossless = self.a.spells(a, expected) & self.b.spells(b, expected)
        a, b = a.only(is_lossless), b.only(is_lossless)
        windows, window_offsets = self._windows(a, b)
        entries = self._recall(windows)
        n_links = np.diff(entries["pairs"].offsets.to_numpy()[window_offsets]).astype(
            np.int64
        )
        return {
            "n_a": pa.array(np.diff(a.bounds)),
            "n_b": pa.array(np.diff(b.bounds)),
            "n_groups": pa.array(
                np.diff(
                    _lengths_to_offsets(entries["n_groups"].to_numpy())[window_offsets]
                )
            ),
            "n_links": pa.array(n_links),
            "groups": _join_strings(entries["groups"], window_offsets, ";"),
            "links": self._count_links(entries["pairs"].values.to_numpy(), n_links),
        }
