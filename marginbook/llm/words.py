"""Vectorized word tokenization, with words stored as byte ranges and 64-bit hashes in flat arrays."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from marginbook.llm.tasks import map_texts

_SPACE = ord(" ")


def _build_translation_table(separators: bytes) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps the separators to spaces."""
    return bytes.maketrans(separators, b" " * len(separators)).lower()


# Words are delimited by ASCII whitespace, or by any non-alphanumeric ASCII character.
SPLIT_ON_WHITESPACE = _build_translation_table(b" \t\n\v\f\r")
SPLIT_ON_PUNCTUATION = _build_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# The constants of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 mixing function."""
    values = values + _GOLDEN_GAMMA
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def extend_hashes(sequence_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Return the hashes of word sequences after appending one word to each."""
    return mix64(sequence_hashes * _GOLDEN_GAMMA + word_hashes)


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within consecutive runs of the given lengths."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, stored as byte ranges into one buffer.

    Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` has words ``bounds[t]:bounds[t+1]``.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, translation_table: bytes) -> "Words":
        """Split each text into words. Null texts have no words."""
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        # Pad the buffer so an eight-byte read from any offset within a word stays in bounds.
        data = b" ".join([b"", *encoded, b" " * 8]).translate(translation_table)
        is_word_byte = np.frombuffer(data, np.uint8) != _SPACE
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        text_starts = np.cumsum([1, *(len(text) + 1 for text in encoded)])
        return cls(data, starts, ends, np.searchsorted(starts, text_starts))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def phrase(self, start: int, length: int) -> bytes:
        """Return ``length`` consecutive words from word ``start``, joined by single spaces."""
        return b" ".join(
            self.data[self.starts[start] : self.ends[start + length - 1]].split()
        )

    def read(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Read byte ranges of up to eight bytes as little-endian unsigned 64-bit integers."""
        strided_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return strided_view[starts] & _LOW_BYTE_MASKS[lengths]

    def hashes(self) -> np.ndarray:
        """Hash each word from its eight-byte chunks and their offsets."""
        lengths = self.ends - self.starts
        n_chunks = (lengths + 7) >> 3
        offsets = positions_within_runs(n_chunks) << 3
        remaining = np.repeat(lengths, n_chunks) - offsets
        chunks = self.read(
            np.repeat(self.starts, n_chunks) + offsets, np.minimum(remaining, 8)
        )
        chunk_hashes = extend_hashes(offsets.view(np.uint64), chunks)
        return np.add.reduceat(chunk_hashes, np.cumsum(n_chunks) - n_chunks)

    def to_lists(self) -> pa.Array:
        """Return each text's words as a list of strings."""
        offsets = np.concatenate([[0], np.cumsum(self.ends - self.starts)]).astype(
            np.int32
        )
        data_buffer = pa.py_buffer(self.data.translate(None, b" "))
        words = pa.StringArray.from_buffers(
            len(self.starts), pa.py_buffer(offsets), data_buffer
        )
        return pa.ListArray.from_arrays(self.bounds, words)


def word_count(text: Column | str, translation_table: bytes) -> Column:
    """Count the words in a text. Returns 0 for null."""
    return map_texts(
        lambda texts: pa.array(Words.split(texts, translation_table).counts),
        "long",
        text,
    )


def split_words(text: Column | str, translation_table: bytes) -> Column:
    """Split a text into words, lowercasing A-Z. Returns an empty array for null."""
    return map_texts(
        lambda texts: Words.split(texts, translation_table).to_lists(),
        "array<string>",
        text,
    )
