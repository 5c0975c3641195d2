"""Wu-Manber multi-pattern search over word sequences.

The search hashes the last few words of the current window (a block). A shift table gives how far
the window can advance before that block could fall within any pattern, usually most of the window
length. A zero shift means the block is the suffix of some patterns: its hash selects their bucket,
the hash of the window's first block filters the candidates, and the words are compared directly
(Wu and Manber, "A fast algorithm for multi-pattern searching", 1994).
"""

from collections.abc import Iterator

import numpy as np

from marginbook.llm.words import Words, positions_within_runs, extend_hashes

BLOCK_WORDS = 3
# The text is split into lanes of this many words, whose windows advance in one vectorized step.
LANE_WORDS = 256


def pattern_starts(words: Words, ngram_size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Yield n-gram start positions grouped by length; a shorter text counts as a single n-gram."""
    text_lengths = np.repeat(words.counts, words.counts)
    lengths = np.minimum(text_lengths, ngram_size)
    in_bounds = positions_within_runs(words.counts) + lengths <= text_lengths
    for length in np.unique(lengths).tolist():
        yield length, np.flatnonzero(in_bounds & (lengths == length))


class ShiftTable:
    """Initially empty shift table for ``length``-word windows, with more than ``n_slots`` slots."""

    def __init__(self, length: int, n_slots: int = 0):
        self.length = length
        self.block = min(BLOCK_WORDS, (length + 1) // 2)
        self.last = length - self.block
        self.shifts = np.full(
            1 << n_slots.bit_length(), min(self.last + 1, 255), np.uint8
        )

    def entries(
        self, hashes: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return block hashes and minimum shifts for the patterns that begin at ``starts``."""
        min_shifts = np.full(len(hashes), -1)
        for offset in range(self.last + 1):
            min_shifts[starts + offset] = min(self.last - offset, 255)
        block_starts = np.flatnonzero(min_shifts >= 0)
        return self._block_hashes(hashes, block_starts), min_shifts[block_starts]

    def _block_hashes(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        block_hashes = hashes[starts]
        for offset in range(1, self.block):
            block_hashes = extend_hashes(block_hashes, hashes[starts + offset])
        return block_hashes

    def bucket_keys(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Pack each window's suffix hash (high bits) and prefix hash (low bits) into one key."""
        suffix_hashes = self._block_hashes(hashes, starts + self.last)
        return (suffix_hashes >> 32 << 32) | (self._block_hashes(hashes, starts) >> 32)

    def stops(self, words: Words, hashes: np.ndarray) -> np.ndarray:
        """Return the start positions of candidate windows, which the shift table can't skip."""
        n_windows = len(hashes) - self.length + 1
        window_starts = np.arange(0, n_windows, LANE_WORDS)
        lane_ends = np.minimum(window_starts + LANE_WORDS, n_windows)
        candidate_batches = [window_starts[:0]]
        while len(window_starts):
            block_hashes = self._block_hashes(hashes, window_starts + self.last)
            shifts = self.shifts[block_hashes & (len(self.shifts) - 1)]
            candidate_batches.append(window_starts[shifts == 0])
            window_starts = window_starts + np.maximum(shifts, 1)
            is_active = window_starts < lane_ends
            window_starts = window_starts[is_active]
            lane_ends = lane_ends[is_active]
        candidates = np.concatenate(candidate_batches)
        return candidates[
            words.text_of(candidates) == words.text_of(candidates + self.length - 1)
        ]


class WuManber(ShiftTable):
    """Matcher for the ``length``-word patterns that begin at positions ``starts`` in ``source``."""

    def __init__(
        self, source: Words, hashes: np.ndarray, starts: np.ndarray, length: int
    ):
        super().__init__(length, 16 * len(starts))
        block_hashes, shifts = self.entries(hashes, starts)
        np.minimum.at(
            self.shifts, block_hashes & (len(self.shifts) - 1), shifts.astype(np.uint8)
        )
        keys = self.bucket_keys(hashes, starts)
        sort_order = np.argsort(keys)
        self.source = source
        self.keys = keys[sort_order]
        self.firsts = starts[sort_order]

    def search(
        self, words: Words, hashes: np.ndarray
    ) -> Iterator[tuple[int, set[int]]]:
        """Yield each match's start position and the indices of the source texts that contain it.

        Matches never cross text boundaries.
        """
        candidates = self.stops(words, hashes)
        keys = self.bucket_keys(hashes, candidates)
        lows = np.searchsorted(self.keys, keys)
        highs = np.searchsorted(self.keys, keys, "right")
        sources_by_phrase: dict[bytes, set[int]] = {}
        for start, low, high in np.column_stack([candidates, lows, highs])[
            lows < highs
        ].tolist():
            phrase = words.phrase(start, self.length)
            if phrase not in sources_by_phrase:
                bucket = self.firsts[low:high]
                matches = [
                    pos
                    for pos in bucket
                    if self.source.phrase(pos, self.length) == phrase
                ]
                sources_by_phrase[phrase] = set(self.source.text_of(matches).tolist())
            if sources_by_phrase[phrase]:
                yield start, sources_by_phrase[phrase]
