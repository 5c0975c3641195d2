"""Memory-efficient longest common subsequence (LCS) for long sequences.

Each row of the dynamic programming (DP) table is a bit vector stored as one integer (Hyyrö,
"Bit-parallel LCS-length computation revisited", 2004). Tables that would still be too large are
split recursively using Hirschberg's algorithm ("A linear space algorithm for computing maximal
common subsequences", 1975).
"""

from collections.abc import Hashable, Iterator, Sequence
from itertools import accumulate

STRIP = 8192


def _rows(left: Sequence, right: Sequence, carries: list[int]) -> Iterator[int]:
    """Yield one DP row per item of ``right``; bit ``i`` is 0 where ``left[i]`` extends the LCS.

    ``carries`` is updated in place to propagate each row's carry bit to the next chunk of a longer
    ``left``.
    """
    match_masks: dict[Hashable, int] = {}
    for index, item in enumerate(left):
        match_masks[item] = match_masks.get(item, 0) | 1 << index
    row = full_mask = (1 << len(left)) - 1
    for index, item in enumerate(right):
        matches = row & match_masks.get(item, 0)
        total = row + matches + carries[index]
        carries[index] = total >> len(left)
        row = (total | (row - matches)) & full_mask
        yield row


def _lcs_prefix_lengths(left: Sequence, right: Sequence) -> list[int]:
    """Return the LCS length between ``left`` and each prefix of ``right``."""
    carries = [0] * len(right)
    for start in range(0, len(left), STRIP):
        for _ in _rows(left[start : start + STRIP], right, carries):
            pass
    return [0, *accumulate(carries)]


def _align(left: Sequence, right: Sequence) -> list[int]:
    if len(left) > 1 and len(left) * max(len(left), len(right)) > STRIP**2:
        mid = len(left) // 2
        prefix_lengths = _lcs_prefix_lengths(left[:mid], right)
        suffix_lengths = _lcs_prefix_lengths(left[mid:][::-1], right[::-1])[::-1]
        split = max(
            range(len(right) + 1), key=lambda i: prefix_lengths[i] + suffix_lengths[i]
        )
        suffix_indices = _align(left[mid:], right[split:])
        return _align(left[:mid], right[:split]) + [
            mid + index for index in suffix_indices
        ]

    matched_indices, end = [], len(left)
    rows = [(1 << end) - 1, *_rows(left, right, [0] * len(right))]
    for row, prev_row in zip(rows[:0:-1], rows[-2::-1]):
        increments = ~row & ((1 << end) - 1)
        prev_increments = ~prev_row & ((1 << end) - 1)
        if increments.bit_count() > prev_increments.bit_count():
            end = increments.bit_length() - 1
            matched_indices.append(end)
    return matched_indices[::-1]


def longest_common_subsequence(
    left: Sequence[Hashable], right: Sequence[Hashable]
) -> list[int]:
    """Return the indices in ``left`` of a longest common subsequence with ``right``."""
    common_items = set(left) & set(right)
    left_indices = [index for index, item in enumerate(left) if item in common_items]
    aligned = _align(
        [left[i] for i in left_indices],
        [item for item in right if item in common_items],
    )
    return [left_indices[index] for index in aligned]
