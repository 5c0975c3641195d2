"""Exact byte-level BPE token counts for every prefix of a text, using dynamic programming.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair of tokens is
the encoding of that pair's bytes (Berglund and van der Merwe, "Formalizing BPE tokenization",
2023). The last token of a prefix is therefore the unique token ending there that is compatible with
the last token of the text before it, and the prefix has one more token than that shorter prefix.
"""

import json
import re
from array import array
from collections import defaultdict
from itertools import accumulate
from operator import sub

from tokenizers.pre_tokenizers import ByteLevel

# Each cache is cleared when it reaches its limit, keeping their combined size under about 200 MB.
MAX_CACHED_CHARACTERS = 8_000_000
MAX_CACHED_PAIRS = 600_000

# The English contractions that byte-level tokenizers split off.
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")


def _build_byte_decoder() -> dict[int, int]:
    """Map vocabulary code points from 256 up to non-printable bytes; other bytes need no mapping."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    return {
        256 + index: byte
        for index, byte in enumerate(sorted({*range(256)} - {*printable}))
    }


def _unicode_plane_classes(plane: int) -> tuple[str, ...]:
    """Return regex character ranges for the letters, digits and whitespace in one Unicode plane.

    They are derived from the tokenizer library because regex engines differ in Unicode version.
    """
    code_points = range(plane << 16, plane + 1 << 16)
    text = "".join(
        chr(code) for code in code_points if code != 32 and not 0xD800 <= code < 0xE000
    )
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    ranges = [(text[start], text[stop - 1]) for _, (start, stop) in pre_tokenize(text)]
    return tuple(
        "".join(
            f"{first}-{last}"
            for first, last in ranges
            if len(pre_tokenize(probe + first)) == 1
        )
        for probe in "a0\t"
    )


def _build_pretokenizer_pattern(planes: list[tuple[str, ...]]) -> re.Pattern:
    """Build the regex that splits text into pre-tokens, within which BPE merges apply."""
    letter, digit, space = map("".join, zip(*planes))
    words = [f" ?[{letter}]+", f" ?[{digit}]+", f" ?[^ {space}{letter}{digit}]+"]
    spaces = [f"[ {space}]+(?![^ {space}])", f"[ {space}]+"]
    return re.compile("|".join([*_CONTRACTIONS, *words, *spaces]))


class PrefixTokenCounter(dict):
    """Counts tokens in text prefixes. The dict caches the count deltas of recent pre-tokens."""

    def __init__(self, tokenizer_json: str):
        super().__init__()
        tokenizer = json.loads(tokenizer_json)
        _check_supported(tokenizer)
        byte_decoder = _build_byte_decoder()
        merges = tokenizer["model"]["merges"]
        pairs = (pair.split(" ") if isinstance(pair, str) else pair for pair in merges)
        self.ranks = {
            (left.translate(byte_decoder), right.translate(byte_decoder)): rank
            for rank, (left, right) in enumerate(pairs)
        }
        # Map each token to its merge as (rank, left, right). Bytes are stored as Latin-1 text.
        self.origins = {chr(byte): (-1, "", "") for byte in range(256)}
        for (left, right), rank in self.ranks.items():
            if (
                left in self.origins
                and right in self.origins
                and self._apart(left, right, rank)
            ):
                self.origins[left + right] = rank, left, right
        self.may_follow: dict[str, dict[str, bool]] = defaultdict(dict)
        self.n_characters = self.n_pairs = 0

        planes = [_unicode_plane_classes(plane) for plane in range(17)]
        # Matching is much faster when the text is known to be within the Basic Multilingual Plane.
        self.narrow_pattern = _build_pretokenizer_pattern(planes[:1])
        self.wide_pattern = _build_pretokenizer_pattern(planes)
        _, _, space = planes[0]
        self.space_run = re.compile(f"[ {space}][ {space}]+")
        special_tokens = sorted(
            (token["content"] for token in tokenizer["added_tokens"]), key=len
        )
        self.special = re.compile(
            "|".join(map(re.escape, special_tokens[::-1])) or "(?!)"
        )

    def _apart(self, left: str, right: str, rank_limit: float = float("inf")) -> bool:
        """Check that no merge ranked before ``rank_limit`` crosses the boundary of two tokens.

        The tokens' merges are undone in reverse order. At each step, the pair at the boundary must
        not take priority over the merge just undone; on equal ranks the leftmost merge wins.
        """
        while self.ranks.get((left, right), rank_limit) >= rank_limit:
            left_rank, _, inner_left = self.origins[left]
            right_rank, inner_right, _ = self.origins[right]
            if left_rank > right_rank:
                left, rank_limit = inner_left, left_rank
            elif right_rank >= 0:
                right, rank_limit = inner_right, right_rank + 1
            else:
                return True
        return False

    def _learn_pair(self, left: str, right: str) -> bool:
        """Compute and cache whether ``right`` can follow ``left``, which is "" at the start."""
        if self.n_pairs >= MAX_CACHED_PAIRS:
            self.may_follow.clear()
            self.n_pairs = 0
        self.n_pairs += 1
        compatible = self.may_follow[left][right] = not left or self._apart(left, right)
        return compatible

    def _byte_counts(self, data: str) -> list[int]:
        """Return the token count of each byte prefix of a pre-token, including the empty one."""
        last_tokens = [""]
        counts = [0]
        origins = self.origins
        may_follow = self.may_follow
        for end in range(1, len(data) + 1):
            start, compatible = end, False
            while not compatible:
                start -= 1
                token = data[start:end]
                if (
                    compatible := may_follow[last_tokens[start]].get(token)
                ) is None and token in origins:
                    compatible = self._learn_pair(last_tokens[start], token)
            last_tokens.append(token)
            counts.append(counts[start] + 1)
        return counts

    def __missing__(self, pretoken: str) -> bytes:
        counts = self._byte_counts(pretoken.encode().decode("latin-1"))
        if not pretoken.isascii():
            counts = [
                0,
                *(
                    counts[end]
                    for end in accumulate(map(len, map(str.encode, pretoken)))
                ),
            ]
        elif len(pretoken) == 3 and pretoken in _CONTRACTIONS:
            # A truncated contraction is tokenized as an apostrophe and a letter.
            counts[2] = 2
        if self.n_characters >= MAX_CACHED_CHARACTERS:
            self.clear()
            self.n_characters = 0
        self.n_characters += len(pretoken)
        deltas = self[pretoken] = array(
            "b", list(map(sub, counts[1:], counts))
        ).tobytes()
        return deltas

    def _ordinary_steps(self, text: str) -> array:
        is_bmp = len(text.encode("utf-16-le")) == 2 * len(text)
        pretokens = (self.narrow_pattern if is_bmp else self.wide_pattern).findall(text)
        deltas = array("b", b"".join(map(self.__getitem__, pretokens)))
        # A whitespace run's last character goes to the next pre-token, unless the prefix ends there.
        for run in self.space_run.finditer(text):
            if (end := run.end()) < len(text):
                unsplit_delta = array("b", self[run[0]])[-1]
                deltas[end] += deltas[end - 1] - unsplit_delta
                deltas[end - 1] = unsplit_delta
        return deltas

    def steps(self, text: str) -> bytes:
        """Return the change in the prefix token count at each character, as signed bytes."""
        deltas, start = array("b"), 0
        for match in self.special.finditer(text):
            # A special token is tokenized as ordinary text until its last character.
            deltas += self._ordinary_steps(text[start : match.end() - 1])
            partial_count = sum(deltas[match.start() :])
            deltas.append(1 - partial_count)
            start = match.end()
        return (deltas + self._ordinary_steps(text[start:])).tobytes()


def _check_supported(tokenizer: dict) -> None:
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = "lstrip", "rstrip", "single_word"
    if (
        "merges" not in model
        or any(model.get(option) for option in model_options)
        or tokenizer["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token[option]
            for token in tokenizer["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError("prefix counts need a plain byte-level BPE tokenizer")
