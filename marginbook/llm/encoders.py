"""A common interface for byte-level BPE and SentencePiece tokenizers.

Each encoder maps texts to token ids and token ids to bytes. Both encode a text as if it had a
leading space, add no special tokens, and treat special-token strings in the input as plain text. An
encoder is pickled as the content of its model file and initializes the rest lazily on first use.
"""

import json
from functools import cached_property

import pyarrow as pa
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

# The regex that byte-level tokenizers use to split text into words before applying BPE merges.
_PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# With this pattern, tiktoken's regex engine fails on runs of about a million characters.
_LONG_TEXT_THRESHOLD = 100_000


def _byte_alphabet() -> dict[int, int]:
    """Map byte-level vocabulary code points to bytes. Non-printable bytes use code points 256+."""
    printable = [
        code for code in range(256) if chr(code).isprintable() and chr(code) != " "
    ]
    non_printable = sorted(set(range(256)) - set(printable))
    return {code: code for code in printable} | dict(enumerate(non_printable, 256))


class ByteLevelEncoder:
    """A byte-level BPE tokenizer in the JSON format of the ``tokenizers`` library.

    If its token ids follow the merge order, tiktoken produces the same ids several times faster.
    """

    def __init__(self, content: bytes):
        self.content = content

    @cached_property
    def token_bytes(self) -> pa.Array:
        """The bytes of each token, indexed by token id."""
        alphabet = _byte_alphabet()
        vocabulary = json.loads(self.content)["model"]["vocab"]
        bytes_by_id = [b""] * (max(vocabulary.values()) + 1)
        for token, token_id in vocabulary.items():
            bytes_by_id[token_id] = token.translate(alphabet).encode(
                "latin-1", "replace"
            )
        return pa.array(bytes_by_id, pa.large_binary())

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(
            json.dumps(json.loads(self.content) | {"added_tokens": []})
        )
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _fast(self) -> tiktoken.Encoding | None:
        config = json.loads(self.content)
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        merged_ids = [
            model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
        ]
        uses_default_regex = pre_tokenizer.get(
            "type"
        ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
        if (
            config["normalizer"]
            or not uses_default_regex
            or merged_ids != sorted(merged_ids)
        ):
            return None
        bytes_by_id = self.token_bytes.to_pylist()
        single_byte_ids = [
            token_id for token_id, token in enumerate(bytes_by_id) if len(token) == 1
        ]
        ranks = {
            bytes_by_id[token_id]: token_id for token_id in single_byte_ids + merged_ids
        }
        return tiktoken.Encoding(
            "ranks",
            pat_str=_PRETOKENIZER_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Return the token ids of each text, without truncation."""
        return [
            (
                self._fast.encode_ordinary(" " + text)
                if self._fast and len(text) < _LONG_TEXT_THRESHOLD
                else self._general.encode_batch_fast(
                    [" " + text], add_special_tokens=False
                )[0].ids
            )
            for text in texts
        ]


class SentencePieceEncoder:
    """A SentencePiece tokenizer. The model adds the leading space itself."""

    def __init__(self, content: bytes):
        self.content = content

    @cached_property
    def _model(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.content)

    @cached_property
    def token_bytes(self) -> pa.Array:
        """The bytes of each token, indexed by token id."""

        def decode_token(token_id: int) -> bytes:
            piece = self._model.id_to_piece(token_id)
            if self._model.is_byte(token_id):
                return bytes([int(piece.strip("<>"), 16)])
            return piece.replace("\N{LOWER ONE EIGHTH BLOCK}", " ").encode()

        return pa.array(
            map(decode_token, range(self._model.get_piece_size())), pa.large_binary()
        )

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Return the token ids of each text, without truncation."""
        return self._model.encode(texts, num_threads=1)


Encoder = ByteLevelEncoder | SentencePieceEncoder


def load_encoder(path: str) -> Encoder:
    """Load an encoder from a ``tokenizers`` ``.json`` file, or else a SentencePiece model file."""
    with open(path, "rb") as model_file:
        return (ByteLevelEncoder if path.endswith(".json") else SentencePieceEncoder)(
            model_file.read()
        )
