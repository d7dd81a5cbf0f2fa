"""Common interface for byte-level BPE and SentencePiece tokenizers: token ids and the bytes of each token.

SentencePiece adds a prefix space to each text. The byte-level tokenizer is given one too, so that
the tokens of both decode to the same bytes. Both treat special-token strings in the input as plain text.
"""

from array import array
from functools import lru_cache
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from hireloom.llm.arrays import unpack_binary
from hireloom.llm.tokenization import PieceCache, Vocabulary, resolve_vocabulary_path

_SPACE_MARK = "▁"
# Bytes that a byte-level vocabulary maps to the same code point. The rest map to code points from 256 up.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Any of SentencePiece's normalisation rules would change this text.
_NORMALISATION_PROBE = "  Two\t \ufb01ne\n\xa0e\u0301 \uff21  "
# Serialised protobuf for `normalizer_spec { add_dummy_prefix: false }`. Appending it overrides the model's setting.
_NO_DUMMY_PREFIX_PROTO = b"\x1a\x02\x18\x00"


class BaseTokenizer(Protocol):
    """A tokenizer whose file is loaded on the driver, so executors do not need a local copy."""

    spellings: pa.Array
    """The bytes of each token, indexed by token id."""

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null `texts` with a prefix space, and return the flat token ids and per-text offsets."""


def add_prefix_space(texts: pa.Array) -> pa.Array:
    """Prepend a space to each text."""
    return pc.binary_replace_slice(texts, 0, 0, " ")


class ByteLevelTokenizer(BaseTokenizer):
    """Tokenizer backed by a byte-level BPE file from the `tokenizers` library."""

    def __init__(self, path: str):
        self._vocabulary = Vocabulary(path, special_as_text=True)
        non_printable = sorted(set(range(256)) - set(_PRINTABLE))
        char_to_byte = {chr(byte): byte for byte in _PRINTABLE} | {
            chr(256 + i): byte for i, byte in enumerate(non_printable)
        }
        id_to_bytes = {
            token_id: (
                bytes(map(char_to_byte.get, token))
                if set(token) <= char_to_byte.keys()
                else token.encode()
            )
            for token, token_id in self._vocabulary.entries().items()
        }
        self.spellings = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode each text with a prefix space, and return the token ids and per-text offsets."""
        return self._vocabulary.encode(add_prefix_space(texts))


class SentencePieceTokenizer(BaseTokenizer):
    """Tokenizer backed by a model file from the `sentencepiece` library."""

    def __init__(self, path: str):
        self._model = resolve_vocabulary_path(path).read_bytes()
        self.spellings = pa.array(
            _get_token_bytes(SentencePieceProcessor(model_proto=self._model))
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode each text with the model, and return the token ids and per-text offsets."""
        return _get_piece_encoder(self._model).encode(texts)


def _get_token_bytes(model: SentencePieceProcessor) -> list[bytes]:
    return [
        (
            bytes.fromhex(piece[3:5])
            if model.is_byte(token_id)
            else piece.replace(_SPACE_MARK, " ").encode()
        )
        for token_id, piece in enumerate(map(model.id_to_piece, range(len(model))))
    ]


class _PieceEncoder:
    """Splits texts between characters whose bytes are never adjacent in a token, and caches each chunk's encoding.

    No token can span such a boundary. If the model normalises its input, texts are encoded whole instead.
    """

    def __init__(self, model: bytes):
        self._model = SentencePieceProcessor(model_proto=model)
        self._memory = PieceCache(
            lambda chunk: array("I", self._model.encode(chunk)).tobytes()
        )
        self._is_literal = self._model.normalize(
            _NORMALISATION_PROBE
        ) == f" {_NORMALISATION_PROBE}".replace(" ", _SPACE_MARK)
        self._apart = np.full((256, 256), self._is_literal)
        self._apart[:, 0x80:0xC0] = False
        for token_bytes in map(list, _get_token_bytes(self._model)):
            self._apart[token_bytes[:-1], token_bytes[1:]] = False
        if self._is_literal:
            self._model = SentencePieceProcessor(
                model_proto=model + _NO_DUMMY_PREFIX_PROTO
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._is_literal:
            texts = add_prefix_space(pc.replace_substring(texts, _SPACE_MARK, " "))
        text_bytes, offsets = unpack_binary(texts, np.uint8)
        is_boundary = np.zeros(len(text_bytes) + 1, bool)
        is_boundary[1:-1] = self._apart[text_bytes[:-1], text_bytes[1:]]
        is_boundary[offsets] = True
        return self._memory.encode(text_bytes, np.flatnonzero(is_boundary), offsets)


@lru_cache(maxsize=2)
def _get_piece_encoder(model: bytes) -> _PieceEncoder:
    return _PieceEncoder(model)
