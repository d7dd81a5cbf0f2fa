"""Batch tokenization using a vocabulary file from the `tokenizers` library."""

import hashlib
import os
import re
import string
from array import array
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from hireloom.llm.arrays import unpack_binary, find_indices, pack_binary

ID_TYPE = np.dtype("<u4")
# Per-worker memory budget for the cache of text pieces and their ids.
_REMEMBERED_BYTES = 48 << 20
_MAX_CHUNKS = 128
_EMPTY_CACHE = pa.schema({"piece": pa.binary(), "ids": pa.binary()}).empty_table()
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x180))))

# Byte class flags for finding split points. `_SOLID` marks a byte that starts a character that cannot be whitespace.
_SOLID, _LETTER, _MARK, _BLANK = 1, 2, 4, 8
_NON_WHITESPACE_BYTES = [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
_PROBE_TEXT = "It's here, 12.5 km off.  Two\n\nlines \n\tof Straße é,\n한글. And... done!!,'s it \n"


def resolve_vocabulary_path(path: str) -> Path:
    """Resolve a bare file name against the TOKENIZER_DIR environment variable, if it is set."""
    return Path(
        "" if os.path.dirname(path) else os.environ.get("TOKENIZER_DIR", ""), path
    )


class Vocabulary:
    """A tokenizer definition, loaded on the driver so that executors do not need the file.

    By default, a special token's string in a text is encoded as that token. With `special_as_text`
    it is encoded as ordinary text, so user content cannot inject control tokens.
    """

    def __init__(self, path: str, special_as_text: bool = False):
        self._definition = resolve_vocabulary_path(path).read_text("utf-8")
        self._special_as_text = special_as_text
        self.sha256 = hashlib.sha256(self._definition.encode()).hexdigest()

    def entries(self) -> dict[str, int]:
        """Return the token-to-id mapping, with tokens as they appear in the file."""
        return _get_encoder(
            self._definition, self._special_as_text
        ).tokenizer.get_vocab()

    def largest_id(self) -> int:
        """Return the maximum token id in the vocabulary."""
        return max(self.entries().values())

    def encode(
        self, texts: pa.Array | pa.ChunkedArray, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids of `texts` and per-text offsets, appending `end_id` to each text if given.

        No other special tokens are added. Null texts are treated as empty.
        """
        ids, offsets = _get_encoder(self._definition, self._special_as_text).encode(
            texts
        )
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


class PieceCache:
    """A per-worker cache from text pieces to packed ids, which avoids re-encoding repeated pieces."""

    def __init__(self, encode_piece: Callable[[bytes], bytes]):
        self._encode_piece = encode_piece
        self._known = _EMPTY_CACHE

    def encode(
        self, data: np.ndarray, split_points: np.ndarray, text_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids of the pieces between `split_points`, and per-text offsets into them."""
        pieces = pack_binary(data, split_points).dictionary_encode()
        encoded = self._ids_of(pieces.dictionary)
        ids, piece_offsets = unpack_binary(encoded.take(pieces.indices), np.uint32)
        return (
            ids.astype(ID_TYPE, copy=False),
            piece_offsets[np.searchsorted(split_points, text_offsets)],
        )

    def _ids_of(self, pieces: pa.Array) -> pa.Array:
        """Return the packed ids of the distinct `pieces`. If the cache is full, evict all other entries."""
        indices = find_indices(pieces, self._known["piece"])
        miss_indices = np.delete(np.arange(len(pieces)), indices[indices >= 0])
        misses = pieces.take(miss_indices)
        new_entries = pa.table(
            [misses, list(map(self._encode_piece, misses.to_pylist()))],
            schema=self._known.schema,
        )
        batch_entries = pa.concat_tables(
            [self._known.filter(indices >= 0), new_entries]
        )
        self._known = (
            batch_entries
            if self._known.nbytes > _REMEMBERED_BYTES
            else pa.concat_tables([self._known, new_entries])
        )
        if self._known["piece"].num_chunks > _MAX_CHUNKS:
            self._known = self._known.combine_chunks()
        return (
            batch_entries["ids"]
            .combine_chunks()
            .take(np.argsort(np.concatenate([indices[indices >= 0], miss_indices])))
        )


class _Encoder:
    """Splits texts at positions that no token can span, and tokenizes each distinct piece once.

    A piece that is a single plain word is passed directly to the tokenizer's model, which is four times
    as fast. Both optimizations assume word-level pre-tokenization. If they change the ids of a probe
    text, they are disabled and texts are tokenized whole.
    """

    def __init__(self, definition: str, special_as_text: bool):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = special_as_text
        self._tokenize_word = self.tokenizer.model.tokenize
        self._memory = PieceCache(self._encode_piece)
        added_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        self._kinds = _build_byte_class_table(added_tokens)
        letters = "".join(
            letter for letter in _LATIN_LETTERS if len(self._words(f"a{letter}a")) == 1
        )
        self._plain_word = re.compile(f" ?[a{letters}]+")
        self._spelling = {
            ord(character): self._words(f"{character}a")[-1][:-1]
            for character in f" {letters}"
        }
        probe = (
            _PROBE_TEXT
            + letters
            + "".join(f"\n{token} a  {token}, {token}\nb" for token in added_tokens)
        )
        expected_ids = self.tokenizer.encode(probe, add_special_tokens=False).ids
        if self.encode(pa.array([probe]))[0].tolist() != expected_ids:
            self._kinds, self._spelling, self._memory = (
                bytes(256),
                None,
                PieceCache(self._encode_piece),
            )

    def encode(
        self, texts: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = unpack_binary(texts, np.uint8)
        return self._memory.encode(data, self._cuts(data, text_offsets), text_offsets)

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Find split points: before a word's leading space, around its leading newline, and before trailing punctuation."""
        byte_classes = np.frombuffer(
            data.tobytes().translate(self._kinds) + b"\0", np.uint8
        )
        is_non_whitespace = (byte_classes & _SOLID).view(bool)
        is_non_whitespace[text_offsets] = False
        is_split = np.zeros(len(byte_classes), bool)
        is_split[:-1] = (byte_classes[:-1] == _BLANK) & is_non_whitespace[1:]
        is_split[1:] |= is_split[:-1] & (data == ord("\n"))
        punct_indices = np.flatnonzero((byte_classes[2:] & _MARK) > 0) + 2
        # UTF-8 characters with lead byte 0xC3 are letters, except for the multiplication and division signs.
        follows_accented = (data[punct_indices - 2] == 0xC3) & ~np.isin(
            data[punct_indices - 1], (0x97, 0xB7)
        )
        is_split[
            punct_indices[
                follows_accented | ((byte_classes[punct_indices - 1] & _LETTER) > 0)
            ]
        ] = True
        is_split[text_offsets] = True
        return np.flatnonzero(is_split)

    def _encode_piece(self, piece: bytes) -> bytes:
        text = piece.decode(errors="replace")
        if self._spelling and self._plain_word.fullmatch(text):
            ids = [
                token.id
                for token in self._tokenize_word(text.translate(self._spelling))
            ]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return array("I", ids).tobytes()

    def _words(self, text: str) -> list[str]:
        """Normalize and pre-tokenize `text` into the words that the tokenizer's model receives."""
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [word for word, _ in pre_tokenizer.pre_tokenize_str(text)]
        )


@lru_cache(maxsize=1)
def _get_encoder(definition: str, special_as_text: bool) -> _Encoder:
    return _Encoder(definition, special_as_text)


def _build_byte_class_table(added_tokens: list[str]) -> bytes:
    byte_classes = np.zeros(256, np.uint8)
    byte_classes[_NON_WHITESPACE_BYTES] = _SOLID
    byte_classes[list(string.ascii_letters.encode())] |= _LETTER
    byte_classes[list(string.punctuation.encode())] |= _MARK
    byte_classes[list(b" \n")] = _BLANK
    # Never split an added token. It also ends the preceding text, whose trailing whitespace must stay together.
    for token in map(str.encode, added_tokens):
        byte_classes[list(token)] &= ~np.uint8(_MARK)
        byte_classes[token[0]] &= ~np.uint8(_SOLID)
    return byte_classes.tobytes()
