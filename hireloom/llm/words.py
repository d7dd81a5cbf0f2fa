"""Vectorized tokenization of text batches into 64-bit word hashes or byte ranges."""

import string

import numpy as np
import pyarrow as pa
import xxhash

from hireloom.llm.arrays import (
    lengths_to_offsets,
    map_text_slices,
    unpack_binary,
    splitmix64,
    concat_ranges,
    pack_binary,
)

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Words up to this many bytes are hashed in vectorized 8-byte steps; longer ones are hashed individually.
_SHORT_WORD_BYTES = 32


def _make_split_table(separators: bytes) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps every separator to a space."""
    return bytes(_SPACE if byte in separators else byte for byte in range(256)).lower()


SPLIT_ON_WHITESPACE = _make_split_table(string.whitespace.encode())
SPLIT_ON_ASCII_NON_ALPHANUMERIC = _make_split_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)
SPLIT_ON_WHITESPACE_KEEP_CASE = bytes.maketrans(
    string.whitespace.encode(), b" " * len(string.whitespace)
)


class WordRanges:
    """The `raw` bytes of a text batch, with text offsets in `bounds` and word offsets in `starts` and `ends`.

    A word is a run of bytes not in `separators`. Text t has `counts[t]` words, starting at word
    index `first[t]`. A null text has no words.
    """

    def __init__(
        self, texts: pa.Array | pa.ChunkedArray, separators: str = string.whitespace
    ):
        self.raw, self.bounds = unpack_binary(texts, np.uint8)
        word_byte_table = bytes(chr(byte) not in separators for byte in range(256))
        in_word = np.frombuffer(
            b"\0" + self.raw.tobytes().translate(word_byte_table) + b"\0", bool
        )
        continues_word = in_word[:-1] & in_word[1:]
        continues_word[self.bounds] = False
        self.starts = np.flatnonzero(in_word[1:] & ~continues_word)
        self.ends = np.flatnonzero(in_word[:-1] & ~continues_word)
        self.first = np.searchsorted(self.starts, self.bounds)
        self.counts = np.diff(self.first)

    def between(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the substrings at the given byte ranges."""
        return pack_binary(
            self.raw[concat_ranges(starts, ends - starts)],
            lengths_to_offsets(ends - starts),
        ).view(pa.string())


def hash_words(
    texts: pa.Array | pa.ChunkedArray, split_table: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words in `texts`, in order, and the word count of each text.

    `split_table` is one of the `SPLIT_ON_*` tables. A null text has no words.
    """
    return map_text_slices(lambda batch: _hash_words_batch(batch, split_table), texts)


def hash_strings(strings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return one hash per string, without tokenizing."""
    raw, offsets = unpack_binary(strings, np.uint8)
    return _hash_spans(raw.tobytes() + bytes(8), offsets[:-1], np.diff(offsets))


def _hash_words_batch(
    texts: pa.Array | pa.ChunkedArray, split_table: bytes
) -> tuple[np.ndarray, np.ndarray]:
    raw, offsets = unpack_binary(texts, np.uint8)
    buffer = np.insert(raw, offsets, _SPACE).tobytes().translate(split_table) + b" " * 8
    in_word = np.frombuffer(buffer, np.uint8) != _SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2].copy()
    lengths = boundaries[1::2] - boundaries[::2]
    first_word_indices = np.searchsorted(starts, offsets + np.arange(len(offsets)))
    return _hash_spans(buffer, starts, lengths), np.diff(first_word_indices)


def _hash_spans(buffer: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    uint64_view = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=(1,))
    seeds = lengths.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    hashes = splitmix64(
        seeds + (uint64_view[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip"))
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        chunk = uint64_view[starts[pending] + offset] & _LOW_BYTE_MASKS.take(
            remaining, mode="clip"
        )
        hashes[pending] = splitmix64(hashes[pending] + chunk)
        pending = pending[remaining > 8]
    for index, start, length in zip(pending, starts[pending], lengths[pending]):
        hashes[index] = xxhash.xxh3_64_intdigest(buffer[start : start + length])
    return hashes
