"""Task-local helpers for ragged arrays, stored as a flat NumPy array of values plus list offsets."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are processed in chunks of about this size to bound Python worker memory.
CHUNK_BYTES = 4 << 20
_SLICE_BYTES = 512 << 10


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def owners(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element, given the list lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_length_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the value and length of each run of consecutive equal elements."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    offsets = np.flatnonzero(is_boundary)
    return values[offsets[:-1]], np.diff(offsets)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. For hashes, sorting is much faster than `np.unique`."""
    return run_length_encode(np.sort(values))[0]


def find_indices(
    value_set: np.ndarray | pa.Array, values: np.ndarray | pa.Array
) -> np.ndarray:
    """Return the index of each of `values` in `value_set`, or -1 if it is absent."""
    return pc.index_in(values, value_set=pa.array(value_set)).fill_null(-1).to_numpy()


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total weight, excluding the last element, is at most `limit`."""
    _, lengths = run_length_encode(lengths_to_offsets(weights)[:-1] // limit)
    return (slice(*bounds) for bounds in pairwise(lengths_to_offsets(lengths).tolist()))


def split_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split `batches` at row boundaries so that each holds at most about `limit` bytes of `text`."""
    for batch in batches:
        yield from (
            batch[rows] for rows in slice_by_weight(_byte_lengths(batch["text"]), limit)
        )
        release_memory()


def map_text_slices(
    func: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Apply `func` to slices of `texts` to limit peak memory, and concatenate its values and lengths."""
    parts = [
        func(texts[rows])
        for rows in slice_by_weight(_byte_lengths(texts), _SLICE_BYTES)
    ] or [func(texts)]
    values, lengths = map(np.concatenate, zip(*parts))
    return values, lengths


def release_memory() -> None:
    """Release unused memory to the OS. Arrow and NumPy each retain freed memory, and workers outlive tasks."""
    for pool in pa.default_memory_pool(), pa.system_memory_pool():
        pool.release_unused()


def _byte_lengths(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy()


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each list into one binary value, which Spark can move without per-element serialization."""
    byte_offsets = pa.array(np.asarray(offsets) * values.itemsize, pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_binary(
    column: pa.Array | pa.ChunkedArray, dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string column into flat values and offsets. Nulls become empty lists."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets_buffer, data_buffer = column.buffers()
    byte_offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    values = np.frombuffer(
        data_buffer[int(byte_offsets[0]) : int(byte_offsets[-1])], dtype
    )
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize
