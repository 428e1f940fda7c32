"""Array helpers for tasks that process Arrow batches of text: chunking, word and n-gram hashing, binary packing."""

from __future__ import annotations

import gc
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Intermediate arrays are several times larger than the text, so batches are split into chunks of about this size.
CHUNK_BYTES = 4 << 20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
MIX_1 = 0xBF58476D1CE4E5B9
MIX_2 = 0x94D049BB133111EB


def chunk_slices(texts: pa.Array, share: float = 1.0) -> list[slice]:
    """Return row slices of about ``share * CHUNK_BYTES`` bytes each. Empty input gives a single empty slice."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    split_points = (
        np.flatnonzero(
            np.diff(lengths_to_offsets(lengths)[:-1] // (share * CHUNK_BYTES))
        )
        + 1
    )
    return [
        slice(start, stop)
        for start, stop in pairwise([0, *split_points.tolist(), len(texts)])
    ]


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], share: float = 1.0
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks whose ``text`` column has a bounded size."""
    release_memory()
    for batch in batches:
        yield from (
            batch[row_slice] for row_slice in chunk_slices(batch["text"], share)
        )


def release_memory() -> None:
    """Return memory freed by this worker's earlier tasks to the OS, so that peak usage does not accumulate."""
    gc.collect()
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def pack(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each segment of ``values`` into one binary value, which Spark transfers far faster than rows or lists."""
    buffers = [
        None,
        pa.py_buffer(np.asarray(bounds, np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def unpack(
    column: pa.Array | pa.ChunkedArray, dtype: np.typing.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of ``pack`` output, or the UTF-8 bytes of strings. Nulls become empty segments."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = column.buffers()
    bounds = np.frombuffer(offsets_buffer, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data_buffer, np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return values, (bounds - bounds[0]) // values.itemsize


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on ASCII whitespace, returning all words in order and the index of each word's source text."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = pc.greater(pc.binary_length(words), 0)
    return (
        words.filter(non_empty).dictionary_encode(),
        pc.list_parent_indices(word_lists).filter(non_empty).to_numpy(),
    )


def hash_words(words: pa.DictionaryArray) -> np.ndarray:
    """Return a 64-bit hash of each word that is stable across processes."""
    distinct = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )[words.indices.to_numpy()]


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer, so that any subset of the output bits can be used as a hash."""
    values = (values ^ (values >> 30)) * MIX_1
    values = (values ^ (values >> 27)) * MIX_2
    return values ^ (values >> 31)


def hash_windows(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash the sliding window of ``n`` values starting at each position, zero-padding past the end."""
    padded = np.concatenate([hashes, np.zeros(n - 1, np.uint64)])
    windows = np.full(len(hashes), n, np.uint64)
    for shift in range(n):
        windows *= GOLDEN
        windows += padded[shift : shift + len(hashes)]
    return mix_hash(windows)


def assign_ranges(keys: np.ndarray, n_ranges: int | np.ndarray) -> np.ndarray:
    """Map each 64-bit key to one of ``n_ranges`` equal-width ranges. The mapping preserves sort order."""
    return (((keys >> 32) * n_ranges) >> 32).view(np.int64)


def unique_with_offsets(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of a sorted array and the offsets delimiting their runs."""
    starts = np.flatnonzero(run_start_mask(values))
    return values[starts], np.append(starts, len(values))
