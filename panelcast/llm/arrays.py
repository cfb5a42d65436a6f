"""Small Arrow and NumPy helpers for code that runs on executors."""

import ctypes
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words in text order: each word's source row and its index in ``vocabulary``."""

    rows: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split on ASCII whitespace: space, tab, line feed, vertical tab, form feed and carriage return."""
    tokens = pc.ascii_split_whitespace(texts)
    words = tokens.flatten().dictionary_encode()
    rows = pc.list_parent_indices(tokens).to_numpy()
    codes = words.indices.to_numpy()
    # Leading or trailing whitespace produces an empty token.
    is_word = codes != pc.index(words.dictionary, "").as_py()
    return TokenizedTexts(rows[is_word], codes[is_word], words.dictionary)


def contiguous_column(table: pa.Table | pa.RecordBatch, column: str) -> pa.Array:
    """Return a column as a single contiguous array."""
    values = table[column]
    return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and the offsets that delimit them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split a numeric array at ``offsets`` into binary values; ``flatten_bytes`` concatenates them again."""
    buffers = [
        (offsets * values.itemsize).astype(np.int32),
        np.ascontiguousarray(values),
    ]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )


def decode_binary_column(table: pa.Table, column: str, dtype: type) -> np.ndarray:
    """Decode a column built by ``to_binary_array`` into a flat numeric array."""
    return flatten_bytes(contiguous_column(table, column))[0].view(dtype)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading zero."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def changes(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string, stable across processes."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def slice_by_size(sizes: pa.Array | np.ndarray, limit: int) -> list[slice]:
    """Split rows into consecutive slices whose total size, excluding the last row, is within ``limit``."""
    starts = np.flatnonzero(
        changes(lengths_to_offsets(np.asarray(sizes))[:-1] // limit)
    )
    return [
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    ]


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about ``max_bytes`` in ``column``, to bound task memory usage."""
    for batch in batches:
        for row_slice in slice_by_size(pc.binary_length(batch[column]), max_bytes):
            yield batch[row_slice]


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.Table]:
    """Yield each run of rows with equal integer keys. Faster than ``applyInArrow`` for many small groups."""
    buffered, current_key = [], None
    for batch in batches:
        key_arrays = [batch[key].to_numpy() for key in keys]
        starts = np.flatnonzero(
            np.logical_or.reduce([changes(array) for array in key_arrays])
        )
        for start, stop in pairwise([*starts.tolist(), len(batch)]):
            key = [array[start] for array in key_arrays]
            if buffered and key != current_key:
                yield pa.Table.from_batches(buffered)
                buffered = []
            buffered.append(batch[start:stop])
            current_key = key
    if buffered:
        yield pa.Table.from_batches(buffered)


def release_memory() -> None:
    """Release freed memory to the OS. Spark keeps idle Python workers, which would otherwise stay at peak size."""
    pa.default_memory_pool().release_unused()
    if trim_heap := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim_heap(0)
