"""Find repeated substrings with a depth-limited suffix sort using bucket-pointer refinement.

This is the suffix sort of Schürmann and Stoye, stopped at a given depth. Suffixes are first bucketed
by their leading q bytes. A bucket of depth d is refined by sorting its suffixes on the bucket pointers
of the suffixes up to d bytes later. The updated pointers become the sort keys of the next step, so
the depth doubles without rereading the text. All buckets of the same depth are refined in one sort.
"""

import numpy as np

from panelcast.llm.arrays import changes, concat_ranges

Q = 8
_UNIQUE = -1


def q_grams(data: np.ndarray, q: int = Q) -> np.ndarray:
    """Pack the ``q`` bytes at each position into an order-preserving integer, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(Q, np.uint8)])
    grams = np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64)
    return grams if q == Q else grams >> (8 * (Q - q))


def find_repeated_suffixes(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> np.ndarray:
    """Return the sorted start positions of the ``length``-byte substrings that occur more than once.

    ``offsets`` mark the text boundaries in ``data``. Matches never cross a boundary.
    """
    depth = min(Q, length)
    suffixes = concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - depth + 1, 0))
    pointers = np.full(len(data) + length, _UNIQUE)
    suffixes = _sort_into_buckets(pointers, suffixes, q_grams(data, depth)[suffixes])
    text_ends = np.repeat(offsets[1:], np.diff(offsets))
    return _refine_buckets(pointers, suffixes, text_ends, depth, length)


def _refine_buckets(
    pointers: np.ndarray,
    suffixes: np.ndarray,
    text_ends: np.ndarray,
    depth: int,
    length: int,
) -> np.ndarray:
    if depth == length or not len(suffixes):
        return suffixes
    offset = min(depth, length - depth)
    next_pointers = pointers[suffixes + offset]
    keys = pointers[suffixes] << 32 | next_pointers
    # A suffix is unique if its text ends before the new depth, or if the suffix at the offset is unique.
    may_repeat = (next_pointers != _UNIQUE) & (
        suffixes + depth + offset <= text_ends[suffixes]
    )
    pointers[suffixes[~may_repeat]] = _UNIQUE
    suffixes = _sort_into_buckets(pointers, suffixes[may_repeat], keys[may_repeat])
    del next_pointers, keys, may_repeat
    return _refine_buckets(pointers, suffixes, text_ends, depth + offset, length)


def _sort_into_buckets(
    pointers: np.ndarray, suffixes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Bucket suffixes by key, updating ``pointers`` in place, and return those in non-singleton buckets."""
    order = np.argsort(keys)
    is_bucket_start = changes(keys[order])
    is_singleton = is_bucket_start & np.append(is_bucket_start[1:], True)
    pointers[suffixes[order]] = np.where(
        is_singleton, _UNIQUE, np.cumsum(is_bucket_start)
    )
    return suffixes[pointers[suffixes] != _UNIQUE]
