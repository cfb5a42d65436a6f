"""Pairwise set intersection counts within a single task, computed with an inverted index."""

import numpy as np
import pyarrow as pa

from panelcast.llm.arrays import lengths_to_offsets, slice_by_size, concat_ranges

# A posting list that covers more than this fraction of all pairs is cheaper to process as a matrix column.
_FREQUENT_ELEMENT_RATIO = 1 / 400
_LISTS_PER_BATCH = 2048
_ENTRIES_PER_BATCH = 1 << 20


def count_overlaps(
    sets: pa.ListArray, left: np.ndarray, right: np.ndarray, below: int | None = None
) -> np.ndarray:
    """Count the elements shared by each ``left`` and ``right`` set, optionally only those less than ``below``."""
    (left_rows, left_values), (right_rows, right_values) = _flatten_sets(
        sets, left, below
    ), _flatten_sets(sets, right, below)
    overlaps = np.zeros((len(left), len(right)), np.int64)
    if not len(left_rows) or not len(right_rows):
        return overlaps
    elements, codes = np.unique(
        np.append(left_values, right_values), return_inverse=True
    )
    left_codes, right_codes = np.split(codes, [len(left_rows)])
    lengths = np.bincount(right_codes, minlength=len(elements))
    is_frequent = (
        np.bincount(left_codes, minlength=len(elements)) * lengths
        > _FREQUENT_ELEMENT_RATIO * overlaps.size
    )

    columns = np.where(is_frequent, np.cumsum(is_frequent) - 1, -1)
    for batch_start in range(0, is_frequent.sum(), _LISTS_PER_BATCH):
        n_columns = min(_LISTS_PER_BATCH, is_frequent.sum() - batch_start)
        left_matrix = _build_incidence_matrix(
            len(left), n_columns, left_rows, columns[left_codes] - batch_start
        )
        right_matrix = _build_incidence_matrix(
            len(right), n_columns, right_rows, columns[right_codes] - batch_start
        )
        overlaps += (left_matrix @ right_matrix.T).astype(np.int64)

    probes = np.flatnonzero(~is_frequent[left_codes] & (lengths[left_codes] > 0))
    if len(probes):
        postings = right_rows[np.argsort(right_codes)]
        starts = lengths_to_offsets(lengths)
        for batch in slice_by_size(lengths[left_codes[probes]], _ENTRIES_PER_BATCH):
            probe_rows = left_rows[probes[batch]]
            probe_codes = left_codes[probes[batch]]
            flat_indices = (
                np.repeat(probe_rows * len(right), lengths[probe_codes])
                + postings[concat_ranges(starts[probe_codes], lengths[probe_codes])]
            )
            overlaps += np.bincount(flat_indices, minlength=overlaps.size).reshape(
                overlaps.shape
            )
    return overlaps


def find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node id in each node's connected component. Edges must be given in both directions."""
    labels = np.arange(n_nodes)
    while (labels_differ := labels[src] != labels[dst]).any():
        src, dst = src[labels_differ], dst[labels_differ]
        np.minimum.at(labels, labels[src], labels[dst])
        while not np.array_equal(labels[labels], labels):
            labels = labels[labels]
    return labels


def _flatten_sets(
    sets: pa.ListArray, indices: np.ndarray, below: int | None
) -> tuple[np.ndarray, np.ndarray]:
    offsets = sets.offsets.to_numpy()
    lengths = np.diff(offsets)[indices]
    rows = np.repeat(np.arange(len(indices)), lengths)
    values = sets.values.to_numpy()[concat_ranges(offsets[indices], lengths)]
    return (
        (rows, values)
        if below is None
        else (rows[values < below], values[values < below])
    )


def _build_incidence_matrix(
    n_rows: int, n_columns: int, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    matrix = np.zeros((n_rows, n_columns), np.float32)
    in_bounds = (columns >= 0) & (columns < n_columns)
    matrix[rows[in_bounds], columns[in_bounds]] = 1
    return matrix
