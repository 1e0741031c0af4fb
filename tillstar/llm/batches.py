"""Helpers for processing a task's Arrow batches in chunks of bounded size."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield row slices with a total size of at most `max_size`. Oversized rows get their own."""
    end_offsets = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(end_offsets):
        candidate_stop = np.searchsorted(
            end_offsets, end_offsets[start] - sizes[start] + max_size, side="right"
        )
        stop = max(start + 1, int(candidate_stop))
        yield slice(start, stop)
        start = stop


def list_lengths(lists: pa.ListArray) -> np.ndarray:
    """Return the length of each list, or 0 for a null list."""
    return lists.value_lengths().fill_null(0).to_numpy()


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices_and_positions(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given list lengths, return each element's parent list index and position in that list."""
    parent_indices = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    return parent_indices, (
        np.arange(len(parent_indices)) - lengths_to_offsets(lengths)[parent_indices]
    ).astype(np.int32)


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def sorted_lookup(
    keys: np.ndarray, values: np.ndarray, lookup_keys: np.ndarray
) -> np.ndarray:
    """Return the value for each lookup key, or 0 if it is missing. `keys` must be sorted."""
    if not len(keys):
        return np.zeros(len(lookup_keys), values.dtype)
    indices = np.minimum(np.searchsorted(keys, lookup_keys), len(keys) - 1)
    return np.where(keys[indices] == lookup_keys, values[indices], 0)


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key_cols: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per group of consecutive rows with equal non-null integer keys.

    This is much cheaper than a grouped map UDF when there are many small groups.
    """
    group_slices, current_key = [], None
    for batch in filter(len, batches):
        key_values = np.column_stack([batch[col].to_numpy() for col in key_cols])
        starts = [
            0,
            *(
                np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
            ).tolist(),
        ]
        for start, stop, key in zip(
            starts, [*starts[1:], len(batch)], key_values[starts].tolist()
        ):
            if group_slices and key != current_key:
                yield _concat_batches(group_slices)
                group_slices = []
            current_key = key
            group_slices.append(batch.slice(start, stop - start))
    if group_slices:
        yield _concat_batches(group_slices)


def _concat_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return batches[0] if len(batches) == 1 else pa.concat_batches(batches)
