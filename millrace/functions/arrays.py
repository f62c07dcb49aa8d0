"""Vectorised conversions between Arrow list columns and NumPy matrices."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack one or more lists of equal length as the rows of a matrix."""
    column = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    lengths = np.diff(column.offsets.to_numpy())
    if lengths.min() != lengths.max():
        raise ValueError(
            f"rows must have one length, but have from {lengths.min()} to {lengths.max()} cells"
        )
    return column.flatten().to_numpy().reshape(len(column), lengths[0])


def to_lists(
    values: np.ndarray, lengths: Sequence[int] | np.ndarray | None = None
) -> pa.Array:
    """Convert an array to nested Arrow lists. If given, ``lengths`` groups consecutive rows into an extra level."""
    if lengths is not None:
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, to_lists(values))
    if values.ndim == 1:
        return pa.array(values)
    n_rows, width = values.shape[:2]
    return to_lists(
        values.reshape(n_rows * width, *values.shape[2:]), np.full(n_rows, width)
    )


def take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values.flat[indices]``, skipping NumPy's index checks and conversion. Indices must be in bounds."""
    return values.take(indices.astype(np.intp, copy=False), mode="wrap")


def group_rows(
    batch: pa.RecordBatch | pa.Table, keys: Sequence[str]
) -> Iterator[tuple[tuple, pa.Table]]:
    """Group an Arrow batch by ``keys`` and yield ``(key, rows)`` pairs, preserving row order within each group."""
    table = pa.table(batch)
    indexed = table.select(keys).append_column(
        "position", pa.array(np.arange(table.num_rows))
    )
    groups = indexed.group_by(keys, use_threads=False).aggregate([("position", "list")])
    for key, positions in zip(groups.select(keys).to_pylist(), groups["position_list"]):
        yield tuple(key.values()), table.take(positions.values)


def split_by_sorted_keys(table: pa.Table, keys: Sequence[str]) -> list[pa.Table]:
    """Split a table into one zero-copy slice per key. Keys must be sorted and non-null."""
    changes = [pc.not_equal(table[key][1:], table[key][:-1]).to_numpy() for key in keys]
    bounds = [0, *(np.flatnonzero(np.logical_or.reduce(changes)) + 1), table.num_rows]
    return [table.slice(start, end - start) for start, end in pairwise(bounds)]


def repeat_first_row(
    table: pa.Table, columns: Sequence[str], n_rows: int
) -> dict[str, pa.Array]:
    """Repeat the first value of each given column ``n_rows`` times."""
    return {column: pa.repeat(table[column][0], n_rows) for column in columns}
