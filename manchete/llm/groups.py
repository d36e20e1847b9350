"""Groups of sorted rows, taken one after another from the batches of a Python task."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def releasing(function):
    """``function`` over the batches of a task, which then returns the memory that it has freed.

    Python workers live on between tasks, and would keep it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        pa.default_memory_pool().release_unused()
        # Only the GNU C library has this call, and needs it.
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
        if trim is not None:
            trim(0)

    return run


def by_group(rows: DataFrame, keys: list[str], function, schema: str, order: tuple[str, ...] = ()) -> DataFrame:
    """Bring equal ``keys`` (integer columns) together, sorted by ``order``, and apply ``function`` to the tasks' batches.

    Cheaper than one call per group where most groups hold a few rows: ``function`` walks
    over its task's groups with :func:`consecutive`.
    """
    return rows.repartition(*keys).sortWithinPartitions(*keys, *order).mapInArrow(releasing(function), schema)


def consecutive(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables of the consecutive rows with equal ``keys``."""
    kept, key = [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch.column(k).to_numpy(zero_copy_only=False) for k in keys], axis=1)
        starts = [0, *(np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1), len(values)]
        for start, end in zip(starts, starts[1:]):
            if kept and tuple(values[start]) != key:
                yield pa.Table.from_batches(kept)
                kept = []
            key = tuple(values[start])
            kept.append(batch.slice(start, end - start))
    if kept:
        yield pa.Table.from_batches(kept)


def spanning_links(a: np.ndarray, b: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Fewer than ``size`` links that connect what the links ``a[i]``-``b[i]`` among 0..size-1 connect."""
    least = np.arange(size)
    while True:
        low = np.minimum(least[a], least[b])
        new = least.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == least).all():
            linked = np.flatnonzero(least != np.arange(size))
            return linked, least[linked]
        least = new
