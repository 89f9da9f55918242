"""Small helpers that run inside Python workers: batch slicing and a store that outlives a task."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kindred._worker import ship_by_value

ship_by_value(__name__)

SLICE_BYTES = 2 << 20


def remembered(key: tuple, make: Callable[[], object]) -> object:
    """The object under ``key``, made once per worker process.

    Spark reuses worker processes, but the code shipped with each task has its
    own globals, so what should survive a task lives in a module of its own.
    Only the object last made is kept, so memory does not add up over jobs.
    """
    store = sys.modules.setdefault("_kindred_remembered", types.ModuleType("_kindred_remembered"))
    if getattr(store, "key", None) != key:
        store.key, store.value = key, make()
    return store.value


def text_slices(batches: Iterator[pa.RecordBatch], column: str,
                most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``most`` bytes of ``column``, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = (np.cumsum(sizes, dtype=np.int64) - 1).clip(0) // most
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for start, stop in zip(cuts, cuts[1:]):
            yield batch.slice(start, stop - start)
