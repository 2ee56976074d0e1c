"""Helpers for the few small functions that run inside tasks."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle


def shipped(function: Callable) -> Callable:
    """Send a task function's code with its tasks, so that executors need no copy of the package."""
    cloudpickle.register_pickle_by_value(sys.modules[function.__module__])
    return function


@shipped
def integer_rows(batch: pa.RecordBatch | pa.Table) -> Iterator[tuple[int | None, ...]]:
    """A batch of integer columns as tuples. Going through NumPy is far faster than to_pylist."""

    def values(column: pa.Array) -> list[int | None]:
        missing = column.is_null().to_numpy(zero_copy_only=False)
        return np.ma.array(column.fill_null(0).to_numpy(), mask=missing).tolist()

    return zip(*map(values, batch.columns))
