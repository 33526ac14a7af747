"""Memory of the Python workers, which Spark keeps from task to task."""

from __future__ import annotations

import ctypes

import pyarrow as pa


def release() -> None:
    """Return what a finished task has freed to the system, so that idle workers hold little."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)
