"""Memory of Python workers, which Spark keeps alive between tasks."""

from __future__ import annotations

import ctypes

import pyarrow as pa


def release_memory() -> None:
    """Give memory that is free but still held by the allocators back to the system."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)
