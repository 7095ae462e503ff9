"""Memory of the Python processes that Spark keeps between tasks."""

from __future__ import annotations

import ctypes
from collections.abc import Callable
from functools import wraps

import pyarrow as pa

_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # the C library of some systems has none


def give_back() -> None:
    """Returns freed memory to the system, since later stages and the JVM beside this process need it."""
    pa.default_memory_pool().release_unused()
    if _trim:
        _trim(0)


def tidy(work: Callable[..., pa.Array]) -> Callable[..., pa.Array]:
    """``work`` on one batch, after which the memory of its scratch arrays goes back to the system."""

    @wraps(work)
    def run(*columns: pa.Array) -> pa.Array:
        try:
            return work(*columns)
        finally:
            give_back()

    return run
