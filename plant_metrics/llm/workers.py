"""What Python workers keep between tasks. Spark reuses them for all stages of a job."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from typing import Any, TypeVar

import pyarrow as pa

T = TypeVar("T")

_KEPT: dict[str, dict[Any, Any]] = {}


def give_back() -> None:
    """Return freed memory to the system, where the C library can be told to."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def tidied(results: Iterator[T]) -> Iterator[T]:
    """``results``; once they are through, the memory they took goes back to the system."""
    yield from results
    give_back()


def kept(use: str) -> dict[Any, Any]:
    """Tables that tasks of one ``use`` leave for the next task in the same worker.

    A worker holds the tables of one use at a time. When another one begins, those
    before are dropped and freed memory goes back to the system, so a long job does
    not add up what its stages have kept.
    """
    if use not in _KEPT:
        _KEPT.clear()
        give_back()
        _KEPT[use] = {}
    return _KEPT[use]
