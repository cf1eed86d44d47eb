"""What a worker process remembers from one task to the next.

Words and their hashes are remembered across tasks, since the next task of the
same step needs them again. A later step doesn't, so whatever uses the memory
next releases what another operator left. Where a step without Python follows,
the memory goes at the end of each task: an idle worker can't release any.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable

import pyarrow as pa

_held: list[tuple[str, Callable[[], None]]] = []


def hold(owner: str, forget: Callable[[], None] = lambda: None) -> None:
    """Called where ``owner`` starts to work: release what others remember."""
    if _held and _held[0][0] == owner:
        return
    if _held:
        release()
    _held.append((owner, forget))


def release() -> None:
    """Forget everything, and return freed memory to the system, which the
    allocators of Arrow and of the C library would keep."""
    for _, forget in _held:
        forget()
    _held.clear()
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)
