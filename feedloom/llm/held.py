"""One large helper per Python worker.

Workers are reused from task to task, and so are the helpers that remember much,
such as a token encoder. A task that needs another one frees the last one first,
so that a worker's memory does not grow from job to job.
"""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Hashable
from typing import TypeVar

Helper = TypeVar("Helper")
_held: dict[Hashable, object] = {}


def held(key: Hashable, make: Callable[[], Helper]) -> Helper:
    """The helper of this ``key``, made anew if the worker's last task held another one."""
    if key not in _held:
        free_held()
        _held[key] = make()
    return _held[key]


def free_held() -> None:
    """Drop the helper and give its memory back to the system."""
    if _held:
        _held.clear()
        gc.collect()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
        if trim:
            trim(0)
