"""What a Python worker keeps from one task to the next.

Spark's workers outlive the jobs that they work for. There is room for one
object, so that what one operator has remembered is gone when another begins.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import Any

_kept: dict[Hashable, Any] = {}


def kept(key: Hashable, make: Callable[[], Any]) -> Any:
    """The object kept under ``key``, made now if there is another one or none."""
    if key not in _kept:
        _kept.clear()
        _kept[key] = make()
    return _kept[key]


def forget() -> None:
    """Free the memory for a task that keeps nothing."""
    _kept.clear()
