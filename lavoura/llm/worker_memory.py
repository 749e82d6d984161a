"""What a Python worker keeps from task to task.

Spark reuses its workers, so that a tokenizer with the words it knows serves all tasks of
a step. Kept any longer, it would take its memory from the steps that follow. A worker
therefore keeps one such object at a time.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

_kept: dict[tuple, Any] = {}


def keep(make: Callable, *args: Any) -> Any:
    """``make(*args)``, made when first asked for and kept until something else is."""
    key = make, args
    if key not in _kept:
        release()
        _kept[key] = make(*args)
    return _kept[key]


def release() -> None:
    """Let go of what an earlier step has kept; for steps that keep nothing themselves."""
    _kept.clear()
