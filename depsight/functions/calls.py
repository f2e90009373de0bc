"""How often Spark calls a Python function."""

from __future__ import annotations

from collections.abc import Callable


def once(function: Callable) -> Callable:
    """Have Spark call a column function once per row.

    It otherwise repeats a function wherever its result is used, such as in a
    filter and in the output, and each task then holds a Python worker for
    every repetition. A function that is not called deterministic is never
    repeated.
    """
    return function.asNondeterministic()
