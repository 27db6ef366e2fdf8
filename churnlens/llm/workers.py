"""Memory of the Python workers that run an operator's tasks."""

from __future__ import annotations

import ctypes
import functools


def thrifty(task):
    """The same task function, whose worker gives unused memory back to the system once the task has ended.

    Spark keeps workers for later tasks. Without this, each of them holds on to
    the most that any of its tasks needed, while other operators run beside it.
    """

    @functools.wraps(task)
    def run(batches):
        yield from task(batches)
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries need it
        if trim:
            trim(0)

    return run
