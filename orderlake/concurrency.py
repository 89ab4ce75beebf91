"""Running independent Spark jobs side by side.

Writing the tables of one layer are independent jobs. Submitting them from
a small thread pool lets the scheduler interleave their stages, so small
tables no longer wait for large ones and the cluster stays busy between
stages. Any failure is re-raised once all submitted jobs have finished.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

DEFAULT_PARALLEL_JOBS = 4


def run_all(tasks: dict[str, Callable[[], None]], parallel: int = DEFAULT_PARALLEL_JOBS) -> None:
    """Run every task (a Spark action) with up to ``parallel`` at a time."""
    if parallel <= 1 or len(tasks) <= 1:
        for task in tasks.values():
            task()
        return
    with ThreadPoolExecutor(max_workers=min(parallel, len(tasks))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
    errors = [(name, f.exception()) for name, f in futures.items() if f.exception() is not None]
    if errors:
        raise errors[0][1]
