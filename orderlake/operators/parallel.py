"""Submitting independent Spark jobs side by side."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

# Independent Spark jobs submitted at the same time, so that small jobs (a
# dimension, a metric, a CSV export, a sketch) share the cluster instead of
# queueing behind each other.
CONCURRENT_JOBS = 4


def run_together(tasks: dict[str, Callable[[], Any]]) -> dict[str, Any]:
    """Run independent tasks that each submit Spark jobs, from a few threads.

    Spark schedules jobs from several threads of one session side by side.
    Any task's error is raised once all have finished.
    """
    with ThreadPoolExecutor(max_workers=CONCURRENT_JOBS) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: f.result() for name, f in futures.items()}
