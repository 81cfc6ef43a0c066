"""Independent Spark jobs run at the same time.

The weekly tables are many and most of them small, so one job after another would leave a cluster idle while
the next one is planned.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

R = TypeVar("R")
AT_ONCE = 6


def together(jobs: Iterable[Callable[[], R]], at_once: int = AT_ONCE) -> list[R]:
    """The results of all jobs in their order; the first failure is raised once the running jobs have ended."""
    with ThreadPoolExecutor(at_once) as pool:
        running = [pool.submit(job) for job in jobs]
        try:
            return [job.result() for job in running]
        except BaseException:
            pool.shutdown(wait=False, cancel_futures=True)
            raise
