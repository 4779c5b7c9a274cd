"""Run independent Spark jobs concurrently to improve cluster utilization."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(
    spark: SparkSession, *funcs: Callable[[], Any], at_once: int | None = None
) -> list[Any]:
    """Run callables that launch Spark jobs concurrently, limited to ``at_once`` if set, and return results in order.

    The jobs inherit the caller's job group and tags, so cancelling the caller cancels them.
    """
    if len(funcs) == 1:
        return [funcs[0]()]
    with ThreadPoolExecutor(at_once or max(len(funcs), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(func))
            for func in funcs
        ]
        return [future.result() for future in futures]
