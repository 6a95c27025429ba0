"""Concurrent execution of independent sequences of Spark jobs."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run each step in its own thread and return the results in order.

    While one step plans its next job or waits for a straggler task, the others keep the executors
    busy. If a step fails, its exception is raised after all steps have finished.
    """
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        thread_targets = [inheritable_thread_target(spark)(step) for step in steps]
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
        return [future.result() for future in futures]
