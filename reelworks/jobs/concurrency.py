"""Run a job's independent steps concurrently, so that small steps do not leave the cluster idle."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Mapping[str, Item]
) -> dict[str, Result]:
    """Apply ``func`` to all items concurrently. Spark jobs inherit the caller's job group and scheduler pool."""
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = {
            name: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for name, item in items.items()
        }
        return {name: future.result() for name, future in futures.items()}
