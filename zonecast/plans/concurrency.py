"""Running independent Spark actions side by side, so that small steps do not idle the cluster."""

import functools
import threading
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def together(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run the steps at once, under the caller's job group, and return their results in order."""
    with ThreadPoolExecutor(len(steps)) as threads:
        running = [
            threads.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [step.result() for step in running]


def once(method: Callable) -> property:
    """A cached property that concurrent steps can share: later callers wait for the first."""
    name = method.__name__

    @functools.wraps(method)
    def get(self):
        with vars(self).setdefault(f"_{name}_lock", threading.Lock()):
            if name not in vars(self):
                vars(self)[name] = method(self)
        return vars(self)[name]

    return property(get)
