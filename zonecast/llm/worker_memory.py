"""Caching across tasks in Python workers. Spark reuses workers, so caches from earlier jobs must be evicted."""

import functools
import gc
from collections.abc import Callable

import pyarrow as pa

_used_caches: set[Callable] = set()
_populated_caches: set[Callable] = set()


def kept_while_used(build: Callable) -> Callable:
    """Cache the latest result of ``build``. ``release_unused`` evicts it after a task that did not use it."""
    cached_func = functools.lru_cache(maxsize=1)(build)

    @functools.wraps(build)
    def wrapper(*args):
        _used_caches.add(cached_func)
        return cached_func(*args)

    return wrapper


def release_unused() -> None:
    """At the end of a task, clear the caches it did not use and return free Arrow pool memory to the OS."""
    if stale_caches := _populated_caches - _used_caches:
        for cached_func in stale_caches:
            cached_func.cache_clear()
        gc.collect()
    _populated_caches.clear()
    _populated_caches.update(_used_caches)
    _used_caches.clear()
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
