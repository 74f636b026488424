"""Test that a reused worker caches an operator's tables only while its tasks use them."""

import weakref

from zonecast.llm.worker_memory import kept_while_used, release_unused


class Tables:
    def __init__(self, name: str):
        self.name, self.cycle = name, self


def test_tables_are_cached_across_tasks_and_evicted_when_unused():
    get_tables = kept_while_used(Tables)
    cached_ref = weakref.ref(get_tables("words"))
    for _ in range(2):
        assert get_tables("words") is cached_ref()
        release_unused()
    release_unused()
    assert cached_ref() is None
    assert get_tables("words").name == "words"
