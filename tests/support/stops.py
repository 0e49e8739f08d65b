"""Fault injection helpers that simulate job crashes around commits."""

import itertools
from contextlib import contextmanager
from unittest.mock import patch

from shoptrail.sources.store import Store


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stopped_at_commit(number, after=False):
    """Crash just before the block's commit ``number`` (1-based), or just after it if ``after``."""
    original_commit = Store.commit
    call_counter = itertools.count(1)

    def commit_or_crash(store, **metadata):
        should_crash = next(call_counter) == number
        if after or not should_crash:
            original_commit(store, **metadata)
        if should_crash:
            raise SimulatedCrash

    with patch.object(Store, "commit", commit_or_crash):
        yield
