"""Fault injection that simulates a machine failure at a chosen commit."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest import mock

import pytest

from shopledger import files


class SimulatedCrash(Exception):
    pass


@contextmanager
def stopped_at_commit(commit_number: int, published: bool = False) -> Iterator[None]:
    """Inject a crash at the given commit (1-based) and assert that the block fails with it.

    The crash occurs just after the commit is published if ``published`` is true, otherwise just before.
    """
    original_publish = files.publish_text
    commit_counter = count(1)

    def publish_or_crash(*args) -> None:
        should_crash = next(commit_counter) == commit_number
        if published or not should_crash:
            original_publish(*args)
        if should_crash:
            raise SimulatedCrash("stopped by the test")

    with mock.patch.object(files, "publish_text", publish_or_crash), pytest.raises(
        Exception, match="by the test"
    ):
        yield
