"""Fault injection helper that simulates a node failure at a chosen step of a job."""

from contextlib import contextmanager
from itertools import count
from unittest import mock

import pytest


@contextmanager
def stopped_at(owner, name: str, call: int = 1):
    """Patch a function to raise on the given call number, and assert that the block fails with that error."""
    original = getattr(owner, name)
    call_counter = count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) == call:
            raise RuntimeError("stopped for the test")
        return original(*args, **kwargs)

    with mock.patch.object(owner, name, inject_failure), pytest.raises(
        Exception, match="stopped for the test"
    ):
        yield
