"""Pytest configuration. Tests share one Spark application, and each gets its own session."""

import inspect

import pytest

MAX_CONCURRENT_TESTS = 6


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    """Wait for a test already started by the `side_by_side` fixture instead of calling it again."""
    if "side_by_side" not in pyfuncitem.funcargs:
        return None
    pyfuncitem.funcargs["side_by_side"][pyfuncitem].result()
    return True
