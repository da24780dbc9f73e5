"""Run parametrized test cases concurrently, since each spends most of its time waiting for Spark."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def submit_selected_cases(
    request: pytest.FixtureRequest, test_func: Callable, check_func: Callable[..., None]
) -> Iterator[dict[str, Future]]:
    """Submit `check_func` with each selected case's parameters and yield the futures by case name."""
    cases = [item for item in request.session.items if item.function is test_func]
    pool = ThreadPoolExecutor(5)
    yield {case.name: pool.submit(check_func, **case.callspec.params) for case in cases}
    pool.shutdown(cancel_futures=True)
