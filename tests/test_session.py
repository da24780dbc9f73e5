"""Test concurrent step execution."""

from __future__ import annotations

from functools import partial
from threading import Barrier

from blotter.session import run_concurrently


def test_concurrent_steps_have_isolated_local_properties(spark):
    context = spark.sparkContext
    barrier = Barrier(2, timeout=60)

    def run_step(name):
        context.setLocalProperty("step", name)
        barrier.wait()
        return context.getLocalProperty("step")

    assert run_concurrently(spark, partial(run_step, "a"), partial(run_step, "b")) == [
        "a",
        "b",
    ]
