from functools import partial
from threading import Barrier

import pytest

from snapmart.concurrency import overlapping, run_concurrently


def test_independent_actions_run_concurrently(spark):
    barrier = Barrier(3, timeout=30)
    assert sorted(
        run_concurrently(spark, barrier.wait, barrier.wait, barrier.wait)
    ) == [0, 1, 2]


def test_dependency_chain_longer_than_pool_size_runs_in_order(spark):
    completed, dependencies = [], []
    with overlapping(spark) as submit:
        for index in range(100):
            dependencies = [submit(partial(completed.append, index), *dependencies)]
    assert completed == list(range(100))


def test_failure_propagates_and_skips_only_dependent_actions(spark):
    completed = []
    with pytest.raises(ZeroDivisionError), overlapping(spark) as submit:
        failed = submit(lambda: 1 / 0)
        submit(partial(completed.append, "dependent"), failed)
        submit(partial(completed.append, "independent"))
    assert completed == ["independent"]
