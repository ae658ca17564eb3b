"""Tests that concurrent jobs overlap, are all awaited, and inherit the caller's job group and scratch scope."""

import threading
import time
from pathlib import Path
from urllib.parse import urlparse

import pytest

from barwright.scale.jobs import run_concurrently
from barwright.scale.scratch import create_scratch_folder, scratch_scope


def test_jobs_run_concurrently_and_return_results_in_order(spark):
    barrier = threading.Barrier(2, timeout=30)

    def wait_and_return(result):
        barrier.wait()
        return result

    assert run_concurrently(
        spark, lambda: wait_and_return("first"), lambda: wait_and_return("second")
    ) == ["first", "second"]
    assert run_concurrently(spark) == []


def test_exception_propagates_after_other_jobs_complete(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: completed.append(time.sleep(0.2))
        )
    assert completed


def test_jobs_inherit_local_properties_and_scratch_scope(spark):
    spark.sparkContext.setLocalProperty("owner", "caller")
    with scratch_scope():
        folder, owner = run_concurrently(
            spark,
            lambda: create_scratch_folder(spark, "job"),
            lambda: spark.sparkContext.getLocalProperty("owner"),
        )
        assert Path(urlparse(folder).path).exists()
    spark.sparkContext.setLocalProperty("owner", None)
    assert owner == "caller" and not Path(urlparse(folder).path).exists()
