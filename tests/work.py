"""Collect Spark task and row metrics for a block of code."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


@dataclass
class WorkMetrics:
    n_tasks: int = 0
    rows_read: int = 0
    rows_shuffled: int = 0
    rows_written: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[WorkMetrics]:
    """Yield metrics summed over all Spark jobs in the `with` block, populated when the block exits."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    metrics = WorkMetrics()
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    status_store = jvm_sc.statusStore()
    job_ids = list(jvm_sc.statusTracker().getJobIdsForTag(tag))
    stages = []
    for stage_id in {
        stage
        for job in map(sc.statusTracker().getJobInfo, job_ids)
        for stage in job.stageIds
    }:
        # In long-running sessions the status store evicts stages, starting with skipped ones, which ran no tasks.
        with suppress(Py4JJavaError):
            stages.append(status_store.lastStageAttempt(stage_id))
    for stage in stages:
        metrics.n_tasks += stage.numCompleteTasks()
        metrics.rows_read += stage.inputRecords()
        metrics.rows_shuffled += stage.shuffleWriteRecords()
        metrics.rows_written += stage.outputRecords()
    assert metrics.n_tasks == sum(
        status_store.job(job_id).numCompletedTasks() for job_id in job_ids
    ), "A stage that ran wasn't counted"
