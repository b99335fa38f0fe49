"""Measure the resource usage of a code block's Spark jobs from the session's stage metrics."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class ResourceUsage:
    """Total input rows, shuffle bytes and shuffle rows, plus the maximum per-stage result size and memory in bytes."""

    rows_read: int = 0
    shuffled: int = 0
    shuffled_rows: int = 0
    largest_result: int = 0
    peak_memory: int = 0


@contextmanager
def usage_of(spark: SparkSession) -> Iterator[ResourceUsage]:
    """Track the resource usage of jobs started in the block. The metrics are populated when the block exits."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    usage = ResourceUsage()
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield usage
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages = [
        status_store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    assert stages, "no job ran"
    usage.rows_read = sum(stage.inputRecords() for stage in stages)
    usage.shuffled = sum(stage.shuffleWriteBytes() for stage in stages)
    usage.shuffled_rows = sum(stage.shuffleWriteRecords() for stage in stages)
    usage.largest_result = max(stage.resultSize() for stage in stages)
    usage.peak_memory = max(stage.peakExecutionMemory() for stage in stages)
