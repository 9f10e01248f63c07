"""Test helper for capturing Spark stage metrics for a block of code."""

import uuid
from contextlib import contextmanager
from types import SimpleNamespace

from pyspark.sql import SparkSession


@contextmanager
def watched(spark: SparkSession):
    """Yield a namespace that is populated with stage metrics after the block exits.

    ``most_tasks`` is the maximum number of completed tasks in any stage, ``shuffled`` the shuffle records written per
    stage, ``shuffled_bytes`` the total shuffle bytes written, and ``read`` the input records per stage.
    """
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = SimpleNamespace()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker, jvm_sc = sc.statusTracker(), sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages = [
        jvm_sc.statusStore().lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    metrics.most_tasks = max(stage.numCompleteTasks() for stage in stages)
    metrics.shuffled = [stage.shuffleWriteRecords() for stage in stages]
    metrics.shuffled_bytes = sum(stage.shuffleWriteBytes() for stage in stages)
    metrics.read = [stage.inputRecords() for stage in stages]
