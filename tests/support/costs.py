"""Collect input and shuffle metrics for Spark jobs from the stage data in the status store."""

import uuid
from contextlib import contextmanager
from dataclasses import dataclass, field


@dataclass
class ExecutionMetrics:
    shuffled_bytes: int = 0
    shuffled_rows: int = 0
    rows_read: int = 0
    tasks: list = field(default_factory=list)


@contextmanager
def measured(spark):
    """Yield metrics for the jobs run inside the block. They are populated only when the block exits."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = ExecutionMetrics()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    for stage in map(status_store.lastStageAttempt, stage_ids):
        metrics.shuffled_bytes += stage.shuffleWriteBytes()
        metrics.shuffled_rows += stage.shuffleWriteRecords()
        metrics.rows_read += stage.inputRecords()
        metrics.tasks.append(stage.numCompleteTasks())


def collect_execution_metrics(df):
    with measured(df.sparkSession) as metrics:
        df.write.format("noop").mode("append").save()
    return metrics
