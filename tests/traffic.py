"""Collect shuffle and output row counts for the Spark jobs run inside a ``with`` block."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


@contextmanager
def counted_traffic(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter that is populated with ``rows_shuffled`` and ``rows_written`` on exit."""
    sc = spark.sparkContext
    job_group_id = uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    # Ignore missing stages: a long session evicts skipped stages first, and they processed no rows.
    for stage_id in filter(
        tracker.getStageInfo, {sid for job in jobs for sid in job.stageIds}
    ):
        stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        metrics["rows_shuffled"] += stage.shuffleWriteRecords()
        metrics["rows_written"] += stage.outputRecords()
