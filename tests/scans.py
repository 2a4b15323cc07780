"""Input metrics for detecting repeated scans in a job."""

from collections.abc import Callable

from pyspark.sql import SparkSession


def measure_rows_read(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run `job` and count the rows its tasks read from files. A cached batch counts as one row."""
    sc = spark._jsc.sc()
    first_job_id = sc.dagScheduler().nextJobId()
    job()
    sc.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    job_infos = map(
        tracker.getJobInfo, range(first_job_id, sc.dagScheduler().nextJobId())
    )
    stage_ids = {stage_id for info in job_infos for stage_id in info.stageIds}
    return sum(
        sc.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )
