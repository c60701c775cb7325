"""Helpers for collecting Spark job, I/O and shuffle metrics in tests."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from wardhouse.storage.folders import shared_folder


@dataclass
class SparkMetrics:
    """Spark job count and task totals for input, shuffle write and output."""

    jobs: int = 0
    bytes_read: int = 0
    rows_read: int = 0
    bytes_shuffled: int = 0
    rows_shuffled: int = 0
    bytes_written: int = 0
    rows_written: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[SparkMetrics]:
    """Collect metrics for the Spark jobs run in the `with` block. The yielded object is populated on exit."""
    sc = spark.sparkContext
    job_tag = uuid.uuid4().hex
    metrics = SparkMetrics()
    sc.addJobTag(job_tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(job_tag)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids = list(sc._jsc.sc().statusTracker().getJobIdsForTag(job_tag))
    metrics.jobs = len(job_ids)
    for stage_id in {
        stage_id
        for job_id in job_ids
        for stage_id in sc.statusTracker().getJobInfo(job_id).stageIds
    }:
        if sc.statusTracker().getStageInfo(stage_id):
            stage_data = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
            metrics.bytes_read += stage_data.inputBytes()
            metrics.rows_read += stage_data.inputRecords()
            metrics.bytes_shuffled += stage_data.shuffleWriteBytes()
            metrics.rows_shuffled += stage_data.shuffleWriteRecords()
            metrics.bytes_written += stage_data.outputBytes()
            metrics.rows_written += stage_data.outputRecords()


def count_scanned_files(df: DataFrame) -> int:
    """Count the Parquet files that a DataFrame scans after partition pruning, excluding scratch files."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    scans = [
        leaves.apply(index)
        for index in range(leaves.size())
        if "parquet" in leaves.apply(index).nodeName()
    ]
    scratch_path = urlparse(shared_folder(df.sparkSession)).path
    table_scans = [
        scan
        for scan in scans
        if scratch_path not in scan.relation().location().rootPaths().toString()
    ]
    return sum(scan.selectedPartitions().totalNumberOfFiles() for scan in table_scans)
