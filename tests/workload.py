"""Helpers for generating synthetic report rows and collecting Spark task metrics."""

from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql.functions import broadcast, col, format_string

from tests.builders import make_df, line


def generate_report_rows(spark, schema, count, **columns):
    """Generate uniquely keyed rows across 2,000 stores. Overrides in ``columns`` may reference ``id``."""
    key_columns = {
        "ean_code": col("id"),
        "store_code": format_string("ST%d", col("id") % 2_000),
    }
    df = spark.range(count, numPartitions=2).crossJoin(
        broadcast(make_df(spark, schema, line()))
    )
    return df.withColumns(key_columns | columns).select(schema.names)


@dataclass
class WorkloadMetrics:
    """Total rows shuffled, plus the maximum shuffle-read and output row counts of any task."""

    shuffled: int = 0
    most_received: int = 0
    most_written: int = 0


@contextmanager
def measured(spark):
    """Yield metrics for the stages run inside the block, populated when the block exits."""
    jvm_context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    metrics = WorkloadMetrics()
    jvm_context.listenerBus().waitUntilEmpty()
    existing_job_ids = set(tracker.getJobIdsForGroup())
    yield metrics
    jvm_context.listenerBus().waitUntilEmpty()
    new_job_ids = set(tracker.getJobIdsForGroup()) - existing_job_ids
    for stage_id in {
        stage_id
        for job_id in new_job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        tasks = jvm_context.statusStore().taskList(stage_id, 0, 10_000)
        for index in range(tasks.size()):
            if (metrics_option := tasks.apply(index).taskMetrics()).isDefined():
                task_metrics = metrics_option.get()
                records_read = task_metrics.shuffleReadMetrics().recordsRead()
                metrics.shuffled += task_metrics.shuffleWriteMetrics().recordsWritten()
                metrics.most_received = max(metrics.most_received, records_read)
                metrics.most_written = max(
                    metrics.most_written, task_metrics.outputMetrics().recordsWritten()
                )
