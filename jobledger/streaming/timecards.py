"""Weekly hours and distinct workers per project, maintained from streamed timecards.

Each micro-batch is staged against static employees and projects and reduced
to (project, week, employee) hour contributions, written under its batch id so
a replayed batch replaces itself. The weeks a batch touches are then
recomputed from all contributions and swapped into the week-partitioned
result with dynamic partition overwrite, so a late timecard updates its own
week and nothing else. Distinct workers stay exact because a worker's
contributions to a week are counted once however many batches they span.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobledger.params import Params
from jobledger.plans.staging import stage_timecards
from jobledger.streaming.source import export_stream


def start_timecard_stream(spark: SparkSession, source: str, employees: DataFrame, projects: DataFrame,
                          out_root: str, checkpoint: str, p: Params, available_now: bool = True,
                          files_per_trigger: int = 1000):
    stream = export_stream(spark, source, "timecards", files_per_trigger)
    contrib_root = os.path.join(out_root, "contributions")
    weekly_root = os.path.join(out_root, "weekly")

    def update(batch: DataFrame, batch_id: int) -> None:
        staged = stage_timecards(batch, employees, projects).staged
        staged = staged.where(F.col("week_ending").between(F.lit(p.calendar_start), F.lit(p.calendar_end)))
        contrib = staged.groupBy("project_id", "week_ending", "employee_id").agg(
            F.sum(F.col("regular_hours") + F.col("overtime_hours")).alias("hours"))
        own = os.path.join(contrib_root, f"batch_id={batch_id}")
        contrib.write.mode("overwrite").partitionBy("week_ending").parquet(own)
        # The weeks of the calendar are few, and each is a folder: only those that the batch touches are read again.
        weeks = [r.week_ending for r in spark.read.schema(contrib.schema).parquet(own).select("week_ending").distinct().collect()]
        if not weeks:
            return
        touched = spark.read.schema(contrib.schema).parquet(contrib_root).where(F.col("week_ending").isin(weeks))
        weekly = touched.groupBy("project_id", "week_ending").agg(
            F.sum("hours").cast("decimal(17,1)").alias("hours"),
            F.count_distinct("employee_id").alias("worker_count"))
        (weekly.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("week_ending").parquet(weekly_root))

    writer = stream.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def weekly_hours(spark: SparkSession, out_root: str) -> DataFrame:
    df = spark.read.parquet(os.path.join(out_root, "weekly"))
    return df.select("project_id", F.col("week_ending").cast("date").alias("week_ending"), "hours", "worker_count")
