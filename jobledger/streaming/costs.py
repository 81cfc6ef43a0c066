"""Continuous staging of job-cost postings.

Each micro-batch is classified by the same staging plan as the batch job, with
projects, cost codes and the vendor map as static inputs, and its staged rows
and rejects are written under a folder named by the batch id. A batch that is
replayed after a failure overwrites its own folder, so restarting from the
checkpoint never loses or repeats a posting.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from jobledger.params import Params
from jobledger.plans.staging import COST_COLUMNS, stage_actual_costs, standardise_vendor
from jobledger.streaming.source import export_stream


def start_cost_stream(spark: SparkSession, source: str, projects: DataFrame, cost_codes: DataFrame,
                      vendor_map: DataFrame, out_root: str, checkpoint: str, p: Params,
                      available_now: bool = True, files_per_trigger: int = 1000):
    """Starts the stream; returns the StreamingQuery."""
    stream = export_stream(spark, source, "actual_costs", files_per_trigger)

    def stage_batch(batch: DataFrame, batch_id: int) -> None:
        cls = stage_actual_costs(batch, projects, cost_codes, vendor_map, p)
        frame = cls.frame.persist(StorageLevel.MEMORY_AND_DISK)
        done = cls.persisted(frame)
        done.staged.write.mode("overwrite").parquet(os.path.join(out_root, "staged", f"batch_id={batch_id}"))
        done.rejects(p.run_at).write.mode("overwrite").parquet(
            os.path.join(out_root, "rejects", f"batch_id={batch_id}"))
        frame.unpersist()

    writer = stream.writeStream.foreachBatch(stage_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def staged_costs(spark: SparkSession, out_root: str, vendor_map: DataFrame | None = None) -> DataFrame:
    """All staged postings; with a vendor map, under the names that it gives their vendors now.

    Later postings can make another spelling of a vendor the commonest, which renames earlier ones too.
    """
    staged = spark.read.parquet(os.path.join(out_root, "staged")).select(*COST_COLUMNS)
    return staged if vendor_map is None else standardise_vendor(staged, "vendor_raw", vendor_map).select(*COST_COLUMNS)


def quarantined_costs(spark: SparkSession, out_root: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out_root, "rejects")).drop("batch_id")
