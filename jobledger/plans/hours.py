"""Approximate distinct workers per project and week for the large timecard table.

A theta sketch of 2**14 entries per group is merged map-side, so the hot project
costs no more memory than any other. The sketch counts exactly until it is full;
beyond that its relative standard error is under 1%.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobledger.params import Params

SKETCH_LOG2_ENTRIES = 14


def weekly_workers_approx(stg_timecards: DataFrame, dim_proj: DataFrame, p: Params) -> DataFrame:
    tc = (stg_timecards.where(F.col("week_ending").between(F.lit(p.calendar_start), F.lit(p.calendar_end)))
          .join(dim_proj.select("project_id").distinct(), "project_id", "left_semi"))
    workers = F.theta_sketch_estimate(F.theta_sketch_agg("employee_id", SKETCH_LOG2_ENTRIES))
    return tc.groupBy("project_id", "week_ending").agg(
        F.sum(F.col("regular_hours") + F.col("overtime_hours")).alias("hours"),
        F.coalesce(workers, F.lit(0)).cast("bigint").alias("approx_workers"))
