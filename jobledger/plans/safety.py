"""Safety: recordable rates per project and business unit, incident clusters, detail views."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobledger.functions.calendar import date_key, key_to_date
from jobledger.params import Params

RATE_BASE_HOURS = 200000


def _trir(recordables: str, hours: str) -> F.Column:
    return F.when(F.col(hours) > 0, F.col(recordables) * RATE_BASE_HOURS / F.col(hours).cast("double"))


def safety_by_project(dim_proj: DataFrame, f_hours: DataFrame, f_safety: DataFrame, p: Params) -> DataFrame:
    """Rates for all time and the trailing year, and the densest incident window.

    The cluster search first counts incidents per project and day, so each
    project's range window runs over at most one row per calendar day however
    many incidents a burst holds.
    """
    trailing_key = date_key(F.lit(p.trailing_start))
    hours = f_hours.groupBy("project_key").agg(
        F.sum("hours").alias("hours_all"),
        F.sum(F.when(F.col("date_key") > trailing_key, F.col("hours"))).alias("hours_12m"))
    rec = F.col("recordable_flag") == "Y"
    recent = F.col("date_key") > trailing_key
    incidents = f_safety.groupBy("project_key").agg(
        F.count(F.lit(1)).alias("incidents_all"),
        F.count_if(rec).alias("recordables_all"),
        F.count_if(recent).alias("incidents_12m"),
        F.count_if(rec & recent).alias("recordables_12m"))
    daily = (f_safety.groupBy("project_key", "date_key").agg(F.count(F.lit(1)).alias("__n"))
             .withColumn("__day", F.unix_date(key_to_date("date_key"))))
    w = Window.partitionBy("project_key").orderBy("__day").rangeBetween(0, p.cluster_window_days - 1)
    windows = daily.withColumn("__in_window", F.sum("__n").over(w))
    peak = windows.groupBy("project_key").agg(
        F.min(F.struct((-F.col("__in_window")).alias("neg"), F.col("__day").alias("day"))).alias("__peak"))
    peak = peak.select("project_key", (-F.col("__peak.neg")).cast("bigint").alias("peak_incidents_in_window"),
                       F.date_from_unix_date(F.col("__peak.day")).alias("peak_window_start"))
    df = (dim_proj.select("project_key", "project_id", "business_unit", "status")
          .join(hours, "project_key", "left").join(incidents, "project_key", "left")
          .join(peak, "project_key", "left"))
    zero_h = F.lit(0).cast("decimal(27,1)")
    df = df.select(
        "project_id", "business_unit", "status",
        F.coalesce("hours_all", zero_h).alias("hours_all"),
        F.coalesce("incidents_all", F.lit(0)).cast("bigint").alias("incidents_all"),
        F.coalesce("recordables_all", F.lit(0)).cast("bigint").alias("recordables_all"),
        F.coalesce("hours_12m", zero_h).alias("hours_12m"),
        F.coalesce("incidents_12m", F.lit(0)).cast("bigint").alias("incidents_12m"),
        F.coalesce("recordables_12m", F.lit(0)).cast("bigint").alias("recordables_12m"),
        "peak_incidents_in_window", "peak_window_start")
    return df.select(
        "project_id", "business_unit", "status", "hours_all", "incidents_all", "recordables_all",
        _trir("recordables_all", "hours_all").alias("trir_all"), "hours_12m", "incidents_12m",
        "recordables_12m", _trir("recordables_12m", "hours_12m").alias("trir_12m"),
        "peak_incidents_in_window", "peak_window_start",
        (F.coalesce(F.col("peak_incidents_in_window"), F.lit(0)) >= p.cluster_incidents).alias("is_cluster"))


def safety_by_bu(by_project: DataFrame) -> DataFrame:
    df = by_project.groupBy("business_unit").agg(
        F.sum("hours_all").alias("hours_all"), F.sum("incidents_all").alias("incidents_all"),
        F.sum("recordables_all").alias("recordables_all"), F.sum("hours_12m").alias("hours_12m"),
        F.sum("incidents_12m").alias("incidents_12m"), F.sum("recordables_12m").alias("recordables_12m"))
    return df.select("business_unit", "hours_all", "incidents_all", "recordables_all",
                     _trir("recordables_all", "hours_all").alias("trir_all"), "hours_12m", "incidents_12m",
                     "recordables_12m", _trir("recordables_12m", "hours_12m").alias("trir_12m"))


def safety_by_cause(f_safety: DataFrame, dim_proj: DataFrame) -> DataFrame:
    counts = f_safety.groupBy("project_key", "cause_category", "incident_type").agg(
        F.count(F.lit(1)).alias("incidents"))
    df = counts.join(dim_proj.select("project_key", "project_id", "business_unit"),
                     "project_key")
    return (df.groupBy("business_unit", "project_id", "cause_category", "incident_type")
            .agg(F.sum("incidents").cast("bigint").alias("incidents")))


def safety_detail(f_safety: DataFrame, dim_proj: DataFrame) -> DataFrame:
    df = f_safety.join(dim_proj.select("project_key", "project_id"), "project_key")
    return df.select("project_id", "incident_id", key_to_date("date_key").alias("incident_date"),
                     "incident_type", "cause_category", "severity", "recordable_flag", "days_away")
