"""Cash: payables and receivables open items, aging buckets and retainage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobledger.params import Params


def aging_bucket(days: F.Column) -> F.Column:
    """'1 Current' to '5 90+'; an unknown due date ages into the last bucket."""
    return (F.when(days <= 0, "1 Current").when(days <= 30, "2 1-30").when(days <= 60, "3 31-60")
            .when(days <= 90, "4 61-90").otherwise("5 90+"))


def ap_open_items(f_ap: DataFrame, dim_proj: DataFrame, dim_vend: DataFrame, p: Params) -> DataFrame:
    as_of = F.lit(p.as_of)
    df = (f_ap.where(F.col("paid_date").isNull() & (F.col("invoice_date") <= as_of))
          .join(dim_proj.select("project_key", "project_id"), "project_key")
          .join(dim_vend.select("vendor_key", "vendor_name"), "vendor_key"))
    days = F.datediff(as_of, F.col("due_date"))
    return df.select(F.lit("Vendor invoice").alias("source"), F.col("invoice_id").alias("reference_id"),
                     "project_id", "vendor_name", "invoice_date", "due_date", F.col("amount").alias("amount_open"),
                     "status", (F.col("status") == "On Hold").alias("is_held"),
                     days.cast("int").alias("days_past_due"), aging_bucket(days).alias("aging_bucket"))


def ar_open_items(f_billing: DataFrame, dim_proj: DataFrame, p: Params) -> DataFrame:
    as_of = F.lit(p.as_of)
    df = (f_billing.where(F.col("paid_date").isNull() & (F.col("submitted_date") <= as_of))
          .join(dim_proj.select("project_key", "project_id"), "project_key"))
    days = F.datediff(as_of, F.col("due_date"))
    return df.select("project_id", "billing_id", "invoice_no", "pay_app_no", "submitted_date", "due_date",
                     (F.col("gross_billed") - F.col("retainage_held")).alias("amount_open"), "retainage_held",
                     "status", days.cast("int").alias("days_past_due"), aging_bucket(days).alias("aging_bucket"))


def aging_summary(ap_items: DataFrame, ar_items: DataFrame) -> DataFrame:
    both = (ap_items.select(F.lit("AP").alias("ledger"), "aging_bucket",
                            F.col("amount_open").cast("decimal(19,2)").alias("amount_open"))
            .unionByName(ar_items.select(F.lit("AR").alias("ledger"), "aging_bucket", "amount_open")))
    return both.groupBy("ledger", "aging_bucket").agg(
        F.count(F.lit(1)).alias("items"), F.sum("amount_open").cast("decimal(38,2)").alias("amount_open"))


def retainage_receivable(f_billing: DataFrame, dim_proj: DataFrame) -> DataFrame:
    held = f_billing.groupBy("project_key").agg(F.sum("retainage_held").alias("__held"))
    df = dim_proj.select("project_key", "project_id", "status").join(held, "project_key", "left")
    return df.select("project_id", "status",
                     F.coalesce("__held", F.lit(0).cast("decimal(28,2)")).alias("retainage_receivable_from_owner"))
