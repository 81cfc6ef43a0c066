"""Procurement: PO line status with three-way match, vendor scorecards, long-lead
watch, match exceptions and per-project procurement summaries.

Receipts and invoices are aggregated to one row per PO line before they meet
the lines, so a line with many deliveries never multiplies its ordered value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobledger.functions.calendar import key_to_date
from jobledger.params import Params

OPEN_STATUSES = ["Ordered", "Shipped", "Partially Received"]

PO_LINE_STATUS_COLUMNS = [
    "po_line_id", "project_id", "vendor_name", "cost_code", "po_number", "item_description", "is_long_lead",
    "status", "ordered_amount", "quantity", "order_date", "promised_date", "ship_date", "received_date",
    "receipt_count", "received_qty", "received_amount", "last_receipt_date", "invoice_count",
    "invoiced_amount", "on_hold_amount", "is_open", "days_late_delivered", "is_overdue_open", "days_overdue",
    "received_not_invoiced", "invoiced_not_received", "price_variance_pct"]


def po_line_status(f_po: DataFrame, f_receipt: DataFrame, f_ap: DataFrame, dim_proj: DataFrame,
                   dim_code: DataFrame, dim_vend: DataFrame, p: Params) -> DataFrame:
    as_of = F.lit(p.as_of)
    receipts = f_receipt.groupBy("po_line_id").agg(
        F.count(F.lit(1)).alias("receipt_count"), F.sum("received_qty").alias("received_qty"),
        F.sum("received_amount").alias("received_amount"), F.max("receipt_date_key").alias("__last_key"))
    invoices = f_ap.groupBy("po_line_id").agg(
        F.count(F.lit(1)).alias("invoice_count"), F.sum("amount").alias("invoiced_amount"),
        F.sum(F.when(F.col("status") == "On Hold", F.col("amount"))).alias("on_hold_amount"))
    # Lines are shuffled to their totals with short keys; names join afterwards.
    df = (f_po.join(receipts, "po_line_id", "left").join(invoices, "po_line_id", "left")
          .join(dim_proj.select("project_key", "project_id"), "project_key")
          .join(dim_vend.select("vendor_key", "vendor_name"), "vendor_key")
          .join(dim_code.select("cost_code_key", "cost_code"), "cost_code_key"))
    z = F.lit(0).cast("decimal(28,2)")
    df = df.select(
        *[c for c in PO_LINE_STATUS_COLUMNS[:14]],
        F.coalesce("receipt_count", F.lit(0)).cast("bigint").alias("receipt_count"),
        F.coalesce("received_qty", z).alias("received_qty"),
        F.coalesce("received_amount", z).alias("received_amount"),
        key_to_date("__last_key").alias("last_receipt_date"),
        F.coalesce("invoice_count", F.lit(0)).cast("bigint").alias("invoice_count"),
        F.coalesce("invoiced_amount", z).alias("invoiced_amount"),
        F.coalesce("on_hold_amount", z).alias("on_hold_amount"))
    st = F.col("status")
    is_open = st.isin(*OPEN_STATUSES)
    overdue = is_open & (F.col("promised_date") < as_of)
    rc, ic = F.col("receipt_count"), F.col("invoice_count")
    recv, inv = F.col("received_amount"), F.col("invoiced_amount")
    return df.select(
        *PO_LINE_STATUS_COLUMNS[:21],
        is_open.alias("is_open"),
        F.when(st == "Received", F.datediff("received_date", "promised_date")).cast("int")
        .alias("days_late_delivered"),
        overdue.alias("is_overdue_open"),
        F.when(overdue, F.datediff(as_of, F.col("promised_date"))).cast("int").alias("days_overdue"),
        ((rc > ic) & (rc > 0) & (F.datediff(as_of, F.col("last_receipt_date")) > p.receipt_age_days))
        .alias("received_not_invoiced"),
        ((ic > 0) & (rc == 0) & (st != "Cancelled")).alias("invoiced_not_received"),
        F.when((rc > 0) & (ic == rc) & (recv > 0), (inv - recv).cast("double") / recv.cast("double"))
        .alias("price_variance_pct"))


def vendor_scorecard(status: DataFrame) -> DataFrame:
    st = F.col("status")
    live, received = st != "Cancelled", st == "Received"
    late = F.col("days_late_delivered")
    overdue = F.col("is_overdue_open")
    df = status.groupBy("vendor_name").agg(
        F.count_if(live).alias("po_lines"),
        F.sum(F.when(live, F.col("ordered_amount"))).alias("ordered_amount"),
        F.count_if(received).alias("delivered_lines"),
        F.count_if(received & (late <= 0)).alias("__on_time"),
        F.avg(F.when(received, late)).alias("__avg_late"),
        F.count_if(overdue).alias("overdue_open_lines"),
        F.sum(F.when(overdue, F.col("ordered_amount"))).alias("overdue_open_amount"),
        F.avg("price_variance_pct").alias("avg_price_variance_pct"),
        F.sum("on_hold_amount").alias("on_hold_amount"))
    z = F.lit(0).cast("decimal(28,2)")
    return df.select(
        "vendor_name", F.col("po_lines").cast("bigint"), F.coalesce("ordered_amount", z).alias("ordered_amount"),
        F.col("delivered_lines").cast("bigint"),
        F.when(F.col("delivered_lines") > 0, F.col("__on_time") / F.col("delivered_lines")).alias("on_time_rate"),
        F.round("__avg_late", 1).alias("avg_days_late"),
        F.col("overdue_open_lines").cast("bigint"),
        F.coalesce("overdue_open_amount", z).alias("overdue_open_amount"),
        "avg_price_variance_pct", F.col("on_hold_amount").cast("decimal(38,2)"))


def long_lead_watch(status: DataFrame, p: Params) -> DataFrame:
    df = status.where(F.col("is_long_lead") & F.col("is_open"))
    risk = (F.when(F.col("is_overdue_open"), "Overdue")
            .when(F.col("promised_date") <= F.lit(p.due_soon_date), "Due within 30 days")
            .otherwise("On order"))
    return df.select("project_id", "po_line_id", "po_number", "vendor_name", "item_description",
                     "ordered_amount", "status", "order_date", "promised_date", "ship_date", "days_overdue",
                     risk.alias("risk"))


def three_way_match_exceptions(status: DataFrame, p: Params) -> DataFrame:
    """One row per PO line and exception type, from a single scan of the line status."""
    recv, inv = F.col("received_amount"), F.col("invoiced_amount")
    cases = F.array(
        F.struct(F.lit("Received, not invoiced").alias("exception_type"),
                 F.coalesce(F.col("received_not_invoiced"), F.lit(False)).alias("hit"),
                 F.greatest(recv - inv, F.lit(0).cast("decimal(29,2)")).cast("decimal(29,2)").alias("amt"),
                 F.datediff(F.lit(p.as_of), F.col("last_receipt_date")).cast("int").alias("age")),
        F.struct(F.lit("Invoiced, not received").alias("exception_type"),
                 F.coalesce(F.col("invoiced_not_received"), F.lit(False)).alias("hit"),
                 inv.cast("decimal(29,2)").alias("amt"), F.lit(None).cast("int").alias("age")),
        F.struct(F.lit("Invoice above received value (>5%)").alias("exception_type"),
                 F.coalesce(F.col("price_variance_pct") > p.price_tolerance, F.lit(False)).alias("hit"),
                 (inv - recv).cast("decimal(29,2)").alias("amt"), F.lit(None).cast("int").alias("age")))
    hits = F.filter(cases, lambda c: c["hit"])
    df = status.select("project_id", "vendor_name", "po_line_id", "item_description",
                       F.explode(hits).alias("__e"))
    return df.select(F.col("__e.exception_type").alias("exception_type"), "project_id", "vendor_name",
                     "po_line_id", "item_description", F.col("__e.amt").alias("exception_amount"),
                     F.col("__e.age").alias("age_days"))


def project_procurement(status: DataFrame, dim_proj: DataFrame) -> DataFrame:
    st = F.col("status")
    live, received = st != "Cancelled", st == "Received"
    is_open, overdue = F.col("is_open"), F.col("is_overdue_open")
    agg = status.groupBy("project_id").agg(
        F.sum(F.when(live, F.col("ordered_amount"))).alias("po_ordered_to_date"),
        F.sum("received_amount").alias("po_received_value"),
        F.sum("invoiced_amount").alias("po_invoiced_value"),
        F.sum(F.when(is_open, F.col("ordered_amount"))).alias("open_order_value"),
        F.count_if(is_open).alias("open_lines"),
        F.count_if(overdue).alias("overdue_open_lines"),
        F.sum(F.when(overdue, F.col("ordered_amount"))).alias("overdue_open_amount"),
        F.count_if(F.col("is_long_lead") & is_open).alias("long_lead_open_lines"),
        F.count_if(received).alias("__delivered"),
        F.count_if(received & (F.col("days_late_delivered") <= 0)).alias("__on_time"))
    df = dim_proj.select("project_id").join(agg, "project_id", "left")
    z28, z38 = F.lit(0).cast("decimal(28,2)"), F.lit(0).cast("decimal(38,2)")
    zc = F.lit(0).cast("bigint")
    return df.select(
        "project_id", F.coalesce("po_ordered_to_date", z28).alias("po_ordered_to_date"),
        F.coalesce(F.col("po_received_value").cast("decimal(38,2)"), z38).alias("po_received_value"),
        F.coalesce(F.col("po_invoiced_value").cast("decimal(38,2)"), z38).alias("po_invoiced_value"),
        F.coalesce("open_order_value", z28).alias("open_order_value"),
        F.coalesce("open_lines", zc).alias("open_lines"),
        F.coalesce("overdue_open_lines", zc).alias("overdue_open_lines"),
        F.coalesce("overdue_open_amount", z28).alias("overdue_open_amount"),
        F.coalesce("long_lead_open_lines", zc).alias("long_lead_open_lines"),
        F.when(F.col("__delivered") > 0, F.col("__on_time") / F.col("__delivered")).alias("on_time_rate"))
