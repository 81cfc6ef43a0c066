"""Raw exports: read by column name, every column kept as text.

An export may be a Parquet file/folder ('<table>.parquet') or a headed CSV
('<table>.csv'). Nothing is trimmed, typed, deduplicated or dropped here, so a
malformed value can never fail a load; the cleaning happens in staging.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobledger.sources.files import exists

# Columns of each export, by name. extracted_at is the one non-text column: the
# extraction stamp kept as a timestamp.
RAW_COLUMNS: dict[str, list[str]] = {
    "cost_codes": ["cost_code", "cost_code_name", "category", "division"],
    "employees": ["employee_id", "full_name", "role", "business_unit", "is_field", "hire_date",
                  "hourly_rate", "email"],
    "projects": ["project_id", "project_name", "business_unit", "account_id", "pm_employee_id",
                 "start_date", "planned_end_date", "original_contract_value", "status", "opportunity_id"],
    "budget_lines": ["budget_line_id", "project_id", "cost_code", "original_budget", "approved_co_budget",
                     "revised_budget", "estimate_to_complete", "etc_updated_date"],
    "actual_costs": ["cost_id", "project_id", "cost_code", "period", "amount", "vendor_name",
                     "source_system", "description", "extracted_at"],
    "change_orders": ["change_order_id", "project_id", "co_number", "description", "reason",
                      "submitted_date", "decision_date", "status", "amount", "estimated_cost"],
    "billings": ["billing_id", "project_id", "pay_app_no", "period_end", "invoice_no", "gross_billed",
                 "retainage_held", "status", "submitted_date", "due_date", "paid_date"],
    "timecards": ["timecard_id", "employee_id", "project_id", "week_ending", "regular_hours",
                  "overtime_hours", "extracted_at"],
    "safety_incidents": ["incident_id", "project_id", "incident_date", "incident_type", "cause_category",
                         "employee_id", "recordable_flag", "days_away", "severity", "description"],
    "purchase_orders": ["po_line_id", "po_number", "commitment_id", "project_id", "cost_code",
                        "vendor_name", "item_description", "quantity", "uom", "unit_price",
                        "ordered_amount", "order_date", "promised_date", "ship_date", "received_date",
                        "status", "is_long_lead"],
    "po_receipts": ["receipt_id", "po_line_id", "receipt_date", "received_qty", "received_amount",
                    "condition"],
    "ap_invoices": ["invoice_id", "invoice_no", "po_line_id", "project_id", "cost_code", "vendor_name",
                    "invoice_date", "due_date", "amount", "paid_date", "status"],
}

# Exports read when present: the CRM side and field operations.
OPTIONAL_COLUMNS: dict[str, list[str]] = {
    "accounts": ["account_id", "account_name", "segment", "region", "created_date"],
    "opportunities": ["opportunity_id", "account_id", "opportunity_name", "business_unit", "stage", "amount",
                      "probability", "created_date", "expected_close_date", "closed_date", "owner", "lead_source"],
    "bids": ["bid_id", "opportunity_id", "bid_date", "bid_amount", "estimated_cost", "competitor_count", "result",
             "loss_reason", "bid_margin_pct"],
    "rfis": ["rfi_id", "project_id", "rfi_number", "subject", "discipline", "submitted_date", "due_date",
             "response_date", "status", "cost_impact_flag", "schedule_impact_days", "ball_in_court"],
    "submittals": ["submittal_id", "project_id", "spec_section", "description", "required_by_date", "submitted_date",
                   "returned_date", "status", "cycle_count"],
    "schedule_milestones": ["milestone_id", "project_id", "milestone_name", "planned_date", "forecast_date",
                            "actual_date", "status"],
    "commitments": ["commitment_id", "project_id", "cost_code", "vendor_name", "commitment_type", "original_amount",
                    "approved_changes", "status", "executed_date"],
    "subcontract_pay_apps": ["sub_pay_app_id", "commitment_id", "project_id", "cost_code", "vendor_name",
                             "period_end", "gross_billed", "retainage_held", "invoice_date", "due_date", "paid_amount",
                             "paid_date", "status", "retainage_released", "retainage_release_date"],
    "equipment": ["equipment_id", "equipment_name", "category", "ownership", "daily_rate", "vendor_name"],
    "equipment_usage": ["usage_id", "equipment_id", "project_id", "month_end", "days_used", "standby_days",
                        "usage_cost"],
    "inventory_items": ["item_id", "item_name", "uom", "on_hand_qty", "reorder_point", "reorder_qty", "unit_cost",
                        "avg_daily_usage", "lead_time_days", "preferred_vendor_name", "last_receipt_date",
                        "as_of_date"],
}

TIMESTAMP_COLUMNS = {"extracted_at"}


def columns_of(table: str) -> list[str]:
    return RAW_COLUMNS.get(table) or OPTIONAL_COLUMNS[table]


def _raw_path(spark: SparkSession, root: str, table: str) -> tuple[str, str] | None:
    paths = [(os.path.join(root, f"{table}.{fmt}"), fmt) for fmt in ("parquet", "csv")]
    return next((found for found in paths if exists(spark, found[0])), None)


def read_raw(spark: SparkSession, root: str, table: str) -> DataFrame:
    """One raw export with its columns in declared order, all text but extracted_at."""
    found = _raw_path(spark, root, table)
    if found is None:
        raise LookupError(f"export not found: {table} in {root}")
    path, fmt = found
    if fmt == "csv":
        df = (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
              .option("inferSchema", False).csv(path))
    else:
        df = spark.read.parquet(path)
    cols = []
    for c in columns_of(table):
        if c in TIMESTAMP_COLUMNS:
            cols.append(F.col(c).cast("timestamp_ntz").alias(c))
        else:
            cols.append(F.col(c).cast("string").alias(c))
    return df.select(*cols)


def read_raw_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Every required export, plus the optional ones found in the folder."""
    out = {t: read_raw(spark, root, t) for t in RAW_COLUMNS}
    for t in OPTIONAL_COLUMNS:
        if _raw_path(spark, root, t):
            out[t] = read_raw(spark, root, t)
    return out


def raw_load_audit(spark: SparkSession, raw: dict[str, DataFrame], loaded_at) -> DataFrame:
    """One row per export: table_name, row_count and the run's load stamp.

    Each count is a global aggregate with map-side partial counts, so the
    driver receives one small row per export.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        for name, df in raw.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    # Reading the audit fails when an export is empty, so an empty load stops the run.
    not_empty = F.when(F.col("row_count") == 0, F.raise_error(F.concat(F.lit("empty export: "), F.col("table_name")))
                       ).otherwise(F.lit(True))
    return out.where(not_empty).select("table_name", "row_count",
                                       F.lit(loaded_at).cast("timestamp").alias("loaded_at"))
