"""Lookup tables of every distinct raw value and what the cleaning makes of it.

They document the cleaning rules against the real exports and let an analyst
see at a glance which texts fail to parse. Distinct values are found with a
map-side combined aggregation, so a value repeated on a third of all rows costs
one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobledger.functions.cleaning import norm_cost_code, parse_amount, parse_date
from jobledger.operators.checks import union_all

DATE_COLUMNS = {
    "employees": ["hire_date"],
    "projects": ["start_date", "planned_end_date"],
    "budget_lines": ["etc_updated_date"],
    "actual_costs": ["period"],
    "change_orders": ["submitted_date", "decision_date"],
    "billings": ["period_end", "submitted_date", "due_date", "paid_date"],
    "timecards": ["week_ending"],
    "safety_incidents": ["incident_date"],
    "purchase_orders": ["order_date", "promised_date", "ship_date", "received_date"],
    "po_receipts": ["receipt_date"],
    "ap_invoices": ["invoice_date", "due_date", "paid_date"],
}

MONEY_COLUMNS = {
    "employees": ["hourly_rate"],
    "projects": ["original_contract_value"],
    "budget_lines": ["original_budget", "approved_co_budget", "revised_budget", "estimate_to_complete"],
    "actual_costs": ["amount"],
    "change_orders": ["amount", "estimated_cost"],
    "billings": ["gross_billed", "retainage_held"],
    "purchase_orders": ["unit_price", "ordered_amount"],
    "po_receipts": ["received_amount"],
    "ap_invoices": ["amount"],
}

CODE_COLUMNS = {"budget_lines": ["cost_code"], "actual_costs": ["cost_code"],
                "purchase_orders": ["cost_code"], "ap_invoices": ["cost_code"]}


def distinct_values(raw: dict[str, DataFrame], spec: dict[str, list[str]]) -> DataFrame:
    """Distinct non-null raw texts over the listed columns, kept exactly as stored.

    Each column is de-duplicated before the union, so the final distinct sees
    at most one row per value per column and task.
    """
    parts = [raw[t].select(F.col(c).alias("raw_text")).where(F.col("raw_text").isNotNull()).distinct()
             for t, cols in spec.items() for c in cols]
    return union_all(parts).distinct()


def clean_dates(raw: dict[str, DataFrame]) -> DataFrame:
    return distinct_values(raw, DATE_COLUMNS).select("raw_text", parse_date("raw_text").alias("parsed_date"))


def clean_amounts(raw: dict[str, DataFrame]) -> DataFrame:
    return distinct_values(raw, MONEY_COLUMNS).select("raw_text", parse_amount("raw_text").alias("parsed_amount"))


def clean_codes(raw: dict[str, DataFrame]) -> DataFrame:
    return distinct_values(raw, CODE_COLUMNS).select("raw_text", norm_cost_code("raw_text").alias("norm_code"))
