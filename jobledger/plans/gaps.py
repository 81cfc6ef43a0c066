"""Where staged rows fail to meet their dimensions: the explanation of every reconciliation difference.

Facts hold only rows whose week or period lies in the calendar and whose project, cost code and vendor are
known. Each staged row that a fact lacks is listed with the first lookup that dropped it, and each receipt or
invoice that stands in its fact without a purchase line is listed too.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobledger.operators.checks import union_all
from jobledger.operators.lookup import flag_exists


@dataclass(frozen=True)
class Path:
    """How a staged table becomes a fact: its day in the calendar, its dimensions, and its measure."""

    fact: str
    table: str
    key: str
    measure: Column
    day: str | None = None
    lookups: tuple[str, ...] = ("project",)


def paths() -> list[Path]:
    hours = F.col("regular_hours") + F.col("overtime_hours")
    return [
        Path("fact_cost", "actual_costs", "cost_id", F.col("amount"), "period", ("project", "cost code")),
        Path("fact_budget", "budget_lines", "budget_line_id", F.col("revised_budget"), None, ("project", "cost code")),
        Path("fact_billing", "billings", "billing_id", F.col("gross_billed"), "period_end"),
        Path("fact_change_order", "change_orders", "change_order_id", F.col("amount"), "submitted_date"),
        Path("fact_safety", "safety_incidents", "incident_id", F.lit(None), "incident_date"),
        Path("fact_hours", "timecards", "timecard_id", hours, "week_ending"),
        Path("fact_purchase_order", "purchase_orders", "po_line_id", F.col("ordered_amount"), None,
             ("project", "cost code", "vendor")),
        Path("fact_receipt", "po_receipts", "receipt_id", F.col("received_amount"), "receipt_date", ("purchase line",)),
        Path("fact_ap_invoice", "ap_invoices", "invoice_id", F.col("amount"), None,
             ("project", "vendor", "purchase line")),
    ]


def lookup_gaps(w) -> DataFrame:
    """fact_table, source_key, lookup, value, measure and dropped, one row per staged row with a gap.

    `lookup` names what was not found and `value` what was looked for; `measure` is the row's money or hours.
    `dropped` is false for rows that are in their fact but belong to no purchase line there.
    """
    # Name of a lookup: column of the staged row, dimension, its column.
    dims = {"project": ("project_id", w.dim_project, "project_id"),
            "cost code": ("cost_code", w.dim_cost_code, "cost_code"),
            "vendor": ("vendor_std", w.dim_vendor, "vendor_name"),
            "purchase line": ("po_line_id", w.fact_purchase_order, "po_line_id")}
    parts = []
    for path in paths():
        df, misses = w.staged(path.table), []
        if path.day:
            inside = F.col(path.day).between(F.lit(w.p.calendar_start), F.lit(w.p.calendar_end))
            misses.append(("calendar", ~F.coalesce(inside, F.lit(False)), path.day))
        for i, name in enumerate(path.lookups):
            column, dim, dim_column = dims[name]
            df = flag_exists(df, column, dim, dim_column, f"__found{i}")
            misses.append((name, ~F.col(f"__found{i}"), column))
        gap = F.coalesce(*[F.when(missing, F.struct(F.lit(name).alias("lookup"), F.col(column).cast("string").alias("value")))
                           for name, missing, column in misses])
        parts.append(df.withColumn("__gap", gap).where(F.col("__gap").isNotNull()).select(
            F.lit(path.fact).alias("fact_table"), F.col(path.key).alias("source_key"), "__gap.lookup", "__gap.value",
            path.measure.cast("decimal(38,2)").alias("measure"),
            (F.col("__gap.lookup") != "purchase line").alias("dropped")))
    return union_all(parts)
