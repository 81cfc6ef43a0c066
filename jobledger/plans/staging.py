"""Staging: type and clean each raw export, classify bad rows, split off the quarantine.

Every stage_* function returns a Classified frame: the staged columns plus the
first failing reason and the raw row as JSON. `staged` and `rejects` are two
filters over it, so a pipeline that persists the classified frame reads the
classification once for both outputs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobledger.functions.cleaning import (
    blank_to_null,
    clean_text,
    norm_cost_code,
    parse_amount,
    parse_date,
    parse_decimal,
    parse_flag_y,
    parse_int,
    parse_int_flag,
    sentence_case,
    vendor_match_key,
)
from jobledger.operators.dedupe import keep_first
from jobledger.operators.lookup import flag_exists, flag_exists_in_large
from jobledger.operators.quarantine import RAW, REASON, first_reason, keep_raw_of_rejects, raw_row, to_quarantine
from jobledger.params import Params
from jobledger.sources.layers import settled
from jobledger.sources.raw import RAW_COLUMNS, columns_of


@dataclass
class Classified:
    """A classified export: staged columns, reject_reason and the raw row of rejects."""

    table: str
    key: str
    frame: DataFrame
    columns: list[str]

    def __post_init__(self):
        if RAW in self.frame.columns:
            object.__setattr__(self, "frame", keep_raw_of_rejects(self.frame))

    @property
    def staged(self) -> DataFrame:
        return self.frame.where(F.col(REASON).isNull()).select(*self.columns)

    def rejects(self, rejected_at) -> DataFrame:
        return to_quarantine(self.frame.where(F.col(REASON).isNotNull()), self.table, self.key, rejected_at)

    def persisted(self, frame: DataFrame) -> "Classified":
        out = Classified.__new__(Classified)
        out.table, out.key, out.frame, out.columns = self.table, self.key, frame, self.columns
        return out


def _with_raw(raw: DataFrame, table: str) -> DataFrame:
    return raw.withColumn(RAW, raw_row(columns_of(table)))


# ---------------------------------------------------------------- vendor names

def vendor_names(raw_sources: list[DataFrame]) -> DataFrame:
    """Every trimmed, non-blank vendor_name of the given raw exports (repeats kept)."""
    out = None
    for df in raw_sources:
        part = df.select(blank_to_null("vendor_name").alias("raw_name")).where(F.col("raw_name").isNotNull())
        out = part if out is None else out.unionByName(part)
    return out


def vendor_match_keys(raw_sources: list[DataFrame]) -> DataFrame:
    """One row per distinct trimmed vendor spelling with its match key."""
    return (vendor_names(raw_sources).distinct()
            .select(F.col("raw_name").alias("vendor_name"), vendor_match_key("raw_name").alias("match_key")))


def vendor_canonical_map(raw_sources: list[DataFrame]) -> DataFrame:
    """raw_name, vendor_key, raw_occurrences, vendor_std.

    The canonical name of a key is its commonest spelling, ties to the smallest
    name. Counting happens per spelling first (map-side combined), so a vendor
    used on a third of all postings costs no more than any other. The counts are
    written, so that keys are made from spellings alone and the exports read once.
    """
    counts = settled(vendor_names(raw_sources).groupBy("raw_name").agg(F.count(F.lit(1)).alias("raw_occurrences")))
    keyed = counts.withColumn("vendor_key", vendor_match_key("raw_name"))
    canon = keyed.groupBy("vendor_key").agg(
        F.min(F.struct((-F.col("raw_occurrences")).alias("neg"), F.col("raw_name").alias("name")))["name"]
        .alias("vendor_std"))
    return keyed.join(canon, "vendor_key").select("raw_name", "vendor_key", "raw_occurrences", "vendor_std")


def standardise_vendor(df: DataFrame, raw_col: str, vendor_map: DataFrame,
                       out_col: str = "vendor_std") -> DataFrame:
    """Adds `out_col`: the map's canonical name for the spelling in `raw_col`, else that spelling."""
    vm = (vendor_map.select(F.col("raw_name").alias("__vm_raw"),
                                              F.col("vendor_std").alias("__vm_std")))
    return (df.join(vm, F.col(raw_col) == F.col("__vm_raw"), "left")
            .withColumn(out_col, F.coalesce(F.col("__vm_std"), F.col(raw_col)))
            .drop("__vm_raw", "__vm_std"))


# ---------------------------------------------------------------- reference tables (no rejects)

def stage_cost_codes(raw: DataFrame) -> DataFrame:
    return raw.select(*[clean_text(c).alias(c) for c in RAW_COLUMNS["cost_codes"]])


def stage_employees(raw: DataFrame) -> DataFrame:
    return raw.select(
        clean_text("employee_id").alias("employee_id"),
        clean_text("full_name").alias("full_name"),
        clean_text("role").alias("role"),
        clean_text("business_unit").alias("business_unit"),
        parse_int_flag("is_field").alias("is_field"),
        parse_date("hire_date").alias("hire_date"),
        parse_amount("hourly_rate").alias("hourly_rate"),
        clean_text("email").alias("email"),
    )


def stage_projects(raw: DataFrame) -> DataFrame:
    return raw.select(
        clean_text("project_id").alias("project_id"),
        clean_text("project_name").alias("project_name"),
        clean_text("business_unit").alias("business_unit"),
        clean_text("account_id").alias("account_id"),
        clean_text("pm_employee_id").alias("pm_employee_id"),
        parse_date("start_date").alias("start_date"),
        parse_date("planned_end_date").alias("planned_end_date"),
        parse_amount("original_contract_value").alias("original_contract_value"),
        clean_text("status").alias("status"),
        blank_to_null("opportunity_id").alias("opportunity_id"),
    )


def stage_budget_lines(raw: DataFrame) -> DataFrame:
    return raw.select(
        clean_text("budget_line_id").alias("budget_line_id"),
        clean_text("project_id").alias("project_id"),
        norm_cost_code("cost_code").alias("cost_code"),
        parse_amount("original_budget").alias("original_budget"),
        parse_amount("approved_co_budget").alias("approved_co_budget"),
        parse_amount("revised_budget").alias("revised_budget"),
        parse_amount("estimate_to_complete").alias("estimate_to_complete"),
        parse_date("etc_updated_date").alias("etc_updated_date"),
    )


# ---------------------------------------------------------------- exports with reject rules

COST_COLUMNS = ["cost_id", "project_id", "cost_code", "period", "amount", "vendor_std", "vendor_raw",
                "source_system", "description", "is_credit_memo"]


def stage_actual_costs(raw: DataFrame, projects: DataFrame, cost_codes: DataFrame,
                       vendor_map: DataFrame, p: Params) -> Classified:
    t = _with_raw(raw, "actual_costs").select(
        clean_text("cost_id").alias("cost_id"),
        clean_text("project_id").alias("project_id"),
        blank_to_null("cost_code").alias("__code_raw"),
        norm_cost_code("cost_code").alias("cost_code"),
        parse_date("period").alias("period"),
        parse_amount("amount").alias("amount"),
        blank_to_null("vendor_name").alias("vendor_raw"),
        clean_text("source_system").alias("source_system"),
        clean_text("description").alias("description"),
        "extracted_at", RAW,
    )
    t = flag_exists(t, "project_id", projects, "project_id", "__has_project")
    t = flag_exists(t, "cost_code", cost_codes, "cost_code", "__has_code")
    is_credit = F.col("description").ilike("%credit memo%")
    reason = first_reason([
        ("missing_cost_code", F.col("__code_raw").isNull()),
        ("invalid_cost_code_format", F.col("cost_code").isNull()),
        ("unparseable_period_or_amount", F.col("period").isNull() | F.col("amount").isNull()),
        ("orphan_project_fk", ~F.col("__has_project")),
        ("orphan_cost_code_fk", ~F.col("__has_code")),
        ("future_period", F.col("period") > F.lit(p.as_of)),
        ("negative_amount_without_credit_memo", (F.col("amount") < 0) & ~is_credit),
    ])
    t = standardise_vendor(t, "vendor_raw", vendor_map)
    out = t.select(*[c for c in COST_COLUMNS if c != "is_credit_memo"], is_credit.alias("is_credit_memo"),
                   "extracted_at", reason.alias(REASON), RAW)
    return Classified("actual_costs", "cost_id", out, COST_COLUMNS)


CHANGE_ORDER_COLUMNS = ["change_order_id", "project_id", "co_number", "description", "reason",
                        "submitted_date", "decision_date", "status", "amount", "estimated_cost"]


def stage_change_orders(raw: DataFrame, projects: DataFrame) -> Classified:
    t = _with_raw(raw, "change_orders").select(
        clean_text("change_order_id").alias("change_order_id"),
        clean_text("project_id").alias("project_id"),
        parse_int("co_number").alias("co_number"),
        clean_text("description").alias("description"),
        clean_text("reason").alias("reason"),
        parse_date("submitted_date").alias("submitted_date"),
        parse_date("decision_date").alias("decision_date"),
        sentence_case("status").alias("status"),
        parse_amount("amount").alias("amount"),
        parse_amount("estimated_cost").alias("estimated_cost"),
        RAW,
    )
    t = flag_exists(t, "project_id", projects, "project_id", "__has_project")
    reason = first_reason([
        ("orphan_project_fk", ~F.col("__has_project")),
        ("unparseable_value", F.col("amount").isNull() | F.col("submitted_date").isNull()),
    ])
    out = t.select(*CHANGE_ORDER_COLUMNS, reason.alias(REASON), RAW)
    return Classified("change_orders", "change_order_id", out, CHANGE_ORDER_COLUMNS)


BILLING_COLUMNS = ["billing_id", "project_id", "pay_app_no", "period_end", "invoice_no", "gross_billed",
                   "retainage_held", "status", "submitted_date", "due_date", "paid_date"]


def stage_billings(raw: DataFrame, projects: DataFrame) -> Classified:
    t = _with_raw(raw, "billings").select(
        clean_text("billing_id").alias("billing_id"),
        clean_text("project_id").alias("project_id"),
        parse_int("pay_app_no").alias("pay_app_no"),
        parse_date("period_end").alias("period_end"),
        clean_text("invoice_no").alias("invoice_no"),
        parse_amount("gross_billed").alias("gross_billed"),
        parse_amount("retainage_held").alias("retainage_held"),
        clean_text("status").alias("status"),
        parse_date("submitted_date").alias("submitted_date"),
        parse_date("due_date").alias("due_date"),
        parse_date("paid_date").alias("paid_date"),
        RAW,
    )
    t = flag_exists(t, "project_id", projects, "project_id", "__has_project")
    reason = first_reason([
        ("orphan_project_fk", ~F.col("__has_project")),
        ("unparseable_value", F.col("gross_billed").isNull() | F.col("period_end").isNull()),
        ("negative_amount_without_credit_memo",
         (F.col("gross_billed") < 0) & (F.lower(F.col("status")) != "credit")),
    ])
    base = t.select(*BILLING_COLUMNS, reason.alias(REASON), RAW)
    out = dedupe_valid(base, ["project_id", "invoice_no"], ["billing_id"], "duplicate_invoice")
    return Classified("billings", "billing_id", out, BILLING_COLUMNS)


TIMECARD_COLUMNS = ["timecard_id", "employee_id", "project_id", "week_ending", "regular_hours",
                    "overtime_hours"]


def stage_timecards(raw: DataFrame, employees: DataFrame, projects: DataFrame) -> Classified:
    t = _with_raw(raw, "timecards").select(
        clean_text("timecard_id").alias("timecard_id"),
        clean_text("employee_id").alias("employee_id"),
        clean_text("project_id").alias("project_id"),
        parse_date("week_ending").alias("week_ending"),
        parse_decimal("regular_hours", 6, 1).alias("regular_hours"),
        parse_decimal("overtime_hours", 6, 1).alias("overtime_hours"),
        RAW,
    )
    t = flag_exists_in_large(t, "employee_id", employees, "employee_id", "__has_employee")
    t = flag_exists(t, "project_id", projects, "project_id", "__has_project")
    reg, ot = F.col("regular_hours"), F.col("overtime_hours")
    reason = first_reason([
        ("orphan_employee_fk", ~F.col("__has_employee")),
        ("orphan_project_fk", ~F.col("__has_project")),
        ("hours_out_of_range", reg.isNull() | ot.isNull() | ~reg.between(0, 80) | ~ot.between(0, 40)),
    ])
    out = t.select(*TIMECARD_COLUMNS, reason.alias(REASON), RAW)
    return Classified("timecards", "timecard_id", out, TIMECARD_COLUMNS)


SAFETY_COLUMNS = ["incident_id", "project_id", "incident_date", "incident_type", "cause_category",
                  "employee_id", "recordable_flag", "days_away", "severity", "description"]


def stage_safety_incidents(raw: DataFrame, projects: DataFrame, employees: DataFrame, p: Params) -> Classified:
    t = _with_raw(raw, "safety_incidents").select(
        clean_text("incident_id").alias("incident_id"),
        clean_text("project_id").alias("project_id"),
        parse_date("incident_date").alias("incident_date"),
        clean_text("incident_type").alias("incident_type"),
        clean_text("cause_category").alias("cause_category"),
        blank_to_null("employee_id").alias("employee_id"),
        F.upper(clean_text("recordable_flag")).alias("recordable_flag"),
        parse_int("days_away").alias("days_away"),
        parse_int("severity").alias("severity"),
        clean_text("description").alias("description"),
        RAW,
    )
    t = flag_exists(t, "project_id", projects, "project_id", "__has_project")
    t = flag_exists(t, "employee_id", employees, "employee_id", "__has_employee")
    reason = first_reason([
        ("orphan_project_fk", ~F.col("__has_project")),
        ("orphan_employee_fk", F.col("employee_id").isNotNull() & ~F.col("__has_employee")),
        ("future_incident_date", F.col("incident_date") > F.lit(p.as_of)),
    ])
    out = t.select(*SAFETY_COLUMNS, reason.alias(REASON), RAW)
    return Classified("safety_incidents", "incident_id", out, SAFETY_COLUMNS)


PO_COLUMNS = ["po_line_id", "po_number", "commitment_id", "project_id", "cost_code", "vendor_std",
              "vendor_raw", "item_description", "quantity", "uom", "unit_price", "ordered_amount",
              "order_date", "promised_date", "ship_date", "received_date", "status", "is_long_lead"]


def stage_purchase_orders(raw: DataFrame, projects: DataFrame, vendor_map: DataFrame) -> Classified:
    t = _with_raw(raw, "purchase_orders").select(
        clean_text("po_line_id").alias("po_line_id"),
        clean_text("po_number").alias("po_number"),
        clean_text("commitment_id").alias("commitment_id"),
        clean_text("project_id").alias("project_id"),
        norm_cost_code("cost_code").alias("cost_code"),
        clean_text("vendor_name").alias("vendor_raw"),
        clean_text("item_description").alias("item_description"),
        parse_decimal("quantity", 18, 2).alias("quantity"),
        clean_text("uom").alias("uom"),
        parse_amount("unit_price").alias("unit_price"),
        parse_amount("ordered_amount").alias("ordered_amount"),
        parse_date("order_date").alias("order_date"),
        parse_date("promised_date").alias("promised_date"),
        parse_date("ship_date").alias("ship_date"),
        parse_date("received_date").alias("received_date"),
        clean_text("status").alias("status"),
        parse_flag_y("is_long_lead").alias("is_long_lead"),
        RAW,
    )
    t = flag_exists(t, "project_id", projects, "project_id", "__has_project")
    t = standardise_vendor(t, "vendor_raw", vendor_map)
    q = F.col("quantity")
    reason = first_reason([
        ("orphan_project_fk", ~F.col("__has_project")),
        ("invalid_quantity", q.isNull() | (q <= 0)),
        ("unparseable_value", F.col("order_date").isNull() | F.col("ordered_amount").isNull()),
        ("received_before_order", F.col("received_date") < F.col("order_date")),
    ])
    base = t.select(*PO_COLUMNS, reason.alias(REASON), RAW)
    out = dedupe_valid(base, ["po_line_id"], [], "duplicate_po_line")
    return Classified("purchase_orders", "po_line_id", out, PO_COLUMNS)


RECEIPT_COLUMNS = ["receipt_id", "po_line_id", "receipt_date", "received_qty", "received_amount", "condition"]


def stage_po_receipts(raw: DataFrame, purchase_orders: DataFrame) -> Classified:
    t = _with_raw(raw, "po_receipts").select(
        clean_text("receipt_id").alias("receipt_id"),
        clean_text("po_line_id").alias("po_line_id"),
        parse_date("receipt_date").alias("receipt_date"),
        parse_decimal("received_qty", 18, 2).alias("received_qty"),
        parse_amount("received_amount").alias("received_amount"),
        clean_text("condition").alias("condition"),
        RAW,
    )
    t = flag_exists_in_large(t, "po_line_id", purchase_orders, "po_line_id", "__has_po")
    q = F.col("received_qty")
    reason = first_reason([
        ("orphan_po_fk", ~F.col("__has_po")),
        ("invalid_quantity", q.isNull() | (q <= 0)),
    ])
    base = t.select(*RECEIPT_COLUMNS, reason.alias(REASON), RAW)
    out = dedupe_valid(base, ["receipt_id"], [], "duplicate_receipt")
    return Classified("po_receipts", "receipt_id", out, RECEIPT_COLUMNS)


AP_COLUMNS = ["invoice_id", "invoice_no", "po_line_id", "project_id", "cost_code", "vendor_std",
              "invoice_date", "due_date", "amount", "paid_date", "status"]


def stage_ap_invoices(raw: DataFrame, purchase_orders: DataFrame, vendor_map: DataFrame, p: Params) -> Classified:
    t = _with_raw(raw, "ap_invoices").select(
        clean_text("invoice_id").alias("invoice_id"),
        clean_text("invoice_no").alias("invoice_no"),
        clean_text("po_line_id").alias("po_line_id"),
        clean_text("project_id").alias("project_id"),
        norm_cost_code("cost_code").alias("cost_code"),
        clean_text("vendor_name").alias("__vendor_raw"),
        parse_date("invoice_date").alias("invoice_date"),
        parse_date("due_date").alias("due_date"),
        parse_amount("amount").alias("amount"),
        parse_date("paid_date").alias("paid_date"),
        clean_text("status").alias("status"),
        RAW,
    )
    t = flag_exists_in_large(t, "po_line_id", purchase_orders, "po_line_id", "__has_po")
    t = standardise_vendor(t, "__vendor_raw", vendor_map)
    reason = first_reason([
        ("orphan_po_fk", ~F.col("__has_po")),
        ("unparseable_value", F.col("amount").isNull() | F.col("invoice_date").isNull()),
        ("future_invoice_date", F.col("invoice_date") > F.lit(p.as_of)),
    ])
    base = t.select(*AP_COLUMNS, reason.alias(REASON), RAW)
    out = dedupe_valid(base, ["vendor_std", "invoice_no"], ["invoice_id"], "duplicate_vendor_invoice")
    return Classified("ap_invoices", "invoice_id", out, AP_COLUMNS)


def dedupe_valid(base: DataFrame, keys: list[str], order: list[str], reason_name: str) -> DataFrame:
    """Rows already rejected pass through; among valid rows one per key is kept.

    The comparison reads the rows several times, so they are parsed once and written.
    """
    base = settled(base)
    rejected = base.where(F.col(REASON).isNotNull())
    valid = base.where(F.col(REASON).isNull())
    kept, dups = keep_first(valid, keys, order)
    return rejected.unionByName(kept).unionByName(dups.withColumn(REASON, F.lit(reason_name)))
