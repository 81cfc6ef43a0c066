"""The data-quality gate: raw profile, staging, mart and metric checks.

Every check returns (check_id, severity, violations, status). Checks on one
table share one aggregate (see operators.checks); nothing but the one-row
results reaches the Spark driver.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobledger.functions.cleaning import blank_to_null, parse_amount, parse_date
from jobledger.operators.checks import CRITICAL, INFO, WARN, count_checks, failing_rows, scalar_checks, union_all, with_status
from jobledger.operators.lookup import flag_exists
from jobledger.plans.procurement import OPEN_STATUSES
from jobledger.plans.warehouse import PASS_THROUGH, REJECTING

BUSINESS_UNITS = ["Building", "Heavy Civil", "Manufacturing"]
PROJECT_STATUSES = ["Active", "Completed"]
CO_STATUSES = ["Approved", "Pending", "Rejected"]
INCIDENT_TYPES = ["Near Miss", "First Aid", "Recordable", "Lost Time"]
RECORDABLE_FLAGS = ["Y", "N"]
CONFIDENTIAL_COLUMNS = {"hourly_rate", "email"}


# Rules that single rows of a table can break.
Rules = tuple[DataFrame, list[tuple[str, str, Column]]]


def _dup(df: DataFrame, cid: str, *keys: str) -> DataFrame:
    """Rows minus distinct non-null key values (a composite key is null when any part is)."""
    row = df.agg((F.count(F.lit(1)) - F.count_distinct(*[F.col(k) for k in keys])).alias("v"))
    return scalar_checks(row, [(cid, CRITICAL, F.col("v"))])


def check_unique_keys(w) -> DataFrame:
    s = w.staged
    return with_status([
        _dup(s("actual_costs"), "STG-001", "cost_id"),
        _dup(s("billings"), "STG-002", "billing_id"),
        _dup(s("billings"), "STG-003", "project_id", "invoice_no"),
        _dup(s("change_orders"), "STG-004", "change_order_id"),
        _dup(s("timecards"), "STG-005", "timecard_id"),
        _dup(s("safety_incidents"), "STG-006", "incident_id"),
        _dup(s("projects"), "STG-009", "project_id"),
        _dup(s("employees"), "STG-010", "employee_id"),
        _dup(s("budget_lines"), "STG-011", "project_id", "cost_code"),
        _dup(s("cost_codes"), "STG-012", "cost_code"),
    ])


def reference_rules(w) -> list[Rules]:
    s = w.staged
    proj, emp, codes = s("projects"), s("employees"), s("cost_codes")
    costs = flag_exists(flag_exists(s("actual_costs"), "project_id", proj, "project_id", "__p"),
                        "cost_code", codes, "cost_code", "__c")
    tc = flag_exists(flag_exists(s("timecards"), "project_id", proj, "project_id", "__p"),
                     "employee_id", emp, "employee_id", "__e")
    si = flag_exists(flag_exists(s("safety_incidents"), "project_id", proj, "project_id", "__p"),
                     "employee_id", emp, "employee_id", "__e")
    bl = flag_exists(flag_exists(s("budget_lines"), "project_id", proj, "project_id", "__p"),
                     "cost_code", codes, "cost_code", "__c")
    pm = flag_exists(proj, "pm_employee_id", emp, "employee_id", "__e")
    return [
        (costs, [("STG-020", CRITICAL, ~F.col("__p")), ("STG-021", CRITICAL, ~F.col("__c"))]),
        (flag_exists(s("billings"), "project_id", proj, "project_id", "__p"),
         [("STG-022", CRITICAL, ~F.col("__p"))]),
        (flag_exists(s("change_orders"), "project_id", proj, "project_id", "__p"),
         [("STG-023", CRITICAL, ~F.col("__p"))]),
        (tc, [("STG-024", CRITICAL, ~F.col("__p")), ("STG-024", CRITICAL, ~F.col("__e"))]),
        (si, [("STG-025", CRITICAL, ~F.col("__p")),
              ("STG-025", CRITICAL, F.col("employee_id").isNotNull() & ~F.col("__e"))]),
        (bl, [("STG-027", CRITICAL, ~F.col("__p") | ~F.col("__c"))]),
        (pm, [("STG-028", CRITICAL, ~F.col("__e"))]),
    ]


def _any_null(*cols: str):
    out = None
    for c in cols:
        out = F.col(c).isNull() if out is None else (out | F.col(c).isNull())
    return out


def required_rules(w) -> list[Rules]:
    s = w.staged
    return [
        (s("actual_costs"), [("STG-030", CRITICAL, _any_null("project_id", "cost_code", "period",
                                                             "amount"))]),
        (s("billings"), [("STG-031", CRITICAL, _any_null("project_id", "invoice_no", "period_end",
                                                         "gross_billed"))]),
        (s("projects"), [("STG-032", CRITICAL, _any_null(
            "project_name", "business_unit", "start_date", "planned_end_date", "original_contract_value",
            "status"))]),
        (s("budget_lines"), [("STG-033", CRITICAL, _any_null("original_budget", "revised_budget",
                                                             "estimate_to_complete"))]),
        (s("change_orders"), [("STG-034", CRITICAL, _any_null("amount", "submitted_date", "status"))]),
        (s("safety_incidents"), [("STG-036", CRITICAL, _any_null("incident_date", "incident_type",
                                                                 "recordable_flag"))]),
        (s("timecards"), [("STG-036", CRITICAL, _any_null("week_ending", "regular_hours"))]),
    ]


def range_rules(w) -> list[Rules]:
    s = w.staged
    costs = s("actual_costs").join(
        s("projects").select(F.col("project_id").alias("__pid"), F.col("start_date").alias("__start")).distinct(),
        F.col("project_id") == F.col("__pid"), "left")
    amt = F.col("amount")
    g, r = F.col("gross_billed"), F.col("retainage_held")
    reg, ot = F.col("regular_hours"), F.col("overtime_hours")
    return [
        (costs, [
            ("STG-040", CRITICAL, (amt < 0) & ~F.col("is_credit_memo")),
            ("STG-041", CRITICAL, F.col("period") > F.lit(w.p.as_of)),
            ("STG-042", WARN, F.col("period") < F.last_day("__start")),
        ]),
        (s("billings"), [("STG-043", CRITICAL, (g < 0) | (r < 0) | (r > g))]),
        (s("timecards"), [("STG-044", CRITICAL, ~reg.between(0, 80) | ~ot.between(0, 40))]),
        (s("purchase_orders"), [("STG-071", CRITICAL, F.col("quantity") <= 0)]),
        (s("po_receipts"), [("STG-071", CRITICAL, F.col("received_qty") <= 0)]),
    ]


def domain_rules(w) -> list[Rules]:
    s = w.staged
    bu, st = F.col("business_unit"), F.col("status")
    return [
        (s("projects"), [("STG-046", CRITICAL, ~bu.isin(*BUSINESS_UNITS) | ~st.isin(*PROJECT_STATUSES))]),
        (s("change_orders"), [("STG-046", CRITICAL, ~st.isin(*CO_STATUSES))]),
        (s("safety_incidents"), [("STG-046", CRITICAL, ~F.col("incident_type").isin(*INCIDENT_TYPES)
                                  | ~F.col("recordable_flag").isin(*RECORDABLE_FLAGS))]),
    ]


def consistency_rules(w) -> list[Rules]:
    s = w.staged
    sub, dec, st = F.col("submitted_date"), F.col("decision_date"), F.col("status")
    co_bad = ((dec < sub) | ((st == "Pending") & dec.isNotNull()) | ((st != "Pending") & dec.isNull()))
    ob, cb, rb = F.col("original_budget"), F.col("approved_co_budget"), F.col("revised_budget")
    return [
        (s("change_orders"), [("STG-047", CRITICAL, co_bad)]),
        (s("budget_lines"), [("STG-048", CRITICAL, F.abs(ob + cb - rb) > 0.01)]),
        (s("projects"), [("STG-049", CRITICAL, F.col("planned_end_date") <= F.col("start_date"))]),
    ]


def date_order_rules(w) -> list[Rules]:
    """STG-072: orders promised or received before they were placed, and invoices from the future."""
    ordered = F.col("order_date")
    return [
        (w.staged("purchase_orders"), [
            ("STG-072", CRITICAL, (F.col("promised_date") < ordered) | (F.col("received_date") < ordered))]),
        (w.staged("ap_invoices"), [("STG-072", CRITICAL, F.col("invoice_date") > F.lit(w.p.as_of))]),
    ]


def _counted(rules: Callable[[Any], list[Rules]], name: str, doc: str) -> Callable[[Any], DataFrame]:
    def check(w) -> DataFrame:
        return with_status([count_checks(df, checks) for df, checks in rules(w)])
    check.__name__, check.__doc__ = name, doc
    return check


check_references = _counted(reference_rules, "check_references", "Staged rows whose parent is missing.")
check_required = _counted(required_rules, "check_required", "Staged rows that miss required fields.")
check_range = _counted(range_rules, "check_range", "Staged values outside their ranges.")
check_domain = _counted(domain_rules, "check_domain", "Staged codes outside their allowed sets.")
check_consistency = _counted(consistency_rules, "check_consistency", "Staged rows that contradict themselves.")
check_date_order = _counted(date_order_rules, "check_date_order", "Staged dates in an impossible order.")
ROW_RULES = [reference_rules, required_rules, range_rules, domain_rules, consistency_rules, date_order_rules]


def rule_breakers(w) -> DataFrame:
    """check_id, severity and the staged row as JSON, for every row and rule of the gate that it breaks."""
    return union_all([failing_rows(df, checks, CONFIDENTIAL_COLUMNS) for rules in ROW_RULES for df, checks in rules(w)])


def check_vendor_map(w) -> DataFrame:
    per_key = w.vendor_map.groupBy("vendor_key").agg(F.count_distinct("vendor_std").alias("n"))
    return with_status([count_checks(per_key, [("STG-013", CRITICAL, F.col("n") > 1)])])


def check_rejects_complete(w) -> DataFrame:
    return with_status([count_checks(w.quarantine, [("STG-066", CRITICAL, _any_null(
        "reject_reason", "source_key", "raw_row_json"))])])


def calendar_contiguity(w) -> DataFrame:
    row = w.dim_date.agg((F.datediff(F.max("date"), F.min("date")) + 1 - F.count(F.lit(1))).alias("v"))
    return with_status([scalar_checks(row, [("MRT-005", CRITICAL, F.coalesce(F.col("v"), F.lit(0)))])])


def forbidden_columns(w) -> DataFrame:
    """MRT-006: (mart table, column) pairs named like a confidential employee field."""
    n = sum(1 for t in w.MART_TABLES for c in getattr(w, t).columns if c.lower() in CONFIDENTIAL_COLUMNS)
    row = w.spark.range(1).select(F.lit(n).cast("bigint").alias("v"))
    return with_status([scalar_checks(row, [("MRT-006", CRITICAL, F.col("v"))])])


def check_mart_keys(w) -> DataFrame:
    def dup(df, *keys):
        return df.agg((F.count(F.lit(1)) - F.count_distinct(*[F.col(k) for k in keys])).alias("v"))

    def part(cid, df, *keys):
        return scalar_checks(dup(df, *keys), [(cid, CRITICAL, F.col("v"))])

    return with_status([
        part("MRT-001", w.dim_project, "project_key"), part("MRT-001", w.dim_date, "date_key"),
        part("MRT-001", w.dim_cost_code, "cost_code_key"), part("MRT-001", w.dim_employee, "employee_key"),
        part("MRT-002", w.fact_cost, "cost_id"), part("MRT-002", w.fact_billing, "billing_id"),
        part("MRT-002", w.fact_change_order, "change_order_id"), part("MRT-002", w.fact_safety, "incident_id"),
        part("MRT-002", w.fact_hours, "project_key", "date_key"),
        part("MRT-002", w.fact_budget, "project_key", "cost_code_key"),
    ])


def check_mart_references(w) -> DataFrame:
    return with_status([
        count_checks(w.fact_cost, [("MRT-003", CRITICAL, _any_null("project_key", "cost_code_key", "date_key"))]),
        count_checks(w.fact_billing, [("MRT-003", CRITICAL, _any_null("project_key", "date_key"))]),
        count_checks(w.fact_budget, [("MRT-003", CRITICAL, _any_null("project_key", "cost_code_key"))]),
        count_checks(w.fact_change_order, [("MRT-003", CRITICAL, _any_null("project_key", "submitted_date_key"))]),
        count_checks(w.fact_safety, [("MRT-003", CRITICAL, _any_null("project_key", "date_key"))]),
        count_checks(w.fact_hours, [("MRT-003", CRITICAL, _any_null("project_key", "date_key"))]),
        count_checks(w.dim_project, [("MRT-004", CRITICAL, _any_null("pm_employee_key", "original_budget_cost",
                                                                     "original_margin_pct"))]),
    ])


def check_metric_logic(w) -> DataFrame:
    pct, eac = F.col("pct_complete"), F.col("estimated_cost_at_completion")
    progress = count_checks(w.project_cost_progress, [
        ("MET-001", CRITICAL, pct.isNull() | (pct < 0) | (pct > 1) | (eac <= 0)),
        ("MET-009", WARN, (F.col("status") == "Completed") & (pct < 0.9999)),
    ])
    shares = w.project_margin.where(F.col("status") == "Active").agg(
        F.coalesce(F.sum(F.coalesce("share_of_fade", F.lit(0.0))), F.lit(0.0)).alias("s"))
    fade = scalar_checks(shares, [("MET-007", CRITICAL, F.when(F.abs(F.col("s") - 1) <= 0.0001, 0).otherwise(1))])
    return with_status([progress, fade])


def _sum(df: DataFrame, expr) -> DataFrame:
    return df.agg(F.coalesce(F.sum(expr), F.lit(0)).cast("decimal(38,2)").alias("v"))


def check_metric_reconciliation(w) -> DataFrame:
    wip = _sum(w.project_wip, F.col("billed_to_date")).withColumnRenamed("v", "a")
    stg = _sum(w.staged("billings"), F.col("gross_billed")).withColumnRenamed("v", "b")
    met6 = wip.crossJoin(stg).select(F.when(F.abs(F.col("a") - F.col("b")) < 0.01, 0).otherwise(1).alias("v"))
    sp = w.safety_by_project.agg(F.coalesce(F.sum("hours_all"), F.lit(0)).alias("h"),
                                 F.coalesce(F.sum("incidents_all"), F.lit(0)).alias("i"))
    fh = w.fact_hours.agg(F.coalesce(F.sum("hours"), F.lit(0)).alias("fh"))
    fs = w.fact_safety.agg(F.count(F.lit(1)).alias("fs"))
    met8 = sp.crossJoin(fh).crossJoin(fs).select(
        F.when((F.abs(F.col("h") - F.col("fh")) < 0.01) & (F.col("i") == F.col("fs")), 0).otherwise(1).alias("v"))
    return with_status([scalar_checks(met6, [("MET-006", CRITICAL, F.col("v"))]),
                        scalar_checks(met8, [("MET-008", CRITICAL, F.col("v"))])])


def staging_counts(w) -> DataFrame:
    """Raw, staged and rejected rows of every export."""
    parts = [w.raw[t].agg(F.count(F.lit(1)).alias("raw_rows")).crossJoin(
        w.staged(t).agg(F.count(F.lit(1)).alias("staged_rows"))).select(F.lit(t).alias("source_table"), "*")
        for t in [*PASS_THROUGH, *REJECTING]]
    rejected = w.quarantine.groupBy("source_table").agg(F.count(F.lit(1)).alias("rejected_rows"))
    return union_all(parts).join(rejected, "source_table", "left").fillna(0, ["rejected_rows"])


def _agree(cid: str, left: DataFrame, left_expr, right: DataFrame, right_expr) -> DataFrame:
    """A critical check that two totals are the same to the cent."""
    both = _sum(left, left_expr).withColumnRenamed("v", "a").crossJoin(
        _sum(right, right_expr).withColumnRenamed("v", "b"))
    return scalar_checks(both, [(cid, CRITICAL, F.when(F.abs(F.col("a") - F.col("b")) <= 0.01, 0).otherwise(1))])


def check_staging_reconciliation(w) -> DataFrame:
    """No raw row and no raw amount is lost: each is staged or rejected."""
    t = F.col("source_table")
    cid = (F.when(t == "actual_costs", "STG-060").when(t == "billings", "STG-061")
           .when(t.isin(PASS_THROUGH), "STG-063").otherwise("STG-062"))
    rows = staging_counts(w).select(
        cid.alias("check_id"), F.lit(CRITICAL).alias("severity"),
        F.abs(F.col("raw_rows") - F.col("staged_rows") - F.col("rejected_rows")).alias("violations"))

    def amounts(check: str, table: str, column: str) -> DataFrame:
        rejects = w.quarantine.where(t == table).select(F.get_json_object("raw_row_json", f"$.{column}").alias(column))
        kept = w.staged(table).select(F.col(column).cast("decimal(38,2)").alias("x"))
        accounted = kept.unionByName(rejects.select(parse_amount(column).cast("decimal(38,2)").alias("x")))
        return _agree(check, w.raw[table], parse_amount(column), accounted, F.col("x"))

    return with_status([rows, amounts("STG-064", "actual_costs", "amount"), amounts("STG-065", "billings", "gross_billed")])


def check_mart_reconciliation(w) -> DataFrame:
    """Facts hold the rows and amounts of the staged tables."""
    failed = F.when(F.col("status") == "PASS", 0).otherwise(1).cast("bigint").alias("violations")
    measure = F.col("measure")
    cid = (F.when(measure == "cost_staged_fact", "MRT-011").when(measure == "billing_staged_fact", "MRT-013")
           .when(measure == "hours_staged_fact", "MRT-014").when(measure == "budget_staged_fact", "MRT-015")
           .otherwise("MRT-012"))
    return with_status([
        reconcile_rows(w).select(F.lit("MRT-010").alias("check_id"), F.lit(CRITICAL).alias("severity"), failed),
        reconcile_amounts(w).select(cid.alias("check_id"), F.lit(CRITICAL).alias("severity"), failed)])


def check_procurement(w) -> DataFrame:
    """Purchase lines, receipts and invoices have keys of their own and belong to a purchase line."""
    lines = w.fact_purchase_order

    def strays(cid: str, child: DataFrame) -> DataFrame:
        known = flag_exists(child.select("po_line_id"), "po_line_id", lines, "po_line_id", "__line")
        return count_checks(known, [(cid, CRITICAL, F.col("po_line_id").isNotNull() & ~F.col("__line"))])

    return with_status([
        _dup(lines, "MRT-050", "po_line_id"), _dup(w.fact_receipt, "MRT-050", "receipt_id"),
        _dup(w.fact_ap_invoice, "MRT-050", "invoice_id"),
        strays("MRT-051", w.fact_receipt), strays("MRT-052", w.fact_ap_invoice),
        count_checks(lines, [("MRT-054", CRITICAL, _any_null("project_key", "cost_code_key", "vendor_key"))]),
        count_checks(w.fact_ap_invoice, [("MRT-054", CRITICAL, _any_null("project_key", "vendor_key"))]),
    ])


def check_metric_totals(w) -> DataFrame:
    """Metric tables add up to the tables below them, and the summary has one row for each project."""
    summary, wip, status = w.project_summary, w.project_wip, F.col("status")
    unearned = F.col("revised_contract_value").cast("double") - F.col("earned_revenue")
    rows = summary.agg(F.count(F.lit(1)).alias("a")).crossJoin(w.dim_project.agg(F.count(F.lit(1)).alias("b")))
    open_items = w.ap_open_items.select(F.col("amount_open").cast("decimal(38,2)")).unionByName(
        w.ar_open_items.select(F.col("amount_open").cast("decimal(38,2)")))
    return with_status([
        scalar_checks(rows, [("MET-002", CRITICAL, F.abs(F.col("a") - F.col("b")))]),
        _dup(summary, "MET-024", "project_id"),
        _agree("MET-003", w.backlog_active_jobs, F.col("backlog_amount"), wip,
               F.when((status == "Active") & (unearned > 0), unearned)),
        _agree("MET-005", w.change_order_exposure, F.col("pending_co_revenue") + F.col("approved_co_revenue"),
               w.fact_change_order, F.when(status.isin("Pending", "Approved"), F.col("amount"))),
        _agree("MET-020", w.project_procurement, F.col("open_order_value"), w.fact_purchase_order,
               F.when(status.isin(*OPEN_STATUSES), F.col("ordered_amount"))),
        _agree("MET-021", w.project_procurement, F.col("po_received_value"), w.fact_receipt, F.col("received_amount")),
        _agree("MET-022", w.aging_summary, F.col("amount_open"), open_items, F.col("amount_open")),
    ])


def business_exceptions(w) -> DataFrame:
    """Operational exception counts; RFI, inventory and dispute counts join when those exports exist."""
    s = w.po_line_status
    parts = [
        count_checks(s, [("BIZ-001", INFO, F.col("is_overdue_open")),
                         ("BIZ-002", INFO, F.col("received_not_invoiced")),
                         ("BIZ-003", INFO, F.col("invoiced_not_received")),
                         ("BIZ-004", INFO, F.col("price_variance_pct") > w.p.price_tolerance)]),
        count_checks(w.ar_open_items, [("BIZ-007", INFO, F.col("days_past_due") > 90)]),
    ]
    if w.has("rfis"):
        parts.append(count_checks(w.rfi_open_detail, [("BIZ-005", INFO, F.col("days_overdue") > 0)]))
    if w.has("inventory_items"):
        parts.append(count_checks(w.inventory_status, [("BIZ-006", INFO,
                                                        F.col("below_reorder_point"))]))
    if w.has("commitments") and w.has("subcontract_pay_apps"):
        parts.append(count_checks(w.fact_sub_pay_app, [("BIZ-008", INFO, F.col("status") == "Disputed")]))
    return with_status(parts)


def check_not_empty(w) -> DataFrame:
    counts = [df.agg(F.count(F.lit(1)).alias("n")) for df in w.raw.values()]
    empties = union_all(counts).agg(F.count_if(F.col("n") == 0).alias("v"))
    return with_status([scalar_checks(empties, [("RAW-001", CRITICAL, F.col("v"))])])


def raw_profile(w) -> DataFrame:
    r, as_of = w.raw, w.p.as_of
    code = F.col("cost_code")
    iso = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
    raw_proj_ids = r["projects"].select("project_id")
    raw_emp_ids = r["employees"].select("employee_id")

    def orphans(df, col, parent, pcol):
        t = df.select(F.trim(F.col(col)).alias("__k")).where("__k is not null")
        return count_checks(flag_exists(t, "__k", parent, pcol, "__f"), [("RAW-009", INFO, ~F.col("__f"))])

    costs = count_checks(r["actual_costs"], [
        ("RAW-002", INFO, blank_to_null("cost_code").isNull()),
        ("RAW-003", INFO, blank_to_null("cost_code").isNotNull() & ~code.rlike(r"^[0-9]{2}-[0-9]{3}$")),
        ("RAW-004", INFO, F.col("amount").contains("$") | F.col("amount").contains(",")),
        ("RAW-005", INFO, ~F.col("period").rlike(iso)),
        ("RAW-008", INFO, parse_amount("amount") < 0),
        ("RAW-010", INFO, parse_date("period") > F.lit(as_of)),
    ])
    bills = count_checks(r["billings"], [
        ("RAW-005", INFO, ~F.col("period_end").rlike(iso)),
        ("RAW-008", INFO, parse_amount("gross_billed") < 0),
    ])
    repeats = r["billings"].agg((F.count(F.lit(1)) - F.count_distinct(
        F.concat(F.col("project_id"), F.lit("|"), F.col("invoice_no")))).alias("v"))
    variants = w.vendor_map.agg(F.coalesce(F.sum(F.when(F.col("raw_name") != F.col("vendor_std"),
                                                        F.col("raw_occurrences"))), F.lit(0)).alias("v"))
    hours = count_checks(r["timecards"], [
        ("RAW-011", INFO, ~F.trim(F.col("regular_hours")).try_cast("double").between(0, 80))])
    return with_status([
        costs, bills, hours,
        scalar_checks(repeats, [("RAW-007", INFO, F.col("v"))]),
        scalar_checks(variants, [("RAW-006", INFO, F.col("v"))]),
        orphans(r["actual_costs"], "project_id", raw_proj_ids, "project_id"),
        orphans(r["change_orders"], "project_id", raw_proj_ids, "project_id"),
        orphans(r["safety_incidents"], "project_id", raw_proj_ids, "project_id"),
        orphans(r["timecards"], "employee_id", raw_emp_ids, "employee_id"),
    ])


# ---------------------------------------------------------------- reconciliations and freshness

def reconcile_rows(w) -> DataFrame:
    pairs = [("fact_cost", "actual_costs"), ("fact_budget", "budget_lines"), ("fact_billing", "billings"),
             ("fact_change_order", "change_orders"), ("fact_safety", "safety_incidents"),
             ("fact_purchase_order", "purchase_orders"), ("fact_receipt", "po_receipts"),
             ("fact_ap_invoice", "ap_invoices")]
    parts = []
    for fact, stg in pairs:
        a = w.staged(stg).agg(F.count(F.lit(1)).alias("staged_rows"))
        b = getattr(w, fact).agg(F.count(F.lit(1)).alias("fact_rows"))
        parts.append(a.crossJoin(b).select(F.lit(fact).alias("fact_table"), "staged_rows", "fact_rows"))
    df = union_all(parts).withColumn("difference", F.col("staged_rows") - F.col("fact_rows"))
    return df.withColumn("status", F.when(F.col("difference") == 0, "PASS").otherwise("FAIL"))


def reconcile_amounts(w) -> DataFrame:
    tol = w.p.amount_tolerance

    def total(df, expr, name):
        return df.agg(F.coalesce(F.sum(expr), F.lit(0)).cast("decimal(38,2)").alias(name))

    raw_cost = total(w.raw["actual_costs"], parse_amount("amount"), "__raw")
    rej_cost = total(w.quarantine.where(F.col("source_table") == "actual_costs"),
                     parse_amount(F.get_json_object("raw_row_json", "$.amount")), "__rej")
    stg_cost = total(w.staged("actual_costs"), F.col("amount"), "right_total")
    cost_raw = raw_cost.crossJoin(rej_cost).crossJoin(stg_cost).select(
        F.lit("cost_raw_less_rejects").alias("measure"),
        (F.col("__raw") - F.col("__rej")).cast("decimal(38,2)").alias("left_total"), "right_total")

    def pair(measure, left_df, left_expr, right_df, right_expr):
        return total(left_df, left_expr, "left_total").crossJoin(total(right_df, right_expr, "right_total")).select(
            F.lit(measure).alias("measure"), "left_total", "right_total")

    tc = w.staged("timecards")
    df = union_all([
        cost_raw,
        pair("cost_staged_fact", w.staged("actual_costs"), F.col("amount"), w.fact_cost, F.col("actual_cost")),
        pair("billing_staged_fact", w.staged("billings"), F.col("gross_billed"), w.fact_billing,
             F.col("gross_billed")),
        pair("budget_staged_fact", w.staged("budget_lines"), F.col("revised_budget"), w.fact_budget,
             F.col("revised_budget")),
        pair("hours_staged_fact", tc, F.col("regular_hours") + F.col("overtime_hours"), w.fact_hours,
             F.col("hours")),
    ])
    df = df.withColumn("difference", (F.col("left_total") - F.col("right_total")).cast("decimal(38,2)"))
    return df.withColumn("status", F.when(F.abs(F.col("difference")) <= tol, "PASS").otherwise("FAIL"))


def cost_freshness(w) -> DataFrame:
    last = w.fact_cost.agg(F.max("date_key").alias("k"))
    from jobledger.functions.calendar import key_to_date
    df = last.select(key_to_date("k").alias("last_period"))
    df = df.withColumn("days_since", F.datediff(F.lit(w.p.as_of), F.col("last_period")).cast("int"))
    return df.withColumn("status", F.when(F.col("days_since") <= w.p.freshness_days, "PASS").otherwise("WARN"))


def cost_freshness_check(w) -> DataFrame:
    f = cost_freshness(w)
    return with_status([scalar_checks(f, [("MRT-016", WARN, F.when(F.col("status") == "PASS", 0).otherwise(1))])])


# ---------------------------------------------------------------- the gate and its log

CHECK_GROUPS = [
    check_not_empty, raw_profile, check_unique_keys, check_vendor_map, check_references, check_required, check_range,
    check_domain, check_consistency, check_date_order, check_rejects_complete, check_staging_reconciliation, check_mart_keys,
    check_mart_references, calendar_contiguity, forbidden_columns, check_mart_reconciliation, check_procurement,
    cost_freshness_check, check_metric_logic, check_metric_reconciliation, check_metric_totals, business_exceptions,
]


class GateFailed(RuntimeError):
    """A critical check failed, so the run must not publish."""


def latest_check_run(log: DataFrame) -> DataFrame:
    """Counts by status of the newest run (the run_id with the greatest run_at) in the check log."""
    newest = log.agg(F.max_by("run_id", "run_at").alias("__rid"))
    runs = log.join(F.broadcast(newest), F.col("run_id") == F.col("__rid"), "left_semi")
    return runs.groupBy("status").agg(F.count(F.lit(1)).alias("checks"))


def enforce(results: DataFrame, accepted: Collection[str] = ()) -> DataFrame:
    """Raises GateFailed when a critical check failed that is not accepted; returns the results otherwise."""
    failed = {r.check_id for r in results.where(F.col("status") == "FAIL").select("check_id").collect()}
    if failed - set(accepted):
        raise GateFailed("critical checks failed: " + ", ".join(sorted(failed - set(accepted))))
    return results
