"""Star schema: dimensions with dense surrogate keys and the facts that use them.

Dimension lookups are inner matches unless stated. Date keys are computed from
the date itself (yyyymmdd) and restricted to the calendar span, which is the
same as an inner match to the contiguous day calendar without a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobledger.functions.calendar import date_key, week_ending
from jobledger.operators.keys import dense_keys
from jobledger.params import Params


def _in_calendar(d: str, p: Params):
    return F.col(d).between(F.lit(p.calendar_start), F.lit(p.calendar_end))


def dim_date(spark: SparkSession, p: Params) -> DataFrame:
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(p.calendar_start), F.lit(p.calendar_end), F.expr("interval 1 day")))
        .alias("date"))
    d = F.col("date")
    return days.select(
        date_key(d).alias("date_key"),
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
        week_ending(d).alias("week_ending"),
        (d == F.last_day(d)).alias("is_month_end"),
        (d <= F.lit(p.as_of)).alias("is_past_as_of"),
    )


def dim_employee(stg_employees: DataFrame) -> DataFrame:
    cols = ["employee_id", "full_name", "role", "business_unit", "is_field", "hire_date"]
    return dense_keys(stg_employees.select(*cols), ["employee_id"], "employee_key").select("employee_key", *cols)


def dim_cost_code(stg_cost_codes: DataFrame) -> DataFrame:
    cols = ["cost_code", "cost_code_name", "category", "division"]
    return dense_keys(stg_cost_codes.select(*cols), ["cost_code"], "cost_code_key").select("cost_code_key", *cols)


def dim_vendor(stg_purchase_orders: DataFrame, stg_ap_invoices: DataFrame) -> DataFrame:
    names = (stg_purchase_orders.select("vendor_std").unionByName(stg_ap_invoices.select("vendor_std"))
             .where(F.col("vendor_std").isNotNull()).distinct()
             .withColumnRenamed("vendor_std", "vendor_name"))
    return dense_keys(names, ["vendor_name"], "vendor_key").select("vendor_key", "vendor_name")


def dim_project(stg_projects: DataFrame, stg_budget_lines: DataFrame, dim_emp: DataFrame) -> DataFrame:
    bid_cost = stg_budget_lines.groupBy("project_id").agg(F.sum("original_budget").alias("original_budget_cost"))
    emp = (dim_emp.groupBy(F.col("employee_id").alias("__pm_id"))
                             .agg(F.min("employee_key").alias("pm_employee_key")))
    proj = (stg_projects.join(bid_cost, "project_id", "left")
            .join(emp, F.col("pm_employee_id") == F.col("__pm_id"), "left"))
    ocv, obc = F.col("original_contract_value"), F.col("original_budget_cost")
    margin = F.when(ocv != 0, F.round(F.try_divide(ocv - obc, ocv), 4).cast("double"))
    cols = ["project_id", "project_name", "business_unit", "pm_employee_key", "start_date", "planned_end_date",
            "status", "original_contract_value", "original_budget_cost", "original_margin_pct", "opportunity_id"]
    proj = proj.withColumn("original_margin_pct", margin).select(*cols)
    return dense_keys(proj, ["project_id"], "project_key").select("project_key", *cols)


def _project_key(df: DataFrame, dim_proj: DataFrame, how: str = "inner") -> DataFrame:
    d = dim_proj.select(F.col("project_id").alias("__pid"), "project_key")
    return df.join(d, F.col("project_id") == F.col("__pid"), how).drop("__pid")


def _code_key(df: DataFrame, dim_code: DataFrame) -> DataFrame:
    d = dim_code.select(F.col("cost_code").alias("__code"), "cost_code_key")
    return df.join(d, F.col("cost_code") == F.col("__code"), "inner").drop("__code")


def _vendor_key(df: DataFrame, dim_vend: DataFrame) -> DataFrame:
    d = dim_vend.select(F.col("vendor_name").alias("__vname"), "vendor_key")
    return df.join(d, F.col("vendor_std") == F.col("__vname"), "inner").drop("__vname")


def fact_budget(stg_budget: DataFrame, dim_proj: DataFrame, dim_code: DataFrame) -> DataFrame:
    df = _code_key(_project_key(stg_budget, dim_proj), dim_code)
    return df.select("project_key", "cost_code_key", "budget_line_id", "original_budget", "approved_co_budget",
                     "revised_budget", "estimate_to_complete")


def fact_cost(stg_costs: DataFrame, dim_proj: DataFrame, dim_code: DataFrame, p: Params) -> DataFrame:
    df = stg_costs.where(_in_calendar("period", p))
    df = _code_key(_project_key(df, dim_proj), dim_code)
    return df.select("project_key", "cost_code_key", date_key("period").alias("date_key"), "cost_id",
                     F.col("amount").alias("actual_cost"), "vendor_std", "source_system", "is_credit_memo")


def fact_billing(stg_billings: DataFrame, dim_proj: DataFrame, p: Params) -> DataFrame:
    df = _project_key(stg_billings.where(_in_calendar("period_end", p)), dim_proj)
    return df.select("project_key", date_key("period_end").alias("date_key"), "billing_id", "invoice_no",
                     "pay_app_no", "gross_billed", "retainage_held",
                     (F.col("gross_billed") - F.col("retainage_held")).alias("net_billed"),
                     "status", "submitted_date", "due_date", "paid_date")


def fact_change_order(stg_cos: DataFrame, dim_proj: DataFrame, p: Params) -> DataFrame:
    df = _project_key(stg_cos.where(_in_calendar("submitted_date", p)), dim_proj)
    dec_key = F.when(_in_calendar("decision_date", p), date_key("decision_date"))
    age = F.when(F.col("status") == "Pending", F.datediff(F.lit(p.as_of), F.col("submitted_date")))
    cycle = F.when(F.col("decision_date").isNotNull(),
                   F.datediff(F.col("decision_date"), F.col("submitted_date")))
    return df.select("project_key", date_key("submitted_date").alias("submitted_date_key"),
                     dec_key.alias("decision_date_key"), "change_order_id", "co_number", "status", "amount",
                     "estimated_cost", "reason", "description", age.cast("int").alias("age_days"),
                     cycle.cast("int").alias("cycle_days"))


def fact_safety(stg_incidents: DataFrame, dim_proj: DataFrame, dim_emp: DataFrame, p: Params) -> DataFrame:
    df = _project_key(stg_incidents.where(_in_calendar("incident_date", p)), dim_proj)
    emp = (dim_emp.groupBy(F.col("employee_id").alias("__eid"))
                             .agg(F.min("employee_key").alias("employee_key")))
    df = df.join(emp, F.col("employee_id") == F.col("__eid"), "left")
    return df.select("project_key", date_key("incident_date").alias("date_key"), "employee_key", "incident_id",
                     "incident_type", "cause_category", "severity", "recordable_flag", "days_away", "description")


def fact_hours(stg_timecards: DataFrame, dim_proj: DataFrame, p: Params) -> DataFrame:
    """Hours and distinct workers per project and week.

    Timecards are aggregated by natural keys before the project lookup, so the
    join sees one row per project-week; the partial sums combine map-side, which
    keeps a project holding a tenth of all timecards from loading one task.
    """
    weekly = (stg_timecards.where(_in_calendar("week_ending", p))
              .groupBy("project_id", "week_ending")
              .agg(F.sum(F.col("regular_hours") + F.col("overtime_hours")).alias("hours"),
                   F.count_distinct("employee_id").alias("worker_count")))
    df = _project_key(weekly, dim_proj)
    return df.select("project_key", date_key("week_ending").alias("date_key"), "hours", "worker_count")


def fact_purchase_order(stg_pos: DataFrame, dim_proj: DataFrame, dim_code: DataFrame,
                        dim_vend: DataFrame) -> DataFrame:
    df = _vendor_key(_code_key(_project_key(stg_pos, dim_proj), dim_code), dim_vend)
    return df.select("project_key", "cost_code_key", "vendor_key", "po_line_id", "po_number", "commitment_id",
                     "item_description", "uom", "quantity", "unit_price", "ordered_amount", "order_date",
                     "promised_date", "ship_date", "received_date", "status", "is_long_lead")


def fact_receipt(stg_receipts: DataFrame, p: Params) -> DataFrame:
    df = stg_receipts.where(_in_calendar("receipt_date", p))
    return df.select("receipt_id", "po_line_id", date_key("receipt_date").alias("receipt_date_key"),
                     "received_qty", "received_amount", "condition")


def fact_ap_invoice(stg_ap: DataFrame, dim_proj: DataFrame, dim_vend: DataFrame) -> DataFrame:
    df = _vendor_key(_project_key(stg_ap, dim_proj), dim_vend)
    return df.select("project_key", "vendor_key", "invoice_id", "invoice_no", "po_line_id", "invoice_date",
                     "due_date", "paid_date", "amount", "status")
