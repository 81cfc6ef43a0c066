"""Staging rules on hand-written raw rows (made up for the test): every reject reason and the de-duplication rules."""

from __future__ import annotations

import datetime as dt

from jobledger.params import Params
from jobledger.plans import staging
from jobledger.sources.raw import RAW_COLUMNS


def _raw(spark, table, rows):
    cols = RAW_COLUMNS[table]
    schema = ", ".join(f"{c} {'timestamp_ntz' if c == 'extracted_at' else 'string'}" for c in cols)
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], schema)


def _reasons(cls):
    return {r.key: r.reason for r in cls.frame.selectExpr(f"{cls.key} as key", "reject_reason as reason").collect()}


def _projects(spark):
    return staging.stage_projects(_raw(spark, "projects", [{"project_id": "P1", "status": "Active"},
                                                          {"project_id": "P2", "status": "Completed"}]))


def test_cost_reject_reasons(spark):
    ts = dt.datetime(2025, 1, 5)
    base = {"project_id": "P1", "cost_code": "01-100", "period": "2024-01-31", "amount": "10.00",
            "vendor_name": "Acme LLC", "description": "Rebar", "extracted_at": ts}
    rows = [dict(base, cost_id="OK1"),
            dict(base, cost_id="MISS", cost_code="  "),
            dict(base, cost_id="FMT", cost_code="3-30"),
            dict(base, cost_id="UNP", amount="N/A"),
            dict(base, cost_id="ORPH", project_id="P9"),
            dict(base, cost_id="CODE", cost_code="99-999"),
            dict(base, cost_id="FUT", period="2026-10-31"),
            dict(base, cost_id="NEG", amount="-5.00"),
            dict(base, cost_id="CRED", amount="-5.00", description="Credit Memo for returns"),
            dict(base, cost_id="NULLDESC", amount="-5.00", description=None),
            dict(base, cost_id=" US ", period="01/31/2024", amount="$1,000.50", cost_code=" 01100 ")]
    raw = _raw(spark, "actual_costs", rows)
    codes = staging.stage_cost_codes(_raw(spark, "cost_codes", [{"cost_code": "01-100 ", "cost_code_name": "x",
                                                                 "category": "c", "division": "d"}]))
    vmap = staging.vendor_canonical_map([raw])
    cls = staging.stage_actual_costs(raw, _projects(spark), codes, vmap, Params())
    got = _reasons(cls)
    assert got == {"OK1": None, "MISS": "missing_cost_code", "FMT": "invalid_cost_code_format",
                   "UNP": "unparseable_period_or_amount", "ORPH": "orphan_project_fk", "CODE": "orphan_cost_code_fk",
                   "FUT": "future_period", "NEG": "negative_amount_without_credit_memo", "CRED": None,
                   "NULLDESC": None, "US": None}
    staged = {r.cost_id: r for r in cls.staged.collect()}
    assert staged["CRED"].is_credit_memo is True
    assert str(staged["US"].amount) == "1000.50" and staged["US"].period == dt.date(2024, 1, 31)
    assert staged["US"].cost_code == "01-100"
    rejects = cls.rejects(dt.datetime(2026, 10, 1)).collect()
    assert len(rejects) == 7 and all(r.raw_row_json.startswith("{") for r in rejects)


def test_billing_duplicates_keep_lowest_valid_id(spark):
    base = {"project_id": "P1", "pay_app_no": "1", "period_end": "2024-01-31", "invoice_no": "INV-1",
            "gross_billed": "100.00", "retainage_held": "10.00", "status": "Paid"}
    rows = [dict(base, billing_id="B3"), dict(base, billing_id="B2"), dict(base, billing_id="B2"),
            dict(base, billing_id="B1", gross_billed="oops"),
            dict(base, billing_id="B4", invoice_no="INV-2", gross_billed="-50.00", status=" credit "),
            dict(base, billing_id="B5", invoice_no="INV-3", gross_billed="-50.00")]
    cls = staging.stage_billings(_raw(spark, "billings", rows), _projects(spark))
    reasons = sorted((r.billing_id, r.reject_reason or "") for r in
                     cls.frame.select("billing_id", "reject_reason").collect())
    assert reasons == [("B1", "unparseable_value"), ("B2", ""), ("B2", "duplicate_invoice"),
                       ("B3", "duplicate_invoice"), ("B4", ""), ("B5", "negative_amount_without_credit_memo")]


def test_timecard_hours_bounds(spark):
    emps = staging.stage_employees(_raw(spark, "employees", [{"employee_id": "E1"}]))
    base = {"employee_id": "E1", "project_id": "P1", "week_ending": "2024-01-06", "extracted_at": dt.datetime(2024, 1, 8)}
    rows = [dict(base, timecard_id="T1", regular_hours="80.0", overtime_hours="40.0"),
            dict(base, timecard_id="T2", regular_hours="80.1", overtime_hours="0"),
            dict(base, timecard_id="T3", regular_hours="forty", overtime_hours="0"),
            dict(base, timecard_id="T4", regular_hours="8.0", overtime_hours="-4.0"),
            dict(base, timecard_id="T5", regular_hours="8.0", overtime_hours="0", employee_id="E9"),
            dict(base, timecard_id="T6", regular_hours="8.0", overtime_hours="0", week_ending="TBD")]
    cls = staging.stage_timecards(_raw(spark, "timecards", rows), emps, _projects(spark))
    assert _reasons(cls) == {"T1": None, "T2": "hours_out_of_range", "T3": "hours_out_of_range",
                             "T4": "hours_out_of_range", "T5": "orphan_employee_fk", "T6": None}


def test_vendor_map_commonest_spelling(spark):
    rows = [{"cost_id": f"C{i}", "vendor_name": n} for i, n in enumerate(
        ["Acme LLC", "Acme LLC", "ACME", "acme ", "Beta & Co", "Beta and Co", " ", None])]
    vm = {r.raw_name: r for r in staging.vendor_canonical_map([_raw(spark, "actual_costs", rows)]).collect()}
    assert set(vm) == {"Acme LLC", "ACME", "acme", "Beta & Co", "Beta and Co"}
    assert {vm[n].vendor_std for n in ["Acme LLC", "ACME", "acme"]} == {"Acme LLC"}
    assert vm["Beta and Co"].vendor_std == "Beta & Co"
    assert vm["Acme LLC"].raw_occurrences == 2
