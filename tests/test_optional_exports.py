"""CRM and field-operation jobs on small hand-written exports (made up for the test)."""

from __future__ import annotations

from jobledger import Warehouse
from jobledger.sources.raw import RAW_COLUMNS, columns_of


def _raw(spark, table, rows):
    cols = columns_of(table)
    schema = ", ".join(f"{c} {'timestamp_ntz' if c == 'extracted_at' else 'string'}" for c in cols)
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], schema)


def _warehouse(spark):
    raw = {t: _raw(spark, t, []) for t in RAW_COLUMNS}
    raw["projects"] = _raw(spark, "projects", [
        {"project_id": "P1", "business_unit": "Building", "status": "Active", "opportunity_id": "O1",
         "start_date": "2024-01-15", "planned_end_date": "2027-06-30", "original_contract_value": "1000.00"},
        {"project_id": "P2", "business_unit": "Heavy Civil", "status": "Active", "opportunity_id": " "}])
    raw["accounts"] = _raw(spark, "accounts", [{"account_id": "A1"}])
    raw["opportunities"] = _raw(spark, "opportunities", [
        {"opportunity_id": "O1", "account_id": "A1", "business_unit": "Building", "stage": "Won", "amount": "1000",
         "probability": "1"},
        {"opportunity_id": "O2", "account_id": "A1", "business_unit": "Building", "stage": "won ", "amount": "$500",
         "probability": "1.00"},
        {"opportunity_id": "O3", "account_id": "A1", "business_unit": "Building", "stage": "NEG", "amount": "200",
         "probability": "0.5"},
        {"opportunity_id": "O4", "account_id": "A1", "business_unit": "Building", "stage": "Lost", "amount": "300",
         "probability": "0"},
        {"opportunity_id": "O5", "account_id": "A9", "business_unit": "Building", "stage": "Lead", "amount": "1",
         "probability": "0.1"},
        {"opportunity_id": "O6", "account_id": "A1", "business_unit": "Building", "stage": "maybe", "amount": "1",
         "probability": "0.1"},
        {"opportunity_id": "O7", "account_id": "A1", "business_unit": "Building", "stage": "Lead", "amount": "TBD",
         "probability": "0.1"}])
    raw["bids"] = _raw(spark, "bids", [
        {"bid_id": "B1", "opportunity_id": "O3", "bid_date": "2025-01-01", "bid_amount": "190"},
        {"bid_id": "B3", "opportunity_id": "O3", "bid_date": "2025-02-01", "bid_amount": "180"},
        {"bid_id": "B2", "opportunity_id": "O3", "bid_date": "2025-02-01", "bid_amount": "185"},
        {"bid_id": "B4", "opportunity_id": "O9", "bid_date": "2025-02-01", "bid_amount": "1"}])
    raw["rfis"] = _raw(spark, "rfis", [
        {"rfi_id": "R1", "project_id": "P1", "submitted_date": "2026-08-01", "due_date": "2026-09-01",
         "status": "Open", "cost_impact_flag": "Y", "schedule_impact_days": "5"},
        {"rfi_id": "R2", "project_id": "P1", "submitted_date": "2026-08-01", "due_date": "2026-10-15",
         "response_date": "2026-08-11", "status": "Closed"},
        {"rfi_id": "R3", "project_id": "P1", "submitted_date": "2026-08-01", "response_date": "2026-07-01",
         "status": "Closed"},
        {"rfi_id": "R4", "project_id": "P7", "submitted_date": "2026-08-01", "status": "Open"}])
    raw["schedule_milestones"] = _raw(spark, "schedule_milestones", [
        {"milestone_id": "M1", "project_id": "P1", "milestone_name": "Start", "planned_date": "2024-02-01",
         "forecast_date": "2024-02-01", "actual_date": "2024-02-03"},
        {"milestone_id": "M4", "project_id": "P1", "milestone_name": "Roof", "planned_date": "2026-09-15",
         "forecast_date": "2026-10-05"},
        {"milestone_id": "M2", "project_id": "P1", "milestone_name": "Topping out", "planned_date": "2026-11-01",
         "forecast_date": "2026-11-20"},
        {"milestone_id": "M3", "project_id": "P1", "milestone_name": "Handover", "planned_date": "2027-06-01",
         "forecast_date": "2027-07-15"},
        {"milestone_id": "M3", "project_id": "P1", "milestone_name": "Handover", "planned_date": "2027-06-01",
         "forecast_date": "2027-07-15"}])
    return Warehouse(spark, raw)


def test_opportunities_and_bids(spark):
    w = _warehouse(spark)
    reasons = {r.opportunity_id: r.reject_reason
               for r in w.optional_classified("opportunities").frame.select("opportunity_id", "reject_reason").collect()}
    assert reasons == {"O1": None, "O2": None, "O3": None, "O4": None, "O5": "orphan_account_fk",
                       "O6": "invalid_stage", "O7": "unparseable_value"}
    fact = {r.opportunity_id: r for r in w.fact_opportunity.collect()}
    assert set(fact) == {"O1", "O2", "O3", "O4"}
    bid = fact["O3"].latest_bid
    assert fact["O3"].stage == "Negotiation" and (bid.bid_id, str(bid.bid_amount)) == ("B3", "180.00")
    assert float(fact["O3"].weighted_value) == 100.0 and fact["O4"].latest_bid is None
    assert fact["O1"].project_key is not None and fact["O2"].project_key is None
    staged = {r.opportunity_id: r.project_id for r in w.optional_classified("opportunities").staged.collect()}
    assert staged == {"O1": "P1", "O2": None, "O3": None, "O4": None}
    bids = {r.bid_id: r.reject_reason
            for r in w.optional_classified("bids").frame.select("bid_id", "reject_reason").collect()}
    assert bids["B4"] == "orphan_opportunity_fk"
    bu = w.opportunities_by_bu.collect()[0]
    assert (bu.open_opportunities, bu.won_opportunities) == (1, 2)
    assert (float(bu.open_value), float(bu.open_weighted_value), float(bu.won_value)) == (200.0, 100.0, 1500.0)
    stages = {r.stage: (r.opportunities, float(r.value)) for r in w.opportunities_by_stage.collect()}
    assert stages == {"Won": (2, 1500.0), "Negotiation": (1, 200.0), "Lost": (1, 300.0)}
    awarded = w.backlog_awarded_unstarted.where("backlog_source = 'Awarded, not started'").collect()
    assert [(r.reference_id, r.backlog_amount) for r in awarded] == [("O2", 500.0)]


def test_rfis_and_milestones(spark):
    w = _warehouse(spark)
    rfi = w.rfi_by_project.collect()[0]
    assert (rfi.open, rfi.overdue, rfi.answered, rfi.mean_days_to_answer) == (1, 1, 1, 10.0)
    assert [(r.rfi_id, r.age_days, r.days_overdue) for r in w.rfi_open_detail.collect()] == [("R1", 60, 29)]
    reasons = {r.rfi_id: r.reject_reason
               for r in w.optional_classified("rfis").frame.select("rfi_id", "reject_reason").collect()}
    assert reasons["R3"] == "response_before_submission" and reasons["R4"] == "orphan_project_fk"
    s = w.schedule_by_project.collect()[0]
    assert (s.done, s.late, s.upcoming, s.largest_slip_days, s.open_slip_days) == (1, 1, 2, 44, 44)
    assert w.milestone_detail.count() == 4


def test_summary_kpis_and_flags_include_optional_exports(spark):
    w = _warehouse(spark)
    row = {r.project_id: r for r in w.project_summary.collect()}
    assert (row["P1"].rfis_open, row["P1"].rfis_overdue, row["P1"].milestones_late, row["P1"].milestone_slip_days) == (1, 1, 1, 44)
    assert row["P2"].rfis_open is None and "equipment_cost" not in w.project_summary.columns
    kpis = w.portfolio_kpis.collect()
    assert len(kpis) == 1 and (kpis[0].active_rfis_overdue, kpis[0].active_milestones_late) == (1, 1)
    assert (kpis[0].open_opportunities, float(kpis[0].weighted_pipeline), float(kpis[0].awarded_unstarted_value)) == (1, 100.0, 500.0)
    flags = {(f.project_id, f.area): f.message for f in w.project_flags.collect()}
    assert flags["P1", "Milestones"] == "An open milestone is forecast 44 days after its plan; late milestones: 1"
    assert ("P1", "RFIs") not in flags


def test_repeated_and_bad_commitments_are_rejected(spark):
    w = _warehouse(spark)
    good = {"commitment_id": "C1", "project_id": "P1", "cost_code": "03300", "vendor_name": "Sub LLC", "original_amount": "$1,000.00"}
    w.raw["commitments"] = _raw(spark, "commitments", [
        good, good, good | {"commitment_id": "C2", "project_id": "P7"}, good | {"commitment_id": "C3", "cost_code": "TBD"},
        good | {"commitment_id": "C4", "original_amount": None}])
    frame = w.optional_classified("commitments").frame
    assert sorted((r.commitment_id, r.reject_reason or "") for r in frame.collect()) == [
        ("C1", ""), ("C1", "duplicate_commitment"), ("C2", "orphan_project_fk"), ("C3", "invalid_cost_code"), ("C4", "unparseable_value")]


def test_equipment_and_inventory(spark):
    w = _warehouse(spark)
    w.raw["equipment"] = _raw(spark, "equipment", [
        {"equipment_id": "EQ1", "ownership": "Rented", "daily_rate": "100.00"},
        {"equipment_id": "EQ2", "ownership": "Owned", "daily_rate": "50.00"}])
    w.raw["equipment_usage"] = _raw(spark, "equipment_usage", [
        {"usage_id": "U1", "equipment_id": "EQ1", "project_id": "P1", "month_end": "2026-01-31", "days_used": "11",
         "standby_days": "2", "usage_cost": "1000.00"},
        {"usage_id": "U2", "equipment_id": "EQ2", "project_id": "P1", "month_end": "2026-01-31", "days_used": "22",
         "standby_days": "0", "usage_cost": "500.00"},
        {"usage_id": "U3", "equipment_id": "EQ9", "project_id": "P1", "days_used": "1", "standby_days": "0"},
        {"usage_id": "U4", "equipment_id": "EQ1", "project_id": "P1", "days_used": "32", "standby_days": "0"}])
    w.raw["inventory_items"] = _raw(spark, "inventory_items", [
        {"item_id": "I1", "on_hand_qty": "10", "reorder_point": "20", "reorder_qty": "50", "unit_cost": "2.00",
         "avg_daily_usage": "2", "lead_time_days": "7"},
        {"item_id": "I2", "on_hand_qty": "22", "reorder_point": "20", "unit_cost": "1.00", "avg_daily_usage": "0"},
        {"item_id": "I3", "on_hand_qty": "-1"}, {"item_id": "I4", "on_hand_qty": "lots"}])
    reasons = {r.usage_id: r.reject_reason for r in
               w.optional_classified("equipment_usage").frame.select("usage_id", "reject_reason").collect()}
    assert reasons == {"U1": None, "U2": None, "U3": "orphan_equipment_fk", "U4": "days_out_of_range"}
    proj = w.equipment_by_project.collect()[0]
    assert (proj.days_used, proj.idle_days, float(proj.charged_cost), proj.utilisation) == (33, 2, 1500.0, 33 / 35)
    assert float(proj.idle_cost) == 200.0
    assert {r.equipment_id: r.utilisation for r in w.equipment_by_unit.collect()} == {"EQ1": 11 / 13, "EQ2": 1.0}
    inv = {r.item_id: r for r in w.inventory_status.collect()}
    assert set(inv) == {"I1", "I2"}
    assert inv["I1"].below_reorder_point and float(inv["I1"].order_value) == 100.0
    assert not inv["I2"].below_reorder_point and float(inv["I2"].on_hand_value) == 22.0


def test_subcontracts(spark):
    w = _warehouse(spark)
    w.raw["cost_codes"] = _raw(spark, "cost_codes", [{"cost_code": "03-300", "cost_code_name": "Concrete",
                                                      "category": "c", "division": "d"}])
    w.raw["budget_lines"] = _raw(spark, "budget_lines", [{"budget_line_id": "BL1", "project_id": "P1",
                                                          "cost_code": "03300", "revised_budget": "1000.00"}])
    w.raw["commitments"] = _raw(spark, "commitments", [
        {"commitment_id": "C1", "project_id": "P1", "cost_code": "03-300", "vendor_name": "Sub LLC",
         "commitment_type": "Subcontract", "original_amount": "1000.00", "approved_changes": "100.00"}])
    w.raw["subcontract_pay_apps"] = _raw(spark, "subcontract_pay_apps", [
        {"sub_pay_app_id": "S1", "commitment_id": "C1", "project_id": "P1", "period_end": "2026-06-30",
         "gross_billed": "500.00", "retainage_held": "50.00", "invoice_date": "2026-07-01", "due_date": "2026-07-31",
         "paid_amount": "450.00", "paid_date": "2026-08-01", "status": "Paid", "retainage_released": "0"},
        {"sub_pay_app_id": "S2", "commitment_id": "C1", "project_id": "P1", "period_end": "2026-07-31",
         "gross_billed": "300.00", "retainage_held": "30.00", "invoice_date": "2026-08-01", "due_date": "2026-08-31",
         "status": "Disputed", "retainage_released": "0"},
        {"sub_pay_app_id": "S3", "commitment_id": "C9", "project_id": "P1", "period_end": "2026-07-31",
         "gross_billed": "1.00"},
        {"sub_pay_app_id": "S4", "commitment_id": "C1", "project_id": "P1", "period_end": "2026-07-31",
         "gross_billed": "-1.00"}])
    reasons = {r.sub_pay_app_id: r.reject_reason for r in
               w.optional_classified("subcontract_pay_apps").frame.select("sub_pay_app_id", "reject_reason").collect()}
    assert reasons == {"S1": None, "S2": None, "S3": "orphan_commitment_fk", "S4": "negative_gross_billed"}
    pos = w.subcontract_position.collect()[0]
    assert float(pos.committed_value) == 1100.0 and float(pos.billed) == 800.0
    assert float(pos.unpaid) == 800 - 80 - 450 and float(pos.left_to_bill) == 300.0
    cvb = w.commitment_vs_budget.collect()[0]
    assert float(cvb.uncommitted_budget) == -100.0
    assert float(w.retainage_payable.where("project_id = 'P1'").collect()[0].retainage_payable_to_subs) == 80.0
    open_items = w.ap_subcontract_open_items.collect()
    assert [(r.reference_id, float(r.amount_open), r.is_held) for r in open_items] == [("S2", 270.0, True)]


def test_watch_items_and_exceptions_include_optional_exports(spark):
    from jobledger.plans import quality

    w = _warehouse(spark)
    w.raw["inventory_items"] = _raw(spark, "inventory_items", [
        {"item_id": "I1", "item_name": "Rebar", "on_hand_qty": "10", "reorder_point": "20", "reorder_qty": "50",
         "unit_cost": "2.00", "avg_daily_usage": "2", "lead_time_days": "7"}])
    items = w.watch_items.where("item_type = 'Inventory below reorder point'").collect()
    assert [(r.subject, float(r.amount)) for r in items] == [("Rebar", 100.0)]
    checks = {r.check_id: r.violations for r in quality.business_exceptions(w).collect()}
    assert checks["BIZ-006"] == 1 and checks["BIZ-005"] == 1
