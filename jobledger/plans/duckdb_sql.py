"""Reference SQL for DuckDB, written independently of the Spark plans.

Each statement restates one query from its definition, over views named after
the raw exports (cost_codes, employees, projects, ...). Tests run the
statement in DuckDB and compare its rows with the Spark query's. PRELUDE holds
the shared staging, dimension and fact steps as CTEs; DuckDB evaluates only
those a statement reads.
"""

from __future__ import annotations

AS_OF = "DATE '2026-09-30'"
CAL = "DATE '2022-01-01' AND DATE '2028-12-31'"
NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"


def _pd(x: str) -> str:
    t = f"trim({x})"
    return (f"(CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
            f"THEN try_strptime({t}, '%Y-%m-%d')::DATE "
            f"WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"THEN try_strptime({t}, '%m/%d/%Y')::DATE END)")


def _pa(x: str) -> str:
    t = f"replace(replace(trim({x}), '$', ''), ',', '')"
    return f"(CASE WHEN regexp_full_match({t}, '{NUMBER}') THEN TRY_CAST({t} AS DECIMAL(18,2)) END)"


def _pdec(x: str, p: int, s: int) -> str:
    t = f"trim({x})"
    return f"(CASE WHEN regexp_full_match({t}, '{NUMBER}') THEN TRY_CAST({t} AS DECIMAL({p},{s})) END)"


def _pi(x: str) -> str:
    t = f"trim({x})"
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS INTEGER) END)"


def _nc(x: str) -> str:
    d = f"regexp_replace({x}, '[^0-9]', '', 'g')"
    return f"(CASE WHEN length({d}) = 5 THEN substr({d}, 1, 2) || '-' || substr({d}, 3, 3) END)"


def _mk(x: str) -> str:
    k = f"trim(regexp_replace(lower(replace({x}, '&', ' and ')), '[^a-z0-9]+', ' ', 'g'))"
    return f"regexp_replace({k}, ' (inc|llc|co|company|corp)$', '')"


def _dk(x: str) -> str:
    return f"CAST(strftime({x}, '%Y%m%d') AS INTEGER)"


def _nf(cols: str) -> str:
    return ", ".join(f"{c.strip()} NULLS FIRST" for c in cols.split(","))


def _nl(cols: str) -> str:
    return ", ".join(f"{c.strip()} NULLS LAST" for c in cols.split(","))


def _orphan(alias_col: str, table: str, col: str) -> str:
    return f"NOT EXISTS (SELECT 1 FROM {table} x WHERE x.{col} = {alias_col})"


PRELUDE = f"""
WITH
vm_names AS (
  SELECT trim(vendor_name) AS raw_name FROM actual_costs WHERE trim(vendor_name) <> ''
  UNION ALL SELECT trim(vendor_name) FROM purchase_orders WHERE trim(vendor_name) <> ''
  UNION ALL SELECT trim(vendor_name) FROM ap_invoices WHERE trim(vendor_name) <> ''),
vm_keyed AS (SELECT raw_name, count(*) AS raw_occurrences, {_mk('raw_name')} AS vendor_key
             FROM vm_names GROUP BY raw_name),
vm_std AS (SELECT vendor_key, first(raw_name ORDER BY raw_occurrences DESC, raw_name) AS vendor_std
           FROM vm_keyed GROUP BY vendor_key),
vendor_map AS (SELECT k.raw_name, k.vendor_key, k.raw_occurrences, s.vendor_std
               FROM vm_keyed k JOIN vm_std s USING (vendor_key)),
s_cost_codes AS (SELECT trim(cost_code) AS cost_code, trim(cost_code_name) AS cost_code_name,
                        trim(category) AS category, trim(division) AS division FROM cost_codes),
s_employees AS (SELECT trim(employee_id) AS employee_id, trim(full_name) AS full_name, trim(role) AS role,
                       trim(business_unit) AS business_unit,
                       CASE WHEN {_pi('is_field')} IS NOT NULL THEN {_pi('is_field')} = 1 END AS is_field,
                       {_pd('hire_date')} AS hire_date, {_pa('hourly_rate')} AS hourly_rate, trim(email) AS email
                FROM employees),
s_projects AS (SELECT trim(project_id) AS project_id, trim(project_name) AS project_name,
                      trim(business_unit) AS business_unit, trim(account_id) AS account_id,
                      trim(pm_employee_id) AS pm_employee_id, {_pd('start_date')} AS start_date,
                      {_pd('planned_end_date')} AS planned_end_date,
                      {_pa('original_contract_value')} AS original_contract_value, trim(status) AS status,
                      NULLIF(trim(opportunity_id), '') AS opportunity_id FROM projects),
s_budget_lines AS (SELECT trim(budget_line_id) AS budget_line_id, trim(project_id) AS project_id,
                          {_nc('cost_code')} AS cost_code, {_pa('original_budget')} AS original_budget,
                          {_pa('approved_co_budget')} AS approved_co_budget, {_pa('revised_budget')} AS revised_budget,
                          {_pa('estimate_to_complete')} AS estimate_to_complete,
                          {_pd('etc_updated_date')} AS etc_updated_date FROM budget_lines),
ac_t AS (SELECT trim(cost_id) AS cost_id, trim(project_id) AS project_id, NULLIF(trim(cost_code), '') AS code_raw,
                {_nc('cost_code')} AS cost_code, {_pd('period')} AS period, {_pa('amount')} AS amount,
                NULLIF(trim(vendor_name), '') AS vendor_raw, trim(source_system) AS source_system,
                trim(description) AS description FROM actual_costs),
ac_c AS (SELECT t.*, CASE WHEN code_raw IS NULL THEN 'missing_cost_code'
                          WHEN cost_code IS NULL THEN 'invalid_cost_code_format'
                          WHEN period IS NULL OR amount IS NULL THEN 'unparseable_period_or_amount'
                          WHEN {_orphan('t.project_id', 's_projects', 'project_id')} THEN 'orphan_project_fk'
                          WHEN {_orphan('t.cost_code', 's_cost_codes', 'cost_code')} THEN 'orphan_cost_code_fk'
                          WHEN period > {AS_OF} THEN 'future_period'
                          WHEN amount < 0 AND NOT (description ILIKE '%credit memo%')
                               THEN 'negative_amount_without_credit_memo' END AS reject_reason FROM ac_t t),
s_actual_costs AS (SELECT c.cost_id, c.project_id, c.cost_code, c.period, c.amount,
                          COALESCE(v.vendor_std, c.vendor_raw) AS vendor_std, c.vendor_raw, c.source_system,
                          c.description, c.description ILIKE '%credit memo%' AS is_credit_memo
                   FROM ac_c c LEFT JOIN vendor_map v ON v.raw_name = c.vendor_raw WHERE c.reject_reason IS NULL),
co_t AS (SELECT trim(change_order_id) AS change_order_id, trim(project_id) AS project_id,
                {_pi('co_number')} AS co_number, trim(description) AS description, trim(reason) AS reason,
                {_pd('submitted_date')} AS submitted_date, {_pd('decision_date')} AS decision_date,
                upper(substr(trim(status), 1, 1)) || lower(substr(trim(status), 2)) AS status,
                {_pa('amount')} AS amount, {_pa('estimated_cost')} AS estimated_cost FROM change_orders),
co_c AS (SELECT t.*, CASE WHEN {_orphan('t.project_id', 's_projects', 'project_id')} THEN 'orphan_project_fk'
                          WHEN amount IS NULL OR submitted_date IS NULL THEN 'unparseable_value' END AS reject_reason
         FROM co_t t),
s_change_orders AS (SELECT change_order_id, project_id, co_number, description, reason, submitted_date,
                           decision_date, status, amount, estimated_cost FROM co_c WHERE reject_reason IS NULL),
bi_t AS (SELECT trim(billing_id) AS billing_id, trim(project_id) AS project_id, {_pi('pay_app_no')} AS pay_app_no,
                {_pd('period_end')} AS period_end, trim(invoice_no) AS invoice_no,
                {_pa('gross_billed')} AS gross_billed, {_pa('retainage_held')} AS retainage_held,
                trim(status) AS status, {_pd('submitted_date')} AS submitted_date, {_pd('due_date')} AS due_date,
                {_pd('paid_date')} AS paid_date FROM billings),
bi_r AS (SELECT t.*, CASE WHEN {_orphan('t.project_id', 's_projects', 'project_id')} THEN 'orphan_project_fk'
                          WHEN gross_billed IS NULL OR period_end IS NULL THEN 'unparseable_value'
                          WHEN gross_billed < 0 AND lower(status) <> 'credit'
                               THEN 'negative_amount_without_credit_memo' END AS reason1 FROM bi_t t),
bi_c AS (SELECT *, COALESCE(reason1, CASE WHEN row_number() OVER (
                 PARTITION BY project_id, invoice_no, reason1 IS NULL
                 ORDER BY {_nf('billing_id, pay_app_no, period_end, gross_billed, retainage_held, status, submitted_date, due_date, paid_date')}) > 1
                 THEN 'duplicate_invoice' END) AS reject_reason FROM bi_r),
s_billings AS (SELECT billing_id, project_id, pay_app_no, period_end, invoice_no, gross_billed, retainage_held,
                      status, submitted_date, due_date, paid_date FROM bi_c WHERE reject_reason IS NULL),
tc_t AS (SELECT trim(timecard_id) AS timecard_id, trim(employee_id) AS employee_id, trim(project_id) AS project_id,
                {_pd('week_ending')} AS week_ending, {_pdec('regular_hours', 6, 1)} AS regular_hours,
                {_pdec('overtime_hours', 6, 1)} AS overtime_hours FROM timecards),
tc_c AS (SELECT t.*, CASE WHEN {_orphan('t.employee_id', 's_employees', 'employee_id')} THEN 'orphan_employee_fk'
                          WHEN {_orphan('t.project_id', 's_projects', 'project_id')} THEN 'orphan_project_fk'
                          WHEN regular_hours IS NULL OR overtime_hours IS NULL
                               OR regular_hours NOT BETWEEN 0 AND 80 OR overtime_hours NOT BETWEEN 0 AND 40
                               THEN 'hours_out_of_range' END AS reject_reason FROM tc_t t),
s_timecards AS (SELECT timecard_id, employee_id, project_id, week_ending, regular_hours, overtime_hours
                FROM tc_c WHERE reject_reason IS NULL),
si_t AS (SELECT trim(incident_id) AS incident_id, trim(project_id) AS project_id,
                {_pd('incident_date')} AS incident_date, trim(incident_type) AS incident_type,
                trim(cause_category) AS cause_category, NULLIF(trim(employee_id), '') AS employee_id,
                upper(trim(recordable_flag)) AS recordable_flag, {_pi('days_away')} AS days_away,
                {_pi('severity')} AS severity, trim(description) AS description FROM safety_incidents),
si_c AS (SELECT t.*, CASE WHEN {_orphan('t.project_id', 's_projects', 'project_id')} THEN 'orphan_project_fk'
                          WHEN t.employee_id IS NOT NULL AND {_orphan('t.employee_id', 's_employees', 'employee_id')}
                               THEN 'orphan_employee_fk'
                          WHEN incident_date > {AS_OF} THEN 'future_incident_date' END AS reject_reason FROM si_t t),
s_safety_incidents AS (SELECT incident_id, project_id, incident_date, incident_type, cause_category, employee_id,
                              recordable_flag, days_away, severity, description FROM si_c WHERE reject_reason IS NULL),
po_t AS (SELECT trim(po_line_id) AS po_line_id, trim(po_number) AS po_number, trim(commitment_id) AS commitment_id,
                trim(project_id) AS project_id, {_nc('cost_code')} AS cost_code, trim(vendor_name) AS vendor_raw,
                trim(item_description) AS item_description, {_pdec('quantity', 18, 2)} AS quantity,
                trim(uom) AS uom, {_pa('unit_price')} AS unit_price, {_pa('ordered_amount')} AS ordered_amount,
                {_pd('order_date')} AS order_date, {_pd('promised_date')} AS promised_date,
                {_pd('ship_date')} AS ship_date, {_pd('received_date')} AS received_date, trim(status) AS status,
                trim(is_long_lead) = 'Y' AS is_long_lead FROM purchase_orders),
po_r AS (SELECT t.*, COALESCE(v.vendor_std, t.vendor_raw) AS vendor_std,
                CASE WHEN {_orphan('t.project_id', 's_projects', 'project_id')} THEN 'orphan_project_fk'
                     WHEN quantity IS NULL OR quantity <= 0 THEN 'invalid_quantity'
                     WHEN order_date IS NULL OR ordered_amount IS NULL THEN 'unparseable_value'
                     WHEN received_date < order_date THEN 'received_before_order' END AS reason1
         FROM po_t t LEFT JOIN vendor_map v ON v.raw_name = t.vendor_raw),
po_c AS (SELECT *, COALESCE(reason1, CASE WHEN row_number() OVER (
                 PARTITION BY po_line_id, reason1 IS NULL
                 ORDER BY {_nf('po_number, commitment_id, project_id, cost_code, vendor_std, vendor_raw, item_description, quantity, uom, unit_price, ordered_amount, order_date, promised_date, ship_date, received_date, status, is_long_lead')}) > 1
                 THEN 'duplicate_po_line' END) AS reject_reason FROM po_r),
s_purchase_orders AS (SELECT po_line_id, po_number, commitment_id, project_id, cost_code, vendor_std, vendor_raw,
                             item_description, quantity, uom, unit_price, ordered_amount, order_date, promised_date,
                             ship_date, received_date, status, is_long_lead FROM po_c WHERE reject_reason IS NULL),
rc_t AS (SELECT trim(receipt_id) AS receipt_id, trim(po_line_id) AS po_line_id, {_pd('receipt_date')} AS receipt_date,
                {_pdec('received_qty', 18, 2)} AS received_qty, {_pa('received_amount')} AS received_amount,
                trim("condition") AS "condition" FROM po_receipts),
rc_r AS (SELECT t.*, CASE WHEN {_orphan('t.po_line_id', 's_purchase_orders', 'po_line_id')} THEN 'orphan_po_fk'
                          WHEN received_qty IS NULL OR received_qty <= 0 THEN 'invalid_quantity' END AS reason1
         FROM rc_t t),
rc_c AS (SELECT *, COALESCE(reason1, CASE WHEN row_number() OVER (
                 PARTITION BY receipt_id, reason1 IS NULL
                 ORDER BY {_nf('po_line_id, receipt_date, received_qty, received_amount, "condition"')}) > 1
                 THEN 'duplicate_receipt' END) AS reject_reason FROM rc_r),
s_po_receipts AS (SELECT receipt_id, po_line_id, receipt_date, received_qty, received_amount, "condition"
                  FROM rc_c WHERE reject_reason IS NULL),
ap_t AS (SELECT trim(invoice_id) AS invoice_id, trim(invoice_no) AS invoice_no, trim(po_line_id) AS po_line_id,
                trim(project_id) AS project_id, {_nc('cost_code')} AS cost_code, trim(vendor_name) AS vendor_raw,
                {_pd('invoice_date')} AS invoice_date, {_pd('due_date')} AS due_date, {_pa('amount')} AS amount,
                {_pd('paid_date')} AS paid_date, trim(status) AS status FROM ap_invoices),
ap_r AS (SELECT t.*, COALESCE(v.vendor_std, t.vendor_raw) AS vendor_std,
                CASE WHEN {_orphan('t.po_line_id', 's_purchase_orders', 'po_line_id')} THEN 'orphan_po_fk'
                     WHEN amount IS NULL OR invoice_date IS NULL THEN 'unparseable_value'
                     WHEN invoice_date > {AS_OF} THEN 'future_invoice_date' END AS reason1
         FROM ap_t t LEFT JOIN vendor_map v ON v.raw_name = t.vendor_raw),
ap_c AS (SELECT *, COALESCE(reason1, CASE WHEN row_number() OVER (
                 PARTITION BY vendor_std, invoice_no, reason1 IS NULL
                 ORDER BY {_nf('invoice_id, po_line_id, project_id, cost_code, invoice_date, due_date, amount, paid_date, status')}) > 1
                 THEN 'duplicate_vendor_invoice' END) AS reject_reason FROM ap_r),
s_ap_invoices AS (SELECT invoice_id, invoice_no, po_line_id, project_id, cost_code, vendor_std, invoice_date,
                         due_date, amount, paid_date, status FROM ap_c WHERE reject_reason IS NULL),
d_employee AS (SELECT row_number() OVER (ORDER BY {_nl('employee_id, full_name, role, business_unit, is_field, hire_date')})
                      AS employee_key, employee_id, full_name, role, business_unit, is_field, hire_date
               FROM s_employees),
emp_key AS (SELECT employee_id, min(employee_key) AS employee_key FROM d_employee GROUP BY employee_id),
d_cost_code AS (SELECT row_number() OVER (ORDER BY {_nl('cost_code, cost_code_name, category, division')})
                       AS cost_code_key, cost_code, cost_code_name, category, division FROM s_cost_codes),
bid AS (SELECT project_id, sum(original_budget) AS original_budget_cost FROM s_budget_lines GROUP BY project_id),
dp0 AS (SELECT p.project_id, p.project_name, p.business_unit, e.employee_key AS pm_employee_key, p.start_date,
               p.planned_end_date, p.status, p.original_contract_value, b.original_budget_cost,
               CASE WHEN p.original_contract_value <> 0 THEN
                    round((p.original_contract_value - b.original_budget_cost) / p.original_contract_value, 4)
               END::DOUBLE AS original_margin_pct, p.opportunity_id
        FROM s_projects p LEFT JOIN bid b ON b.project_id = p.project_id
        LEFT JOIN emp_key e ON e.employee_id = p.pm_employee_id),
d_project AS (SELECT row_number() OVER (ORDER BY {_nl('project_id, project_name, business_unit, pm_employee_key, start_date, planned_end_date, status, original_contract_value, original_budget_cost, original_margin_pct, opportunity_id')})
                     AS project_key, * FROM dp0),
d_vendor AS (SELECT row_number() OVER (ORDER BY vendor_name) AS vendor_key, vendor_name FROM (
               SELECT vendor_std AS vendor_name FROM s_purchase_orders WHERE vendor_std IS NOT NULL
               UNION SELECT vendor_std FROM s_ap_invoices WHERE vendor_std IS NOT NULL)),
f_cost AS (SELECT p.project_key, c.cost_code_key, {_dk('a.period')} AS date_key, a.cost_id, a.amount AS actual_cost,
                  a.vendor_std, a.source_system, a.is_credit_memo
           FROM s_actual_costs a JOIN d_project p ON p.project_id = a.project_id
           JOIN d_cost_code c ON c.cost_code = a.cost_code WHERE a.period BETWEEN {CAL}),
f_budget AS (SELECT p.project_key, c.cost_code_key, b.budget_line_id, b.original_budget, b.approved_co_budget,
                    b.revised_budget, b.estimate_to_complete
             FROM s_budget_lines b JOIN d_project p ON p.project_id = b.project_id
             JOIN d_cost_code c ON c.cost_code = b.cost_code),
f_billing AS (SELECT p.project_key, {_dk('b.period_end')} AS date_key, b.billing_id, b.invoice_no, b.pay_app_no,
                     b.gross_billed, b.retainage_held, b.gross_billed - b.retainage_held AS net_billed, b.status,
                     b.submitted_date, b.due_date, b.paid_date
              FROM s_billings b JOIN d_project p ON p.project_id = b.project_id WHERE b.period_end BETWEEN {CAL}),
f_change_order AS (SELECT p.project_key, {_dk('c.submitted_date')} AS submitted_date_key,
                          CASE WHEN c.decision_date BETWEEN {CAL} THEN {_dk('c.decision_date')} END AS decision_date_key,
                          c.change_order_id, c.co_number, c.status, c.amount, c.estimated_cost, c.reason, c.description,
                          CASE WHEN c.status = 'Pending' THEN date_diff('day', c.submitted_date, {AS_OF}) END::INTEGER AS age_days,
                          CASE WHEN c.decision_date IS NOT NULL THEN date_diff('day', c.submitted_date, c.decision_date) END::INTEGER AS cycle_days
                   FROM s_change_orders c JOIN d_project p ON p.project_id = c.project_id
                   WHERE c.submitted_date BETWEEN {CAL}),
f_safety AS (SELECT p.project_key, {_dk('s.incident_date')} AS date_key, e.employee_key, s.incident_id,
                    s.incident_type, s.cause_category, s.severity, s.recordable_flag, s.days_away, s.description
             FROM s_safety_incidents s JOIN d_project p ON p.project_id = s.project_id
             LEFT JOIN emp_key e ON e.employee_id = s.employee_id WHERE s.incident_date BETWEEN {CAL}),
f_hours AS (SELECT p.project_key, {_dk('t.week_ending')} AS date_key,
                   sum(t.regular_hours + t.overtime_hours) AS hours, count(DISTINCT t.employee_id) AS worker_count
            FROM s_timecards t JOIN d_project p ON p.project_id = t.project_id
            WHERE t.week_ending BETWEEN {CAL} GROUP BY 1, 2),
f_purchase_order AS (SELECT p.project_key, c.cost_code_key, v.vendor_key, o.po_line_id, o.po_number, o.commitment_id,
                            o.item_description, o.uom, o.quantity, o.unit_price, o.ordered_amount, o.order_date,
                            o.promised_date, o.ship_date, o.received_date, o.status, o.is_long_lead
                     FROM s_purchase_orders o JOIN d_project p ON p.project_id = o.project_id
                     JOIN d_cost_code c ON c.cost_code = o.cost_code JOIN d_vendor v ON v.vendor_name = o.vendor_std),
f_receipt AS (SELECT receipt_id, po_line_id, {_dk('receipt_date')} AS receipt_date_key, received_qty, received_amount,
                     "condition" FROM s_po_receipts WHERE receipt_date BETWEEN {CAL}),
f_ap_invoice AS (SELECT p.project_key, v.vendor_key, a.invoice_id, a.invoice_no, a.po_line_id, a.invoice_date,
                        a.due_date, a.paid_date, a.amount, a.status
                 FROM s_ap_invoices a JOIN d_project p ON p.project_id = a.project_id
                 JOIN d_vendor v ON v.vendor_name = a.vendor_std),
m_progress AS (
  SELECT p.project_id, p.project_name, p.business_unit, p.status, b.obc AS original_budget_cost,
         b.aco AS approved_co_budget, b.rbc AS revised_budget_cost, COALESCE(a.act, 0) AS actual_cost_to_date,
         b.ctc AS cost_to_complete, COALESCE(a.act, 0) + b.ctc AS estimated_cost_at_completion,
         CASE WHEN COALESCE(a.act, 0) + b.ctc > 0
              THEN least(1.0, COALESCE(a.act, 0)::DOUBLE / (COALESCE(a.act, 0) + b.ctc)::DOUBLE) END AS pct_complete
  FROM d_project p
  JOIN (SELECT project_key, sum(original_budget) AS obc, sum(approved_co_budget) AS aco, sum(revised_budget) AS rbc,
               sum(estimate_to_complete) AS ctc FROM f_budget GROUP BY 1) b ON b.project_key = p.project_key
  LEFT JOIN (SELECT project_key, sum(actual_cost) AS act FROM f_cost GROUP BY 1) a ON a.project_key = p.project_key),
mg0 AS (SELECT m.project_id, m.status, p.original_contract_value, COALESCE(co.rev, 0) AS approved_co_revenue,
               p.original_contract_value + COALESCE(co.rev, 0) AS revised_contract_value,
               m.estimated_cost_at_completion, p.original_margin_pct AS bid_margin_pct, p.project_key
        FROM m_progress m JOIN d_project p ON p.project_id = m.project_id
        LEFT JOIN (SELECT project_key, sum(amount) AS rev FROM f_change_order WHERE status = 'Approved'
                   GROUP BY 1) co ON co.project_key = p.project_key),
mg1 AS (SELECT *, revised_contract_value - estimated_cost_at_completion AS projected_profit,
               CASE WHEN revised_contract_value <> 0 THEN (revised_contract_value - estimated_cost_at_completion)::DOUBLE
                    / revised_contract_value::DOUBLE END AS projected_margin_pct FROM mg0),
mg2 AS (SELECT *, round((bid_margin_pct - projected_margin_pct) * 100, 2) AS margin_fade_pts,
               (bid_margin_pct - projected_margin_pct) * revised_contract_value::DOUBLE AS margin_fade_dollars FROM mg1),
m_margin AS (
  SELECT project_id, status, original_contract_value, approved_co_revenue, revised_contract_value,
         estimated_cost_at_completion, bid_margin_pct, projected_profit, projected_margin_pct, margin_fade_pts,
         margin_fade_dollars,
         CASE WHEN status = 'Active' AND margin_fade_dollars > 0 THEN margin_fade_dollars / sum(
              CASE WHEN status = 'Active' AND margin_fade_dollars > 0 THEN margin_fade_dollars END) OVER () END
              AS share_of_fade,
         CASE WHEN status = 'Active' THEN rank() OVER (PARTITION BY status = 'Active'
              ORDER BY margin_fade_dollars DESC NULLS LAST) END::INTEGER AS fade_rank
  FROM mg2),
m_wip AS (
  SELECT g.project_id, g.status, g.revised_contract_value, m.pct_complete,
         m.pct_complete * g.revised_contract_value::DOUBLE AS earned_revenue,
         COALESCE(b.billed, 0) AS billed_to_date, COALESCE(b.held, 0) AS retainage_held
  FROM m_margin g JOIN m_progress m ON m.project_id = g.project_id
  JOIN d_project p ON p.project_id = g.project_id
  LEFT JOIN (SELECT project_key, sum(gross_billed) AS billed, sum(retainage_held) AS held FROM f_billing GROUP BY 1) b
       ON b.project_key = p.project_key),
m_po AS (
  SELECT o.po_line_id, p.project_id, v.vendor_name, c.cost_code, o.po_number, o.item_description, o.is_long_lead,
         o.status, o.ordered_amount, o.quantity, o.order_date, o.promised_date, o.ship_date, o.received_date,
         COALESCE(r.n, 0) AS receipt_count, COALESCE(r.qty, 0) AS received_qty, COALESCE(r.amt, 0) AS received_amount,
         r.last_date AS last_receipt_date, COALESCE(i.n, 0) AS invoice_count, COALESCE(i.amt, 0) AS invoiced_amount,
         COALESCE(i.hold, 0) AS on_hold_amount
  FROM f_purchase_order o JOIN d_project p ON p.project_key = o.project_key
  JOIN d_vendor v ON v.vendor_key = o.vendor_key JOIN d_cost_code c ON c.cost_code_key = o.cost_code_key
  LEFT JOIN (SELECT po_line_id, count(*) AS n, sum(received_qty) AS qty, sum(received_amount) AS amt,
                    strptime(max(receipt_date_key)::VARCHAR, '%Y%m%d')::DATE AS last_date
             FROM f_receipt GROUP BY 1) r ON r.po_line_id = o.po_line_id
  LEFT JOIN (SELECT po_line_id, count(*) AS n, sum(amount) AS amt,
                    sum(CASE WHEN status = 'On Hold' THEN amount END) AS hold FROM f_ap_invoice GROUP BY 1) i
       ON i.po_line_id = o.po_line_id),
m_po_status AS (
  SELECT *, status IN ('Ordered', 'Shipped', 'Partially Received') AS is_open,
         CASE WHEN status = 'Received' THEN date_diff('day', promised_date, received_date) END::INTEGER AS days_late_delivered,
         status IN ('Ordered', 'Shipped', 'Partially Received') AND promised_date < {AS_OF} AS is_overdue_open,
         CASE WHEN status IN ('Ordered', 'Shipped', 'Partially Received') AND promised_date < {AS_OF}
              THEN date_diff('day', promised_date, {AS_OF}) END::INTEGER AS days_overdue,
         receipt_count > invoice_count AND receipt_count > 0 AND date_diff('day', last_receipt_date, {AS_OF}) > 30
              AS received_not_invoiced,
         invoice_count > 0 AND receipt_count = 0 AND status <> 'Cancelled' AS invoiced_not_received,
         CASE WHEN receipt_count > 0 AND invoice_count = receipt_count AND received_amount > 0
              THEN (invoiced_amount - received_amount)::DOUBLE / received_amount::DOUBLE END AS price_variance_pct
  FROM m_po),
m_ap_open AS (
  SELECT 'Vendor invoice' AS source, a.invoice_id AS reference_id, p.project_id, v.vendor_name, a.invoice_date,
         a.due_date, a.amount AS amount_open, a.status, a.status = 'On Hold' AS is_held,
         date_diff('day', a.due_date, {AS_OF})::INTEGER AS days_past_due
  FROM f_ap_invoice a JOIN d_project p ON p.project_key = a.project_key JOIN d_vendor v ON v.vendor_key = a.vendor_key
  WHERE a.paid_date IS NULL AND a.invoice_date <= {AS_OF}),
m_ar_open AS (
  SELECT p.project_id, b.billing_id, b.invoice_no, b.pay_app_no, b.submitted_date, b.due_date,
         b.gross_billed - b.retainage_held AS amount_open, b.retainage_held, b.status,
         date_diff('day', b.due_date, {AS_OF})::INTEGER AS days_past_due
  FROM f_billing b JOIN d_project p ON p.project_key = b.project_key
  WHERE b.paid_date IS NULL AND b.submitted_date <= {AS_OF})
"""

BUCKET = """CASE WHEN days_past_due <= 0 THEN '1 Current' WHEN days_past_due <= 30 THEN '2 1-30'
     WHEN days_past_due <= 60 THEN '3 31-60' WHEN days_past_due <= 90 THEN '4 61-90' ELSE '5 90+' END"""


def _q(body: str) -> str:
    return PRELUDE + body


DATE_INPUTS = [("employees", "hire_date"), ("projects", "start_date"), ("projects", "planned_end_date"),
               ("budget_lines", "etc_updated_date"), ("actual_costs", "period"),
               ("change_orders", "submitted_date"), ("change_orders", "decision_date"), ("billings", "period_end"),
               ("billings", "submitted_date"), ("billings", "due_date"), ("billings", "paid_date"),
               ("timecards", "week_ending"), ("safety_incidents", "incident_date"),
               ("purchase_orders", "order_date"), ("purchase_orders", "promised_date"),
               ("purchase_orders", "ship_date"), ("purchase_orders", "received_date"),
               ("po_receipts", "receipt_date"), ("ap_invoices", "invoice_date"), ("ap_invoices", "due_date"),
               ("ap_invoices", "paid_date")]
MONEY_INPUTS = [("employees", "hourly_rate"), ("projects", "original_contract_value"),
                ("budget_lines", "original_budget"), ("budget_lines", "approved_co_budget"),
                ("budget_lines", "revised_budget"), ("budget_lines", "estimate_to_complete"),
                ("actual_costs", "amount"), ("change_orders", "amount"), ("change_orders", "estimated_cost"),
                ("billings", "gross_billed"), ("billings", "retainage_held"), ("purchase_orders", "unit_price"),
                ("purchase_orders", "ordered_amount"), ("po_receipts", "received_amount"), ("ap_invoices", "amount")]
CODE_INPUTS = [("budget_lines", "cost_code"), ("actual_costs", "cost_code"), ("purchase_orders", "cost_code"),
               ("ap_invoices", "cost_code")]


def _values(inputs) -> str:
    return " UNION ".join(f"SELECT {c} AS raw_text FROM {t} WHERE {c} IS NOT NULL" for t, c in inputs)


CLEAN_DATES_SQL = f"SELECT raw_text, {_pd('raw_text')} AS parsed_date FROM ({_values(DATE_INPUTS)})"
CLEAN_AMOUNTS_SQL = f"SELECT raw_text, {_pa('raw_text')} AS parsed_amount FROM ({_values(MONEY_INPUTS)})"
CLEAN_CODES_SQL = f"SELECT raw_text, {_nc('raw_text')} AS norm_code FROM ({_values(CODE_INPUTS)})"
VENDOR_MATCH_KEY_SQL = _q("SELECT DISTINCT raw_name AS vendor_name, " + _mk("raw_name") + " AS match_key FROM vm_names")
VENDOR_CANONICAL_MAP_SQL = _q("SELECT raw_name, vendor_key, raw_occurrences, vendor_std FROM vendor_map")

ORACLE_SQL: dict[str, str] = {
    "clean_dates": CLEAN_DATES_SQL,
    "clean_amounts": CLEAN_AMOUNTS_SQL,
    "clean_codes": CLEAN_CODES_SQL,
    "vendor_match_key": VENDOR_MATCH_KEY_SQL,
    "vendor_canonical_map": VENDOR_CANONICAL_MAP_SQL,
    "stage_employees": _q("SELECT * FROM s_employees"),
    "stage_projects": _q("SELECT * FROM s_projects"),
    "stage_budget_lines": _q("SELECT * FROM s_budget_lines"),
    "stage_actual_costs": _q("SELECT * FROM s_actual_costs"),
    "stage_change_orders": _q("SELECT * FROM s_change_orders"),
    "stage_billings": _q("SELECT * FROM s_billings"),
    "stage_timecards": _q("SELECT * FROM s_timecards"),
    "stage_safety_incidents": _q("SELECT * FROM s_safety_incidents"),
    "stage_purchase_orders": _q("SELECT * FROM s_purchase_orders"),
    "stage_po_receipts": _q("SELECT * FROM s_po_receipts"),
    "stage_ap_invoices": _q("SELECT * FROM s_ap_invoices"),
    "reject_summary": _q("""
SELECT source_table, reject_reason, count(*) AS rejected_rows FROM (
  SELECT 'actual_costs' AS source_table, reject_reason FROM ac_c UNION ALL
  SELECT 'change_orders', reject_reason FROM co_c UNION ALL SELECT 'billings', reject_reason FROM bi_c UNION ALL
  SELECT 'timecards', reject_reason FROM tc_c UNION ALL SELECT 'safety_incidents', reject_reason FROM si_c UNION ALL
  SELECT 'purchase_orders', reject_reason FROM po_c UNION ALL SELECT 'po_receipts', reject_reason FROM rc_c UNION ALL
  SELECT 'ap_invoices', reject_reason FROM ap_c) WHERE reject_reason IS NOT NULL
GROUP BY 1, 2 ORDER BY rejected_rows DESC, source_table, reject_reason"""),
    "dim_employee": _q("SELECT * FROM d_employee"),
    "dim_project": _q("SELECT * FROM d_project"),
    "fact_cost": _q("SELECT * FROM f_cost"),
    "fact_budget": _q("SELECT * FROM f_budget"),
    "fact_billing": _q("SELECT * FROM f_billing"),
    "fact_change_order": _q("SELECT * FROM f_change_order"),
    "fact_safety": _q("SELECT * FROM f_safety"),
    "fact_hours": _q("SELECT * FROM f_hours"),
    "fact_purchase_order": _q("SELECT * FROM f_purchase_order"),
    "fact_receipt": _q("SELECT * FROM f_receipt"),
    "fact_ap_invoice": _q("SELECT * FROM f_ap_invoice"),
    "project_cost_progress": _q("SELECT * FROM m_progress"),
    "project_margin": _q("SELECT * FROM m_margin"),
    "project_wip": _q("""
SELECT *, billed_to_date::DOUBLE - earned_revenue AS over_under_billing,
       CASE WHEN revised_contract_value <> 0 THEN (billed_to_date::DOUBLE - earned_revenue)
            / revised_contract_value::DOUBLE END AS over_under_pct_of_contract,
       CASE WHEN status IS NULL OR status <> 'Active' THEN 'Closed'
            WHEN (billed_to_date::DOUBLE - earned_revenue) / NULLIF(revised_contract_value::DOUBLE, 0) > 0.02 THEN 'Over-billed'
            WHEN (billed_to_date::DOUBLE - earned_revenue) / NULLIF(revised_contract_value::DOUBLE, 0) < -0.02 THEN 'Under-billed'
            ELSE 'Balanced' END AS billing_position
FROM m_wip"""),
    "backlog_active_jobs": _q("""
SELECT 'Active project' AS backlog_source, w.project_id AS reference_id, p.project_name AS reference_name,
       p.business_unit, CASE WHEN w.earned_revenue IS NOT NULL
       THEN greatest(w.revised_contract_value::DOUBLE - w.earned_revenue, 0.0) END AS backlog_amount
FROM m_wip w JOIN d_project p ON p.project_id = w.project_id WHERE w.status = 'Active'"""),
    "change_order_exposure": _q("""
SELECT g.project_id, g.status, COALESCE(c.pn, 0) AS pending_co_count, COALESCE(c.prev, 0) AS pending_co_revenue,
       COALESCE(c.pcost, 0) AS pending_co_cost_at_risk, c.oldest::INTEGER AS oldest_pending_age_days,
       round(c.avg_age, 0)::DOUBLE AS avg_pending_age_days,
       CASE WHEN g.revised_contract_value <> 0 THEN COALESCE(c.prev, 0)::DOUBLE / g.revised_contract_value::DOUBLE END
            AS pending_pct_of_contract,
       COALESCE(c.an, 0) AS approved_co_count, COALESCE(c.arev, 0) AS approved_co_revenue,
       COALESCE(c.rn, 0) AS rejected_co_count, round(c.cyc, 1)::DOUBLE AS avg_approval_cycle_days
FROM m_margin g JOIN d_project p ON p.project_id = g.project_id
LEFT JOIN (SELECT project_key, count(*) FILTER (WHERE status = 'Pending') AS pn,
                  sum(amount) FILTER (WHERE status = 'Pending') AS prev,
                  sum(estimated_cost) FILTER (WHERE status = 'Pending') AS pcost,
                  max(age_days) FILTER (WHERE status = 'Pending') AS oldest,
                  avg(age_days) FILTER (WHERE status = 'Pending') AS avg_age,
                  count(*) FILTER (WHERE status = 'Approved') AS an,
                  sum(amount) FILTER (WHERE status = 'Approved') AS arev,
                  count(*) FILTER (WHERE status = 'Rejected') AS rn, avg(cycle_days) AS cyc
           FROM f_change_order GROUP BY 1) c ON c.project_key = p.project_key"""),
    "project_cost_by_code": _q("""
SELECT b.budget_line_id, p.project_id, c.cost_code, c.cost_code_name, c.category, b.original_budget, b.revised_budget,
       COALESCE(a.act, 0) AS actual_cost, b.estimate_to_complete,
       COALESCE(a.act, 0) + b.estimate_to_complete AS estimated_cost_at_completion,
       COALESCE(a.act, 0) + b.estimate_to_complete - b.revised_budget AS forecast_variance
FROM f_budget b JOIN d_project p ON p.project_key = b.project_key JOIN d_cost_code c ON c.cost_code_key = b.cost_code_key
LEFT JOIN (SELECT project_key, cost_code_key, sum(actual_cost) AS act FROM f_cost GROUP BY 1, 2) a
     ON a.project_key = b.project_key AND a.cost_code_key = b.cost_code_key"""),
    "po_line_status": _q("SELECT * FROM m_po_status"),
    "vendor_scorecard": _q("""
SELECT vendor_name, count(*) FILTER (WHERE status <> 'Cancelled') AS po_lines,
       COALESCE(sum(ordered_amount) FILTER (WHERE status <> 'Cancelled'), 0) AS ordered_amount,
       count(*) FILTER (WHERE status = 'Received') AS delivered_lines,
       count(*) FILTER (WHERE status = 'Received' AND days_late_delivered <= 0)::DOUBLE
           / NULLIF(count(*) FILTER (WHERE status = 'Received'), 0) AS on_time_rate,
       round(avg(days_late_delivered) FILTER (WHERE status = 'Received'), 1) AS avg_days_late,
       count(*) FILTER (WHERE is_overdue_open) AS overdue_open_lines,
       COALESCE(sum(ordered_amount) FILTER (WHERE is_overdue_open), 0) AS overdue_open_amount,
       avg(price_variance_pct) AS avg_price_variance_pct, sum(on_hold_amount) AS on_hold_amount
FROM m_po_status GROUP BY vendor_name"""),
    "long_lead_watch": _q(f"""
SELECT project_id, po_line_id, po_number, vendor_name, item_description, ordered_amount, status, order_date,
       promised_date, ship_date, days_overdue,
       CASE WHEN is_overdue_open THEN 'Overdue' WHEN promised_date <= {AS_OF} + INTERVAL 30 DAY
            THEN 'Due within 30 days' ELSE 'On order' END AS risk
FROM m_po_status WHERE is_long_lead AND is_open"""),
    "three_way_match_exceptions": _q(f"""
SELECT 'Received, not invoiced' AS exception_type, project_id, vendor_name, po_line_id, item_description,
       greatest(received_amount - invoiced_amount, 0) AS exception_amount,
       date_diff('day', last_receipt_date, {AS_OF})::INTEGER AS age_days
FROM m_po_status WHERE received_not_invoiced
UNION ALL SELECT 'Invoiced, not received', project_id, vendor_name, po_line_id, item_description, invoiced_amount, NULL
FROM m_po_status WHERE invoiced_not_received
UNION ALL SELECT 'Invoice above received value (>5%)', project_id, vendor_name, po_line_id, item_description,
       invoiced_amount - received_amount, NULL FROM m_po_status WHERE price_variance_pct > 0.05"""),
    "ap_open_items": _q(f"SELECT *, {BUCKET} AS aging_bucket FROM m_ap_open"),
    "ar_open_items": _q(f"SELECT *, {BUCKET} AS aging_bucket FROM m_ar_open"),
    "aging_summary": _q(f"""
SELECT ledger, aging_bucket, count(*) AS items, sum(amount_open) AS amount_open FROM (
  SELECT 'AP' AS ledger, {BUCKET} AS aging_bucket, amount_open FROM m_ap_open
  UNION ALL SELECT 'AR', {BUCKET}, amount_open FROM m_ar_open) GROUP BY 1, 2"""),
    "retainage_receivable": _q("""
SELECT p.project_id, p.status, COALESCE(b.held, 0) AS retainage_receivable_from_owner FROM d_project p
LEFT JOIN (SELECT project_key, sum(retainage_held) AS held FROM f_billing GROUP BY 1) b ON b.project_key = p.project_key"""),
    "safety_by_cause": _q("""
SELECT p.business_unit, p.project_id, s.cause_category, s.incident_type, count(*) AS incidents
FROM f_safety s JOIN d_project p ON p.project_key = s.project_key GROUP BY 1, 2, 3, 4"""),
    "safety_by_project": _q("""
, hrs AS (SELECT project_key, sum(hours) AS h_all,
                 sum(hours) FILTER (WHERE date_key > 20250930) AS h_12m FROM f_hours GROUP BY 1),
inc AS (SELECT project_key, count(*) AS i_all, count(*) FILTER (WHERE recordable_flag = 'Y') AS r_all,
               count(*) FILTER (WHERE date_key > 20250930) AS i_12m,
               count(*) FILTER (WHERE date_key > 20250930 AND recordable_flag = 'Y') AS r_12m
        FROM f_safety GROUP BY 1),
days AS (SELECT project_key, strptime(date_key::VARCHAR, '%Y%m%d')::DATE AS d FROM f_safety),
win AS (SELECT a.project_key, a.d, count(*) AS n FROM (SELECT DISTINCT project_key, d FROM days) a
        JOIN days b ON b.project_key = a.project_key AND b.d >= a.d AND b.d < a.d + INTERVAL 90 DAY GROUP BY 1, 2),
peak AS (SELECT project_key, max(n) AS peak, arg_min(d, (-n, d)) AS start FROM win GROUP BY 1)
SELECT p.project_id, p.business_unit, p.status, COALESCE(h.h_all, 0) AS hours_all, COALESCE(i.i_all, 0) AS incidents_all,
       COALESCE(i.r_all, 0) AS recordables_all,
       CASE WHEN COALESCE(h.h_all, 0) > 0 THEN COALESCE(i.r_all, 0) * 200000 / h.h_all::DOUBLE END AS trir_all,
       COALESCE(h.h_12m, 0) AS hours_12m, COALESCE(i.i_12m, 0) AS incidents_12m, COALESCE(i.r_12m, 0) AS recordables_12m,
       CASE WHEN COALESCE(h.h_12m, 0) > 0 THEN COALESCE(i.r_12m, 0) * 200000 / h.h_12m::DOUBLE END AS trir_12m,
       k.peak AS peak_incidents_in_window, k.start AS peak_window_start, COALESCE(k.peak, 0) >= 5 AS is_cluster
FROM d_project p LEFT JOIN hrs h ON h.project_key = p.project_key LEFT JOIN inc i ON i.project_key = p.project_key
LEFT JOIN peak k ON k.project_key = p.project_key"""),
}

_SPINE = """
, spine AS (
  SELECT g.project_id, g.project_key, g.status, g.revised_budget_cost, g.actual_cost_to_date, g.cost_to_complete,
         g.estimated_cost_at_completion, g.start_date, g.planned_end_date,
         (year(g.planned_end_date) * 12 + month(g.planned_end_date)) - (year(g.start_date) * 12 + month(g.start_date)) + 1 AS n,
         k.k AS month_number,
         last_day(date_trunc('month', g.start_date) + INTERVAL (k.k - 1) MONTH)::DATE AS month_end
  FROM (SELECT m.*, p.project_key, p.start_date, p.planned_end_date FROM m_progress m
        JOIN d_project p ON p.project_id = m.project_id
        WHERE p.start_date IS NOT NULL AND p.planned_end_date IS NOT NULL) g,
       LATERAL (SELECT range AS k FROM range(1, (year(g.planned_end_date) * 12 + month(g.planned_end_date))
                - (year(g.start_date) * 12 + month(g.start_date)) + 2)) k),
posted AS (SELECT project_key, strptime(date_key::VARCHAR, '%Y%m%d')::DATE AS d, sum(actual_cost) AS amt
           FROM f_cost GROUP BY 1, 2),
curve0 AS (
  SELECT s.*, sum(COALESCE(c.amt, 0)) OVER (PARTITION BY s.project_key ORDER BY s.month_end
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
         month_number::DOUBLE / n AS u,
         greatest(least((2026 * 12 + 9) - (year(start_date) * 12 + month(start_date)) + 1, n), 0)::DOUBLE / n AS u0
  FROM spine s LEFT JOIN posted c ON c.project_key = s.project_key AND c.d = s.month_end),
curve AS (
  SELECT project_id, month_end, month_number::INTEGER AS month_number,
         round(revised_budget_cost::DOUBLE * (3 * u * u - 2 * u * u * u), 2) AS budget_cum,
         CASE WHEN month_end <= DATE '2026-09-30' THEN round(cum, 2) END::DECIMAL(38,2) AS actual_cum,
         CASE WHEN month_end <= DATE '2026-09-30' THEN round(cum, 2)::DOUBLE
              WHEN status = 'Completed' THEN round(actual_cost_to_date::DOUBLE, 2)
              WHEN (3 * u0 * u0 - 2 * u0 * u0 * u0) <> 1 THEN round(actual_cost_to_date::DOUBLE
                   + cost_to_complete::DOUBLE * ((3 * u * u - 2 * u * u * u) - (3 * u0 * u0 - 2 * u0 * u0 * u0))
                   / (1 - (3 * u0 * u0 - 2 * u0 * u0 * u0)), 2) END AS forecast_cum,
         round(estimated_cost_at_completion, 2)::DECIMAL(38,2) AS eac
  FROM curve0)
"""

ORACLE_SQL.update({
    "dim_date": f"""
SELECT {_dk('d')} AS date_key, d AS date, year(d)::INTEGER AS year, quarter(d)::INTEGER AS quarter,
       month(d)::INTEGER AS month, strftime(d, '%B') AS month_name, strftime(d, '%Y-%m') AS year_month,
       (d + INTERVAL ((6 - dayofweek(d))) DAY)::DATE AS week_ending, d = last_day(d) AS is_month_end,
       d <= {AS_OF} AS is_past_as_of
FROM (SELECT range::DATE AS d FROM range(DATE '2022-01-01', DATE '2029-01-01', INTERVAL 1 DAY))""",
    "safety_detail": _q("""
SELECT p.project_id, s.incident_id, strptime(s.date_key::VARCHAR, '%Y%m%d')::DATE AS incident_date, s.incident_type,
       s.cause_category, s.severity, s.recordable_flag, s.days_away
FROM f_safety s JOIN d_project p ON p.project_key = s.project_key"""),
    "change_order_detail": _q("""
SELECT p.project_id, c.change_order_id, c.co_number, c.status, c.reason, c.description,
       strptime(c.submitted_date_key::VARCHAR, '%Y%m%d')::DATE AS submitted_date,
       strptime(c.decision_date_key::VARCHAR, '%Y%m%d')::DATE AS decision_date, c.amount, c.estimated_cost,
       c.age_days, c.cycle_days
FROM f_change_order c JOIN d_project p ON p.project_key = c.project_key"""),
    "project_procurement": _q("""
SELECT p.project_id, COALESCE(sum(s.ordered_amount) FILTER (WHERE s.status <> 'Cancelled'), 0) AS po_ordered_to_date,
       COALESCE(sum(s.received_amount), 0) AS po_received_value, COALESCE(sum(s.invoiced_amount), 0) AS po_invoiced_value,
       COALESCE(sum(s.ordered_amount) FILTER (WHERE s.is_open), 0) AS open_order_value,
       count(s.po_line_id) FILTER (WHERE s.is_open) AS open_lines,
       count(s.po_line_id) FILTER (WHERE s.is_overdue_open) AS overdue_open_lines,
       COALESCE(sum(s.ordered_amount) FILTER (WHERE s.is_overdue_open), 0) AS overdue_open_amount,
       count(s.po_line_id) FILTER (WHERE s.is_long_lead AND s.is_open) AS long_lead_open_lines,
       count(s.po_line_id) FILTER (WHERE s.status = 'Received' AND s.days_late_delivered <= 0)::DOUBLE
           / NULLIF(count(s.po_line_id) FILTER (WHERE s.status = 'Received'), 0) AS on_time_rate
FROM d_project p LEFT JOIN m_po_status s ON s.project_id = p.project_id GROUP BY p.project_id"""),
    "project_cost_curve": _q(_SPINE + "SELECT * FROM curve"),
    "project_schedule_variance": _q(_SPINE + """
, at_as_of AS (SELECT project_id, arg_max(budget_cum, month_end) AS bc FROM curve
               WHERE month_end <= DATE '2026-09-30' GROUP BY 1),
sv AS (SELECT m.project_id, m.status, CASE WHEN m.revised_budget_cost <> 0 THEN a.bc / m.revised_budget_cost::DOUBLE END
              AS planned_pct_complete, m.pct_complete FROM m_progress m LEFT JOIN at_as_of a ON a.project_id = m.project_id)
SELECT *, CASE WHEN planned_pct_complete IS NOT NULL AND pct_complete IS NOT NULL
          THEN round((pct_complete - least(planned_pct_complete, 1.0)) * 100, 1) END AS schedule_variance_pts FROM sv"""),
    "cost_restatement_history": _q("""
, history AS (SELECT s.project_id, s.period, last_day(a.extracted_at::DATE) AS extract_month, count(*) AS postings,
                     sum(s.amount)::DECIMAL(28,2) AS amount_added
              FROM s_actual_costs s JOIN actual_costs a ON trim(a.cost_id) = s.cost_id GROUP BY 1, 2, 3)
SELECT h.*, (SELECT sum(e.amount_added) FROM history e WHERE e.project_id = h.project_id AND e.period = h.period
             AND e.extract_month <= h.extract_month)::DECIMAL(38,2) AS amount_known FROM history h"""),
    "lookup_gaps": _q(f"""
, tried(fact_table, source_key, measure, day, needs_day, project_id, cost_code, vendor, line) AS (
  SELECT 'fact_cost', cost_id, amount, period, true, project_id, cost_code, NULL, NULL FROM s_actual_costs
  UNION ALL SELECT 'fact_budget', budget_line_id, revised_budget, NULL, false, project_id, cost_code, NULL, NULL FROM s_budget_lines
  UNION ALL SELECT 'fact_billing', billing_id, gross_billed, period_end, true, project_id, NULL, NULL, NULL FROM s_billings
  UNION ALL SELECT 'fact_change_order', change_order_id, amount, submitted_date, true, project_id, NULL, NULL, NULL FROM s_change_orders
  UNION ALL SELECT 'fact_safety', incident_id, NULL, incident_date, true, project_id, NULL, NULL, NULL FROM s_safety_incidents
  UNION ALL SELECT 'fact_hours', timecard_id, regular_hours + overtime_hours, week_ending, true, project_id, NULL, NULL, NULL FROM s_timecards
  UNION ALL SELECT 'fact_purchase_order', po_line_id, ordered_amount, NULL, false, project_id, cost_code, vendor_std, NULL FROM s_purchase_orders
  UNION ALL SELECT 'fact_receipt', receipt_id, received_amount, receipt_date, true, NULL, NULL, NULL, po_line_id FROM s_po_receipts
  UNION ALL SELECT 'fact_ap_invoice', invoice_id, amount, NULL, false, project_id, NULL, vendor_std, po_line_id FROM s_ap_invoices),
gaps AS (SELECT *, CASE
    WHEN needs_day AND COALESCE(day NOT BETWEEN {CAL}, true) THEN 'calendar'
    WHEN fact_table <> 'fact_receipt' AND NOT EXISTS (SELECT 1 FROM d_project p WHERE p.project_id = t.project_id) THEN 'project'
    WHEN fact_table IN ('fact_cost', 'fact_budget', 'fact_purchase_order')
         AND NOT EXISTS (SELECT 1 FROM d_cost_code c WHERE c.cost_code = t.cost_code) THEN 'cost code'
    WHEN fact_table IN ('fact_purchase_order', 'fact_ap_invoice')
         AND NOT EXISTS (SELECT 1 FROM d_vendor v WHERE v.vendor_name = t.vendor) THEN 'vendor'
    WHEN fact_table IN ('fact_receipt', 'fact_ap_invoice')
         AND NOT EXISTS (SELECT 1 FROM f_purchase_order o WHERE o.po_line_id = t.line) THEN 'purchase line' END AS lookup
  FROM tried t)
SELECT fact_table, source_key, lookup,
       CASE lookup WHEN 'calendar' THEN day::VARCHAR WHEN 'project' THEN project_id WHEN 'cost code' THEN cost_code
            WHEN 'vendor' THEN vendor ELSE line END AS "value",
       measure::DECIMAL(38,2) AS measure, lookup <> 'purchase line' AS dropped
FROM gaps WHERE lookup IS NOT NULL"""),
    "project_billing_curve": _q("""
, bspine AS (
  SELECT w.project_id, p.project_key, w.revised_contract_value, m.estimated_cost_at_completion,
         last_day(date_trunc('month', p.start_date) + INTERVAL (k.k) MONTH)::DATE AS month_end
  FROM m_wip w JOIN m_progress m ON m.project_id = w.project_id JOIN d_project p ON p.project_id = w.project_id,
       LATERAL (SELECT range AS k FROM range(0, (year(least(p.planned_end_date, DATE '2026-09-30')) * 12
                + month(least(p.planned_end_date, DATE '2026-09-30'))) - (year(p.start_date) * 12 + month(p.start_date)) + 1)) k
  WHERE p.start_date IS NOT NULL AND p.planned_end_date IS NOT NULL),
bcost AS (SELECT project_key, strptime(date_key::VARCHAR, '%Y%m%d')::DATE AS d, sum(actual_cost) AS amt FROM f_cost GROUP BY 1, 2),
bbill AS (SELECT project_key, strptime(date_key::VARCHAR, '%Y%m%d')::DATE AS d, sum(gross_billed) AS amt FROM f_billing GROUP BY 1, 2),
bc AS (SELECT s.*, sum(COALESCE(c.amt, 0)) OVER w AS cc, sum(COALESCE(b.amt, 0)) OVER w AS bcum
       FROM bspine s LEFT JOIN bcost c ON c.project_key = s.project_key AND c.d = s.month_end
       LEFT JOIN bbill b ON b.project_key = s.project_key AND b.d = s.month_end
       WINDOW w AS (PARTITION BY s.project_key ORDER BY s.month_end ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT project_id, month_end, round(cc, 2)::DECIMAL(38,2) AS cost_cum, round(bcum, 2)::DECIMAL(38,2) AS billed_cum,
       CASE WHEN estimated_cost_at_completion <> 0 THEN round(least(1.0, cc::DOUBLE / estimated_cost_at_completion::DOUBLE)
            * revised_contract_value::DOUBLE, 2) END AS earned_cum
FROM bc"""),
})


def _checks(parts: str) -> str:
    return _q(f"""
, parts(check_id, severity, violations) AS ({parts})
SELECT check_id, severity, sum(violations)::BIGINT AS violations,
       CASE WHEN sum(violations) = 0 THEN 'PASS' WHEN severity = 'critical' THEN 'FAIL'
            WHEN severity = 'warn' THEN 'WARN' ELSE 'INFO' END AS status
FROM parts GROUP BY check_id, severity""")


def _dup(cid: str, table: str, key: str) -> str:
    return f"SELECT '{cid}', 'critical', count(*) - count(DISTINCT {key}) FROM {table}"


def _cnt(cid: str, sev: str, table: str, cond: str) -> str:
    return f"SELECT '{cid}', '{sev}', count(*) FILTER (WHERE {cond}) FROM {table}"


def _miss(table: str, col: str, parent: str, pcol: str) -> str:
    return f"({col} IS NULL OR NOT EXISTS (SELECT 1 FROM {parent} x WHERE x.{pcol} = {table}.{col}))"


ORACLE_SQL.update({
    "check_unique_keys": _checks(" UNION ALL ".join([
        _dup("STG-001", "s_actual_costs", "cost_id"), _dup("STG-002", "s_billings", "billing_id"),
        _dup("STG-003", "s_billings", "(project_id, invoice_no)").replace(
            "count(DISTINCT (project_id, invoice_no))",
            "count(DISTINCT CASE WHEN project_id IS NOT NULL AND invoice_no IS NOT NULL THEN (project_id, invoice_no) END)"),
        _dup("STG-004", "s_change_orders", "change_order_id"), _dup("STG-005", "s_timecards", "timecard_id"),
        _dup("STG-006", "s_safety_incidents", "incident_id"), _dup("STG-009", "s_projects", "project_id"),
        _dup("STG-010", "s_employees", "employee_id"),
        _dup("STG-011", "s_budget_lines", "(project_id, cost_code)").replace(
            "count(DISTINCT (project_id, cost_code))",
            "count(DISTINCT CASE WHEN project_id IS NOT NULL AND cost_code IS NOT NULL THEN (project_id, cost_code) END)"),
        _dup("STG-012", "s_cost_codes", "cost_code")])),
    "check_required": _checks(" UNION ALL ".join([
        _cnt("STG-030", "critical", "s_actual_costs",
             "project_id IS NULL OR cost_code IS NULL OR period IS NULL OR amount IS NULL"),
        _cnt("STG-031", "critical", "s_billings",
             "project_id IS NULL OR invoice_no IS NULL OR period_end IS NULL OR gross_billed IS NULL"),
        _cnt("STG-032", "critical", "s_projects", "project_name IS NULL OR business_unit IS NULL OR start_date IS NULL "
             "OR planned_end_date IS NULL OR original_contract_value IS NULL OR status IS NULL"),
        _cnt("STG-033", "critical", "s_budget_lines",
             "original_budget IS NULL OR revised_budget IS NULL OR estimate_to_complete IS NULL"),
        _cnt("STG-034", "critical", "s_change_orders", "amount IS NULL OR submitted_date IS NULL OR status IS NULL"),
        _cnt("STG-036", "critical", "s_safety_incidents",
             "incident_date IS NULL OR incident_type IS NULL OR recordable_flag IS NULL"),
        _cnt("STG-036", "critical", "s_timecards", "week_ending IS NULL OR regular_hours IS NULL")])),
    "check_domain": _checks(" UNION ALL ".join([
        _cnt("STG-046", "critical", "s_projects", "business_unit NOT IN ('Building', 'Heavy Civil', 'Manufacturing') "
             "OR status NOT IN ('Active', 'Completed')"),
        _cnt("STG-046", "critical", "s_change_orders", "status NOT IN ('Approved', 'Pending', 'Rejected')"),
        _cnt("STG-046", "critical", "s_safety_incidents",
             "incident_type NOT IN ('Near Miss', 'First Aid', 'Recordable', 'Lost Time') OR recordable_flag NOT IN ('Y', 'N')")])),
    "check_consistency": _checks(" UNION ALL ".join([
        _cnt("STG-047", "critical", "s_change_orders", "decision_date < submitted_date OR (status = 'Pending' AND "
             "decision_date IS NOT NULL) OR (status <> 'Pending' AND decision_date IS NULL)"),
        _cnt("STG-048", "critical", "s_budget_lines", "abs(original_budget + approved_co_budget - revised_budget) > 0.01"),
        _cnt("STG-049", "critical", "s_projects", "planned_end_date <= start_date")])),
    "check_range": _checks(" UNION ALL ".join([
        _cnt("STG-040", "critical", "s_actual_costs", "amount < 0 AND NOT is_credit_memo"),
        _cnt("STG-041", "critical", "s_actual_costs", f"period > {AS_OF}"),
        "SELECT 'STG-042', 'warn', count(*) FILTER (WHERE a.period < last_day(p.start_date)) FROM s_actual_costs a "
        "LEFT JOIN (SELECT DISTINCT project_id, start_date FROM s_projects) p ON p.project_id = a.project_id",
        _cnt("STG-043", "critical", "s_billings", "gross_billed < 0 OR retainage_held < 0 OR retainage_held > gross_billed"),
        _cnt("STG-044", "critical", "s_timecards",
             "regular_hours NOT BETWEEN 0 AND 80 OR overtime_hours NOT BETWEEN 0 AND 40"),
        _cnt("STG-071", "critical", "s_purchase_orders", "quantity <= 0"),
        _cnt("STG-071", "critical", "s_po_receipts", "received_qty <= 0")])),
    "check_references": _checks(" UNION ALL ".join([
        _cnt("STG-020", "critical", "s_actual_costs", _miss("s_actual_costs", "project_id", "s_projects", "project_id")),
        _cnt("STG-021", "critical", "s_actual_costs", _miss("s_actual_costs", "cost_code", "s_cost_codes", "cost_code")),
        _cnt("STG-022", "critical", "s_billings", _miss("s_billings", "project_id", "s_projects", "project_id")),
        _cnt("STG-023", "critical", "s_change_orders", _miss("s_change_orders", "project_id", "s_projects", "project_id")),
        _cnt("STG-024", "critical", "s_timecards", _miss("s_timecards", "project_id", "s_projects", "project_id")),
        _cnt("STG-024", "critical", "s_timecards", _miss("s_timecards", "employee_id", "s_employees", "employee_id")),
        _cnt("STG-025", "critical", "s_safety_incidents",
             _miss("s_safety_incidents", "project_id", "s_projects", "project_id")),
        _cnt("STG-025", "critical", "s_safety_incidents", "employee_id IS NOT NULL AND "
             + _miss("s_safety_incidents", "employee_id", "s_employees", "employee_id")),
        _cnt("STG-027", "critical", "s_budget_lines", _miss("s_budget_lines", "project_id", "s_projects", "project_id")
             + " OR " + _miss("s_budget_lines", "cost_code", "s_cost_codes", "cost_code")),
        _cnt("STG-028", "critical", "s_projects", _miss("s_projects", "pm_employee_id", "s_employees", "employee_id"))])),
    "business_exceptions": _checks(" UNION ALL ".join([
        _cnt("BIZ-001", "info", "m_po_status", "is_overdue_open"),
        _cnt("BIZ-002", "info", "m_po_status", "received_not_invoiced"),
        _cnt("BIZ-003", "info", "m_po_status", "invoiced_not_received"),
        _cnt("BIZ-004", "info", "m_po_status", "price_variance_pct > 0.05"),
        _cnt("BIZ-007", "info", "m_ar_open", "days_past_due > 90")])),
    "raw_profile": _checks(" UNION ALL ".join([
        _cnt("RAW-002", "info", "actual_costs", "NULLIF(trim(cost_code), '') IS NULL"),
        _cnt("RAW-003", "info", "actual_costs",
             "NULLIF(trim(cost_code), '') IS NOT NULL AND NOT regexp_full_match(cost_code, '[0-9]{2}-[0-9]{3}')"),
        _cnt("RAW-004", "info", "actual_costs", "contains(amount, '$') OR contains(amount, ',')"),
        _cnt("RAW-005", "info", "actual_costs", "NOT regexp_full_match(period, '[0-9]{4}-[0-9]{2}-[0-9]{2}')"),
        _cnt("RAW-005", "info", "billings", "NOT regexp_full_match(period_end, '[0-9]{4}-[0-9]{2}-[0-9]{2}')"),
        "SELECT 'RAW-006', 'info', COALESCE(sum(raw_occurrences) FILTER (WHERE raw_name <> vendor_std), 0) FROM vendor_map",
        "SELECT 'RAW-007', 'info', count(*) - count(DISTINCT project_id || '|' || invoice_no) FROM billings",
        _cnt("RAW-008", "info", "actual_costs", f"{_pa('amount')} < 0"),
        _cnt("RAW-008", "info", "billings", f"{_pa('gross_billed')} < 0"),
        _cnt("RAW-009", "info", "actual_costs", "project_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM projects p WHERE p.project_id = trim(actual_costs.project_id))"),
        _cnt("RAW-009", "info", "change_orders", "project_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM projects p WHERE p.project_id = trim(change_orders.project_id))"),
        _cnt("RAW-009", "info", "safety_incidents",
             "project_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM projects p WHERE p.project_id = trim(safety_incidents.project_id))"),
        _cnt("RAW-009", "info", "timecards", "employee_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM employees e WHERE e.employee_id = trim(timecards.employee_id))"),
        _cnt("RAW-010", "info", "actual_costs", f"{_pd('period')} > {AS_OF}"),
        _cnt("RAW-011", "info", "timecards", "TRY_CAST(trim(regular_hours) AS DOUBLE) NOT BETWEEN 0 AND 80")])),
    "role_directory": _q("""
SELECT DISTINCT 'Project Manager' AS role, p.business_unit, e.full_name FROM d_project p
LEFT JOIN d_employee e ON e.employee_key = p.pm_employee_key
UNION SELECT 'Business Unit Lead', business_unit, full_name FROM d_employee WHERE role = 'Business Unit Lead'"""),
    "cost_freshness": _q(f"""
SELECT max_d AS last_period, date_diff('day', max_d, {AS_OF})::INTEGER AS days_since,
       CASE WHEN date_diff('day', max_d, {AS_OF}) <= 35 THEN 'PASS' ELSE 'WARN' END AS status
FROM (SELECT strptime(max(date_key)::VARCHAR, '%Y%m%d')::DATE AS max_d FROM f_cost)"""),
})
