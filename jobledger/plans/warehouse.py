"""The warehouse: raw exports in, staged tables, marts and metrics out.

A Warehouse wires the plan functions together over one set of raw exports and
one Params. Each layer is built lazily and memoised, so a metric that several
others read (cost progress, margin, PO line status) is one sub-plan, and a
caller can swap any layer for a persisted copy (see `override`).
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections import defaultdict
from collections.abc import Callable
from threading import RLock

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobledger.operators.quarantine import REASON
from jobledger.params import Params
from jobledger.plans import (access, alerts, cash, field, finance, gaps, hours, marts, plant, procurement, safety, sales,
                             staging, subcontracts, summary)
from jobledger.plans.staging import Classified
from jobledger.sources.files import stamps
from jobledger.sources.layers import LayerStore, source_name
from jobledger.sources.raw import OPTIONAL_COLUMNS, RAW_COLUMNS, read_raw_tables

# Exports that have reject rules, in staging order (parents before children).
REJECTING = ["actual_costs", "change_orders", "billings", "timecards", "safety_incidents",
             "purchase_orders", "po_receipts", "ap_invoices"]
# Exports that are staged row by row, without rejects.
PASS_THROUGH = ["cost_codes", "employees", "projects", "budget_lines"]
VENDOR_SOURCES = ["actual_costs", "purchase_orders", "ap_invoices"]


def _has_checkpoint_dir(spark: SparkSession) -> bool:
    try:
        return bool(spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir())
    except Exception:
        return False


def source_fingerprint(spark: SparkSession, path: str) -> tuple:
    """Names, sizes and modification times of the exports, so a changed export is noticed."""
    exports = [os.path.join(path, f"{table}.{ext}") for table in [*RAW_COLUMNS, *OPTIONAL_COLUMNS]
               for ext in ("parquet", "csv")]
    return tuple(stamp for export in exports for stamp in stamps(spark, export))


# Warehouses shared within one Spark application, by source folder and its fingerprint.
_SHARED: dict[tuple, "Warehouse"] = {}


class Warehouse:
    """Staged tables, marts and metrics over one set of raw exports.

    Layers that several others read (classified exports, the vendor map,
    dimensions, cost progress, PO line status) are materialised once:
    `materialize="write"` writes them as Parquet under the shared checkpoint
    folder and reads them back, cutting their lineage; "persist" keeps them in
    executor memory and disk; "none" leaves every plan lazy.
    """

    def __init__(self, spark: SparkSession, raw: dict[str, DataFrame], params: Params | None = None,
                 materialize: str | None = None, layer_root: str | None = None, exports: str | None = None):
        self.spark = spark
        # Names the exports in their present state, so that what is known of them can be found again.
        self.exports = exports or uuid.uuid4().hex
        self.raw = raw
        self.p = params or Params()
        self._memo: dict[str, object] = {}
        # Jobs that run at the same time may ask for the same layer; each is built once.
        self._locks: defaultdict[str, RLock] = defaultdict(RLock)
        if materialize is None:
            materialize = os.environ.get("JOBLEDGER_MATERIALIZE") or (
                "write" if (layer_root or _has_checkpoint_dir(spark)) else "persist")
        self.materialize = materialize
        self._layer_root = layer_root
        self._store: LayerStore | None = None
        # Set by jobs that write each layer themselves (and then override it), so
        # a layer is not written twice.
        self.defer_materialize = False

    @classmethod
    def from_path(cls, spark: SparkSession, path: str, params: Params | None = None,
                  materialize: str | None = None) -> "Warehouse":
        state = hashlib.sha256(repr(source_fingerprint(spark, path)).encode()).hexdigest()[:16]
        return cls(spark, read_raw_tables(spark, path), params, materialize, exports=state)

    @classmethod
    def shared(cls, spark: SparkSession, path: str) -> "Warehouse":
        """The application's warehouse over `path` with default parameters.

        Queries run in one application reuse its materialised layers; a change
        to any export's files gives a fresh warehouse.
        """
        key = (spark.sparkContext.applicationId, source_name(path), source_fingerprint(spark, path))
        w = _SHARED.get(key)
        if w is None or w.spark is not spark:
            w = cls.from_path(spark, path)
            _SHARED[key] = w
        return w

    @property
    def store(self) -> LayerStore:
        if self._store is None:
            self._store = LayerStore(self.spark, self._layer_root)
        return self._store

    def _materialize(self, name: str, value):
        def one(df: DataFrame) -> DataFrame:
            if self.defer_materialize:
                return df
            if self.materialize == "write":
                return self.store.write(df, "layers", name)
            if self.materialize == "persist":
                return df.persist(StorageLevel.MEMORY_AND_DISK)
            return df

        if isinstance(value, DataFrame):
            return one(value)
        if isinstance(value, Classified):
            return value.persisted(one(value.frame))
        return value

    def _get(self, name: str, build: Callable[[], object], shared: bool = False):
        with self._locks[name]:
            if name not in self._memo:
                value = build()
                if shared:
                    value = self._materialize(name, value)
                self._memo[name] = value
            return self._memo[name]

    def override(self, name: str, value: object) -> None:
        """Replace a memoised layer, for example with a persisted copy of it."""
        self._memo[name] = value

    # ------------------------------------------------------------ staging
    @property
    def vendor_map(self) -> DataFrame:
        return self._get("vendor_map", lambda: staging.vendor_canonical_map(
            [self.raw[t] for t in VENDOR_SOURCES]), shared=True)

    @property
    def vendor_match_keys(self) -> DataFrame:
        return self._get("vendor_match_keys", lambda: staging.vendor_match_keys(
            [self.raw[t] for t in VENDOR_SOURCES]))

    @property
    def stg_cost_codes(self) -> DataFrame:
        return self._get("stg_cost_codes", lambda: staging.stage_cost_codes(self.raw["cost_codes"]))

    @property
    def stg_employees(self) -> DataFrame:
        return self._get("stg_employees", lambda: staging.stage_employees(self.raw["employees"]))

    @property
    def stg_projects(self) -> DataFrame:
        return self._get("stg_projects", lambda: staging.stage_projects(self.raw["projects"]))

    @property
    def stg_budget_lines(self) -> DataFrame:
        return self._get("stg_budget_lines", lambda: staging.stage_budget_lines(self.raw["budget_lines"]))

    def classified(self, table: str) -> Classified:
        return self._get(f"cls_{table}", lambda: self._classify(table), shared=True)

    def _classify(self, table: str) -> Classified:
        r, p = self.raw[table], self.p
        if table == "actual_costs":
            return staging.stage_actual_costs(r, self.stg_projects, self.stg_cost_codes, self.vendor_map, p)
        if table == "change_orders":
            return staging.stage_change_orders(r, self.stg_projects)
        if table == "billings":
            return staging.stage_billings(r, self.stg_projects)
        if table == "timecards":
            return staging.stage_timecards(r, self.stg_employees, self.stg_projects)
        if table == "safety_incidents":
            return staging.stage_safety_incidents(r, self.stg_projects, self.stg_employees, p)
        if table == "purchase_orders":
            return staging.stage_purchase_orders(r, self.stg_projects, self.vendor_map)
        if table == "po_receipts":
            return staging.stage_po_receipts(r, self.staged("purchase_orders"))
        if table == "ap_invoices":
            return staging.stage_ap_invoices(r, self.staged("purchase_orders"), self.vendor_map, p)
        raise KeyError(table)

    def staged(self, table: str) -> DataFrame:
        """The staged table of any export."""
        simple = {"cost_codes": "stg_cost_codes", "employees": "stg_employees", "projects": "stg_projects",
                  "budget_lines": "stg_budget_lines"}
        if table in simple:
            return getattr(self, simple[table])
        return self._get(f"stg_{table}", lambda: self.classified(table).staged)

    @property
    def quarantine(self) -> DataFrame:
        def build():
            parts = [self.classified(t).rejects(self.p.run_at) for t in REJECTING]
            out = parts[0]
            for part in parts[1:]:
                out = out.unionByName(part)
            return out
        return self._get("quarantine", build, shared=True)

    # ------------------------------------------------------------ marts
    @property
    def dim_date(self) -> DataFrame:
        return self._get("dim_date", lambda: marts.dim_date(self.spark, self.p))

    @property
    def dim_employee(self) -> DataFrame:
        return self._get("dim_employee", lambda: marts.dim_employee(self.stg_employees), shared=True)

    @property
    def dim_cost_code(self) -> DataFrame:
        return self._get("dim_cost_code", lambda: marts.dim_cost_code(self.stg_cost_codes), shared=True)

    @property
    def dim_vendor(self) -> DataFrame:
        return self._get("dim_vendor", lambda: marts.dim_vendor(self.staged("purchase_orders"),
                                                                self.staged("ap_invoices")), shared=True)

    @property
    def dim_project(self) -> DataFrame:
        return self._get("dim_project", lambda: marts.dim_project(self.stg_projects, self.stg_budget_lines,
                                                                  self.dim_employee), shared=True)

    @property
    def fact_budget(self) -> DataFrame:
        return self._get("fact_budget", lambda: marts.fact_budget(self.stg_budget_lines, self.dim_project,
                                                                  self.dim_cost_code), shared=True)

    @property
    def fact_cost(self) -> DataFrame:
        return self._get("fact_cost", lambda: marts.fact_cost(self.staged("actual_costs"), self.dim_project,
                                                              self.dim_cost_code, self.p), shared=True)

    @property
    def fact_billing(self) -> DataFrame:
        return self._get("fact_billing", lambda: marts.fact_billing(self.staged("billings"), self.dim_project,
                                                                    self.p), shared=True)

    @property
    def fact_change_order(self) -> DataFrame:
        return self._get("fact_change_order", lambda: marts.fact_change_order(
            self.staged("change_orders"), self.dim_project, self.p), shared=True)

    @property
    def fact_safety(self) -> DataFrame:
        return self._get("fact_safety", lambda: marts.fact_safety(self.staged("safety_incidents"),
                                                                  self.dim_project, self.dim_employee, self.p), shared=True)

    @property
    def fact_hours(self) -> DataFrame:
        return self._get("fact_hours", lambda: marts.fact_hours(self.staged("timecards"), self.dim_project,
                                                                self.p), shared=True)

    @property
    def fact_purchase_order(self) -> DataFrame:
        return self._get("fact_purchase_order", lambda: marts.fact_purchase_order(
            self.staged("purchase_orders"), self.dim_project, self.dim_cost_code, self.dim_vendor), shared=True)

    @property
    def fact_receipt(self) -> DataFrame:
        return self._get("fact_receipt", lambda: marts.fact_receipt(self.staged("po_receipts"), self.p), shared=True)

    @property
    def fact_ap_invoice(self) -> DataFrame:
        return self._get("fact_ap_invoice", lambda: marts.fact_ap_invoice(self.staged("ap_invoices"),
                                                                          self.dim_project, self.dim_vendor), shared=True)

    MART_TABLES = ["dim_date", "dim_employee", "dim_cost_code", "dim_project", "dim_vendor", "fact_cost",
                   "fact_budget", "fact_billing", "fact_change_order", "fact_safety", "fact_hours",
                   "fact_purchase_order", "fact_receipt", "fact_ap_invoice"]

    # ------------------------------------------------------------ finance metrics
    @property
    def project_cost_progress(self) -> DataFrame:
        return self._get("project_cost_progress", lambda: finance.project_cost_progress(
            self.dim_project, self.fact_budget, self.fact_cost), shared=True)

    @property
    def project_margin(self) -> DataFrame:
        return self._get("project_margin", lambda: finance.project_margin(
            self.project_cost_progress, self.dim_project, self.fact_change_order), shared=True)

    @property
    def project_wip(self) -> DataFrame:
        return self._get("project_wip", lambda: finance.project_wip(
            self.project_margin, self.project_cost_progress, self.dim_project, self.fact_billing, self.p), shared=True)

    @property
    def change_order_exposure(self) -> DataFrame:
        return self._get("change_order_exposure", lambda: finance.change_order_exposure(
            self.project_margin, self.dim_project, self.fact_change_order))

    @property
    def backlog_active_jobs(self) -> DataFrame:
        return self._get("backlog_active_jobs", lambda: finance.backlog_active_jobs(self.project_wip,
                                                                                    self.dim_project))

    @property
    def project_cost_by_code(self) -> DataFrame:
        return self._get("project_cost_by_code", lambda: finance.project_cost_by_code(
            self.fact_budget, self.fact_cost, self.dim_project, self.dim_cost_code))

    @property
    def cost_restatement_history(self) -> DataFrame:
        # The classified frame still has the time of extraction, which the staged table leaves out.
        costs = self.classified("actual_costs").frame
        return self._get("cost_restatement_history", lambda: finance.cost_restatement_history(
            costs.where(F.col(REASON).isNull())))

    @property
    def lookup_gaps(self) -> DataFrame:
        return self._get("lookup_gaps", lambda: gaps.lookup_gaps(self))

    @property
    def project_cost_curve(self) -> DataFrame:
        return self._get("project_cost_curve", lambda: finance.project_cost_curve(
            self.project_cost_progress, self.dim_project, self.fact_cost, self.p))

    @property
    def project_billing_curve(self) -> DataFrame:
        return self._get("project_billing_curve", lambda: finance.project_billing_curve(
            self.project_wip, self.project_cost_progress, self.dim_project, self.fact_cost, self.fact_billing,
            self.p))

    @property
    def project_schedule_variance(self) -> DataFrame:
        return self._get("project_schedule_variance", lambda: finance.project_schedule_variance(
            self.project_cost_progress, self.project_cost_curve, self.p))

    @property
    def change_order_detail(self) -> DataFrame:
        return self._get("change_order_detail", lambda: finance.change_order_detail(self.fact_change_order,
                                                                                    self.dim_project))

    # ------------------------------------------------------------ safety
    @property
    def safety_by_project(self) -> DataFrame:
        return self._get("safety_by_project", lambda: safety.safety_by_project(
            self.dim_project, self.fact_hours, self.fact_safety, self.p))

    @property
    def safety_by_bu(self) -> DataFrame:
        return self._get("safety_by_bu", lambda: safety.safety_by_bu(self.safety_by_project))

    @property
    def safety_by_cause(self) -> DataFrame:
        return self._get("safety_by_cause", lambda: safety.safety_by_cause(self.fact_safety, self.dim_project))

    @property
    def safety_detail(self) -> DataFrame:
        return self._get("safety_detail", lambda: safety.safety_detail(self.fact_safety, self.dim_project))

    # ------------------------------------------------------------ procurement
    @property
    def po_line_status(self) -> DataFrame:
        return self._get("po_line_status", lambda: procurement.po_line_status(
            self.fact_purchase_order, self.fact_receipt, self.fact_ap_invoice, self.dim_project,
            self.dim_cost_code, self.dim_vendor, self.p), shared=True)

    @property
    def vendor_scorecard(self) -> DataFrame:
        return self._get("vendor_scorecard", lambda: procurement.vendor_scorecard(self.po_line_status))

    @property
    def long_lead_watch(self) -> DataFrame:
        return self._get("long_lead_watch", lambda: procurement.long_lead_watch(self.po_line_status, self.p))

    @property
    def three_way_match_exceptions(self) -> DataFrame:
        return self._get("three_way_match_exceptions", lambda: procurement.three_way_match_exceptions(
            self.po_line_status, self.p))

    @property
    def project_procurement(self) -> DataFrame:
        return self._get("project_procurement", lambda: procurement.project_procurement(
            self.po_line_status, self.dim_project))

    # ------------------------------------------------------------ cash
    @property
    def ap_open_items(self) -> DataFrame:
        return self._get("ap_open_items", lambda: cash.ap_open_items(self.fact_ap_invoice, self.dim_project,
                                                                     self.dim_vendor, self.p))

    @property
    def ar_open_items(self) -> DataFrame:
        return self._get("ar_open_items", lambda: cash.ar_open_items(self.fact_billing, self.dim_project, self.p))

    @property
    def aging_summary(self) -> DataFrame:
        return self._get("aging_summary", lambda: cash.aging_summary(self.ap_open_items, self.ar_open_items))

    @property
    def retainage_receivable(self) -> DataFrame:
        return self._get("retainage_receivable", lambda: cash.retainage_receivable(self.fact_billing,
                                                                                   self.dim_project))

    # ------------------------------------------------------------ summary, alerts, access
    @property
    def project_summary(self) -> DataFrame:
        return self._get("project_summary", lambda: summary.project_summary(self), shared=True)

    @property
    def portfolio_kpis(self) -> DataFrame:
        return self._get("portfolio_kpis", lambda: summary.portfolio_kpis(self))

    @property
    def project_flags(self) -> DataFrame:
        return self._get("project_flags", lambda: alerts.project_flags(self.project_summary, self.p))

    @property
    def late_vendor_flags(self) -> DataFrame:
        return self._get("late_vendor_flags", lambda: alerts.late_vendor_flags(
            self.po_line_status, self.vendor_scorecard, self.stg_projects, self.p))

    @property
    def rank_flagged(self) -> DataFrame:
        return self._get("rank_flagged", lambda: alerts.rank_flagged(
            alerts.all_flags(self.project_flags, self.late_vendor_flags), self.project_summary))

    @property
    def supplier_watch(self) -> DataFrame:
        return self._get("supplier_watch", lambda: alerts.supplier_watch(self.po_line_status, self.p))

    @property
    def watch_items(self) -> DataFrame:
        def build():
            out = alerts.watch_items(self.supplier_watch, self.po_line_status, self.three_way_match_exceptions,
                                     self.ar_open_items, self.late_vendor_flags)
            if self.has("inventory_items"):
                out = out.unionByName(alerts.low_stock_items(self.inventory_status))
            if self.has("commitments") and self.has("subcontract_pay_apps"):
                out = out.unionByName(alerts.disputed_pay_items(self.fact_sub_pay_app, self.dim_project))
            return out
        return self._get("watch_items", build)

    @property
    def role_directory(self) -> DataFrame:
        return self._get("role_directory", lambda: access.role_directory(self.dim_project, self.dim_employee))

    @property
    def scope_for_role(self) -> DataFrame:
        return self._get("scope_for_role", lambda: access.scope_for_role(
            {name: getattr(self, name) for name in access.RULES}, self.project_summary, self.po_line_status))

    @property
    def scoped_kpis(self) -> DataFrame:
        return self._get("scoped_kpis", lambda: access.scoped_kpis(summary.feeds(self), self.role_directory,
                                                                   self.p))

    @property
    def weekly_workers_approx(self) -> DataFrame:
        return self._get("weekly_workers_approx", lambda: hours.weekly_workers_approx(
            self.staged("timecards"), self.dim_project, self.p))

    # ------------------------------------------------------------ optional exports: CRM and field operations
    def has(self, table: str) -> bool:
        return table in self.raw

    def _require(self, *tables: str) -> None:
        missing = [t for t in tables if t not in self.raw]
        if missing:
            raise LookupError(f"exports not found: {', '.join(missing)}")

    def optional_classified(self, table: str) -> Classified:
        def build():
            self._require(table)
            r = self.raw[table]
            if table == "opportunities":
                self._require("accounts")
                return sales.stage_opportunities(r, self.stg_accounts, self.stg_projects)
            if table == "bids":
                return sales.stage_bids(r, self.optional_classified("opportunities").staged)
            if table == "rfis":
                return field.stage_rfis(r, self.stg_projects)
            if table == "submittals":
                return field.stage_submittals(r, self.stg_projects)
            if table == "schedule_milestones":
                return field.stage_schedule_milestones(r, self.stg_projects)
            if table == "equipment_usage":
                return plant.stage_equipment_usage(r, self.stg_equipment, self.stg_projects)
            if table == "inventory_items":
                return plant.stage_inventory_items(r, self.vendor_map)
            if table == "commitments":
                return subcontracts.stage_commitments(r, self.stg_projects, self.vendor_map)
            if table == "subcontract_pay_apps":
                return subcontracts.stage_subcontract_pay_apps(r, self.stg_projects, self.stg_commitments,
                                                               self.vendor_map)
            raise KeyError(table)
        return self._get(f"cls_{table}", build, shared=True)

    @property
    def stg_accounts(self) -> DataFrame:
        self._require("accounts")
        return self._get("stg_accounts", lambda: sales.stage_accounts(self.raw["accounts"]))

    @property
    def fact_opportunity(self) -> DataFrame:
        return self._get("fact_opportunity", lambda: sales.fact_opportunity(
            self.optional_classified("opportunities").staged, self.optional_classified("bids").staged,
            self.stg_accounts, self.dim_project, self.p))

    @property
    def opportunities_by_stage(self) -> DataFrame:
        return self._get("opportunities_by_stage", lambda: sales.opportunities_by_stage(self.fact_opportunity))

    @property
    def opportunities_by_bu(self) -> DataFrame:
        return self._get("opportunities_by_bu", lambda: sales.opportunities_by_bu(self.fact_opportunity))

    @property
    def backlog_awarded_unstarted(self) -> DataFrame:
        return self._get("backlog_awarded_unstarted", lambda: sales.backlog_awarded_unstarted(
            self.backlog_active_jobs, self.fact_opportunity))

    def _field_fact(self, table: str) -> DataFrame:
        return self._get(f"fact_{table}", lambda: field.with_project_key(
            self.optional_classified(table).staged, self.dim_project))

    @property
    def rfi_by_project(self) -> DataFrame:
        return field.rfi_by_project(self._field_fact("rfis"), self.dim_project, self.p)

    @property
    def rfi_open_detail(self) -> DataFrame:
        return field.rfi_open_detail(self._field_fact("rfis"), self.dim_project, self.p)

    @property
    def submittal_by_project(self) -> DataFrame:
        return field.submittal_by_project(self._field_fact("submittals"), self.dim_project, self.p)

    @property
    def schedule_by_project(self) -> DataFrame:
        return field.schedule_by_project(self._field_fact("schedule_milestones"), self.dim_project, self.p)

    @property
    def milestone_detail(self) -> DataFrame:
        return field.milestone_detail(self._field_fact("schedule_milestones"), self.dim_project)

    @property
    def stg_equipment(self) -> DataFrame:
        self._require("equipment")
        return self._get("stg_equipment", lambda: plant.stage_equipment(self.raw["equipment"], self.vendor_map))

    @property
    def equipment_by_unit(self) -> DataFrame:
        return plant.equipment_by_unit(self.equipment_usage_detail)

    @property
    def equipment_by_project(self) -> DataFrame:
        return plant.equipment_by_project(self.equipment_usage_detail)

    @property
    def equipment_usage_detail(self) -> DataFrame:
        return plant.equipment_usage_detail(self.optional_classified("equipment_usage").staged, self.stg_equipment)

    @property
    def inventory_status(self) -> DataFrame:
        return plant.inventory_status(self.optional_classified("inventory_items").staged)

    @property
    def stg_commitments(self) -> DataFrame:
        return self.optional_classified("commitments").staged

    @property
    def fact_commitment(self) -> DataFrame:
        return self._get("fact_commitment", lambda: subcontracts.fact_commitment(
            self.stg_commitments, self.dim_project, self.dim_cost_code))

    @property
    def fact_sub_pay_app(self) -> DataFrame:
        return self._get("fact_sub_pay_app", lambda: subcontracts.fact_sub_pay_app(
            self.optional_classified("subcontract_pay_apps").staged, self.dim_project, self.p))

    @property
    def subcontract_position(self) -> DataFrame:
        return subcontracts.subcontract_position(self.fact_commitment, self.fact_sub_pay_app)

    @property
    def commitment_vs_budget(self) -> DataFrame:
        return subcontracts.commitment_vs_budget(self.fact_commitment, self.fact_budget, self.fact_cost)

    @property
    def retainage_payable(self) -> DataFrame:
        return subcontracts.retainage_payable(self.fact_sub_pay_app, self.dim_project)

    @property
    def ap_subcontract_open_items(self) -> DataFrame:
        return subcontracts.ap_subcontract_open_items(self.fact_sub_pay_app, self.dim_project, self.p)
