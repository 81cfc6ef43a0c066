"""Run parameters: the snapshot date, the calendar span and every threshold.

Business logic never reads the clock; the only clock reading is the run stamp,
taken once when a Params is made and applied to every audit row of the run.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


def _now() -> dt.datetime:
    return dt.datetime.now().replace(microsecond=0)


@dataclass(frozen=True)
class Params:
    as_of: dt.date = dt.date(2026, 9, 30)
    calendar_start: dt.date = dt.date(2022, 1, 1)
    calendar_end: dt.date = dt.date(2028, 12, 31)
    run_at: dt.datetime = field(default_factory=_now)
    # WIP: over/under billing beyond this share of contract is flagged.
    balance_threshold: float = 0.02
    # Safety clusters: this many incidents within the window length in days.
    cluster_incidents: int = 5
    cluster_window_days: int = 90
    # Trailing window for the twelve-month safety rates, in days.
    trailing_days: int = 365
    # Three-way match: invoiced above received by more than this share.
    price_tolerance: float = 0.05
    # Received-not-invoiced only after the last receipt is this old.
    receipt_age_days: int = 30
    # Long-lead lines promised within this many days are "due soon".
    due_soon_days: int = 30
    # Reconciliation tolerance in currency units.
    amount_tolerance: float = 0.01
    # Cost feed is stale when the last posting is older than this.
    freshness_days: int = 35
    # Chronically late supplier: this many deliveries at under this on-time rate.
    chronic_min_deliveries: int = 10
    chronic_max_on_time: float = 0.5
    # Late vendor on a job: this many received lines at this mean lateness.
    late_vendor_min_lines: int = 4
    late_vendor_min_days: float = 15.0
    # Alert thresholds.
    fade_alert_pts: float = 2.0
    pending_co_alert_share: float = 0.10
    pending_co_alert_age_days: int = 90
    billing_gap_alert_share: float = 0.05
    overdue_ar_alert_amount: float = 500000.0
    schedule_slip_alert_days: int = 30
    overdue_rfi_alert: int = 3
    overdue_po_alert_lines: int = 2
    # Points of progress behind the plan at the as-of month.
    behind_plan_alert_pts: float = 10.0
    # Critical checks whose failure has been looked into and does not stop publishing.
    accepted_checks: tuple[str, ...] = ()

    @property
    def trailing_start(self) -> dt.date:
        """Incidents and hours strictly after this date fall in the trailing year."""
        return self.as_of - dt.timedelta(days=self.trailing_days)

    @property
    def due_soon_date(self) -> dt.date:
        return self.as_of + dt.timedelta(days=self.due_soon_days)
