"""Role-scoped views of the dashboard feeds.

Executives see everything. Finance sees every project but no safety rows or columns. A Business Unit Lead sees
the projects of their unit, a Project Manager their own. This is a filter for dashboards, not a security
boundary: access control belongs to the storage layer.

The rules are a table of feeds and roles. Each feed is scoped once for all people: a row says which roles may
see it and whose it is, so rows never multiply with the number of sign-ins.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobledger.params import Params
from jobledger.plans.summary import Feeds, kpis_from_feeds

EXECUTIVE, FINANCE, BU_LEAD, PM = "Executive", "Finance", "Business Unit Lead", "Project Manager"
EVERYONE = [EXECUTIVE, FINANCE, BU_LEAD, PM]
SAFETY_COLUMNS = ["hours_all", "incidents_all", "recordables_all", "trir_all", "hours_12m", "incidents_12m",
                  "recordables_12m", "trir_12m", "peak_incidents_in_window", "peak_window_start", "safety_cluster",
                  "safety_hours", "incidents", "recordables", "safety_hours_12m", "safety_cluster_projects"]


@dataclass(frozen=True)
class Role:
    """A sign-in: its kind, and for leads and managers whose rows they see."""

    kind: str
    business_unit: str | None = None
    full_name: str | None = None


@dataclass(frozen=True)
class Rule:
    """Who may see a feed, and the column that says whose its rows are.

    ``project``: the row belongs to the project in `column`; ``unit``: to the business unit in it; ``vendor``:
    to every project that ordered from the vendor in it. ``all``: the rows are nobody's own.
    """

    owner: str
    column: str | None = None
    roles: tuple[str, ...] = tuple(EVERYONE)


_NOT_FINANCE = (EXECUTIVE, BU_LEAD, PM)
_COMPANY = (EXECUTIVE, FINANCE)

RULES: dict[str, Rule] = {
    "project_summary": Rule("project", "project_id"),
    "project_cost_curve": Rule("project", "project_id"),
    "project_billing_curve": Rule("project", "project_id"),
    "project_cost_by_code": Rule("project", "project_id"),
    "change_order_detail": Rule("project", "project_id"),
    "backlog_active_jobs": Rule("project", "reference_id"),
    "retainage_receivable": Rule("project", "project_id"),
    "po_line_status": Rule("project", "project_id"),
    "long_lead_watch": Rule("project", "project_id"),
    "three_way_match_exceptions": Rule("project", "project_id"),
    "ap_open_items": Rule("project", "project_id"),
    "ar_open_items": Rule("project", "project_id"),
    "rank_flagged": Rule("project", "project_id"),
    "vendor_scorecard": Rule("vendor", "vendor_name"),
    "safety_by_project": Rule("project", "project_id", _NOT_FINANCE),
    "safety_by_cause": Rule("project", "project_id", _NOT_FINANCE),
    "safety_detail": Rule("project", "project_id", _NOT_FINANCE),
    "safety_by_bu": Rule("unit", "business_unit", (EXECUTIVE, BU_LEAD)),
    # Figures of the whole company; leads and managers have theirs in the scoped KPIs.
    "portfolio_kpis": Rule("all", None, _COMPANY),
    "aging_summary": Rule("all", None, _COMPANY),
    "watch_items": Rule("all", None, _COMPANY),
    "role_directory": Rule("all"),
}


def role_directory(dim_proj: DataFrame, dim_emp: DataFrame) -> DataFrame:
    names = dim_emp.select(F.col("employee_key").alias("pm_employee_key"), "full_name")
    pms = (dim_proj.select("business_unit", "pm_employee_key").join(names, "pm_employee_key", "left")
           .select(F.lit(PM).alias("role"), "business_unit", "full_name"))
    leads = dim_emp.where(F.col("role") == BU_LEAD).select(F.lit(BU_LEAD).alias("role"), "business_unit",
                                                          "full_name")
    return pms.unionByName(leads).distinct()


def _owners(rule: Rule, summary: DataFrame, po_lines: DataFrame) -> DataFrame:
    """__key and owners: the business units and managers to whom the rows of a key belong."""
    people = summary.select("project_id", "business_unit", F.col("project_manager").alias("full_name"))
    if rule.owner == "project":
        keyed = people.withColumnRenamed("project_id", "__key")
    elif rule.owner == "unit":
        keyed = people.select(F.col("business_unit").alias("__key"), "business_unit",
                              F.lit(None).cast("string").alias("full_name"))
    else:
        keyed = (po_lines.select("project_id", F.col("vendor_name").alias("__key")).distinct()
                 .join(people, "project_id").drop("project_id"))
    # As many as there are managers at most.
    return keyed.groupBy("__key").agg(F.collect_set(F.struct("business_unit", "full_name")).alias("owners"))


def scope_feed(feed: DataFrame, rule: Rule, summary: DataFrame, po_lines: DataFrame) -> DataFrame:
    """The rows of a feed as JSON with the roles that may see them and their owners (null: nobody in particular).

    A feed with safety columns gives Finance rows of its own without them.
    """
    safety = [c for c in SAFETY_COLUMNS if c in feed.columns]
    if rule.owner == "all":
        owned = feed.withColumn("owners", F.lit(None).cast("array<struct<business_unit:string,full_name:string>>"))
    else:
        owners = _owners(rule, summary, po_lines)
        owned = feed.join(owners, F.col(rule.column) == F.col("__key"), "left").withColumn(
            "owners", F.coalesce("owners", F.array()))

    def version(roles: list[str], hidden: list[str]) -> Column:
        row = F.to_json(F.struct(*[F.col(c) for c in feed.columns if c not in hidden]), {"ignoreNullFields": "false"})
        return F.struct(F.array(*map(F.lit, roles)).alias("roles"), row.alias("row"))

    if safety and FINANCE in rule.roles:
        versions = [version([r for r in rule.roles if r != FINANCE], []), version([FINANCE], safety)]
    else:
        versions = [version(list(rule.roles), [])]
    return owned.select("owners", F.explode(F.array(*versions)).alias("__v")).select("__v.roles", "owners", "__v.row")


def scope_for_role(feeds: dict[str, DataFrame], summary: DataFrame, po_lines: DataFrame) -> DataFrame:
    """Every feed with its audience: feed, roles, owners and row. `visible` picks what one sign-in may see."""
    return reduce(DataFrame.unionByName, [
        scope_feed(df, RULES[name], summary, po_lines).select(F.lit(name).alias("feed"), "*")
        for name, df in feeds.items()])


def visible(scoped: DataFrame, role: Role) -> DataFrame:
    """The rows of scoped feeds that one sign-in may see."""
    mine = scoped.where(F.array_contains("roles", role.kind))
    if role.kind in (EXECUTIVE, FINANCE):
        return mine

    def own(owner: Column) -> Column:
        unit = owner["business_unit"] == role.business_unit
        return unit & (owner["full_name"] == role.full_name) if role.kind == PM else unit

    return mine.where(F.col("owners").isNull() | F.exists("owners", own))


def scoped_kpis(f: Feeds, directory: DataFrame, p: Params) -> DataFrame:
    """KPIs recomputed for each sign-in from its visible rows, plus one row each for Executive and Finance.

    Both see all projects; the safety figures of Finance are null. The other figures are computed once per
    business unit and once per manager; sign-ins only meet the results.
    """
    owners = f.summary.select("project_id", "business_unit", "project_manager")

    def tagged(df: DataFrame) -> DataFrame:
        return df.drop("business_unit", "project_manager").join(owners, "project_id")

    tags = Feeds(f.summary, *map(tagged, (f.po_lines, f.match_exceptions, f.ap_items, f.ar_items)))
    everyone = kpis_from_feeds(f, p)
    without_safety = everyone.select(*[F.lit(None).cast(c.dataType).alias(c.name) if c.name in SAFETY_COLUMNS
                                       else F.col(c.name) for c in everyone.schema])
    logins = directory.withColumnRenamed("full_name", "project_manager")
    leads = logins.where(F.col("role") == BU_LEAD).join(kpis_from_feeds(tags, p, ["business_unit"]), "business_unit")
    managers = logins.where(F.col("role") == PM).join(
        kpis_from_feeds(tags, p, ["business_unit", "project_manager"]), ["business_unit", "project_manager"])
    none = F.lit(None).cast("string")
    out = everyone.select(F.lit(EXECUTIVE).alias("role"), none.alias("login_business_unit"), none.alias("login_name"), "*")
    out = out.unionByName(without_safety.select(F.lit(FINANCE).alias("role"), none.alias("login_business_unit"),
                                                none.alias("login_name"), "*"))
    for part in (leads, managers):
        out = out.unionByName(part.select("role", F.col("business_unit").alias("login_business_unit"),
                                          F.col("project_manager").alias("login_name"), *everyone.columns))
    return out
