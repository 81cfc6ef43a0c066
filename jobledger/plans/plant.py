"""Plant: equipment utilisation and idle cost, and yard inventory status.

These read the optional equipment, equipment_usage and inventory_items
exports when a folder has them. Vendor names go through the same canonical
map as every other vendor column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobledger.functions.cleaning import clean_text, parse_amount, parse_date, parse_decimal, parse_int
from jobledger.operators.lookup import flag_exists
from jobledger.operators.quarantine import RAW, REASON, first_reason, raw_row
from jobledger.plans.staging import Classified, standardise_vendor
from jobledger.sources.raw import columns_of

USAGE_COLUMNS = ["usage_id", "equipment_id", "project_id", "month_end", "days_used", "standby_days", "usage_cost",
                 "daily_rate"]
INVENTORY_COLUMNS = ["item_id", "item_name", "uom", "on_hand_qty", "reorder_point", "reorder_qty", "unit_cost",
                     "avg_daily_usage", "lead_time_days", "preferred_vendor_std", "last_receipt_date", "snapshot_date"]


def stage_equipment(raw: DataFrame, vendor_map: DataFrame) -> DataFrame:
    t = raw.select(clean_text("equipment_id").alias("equipment_id"), clean_text("equipment_name").alias("equipment_name"),
                   clean_text("category").alias("category"), clean_text("ownership").alias("ownership"),
                   parse_amount("daily_rate").alias("daily_rate"), clean_text("vendor_name").alias("__vraw"))
    return standardise_vendor(t, "__vraw", vendor_map).drop("__vraw")


def stage_equipment_usage(raw: DataFrame, equipment: DataFrame, projects: DataFrame) -> Classified:
    t = raw.withColumn(RAW, raw_row(columns_of("equipment_usage"))).select(
        clean_text("usage_id").alias("usage_id"), clean_text("equipment_id").alias("equipment_id"),
        clean_text("project_id").alias("project_id"), parse_date("month_end").alias("month_end"),
        parse_int("days_used").alias("days_used"), parse_int("standby_days").alias("standby_days"),
        parse_amount("usage_cost").alias("usage_cost"), RAW)
    rates = equipment.groupBy("equipment_id").agg(F.max("daily_rate").alias("daily_rate"), F.lit(True).alias("__has_unit"))
    t = t.join(rates, "equipment_id", "left").fillna(False, "__has_unit")
    t = flag_exists(t, "project_id", projects, "project_id", "__has_project")
    used, standby = F.col("days_used"), F.col("standby_days")
    reason = first_reason([
        ("orphan_equipment_fk", ~F.col("__has_unit")),
        ("orphan_project_fk", ~F.col("__has_project")),
        ("days_out_of_range", used.isNull() | standby.isNull() | ~used.between(0, 31) | ~standby.between(0, 31)),
    ])
    return Classified("equipment_usage", "usage_id", t.select(*USAGE_COLUMNS, reason.alias(REASON), RAW),
                      USAGE_COLUMNS)


def stage_inventory_items(raw: DataFrame, vendor_map: DataFrame) -> Classified:
    t = raw.withColumn(RAW, raw_row(columns_of("inventory_items"))).select(
        clean_text("item_id").alias("item_id"), clean_text("item_name").alias("item_name"),
        clean_text("uom").alias("uom"), parse_decimal("on_hand_qty", 18, 2).alias("on_hand_qty"),
        parse_decimal("reorder_point", 18, 2).alias("reorder_point"),
        parse_decimal("reorder_qty", 18, 2).alias("reorder_qty"), parse_amount("unit_cost").alias("unit_cost"),
        parse_decimal("avg_daily_usage", 18, 3).alias("avg_daily_usage"),
        parse_int("lead_time_days").alias("lead_time_days"), clean_text("preferred_vendor_name").alias("__vraw"),
        parse_date("last_receipt_date").alias("last_receipt_date"), parse_date("as_of_date").alias("snapshot_date"),
        RAW)
    t = standardise_vendor(t, "__vraw", vendor_map, "preferred_vendor_std")
    q = F.col("on_hand_qty")
    reason = first_reason([("unparseable_value", q.isNull()), ("negative_on_hand", q < 0)])
    return Classified("inventory_items", "item_id", t.select(*INVENTORY_COLUMNS, reason.alias(REASON), RAW),
                      INVENTORY_COLUMNS)


def equipment_usage_detail(usage: DataFrame, equipment: DataFrame) -> DataFrame:
    """Each usage record with the name and ownership of its unit; idle days of rented units cost their daily rate."""
    units = equipment.groupBy("equipment_id").agg(F.min(F.struct("equipment_name", "ownership")).alias("unit"))
    return usage.join(units, "equipment_id").select(
        "usage_id", "equipment_id", "unit.*", "project_id", "month_end", "days_used", "standby_days", "usage_cost",
        F.when(F.col("unit.ownership") == "Rented", F.col("standby_days") * F.col("daily_rate")).alias("idle_cost"))


def _days_and_cost(detail: DataFrame, *by: str) -> DataFrame:
    used, idle = F.sum("days_used"), F.sum("standby_days")
    return detail.groupBy(*by).agg(
        used.alias("days_used"), idle.alias("idle_days"), F.sum("usage_cost").alias("charged_cost"),
        F.sum("idle_cost").alias("idle_cost"),
        F.try_divide(used.cast("double"), (used + idle).cast("double")).alias("utilisation"))


def equipment_by_unit(detail: DataFrame) -> DataFrame:
    """Days at work and idle, their ratio and the charged cost of each unit."""
    return _days_and_cost(detail, "equipment_id", "equipment_name", "ownership")


def equipment_by_project(detail: DataFrame) -> DataFrame:
    """The same figures for each project."""
    return _days_and_cost(detail, "project_id")


def inventory_status(items: DataFrame) -> DataFrame:
    """Value of each item on hand, and what an order would cost once it is below its reorder point."""
    below = F.coalesce(F.col("on_hand_qty") < F.col("reorder_point"), F.lit(False))
    return items.select("item_id", "item_name", "on_hand_qty", "reorder_point", below.alias("below_reorder_point"),
                        (F.col("on_hand_qty") * F.col("unit_cost")).alias("on_hand_value"),
                        F.when(below, F.col("reorder_qty") * F.col("unit_cost")).alias("order_value"))
