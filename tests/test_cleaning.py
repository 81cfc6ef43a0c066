"""Cleaning expressions on hand-written values (made up for the test), including malformed ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from jobledger.functions.cleaning import (
    norm_cost_code,
    parse_amount,
    parse_date,
    parse_decimal,
    parse_int,
    sentence_case,
    vendor_match_key,
)


def _map(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return {r.v: r.out for r in df.select("v", fn("v").alias("out")).collect()}


def test_dates(spark):
    got = _map(spark, ["2025-03-31", "03/31/2025 ", " 2024-3-7", "3/7/2024", "2025-13-45", "2024-02-30",
                       "31/31/2024", "TBD", "n/a", "", "  ", "20245-01-01", "3/7/24", None], parse_date)
    assert got["2025-03-31"] == dt.date(2025, 3, 31)
    assert got["03/31/2025 "] == dt.date(2025, 3, 31)
    assert got[" 2024-3-7"] == dt.date(2024, 3, 7)
    assert got["3/7/2024"] == dt.date(2024, 3, 7)
    for bad in ["2025-13-45", "2024-02-30", "31/31/2024", "TBD", "n/a", "", "  ", "20245-01-01", "3/7/24", None]:
        assert got[bad] is None, bad


def test_amounts(spark):
    got = _map(spark, ["$4,200.75", "-$1,000.00", " 12.5", "1234.56", "12.345", "-12.345", "N/A", "--",
                       "1O0.00", "pending", "", "99999999999999999999", None], parse_amount)
    assert got["$4,200.75"] == Decimal("4200.75")
    assert got["-$1,000.00"] == Decimal("-1000.00")
    assert got[" 12.5"] == Decimal("12.50")
    assert got["12.345"] == Decimal("12.35")
    assert got["-12.345"] == Decimal("-12.35")
    for bad in ["N/A", "--", "1O0.00", "pending", "", "99999999999999999999", None]:
        assert got[bad] is None, bad


def test_hours_and_integers(spark):
    hours = _map(spark, ["40.0", " 8.5", "forty", "", "120.0", "-4.0"], lambda c: parse_decimal(c, 6, 1))
    assert hours["40.0"] == Decimal("40.0") and hours[" 8.5"] == Decimal("8.5")
    assert hours["forty"] is None and hours[""] is None
    assert hours["120.0"] == Decimal("120.0") and hours["-4.0"] == Decimal("-4.0")
    ints = _map(spark, ["7", " 12 ", "1.5", "x", None], parse_int)
    assert ints["7"] == 7 and ints[" 12 "] == 12 and ints["1.5"] is None and ints["x"] is None


def test_cost_codes(spark):
    got = _map(spark, [" 03-300 ", "03300", "03.300", "3-30", "03-3000", "TBD", "", "  ", None], norm_cost_code)
    assert got[" 03-300 "] == got["03300"] == got["03.300"] == "03-300"
    for bad in ["3-30", "03-3000", "TBD", "", "  ", None]:
        assert got[bad] is None, bad


def test_vendor_match_key(spark):
    got = _map(spark, ["Pelican Ready-Mix, LLC", "PELICAN READY MIX", "Pelican Ready-Mix", "Crème Supply",
                       "Gulf & Bay Co", "Gulf and Bay", "Company", "Núñez Concrete Inc."], vendor_match_key)
    assert got["Pelican Ready-Mix, LLC"] == got["PELICAN READY MIX"] == got["Pelican Ready-Mix"] == \
        "pelican ready mix"
    assert got["Crème Supply"] == "cr me supply"
    assert got["Gulf & Bay Co"] == got["Gulf and Bay"] == "gulf and bay"
    assert got["Company"] == "company"
    assert got["Núñez Concrete Inc."] == "n ez concrete"


def test_sentence_case(spark):
    got = _map(spark, ["PENDING ", "approved", " rejected", "", None], sentence_case)
    assert got["PENDING "] == "Pending" and got["approved"] == "Approved" and got[" rejected"] == "Rejected"
    assert got[""] == "" and got[None] is None


def test_no_python_in_cleaning_plan(spark):
    df = spark.createDataFrame([("$1.00", "2024-01-31", "01-100")], "a string, d string, c string")
    plan = df.select(parse_amount("a"), parse_date("d"), norm_cost_code("c"), vendor_match_key("c"))._jdf \
        .queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan
    assert F is not None
