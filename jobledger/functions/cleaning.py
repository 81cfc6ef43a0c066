"""Cleaning expressions for raw export text.

Every function takes a column (or name) of raw text and returns a typed Column.
They are plain Catalyst expressions, so they stay inside whole-stage codegen and
push down like any other projection.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Accepted shapes after trimming: ISO year-month-day, then US month/day/year.
_ISO_DATE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
_US_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
# A plain decimal number with an optional sign, as left after removing '$' and ','.
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_INTEGER = r"^[+-]?[0-9]+$"
# A cost code in its normal form, as most are.
_COST_CODE = r"^[0-9]{2}-[0-9]{3}\z"
# Legal-form endings dropped once from the end of a vendor match key.
_LEGAL_SUFFIX = r" (inc|llc|co|company|corp)$"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: ColumnOrName) -> Column:
    """Surrounding spaces removed; case and inner text kept."""
    return F.trim(_col(c))


def blank_to_null(c: ColumnOrName) -> Column:
    """Trimmed text, with an empty result read as null."""
    t = F.trim(_col(c))
    return F.when(t != "", t)


def parse_date(c: ColumnOrName) -> Column:
    """Date from 'yyyy-M-d' or 'M/d/yyyy' text (surrounding spaces ignored), else null.

    Impossible calendar dates and any other shape give null.
    """
    t = F.trim(_col(c))
    return (
        F.when(t.rlike(_ISO_DATE), t.try_cast("date"))
        .when(t.rlike(_US_DATE), F.try_to_date(t, "M/d/yyyy"))
    )


def parse_decimal(c: ColumnOrName, precision: int = 18, scale: int = 2) -> Column:
    """Trimmed numeric text as a decimal, rounded half away from zero; null if not a number."""
    t = F.trim(_col(c))
    return F.when(t.rlike(_NUMBER), t.try_cast(f"decimal({precision},{scale})"))


def parse_amount(c: ColumnOrName) -> Column:
    """Money text ('1234.56', '$1,234.56', '-$1,000.00', ' 12.5') as decimal(18,2), else null."""
    t = F.replace(F.replace(F.trim(_col(c)), F.lit("$"), F.lit("")), F.lit(","), F.lit(""))
    return F.when(t.rlike(_NUMBER), t.try_cast("decimal(18,2)"))


def parse_int(c: ColumnOrName) -> Column:
    """Trimmed integer text as int; decimals, words and overflow give null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(_INTEGER), t.try_cast("int"))


def parse_int_flag(c: ColumnOrName) -> Column:
    """True when the text reads as the integer 1, false for any other integer, else null."""
    i = parse_int(c)
    return F.when(i.isNotNull(), i == 1)


def parse_flag_y(c: ColumnOrName) -> Column:
    """True exactly when the trimmed text is 'Y'; false otherwise (null stays null)."""
    return F.trim(_col(c)) == "Y"


def norm_cost_code(c: ColumnOrName) -> Column:
    """Cost code as 'NN-NNN' from the digits of the text when there are exactly five, else null."""
    text = _col(c)
    digits = F.regexp_replace(text, r"[^0-9]", "")
    return F.when(text.rlike(_COST_CODE), text).when(
        F.length(digits) == 5,
        F.concat(F.substring(digits, 1, 2), F.lit("-"), F.substring(digits, 3, 3)),
    )


def vendor_match_key(c: ColumnOrName) -> Column:
    """Key under which spellings of one vendor meet.

    '&' reads as 'and', case is folded, every run of characters outside a-z and
    0-9 becomes one space, and one trailing legal-form word is dropped.
    """
    k = F.lower(F.replace(_col(c), F.lit("&"), F.lit(" and ")))
    k = F.trim(F.regexp_replace(k, r"[^a-z0-9]+", " "))
    return F.regexp_replace(k, _LEGAL_SUFFIX, "")


def sentence_case(c: ColumnOrName) -> Column:
    """Trimmed text with the first character upper-case and the rest lower-case."""
    t = F.trim(_col(c))
    return F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 30)))
