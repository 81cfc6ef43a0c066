"""Column-level cleaning and calendar expressions (all JVM-side, no Python UDFs)."""

from jobledger.functions.cleaning import (
    blank_to_null,
    clean_text,
    parse_amount,
    parse_date,
    parse_decimal,
    parse_flag_y,
    parse_int,
    parse_int_flag,
    norm_cost_code,
    vendor_match_key,
    sentence_case,
)

__all__ = [
    "blank_to_null",
    "clean_text",
    "parse_amount",
    "parse_date",
    "parse_decimal",
    "parse_flag_y",
    "parse_int",
    "parse_int_flag",
    "norm_cost_code",
    "vendor_match_key",
    "sentence_case",
]
