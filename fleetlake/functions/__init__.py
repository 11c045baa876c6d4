"""Column expressions shared by the cleaning, enrichment and report operators."""

from fleetlake.functions.parsing import (
    clean_text,
    upper_text,
    parse_utc_timestamp,
    parse_epoch_millis,
    parse_finite_double,
    parse_decimal,
    parse_int,
    parse_whole_number,
    parse_iso_date,
    parse_flag,
    utc_date,
    hours_between,
    round_half_up,
    percent_decode,
)

__all__ = [
    "clean_text",
    "upper_text",
    "parse_utc_timestamp",
    "parse_epoch_millis",
    "parse_finite_double",
    "parse_decimal",
    "parse_int",
    "parse_whole_number",
    "parse_iso_date",
    "parse_flag",
    "utc_date",
    "hours_between",
    "round_half_up",
    "percent_decode",
]
