"""Column expressions shared by the operators: strict parsing, names, exact rounding."""

from feedline.functions.exact import exact_decimal, exact_sum, mean_half_away, sum_half_away
from feedline.functions.parsing import (
    base_name,
    epoch_to_timestamp,
    folder_of,
    parse_double,
    parse_int,
    parse_long,
    run_date_digits,
    trim_spaces,
)

__all__ = [
    "base_name",
    "epoch_to_timestamp",
    "exact_decimal",
    "exact_sum",
    "folder_of",
    "mean_half_away",
    "parse_double",
    "parse_int",
    "parse_long",
    "run_date_digits",
    "sum_half_away",
    "trim_spaces",
]
