"""Column expressions shared by the operators: number and timestamp parsing, rounding."""

from rxrecon.functions.numbers import NUMBER_PATTERN, finite, is_number_text, number_value, parse_number
from rxrecon.functions.timestamps import (
    TIMESTAMP_PATTERN,
    canonical_timestamp,
    is_valid_timestamp,
    timestamp_instant,
    timestamp_epoch_micros,
    ntz_epoch_micros,
    timestamp_split,
    split_is_valid,
    split_canonical,
)
from rxrecon.functions.rounding import round_half_even_2

__all__ = [
    "NUMBER_PATTERN",
    "parse_number",
    "number_value",
    "finite",
    "is_number_text",
    "TIMESTAMP_PATTERN",
    "canonical_timestamp",
    "is_valid_timestamp",
    "timestamp_instant",
    "timestamp_epoch_micros",
    "ntz_epoch_micros",
    "round_half_even_2",
]
