"""Rounding of report prices to two decimals from the exact binary value of a double.

``round``/``bround`` first turn the double into its shortest decimal text, so 2.675 would round
up. ``format_number`` with a pattern rounds the exact binary value half-even, as the report
requires (2.675 is stored as 2.67499999... and gives 2.67).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even_2(value: Column) -> Column:
    """``value`` rounded to two decimals from its exact binary value; infinite values and NaN stay as they are."""
    text = F.call_function("format_number", value, F.lit("0.00"))
    return F.coalesce(text.try_cast("double"), value)
