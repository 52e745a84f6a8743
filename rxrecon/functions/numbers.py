"""Numeric text: accept plain decimal and exponent notation only.

Spark's own cast also accepts forms such as ``1d``, ``0x1p3``, ``nan`` and ``inf``, so the text
is checked against a pattern first and the cast result must be finite. ``try_cast`` keeps bad
values from raising under ANSI mode, whatever order Catalyst evaluates the checks in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional white space, optional sign, digits with an optional point (or a point and digits),
# an optional exponent, optional white space.
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def is_number_text(text: Column) -> Column:
    """True when ``text`` is written in the accepted notation (null for null)."""
    return text.rlike(NUMBER_PATTERN)


def number_value(text: Column) -> Column:
    """The double that accepted ``text`` denotes (possibly infinite after overflow), else null.

    A single regex pass both checks the notation and strips the surrounding white space;
    ``try_cast`` of the empty non-match gives null. The expression refers to ``text`` once, so it
    is cheap to evaluate exactly once per row.
    """
    core = F.regexp_extract(text, r"^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$", 1)
    return core.try_cast("double")


def finite(value: Column) -> Column:
    """``value`` when it is a finite number, else null."""
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def parse_number(text: Column) -> Column:
    """The finite double that ``text`` denotes, else null."""
    return finite(number_value(text))
