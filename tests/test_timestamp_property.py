"""Timestamp validation and canonical text against a plain-Python statement of the rule."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rxrecon.functions import canonical_timestamp

TIME = re.compile(r"(\d{2})(?::(\d{2})(?::(\d{2})(?:\.(\d+))?)?)?")
OFFSET = re.compile(r"([+-])(\d{2}):?(\d{2})")


def expected(text: str | None) -> str | None:
    """The rule, written independently: real date, optional time, optional Z or offset."""
    if text is None or len(text) < 10:
        return None
    date, rest = text[:10], text[10:]
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", date) or date.startswith("0000"):
        return None
    try:
        dt.date(int(date[:4]), int(date[5:7]), int(date[8:10]))
    except ValueError:
        return None
    if rest == "":
        return f"{date}T00:00:00"
    if rest[0] not in "T ":
        return None
    rest = rest[1:]
    zone = ""
    if rest.endswith("Z"):
        rest, zone = rest[:-1], "+00:00"
    else:
        for cut in (6, 5):
            m = OFFSET.fullmatch(rest[-cut:]) if len(rest) > cut else None
            if m and (cut == 6) == (":" in rest[-cut:]):
                sign, hh, mm = m.groups()
                if int(hh) > 23 or int(mm) > 59:
                    return None
                rest = rest[:-cut]
                zone = "+00:00" if hh == mm == "00" else f"{sign}{hh}:{mm}"
                break
    m = TIME.fullmatch(rest)
    if not m:
        return None
    hh, mi, ss, frac = m.groups()
    if int(hh) > 23 or (mi and int(mi) > 59) or (ss and int(ss) > 59):
        return None
    text_frac = ""
    if frac:
        six = (frac + "000000")[:6]
        text_frac = "" if int(six) == 0 else "." + six
    return f"{date}T{hh}:{mi or '00'}:{ss or '00'}{text_frac}{zone}"


pieces = st.tuples(
    st.sampled_from(["2024", "2023", "0000", "1999", "2400", "2100"]),
    st.sampled_from(["01", "02", "04", "12", "13", "00", "1"]),
    st.sampled_from(["01", "28", "29", "30", "31", "32", "00"]),
    st.sampled_from(["", "T", " ", "t", "  "]),
    st.sampled_from(["", "00", "09", "23", "24", "9"]),
    st.sampled_from(["", ":00", ":59", ":60", ":5"]),
    st.sampled_from(["", ":00", ":59", ":60"]),
    st.sampled_from(["", ".0", ".5", ".123456789", ".000", "."]),
    st.sampled_from(["", "Z", "+05:30", "-0500", "+00:00", "-00:00", "+24:00", "+05:60", "z", "+5"]),
    st.sampled_from(["", " ", "\n", "x"]),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(pieces, min_size=20, max_size=40))
def test_canonical_matches_the_rule(spark, batch):
    texts = ["".join((y, "-", m, "-", d, sep, h, mi, s, f, z, tail)) for y, m, d, sep, h, mi, s, f, z, tail in batch]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.c for r in df.select("t", canonical_timestamp(F.col("t")).alias("c")).collect()}
    for text in texts:
        assert got[text] == expected(text), text
