"""ISO 8601 event timestamps: validation, canonical text and instants.

A timestamp is valid when it is a real calendar date ``yyyy-MM-dd`` (year not 0000), optionally
followed by ``T`` or one space and ``HH``, ``HH:mm`` or ``HH:mm:ss`` with an optional fraction,
then optionally ``Z`` or an offset ``+HH:mm``/``+HHmm`` (hours up to 23). Nothing else is
allowed, not even surrounding white space.

The canonical text is ``yyyy-MM-ddTHH:mm:ss``, then ``.`` and six fraction digits unless the
fraction is zero, then the offset as ``+HH:mm`` (``Z`` and ``-00:00`` become ``+00:00``). Local
time is kept as written; nothing is converted to UTC. An instant reads the text as local time
minus its offset, and as UTC when it has none.

Spark's timestamp cast is not an ISO 8601 check (it accepts ``2024`` and padded text and
rejects ``+02:00`` offsets), so the text is matched by one pattern and split into its parts in
a single regex pass; only the date part is cast, for the calendar check. Callers that need
both the check and the canonical text should evaluate ``timestamp_split`` once per row and
derive both from it, which also keeps the generated code small enough for the JIT.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Groups: 1 date, 2 time text (HH, HH:mm or HH:mm:ss), 3 fraction digits, 4 offset (Z or +-HH[:]mm).
TIMESTAMP_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})"
    r"(?:[T ]((?:[01]\d|2[0-3])(?::[0-5]\d(?::[0-5]\d)?)?)(?:(?<=:\d\d:\d\d)\.(\d+))?"
    r"(Z|[+-](?:[01]\d|2[0-3]):?[0-5]\d)?)?\z"
)


def timestamp_split(text: Column) -> Column:
    """The text rewritten as its four pattern groups and split on ``|`` (one regex pass).

    Text that does not match is left as it was, so its split has as many parts as it has ``|``
    plus one; see ``split_is_valid``.
    """
    return F.split(F.regexp_replace(text, TIMESTAMP_PATTERN, "$1|$2|$3|$4"), r"\|", -1)


def split_is_valid(split: Column, text: Column) -> Column:
    """True when ``text`` matched (four parts, no ``|`` in it) and names a real calendar date.

    The calendar check is a cast of the ``yyyy-MM-dd`` part to DATE, which rejects days past
    the month's end; year 0000 is excluded explicitly. Never null.
    """
    date_text = split[0]
    shaped = (F.size(split) == 4) & ~text.contains("|")
    real = date_text.try_cast("date").isNotNull() & ~date_text.startswith("0000")
    return F.coalesce(shaped & real, F.lit(False))


def split_canonical(split: Column) -> Column:
    """Canonical text built from the parts of valid text (meaningless for invalid text).

    The time is the written time text with ``:00`` appended twice and cut to eight
    characters, which fills in missing minutes and seconds.
    """
    time_text = F.substring(F.concat(F.when(split[1] == "", F.lit("00")).otherwise(split[1]), F.lit(":00:00")), 1, 8)
    frac = F.rpad(F.substring(split[2], 1, 6), 6, "0")
    frac_text = F.when(frac.rlike("^0+$") | (split[2] == ""), F.lit("")).otherwise(F.concat(F.lit("."), frac))
    offset = F.regexp_replace(split[3], r"^([+-]\d{2}):?(\d{2})$", "$1:$2")
    offset = F.when(offset.isin("Z", "-00:00"), F.lit("+00:00")).otherwise(offset)
    return F.concat(split[0], F.lit("T"), time_text, frac_text, offset)


def is_valid_timestamp(text: Column) -> Column:
    """True for valid timestamp text, false for invalid text (null for null)."""
    return F.when(text.isNotNull(), split_is_valid(timestamp_split(text), text))


def canonical_timestamp(text: Column) -> Column:
    """Canonical text of a valid timestamp, else null."""
    split = timestamp_split(text)
    return F.when(split_is_valid(split, text), split_canonical(split))


def timestamp_instant(canonical: Column) -> Column:
    """The instant (``TIMESTAMP``) of canonical timestamp text; offset applied, none means UTC.

    Text without an offset gets ``+00:00`` appended, then one pattern parses the local time as UTC and the
    offset is subtracted, as Spark's own zones end at 18 hours; text that is not canonical gives null. The lambda
    refers to the canonical text once, which keeps generated code small when it is itself an expression.
    """
    with_zone = F.regexp_replace(canonical, r"^(.{19}(?:\.\d{6})?)$", "$1+00:00")

    def instant(text: Column) -> Column:
        size = F.length(text)
        local = F.try_to_timestamp(F.concat(F.substring(text, F.lit(1), size - 6), F.lit("Z")), F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]X"))
        minutes = F.substring(text, size - 4, F.lit(2)).try_cast("int") * 60 + F.substring(text, size - 1, F.lit(2)).try_cast("int")
        signed = F.when(F.substring(text, size - 5, F.lit(1)) == "-", -minutes).otherwise(minutes)
        return local - F.make_dt_interval(mins=signed)

    return F.transform(F.array(with_zone), instant)[0]


def timestamp_epoch_micros(canonical: Column) -> Column:
    """Microseconds since the epoch of canonical timestamp text."""
    return F.unix_micros(timestamp_instant(canonical))


def ntz_epoch_micros(ntz: Column) -> Column:
    """Microseconds since the epoch of a ``TIMESTAMP_NTZ`` read as UTC, whatever the session zone."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ntz)
