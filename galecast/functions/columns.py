"""Column expressions shared by the jobs; all are JVM built-ins, none is a UDF."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000

# White space removed by strip_ws: ASCII white space and the Unicode space
# characters (no-break space, en/em spaces, line and paragraph separators, ideographic space).
_WS = "[\\s\\x1c-\\x1f\\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]"
_EDGE_WS = f"^{_WS}+|{_WS}+$"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing white space (tabs, new lines and Unicode spaces too)."""
    return F.regexp_replace(col_(c), _EDGE_WS, "")


def fold(c) -> Column:
    """Case- and edge-space-blind form of a name, for loose matching."""
    return F.upper(strip_ws(c))


def as_of_lit(as_of: datetime) -> Column:
    """The run clock as a timestamp literal (an instant, independent of the session zone)."""
    return F.lit(as_of)


def zero_if_null(c) -> Column:
    return F.coalesce(col_(c), F.lit(0))


def whole_hours_between(start, end) -> Column:
    """Whole hours elapsed from instant ``start`` to ``end``, truncated toward zero."""
    return _int_div(F.unix_micros(col_(end)) - F.unix_micros(col_(start)), MICROS_PER_HOUR)


def _int_div(num: Column, den: int) -> Column:
    """Integral division truncating toward zero, as SQL ``div``."""
    quotient = F.when(num >= 0, F.floor(num / F.lit(den))).otherwise(-F.floor(-num / F.lit(den)))
    return quotient.cast("long")


def civil_hour_index(ts) -> Column:
    """Hours since 1970-01-01 00:00 of a civil (zone-less) time, from its date and hour fields."""
    return F.unix_date(F.to_date(col_(ts))).cast("long") * 24 + F.hour(col_(ts))


def civil_micros(ts) -> Column:
    """Microseconds from 1970-01-01 00:00 to a civil time, as if it were UTC."""
    c = col_(ts)
    minutes = civil_hour_index(c) * 60 + F.minute(c)
    return minutes * 60_000_000 + (F.date_part(F.lit("SECOND"), c) * 1_000_000).cast("long")


def hour_boundaries(begin, end) -> Column:
    """Hour boundaries crossed between two civil times (negative if ``end`` is earlier).

    Computed from calendar fields, so no time zone (and no daylight-saving
    shift) enters the count.
    """
    return civil_hour_index(end) - civil_hour_index(begin)


def civil_year_month(ts) -> Column:
    """'yyyy-MM' of a civil time, without converting through a time zone."""
    return F.concat(F.year(col_(ts)).cast("string"), F.lit("-"),
                    F.lpad(F.month(col_(ts)).cast("string"), 2, "0"))


def utc_date(ts) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    days = F.floor(F.unix_micros(col_(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def round_half_away(c, digits: int = 0) -> Column:
    """Round half away from zero (Spark's ``round`` on doubles does exactly this)."""
    return F.round(col_(c), digits)


def whole_dollars_text(c) -> Column:
    """Money as plain digits: rounded half away from zero to whole dollars.

    Integer amounts pass through ``round`` unchanged (no detour through
    double, which would lose digits above 2**53).
    """
    return round_half_away(col_(c), 0).cast("decimal(38,0)").cast("string")


def integer_text(c) -> Column:
    return col_(c).cast("long").cast("string")


def one_decimal_text(c) -> Column:
    """A number rounded half away from zero to one decimal, printed without exponent."""
    return round_half_away(col_(c).cast("double"), 1).cast("decimal(38,1)").cast("string")


def digit_count(c) -> Column:
    """Digits of the integer part of a non-negative number (0 has one digit)."""
    whole = F.floor(F.abs(col_(c).cast("double"))).cast("decimal(38,0)")
    return F.length(whole.cast("string"))


def cell(c) -> Column:
    """One-degree grid index: a coordinate rounded half away from zero."""
    return round_half_away(col_(c), 0).cast("int")


def sorted_join(values: Column, sep: str = ", ") -> Column:
    """Distinct values ascending, joined; NULL when there are none."""
    arr = F.array_sort(values)
    return F.when(F.size(arr) > 0, F.array_join(arr, sep))


def row_fingerprint(cols: list[str]) -> list[Column]:
    """Two 64-bit hashes that together identify a row's values (NULLs included).

    Spark's hash skips NULL inputs, so a bit mask of which columns are NULL
    is hashed too; the second hash runs over the columns in reverse order
    from a different start value. Grouping on the 128-bit pair instead of on
    every column keeps wide text out of the shuffle; two different rows
    share both hashes with probability around 2**-128 per pair.
    """
    mask = F.lit(0).cast("long")
    for i, c in enumerate(cols):
        mask = mask + F.when(F.col(c).isNull(), F.lit(1 << i)).otherwise(F.lit(0)).cast("long")
    first = F.xxhash64(F.lit("fingerprint-a"), mask, *[F.col(c) for c in cols])
    second = F.xxhash64(F.lit("fingerprint-b"), *[F.col(c) for c in reversed(cols)], mask)
    return [first.alias("_fp1"), second.alias("_fp2")]
