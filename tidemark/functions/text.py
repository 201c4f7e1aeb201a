"""Column expressions that turn raw text cells into typed values.

All of them are native Spark expressions (no Python per row), NULL-safe and
ANSI-safe: anything that does not parse becomes NULL instead of failing the
job, so a single dirty cell never stops a load.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.schema import NA_TOKENS

# A finite plain or exponent decimal, optionally signed: 23.4, -1, .5, 1e3.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Date and time text accepted from station feeds:
# YYYY-MM-DD, a space or T, HH:MM, optional :SS with optional fraction,
# optionally followed by Z or a +HH:MM / -HH:MM offset.
STATION_TIME_PATTERN = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]([0-9]{2}):([0-9]{2})"
    r"(:([0-9]{2})(\.[0-9]+)?)?(Z|([+-])([0-9]{2}):([0-9]{2}))?$"
)

_POS_INF = float("inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Characters removed from both ends of a text cell: space, tab, newline,
# carriage return, form feed and vertical tab.
WHITESPACE = " \t\n\r\f\u000b"


def strip_text(c: Column | str) -> Column:
    """Text with leading and trailing whitespace removed (tabs included)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def is_missing_text(c: Column | str) -> Column:
    """True for NULL or one of the CSV missing-value tokens, compared exactly."""
    c = _col(c)
    return c.isNull() | c.isin(*NA_TOKENS)


def is_number_text(c: Column | str) -> Column:
    """True when the trimmed text is a finite plain or exponent decimal."""
    t = strip_text(c)
    v = t.try_cast("double")
    return F.coalesce(t.rlike(NUMBER_PATTERN) & (F.abs(v) < F.lit(_POS_INF)), F.lit(False))


def number_or_null(c: Column | str) -> Column:
    """The number a cell holds, else NULL (NaN, MM, Dry, blanks, words, inf)."""
    return number_from_stripped(strip_text(c))


def number_from_stripped(t: Column) -> Column:
    """:func:`number_or_null` for text that is already stripped."""
    v = t.try_cast("double")
    return F.when(t.rlike(NUMBER_PATTERN) & (F.abs(v) < F.lit(_POS_INF)), v)


def whole_number_or_null(c: Column | str) -> Column:
    """A whole number as a long ('1400' and '1400.0' both give 1400), else NULL."""
    return whole_from_number(number_or_null(c))


def whole_from_number(v: Column) -> Column:
    """A parsed double as a long when it is a whole number, else NULL."""
    return F.when((v % 1) == 0, v.try_cast("long"))


def _in_range(c: Column, lo: int, hi: int) -> Column:
    return (c >= F.lit(lo)) & (c <= F.lit(hi))


def timestamp_from_parts(year: Column, month: Column, day: Column,
                         hour: Column, minute: Column,
                         second: Column | None = None) -> Column:
    """A timestamp without zone from numeric parts, NULL when not a real instant.

    Years are limited to 1-9999, hours to 0-23 and minutes to 0-59; a
    calendar date that does not exist (30 February) gives NULL.
    """
    sec = F.lit(0).cast("decimal(8,6)") if second is None else second
    ok = (_in_range(year, 1, 9999) & _in_range(hour, 0, 23) & _in_range(minute, 0, 59))
    return F.when(ok, F.try_make_timestamp_ntz(
        year.try_cast("int"), month.try_cast("int"), day.try_cast("int"),
        hour.try_cast("int"), minute.try_cast("int"), sec))


def hhmm_timestamp(year: Column, month: Column, day: Column, hhmm: Column) -> Column:
    """Timestamp from whole-number date parts and an unpadded HHMM integer.

    ``30`` is 00:30; ``2400`` and minute ``60`` give NULL.
    """
    hour = F.when(hhmm >= 0, (hhmm / 100).cast("long"))
    minute = F.when(hhmm >= 0, hhmm % 100)
    return timestamp_from_parts(year, month, day, hour, minute)


def station_timestamp(c: Column | str) -> Column:
    """Parse free-text station time into UTC wall time without zone.

    Accepts ``YYYY-MM-DD HH:MM[:SS[.f]]`` with a space or ``T`` and an
    optional ``Z`` or ``±HH:MM`` offset, after trimming. Offsets are
    removed by converting to UTC. Anything else gives NULL.
    """
    return station_timestamp_from_stripped(strip_text(c))


def station_timestamp_from_stripped(t: Column) -> Column:
    """:func:`station_timestamp` for text that is already stripped.

    One regular expression validates the layout. The time before the zone is then in a
    form that Spark's own cast reads, which is faster than building it from its fields.
    """
    n = F.length(t)
    # A zone offset, when present, is the last six characters: sign, HH, ':', MM.
    sign = t.substr(n - F.lit(5), F.lit(1))
    has_zone = sign.isin("+", "-")
    off_h = t.substr(n - F.lit(4), F.lit(2)).try_cast("int")
    off_m = t.substr(n - F.lit(1), F.lit(2)).try_cast("int")
    local = F.when(has_zone, t.substr(F.lit(1), n - F.lit(6))).otherwise(F.rtrim(t, F.lit("Z"))).try_cast("timestamp_ntz")
    local = F.when(F.year(local) >= 1, local)
    minutes = off_h * 60 + off_m
    utc = F.timestamp_add("MINUTE", F.when(sign == "-", minutes).otherwise(-minutes), local)
    return F.when(t.rlike(STATION_TIME_PATTERN), F.when(~has_zone, local).when(
        _in_range(off_h, 0, 23) & _in_range(off_m, 0, 59), utc))


def season_timestamp(label: Column | str) -> Column:
    """Date of a survey season from its column label.

    The label is cut at its first ``(``, trimmed and split on ``_``; the last
    part is the year. A first part containing ``pre`` (any case) means
    1 June, else ``post`` means 1 November, at 00:00. Otherwise NULL.
    """
    head = F.trim(F.substring_index(_col(label), "(", 1))
    parts = F.split(head, "_")
    first = F.lower(F.element_at(parts, 1))
    last = strip_text(F.element_at(parts, -1))
    year = F.when(last.rlike(r"^[+-]?[0-9]+$"), last.try_cast("int"))
    month = (F.when(first.contains("pre"), F.lit(6))
             .when(first.contains("post"), F.lit(11)))
    return F.when(month.isNotNull(), timestamp_from_parts(
        year, month, F.lit(1), F.lit(0), F.lit(0)))


def label_token(label: Column | str) -> Column:
    """A column label with every character but Unicode letters, digits and _ removed."""
    return F.regexp_replace(_col(label), r"[^\p{L}\p{N}_]", "")
