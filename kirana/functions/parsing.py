"""Typed values from exported text: dates, timestamps, amounts and numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date must read exactly yyyy-MM-dd: four-digit year, two-digit month and day.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# An event time must read exactly yyyy-MM-ddTHH:mm:ss.
ISO_DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$"
# Plain decimal or scientific notation, optionally signed.
DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(text: Column | str, strict: bool = False) -> Column:
    """Date from text trimmed of outer spaces, read as yyyy-MM-dd naming a real day.

    Anything else (null, empty, other layouts, impossible days, free text)
    is null.  With ``strict`` a non-null value that does not parse fails the
    job, naming the value.
    """
    raw = _col(text)
    trimmed = F.trim(raw)
    parsed = F.when(trimmed.rlike(ISO_DATE), F.try_to_date(trimmed, "yyyy-MM-dd"))
    if not strict:
        return parsed
    return F.when(raw.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit("unparseable date: '"), raw, F.lit("'")))
                  ).otherwise(parsed)


def date_to_timestamp(day: Column) -> Column:
    """Midnight of a date, as a zone-free timestamp."""
    return day.cast("timestamp_ntz")


def parse_event_time(text: Column | str) -> Column:
    """Zone-free timestamp from text reading exactly yyyy-MM-ddTHH:mm:ss, else null."""
    raw = _col(text)
    return F.when(raw.rlike(ISO_DATE_TIME),
                  F.try_to_timestamp(raw, F.lit("yyyy-MM-dd'T'HH:mm:ss")).cast("timestamp_ntz"))


def parse_number(text: Column | str) -> Column:
    """Double from a JSON number or decimal text; NaN, infinities and other text are null."""
    t = F.trim(_col(text))
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def parse_decimal(text: Column | str, scale: int = 10) -> Column:
    """Exact decimal from a JSON number or decimal text, for sums that must not drift."""
    t = F.trim(_col(text))
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast(f"decimal(38,{scale})"))


def parse_amount(text: Column | str, default: float | None = 0.0) -> Column:
    """Amount from display text: commas and the rupee sign removed, outer spaces trimmed.

    Null, empty or unreadable text gives ``default``.
    """
    cleaned = F.trim(F.regexp_replace(_col(text), "[,₹]", ""))
    value = parse_number(cleaned)
    return F.coalesce(value, F.lit(default).cast("double"))
