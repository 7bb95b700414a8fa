"""Date rules: strict ISO parsing, launch-relative weeks and Monday cohorts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from launchcohort.settings import BUCKET_DAYS

# Exactly four digits, dash, two digits, dash, two digits.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_iso_date(text: Column) -> Column:
    """The date when the text is written exactly yyyy-MM-dd and is a real calendar date.

    Other shapes (``2026/11/03``, ``03.11.2026``, ``2026-11-3``, a bare year, blanks) give
    null. A plain cast would accept a bare year, so the shape is checked first.
    """
    return F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def iso_text(day: Column) -> Column:
    """A date written yyyy-MM-dd."""
    return F.date_format(day, "yyyy-MM-dd")


def days_since(day: Column, anchor: Column) -> Column:
    """Whole days from the anchor to the day, negative before it."""
    return F.datediff(day, anchor)


def week_offset(days: Column, bucket_days: int = BUCKET_DAYS) -> Column:
    """1-based week since launch: days 0-6 are week 1, counted from the launch day itself.

    Floor division keeps day -1 in week 0 rather than week 1.
    """
    return (F.floor(days / F.lit(bucket_days)) + 1).cast("int")


def cohort_monday(day: Column) -> Column:
    """The Monday on or before the day (a Sunday belongs to the Monday six days earlier)."""
    return F.trunc(day, "week")


def iso_weekday(day: Column) -> Column:
    """ISO weekday number, 1 for Monday to 7 for Sunday."""
    return (F.weekday(day) + 1).cast("int")


def cohort_label(day: Column) -> Column:
    """Dashboard label such as ``02-Nov-26``; month names are English whatever the locale."""
    return F.date_format(day, "dd-MMM-yy")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))

