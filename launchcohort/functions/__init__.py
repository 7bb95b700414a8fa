"""Column expressions shared by the operators; all are built-in Spark functions."""

from launchcohort.functions.actions import (
    actions_or_empty,
    purchase_count,
    purchase_types,
    purchase_value,
)
from launchcohort.functions.dates import (
    cohort_label,
    cohort_monday,
    days_since,
    iso_text,
    iso_weekday,
    parse_iso_date,
    utc_date,
    week_offset,
)
from launchcohort.functions.metrics import hit_flag, percent, roas, round_half_even_1
from launchcohort.functions.numbers import (
    is_finite,
    non_finite_to_null,
    parse_count,
    parse_money,
    parse_ratio,
)
from launchcohort.functions.text import name_contains, optional_name_filter

__all__ = [
    "actions_or_empty", "purchase_count", "purchase_types", "purchase_value",
    "cohort_label", "cohort_monday", "days_since", "iso_text", "iso_weekday",
    "parse_iso_date", "utc_date", "week_offset", "hit_flag", "percent", "roas", "round_half_even_1",
    "is_finite", "non_finite_to_null", "parse_count", "parse_money", "parse_ratio",
    "name_contains", "optional_name_filter",
]
