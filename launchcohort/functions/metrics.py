"""Ad-week metrics: return on ad spend, the hit rule and rate rounding."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from launchcohort.settings import MIN_PURCHASES, MIN_ROAS


def roas(revenue: Column, spend: Column) -> Column:
    """revenue / spend when spend is positive, else 0.0 (also when there is revenue).

    Never null and never infinite; a null sum counts as 0.
    """
    return F.when(
        F.coalesce(spend > 0, F.lit(False)),
        F.coalesce(revenue, F.lit(0)).cast("double") / spend.cast("double"),
    ).otherwise(F.lit(0.0))


def hit_flag(
    purchases: Column,
    spend: Column,
    revenue: Column,
    min_purchases: int = MIN_PURCHASES,
    min_roas: Decimal = MIN_ROAS,
) -> Column:
    """1 when the week alone has enough purchases and revenue >= min_roas * spend, else 0.

    The ROAS test is done on the exact decimal sums (spend 4.15 with revenue 5.81 is a hit),
    and a week without spend is never a hit.
    """
    ok = (
        (F.coalesce(purchases, F.lit(0)) >= min_purchases)
        & (F.coalesce(spend, F.lit(0)) > 0)
        & (F.coalesce(revenue, F.lit(0)) >= F.lit(min_roas) * spend)
    )
    return F.coalesce(ok, F.lit(False)).cast("int")


def round_half_even_1(x: Column) -> Column:
    """Round to one decimal, half to even, on the scaled double (0.25 -> 0.2, 6.25 -> 6.2)."""
    return F.rint(x * 10) / 10


def percent(part: Column, whole: Column) -> Column:
    """part / whole * 100 as a double; 0 when whole is 0 or null."""
    return F.when(F.coalesce(whole, F.lit(0)) > 0, part.cast("double") / whole.cast("double") * 100).otherwise(F.lit(0.0))
