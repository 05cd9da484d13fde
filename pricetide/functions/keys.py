"""Dates, surrogate keys and exact decimal rounding."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(period: Column) -> Column:
    """First day of a ``YYYY-MM`` period (``2024-2`` is accepted as well)."""
    return F.concat(period, F.lit("-01")).cast("date")


def hex_key(*parts: Column) -> Column:
    """Lower-case hex MD5 of the parts joined with '|'; NULL parts are skipped
    together with their separator, so callers coalesce parts that must stay."""
    return F.md5(F.concat_ws("|", *[p.cast("string") for p in parts]))


def round_half_away(value: Column, scale: int, precision: int = 32) -> Column:
    """Round a decimal half away from zero (Spark's decimal cast does that)."""
    return value.cast(f"decimal({precision},{scale})")


def exact_ratio(num: Column, den: Column, places: int, precision: int = 32,
                in_scale: int = 6) -> Column:
    """num / den rounded half away from zero to ``places`` decimals, exactly.

    Both inputs are decimals (or integers) with at most ``in_scale`` decimals.
    They are scaled to integers and divided with a remainder, so the result is
    rounded once, from the exact quotient. A zero or NULL denominator gives NULL.
    """
    k = F.lit(10 ** in_scale)
    a = (num.cast("decimal(30,6)") * k).cast("decimal(30,0)")
    b = (den.cast("decimal(30,6)") * k).cast("decimal(30,0)")
    two_b = (F.abs(b) * F.lit(2)).cast("decimal(31,0)")
    n2 = (F.abs(a) * F.lit(2 * 10 ** places) + F.abs(b)).cast("decimal(38,0)")
    q = ((n2 - n2 % two_b) / two_b).cast("decimal(31,0)")
    negative = (a < 0) != (b < 0)
    signed = F.when(negative & (a != 0), -q).otherwise(q)
    unit = F.lit(Decimal(1).scaleb(-places))
    return F.when(b != 0, (signed * unit).cast(f"decimal({precision},{places})"))
