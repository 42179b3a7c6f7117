"""Exact money and ratio arithmetic as Spark column expressions.

Money stays decimal end to end.  Ratios of integer counts are rounded half
away from zero with integer arithmetic, so the result never depends on the
scale Spark picks for a decimal division.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(10,2)"
VAT_DIVISOR = "1.19"  # prices include 19 % VAT


def int_div(a: Column, b: Column) -> Column:
    """Exact integer division of non-negative integers (b > 0)."""
    exact = (a - F.pmod(a, b)).cast("decimal(38,0)") / b.cast("decimal(38,0)")
    return exact.cast("long")


def half_up_ratio(num: Column, den: Column, places: int,
                  result_type: str | None = None) -> Column:
    """round(num / den, places) half away from zero, for integer columns.

    Null when ``den`` is 0 or either side is null.
    """
    scale = 10 ** places
    n = num.cast("long")
    d = den.cast("long")
    mag = F.abs(n) * (2 * scale) + F.abs(d)
    q = int_div(mag, F.abs(d) * 2)
    signed = q * F.signum(n).cast("long") * F.signum(d).cast("long")
    out = signed.cast("decimal(38,0)") / F.lit(scale).cast("decimal(38,0)")
    return F.when(d != 0, out.cast(result_type or f"decimal(10,{places})"))


def final_price(base_price: Column, discount_pct: Column) -> Column:
    """base * (1 - pct/100), rounded to cents half away from zero."""
    return F.round(base_price * (F.lit(1) - discount_pct / F.lit(100)), 2).cast(MONEY)


def net_of_vat(total: Column) -> Column:
    """Amount before the 19 % VAT that the total already includes.

    No total in cents lies exactly on a half cent after dividing by 1.19, so
    the intermediate decimal scale cannot change the rounded result.
    """
    return F.round(total / F.lit(VAT_DIVISOR).cast("decimal(3,2)"), 2).cast(MONEY)


def vat_of(total: Column) -> Column:
    """VAT included in a total: total minus its net amount."""
    return (total - net_of_vat(total)).cast(MONEY)


def grouped_thousands(amount: Column, places: int) -> Column:
    """Number with ',' between thousands and '.' before decimals, half up.

    ``format_number`` rounds half to even, so round first (exact on decimals).
    """
    return F.format_number(F.round(amount, places), places)
