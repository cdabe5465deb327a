"""Arithmetic on amounts, counts and dates."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    datediff,
    lit,
    rint,
    shiftright,
    when,
)

MONEY_TYPE = "decimal(18,2)"
MONEY_SUM_TYPE = "decimal(28,2)"

# A ``MONEY_TYPE`` amount in cents fits in twice this many bits.
CENTS_SPLIT_BITS = 30

# Year length used by the age feature. Saved models depend on this value.
DAYS_PER_YEAR = 365.5


def coalesce_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def sum_money(amount: Column | str) -> Column:
    """Return the exact sum of the non-null amounts, or null if there are none."""
    return F.sum(amount).cast(MONEY_SUM_TYPE)


def split_cents(cents: Column) -> tuple[Column, Column]:
    """Split a ``MONEY_TYPE`` amount in cents into its high and low bits.

    Either part can be summed over eight billion rows without overflowing a bigint. Spark updates bigint sums in
    place, whereas it deserializes and reserializes a wide decimal sum for every row.
    """
    return shiftright(cents, CENTS_SPLIT_BITS), cents.bitwiseAND(
        2**CENTS_SPLIT_BITS - 1
    )


def combine_cents_to_money(high: Column, low: Column) -> Column:
    """Reconstruct the exact amount from the summed high and low parts of :func:`split_cents`."""
    cents = high.cast("decimal(19,0)") * 2**CENTS_SPLIT_BITS + low
    return (cents * decimal_literal(0.01)).cast(MONEY_SUM_TYPE)


def to_cents(amount: Column) -> Column:
    """Convert an amount to a whole number of cents, stored as a double.

    Sums are exact and order-independent up to 2**53 cents, cannot overflow, and are several times faster in Spark
    than wide decimal sums. Use this wherever the result is a double anyway.
    """
    return rint(amount.cast("double") * 100)


def decimal_literal(number: float | Decimal) -> Column:
    """Create a decimal literal of the number as written, so that e.g. 0.3 times 10 is exactly 3."""
    return lit(Decimal(str(number)))


def share(part: Column, total: Column) -> Column:
    """Return ``part / total`` if ``total`` is positive, otherwise 0.

    Amounts are converted with :func:`to_cents` before dividing, so equal ratios produce identical doubles.
    """
    return when(total > 0, to_cents(part) / to_cents(total)).otherwise(0.0)


def round_half_even(value: Column) -> Column:
    """Round to a whole number, with ties to even. Floating-point noise is removed first so it cannot break ties."""
    return bround(F.round(value, 8))


def age_on(as_of: date) -> Column:
    return F.round(datediff(lit(as_of), "birth_date") / DAYS_PER_YEAR).cast("int")


def tenure_on(as_of: date) -> Column:
    return datediff(lit(as_of), "registration_date")
