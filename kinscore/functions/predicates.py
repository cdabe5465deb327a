"""Row filter predicates. String matching is always exact, and nulls never match."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from datetime import date
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, isnan, lit

from kinscore.config import Period

# Operation type code for sales; returns and other point-of-sale operations use other codes.
SALE_OP_TYPE = 1


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def coalesce_false(condition: Column) -> Column:
    """Treat a null condition as false, so that it can be safely negated or stored."""
    return coalesce(condition, lit(False))


def is_sale() -> Column:
    return col("op_type") == SALE_OP_TYPE


def has_loyalty_card() -> Column:
    """Match loyalty card purchases. Purchases without a card have a zero, negative or null customer id."""
    return col("customer_id") > 0


def at_real_store() -> Column:
    """Match rows from real stores. Store ids of 0 and below are for system use."""
    return col("store_id") > 0


def is_valid_sale() -> Column:
    return is_sale() & has_loyalty_card() & at_real_store()


def midnight(day: date) -> Column:
    """Return the start of ``day`` in point-of-sale local time, regardless of the session time zone."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def timestamp_in_period(period: Period) -> Column:
    return (col("ts") >= midnight(period.begin)) & (col("ts") < midnight(period.end))


def day_in_period(period: Period) -> Column:
    return (col("day") >= period.begin) & (col("day") < period.end)


def format_in(formats: Iterable[str]) -> Column:
    return col("store_format").isin(list(formats))


def category_in(names: Iterable[str], column: str = "cat_l2") -> Column:
    return col(column).isin(list(names))


def price_tier_in(tiers: Iterable[int]) -> Column:
    return col("price_tier").isin(list(tiers))


def is_non_negative(value: Column) -> Column:
    """Match non-negative values, excluding null and NaN. Spark orders NaN above all numbers, hence the extra check."""
    return (value >= 0) & ~isnan(value)


def has_label() -> Column:
    return col("label").isin(0, 1)


def has_probability() -> Column:
    return col("score").between(0.0, 1.0)
