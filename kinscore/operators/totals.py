"""Spend, line count and distinct receipt count per key: the first aggregation of every job."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from kinscore.config import TOTALS
from kinscore.functions.measures import (
    MONEY_TYPE,
    split_cents,
    combine_cents_to_money,
    sum_money,
    to_cents,
)


def sales_totals(
    sales: DataFrame,
    keys: Sequence[str],
    totals: Sequence[str] = TOTALS,
    slices: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Aggregate sales to one row per key with the requested ``totals``.

    ``spend`` sums the non-null amounts as a decimal and ``cents`` as a double; both are null if there are none.
    ``lines`` counts rows with a product id and ``receipts`` counts distinct receipt ids. With ``slices``, each total
    is computed per slice as ``<total>_<slice>``, over the rows matching that slice's condition.

    Receipts are counted by pre-aggregating to one row per receipt. This mitigates customer skew and supports any
    number of slices without the row expansion caused by multiple distinct counts.
    """
    conditions = (
        {f"_{name}": condition for name, condition in slices.items()}
        if slices
        else {"": lit(True)}
    )
    agg_specs = [
        (total, total + suffix, condition)
        for suffix, condition in conditions.items()
        for total in totals
    ]
    use_split_cents = "spend" in totals and ("amount", MONEY_TYPE) in sales.dtypes
    if use_split_cents:
        sales = sales.withColumn("_exact_cents", (col("amount") * 100).cast("bigint"))
    if "cents" in totals:
        sales = sales.withColumn("_cents", to_cents(col("amount")))
    agg_exprs, output_cols = {}, []
    for total, name, condition in agg_specs:
        if total == "spend" and use_split_cents:
            cents_parts = dict(
                zip([f"_high_{name}", f"_low_{name}"], split_cents(col("_exact_cents")))
            )
            agg_exprs.update(
                {
                    part_name: F.sum(when(condition, expr))
                    for part_name, expr in cents_parts.items()
                }
            )
            output_cols.append(
                combine_cents_to_money(*map(col, cents_parts)).alias(name)
            )
        else:
            agg_exprs[name] = _total_agg_expr(total, condition)
            output_cols.append(col(name))
    first_pass_aggs = [expr.alias(name) for name, expr in agg_exprs.items()]
    if "receipts" not in totals:
        return sales.groupBy(*keys).agg(*first_pass_aggs).select(*keys, *output_cols)
    per_receipt = sales.groupBy(*keys, "receipt_id").agg(*first_pass_aggs)
    return (
        per_receipt.groupBy(*keys)
        .agg(*map(add_up, agg_exprs))
        .select(*keys, *output_cols)
    )


def add_up(name: str) -> Column:
    """Sum a column of partial totals, preserving its name and type."""
    return (sum_money(name) if name.startswith("spend") else F.sum(name)).alias(name)


def _total_agg_expr(total: str, condition: Column) -> Column:
    if total == "spend":
        return sum_money(when(condition, col("amount")))
    if total == "cents":
        return F.sum(when(condition, col("_cents")))
    if total == "lines":
        return count(when(condition, col("product_id")))
    return F.max(when(condition, 1).otherwise(0))
