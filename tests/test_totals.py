"""Spend is summed using integer arithmetic and must stay exact. All sales data is synthetic."""

from decimal import Decimal

import pytest

from kinscore.operators.totals import sales_totals
from kinscore.sources.parameters import parameter_frame
from tests.support import get_query_plan, collect_sorted_rows

MAX_AMOUNT = "9999999999999999.99"
AMOUNTS_BY_CUSTOMER = {
    1: [MAX_AMOUNT] * 25 + ["0.01"],
    2: [f"-{MAX_AMOUNT}"] * 25,
    3: ["-0.01", "10737418.24", "-10737418.25", None],
    4: [MAX_AMOUNT, f"-{MAX_AMOUNT}"],
    5: [None],
}


def create_sales_df(spark, amounts, amount_type="decimal(18,2)"):
    rows = [
        (key, n % 2, value and Decimal(value))
        for key in amounts
        for n, value in enumerate(amounts[key])
    ]
    return parameter_frame(
        spark, rows, f"customer_id bigint, receipt_id bigint, amount {amount_type}"
    )


@pytest.mark.parametrize("totals", [["spend"], ["spend", "receipts"]])
def test_spend_is_exact_without_decimal_aggregation(spark, totals):
    df = sales_totals(
        create_sales_df(spark, AMOUNTS_BY_CUSTOMER), ["customer_id"], totals
    )
    non_null = {
        key: [Decimal(value) for value in values if value]
        for key, values in AMOUNTS_BY_CUSTOMER.items()
    }
    assert collect_sorted_rows(df, "customer_id", "spend") == [
        (key, sum(values) if values else None) for key, values in non_null.items()
    ]
    assert (
        df.columns == ["customer_id", *totals]
        and ("spend", "decimal(28,2)") in df.dtypes
    )
    # Only a decimal sum has an isEmpty flag in its aggregation buffer.
    assert "isEmpty" not in get_query_plan(df)


def test_fractional_cents_are_summed_before_rounding(spark):
    df = sales_totals(
        create_sales_df(spark, {1: ["0.004"] * 5}, "decimal(18,3)"),
        ["customer_id"],
        ["spend"],
    )
    assert collect_sorted_rows(df) == [(1, Decimal("0.02"))]
