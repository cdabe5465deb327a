"""DuckDB SQL fragments shared by the reference queries."""

from __future__ import annotations

from collections.abc import Sequence

TRAINING_WINDOW = "ts >= TIMESTAMP '2023-06-12' AND ts < TIMESTAMP '2023-09-12'"
TRAINING_MONTH = "ts >= TIMESTAMP '2023-08-12' AND ts < TIMESTAMP '2023-09-12'"
TRAINING_AS_OF = "DATE '2023-09-13'"
SCORING_WINDOW = "ts >= TIMESTAMP '2023-06-14' AND ts < TIMESTAMP '2023-09-14'"
SCORING_MONTH = "ts >= TIMESTAMP '2023-08-14' AND ts < TIMESTAMP '2023-09-14'"
SCORING_AS_OF = "DATE '2023-09-14'"

VALID_SALE = "op_type = 1 AND customer_id > 0 AND store_id > 0"
MAIN_FORMAT = "store_format IN ('MD', 'MK', 'BF')"
IN_AUDIENCE = "customer_id IN (SELECT customer_id FROM audience)"
IS_ELIGIBLE = "customer_id IN (SELECT customer_id FROM eligible)"
COFFEE_OR_COCOA = "cat_l2 IN ('Coffee', 'Cocoa')"
OWN_BRAND = "brand IN ('Zorvelle', 'Ombrisk')"

KNOWN_CUSTOMERS = "(SELECT DISTINCT * FROM customers)"

MAIN_RECEIPTS = f"""(
    SELECT *, ts::DATE AS day FROM receipts JOIN stores USING (store_id) WHERE {VALID_SALE} AND {MAIN_FORMAT}
)"""

PRODUCT_LINES = f"(SELECT *, ts::DATE AS day FROM receipt_lines JOIN products USING (product_id) WHERE {VALID_SALE})"

LABEL_LINES = f"""(
    SELECT * FROM {PRODUCT_LINES} JOIN stores USING (store_id) WHERE {TRAINING_WINDOW} AND {IS_ELIGIBLE}
)"""

RECEIPT_FORMULAS = {
    "span_days": "(max(day) - min(day))::INT",
    "recency_days": "min(days_ago)::INT",
    "max_gap": "coalesce(max(gap), 0)::INT",
    "avg_gap": "coalesce(avg(gap), 0)",
    "active_days": "count(*)",
    "spend": "coalesce(sum(day_spend), 0)::DOUBLE",
    "avg_daily_spend": "coalesce(sum(day_spend)::DOUBLE / count(day_spend), 0)",
    "max_daily_spend": "coalesce(max(day_spend), 0)::DOUBLE",
    "min_daily_spend": "coalesce(min(day_spend), 0)::DOUBLE",
    "receipts": "sum(day_receipts)::BIGINT",
}
LINE_FORMULAS = {
    **RECEIPT_FORMULAS,
    "lines": "sum(day_lines)::BIGINT",
    "avg_daily_lines": "avg(day_lines)",
    "max_daily_lines": "max(day_lines)",
    "min_daily_lines": "min(day_lines)",
}


def rfm(
    from_clause: str,
    keys: str = "customer_id",
    as_of: str = SCORING_AS_OF,
    lines: bool = False,
    suffix: str = "",
) -> str:
    """Build the RFM query over the sales in ``from_clause``, excluding keys with any negative daily spend."""
    formulas = LINE_FORMULAS if lines else RECEIPT_FORMULAS
    return f"""
    SELECT {keys}, {", ".join(f"{formula} AS {name}{suffix}" for name, formula in formulas.items())}
    FROM (
        SELECT {keys}, day, {as_of} - day AS days_ago, day - lag(day) OVER (PARTITION BY {keys} ORDER BY day) AS gap,
               sum(amount) AS day_spend, count(*) AS day_lines, count(DISTINCT receipt_id) AS day_receipts
        FROM {from_clause}
        GROUP BY {keys}, day
    )
    GROUP BY {keys}
    HAVING coalesce(min(day_spend), 0) >= 0
    """


def totals(slice_name: str, condition: str = "true") -> str:
    """Build the spend, line count and receipt count aggregates for rows matching ``condition``."""
    return f"""
        coalesce(sum(amount) FILTER ({condition}), 0)::DECIMAL(28, 2) AS spend_{slice_name},
        count(*) FILTER ({condition}) AS lines_{slice_name},
        count(DISTINCT receipt_id) FILTER ({condition}) AS receipts_{slice_name}
    """


def join_and_zero_fill(subqueries: Sequence[str], how: str) -> str:
    """Build SQL that joins feature subqueries on ``customer_id`` and fills nulls with 0."""
    base_query, *other_queries = subqueries
    joins = " ".join(
        f"{how} JOIN ({query}) USING (customer_id)" for query in other_queries
    )
    return f"SELECT coalesce(COLUMNS(*), 0) FROM (SELECT * FROM ({base_query}) {joins})"
