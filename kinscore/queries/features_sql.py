"""The results of :mod:`kinscore.queries.features`, stated in DuckDB SQL."""

from kinscore.queries.common_sql import (
    COFFEE_OR_COCOA,
    IN_AUDIENCE,
    MAIN_RECEIPTS,
    OWN_BRAND,
    PRODUCT_LINES,
    SCORING_AS_OF,
    SCORING_MONTH,
    SCORING_WINDOW,
    VALID_SALE,
    rfm,
    join_and_zero_fill,
)


def general_blocks(window_filter: str, month_filter: str, as_of: str) -> list[str]:
    filters = {"_3m": window_filter, "_1m": month_filter}
    return [
        rfm(f"{MAIN_RECEIPTS} WHERE {predicate}", as_of=as_of, suffix=suffix)
        for suffix, predicate in filters.items()
    ]


def format_blocks(month_filter: str, as_of: str) -> list[str]:
    return [
        rfm(
            f"{MAIN_RECEIPTS} WHERE {month_filter} AND store_format = '{name}'",
            as_of=as_of,
            suffix=f"_{name.lower()}_1m",
        )
        for name in ("MD", "BF", "MK")
    ]


def _related_lines(campaigns: str, level: int, window_filter: str) -> str:
    """Build the SQL for receipt lines matching each campaign's ancestor categories at ``level`` and the top level."""
    campaign_products = (
        f"{campaigns} JOIN products ON list_contains(categories, cat_l2)"
    )
    return f"""
    {PRODUCT_LINES} JOIN (SELECT DISTINCT campaign_id, cat_l0 FROM {campaign_products}) USING (cat_l0)
    SEMI JOIN (SELECT campaign_id, cat_l{level} FROM {campaign_products}) USING (campaign_id, cat_l{level})
    WHERE {window_filter}
    """


def category_blocks(
    campaigns: str, keys: str, window_filter: str, as_of: str
) -> list[str]:
    return [
        rfm(
            _related_lines(campaigns, level, window_filter),
            keys,
            as_of,
            True,
            f"_gr{level}_3m",
        )
        for level in (1, 0)
    ]


def price_blocks(campaigns: str, keys: str, window_filter: str) -> list[str]:
    return [f"""
        SELECT {keys}, count(DISTINCT day) AS active_days_gr{level}_{tier}_3m,
               sum(amount)::DOUBLE AS spend_gr{level}_{tier}_3m, count(*) AS lines_gr{level}_{tier}_3m
        FROM {_related_lines(campaigns, level, window_filter)} AND price_tier = {tier}
        GROUP BY {keys}
        HAVING sum(amount) >= 0
        """ for tier in (1, 2, 3, 4) for level in (1, 0)]


def _join_audience_blocks(blocks: list[str], join_type: str) -> str:
    return (
        f"SELECT * FROM ({join_and_zero_fill(blocks, join_type)}) WHERE {IN_AUDIENCE}"
    )


_HOT_DRINKS = "(SELECT 101 AS campaign_id, ['Coffee', 'Cocoa'] AS categories)"
_DAILY_TOTALS = """
    customer_id, ts::DATE AS day, sum(amount)::DECIMAL(28, 2) AS spend, count(product_id) AS lines,
    count(DISTINCT receipt_id) AS receipts
"""

DAILY_ACTIVITY = f"SELECT {_DAILY_TOTALS} FROM receipt_lines WHERE {VALID_SALE} AND {SCORING_WINDOW} GROUP BY ALL"

DAILY_ACTIVITY_UPSERT = f"""
SELECT {_DAILY_TOTALS},
       max(1 + (loaded_at >= DATE '2023-09-12')::INT + (loaded_at >= DATE '2023-09-14')::INT) AS last_load
FROM receipt_lines
WHERE {VALID_SALE} AND ts IS NOT NULL
GROUP BY ALL
"""

PURCHASE_GAPS = f"""
SELECT *, lag(day) OVER (PARTITION BY customer_id, slice ORDER BY day) AS previous_day,
       (day - previous_day)::INT AS gap_days
FROM (
    SELECT DISTINCT customer_id, unnest([store_format, 'ALL']) AS slice, day FROM {MAIN_RECEIPTS} WHERE {SCORING_WINDOW}
)
"""

RECEIPT_RFM = rfm(f"{MAIN_RECEIPTS} WHERE {SCORING_WINDOW}")

LINE_RFM = rfm(
    f"{PRODUCT_LINES} WHERE {SCORING_WINDOW} AND cat_l1 IS NOT NULL",
    "customer_id, cat_l1",
    lines=True,
)

TIER_TOTALS = f"""
SELECT customer_id, cat_l1, price_tier, count(DISTINCT day) AS active_days, sum(amount)::DECIMAL(28, 2) AS spend,
       count(*) AS lines
FROM {PRODUCT_LINES}
WHERE {SCORING_WINDOW} AND cat_l1 IS NOT NULL AND price_tier BETWEEN 1 AND 4
GROUP BY ALL
HAVING sum(amount) >= 0
"""

STACK_SLICES = rfm(
    f"""
    {MAIN_RECEIPTS}
    JOIN (VALUES ('3m', DATE '2023-06-14'), ('2m', DATE '2023-07-14'), ('1m', DATE '2023-08-14'))
        windows(window_name, first_day) ON day >= first_day AND day < {SCORING_AS_OF}
    """,
    "customer_id, window_name, store_format",
)

CUSTOM_SLICE_RFM = rfm(
    f"""(
        SELECT *, unnest([
            if(cat_l0 = 'Drinks' AND store_format = 'MD', 'md_drinks', NULL),
            if(price_tier IN (3, 4), 'dear', NULL),
            if({COFFEE_OR_COCOA} AND (brand IS NULL OR NOT {OWN_BRAND}), 'rival_coffee', NULL)
        ]) AS slice
        FROM {PRODUCT_LINES} LEFT JOIN stores USING (store_id)
        WHERE {SCORING_WINDOW}
    ) WHERE slice IS NOT NULL""",
    "customer_id, slice",
    lines=True,
)

RFM_BACKFILL = rfm(
    f"""
    {MAIN_RECEIPTS}
    JOIN (SELECT DATE '2023-08-03' + 7 * range::INT AS as_of FROM range(11)) ON day >= as_of - 92 AND day < as_of
    """,
    "as_of, customer_id",
    as_of="as_of",
)

CATEGORY_ANCESTORS = " UNION ALL ".join(f"""
    SELECT campaign_id, {level} AS level, cat_l{level} AS ancestor, count(*) AS own_products, all_products
    FROM campaigns
    JOIN products ON list_contains(categories, cat_l2)
    JOIN (SELECT cat_l{level}, count(*) AS all_products FROM products GROUP BY ALL) USING (cat_l{level})
    GROUP BY ALL
    """ for level in (1, 0))

GENERAL_FEATURES = _join_audience_blocks(
    general_blocks(SCORING_WINDOW, SCORING_MONTH, SCORING_AS_OF), "LEFT"
)

FORMAT_FEATURES = _join_audience_blocks(
    format_blocks(SCORING_MONTH, SCORING_AS_OF), "FULL"
)

CATEGORY_FEATURES = _join_audience_blocks(
    category_blocks(_HOT_DRINKS, "customer_id", SCORING_WINDOW, SCORING_AS_OF), "FULL"
)

PRICE_FEATURES = _join_audience_blocks(
    price_blocks(_HOT_DRINKS, "customer_id", SCORING_WINDOW), "FULL"
)
