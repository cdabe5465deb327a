"""The results of :mod:`kinscore.queries.labels`, stated in DuckDB SQL."""

from kinscore.queries.common_sql import (
    COFFEE_OR_COCOA,
    LABEL_LINES,
    MAIN_FORMAT,
    OWN_BRAND,
    totals,
)

IN_BASE = f"if(len(brands) > 0, list_contains(categories, cat_l2), {MAIN_FORMAT})"
IN_TARGET = "if(len(brands) > 0, list_contains(brands, brand), list_contains(categories, cat_l2))"


def share_columns(numerator: str, denominator: str) -> str:
    return ", ".join(
        f"if({total}_{denominator} > 0, {total}_{numerator} / {total}_{denominator}, 0) AS {total}_share"
        for total in ("spend", "lines", "receipts")
    )


def with_percentile_label(
    source_sql: str, measure: str, partition_clause: str = "", percentile: int = 30
) -> str:
    """Build SQL that labels rows at or above a percentile of the positive values, comparing ranks for exactness."""
    buyer_count = f"count(*) FILTER ({measure} > 0)"
    return f"""
    SELECT *, quantile_cont({measure}::DOUBLE, {percentile / 100}) FILTER ({measure} > 0) OVER ({partition_clause}) AS threshold,
           ({measure} > 0 AND 100 * ({buyer_count} OVER ({partition_clause} ORDER BY {measure}) - 1)
                              >= {percentile} * ({buyer_count} OVER ({partition_clause}) - 1))::INT AS label
    FROM ({source_sql})
    """


BRAND_TOTALS = f"""
SELECT customer_id, {totals("category")}, {totals("brand", OWN_BRAND)}
FROM {LABEL_LINES}
WHERE {COFFEE_OR_COCOA}
GROUP BY customer_id
HAVING sum(amount) >= 0 AND spend_brand >= 0
"""

BRAND_SHARES = f"SELECT *, {share_columns('brand', 'category')} FROM ({BRAND_TOTALS})"

BRAND_AFFINITY = f"SELECT * EXCLUDE (threshold) FROM ({with_percentile_label(BRAND_SHARES, 'spend_brand')})"

PRODUCT_LINE_AFFINITY = f"""
SELECT *, {share_columns("product_line", "category")}
FROM (
    SELECT campaign_id, customer_id, {totals("category")}, {totals("brand", "list_contains(brands, brand)")},
           {totals("product_line", "list_contains(brands, brand) AND sales.product_line = campaigns.product_line")}
    FROM {LABEL_LINES} sales JOIN campaigns ON list_contains(categories, cat_l2)
    WHERE len(brands) > 0 AND campaigns.product_line IS NOT NULL
    GROUP BY campaign_id, customer_id
    HAVING sum(amount) >= 0 AND spend_brand >= 0 AND spend_product_line >= 0
)
"""

CATEGORY_AFFINITY = f"""
SELECT *, {share_columns("category", "total")}
FROM (
    SELECT campaign_id, customer_id, {totals("total")}, {totals("category", "list_contains(categories, cat_l2)")}
    FROM {LABEL_LINES} JOIN campaigns ON {MAIN_FORMAT} AND coalesce(len(brands), 0) = 0
    GROUP BY campaign_id, customer_id
    HAVING sum(amount) >= 0 AND spend_category >= 0
)
"""

_CAMPAIGN_SPENDS = f"""
SELECT campaign_id, customer_id, sum(amount)::DECIMAL(28, 2) AS spend_base,
       coalesce(sum(amount) FILTER ({IN_TARGET}), 0)::DECIMAL(28, 2) AS spend_target
FROM {LABEL_LINES} JOIN campaigns ON {IN_BASE}
GROUP BY campaign_id, customer_id
"""

CAMPAIGN_LABELS = with_percentile_label(
    f"{_CAMPAIGN_SPENDS} HAVING spend_base >= 0 AND spend_target >= 0",
    "spend_target",
    "PARTITION BY campaign_id",
)

CLASS_BALANCE = f"""
SELECT campaign_id, count(customer_id) AS cohort, count(customer_id) - count(label) AS dropped,
       count(*) FILTER (label = 1) AS positives,
       count(*) FILTER (label = 0 AND labels.spend_target > 0) AS light_buyers,
       count(*) FILTER (labels.spend_target = 0) AS non_buyers, avg(label) AS positive_rate
FROM campaigns
LEFT JOIN ({_CAMPAIGN_SPENDS}) USING (campaign_id)
LEFT JOIN ({CAMPAIGN_LABELS}) labels USING (campaign_id, customer_id)
GROUP BY campaign_id
"""

MAKER_SHARE_LABEL = with_percentile_label(
    f"""
    SELECT customer_id, sum(amount)::DECIMAL(28, 2) AS spend_category,
           coalesce(sum(amount) FILTER (maker = 'Drovanth'), 0)::DECIMAL(28, 2) AS spend_maker,
           if(spend_category > 0, (spend_maker * 100)::HUGEINT / (spend_category * 100)::HUGEINT, 0) AS spend_share
    FROM {LABEL_LINES}
    WHERE cat_l1 = 'Hot drinks' AND store_format IN ('MD', 'MK')
    GROUP BY customer_id
    HAVING spend_category >= 0 AND spend_maker >= 0
    """,
    "spend_share",
)

_PAIR_BUYERS = f"""
SELECT cat_l2, brand, sum(amount) AS spend
FROM {LABEL_LINES}
WHERE cat_l2 IS NOT NULL
GROUP BY customer_id, cat_l2, brand
QUALIFY sum(sum(amount)) OVER (PARTITION BY customer_id, cat_l2) >= 0 AND spend > 0 AND brand IS NOT NULL
"""

LABEL_THRESHOLD = f"""
SELECT cat_l2, brand, count(*) AS buyers, max(threshold) AS threshold, sum(label)::BIGINT AS heavy_buyers
FROM ({with_percentile_label(_PAIR_BUYERS, "spend", "PARTITION BY cat_l2, brand")})
GROUP BY cat_l2, brand
"""
