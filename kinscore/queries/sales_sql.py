"""The results of :mod:`kinscore.queries.sales`, stated in DuckDB SQL."""

from kinscore.queries.common_sql import (
    COFFEE_OR_COCOA,
    IN_AUDIENCE,
    LABEL_LINES,
    MAIN_FORMAT,
    MAIN_RECEIPTS,
    PRODUCT_LINES,
    SCORING_MONTH,
    SCORING_WINDOW,
    TRAINING_WINDOW,
    VALID_SALE,
)

_LINE_COLUMNS = "customer_id, receipt_id, product_id, amount, day"
_ATTRIBUTES = (
    "cat_l0, cat_l1, cat_l2, product_group, maker, brand, product_line, price_tier"
)
_REFERENCED_TABLES = {
    "receipt_id": "receipts",
    "product_id": "products",
    "store_id": "stores",
}
_FOREIGN_KEYS = {
    "receipt_lines": ("receipt_id", "customer_id", "product_id", "store_id"),
    "receipts": ("customer_id", "store_id"),
    "eligible": ("customer_id",),
    "audience": ("customer_id",),
    "segments": ("external_id",),
}

READ_SOURCES = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count(link) AS null_rows, count(DISTINCT link) AS distinct_values,
           count(link) FILTER (home IS NULL) AS unmatched_rows,
           count(DISTINCT link) FILTER (home IS NULL) AS unmatched_values
    FROM (SELECT {column} AS link FROM {table})
    LEFT JOIN (SELECT DISTINCT {column} AS home FROM {_REFERENCED_TABLES.get(column, "customers")}) ON link = home
    """ for table, columns in _FOREIGN_KEYS.items() for column in columns)

AUDIENCE_SOURCE = f"""
SELECT source, customer_id, count(*) AS mentions, customer_id IN (SELECT customer_id FROM customers) AS known
FROM (
    SELECT 'table' AS source, customer_id FROM audience
    UNION ALL
    SELECT 'query', customer_id FROM receipts JOIN stores USING (store_id)
    WHERE op_type = 1 AND {SCORING_MONTH} AND store_format = 'MK'
)
WHERE customer_id IS NOT NULL
GROUP BY source, customer_id
"""

CAMPAIGN_CHECK = f"""
WITH lists AS (
    SELECT campaign_id, coalesce(len(brands), 0) > 0 AS branded, list_sort(list_distinct(categories)) AS categories,
           coalesce(list_sort(list_distinct(brands)), []) AS brands
    FROM campaigns
), targets AS (
    SELECT campaign_id, product_id, NOT branded OR list_contains(brands, brand) AS targeted
    FROM lists JOIN products ON list_contains(categories, cat_l2)
)
SELECT campaign_id, if(branded, 'brand', 'category') AS mode,
       lower('cat_' || coalesce(array_to_string(categories, ', '), '')
             || if(branded, '_brand_' || coalesce(array_to_string(brands, ', '), ''), '')) AS model_key,
       len(categories) - (SELECT count(DISTINCT cat_l2) FROM products WHERE list_contains(categories, cat_l2))
           AS unknown_categories,
       len(brands) - (SELECT count(DISTINCT brand) FROM products WHERE list_contains(brands, brand)) AS unknown_brands,
       (SELECT count(*) FROM targets t WHERE t.campaign_id = lists.campaign_id) AS category_products,
       (SELECT count(*) FROM targets t WHERE t.campaign_id = lists.campaign_id AND targeted) AS target_products,
       (SELECT count(*) FROM targets t JOIN receipt_lines USING (product_id)
        WHERE t.campaign_id = lists.campaign_id AND targeted AND {VALID_SALE} AND {TRAINING_WINDOW}) AS target_lines
FROM lists
"""

VALID_SALES = " UNION ALL ".join(f"""
    SELECT '{table}' AS source,
           CASE WHEN ts IS NULL THEN 'no_time'
                WHEN NOT ({TRAINING_WINDOW}) THEN 'outside_window'
                WHEN op_type IS DISTINCT FROM 1 THEN 'not_sale'
                WHEN coalesce(customer_id, 0) <= 0 THEN 'no_customer'
                WHEN coalesce(store_id, 0) <= 0 THEN 'no_store'
                ELSE 'valid' END AS status,
           count(*) AS row_count, count(DISTINCT receipt_id) AS receipts,
           coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount
    FROM {table}
    GROUP BY status
    """ for table in ("receipts", "receipt_lines"))

BRAND_LABEL_LINES = f"""
SELECT {_LINE_COLUMNS}, store_format, {_ATTRIBUTES}
FROM {LABEL_LINES}
WHERE cat_l2 IN (SELECT unnest(categories) FROM campaigns WHERE len(brands) > 0)
"""

CATEGORY_LABEL_LINES = f"SELECT {_LINE_COLUMNS}, store_format, {_ATTRIBUTES} FROM {LABEL_LINES} WHERE {MAIN_FORMAT}"

COHORT_LINES = f"""
SELECT {_LINE_COLUMNS}, {_ATTRIBUTES}
FROM {PRODUCT_LINES}
WHERE {SCORING_WINDOW} AND {IN_AUDIENCE} AND cat_l0 IN (SELECT cat_l0 FROM products WHERE {COFFEE_OR_COCOA})
"""

COHORT_RECEIPTS = f"""
SELECT customer_id, receipt_id, amount, day, store_format FROM {MAIN_RECEIPTS} WHERE {SCORING_WINDOW} AND {IN_AUDIENCE}
"""

PERIOD_SPINE = f"""
WITH spine AS (
    SELECT period_days, region, DATE '2023-06-12' + unnest(range(0, 92, period_days))::INT AS period_start
    FROM (SELECT DISTINCT region, unnest([1, 7]) AS period_days FROM stores WHERE region IS NOT NULL)
), sales AS (
    SELECT * FROM receipts JOIN stores USING (store_id) WHERE {VALID_SALE} AND {TRAINING_WINDOW}
)
SELECT period_days, period_start, least(period_start + period_days, DATE '2023-09-12') AS period_end, spine.region,
       count(DISTINCT customer_id) AS customers, count(DISTINCT receipt_id) AS receipts,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS spend
FROM spine LEFT JOIN sales ON sales.region = spine.region AND ts >= period_start AND ts < period_start + period_days
GROUP BY period_days, period_start, spine.region
"""
