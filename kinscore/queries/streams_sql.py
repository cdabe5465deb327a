"""The final tables of :mod:`kinscore.queries.streams`, stated in DuckDB SQL over the whole input at once."""

from kinscore.queries.common_sql import LABEL_LINES, MAIN_RECEIPTS, totals
from kinscore.queries.features_sql import RECEIPT_RFM

STREAM_SALES_EXTRACT = f"""
SELECT customer_id, receipt_id, amount, day, store_format, loaded_at FROM {MAIN_RECEIPTS} WHERE ts IS NOT NULL
"""

STREAM_DAILY_ACTIVITY = f"""
SELECT customer_id, day, sum(amount)::DECIMAL(28, 2) AS spend, count(DISTINCT receipt_id) AS receipts
FROM ({STREAM_SALES_EXTRACT})
GROUP BY customer_id, day
"""

STREAM_RECEIPT_RFM = RECEIPT_RFM

STREAM_BRAND_AFFINITY = f"""
SELECT campaign_id, customer_id, {totals("category")}, {totals("brand", "list_contains(brands, brand)")}
FROM {LABEL_LINES} JOIN campaigns ON len(brands) > 0 AND list_contains(categories, cat_l2)
GROUP BY campaign_id, customer_id
"""
