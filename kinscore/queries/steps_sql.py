"""The results of :mod:`kinscore.queries.steps`, stated in DuckDB SQL."""

from kinscore.queries.common_sql import (
    IN_AUDIENCE,
    LABEL_LINES,
    MAIN_RECEIPTS,
    PRODUCT_LINES,
    SCORING_AS_OF,
    SCORING_WINDOW,
    totals,
    join_and_zero_fill,
)
from kinscore.queries.features_sql import (
    DAILY_ACTIVITY,
    GENERAL_FEATURES,
    PRICE_FEATURES,
)
from kinscore.queries.labels_sql import (
    IN_BASE,
    IN_TARGET,
    with_percentile_label,
    share_columns,
)
from kinscore.queries.outliers_sql import OUTLIER_CTES
from kinscore.queries.profiles_sql import (
    CUSTOMER_PROFILE,
    SCORING_DATA,
    TRAINING_DATA,
    profiles,
)
from kinscore.queries.sales_sql import COHORT_RECEIPTS
from kinscore.queries.scores_sql import CAMPAIGN_TAGS, LATEST_RUNS

_LINE_COLUMNS = "customer_id, receipt_id, product_id, amount, day"
_HOT_DRINKS_ONLY = """
campaigns AS (SELECT 101::BIGINT AS campaign_id, ['Coffee', 'Cocoa'] AS categories, ['Zorvelle', 'Ombrisk'] AS brands)
"""


def _filter_within_fences(fence_predicate: str) -> str:
    return f"""{OUTLIER_CTES}
    SELECT * FROM population
    WHERE customer_id NOT IN (SELECT customer_id FROM tested WHERE {fence_predicate} AND (is_below OR is_above))
    """


READ_SOURCE = "SELECT * REPLACE (round(amount)::DECIMAL(18, 2) AS amount) FROM receipts"

STAGE_TABLE = COHORT_RECEIPTS

TIME_WINDOW = f"SELECT *, ts::DATE AS day FROM receipts WHERE {SCORING_WINDOW}"

FORMAT_FILTER = f"SELECT customer_id, receipt_id, amount, day, store_format FROM {MAIN_RECEIPTS} WHERE {SCORING_WINDOW}"

CATEGORY_FILTER = f"SELECT {_LINE_COLUMNS}, cat_l2 FROM {PRODUCT_LINES} WHERE {SCORING_WINDOW} AND cat_l1 = 'Hot drinks'"

PRICE_TIER_FILTER = f"SELECT {_LINE_COLUMNS} FROM {PRODUCT_LINES} WHERE {SCORING_WINDOW} AND price_tier = 4"

RESTRICT_TO_COHORT = f"SELECT * FROM receipts WHERE {IN_AUDIENCE}"

DISTINCT_ROWS = "SELECT DISTINCT * FROM customers"

AGE_AND_TENURE = f"SELECT * EXCLUDE (region) FROM {profiles(SCORING_AS_OF)}"

ZERO_FILL = f"SELECT coalesce(COLUMNS(*), 0) FROM ({AGE_AND_TENURE})"

NON_NEGATIVE_ROWS = f"SELECT * FROM ({DAILY_ACTIVITY}) WHERE spend >= 0"

MERGE_BLOCKS = join_and_zero_fill([GENERAL_FEATURES, PRICE_FEATURES], "FULL")

SEGMENT_BRIDGE = f"""
SELECT DISTINCT customer_id, store_format, segment FROM segments JOIN customers USING (external_id) WHERE {IN_AUDIENCE}
"""

TOP_VALUES = f"""
SELECT (row_number() OVER (ORDER BY count(*) DESC, region NULLS LAST) - 1)::INT AS code, region, count(*) AS customers
FROM ({CUSTOMER_PROFILE})
GROUP BY region
QUALIFY code < 100
"""

CUMULATIVE_SHARE = f"""
SELECT *, customers / sum(customers) OVER () AS share,
       sum(customers) OVER (ORDER BY code) / sum(customers) OVER () AS cumulative_share
FROM ({TOP_VALUES})
"""

AFFINITY_SHARES = f"""
SELECT *, {share_columns("target", "base")}
FROM (
    SELECT campaign_id, customer_id, {totals("base")}, {totals("target", IN_TARGET)}
    FROM {LABEL_LINES} JOIN campaigns ON {IN_BASE}
    GROUP BY campaign_id, customer_id
    HAVING sum(amount) >= 0 AND spend_target >= 0
)
"""

PERCENTILE_LABEL = with_percentile_label(
    f"SELECT campaign_id, customer_id, receipts_target FROM ({AFFINITY_SHARES})",
    "receipts_target",
    "PARTITION BY campaign_id",
    percentile=75,
)

TRAINING_SET = f"WITH {_HOT_DRINKS_ONLY} SELECT * FROM ({TRAINING_DATA})"

FEATURE_MATRIX = f"""
WITH {_HOT_DRINKS_ONLY}, audience AS (SELECT customer_id FROM customers) SELECT * FROM ({SCORING_DATA})
"""

MIN_TENURE_FILTER = f"{OUTLIER_CTES} SELECT * FROM population WHERE tenure_days >= 90"

IQR_FENCE = _filter_within_fences("mode = 'iqr'")

LOG_SIGMA_FENCE = _filter_within_fences("mode = 'default' AND feature = 'spend_1m'")

DAILY_BILL_FENCE = _filter_within_fences(
    "mode = 'default' AND feature = 'avg_daily_spend_1m'"
)

VISIT_FENCE = _filter_within_fences("feature = 'active_days_1m'")

SCORE_TABLE = f"""
SELECT campaign_id, customer_id, score, 'predicted_score' AS score_type, as_of, description, {CAMPAIGN_TAGS}
FROM {LATEST_RUNS} JOIN campaigns USING (campaign_id)
"""
