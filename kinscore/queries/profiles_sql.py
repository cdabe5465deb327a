"""The results of :mod:`kinscore.queries.profiles`, stated in DuckDB SQL."""

from kinscore.queries.common_sql import (
    IN_AUDIENCE,
    IS_ELIGIBLE,
    KNOWN_CUSTOMERS,
    SCORING_AS_OF,
    SCORING_MONTH,
    SCORING_WINDOW,
    TRAINING_AS_OF,
    TRAINING_MONTH,
    TRAINING_WINDOW,
)
from kinscore.queries.features_sql import (
    category_blocks,
    format_blocks,
    general_blocks,
    price_blocks,
)
from kinscore.queries.labels_sql import CAMPAIGN_LABELS

_FORMATS = ("md", "mk", "bf")


def _home_regions(as_of: str) -> str:
    return f"""(
        SELECT customer_id, region, count(*) AS receipt_rows
        FROM receipts JOIN stores USING (store_id)
        WHERE op_type = 1 AND store_id > 0 AND ts >= {as_of} - 60 AND ts < {as_of}
        GROUP BY customer_id, region
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, region NULLS LAST) = 1
    )"""


def profiles(as_of: str) -> str:
    return f"""(
        SELECT customer_id, gender_code, region, round(({as_of} - birth_date) / 365.5)::INT AS age,
               ({as_of} - registration_date)::INT AS tenure_days
        FROM {KNOWN_CUSTOMERS} LEFT JOIN {_home_regions(as_of)} USING (customer_id)
    )"""


_MAX_SEGMENT_CODES = ", ".join(
    f"max(segment) FILTER (store_format = '{name.upper()}') AS segment_{name}"
    for name in _FORMATS
)
_SEGMENTS = f"""(
    SELECT customer_id, {_MAX_SEGMENT_CODES}, true AS segmented
    FROM segments JOIN customers USING (external_id)
    GROUP BY customer_id
)"""
_SEGMENT_FILL_VALUES = ", ".join(
    f"max(segment_{name}) + 1 AS filler_{name}" for name in _FORMATS
)
_IMPUTED_SEGMENTS = ", ".join(
    f"coalesce(segment_{name}, if(segmented, filler_{name}, 0), 0) AS segment_{name}"
    for name in _FORMATS
)

HOME_REGION = f"SELECT * FROM {_home_regions(SCORING_AS_OF)} WHERE {IN_AUDIENCE}"

CUSTOMER_PROFILE = f"SELECT * FROM {profiles(SCORING_AS_OF)} WHERE {IN_AUDIENCE}"

SEGMENT_PIVOT = f"SELECT * EXCLUDE (segmented) FROM {_SEGMENTS} WHERE {IN_AUDIENCE}"

SEGMENT_IMPUTE = f"""
SELECT customer_id, {_IMPUTED_SEGMENTS}
FROM {KNOWN_CUSTOMERS}
LEFT JOIN {_SEGMENTS} USING (customer_id)
LEFT JOIN (SELECT {_SEGMENT_FILL_VALUES} FROM {_SEGMENTS} WHERE {IS_ELIGIBLE}) ON true
WHERE {IN_AUDIENCE}
"""

TOP_REGIONS = f"""
SELECT (row_number() OVER (ORDER BY count(*) DESC, region NULLS LAST) - 1)::INT AS region_code, region,
       count(*) AS customers
FROM {profiles(TRAINING_AS_OF)}
WHERE {IS_ELIGIBLE}
GROUP BY region
QUALIFY region_code < 100
"""

FREQUENCY_CODES = f"""
SELECT *, customers / sum(customers) OVER () AS share,
       sum(customers) OVER (ORDER BY region_code) / sum(customers) OVER () AS cumulative_share
FROM ({TOP_REGIONS})
"""

FREQUENCY_ENCODE = f"""
WITH dictionary AS (
    SELECT * FROM ({TOP_REGIONS}) QUALIFY 5 * sum(customers) OVER (ORDER BY region_code) <= 4 * sum(customers) OVER ()
)
SELECT customer_id, profile.region, coalesce(region_code, (SELECT count(*) FROM dictionary))::INT AS region_code,
       dictionary.region_code IS NULL AS pooled
FROM ({CUSTOMER_PROFILE}) profile LEFT JOIN dictionary ON profile.region IS NOT DISTINCT FROM dictionary.region
"""

_ENCODING = f"""
members AS (
    SELECT campaign_id, customer_id, label, region
    FROM ({CAMPAIGN_LABELS})
    JOIN {profiles(TRAINING_AS_OF)} USING (customer_id)
    SEMI JOIN ({general_blocks(TRAINING_WINDOW, TRAINING_MONTH, TRAINING_AS_OF)[0]}) USING (customer_id)
), dictionary AS (
    SELECT campaign_id AS coded_for, region AS coded_region,
           row_number() OVER (PARTITION BY campaign_id ORDER BY count(*) DESC, region NULLS LAST) - 1 AS code
    FROM members
    GROUP BY campaign_id, region
    QUALIFY code < 100
), fillers AS (
    SELECT campaign_id, {_SEGMENT_FILL_VALUES} FROM members JOIN {_SEGMENTS} USING (customer_id) GROUP BY campaign_id
)
"""


def _matrix(
    cohort_sql: str, id_cols: str, window_filter: str, month_filter: str, as_of: str
) -> str:
    keys = "campaign_id, customer_id"
    long_window_block, *customer_blocks = general_blocks(
        window_filter, month_filter, as_of
    ) + format_blocks(month_filter, as_of)
    campaign_blocks = category_blocks(
        "campaigns", keys, window_filter, as_of
    ) + price_blocks("campaigns", keys, window_filter)
    return f"""
    WITH {_ENCODING}
    SELECT {id_cols}, coalesce(gender_code, 0) AS gender_code, coalesce(code, entries, 0)::INT AS region_code,
           coalesce(age, 0) AS age, coalesce(tenure_days, 0) AS tenure_days, coalesce(COLUMNS('_[13]m$'), 0), {_IMPUTED_SEGMENTS}
    FROM ({cohort_sql})
    JOIN {profiles(as_of)} USING (customer_id)
    JOIN ({long_window_block}) USING (customer_id)
    {" ".join(f"LEFT JOIN ({block}) USING (customer_id)" for block in customer_blocks)}
    {" ".join(f"LEFT JOIN ({block}) USING ({keys})" for block in campaign_blocks)}
    LEFT JOIN {_SEGMENTS} USING (customer_id)
    LEFT JOIN fillers USING (campaign_id)
    LEFT JOIN (SELECT coded_for AS campaign_id, count(*) AS entries FROM dictionary GROUP BY ALL) USING (campaign_id)
    LEFT JOIN dictionary ON coded_for = campaign_id AND coded_region IS NOT DISTINCT FROM region
    """


TRAINING_DATA = _matrix(
    "SELECT campaign_id, customer_id, label FROM members",
    "campaign_id, customer_id, label",
    TRAINING_WINDOW,
    TRAINING_MONTH,
    TRAINING_AS_OF,
)

SCORING_DATA = _matrix(
    "SELECT DISTINCT unnest((SELECT list(campaign_id) FROM campaigns)) AS campaign_id, customer_id FROM audience",
    "campaign_id, customer_id",
    SCORING_WINDOW,
    SCORING_MONTH,
    SCORING_AS_OF,
)


def _feature_stats(matrix_sql: str, exclude_cols: str, prefix: str) -> str:
    return f"""(
        SELECT campaign_id, feature, avg(value) AS {prefix}_mean, avg((value = 0)::INT) AS {prefix}_zero_share,
               if(count(*) > 1 AND min(value) = max(value), 0, stddev_samp(value)) AS {prefix}_deviation
        FROM (
            UNPIVOT (SELECT campaign_id, COLUMNS(* EXCLUDE (campaign_id, {exclude_cols}))::DOUBLE FROM ({matrix_sql}))
            ON COLUMNS(* EXCLUDE (campaign_id)) INTO NAME feature VALUE value
        )
        GROUP BY campaign_id, feature
    )"""


FEATURE_DRIFT = f"""
SELECT campaign_id, feature, train_mean, audience_mean, train_deviation,
       (audience_mean - train_mean) / nullif(train_deviation, 0) AS shift, train_zero_share, audience_zero_share
FROM {_feature_stats(TRAINING_DATA, "customer_id, label", "train")}
JOIN {_feature_stats(SCORING_DATA, "customer_id", "audience")} USING (campaign_id, feature)
"""
