"""The results of :mod:`kinscore.queries.outliers`, stated in DuckDB SQL."""

from kinscore.queries.common_sql import (
    KNOWN_CUSTOMERS,
    MAIN_RECEIPTS,
    SCORING_AS_OF,
    SCORING_WINDOW,
)
from kinscore.queries.features_sql import GENERAL_FEATURES


def _round_to_integer(expr: str) -> str:
    return f"round_even(round({expr}, 8), 0)"


def _quartile_bounds(feature: str, iqr_factor: float) -> str:
    q1 = f"quantile_cont({feature}::DOUBLE, 0.25)"
    q3 = f"quantile_cont({feature}::DOUBLE, 0.75)"
    return (
        _round_to_integer(f"{q1} - {iqr_factor} * ({q3} - {q1})")
        + ", "
        + _round_to_integer(f"{q3} + {iqr_factor} * ({q3} - {q1})")
    )


def _log_bound(feature: str, sigmas: int) -> str:
    log_expr = f"ln(nullif({feature}, 0))"
    return _round_to_integer(
        f"exp(avg({log_expr}) + {sigmas} * stddev_samp({log_expr}))"
    )


_MAX_DAILY_SPEND = _round_to_integer(_log_bound("spend_1m", 2) + " / 2.5")
_FENCES = (
    f"'iqr', 'spend_1m', {_quartile_bounds('spend_1m', 2)}",
    f"'iqr', 'avg_daily_spend_1m', {_quartile_bounds('avg_daily_spend_1m', 2)}",
    f"'default', 'active_days_1m', {_quartile_bounds('active_days_1m', 1.5)}",
    f"'default', 'spend_1m', {_log_bound('spend_1m', -3)}, {_log_bound('spend_1m', 2)}",
    f"'default', 'avg_daily_spend_1m', {_log_bound('avg_daily_spend_1m', -3)}, {_MAX_DAILY_SPEND}",
)

OUTLIER_CTES = f"""
WITH population AS (
    SELECT customer_id, coalesce({SCORING_AS_OF} - registration_date, 0)::INT AS tenure_days,
           spend_1m, avg_daily_spend_1m, active_days_1m
    FROM ({GENERAL_FEATURES}) JOIN {KNOWN_CUSTOMERS} USING (customer_id)
), bounds(mode, feature, lower_bound, upper_bound) AS (
    {" UNION ALL ".join(f"SELECT {bounds} FROM population" for bounds in _FENCES)}
), tested AS (
    SELECT customer_id, tenure_days, mode, feature, value < lower_bound AS is_below, value > upper_bound AS is_above
    FROM (UNPIVOT population ON spend_1m, avg_daily_spend_1m, active_days_1m INTO NAME feature VALUE value)
    JOIN bounds USING (feature)
), verdicts AS (
    SELECT customer_id, mode,
           CASE WHEN tenure_days < if(mode = 'iqr', 60, 90) THEN 'too_new'
                WHEN bool_or(is_below OR is_above) THEN 'outlier'
                ELSE 'scored' END AS verdict
    FROM tested
    GROUP BY customer_id, mode, tenure_days
)
"""

OUTLIER_BOUNDS = f"""{OUTLIER_CTES}
SELECT mode, feature, lower_bound, upper_bound, count(*) FILTER (is_below) AS below, count(*) FILTER (is_above) AS above
FROM bounds LEFT JOIN tested USING (mode, feature)
GROUP BY ALL
"""

OUTLIER_FUNNEL = f"""{OUTLIER_CTES}
SELECT mode, count(verdict) AS customers, count(*) FILTER (verdict = 'too_new') AS dropped_by_tenure,
       count(*) FILTER (verdict = 'outlier') AS dropped_by_fences, count(*) FILTER (verdict = 'scored') AS kept
FROM (SELECT DISTINCT mode FROM bounds) LEFT JOIN verdicts USING (mode)
GROUP BY mode
"""

REMOVE_OUTLIERS = f"""{OUTLIER_CTES}
SELECT unnest((SELECT list(campaign_id) FROM campaigns)) AS campaign_id, customer_id, tenure_days, spend_1m,
       avg_daily_spend_1m
FROM population JOIN verdicts USING (customer_id)
WHERE mode = 'iqr' AND verdict = 'scored'
"""

REMOVE_OUTLIERS_DEFAULT = f"""{OUTLIER_CTES}
SELECT population.* FROM population JOIN verdicts USING (customer_id) WHERE mode = 'default' AND verdict = 'scored'
"""

AUDIENCE_COVERAGE = f"""{OUTLIER_CTES}, days AS (
    SELECT customer_id, sum(amount) AS spend FROM {MAIN_RECEIPTS} WHERE {SCORING_WINDOW} GROUP BY customer_id, day
)
SELECT customer_id,
       CASE WHEN customer_id <= 0 THEN 'bad_id'
            WHEN customer_id NOT IN (SELECT customer_id FROM customers) THEN 'unknown'
            WHEN customer_id NOT IN (SELECT customer_id FROM days) THEN 'inactive'
            WHEN customer_id IN (SELECT customer_id FROM days WHERE spend < 0) THEN 'negative_day'
            ELSE verdict END AS outcome
FROM (SELECT DISTINCT customer_id FROM audience WHERE customer_id IS NOT NULL)
LEFT JOIN (SELECT * FROM verdicts WHERE mode = 'iqr') USING (customer_id)
"""
