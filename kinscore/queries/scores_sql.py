"""The results of :mod:`kinscore.queries.scores`, stated in DuckDB SQL."""

from kinscore.queries.common_sql import IN_AUDIENCE, PRODUCT_LINES, SCORING_WINDOW

_RUN_KEYS = "campaign_id, as_of"
_LABELLED = """(
    SELECT *, (score > 0.5)::INT AS predicted FROM past_scores WHERE label IN (0, 1) AND score BETWEEN 0 AND 1
)"""
_COUNTS_BY_SCORE = f"""(
    SELECT {_RUN_KEYS}, score, count(*) AS customers, sum(label)::BIGINT AS positives FROM {_LABELLED} GROUP BY ALL
)"""

LATEST_RUNS = """(
    SELECT * FROM past_scores QUALIFY as_of = max(as_of) OVER (PARTITION BY campaign_id) AND score BETWEEN 0 AND 1
)"""

CAMPAIGN_TAGS = """
    coalesce(array_to_string(categories, ', '), '') AS categories,
    if(len(brands) > 0, coalesce(array_to_string(brands, ', '), ''), NULL) AS brands
"""

CONFUSION_MATRIX = " UNION ALL ".join(f"""
    SELECT {_RUN_KEYS}, {label} AS label, {predicted} AS prediction,
           count(*) FILTER (scored.label = {label} AND predicted = {predicted}) AS customers,
           customers / count(*) AS share
    FROM {_LABELLED} scored
    GROUP BY {_RUN_KEYS}
    """ for label in (0, 1) for predicted in (0, 1))

CLASSIFICATION_REPORT = f"""
WITH classes AS (
    SELECT {_RUN_KEYS}, class::VARCHAR AS entry,
           coalesce(avg((label = class)::INT) FILTER (predicted = class), 0) AS "precision",
           coalesce(avg((predicted = class)::INT) FILTER (label = class), 0) AS recall,
           coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1,
           count(*) FILTER (label = class) AS support, avg((label = predicted)::INT) AS accuracy
    FROM (SELECT *, unnest([0, 1]) AS class FROM {_LABELLED})
    GROUP BY {_RUN_KEYS}, class
)
SELECT * FROM classes
UNION ALL
SELECT {_RUN_KEYS}, 'macro', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY {_RUN_KEYS}
UNION ALL
SELECT {_RUN_KEYS}, 'weighted', sum("precision" * support) / sum(support), sum(recall * support) / sum(support),
       sum(f1 * support) / sum(support), sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY {_RUN_KEYS}
"""

ROC_CURVE = f"""
SELECT {_RUN_KEYS}, score AS threshold, (sum(positives) OVER from_top)::BIGINT AS true_positives,
       (sum(customers - positives) OVER from_top)::BIGINT AS false_positives,
       true_positives / nullif(sum(positives) OVER run, 0) AS tpr,
       false_positives / nullif(sum(customers - positives) OVER run, 0) AS fpr
FROM {_COUNTS_BY_SCORE}
WINDOW run AS (PARTITION BY {_RUN_KEYS}), from_top AS (PARTITION BY {_RUN_KEYS} ORDER BY score DESC)
"""

# The rank-sum formula, with tied scores sharing their mean rank.
ROC_AUC = f"""
SELECT {_RUN_KEYS}, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
       (sum(mean_rank * label) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
FROM (
    SELECT *, (rank() OVER ascending + count(*) OVER ascending) / 2 AS mean_rank
    FROM {_LABELLED}
    WINDOW ascending AS (PARTITION BY {_RUN_KEYS} ORDER BY score)
)
GROUP BY {_RUN_KEYS}
"""

SCORE_DECILES = f"""
SELECT *, positives / customers AS positive_rate,
       positive_rate / nullif(sum(positives) OVER run / sum(customers) OVER run, 0) AS lift,
       sum(positives) OVER (run ORDER BY decile) / nullif(sum(positives) OVER run, 0) AS captured
FROM (
    SELECT {_RUN_KEYS}, (10 * place // size + 1)::INT AS decile, count(*) AS customers, sum(label)::BIGINT AS positives,
           avg(score) AS mean_score
    FROM (
        SELECT *, row_number() OVER (PARTITION BY {_RUN_KEYS} ORDER BY score DESC, customer_id) - 1 AS place,
               count(*) OVER (PARTITION BY {_RUN_KEYS}) AS size
        FROM {_LABELLED}
    )
    GROUP BY ALL
)
WINDOW run AS (PARTITION BY {_RUN_KEYS})
"""

# The isotonic fit is the slope of the lower convex hull of cumulative positives against cumulative rows. The
# recursive CTE builds the hull from the origin, selecting the subsequent point with the minimum slope at each step.
ISOTONIC_CALIBRATION = f"""
WITH RECURSIVE curve AS (
    SELECT *, (sum(customers) OVER ascending)::BIGINT AS x, (sum(positives) OVER ascending)::BIGINT AS y
    FROM {_COUNTS_BY_SCORE}
    WINDOW ascending AS (PARTITION BY {_RUN_KEYS} ORDER BY score)
), hull AS (
    SELECT DISTINCT {_RUN_KEYS}, 0::BIGINT AS corner_x, 0::BIGINT AS corner_y, NULL::DOUBLE AS slope FROM curve
    UNION ALL
    SELECT {_RUN_KEYS}, x, y, (y - corner_y) / (x - corner_x)
    FROM hull JOIN curve USING ({_RUN_KEYS})
    WHERE x > corner_x
    QUALIFY row_number() OVER (PARTITION BY {_RUN_KEYS} ORDER BY (y - corner_y) / (x - corner_x), x DESC) = 1
)
SELECT {_RUN_KEYS}, score, customers, positives, min(slope) AS calibrated_score
FROM curve JOIN hull USING ({_RUN_KEYS})
WHERE corner_x >= x
GROUP BY ALL
"""

EXPORT_SCORES = f"""
WITH knots AS ({ISOTONIC_CALIBRATION})
SELECT run.campaign_id, customer_id, run.score,
       if(low.score < high.score,
          low.calibrated_score
              + (high.calibrated_score - low.calibrated_score) * (run.score - low.score) / (high.score - low.score),
          coalesce(low.calibrated_score, high.calibrated_score)) AS calibrated_score,
       {CAMPAIGN_TAGS}
FROM {LATEST_RUNS} run
JOIN campaigns USING (campaign_id)
ASOF LEFT JOIN knots low ON low.campaign_id = run.campaign_id AND low.as_of = run.as_of AND run.score >= low.score
ASOF LEFT JOIN knots high ON high.campaign_id = run.campaign_id AND high.as_of = run.as_of AND run.score <= high.score
"""

TOP_PROSPECTS = f"""
WITH buyers AS (
    SELECT campaign_id, customer_id
    FROM {PRODUCT_LINES} JOIN campaigns ON list_contains(categories, cat_l2) AND list_contains(brands, brand)
    WHERE {SCORING_WINDOW}
)
SELECT campaign_id, customer_id, score,
       row_number() OVER (PARTITION BY campaign_id ORDER BY score DESC, customer_id) AS place
FROM {LATEST_RUNS} JOIN campaigns USING (campaign_id) ANTI JOIN buyers USING (campaign_id, customer_id)
WHERE len(brands) > 0 AND {IN_AUDIENCE}
QUALIFY place <= (count(*) OVER (PARTITION BY campaign_id) + 9) // 10
"""

CAMPAIGN_RESPONSE = f"""
WITH scored AS (SELECT * FROM past_scores JOIN campaigns USING (campaign_id) WHERE score BETWEEN 0 AND 1),
purchases AS (
    SELECT {_RUN_KEYS}, customer_id, sum(amount) AS paid, count(DISTINCT receipt_id) AS visits, min(day) AS first_day
    FROM scored JOIN {PRODUCT_LINES} USING (customer_id)
    WHERE day >= as_of AND day < as_of + 92 AND list_contains(categories, cat_l2)
      AND (coalesce(len(brands), 0) = 0 OR list_contains(brands, brand))
    GROUP BY ALL
)
SELECT {_RUN_KEYS}, customer_id, score, coalesce(paid, 0)::DECIMAL(28, 2) AS spend, coalesce(visits, 0) AS receipts,
       (first_day - as_of)::INT AS days_to_purchase,
       (sum(coalesce(paid, 0)) OVER (PARTITION BY {_RUN_KEYS} ORDER BY score DESC))::DECIMAL(28, 2) AS spend_reached
FROM scored LEFT JOIN purchases USING ({_RUN_KEYS}, customer_id)
"""

SNAPSHOT_DATASET = """
SELECT campaign_id, customer_id, oldest.score AS oldest_score, latest.score AS latest_score,
       CASE WHEN oldest.as_of IS NULL THEN 'added' WHEN latest.as_of IS NULL THEN 'removed'
            WHEN oldest.score = latest.score THEN 'same' ELSE 'changed' END AS status
FROM (SELECT * FROM past_scores WHERE as_of = (SELECT min(as_of) FROM past_scores)) oldest
FULL JOIN (SELECT * FROM past_scores WHERE as_of = (SELECT max(as_of) FROM past_scores)) latest
    USING (campaign_id, customer_id)
"""

CURRENT_SCORES_UPSERT = """
SELECT campaign_id, customer_id, max(as_of) AS as_of, arg_max(score, as_of) AS score, min(as_of) AS first_as_of
FROM past_scores
WHERE score BETWEEN 0 AND 1
GROUP BY campaign_id, customer_id
"""
