"""Sketches and clustering have no unique correct output, so these tests check error bounds against exact results."""

import math

import numpy as np
import pytest

from kinscore.operators import clustering, market
from kinscore.operators.extracts import valid_sales
from kinscore.queries import features, labels, outliers, sales, scores
from kinscore.queries.common_sql import PRODUCT_LINES, TRAINING_WINDOW
from kinscore.queries.features_sql import RECEIPT_RFM, STACK_SLICES
from kinscore.queries.labels_sql import CAMPAIGN_LABELS
from kinscore.queries.scores_sql import ROC_AUC
from kinscore.sources.parameters import parameter_frame
from kinscore.sources.warehouse import Warehouse
from tests.support import collect_sorted_rows, run_sql

parametrize_all_sources = pytest.mark.parametrize("source", ["sample", "odd", "empty"])


@pytest.fixture
def exact(folders, source):
    return lambda sql: run_sql(sql, folders[source]).to_pandas()


def assert_within_rank_tolerance(estimate, values, fraction, tolerance):
    values, last_index = sorted(values), len(values) - 1
    min_rank = math.floor((fraction - tolerance) * last_index)
    max_rank = math.ceil((fraction + tolerance) * last_index)
    assert values[min_rank] <= estimate <= values[max_rank]


@parametrize_all_sources
@pytest.mark.parametrize("query", [labels.approx_label_threshold])
def test_threshold_rank_error_is_within_one_percent(result, exact):
    buyers = exact(f"SELECT * FROM ({CAMPAIGN_LABELS}) WHERE spend_target > 0")
    spend_by_campaign = dict(list(buyers.groupby("campaign_id").spend_target))
    assert result.num_rows == 9 * len(spend_by_campaign)
    for row in result.to_pandas().itertuples():
        values = spend_by_campaign[row.campaign_id]
        assert (row.buyers, row.positives) == (
            len(values),
            (values >= row.threshold).sum(),
        )
        assert_within_rank_tolerance(row.threshold, values, row.percentile / 100, 0.01)


@parametrize_all_sources
@pytest.mark.parametrize("query", [outliers.approx_outlier_bounds])
def test_quartile_rank_error_is_within_half_percent(result, exact):
    population = exact(RECEIPT_RFM)
    assert result.num_rows == (3 if len(population) else 0)
    for row in result.to_pandas().itertuples():
        assert_within_rank_tolerance(row.q1, population[row.feature], 0.25, 0.005)
        assert_within_rank_tolerance(row.q3, population[row.feature], 0.75, 0.005)
        iqr_margin = (1.5 if row.feature == "active_days" else 2) * (row.q3 - row.q1)
        assert (row.lower_bound, row.upper_bound) == (
            round(row.q1 - iqr_margin),
            round(row.q3 + iqr_margin),
        )
        assert row.customers == len(population)


@parametrize_all_sources
@pytest.mark.parametrize("query", [scores.approx_roc_auc])
def test_auc_bounds_contain_exact_value(result, exact):
    expected = exact(ROC_AUC)
    merged = result.to_pandas().merge(expected.rename(columns={"auc": "auc_true"}))
    assert len(merged) == len(expected) == result.num_rows
    assert merged.auc.isna().equals(merged.auc_true.isna())
    for row in merged.dropna().itertuples():
        assert (
            row.auc_low - 1e-12 <= row.auc_true <= row.auc_high + 1e-12
            and row.auc_high - row.auc_low <= 0.01
        )
        assert row.auc == pytest.approx((row.auc_low + row.auc_high) / 2)


@parametrize_all_sources
@pytest.mark.parametrize("query", [sales.approx_brand_reach])
def test_approx_reach_is_within_error_tolerance(result, exact):
    expected = exact(f"""
        SELECT level, name, count(*) AS lines, count(DISTINCT customer_id) AS buyers,
               count(DISTINCT receipt_id) AS receipts
        FROM (UNPIVOT {PRODUCT_LINES} ON {", ".join(market.REACH_LEVELS)} INTO NAME level VALUE name)
        WHERE {TRAINING_WINDOW}
        GROUP BY ALL
    """)
    merged = result.to_pandas().merge(
        expected, on=["level", "name", "lines"], suffixes=("", "_true")
    )
    assert len(merged) == len(expected) == result.num_rows
    for name in ("buyers", "receipts"):
        exact_counts = merged[f"{name}_true"]
        error = (merged[name] - merged[f"{name}_true"]).abs()
        assert (error <= np.maximum(0.1 * exact_counts, 3)).all()
        assert (error > np.maximum(0.04 * exact_counts, 1)).sum() <= 0.05 * len(merged)


def test_approx_reach_ignores_duplicates_and_row_order(spark, folders):
    warehouse = Warehouse.from_folder(spark, folders["sample"])
    lines_df = valid_sales(warehouse["receipt_lines"])
    duplicated_df = lines_df.union(lines_df).repartition(7)
    expected_df, actual_df = (
        market.approx_reach(df, warehouse["products"])
        for df in (lines_df, duplicated_df)
    )
    assert collect_sorted_rows(expected_df.drop("lines")) == collect_sorted_rows(
        actual_df.drop("lines")
    )


def assert_valid_segments(members):
    """Validate one store format's segments by brute force and return the mean squared distance to their centroids."""
    log_features = np.log1p(members[list(clustering.COORDINATES)].to_numpy(float))
    has_variance = np.ptp(log_features, axis=0) > 0
    points = np.divide(
        log_features - log_features.mean(axis=0),
        log_features.std(axis=0),
        out=np.zeros_like(log_features),
        where=has_variance,
    )
    num_segments = min(6, len(np.unique(points, axis=0)))
    assert sorted(set(members.segment)) == list(range(num_segments))
    centroids = np.array(
        [
            points[members.segment == segment].mean(axis=0)
            for segment in range(num_segments)
        ]
    )
    assert (np.diff(centroids[:, -1]) >= -1e-12).all()
    distances = np.linalg.norm(points[:, None] - centroids[None], axis=2)
    np.testing.assert_allclose(
        members.distance, distances[np.arange(len(points)), members.segment], atol=1e-9
    )
    assert (members.distance <= distances.min(axis=1) + 1e-9).mean() >= 0.98
    return (members.distance**2).mean()


@parametrize_all_sources
@pytest.mark.parametrize("query", [features.refit_segments])
def test_segments_are_compact_and_numbered_by_spend(result, exact):
    measures = exact(f"SELECT * FROM ({STACK_SLICES}) WHERE window_name = '3m'")
    merged = result.to_pandas().merge(measures)
    assert len(merged) == len(measures) == result.num_rows
    for _, members in merged.groupby("store_format"):
        assert assert_valid_segments(members) <= 0.9 or len(members) < 300


def test_no_empty_segments_with_few_distinct_points(spark):
    spend_by_format = {
        "one": [5] * 4,
        "three": [1, 1, 2, 3],
        "heap": [1] * 500 + [1.01, 1.02, 1.03, 1.04, 1.05, 9e9],
    }
    rows = [
        (n, name, 3, 2, float(spend))
        for name, values in spend_by_format.items()
        for n, spend in enumerate(values)
    ]
    schema = "customer_id int, store_format string, recency_days int, active_days int, spend double"
    measures_df = parameter_frame(spark, rows, schema)
    segments = (
        clustering.refit_segments(measures_df, [*spend_by_format, "absent"])
        .toPandas()
        .merge(measures_df.toPandas())
    )
    assert len(segments) == len(rows)
    for _, members in segments.groupby("store_format"):
        assert_valid_segments(members)
