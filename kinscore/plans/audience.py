"""Determine which audience customers can be scored, using receipt-level data and no model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from kinscore.config import ScoringSpec
from kinscore.functions.predicates import has_loyalty_card
from kinscore.operators import blocks
from kinscore.operators.cohorts import get_distinct_customer_ids, compute_for_cohort
from kinscore.operators.frames import zero_fill
from kinscore.operators.outliers import (
    KEPT,
    validate_outlier_columns,
    mark_outliers,
    get_required_columns,
)
from kinscore.operators.profile import compute_age_and_tenure
from kinscore.sources.scratch import materialize
from kinscore.sources.warehouse import Warehouse


def build_audience_outlier_features(
    warehouse: Warehouse, spec: ScoringSpec
) -> DataFrame:
    """Build only the tenure and receipt features used by the outlier rules, for known, active audience customers."""
    return _build_outlier_features(
        warehouse, spec, _compute_receipt_measures(warehouse, spec)
    )


def audience_coverage(warehouse: Warehouse, spec: ScoringSpec) -> DataFrame:
    """Return each audience customer's ``outcome``: the first matching exclusion reason, or ``scored``.

    The reasons, in order, are ``bad_id``, ``unknown``, ``inactive``, ``negative_day``, ``too_new`` and ``outlier``.
    Receipts are scanned once.
    """
    measures_df = materialize(_compute_receipt_measures(warehouse, spec))
    active_customers = blocks.filter_active_customers(
        measures_df, spec.features
    ).select("customer_id")
    outlier_outcomes = mark_outliers(
        _build_outlier_features(warehouse, spec, measures_df), spec.outliers
    )
    outcome = (
        when(~has_loyalty_card(), "bad_id")
        .when(col("known").isNull(), "unknown")
        .when(col("shopped").isNull(), "inactive")
        .when(col("outcome").isNull(), "negative_day")
        .when(col("outcome") == KEPT, "scored")
        .otherwise(col("outcome"))
    )
    return (
        get_distinct_customer_ids(warehouse.audience(spec.audience))
        .join(
            get_distinct_customer_ids(warehouse["customers"]).withColumn(
                "known", lit(True)
            ),
            "customer_id",
            "left",
        )
        .join(active_customers.withColumn("shopped", lit(True)), "customer_id", "left")
        .join(outlier_outcomes, "customer_id", "left")
        .select("customer_id", outcome.alias("outcome"))
    )


def _required_cells(spec: ScoringSpec) -> list[blocks.WindowedSlice]:
    """Return the windowed slice that defines active customers, plus those required by the outlier rules."""
    activity_slice, *other_slices = blocks.receipt_slices(spec.features)
    return [
        activity_slice,
        *(
            receipt_slice
            for receipt_slice in other_slices
            if set(receipt_slice.columns) & set(get_required_columns(spec.outliers))
        ),
    ]


def _compute_receipt_measures(warehouse: Warehouse, spec: ScoringSpec) -> DataFrame:
    audience = warehouse.audience(spec.audience)
    return compute_for_cohort(
        warehouse,
        audience,
        blocks.receipt_measures,
        spec.features,
        _required_cells(spec),
    )


def _build_outlier_features(
    warehouse: Warehouse, spec: ScoringSpec, measures_df: DataFrame
) -> DataFrame:
    receipt_features = blocks.filter_active_customers(
        blocks.select_valid_features(measures_df, _required_cells(spec)), spec.features
    )
    profiles = zero_fill(
        compute_age_and_tenure(warehouse["customers"], spec.features.as_of),
        ["tenure_days"],
    )
    features_df = receipt_features.join(profiles, "customer_id")
    validate_outlier_columns(spec.outliers, features_df.columns)
    return materialize(
        features_df.select("customer_id", *get_required_columns(spec.outliers))
    )
