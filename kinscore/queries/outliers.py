"""Queries for computing outlier bounds and filtering the scoring audience."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from kinscore.config import OutlierSpec
from kinscore.operators import outliers, rfm
from kinscore.operators.frames import union_by_name
from kinscore.plans import audience
from kinscore.plans.audience_matrix import AudienceMatrix
from kinscore.plans.scoring import save_filtered
from kinscore.queries.features import read_main_receipts
from kinscore.queries.profiles import build_audience_matrix
from kinscore.queries.standard import (
    LOG_NORMAL_OUTLIERS,
    SCORING,
    SCORING_AS_OF,
    output,
)
from kinscore.session import run_concurrently
from kinscore.sources.scratch import staging
from kinscore.sources.warehouse import Warehouse


def remove_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each campaign's scoring features without new customers or spend outliers, and return the checked columns."""
    with staging(spark), output(spark, data_dir, "filtered").create() as version:
        save_filtered(
            version,
            build_audience_matrix(
                Warehouse.from_folder(spark, data_dir)
            ).materialized(),
            SCORING.outliers,
        )
    filtered_df = AudienceMatrix.load(version, SCORING.features).rows()
    return filtered_df.select(
        "campaign_id", "customer_id", *outliers.get_required_columns(SCORING.outliers)
    )


def remove_outliers_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the audience by log-normal bounds on spend, IQR bounds on active days and a minimum tenure."""
    return outliers.remove_outliers(
        load_audience_outlier_features(spark, data_dir), LOG_NORMAL_OUTLIERS
    )


def outlier_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bounds for both outlier modes and the number of customers outside each bound."""
    return _for_both_modes(
        load_audience_outlier_features(spark, data_dir), outliers.fence_report
    )


def outlier_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per outlier mode: total, dropped for short tenure, dropped as outliers and retained."""
    return _for_both_modes(
        load_audience_outlier_features(spark, data_dir),
        lambda df, spec: outliers.summarise_outlier_outcomes(
            outliers.mark_outliers(df, spec)
        ),
    )


def audience_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each audience customer will be scored, or the reason for exclusion."""
    return audience.audience_coverage(Warehouse.from_folder(spark, data_dir), SCORING)


def approx_outlier_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate IQR bounds on spend, average daily spend and active days across all customers."""
    measures = ["spend", "avg_daily_spend", "active_days"]
    daily_totals = rfm.aggregate_customer_days(
        read_main_receipts(Warehouse.from_folder(spark, data_dir)), measures=measures
    )
    return outliers.approx_quartile_fences(
        rfm.rfm(daily_totals, SCORING_AS_OF, measures=measures), measures
    )


def load_audience_outlier_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the audience with the features required by either outlier mode."""
    spec = replace(SCORING, outliers=LOG_NORMAL_OUTLIERS)
    return audience.build_audience_outlier_features(
        Warehouse.from_folder(spark, data_dir), spec
    )


def _for_both_modes(
    df: DataFrame, report_fn: Callable[[DataFrame, OutlierSpec], DataFrame]
) -> DataFrame:
    def build_mode_report(spec: OutlierSpec) -> DataFrame:
        return report_fn(df, spec).select(lit(spec.mode).alias("mode"), "*")

    return union_by_name(
        run_concurrently(
            df.sparkSession, build_mode_report, [SCORING.outliers, LOG_NORMAL_OUTLIERS]
        )
    )
