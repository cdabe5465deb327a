"""Individual pipeline steps, exposed as queries so that each transformation can be inspected."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kinscore.config import OutlierSpec
from kinscore.functions.predicates import category_in, price_tier_in
from kinscore.operators import (
    boosting,
    cohorts,
    encoding,
    extracts,
    frames,
    labels,
    outliers,
    profile,
    scores,
)
from kinscore.operators.affinity import affinity
from kinscore.plans import scoring, training
from kinscore.queries import features, models
from kinscore.queries.outliers import load_audience_outlier_features
from kinscore.queries.profiles import customer_profile
from kinscore.queries.scores import undersample
from kinscore.queries.standard import (
    HOT_DRINKS,
    LABELS,
    SCORING_AS_OF,
    SCORING_ALL_CUSTOMERS,
    SCORING_WINDOW,
    TRAINING,
    TRAINING_WINDOW,
    published,
)
from kinscore.sources.scratch import materialize
from kinscore.sources.warehouse import Warehouse


def read_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the receipts with their declared schema, rounding amounts to whole currency units."""
    return Warehouse.from_folder(spark, data_dir, whole_amounts=True)["receipts"]


def stage_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the eligible customers' receipts, clear the staging table, then stage the audience's receipts."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    staging_table = published(spark, data_dir, "staged_receipts")
    staging_table.replace(
        extracts.cohort_receipts(warehouse, warehouse["eligible"], TRAINING_WINDOW)
    )
    staging_table.release()
    return staging_table.replace(
        extracts.cohort_receipts(warehouse, warehouse["audience"], SCORING_WINDOW)
    )


def time_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter receipts to the scoring window and add their calendar day."""
    return extracts.filter_by_period(
        Warehouse.from_folder(spark, data_dir)["receipts"], SCORING_WINDOW
    )


def format_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the scoring window's sales receipts to the main store formats."""
    receipts = features.read_main_receipts(Warehouse.from_folder(spark, data_dir))
    return receipts.select(*extracts.RECEIPT_COLUMNS, "store_format")


def category_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the scoring window's sales lines to one mid-level category."""
    lines = features.product_lines(Warehouse.from_folder(spark, data_dir))
    return lines.filter(category_in(["Hot drinks"], "cat_l1")).select(
        *extracts.LINE_COLUMNS, "cat_l2"
    )


def price_tier_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the scoring window's sales lines to the highest price tier."""
    lines = features.product_lines(Warehouse.from_folder(spark, data_dir))
    return lines.filter(price_tier_in([4])).select(*extracts.LINE_COLUMNS)


def restrict_to_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter receipts to the audience, without duplicating rows for customers listed more than once."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return cohorts.filter_facts_by_cohort(warehouse["receipts"], warehouse["audience"])


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop duplicate rows from the customer table."""
    return profile.deduplicate_customers(
        Warehouse.from_folder(spark, data_dir)["customers"]
    )


def age_and_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's gender, age and tenure in days."""
    return profile.compute_age_and_tenure(
        Warehouse.from_folder(spark, data_dir)["customers"], SCORING_AS_OF
    )


def zero_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null gender, age and tenure with 0 for use as model input."""
    return frames.zero_fill(
        age_and_tenure(spark, data_dir), ["gender_code", "age", "tenure_days"]
    )


def non_negative_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop daily activity rows with negative or null spend."""
    daily_activity = features.daily_activity(spark, data_dir)
    return frames.filter_non_negative(daily_activity, ["spend", "lines", "receipts"])


def merge_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audience's general and price features side by side, for anyone who has either."""
    blocks = [
        features.general_features(spark, data_dir),
        features.price_features(spark, data_dir),
    ]
    return frames.merge_feature_blocks(blocks, how="full")


def segment_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the supplier's distinct store format and segment code pairs for each audience customer."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    customer_segments = profile.join_customers_by_external_id(
        warehouse["segments"].distinct(), warehouse["customers"]
    )
    return cohorts.semi_join_cohort(customer_segments, warehouse["audience"])


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audience's 100 most frequent home regions."""
    return encoding.get_top_values(
        customer_profile(spark, data_dir), "region", TRAINING.max_regions
    )


def cumulative_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audience's top regions with their share and cumulative share of customers."""
    return encoding.fit_frequency_codes(customer_profile(spark, data_dir), "region")


def affinity_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the target's share of each customer's spend, lines and receipts for brand and category campaigns."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return affinity(warehouse, warehouse.campaigns(), LABELS)


def percentile_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label by frequency rather than spend: the top quartile by receipts containing the campaign's target."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    spec = replace(LABELS, measure="receipts_target", percentile=75)
    labelled = labels.campaign_labels(
        warehouse, warehouse.campaigns(), spec, totals=["receipts"]
    )
    return labelled.select(
        "campaign_id", "customer_id", spec.measure, "threshold", "label"
    )


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hot drinks campaign's training set from customers with both a label and features."""
    return models.build_hot_drinks_training_set(spark, data_dir)


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hot drinks campaign's 109 features for all customers."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    fitted_encoding = training.fit_encoding(warehouse, [HOT_DRINKS], TRAINING)
    return scoring.scoring_data(
        warehouse, [HOT_DRINKS], SCORING_ALL_CUSTOMERS, fitted_encoding
    )


def min_tenure_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep audience members with at least 90 days of tenure."""
    return outliers.remove_outliers(
        load_audience_outlier_features(spark, data_dir), OutlierSpec(columns=())
    )


def iqr_fence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep audience members whose spend and daily spend are within the 2 * IQR fences."""
    return _filter_within_fences(
        spark, data_dir, "iqr", "spend_1m", "avg_daily_spend_1m"
    )


def log_sigma_fence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep audience members whose log spend is at most three standard deviations below the mean and two above."""
    return _filter_within_fences(spark, data_dir, "default", "spend_1m")


def daily_bill_fence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep audience members whose daily spend is between a minimum and a fraction of the upper monthly spend fence."""
    return _filter_within_fences(spark, data_dir, "default", "avg_daily_spend_1m")


def visit_fence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep audience members whose active day count is within the 1.5 * IQR fences."""
    return _filter_within_fences(spark, data_dir, "default", "active_days_1m")


def leftover_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived rows excluded by undersampling each run."""
    return undersample(spark, data_dir).filter(~col("sampled")).drop("sampled")


def fit_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit uncalibrated boosted trees on the full hot drinks training set and return in-sample scores."""
    training_df = materialize(models.build_hot_drinks_training_set(spark, data_dir))
    if models.has_too_few_rows(training_df):
        return models.empty_frame(spark, "customer_id bigint, label int, score double")
    model = boosting.fit_propensity(training_df, models.FEATURES, TRAINING.brand_model)
    return boosting.predict_scores(model, training_df, models.FEATURES).select(
        "customer_id", "label", "score"
    )


def predict_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict raw and calibrated hot drinks scores for all customers, including outliers."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    bundle = models.fit_hot_drinks(warehouse)
    return bundle.score(
        scoring.scoring_data(
            warehouse, [HOT_DRINKS], SCORING_ALL_CUSTOMERS, bundle.encoding
        )
    )


def score_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's latest archived scores with the score type, date and campaign metadata."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    campaigns = warehouse.campaigns()
    archive = warehouse["past_scores"].select(
        "campaign_id", "customer_id", "score", "as_of"
    )
    latest_scores = scores.latest_runs(archive, campaigns)
    return scores.score_table(latest_scores, campaigns, scores.PREDICTED, col("as_of"))


def _filter_within_fences(
    spark: SparkSession, data_dir: str, mode: str, *columns: str
) -> DataFrame:
    return outliers.remove_outliers(
        load_audience_outlier_features(spark, data_dir),
        OutlierSpec(mode, columns, min_tenure_days=None),
    )
