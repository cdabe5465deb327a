"""Queries for model training, scoring and evaluation.

Single-model queries use the hot drinks campaign and return an empty DataFrame if either class has too few rows.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from kinscore.operators import boosting, rules
from kinscore.operators.labels import campaign_labels
from kinscore.operators.matrix import get_feature_names
from kinscore.plans import evaluation, training
from kinscore.plans.audience_matrix import AudienceMatrix
from kinscore.plans.bundle import ModelBundle
from kinscore.plans.job import Job
from kinscore.queries.profiles import build_training_matrix
from kinscore.queries.standard import (
    FOLLOWING_MONTH,
    HOT_DRINKS,
    LABELS,
    SCORING,
    TRAINING,
    brand_campaigns,
    category_campaigns,
    output,
    output_folder,
    published,
)
from kinscore.sources.parameters import parameter_frame
from kinscore.sources.scratch import materialize
from kinscore.sources.versions import VersionedDataset
from kinscore.sources.warehouse import Warehouse

FEATURES = get_feature_names(TRAINING.features)
TRAINING_SCORE_COLUMNS = (
    "campaign_id",
    "customer_id",
    "label",
    "held_back",
    "score",
    "calibrated_score",
)
HOLDOUT_SCHEMA = "customer_id bigint, label int, held_back boolean, score double"
MOST_TREES = 400

# Interpretable trees are limited to 30 leaves. Trees grow level-wise, so a depth of 5 could produce 32.
RULE_DEPTH = 4
RULE_MIN_GAIN = 0.01


def train_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a calibrated model per campaign from raw receipts, score the audience and publish the scores."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    job = Job(warehouse.campaigns(), TRAINING, SCORING)
    return job.run(warehouse, output_folder(spark, data_dir, "all_campaigns")).export()


def train_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the brand campaign models, and return scores for the training cohorts."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    result = Job(brand_campaigns(warehouse), TRAINING).run(
        warehouse, output_folder(spark, data_dir, "brands")
    )
    return result.training_scores().select(*TRAINING_SCORE_COLUMNS)


def train_category_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the category campaign models, and return scores for the training cohorts."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    result = Job(category_campaigns(warehouse), TRAINING).run(
        warehouse, output_folder(spark, data_dir, "categories")
    )
    return result.training_scores().select(*TRAINING_SCORE_COLUMNS)


def score_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the brand campaign models, then score the audience in a separate job using only the saved models."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    output_dir = output_folder(spark, data_dir, "brand_scores")
    campaigns = brand_campaigns(warehouse)
    Job(campaigns, training=TRAINING).run(warehouse, output_dir)
    return Job(campaigns, scoring=SCORING).run(warehouse, output_dir).scores()


def model_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return audience scores from a model bundle before and after a save/load round trip."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    fitted = fit_hot_drinks(warehouse)
    loaded = save_and_load(fitted, output(spark, data_dir, "hot_drinks_model"))
    audience = AudienceMatrix.describe(
        warehouse, [HOT_DRINKS], SCORING, fitted.encoding
    ).materialized()
    matrix = replace(audience, encoding=loaded.encoding).rows()
    fitted_scores = fitted.score(audience.rows()).drop("campaign_id")
    loaded_scores = (
        loaded.score(matrix)
        .drop("campaign_id")
        .toDF("customer_id", "loaded_score", "loaded_calibrated_score")
    )
    encoded_features = matrix.select("customer_id", "region_code", "segment_md")
    return encoded_features.join(fitted_scores, "customer_id").join(
        loaded_scores, "customer_id"
    )


def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the model on a 20% holdout set and save its confusion matrix, classification report and ROC curve."""
    training_df = build_hot_drinks_training_set(spark, data_dir)
    if has_too_few_rows(training_df):
        return empty_frame(spark, f"{HOLDOUT_SCHEMA}, prediction int, auc double")
    reports = output(spark, data_dir, "evaluation")
    return evaluation.evaluate_holdout(training_df, HOT_DRINKS, TRAINING, reports).drop(
        "campaign_id"
    )


def out_of_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a balanced sample with cross-validation and the remaining customers with the main model."""
    training_df = build_hot_drinks_training_set(spark, data_dir)
    if has_too_few_rows(training_df):
        return empty_frame(
            spark, "customer_id bigint, label int, fold int, score double"
        )
    return evaluation.out_of_fold_scores(training_df, HOT_DRINKS, TRAINING).drop(
        "campaign_id"
    )


def out_of_time_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on one period's features and the following month's labels to prevent label leakage."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    cohort = campaign_labels(
        warehouse, [HOT_DRINKS], TRAINING.labels, totals=["spend"]
    ).select(*evaluation.KEYS)
    future_labels = campaign_labels(
        warehouse,
        [HOT_DRINKS],
        replace(LABELS, period=FOLLOWING_MONTH),
        totals=["spend"],
    )
    training_df, _ = training.build_training_set(
        warehouse,
        evaluation.with_later_labels(cohort, future_labels),
        [HOT_DRINKS],
        TRAINING,
    )
    if has_too_few_rows(training_df, minimum=2):
        return empty_frame(spark, HOLDOUT_SCHEMA)
    return evaluation.holdout_scores(training_df, HOT_DRINKS, TRAINING).drop(
        "campaign_id"
    )


def boosting_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training and holdout loss per boosting round, with early stopping, to choose the number of trees."""
    training_df = build_hot_drinks_training_set(spark, data_dir)
    if has_too_few_rows(training_df):
        return empty_frame(spark, boosting.LEARNING_CURVE_SCHEMA)
    split_df = training.split_holdout(training_df, TRAINING)
    return boosting.compute_learning_curve(
        split_df, FEATURES, replace(TRAINING.brand_model, trees=MOST_TREES)
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the model and return its feature importances."""
    training_df = materialize(build_hot_drinks_training_set(spark, data_dir))
    if has_too_few_rows(training_df):
        return empty_frame(spark, boosting.IMPORTANCE_SCHEMA)
    return boosting.compute_feature_importance(
        boosting.fit_propensity(training_df, FEATURES, TRAINING.brand_model),
        training_df,
        FEATURES,
    )


def model_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit trees with a minimum split gain and publish them as a rule table for auditing or scoring."""
    training_df = materialize(build_hot_drinks_training_set(spark, data_dir))
    table = published(spark, data_dir, "model_rules")
    if has_too_few_rows(training_df):
        return table.replace(empty_frame(spark, rules.RULE_SCHEMA))
    spec = replace(TRAINING.brand_model, depth=RULE_DEPTH, min_split_gain=RULE_MIN_GAIN)
    return table.replace(
        rules.model_rules(
            boosting.fit_propensity(training_df, FEATURES, spec), training_df, FEATURES
        )
    )


def build_hot_drinks_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_training_matrix(Warehouse.from_folder(spark, data_dir), [HOT_DRINKS])[
        0
    ]


def fit_hot_drinks(warehouse: Warehouse) -> ModelBundle:
    training_df, encoding = build_training_matrix(warehouse, [HOT_DRINKS])
    return training.fit_campaigns(
        training.split_holdout(training_df, TRAINING), encoding, [HOT_DRINKS], TRAINING
    )[0]


def save_and_load(bundle: ModelBundle, model_store: VersionedDataset) -> ModelBundle:
    with model_store.create() as version:
        bundle.save(version)
    return ModelBundle.load(model_store.version(), bundle.campaigns)


def has_too_few_rows(
    rows: DataFrame, minimum: int = TRAINING.min_rows_per_label
) -> bool:
    return bool(training.find_untrainable_campaigns(rows, [HOT_DRINKS], minimum))


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    return parameter_frame(spark, [], schema)
