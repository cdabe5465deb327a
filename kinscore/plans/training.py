"""The training job: label heavy buyers, build features, then fit and calibrate a model per campaign."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, when

from kinscore.config import Campaign, TrainingSpec
from kinscore.operators.affinity import affinity
from kinscore.operators.boosting import fit_propensity
from kinscore.operators.calibration import apply_calibration, fit_calibration
from kinscore.operators.cohorts import prefilter_warehouse
from kinscore.operators.labels import campaign_labels
from kinscore.operators.matrix import (
    FeatureEncoding,
    build_customer_features,
    get_feature_names,
    build_raw_feature_matrix,
)
from kinscore.operators.profile import segment_columns
from kinscore.operators.sampling import stratified_split
from kinscore.operators.scores import HELD_BACK, IN_SAMPLE, score_table
from kinscore.plans.bundle import ModelBundle, definitions_of, raw_scores
from kinscore.plans.runs import Run
from kinscore.session import run_concurrently
from kinscore.sources.scratch import materialize
from kinscore.sources.versions import Version
from kinscore.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def train(
    run: Run, warehouse: Warehouse, campaigns: Sequence[Campaign], spec: TrainingSpec
) -> Version:
    """Run the two training stages and return the saved models.

    ``training_data`` holds the feature matrix with labels and holdout flag, the ``labels`` with their affinity
    measures, and the encoding. ``models`` holds the model bundle and the ``training_scores``.
    """

    def write_training_data(version: Version) -> None:
        labels = save_labels(
            version, campaign_labels(warehouse, campaigns, spec.labels), campaigns
        )
        training_df, encoding = build_training_set(
            warehouse, labels, campaigns, spec, split=True
        )
        version.write(encoding.regions, "regions")
        version.write(encoding.fillers, "fillers")
        version.write(training_df, partition_by=["campaign_id"])

    def fit_and_save_models(version: Version) -> None:
        encoding = FeatureEncoding(
            training_data.read("regions"), training_data.read("fillers")
        )
        bundle, scores = fit_campaigns(training_data.read(), encoding, campaigns, spec)
        bundle.save(version)
        score_type = when(col("held_back"), HELD_BACK).otherwise(IN_SAMPLE)
        version.write(
            score_table(scores, campaigns, score_type, spec.features.as_of),
            "training_scores",
        )

    training_data = run.stage("training_data", write_training_data)
    return run.stage("models", fit_and_save_models)


def save_labels(
    version: Version, labels: DataFrame, campaigns: Sequence[Campaign]
) -> DataFrame:
    """Write the labels, and record campaigns without buyers in the log and the version details."""
    saved_labels = version.write(labels, "labels")
    campaigns_without_buyers = [
        campaign_id
        for campaign_id, (_, positives) in count_labels(saved_labels, campaigns).items()
        if not positives
    ]
    version.details["campaigns_without_buyers"] = campaigns_without_buyers
    if campaigns_without_buyers:
        log.warning("campaigns without any buyer: %s", campaigns_without_buyers)
    return saved_labels


def build_training_set(
    warehouse: Warehouse,
    labels: DataFrame,
    campaigns: Sequence[Campaign],
    spec: TrainingSpec,
    split: bool = False,
) -> tuple[DataFrame, FeatureEncoding]:
    """Build the feature matrix and fit the encoding for customers with both a label and features.

    The matrix is materialized unless ``split`` is true, in which case ``held_back`` is appended and the caller
    saves it. Splitting and fitting the encoding need only a few columns, so the wide rows are written only once.
    """
    cohort = labels.select("campaign_id", "customer_id", "label")
    if not split:
        raw_matrix = materialize(
            build_raw_feature_matrix(warehouse, cohort, campaigns, spec.features)
        )
        encoding = FeatureEncoding.learn(raw_matrix, spec)
        return encoding.apply(raw_matrix, spec.features, carry=["label"]), encoding
    customer_features = materialize(
        build_customer_features(prefilter_warehouse(warehouse, cohort), spec.features)
    )
    categorical_features = customer_features.select(
        "customer_id", "region", *segment_columns(spec.features.main_formats)
    )
    cohort_features = materialize(cohort.join(categorical_features, "customer_id"))
    encoding = FeatureEncoding.learn(cohort_features, spec)
    raw_matrix = build_raw_feature_matrix(
        warehouse,
        split_holdout(cohort_features.select(*cohort.columns), spec),
        campaigns,
        spec.features,
        customer_features,
    )
    encoded_matrix = encoding.apply(
        raw_matrix, spec.features, carry=["label", "held_back"]
    )
    return (
        encoded_matrix.select(
            *cohort.columns, *get_feature_names(spec.features), "held_back"
        ),
        encoding,
    )


def fit_encoding(
    warehouse: Warehouse, campaigns: Sequence[Campaign], spec: TrainingSpec
) -> FeatureEncoding:
    """Fit the same encoding as :func:`build_training_set`, without computing thresholds or line features."""
    cohort = materialize(
        affinity(warehouse, campaigns, spec.labels, ["spend"]).select(
            "campaign_id", "customer_id"
        )
    )
    cohort_features = build_customer_features(
        prefilter_warehouse(warehouse, cohort), spec.features
    ).join(cohort, "customer_id")
    categorical_features = cohort_features.select(
        "campaign_id", "region", *segment_columns(spec.features.main_formats)
    )
    return FeatureEncoding.learn(materialize(categorical_features), spec)


def split_holdout(df: DataFrame, spec: TrainingSpec) -> DataFrame:
    return stratified_split(df, ["campaign_id"], spec.holdout_fraction, spec.split_seed)


def count_labels(
    df: DataFrame, campaigns: Sequence[Campaign]
) -> dict[int, tuple[int, int]]:
    """Return the (negative, positive) label counts for each campaign."""
    label = col("label")
    count_rows = (
        df.groupBy("campaign_id")
        .agg(count_if(label == 0), count_if(label == 1))
        .take(len(campaigns))
    )
    counts = {
        campaign_id: (negatives, positives)
        for campaign_id, negatives, positives in count_rows
    }
    return {
        campaign.campaign_id: counts.get(campaign.campaign_id, (0, 0))
        for campaign in campaigns
    }


def find_untrainable_campaigns(
    df: DataFrame, campaigns: Sequence[Campaign], min_rows_per_label: int
) -> dict[int, str]:
    """Return the skip reason for each campaign with too few rows of either label."""
    return {
        campaign_id: f"{positives} heavy buyers and {negatives} others, but a model needs {min_rows_per_label} of each"
        for campaign_id, (negatives, positives) in count_labels(df, campaigns).items()
        if min(negatives, positives) < min_rows_per_label
    }


def fit_campaigns(
    df: DataFrame,
    encoding: FeatureEncoding,
    campaigns: Sequence[Campaign],
    spec: TrainingSpec,
) -> tuple[ModelBundle, DataFrame]:
    """Fit each campaign's model on its training split and calibrate it on its holdout set (``held_back``).

    Returns the bundle and all rows' raw and calibrated scores. ``df`` should be materialized, ideally partitioned
    by campaign.
    """
    features = get_feature_names(spec.features)
    skipped = find_untrainable_campaigns(df, campaigns, spec.min_rows_per_label)
    for campaign_id, reason in skipped.items():
        log.warning("campaign %d is skipped: %s", campaign_id, reason)

    def fit_classifier(campaign: Campaign) -> tuple[int, GBTClassificationModel]:
        train_df = df.filter(
            (col("campaign_id") == campaign.campaign_id) & ~col("held_back")
        )
        return campaign.campaign_id, fit_propensity(
            train_df, features, spec.model_for(campaign)
        )

    trainable = [
        campaign for campaign in campaigns if campaign.campaign_id not in skipped
    ]
    classifiers = dict(run_concurrently(df.sparkSession, fit_classifier, trainable))
    scores = materialize(raw_scores(classifiers, df, features))
    calibration = materialize(
        fit_calibration(scores.filter("held_back"), ["campaign_id"])
    )
    bundle = ModelBundle(
        campaigns, definitions_of(spec), encoding, classifiers, calibration, skipped
    )
    return bundle, apply_calibration(scores, calibration, ["campaign_id"])
