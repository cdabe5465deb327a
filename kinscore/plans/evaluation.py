"""Out-of-sample evaluation of a campaign's model. Each function takes that campaign's training rows.

Training labels and features cover the same weeks, so the features include the purchases that define the label.
This suits lookalike modelling, but the target leakage inflates metrics; :func:`with_later_labels` removes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from kinscore.config import Campaign, TrainingSpec
from kinscore.operators import metrics
from kinscore.operators.boosting import fit_propensity, predict_scores
from kinscore.operators.frames import merge_feature_blocks, union_by_name
from kinscore.operators.joins import attach_summary
from kinscore.operators.matrix import get_feature_names
from kinscore.operators.sampling import stratified_folds, undersample
from kinscore.plans.training import split_holdout
from kinscore.session import run_concurrently
from kinscore.sources.scratch import materialize
from kinscore.sources.versions import VersionedDataset

KEYS = ["campaign_id", "customer_id"]

REPORTS = {
    "confusion_matrix": metrics.confusion_matrix,
    "classification_report": metrics.classification_report,
    "roc_curve": metrics.roc_curve,
    "roc_auc": metrics.roc_auc,
}


def holdout_scores(df: DataFrame, campaign: Campaign, spec: TrainingSpec) -> DataFrame:
    """Score all rows with a model trained without the holdout set (``held_back``). ``df`` should be materialized."""
    features = get_feature_names(spec.features)
    split_df = split_holdout(df, spec)
    model = fit_propensity(
        split_df.filter(~col("held_back")), features, spec.model_for(campaign)
    )
    return predict_scores(model, split_df, features).select(
        *KEYS, "label", "held_back", "score"
    )


def evaluate_holdout(
    df: DataFrame, campaign: Campaign, spec: TrainingSpec, reports: VersionedDataset
) -> DataFrame:
    """Save the holdout ``REPORTS`` as one version, and return all rows with the holdout AUC.

    Only holdout rows get a score and a prediction.
    """
    scored = holdout_scores(df, campaign, spec).withColumn(
        "score", when(col("held_back"), col("score"))
    )
    scored = materialize(scored.withColumn("prediction", metrics.prediction()))
    with reports.create() as version:
        for name, build_report in REPORTS.items():
            version.write(build_report(scored, ["campaign_id"]), name)
    return attach_summary(
        scored, version.read("roc_auc").select("campaign_id", "auc"), ["campaign_id"]
    )


def out_of_fold_scores(
    df: DataFrame,
    campaign: Campaign,
    spec: TrainingSpec,
    folds: int = 2,
    seed: int = 42,
) -> DataFrame:
    """Compute out-of-fold scores for a balanced sample. Unsampled rows have a null ``fold`` and use the main model."""
    features = get_feature_names(spec.features)
    sample = materialize(
        undersample(df.select(*KEYS, "label"), ["campaign_id"], seed).filter("sampled")
    )
    fold_assignments = stratified_folds(sample, ["campaign_id"], folds, seed).select(
        *KEYS, "fold"
    )
    split_df = materialize(split_holdout(df, spec).join(fold_assignments, KEYS, "left"))

    def score_fold(fold: int | None) -> DataFrame:
        is_train = ~col("held_back") if fold is None else col("fold") != fold
        model = fit_propensity(
            split_df.filter(is_train), features, spec.model_for(campaign)
        )
        scored = predict_scores(
            model, split_df.filter(col("fold").eqNullSafe(fold)), features
        )
        return scored.select(*KEYS, "label", "fold", "score")

    return union_by_name(
        run_concurrently(df.sparkSession, score_fold, [*range(folds), None])
    )


def with_later_labels(df: DataFrame, later_labels: DataFrame) -> DataFrame:
    """Replace labels with those from a later period, filling missing labels with 0."""
    return merge_feature_blocks(
        [df.drop("label"), later_labels.select(*KEYS, "label")], KEYS
    )
