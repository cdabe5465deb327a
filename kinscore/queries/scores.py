"""Sampling, evaluating, calibrating and publishing archived scores. A run is one campaign on one date."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from kinscore.functions.predicates import has_label
from kinscore.operators import market, metrics, response, sampling
from kinscore.operators.calibration import apply_calibration, fit_calibration
from kinscore.operators.scores import latest_runs
from kinscore.plans import archive
from kinscore.plans.incremental import CurrentScoresTable
from kinscore.queries.standard import (
    LABELS,
    SCORING_WINDOW,
    brand_campaigns,
    output,
    published,
)
from kinscore.sources.scratch import new_scratch_path
from kinscore.sources.versions import VersionedDataset
from kinscore.sources.warehouse import Warehouse

RUN_KEYS = ["campaign_id", "as_of"]


def undersample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undersample each run's majority class to the size of its minority class, flagging the unsampled rows."""
    return sampling.undersample(_read_labels(spark, data_dir), RUN_KEYS)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out exactly 20% of each run, stratified by label."""
    return sampling.stratified_split(_read_labels(spark, data_dir), RUN_KEYS)


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each run into two folds, stratified by label."""
    return sampling.stratified_folds(_read_labels(spark, data_dir), RUN_KEYS)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count true and false positives and negatives for each run."""
    return metrics.confusion_matrix(_scores(spark, data_dir), RUN_KEYS)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1, support and accuracy for each run."""
    return metrics.classification_report(_scores(spark, data_dir), RUN_KEYS)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC curve for each run."""
    return metrics.roc_curve(_scores(spark, data_dir), RUN_KEYS)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each run."""
    return metrics.roc_auc(_scores(spark, data_dir), RUN_KEYS)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the ROC AUC for each run, with guaranteed lower and upper bounds."""
    return metrics.approx_roc_auc(_scores(spark, data_dir), RUN_KEYS)


def score_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift and cumulative gain by score decile, for choosing a mailing cutoff."""
    return metrics.compute_score_deciles(_scores(spark, data_dir), RUN_KEYS)


def isotonic_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save an isotonic calibration for each run, then apply it to the run's distinct scores."""
    scores = _scores(spark, data_dir)
    calibration = output(spark, data_dir, "calibration").save(
        fit_calibration(scores, RUN_KEYS)
    )
    return apply_calibration(
        metrics.count_by_score(scores, RUN_KEYS), calibration, RUN_KEYS
    )


def export_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the export table with each campaign's latest scores, calibrated and tagged."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    export = archive.build_calibrated_export(
        warehouse["past_scores"], warehouse.campaigns()
    )
    return published(spark, data_dir, "export").replace(export)


def top_prospects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a mailing list per brand campaign: the top 10% by score of audience members not yet buying its brands."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    campaigns = brand_campaigns(warehouse)
    buyers = market.get_target_buyers(
        warehouse, campaigns, replace(LABELS, period=SCORING_WINDOW)
    )
    return market.select_top_prospects(
        latest_runs(warehouse["past_scores"], campaigns), warehouse["audience"], buyers
    )


def campaign_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each run's 92-day response: target purchases, days to purchase and cumulative spend by score."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return response.compute_campaign_response(
        warehouse["past_scores"], warehouse, warehouse.campaigns(), LABELS
    )


def snapshot_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each date's scores as a version and diff the oldest version against the latest."""
    scores = _scores(spark, data_dir)
    snapshots = VersionedDataset(spark, new_scratch_path(spark, "score_snapshots"))
    versions = archive.save_as_versions(scores, snapshots)
    if not versions:
        return archive.compare_scores(scores, scores)
    return archive.compare_scores(
        oldest=snapshots.read(versions[0]), latest=snapshots.read()
    )


def current_scores_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the archive into the current scores, with the earliest date arriving late and the latest replayed."""
    scores = _scores(spark, data_dir)
    as_of = col("as_of")
    earliest, latest = scores.agg(F.min(as_of), F.max(as_of)).first()
    table = CurrentScoresTable(spark, new_scratch_path(spark, "current_scores"))
    table.merge("on-time", scores.filter(as_of > earliest))
    table.merge("late", scores.filter(as_of == earliest))
    table.merge("repeated", scores.filter(as_of == latest))
    return table.read()


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse.from_folder(spark, data_dir)["past_scores"]


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        _scores(spark, data_dir)
        .filter(has_label())
        .select(*RUN_KEYS, "customer_id", "label")
    )
