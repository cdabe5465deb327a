"""Version, compare and export archived scoring runs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from kinscore.config import Campaign, require
from kinscore.operators.calibration import apply_calibration, fit_calibration
from kinscore.operators.scores import (
    EXPORT_COLUMNS,
    PREDICTED,
    latest_runs,
    score_table,
)
from kinscore.sources.scratch import materialize, staging
from kinscore.sources.versions import VersionedDataset

# Limit on dates collected to the driver: 100 years of daily runs.
MAX_RUN_DATES = 36_525


def get_run_dates(archive: DataFrame) -> list[date]:
    """Return the archive's distinct ``as_of`` dates, oldest first."""
    date_rows = archive.select("as_of").distinct().take(MAX_RUN_DATES + 1)
    require(
        len(date_rows) <= MAX_RUN_DATES,
        f"the archive has more than {MAX_RUN_DATES} run dates",
    )
    return sorted(row.as_of for row in date_rows)


def save_as_versions(archive: DataFrame, dataset: VersionedDataset) -> list[str]:
    """Save each date's scores as a version named after that date, oldest first, and return the version names.

    The archive is materialized once, partitioned by date, to avoid a full scan for each date.
    """
    with staging(archive.sparkSession):
        partitioned = materialize(archive, partition_by=["as_of"])
        dates = get_run_dates(partitioned)
        for as_of in dates:
            dataset.save(partitioned.filter(col("as_of") == as_of), as_of.isoformat())
    return [as_of.isoformat() for as_of in dates]


def compare_scores(oldest: DataFrame, latest: DataFrame) -> DataFrame:
    """Full outer join two score versions and add a ``status``: ``added``, ``removed``, ``same`` or ``changed``."""
    join_keys = ["campaign_id", "customer_id"]
    oldest_score = col("oldest_score")
    latest_score = col("latest_score")
    status = (
        when(oldest_score.isNull(), "added")
        .when(latest_score.isNull(), "removed")
        .when(oldest_score == latest_score, "same")
    )
    return (
        oldest.select(*join_keys, col("score").alias("oldest_score"))
        .join(
            latest.select(*join_keys, col("score").alias("latest_score")),
            join_keys,
            "full",
        )
        .withColumn("status", status.otherwise("changed"))
    )


def build_calibrated_export(
    archive: DataFrame, campaigns: Sequence[Campaign]
) -> DataFrame:
    """Return each campaign's latest run in the export schema, calibrated on that run's labelled rows."""
    latest = latest_runs(archive, campaigns)
    calibrated = apply_calibration(
        latest, fit_calibration(latest, ["campaign_id"]), ["campaign_id"]
    )
    return score_table(calibrated, campaigns, PREDICTED, col("as_of")).select(
        *EXPORT_COLUMNS
    )
