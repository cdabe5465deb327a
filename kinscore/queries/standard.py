"""Default dates, campaign and output locations for the built-in queries."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from hashlib import sha256
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from kinscore.config import (
    Campaign,
    FeatureSpec,
    LabelSpec,
    OutlierSpec,
    Period,
    ScoringSpec,
    TrainingSpec,
)
from kinscore.operators.cohorts import compute_for_cohort
from kinscore.sources.published import PublishedTable
from kinscore.sources.scratch import shared_folder
from kinscore.sources.versions import VersionedDataset
from kinscore.sources.warehouse import Warehouse

OUTPUT_FOLDER_SETTING = "spark.kinscore.output.dir"

TRAINING_WINDOW = Period(date(2023, 6, 12), date(2023, 9, 12))
TRAINING_MONTH = Period(date(2023, 8, 12), date(2023, 9, 12))
TRAINING_AS_OF = date(2023, 9, 13)
FOLLOWING_MONTH = Period(date(2023, 9, 12), date(2023, 10, 13))

SCORING_WINDOW = Period(date(2023, 6, 14), date(2023, 9, 14))
SCORING_MONTH = Period(date(2023, 8, 14), date(2023, 9, 14))
SCORING_AS_OF = date(2023, 9, 14)

LABELS = LabelSpec(TRAINING_WINDOW)

TRAINING = TrainingSpec(
    LABELS, FeatureSpec((TRAINING_WINDOW, TRAINING_MONTH), TRAINING_AS_OF)
)
SCORING = ScoringSpec(FeatureSpec((SCORING_WINDOW, SCORING_MONTH), SCORING_AS_OF))
SCORING_ALL_CUSTOMERS = ScoringSpec(SCORING.features, audience="customers")
LOG_NORMAL_OUTLIERS = OutlierSpec(
    "default", ("spend_1m", "avg_daily_spend_1m", "active_days_1m")
)

HOT_DRINKS = Campaign(
    101, categories=("Coffee", "Cocoa"), brands=("Zorvelle", "Ombrisk")
)


def brand_campaigns(warehouse: Warehouse) -> list[Campaign]:
    return [campaign for campaign in warehouse.campaigns() if campaign.brand_mode]


def category_campaigns(warehouse: Warehouse) -> list[Campaign]:
    return [campaign for campaign in warehouse.campaigns() if not campaign.brand_mode]


def output_folder(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a query's output path under the ``OUTPUT_FOLDER_SETTING`` folder, falling back to the shared folder.

    The path is stable for a given warehouse, so each run supersedes the previous one.
    """
    root = spark.conf.get(OUTPUT_FOLDER_SETTING, None) or shared_folder(spark)
    return f"{root.rstrip('/')}/kinscore-{sha256(str(data_dir).encode()).hexdigest()[:12]}/{name}"


def output(spark: SparkSession, data_dir: str, name: str) -> VersionedDataset:
    return VersionedDataset(spark, output_folder(spark, data_dir, name))


def published(spark: SparkSession, data_dir: str, name: str) -> PublishedTable:
    return PublishedTable(spark, output_folder(spark, data_dir, f"published/{name}"))


def for_audience(
    warehouse: Warehouse, compute_features: Callable[..., DataFrame], *args: Any
) -> DataFrame:
    return compute_for_cohort(warehouse, warehouse["audience"], compute_features, *args)
