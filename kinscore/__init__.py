"""Lookalike modeling: find customers who resemble the heavy buyers of a brand or category."""

from kinscore.config import (
    BoostingSpec,
    Campaign,
    FeatureSpec,
    LabelSpec,
    OutlierSpec,
    Period,
    ScoringSpec,
    TrainingSpec,
)
from kinscore.sources.published import PublishedTable
from kinscore.sources.versions import VersionedDataset
from kinscore.sources.warehouse import Warehouse

__all__ = [
    "BoostingSpec",
    "Campaign",
    "FeatureSpec",
    "LabelSpec",
    "OutlierSpec",
    "Period",
    "PublishedTable",
    "ScoringSpec",
    "TrainingSpec",
    "VersionedDataset",
    "Warehouse",
]
