"""The full feature matrix is expensive to write or shuffle, so neither should happen more often than necessary."""

from dataclasses import replace

import pytest
from pyspark.sql import DataFrameWriter

from kinscore.config import BoostingSpec
from kinscore.plans import training
from kinscore.queries import models
from kinscore.queries.standard import HOT_DRINKS, TRAINING
from kinscore.sources.warehouse import Warehouse
from tests.support import collect_sorted_rows

SINGLE_TREE_CONFIG = replace(TRAINING, brand_model=BoostingSpec(trees=1))


@pytest.fixture
def warehouse(spark, folders):
    return Warehouse.from_folder(spark, folders["odd"])


@pytest.fixture
def matrix_writes(monkeypatch):
    """Record the output paths of Parquet writes that contain both receipt and line features."""
    paths = []
    original_write = DataFrameWriter.parquet

    def record_write(writer, path, **options):
        if {"spend_3m", "spend_gr1_3m"} <= set(writer._df.columns):
            paths.append(path)
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    monkeypatch.setattr(models, "TRAINING", SINGLE_TREE_CONFIG)
    return paths


def test_out_of_time_scoring_writes_matrix_once(spark, folders, matrix_writes):
    assert not models.out_of_time_scores(spark, folders["odd"]).isEmpty()
    assert len(matrix_writes) == 1


def test_learning_curve_writes_matrix_once(spark, folders, matrix_writes, monkeypatch):
    monkeypatch.setattr(models, "MOST_TREES", 1)
    assert collect_sorted_rows(
        models.boosting_rounds(spark, folders["odd"]), "trees"
    ) == [(0,), (1,)]
    assert len(matrix_writes) == 1


def test_training_single_bundle_writes_matrix_once(warehouse, matrix_writes):
    assert list(models.fit_hot_drinks(warehouse).classifiers) == [
        HOT_DRINKS.campaign_id
    ]
    assert len(matrix_writes) == 1
