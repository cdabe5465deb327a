"""Each feature aggregation buffer adds generated code that runs per customer and day, so none may be duplicated."""

import re

import pytest

from kinscore.operators import blocks
from kinscore.queries.standard import TRAINING
from kinscore.sources.warehouse import Warehouse
from tests.support import get_query_plan

FEATURE_SPEC = TRAINING.features


def receipt_features(warehouse):
    return blocks.receipt_features(
        warehouse, FEATURE_SPEC, blocks.receipt_slices(FEATURE_SPEC)
    )


def line_features(warehouse):
    return blocks.line_features(
        warehouse, FEATURE_SPEC, blocks.line_slices(FEATURE_SPEC), {1: ["Coffee"]}
    )


@pytest.mark.parametrize(
    ("describe", "needed"), [(receipt_features, 5 * 9), (line_features, 2 * 12 + 8 * 3)]
)
def test_averages_reuse_aggregation_buffers(spark, folders, describe, needed):
    plan = get_query_plan(describe(Warehouse.from_folder(spark, folders["odd"])))
    assert max(map(int, re.findall(r"Aggregate Attributes \[(\d+)\]", plan))) == needed
