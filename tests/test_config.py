from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from kinscore.config import BoostingSpec, Campaign, OutlierSpec, Period
from kinscore.operators.matrix import get_feature_names
from kinscore.queries.standard import (
    HOT_DRINKS,
    LABELS,
    SCORING,
    SCORING_MONTH,
    SCORING_WINDOW,
    TRAINING,
)

EXAMPLE_CONFIG_PATH = Path(__file__).parent.parent / "examples" / "job.toml"
FEATURES = SCORING.features


@pytest.mark.parametrize(
    ("build", "complaint"),
    [
        (lambda: Period(date(2023, 9, 1), date(2023, 9, 1)), "begin before"),
        (lambda: Period("2023-08-01", "2023-09-01"), "two dates"),
        (lambda: replace(LABELS, measure="spend"), "unknown label measure"),
        (
            lambda: replace(LABELS, measure="spend_product_line"),
            "unknown label measure",
        ),
        (lambda: replace(LABELS, percentile=101), "percentile"),
        (
            lambda: replace(
                FEATURES, windows=(SCORING_MONTH, Period.before(FEATURES.as_of, 40))
            ),
            "window names",
        ),
        (lambda: replace(FEATURES, as_of=date(2023, 9, 1)), "past the as-of date"),
        (lambda: replace(FEATURES, category_levels=(3,)), "category levels"),
        (lambda: OutlierSpec("zscore"), "unknown outlier mode"),
        (lambda: OutlierSpec("iqr", ("active_days_1m",)), "no rule"),
        (lambda: BoostingSpec(trees=0), "positive"),
        (lambda: replace(TRAINING, min_rows_per_label=2), "no row to hold back"),
    ],
)
def test_rejects_invalid_parameters(build, complaint):
    with pytest.raises(ValueError, match=complaint):
        build()


def test_target_ignores_order_duplicates_and_nulls_but_is_case_sensitive():
    reordered = Campaign(7, ["Cocoa", None, "Coffee", "Cocoa"], ["Ombrisk", "Zorvelle"])
    assert reordered.target == HOT_DRINKS.target
    assert reordered.model_key == "cat_cocoa, coffee_brand_ombrisk, zorvelle"
    assert (
        replace(reordered, categories=["cocoa", "coffee"]).target != HOT_DRINKS.target
    )
    assert Campaign(8, "Мороженое").model_key == "cat_мороженое"


def test_standard_matrix_has_109_distinct_features():
    names = get_feature_names(FEATURES)
    assert len(names) == len(set(names)) == 109
    assert names == get_feature_names(TRAINING.features)


def test_each_additional_window_adds_feature_block():
    windows = (SCORING_WINDOW, SCORING_MONTH)
    names = get_feature_names(
        replace(FEATURES, format_windows=windows, category_windows=windows)
    )
    assert len(set(names)) == 109 + 30 + 28 + 24
