import pytest

from kinscore.config import OutlierSpec
from kinscore.operators import outliers
from kinscore.sources.parameters import parameter_frame
from tests.support import collect_sorted_rows


def create_spend_df(spark, *groups):
    rows = [
        (group, 100, float(spend), float(spend))
        for group, spends in enumerate(groups)
        for spend in spends
    ]
    return parameter_frame(
        spark,
        rows,
        "campaign_id int, tenure_days int, spend_1m double, avg_daily_spend_1m double",
    )


def test_iqr_bounds_are_per_campaign_and_rounded_half_to_even(spark):
    df = create_spend_df(
        spark, [10, 20, 30, 40, 1000], [0, 1, 1.25, 1.5, 3], [10, 20, 30, 40, 80]
    )
    report_df = outliers.fence_report(
        df, OutlierSpec(columns=("spend_1m",)), ["campaign_id"]
    )
    assert collect_sorted_rows(report_df.drop("feature")) == [
        (0, -20, 80, 0, 1),
        (1, 0, 2, 0, 1),
        (2, -20, 80, 0, 0),
    ]


def test_daily_upper_bound_derives_from_spend_regardless_of_rule_order(spark):
    df = create_spend_df(spark, [0, 10, 100, 1000])
    daily = ("avg_daily_spend_1m", 0, 4000, 0, 0)
    total = ("spend_1m", 0, 10000, 0, 0)
    daily_first_spec = OutlierSpec("default", ("avg_daily_spend_1m", "spend_1m"))
    assert collect_sorted_rows(outliers.fence_report(df, daily_first_spec)) == [
        daily,
        total,
    ]
    assert collect_sorted_rows(
        outliers.fence_report(df, OutlierSpec("default", ("avg_daily_spend_1m",)))
    ) == [daily]


def test_undefined_bound_drops_no_rows(spark):
    assert (
        outliers.remove_outliers(
            create_spend_df(spark, [0, 0, 500]), OutlierSpec("default")
        ).count()
        == 3
    )


def test_tenure_filter_applies_before_outlier_bounds(spark):
    marked_df = outliers.mark_outliers(
        create_spend_df(spark, [10, 20, 30, 40, 1000]), OutlierSpec(min_tenure_days=101)
    )
    assert collect_sorted_rows(outliers.summarise_outlier_outcomes(marked_df)) == [
        (5, 5, 0, 0)
    ]


def test_rejects_unknown_column(spark):
    with pytest.raises(ValueError, match="spend_2m"):
        outliers.remove_outliers(
            create_spend_df(spark, [1]), OutlierSpec(columns=("spend_2m",))
        )
