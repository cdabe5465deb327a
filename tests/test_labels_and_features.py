"""Tests for labels and features, using cases small enough to verify by hand."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from kinscore.config import Period
from kinscore.operators import blocks, encoding, profile, rfm
from kinscore.operators.affinity import affinity
from kinscore.operators.catalogue import group_by_ancestors
from kinscore.operators.extracts import filter_by_store_format, valid_sales
from kinscore.operators.frames import filter_non_negative
from kinscore.operators.labels import campaign_labels, with_percentile_label
from kinscore.operators.matrix import build_raw_feature_matrix
from kinscore.queries.standard import (
    HOT_DRINKS,
    LABELS,
    TRAINING,
    TRAINING_AS_OF,
    TRAINING_MONTH,
    TRAINING_WINDOW,
)
from kinscore.sources.parameters import parameter_frame
from kinscore.sources.warehouse import Warehouse
from tests.support import collect_sorted_rows
from tests.warehouses import make_customer_id_rows, make_sale_row

FEATURES = TRAINING.features
OWN_AND_COMPETITOR_PRODUCTS = [
    {"product_id": n, "cat_l2": "Coffee", "brand": brand}
    for n, brand in [(1, "Zorvelle"), (2, "Rival")]
]


def test_label_threshold_uses_only_positive_values(spark):
    spends = [(1, value) for value in (0, 0, 1, 2, 4, 10)] + [(2, 0)]
    labelled_df = with_percentile_label(
        parameter_frame(spark, spends, "run int, spend int"), "spend", 30, ["run"]
    )
    expected = [
        (1, value, pytest.approx(1.9), int(value > 1)) for _, value in spends[:-1]
    ] + [(2, 0, None, 0)]
    assert collect_sorted_rows(labelled_df) == expected


def test_equal_spend_shares_get_equal_labels(warehouse_of):
    amounts = [Decimal(cents) / 100 for cents in (10, 7, 11, 23, 57, 101)]
    lines = [
        make_sale_row(n, "07-01", amount * factor, product_id=factor)
        for n, amount in enumerate(amounts, 1)
        for factor in (1, 2)
    ]
    warehouse = warehouse_of(
        receipt_lines=lines,
        products=OWN_AND_COMPETITOR_PRODUCTS,
        eligible=make_customer_id_rows(*range(1, 7)),
    )
    labelled_df = campaign_labels(
        warehouse, [HOT_DRINKS], replace(LABELS, measure="spend_share", percentile=90)
    )
    assert collect_sorted_rows(labelled_df, "spend_share", "label") == [(1 / 3, 1)] * 6


def test_affinity_aggregates_extra_parts(warehouse_of):
    lines = [
        make_sale_row(1, "07-01", 30, 1),
        make_sale_row(1, "07-02", -5, 2, product_id=2),
        make_sale_row(1, "07-02", -1, 2, product_id=2),
    ]
    warehouse = warehouse_of(
        receipt_lines=lines,
        products=OWN_AND_COMPETITOR_PRODUCTS,
        eligible=make_customer_id_rows(1),
    )
    affinity_df = affinity(
        warehouse, [HOT_DRINKS], LABELS, extra_parts={"refund": col("amount") < 0}
    )
    assert collect_sorted_rows(
        affinity_df,
        "spend_base",
        "spend_share",
        "spend_refund",
        "lines_refund",
        "receipts_refund",
    ) == [(24, 1.25, -6, 2, 1)]


def test_general_features_for_repeat_customer_single_visit_and_refund_day(warehouse_of):
    visits = [
        (1, "06-12", 100),
        (1, "06-12", 50),
        (1, "06-22", 30),
        (1, "08-21", 60),
        (1, "09-12", 999),
    ]
    visits += [(2, "07-01", 40), (3, "07-01", 40), (3, "07-02", -10), (3, "08-20", 5)]
    warehouse = warehouse_of(
        receipts=[make_sale_row(*visit, n) for n, visit in enumerate(visits)]
    )
    features_df = blocks.receipt_features(
        warehouse, FEATURES, blocks.general_slices(FEATURES)
    )
    assert collect_sorted_rows(
        blocks.filter_active_customers(features_df, FEATURES)
    ) == [
        (1, 70, 23, 60, 35, 3, 240, 80, 150, 30, 4, 0, 23, 0, 0, 1, 60, 60, 60, 60, 1),
        (2, 0, 74, 0, 0, 1, 40, 40, 40, 40, 1, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0),
    ]


def test_refund_day_zeroes_category_but_not_price_tier_and_counts_do_not_overflow(
    warehouse_of,
):
    coffee = {
        "product_id": 1,
        "cat_l0": "Drinks",
        "cat_l1": "Hot drinks",
        "cat_l2": "Coffee",
        "price_tier": 2,
    }
    lines = [make_sale_row(1, "07-01", 1)] * 300 + [
        make_sale_row(2, "07-01", 9),
        make_sale_row(2, "07-02", -4),
    ]
    warehouse = warehouse_of(receipt_lines=lines, products=[coffee])
    slices = blocks.category_slices(FEATURES) + blocks.price_tier_slices(FEATURES)
    features_df = blocks.line_features(warehouse, FEATURES, slices, {1: ["Coffee"]})
    columns = ["customer_id", "lines_gr1_3m", "spend_gr1_2_3m", "spend_gr1_1_3m"]
    assert collect_sorted_rows(features_df, *columns) == [
        (1, 300, 300, 0),
        (2, 0, 5, 0),
    ]


def test_matrix_with_custom_slices_matches_standalone_rfm(spark, folders):
    warehouse = Warehouse.from_folder(spark, folders["odd"])
    summer = Period(date(2023, 7, 1), date(2023, 9, 1))
    spec = replace(
        FEATURES,
        store_formats=("PR",),
        format_windows=(summer, TRAINING_MONTH),
        category_levels=(2,),
        category_windows=(summer, TRAINING_WINDOW),
        price_tiers=(),
    )
    cohort_df = (
        warehouse["audience"]
        .distinct()
        .withColumn("campaign_id", lit(HOT_DRINKS.campaign_id))
    )
    matrix = (
        build_raw_feature_matrix(warehouse, cohort_df, [HOT_DRINKS], spec)
        .toPandas()
        .set_index("customer_id")
    )
    # Products with a null top-level category match no ancestor, so line features exclude them.
    products_df = (
        warehouse["products"]
        .where(col("cat_l2").isin("Coffee", "Cocoa"))
        .dropna(subset="cat_l0")
    )
    receipts_df = filter_by_store_format(
        valid_sales(warehouse["receipts"], summer), warehouse["stores"], ["PR"]
    )
    lines_df = valid_sales(warehouse["receipt_lines"], summer).join(
        products_df, "product_id"
    )
    for suffix, sales_df, measures in [
        ("pr_2m", receipts_df, rfm.RECEIPT_MEASURES),
        ("gr2_2m", lines_df, rfm.LINE_MEASURES),
    ]:
        standalone_rfm = rfm.rfm(
            rfm.aggregate_customer_days(sales_df, measures=measures),
            spec.as_of,
            measures=measures,
        ).toPandas()
        expected = (
            standalone_rfm.set_index("customer_id")
            .reindex(matrix.index, fill_value=0)
            .add_suffix(f"_{suffix}")
        )
        assert expected.any(axis=None)
        pd.testing.assert_frame_equal(matrix[expected.columns], expected)


def test_rejects_duplicate_window_names(spark):
    with pytest.raises(ValueError, match="1m"):
        rfm.explode_windows(
            spark.range(0), [Period.before(TRAINING_AS_OF, days) for days in (28, 55)]
        )


def test_home_region_ignores_future_receipts_unless_open_ended(warehouse_of):
    warehouse = warehouse_of(
        stores=[
            {"store_id": n, "region": region}
            for n, region in enumerate([None, "South", "West"], 1)
        ],
        receipts=[
            make_sale_row(1, "08-01", 1),
            make_sale_row(1, "08-01", 1, store_id=2),
            *[make_sale_row(1, "09-13", 1, store_id=3)] * 2,
        ],
        customers=[
            {
                "customer_id": 1,
                "birth_date": date(1993, 2, 1),
                "registration_date": date(2023, 9, 3),
            }
        ],
    )
    for open_ended, region in [(False, "South"), (True, "West")]:
        spec = replace(FEATURES, region_open_ended=open_ended)
        assert collect_sorted_rows(profile.customer_profile(warehouse, spec)) == [
            (1, None, region, 31, 10)
        ]


@pytest.mark.parametrize(
    ("coverage", "codes"),
    [(1.0, [2, 0, 1, 3]), (0.8, [2, 0, 1, 2]), (0.4, [0, 0, 0, 0])],
)
def test_rare_and_unseen_regions_share_first_unused_code(spark, coverage, codes):
    training_df = parameter_frame(
        spark, [("A",)] * 5 + [("B",)] * 3 + [(None,)] * 2, "region string"
    )
    audience_df = parameter_frame(
        spark, [(None,), ("A",), ("B",), ("unseen",)], "region string"
    )
    lookup_df = encoding.fit_frequency_codes(training_df, "region", coverage=coverage)
    encoded_df = encoding.frequency_encode(audience_df, lookup_df, "region")
    assert [
        code for _, code in collect_sorted_rows(encoded_df, "region", "region_code")
    ] == codes


def test_fallback_code_applies_only_to_segmented_customers(spark):
    df = parameter_frame(
        spark,
        [(1, 2, 0, None, True), (2, 5, None, None, True), (3, None, None, None, None)],
        "customer_id int, segment_md int, segment_mk int, segment_bf int, segmented boolean",
    )
    imputed_df = encoding.impute_segments(
        df, encoding.get_fallback_codes(df, profile.segment_columns())
    )
    assert collect_sorted_rows(imputed_df) == [(1, 2, 0, 0), (2, 5, 1, 0), (3, 0, 0, 0)]


def test_filter_non_negative_treats_nan_as_missing(spark):
    df = parameter_frame(
        spark, [(0.0, 1), (float("nan"), 1), (None, 1), (1.0, -1)], "a double, b int"
    )
    assert collect_sorted_rows(filter_non_negative(df, ["a", "b"])) == [(0.0, 1)]


def test_category_sets_with_same_ancestors_share_aggregation_and_keep_separate_rows(
    warehouse_of,
):
    category_paths = [("Hot", "Coffee"), ("Hot", "Tea"), ("Cold", "Juice")]
    products = [
        dict(product_id=n, cat_l0="Drinks", cat_l1=l1, cat_l2=l2)
        for n, (l1, l2) in enumerate(category_paths)
    ]
    warehouse = warehouse_of(
        products=products,
        receipt_lines=[make_sale_row(1, "08-20", 2**n, product_id=n) for n in range(3)],
    )
    category_sets = {
        1: ["Coffee"],
        2: ["Juice"],
        3: ["Tea", "Coffee"],
        4: ["Unknown"],
        5: ["Tea", "Juice"],
    }
    assert group_by_ancestors(
        warehouse["products"], category_sets, FEATURES.category_levels
    ) == [[1, 3], [2], [4], [5]]
    features_df = blocks.line_features(
        warehouse, FEATURES, blocks.category_slices(FEATURES), category_sets
    )
    spends = collect_sorted_rows(
        features_df, "category_set", "spend_gr0_3m", "spend_gr1_3m"
    )
    assert spends == [(1, 7, 3), (2, 7, 4), (3, 7, 3), (5, 7, 7)]
