"""Tests that operators which distribute large groups across tasks match their single-task equivalents."""

import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id

from kinscore.operators import cohorts, joins, quantiles
from kinscore.operators.extracts import cohort_receipts
from kinscore.operators.matrix import build_raw_feature_matrix
from kinscore.operators.ranking import with_running_sums
from kinscore.plans.audience import audience_coverage
from kinscore.queries import (
    features,
    features_sql,
    labels,
    labels_sql,
    sales,
    sales_sql,
    scores,
    scores_sql,
)
from kinscore.queries.standard import SCORING, SCORING_WINDOW
from kinscore.sources.parameters import parameter_frame
from kinscore.sources.scratch import materialize
from kinscore.sources.warehouse import Warehouse
from tests.support import assert_matches_sql, get_query_plan, collect_sorted_rows


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(-5, 30), min_size=1, max_size=40), st.integers(0, 100))
def test_small_group_quantiles_match_numpy(spark, values, percentile):
    df = parameter_frame(spark, [(value,) for value in [*values, None]], "x int")
    actual = quantiles.exact_quantiles(df, "x", [percentile / 100]).first()
    assert actual.quantile == pytest.approx(np.percentile(values, percentile))
    assert actual.first_at_or_above == min(
        value for value in values if value >= actual.quantile - 1e-9
    )


def test_large_group_quantiles_are_exact_without_full_sort(spark):
    distributions = "spread", "tied", "crowded"
    df = spark.range(0, 360_000, numPartitions=16).selectExpr(
        f"array{distributions}[id % 3] AS shape",
        "CASE id % 3 WHEN 0 THEN hash(id) WHEN 1 THEN if(id < 108000, 0, id) ELSE 1 + id * 1e-13 END AS value",
    )
    fractions = [0, 0.25, 0.3, 0.99999, 1]
    values = df.toPandas().groupby("shape").value
    actual = quantiles.exact_quantiles(df, "value", fractions, ["shape"]).collect()
    assert len(actual) == len(distributions) * len(fractions)
    for row in actual:
        assert row.quantile == pytest.approx(
            np.quantile(values.get_group(row.shape), row.fraction), rel=1e-10
        )
    sort_sizes_df = (
        quantiles._count_around_brackets(df, fractions, ["shape"])
        .groupBy("shape", "fraction")
        .count()
    )
    assert max(count for *_, count in sort_sizes_df.collect()) < 100


@pytest.mark.usefixtures("as_if_large")
def test_running_sums_match_window_function(spark):
    columns = [
        "if(id < 2500, 0, id % 40) AS run",
        "hash(id) % 5 AS score",
        "id",
        "id % 7 AS n",
    ]
    df = spark.range(3_000).selectExpr(*columns)
    sort_keys = [desc("score"), "id"]
    window = Window.partitionBy("run")
    expected_df = df.withColumns(
        {
            "sum": F.sum("n").over(window.orderBy(*sort_keys)),
            "sum_total": F.sum("n").over(window),
        }
    )
    assert collect_sorted_rows(
        with_running_sums(df, ["run"], sort_keys, {"sum": col("n")})
    ) == collect_sorted_rows(expected_df)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("payload", ["id", "0"], ids=["different rows", "exact copies"])
def test_sharded_join_distributes_skewed_key_and_matches_regular_join(
    spark, monkeypatch, payload
):
    monkeypatch.setattr(joins, "ROWS_PER_SHARD", 50)
    ids_df = spark.range(0, 6_000, numPartitions=40)
    skewed_df = ids_df.selectExpr(
        "if(id % 2 = 0, 7, nullif(id, 1)) AS key", f"{payload} AS n"
    )
    lookup_df = spark.range(5_000).selectExpr("id AS key", "id * 2 AS twice")
    joined_df = joins.sharded_join(skewed_df, lookup_df, "key", "inner")
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key")
    )
    assert (
        max(
            count
            for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
        )
        < 1_500
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "broadcast_bytes", [joins.MAX_BROADCAST_BYTES, 0], ids=["short list", "long list"]
)
def test_extract_sorts_by_customer_and_splits_skewed_key_across_tasks(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(joins, "ROWS_PER_SHARD", 500)
    tables = {
        "stores": spark.sql(
            "SELECT 1L AS store_id, 'MD' AS store_format, 'North' AS region"
        ),
        "receipts": spark.range(12_000).selectExpr(
            "id AS receipt_id",
            "if(id % 2 = 0, 150, 1 + id % 301) AS customer_id",
            "1.00BD AS amount",
            "TIMESTAMP_NTZ '2023-08-01' + make_dt_interval(int(id % 3)) AS ts",
            "1L AS store_id",
            "1 AS op_type",
            "ts AS loaded_at",
        ),
    }
    cohort_df = spark.range(1_000).toDF("customer_id")
    staged_df = materialize(
        cohort_receipts(Warehouse(spark, tables.get), cohort_df, SCORING_WINDOW)
    )
    files, _, customer_ids = zip(
        *collect_sorted_rows(
            staged_df, "_metadata.file_name", "_metadata.row_index", "customer_id"
        )
    )
    assert len(customer_ids) == 12_000 and list(customer_ids) == sorted(customer_ids)
    assert max(Counter(files).values()) < 3_000


def test_cohort_bitmap_keeps_all_members_with_few_false_positives(spark, monkeypatch):
    monkeypatch.setattr(cohorts, "FILTER_WORDS", 64)
    facts_df, cohort_df = (
        spark.range(-5, end).toDF("customer_id") for end in (20_000, 395)
    )
    candidates_df = cohorts.prefilter_by_cohort(facts_df, cohort_df)
    assert 400 < candidates_df.count() < 3_000
    assert collect_sorted_rows(
        cohorts.semi_join_cohort(candidates_df, cohort_df)
    ) == collect_sorted_rows(cohort_df)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("run", "sql"),
    [
        (labels.campaign_labels, labels_sql.CAMPAIGN_LABELS),
        (features.price_features, features_sql.PRICE_FEATURES),
        (features.custom_slice_rfm, features_sql.CUSTOM_SLICE_RFM),
        (sales.cohort_lines, sales_sql.COHORT_LINES),
        (scores.export_scores, scores_sql.EXPORT_SCORES),
        (scores.roc_auc, scores_sql.ROC_AUC),
    ],
    ids=["labels", "price features", "custom slices", "extract", "export", "auc"],
)
def test_results_match_sql_with_broadcast_disabled(
    spark, folders, monkeypatch, run, sql
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SHARD", 20)
    assert_matches_sql(run(spark, folders["odd"]), sql, folders["odd"])


@pytest.mark.usefixtures("as_if_large")
def test_multi_campaign_matrix_uses_three_filtered_fact_scans_and_no_python_udfs(
    spark, folders
):
    warehouse = Warehouse.from_folder(spark, folders["sample"])
    cohort_df = warehouse["audience"].withColumn(
        "campaign_id", col("customer_id") % 6 + 101
    )
    plan = get_query_plan(
        build_raw_feature_matrix(
            warehouse, cohort_df, warehouse.campaigns(), SCORING.features
        )
    )
    fact_scans = [
        node
        for node in plan.split("\n\n")
        if "Scan parquet" in node and "op_type" in node
    ]
    assert len(fact_scans) == 3
    assert all(
        "GreaterThanOrEqual(ts," in scan and "loaded_at" not in scan
        for scan in fact_scans
    )
    assert not re.search("Python|CartesianProduct|NestedLoopJoin|SinglePartition", plan)
    assert not [
        node
        for node in plan.split("\n\n")
        if re.match(r"\(\d+\) Exchange", node) and "amount#" in node
    ]


@pytest.mark.usefixtures("as_if_large")
def test_wide_summary_is_not_broadcast_despite_low_row_count(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 50_000)
    for width, is_broadcast in [(2, True), (2_000, False)]:
        summary_df = spark.range(10).selectExpr(
            "id", f"transform(sequence(1, {width}), n -> xxhash64(id, n)) AS edges"
        )
        assert (
            "Broadcast"
            in get_query_plan(joins.attach_summary(spark.range(99), summary_df, ["id"]))
        ) == is_broadcast


def test_period_totals_do_not_expand_sales_before_shuffle(spark, folders):
    assert "Expand" not in get_query_plan(sales.period_spine(spark, folders["odd"]))


def test_coverage_does_not_rescan_receipts_after_aggregation(spark, folders):
    coverage_df = audience_coverage(
        Warehouse.from_folder(spark, folders["odd"]), SCORING
    )
    assert not [name for name in coverage_df.inputFiles() if "receipts.parquet" in name]
