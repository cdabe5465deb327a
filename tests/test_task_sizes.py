"""Check that task count, rather than task size, scales with sales volume. All sales data is synthetic."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from kinscore.operators import extracts, partitions, rfm
from kinscore.operators.joins import stored_bytes
from kinscore.queries import features
from kinscore.queries.standard import LABELS
from kinscore.sources.scratch import materialize
from kinscore.sources.warehouse import Warehouse
from tests.support import get_query_plan, collect_sorted_rows


def create_materialized_sales(spark, num_rows, customer="1 + id div 8", days=40):
    return materialize(
        spark.range(0, num_rows, numPartitions=1).selectExpr(
            "xxhash64(id div 2) AS receipt_id",
            f"{customer} AS customer_id",
            "1L AS product_id",
            "1.25BD AS amount",
            f"TIMESTAMP_NTZ '2023-07-01' + make_dt_interval(int(id div 2 % {days})) AS ts",
            "1L AS store_id",
            "1 AS op_type",
            "ts AS loaded_at",
            "int(1 + id % 2) AS price_tier",
        )
    )


@pytest.fixture
def few_and_many(spark, monkeypatch):
    small_df = create_materialized_sales(spark, 16_000)
    large_df = create_materialized_sales(spark, 64_000)
    monkeypatch.setattr(
        partitions, "SOURCE_BYTES_PER_TASK", stored_bytes(small_df) // 10
    )
    return small_df, large_df


def get_max_rows_per_task(df):
    return max(
        count
        for _, count in materialize(df).groupBy("_metadata.file_name").count().collect()
    )


def test_tier_totals_task_size_stays_bounded_with_4x_input(few_and_many):
    small_df, large_df = (
        rfm.compute_tier_totals(extracts.valid_sales(df), ["price_tier"])
        for df in few_and_many
    )
    assert get_max_rows_per_task(large_df) < 1.5 * get_max_rows_per_task(small_df)
    assert (
        "Aggregate" not in get_query_plan(large_df, "simple").rpartition("Exchange")[2]
    )
    assert collect_sorted_rows(large_df) == [
        (customer, tier, 4, Decimal(5), 4)
        for customer in range(1, 8_001)
        for tier in (1, 2)
    ]


def test_skewed_day_merges_partial_aggregates_and_counts_distinct_receipts(spark):
    daily_df = rfm.daily_activity(
        extracts.valid_sales(
            create_materialized_sales(spark, 1_000, customer="7L", days=1)
        )
    )
    assert collect_sorted_rows(daily_df, "spend", "lines", "receipts") == [
        (Decimal(1_250), 1_000, 500)
    ]


def test_unknown_source_size_uses_session_partition_count(spark):
    assert (
        partitions.task_count(
            spark.sparkContext.parallelize([(1,)]).toDF("customer_id bigint")
        )
        is None
    )


def test_rfm_history_task_size_stays_bounded_with_more_receipts_or_dates(few_and_many):
    small_df, large_df = map(extracts.valid_sales, few_and_many)
    dates = [date(2023, 8, 17) + timedelta(weeks=week) for week in range(4)]
    baseline = get_max_rows_per_task(rfm.rfm_history(small_df, dates[:1], 92))
    assert (
        get_max_rows_per_task(rfm.rfm_history(large_df, dates[:1], 92)) < 1.5 * baseline
    )
    assert get_max_rows_per_task(rfm.rfm_history(small_df, dates, 92)) < 1.5 * baseline


def test_extract_task_size_stays_bounded_with_4x_input(
    spark, warehouse_of, few_and_many
):
    base_warehouse = warehouse_of(
        eligible=[{"customer_id": customer} for customer in range(1, 8_001)]
    )
    tables = {name: base_warehouse[name] for name in ("stores", "products", "eligible")}
    warehouses = (
        Warehouse(spark, {**tables, "receipt_lines": df}.get) for df in few_and_many
    )
    small_df, large_df = (
        extracts.extract_label_lines(warehouse, LABELS) for warehouse in warehouses
    )
    assert get_max_rows_per_task(large_df) < 2 * get_max_rows_per_task(small_df)
    assert (small_df.count(), large_df.count()) == (16_000, 64_000)


def test_segments_are_independent_of_task_size(spark, folders, monkeypatch):
    baseline = collect_sorted_rows(
        features.refit_segments(spark, folders["odd"]),
        "customer_id",
        "store_format",
        "segment",
    )
    monkeypatch.setattr(partitions, "task_count", lambda *_: 13)
    assert (
        collect_sorted_rows(
            features.refit_segments(spark, folders["odd"]),
            "customer_id",
            "store_format",
            "segment",
        )
        == baseline
    )
