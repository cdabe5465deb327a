"""Queries that replay a stored table through a streaming job in three batches, restarting the job for each."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kinscore.operators.affinity import rename_affinity_columns
from kinscore.plans.scoring import scoring_data
from kinscore.queries.models import fit_hot_drinks, save_and_load
from kinscore.queries.standard import (
    HOT_DRINKS,
    LABELS,
    SCORING,
    SCORING_AS_OF,
    SCORING_ALL_CUSTOMERS,
    SCORING_WINDOW,
    brand_campaigns,
    output,
)
from kinscore.sources.scratch import new_scratch_path
from kinscore.sources.warehouse import Warehouse
from kinscore.streaming import jobs
from kinscore.streaming.landing import split_by_load_time, replay

BATCH_CUTOFFS = (date(2023, 7, 15), date(2023, 8, 20))


def stream_sales_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append streamed rows to the receipt extract with exactly-once semantics."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return _replay_facts(
        warehouse,
        "receipts",
        jobs.SalesExtract(warehouse, new_scratch_path(spark, "sales_extract")),
    )


def stream_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily spend and receipt counts from a stream, updating past days when late data arrives."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return _replay_facts(
        warehouse,
        "receipts",
        jobs.DailyActivity(warehouse, new_scratch_path(spark, "daily_activity")),
    )


def stream_receipt_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update receipt RFM metrics from an out-of-order stream."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    job = jobs.ReceiptRfm(
        warehouse, new_scratch_path(spark, "receipt_rfm"), SCORING_WINDOW, SCORING_AS_OF
    )
    return _replay_facts(warehouse, "receipts", job)


def stream_brand_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each brand campaign's category and brand totals from a stream of receipt lines."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    job = jobs.CampaignAffinity(
        warehouse,
        new_scratch_path(spark, "brand_affinity"),
        brand_campaigns(warehouse),
        LABELS,
    )
    return rename_affinity_columns(
        _replay_facts(warehouse, "receipt_lines", job), base="category", target="brand"
    )


def stream_audience_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score customers as they join the audience. Features are precomputed for all known customers, as any may join."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    bundle = save_and_load(
        fit_hot_drinks(warehouse), output(spark, data_dir, "streaming_model")
    )
    features = scoring_data(
        warehouse, [HOT_DRINKS], SCORING_ALL_CUSTOMERS, bundle.encoding
    )
    job = jobs.AudienceScores(
        new_scratch_path(spark, "audience_scores"),
        bundle,
        features,
        SCORING.outliers.min_tenure_days,
    )
    batches = warehouse["audience"].randomSplit([1.0, 1.0, 1.0], seed=42)
    replay(batches, new_scratch_path(spark, "landing"), "audience", job.writer)
    return job.read().drop("campaign_id")


def _replay_facts(
    warehouse: Warehouse, table: str, job: jobs.StreamingJob
) -> DataFrame:
    replay(
        split_by_load_time(warehouse[table], BATCH_CUTOFFS),
        new_scratch_path(warehouse.spark, "landing"),
        table,
        job.writer,
    )
    return job.read()
