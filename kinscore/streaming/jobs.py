"""Streaming job definitions.

Each job stores its checkpoint and output table under one base path. Every micro-batch is applied exactly once, even
when retried after a failure, and late-arriving rows are never dropped. Customer tables are hash-partitioned into
``buckets``, and a micro-batch scans only the buckets of its own customers.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from kinscore.config import Campaign, LabelSpec, Period
from kinscore.functions.measures import to_cents
from kinscore.operators.affinity import (
    KEYS,
    build_affinity_filters,
    get_campaign_sales,
    add_shared_base_totals,
)
from kinscore.operators.cohorts import semi_join_cohort
from kinscore.operators.extracts import filter_by_store_format, valid_sales
from kinscore.operators.frames import zero_fill
from kinscore.operators.rfm import RECEIPT_MEASURES, aggregate_measures
from kinscore.plans.bundle import ModelBundle
from kinscore.plans.incremental import DailyActivityTable
from kinscore.sources.keyed import (
    CUSTOMER_BUCKETS,
    KeyedTable,
    customer_bucket_expr,
    collect_partition_values,
)
from kinscore.sources.scratch import materialize, read_parquet, staging
from kinscore.sources.warehouse import Warehouse
from kinscore.streaming.totals import running_totals


class StreamingJob(Protocol):
    def writer(self, stream_df: DataFrame, /) -> DataStreamWriter:
        """Build the job's stream writer. The caller only needs to set a trigger and call ``start()``."""

    def read(self) -> DataFrame:
        """Return the current contents of the job's output table."""


def _checkpointed_writer(
    stream_df: DataFrame, base_path: str, output_mode: str
) -> DataStreamWriter:
    return stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{base_path}/progress"
    )


class SalesExtract:
    """Appends valid receipts from the main store formats to a Parquet table partitioned by day.

    A micro-batch writes one file per day, regardless of the number of input files. A day is split only if it is too
    large for one task.
    """

    SCHEMA = (
        "customer_id bigint, receipt_id bigint, amount decimal(18,2), day date, store_format string, "
        "loaded_at timestamp_ntz"
    )

    def __init__(self, warehouse: Warehouse, base_path: str) -> None:
        self._warehouse = warehouse
        self._folder = base_path
        self._schema = StructType.fromDDL(self.SCHEMA)

    def writer(self, receipts_df: DataFrame) -> DataStreamWriter:
        sales_df = filter_by_store_format(
            valid_sales(receipts_df), self._warehouse["stores"]
        ).select(*self._schema.names)
        partitioned_writer = (
            _checkpointed_writer(
                sales_df.hint("rebalance", "day"), self._folder, "append"
            )
            .format("parquet")
            .partitionBy("day")
        )
        return partitioned_writer.options(
            path=f"{self._folder}/extract", compression="zstd"
        )

    def read(self) -> DataFrame:
        return read_parquet(
            self._warehouse.spark, self._schema, f"{self._folder}/extract"
        )


class DailyActivity:
    """Maintains each customer's daily spend and receipt count from receipts of any date.

    The history is unbounded, so it is kept in the output table rather than the state store.
    """

    def __init__(self, warehouse: Warehouse, base_path: str) -> None:
        self._warehouse = warehouse
        self._folder = base_path
        self._table = DailyActivityTable(warehouse.spark, base_path, count_lines=False)

    def writer(self, receipts_df: DataFrame) -> DataStreamWriter:
        return _checkpointed_writer(
            valid_sales(receipts_df), self._folder, "append"
        ).foreachBatch(self._store)

    def read(self) -> DataFrame:
        return self._table.read().drop("last_load")

    def _store(self, sales_df: DataFrame, batch_id: int) -> None:
        self._table.merge(
            batch_id, filter_by_store_format(sales_df, self._warehouse["stores"])
        )


class ReceiptRfm:
    """Maintains each customer's receipt RFM measures over a window.

    A late receipt can split an interpurchase gap or flip the sign of a day's spend, so measures for the customers in
    a micro-batch are recomputed from their stored daily totals, and their rows are updated, deleted or reinserted.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        base_path: str,
        window: Period,
        as_of: date,
        buckets: int = CUSTOMER_BUCKETS,
    ) -> None:
        self._warehouse = warehouse
        self._folder = base_path
        self._window = window
        self._as_of = as_of
        self._days = KeyedTable(
            warehouse.spark,
            f"{base_path}/days",
            ["customer_id", "day"],
            customer_bucket_expr(buckets),
        )
        self._measures = KeyedTable(
            warehouse.spark,
            f"{base_path}/measures",
            ["customer_id"],
            customer_bucket_expr(buckets),
        )

    def writer(self, receipts_df: DataFrame) -> DataStreamWriter:
        sales_df = filter_by_store_format(
            valid_sales(receipts_df, self._window), self._warehouse["stores"]
        )
        daily_totals_df = running_totals(sales_df, ["customer_id", "day"]).drop("lines")
        return _checkpointed_writer(
            daily_totals_df, self._folder, "update"
        ).foreachBatch(self._store)

    def read(self) -> DataFrame:
        return self._measures.read().drop("negative_day")

    def _store(self, daily_updates_df: DataFrame, batch_id: int) -> None:
        with staging(self._warehouse.spark):
            # Spark requires the micro-batch to be evaluated even on a replay, when the upsert is a no-op.
            daily_updates_df = materialize(daily_updates_df)
            self._days.upsert(str(batch_id), daily_updates_df)
            history_df = self._days.read(
                among=daily_updates_df.select("customer_id").distinct()
            )
            history_df = history_df.withColumn("cents", to_cents(col("spend")))
            measures_df = zero_fill(
                aggregate_measures(history_df, self._as_of), RECEIPT_MEASURES
            )
            self._measures.upsert(
                str(batch_id), measures_df, remove_where=col("negative_day")
            )


class CampaignAffinity:
    """Maintains each campaign's base and target totals per eligible customer, including negative totals."""

    def __init__(
        self,
        warehouse: Warehouse,
        base_path: str,
        campaigns: Sequence[Campaign],
        spec: LabelSpec,
        buckets: int = CUSTOMER_BUCKETS,
    ) -> None:
        self._warehouse = warehouse
        self._folder = base_path
        self._campaigns = campaigns
        self._spec = spec
        self._totals = KeyedTable(
            warehouse.spark, f"{base_path}/totals", KEYS, customer_bucket_expr(buckets)
        )

    def writer(self, lines_df: DataFrame) -> DataStreamWriter:
        stores_df = self._warehouse["stores"]
        products_df = self._warehouse["products"]
        sales_df = get_campaign_sales(
            lines_df, stores_df, products_df, self._campaigns, self._spec
        )
        totals_df = running_totals(sales_df, KEYS, build_affinity_filters(self._spec))
        return _checkpointed_writer(totals_df, self._folder, "update").foreachBatch(
            self._store
        )

    def read(self) -> DataFrame:
        return add_shared_base_totals(self._totals.read(), self._campaigns)

    def _store(self, updates_df: DataFrame, batch_id: int) -> None:
        """Upsert eligible customers' totals. Filtering after aggregation avoids join skew from high-volume customers."""
        spend_columns = [
            column for column in updates_df.columns if column.startswith("spend")
        ]
        with staging(self._warehouse.spark):
            eligible_df = semi_join_cohort(
                materialize(updates_df), self._warehouse["eligible"]
            ).select(*updates_df.columns)
            self._totals.upsert(str(batch_id), zero_fill(eligible_df, spend_columns))


class AudienceScores:
    """Scores customers once, when they first join an audience, using precomputed features and fitted models."""

    def __init__(
        self,
        base_path: str,
        bundle: ModelBundle,
        features_df: DataFrame,
        min_tenure_days: int,
        buckets: int = CUSTOMER_BUCKETS,
    ) -> None:
        self._folder = base_path
        self._bundle = bundle
        self._bucket = customer_bucket_expr(buckets)
        bucketed_df = features_df.filter(
            col("tenure_days") >= min_tenure_days
        ).withColumn("bucket", expr(self._bucket))
        self._matrix = materialize(
            bucketed_df.hint("rebalance", "bucket"), partition_by=["bucket"]
        )
        self._scores = KeyedTable(
            features_df.sparkSession, f"{base_path}/scores", KEYS, self._bucket
        )

    def writer(self, audience_df: DataFrame) -> DataStreamWriter:
        return _checkpointed_writer(
            audience_df.select("customer_id").dropna(), self._folder, "append"
        ).foreachBatch(self._store)

    def read(self) -> DataFrame:
        return self._scores.read()

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        unscored_df = batch_df.distinct()
        if self._scores.exists():
            unscored_df = unscored_df.join(
                self._scores.read(among=unscored_df), "customer_id", "left_anti"
            )
        pruned_features_df = self._matrix.filter(
            col("bucket").isin(collect_partition_values(batch_df, self._bucket))
        ).drop("bucket")
        self._scores.upsert(
            str(batch_id),
            self._bundle.score(semi_join_cohort(pruned_features_df, unscored_df)),
        )
