"""Job parameters as small lookup DataFrames for use in joins."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kinscore.config import Campaign


def parameter_frame(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame as a local relation, so Spark knows its size and needs no job to read it."""
    schema = StructType.fromDDL(ddl)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )
    return spark.createDataFrame(arrow_table, schema)


def campaign_tags(spark: SparkSession, campaigns: Iterable[Campaign]) -> DataFrame:
    """Return one row per campaign with the descriptive columns shown in reports and exports."""
    rows = [
        (
            campaign.campaign_id,
            "brand" if campaign.brand_mode else "category",
            campaign.model_key,
            campaign.description,
            _join_names(campaign.categories),
            _join_names(campaign.brands) if campaign.brand_mode else None,
        )
        for campaign in campaigns
    ]
    ddl = "campaign_id bigint, mode string, model_key string, description string, categories string, brands string"
    return parameter_frame(spark, rows, ddl)


def _join_names(names: Iterable[str | None]) -> str:
    return ", ".join(name for name in names if name is not None)
