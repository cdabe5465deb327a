"""Readers for tables delivered as CSV files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    octet_length,
    raise_error,
    when,
)

from kinscore.sources.schemas import SCHEMAS, Schema, conform_to_schema, ddl


def conform_types(df: DataFrame, column_types: Schema) -> DataFrame:
    """Cast the columns listed in ``column_types``, leaving the others unchanged.

    A value that does not fit its type fails the job, regardless of the session's ANSI setting. Values never silently
    overflow, get rounded or become null.
    """
    return df.withColumns(
        {
            name: _strict_cast(name, data_type)
            for name, data_type in column_types.items()
            if name in df.columns
        }
    )


def read_text_dump(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read CSV files with a common header, matching columns to ``schema`` by name. Empty fields become null."""
    options = {
        "header": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
        "escape": '"',
    }
    header = spark.read.csv(path, **options).columns
    raw_df = spark.read.csv(
        path, schema=ddl(dict.fromkeys(header, "string")), **options
    )
    # Prevent column pruning: the parser only detects rows with the wrong field count when it reads every column.
    raw_df = raw_df.filter(octet_length(concat_ws("", "*")) >= 0)
    return conform_types(
        conform_to_schema(raw_df, dict.fromkeys(schema, "string"), path), schema
    )


def load_receipt_dump(spark: SparkSession, path: str) -> DataFrame:
    """Load a CSV receipt dump into the staging schema, adding the day and whole-unit amount to each input row."""
    schema = {
        name: data_type
        for name, data_type in SCHEMAS["receipts"].items()
        if name != "loaded_at"
    }
    return read_text_dump(spark, path, schema).select(
        "receipt_id",
        "customer_id",
        "store_id",
        "op_type",
        "amount",
        F.round("amount").cast("bigint").alias("amount_units"),
        col("ts").cast("date").alias("day"),
    )


def _strict_cast(name: str, data_type: str) -> Column:
    value = col(name)
    cast_value = value.try_cast(data_type)
    is_valid = cast_value.isNotNull()
    if data_type.startswith("decimal") or data_type.endswith("int"):
        is_valid = is_valid & (cast_value == value.try_cast("decimal(38,18)"))
    error_message = concat(
        lit(f"column {name}: '"),
        value.cast("string"),
        lit(f"' does not fit {data_type}"),
    )
    return when(value.isNull() | is_valid, cast_value).otherwise(
        raise_error(error_message)
    )
