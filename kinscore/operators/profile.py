"""Customer profile features: gender, home region, age, tenure and externally supplied segments."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    lit,
    row_number,
    when,
)

from kinscore.config import MAIN_FORMATS, FeatureSpec, Period
from kinscore.functions.measures import age_on, tenure_on
from kinscore.functions.predicates import at_real_store, is_sale
from kinscore.operators.extracts import filter_by_period
from kinscore.operators.joins import join_dimension, sharded_join
from kinscore.sources.warehouse import Warehouse


def deduplicate_customers(customers: DataFrame) -> DataFrame:
    """Keep one row per customer. Rows with the same id are exact duplicates, so any of them can be kept."""
    return customers.dropDuplicates(["customer_id"])


def compute_age_and_tenure(customers: DataFrame, as_of: date) -> DataFrame:
    """Return each customer's gender, age in years and tenure in days. Implausible values are left unchanged."""
    columns = [
        "customer_id",
        "gender_code",
        age_on(as_of).alias("age"),
        tenure_on(as_of).alias("tenure_days"),
    ]
    return deduplicate_customers(customers.select(*columns))


def home_region(warehouse: Warehouse, period: Period) -> DataFrame:
    """Return each customer's region with the most receipts in the period. Ties are broken by name, nulls last."""
    sales = filter_by_period(
        warehouse["receipts"].filter(is_sale() & at_real_store()), period
    )
    rank_window = Window.partitionBy("customer_id").orderBy(
        desc("receipt_rows"), asc_nulls_last("region")
    )
    return (
        join_dimension(sales, warehouse["stores"], "store_id")
        .groupBy("customer_id", "region")
        .agg(count("*").alias("receipt_rows"))
        .withColumn("place", row_number().over(rank_window))
        .filter("place = 1")
        .drop("place")
    )


def customer_profile(warehouse: Warehouse, spec: FeatureSpec) -> DataFrame:
    """Return the gender, home region, age and tenure of every known customer."""
    return (
        compute_age_and_tenure(warehouse["customers"], spec.as_of)
        .join(home_region(warehouse, spec.region_period), "customer_id", "left")
        .select("customer_id", "gender_code", "region", "age", "tenure_days")
    )


def segment_columns(formats: Sequence[str] = MAIN_FORMATS) -> list[str]:
    return [f"segment_{name.lower()}" for name in formats]


def join_customers_by_external_id(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Inner-join rows from an external system to customers on ``external_id``.

    Any number of customers may share an id. ``df`` should be pre-aggregated to a few rows per id.
    """
    id_mapping = customers.select("customer_id", "external_id").dropna()
    return sharded_join(
        deduplicate_customers(id_mapping),
        df,
        "external_id",
        "inner",
        superset=id_mapping,
    ).drop("external_id")


def segment_pivot(
    warehouse: Warehouse, formats: Sequence[str] = MAIN_FORMATS
) -> DataFrame:
    """Return the maximum segment code per store format for every customer with a segment row in any format."""
    max_segments = [
        F.max(when(col("store_format") == name, col("segment"))).alias(column)
        for name, column in zip(formats, segment_columns(formats))
    ]
    return join_customers_by_external_id(
        warehouse["segments"].groupBy("external_id").agg(*max_segments),
        warehouse["customers"],
    )


def with_segments(df: DataFrame, segments: DataFrame) -> DataFrame:
    """Left-join the :func:`segment_pivot` output and add a ``segmented`` flag that is true for matched customers."""
    return df.join(segments.withColumn("segmented", lit(True)), "customer_id", "left")
