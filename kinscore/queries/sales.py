"""Source data quality checks, staged extracts and market summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from kinscore.operators import audits, extracts, market
from kinscore.operators.frames import union_by_name
from kinscore.queries.standard import (
    HOT_DRINKS,
    LABELS,
    SCORING_WINDOW,
    TRAINING_WINDOW,
    brand_campaigns,
    published,
)
from kinscore.session import run_concurrently
from kinscore.sources.schemas import FACT_TABLES
from kinscore.sources.warehouse import Warehouse

RECENT_MK_SHOPPERS = """
    SELECT customer_id
    FROM receipts JOIN stores USING (store_id)
    WHERE op_type = 1 AND store_format = 'MK' AND ts >= TIMESTAMP_NTZ '2023-08-14' AND ts < TIMESTAMP_NTZ '2023-09-14'
"""


def read_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all sources with their declared schemas and report on foreign key integrity."""
    return audits.build_foreign_key_report(Warehouse.from_folder(spark, data_dir))


def audience_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve a table-based and a SQL-based audience into deduplicated customer lists."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    audiences = {
        "table": warehouse.audience("audience"),
        "query": warehouse.audience(RECENT_MK_SHOPPERS),
    }
    reports = {
        name: audits.build_audience_report(df, warehouse["customers"])
        for name, df in audiences.items()
    }
    return union_by_name(
        [
            report.select(lit(name).alias("source"), "*")
            for name, report in reports.items()
        ]
    )


def campaign_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every campaign against the product catalogue and recent sales before an expensive run."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return audits.build_campaign_report(warehouse, warehouse.campaigns(), LABELS)


def valid_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the valid sales of both fact tables and report row counts and amounts by validation status."""
    warehouse = Warehouse.from_folder(spark, data_dir)

    def publish_and_audit(table: str) -> DataFrame:
        published(spark, data_dir, f"valid_{table}").replace(
            extracts.valid_sales(warehouse[table], TRAINING_WINDOW)
        )
        return audits.build_sales_report(warehouse[table], TRAINING_WINDOW).select(
            lit(table).alias("source"), "*"
        )

    return union_by_name(run_concurrently(spark, publish_and_audit, FACT_TABLES))


def brand_label_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the eligible customers' receipt lines in the categories of all brand campaigns."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    lines = extracts.extract_label_lines(warehouse, LABELS, brand_campaigns(warehouse))
    return published(spark, data_dir, "brand_label_lines").replace(lines)


def category_label_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the eligible customers' receipt lines for all categories in the main store formats."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return published(spark, data_dir, "category_label_lines").replace(
        extracts.extract_label_lines(warehouse, LABELS)
    )


def cohort_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the audience's receipt lines in the top-level categories that contain coffee and cocoa."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    lines = extracts.cohort_lines(
        warehouse, warehouse["audience"], SCORING_WINDOW, HOT_DRINKS.category_names
    )
    return published(spark, data_dir, "cohort_lines").replace(lines)


def cohort_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the audience's receipts in the main store formats."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    receipts = extracts.cohort_receipts(
        warehouse, warehouse["audience"], SCORING_WINDOW
    )
    return published(spark, data_dir, "cohort_receipts").replace(receipts)


def period_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by region for every day and week of the training window, including periods with no sales."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return market.aggregate_regional_sales(
        warehouse["receipts"], warehouse["stores"], TRAINING_WINDOW, lengths=(1, 7)
    )


def approx_brand_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyer and receipt counts for every category, maker and brand."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return market.approx_reach(
        extracts.valid_sales(warehouse["receipt_lines"], TRAINING_WINDOW),
        warehouse["products"],
    )
