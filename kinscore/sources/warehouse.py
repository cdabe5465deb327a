"""The retail warehouse: two fact tables, their dimensions and the customer lists."""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from kinscore.config import Campaign, require
from kinscore.sources.schemas import FACT_TABLES, SCHEMAS, conform_to_schema

# Campaigns are job parameters. This limit bounds all data that is stored or broadcast per campaign.
MAX_CAMPAIGNS = 2_000


class Warehouse:
    """Source tables accessed by name, as in ``warehouse["receipts"]``, each validated against its declared schema.

    ``columns`` adapts a warehouse with a different schema: for each table, it maps a declared column to its source
    column name or to a Spark SQL expression that computes it.

    ``day_column`` names the fact tables' date partition column, which must equal the date of ``ts``; it lets jobs
    prune partitions outside their windows. ``whole_amounts`` rounds every amount to whole currency units, to
    reconcile with systems that do not store cents.
    """

    def __init__(
        self,
        spark: SparkSession,
        read_table: Callable[[str], DataFrame],
        columns: Mapping[str, Mapping[str, str]] | None = None,
        day_column: str | None = None,
        whole_amounts: bool = False,
    ) -> None:
        self.spark = spark
        self._read = read_table
        self._columns = columns or {}
        for table, column_mapping in self._columns.items():
            unknown_columns = sorted(
                column_mapping.keys() - SCHEMAS.get(table, {}).keys()
            )
            require(
                not unknown_columns,
                f"{table} has no declared columns {unknown_columns}",
            )
        self._day_column = day_column
        self._whole_amounts = whole_amounts
        self._tables: dict[str, DataFrame] = {}
        self._audiences: dict[str, DataFrame] = {}

    @staticmethod
    def from_folder(spark: SparkSession, base_path: str, **options) -> Warehouse:
        """Create a warehouse from tables stored at ``<base_path>/<name>.parquet``, each a file or a directory."""
        return Warehouse(
            spark,
            lambda name: spark.read.parquet(f"{base_path}/{name}.parquet"),
            **options,
        )

    @staticmethod
    def from_catalog(
        spark: SparkSession, tables: Mapping[str, str] | None = None, **options
    ) -> Warehouse:
        """Create a warehouse from catalog tables or views. ``tables`` maps declared names to differing catalog names."""
        return Warehouse(
            spark,
            lambda name: spark.read.table((tables or {}).get(name, name)),
            **options,
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self._load(name)
        return self._tables[name]

    def check(self, *names: str) -> None:
        """Fail fast if any of the named tables is missing or has an incompatible schema."""
        for name in names:
            self[name]

    def filtered(
        self, names: Collection[str], filter_fn: Callable[[DataFrame], DataFrame]
    ) -> Warehouse:
        """Return a view of this warehouse with ``filter_fn`` applied to the named tables."""
        return _FilteredWarehouse(self, names, filter_fn)

    def campaigns(self) -> list[Campaign]:
        rows = (
            self["campaigns"].orderBy("campaign_id").limit(MAX_CAMPAIGNS + 1).collect()
        )
        require(
            len(rows) <= MAX_CAMPAIGNS,
            f"one run takes at most {MAX_CAMPAIGNS} campaigns",
        )
        return [Campaign(**row.asDict()) for row in rows]

    def audience(self, source: str = "audience") -> DataFrame:
        """Return ``customer_id`` from a warehouse table, catalog table or SQL query, keeping duplicates and nulls."""
        if source not in self._audiences:
            self._audiences[source] = self._load_audience(source.strip().rstrip(";"))
        return self._audiences[source]

    def query(self, sql: str) -> DataFrame:
        """Run SQL that references source tables by their declared names, without modifying the session's views."""
        tables = {
            name: self[name]
            for name in SCHEMAS
            if re.search(rf"(?i)(from|join|,)\s*`?{name}\b(?!\.)", sql)
        }
        if not tables:
            return self.spark.sql(sql)
        ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
        escaped_sql = sql.replace("{", "{{").replace("}", "}}")
        return self.spark.sql(f"WITH {ctes} SELECT * FROM ({escaped_sql}\n)", **tables)

    def _read_adapted(self, name: str) -> DataFrame:
        source_df = self._read(name)
        column_mapping = self._columns.get(name)
        return (
            source_df.withColumns(
                {column: expr(sql) for column, sql in column_mapping.items()}
            )
            if column_mapping
            else source_df
        )

    def _load_audience(self, source: str) -> DataFrame:
        if not re.fullmatch(r"[\w.]+", source):
            audience_df = self.query(source)
        elif source not in SCHEMAS and self.spark.catalog.tableExists(source):
            audience_df = self.spark.table(source)
        else:
            audience_df = self._read_adapted(source)
        return conform_to_schema(audience_df, SCHEMAS["audience"], "audience")

    def _load(self, name: str) -> DataFrame:
        source_df = self._read_adapted(name)
        schema = SCHEMAS[name]
        if name not in FACT_TABLES:
            return conform_to_schema(source_df, schema, name)
        if self._day_column:
            source_df = source_df.withColumnRenamed(self._day_column, "day")
            schema = {**schema, "day": "date"}
        fact_df = conform_to_schema(source_df, schema, name)
        return (
            fact_df.withColumn("amount", F.round("amount").cast(schema["amount"]))
            if self._whole_amounts
            else fact_df
        )


class _FilteredWarehouse(Warehouse):
    def __init__(
        self,
        parent: Warehouse,
        names: Collection[str],
        filter_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        super().__init__(
            parent.spark,
            lambda name: filter_fn(parent[name]) if name in names else parent[name],
        )

    def _load(self, name: str) -> DataFrame:
        return self._read(name)
