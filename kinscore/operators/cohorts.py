"""Operators for filtering data to a customer cohort.

A single card may account for a large share of all sales, so to avoid skew, raw facts are never shuffled by customer
alone. They are prefiltered at the scan by an approximate filter and aggregated, and only the results are joined to
the exact cohort.

The exact joins are inner joins on the distinct customer IDs, because Catalyst may push a semi-join down below the
aggregation or repartition that mitigates the skew.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr

from kinscore.operators.joins import is_broadcastable, sharded_join
from kinscore.sources.schemas import FACT_TABLES
from kinscore.sources.scratch import materialize
from kinscore.sources.warehouse import Warehouse

# Maximum number of 64-bit words in the Bloom filter, regardless of cohort size. The false positive rate is about
# one in seven for a cohort of ten million customers.
FILTER_WORDS = 2**20


def compute_for_cohort(
    warehouse: Warehouse,
    cohort: DataFrame,
    compute_fn: Callable[..., DataFrame],
    *args: Any,
) -> DataFrame:
    """Run ``compute_fn(warehouse, *args)`` on a prefiltered warehouse and return only the cohort's rows.

    ``compute_fn`` must return few rows per customer, and those rows must depend only on that customer's data.
    """
    return semi_join_cohort(
        compute_fn(prefilter_warehouse(warehouse, cohort), *args), cohort
    )


def prefilter_warehouse(warehouse: Warehouse, cohort: DataFrame) -> Warehouse:
    """Return the warehouse with :func:`prefilter_by_cohort` applied to its fact and customer tables."""
    return warehouse.filtered(
        [*FACT_TABLES, "customers"], lambda table: prefilter_by_cohort(table, cohort)
    )


def prefilter_by_cohort(rows: DataFrame, cohort: DataFrame) -> DataFrame:
    """Prefilter ``rows`` with a broadcast, single-hash Bloom filter of the cohort's customer IDs.

    Keeps every row of the cohort's customers, plus some false positives, without shuffling ``rows``.
    """
    hash_expr = "xxhash64(bigint(customer_id))"
    word_index = expr(f"pmod({hash_expr}, {FILTER_WORDS})")
    bit_mask = expr(f"shiftleft(1L, int(shiftrightunsigned({hash_expr}, 58)))")
    bitmap = cohort.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    return rows.join(
        broadcast(bitmap),
        (col("_word") == word_index) & (col("_bits").bitwiseAND(bit_mask) != 0),
        "left_semi",
    )


def semi_join_cohort(rows: DataFrame, cohort: DataFrame) -> DataFrame:
    """Filter ``rows`` to exactly the cohort's customers. Intended for DataFrames with few rows per customer."""
    return rows.join(get_distinct_customer_ids(cohort), "customer_id")


def filter_facts_by_cohort(facts: DataFrame, cohort: DataFrame) -> DataFrame:
    """Filter raw facts to the cohort. If it is too large to broadcast, use a join that shards skewed keys."""
    customer_ids = materialize(get_distinct_customer_ids(cohort))
    if is_broadcastable(customer_ids):
        return facts.join(broadcast(customer_ids), "customer_id").select(*facts.columns)
    joined = sharded_join(
        prefilter_by_cohort(facts, customer_ids),
        customer_ids,
        "customer_id",
        "inner",
        superset=facts,
    )
    return joined.select(*facts.columns)


def get_distinct_customer_ids(cohort: DataFrame) -> DataFrame:
    """Return the cohort's distinct, non-null customer IDs."""
    return cohort.select("customer_id").dropna().distinct()
