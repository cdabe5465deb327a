"""Exact deduplication by tree aggregation over sorted runs of digests, using only built-in Spark functions.

Each input partition starts with one run: its distinct digests in sorted order, each with its best row so far. At
each level of a binomial tree, generalised to ``fan_in`` children, a node merges the runs of its children. A node's
run is partitioned by digest, so tasks at the root are no larger than tasks at a leaf, and a merge sees at most
``fan_in`` entries per text regardless of how many duplicates it has.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    count,
    floor,
    length,
    lit,
    lower,
    replace,
    sha2,
    spark_partition_id,
    struct,
    unhex,
    xxhash64,
)

from kinscore.llm.frames import (
    materialize_with_row_ids,
    replicate_documents,
    compute_salt,
    salted_join,
    collect_salt_bitmask,
    text_hash,
)
from kinscore.llm.words import WHITESPACE

DEDUP_KEYS = ["digest", "witness"]


def remove_whitespace(text: Column) -> Column:
    return reduce(lambda acc, char: replace(acc, lit(char)), WHITESPACE, text)


def find_exact_duplicates(docs: DataFrame, fan_in: int = 16) -> DataFrame:
    """Group documents whose texts are identical apart from ASCII whitespace, and mark one per group to keep.

    The row with the most characters is kept, with ties broken by smallest id, nulls last. Among identical rows, only
    one is kept. A null text is treated as empty. Returns one row per input row: ``doc_id``, ``keep_id``,
    ``group_size``, ``kept``, ``text_sha256`` (of the text without whitespace) and ``text_hash``.

    Texts are never truncated, other columns are ignored, and empty input gives an empty result.
    """
    text = coalesce("text", lit(""))
    normalized_docs = docs.select(
        "doc_id",
        text_hash(),
        length(text).alias("length"),
        remove_whitespace(text).alias("squeezed"),
    )
    hashed_rows = materialize_with_row_ids(
        normalized_docs.select(
            "doc_id",
            "text_hash",
            "length",
            unhex(sha2("squeezed", 256)).alias("digest"),
            xxhash64("squeezed").alias("witness"),
            spark_partition_id().alias("node"),
        )
    )
    return salted_join(
        hashed_rows,
        compute_salt("row"),
        merge_sorted_runs(hashed_rows, fan_in),
        DEDUP_KEYS,
    ).select(
        "doc_id",
        col("best.doc_id").alias("keep_id"),
        "group_size",
        (col("row") == col("best.row")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
        "text_hash",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` marks as kept, with all their columns."""
    return replicate_documents(
        docs, find_exact_duplicates(docs), col("kept").cast("int")
    )


def merge_sorted_runs(rows: DataFrame, fan_in: int) -> DataFrame:
    """Merge runs up to the root and return each digest's ``best`` row, ``group_size`` and ``salts`` bitmask.

    To guard against hash collisions, entries with equal digests merge only if their ``witness``, an independent
    hash of the same text, also matches. This is checked at every level.
    """
    if fan_in < 2:
        raise ValueError("a merge needs a fan-in of at least 2")
    sort_key = struct(-col("length"), col("doc_id").isNull(), "doc_id", "row")
    runs = rows.select("node", *DEDUP_KEYS, sort_key.alias("best"), "row")
    agg_exprs = [
        count("*").alias("group_size"),
        collect_salt_bitmask(compute_salt("row")),
    ]
    max_node_id = rows.agg(F.max("node")).first()[0] or 1
    while max_node_id:
        max_node_id //= fan_in
        runs = _merge_into_parents(runs, fan_in, agg_exprs)
        agg_exprs = [
            F.sum("group_size").alias("group_size"),
            bit_or("salts").alias("salts"),
        ]
    return runs.drop("node")


def _merge_into_parents(
    runs: DataFrame, fan_in: int, agg_exprs: list[Column]
) -> DataFrame:
    """Merge one tree level: each task emits a sorted, pre-aggregated run, which its parent merges in digest order."""
    sorted_runs = runs.withColumn(
        "node", floor(col("node") / fan_in)
    ).sortWithinPartitions("node", *DEDUP_KEYS)
    return sorted_runs.groupBy("node", *DEDUP_KEYS).agg(
        F.min("best").alias("best"), *agg_exprs
    )
