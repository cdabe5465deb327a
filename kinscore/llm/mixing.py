"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of its documents in shuffled order, reshuffled for each epoch. A document's virtual finish
time is the cumulative size of its queue up to and including it, divided by the source's target. Serving all queues
in order of finish time keeps every prefix of the mixture in the target proportions, so it can simply be truncated at
the budget. Both running totals are computed over range partitions, so no source is sorted by a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    map_from_arrays,
    row_number,
    sequence,
    struct,
    to_json,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from kinscore.llm.frames import (
    materialize_with_row_ids,
    replicate_documents,
    stored,
    text_hash,
)
from kinscore.llm.words import count_words
from kinscore.operators.joins import join_dimension
from kinscore.operators.ranking import with_running_sums


@dataclass(frozen=True)
class SourceMixture:
    """The sampling schedule and per-document statistics returned by :func:`mix_sources`.

    ``schedule`` has one row per sampled copy: ``doc_id``, ``source``, ``epoch``, ``size`` and ``start`` (the total
    size of all preceding copies). ``documents`` has one row per input row: ``doc_id``, ``size``, ``source_size``,
    the source's ``target``, ``taken`` (the total size sampled), the number of ``copies`` and ``text_hash``.
    """

    schedule: DataFrame
    documents: DataFrame

    def apply_to(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus, with each input row repeated as many times as it was sampled."""
        return replicate_documents(docs, self.documents, col("copies"), also=["source"])


def weights_by_source(weights: Mapping[str, float], default: float = 0.0) -> Column:
    """Look up each source's weight by name. Unlisted and null sources get the ``default`` weight."""
    weight_map = map_from_arrays(
        lit(list(weights)), lit([float(weight) for weight in weights.values()])
    )
    return coalesce(try_element_at(weight_map, col("source")), lit(default))


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign weights round-robin to sources sorted by code point, nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return lit([float(weight) for weight in weights])[source_index % len(weights)]


def mix_sources(
    docs: DataFrame,
    weight: Column,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    size: Column | None = None,
    seed: int = 0,
) -> SourceMixture:
    """Sample ``budget_share`` of the total corpus size, allocated across ``source`` values by ``weight``.

    ``weight`` is evaluated on one row per source, with columns ``source`` and ``source_size``. Sources with a
    non-positive weight are not sampled. Each target is capped at ``max_epochs`` times the source's size; the excess
    is redistributed to the other sources by weight, or left unused if all are exhausted. Documents are never split,
    so a source can miss its target by about one document. ``size`` defaults to the word count. Null is treated as a
    regular source, duplicate rows are counted separately, and documents of size 0, such as null texts, are never
    sampled. The order depends only on ``seed``, ids and texts, so it is deterministic for any input partitioning.

    Texts are never truncated, other columns are ignored, and empty input gives an empty result.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ValueError("a mix needs a budget of at least 0 and at least one epoch")
    size = count_words("text") if size is None else coalesce(size, lit(0)).cast("long")
    queue_key = to_json(struct("source")).alias("queue")
    doc_sizes = materialize_with_row_ids(
        docs.select(
            "doc_id", text_hash("source"), "source", queue_key, size.alias("size")
        )
    )
    sources = doc_sizes.groupBy("queue", "source").agg(
        F.sum("size").alias("source_size")
    )
    targets = stored(
        _allocate_source_budgets(sources, weight, budget_share, max_epochs).drop(
            "source"
        )
    )
    budget = round(targets.agg(F.sum("target")).first()[0] or 0)

    docs_with_targets = join_dimension(doc_sizes, targets, "queue")
    schedule = _schedule_copies(docs_with_targets, max_epochs, seed).filter(
        col("served") <= budget
    )
    num_copies = coalesce("count", lit(0))
    return SourceMixture(
        schedule.select(
            "doc_id",
            "source",
            "epoch",
            "size",
            (col("served") - col("size")).alias("start"),
        ),
        docs_with_targets.join(schedule.groupBy("row").count(), "row", "left").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (num_copies * col("size")).alias("taken"),
            num_copies.alias("copies"),
            "text_hash",
        ),
    )


def _allocate_source_budgets(
    sources: DataFrame, weight: Column, budget_share: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by water-filling: each source gets its weight times a common level, up to its cap.

    Sources reach their caps in order of cap-to-weight ratio. For each source, capping all preceding sources and
    dividing the remaining budget by the remaining weight gives a lower bound on the level. The level is the maximum
    of these bounds.
    """
    cap = when(col("weight") > 0, col("source_size") * max_epochs).otherwise(0)
    ordered_window = Window.orderBy(try_divide(cap, "weight"), "queue")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_caps = coalesce(
        F.sum(cap).over(ordered_window.rowsBetween(Window.unboundedPreceding, -1)),
        lit(0),
    )
    remaining_weight = F.sum("weight").over(full_window) - coalesce(
        F.sum("weight").over(ordered_window.rowsBetween(Window.unboundedPreceding, -1)),
        lit(0),
    )
    lower_bound = try_divide(
        F.sum("source_size").over(full_window) * float(budget_share) - preceding_caps,
        remaining_weight,
    )
    target = least(cap, col("weight") * F.max("bound").over(full_window))
    weighted_sources = sources.withColumn(
        "weight", greatest(weight.cast("double"), lit(0.0))
    )
    return weighted_sources.withColumn("bound", lower_bound).select(
        *sources.columns, target.alias("target")
    )


def _schedule_copies(
    docs_with_targets: DataFrame, max_epochs: int, seed: int
) -> DataFrame:
    """Schedule every copy a target could need. ``served`` is the mixture's cumulative size, including that copy."""
    num_epochs = least(ceil(col("target") / col("source_size")), lit(max_epochs)).cast(
        "int"
    )
    copies = docs_with_targets.filter("size > 0 AND target > 0").withColumn(
        "epoch", explode(sequence(lit(0), num_epochs - 1))
    )
    with_sort_key = copies.withColumn(
        "draw", xxhash64(lit(seed), "epoch", "doc_id", "text_hash")
    )
    queued_copies = with_running_sums(
        with_sort_key, ["queue"], ["epoch", "draw", "row"], {"queued": col("size")}
    )
    finish_time = (col("queued") / col("target")).alias("finish")
    with_finish_time = queued_copies.select(
        "row", "doc_id", "source", "queue", "queued", "epoch", "size", finish_time
    )
    return with_running_sums(
        stored(with_finish_time),
        [],
        ["finish", "queue", "queued"],
        {"served": col("size")},
    )
