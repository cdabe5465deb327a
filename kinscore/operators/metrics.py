"""Binary classification metrics for heavy-buyer scores, computed for any number of runs at once.

All operators expect ``score`` and ``label`` columns and ignore rows without a valid probability or a 0/1 label.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    expr,
    get,
    inline,
    lit,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from kinscore.functions.measures import coalesce_zero
from kinscore.functions.predicates import has_label, has_probability
from kinscore.operators.joins import attach_summary
from kinscore.operators.ranking import with_rank, with_running_sums

CLASSES = (0, 1)

# Pair counts overflow 64-bit integers at a few billion rows.
PAIR_COUNT_TYPE = "decimal(18,0)"


def filter_labelled_scores(scores: DataFrame) -> DataFrame:
    return scores.filter(has_label() & has_probability())


def prediction(cutoff: float = 0.5) -> Column:
    return (col("score") > cutoff).cast("int")


def count_by_score(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count ``customers`` and ``positives`` per distinct score."""
    counts = [count("*").alias("customers"), F.sum("label").alias("positives")]
    return filter_labelled_scores(scores).groupBy(*by, "score").agg(*counts)


def confusion_matrix(
    scores: DataFrame, by: Sequence[str] = (), cutoff: float = 0.5
) -> DataFrame:
    """Return the customer count and share per label and prediction: four rows per run, including empty cells."""
    cells = [
        struct(
            lit(label).alias("label"),
            lit(predicted).alias("prediction"),
            _confusion_cell(label, predicted).alias("customers"),
            (_confusion_cell(label, predicted) / col("total")).alias("share"),
        )
        for label in CLASSES
        for predicted in CLASSES
    ]
    return _count_confusion_cells(scores, by, cutoff).select(*by, inline(array(*cells)))


def classification_report(
    scores: DataFrame, by: Sequence[str] = (), cutoff: float = 0.5
) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, plus macro and weighted averages and accuracy.

    Ratios with a zero denominator are reported as 0.
    """
    total = col("total")
    support = [
        _confusion_cell(label, 0) + _confusion_cell(label, 1) for label in CLASSES
    ]
    class_metrics = []
    for label in CLASSES:
        correct = _confusion_cell(label, label)
        predicted = _confusion_cell(0, label) + _confusion_cell(1, label)
        class_metrics.append(
            {
                "precision": coalesce_zero(try_divide(correct, predicted)),
                "recall": coalesce_zero(try_divide(correct, support[label])),
                "f1": coalesce_zero(
                    try_divide(2 * correct, predicted + support[label])
                ),
            }
        )

    def build_entry(
        name: str, weights: Sequence[Column | float], row_count: Column
    ) -> Column:
        means = [
            (
                class_metrics[0][key] * weights[0] + class_metrics[1][key] * weights[1]
            ).alias(key)
            for key in class_metrics[0]
        ]
        return struct(lit(name).alias("entry"), *means, row_count.alias("support"))

    entries = array(
        build_entry("0", (1.0, 0.0), support[0]),
        build_entry("1", (0.0, 1.0), support[1]),
        build_entry("macro", (0.5, 0.5), total),
        build_entry("weighted", [row_count / total for row_count in support], total),
    )
    accuracy = (_confusion_cell(0, 0) + _confusion_cell(1, 1)) / total
    return _count_confusion_cells(scores, by, cutoff).select(
        *by, inline(entries), accuracy.alias("accuracy")
    )


def roc_curve(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return true and false positive counts and rates, using each distinct score as an inclusive ``threshold``."""
    return _cumulative_score_counts(scores, by).select(
        *by,
        col("score").alias("threshold"),
        "true_positives",
        "false_positives",
        try_divide("true_positives", "true_positives_total").alias("tpr"),
        try_divide("false_positives", "false_positives_total").alias("fpr"),
    )


def roc_auc(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ROC AUC: the share of correctly ranked positive-negative pairs, counting ties as half.

    The AUC is null for a run with only one class.
    """
    positives_above = col("true_positives") - col("positives")
    pairs = _count_pairs(
        _cumulative_score_counts(scores, by).withColumn("higher", positives_above),
        by,
        unresolved=lit(False),
    )
    return pairs.select(
        *by, "positives", "negatives", _auc(unresolved_credit=0.5).alias("auc")
    )


def approx_roc_auc(
    scores: DataFrame, by: Sequence[str] = (), bits: int = 8
) -> DataFrame:
    """Estimate the ROC AUC with guaranteed bounds, in two scans and without shuffling or sorting the input rows.

    Scores are binned at ``2**bits`` quantiles of the positives. Each edge gets its own bin, so heavily tied scores
    are counted exactly. Only pairs within the same open bin are unresolved. No such bin holds much more than
    ``1 / 2**bits`` of the positives, which caps the gap between the bounds for any score distribution.
    """
    labelled = filter_labelled_scores(scores).select(*by, "score", "label")
    fractions = [index / 2**bits for index in range(1, 2**bits)]
    quantiles = percentile_approx("score", fractions, 2 ** (bits + 4))
    edges = labelled.filter("label = 1").groupBy(*by).agg(quantiles.alias("edges"))

    # Binary search for the number of edges below the score, one step per bit.
    indexed = attach_summary(labelled, edges, by).withColumn("passed", lit(0))
    edges_below = col("passed")
    score = col("score")
    for step in (2**bit for bit in reversed(range(bits))):
        is_above_edge = get("edges", edges_below + step - 1) < score
        indexed = indexed.withColumn(
            "passed", when(is_above_edge, edges_below + step).otherwise(edges_below)
        )
    on_edge = get("edges", edges_below).eqNullSafe(score).cast("int")

    bins = indexed.groupBy(*by, (2 * edges_below + on_edge).alias("bin")).agg(
        count("*").alias("customers"),
        F.sum("label").alias("positives"),
        (F.min(score) < F.max(score)).alias("mixed"),
    )
    higher_bins_window = (
        Window.partitionBy(*by)
        .orderBy(desc("bin"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    pairs = _count_pairs(
        bins.withColumn(
            "higher", coalesce_zero(F.sum("positives").over(higher_bins_window))
        ),
        by,
        col("mixed"),
    )
    return pairs.select(
        *by,
        "positives",
        "negatives",
        _auc(0.5).alias("auc"),
        _auc(0.0).alias("auc_low"),
        _auc(1.0).alias("auc_high"),
    )


def compute_score_deciles(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute lift, cumulative gain and predicted vs. observed rate per run and decile (1 = highest scores)."""
    labelled = filter_labelled_scores(scores).select(
        *by, "customer_id", "score", "label"
    )
    deciles = (
        with_rank(labelled, by, [desc("score"), "customer_id"])
        .groupBy(*by, expr("int(10 * (place - 1) div place_total) + 1").alias("decile"))
        .agg(
            count("*").alias("customers"),
            F.sum("label").alias("positives"),
            avg("score").alias("mean_score"),
        )
    )
    running_window = Window.partitionBy(*by).orderBy("decile")
    total_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    positive_rate = col("positives") / col("customers")
    total_positives = F.sum("positives").over(total_window)
    return deciles.withColumns(
        {
            "positive_rate": positive_rate,
            "lift": try_divide(
                positive_rate, total_positives / F.sum("customers").over(total_window)
            ),
            "captured": try_divide(
                F.sum("positives").over(running_window), total_positives
            ),
        }
    )


def _confusion_cell(label: int, predicted: int) -> Column:
    return col(f"cell_{label}{predicted}")


def _count_confusion_cells(
    scores: DataFrame, by: Sequence[str], cutoff: float
) -> DataFrame:
    counts = [
        count_if((col("label") == label) & (prediction(cutoff) == predicted)).alias(
            f"cell_{label}{predicted}"
        )
        for label in CLASSES
        for predicted in CLASSES
    ]
    return (
        filter_labelled_scores(scores)
        .groupBy(*by)
        .agg(count("*").alias("total"), *counts)
        .filter("total > 0")
    )


def _cumulative_score_counts(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    sums = {
        "true_positives": col("positives"),
        "false_positives": col("customers") - col("positives"),
    }
    return with_running_sums(count_by_score(scores, by), by, [desc("score")], sums)


def _count_pairs(bins: DataFrame, by: Sequence[str], unresolved: Column) -> DataFrame:
    """Count each run's positive-negative pairs by outcome. ``higher`` must hold the positive count above each bin."""
    negatives = col("customers") - col("positives")

    def count_pairs_with(positives: Column) -> Column:
        return F.sum(
            negatives.cast(PAIR_COUNT_TYPE) * positives.cast(PAIR_COUNT_TYPE)
        ).cast("double")

    return bins.groupBy(*by).agg(
        F.sum("positives").alias("positives"),
        F.sum(negatives).alias("negatives"),
        count_pairs_with(col("higher")).alias("won"),
        count_pairs_with(when(unresolved, 0).otherwise(col("positives"))).alias("tied"),
        count_pairs_with(when(unresolved, col("positives")).otherwise(0)).alias(
            "unresolved"
        ),
    )


def _auc(unresolved_credit: float) -> Column:
    u_statistic = col("won") + col("tied") / 2 + col("unresolved") * unresolved_credit
    return try_divide(u_statistic, col("positives").cast("double") * col("negatives"))
