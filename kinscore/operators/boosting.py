"""Gradient-boosted tree propensity models trained with MLlib."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark import StorageLevel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    pmod,
    struct,
)

from kinscore.config import BoostingSpec, require
from kinscore.sources.parameters import parameter_frame
from kinscore.sources.scratch import shared_folder

# Each level of each tree runs as a Spark job, so partitions must be large enough to amortise task startup overhead
# across thousands of jobs, yet small enough to stay cached.
MIN_ROWS_PER_TASK = 10_000
MAX_ROWS_PER_TASK = 500_000

IMPORTANCE_SCHEMA = "feature string, varies boolean, importance double"
LEARNING_CURVE_SCHEMA = "trees int, fit_loss double, holdout_loss double, best boolean"


def fit_propensity(
    df: DataFrame, feature_columns: Sequence[str], spec: BoostingSpec
) -> GBTClassificationModel:
    """Fit gradient-boosted trees to the binary ``label``. Scans ``df`` several times.

    MLlib gives the first tree full weight and applies the learning rate to all later trees. It caches the binned
    rows and checkpoints residuals to the shared folder every ten trees, so losing an executor recomputes at most
    ten trees' predictions. The unbinned vectors are nearly twice as large and are read only before the first tree,
    so they are persisted to disk, leaving executor memory for the data used in every iteration.
    """
    row_count, positive_count = _count_labels(df)
    require(
        0 < positive_count < row_count,
        f"a model needs both labels, but {positive_count} of {row_count} rows are positive",
    )
    shared_folder(df.sparkSession)
    classifier = GBTClassifier(
        maxIter=spec.trees,
        maxDepth=spec.depth,
        stepSize=spec.learning_rate,
        featureSubsetStrategy=str(float(spec.feature_fraction)),
        minInstancesPerNode=spec.min_leaf_rows,
        minInfoGain=spec.min_split_gain,
        maxBins=spec.bins,
        seed=spec.seed,
    )
    vectors = with_feature_vectors(df, feature_columns).select(
        "customer_id", "features", "label"
    )
    train_df = _repartition_for_training(
        vectors, compute_training_partitions(row_count)
    ).persist(StorageLevel.DISK_ONLY)
    try:
        return classifier.fit(train_df)
    finally:
        train_df.unpersist()


def compute_training_partitions(row_count: int) -> int:
    """Derive the partition count from the row count alone.

    MLlib samples split points per partition, so the count must not depend on the cluster.
    """
    return math.ceil(
        max(math.sqrt(row_count / MIN_ROWS_PER_TASK), row_count / MAX_ROWS_PER_TASK)
    )


def with_feature_vectors(df: DataFrame, feature_columns: Sequence[str]) -> DataFrame:
    return VectorAssembler(
        inputCols=list(feature_columns), outputCol="features"
    ).transform(df)


def predict_scores(
    model: GBTClassificationModel, df: DataFrame, feature_columns: Sequence[str]
) -> DataFrame:
    """Add ``score``, the predicted probability of label 1, to a batch or streaming DataFrame."""
    return _with_score(model, with_feature_vectors(df, feature_columns), "score").drop(
        "features"
    )


def score_by_key(
    models: Mapping[int, GBTClassificationModel], vectors: DataFrame, key_column: str
) -> DataFrame:
    """Replace ``features`` with the ``score`` from the model selected by ``key_column``, dropping rows with no model.

    All models are applied in a single pass. Each prediction is referenced only once, so Spark inlines it into its
    CASE branch and evaluates only the matching model for each row.
    """
    df = vectors.filter(col(key_column).isin(list(models)))
    branches = []
    for index, (model_key, model) in enumerate(models.items()):
        df = _with_score(model, df, f"_score_{index}")
        branches.append(f"WHEN {model_key} THEN _score_{index}")
    score = expr(f"CASE `{key_column}` {' '.join(branches)} END")
    return df.select(
        *(name for name in vectors.columns if name != "features"), score.alias("score")
    )


def compute_feature_importance(
    model: GBTClassificationModel, df: DataFrame, feature_columns: Sequence[str]
) -> DataFrame:
    """Return each feature's share of the total split gain, with ``varies`` marking features not constant in ``df``."""
    entries = [
        struct(
            lit(name).alias("feature"),
            (F.min(name) < F.max(name)).alias("varies"),
            lit(gain).alias("importance"),
        )
        for name, gain in zip(
            feature_columns, model.featureImportances.toArray().tolist(), strict=True
        )
    ]
    return df.agg(array(*entries).alias("entries")).select(inline("entries"))


def compute_learning_curve(
    df: DataFrame,
    feature_columns: Sequence[str],
    spec: BoostingSpec,
    patience: int = 20,
) -> DataFrame:
    """Compute the mean training and holdout (``held_back``) log loss per iteration and flag the ``best`` tree count.

    The curve starts at zero trees, where every prediction is the training set's positive rate. It ends after
    ``patience`` consecutive trees fail to improve the best holdout loss, or at ``spec.trees``. MLlib does not support
    this early stopping rule, so the full model is fitted once and the curve is truncated.
    """
    splits = [df.filter(~col("held_back")), df.filter("held_back")]
    label_counts = [_count_labels(split_df) for split_df in splits]
    row_count, positive_count = label_counts[0]
    model = fit_propensity(splits[0], feature_columns, spec)
    train_losses, holdout_losses = (
        [
            _baseline_log_loss(positive_count / row_count, *counts),
            *_staged_log_losses(model, split_df, feature_columns),
        ]
        for split_df, counts in zip(splits, label_counts)
    )
    best_index = find_best_iteration(holdout_losses, patience)
    curve = [
        (n, train_losses[n], holdout_losses[n], n == best_index)
        for n in range(min(best_index + patience, spec.trees) + 1)
    ]
    return parameter_frame(df.sparkSession, curve, LEARNING_CURVE_SCHEMA)


def find_best_iteration(losses: Sequence[float], patience: int) -> int:
    """Return the index of the lowest loss, stopping early after ``patience`` iterations without improvement."""
    best_index = 0
    for index, loss in enumerate(losses):
        if index > best_index + patience:
            break
        if loss < losses[best_index]:
            best_index = index
    return best_index


def _repartition_for_training(vectors: DataFrame, num_partitions: int) -> DataFrame:
    """Hash-partition and sort by customer, then add a final shuffle that leaves each partition unchanged.

    A sort references its entire upstream plan. Without the final shuffle, Spark would serialise that plan with
    every task of every tree level.
    """
    partition_id = pmod(F.hash("customer_id"), lit(num_partitions))
    return (
        vectors.repartitionById(num_partitions, partition_id)
        .sortWithinPartitions("customer_id")
        .repartitionById(num_partitions, partition_id)
    )


def _with_score(
    model: GBTClassificationModel, vectors: DataFrame, output_column: str
) -> DataFrame:
    predictions = model.transform(vectors).withColumn(
        output_column, vector_to_array("probability")[1]
    )
    return predictions.drop("rawPrediction", "probability", "prediction")


def _count_labels(df: DataFrame) -> tuple[int, int]:
    return tuple(df.agg(count("*"), count_if(col("label") == 1)).first())


def _baseline_log_loss(probability: float, size: int, positive_count: int) -> float:
    return (
        -(
            positive_count * math.log(probability)
            + (size - positive_count) * math.log1p(-probability)
        )
        / size
    )


def _staged_log_losses(
    model: GBTClassificationModel, df: DataFrame, feature_columns: Sequence[str]
) -> list[float]:
    """Return the log loss after each iteration. MLlib reports the deviance, which is twice the log loss."""
    return [
        deviance / 2
        for deviance in model.evaluateEachIteration(
            with_feature_vectors(df, feature_columns)
        )
    ]
