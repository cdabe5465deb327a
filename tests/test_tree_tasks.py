"""Training launches tasks for every level of every tree, so task overhead must be low. All data is synthetic."""

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.sql.functions import broadcast, spark_partition_id

from kinscore.config import BoostingSpec
from kinscore.operators import boosting
from kinscore.sources.scratch import materialize


def customers(spark, num_rows, width):
    features = [f"x{i}" for i in range(width)]
    exprs = [f"hash(id, {i}) AS {name}" for i, name in enumerate(features)]
    return (
        materialize(
            spark.range(num_rows).selectExpr(
                "id AS customer_id", "int(id % 2) AS label", *exprs
            )
        ),
        features,
    )


def inspect_training_input(inspect_fn, rows, features):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            GBTClassifier, "fit", lambda _, training_df: inspect_fn(training_df)
        )
        return boosting.fit_propensity(rows, features, BoostingSpec())


def task_bytes(rows):
    return len(
        rows.sparkSession._jvm.org.apache.commons.lang3.SerializationUtils.serialize(
            rows._jdf.rdd()
        )
    )


def places(rows):
    return rows.select(spark_partition_id(), "customer_id").collect()


def test_serialized_tasks_exclude_upstream_lineage(spark):
    plain_df, features = customers(spark, 100, 109)
    joined_df = plain_df.join(broadcast(spark.range(2).toDF("label")), "label")
    plain_bytes, joined_bytes = (
        inspect_training_input(task_bytes, df, features) for df in (plain_df, joined_df)
    )
    assert joined_bytes < 1.01 * plain_bytes < 50_000


def test_training_input_is_partitioned_and_sorted_by_customer(spark):
    df, features = customers(spark, 45_000, 2)
    expected_df = df.repartition(3, "customer_id").sortWithinPartitions("customer_id")
    assert inspect_training_input(places, df, features) == places(expected_df)


def test_unbinned_vectors_are_persisted_to_disk_only(spark):
    def get_storage_sizes():
        return {
            info.id(): (info.memSize(), info.diskSize())
            for info in spark._jsc.sc().getRDDStorageInfo()
        }

    def measure_added_storage(vectors_df):
        sizes_before = get_storage_sizes()
        assert vectors_df.count() == 1_000
        return [
            sizes
            for rdd_id, sizes in get_storage_sizes().items()
            if rdd_id not in sizes_before
        ]

    [(memory_bytes, disk_bytes)] = inspect_training_input(
        measure_added_storage, *customers(spark, 1_000, 5)
    )
    assert memory_bytes == 0 < disk_bytes
