import numpy as np
import pytest
from hypothesis import settings
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from kinscore.operators import metrics, sampling
from kinscore.queries import scores, steps
from tests.support import pairwise_auc, run_sql

RUN_KEYS = ["campaign_id", "as_of"]
LABELLED_ROWS_SQL = "SELECT campaign_id, as_of, customer_id, label FROM past_scores WHERE label IN (0, 1)"

parametrize_all_sources = pytest.mark.parametrize("source", ["sample", "odd", "empty"])


@pytest.fixture
def runs(result, folders, source):
    """Assert that the result contains every labelled row exactly once, then split it by scoring run."""
    actual = result.to_pandas()
    expected = run_sql(LABELLED_ROWS_SQL, folders[source]).to_pandas()
    assert (
        len(actual)
        == len(expected)
        == len(actual.merge(expected).drop_duplicates([*RUN_KEYS, "customer_id"]))
    )
    return [run for _, run in actual.groupby(RUN_KEYS)]


@parametrize_all_sources
@pytest.mark.parametrize("query", [scores.stratified_split])
def test_stratified_split_holds_out_20_percent_of_each_class(runs):
    for run in runs:
        assert all(
            group.held_back.sum() == len(group) // 5
            for _, group in run.groupby("label")
        )


@parametrize_all_sources
@pytest.mark.parametrize("query", [scores.stratified_folds])
def test_folds_are_balanced_per_class_and_overall(runs):
    for run in runs:
        for subset in (run, run[run.label == 0], run[run.label == 1]):
            assert (
                subset.fold.isin([0, 1]).all()
                and abs(2 * subset.fold.sum() - len(subset)) <= 1
            )


@parametrize_all_sources
@pytest.mark.parametrize("query", [scores.undersample])
def test_undersamples_to_minority_class_size(runs):
    for run in runs:
        minority_count = min((run.label == 0).sum(), (run.label == 1).sum())
        assert [run[run.label == label].sampled.sum() for label in (0, 1)] == [
            minority_count,
            minority_count,
        ]


@parametrize_all_sources
@pytest.mark.parametrize("query", [steps.leftover_rows])
def test_leftover_row_count_equals_majority_class_surplus(result, folders, source):
    sql = f"SELECT abs(sum(2 * label - 1))::INT AS n FROM ({LABELLED_ROWS_SQL}) GROUP BY campaign_id, as_of"
    surplus = run_sql(sql, folders[source])
    assert result.num_rows == sum(surplus["n"].to_pylist())


def test_split_depends_on_seed_but_not_partitioning_or_id_order(spark):
    customers_df = spark.range(2_000).selectExpr(
        "id AS customer_id", "int(id % 10 = 0) AS label"
    )

    def get_holdout_ids(df, seed):
        return {
            row.customer_id
            for row in sampling.stratified_split(df, seed=seed)
            .where("held_back")
            .collect()
        }

    holdout_ids = get_holdout_ids(customers_df, 27)
    assert holdout_ids == get_holdout_ids(
        customers_df.orderBy("label").repartition(5), 27
    )
    assert 50 < len(holdout_ids & get_holdout_ids(customers_df, 28)) < 110
    assert all(
        70 < count < 130
        for count in np.bincount([customer // 500 for customer in holdout_ids])
    )


def test_folds_are_balanced_with_custom_fold_count(spark):
    df = spark.range(19).selectExpr("id AS customer_id", "int(id < 7) AS label")
    folds = sampling.stratified_folds(df, folds=5).toPandas()
    assert sorted(folds.fold.value_counts()) == [3, 4, 4, 4, 4]
    assert sorted(folds[folds.label == 1].fold.value_counts()) == [1, 1, 1, 2, 2]


@pytest.mark.parametrize(
    "score",
    [
        "raw",
        "0.5 + raw * 1e-9",
        "round(raw, 1)",
        "if(id % 3 = 0, raw, 0.25)",
        "pow(raw, 60)",
    ],
    ids=["spread", "crowded", "coarse", "one heap", "rare event"],
)
def test_approx_auc_bounds_are_tight_and_contain_exact_auc(spark, score):
    random_exprs = [
        "pmod(hash(id), 100003) / 100003 AS raw",
        "pmod(hash(-id), 100) / 100 AS noise",
    ]
    raw_df = spark.range(6_000).selectExpr("id", *random_exprs)
    df = raw_df.selectExpr(
        f"double({score}) AS score", "int(raw * 0.4 > noise) AS label"
    )
    exact_auc = pairwise_auc(*zip(*df.collect()))
    estimate = metrics.approx_roc_auc(df).first()
    assert estimate.auc_low - 1e-12 <= exact_auc <= estimate.auc_high + 1e-12
    assert estimate.auc_high - estimate.auc_low <= 0.005
    assert metrics.roc_auc(df).first().auc == pytest.approx(exact_auc, abs=1e-12)
    assert BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0).evaluate(
        df
    ) == pytest.approx(exact_auc)
