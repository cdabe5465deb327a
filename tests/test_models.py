"""Model quality is evaluated on holdout data; the surrounding pipeline logic is checked exactly."""

import os
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from kinscore.config import BoostingSpec
from kinscore.operators import boosting
from kinscore.plans import training
from kinscore.queries import models, steps, streams
from kinscore.queries.labels_sql import CAMPAIGN_LABELS
from kinscore.queries.outliers_sql import REMOVE_OUTLIERS
from kinscore.queries.profiles_sql import SCORING_DATA, TRAINING_DATA
from kinscore.queries.standard import HOT_DRINKS, TRAINING, output
from tests.support import min_max_isotonic, pairwise_auc, collect_sorted_rows, run_sql

BRAND_CAMPAIGNS = [101, 102, 103]
CATEGORY_CAMPAIGNS = [105, 106]


def parametrize_query_source(query, source="sample"):
    return pytest.mark.parametrize(("query", "source"), [(query, source)])


@pytest.fixture(scope="module", autouse=True)
def smaller_models():
    """Speed up the suite by training most queries with a tenth of the trees, unless FULL_SIZE_MODELS is set."""
    small_spec = replace(
        TRAINING,
        brand_model=BoostingSpec(trees=20),
        category_model=BoostingSpec(trees=40),
    )
    with pytest.MonkeyPatch.context() as patch:
        for module in [] if os.environ.get("FULL_SIZE_MODELS") else [models, steps]:
            patch.setattr(module, "TRAINING", small_spec)
        yield


@pytest.fixture(scope="module")
def truth(folders):
    statements = dict(
        training=TRAINING_DATA,
        scoring=SCORING_DATA,
        kept=REMOVE_OUTLIERS,
        labels=CAMPAIGN_LABELS,
    )
    tables = {
        name: run_sql(sql, folders["sample"]).to_pandas()
        for name, sql in statements.items()
    }
    return lambda name, *campaigns: tables[name][
        tables[name].campaign_id.isin(campaigns or [101])
    ]


@pytest.fixture
def rows(result):
    return result.to_pandas()


def assert_same_members(actual, expected):
    """Assert that both DataFrames contain the same rows, comparing only their common columns."""
    assert (
        len(actual)
        == len(expected)
        == len(actual.merge(expected).drop_duplicates())
        > 0
    )


def assert_calibrated(pdf):
    assert pdf.score.between(0, 1).all() and pdf.calibrated_score.between(0, 1).all()
    assert pdf.sort_values("score").calibrated_score.is_monotonic_increasing


def auc(pdf):
    return pairwise_auc(pdf.score, pdf.label)


@pytest.mark.parametrize(
    ("query", "source", "campaigns", "least_auc"),
    [
        (models.train_campaigns, "sample", BRAND_CAMPAIGNS, 0.7),
        (models.train_category_campaigns, "sample", CATEGORY_CAMPAIGNS, 0.8),
    ],
)
def test_training_fits_on_80_percent_and_calibrates_on_holdout(
    rows, truth, campaigns, least_auc
):
    assert_same_members(rows, truth("training", *campaigns))
    for _, campaign in rows.groupby("campaign_id"):
        holdout = campaign[campaign.held_back]
        assert (
            holdout.label.value_counts().to_dict()
            == (campaign.label.value_counts() // 5).to_dict()
        )
        assert auc(holdout) >= least_auc and auc(campaign) >= max(least_auc, 0.75)
        expected = np.interp(
            campaign.score, *min_max_isotonic(holdout.score, holdout.label)
        )
        np.testing.assert_allclose(campaign.calibrated_score, expected, atol=1e-9)


@pytest.mark.parametrize(
    ("query", "source", "campaigns"),
    [
        (models.train_and_score, "sample", BRAND_CAMPAIGNS + CATEGORY_CAMPAIGNS),
        (models.score_campaigns, "sample", BRAND_CAMPAIGNS),
    ],
)
def test_scores_all_non_outlier_customers_for_each_modelled_campaign(
    rows, truth, campaigns
):
    assert_same_members(rows, truth("kept", *campaigns))
    assert set(rows[rows.campaign_id == 103].categories) == {"Cocoa, Coffee, Coffee"}
    assert rows.brands.isna().equals(rows.campaign_id.isin(CATEGORY_CAMPAIGNS))
    for campaign_id, campaign in rows.groupby("campaign_id"):
        assert_calibrated(campaign)
        assert auc(campaign.merge(truth("labels", campaign_id))) >= 0.7


@parametrize_query_source(models.model_bundle)
def test_reloaded_model_produces_identical_scores(rows, truth):
    assert_same_members(rows, truth("scoring"))
    assert_calibrated(rows)
    assert rows.score.nunique() > 1
    assert rows.score.equals(rows.loaded_score) and rows.calibrated_score.equals(
        rows.loaded_calibrated_score
    )


@parametrize_query_source(streams.stream_audience_scores)
def test_stream_scores_each_customer_with_min_tenure_once(rows, truth):
    assert_same_members(rows, truth("scoring").query("tenure_days >= 60"))
    assert_calibrated(rows)
    assert auc(rows.merge(truth("labels"))) >= 0.7


@parametrize_query_source(models.holdout_evaluation)
def test_auc_and_saved_reports_are_computed_on_holdout(spark, folders, rows, truth):
    assert_same_members(rows, truth("training"))
    holdout = rows[rows.held_back]
    assert rows[~rows.held_back][["score", "prediction"]].isna().all(axis=None)
    assert (holdout.prediction == (holdout.score > 0.5)).all()
    assert rows.auc.tolist() == pytest.approx([auc(holdout)] * len(rows))
    assert auc(holdout) >= 0.7

    reports = output(spark, folders["sample"], "evaluation").version()
    cells = collect_sorted_rows(
        reports.read("confusion_matrix").where("customers > 0"),
        "label",
        "prediction",
        "customers",
    )
    assert cells == [
        (*cell, size)
        for cell, size in holdout.groupby(["label", "prediction"]).size().items()
    ]
    positive_class = reports.read("classification_report").where("entry = '1'").first()
    assert positive_class.support == holdout.label.sum()
    assert positive_class.recall == pytest.approx(
        holdout.prediction[holdout.label == 1].mean()
    )
    curve = reports.read("roc_curve").toPandas().set_index("threshold")
    for threshold in holdout.score:
        assert (
            curve.true_positives[threshold]
            == holdout.label[holdout.score >= threshold].sum()
        )


@parametrize_query_source(models.out_of_fold_scores)
def test_out_of_fold_scores_cover_balanced_sample(rows, truth):
    assert_same_members(rows, truth("training"))
    sample = rows.dropna()
    assert sample.label.value_counts().tolist() == [rows.label.value_counts().min()] * 2
    assert np.ptp(sample.groupby(["fold", "label"]).size()) <= 1
    assert rows.score.between(0, 1).all() and auc(sample) >= 0.7


@parametrize_query_source(models.out_of_time_scores)
def test_out_of_time_labels_come_from_following_month(rows, truth, folders):
    next_sql = CAMPAIGN_LABELS.replace("2023-09-12", "2023-10-13").replace(
        "2023-06-12", "2023-09-12"
    )
    positives = run_sql(
        f"SELECT customer_id FROM ({next_sql}) WHERE campaign_id = 101 AND label = 1",
        folders["sample"],
    )
    cohort = truth("training")
    next_month_labels = cohort.customer_id.isin(
        positives["customer_id"].to_pylist()
    ).astype(int)
    assert_same_members(rows, cohort.assign(label=next_month_labels))
    assert auc(rows[rows.held_back]) >= 0.62


@parametrize_query_source(models.boosting_rounds, "large sample")
def test_learning_curve_stops_twenty_trees_after_best_iteration(rows):
    curve = rows.sort_values("trees", ignore_index=True)
    best_iteration = curve.holdout_loss.idxmin()
    assert curve.trees.tolist() == list(range(best_iteration + 21))
    assert curve.index[curve.best].tolist() == [best_iteration]
    assert best_iteration > 0 and curve.fit_loss.is_monotonic_decreasing
    assert curve.holdout_loss[best_iteration] <= 0.9 * curve.holdout_loss[0]


@parametrize_query_source(models.feature_importance, "large sample")
def test_importances_cover_all_features_sum_to_one_and_rank_parent_category_first(
    rows, folders
):
    cohort = run_sql(
        f"SELECT * FROM ({TRAINING_DATA}) WHERE campaign_id = 101",
        folders["large sample"],
    ).to_pandas()
    assert (
        dict(zip(rows.feature, rows.varies))
        == (cohort[models.FEATURES].nunique() > 1).to_dict()
    )
    assert len(cohort) >= 2_000 and "gr1" in rows.feature[rows.importance.idxmax()]
    assert rows.importance.sum() == pytest.approx(1) and (rows.importance >= 0).all()


@pytest.mark.parametrize(
    ("query", "source"),
    [(steps.fit_propensity, "sample"), (steps.predict_scores, "sample")],
)
def test_individual_steps_reach_min_auc_on_training_cohort(rows, truth):
    assert rows.customer_id.is_unique and rows.score.between(0, 1).all()
    assert auc(rows.merge(truth("training"))) >= 0.8


@pytest.mark.parametrize("source", ["odd"])
@pytest.mark.parametrize(
    "query",
    [models.holdout_evaluation, models.out_of_fold_scores, models.out_of_time_scores],
)
def test_evaluations_cover_full_cohort_on_edge_case_data(rows, folders):
    cohort = run_sql(
        f"SELECT customer_id FROM ({TRAINING_DATA}) WHERE campaign_id = 101",
        folders["odd"],
    )
    assert_same_members(rows, cohort.to_pandas())
    assert rows.score.notna().any() and rows.score.dropna().between(0, 1).all()


@pytest.mark.parametrize("source", ["empty"])
@pytest.mark.parametrize(
    "query",
    [
        models.train_and_score,
        models.model_bundle,
        models.holdout_evaluation,
        streams.stream_audience_scores,
    ],
)
def test_empty_training_data_returns_empty_result(result):
    assert result.num_rows == 0 and "score" in result.column_names


@pytest.fixture(scope="module")
def planted(spark):
    """Return synthetic customers labelled as heavy buyers when ``signal`` is high, with 10% label noise."""
    return spark.range(1_500).selectExpr(
        "id AS customer_id",
        "pmod(hash(id), 100) AS signal",
        "pmod(hash(id, 1), 100) AS noise",
        "0 AS constant",
        "int((pmod(hash(id), 100) > 60) != (pmod(hash(id, 2), 10) = 0)) AS label",
        "id >= 1000 AS held_back",
    )


def test_model_learns_synthetic_signal_and_reports_correct_loss(planted):
    features = ["noise", "constant", "signal"]
    spec = BoostingSpec(trees=5, depth=2, feature_fraction=1)
    model = boosting.fit_propensity(planted.where("NOT held_back"), features, spec)
    holdout = boosting.predict_scores(
        model, planted.where("held_back"), features
    ).toPandas()
    assert auc(holdout) > 0.85

    importance = (
        boosting.compute_feature_importance(model, planted, features)
        .toPandas()
        .set_index("feature")
    )
    assert importance.importance.idxmax() == "signal" and importance.loc[
        "constant"
    ].tolist() == [False, 0]

    last = (
        boosting.compute_learning_curve(planted, features, spec)
        .where("trees = 5")
        .first()
    )
    assert last.holdout_loss == pytest.approx(
        -np.log(np.where(holdout.label, holdout.score, 1 - holdout.score)).mean()
    )


def test_queries_use_same_tree_counts_as_jobs():
    assert (TRAINING.brand_model, TRAINING.category_model) == (
        BoostingSpec(trees=200),
        BoostingSpec(trees=400),
    )


def test_scores_are_independent_of_parallelism_and_partitioning(spark):
    def fit_and_score(parallelism):
        columns = [
            "id AS customer_id",
            "hash(id) AS x",
            "hash(id, 1) AS y",
            "int(hash(id) > hash(id, 2)) AS label",
        ]
        df = spark.range(0, 30_000, numPartitions=parallelism).selectExpr(*columns)
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(type(spark.sparkContext), "defaultParallelism", parallelism)
            model = boosting.fit_propensity(df, ["x", "y"], BoostingSpec(trees=3))
        return collect_sorted_rows(boosting.predict_scores(model, df, ["x", "y"]))

    assert fit_and_score(2) == fit_and_score(5)


def test_holdout_rows_do_not_leak_into_tree_training(planted):
    def fit_and_score(df):
        features = dict.fromkeys(models.FEATURES, lit(0)) | {
            "age": col("signal"),
            "campaign_id": lit(101),
        }
        features_df = df.withColumns(features).drop("signal", "noise", "constant")
        spec = replace(TRAINING, brand_model=BoostingSpec(trees=3))
        return training.fit_campaigns(features_df, None, [HOT_DRINKS], spec)[1].where(
            "NOT held_back"
        )

    changes = {
        "label": expr("if(held_back, 1 - label, label)"),
        "signal": expr("if(held_back, -noise, signal)"),
    }
    before = fit_and_score(planted)
    after = fit_and_score(planted.withColumns(changes))
    assert collect_sorted_rows(before, "customer_id", "score") == collect_sorted_rows(
        after, "customer_id", "score"
    )
    assert collect_sorted_rows(
        before, "customer_id", "calibrated_score"
    ) != collect_sorted_rows(after, "customer_id", "calibrated_score")


def test_min_split_gain_prevents_splits_on_noise(planted):
    def get_noise_importance(spec):
        return boosting.fit_propensity(
            planted, ["noise", "signal"], spec
        ).featureImportances[0]

    spec = BoostingSpec(trees=2, feature_fraction=1)
    assert (
        get_noise_importance(spec)
        > get_noise_importance(replace(spec, min_split_gain=0.1))
        == 0
    )


def test_fit_rejects_single_class_data(planted):
    with pytest.raises(ValueError, match="needs both labels"):
        boosting.fit_propensity(planted.where("label = 0"), ["signal"], BoostingSpec())


def test_early_stopping_ignores_improvements_beyond_patience():
    assert boosting.find_best_iteration([5, 4, 4, 4, 1], patience=2) == 1
    assert boosting.find_best_iteration([5, 4, 4, 3, 9], patience=2) == 3
