"""Check that independently evaluating the exported tree rules reproduces the model's scores and counts."""

import numpy as np
import pandas as pd
import pytest

from kinscore.config import BoostingSpec
from kinscore.operators import boosting, rules
from kinscore.queries import models
from tests.support import pairwise_auc


def evaluate_tree_rules(table, pdf):
    """Return each row's log odds, asserting that every node is reachable and has correct row and positive counts."""
    log_odds = np.zeros(len(pdf))
    node_masks = {(tree, 1): np.ones(len(pdf), bool) for tree in table.tree}
    for rule in table.sort_values(["tree", "node"]).itertuples():
        mask = node_masks.pop((rule.tree, rule.node))
        assert (rule.customers, rule.positives) == (mask.sum(), pdf.label[mask].sum())
        assert (
            pd.isna(rule.feature)
            == pd.isna(rule.threshold)
            == pd.isna(rule.gain)
            != pd.isna(rule.value)
        )
        if pd.isna(rule.feature):
            log_odds[mask] += rule.value
        else:
            left = pdf[rule.feature].to_numpy() <= rule.threshold
            (
                node_masks[rule.tree, 2 * rule.node],
                node_masks[rule.tree, 2 * rule.node + 1],
            ) = (mask & left, mask & ~left)
    assert not node_masks
    return log_odds


@pytest.mark.parametrize("min_gain", [0.0, 0.03, 10.0])
def test_rules_reproduce_model_scores(spark, min_gain):
    rng = np.random.default_rng(3)
    features = ["a", "b"]
    pdf = pd.DataFrame(
        {
            "customer_id": range(600),
            "a": rng.normal(size=600),
            "b": rng.integers(0, 4, 600),
        }
    )
    pdf["label"] = (pdf.a * pdf.b + rng.normal(size=600) > 1).astype(int)
    df = spark.createDataFrame(pdf)
    model = boosting.fit_propensity(
        df, features, BoostingSpec(trees=4, min_leaf_rows=25, min_split_gain=min_gain)
    )
    table = rules.model_rules(model, df, features).toPandas()
    scores = (
        boosting.predict_scores(model, df, features)
        .orderBy("customer_id")
        .toPandas()
        .score
    )
    np.testing.assert_allclose(
        1 / (1 + np.exp(-evaluate_tree_rules(table, pdf))), scores
    )
    assert table.customers.min() >= 25 and (table.gain.dropna() >= min_gain).all()
    evaluate_tree_rules(
        rules.model_rules(model, df.where("customer_id < 3"), features).toPandas(),
        pdf[:3],
    )


def test_published_rules_respect_regularization_and_rank_heavy_buyers_first(
    spark, folders
):
    table = models.model_rules(spark, folders["sample"]).toPandas()
    training_pdf = models.build_hot_drinks_training_set(
        spark, folders["sample"]
    ).toPandas()
    assert (
        pairwise_auc(evaluate_tree_rules(table, training_pdf), training_pdf.label)
        >= 0.75
    )
    assert (
        set(table.tree) == set(range(1, 201))
        and table.groupby("tree").value.count().between(1, 30).all()
    )
    assert table.customers.min() >= 20 and table.gain.min() >= 0.01


def test_insufficient_training_data_returns_no_rules(spark, folders):
    rules_df = models.model_rules(spark, folders["empty"])
    assert rules_df.isEmpty() and rules_df.columns[-2:] == ["customers", "positives"]
