"""Tests for the inactivity model: accuracy on holdout clients, whose status labels must not leak into training."""

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tillbook.learning.inactivity import evaluate_holdout, score_inactivity
from tillbook.learning.queries import client_inactivity_model
from tillbook.model import CLIENT, PANIER
from tillbook.sources.data_folder import DataFolder


@pytest.fixture(scope="module")
def scores(spark, larger_dir):
    return client_inactivity_model(spark, larger_dir)


def test_holdout_auc_meets_threshold(scores):
    rows = scores.collect()
    assert all(0 <= row.score <= 1 for row in rows)
    assert all(
        (row.jeu == "test") == row.client_id.endswith(("0", "5")) for row in rows
    )

    holdout_rows = [row for row in rows if row.jeu == "test"]
    inactive_scores = np.array(
        [row.score for row in holdout_rows if row.status == "inactive"]
    )
    active_scores = np.array(
        [row.score for row in holdout_rows if row.status == "active"]
    )
    auc = (np.sign(inactive_scores[:, None] - active_scores).mean() + 1) / 2
    assert auc >= 0.7
    assert evaluate_holdout(scores).first() == (
        len(active_scores),
        len(inactive_scores),
        pytest.approx(auc),
    )


def test_scores_are_independent_of_holdout_labels_and_partitioning(
    scores, larger_model
):
    is_active_holdout = col("client_id").rlike("[05]$") & (col("status") == "active")
    relabeled_df = larger_model[CLIENT].withColumn(
        "status", when(is_active_holdout, "inactive").otherwise(col("status"))
    )
    rescored_df = score_inactivity(relabeled_df, larger_model[PANIER].repartition(3))
    before, after = (
        dict(df.select("client_id", "score").collect()) for df in (scores, rescored_df)
    )
    assert after == pytest.approx(before, abs=1e-9)


def test_scoring_handles_single_class_and_empty_sales(spark, odd_dir):
    clients, carts = DataFolder(spark, odd_dir).published_model(CLIENT, PANIER).values()
    all_active = score_inactivity(
        clients.filter("status != 'inactive'"), carts
    ).collect()
    assert len({row.score for row in all_active}) == 1
    without_sales = score_inactivity(clients, carts.limit(0)).collect()
    assert without_sales and all(0 <= row.score <= 1 for row in without_sales)
