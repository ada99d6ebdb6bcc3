"""Predict each client's probability of being inactive, for retention and reactivation campaigns."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillbook.functions.expressions import literal, named
from tillbook.functions.money import sum_or_zero
from tillbook.functions.predicates import is_in
from tillbook.learning.features import (
    assemble_vector,
    repartition_deterministically,
    clipped_log1p,
)
from tillbook.model import INACTIVE
from tillbook.operators.ordering import running_totals
from tillbook.quality.conditions import AGE_RANGE, STATUSES
from tillbook.session import materialize

RECENT_DAYS = 90

_IS_INACTIVE = f"status = {literal(INACTIVE)}"
_IS_HELD_OUT = "right(client_id, 1) IN ('0', '5')"


def _build_labeled_examples(clients: DataFrame, carts: DataFrame) -> DataFrame:
    """Return active and inactive clients with their split (``jeu``), ``label`` and ``features``.

    IDs and names are not used as features.
    """
    first_day, last_day = map(literal, carts.agg(F.min("date"), F.max("date")).first())
    purchase_aggs = named(
        carts="count(*)",
        recent_carts=f"count_if(datediff({last_day}, date) < {RECENT_DAYS})",
        revenue="sum(cart_price)",
        last_cart="max(date)",
    )
    min_age, max_age = AGE_RANGE
    features = [
        f"least(greatest(age, {min_age}), {max_age})",
        "sexe = 'F'",
        "unix_date(opening_date)",
        "carts IS NULL",
        clipped_log1p("carts"),
        clipped_log1p("recent_carts"),
        clipped_log1p("revenue"),
        f"coalesce(datediff({last_day}, coalesce(last_cart, {first_day})), 0)",
    ]
    split_and_label = named(
        jeu=f"if({_IS_HELD_OUT}, 'test', 'train')", label=f"double({_IS_INACTIVE})"
    )
    return (
        clients.filter(is_in("status", STATUSES))
        .join(carts.groupBy("client_id").agg(*purchase_aggs), "client_id", "left")
        .select(
            "client_id",
            "status",
            *split_and_label,
            assemble_vector(features).alias("features"),
        )
    )


def score_inactivity(clients: DataFrame, carts: DataFrame) -> DataFrame:
    """Compute a ``score`` for each active or inactive client by logistic regression on profile and purchase features.

    Clients whose ID ends in 0 or 5 are held out (``jeu`` is ``test``) and excluded from training. If the training
    set has fewer than two classes, no model is fitted and every client gets the same score.
    """
    examples = materialize(_build_labeled_examples(clients, carts))
    train_df = examples.filter("jeu = 'train'")
    train_count, inactive_count = train_df.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    if inactive_count in (0, train_count):
        return examples.select(
            "client_id",
            "status",
            "jeu",
            lit((inactive_count + 1) / (train_count + 2)).alias("score"),
        )
    model = LogisticRegression(regParam=0.01, tol=1e-4).fit(
        repartition_deterministically(train_df, "client_id", train_count)
    )
    score = vector_to_array(col("probability"))[1]
    return model.transform(examples).select(
        "client_id", "status", "jeu", score.alias("score")
    )


def evaluate_holdout(scores: DataFrame) -> DataFrame:
    """Return one row with the holdout client count per status and the exact ROC AUC, counting ties as half."""
    counts_by_score = (
        scores.filter("jeu = 'test'")
        .groupBy("score")
        .agg(
            *named(
                inactive=f"count_if({_IS_INACTIVE})",
                active=f"count_if(NOT {_IS_INACTIVE})",
            )
        )
    )
    cumulative_counts = running_totals(
        counts_by_score, ["score"], {"reached": "active"}, band="floor(score * 10000)"
    )
    metrics = named(
        clients_actifs=sum_or_zero("active"),
        clients_inactifs=sum_or_zero("inactive"),
        aire_roc="try_divide(sum(inactive * (reached - active / 2)), double(sum(active)) * sum(inactive))",
    )
    return cumulative_counts.agg(*metrics)
