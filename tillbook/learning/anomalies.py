"""Detect incoming carts that pass validation but are outliers compared with the published carts.

Each cart feature is scaled so that 0 is the median of the published carts and 1 is their 99.9th
percentile by default. A cart's anomaly score is its highest scaled feature value, and that feature is
reported as the reason.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import percentile_approx

from tillbook.functions.expressions import literal, named
from tillbook.learning.features import clipped_log1p
from tillbook.model import PANIER, TABLE_COLUMNS
from tillbook.operators.joins import lookup
from tillbook.quality.soundness import find_invalid_carts, deduplicate_lines
from tillbook.session import materialize, materialize_all, run_concurrently

ANOMALY_FEATURES = ("unit_price", "quantity", "line_count", "total", "total_for_client")
# Features are log-transformed. With this floor, a zero-variance feature still needs a factor of 1.25 to score 1.
_MIN_SCALE = 0.223


class _Baselines(NamedTuple):
    """Log-scale baselines for each product's price and quantity and each client's cart totals."""

    products: DataFrame
    clients: DataFrame


def _fit_baselines(carts_df: DataFrame, lines_df: DataFrame) -> _Baselines:
    # ln(0) is null, so zero-price lines are excluded from the baseline price.
    products_df = lines_df.groupBy("product_id").agg(
        *named(usual_price="avg(ln(price))", usual_amount="avg(ln(amount))")
    )
    client_aggregates = named(
        known_carts="count(*)", known_totals=f"sum({clipped_log1p('cart_price')})"
    )
    return _Baselines(
        *materialize_all(
            products_df, carts_df.groupBy("client_id").agg(*client_aggregates)
        )
    )


def _compute_line_features(
    lines_df: DataFrame, baselines: _Baselines, group_keys: list[str]
) -> DataFrame:
    features = named(
        nombre_lignes="count(*)",
        unit_price="max(abs(ln(price) - usual_price))",
        quantity="max(ln(amount) - usual_amount)",
        line_count="ln(count(*))",
    )
    return (
        lookup(lines_df, baselines.products, "product_id")
        .groupBy(group_keys)
        .agg(*features)
    )


def _with_cart_total_features(
    carts_df: DataFrame, baselines: _Baselines, published: bool
) -> DataFrame:
    """Add cart total features. Published carts use a leave-one-out client baseline to avoid self-comparison."""
    log_total = clipped_log1p("cart_price")
    client_mean = (
        f"try_divide(known_totals - {log_total}, known_carts - 1)"
        if published
        else "known_totals / known_carts"
    )
    features = named(total=log_total, total_for_client=f"{log_total} - {client_mean}")
    return lookup(carts_df, baselines.clients, "client_id").select("*", *features)


def _fit_feature_scales(features_df: DataFrame, tail_prob: float) -> dict[str, str]:
    """Return a SQL scaling expression for each feature that has non-null values in the published carts."""
    accuracy = round(20 / tail_prob)
    quantiles = features_df.agg(
        *(
            percentile_approx(feature, [0.5, 1 - tail_prob], accuracy)
            for feature in ANOMALY_FEATURES
        )
    ).first()
    return {
        feature: f"({feature} - {literal(bounds[0])}) / {literal(max(bounds[1] - bounds[0], _MIN_SCALE))}"
        for feature, bounds in zip(ANOMALY_FEATURES, quantiles, strict=True)
        if bounds
    }


def score_carts(
    carts_df: DataFrame,
    lines_df: DataFrame,
    incoming_df: DataFrame,
    tail_prob: float = 0.001,
) -> DataFrame:
    """Score the valid carts in the typed ``incoming_df`` lines against the published ``carts_df`` and ``lines_df``.

    Returns:
        Each cart's header columns, ``nombre_lignes``, anomaly ``score``, ``motif`` (the highest-scoring
        feature, or null if the score is 0), and ``suspect`` (true if the score exceeds 1).
    """

    def fit() -> tuple[_Baselines, dict[str, str]]:
        fitted = _fit_baselines(carts_df, lines_df)
        features_df = carts_df.join(
            _compute_line_features(lines_df, fitted, ["cart_id"]), "cart_id"
        )
        return fitted, _fit_feature_scales(
            _with_cart_total_features(features_df, fitted, published=True), tail_prob
        )

    (baselines, scales), deduplicated_df = run_concurrently(
        carts_df.sparkSession, fit, lambda: materialize(deduplicate_lines(incoming_df))
    )
    # All lines of a valid cart share the same header, so grouping by the header columns gives one row per cart.
    cart_features_df = _compute_line_features(
        deduplicated_df, baselines, TABLE_COLUMNS[PANIER]
    ).dropna(subset="cart_id")
    valid_df = lookup(
        cart_features_df,
        find_invalid_carts(deduplicated_df, parents={}),
        "cart_id",
        "left_anti",
    )

    scores = [
        f"struct(round({scaled}, 3) AS score, {literal(feature)} AS motif)"
        for feature, scaled in scales.items()
    ]
    top_score = f"array_max(array({', '.join(['struct(0D AS score, string(NULL) AS motif)', *scores])}))"
    score_columns = named(
        score="worst.score",
        motif="if(worst.score > 0, worst.motif, NULL)",
        suspect="worst.score > 1",
    )
    return (
        _with_cart_total_features(valid_df, baselines, published=False)
        .select("*", *named(worst=top_score))
        .select(*TABLE_COLUMNS[PANIER], "nombre_lignes", *score_columns)
    )
