"""Tests for buyer segmentation: cluster compactness, determinism and buyers with identical features."""

import numpy as np
import pytest

from tests.support import to_multiset
from tillbook.learning.queries import client_segments
from tillbook.learning.segments import segment_buyers
from tillbook.model import PANIER


def _scaled_features(buyers) -> np.ndarray:
    features = np.array(
        [
            (row.recence_jours, row.nombre_paniers, row.chiffre_affaires)
            for row in buyers
        ],
        dtype=float,
    )
    features[:, 1:] = np.log1p(features[:, 1:])
    return (features - features.mean(axis=0)) / features.std(axis=0)


def test_segments_are_compact_and_deterministic(spark, larger_dir, larger_model):
    buyers = client_segments(spark, larger_dir).collect()
    features = _scaled_features(buyers)
    segments = np.array([row.segment for row in buyers])
    assert set(segments) == set(range(5))

    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        squared_distances[np.arange(len(buyers)), segments].sum()
        <= 0.45 * (features**2).sum()
    )
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.9
    assert to_multiset(
        segment_buyers(larger_model[PANIER].repartition(5))
    ) == to_multiset(buyers)


@pytest.mark.parametrize("kinds", [1, 2])
def test_identical_buyers_share_a_segment(spark, kinds):
    carts = spark.range(6).selectExpr(
        "id AS client_id",
        "DATE '2025-01-06' AS date",
        f"id % {kinds} * 9 - 5 AS cart_price",
    )
    revenue_segment_pairs = {
        (row.chiffre_affaires, row.segment) for row in segment_buyers(carts).collect()
    }
    assert sorted(segment for _, segment in revenue_segment_pairs) == list(range(kinds))
