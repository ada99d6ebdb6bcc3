"""Tests for co-occurrence against a brute-force reference, with no wide baskets, some, and more than the bitmask holds."""

import re
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, floor, lit

from tests.support import to_multiset, read_table
from tillbook.analytics.queries import product_centrality
from tillbook.operators import pagerank
from tillbook.operators.baskets import (
    Baskets,
    frequent_pairs,
    frequent_sets,
    neighbour_counts,
)
from tillbook.operators.pagerank import basket_pagerank
from tillbook.session import materialize, create_literal_df

_RANDOM = Random(11)
BASKETS = [
    sorted(
        {
            f"p{_RANDOM.randint(1, 40):02}"
            for _ in range(_RANDOM.choice([1, 2, 3, 5, 13]))
        }
    )
    for _ in range(120)
]
BASKETS += [["alone"], ["alone"], ["x", "y"]]


def _count_pairs(basket_items) -> Counter:
    return Counter(
        pair for items in basket_items for pair in combinations(sorted(items), 2)
    )


def _pagerank(basket_items, steps: int) -> dict[str, float]:
    items = sorted(set().union(*basket_items))
    item_index = {item: n for n, item in enumerate(items)}
    weights = np.zeros((len(items), len(items)))
    for (a, b), count in _count_pairs(basket_items).items():
        weights[item_index[a], item_index[b]] = weights[
            item_index[b], item_index[a]
        ] = count
    weights[weights.sum(axis=1) == 0] = 1
    scores = np.full(len(items), 1 / len(items))
    for _ in range(steps):
        scores = 0.15 / len(items) + 0.85 * (scores / weights.sum(axis=1)) @ weights
    return dict(zip(items, scores, strict=True))


@pytest.fixture(scope="module")
def baskets(spark) -> Baskets:
    rows = [
        (f"b{basket_no}", item)
        for basket_no, items in enumerate(BASKETS)
        for item in items
    ]
    duplicates_and_nulls = [*rows[:50], (None, "x"), ("b0", None)]
    return Baskets.of(
        create_literal_df(spark, rows + duplicates_and_nulls, "b string, i string"),
        "b",
        "i",
    )


@pytest.mark.parametrize("wide_items", [256, 6, 1])
def test_frequent_pairs(baskets, wide_items):
    support = Counter(item for items in BASKETS for item in items)
    expected = [
        (a, b, n, support[a], support[b])
        for (a, b), n in _count_pairs(BASKETS).items()
        if n >= 3
    ]
    assert to_multiset(frequent_pairs(baskets, 3, wide_items)) == to_multiset(expected)


@pytest.mark.parametrize("wide_items", [256, 6, 1])
def test_neighbour_counts(baskets, wide_items):
    expected = Counter(item for pair in _count_pairs(BASKETS) for item in pair)
    assert dict(neighbour_counts(baskets, wide_items).collect()) == expected


def test_basket_with_all_items_avoids_pair_explosion(spark):
    items_df = spark.range(150_000)
    small_baskets_df = items_df.select(floor(col("id") / 2).alias("basket"), "id")
    df = small_baskets_df.union(items_df.select(lit(-1), "id")).union(
        spark.range(2).select(lit(-2), "id")
    )
    skewed_baskets = Baskets.of(df, "basket", "id")
    assert to_multiset(frequent_pairs(skewed_baskets, 3)) == to_multiset(
        [(0, 1, 3, 3, 3)]
    )
    assert frequent_pairs(skewed_baskets, 2).count() == 75_000
    assert to_multiset(
        neighbour_counts(skewed_baskets).groupBy("neighbours").count()
    ) == to_multiset([(149_999, 150_000)])


def test_frequent_sets(baskets):
    support = Counter(
        s
        for items in BASKETS
        for size in range(2, len(items) + 1)
        for s in combinations(items, size)
    )
    expected = [(itemset, count) for itemset, count in support.items() if count >= 3]
    assert max(len(itemset) for itemset, _ in expected) > 3
    assert to_multiset(frequent_sets(baskets, 3)) == to_multiset(expected)


def test_frequent_sets_when_one_basket_contains_all_frequent_items(spark):
    single_item_df = spark.range(20_000).selectExpr("id AS basket", "id % 4000 AS item")
    all_items_df = spark.range(4000).selectExpr("-1", "id")
    repeated_pair_df = spark.range(8).selectExpr("-2 - id div 2", "id % 2")
    df = single_item_df.union(all_items_df).union(repeated_pair_df)
    assert to_multiset(
        frequent_sets(Baskets.of(df, "basket", "item"), 5)
    ) == to_multiset([((0, 1), 5)])


def test_pagerank_with_sharded_nodes(baskets):
    scores = dict(basket_pagerank(baskets, steps=3, entries_per_shard=4).collect())
    assert scores == pytest.approx(_pagerank(BASKETS, 3), rel=1e-11)


def test_pagerank_step_shuffles_under_one_percent_of_input_rows(
    spark, monkeypatch, capsys
):
    row_count = 6000
    input_baskets = Baskets.of(
        spark.range(row_count).selectExpr("id div 3 AS basket", "id % 997 AS item"),
        "basket",
        "item",
    )

    def explain_and_materialize(df):
        df.collect()
        df.explain("formatted")
        return materialize(df)

    def count_shuffled_rows(steps: int) -> float:
        basket_pagerank(input_baskets, steps)
        return sum(
            map(
                float,
                re.findall(
                    r"ShuffleQueryStage.*rowCount=([\d.E+]+)", capsys.readouterr().out
                ),
            )
        )

    monkeypatch.setattr(pagerank, "materialize", explain_and_materialize)
    assert 0 < count_shuffled_rows(2) - count_shuffled_rows(1) < row_count / 100


def test_product_centrality(spark, usual_dir):
    carts = {}
    for line in read_table(usual_dir, "db_ligne_panier"):
        carts.setdefault(line["cart_id"], set()).add(line["product_id"])
    rows = product_centrality(spark, usual_dir).collect()
    assert {row.product_id: row.score for row in rows} == pytest.approx(
        _pagerank(carts.values(), 20), rel=1e-11
    )
    expected_degrees = Counter(
        item for pair in _count_pairs(carts.values()) for item in pair
    )
    assert (
        Counter({row.product_id: row.nombre_voisins for row in rows})
        == expected_degrees
    )
