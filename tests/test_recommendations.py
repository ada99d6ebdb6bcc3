"""Tests for product recommendations against brute force on small data and a best-seller baseline on holdout data."""

from collections import Counter, defaultdict
from itertools import islice, permutations
from random import Random

import pyarrow.dataset as ds
import pytest
from pyspark.sql import DataFrameWriter

from tests.support import read_table
from tillbook.learning import recommendations as recommending
from tillbook.learning.queries import product_recommendations
from tillbook.learning.recommendations import recommend_products
from tillbook.session import create_literal_df

SALES_SCHEMA = "cart_id string, client_id string, product_id string"


def _check_and_collect_recommendations(
    recommendations, column: str = "product_id"
) -> dict[str, list]:
    """Return each client's `column` values in rank order, asserting consecutive ranks and non-increasing scores."""
    rows_by_client = defaultdict(list)
    for row in recommendations.orderBy("rang").collect():
        rows_by_client[row.client_id].append(row)
    for rows in rows_by_client.values():
        assert [row.rang for row in rows] == list(range(1, len(rows) + 1))
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )
    return {
        client: [row[column] for row in rows] for client, rows in rows_by_client.items()
    }


def _brute_force_scores(sales: list[tuple]) -> dict[str, list[float]]:
    carts = defaultdict(set)
    purchases = defaultdict(set)
    for cart, client, product in sales:
        carts[cart].add(product)
        purchases[client].add(product)
    cart_counts = Counter(
        product for products in carts.values() for product in products
    )
    cooccurrences = Counter(
        pair for products in carts.values() for pair in permutations(products, 2)
    )
    buyer_counts = Counter(
        product for products in purchases.values() for product in products
    )

    def score_candidate(purchased: set[str], candidate: str) -> float:
        support = cart_counts[candidate] / len(carts)
        confidence_gains = [
            cooccurrences[item, candidate] / cart_counts[item] - support
            for item in purchased
        ]
        return buyer_counts[candidate] / buyer_counts.total() + sum(
            gain for gain in confidence_gains if gain > 0
        ) / len(purchased)

    return {
        client: [
            score_candidate(purchased, candidate)
            for candidate in buyer_counts.keys() - purchased
        ]
        for client, purchased in purchases.items()
    }


@pytest.mark.parametrize("searches", [(0,), (0.2, 0.07, 0)])
def test_top_scores_match_brute_force_over_full_catalogue(spark, searches):
    rng = Random(12)
    sales = [
        (f"cart{cart}", f"client{cart % 41}", f"p{cart % 7 * 6 + rng.randint(0, 9)}")
        for cart in range(131)
        for _ in range(rng.choice([1, 2, 6]))
    ]
    sales_df = create_literal_df(spark, sales, SALES_SCHEMA)
    actual = _check_and_collect_recommendations(
        recommend_products(
            sales_df.drop("product_id").distinct(), sales_df, searches=searches
        ),
        "score",
    )
    expected = {
        client: sorted(scores, reverse=True)[:5]
        for client, scores in _brute_force_scores(sales).items()
    }
    assert actual == {
        client: pytest.approx(scores, abs=1e-8) for client, scores in expected.items()
    }


def _generate_long_tail_sales(num_clients: int, num_carts: int) -> list[tuple]:
    """Generate sales of 200 products skewed toward a few best sellers, with every tenth cart on one walk-in client."""
    rng = Random(5)
    return [
        (
            f"cart{cart}",
            f"client{cart % num_clients}" if cart % 10 else "walk-in",
            f"p{int(200 * rng.random() ** 2)}",
        )
        for cart in range(num_carts)
        for _ in range(rng.choice([1, 2, 4]))
    ]


def _assert_matches_brute_force(spark, sales: list[tuple], **options) -> None:
    sales_df = create_literal_df(spark, sales, SALES_SCHEMA)
    actual = _check_and_collect_recommendations(
        recommend_products(sales_df.drop("product_id").distinct(), sales_df, **options),
        "score",
    )
    expected = {
        client: sorted(scores, reverse=True)[:5]
        for client, scores in _brute_force_scores(sales).items()
    }
    assert actual == {
        client: pytest.approx(scores, abs=1e-8) for client, scores in expected.items()
    }


def test_scores_are_exact_across_batches_and_for_clients_exceeding_block_size(
    spark, monkeypatch
):
    monkeypatch.setattr(recommending, "_BLOCKS_PER_WAVE", 30)
    _assert_matches_brute_force(
        spark,
        _generate_long_tail_sales(211, 500),
        searches=(0.2, 0.03, 0),
        pulls_per_block=500,
    )


def test_low_scoring_candidates_are_pruned_before_materialization(spark, monkeypatch):
    row_counts = []
    original_write = DataFrameWriter.parquet

    def write_and_count(writer, path):
        original_write(writer, path)
        row_counts.append(ds.dataset(path).count_rows())

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    co_purchases = [
        (f"link{n}", f"client{n}", product)
        for n in range(200)
        for product in ("staple", f"p{n}")
    ]
    popular_sales = [
        (f"repeat{n}-{p}", f"client{n}", f"p{p}")
        for p in range(8)
        for n in range(20 + p)
    ]
    sales = (
        co_purchases
        + popular_sales
        + [(f"cart{n}", f"client{n}", "staple") for n in range(400)]
    )
    _assert_matches_brute_force(spark, sales, searches=(0,))
    assert max(row_counts) < 10 * len(sales)


def test_recommendations_fall_back_to_unpurchased_best_sellers(spark):
    purchases = {
        "all": range(12),
        "most": range(10),
        "gaps": [0, 1, 2, 4, 5, 6, 7],
        "few": range(4),
        "one": [0],
    }
    sales_df = create_literal_df(
        spark,
        [
            (f"{client}{n}", client, f"p{n:02}")
            for client in purchases
            for n in purchases[client]
        ],
        SALES_SCHEMA,
    )
    expected = {
        "most": [10, 11],
        "gaps": [3, 8, 9, 10, 11],
        "few": [4, 5, 6, 7, 8],
        "one": [1, 2, 3, 4, 5],
    }
    actual = _check_and_collect_recommendations(recommend_products(sales_df, sales_df))
    assert actual == {
        client: [f"p{n:02}" for n in products] for client, products in expected.items()
    }


def test_recommendations_outperform_best_seller_baseline_on_holdout(spark, larger_dir):
    carts = {cart["cart_id"]: cart for cart in read_table(larger_dir, "db_panier")}
    last_day = max(cart["date"] for cart in carts.values())
    train = defaultdict(set)
    holdout = defaultdict(set)
    for line in read_table(larger_dir, "db_ligne_panier"):
        cart = carts[line["cart_id"]]
        split = holdout if (last_day - cart["date"]).days < 56 else train
        split[cart["client_id"]].add(line["product_id"])

    def count_hits(recommendations: dict) -> int:
        return sum(
            len(holdout[client] & set(recommended))
            for client, recommended in recommendations.items()
        )

    buyer_counts = Counter(
        product for products in train.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        client: list(
            islice((product for product in best_sellers if product not in purchased), 5)
        )
        for client, purchased in train.items()
    }
    predictions = _check_and_collect_recommendations(
        product_recommendations(spark, larger_dir)
    )
    assert predictions.keys() == train.keys()
    assert all(
        len(set(recommended) & buyer_counts.keys() - train[client]) == 5
        for client, recommended in predictions.items()
    )
    assert count_hits(predictions) > 1.2 * count_hits(baseline)
