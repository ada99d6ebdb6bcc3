"""Recommend new products to each client from product popularity and item-to-item affinity.

A product's score for a client is its share of all purchases, plus its mean affinity from the products that the
client has bought. The affinity (``pull``) from a source product to a target (``offer``) is how much more often the
target appears in the source's carts than expected by chance. Every positive affinity counts, however weak.

A top seller has a weak affinity to most of the catalogue, so expanding all affinities would approach a cross join of
clients and products. Instead, candidates are generated from strong affinities and scored with all of them. The weak
affinities give an upper bound on any other product's score, and only clients whose recommendations do not clearly
beat that bound are searched again with a lower threshold.

Each client still has about a thousand candidates, so these are never exploded into rows. A product's strong
affinities are shuffled as one array to the blocks of clients that bought it, and each block emits only the few
candidates that can reach the top k.
"""

from collections.abc import Callable, Sequence
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, isnull, monotonically_increasing_id

from tillbook.functions.expressions import named
from tillbook.functions.money import sum_or_zero
from tillbook.operators.baskets import Baskets, frequent_pairs
from tillbook.operators.joins import lookup
from tillbook.operators.ordering import running_totals, top_k_per_group
from tillbook.operators.reshape import explode_records, union_by_name
from tillbook.session import (
    materialize,
    materialize_all,
    run_concurrently,
    create_scratch_folder,
    scratch_scope,
    ship_library,
    eager_shuffle_cleanup,
)

AFFINITIES_PER_BLOCK = 500_000

# Affinities are summed as fixed-point integers, so that summation order cannot change the ranking of close scores.
_FIXED_POINT_SCALE = 10**9
# Minimum affinity for each search pass. The last pass includes all, so these affect performance but never results.
_SEARCH_THRESHOLDS = (0.02, 0.01, 0.005, 0.002, 0.0005, 0)
# Top sellers are candidates for most clients, so every pass includes all affinities that target them.
_TOP_SELLER_COUNT = 32
# Blocks are processed in waves, with only one wave's arrays on disk at a time. Each wave reads all arrays once.
_BLOCKS_PER_WAVE = 100
_MAX_WAVES = 12
# Looking up one weak affinity in a join costs about as much as summing this many in a block.
_AFFINITIES_PER_LOOKUP = 10
_LOW_32_BITS_MASK = 2**32 - 1


class _Purchases(NamedTuple):
    """Integer-indexed purchases. A product's index is its popularity rank, where 1 has the most buyers.

    Attributes:
        bought: Distinct ``client`` and ``product`` pairs. ``product`` is 0 for lines with a null product ID.
        clients: Each ``client_id`` with its surrogate key (``client``) and product count (``products``).
        sellers: Each ``product_id`` with its popularity rank (``offer``) and ``share`` of all purchases.
    """

    bought: DataFrame
    clients: DataFrame
    sellers: DataFrame


class _Shares(NamedTuple):
    """Run-length encoded purchase shares: each distinct share with the last popularity rank that has it.

    ``n`` purchases produce at most ``sqrt(2 * n)`` distinct shares.
    """

    last_places: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, ranked_products: DataFrame) -> "_Shares":
        runs = (
            ranked_products.groupBy("share")
            .agg(*named(place="max(offer)"))
            .toArrow()
            .sort_by("place")
        )
        return cls(runs["place"].to_numpy(), runs["share"].to_numpy())

    def at(self, places: np.ndarray) -> np.ndarray:
        return self.values[np.searchsorted(self.last_places, places)]


def _with_popularity_rank(rows: DataFrame, ranked_products: DataFrame) -> DataFrame:
    return lookup(
        rows, ranked_products.selectExpr("product_id", "offer AS product"), "product_id"
    ).drop("product_id")


def _index_purchases(sales: DataFrame) -> _Purchases:
    client_products = materialize(sales.select("client_id", "product_id").distinct())

    def index_clients() -> DataFrame:
        clients = client_products.groupBy("client_id").agg(*named(products="count(*)"))
        return materialize(clients.withColumn("client", monotonically_increasing_id()))

    def rank_products() -> DataFrame:
        buyer_counts = client_products.groupBy("product_id").agg(
            *named(buyers="count(*)")
        )
        order = [isnull("product_id"), desc("buyers"), "product_id"]
        ranked = running_totals(
            buyer_counts, order, {"place": "1", "purchases": "buyers"}
        ).dropna(subset="product_id")
        return materialize(
            ranked.selectExpr(
                "product_id", "int(place) AS offer", "buyers / purchases_total AS share"
            )
        )

    clients, ranked_products = run_concurrently(
        sales.sparkSession, index_clients, rank_products
    )
    indexed = lookup(
        _with_popularity_rank(client_products, ranked_products),
        clients,
        "client_id",
        "inner",
    )
    return _Purchases(
        materialize(indexed.selectExpr("client", "nvl(product, 0) AS product")),
        clients,
        ranked_products,
    )


def _compute_affinities(sales: DataFrame, ranked_products: DataFrame) -> DataFrame:
    """Return every positive affinity (``pull``) from a source ``product`` to a target product (``offer``)."""
    baskets = Baskets.of(
        _with_popularity_rank(sales, ranked_products), "cart_id", "product"
    )
    excess_cooccurrence = (
        f"(together - try_divide(double(support_a) * support_b, {baskets.count()}))"
    )
    directed_pairs = explode_records(
        {
            "product": f"item_{source}",
            "offer": f"item_{target}",
            "pull": f"int(try_divide({excess_cooccurrence}, support_{source}) * {_FIXED_POINT_SCALE})",
        }
        for source, target in ("ab", "ba")
    )
    return materialize(
        frequent_pairs(baskets, min_count=1).select(directed_pairs).filter("pull > 0")
    )


def _is_strong(least: int) -> str:
    return f"(pull >= {least} OR offer <= {_TOP_SELLER_COUNT})"


def _summarize_affinities(pulls: DataFrame, searches: Sequence[int]) -> list[DataFrame]:
    """For each threshold, return each product's ``strong`` affinity count and largest weak affinity (``slack``)."""
    aggs = {}
    for i, threshold in enumerate(searches):
        aggs[f"strong_{i}"] = f"count_if({_is_strong(threshold)})"
        aggs[f"slack_{i}"] = f"max(if({_is_strong(threshold)}, 0, pull))"
    stats = materialize(pulls.groupBy("product").agg(*named(**aggs)))
    return [
        stats.selectExpr("product", f"strong_{i} AS strong", f"slack_{i} AS slack")
        for i in range(len(searches))
    ]


def _concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )


def _generate_candidates(
    owned: pa.Table, arrays: pa.Table, buyer_idx: np.ndarray, depth: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Find each buyer's unpurchased products that have a strong affinity or rank in the top ``depth`` by popularity.

    Returns the buyer indices, the candidate products, the sums of their strong affinities, and the total slack of
    those affinities' source products, sorted by buyer and candidate.
    """
    strong_counts = owned["strong"].to_numpy()
    lengths = pc.list_value_length(arrays["pulls"]).to_numpy()
    array_idx = (
        pc.index_in(owned["product"], arrays["product"].combine_chunks())
        .fill_null(0)
        .to_numpy()
    )
    packed_affinities = pc.list_flatten(arrays["pulls"]).to_numpy()[
        _concat_ranges(np.append(0, np.cumsum(lengths))[array_idx], strong_counts)
    ]
    affinity_keys = np.repeat(buyer_idx << 32, strong_counts) | packed_affinities >> 32
    popular_keys = np.repeat(np.arange(len(depth)) << 32, depth) | _concat_ranges(
        1, depth
    )
    purchased_keys = buyer_idx << 32 | owned["product"].to_numpy()

    keys = np.concatenate([affinity_keys, popular_keys, purchased_keys])
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    run_ends = np.flatnonzero(np.append(keys[1:] != keys[:-1], True))
    is_unpurchased = order[run_ends] < len(keys) - len(purchased_keys)

    def sum_by_key(values: np.ndarray) -> np.ndarray:
        return np.diff(
            np.cumsum(np.pad(values, (0, len(keys) - len(values)))[order])[run_ends],
            prepend=0,
        )[is_unpurchased]

    candidate_keys = keys[run_ends[is_unpurchased]]
    slack = np.repeat(owned["slack"].to_numpy(), strong_counts)
    return (
        candidate_keys >> 32,
        candidate_keys & _LOW_32_BITS_MASK,
        sum_by_key(packed_affinities & _LOW_32_BITS_MASK),
        sum_by_key(slack),
    )


def _kth_highest_score(
    buyer_idx: np.ndarray, scores: np.ndarray, buyers: int, k: int
) -> np.ndarray:
    """Return each buyer's ``k``-th highest score, or ``-inf`` if they have fewer. ``buyer_idx`` must be sorted."""
    offsets = np.searchsorted(buyer_idx, np.arange(buyers + 1))
    cutoffs = np.full(buyers, -np.inf)
    eligible_buyers = np.flatnonzero(np.diff(offsets) >= k)
    cutoffs[eligible_buyers] = scores[
        offsets[eligible_buyers, None] + np.arange(k)
    ].min(axis=1)
    top_idx = np.flatnonzero(scores >= cutoffs[buyer_idx])
    ranked_idx = top_idx[np.lexsort((-scores[top_idx], buyer_idx[top_idx]))]
    cutoffs[eligible_buyers] = scores[
        ranked_idx[np.searchsorted(buyer_idx[top_idx], eligible_buyers) + k - 1]
    ]
    return cutoffs


def _prune_block_candidates(
    shares: _Shares, k: int, may_wait: bool, owned: pa.Table, arrays: pa.Table
) -> pa.Table:
    """Return every ``offer`` that can reach a ``client``'s top ``k``, with its summed strong affinities as ``pull``.

    ``partial`` marks sums that weak affinities may increase. A client who needs a lower threshold is deferred and gets
    a single row with offer 0. With ``may_wait``, a client is also deferred if looking up their weak affinities would
    cost more than another search pass.
    """
    owned = owned.sort_by("client")
    clients, buyer_idx, product_counts = np.unique(
        owned["client"].to_numpy(), return_inverse=True, return_counts=True
    )
    slack = owned["slack"].to_numpy()
    max_rank = shares.last_places[-1]
    total_slack = np.bincount(buyer_idx, slack)
    depth = np.minimum(product_counts + k + _TOP_SELLER_COUNT, max_rank)

    candidate_buyer, offer, affinity, used_slack = _generate_candidates(
        owned, arrays, buyer_idx, depth
    )
    remaining_slack = np.where(
        offer > _TOP_SELLER_COUNT, total_slack[candidate_buyer] - used_slack, 0
    )
    share = shares.at(offer)
    divisor = product_counts[candidate_buyer]
    cutoffs = _kth_highest_score(
        candidate_buyer,
        share + affinity / _FIXED_POINT_SCALE / divisor,
        len(clients),
        k,
    )
    keep_idx = np.flatnonzero(
        share + (affinity + remaining_slack) / _FIXED_POINT_SCALE / divisor
        >= cutoffs[candidate_buyer]
    )

    # A non-candidate product's purchase share is at most that of the product ranked at the client's depth.
    is_resolved = (
        (total_slack == 0)
        | (depth == max_rank)
        | (
            cutoffs
            > shares.at(depth) + total_slack / _FIXED_POINT_SCALE / product_counts
        )
    )
    if may_wait:
        lookup_counts = np.bincount(
            candidate_buyer[keep_idx], remaining_slack[keep_idx] > 0, len(clients)
        ) * np.bincount(buyer_idx, slack > 0)
        is_resolved &= lookup_counts * _AFFINITIES_PER_LOOKUP <= np.bincount(
            buyer_idx, owned["strong"].to_numpy()
        )
    keep_idx = keep_idx[is_resolved[candidate_buyer[keep_idx]]]
    deferred_clients = clients[~is_resolved]
    candidates = {
        "offer": offer[keep_idx].astype(np.int32),
        "pull": affinity[keep_idx],
        "partial": remaining_slack[keep_idx] > 0,
    }
    padded = {
        name: np.pad(values, (0, len(deferred_clients)))
        for name, values in candidates.items()
    }
    return pa.table(
        {"client": np.append(clients[candidate_buyer[keep_idx]], deferred_clients)}
        | padded
    )


def _search_blocks(
    owned: DataFrame, strong_affinities: DataFrame, num_blocks: int, prune: Callable
) -> DataFrame:
    """Hash-partition clients into blocks and materialize the result of ``prune`` on each block.

    Each block is cogrouped with the strong affinities of the products that its clients bought.
    """
    spark = owned.sparkSession
    folder = create_scratch_folder(spark, "contenders")
    num_waves = min(ceil(num_blocks / _BLOCKS_PER_WAVE), _MAX_WAVES)
    block_purchases = owned.select(
        "*", *named(block=f"pmod(xxhash64(client), {num_blocks})")
    )
    with scratch_scope(spark):
        relevant_affinities = strong_affinities.join(
            materialize(owned.select("product").distinct()), "product", "left_semi"
        )
        packed_agg = named(
            pulls="sort_array(collect_list(shiftleft(bigint(offer), 32) | pull))"
        )
        affinity_arrays = materialize(
            relevant_affinities.groupBy("product").agg(*packed_agg)
        )
        wave_results = []
        for wave in range(num_waves):
            wave_purchases = block_purchases.filter(f"block % {num_waves} = {wave}")
            # The two sides of a cogroup must not share a column reference, so re-alias these with toDF.
            block_products = (
                wave_purchases.select("block", "product")
                .distinct()
                .toDF("block", "product")
            )
            wave_affinities = lookup(
                block_products, affinity_arrays, "product", "inner"
            )
            left, right = (
                df.repartition(ceil(num_blocks / num_waves), "block").groupBy("block")
                for df in (wave_purchases, wave_affinities)
            )
            schema = "client long, offer int, pull long, partial boolean"
            wave_results.append(
                materialize(
                    left.cogroup(right).applyInArrow(lambda a, b: prune(a, b), schema)
                )
            )
        return materialize(union_by_name(wave_results), folder)


def _find_popular_candidates(purchases: _Purchases, k: int) -> DataFrame:
    """Return a superset of the ranks of each client's ``k`` most popular unpurchased products.

    These are in the top ``k`` or within ``k`` ranks after a purchased product, and their rank is at most
    the client's product count plus ``k``.
    """
    client_products, clients, _ = purchases
    popular_purchases = lookup(client_products, clients, "client", "inner").filter(
        f"product < products + {k}"
    )
    start_ranks = union_by_name(
        [
            popular_purchases.select("client", "product"),
            clients.selectExpr("client", "0 AS product"),
        ]
    )
    return start_ranks.selectExpr(
        "client", f"explode(sequence(product + 1, product + {k})) AS offer"
    )


def _score_exhaustively(
    purchases: _Purchases, pulls: DataFrame, selected_clients: DataFrame, k: int
) -> DataFrame:
    """Return the total affinity (``pull``) of every candidate ``offer`` for each selected ``client``.

    Each client's work is distributed across multiple tasks.
    """
    *client_dfs, ranked_products = purchases
    selected_purchases = _Purchases(
        *materialize_all(
            *(lookup(df, selected_clients, "client", "left_semi") for df in client_dfs)
        ),
        ranked_products,
    )
    candidate_sources = [
        lookup(pulls, selected_purchases.bought, "product", "inner").drop("product"),
        _find_popular_candidates(selected_purchases, k),
        selected_purchases.bought.selectExpr(
            "client", "product AS offer", "true AS bought"
        ),
    ]
    aggs = named(pull=sum_or_zero("pull"), is_new="count(bought) = 0")
    candidates = (
        union_by_name(candidate_sources, fill_missing=True)
        .groupBy("client", "offer")
        .agg(*aggs)
    )
    return materialize(candidates.filter("is_new").drop("is_new"))


def _find_top_k_candidates(
    purchases: _Purchases,
    pulls: DataFrame,
    searches: Sequence[int],
    k: int,
    pulls_per_block: int,
) -> DataFrame:
    """Return a superset of each ``client``'s top ``k`` products (``offer``), with their total affinity (``pull``)."""
    pending_purchases = purchases.bought
    shares = _Shares.of(purchases.sellers)
    partial_results = []
    weak_lookups = []
    oversized_clients = []
    for threshold, next_threshold, affinity_stats in zip(
        searches,
        [*searches[1:], 0],
        _summarize_affinities(pulls, searches),
        strict=True,
    ):
        client_products = materialize(
            lookup(pending_purchases, affinity_stats, "product").fillna(0)
        )
        client_loads = materialize(
            client_products.groupBy("client").agg(
                *named(load=f"sum(strong + 2) + {k + _TOP_SELLER_COUNT}")
            )
        )
        oversized_clients.append(
            client_loads.filter(f"load > {pulls_per_block}").select("client")
        )
        total_load = (
            client_loads.filter(f"load <= {pulls_per_block}")
            .selectExpr(sum_or_zero("load"))
            .first()[0]
        )
        if not total_load:
            break
        client_products = lookup(
            client_products, materialize(oversized_clients[-1]), "client", "left_anti"
        )
        prune = partial(_prune_block_candidates, shares, k, next_threshold > 0)
        candidates = _search_blocks(
            client_products,
            pulls.filter(_is_strong(threshold)),
            ceil(total_load / pulls_per_block),
            prune,
        )
        partial_results.append(candidates.filter("offer > 0").drop("partial"))
        partially_scored = candidates.filter("partial").selectExpr(
            "client", "offer", f"{threshold} AS least"
        )
        weak_lookups.append(
            lookup(
                client_products.filter("slack > 0").select("client", "product"),
                partially_scored,
                "client",
                "inner",
            )
        )
        deferred_clients = candidates.filter("offer = 0").select("client")
        if deferred_clients.isEmpty():
            break
        pending_purchases = lookup(
            client_products.select("client", "product"),
            deferred_clients,
            "client",
            "left_semi",
        )

    if weak_lookups:
        weak_affinities = pulls.filter(f"NOT {_is_strong(searches[0])}")
        weak_contributions = lookup(
            union_by_name(weak_lookups),
            weak_affinities,
            ["product", "offer"],
            "inner",
            where="pull < least",
        )
        partial_results.append(
            materialize(weak_contributions.select("client", "offer", "pull"))
        )
    partial_results.append(
        _score_exhaustively(
            purchases, pulls, materialize(union_by_name(oversized_clients)), k
        )
    )
    return (
        union_by_name(partial_results)
        .groupBy("client", "offer")
        .agg(*named(pull="sum(pull)"))
    )


def recommend_products(
    carts: DataFrame,
    lines: DataFrame,
    k: int = 5,
    searches: Sequence[float] = _SEARCH_THRESHOLDS,
    pulls_per_block: int = AFFINITIES_PER_BLOCK,
) -> DataFrame:
    """Return each buyer's top ``k`` products among those sold only to other clients, with ``rang`` and ``score``.

    Args:
        searches: Minimum affinity for each search pass, in descending order and ending with 0.
        pulls_per_block: Approximate number of affinities that a task sums at once. Clients that exceed it are
            distributed across multiple tasks, so this never changes the recommendations.
    """
    spark = carts.sparkSession
    cart_clients = carts.select("cart_id", "client_id")
    ship_library(spark)
    folder = create_scratch_folder(spark, "offers")
    with eager_shuffle_cleanup(spark), scratch_scope(spark):
        sales = materialize(
            lookup(
                lines.select("cart_id", "product_id"), cart_clients, "cart_id", "inner"
            )
        )
        purchases = _index_purchases(sales)
        affinities = _compute_affinities(sales, purchases.sellers)
        candidates = _find_top_k_candidates(
            purchases,
            affinities,
            [round(threshold * _FIXED_POINT_SCALE) for threshold in searches],
            k,
            pulls_per_block,
        )
        enriched = lookup(
            lookup(candidates, purchases.sellers, "offer", "inner"),
            purchases.clients,
            "client",
            "inner",
        )
        scored = enriched.select(
            "client_id",
            "product_id",
            *named(score=f"share + pull / {_FIXED_POINT_SCALE} / products"),
        )
        top_k = top_k_per_group(scored, k, ["client_id"], [desc("score"), "product_id"])
        return materialize(
            top_k.select("client_id", "rang", "product_id", "score"), folder
        )
