"""Item co-occurrence and frequent itemset mining for market basket analysis.

A basket of ``n`` items yields ``n * (n - 1) / 2`` pairs, so one very large basket could dominate the job. The
widest baskets are therefore excluded from the self-join. Each is assigned a bit, each item gets a bitmask of the
wide baskets that contain it, and co-occurrences in those baskets are counted by ANDing the masks. If there are more
wide baskets than bits, the narrower ones are split into tiles and distributed across tasks. Results are exact.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, desc, lit

from tillbook.functions.expressions import named
from tillbook.operators.joins import lookup
from tillbook.operators.reshape import union_by_name
from tillbook.session import materialize, materialize_all, choose_partition_count

WIDE_BASKET_ITEMS = 256

_MASK_BITS = 63
_SALT_BUCKETS = 64
_SHARED_BITS = "(mask_a & mask_b)"


@dataclass(frozen=True)
class Baskets:
    """Baskets as sets of items, materialized because every analysis scans them several times.

    Attributes:
        members: The distinct pairs of ``basket`` and ``item``.
        sizes: Each ``basket`` with its ``size``.
        supports: Each ``item`` with its basket count as ``support``.
    """

    members: DataFrame
    sizes: DataFrame
    supports: DataFrame

    @classmethod
    def of(cls, df: DataFrame, basket_col: str, item_col: str) -> "Baskets":
        """Build baskets from two columns of a DataFrame, dropping rows with a null in either."""
        members = materialize(
            df.select(basket_col, item_col).toDF("basket", "item").dropna().distinct()
        )
        sizes = members.groupBy("basket").agg(*named(size="count(*)"))
        supports = members.groupBy("item").agg(*named(support="count(*)"))
        return cls(members, *materialize_all(sizes, supports))

    def count(self) -> int:
        """Return the number of baskets."""
        return self.sizes.count()

    def frequent_members(self, min_count: int) -> DataFrame:
        """Filter members to items in at least ``min_count`` baskets. Other items cannot be in a frequent itemset."""
        return lookup(
            self.members,
            self.supports.filter(col("support") >= min_count),
            "item",
            "left_semi",
        )


class _Cooccurrences(NamedTuple):
    """Item co-occurrences, as explicit pairs plus bitmasks for the widest baskets.

    Attributes:
        pairs: ``item_a < item_b`` and their masks, with one row per shared basket that has no assigned bit.
        masks: Each ``item`` in a basket with an assigned bit, and its ``mask``; None if there are no such baskets.
    """

    pairs: DataFrame
    masks: DataFrame | None


def _with_suffix(df: DataFrame, suffix: str) -> DataFrame:
    return df.withColumnsRenamed({"item": f"item_{suffix}", "mask": f"mask_{suffix}"})


def _tiled_self_join(
    df: DataFrame, key: str, member_col: str, large_groups: DataFrame, tile_size: int
) -> DataFrame:
    """Self-join on ``key``, tiling groups so that each join key has only about ``tile_size`` rows per side.

    ``large_groups`` gives the ``size`` of the groups that need more than one tile.
    """
    tiled = lookup(
        df, large_groups.selectExpr(key, f"int(ceil(size / {tile_size})) AS tiles"), key
    ).fillna({"tiles": 1})
    hashed_tile = f"pmod(hash({member_col}), tiles)"
    all_tiles = "explode(sequence(0, tiles - 1))"
    left = _with_suffix(
        tiled.select(*df.columns, *named(tile_a=hashed_tile, tile_b=all_tiles)), "a"
    )
    right = _with_suffix(
        tiled.select(*df.columns, *named(tile_a=all_tiles, tile_b=hashed_tile)), "b"
    )
    return left.join(right, [key, "tile_a", "tile_b"])


def _find_cooccurrences(
    members: DataFrame, sizes: DataFrame, wide_threshold: int
) -> _Cooccurrences:
    wide_baskets = sizes.filter(col("size") > wide_threshold)
    widest_ids = [
        row.basket
        for row in wide_baskets.orderBy(desc("size"), "basket").take(_MASK_BITS + 1)
    ]
    if widest_ids:
        indexed = members.withColumn(
            "place", array_position(lit(widest_ids[:_MASK_BITS]), col("basket"))
        )
        mask_agg = named(mask="bit_or(shiftleft(1L, int(place) - 1))")
        masks = materialize(indexed.filter("place > 0").groupBy("item").agg(*mask_agg))
        remaining = lookup(
            indexed.filter("place = 0").drop("place"), masks, "item"
        ).fillna({"mask": 0})
    else:
        masks = None
        remaining = members.withColumn("mask", lit(0))
    if len(widest_ids) > _MASK_BITS:
        pairs = _tiled_self_join(
            remaining, "basket", "item", wide_baskets, wide_threshold
        )
    else:
        pairs = _with_suffix(remaining, "a").join(
            _with_suffix(remaining, "b"), "basket"
        )
    return _Cooccurrences(
        pairs.filter("item_a < item_b").select("item_a", "item_b", "mask_a", "mask_b"),
        masks,
    )


def _overlapping_masks(masks: DataFrame, min_shared: int) -> DataFrame:
    """Return the distinct ordered pairs of ``mask_a`` and ``mask_b`` that share at least ``min_shared`` bits."""
    set_bits = (
        masks.select("mask")
        .filter(f"bit_count(mask) >= {min_shared}")
        .distinct()
        .selectExpr("mask", f"explode(sequence(0, {_MASK_BITS - 1})) AS bit")
        .filter("bit_get(mask, bit) = 1")
    )
    skewed_bits = (
        set_bits.groupBy("bit")
        .agg(*named(size="count(*)"))
        .filter(f"size > {WIDE_BASKET_ITEMS}")
    )
    is_lowest_shared_bit = f"({_SHARED_BITS} & -{_SHARED_BITS}) = shiftleft(1L, bit)"
    return (
        _tiled_self_join(set_bits, "bit", "mask", skewed_bits, WIDE_BASKET_ITEMS)
        .filter(f"{is_lowest_shared_bit} AND bit_count({_SHARED_BITS}) >= {min_shared}")
        .select("mask_a", "mask_b")
    )


def _frequent_pairs_in_wide_baskets(masks: DataFrame, min_count: int) -> DataFrame:
    """Return the pairs that reach ``min_count`` in wide baskets alone and are therefore guaranteed to be frequent."""
    left = lookup(
        _with_suffix(masks, "a"),
        _overlapping_masks(masks, min_count),
        "mask_a",
        "inner",
    )
    salted = left.selectExpr("*", f"pmod(hash(item_a), {_SALT_BUCKETS}) AS salt")
    replicated = _with_suffix(masks, "b").selectExpr(
        "*", f"explode(sequence(0, {_SALT_BUCKETS - 1})) AS salt"
    )
    repartitioned = salted.repartition(
        choose_partition_count(masks.sparkSession, masks.count() ** 2), "mask_b", "salt"
    )
    return (
        repartitioned.join(replicated.hint("merge"), ["mask_b", "salt"])
        .filter("item_a < item_b")
        .drop("salt")
    )


def frequent_pairs(
    baskets: Baskets, min_count: int, wide_threshold: int = WIDE_BASKET_ITEMS
) -> DataFrame:
    """Return the pairs ``item_a < item_b`` that co-occur in at least ``min_count`` baskets.

    ``together`` is the co-occurrence count; ``support_a`` and ``support_b`` are each item's basket count.
    """
    cooccurrences, masks = _find_cooccurrences(
        baskets.frequent_members(min_count), baskets.sizes, wide_threshold
    )
    pair_dfs = [cooccurrences.withColumn("paired", lit(True))]
    if masks is not None:
        frequent_masks = masks.filter(f"bit_count(mask) >= {min_count}")
        if not frequent_masks.isEmpty():
            pair_dfs.append(_frequent_pairs_in_wide_baskets(frequent_masks, min_count))
    pairs = (
        union_by_name(pair_dfs, fill_missing=True)
        .groupBy("item_a", "item_b")
        .agg(*named(together=f"count(paired) + max(bit_count({_SHARED_BITS}))"))
        .filter(f"together >= {min_count}")
    )
    for side in "ab":
        pairs = lookup(
            pairs,
            baskets.supports.toDF(f"item_{side}", f"support_{side}"),
            f"item_{side}",
            "inner",
        )
    return pairs


def neighbour_counts(
    baskets: Baskets, wide_threshold: int = WIDE_BASKET_ITEMS
) -> DataFrame:
    """Count the distinct items that co-occur with each ``item`` as ``neighbours``, omitting items with none."""
    cooccurrences, masks = _find_cooccurrences(
        baskets.members, baskets.sizes, wide_threshold
    )
    pairs = (
        cooccurrences.filter(f"{_SHARED_BITS} = 0")
        .select("item_a", "item_b")
        .distinct()
    )
    count_dfs = [
        pairs.selectExpr("explode(array(item_a, item_b)) AS item", "1 AS neighbours")
    ]
    if masks is not None:
        items_per_mask = _with_suffix(masks, "b").groupBy("mask_b").count()
        neighbours_per_mask = (
            lookup(_overlapping_masks(masks, 1), items_per_mask, "mask_b", "inner")
            .groupBy(col("mask_a").alias("mask"))
            .agg(*named(neighbours="sum(count) - 1"))
        )
        count_dfs.append(
            lookup(masks, neighbours_per_mask, "mask", "inner").drop("mask")
        )
    return (
        union_by_name(count_dfs)
        .groupBy("item")
        .agg(*named(neighbours="sum(neighbours)"))
    )


def frequent_sets(baskets: Baskets, min_count: int) -> DataFrame:
    """Return all sorted itemsets of two or more ``items`` whose basket count, ``together``, is at least ``min_count``.

    Only frequent items are passed to FP-growth. There are at most ``members / min_count`` of them, which bounds
    the size of the collected list for even the widest basket.
    """
    transactions = (
        baskets.frequent_members(min_count)
        .groupBy("basket")
        .agg(*named(items="collect_list(item)"))
    )
    transactions = materialize(transactions.filter("size(items) > 1").select("items"))
    total = transactions.count()
    if total < min_count:
        return transactions.limit(0).selectExpr("items", "0L AS together")
    # FP-growth rounds minSupport * total up to a count. Subtract 0.5 to guard against floating-point error.
    fp_growth = FPGrowth(
        minSupport=(min_count - 0.5) / total,
        numPartitions=choose_partition_count(transactions.sparkSession, total),
    )
    itemsets = fp_growth.fit(transactions).freqItemsets.filter("size(items) > 1")
    return itemsets.selectExpr("array_sort(items) AS items", "freq AS together")
