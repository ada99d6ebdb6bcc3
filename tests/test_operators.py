"""Tests for the generic operators, compared with brute-force results."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import accumulate
from math import ceil
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, lit, raise_error, when, xxhash64

from tests.support import LARGE_DATA_CONF, to_multiset, executed_plan
from tillbook.errors import DuplicateKeyError
from tillbook.operators.comparisons import (
    COUNT_COLUMNS,
    RangeTest,
    count_per_fact,
    count_per_key,
)
from tillbook.operators.components import connected_components
from tillbook.operators.duplicates import (
    first_per_key,
    find_duplicate_rows,
    rows_with_null_or_duplicate_key,
)
from tillbook.operators.joins import (
    broadcast_if_small,
    flag_orphans,
    lookup,
    lookup_as_of,
    lookup_unique,
    anti_join,
)
from tillbook.operators.ordering import (
    head_and_tail,
    magnitude_band,
    row_numbers,
    running_totals,
    top_k_per_group,
)
from tillbook.operators.profile import distinct_per_group
from tillbook.operators.quantiles import cut_points
from tillbook.operators.sampling import sample_groups
from tillbook.session import session_settings, create_literal_df


@pytest.mark.parametrize(
    "join",
    [
        lambda facts: find_duplicate_rows(facts, ["key"]),
        lambda facts: flag_orphans(
            facts, facts.filter("id < 100"), "key", "unknown"
        ).filter("unknown OR id > 5"),
        lambda facts: anti_join(facts, facts.filter("id BETWEEN 1 AND 2"), "key"),
    ],
)
def test_skew_join_optimization_applies_with_downstream_aggregation(spark, join):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000)
    facts = spark.range(0, 120_000, numPartitions=8).select(
        "id", key.alias("key"), xxhash64("id").alias("load")
    )
    with session_settings(spark, LARGE_DATA_CONF):
        result = join(facts).groupBy("key").agg(F.max("load"))
        result.collect()
    assert "skew=true" in executed_plan(result)


def test_lookup_matches_null_keys_only_when_enabled(spark):
    facts = create_literal_df(spark, [("a",), ("b",), (None,)], "key string")
    lookup_df = create_literal_df(spark, [("a", 1), (None, 2)], "key string, value int")
    assert to_multiset(lookup(facts, lookup_df, "key")) == to_multiset(
        [("a", 1), ("b", None), (None, None)]
    )
    assert to_multiset(
        lookup(facts, lookup_df, "key", "inner", match_null=True)
    ) == to_multiset([("a", 1), (None, 2)])


def test_lookup_unique_reports_duplicate_key_even_if_unmatched(spark):
    facts = create_literal_df(spark, [("a",)], "key string")
    with pytest.raises(DuplicateKeyError, match="key is not unique.*'b'"):
        lookup_unique(
            facts,
            create_literal_df(spark, [("a",), ("b",), ("b",)], "key string"),
            "key",
        )


def test_lookup_as_of(spark):
    days = [None, *(date(2026, 1, day) for day in (1, 2, 3, 4, 4))]
    facts = create_literal_df(
        spark, [("a", day) for day in days] + [(None, days[4])], "key string, day date"
    )
    history = create_literal_df(
        spark,
        [("a", days[2], 10), ("a", days[4], 20), (None, days[1], 0)],
        "key string, since date, value int",
    )
    result = lookup_as_of(facts, history, "key", "day", "since").orderBy(
        desc("key"), "day"
    )
    assert [row.value for row in result.collect()] == [None, None, 10, 10, 20, 20, None]


def test_lookup_as_of_across_months_and_gaps(spark):
    rng = Random(8)
    days = [
        date(1, 1, 1),
        date(9999, 12, 31),
        *(date(2025, 11, 1) + timedelta(days=day) for day in range(200)),
    ]
    changes = {
        (key, rng.choice(days))
        for key, count in enumerate([0, 1, 3, 150])
        for _ in range(count)
    }
    facts = [(key, day) for key in range(4) for day in days if day.month != 2]
    history = create_literal_df(spark, [*changes, (1, None)], "key int, since date")
    result = lookup_as_of(
        create_literal_df(spark, facts, "key int, day date"),
        history,
        "key",
        "day",
        "since",
    )
    assert to_multiset(result) == to_multiset(
        (
            key,
            day,
            max(
                (
                    since
                    for history_key, since in changes
                    if history_key == key and since <= day
                ),
                default=None,
            ),
        )
        for key, day in facts
    )


def test_broadcasts_only_tables_within_size_threshold(spark):
    with session_settings(spark, LARGE_DATA_CONF):
        plans = [
            executed_plan(
                spark.range(9).join(
                    broadcast_if_small(spark.range(100), threshold), "id"
                )
            )
            for threshold in (10_000, 100)
        ]
    assert ["BroadcastHashJoin" in plan for plan in plans] == [True, False]


def test_first_per_key_preserves_entire_row(spark):
    df = create_literal_df(
        spark,
        [("a", 2, "x"), ("a", 1, None), (None, 4, "y"), (None, 3, "z")],
        "key string, place int, value string",
    )
    assert to_multiset(
        first_per_key(df.repartition(4), ["key"], "place")
    ) == to_multiset([("a", 1, None), (None, 3, "z")])


def test_selects_only_rows_with_null_or_duplicate_key(spark):
    df = create_literal_df(
        spark, [("a", 1), ("a", 2), ("b", 3), (None, 4)], "key string, value int"
    )
    assert to_multiset(rows_with_null_or_duplicate_key(df, "key")) == to_multiset(
        [("a", 1), ("a", 2), (None, 4)]
    )
    failing_df = (
        df.filter("key IS NOT NULL")
        .repartition(2)
        .withColumn("key", raise_error("key").cast("string"))
    )
    assert rows_with_null_or_duplicate_key(failing_df, "value").isEmpty()


@pytest.mark.parametrize("banded", [False, True])
def test_running_totals_accumulate_across_bands(spark, banded):
    rng = Random(1)
    rows = [
        (rng.choice(["hot", "hot", "cold", None]), n, rng.choice([None, -2, 5]))
        for n in rng.sample(range(-(10**6), 10**6), 600)
    ]
    df = create_literal_df(spark, rows, "group string, place bigint, value bigint")
    with session_settings(spark, LARGE_DATA_CONF):
        band = magnitude_band("place") if banded else None
        result = to_multiset(
            running_totals(df, ["place"], {"sum": "value"}, ["group"], band)
        )
    expected = []
    for group in ("hot", "cold", None):
        group_rows = sorted(
            (row for row in rows if row[0] == group), key=lambda row: row[1]
        )
        sums = list(accumulate(value or 0 for _, _, value in group_rows))
        expected += [
            (*row, running_sum, sums[-1])
            for row, running_sum in zip(group_rows, sums, strict=True)
        ]
    assert result == to_multiset(expected)


def test_row_numbers_avoid_single_partition_window(spark):
    with session_settings(spark, LARGE_DATA_CONF):
        ranked = row_numbers(spark.range(5000), [desc("id")])
        assert to_multiset(ranked) == to_multiset((n, 5000 - n) for n in range(5000))
    assert "row_number" not in executed_plan(ranked)


def test_top_k_per_group_applies_limit_before_shuffle(spark):
    result = top_k_per_group(
        spark.range(100).withColumn("group", col("id") % 2), 2, ["group"], [desc("id")]
    )
    assert to_multiset(result) == to_multiset(
        [(99, 1, 1), (97, 1, 2), (98, 0, 1), (96, 0, 2)]
    )
    assert ", 2, Partial" in executed_plan(result)


def test_head_and_tail_overlap_in_small_table(spark):
    assert to_multiset(head_and_tail(spark.range(3), 2, "id")) == to_multiset(
        [("head", 1, 0), ("head", 2, 1), ("tail", 1, 1), ("tail", 2, 2)]
    )


def test_quantiles_are_exact(spark):
    rng = Random(2)
    values = sorted(rng.choice([7, rng.randint(-50, 10**12)]) for _ in range(502))
    df = create_literal_df(
        spark, [(value,) for value in [*values, None]], "value bigint"
    )
    assert cut_points(df, {"v": "value"}, 10) == {
        "v": [values[ceil(k * 502 / 10) - 1] for k in range(1, 10)]
    }


def test_distinct_per_group_statistics_are_exact(spark):
    rng = Random(6)
    sizes = [rng.choice([0, 1, 1, rng.randint(2, 60)]) for _ in range(102)]
    rows = [
        (key, value)
        for key, size in enumerate(sizes)
        for value in [None, *range(size), *range(size // 2)]
    ]
    df = create_literal_df(spark, [*rows, (None, 1)], "key int, value int")
    _, group_count, mean, stddev, *quantiles, multi_value_count = distinct_per_group(
        df, "key", ["value"]
    ).first()
    assert (group_count, multi_value_count) == (
        len(sizes),
        sum(size > 1 for size in sizes),
    )
    assert (mean, stddev) == pytest.approx(
        (np.mean(sizes), np.std(sizes, ddof=1)), rel=1e-12
    )
    assert quantiles == pytest.approx(
        np.quantile(sizes, [0, 0.25, 0.5, 0.75, 1]), rel=1e-12
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 10_000])
def test_range_counts_match_pairwise_comparison(spark, broadcast_bytes):
    rng = Random(4)
    keys = ["a", "a", "b", None]
    points = [None, *range(-300, 300, 7), *range(5000, 5150, 7)]
    facts = [(rng.choice([*keys, "only fact"]), rng.choice(points)) for _ in range(300)]
    lookup_rows = [
        (rng.choice([*keys, "only entry"]), rng.choice(points)) for _ in range(60)
    ]
    per_fact, per_key = [], defaultdict(Counter)
    for key, value in facts:
        counts = Counter()
        for reference in (
            reference for lookup_key, reference in lookup_rows if lookup_key == key
        ):
            counts["pairs"] += 1
            if value is not None and reference is not None:
                counts[
                    (
                        "below"
                        if value < reference - 14
                        else "above" if value > reference + 7 else "within"
                    )
                ] += 1
        if counts:
            per_fact.append((key, value, *(counts[name] for name in COUNT_COLUMNS)))
            per_key[key] += counts

    input_dfs = [
        create_literal_df(spark, rows, "key string, x int")
        for rows in (facts, lookup_rows)
    ]
    args = (*input_dfs, "key", RangeTest("x", "x - 14", "x + 7"), broadcast_bytes)
    assert to_multiset(count_per_fact(*args)) == to_multiset(per_fact)
    assert to_multiset(count_per_key(*args)) == to_multiset(
        (key, *(per_key[key][name] for name in COUNT_COLUMNS)) for key in per_key
    )


def test_range_counts_avoid_join_explosion(spark):
    df = spark.range(200_000).withColumn("key", lit("hot"))
    equality_test = RangeTest("id", "id", "id")
    unordered_pairs = 200_000 * 199_999 // 2
    assert count_per_key(df, df, "key", equality_test).first() == (
        "hot",
        200_000**2,
        unordered_pairs,
        200_000,
        unordered_pairs,
    )
    assert (
        count_per_fact(df, df, "key", equality_test)
        .filter("above = id AND below = pairs - id - 1")
        .count()
        == 200_000
    )


def test_connected_components_handles_long_chains_and_large_groups(spark):
    chain = Random(5).sample(range(100, 200), 100)
    memberships = [
        (edge, node) for edge in range(99) for node in chain[edge : edge + 2]
    ]
    memberships += [(1000, node) for node in range(300, 3000)] * 2
    memberships += [
        (2000, 5),
        (2000, 5),
        (2001, None),
        (2001, 6),
        (None, 100),
        (None, 300),
    ]
    result = connected_components(
        create_literal_df(spark, memberships, "group int, node int"), "group", "node"
    )
    assert to_multiset(result) == to_multiset(
        [(node, 100) for node in chain] + [(node, 300) for node in range(300, 3000)]
    )


def test_sample_groups_keeps_complete_groups_and_is_deterministic(spark):
    df = spark.range(40_000).withColumn(
        "key", when(col("id") > 3, floor(col("id") / 4).cast("string"))
    )
    group_sizes = dict(
        sample_groups(df, "key", 0.05, seed=1).groupBy("key").count().collect()
    )
    assert (
        set(group_sizes.values()) == {4}
        and None not in group_sizes
        and abs(len(group_sizes) - 500) <= 101
    )
    assert {
        row.key
        for row in sample_groups(
            df.filter("id % 4 = 0").repartition(3), "key", 0.05, seed=1
        ).collect()
    } == set(group_sizes)
    assert {row.key for row in sample_groups(df, "key", 0.05, seed=2).collect()} != set(
        group_sizes
    )
