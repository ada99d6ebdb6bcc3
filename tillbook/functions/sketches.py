"""Mergeable, bounded-size sketches for approximate aggregation."""

# 2**14 registers: at most 16 KB per sketch and a standard error of 0.8%.
_REGISTER_BITS = 14


def distinct_sketch(value: str) -> str:
    """Aggregate the non-null values into a HyperLogLog sketch.

    Values are hashed first, because the sketch supports few types and would skip empty strings.
    """
    return f"hll_sketch_agg(if({value} IS NULL, NULL, xxhash64({value})), {_REGISTER_BITS})"


def estimate_distinct_count(value: str) -> str:
    """Estimate the number of distinct non-null values in a group, with about 1% error."""
    return f"hll_sketch_estimate({distinct_sketch(value)})"


def estimate_frequent_values(value: str, k: int) -> str:
    """Estimate a group's ``k`` most frequent values, including null, as structs of ``item`` and ``count``.

    The error in each count is less than a tenth of ``rows / k``.
    """
    return f"approx_top_k({value}, {k}, {max(1000, 50 * k)})"
