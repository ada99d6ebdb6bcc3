"""Compare fact rows with reference rows over a many-to-many join key.

A key with ``m`` fact rows and ``n`` reference rows has ``m * n`` pairs. These are counted, per key or per fact row,
without computing the full join. Key matching is null-safe.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tillbook.functions.expressions import named, quoted
from tillbook.functions.money import Tolerance, to_cents
from tillbook.operators.joins import MAX_BROADCAST_BYTES, fits_broadcast, lookup
from tillbook.operators.ordering import magnitude_band
from tillbook.operators.reshape import explode_records, union_by_name
from tillbook.session import materialize

# Total pairs, then pairs whose value is below, within or above the range. Nulls count only towards the total.
COUNT_COLUMNS = ("pairs", "below", "within", "above")


@dataclass(frozen=True)
class RangeTest:
    """Integer SQL expressions for a fact row's ``value`` and the inclusive bounds of a reference row's range."""

    value: str
    low: str
    high: str

    @classmethod
    def of_amounts(
        cls, amount: str, expected: str, tolerance: Tolerance
    ) -> "RangeTest":
        """Build a test for whether ``amount`` is within ``tolerance`` of ``expected``, in cents."""
        centre = to_cents(expected)
        margin = to_cents(tolerance.margin(expected))
        return cls(to_cents(amount), f"{centre} - {margin}", f"{centre} + {margin}")

    @classmethod
    def of_dates(cls, fact_date: str, reference_date: str) -> "RangeTest":
        """Build a date equality test. A fact date before the reference date counts as ``below``."""
        return cls(
            f"unix_date({fact_date})",
            f"unix_date({reference_date})",
            f"unix_date({reference_date})",
        )


def _range_endpoints(reference: DataFrame, key: str, test: RangeTest) -> DataFrame:
    endpoints = [
        {"kind": "'low'", "_point": test.low},
        {"kind": "'high'", "_point": test.high},
    ]
    return reference.select(key, explode_records(endpoints))


def _with_clamped_points(
    facts: DataFrame,
    endpoints: DataFrame,
    key: str,
    test: RangeTest,
    broadcast_bytes: int,
) -> DataFrame:
    """Add each fact row's value as ``_point``, clamped to just outside its key's minimum and maximum endpoints.

    Clamping preserves every comparison and leaves most keys with few distinct points to shuffle. It is only
    worthwhile as a broadcast join, so it is skipped if the per-key bounds are too large to broadcast.
    """
    points = facts.withColumn("_point", expr(test.value))
    bounds = materialize(
        endpoints.groupBy(key).agg(
            *named(_under="min(_point) - 1", _over="max(_point) + 1")
        )
    )
    if not fits_broadcast(bounds, broadcast_bytes):
        return points
    clamped = expr(
        "CASE WHEN _point < _under THEN _under WHEN _point >= _under THEN least(_point, _over) END"
    )
    return lookup(points, broadcast(bounds), key, "left", match_null=True).withColumn(
        "_point", clamped
    )


def _sweep_line_counts(points: DataFrame, endpoints: DataFrame, key: str) -> DataFrame:
    """Compute partial per-fact ``COUNT_COLUMNS`` for each key, ``axis`` and ``place`` that has fact rows.

    Points and range endpoints are sweep-line events, and running sums count the endpoints before and after each
    point. To bound window partitions for hot keys, each event is emitted twice: at its exact value on its band's
    axis, and at its band number on the null axis. Any two events are strictly ordered on at most one of these axes.
    """
    events = union_by_name(
        [points.selectExpr(quoted(key), "'fact' AS kind", "_point"), endpoints]
    )
    axis_records = [
        {"axis": "NULL", "place": "band", "marked": "true"},
        {"axis": "band", "place": "bigint(_point)", "marked": "_point IS NOT NULL"},
    ]
    event_counts = (
        events.select("*", *named(band=magnitude_band("_point")))
        .select(key, "kind", explode_records(axis_records))
        .filter("marked")
        .groupBy(key, "axis", "place")
        .agg(
            *named(
                facts="count_if(kind = 'fact')",
                lows="count_if(kind = 'low')",
                highs="count_if(kind = 'high')",
            )
        )
    )
    window_prefix = f"PARTITION BY {quoted(key)}, axis ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND"
    window_sums = named(
        entries=f"sum(lows) OVER ({window_prefix} UNBOUNDED FOLLOWING)",
        ranges=f"sum(if(place IS NULL, 0, lows)) OVER ({window_prefix} UNBOUNDED FOLLOWING)",
        begun=f"sum(if(place IS NULL, 0, lows)) OVER ({window_prefix} CURRENT ROW)",
        ended=f"nvl(sum(if(place IS NULL, 0, highs)) OVER ({window_prefix} 1 PRECEDING), 0)",
    )
    partial_counts = named(
        pairs="if(axis IS NULL, entries, 0)",
        below="if(place IS NULL, 0, ranges - begun)",
        within="begun - ended - if(axis IS NULL, 0, ranges)",
        above="ended",
    )
    return (
        event_counts.select("*", *window_sums)
        .filter("facts > 0")
        .select(key, "axis", "place", "facts", *partial_counts)
    )


def count_for_every_key(
    facts: DataFrame,
    reference: DataFrame,
    key: str,
    test: RangeTest,
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return the fact row count (``copies``) and ``COUNT_COLUMNS`` for every key in ``facts``, matched or not."""
    endpoints = _range_endpoints(reference, key, test)
    partial_counts = _sweep_line_counts(
        _with_clamped_points(facts, endpoints, key, test, broadcast_bytes),
        endpoints,
        key,
    )
    counts = {name: f"sum(facts * `{name}`)" for name in COUNT_COLUMNS}
    return partial_counts.groupBy(key).agg(
        *named(copies="sum(if(axis IS NULL, facts, 0))", **counts)
    )


def count_per_key(
    facts: DataFrame,
    reference: DataFrame,
    key: str,
    test: RangeTest,
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return ``COUNT_COLUMNS`` for each key present on both sides."""
    return (
        count_for_every_key(facts, reference, key, test, broadcast_bytes)
        .filter("pairs > 0")
        .drop("copies")
    )


def count_per_fact(
    facts: DataFrame,
    reference: DataFrame,
    key: str,
    test: RangeTest,
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return each fact row whose key is in ``reference``, with ``COUNT_COLUMNS`` for its own pairs."""
    endpoints = _range_endpoints(reference, key, test)
    points = _with_clamped_points(facts, endpoints, key, test, broadcast_bytes)
    partial_counts = materialize(_sweep_line_counts(points, endpoints, key))
    counts = f"struct({', '.join(map(quoted, COUNT_COLUMNS))})"
    band_counts = partial_counts.filter("axis IS NULL AND pairs > 0").select(
        key, *named(_band="place", _of_band=counts)
    )
    point_counts = partial_counts.filter("axis IS NOT NULL").select(
        key, *named(_point="place", _of_point=counts)
    )

    joined = points.select("*", *named(_band=magnitude_band("_point")))
    joined = lookup(joined, band_counts, [key, "_band"], "inner", match_null=True)
    joined = lookup(joined, point_counts, [key, "_point"], "left", match_null=True)
    totals = {
        name: f"_of_band.`{name}` + nvl(_of_point.`{name}`, 0)"
        for name in COUNT_COLUMNS
    }
    return joined.select(*facts.columns, *named(**totals))


def conflicting_pairs(
    facts: DataFrame,
    reference: DataFrame,
    key: str,
    value_col: str,
    condition: str,
    how: str = "inner",
) -> DataFrame:
    """Return the fact and reference row pairs that satisfy ``condition``, for reports that need both sides.

    ``condition`` may use any fact column, but only ``value_col`` from ``reference``. Each fact row is compared with
    that column's distinct values for its key, and only conflicts are joined back to the full reference rows.
    With ``how="left"``, an unmatched fact row is evaluated once, against null.
    """
    distinct_values = reference.select(key, value_col).distinct()
    conflicts = lookup(facts, distinct_values, key, how, match_null=True).filter(
        condition
    )
    return lookup(conflicts, reference, [key, value_col], how, match_null=True)
