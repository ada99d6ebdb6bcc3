"""Scopes define a rule's unit of evaluation: rows, groups of rows, orphan keys, or row pairs joined on a key."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillbook.functions.expressions import literal, named, quoted
from tillbook.model import Tables
from tillbook.operators.comparisons import (
    COUNT_COLUMNS,
    RangeTest,
    count_for_every_key,
    count_per_fact,
    count_per_key,
)
from tillbook.operators.joins import count_orphan_keys, lookup
from tillbook.operators.reshape import explode_records, union_by_name

# Column holding the name of the rule that a row violates.
BROKEN_RULE = "broken_rule"
# Column holding a finding's anomaly count. For pair rules, this is the number of conflicting rows in the other table.
CONFLICTS = "conflicts"


@dataclass(frozen=True)
class Scope(ABC):
    """The grain at which a table is checked. Rules with equal scopes are evaluated in a single pass."""

    table: str

    @abstractmethod
    def measure(self, tables: Tables, metrics: Mapping[str, str]) -> DataFrame:
        """Return one row per unit, with a column for each named SQL expression in ``metrics``."""

    def findings(self, tables: Tables, anomalies: Mapping[str, str]) -> DataFrame:
        """Return one row per unit and rule with a positive anomaly count, including the rule name and the count."""
        count_exprs = {
            f"_count_{index}": expr for index, expr in enumerate(anomalies.values())
        }
        metrics_df = self.measure(tables, count_exprs)
        return _explode_violations(
            metrics_df, dict(zip(anomalies, count_exprs, strict=True))
        ).drop(*count_exprs)

    @abstractmethod
    def offenders(self, tables: Tables, findings: DataFrame) -> DataFrame:
        """Return the source rows for ``findings``, each with the name of the violated rule."""


def _explode_violations(df: DataFrame, anomalies: Mapping[str, str]) -> DataFrame:
    rule_counts = explode_records(
        {BROKEN_RULE: literal(name), CONFLICTS: f"bigint({expr})"}
        for name, expr in anomalies.items()
    )
    return df.select("*", rule_counts).filter(col(CONFLICTS) > 0)


@dataclass(frozen=True)
class Rows(Scope):
    """Scope over the individual rows of a table."""

    def measure(self, tables: Tables, metrics: Mapping[str, str]) -> DataFrame:
        return tables[self.table].select("*", *named(**metrics))

    def offenders(self, tables: Tables, findings: DataFrame) -> DataFrame:
        return findings.drop(CONFLICTS)


@dataclass(frozen=True)
class GroupScope(Scope):
    """Scope over rows grouped by ``keys``, with nulls comparing equal. Metrics are aggregate expressions."""

    keys: tuple[str, ...]

    def measure(self, tables: Tables, metrics: Mapping[str, str]) -> DataFrame:
        return tables[self.table].groupBy(*self.keys).agg(*named(**metrics))

    def offenders(self, tables: Tables, findings: DataFrame) -> DataFrame:
        return lookup(
            tables[self.table],
            findings.drop(CONFLICTS),
            self.keys,
            "inner",
            match_null=True,
        )


@dataclass(frozen=True)
class UnknownKeyScope(Scope):
    """Scope over key values missing from the parent table, each with its row count as ``copies``."""

    key: str
    parent: str
    parent_key: str

    def measure(self, tables: Tables, metrics: Mapping[str, str]) -> DataFrame:
        parent_keys = tables[self.parent].select(self.parent_key).toDF(self.key)
        return count_orphan_keys(tables[self.table], parent_keys, self.key).select(
            self.key, *named(**metrics)
        )

    def offenders(self, tables: Tables, findings: DataFrame) -> DataFrame:
        return lookup(
            tables[self.table],
            findings.drop(CONFLICTS),
            self.key,
            "inner",
            match_null=True,
        )


@dataclass(frozen=True)
class PairScope(Scope):
    """Scope over row pairs from two tables joined on a key, counted as ``pairs``, ``below``, ``within`` and ``above``.

    Metrics must be sums and differences of those counts, so that they are valid both per row and per key.
    """

    other: str
    key: str
    test: RangeTest

    def measure(self, tables: Tables, metrics: Mapping[str, str]) -> DataFrame:
        return count_per_key(
            tables[self.table], tables[self.other], self.key, self.test
        ).select(*named(**metrics))

    def findings(self, tables: Tables, anomalies: Mapping[str, str]) -> DataFrame:
        pair_counts = count_per_fact(
            tables[self.table], tables[self.other], self.key, self.test
        )
        return _explode_violations(pair_counts, anomalies).drop(*COUNT_COLUMNS)

    def offenders(self, tables: Tables, findings: DataFrame) -> DataFrame:
        return findings


def measure_lookup_scopes(
    tables: Tables,
    metrics_by_scope: Mapping[PairScope | UnknownKeyScope, Mapping[str, str]],
) -> DataFrame:
    """Measure several scopes that share a table and join key in a single pass. Each metric is null outside its scope.

    An orphan key has no pairs regardless of the range test, so any comparison with its parent table also detects it.
    """
    range_tests = {
        (scope.other, scope.key): scope.test
        for scope in metrics_by_scope
        if isinstance(scope, PairScope)
    }
    comparison_ids = {}
    values = []
    ranges = []
    scoped_metrics = {}
    for scope, metrics in metrics_by_scope.items():
        if isinstance(scope, PairScope):
            other, other_key, range_test, scope_filter = (
                scope.other,
                scope.key,
                scope.test,
                "pairs > 0",
            )
        else:
            other, other_key, scope_filter = scope.parent, scope.parent_key, "pairs = 0"
            range_test = range_tests.get((other, other_key), RangeTest(*["NULL"] * 3))
        comparison_id = comparison_ids.setdefault(
            (other, other_key, range_test), len(comparison_ids)
        )
        scoped_metrics |= {
            name: f"if(_key.scope = {comparison_id} AND {scope_filter}, {expr}, NULL)"
            for name, expr in metrics.items()
        }
    for (other, other_key, range_test), comparison_id in comparison_ids.items():
        left_key, right_key = (
            f"struct({quoted(key)} AS value, {comparison_id} AS scope)"
            for key in (scope.key, other_key)
        )
        values.append({"_key": left_key, "value": f"bigint({range_test.value})"})
        ranges.append(
            tables[other].select(
                *named(
                    _key=right_key,
                    low=f"bigint({range_test.low})",
                    high=f"bigint({range_test.high})",
                )
            )
        )
    facts = tables[scope.table].select(explode_records(values))
    counts = count_for_every_key(
        facts, union_by_name(ranges), "_key", RangeTest("value", "low", "high")
    )
    return counts.withColumn(scope.key, col("_key.value")).select(
        *named(**scoped_metrics)
    )
