"""Evaluate rules in batches, using one pass per scope rather than one per rule."""

from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.money import sum_or_zero
from tillbook.model import Tables
from tillbook.operators.reshape import union_by_name
from tillbook.quality.rules import Rule
from tillbook.quality.scopes import (
    BROKEN_RULE,
    CONFLICTS,
    PairScope,
    Scope,
    UnknownKeyScope,
    measure_lookup_scopes,
)
from tillbook.session import materialize, run_concurrently_by_key, create_literal_df


def _get_session(tables: Tables) -> SparkSession:
    return next(iter(tables.values())).sparkSession


def count_anomalies(tables: Tables, rules: Iterable[Rule]) -> dict[Rule, int]:
    """Eagerly count each rule's anomalies. Passes run concurrently, and each collects one row of totals.

    Rules with the same scope share a pass, as do lookup rules with the same source table and join key.
    """
    batches: dict[Hashable, dict[Rule, str]] = defaultdict(dict)
    for index, rule in enumerate(rules):
        scope = rule.scope
        batch_key = (
            (scope.table, scope.key)
            if isinstance(scope, PairScope | UnknownKeyScope)
            else scope
        )
        batches[batch_key][rule] = f"_anomalies_{index}"

    def evaluate_batch(batch_key: Hashable) -> dict[Rule, int]:
        exprs: dict[Scope, dict[str, str]] = defaultdict(dict)
        for rule, column in batches[batch_key].items():
            exprs[rule.scope][column] = f"bigint({rule.anomalies})"
        scope, *other_scopes = exprs
        counts_df = (
            measure_lookup_scopes(tables, exprs)
            if other_scopes
            else scope.measure(tables, exprs[scope])
        )
        totals = counts_df.selectExpr(
            *map(sum_or_zero, batches[batch_key].values())
        ).first()
        return dict(zip(batches[batch_key], totals, strict=True))

    totals_by_batch = run_concurrently_by_key(
        _get_session(tables), evaluate_batch, batches
    )
    return {
        rule: total
        for totals in totals_by_batch.values()
        for rule, total in totals.items()
    }


def tally(
    tables: Tables,
    metrics: Sequence[tuple],
    label_cols: Sequence[str],
    count_col: str = "nombre",
) -> DataFrame:
    """Return a DataFrame of anomaly counts by label, including zero counts.

    Args:
        metrics: Tuples of one string per label column, followed by a rule. Counts with the same labels are summed.
    """
    anomalies = count_anomalies(tables, (rule for *_, rule in metrics))
    totals: Counter[tuple[str, ...]] = Counter()
    for *labels, rule in metrics:
        totals[tuple(labels)] += anomalies[rule]
    schema = ", ".join(
        [*(f"{column} string" for column in label_cols), f"{count_col} bigint"]
    )
    return create_literal_df(
        _get_session(tables),
        ((*labels, total) for labels, total in totals.items()),
        schema,
    )


def _group_by_scope(rules: Iterable[tuple[str, Rule]]) -> dict[Scope, dict[str, str]]:
    by_scope = defaultdict(dict)
    for name, rule in rules:
        by_scope[rule.scope][name] = rule.anomalies
    return by_scope


def list_violations(tables: Tables, rules: Iterable[tuple[str, Rule]]) -> DataFrame:
    """Return the rows that violate the named rules, once per rule, with the rule name in ``broken_rule``.

    A group is listed with all its rows. A row that conflicts with another table is listed once with its
    number of ``conflicts``, so the output is bounded by the table's row count times the number of rules.
    """
    by_scope = _group_by_scope(rules)

    def list_rows(scope: Scope) -> DataFrame:
        return scope.offenders(tables, scope.findings(tables, by_scope[scope]))

    return union_by_name(
        run_concurrently_by_key(_get_session(tables), list_rows, by_scope).values(),
        fill_missing=True,
    )


def count_and_list_violations(
    tables: Tables, rules: Iterable[tuple[str, Rule]]
) -> tuple[DataFrame, DataFrame]:
    """Evaluate named rules once to produce both their counts and the ``list_violations`` output.

    Returns:
        Rows of ``broken_rule`` and ``conflicts``, which sum to each name's anomaly count; and the violating rows.
    """
    by_scope = _group_by_scope(rules)
    findings = run_concurrently_by_key(
        _get_session(tables),
        lambda scope: materialize(scope.findings(tables, by_scope[scope])),
        by_scope,
    )
    violations = union_by_name(
        (scope.offenders(tables, df) for scope, df in findings.items()),
        fill_missing=True,
    )
    return (
        union_by_name(df.select(BROKEN_RULE, CONFLICTS) for df in findings.values()),
        violations,
    )
