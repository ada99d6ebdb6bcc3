"""Parse custom checks from JSON, so that a rule can be added without writing Python.

The document is a list of checks. ``category``, ``comment`` and ``severity`` are optional. ``rule`` holds a
``kind``, which names a function in ``tillbook.quality.rules``, and that function's arguments::

    [{"label": "No bulk lines", "severity": "Avertissement",
      "rule": {"kind": "within_range", "table": "LIGNE_PANIER", "column": "amount", "low": 1, "high": 500}}]
"""

import json
from decimal import Decimal

from tillbook.errors import InvalidCheckError
from tillbook.functions.money import Tolerance
from tillbook.quality import rules
from tillbook.quality.suite import BLOCKING, INFORMATIVE, WARNING, Check

RULE_KINDS = {
    "rows_where": rules.rows_where,
    "missing_cells": rules.missing_cells,
    "allowed_values": rules.allowed_values,
    "within_range": rules.within_range,
    "follows_pattern": rules.follows_pattern,
    "surplus_copies": rules.surplus_copies,
    "all_copies": rules.all_copies,
    "repeated_groups": rules.repeated_groups,
    "primary_key": rules.primary_key,
    "per_key": rules.per_key,
    "single_value": rules.single_value,
    "foreign_key": rules.foreign_key,
    "unknown_values": rules.unknown_values,
    "close_to": rules.close_to,
    "not_before": rules.not_before,
}
_SEVERITIES = (BLOCKING, WARNING, INFORMATIVE)


def build_rule(kind: str, **kwargs) -> rules.Rule:
    """Build a rule from the ``rule`` field of a check definition."""
    if kind not in RULE_KINDS:
        raise ValueError(f"the kind {kind!r} is none of {', '.join(RULE_KINDS)}")
    if "tolerance" in kwargs:
        kwargs["tolerance"] = Tolerance(**kwargs["tolerance"])
    return RULE_KINDS[kind](**kwargs)


def _check(
    label: str,
    rule: dict,
    category: str = "",
    comment: str = "",
    severity: str = BLOCKING,
) -> Check:
    # A misspelt severity would be treated as informational, silently letting failures pass the quality gate.
    if severity not in _SEVERITIES:
        raise ValueError(
            f"the severity {severity!r} is none of {', '.join(_SEVERITIES)}"
        )
    return Check(label, category, comment, build_rule(**rule), severity)


def parse_checks(document: str) -> list[Check]:
    """Parse the checks in a JSON document, preserving their order.

    Raises:
        InvalidCheckError: Identifies the first check with an unknown kind or severity, or invalid fields.
    """
    checks = []
    for check_no, fields in enumerate(json.loads(document, parse_float=Decimal), 1):
        try:
            checks.append(_check(**fields))
        except (TypeError, ValueError) as error:
            raise InvalidCheckError(f"Check {check_no} is invalid: {error}.") from error
    return checks
