"""Validate a feed at cart level, so that a few invalid carts do not block the rest."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tillbook.functions.expressions import named
from tillbook.functions.money import STRICT_TOLERANCE
from tillbook.functions.predicates import any_of
from tillbook.model import LINE_FEED, LINE_NO
from tillbook.operators.duplicates import find_duplicate_rows
from tillbook.operators.joins import anti_join
from tillbook.operators.reshape import union_by_name
from tillbook.quality import conditions

RESENT = "resent"
NO_CART = "no_cart"
MISSING = "missing"
# Rejection reasons in priority order. A cart with several violations is assigned the first that applies.
CART_REJECTION_REASONS = (
    MISSING,
    "repeated_key",
    "unknown_reference",
    "bad_value",
    "inconsistent",
    "bad_total",
)


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate typed lines on all feed columns, keeping the first occurrence."""
    return lines.groupBy(LINE_FEED.columns).agg(F.min(LINE_NO).alias(LINE_NO))


def _find_intra_cart_violations(lines: DataFrame) -> DataFrame:
    total_mismatch = STRICT_TOLERANCE.rejects(
        "min(cart_price)", conditions.COMPUTED_CART_TOTAL
    )
    predicates = {
        MISSING: f"bool_or({conditions.INCOMPLETE_LINE})",
        "bad_value": f"bool_or({conditions.BAD_AMOUNT} OR {conditions.BAD_PRICE})",
        "inconsistent": any_of(conditions.CART_INCONSISTENCIES.values()),
        "bad_total": f"bool_or({conditions.bad_line_total()}) OR {total_mismatch}",
    }
    when_clauses = " ".join(
        f"WHEN {predicate} THEN {CART_REJECTION_REASONS.index(reason)}"
        for reason, predicate in predicates.items()
    )
    return (
        lines.groupBy("cart_id").agg(*named(fault=f"CASE {when_clauses} END")).dropna()
    )


def find_invalid_carts(lines: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``cart_id`` and rejection reason (``motif``) of every cart that violates a rule.

    Args:
        lines: Deduplicated typed lines. Lines with a null cart id are ignored.
        parents: Mapping from each foreign key column to check to the table it references.
    """
    lines = lines.dropna(subset="cart_id")
    key_violations = [
        (
            "repeated_key",
            find_duplicate_rows(lines.select("cart_id", "trsx_id"), ["trsx_id"]),
        ),
        *(
            ("unknown_reference", anti_join(lines, parent, key))
            for key, parent in parents.items()
        ),
    ]
    violations = [
        _find_intra_cart_violations(lines),
        *(
            df.selectExpr("cart_id", f"{CART_REJECTION_REASONS.index(reason)} AS fault")
            for reason, df in key_violations
        ),
    ]
    return (
        union_by_name(violations)
        .groupBy("cart_id")
        .agg(lit(list(CART_REJECTION_REASONS))[F.min("fault")].alias("motif"))
    )
