"""Exact decimal arithmetic, so that results do not depend on partitioning."""

from dataclasses import dataclass
from decimal import Decimal

from tillbook.functions.expressions import literal
from tillbook.functions.predicates import is_not_true
from tillbook.model import MONEY, MONEY_TOTAL

# A million times the range of MONEY, yet narrow enough for Spark to apply a rate without rounding.
_COMPARISON_TYPE = "DECIMAL(24, 2)"


@dataclass(frozen=True)
class Tolerance:
    """Allowed deviation from an expected amount: ``absolute + relative * |expected|``."""

    absolute: float | Decimal
    relative: float | Decimal

    def __post_init__(self) -> None:
        if self.absolute < 0 or not 0 <= self.relative < 1:
            raise ValueError("A tolerance needs absolute >= 0 and 0 <= relative < 1.")

    def margin(self, expected: str) -> str:
        """Return the maximum allowed deviation from the expected amount."""
        absolute, relative = (
            literal(Decimal(str(part))) for part in (self.absolute, self.relative)
        )
        return f"({absolute} + {relative} * abs({expected}))"

    def rejects(self, actual: str, expected: str) -> str:
        """Check whether the difference exceeds the tolerance. A null on either side is a mismatch."""
        expected = f"try_cast({expected} AS {_COMPARISON_TYPE})"
        return is_not_true(f"abs({actual} - {expected}) <= {self.margin(expected)}")


# Used by the publication quality gate: the absolute tolerance is negligible, so only the relative one matters.
STRICT_TOLERANCE = Tolerance(absolute=1e-8, relative=1e-5)
# Used when listing rows for manual review: a one-cent difference always passes.
LENIENT_TOLERANCE = Tolerance(absolute=0.01, relative=1e-5)


def cast_to_money_total(amount: str) -> str:
    """Cast an amount to ``MONEY_TOTAL``. Spark would otherwise widen the decimal precision with each sum."""
    return f"CAST({amount} AS {MONEY_TOTAL.simpleString()})"


def sum_or_zero(value: str, where: str | None = None) -> str:
    """Sum the values in a group, optionally filtered by ``where``, returning 0 instead of null if there are none."""
    return (
        f"coalesce(sum(if({where}, {value}, NULL)), 0)"
        if where
        else f"coalesce(sum({value}), 0)"
    )


def money_sum(value: str) -> str:
    """Sum the amounts in a group as ``MONEY_TOTAL``, returning 0 if there are none."""
    return cast_to_money_total(sum_or_zero(value))


def to_cents(amount: str) -> str:
    """Convert an amount to integer cents, truncating fractions of a cent."""
    return f"bigint(({amount}) * 100)"


def rounded_ratio(numerator: str, denominator: str) -> str:
    """Divide and round half away from zero to two decimals. Return null if the denominator is 0 or null.

    Uses integer division to avoid double rounding: Spark already rounds decimal quotients, and rounding
    again can be off by a cent.
    """
    dividend = cast_to_money_total(numerator)
    divisor = cast_to_money_total(denominator)
    hundredths = f"((abs({dividend}) * 200 + abs({divisor})) div (abs({divisor}) * 2))"
    sign = f"if(({dividend} < 0) = ({divisor} < 0), 1, -1)"
    return f"if({divisor} != 0, CAST({sign} * {hundredths} * 0.01 AS {MONEY.simpleString()}), NULL)"


def percent(part: str, total: str) -> str:
    """Return ``100 * part / total`` rounded to two decimals."""
    return rounded_ratio(f"({part}) * 100", total)
