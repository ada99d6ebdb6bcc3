"""Cart line quality by arrival time, reported daily and cumulatively."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import to_date

from tillbook.functions.expressions import literal, named
from tillbook.functions.predicates import count_true, is_not_true
from tillbook.model import RECEIVED_AT
from tillbook.operators.duplicates import count_rows_per_key
from tillbook.operators.reshape import explode_records
from tillbook.quality import conditions
from tillbook.quality.standard import standard_checks
from tillbook.quality.suite import CONFORMING, FAILURE, SUCCESS, Check

# The standard checks on quantity, unit price and line total. These are row-level checks, so their
# counts are additive over time.
LINE_CHECKS = (18, 19, 20)


def grade_arrival_days(lines: DataFrame) -> DataFrame:
    """Evaluate each day's arrivals as a separate batch and report whether it would pass the quality gate.

    Checks on line ids, quantities, prices and line totals are blocking; a sale/arrival date mismatch is a warning.
    """
    flags_by_id = count_rows_per_key(
        lines.withColumn("jour", to_date(RECEIVED_AT)),
        ["jour", "trsx_id"],
        bad_key="trsx_id IS NULL OR count(*) > 1",
        bad_amount=f"bool_or({conditions.BAD_AMOUNT})",
        bad_price=f"bool_or({conditions.BAD_PRICE})",
        bad_total=f"bool_or({conditions.bad_line_total()})",
        untimely=f"bool_or({is_not_true('date = jour')})",
    )
    blocking_flags = ["bad_key", "bad_amount", "bad_price", "bad_total"]
    warning_flags = ["untimely"]
    failures, warnings = (
        count_true(f"bool_or({flag})" for flag in flags)
        for flags in (blocking_flags, warning_flags)
    )
    aggs = named(
        nombre_lignes="sum(copies)",
        controles_conformes=f"{len(blocking_flags + warning_flags)} - {failures} - {warnings}",
        controles_anomalie=failures,
        controles_avertissement=warnings,
        statut=f"if({failures} > 0, {literal(FAILURE)}, {literal(SUCCESS)})",
    )
    return flags_by_id.groupBy("jour").agg(*aggs)


def _month_end_row(check_no: int, check: Check) -> dict[str, str]:
    return {
        "check_no": literal(check_no),
        "date_execution": "timestamp(add_months(month, 1))",
        "controle": literal(check.label),
        "categorie": literal(check.category),
        "nombre_anomalies": f"so_far_{check_no}",
        "statut": f"if(so_far_{check_no} = 0, {literal(CONFORMING)}, {literal(check.status_if_broken)})",
        "criticite": literal(check.severity),
        "commentaire": literal(check.comment),
    }


def month_end_reports(lines: DataFrame) -> DataFrame:
    """Report cumulative line check results as of the end of each arrival month.

    All reports share one scan: anomalies are counted per month, then a window computes the running totals.
    """
    checks = {
        check_no: check
        for check_no, check in enumerate(standard_checks(), 1)
        if check_no in LINE_CHECKS
    }
    monthly_counts = {
        f"new_{check_no}": f"count_if({check.rule.anomalies})"
        for check_no, check in checks.items()
    }
    running_totals = {
        f"so_far_{check_no}": f"sum(new_{check_no}) OVER (ORDER BY month)"
        for check_no in checks
    }
    return (
        lines.groupBy(*named(month=f"trunc(to_date({RECEIVED_AT}), 'month')"))
        .agg(*named(**monthly_counts))
        .select("month", *named(**running_totals))
        .select(
            explode_records(
                _month_end_row(check_no, check) for check_no, check in checks.items()
            )
        )
    )
