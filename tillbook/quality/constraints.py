"""Constraints on the stored tables, enforced as an additional safeguard after the quality gate.

Parquet does not enforce primary key, foreign key or check constraints, so all tables are validated before any write.
A null violates only ``not_null``.
"""

from collections.abc import Mapping

from tillbook.errors import ConstraintError
from tillbook.functions.predicates import any_null
from tillbook.model import (
    CLIENT,
    LIGNE_PANIER,
    PANIER,
    PRODUIT,
    TABLE_COLUMNS,
    TABLE_KEYS,
)
from tillbook.quality import conditions, rules
from tillbook.quality.suite import Check, QualityReport


def _table_specific_constraints() -> dict[str, dict[str, rules.Rule]]:
    has_currency = "currency_original IS NOT NULL"
    has_source = "product_source IS NOT NULL"
    mismatched = f"({conditions.BAD_SOURCE} OR {conditions.WRONG_CURRENCY_FOR_SOURCE})"
    return {
        CLIENT: {},
        PRODUIT: {
            "price_positive": rules.rows_where(PRODUIT, "product_price_original <= 0"),
            "currency_domain": rules.rows_where(
                PRODUIT, f"{has_currency} AND {conditions.BAD_CURRENCY}"
            ),
            "source_domain": rules.rows_where(
                PRODUIT, f"{has_source} AND {conditions.BAD_SOURCE}"
            ),
            "source_currency": rules.rows_where(
                PRODUIT, f"{has_currency} AND {has_source} AND {mismatched}"
            ),
        },
        PANIER: {
            "client_exists": rules.foreign_key(
                PANIER, "client_id", CLIENT, nullable=True
            )
        },
        LIGNE_PANIER: {
            "cart_exists": rules.foreign_key(
                LIGNE_PANIER, "cart_id", PANIER, nullable=True
            ),
            "product_exists": rules.foreign_key(
                LIGNE_PANIER, "product_id", PRODUIT, nullable=True
            ),
        },
    }


def build_constraint_checks(
    duplicate_sources: Mapping[str, str] | None = None,
) -> list[Check]:
    """Build a blocking check for each constraint, labelled with its name and categorised by its table.

    Args:
        duplicate_sources: Maps a table to a smaller one to scan for duplicate keys, which must contain all of them.
    """
    checks = []
    for table, specific in _table_specific_constraints().items():
        duplicate_source = (duplicate_sources or {}).get(table, table)
        common = {
            "not_null": rules.rows_where(table, any_null(TABLE_COLUMNS[table])),
            "primary_key": rules.per_key(
                duplicate_source, TABLE_KEYS[table], "count(*) - 1"
            ),
        }
        checks += (
            Check(name, table, f"Constraint {name} of {table}.", rule)
            for name, rule in (common | specific).items()
        )
    return checks


def enforce_constraints(report: QualityReport) -> None:
    """Raise ConstraintError listing the violated constraints, if the report contains any."""
    violations = [
        f"{check.categorie}.{check.controle} ({check.nombre_anomalies})"
        for check in report.blocking
    ]
    if violations:
        raise ConstraintError(f"Broken constraints: {', '.join(violations)}.")
