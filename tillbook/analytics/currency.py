"""Convert sales lines to euros using the exchange rate in effect on the cart date.

Line totals are assumed to be in the product's currency. All other analyses sum amounts without conversion.
"""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, expr, greatest, lead, least, lit
from pyspark.sql.types import DecimalType

from tillbook.errors import InvalidRatesError
from tillbook.functions.dates import month_of
from tillbook.functions.expressions import literal, named
from tillbook.functions.money import cast_to_money_total, money_sum
from tillbook.functions.predicates import is_not_true, has_multiple_values
from tillbook.model import (
    DATE,
    HOME_CURRENCY,
    LIGNE_PANIER,
    PANIER,
    PRODUIT,
    TEXT,
    Tables,
    schema_of,
)
from tillbook.operators.joins import broadcast_if_small, lookup
from tillbook.session import materialize, scratch_scope
from tillbook.sources.releases import ReleaseStore

# Rates are in euros per currency unit, using the widest decimal that Spark multiplies by money without rounding.
RATE_SCHEMA = schema_of(currency=TEXT, valid_from=DATE, rate=DecimalType(19, 12))

# USD to EUR exchange rates for 2025 sales.
DOLLAR_RATES = (
    ("USD", date(2025, 1, 6), Decimal("0.9625")),
    ("USD", date(2025, 3, 17), Decimal("0.9240")),
    ("USD", date(2025, 6, 11), Decimal("0.8815")),
    ("USD", date(2025, 9, 22), Decimal("0.8560")),
)


def _validate_rates(rates: DataFrame) -> DataFrame:
    """Validate the rates and deduplicate them to one row per currency and date."""
    typed_rates = rates.select(
        *(
            col(field.name).try_cast(field.dataType).alias(field.name)
            for field in RATE_SCHEMA
        )
    )
    error_expr = f"""CASE
        WHEN currency IS NULL OR valid_from IS NULL THEN 'a currency or a date is missing'
        WHEN bool_or({is_not_true("rate > 0")}) THEN 'a rate is not a positive number'
        WHEN {has_multiple_values("rate")} THEN 'there are different rates'
    END"""
    checked_rates = typed_rates.groupBy("currency", "valid_from").agg(
        *named(fault=error_expr, rate="min(rate)")
    )
    invalid_row = (
        checked_rates.dropna(subset="fault").orderBy("currency", "valid_from").first()
    )
    if invalid_row:
        raise InvalidRatesError(
            f"For {invalid_row.currency} on {invalid_row.valid_from}, {invalid_row.fault}."
        )
    return checked_rates.drop("fault")


def _forward_fill_rates(rates: DataFrame, carts: DataFrame) -> DataFrame:
    """Forward-fill each currency's rate to every day of the sales period, so the rate lookup is an equi-join."""
    min_date, max_date = (
        lit(day).cast(DATE) for day in carts.agg(F.min("date"), F.max("date")).first()
    )
    next_valid_from = lead("valid_from").over(
        Window.partitionBy("currency").orderBy("valid_from")
    )
    intervals = rates.withColumns(
        {
            "start": greatest("valid_from", min_date),
            "end": least(date_sub(next_valid_from, 1), max_date),
        }
    )
    daily_columns = named(
        currency_original="currency", date="explode(sequence(start, end))", taux="rate"
    )
    return intervals.filter(col("start") <= col("end")).select(*daily_columns)


def convert_lines_to_euros(tables: Tables, rates: DataFrame) -> DataFrame:
    """Return lines with a known cart and product, with their total, currency, rate (``taux``) and ``montant_eur``.

    Each line uses its currency's latest rate on or before the cart date. If there is none, the rate and euro amount
    are null. The EUR rate is always 1. Euro amounts are rounded to cents per line, half away from zero.

    Args:
        rates: ``currency``, ``valid_from`` and ``rate`` (12 decimal places). Duplicate rows are ignored.

    Raises:
        InvalidRatesError: If a currency has conflicting rates on one date, or a rate is incomplete or not positive.
    """
    daily_rates = broadcast_if_small(
        materialize(_forward_fill_rates(_validate_rates(rates), tables[PANIER]))
    )
    lines = tables[LIGNE_PANIER].select(
        "trsx_id", "cart_id", "product_id", "products_price"
    )
    lines = lookup(lines, tables[PANIER].select("cart_id", "date"), "cart_id", "inner")
    lines = lookup(
        lines,
        tables[PRODUIT].select("product_id", "currency_original"),
        "product_id",
        "inner",
    )
    rate = expr(f"if(currency_original = {literal(HOME_CURRENCY)}, 1.0, taux)")
    lines_with_rates = lookup(
        lines, daily_rates, ["currency_original", "date"]
    ).withColumn("taux", rate)
    return lines_with_rates.select(
        "*", *named(montant_eur=cast_to_money_total("products_price * taux"))
    )


def aggregate_monthly_euro_revenue(converted_lines: DataFrame) -> DataFrame:
    """Aggregate the output of ``convert_lines_to_euros`` by month and currency.

    Reports revenue in the original currency, the portion with no exchange rate, and the remainder in euros.
    """
    measures = named(
        nombre_lignes="count(*)",
        lignes_sans_taux="count_if(taux IS NULL)",
        chiffre_affaires=money_sum("products_price"),
        montant_sans_taux=money_sum("if(taux IS NULL, products_price, NULL)"),
        chiffre_affaires_eur=money_sum("montant_eur"),
    )
    return converted_lines.groupBy(
        *named(mois=month_of("date")), "currency_original"
    ).agg(*measures)


def restate_in_euros(
    tables: Tables, rates: DataFrame, output_store: ReleaseStore
) -> DataFrame:
    """Write the converted ``lines`` and their ``without_rate`` subset as one release, and return monthly revenue."""
    with scratch_scope(output_store.spark), output_store.draft() as release_dir:
        converted_lines = output_store.write(
            convert_lines_to_euros(tables, rates), f"{release_dir}/lines"
        )
        output_store.write(
            converted_lines.filter("taux IS NULL"), f"{release_dir}/without_rate"
        )
    return aggregate_monthly_euro_revenue(converted_lines)
