"""Incrementally maintain the dashboard's sales summary by month and product.

Each cart belongs to one month, so every measure, including the distinct cart count, is additive across carts. A
refresh subtracts the affected carts' old contributions and adds their new ones. The summary is committed atomically
with its source carts and lines, so a repeated or restarted refresh never double-counts.
"""

from pyspark.sql import DataFrame

from tillbook.functions.dates import month_of
from tillbook.functions.expressions import named
from tillbook.functions.money import cast_to_money_total
from tillbook.functions.predicates import any_of
from tillbook.model import LIGNE_PANIER, PANIER, Tables
from tillbook.operators.joins import broadcast_if_small, lookup
from tillbook.operators.reshape import union_by_name
from tillbook.plans.upsert import REJECTED, CartChanges
from tillbook.session import materialize, run_concurrently_by_key, scratch_scope
from tillbook.sources.store import TableStore

SUMMARY = "sales_summary"

_TABLES = (PANIER, LIGNE_PANIER)
_GROUP_KEYS = ["mois", "product_id"]
_MEASURES = {
    "nombre_paniers": "count(DISTINCT cart_id)",
    "quantite_vendue": "sum(amount)",
    "chiffre_affaires": "sum(products_price)",
}


def summarise_sales(model: Tables) -> DataFrame:
    """Aggregate cart count, units sold and revenue by month and product, excluding lines with no matching cart."""
    cart_months = model[PANIER].select("cart_id", *named(mois=month_of("date")))
    return (
        lookup(model[LIGNE_PANIER], cart_months, "cart_id", "inner")
        .groupBy(_GROUP_KEYS)
        .agg(*named(**_MEASURES))
    )


def current_summary(store: TableStore) -> DataFrame:
    """Read the stored summary, rebuilding it first if it is missing or another job has changed its source tables."""
    path = store.derived_location(SUMMARY, _TABLES)
    if path is None:
        summary = summarise_sales(store.read(*_TABLES)).select(
            "*", *named(action="'inserted'")
        )
        path = f"{store.replace({SUMMARY: summary})}/{SUMMARY}"
    return store.spark.read.parquet(path)


def _affected_sales(existing: Tables, superseded_ids: DataFrame) -> Tables:
    """Return the published carts that have at least one superseded line, along with all their lines."""
    affected_cart_ids = broadcast_if_small(
        materialize(superseded_ids.select("cart_id").distinct())
    )

    def filter_affected(table: str) -> DataFrame:
        return materialize(
            lookup(existing[table], affected_cart_ids, "cart_id", "left_semi")
        )

    return run_concurrently_by_key(
        affected_cart_ids.sparkSession, filter_affected, _TABLES
    )


def _compute_deltas(old: Tables, new: Tables) -> DataFrame:
    """Compute the change in each measure as ``delta_<measure>``, omitting unchanged groups."""
    retractions = summarise_sales(old).select(
        *_GROUP_KEYS, *named(**{name: f"-{name}" for name in _MEASURES})
    )
    delta_exprs = {f"delta_{name}": f"sum({name})" for name in _MEASURES}
    deltas = (
        union_by_name([summarise_sales(new), retractions])
        .groupBy(_GROUP_KEYS)
        .agg(*named(**delta_exprs))
    )
    return deltas.filter(any_of(f"{column} != 0" for column in delta_exprs))


def _apply_deltas(summary: DataFrame, deltas: DataFrame) -> DataFrame:
    measures = {name: f"nvl({name}, 0) + nvl(delta_{name}, 0)" for name in _MEASURES}
    measures["chiffre_affaires"] = cast_to_money_total(measures["chiffre_affaires"])
    action = """CASE
        WHEN nombre_paniers IS NULL THEN 'inserted'
        WHEN delta_nombre_paniers IS NULL THEN 'unchanged'
        ELSE 'updated'
    END"""
    updated = summary.join(deltas, _GROUP_KEYS, "full").select(
        *_GROUP_KEYS, *named(**measures, action=action)
    )
    return updated.filter("nombre_paniers > 0")


def refresh_summary(store: TableStore, raw_lines: DataFrame) -> DataFrame:
    """Upsert carts as ``merge_carts`` does, update the summary in the same release, and return the stored summary.

    Each group's ``action`` is ``inserted``, ``updated`` or ``unchanged``. Groups with no remaining lines are deleted.
    """
    summary = current_summary(store)
    existing = store.read(*_TABLES)
    with scratch_scope(store.spark):
        changes = CartChanges.of(raw_lines)
        superseded_ids = materialize(changes.displaced_from(existing[LIGNE_PANIER]))
        affected = _affected_sales(existing, superseded_ids)
        ids_to_delete = broadcast_if_small(superseded_ids)
        updated = _apply_deltas(
            summary,
            _compute_deltas(affected, changes.applied_to(affected, ids_to_delete)),
        )
        store.replace(
            {
                **changes.applied_to(existing, ids_to_delete),
                REJECTED: changes.set_aside,
                SUMMARY: updated,
            }
        )
    return current_summary(store)
