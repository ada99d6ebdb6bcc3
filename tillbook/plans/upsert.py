"""Upsert new feeds into the published tables without a full reload.

Each merge is committed as one release of the store, together with its rejected rows. Merges are atomic and
idempotent: an interrupted run changes nothing, and merging the same feed again changes no values.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, struct, when

from tillbook.functions.expressions import named
from tillbook.functions.money import money_sum
from tillbook.functions.predicates import any_null
from tillbook.model import (
    CLIENT,
    CLIENT_FEED,
    LIGNE_PANIER,
    LINE_FEED,
    LINE_NO,
    PANIER,
    TABLE_COLUMNS,
    Tables,
)
from tillbook.operators.conform import conform
from tillbook.operators.duplicates import count_rows_per_key, last_per_key
from tillbook.operators.joins import lookup
from tillbook.operators.reshape import union_by_name
from tillbook.preparation.normalize import cart_headers
from tillbook.quality.conditions import INCOMPLETE_LINE
from tillbook.quality.soundness import MISSING, NO_CART
from tillbook.session import materialize
from tillbook.sources.store import TableStore

REJECTED = "set_aside"

# These two keys determine whether a merge retains a published line.
_LINE_IDS = ["trsx_id", "cart_id"]


@dataclass(frozen=True)
class MergeResult:
    """The result of a merge.

    Attributes:
        merged: The merged table as stored, with each row's merge outcome in ``action``.
        set_aside_path: The path to the rejected feed rows, stored in raw form with the reason in ``motif``.
    """

    merged: DataFrame
    set_aside_path: str


def _split_valid_clients(raw_clients: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the feed into valid typed records, one per ID, and rejected raw records with their ``motif``."""
    key, *attributes = columns = TABLE_COLUMNS[CLIENT]
    records = conform(
        raw_clients.withColumn("given", struct("*")), CLIENT_FEED.schema, keep=["given"]
    )
    complete_records = records.select(columns).dropna().distinct()
    version_counts = materialize(
        count_rows_per_key(
            complete_records, [key], **{name: f"min({name})" for name in attributes}
        )
    )

    flagged_records = lookup(
        records, version_counts.filter("copies > 1").select(key, "copies"), key
    )
    reason = f"CASE WHEN {any_null(columns)} THEN 'unusable' WHEN copies > 1 THEN 'ambiguous' END"
    rejected = flagged_records.select("given.*", *named(motif=reason)).dropna(
        subset="motif"
    )
    return version_counts.filter("copies = 1").select(columns), rejected


def merge_clients(store: TableStore, raw_clients: DataFrame) -> MergeResult:
    """Upsert clients by ID. Existing clients are never deleted.

    Records with a null value after casting are rejected as ``unusable``. Complete records that conflict
    on the same ID are all rejected as ``ambiguous``, since there is no way to tell which is correct.
    """
    accepted, rejected = _split_valid_clients(raw_clients)
    existing = store.table(CLIENT)
    merged = union_by_name(
        [existing.join(accepted, "client_id", "left_anti"), accepted]
    )
    release = store.replace({CLIENT: merged, REJECTED: rejected})

    row_struct = f"struct({', '.join(existing.columns)})"
    action = f"CASE WHEN old IS NULL THEN 'inserted' WHEN old != {row_struct} THEN 'updated' ELSE 'unchanged' END"
    compared = store.table(CLIENT).join(
        existing.select("client_id", *named(old=row_struct)), "client_id", "left"
    )
    return MergeResult(
        compared.select(*existing.columns, *named(action=action)),
        f"{release}/{REJECTED}",
    )


def _split_valid_lines(raw_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the feed into valid typed lines, one per ID, and rejected raw lines with their ``motif``."""
    lines = conform(raw_lines, LINE_FEED.schema, keep=[LINE_NO])
    invalid_cart_ids = materialize(
        lines.filter(INCOMPLETE_LINE).select("cart_id").distinct()
    )
    valid_lines = lookup(
        lines, invalid_cart_ids, "cart_id", "left_anti", match_null=True
    )
    rejected = lookup(
        raw_lines, invalid_cart_ids, "cart_id", "left_semi", match_null=True
    )
    reason = when(isnull("cart_id"), NO_CART).otherwise(MISSING)
    return materialize(
        last_per_key(valid_lines, ["trsx_id"], LINE_NO)
    ), rejected.withColumn("motif", reason)


@dataclass(frozen=True)
class CartChanges:
    """A line feed's change set: the ``carts`` to upsert, their typed ``lines``, and rejected lines in ``set_aside``."""

    carts: DataFrame
    lines: DataFrame
    set_aside: DataFrame

    @classmethod
    def of(cls, raw_lines: DataFrame) -> "CartChanges":
        """Validate a feed using the ``merge_carts`` rules and materialize the accepted rows."""
        accepted, rejected = _split_valid_lines(raw_lines)
        return cls(
            materialize(cart_headers(accepted)),
            accepted.select(TABLE_COLUMNS[LIGNE_PANIER]),
            rejected,
        )

    def displaced_from(self, published_lines: DataFrame) -> DataFrame:
        """Return ``trsx_id`` and ``cart_id`` for published lines whose cart is replaced or whose ID is resent."""
        ids = lookup(
            published_lines.select(_LINE_IDS),
            self.carts.selectExpr("cart_id", "true AS replaced"),
            "cart_id",
        )
        ids = ids.join(
            self.lines.selectExpr("trsx_id", "true AS resent"), "trsx_id", "left"
        )
        return ids.filter("replaced OR resent").select(_LINE_IDS)

    def applied_to(
        self, existing: Tables, superseded_ids: DataFrame | None = None
    ) -> dict[str, DataFrame]:
        """Return PANIER and LIGNE_PANIER with these carts and lines upserted by ID.

        Args:
            superseded_ids: The materialized result of ``displaced_from``, if available, to avoid rematching the lines.
        """
        retained_carts = existing[PANIER].join(self.carts, "cart_id", "left_anti")
        if superseded_ids is None:
            retained_lines = lookup(
                existing[LIGNE_PANIER], self.carts, "cart_id", "left_anti"
            )
            retained_lines = retained_lines.join(self.lines, "trsx_id", "left_anti")
        else:
            retained_lines = lookup(
                existing[LIGNE_PANIER],
                superseded_ids,
                _LINE_IDS,
                "left_anti",
                match_null=True,
            )
        return {
            PANIER: union_by_name([retained_carts, self.carts]),
            LIGNE_PANIER: union_by_name([retained_lines, self.lines]),
        }


def _cart_overview(
    carts: DataFrame, lines: DataFrame, existing: DataFrame, incoming: DataFrame
) -> DataFrame:
    """Return each cart with its line count, line total and merge action (inserted, replaced or kept)."""
    tagged_dfs = [
        lines.selectExpr("cart_id", "products_price", "true AS is_line"),
        existing.selectExpr("cart_id", "true AS was_there"),
        incoming.selectExpr("cart_id", "true AS came_in"),
    ]
    agg_exprs = named(
        nombre_lignes="count(is_line)",
        total_lignes=money_sum("products_price"),
        action="CASE WHEN count(came_in) = 0 THEN 'kept' WHEN count(was_there) = 0 THEN 'inserted' ELSE 'replaced' END",
    )
    return carts.join(
        union_by_name(tagged_dfs, fill_missing=True).groupBy("cart_id").agg(*agg_exprs),
        "cart_id",
    )


def merge_carts(store: TableStore, raw_lines: DataFrame) -> MergeResult:
    """Upsert whole carts, committing PANIER and LIGNE_PANIER atomically.

    Rejects lines with no cart ID (``no_cart``) and carts with a null value on any line after casting (``missing``).
    Lines are deduplicated by ID, keeping the last, which also supersedes any published line with that ID.
    """
    changes = CartChanges.of(raw_lines)
    existing = store.read(PANIER, LIGNE_PANIER)
    release = store.replace(
        {**changes.applied_to(existing), REJECTED: changes.set_aside}
    )
    merged = store.read(PANIER, LIGNE_PANIER)
    overview = _cart_overview(
        merged[PANIER], merged[LIGNE_PANIER], existing[PANIER], changes.carts
    )
    return MergeResult(overview, f"{release}/{REJECTED}")
