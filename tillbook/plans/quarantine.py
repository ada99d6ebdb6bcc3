"""Publish a feed's valid carts and quarantine all other lines with a rejection reason."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when

from tillbook.errors import ReconciliationError
from tillbook.model import LINE_FEED, LINE_NO, FeedRows, TypedFeeds
from tillbook.operators.joins import lookup
from tillbook.operators.reshape import union_by_name
from tillbook.preparation.normalize import conform_feeds, split_lines
from tillbook.quality.soundness import (
    NO_CART,
    RESENT,
    find_invalid_carts,
    deduplicate_lines,
)
from tillbook.session import materialize, run_concurrently
from tillbook.sources.store import TableStore

QUARANTINE = "quarantine"


def _deduplicate_and_validate_lines(feeds: TypedFeeds) -> DataFrame:
    """Drop resent duplicates and materialize the typed lines with an ``accepted`` flag and a ``motif`` if rejected."""
    deduplicated = materialize(deduplicate_lines(feeds.lines))
    invalid_carts = materialize(
        find_invalid_carts(
            deduplicated, {"client_id": feeds.clients, "product_id": feeds.catalog}
        )
    )
    reason = when(isnull("cart_id"), NO_CART).otherwise(col("motif"))
    return materialize(
        lookup(deduplicated, invalid_carts, "cart_id").withColumns(
            {"motif": reason, "accepted": reason.isNull()}
        )
    )


def quarantine_carts(raw_feeds: FeedRows, store: TableStore) -> DataFrame:
    """Write valid carts to PANIER and LIGNE_PANIER, and quarantine the remaining lines in their raw form.

    Each cart is accepted or rejected as a whole, and no values are corrected.

    Returns:
        One row per input line with ``line_no``, ``cart_id``, ``accepted`` and, if rejected, the reason in ``motif``.

    Raises:
        ReconciliationError: Before publishing, if the accepted and quarantined counts do not sum to the input count.
    """
    raw_lines = raw_feeds[LINE_FEED]
    validated = _deduplicate_and_validate_lines(conform_feeds(raw_feeds))
    accepted = validated.filter("accepted")
    flagged_lines = raw_lines.join(
        validated.select(LINE_NO, "accepted", "motif"), LINE_NO, "left"
    ).fillna({"accepted": False})
    quarantined = materialize(
        flagged_lines.filter("NOT accepted").fillna({"motif": RESENT})
    )

    accepted_count, quarantined_count, total_count = run_concurrently(
        raw_lines.sparkSession, accepted.count, quarantined.count, raw_lines.count
    )
    if accepted_count + quarantined_count != total_count:
        raise ReconciliationError(
            f"{accepted_count} accepted and {quarantined_count} quarantined lines do not add up to {total_count}."
        )
    store.replace(split_lines(accepted) | {QUARANTINE: quarantined.drop("accepted")})
    return union_by_name(
        df.select(LINE_NO, "cart_id", "accepted", "motif")
        for df in (accepted, quarantined)
    )
