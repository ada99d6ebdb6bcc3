"""Predefined data quality summaries and listings. Each query takes a SparkSession and a data directory."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillbook.functions.money import LENIENT_TOLERANCE, Tolerance
from tillbook.model import CLIENT_FEED, LIGNE_PANIER, LINE_FEED, PANIER, PRODUIT
from tillbook.operators.duplicates import summarise_duplicates
from tillbook.preparation.normalize import normalize, split_lines
from tillbook.quality import audit, identities, listings
from tillbook.quality.arrivals import grade_arrival_days
from tillbook.quality.conditions import FIXED_WIDTH_IDS, GROWN_IDS
from tillbook.quality.edited_catalog import build_edited_catalog_checks
from tillbook.quality.suite import Check, run_suite
from tillbook.sources.data_folder import DataFolder


def _load_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataFolder(spark, data_dir).typed(LINE_FEED)


def _load_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataFolder(spark, data_dir).catalog()


def custom_rule_suite(
    spark: SparkSession, data_dir: str, checks: Sequence[Check] | None = None
) -> DataFrame:
    """Run custom checks on the manually edited products (PRODUIT) and published lines, and report the gate status."""
    data_folder = DataFolder(spark, data_dir)
    tables = {
        PRODUIT: data_folder.edited_products(),
        LIGNE_PANIER: data_folder.published(LIGNE_PANIER),
    }
    report = run_suite(
        tables, build_edited_catalog_checks() if checks is None else checks
    )
    results = report.to_frame(spark).select(
        "controle", "criticite", "nombre_anomalies", "statut"
    )
    return results.withColumn("statut_global", lit(report.status))


def daily_gate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the quality gate on each day's incoming lines as a separate batch."""
    return grade_arrival_days(_load_lines(spark, data_dir))


def feed_audit_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the feeds for invalid dates, out-of-range ages, incorrect signs and unknown client codes."""
    return audit.audit_values(DataFolder(spark, data_dir).raw_feeds())


def malformed_ids(
    spark: SparkSession,
    data_dir: str,
    strict: Mapping[str, str] = FIXED_WIDTH_IDS,
    relaxed: Mapping[str, str] = GROWN_IDS,
) -> DataFrame:
    """Report malformed ids under both the original fixed-width formats and the relaxed formats that allow longer ids."""
    return audit.audit_ids(DataFolder(spark, data_dir).raw_feeds(), strict, relaxed)


def duplicate_transaction_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every cart line that has an exact duplicate, so that resent data can be traced."""
    return listings.find_duplicate_lines(_load_lines(spark, data_dir))


def shared_product_key_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalog rows with a duplicate product id, within one feed or across both."""
    return listings.find_duplicate_product_ids(_load_catalog(spark, data_dir))


def orphan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cart lines that reference a client or product missing from the other feeds."""
    return listings.find_lines_with_unknown_ids(
        DataFolder(spark, data_dir).typed_feeds()
    )


def unknown_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct ids that would violate the model's foreign keys, with the row count for each."""
    return listings.find_foreign_key_violations(
        normalize(DataFolder(spark, data_dir).typed_feeds())
    )


def client_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the client feed's out-of-range ages, unknown codes and invalid opening dates as raw values."""
    return listings.find_invalid_client_values(
        DataFolder(spark, data_dir).raw(CLIENT_FEED)
    )


def catalog_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return manually edited products with an invalid currency, source, source-currency combination or price."""
    return listings.find_invalid_products(DataFolder(spark, data_dir).edited_products())


def inconsistent_cart_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all lines of carts with conflicting clients, dates or declared totals."""
    return listings.find_inconsistent_cart_lines(_load_lines(spark, data_dir))


def invalid_quantity_or_price_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cart lines whose quantity or unit price would block publication."""
    return listings.find_invalid_lines(_load_lines(spark, data_dir))


def line_total_gaps(
    spark: SparkSession, data_dir: str, tolerance: Tolerance = LENIENT_TOLERANCE
) -> DataFrame:
    """Return cart lines whose total differs from quantity times unit price."""
    return listings.find_line_total_mismatches(_load_lines(spark, data_dir), tolerance)


def cart_total_gaps(
    spark: SparkSession, data_dir: str, tolerance: Tolerance = LENIENT_TOLERANCE
) -> DataFrame:
    """Return carts whose declared total differs from the sum of their lines."""
    return listings.find_cart_total_mismatches(_load_lines(spark, data_dir), tolerance)


def blocking_cart_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the carts that fail the quality gate's reconciliation of header and line totals, at the same tolerance."""
    tables = split_lines(_load_lines(spark, data_dir))
    return listings.find_header_total_mismatches(tables[PANIER], tables[LIGNE_PANIER])


def catalog_price_gap_lines(
    spark: SparkSession, data_dir: str, tolerance: Tolerance = LENIENT_TOLERANCE
) -> DataFrame:
    """Return lines whose price differs from the catalog price, including lines with unknown products."""
    return listings.find_catalog_price_mismatches(
        _load_lines(spark, data_dir), _load_catalog(spark, data_dir), tolerance
    )


def internal_price_gaps_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the quality report's price mismatch warning by internal product."""
    return listings.summarize_price_mismatches_by_product(
        _load_lines(spark, data_dir), _load_catalog(spark, data_dir)
    )


def sales_before_price_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales that predate a catalog price for their product and so cannot be validated against it."""
    return listings.find_lines_before_price_date(
        _load_lines(spark, data_dir), _load_catalog(spark, data_dir)
    )


def repeated_cart_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines whose product repeats within a cart. See ``repeated_cart_product_counts`` for the counts."""
    return listings.find_repeated_product_lines(
        DataFolder(spark, data_dir).raw(LINE_FEED)
    )


def repeated_cart_product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate (cart, product) pairs, their lines, and the lines beyond the first of each pair."""
    return summarise_duplicates(
        DataFolder(spark, data_dir).raw(LINE_FEED), ["cart_id", "product_id"]
    )


def unit_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines priced more than ten times above or below their product's median price."""
    return listings.find_price_outliers(_load_lines(spark, data_dir))


def duplicate_client_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return potential duplicate clients: different ids that may belong to the same person."""
    return identities.find_duplicate_clients(
        DataFolder(spark, data_dir).typed(CLIENT_FEED)
    )


def linked_client_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of client ids connected through shared carts."""
    return identities.find_clients_linked_by_carts(
        DataFolder(spark, data_dir).raw(LINE_FEED)
    )
