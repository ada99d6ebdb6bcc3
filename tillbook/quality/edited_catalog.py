"""Check suite for a manually edited product table. Also serves as an example of a custom suite."""

from tillbook.model import LIGNE_PANIER, PRODUIT, TABLE_COLUMNS
from tillbook.quality import conditions, rules
from tillbook.quality.suite import INFORMATIVE, WARNING, Check


def build_edited_catalog_checks(price_ceiling: int = 100_000) -> list[Check]:
    """Build the checks for an edited PRODUIT table, including referential integrity with the published LIGNE_PANIER."""
    return [
        Check(
            "missing_cells",
            "Complétude",
            "Every cell is filled.",
            rules.missing_cells(PRODUIT, TABLE_COLUMNS[PRODUIT]),
        ),
        Check(
            "primary_key",
            "Clé primaire",
            "Each product has its own id.",
            rules.primary_key(PRODUIT, "product_id"),
        ),
        Check(
            "sold_product_exists",
            "Intégrité référentielle",
            "No product that was sold has been removed.",
            rules.foreign_key(LIGNE_PANIER, "product_id", PRODUIT),
        ),
        Check(
            "positive_price",
            "Validité métier",
            "Each product has a price above zero.",
            rules.rows_where(PRODUIT, conditions.BAD_CATALOG_PRICE),
        ),
        Check(
            "one_price_per_product",
            "Cohérence tarifaire",
            "Rows of one product agree on its price.",
            rules.single_value(PRODUIT, "product_id", "product_price_original"),
            WARNING,
        ),
        Check(
            "price_ceiling",
            "Cohérence tarifaire",
            f"A price above {price_ceiling} is probably a typing error.",
            rules.rows_where(PRODUIT, f"product_price_original > {price_ceiling}"),
            WARNING,
        ),
        Check(
            "repeated_names",
            "Information",
            "Different products may share a name.",
            rules.per_key(PRODUIT, "product_name", rules.DUPLICATE_ROW_COUNT),
            INFORMATIVE,
        ),
    ]
