"""The 29 standard checks that determine whether a batch is published.

Labels, categories and comments must stay unchanged, because report consumers filter on them.
"""

from pyspark.sql import DataFrame

from tillbook.functions.money import STRICT_TOLERANCE
from tillbook.model import (
    CLIENT,
    LIGNE_PANIER,
    PANIER,
    PRODUIT,
    TABLE_COLUMNS,
    TABLE_KEYS,
    TRANSACTIONS,
    TypedFeeds,
)
from tillbook.operators.duplicates import rows_with_null_or_duplicate_key
from tillbook.preparation.normalize import (
    COMPARABLE_WITH_SALES,
    cart_headers,
    normalize,
)
from tillbook.quality import conditions, rules
from tillbook.quality.suite import INFORMATIVE, WARNING, Check
from tillbook.session import materialize, run_concurrently_by_key

# Products whose catalog price is in the same currency as sales.
COMPARABLE_PRODUCTS = "COMPARABLE_PRODUCTS"
# Lines with a null or duplicate id. Only these can be duplicate rows or violate the primary key.
SUSPECT_LINES = "DOUBTFUL_LINES"
# For each model table, the name of the table holding its rows with a null or duplicate key.
SUSPECT_ROW_TABLES = {
    CLIENT: "DOUBTFUL_CLIENTS",
    PRODUIT: "DOUBTFUL_PRODUCTS",
    PANIER: "DOUBTFUL_CARTS",
    LIGNE_PANIER: SUSPECT_LINES,
}


def build_check_tables(feeds: TypedFeeds) -> dict[str, DataFrame]:
    """Build the model tables and feed views used by the standard checks from staged feeds.

    The aggregation that builds cart headers also computes cart totals and inconsistency flags, so PANIER has those
    columns in addition to the model's. LIGNE_PANIER includes each line's date, so that all three checks against the
    catalog share one pass by product. The cart id and repeated product checks shuffle only id columns.
    """
    carts = cart_headers(
        feeds.lines,
        computed_total=conditions.COMPUTED_CART_TOTAL,
        **conditions.CART_INCONSISTENCIES,
    )
    model = normalize(feeds) | {PANIER: materialize(carts)}
    suspect_rows = run_concurrently_by_key(
        carts.sparkSession,
        lambda name: rows_with_null_or_duplicate_key(model[name], TABLE_KEYS[name]),
        model,
    )
    return model | {
        LIGNE_PANIER: feeds.lines.select(*TABLE_COLUMNS[LIGNE_PANIER], "date"),
        TRANSACTIONS: feeds.lines,
        **{SUSPECT_ROW_TABLES[table]: df for table, df in suspect_rows.items()},
        COMPARABLE_PRODUCTS: model[PRODUIT].filter(COMPARABLE_WITH_SALES),
    }


def _table_checks() -> list[Check]:
    completeness_checks = [
        Check(
            f"Valeurs manquantes dans {table}",
            "Complétude",
            "Les colonnes obligatoires doivent être renseignées.",
            rules.missing_cells(table, columns),
        )
        for table, columns in TABLE_COLUMNS.items()
    ]
    uniqueness_checks = [
        Check(
            f"Doublons complets dans {table}",
            "Unicité",
            "Une ligne complète ne doit pas être répétée.",
            rules.surplus_copies(SUSPECT_ROW_TABLES[table], columns),
        )
        for table, columns in TABLE_COLUMNS.items()
    ]
    primary_key_checks = [
        Check(
            f"Unicité de {key}",
            "Clé primaire",
            f"{key} doit être unique et renseigné.",
            rules.primary_key(SUSPECT_ROW_TABLES[table], key),
        )
        for table, key in TABLE_KEYS.items()
    ]
    foreign_key_checks = [
        Check(
            f"{child} vers {parent}",
            "Intégrité référentielle",
            comment,
            rules.foreign_key(child, TABLE_KEYS[parent], parent),
        )
        for child, parent, comment in (
            (PANIER, CLIENT, "Chaque panier doit référencer un client existant."),
            (LIGNE_PANIER, PANIER, "Chaque ligne doit référencer un panier existant."),
            (
                LIGNE_PANIER,
                PRODUIT,
                "Chaque ligne doit référencer un produit existant.",
            ),
        )
    ]
    return (
        completeness_checks
        + uniqueness_checks
        + primary_key_checks
        + foreign_key_checks
    )


def _sales_checks() -> list[Check]:
    # Lines with a null cart id skip the consistency checks, but have no cart to reconcile with, so together they count as one anomaly.
    total_mismatch = (
        f"cart_id IS NULL OR {STRICT_TOLERANCE.rejects('cart_price', 'computed_total')}"
    )
    return [
        Check(
            "Un seul client par panier",
            "Cohérence métier",
            "Un panier ne peut appartenir qu'à un seul client.",
            rules.rows_where(PANIER, "cart_id IS NOT NULL AND several_clients"),
        ),
        Check(
            "Une seule date par panier",
            "Cohérence métier",
            "Un panier ne peut avoir qu'une seule date.",
            rules.rows_where(PANIER, "cart_id IS NOT NULL AND several_dates"),
        ),
        Check(
            "Quantités strictement positives",
            "Validité métier",
            "La quantité doit être strictement positive.",
            rules.rows_where(LIGNE_PANIER, conditions.BAD_AMOUNT),
        ),
        Check(
            "Prix unitaires valides",
            "Validité métier",
            "Le prix doit être positif ou nul.",
            rules.rows_where(LIGNE_PANIER, conditions.BAD_PRICE),
        ),
        Check(
            "Calcul de products_price",
            "Exactitude",
            "products_price doit être égal à amount multiplié par price.",
            rules.rows_where(LIGNE_PANIER, conditions.bad_line_total()),
        ),
        Check(
            "Un seul cart_price par panier",
            "Cohérence métier",
            "Un panier ne doit posséder qu'un seul total déclaré.",
            rules.rows_where(PANIER, "cart_id IS NOT NULL AND several_totals"),
        ),
        Check(
            "Calcul du total du panier",
            "Exactitude",
            "cart_price doit correspondre à la somme des products_price.",
            rules.rows_where(PANIER, total_mismatch),
        ),
    ]


def _catalog_checks() -> list[Check]:
    return [
        Check(
            "Validité des devises produit",
            "Homogénéisation",
            "Les devises autorisées sont EUR et USD.",
            rules.rows_where(PRODUIT, conditions.BAD_CURRENCY),
        ),
        Check(
            "Validité des sources produit",
            "Homogénéisation",
            "Les sources autorisées sont INTERNE et EXTERNE.",
            rules.rows_where(PRODUIT, conditions.BAD_SOURCE),
        ),
        Check(
            "Cohérence source-devise",
            "Homogénéisation",
            "Les produits internes doivent être en EUR et les produits externes en USD.",
            rules.rows_where(PRODUIT, conditions.WRONG_CURRENCY_FOR_SOURCE),
        ),
        Check(
            "Validité des prix catalogue",
            "Validité métier",
            "Le prix d'origine d'un produit doit être renseigné et strictement positif.",
            rules.rows_where(PRODUIT, conditions.BAD_CATALOG_PRICE),
        ),
    ]


def _advisory_checks() -> list[Check]:
    key_columns = ["cart_id", "product_id"]
    return [
        Check(
            "Écart entre prix transactionnel et catalogue interne EUR",
            "Cohérence tarifaire",
            "Le contrôle porte uniquement sur les produits internes dont le prix catalogue est en EUR. "
            "Les produits externes en USD sont exclus, car aucun taux de conversion n'est fourni. "
            "Un écart peut correspondre à une remise ou à un prix historique.",
            rules.close_to(
                LIGNE_PANIER,
                "price",
                COMPARABLE_PRODUCTS,
                "product_price_original",
                "product_id",
                STRICT_TOLERANCE,
            ),
            WARNING,
        ),
        Check(
            "Transaction antérieure à price_date",
            "Cohérence temporelle",
            "Le catalogue ne contenant pas d'historique tarifaire, le prix transactionnel est conservé.",
            rules.not_before(LIGNE_PANIER, "date", PRODUIT, "price_date", "product_id"),
            WARNING,
        ),
        Check(
            "Répétition du couple cart_id-product_id",
            "Information",
            "%d couples répétés et %d lignes concernées. "
            "Les trsx_id sont distincts : ces lignes ne sont pas considérées comme des doublons.",
            None,
            INFORMATIVE,
            figures=(
                rules.repeated_groups(TRANSACTIONS, key_columns),
                rules.all_copies(TRANSACTIONS, key_columns),
            ),
        ),
    ]


def standard_checks() -> list[Check]:
    """Return the suite in report order: 26 blocking checks, two warnings and one informational check."""
    return _table_checks() + _sales_checks() + _catalog_checks() + _advisory_checks()
