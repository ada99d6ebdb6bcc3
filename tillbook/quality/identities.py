"""Entity resolution for clients: find related ids that key checks cannot detect."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lower, regexp_replace, trim

from tillbook.operators.components import connected_components
from tillbook.operators.duplicates import find_duplicate_rows


def find_duplicate_clients(clients: DataFrame) -> DataFrame:
    """Find client ids that share the same name, age and sex. Each group is identified by its minimum id.

    Names are compared after lowercasing and normalising whitespace. Matching is accent-sensitive.
    """
    name = lower(trim(regexp_replace("name", r"\s+", " "))).alias("nom_normalise")
    candidates = (
        clients.select("client_id", name, "age", "sexe")
        .dropna()
        .filter("nom_normalise != ''")
        .distinct()
    )
    duplicates = find_duplicate_rows(
        candidates, ["nom_normalise", "age", "sexe"], groupe_id="min(client_id)"
    )
    return duplicates.selectExpr(
        *candidates.columns, "groupe_id", "copies AS nombre_ids"
    )


def find_clients_linked_by_carts(lines: DataFrame) -> DataFrame:
    """Find client ids transitively linked by shared carts. Each connected component is identified by its minimum id."""
    components = connected_components(lines, "cart_id", "client_id")
    return find_duplicate_rows(components, ["component"]).toDF(
        "client_id", "groupe_id", "nombre_clients"
    )
