"""Views across the four tables: the denormalized sales fact table and unreferenced dimension rows."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tillbook.filesystem import list_names, require_only_expected_files
from tillbook.functions.dates import month_of
from tillbook.model import (
    CLIENT,
    DATE,
    INTEGER,
    LIGNE_PANIER,
    MONEY,
    PANIER,
    PRODUIT,
    TABLE_KEYS,
    TEXT,
    Tables,
    schema_of,
)
from tillbook.operators.joins import lookup
from tillbook.operators.reshape import union_with_label

_MONTH_PARTITION_PATTERN = re.compile(r"mois=(\d{4}-\d\d|__HIVE_DEFAULT_PARTITION__)")
_PART_FILE_PATTERN = re.compile(r"part-\d+-.*\.parquet")

FACT_SCHEMA = schema_of(
    trsx_id=TEXT,
    mois=TEXT,
    date=DATE,
    cart_id=TEXT,
    client_id=TEXT,
    status=TEXT,
    sexe=TEXT,
    age=INTEGER,
    product_id=TEXT,
    product_name=TEXT,
    product_source=TEXT,
    currency_original=TEXT,
    amount=INTEGER,
    price=MONEY,
    products_price=MONEY,
)


def build_sales_facts(tables: Tables) -> DataFrame:
    """Join each line to its cart, client and product. The cart total is omitted to prevent double counting."""
    carts = lookup(
        tables[PANIER].withColumn("mois", expr(month_of("date"))),
        tables[CLIENT],
        "client_id",
        "inner",
    )
    lines = lookup(tables[LIGNE_PANIER], carts, "cart_id", "inner")
    return lookup(lines, tables[PRODUIT], "product_id", "inner").select(
        FACT_SCHEMA.fieldNames()
    )


def write_sales_facts(tables: Tables, path: str, months: Sequence[str] = ()) -> None:
    """Write the fact table partitioned by month, overwriting the given ``months`` or, by default, the whole table.

    An overwritten partition that no longer has any sales is left empty.

    Raises:
        ForeignFilesError: If ``path`` contains files that do not belong to the table. Raised before any write.
        ValueError: If a month is not in ``yyyy-MM`` format.
    """
    facts = build_sales_facts(tables)
    spark = facts.sparkSession
    partition_names = [f"mois={month}" for month in months]
    if not all(map(_MONTH_PARTITION_PATTERN.fullmatch, partition_names)):
        raise ValueError(f"Months are spelt yyyy-MM, unlike some of {list(months)}.")
    require_only_expected_files(spark, path, _MONTH_PARTITION_PATTERN)
    partition_dirs = [
        f"{path}/{name}"
        for name in partition_names
        or filter(_MONTH_PARTITION_PATTERN.fullmatch, list_names(spark, path))
    ]
    for partition_dir in partition_dirs:
        require_only_expected_files(spark, partition_dir, _PART_FILE_PATTERN)
    old_files = {
        partition_dir: list_names(spark, partition_dir)
        for partition_dir in partition_dirs
    }

    facts_to_write = facts.filter(col("mois").isin(*months)) if months else facts
    facts_to_write.write.partitionBy("mois").option(
        "partitionOverwriteMode", "dynamic"
    ).mode("overwrite").parquet(path)
    # Dynamic overwrite only replaces partitions that receive rows, and always uses new file names.
    # A partition whose file names are unchanged is therefore stale and must be emptied.
    for partition_dir, file_names in old_files.items():
        if file_names and file_names == list_names(spark, partition_dir):
            facts.drop("mois").limit(0).write.mode("overwrite").parquet(partition_dir)


def read_sales_facts(spark: SparkSession, path: str) -> DataFrame:
    """Read the sales fact table. Filtering on ``mois`` enables partition pruning."""
    return spark.read.schema(FACT_SCHEMA).parquet(path).select(FACT_SCHEMA.fieldNames())


def find_unreferenced_rows(tables: Tables) -> DataFrame:
    """Return clients with no carts and products with no lines, with their name and opening or price date."""

    def find_unreferenced(
        parent: str, child: str, name_col: str, date_col: str
    ) -> DataFrame:
        join_key = TABLE_KEYS[parent]
        unreferenced = tables[parent].join(
            tables[child].select(join_key).distinct(), join_key, "left_anti"
        )
        return unreferenced.select(join_key, name_col, date_col).toDF(
            "identifiant", "libelle", "depuis"
        )

    unreferenced_by_table = {
        CLIENT: find_unreferenced(CLIENT, PANIER, "name", "opening_date"),
        PRODUIT: find_unreferenced(PRODUIT, LIGNE_PANIER, "product_name", "price_date"),
    }
    return union_with_label(unreferenced_by_table, "table_name")
