"""Streaming aggregations over cart lines. State size per cart is constant, regardless of its line count."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, lit

from tillbook.functions.expressions import named
from tillbook.functions.money import STRICT_TOLERANCE
from tillbook.functions.predicates import any_of, has_multiple_values
from tillbook.model import DATE, INTEGER, LINE_NO, MONEY, MONEY_TOTAL, TEXT, schema_of
from tillbook.operators.reshape import union_by_name
from tillbook.quality import conditions
from tillbook.streaming.job import StreamJob
from tillbook.streaming.tables import BatchTable, BucketSpec, latest_by, sum_by


class CartReconciliation(StreamJob):
    """Maintains each cart's reconciliation state: whether the lines received so far sum to its declared total."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        schema = schema_of(
            cart_id=TEXT,
            nombre_lignes=INTEGER,
            cart_price=MONEY,
            cart_price_calcule=MONEY_TOTAL,
            etat=TEXT,
        )
        super().__init__(spark, root, schema, latest_by("cart_id"))

    def transform(self, stream: DataFrame) -> DataFrame:
        aggregations = named(
            nombre_lignes="count(*)",
            cart_price=conditions.FIRST_CART_TOTAL,
            cart_price_calcule=conditions.COMPUTED_CART_TOTAL,
            conflict=any_of(conditions.CART_INCONSISTENCIES.values()),
        )
        state = f"""CASE
            WHEN conflict THEN 'conflict'
            WHEN cart_price IS NULL THEN 'no_total'
            WHEN NOT {STRICT_TOLERANCE.rejects("cart_price", "cart_price_calcule")} THEN 'balanced'
            WHEN cart_price_calcule < cart_price THEN 'short'
            ELSE 'excess'
        END"""
        return (
            stream.dropna(subset="cart_id")
            .groupBy("cart_id")
            .agg(*aggregations)
            .select("*", *named(etat=state))
        )


class DailyRevenue(StreamJob):
    """Maintains cart count and revenue per sale date, counting each cart once based on its first line.

    A cart's first line may arrive out of order. The cart's previous contribution is then retracted and the
    new one applied. A batch looks up earlier carts only for such revisions, and reads only the latest
    few batches and the hash buckets of the revised carts.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        daily_schema = schema_of(
            date=DATE, nombre_paniers=INTEGER, chiffre_affaires=MONEY_TOTAL
        )
        super().__init__(spark, root, daily_schema, sum_by("date"))
        header_schema = schema_of(cart_id=TEXT, date=DATE, cart_price=MONEY).add(
            "revised", "boolean"
        )
        self.headers = BatchTable(
            spark,
            f"{root}/headers",
            header_schema,
            latest_by("cart_id"),
            buckets=BucketSpec("cart_id"),
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        """Return carts whose lowest-numbered line so far arrived in this batch, flagging those seen previously."""
        header = f"min_by(struct(date, cart_price, batch_time), {LINE_NO})"
        # In a streaming query, current_timestamp() is the micro-batch timestamp and is stable across replays.
        return (
            stream.dropna(subset="cart_id")
            .withColumn("batch_time", current_timestamp())
            .groupBy("cart_id")
            .agg(*named(header=header, revised=has_multiple_values("batch_time")))
            .filter("header.batch_time = current_timestamp()")
            .select("cart_id", "header.date", "header.cart_price", "revised")
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        new_headers = self.headers.add(batch, batch_id)
        signed_headers = [new_headers.withColumn("sign", lit(1))]
        revised_headers = new_headers.filter("revised")
        if not revised_headers.isEmpty():
            signed_headers.append(
                self.headers.find(revised_headers, before=batch_id).withColumn(
                    "sign", lit(-1)
                )
            )
        daily_deltas = (
            union_by_name(signed_headers)
            .dropna(subset=["date", "cart_price"])
            .groupBy("date")
            .agg(
                *named(
                    nombre_paniers="sum(sign)",
                    chiffre_affaires="sum(sign * cart_price)",
                )
            )
        )
        self.table.add(daily_deltas, batch_id)

    def result(self) -> DataFrame:
        return self.table.read().filter("nombre_paniers > 0")
