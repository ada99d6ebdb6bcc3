"""Streaming data quality and freshness monitors for incoming lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, lit, to_date
from pyspark.sql.types import TimestampNTZType

from tillbook.functions.expressions import literal, named
from tillbook.functions.money import money_sum, sum_or_zero
from tillbook.model import DATE, INTEGER, MONEY_TOTAL, RECEIVED_AT, TEXT, schema_of
from tillbook.operators.joins import lookup
from tillbook.operators.reshape import explode_records, union_with_label
from tillbook.quality import conditions
from tillbook.streaming.job import StreamJob
from tillbook.streaming.tables import latest_by, sum_by

# Quality metrics count lines that match a condition or have an unmatched foreign key.
_LINE_CONDITIONS = {
    "nombre_lignes": "true",
    "incomplete": conditions.INCOMPLETE_LINE,
    "bad_amounts": conditions.BAD_AMOUNT,
    "bad_prices": conditions.BAD_PRICE,
    "bad_line_totals": conditions.bad_line_total(),
}
_FOREIGN_KEY_BY_METRIC = {
    "unknown_clients": "client_id",
    "unknown_products": "product_id",
}


class QualityMonitor(StreamJob):
    """Counts lines that violate a quality rule or reference an unknown client or product, per arrival hour."""

    def __init__(
        self, spark: SparkSession, root: str, clients: DataFrame, products: DataFrame
    ) -> None:
        schema = schema_of(
            heure=TimestampNTZType(),
            **dict.fromkeys(_LINE_CONDITIONS | _FOREIGN_KEY_BY_METRIC, INTEGER),
        )
        super().__init__(spark, root, schema, sum_by("heure"))
        ids_by_key = {
            "client_id": clients.selectExpr("client_id AS id"),
            "product_id": products.selectExpr("product_id AS id"),
        }
        self.known = (
            union_with_label(ids_by_key, "key")
            .distinct()
            .withColumn("known", lit(True))
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        # Avoid date_trunc: it converts through the session time zone, where DST can skip an hour.
        hour_expr = f"timestampadd(HOUR, hour({RECEIVED_AT}), CAST(to_date({RECEIVED_AT}) AS TIMESTAMP_NTZ))"
        return stream_df.select(
            *_FOREIGN_KEY_BY_METRIC.values(),
            *named(heure=hour_expr, **_LINE_CONDITIONS),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write hourly metrics, pre-aggregating by hour and ID so a hot key is joined only once per hour."""
        id_counts_df = (
            batch_df.select(
                "*",
                explode_records(
                    {"key": literal(key), "id": key}
                    for key in _FOREIGN_KEY_BY_METRIC.values()
                ),
            )
            .groupBy("heure", "key", "id")
            .agg(
                *named(**{metric: f"count_if({metric})" for metric in _LINE_CONDITIONS})
            )
        )
        # Each line is exploded once per foreign key, so sum conditions for one key only to avoid double counting.
        metric_exprs = {
            metric: sum_or_zero(metric, where="key = 'client_id'")
            for metric in _LINE_CONDITIONS
        }
        for metric, key in _FOREIGN_KEY_BY_METRIC.items():
            is_unmatched = f"key = {literal(key)} AND id IS NOT NULL AND known IS NULL"
            metric_exprs[metric] = sum_or_zero("nombre_lignes", where=is_unmatched)
        self.table.add(
            lookup(id_counts_df, self.known, ["key", "id"])
            .groupBy("heure")
            .agg(*named(**metric_exprs)),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.table.read().withColumn("heure", col("heure").cast("timestamp"))


class LatenessMonitor(StreamJob):
    """Aggregates line count, revenue and maximum delay by arrival date and lateness category."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        schema = schema_of(
            jour=DATE, retard=TEXT, nombre_lignes=INTEGER, montant=MONEY_TOTAL
        )
        super().__init__(
            spark,
            root,
            schema.add("retard_max", "integer"),
            latest_by("jour", "retard"),
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        arrival_date = to_date(RECEIVED_AT)
        lateness_expr = """CASE
            WHEN delay IS NULL THEN 'unknown'
            WHEN delay < 0 THEN 'future'
            WHEN delay = 0 THEN 'same_day'
            WHEN delay <= 7 THEN 'within_week'
            ELSE 'older'
        END"""
        return (
            stream_df.withColumns(
                {"jour": arrival_date, "delay": datediff(arrival_date, "date")}
            )
            .groupBy("jour", *named(retard=lateness_expr))
            .agg(
                *named(
                    nombre_lignes="count(*)",
                    montant=money_sum("products_price"),
                    retard_max="max(delay)",
                )
            )
        )
