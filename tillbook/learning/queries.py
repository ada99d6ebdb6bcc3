"""Predefined model queries over the published tables. Each takes a Spark session and a data directory."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff

from tillbook.learning.anomalies import score_carts
from tillbook.learning.forecast import backtest_revenue, forecast_revenue
from tillbook.learning.inactivity import evaluate_holdout, score_inactivity
from tillbook.learning.recommendations import recommend_products
from tillbook.learning.rule_suggestions import suggest_checks, build_suggestion_table
from tillbook.learning.segments import segment_buyers
from tillbook.model import CLIENT, LIGNE_PANIER, LINE_FEED, PANIER
from tillbook.sources.data_folder import DataFolder

logger = logging.getLogger(__name__)


def client_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyers into five segments by recency, frequency and revenue."""
    return segment_buyers(DataFolder(spark, data_dir).published(PANIER))


def client_inactivity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each client's probability of being inactive and log the holdout metrics."""
    scores = score_inactivity(
        *DataFolder(spark, data_dir).published_model(CLIENT, PANIER).values()
    )
    logger.info(
        "Inactivity model on held-out clients: %s",
        evaluate_holdout(scores).first().asDict(),
    )
    return scores


def client_inactivity_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the inactivity model on the holdout set."""
    return evaluate_holdout(
        score_inactivity(
            *DataFolder(spark, data_dir).published_model(CLIENT, PANIER).values()
        )
    )


def daily_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the forecast against the last four weeks of actual revenue."""
    return backtest_revenue(DataFolder(spark, data_dir).published(PANIER))


def daily_revenue_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily revenue for the four weeks after the last sale."""
    return forecast_revenue(DataFolder(spark, data_dir).published(PANIER))


def product_recommendations(
    spark: SparkSession, data_dir: str, held_out_days: int = 56
) -> DataFrame:
    """Recommend five new products per client, holding out the last ``held_out_days`` days of carts for evaluation."""
    carts, lines = (
        DataFolder(spark, data_dir).published_model(PANIER, LIGNE_PANIER).values()
    )
    days_before_last_sale = datediff(carts.agg(F.max("date")).scalar(), "date")
    return recommend_products(
        carts.filter(days_before_last_sale >= held_out_days), lines
    )


def cart_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute anomaly scores for incoming carts that pass every rule, using the published carts as the baseline."""
    data_folder = DataFolder(spark, data_dir)
    return score_carts(
        data_folder.published(PANIER),
        data_folder.published(LIGNE_PANIER),
        data_folder.typed(LINE_FEED),
    )


def suggest_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest data quality checks from the published tables, each with its exact violation count on those tables."""
    return build_suggestion_table(
        spark, suggest_checks(spark, DataFolder(spark, data_dir).published_model())
    )
