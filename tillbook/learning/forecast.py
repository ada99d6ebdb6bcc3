"""Forecast daily revenue as an exponentially weighted level times a weekday seasonality factor.

Carts are aggregated by day first, so all later steps work on one row per calendar day or per weekday.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, dayofweek

from tillbook.functions.expressions import named
from tillbook.functions.money import money_sum
from tillbook.operators.reshape import union_by_name
from tillbook.session import materialize

HALF_LIFE_DAYS = 21


def _build_daily_revenue_series(carts: DataFrame, min_days: int = 1) -> DataFrame:
    """Return revenue and ``days_left`` for every day from the first sale to the last, padded back to ``min_days``."""
    date_range = carts.selectExpr(
        f"sequence(least(min(date), max(date) - {min_days - 1}), max(date)) AS days"
    )
    calendar = date_range.selectExpr("posexplode(reverse(days)) AS (days_left, date)")
    return (
        union_by_name([carts.select("date", "cart_price"), calendar], fill_missing=True)
        .groupBy("date")
        .agg(
            *named(chiffre_affaires=money_sum("cart_price"), days_left="max(days_left)")
        )
    )


def _forecast_by_weekday(history: DataFrame) -> DataFrame:
    """Return the forecast (``prevision``) for each of the seven ``weekday`` values, or 0 if the history is empty.

    A weekday's factor is its mean revenue divided by the mean across weekdays. The level is weighted revenue
    divided by the weighted factors, with weights decaying at a half-life of ``HALF_LIFE_DAYS``.
    """
    revenue = "double(chiffre_affaires)"
    weight = f"pow(0.5, days_left / {HALF_LIFE_DAYS})"
    weekday_stats = history.groupBy(*named(weekday="dayofweek(date)")).agg(
        *named(
            mean=f"avg({revenue})",
            recent=f"sum({weight} * {revenue})",
            weight=f"sum({weight})",
        )
    )
    level = "try_divide(sum(recent) OVER (), sum(weight * factor) OVER ())"
    return (
        history.sparkSession.range(1, 8, numPartitions=1)
        .toDF("weekday")
        .join(weekday_stats, "weekday", "left")
        .select("*", *named(factor="coalesce(try_divide(mean, avg(mean) OVER ()), 1)"))
        .select("weekday", *named(prevision=f"greatest({level} * factor, 0)"))
    )


def _with_forecast(dates: DataFrame, history: DataFrame) -> DataFrame:
    return (
        dates.withColumn("weekday", dayofweek("date"))
        .join(_forecast_by_weekday(history), "weekday")
        .drop("weekday")
    )


def backtest_revenue(carts: DataFrame, days: int = 28) -> DataFrame:
    """Return actual and forecast revenue for the last ``days`` calendar days, fitting only on earlier days."""
    daily_revenue = materialize(_build_daily_revenue_series(carts, days)).withColumn(
        "horizon", days - col("days_left")
    )
    holdout = daily_revenue.filter("horizon > 0").select(
        "date", "horizon", "chiffre_affaires"
    )
    return _with_forecast(holdout, daily_revenue.filter("horizon <= 0"))


def forecast_revenue(carts: DataFrame, days: int = 28) -> DataFrame:
    """Forecast revenue for the ``days`` calendar days after the last sale, fitting on the full history."""
    daily_revenue = materialize(_build_daily_revenue_series(carts))
    horizons = daily_revenue.filter("days_left = 0").selectExpr(
        "date", f"explode(sequence(1, {days})) AS horizon"
    )
    return _with_forecast(
        horizons.selectExpr("date_add(date, horizon) AS date", "horizon"), daily_revenue
    )
