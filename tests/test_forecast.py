"""Tests for the revenue forecast: holdout accuracy and short or unusual histories."""

from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.support import read_table
from tillbook.learning.forecast import backtest_revenue, forecast_revenue
from tillbook.learning.queries import daily_revenue_forecast
from tillbook.model import PANIER
from tillbook.session import create_literal_df

MONDAY = date(2025, 1, 6)


def _make_carts(spark, totals_by_day: dict[int, int]):
    rows = [
        (MONDAY + timedelta(days=day), Decimal(total))
        for day, total in totals_by_day.items()
    ]
    return create_literal_df(spark, rows, "date date, cart_price decimal(18,2)")


@pytest.fixture(scope="module")
def held_out(spark, larger_dir) -> list:
    return daily_revenue_forecast(spark, larger_dir).orderBy("date").collect()


def test_forecast_outperforms_mean_baseline(larger_dir, held_out):
    assert [row.horizon for row in held_out] == list(range(1, 29))
    history = [
        cart
        for cart in read_table(larger_dir, "db_panier")
        if cart["date"] < held_out[0].date
    ]
    training_span = held_out[0].date - min(cart["date"] for cart in history)
    daily_mean = float(sum(cart["cart_price"] for cart in history)) / training_span.days

    actual, forecast = np.array(
        [(row.chiffre_affaires, row.prevision) for row in held_out], dtype=float
    ).T
    assert abs(forecast - actual).sum() < abs(daily_mean - actual).sum()


def test_holdout_totals_do_not_leak_into_forecast(larger_model, held_out):
    masked_price = when(col("date") < held_out[0].date, col("cart_price")).otherwise(1)
    rerun = (
        backtest_revenue(larger_model[PANIER].withColumn("cart_price", masked_price))
        .orderBy("date")
        .collect()
    )
    assert [row.prevision for row in rerun] == pytest.approx(
        [row.prevision for row in held_out]
    )


def test_forecast_captures_weekly_seasonality_with_zero_sales_day(spark):
    weekday_totals = [10, 20, 30, 40, 50, 90, 0]
    forecast = forecast_revenue(
        _make_carts(
            spark,
            {
                day: weekday_totals[day % 7]
                for day in range(70)
                if weekday_totals[day % 7]
            },
        )
    ).collect()
    assert sorted(row.date for row in forecast) == [
        MONDAY + timedelta(days=day) for day in range(69, 97)
    ]
    assert all(
        row.prevision == pytest.approx(weekday_totals[row.date.weekday()])
        for row in forecast
    )


@pytest.mark.parametrize(
    ("totals", "expected"), [({0: 5, 3: 7}, 0), ({0: 5, 28: 7}, 5), ({0: -5, 28: 7}, 0)]
)
def test_forecast_handles_short_history_and_negative_revenue(spark, totals, expected):
    rows = backtest_revenue(_make_carts(spark, totals)).orderBy("horizon").collect()
    assert [row.prevision for row in rows] == [expected] * 28
    assert [row.chiffre_affaires for row in rows] == [
        totals.get(max(totals) - 27 + offset, 0) for offset in range(28)
    ]
