"""Forecast daily demand per category as a baseline level multiplied by day-of-week seasonality."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.core.joins import skew_join
from tillworks.core.scratch import materialize
from tillworks.functions.conditions import all_not_null
from tillworks.functions.dates import day_of, explode_date_range
from tillworks.operators.sales import join_order_dates, get_product_categories

LEVEL_WINDOW_DAYS = (42, 28, 14, 7)
SEASONALITY_WEEKS = 104


def aggregate_daily_category_units(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Sum the ``units`` sold per ``category`` and ``day``."""
    categories = get_product_categories(products).where(all_not_null("category"))
    return (
        skew_join(join_order_dates(orders, items), categories, "product_id")
        .groupBy("category", day_of("order_date").alias("day"))
        .agg(F.sum("quantity").alias("units"))
    )


def forecast_units(
    daily_units: DataFrame, start_date: date, *, horizon_days: int = 28
) -> DataFrame:
    """Forecast daily units from ``start_date`` using only earlier data, and return them with the actual units sold.

    Weekday seasonality is pooled across categories, which stabilises it for low-volume ones. A category's level is the
    median of its recent seasonally adjusted daily units, including zero-sales days, so it is robust to bulk orders.
    It uses the longest window in ``LEVEL_WINDOW_DAYS`` whose median is within the last week's range. After a sustained
    level shift, this selects a window that starts after the shift.
    """
    daily_units = materialize(daily_units)
    history = daily_units.where(F.col("day") < start_date)
    weekday_factor = F.lit(_compute_weekday_factors(history, start_date))[
        F.weekday("day")
    ]

    window_start = F.greatest(
        F.min("day"), F.lit(start_date - timedelta(max(LEVEL_WINDOW_DAYS)))
    )
    date_spine = history.groupBy("category").agg(
        F.explode(F.sequence(window_start, F.lit(start_date - timedelta(1)))).alias(
            "day"
        )
    )

    def get_adjusted_units(days: int) -> Column:
        return F.when(
            F.col("day") >= start_date - timedelta(days),
            F.try_divide(F.zeroifnull("units"), weekday_factor),
        )

    medians = (F.median(get_adjusted_units(days)) for days in LEVEL_WINDOW_DAYS)
    candidate_levels = (
        F.when(
            median.between(F.min(get_adjusted_units(7)), F.max(get_adjusted_units(7))),
            median,
        )
        for median in medians
    )
    forecasts = (
        date_spine.join(history, ["category", "day"], "left")
        .groupBy("category")
        .agg(F.coalesce(*candidate_levels, F.lit(0.0)).alias("level"))
        .withColumn(
            "day",
            explode_date_range(start_date, start_date + timedelta(horizon_days - 1)),
        )
    )
    return forecasts.join(daily_units, ["category", "day"], "left").select(
        "category",
        F.col("day").alias("forecast_day"),
        F.zeroifnull("units").alias("actual_units"),
        (F.col("level") * weekday_factor).alias("forecast_units"),
    )


def _compute_weekday_factors(history: DataFrame, start_date: date) -> list[float]:
    """Return each weekday's median share of total weekly units, Monday first, scaled to a mean of 1."""
    weekly_units = np.zeros((SEASONALITY_WEEKS, 7))
    recent_history = history.where(
        F.col("day") >= start_date - timedelta(weeks=SEASONALITY_WEEKS)
    )
    for day, units in recent_history.groupBy("day").sum("units").collect():
        weekly_units[((start_date - day).days - 1) // 7, day.weekday()] = units
    weekly_units = weekly_units[weekly_units.any(axis=1)]
    shares = (
        np.median(weekly_units / weekly_units.sum(axis=1, keepdims=True), axis=0)
        if len(weekly_units)
        else np.zeros(7)
    )
    return (shares / shares.mean() if shares.any() else np.ones(7)).tolist()
