"""Baseline weekly demand forecast.

The forecast of a weekly row is one plus the mean of the pair's previous
``window`` rows, counting rows rather than calendar weeks, so gaps in a
series are skipped. Until ``window`` earlier rows exist the forecast is 1.0.
A pair's series is bounded by the number of calendar weeks, so the window
partition per pair stays small however skewed products are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.partitions import by_pair
from shelfwise.schemas import PAIR

FORECAST_WINDOW = 4
FORECAST_OFFSET = 1.0


def history_rows(clean: DataFrame) -> DataFrame:
    """Clean rows with non-null store, product and week (copies not collapsed).

    Enough for anything that needs only the set of history weeks or pairs,
    such as the replay horizon, without the shuffle that ``history`` makes.
    """
    return clean.where(F.col("store_id").isNotNull() & F.col("sku_id").isNotNull() & F.col("week").isNotNull())


def history(clean: DataFrame, value: str = "weekly_units") -> DataFrame:
    """One capped value per (store_id, sku_id, week) with non-null keys.

    Catalog keys listed twice repeat rows of the clean table; the copies
    carry the same value, so they collapse to one. Rows are dealt out
    by pair first: that one shuffle serves both this de-duplication and the
    per-pair windows and aggregates that follow.
    """
    return (
        history_rows(by_pair(clean))
        .groupBy("store_id", "sku_id", "week")
        .agg(F.max(value).cast("double").alias(value))
    )


def rolling_forecast(
    value: Column, window: int = FORECAST_WINDOW, offset: float = FORECAST_OFFSET
) -> Column:
    """``offset`` + mean of the previous ``window`` rows of the pair, else 1.0."""
    frame = Window.partitionBy(*PAIR).orderBy("week").rowsBetween(-window, -1)
    full = F.count(value).over(frame) == F.lit(window)
    return F.when(full, F.lit(offset) + F.avg(value).over(frame)).otherwise(F.lit(1.0))


def has_full_window(value: Column, window: int = FORECAST_WINDOW) -> Column:
    frame = Window.partitionBy(*PAIR).orderBy("week").rowsBetween(-window, -1)
    return F.count(value).over(frame) == F.lit(window)


def baseline_forecast(
    hist: DataFrame,
    window: int = FORECAST_WINDOW,
    offset: float = FORECAST_OFFSET,
    value: str = "weekly_units",
) -> DataFrame:
    """History rows with their ``forecast`` column (not rounded)."""
    return hist.select(
        "store_id", "sku_id", "week", value,
        rolling_forecast(F.col(value), window, offset).alias("forecast"),
    )
