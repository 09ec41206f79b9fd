"""A learned weekly demand forecast, fitted with Spark ML.

Features of a weekly row come only from the pair's earlier rows, through
window functions over the pair's series (bounded by the calendar):
the last four values, rolling means over 4, 12 and 52 rows, the spread of
the last 12, the weeks since the previous row, the value from the same week
a year earlier and the season (week of year on the unit circle). The model
is a linear regression trained on every row before the held-out weeks; its
normal equations are summed across tasks in one pass, so training scales
with the cluster rather than with one machine.

Forecasts are one step ahead, like the baseline: a row's forecast uses the
actual history up to the week before it.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.forecast import FORECAST_OFFSET, FORECAST_WINDOW
from shelfwise.schemas import PAIR

FEATURES = [
    "lag_1", "lag_2", "lag_3", "lag_4", "mean_4", "mean_12", "mean_52", "std_12",
    "n_prior", "weeks_since_prev", "last_year", "has_last_year", "season_sin", "season_cos",
]


def _day(week: Column) -> Column:
    """Days since a fixed Monday; orders a pair's weeks and measures gaps."""
    return F.datediff(week, F.lit("1970-01-05").cast("date"))


def demand_features(hist: DataFrame, value: str = "weekly_units") -> DataFrame:
    """History rows with the model's features, built from earlier rows only.

    Every window shares one partitioning (the pair) and one ordering (the
    day number of the week), so Spark sorts each pair's rows once for all
    features.
    """
    ordered = Window.partitionBy(*PAIR).orderBy(_day(F.col("week")))

    def rows_back(n: int) -> Window:
        return ordered.rowsBetween(-n, -1)

    year_ago = ordered.rangeBetween(-364, -364)
    v = F.col(value)

    def lag(n: int) -> Column:
        return F.coalesce(F.lag(v, n).over(ordered), F.lit(0.0))

    angle = F.lit(2 * math.pi) * F.weekofyear("week") / F.lit(52.18)
    prev_gap = F.datediff(F.col("week"), F.lag("week").over(ordered)) / F.lit(7.0)
    last_year = F.avg(v).over(year_ago)
    window_full = F.count(v).over(rows_back(FORECAST_WINDOW)) == FORECAST_WINDOW
    baseline = F.when(window_full, F.lit(FORECAST_OFFSET) + F.avg(v).over(rows_back(FORECAST_WINDOW)))
    return hist.select(
        *PAIR, "week", v.alias(value),
        lag(1).alias("lag_1"), lag(2).alias("lag_2"), lag(3).alias("lag_3"), lag(4).alias("lag_4"),
        F.coalesce(F.avg(v).over(rows_back(4)), F.lit(0.0)).alias("mean_4"),
        F.coalesce(F.avg(v).over(rows_back(12)), F.lit(0.0)).alias("mean_12"),
        F.coalesce(F.avg(v).over(rows_back(52)), F.lit(0.0)).alias("mean_52"),
        F.coalesce(F.stddev_samp(v).over(rows_back(12)), F.lit(0.0)).alias("std_12"),
        F.least(F.count(v).over(rows_back(52)), F.lit(52)).cast("double").alias("n_prior"),
        F.coalesce(prev_gap, F.lit(0.0)).alias("weeks_since_prev"),
        F.coalesce(last_year, F.lit(0.0)).alias("last_year"),
        F.when(last_year.isNotNull(), 1.0).otherwise(0.0).alias("has_last_year"),
        F.sin(angle).alias("season_sin"),
        F.cos(angle).alias("season_cos"),
        F.coalesce(baseline, F.lit(1.0)).alias("baseline_forecast"),
        window_full.alias("full_window"),
    )


def fit_and_forecast(
    feats: DataFrame, holdout_from: Column, value: str = "weekly_units", reg: float = 0.01
) -> DataFrame:
    """Fit on rows before ``holdout_from`` and forecast the rows from it on.

    ``feats`` are rows of ``demand_features``, best stored, as they are read
    for training and again for scoring.
    Returns store_id, sku_id, week, weekly_units, baseline_forecast,
    learned_forecast and full_window for every held-out row.
    """
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    train = assembler.transform(feats.where((F.col("week") < holdout_from) & (F.col("n_prior") > 0)))
    # Fitting reads the training rows twice (statistics, then the normal
    # equations); keep them for the fit only.
    train = train.select(value, "features").persist()
    # The normal-equation solver needs one distributed pass over the training
    # rows (a 14 x 14 Gram matrix per task, summed), not one pass per iteration.
    model = LinearRegression(
        featuresCol="features", labelCol=value, regParam=reg, elasticNetParam=0.0,
        standardization=True, solver="normal",
    ).fit(train)
    train.unpersist()
    held = assembler.transform(feats.where(F.col("week") >= holdout_from))
    scored = model.transform(held)
    return scored.select(
        *PAIR, "week", value, "baseline_forecast",
        F.greatest(F.col("prediction"), F.lit(0.0)).alias("learned_forecast"),
        "full_window",
    )


def forecast_errors(scored: DataFrame, value: str = "weekly_units") -> DataFrame:
    """Mean absolute error of both forecasts over rows with a full baseline window."""
    rows = scored.where("full_window")
    return rows.agg(
        F.count("*").alias("n_rows"),
        F.avg(F.abs(F.col("baseline_forecast") - F.col(value))).alias("baseline_mae"),
        F.avg(F.abs(F.col("learned_forecast") - F.col(value))).alias("learned_mae"),
    )
