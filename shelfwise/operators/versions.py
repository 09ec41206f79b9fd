"""Weekly units as they were known at any moment.

The daily log only grows: late rows and restatements change the sum of a week that
has passed. Each state of a sum gets the time from which and until which it held, so
that a past decision can be checked against what was known when it was made.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.dates import week_monday

KEYS = ["store_id", "sku_id", "week"]


def weekly_units_as_of(sales: DataFrame) -> DataFrame:
    """Every state of the weekly units per store, product and Monday week.

    A state begins at a load time after which the sum differs (the first, at the
    earliest) and is valid until the next one begins; the last has no end. Rows loaded
    at the same time arrive together. Null units add nothing; null keys form groups of
    their own. Rows are summed per load time first, so a window holds one row for each
    load that reached its week.
    """
    loads = sales.groupBy("store_id", "sku_id", week_monday(F.col("sale_date")).alias("week"), "loaded_at").agg(
        F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("added")
    )
    in_order = Window.partitionBy(*KEYS).orderBy("loaded_at")
    known = loads.withColumn("weekly_units", F.sum("added").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    begins = (F.row_number().over(in_order) == 1) | (F.col("added") != 0)
    return (
        known.withColumn("begins", begins).where("begins")
        .withColumn("valid_to", F.lead("loaded_at").over(in_order))
        .select(*KEYS, F.col("loaded_at").alias("valid_from"), "valid_to", "weekly_units")
    )


def known_at(states: DataFrame, moment: datetime.datetime) -> DataFrame:
    """The weekly units from the rows loaded by ``moment``."""
    at = F.lit(moment).cast("timestamp_ntz")
    valid = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return states.where(valid).select(*KEYS, "weekly_units")


def with_known_units(questions: DataFrame, states: DataFrame, at: str) -> DataFrame:
    """``questions`` (store_id, sku_id, week, ...) with the ``weekly_units`` known at the time in their column ``at``.

    Null where the week had no row by then. Null keys match null keys.
    """
    q, s = questions.alias("q"), states.alias("s")
    time = F.col(f"q.{at}").cast("timestamp_ntz")
    same = [F.col(f"q.{key}").eqNullSafe(F.col(f"s.{key}")) for key in KEYS]
    valid = (F.col("s.valid_from") <= time) & (F.col("s.valid_to").isNull() | (F.col("s.valid_to") > time))
    return q.join(s, [*same, valid], "left").select("q.*", "s.weekly_units")
