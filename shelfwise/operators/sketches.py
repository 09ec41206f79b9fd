"""Weekly summaries of the sales log from which any span of weeks can be answered.

A summary holds the number of rows, a HyperLogLog sketch of the store-product pairs
and a KLL sketch of the daily units. Sketches of several weeks merge into that of the
whole span, so questions about a span read a few kilobytes a week, not the log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.dates import week_monday
from shelfwise.functions.stats import nearest_rank_position

#: Pairs are counted with a standard error of about 0.4 %.
PAIRS_LG_K = 16
#: Quantiles are off by about 0.3 % of the values in rank.
UNITS_K = 1000
#: For caps, which need ranks within 0.1 % of the values.
CAPS_K = 16384
#: Steps between the smallest and the largest value at which a sketch is read.
GRID = 2000


def weekly_sketches(sales: DataFrame) -> DataFrame:
    """One summary per Monday week; rows without a date are left out.

    Tasks sketch what they read, and only sketches are shuffled. A week without
    units or pairs has no sketch of them.
    """
    pair = F.when(F.col("store_id").isNotNull() & F.col("sku_id").isNotNull(), F.xxhash64("store_id", "sku_id"))
    return sales.where("sale_date is not null").groupBy(week_monday(F.col("sale_date")).alias("week")).agg(
        F.count("*").alias("n_rows"), F.count("units").alias("n_units"),
        F.hll_sketch_agg(pair, PAIRS_LG_K).alias("pairs"),
        F.kll_sketch_agg_bigint(F.col("units").cast("bigint"), UNITS_K).alias("units"),
    )


def nearest_rank(sketch: Column | str, n: Column, q: float) -> Column:
    """The value at position ``floor((n - 1) * q + 0.5)`` of the ``n`` values in a KLL sketch; null if there are none.

    Sketches are read at ranks fixed beforehand. These are dense enough to be exact for
    as many values as a sketch holds whole.
    """
    at = F.kll_sketch_get_quantile_bigint(sketch, F.array(*[F.lit(i / GRID) for i in range(GRID + 1)]))
    return F.when(n > 0, F.get(at, F.round((nearest_rank_position(n, q) + F.lit(0.5)) / n * GRID).cast("int")))


def _answers(quantiles: dict[str, float]) -> tuple[list[Column], list[Column]]:
    """How summaries are merged, and what is read from the merged one."""
    merged = [
        F.sum("n_rows").alias("n_rows"), F.sum("n_units").alias("n_units"),
        F.hll_union_agg("pairs").alias("pairs"), F.kll_merge_agg_bigint("units", UNITS_K).alias("units"),
    ]
    read = [nearest_rank("units", F.col("n_units"), q).cast("int").alias(name) for name, q in quantiles.items()]
    return merged, [F.col("n_rows").cast("bigint"), F.hll_sketch_estimate("pairs").alias("n_pairs"), *read]


QUANTILES = {"p50": 0.5, "p95": 0.95}


def span_summary(sketches: DataFrame, first: str, last: str) -> DataFrame:
    """Rows, active pairs and typical daily units of the weeks from ``first`` to ``last``, in one row."""
    merged, read = _answers(QUANTILES)
    return sketches.where(F.col("week").between(F.lit(first).cast("date"), F.lit(last).cast("date"))).agg(*merged).select(*read)


def trailing_summaries(sketches: DataFrame, weeks: int = 13) -> DataFrame:
    """The same for each week of ``sketches`` and the calendar weeks before it, ``weeks`` in all."""
    merged, read = _answers(QUANTILES)
    ends = F.explode(F.transform(F.sequence(F.lit(0), F.lit(weeks - 1)), lambda i: F.date_add("week", i * 7)))
    spans = sketches.withColumn("span", ends).drop("week").withColumnRenamed("span", "week")
    return spans.join(sketches.select("week"), "week", "left_semi").groupBy("week").agg(*merged).select("week", *read)
