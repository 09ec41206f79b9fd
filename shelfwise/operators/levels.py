"""When the demand of a store and product moved to a new level.

A series is cut into stretches so that the squared distances from their means, plus a
price for each stretch that grows with the series' noise, are least. All cuts are
compared, by dynamic programming over the rows that remain.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.schemas import PAIR

# This code runs on executors, which may not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Fewest rows of a stretch.
SHORTEST = 4
#: Price of a stretch, in units of the noise times the logarithm of the series' length.
PRICE = 3.0
#: Costs this close to the lowest, relative to it, count as equal.
TIE = 1e-9


def stretch_ends(units: np.ndarray, shortest: int = SHORTEST, price: float = PRICE) -> list[int]:
    """Ends (exclusive) of the stretches with the lowest cost.

    Of equal costs, the fewest stretches, then the cut whose first differing stretch ends earlier.
    """
    n = len(units)
    if n < 2 * shortest:
        return [n]
    each = price * np.mean(np.diff(units) ** 2) / 2 * np.log(n)
    shifted = units - units[0]
    total, squares = (np.concatenate(([0.0], np.cumsum(v))) for v in (shifted, shifted**2))
    start, end = np.arange(n + 1)[:, None], np.arange(n + 1)
    length = np.where(end - start >= shortest, end - start, np.nan)
    cost = squares - squares[:, None] - (total - total[:, None]) ** 2 / length
    cost = np.where(np.isnan(length), np.inf, np.maximum(cost, 0.0))
    # Lowest cost from each row to the end, by number of stretches.
    rest = [np.where(end == n, 0.0, np.inf)]
    for _ in range(n // shortest):
        rest.append((cost + rest[-1]).min(1))
    whole = np.array([costs[0] + k * each for k, costs in enumerate(rest)])
    limit = whole.min() * (1 + TIE)
    left = int(np.argmax(whole <= limit))
    spent, at, ends = left * each, 0, []
    while left:
        left -= 1
        at, before = int(np.argmax(spent + cost[at] + rest[left] <= limit)), at
        if not at:  # rounding alone
            at = int(np.argmin(cost[before] + rest[left]))
        spent += cost[before, at]
        ends.append(at)
    return ends


_STRETCH = "store_id bigint, sku_id bigint, first_week date, last_week date, n_rows bigint, mean_units double, shift double"


def _stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [c.split()[0] for c in _STRETCH.split(", ")]
    for batch in batches:
        rows = []
        for store, sku, weeks, units in batch.itertuples(index=False):
            start, before = 0, None
            for end in stretch_ends(np.asarray(units, float)):
                mean = float(np.sum(units[start:end])) / (end - start)
                rows.append((store, sku, weeks[start], weeks[end - 1], end - start, mean, None if before is None else mean - before))
                start, before = end, mean
        yield pd.DataFrame(rows, columns=columns)


def demand_level_shifts(hist: DataFrame) -> DataFrame:
    """Each pair's stretches of level demand, with their mean and its ``shift`` from the one before.

    ``hist`` has one value per store, product and week; weeks without a row are skipped.
    A pair's series is gathered in one row, bounded by the calendar.
    """
    series = hist.groupBy(*PAIR).agg(F.array_sort(F.collect_list(F.struct("week", "weekly_units"))).alias("rows"))
    return series.select(*PAIR, "rows.week", "rows.weekly_units").mapInPandas(_stretches, _STRETCH)
