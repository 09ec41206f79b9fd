"""Replay of the weekly ordering rule with first-in-first-out stock and expiry.

For every store-product pair of the history and every week of the replay
horizon (the latest ``horizon`` distinct history weeks), the rule orders the
shortfall of the forecast against stock on hand in whole packs, receives it
at once, sells oldest stock first, writes off lots that reach the end of
their shelf life and books the week's profit. It is a backtest: the horizon
weeks are the last observed ones and demand is the capped weekly series.

Layout of the computation:

* the horizon is a scalar (an array of at most ``horizon`` dates) computed
  once from the distinct history weeks;
* one aggregate per pair gathers its horizon rows into a map of at most
  ``horizon`` entries, so no group grows with the data;
* a single ``aggregate`` fold per pair walks the weeks. Because every lot of
  a pair has the same shelf life, the lot queue reduces to two running
  totals: units received so far (``C``) and units gone (``G``), sold or
  wasted. Lots received in week ``t`` sell through week ``t + L - 1``, so
  the waste of week ``t`` is whatever of ``C[t-L+1]`` is still on hand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import ordering
from shelfwise.operators.forecast import FORECAST_OFFSET, FORECAST_WINDOW, rolling_forecast
from shelfwise.sources.tables import latest_by_key

HORIZON_WEEKS = 12

LEDGER_ROW = (
    "struct<week:date,forecast:double,stock_before:double,order_qty:bigint,demand:double,sold:double,"
    "waste:double,closing_stock:double,profit:double>"
)


def horizon_weeks(hist: DataFrame, n: int = HORIZON_WEEKS) -> DataFrame:
    """The ``n`` latest distinct history weeks, numbered 1 (earliest) to n."""
    latest = hist.where(F.col("week").isNotNull()).select("week").distinct().orderBy(F.desc("week")).limit(n)
    weeks = latest.agg(F.sort_array(F.collect_list("week")).alias("weeks"))
    return weeks.select(F.posexplode("weeks").alias("pos", "week")).select(
        (F.col("pos") + 1).cast("int").alias("horizon_index"), "week"
    )


def horizon_array(hist: DataFrame, n: int = HORIZON_WEEKS) -> Column:
    """The horizon as a scalar ``array<date>``, ascending, at most ``n`` long."""
    latest = hist.where(F.col("week").isNotNull()).select("week").distinct().orderBy(F.desc("week")).limit(n)
    return latest.agg(F.sort_array(F.collect_list("week"))).scalar()


def product_parameters(products: DataFrame) -> DataFrame:
    """Effective ordering parameters per listed product, from its last catalog row.

    ``products`` must carry file positions (read with ``file_order=True``).
    Returns sku_id, pack_size, shelf_life_days, life_weeks, price, unit_cost
    with the defaults of the ordering rule applied.
    """
    last = latest_by_key(
        products.where(F.col("sku_id").isNotNull()),
        ["sku_id"],
        ["price", "unit_cost", "shelf_life_days", "pack_size"],
    )
    return with_parameter_defaults(last)


def with_parameter_defaults(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Apply the defaults for unlisted products and null or zero values."""
    days = ordering.effective_shelf_life_days(F.col("shelf_life_days"))
    return df.select(
        "sku_id",
        *(keep or []),
        ordering.effective_pack(F.col("pack_size")).alias("pack_size"),
        days.alias("shelf_life_days"),
        ordering.shelf_life_weeks(days).alias("life_weeks"),
        F.coalesce(F.col("price"), F.lit(ordering.DEFAULT_PRICE)).alias("price"),
        F.coalesce(F.col("unit_cost"), F.lit(ordering.DEFAULT_COST)).alias("unit_cost"),
    )


def opening_stock(stock: DataFrame) -> DataFrame:
    """Opening stock per pair from its last store_stock row (file order); null is 0."""
    last = latest_by_key(stock, ["store_id", "sku_id"], ["opening_stock"])
    return last.select("store_id", "sku_id", F.coalesce("opening_stock", F.lit(0.0)).alias("opening_stock"))


def pair_arrays(
    hist: DataFrame,
    horizon: Column,
    values: dict[str, tuple[Column, float | None]],
    latest: dict[str, Column] | None = None,
) -> DataFrame:
    """Per history pair: ``weeks`` (the horizon) and an array over them for each of ``values``.

    ``values`` maps a name to its value in a history row and the one for
    weeks without a row; ``latest`` maps a name to a value of the pair's last row.
    """
    latest = latest or {}
    tagged = hist.select(
        "store_id",
        "sku_id",
        "week",
        F.array_position(horizon, F.col("week")).cast("int").alias("_idx"),
        F.struct(*[of_row.alias(name) for name, (of_row, _) in values.items()]).alias("_values"),
        *[of_row.alias(name) for name, of_row in latest.items()],
    )
    entry = F.when(F.col("_idx") > 0, F.struct("_idx", "_values"))
    per_pair = tagged.groupBy("store_id", "sku_id").agg(
        F.map_from_entries(F.collect_list(entry)).alias("_obs"),
        *[F.max_by(name, "week").alias(name) for name in latest],
    )
    with_h = per_pair.withColumn("weeks", horizon)
    idx = F.sequence(F.lit(1), F.size("weeks"))

    def over_weeks(name: str, missing: float | None) -> Column:
        return F.transform(
            idx, lambda i: F.coalesce(F.try_element_at(F.col("_obs"), i)[name], F.lit(missing).cast("double"))
        )

    return with_h.where(F.size("weeks") > 0).select(
        "store_id", "sku_id", "weeks", *[over_weeks(name, missing).alias(name) for name, (_, missing) in values.items()], *latest
    )


def pair_series(
    hist: DataFrame,
    horizon: Column,
    windows: tuple[int, ...] = (FORECAST_WINDOW,),
    offset: float = FORECAST_OFFSET,
) -> DataFrame:
    """Per history pair: horizon weeks with forecasts and demand as arrays.

    Returns store_id, sku_id, weeks, demands and one ``forecasts_<w>`` array
    per forecast window. A horizon week without a history row gets forecast
    1.0 and demand 0, whatever the pair's history.
    """
    units = F.col("weekly_units")
    forecasts = {f"forecasts_{w}": (rolling_forecast(units, w, offset), 1.0) for w in windows}
    return pair_arrays(hist, horizon, {"demands": (units, 0.0), **forecasts})


def attach_parameters(series: DataFrame, params: DataFrame, stock: DataFrame | None = None) -> DataFrame:
    """Add product parameters (defaults for unlisted products) and opening stock (by default none)."""
    joined = series.join(params, "sku_id", "left")
    if stock is None:
        joined = joined.withColumn("opening_stock", F.lit(0.0))
    else:
        joined = joined.join(stock, ["store_id", "sku_id"], "left")
    days = F.coalesce(F.col("shelf_life_days"), F.lit(ordering.DEFAULT_SHELF_LIFE_DAYS))
    return joined.select(
        *[c for c in series.columns],
        F.coalesce("pack_size", F.lit(ordering.DEFAULT_PACK_SIZE)).alias("pack_size"),
        F.coalesce("life_weeks", ordering.shelf_life_weeks(days)).alias("life_weeks"),
        F.coalesce("price", F.lit(ordering.DEFAULT_PRICE)).alias("price"),
        F.coalesce("unit_cost", F.lit(ordering.DEFAULT_COST)).alias("unit_cost"),
        F.coalesce("opening_stock", F.lit(0.0)).alias("opening_stock"),
    )


def _let(value: Column, body) -> Column:
    """Bind ``value`` once inside a lambda (higher-order functions have no let)."""
    return F.transform(F.array(value), body)[0]


def replay(forecasts: str = f"forecasts_{FORECAST_WINDOW}", rounded: bool = True) -> Column:
    """The fold: an ``array<struct>`` of ledger rows for one pair's horizon.

    Evaluated on rows made by ``attach_parameters``; ``forecasts`` names the
    forecast array to order against. Forecasts and profits are ``rounded`` to
    two decimals, unless they are to be summed or carried on.
    """
    shown = (lambda c: F.bround(c, 2)) if rounded else (lambda c: c)
    weeks = F.col("weeks")
    demands = F.col("demands")
    fcs = F.col(forecasts)
    pack = F.col("pack_size")
    life = F.col("life_weeks")
    price = F.col("price")
    cost = F.col("unit_cost")
    init = F.struct(
        F.array(F.greatest(F.col("opening_stock"), F.lit(0.0))).alias("c"),
        F.lit(0.0).alias("g"),
        F.array().cast(f"array<{LEDGER_ROW}>").alias("rows"),
    )

    def step(acc: Column, i: Column) -> Column:
        prev_c = F.element_at(acc["c"], -1)
        prev_g = acc["g"]
        f = F.element_at(fcs, i)
        d = F.element_at(demands, i)
        order = ordering.order_quantity(f, prev_c - prev_g, pack).cast("bigint")

        def after_order(o: Column) -> Column:
            c_t = prev_c + o
            c_hist = F.concat(acc["c"], F.array(c_t))

            def after_sale(sold: Column) -> Column:
                expiring = F.element_at(c_hist, i - life + 2)
                waste = F.when(
                    i >= life, F.greatest(F.lit(0.0), expiring - prev_g - sold)
                ).otherwise(F.lit(0.0))

                def book(w: Column) -> Column:
                    g_t = prev_g + sold + w
                    row = F.struct(
                        F.element_at(weeks, i).alias("week"),
                        shown(f).alias("forecast"),
                        (prev_c - prev_g).alias("stock_before"),
                        o.alias("order_qty"),
                        d.alias("demand"),
                        sold.alias("sold"),
                        w.alias("waste"),
                        (c_t - g_t).alias("closing_stock"),
                        shown(ordering.weekly_profit(sold, w, price, cost)).alias("profit"),
                    )
                    return F.struct(
                        c_hist.alias("c"),
                        g_t.alias("g"),
                        F.concat(acc["rows"], F.array(row)).alias("rows"),
                    )

                return _let(waste, book)

            sold = F.least(F.greatest(d, F.lit(0.0)), c_t - prev_g)
            return _let(sold, after_sale)

        return _let(order, after_order)

    steps = F.sequence(F.lit(1), F.size(weeks))
    return F.aggregate(steps, init, step, lambda acc: acc["rows"])


def ledger_rows(pairs: DataFrame, forecasts: str = f"forecasts_{FORECAST_WINDOW}", rounded: bool = True) -> DataFrame:
    """Explode the per-pair fold into one ledger row per pair and horizon week."""
    return pairs.select("store_id", "sku_id", F.inline(replay(forecasts, rounded)))


def fifo_ledger(
    hist: DataFrame,
    products: DataFrame,
    stock: DataFrame,
    horizon: int = HORIZON_WEEKS,
    window: int = FORECAST_WINDOW,
    weeks: Column | None = None,
) -> DataFrame:
    """The ledger of the ordering rule for every history pair and horizon week.

    ``hist`` holds one capped weekly value per pair and week;
    ``products`` and ``stock`` are the catalogs read with file positions.
    ``weeks`` may give the horizon (see ``horizon_array``) computed from a
    cheaper source of the same weeks; by default it is taken from ``hist``.
    """
    series = pair_series(hist, weeks if weeks is not None else horizon_array(hist, horizon), (window,))
    pairs = attach_parameters(series, product_parameters(products), opening_stock(stock))
    return ledger_rows(pairs, f"forecasts_{window}").drop("stock_before")


def planning_grid(
    hist: DataFrame,
    products: DataFrame,
    stock: DataFrame,
    horizon: int = HORIZON_WEEKS,
    window: int = FORECAST_WINDOW,
    weeks: Column | None = None,
) -> DataFrame:
    """The inputs of the ledger, one row per history pair and horizon week."""
    series = pair_series(hist, weeks if weeks is not None else horizon_array(hist, horizon), (window,))
    pairs = attach_parameters(series, product_parameters(products), opening_stock(stock))
    zipped = F.arrays_zip(
        F.col("weeks").alias("week"),
        F.col(f"forecasts_{window}").alias("forecast"),
        F.col("demands").alias("demand"),
    )
    return pairs.select(
        "store_id", "sku_id", F.inline(zipped),
        "opening_stock", "pack_size", "life_weeks", "price", "unit_cost",
    ).select(
        "store_id", "sku_id", "week", "forecast", "demand", "opening_stock",
        "pack_size", "life_weeks", "price", "unit_cost",
    )


def totals(ledger: DataFrame, keys: list[str]) -> DataFrame:
    """demand, sold, waste, profit and fill rate, summed per ``keys``."""
    sums = ledger.groupBy(*keys).agg(
        F.coalesce(F.sum("demand"), F.lit(0.0)).alias("demand"),
        F.coalesce(F.sum("sold"), F.lit(0.0)).alias("sold"),
        F.coalesce(F.sum("waste"), F.lit(0.0)).alias("waste"),
        F.coalesce(ordering.money_total(F.col("profit")), F.lit(0.0)).alias("profit"),
    )
    return sums.withColumn("fill_rate_pct", ordering.fill_rate_pct(F.col("sold"), F.col("demand")))


def policy_kpis(ledger: DataFrame) -> DataFrame:
    """One row of business totals; an empty ledger gives zeros."""
    return totals(ledger, []).select("demand", "sold", "waste", "profit", "fill_rate_pct")
