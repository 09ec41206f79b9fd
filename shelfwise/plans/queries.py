"""Ready-to-run jobs over a folder of input tables.

Each function takes a Spark session and the folder holding the Parquet
tables (``store_sales_daily``, ``sku_catalog``, ``store_catalog``,
``store_stock``, ``sales_text_lines``, ``catalog_workbooks``) and returns a
lazy DataFrame; nothing is collected. Jobs that store tables write under
``work_dir``, by default a ``shelfwise`` folder inside the cluster's shared
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise import schemas
from shelfwise.functions.dates import PRIOR_SUNDAY
from shelfwise.functions.ordering import fill_rate_pct, money_total
from shelfwise.functions.stats import describe
from shelfwise.operators import approx, baskets, catalogs, daily, forecast, hierarchy, ledger, levels, profiling, quality, series, similar, sketches, versions, weekly
from shelfwise.plans import stages
from shelfwise.sources import sinks, tables, text, workbook_files, workbooks
from shelfwise.streaming import weekly as streaming


# ---------------------------------------------------------------- shared inputs


def _weekly_units(spark: SparkSession, base: str) -> DataFrame:
    return weekly.weekly_units(tables.sales(spark, base))


def _weekly_table(spark: SparkSession, base: str) -> DataFrame:
    return weekly.weekly_table(tables.sales(spark, base), tables.products(spark, base), tables.stores(spark, base))


def _caps(spark: SparkSession, base: str, weekly_units: DataFrame) -> DataFrame:
    """Caps over the enriched weekly rows, computed from the compact series."""
    weighted = quality.catalog_multiplicity(weekly_units, tables.products(spark, base), tables.stores(spark, base))
    return quality.sku_caps(weighted, weight="_mult")


def capped_history(spark: SparkSession, base: str) -> DataFrame:
    """One capped weekly value per (store, product, week) with non-null keys."""
    wu = _weekly_units(spark, base)
    capped = quality.winsorize(wu, _caps(spark, base, wu))
    return capped.where(
        F.col("store_id").isNotNull() & F.col("sku_id").isNotNull() & F.col("week").isNotNull()
    ).select("store_id", "sku_id", "week", F.col("weekly_units").cast("double").alias("weekly_units"))


def ledger_table(spark: SparkSession, base: str, window: int = forecast.FORECAST_WINDOW) -> DataFrame:
    """The ordering-rule ledger computed straight from the input tables."""
    return ledger.fifo_ledger(
        capped_history(spark, base),
        tables.products(spark, base, file_order=True),
        tables.stock(spark, base, file_order=True),
        window=window,
    )


def _work_root(spark: SparkSession, base: str, work_dir: str | None) -> str:
    return sinks.work_folder(spark, "replenishment", base, work_dir)


# ---------------------------------------------------------------- stored stages


def weekly_sales_job(spark: SparkSession, base: str, work_dir: str | None = None) -> DataFrame:
    """Weekly stage: store weekly units with catalog attributes; return the stored rows."""
    path = stages.weekly_stage(spark, base, _work_root(spark, base, work_dir))
    return spark.read.parquet(path).select(*schemas.WEEKLY_COLUMNS)


def clean_weekly_job(spark: SparkSession, base: str, work_dir: str | None = None) -> DataFrame:
    """Clean stage: store the weekly table with units capped per product."""
    root = _work_root(spark, base, work_dir)
    weekly_path = stages.weekly_stage(spark, base, root)
    path = stages.clean_stage(spark, weekly_path, root)
    return spark.read.parquet(path).select(*schemas.WEEKLY_COLUMNS)


def ledger_job(spark: SparkSession, base: str, work_dir: str | None = None) -> DataFrame:
    """Ledger stage (after weekly and clean): store and return the ledger."""
    paths = stages.replenishment_chain(spark, base, _work_root(spark, base, work_dir))
    return spark.read.parquet(paths["ledger"]).select(*schemas.LEDGER_COLUMNS)


def replenishment_chain(spark: SparkSession, base: str, work_dir: str | None = None) -> DataFrame:
    """Run the three stored stages in order, resuming after a stop; return the ledger."""
    paths = stages.replenishment_chain(spark, base, _work_root(spark, base, work_dir))
    return spark.read.parquet(paths["ledger"]).select(*schemas.LEDGER_COLUMNS)


def weekly_sales_with_stock(spark: SparkSession, base: str, work_dir: str | None = None) -> DataFrame:
    """Exploration weekly table with opening stock, stored as zstd Parquet."""
    table = weekly.weekly_table_with_stock(
        tables.sales(spark, base), tables.products(spark, base),
        tables.stores(spark, base), tables.stock(spark, base),
    )
    root = sinks.work_folder(spark, "exploration", base, work_dir)
    inputs = stages.table_paths(base, schemas.SALES, schemas.PRODUCTS, schemas.STORES, schemas.STOCK)
    path, _ = sinks.write_once(table, stages.stage_path(spark, root, "weekly_with_stock", inputs))
    return spark.read.parquet(path)


# ---------------------------------------------------------------- weekly series


def weekly_units_sunday_label(spark: SparkSession, base: str) -> DataFrame:
    return weekly.weekly_units(tables.sales(spark, base), PRIOR_SUNDAY)


def weekly_units_preview(spark: SparkSession, base: str) -> DataFrame:
    return weekly.weekly_preview(_weekly_units(spark, base), 10)


# ---------------------------------------------------------------- quality


def sku_caps(spark: SparkSession, base: str) -> DataFrame:
    return _caps(spark, base, _weekly_units(spark, base))


def outlier_summary(spark: SparkSession, base: str) -> DataFrame:
    wu = _weekly_units(spark, base)
    weighted = quality.catalog_multiplicity(wu, tables.products(spark, base), tables.stores(spark, base))
    hist = quality.units_histogram(weighted, weight="_mult")
    return quality.outlier_summary(hist, quality.caps_from_histogram(hist))


def pair_coverage(spark: SparkSession, base: str) -> DataFrame:
    return quality.pair_coverage(_weekly_units(spark, base))


def coverage_describe(spark: SparkSession, base: str) -> DataFrame:
    return quality.coverage_describe(quality.pair_coverage(_weekly_units(spark, base)))


def low_coverage_count(spark: SparkSession, base: str) -> DataFrame:
    return quality.low_coverage_count(quality.pair_coverage(_weekly_units(spark, base)))


# ---------------------------------------------------------------- forecast and ledger
#
# Everything downstream of the clean stage reads the stored stage tables of
# the replenishment chain. The daily log is then scanned once per chain run
# (by the weekly stage) rather than once per report, and every report over
# the forecast or the ledger reuses the same stored history and ledger.


def _stored(spark: SparkSession, base: str, work_dir: str | None) -> dict[str, str]:
    """Folders of the stored stages for the present tables, running what is missing."""
    return stages.replenishment_chain(spark, base, _work_root(spark, base, work_dir))


def clean_history(spark: SparkSession, base: str, work_dir: str | None = None) -> DataFrame:
    """One capped value per pair and week, from the stored clean table."""
    return forecast.history(spark.read.parquet(_stored(spark, base, work_dir)["clean"]))


def horizon(spark: SparkSession, base: str, work_dir: str | None = None) -> Column:
    """The replay horizon as a scalar array, from the stored clean table's weeks."""
    clean = spark.read.parquet(_stored(spark, base, work_dir)["clean"])
    return ledger.horizon_array(forecast.history_rows(clean))


def stored_ledger(spark: SparkSession, base: str, work_dir: str | None = None) -> DataFrame:
    """The stored ledger of the replenishment chain (computed once, then reused)."""
    return spark.read.parquet(_stored(spark, base, work_dir)["ledger"]).select(*schemas.LEDGER_COLUMNS)


def baseline_forecast(spark: SparkSession, base: str, work_dir: str | None = None) -> DataFrame:
    return forecast.baseline_forecast(clean_history(spark, base, work_dir))


def horizon_weeks(spark: SparkSession, base: str, work_dir: str | None = None) -> DataFrame:
    clean = spark.read.parquet(_stored(spark, base, work_dir)["clean"])
    return ledger.horizon_weeks(forecast.history_rows(clean))


def planning_grid(spark: SparkSession, base: str, work_dir: str | None = None) -> DataFrame:
    return ledger.planning_grid(
        clean_history(spark, base, work_dir),
        tables.products(spark, base, file_order=True),
        tables.stock(spark, base, file_order=True),
        weeks=horizon(spark, base, work_dir),
    )


def ledger_product_parameters(spark: SparkSession, base: str) -> DataFrame:
    """Ordering parameters of every product sold or listed, defaults applied."""
    products = tables.products(spark, base, file_order=True)
    listed = ledger.latest_by_key(
        products.where(F.col("sku_id").isNotNull()), ["sku_id"],
        ["price", "unit_cost", "shelf_life_days", "pack_size"],
    ).withColumn("listed", F.lit(True))
    sold = tables.sales(spark, base).select("sku_id").where(F.col("sku_id").isNotNull()).distinct()
    everyone = sold.join(listed, "sku_id", "full").withColumn("listed", F.coalesce("listed", F.lit(False)))
    return ledger.with_parameter_defaults(everyone, keep=["listed"]).select(
        "sku_id", "listed", "pack_size", "shelf_life_days", "life_weeks", "price", "unit_cost"
    )


def policy_kpis(spark: SparkSession, base: str, work_dir: str | None = None) -> DataFrame:
    return ledger.policy_kpis(stored_ledger(spark, base, work_dir))


def ledger_kpis_by_sku(spark: SparkSession, base: str, work_dir: str | None = None) -> DataFrame:
    rows = stored_ledger(spark, base, work_dir)
    sums = rows.groupBy("sku_id").agg(
        F.count_distinct("store_id").alias("n_pairs"),
        F.sum("demand").alias("demand"),
        F.sum("sold").alias("sold"),
        F.sum("waste").alias("waste"),
        money_total(F.col("profit")).alias("profit"),
    )
    return sums.withColumn("fill_rate_pct", fill_rate_pct(F.col("sold"), F.col("demand")))


def ledger_kpis_by_region(spark: SparkSession, base: str, work_dir: str | None = None) -> DataFrame:
    """Ledger totals per store region; regions are joined to one row a store, not to the ledger."""
    units = [F.sum(c).alias(c) for c in ("demand", "sold", "waste")]
    totals = [*units, money_total(F.col("profit")).alias("profit")]
    stores = stored_ledger(spark, base, work_dir).groupBy("store_id").agg(*totals)
    regions = catalogs.store_regions(tables.stores(spark, base))
    sums = stores.join(regions, "store_id", "left").groupBy("region").agg(F.count("*").alias("n_stores"), *totals)
    return sums.withColumn("fill_rate_pct", fill_rate_pct(F.col("sold"), F.col("demand")))


def ledger_weekly_totals(spark: SparkSession, base: str, work_dir: str | None = None) -> DataFrame:
    rows = stored_ledger(spark, base, work_dir)
    sums = rows.groupBy("week").agg(
        F.sum("order_qty").cast("bigint").alias("orders"),
        F.sum("closing_stock").alias("closing_stock"),
        F.sum("demand").alias("demand"),
        F.sum("sold").alias("sold"),
        F.sum("waste").alias("waste"),
        money_total(F.col("profit")).alias("profit"),
    )
    return sums.withColumn("fill_rate_pct", fill_rate_pct(F.col("sold"), F.col("demand")))


def ledger_pair_totals(spark: SparkSession, base: str, work_dir: str | None = None) -> DataFrame:
    rows = stored_ledger(spark, base, work_dir)
    sums = rows.groupBy("store_id", "sku_id").agg(
        F.sum("order_qty").cast("bigint").alias("orders"),
        F.max_by("closing_stock", "week").alias("final_stock"),
        F.sum("demand").alias("demand"),
        F.sum("sold").alias("sold"),
        F.sum("waste").alias("waste"),
        money_total(F.col("profit")).alias("profit"),
    )
    return sums.withColumn("fill_rate_pct", fill_rate_pct(F.col("sold"), F.col("demand")))


def forecast_accuracy(spark: SparkSession, base: str, work_dir: str | None = None) -> DataFrame:
    """Baseline error per product over rows with a full four-row window."""
    hist = clean_history(spark, base, work_dir)
    scored = hist.select(
        "sku_id", "weekly_units",
        forecast.rolling_forecast(F.col("weekly_units")).alias("forecast"),
        forecast.has_full_window(F.col("weekly_units")).alias("_full"),
    ).where("_full")
    err = F.col("forecast") - F.col("weekly_units")
    return scored.groupBy("sku_id").agg(
        F.count("*").alias("n_rows"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err).alias("bias"),
        F.sum("weekly_units").alias("actual_total"),
        F.sum("forecast").alias("forecast_total"),
    )


def dormant_pairs(spark: SparkSession, base: str, work_dir: str | None = None) -> DataFrame:
    """History pairs without any row in the horizon, with what the rule still ordered."""
    hist = clean_history(spark, base, work_dir)
    weeks = horizon(spark, base, work_dir)
    per_pair = hist.groupBy("store_id", "sku_id").agg(
        F.max("week").alias("last_week"),
        F.count_if(F.array_contains(weeks, F.col("week"))).alias("_in_horizon"),
    ).where(F.col("_in_horizon") == 0).drop("_in_horizon")
    sums = stored_ledger(spark, base, work_dir).groupBy("store_id", "sku_id").agg(
        F.sum("order_qty").cast("bigint").alias("orders"),
        F.sum("waste").alias("waste"),
        money_total(F.col("profit")).alias("profit"),
    )
    return per_pair.join(sums, ["store_id", "sku_id"]).select(
        "store_id", "sku_id", "last_week", "orders", "waste", "profit"
    )


# ---------------------------------------------------------------- profiles


def sales_overview(spark: SparkSession, base: str) -> DataFrame:
    return profiling.sales_overview(tables.sales(spark, base))


def sales_null_counts(spark: SparkSession, base: str) -> DataFrame:
    return profiling.null_counts(tables.sales(spark, base))


def units_distribution(spark: SparkSession, base: str) -> DataFrame:
    return profiling.units_distribution(tables.sales(spark, base))


def weekly_units_describe(spark: SparkSession, base: str) -> DataFrame:
    """Weekly units of the enriched weekly table, counted with catalog multiplicity."""
    wu = _weekly_units(spark, base)
    weighted = quality.catalog_multiplicity(wu, tables.products(spark, base), tables.stores(spark, base))
    return describe(weighted, "weekly_units", weight="_mult")


def weekly_overview(spark: SparkSession, base: str) -> DataFrame:
    return profiling.weekly_overview(_weekly_table(spark, base))


def table_sizes(spark: SparkSession, base: str) -> DataFrame:
    return profiling.table_sizes({
        schemas.PRODUCTS: tables.products(spark, base),
        schemas.STORES: tables.stores(spark, base),
        schemas.STOCK: tables.stock(spark, base),
    })


def pair_census(spark: SparkSession, base: str) -> DataFrame:
    return profiling.pair_census(
        tables.sales(spark, base), tables.stock(spark, base),
        tables.products(spark, base), tables.stores(spark, base),
    )


def stock_without_sales(spark: SparkSession, base: str) -> DataFrame:
    return profiling.stock_without_sales(tables.stock(spark, base), tables.sales(spark, base))


def distinct_pairs(spark: SparkSession, base: str) -> DataFrame:
    return profiling.distinct_pairs(tables.sales(spark, base))


def repeated_sale_keys(spark: SparkSession, base: str) -> DataFrame:
    return profiling.repeated_sale_keys(tables.sales(spark, base))


def stock_census(spark: SparkSession, base: str) -> DataFrame:
    return profiling.stock_census(tables.stock(spark, base))


# ---------------------------------------------------------------- catalogs


def shelf_life_counts(spark: SparkSession, base: str) -> DataFrame:
    return catalogs.value_counts(tables.products(spark, base), "shelf_life_days")


def pack_size_counts(spark: SparkSession, base: str) -> DataFrame:
    return catalogs.value_counts(tables.products(spark, base), "pack_size")


def product_margins(spark: SparkSession, base: str) -> DataFrame:
    return catalogs.product_margins(tables.products(spark, base))


def top_margin_products(spark: SparkSession, base: str) -> DataFrame:
    return catalogs.top_margin_products(tables.products(spark, base))


def catalog_key_conflicts(spark: SparkSession, base: str) -> DataFrame:
    return catalogs.catalog_key_conflicts(
        tables.products(spark, base), tables.stores(spark, base), tables.stock(spark, base)
    )


def unlisted_keys(spark: SparkSession, base: str) -> DataFrame:
    """Stores and products in sales or stock that no catalog lists."""
    return catalogs.unlisted_keys(
        tables.sales(spark, base), tables.stock(spark, base), tables.stores(spark, base), tables.products(spark, base)
    )


def price_cost_issues(spark: SparkSession, base: str) -> DataFrame:
    return catalogs.price_cost_issues(tables.products(spark, base))


# ---------------------------------------------------------------- raw text extracts


def sales_text_scan(spark: SparkSession, base: str) -> DataFrame:
    return text.scan_sales_text(tables.read_table(spark, base, schemas.SALES_TEXT))


def sales_text_quarantine(spark: SparkSession, base: str) -> DataFrame:
    return text.quarantine(tables.read_table(spark, base, schemas.SALES_TEXT))


def weekly_sales_from_text(spark: SparkSession, base: str, work_dir: str | None = None) -> DataFrame:
    """The weekly stage fed from raw extracts; rejected lines are stored aside, not counted."""
    lines = tables.read_table(spark, base, schemas.SALES_TEXT)
    daily = text.scan_sales_text(lines)
    table = weekly.weekly_table(daily, tables.products(spark, base), tables.stores(spark, base))
    root = sinks.work_folder(spark, "from_text", base, work_dir)
    inputs = stages.table_paths(base, schemas.SALES_TEXT, schemas.PRODUCTS, schemas.STORES)
    rejected = text.quarantine(lines)
    sinks.write_once(rejected, stages.stage_path(spark, root, "quarantine", inputs[:1]))
    path, _ = sinks.write_once(table, stages.stage_path(spark, root, "weekly_from_text", inputs))
    return spark.read.parquet(path).select(*schemas.WEEKLY_COLUMNS)


def ledger_from_raw_files(
    spark: SparkSession, sales_files: str, workbook_table: str, work_dir: str | None = None
) -> DataFrame:
    """The ledger from pipe-delimited sales extracts of any size and a table of catalog workbooks."""
    root = sinks.work_folder(spark, "raw_files", f"{sales_files}|{workbook_table}", work_dir)
    imported = stages.imported_tables(spark, sales_files, workbook_table, root)
    paths = stages.replenishment_chain(spark, imported, root)
    return spark.read.parquet(paths["ledger"]).select(*schemas.LEDGER_COLUMNS)


# ---------------------------------------------------------------- catalog workbooks


def _cells(spark: SparkSession, base: str) -> DataFrame:
    return workbooks.workbook_cells(tables.read_table(spark, base, schemas.WORKBOOKS))


def workbook_cells(spark: SparkSession, base: str) -> DataFrame:
    return _cells(spark, base)


def workbook_products(spark: SparkSession, base: str) -> DataFrame:
    return workbooks.workbook_products(_cells(spark, base))


def workbook_stores(spark: SparkSession, base: str) -> DataFrame:
    return workbooks.workbook_stores(_cells(spark, base))


def workbook_inventory(spark: SparkSession, base: str) -> DataFrame:
    return workbooks.workbook_inventory(_cells(spark, base))


# ---------------------------------------------------------------- incremental weekly units


def weekly_sales_incremental(
    spark: SparkSession, base: str, cutoff: str = "2019-05-01 00:00:00", work_dir: str | None = None
) -> DataFrame:
    """Store weekly units of rows loaded before ``cutoff``, then merge the later ones.

    Rerunning is safe: rows already merged are recognized by their source
    file and load time and are not counted again. A log whose files have changed
    gets a new table, as rows may be gone or different.
    """
    sales = tables.sales(spark, base)
    root = sinks.work_folder(spark, "incremental", f"{base}|{cutoff}", work_dir)
    table_dir = stages.stage_path(spark, root, "incremental_units", stages.table_paths(base, schemas.SALES))
    at = F.lit(cutoff).cast("timestamp_ntz")
    streaming.merge_weekly(spark, table_dir, sales.where(F.col("loaded_at") < at))
    streaming.merge_weekly(spark, table_dir, sales.where(F.col("loaded_at") >= at))
    return streaming.read_weekly(spark, table_dir)


# ---------------------------------------------------------------- series across stores


def weekly_units_by_region(spark: SparkSession, base: str) -> DataFrame:
    regions = catalogs.store_regions(tables.stores(spark, base))
    return series.weekly_units_by_region(tables.sales(spark, base), regions)


def sku_weekly_units(spark: SparkSession, base: str) -> DataFrame:
    return series.sku_weekly_units(tables.sales(spark, base))


def sales_totals_all_levels(spark: SparkSession, base: str) -> DataFrame:
    """Totals for all stores, regions and markets, by product or not, by week or not."""
    return series.sales_totals_all_levels(tables.sales(spark, base), catalogs.store_places(tables.stores(spark, base)))


def weekly_units_as_of(spark: SparkSession, base: str) -> DataFrame:
    """Every state of the weekly units, with the time for which it was the latest known."""
    return versions.weekly_units_as_of(tables.sales(spark, base))


def pair_week_gaps(spark: SparkSession, base: str) -> DataFrame:
    return series.pair_week_gaps(_weekly_units(spark, base))


# ---------------------------------------------------------------- approximate answers


def approx_sku_caps(spark: SparkSession, base: str) -> DataFrame:
    """Caps from one sketch per product over the compact weekly rows, each counted as often as catalogs repeat it."""
    weighted = quality.catalog_multiplicity(_weekly_units(spark, base), tables.products(spark, base), tables.stores(spark, base))
    rows = weighted.where("sku_id is not null").withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.col("_mult").cast("int"))))
    sketched = rows.groupBy("sku_id").agg(
        F.count("*").alias("n_rows"), F.kll_sketch_agg_bigint("weekly_units", sketches.CAPS_K).alias("units")
    )
    return sketched.select("sku_id", "n_rows", sketches.nearest_rank("units", F.col("n_rows"), quality.CAP_QUANTILE).alias("cap"))


def approx_units_quantiles(spark: SparkSession, base: str) -> DataFrame:
    q = approx.approx_nearest_rank(
        tables.sales(spark, base), [], "units", {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    )
    return q.select("n", *[F.col(k).cast("int").alias(k) for k in ("p50", "p95", "p99")])


def approx_distinct_counts(spark: SparkSession, base: str) -> DataFrame:
    return approx.approx_distinct_counts(tables.sales(spark, base))


def weekly_sales_sketches(spark: SparkSession, base: str, work_dir: str | None = None) -> DataFrame:
    """Rows, active pairs and typical daily units of the 13 weeks up to each week, from stored weekly summaries."""
    return sketches.trailing_summaries(stored_sketches(spark, base, work_dir))


def stored_sketches(spark: SparkSession, base: str, work_dir: str | None = None) -> DataFrame:
    """The stored summary of each week, made once for the log's present files; see ``sketches.span_summary``."""
    path = stages.stage_path(spark, _work_root(spark, base, work_dir), "weekly_sketches", stages.table_paths(base, schemas.SALES))
    if sinks.complete_attempt(spark, path) is None:
        sinks.write_once(sketches.weekly_sketches(tables.sales(spark, base)), path)
    return spark.read.parquet(sinks.complete_attempt(spark, path))


# ---------------------------------------------------------------- beyond the baseline


def products_sold_together(spark: SparkSession, base: str) -> DataFrame:
    """Sets of products that at least 2 % of all store-days sell together."""
    return baskets.products_sold_together(tables.sales(spark, base))


def learned_demand_forecast(spark: SparkSession, base: str, work_dir: str | None = None) -> DataFrame:
    """Learned and baseline forecasts for the held-out latest 12 weeks of every pair."""
    return stages.learned_forecast(spark, _stored(spark, base, work_dir), _work_root(spark, base, work_dir))


def learned_policy_kpis(spark: SparkSession, base: str, work_dir: str | None = None) -> DataFrame:
    """Business totals of the ordering rule with the baseline and with the learned forecast."""
    hist = clean_history(spark, base, work_dir)
    learned_rows = learned_demand_forecast(spark, base, work_dir).select("store_id", "sku_id", "week", "learned_forecast")
    units = F.col("weekly_units")
    both = hist.join(learned_rows, ["store_id", "sku_id", "week"], "left").select(
        *hist.columns, "learned_forecast", forecast.rolling_forecast(units).alias("baseline_forecast"),
        forecast.has_full_window(units).alias("full_window"),
    )
    policies = ("baseline", "learned")
    pairs = ledger.attach_parameters(
        ledger.pair_arrays(both, horizon(spark, base, work_dir), {
            "demands": (units, 0.0), **{p: (F.col(f"{p}_forecast"), 1.0) for p in policies}
        }),
        ledger.product_parameters(tables.products(spark, base, file_order=True)),
        ledger.opening_stock(tables.stock(spark, base, file_order=True)),
    )
    runs = F.explode(F.array(*[F.struct(F.lit(p).alias("policy"), ledger.replay(p).alias("rows")) for p in policies]))
    rows = pairs.select(runs.alias("run")).select("run.policy", F.inline("run.rows"))
    orders = rows.groupBy("policy").agg(F.sum("order_qty").cast("bigint").alias("orders"))
    # Only rows of the horizon have a learned forecast.
    errors = both.where("full_window and learned_forecast is not null").agg(
        *[F.avg(F.abs(F.col(f"{p}_forecast") - units)).alias(p) for p in policies]
    ).select(F.struct(*policies)).scalar()
    mae = F.when(F.col("policy") == "learned", errors["learned"]).otherwise(errors["baseline"])
    return ledger.totals(rows, ["policy"]).join(orders, "policy").select(
        "policy", "orders", "demand", "sold", "waste", "profit", "fill_rate_pct", mae.alias("mae")
    )


def _parameters(spark: SparkSession, base: str) -> DataFrame:
    return ledger.product_parameters(tables.products(spark, base, file_order=True))


def _latest_weeks(spark: SparkSession, base: str, n: int, work_dir: str | None) -> Column:
    """The ``n`` latest distinct history weeks."""
    return ledger.horizon_array(forecast.history_rows(spark.read.parquet(_stored(spark, base, work_dir)["clean"])), n)


def similar_demand_series(spark: SparkSession, base: str, work_dir: str | None = None) -> DataFrame:
    """Pairs of stores whose sales of a product rise and fall together."""
    every_week = _latest_weeks(spark, base, 100_000, work_dir)
    return similar.similar_demand_series(clean_history(spark, base, work_dir), every_week)


def _weeks_before(spark: SparkSession, base: str, weeks: Column, n: int, work_dir: str | None) -> Column:
    """The ``n`` latest distinct history weeks before ``weeks``."""
    rows = forecast.history_rows(spark.read.parquet(_stored(spark, base, work_dir)["clean"]))
    return ledger.horizon_array(rows.where(F.col("week") < F.array_min(weeks)), n)


def reconciled_forecasts(spark: SparkSession, base: str, work_dir: str | None = None) -> DataFrame:
    """Next week's demand per store, region and product, with levels that add up."""
    regions = catalogs.store_regions(tables.stores(spark, base))
    return hierarchy.reconciled_forecasts(clean_history(spark, base, work_dir), regions)


def demand_level_shifts(spark: SparkSession, base: str, work_dir: str | None = None) -> DataFrame:
    """Stretches of level demand per store and product, with the shift from one to the next."""
    return levels.demand_level_shifts(clean_history(spark, base, work_dir))


def corrected_daily_sales(spark: SparkSession, base: str) -> DataFrame:
    """One row per store, product and day, with corrections applied and catalog values added."""
    return daily.corrected_daily_sales(tables.sales(spark, base), tables.products(spark, base, file_order=True))


# ---------------------------------------------------------------- further reports


def waste_by_shelf_life(spark: SparkSession, base: str, work_dir: str | None = None) -> DataFrame:
    """Ledger totals per product shelf life in weeks: where weekly ordering wastes most.

    Short-lived products lose whatever the weekly order overshoots, so waste
    and profit per shelf life show which products the rule serves badly.
    """
    rows = stored_ledger(spark, base, work_dir)
    params = ledger.product_parameters(tables.products(spark, base, file_order=True))
    tagged = rows.join(params.select("sku_id", "life_weeks"), "sku_id", "left").withColumn(
        "life_weeks", F.coalesce("life_weeks", F.lit(1))
    )
    sums = tagged.groupBy("life_weeks").agg(
        F.count_distinct("sku_id").alias("n_skus"),
        F.sum("order_qty").cast("bigint").alias("orders"),
        F.sum("demand").alias("demand"),
        F.sum("sold").alias("sold"),
        F.sum("waste").alias("waste"),
        money_total(F.col("profit")).alias("profit"),
    )
    return sums.select(
        F.col("life_weeks").cast("int").alias("life_weeks"), "n_skus", "orders", "demand", "sold", "waste", "profit",
        F.when(F.col("orders") > 0, F.lit(100.0) * F.col("waste") / F.col("orders")).alias("waste_pct_of_orders"),
        fill_rate_pct(F.col("sold"), F.col("demand")).alias("fill_rate_pct"),
    )


def forecast_error_by_week(spark: SparkSession, base: str, work_dir: str | None = None) -> DataFrame:
    """Baseline forecast error per horizon week, over rows with a full four-row window.

    Shows whether the four-week mean tracks demand evenly across the replay
    or drifts in particular weeks (holidays, promotions).
    """
    hist = clean_history(spark, base, work_dir)
    weeks = horizon(spark, base, work_dir)
    scored = hist.select(
        "week", "weekly_units",
        forecast.rolling_forecast(F.col("weekly_units")).alias("forecast"),
        forecast.has_full_window(F.col("weekly_units")).alias("_full"),
    ).where(F.col("_full") & F.array_contains(weeks, F.col("week")))
    err = F.col("forecast") - F.col("weekly_units")
    return scored.groupBy("week").agg(
        F.count("*").alias("n_rows"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err).alias("bias"),
        F.sum("weekly_units").alias("actual_total"),
        F.sum("forecast").alias("forecast_total"),
    )
