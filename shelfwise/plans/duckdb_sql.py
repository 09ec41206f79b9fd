"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each constant is a complete query over views named after the input tables
(``store_sales_daily``, ``sku_catalog``, ``store_catalog``, ``store_stock``,
``sales_text_lines``). The test suite runs them in DuckDB and compares the
rows with the Spark jobs. They restate the rules independently of the
Spark code: nearest-rank positions through ``row_number``, distinct counts
with explicit null handling, the ledger as a recursive query, and so on.
Where the later catalog listing wins, rows are numbered in scan order, which
matches stored order for single-row-group files such as the small catalogs.
"""

# Weekly units per store, product and Monday week.
_WEEKLY_UNITS = """
weekly_units AS (
    SELECT store_id, sku_id, CAST(date_trunc('week', sale_date) AS DATE) AS week,
           CAST(COALESCE(SUM(units), 0) AS BIGINT) AS weekly_units
    FROM store_sales_daily
    GROUP BY 1, 2, 3
)"""

# Weekly units with every matching catalog row joined.
_WEEKLY_TABLE = _WEEKLY_UNITS + """,
weekly AS (
    SELECT w.store_id, w.sku_id, w.week, w.weekly_units,
           p.price, p.unit_cost, p.shelf_life_days, p.pack_size, s.region, s.market
    FROM weekly_units w
    LEFT JOIN sku_catalog p ON w.sku_id = p.sku_id
    LEFT JOIN store_catalog s ON w.store_id = s.store_id
)"""

# Nearest-rank 0.995 cap per product over the weekly table.
_CAPS = _WEEKLY_TABLE + """,
ranked AS (
    SELECT sku_id, weekly_units,
           row_number() OVER (PARTITION BY sku_id ORDER BY weekly_units) - 1 AS pos,
           count(*) OVER (PARTITION BY sku_id) AS n
    FROM weekly
),
caps AS (
    SELECT sku_id, CAST(max(n) AS BIGINT) AS n_rows,
           CAST(max(CASE WHEN pos = floor((n - 1) * 0.995 + 0.5) THEN weekly_units END) AS BIGINT) AS cap
    FROM ranked GROUP BY sku_id
)"""

_CLEAN = _CAPS + """,
clean AS (
    SELECT w.store_id, w.sku_id, w.week,
           CAST(CASE WHEN w.weekly_units > c.cap THEN c.cap ELSE w.weekly_units END AS DOUBLE) AS weekly_units,
           w.price, w.unit_cost, w.shelf_life_days, w.pack_size, w.region, w.market
    FROM weekly w LEFT JOIN caps c ON w.sku_id = c.sku_id
),
history AS (
    SELECT store_id, sku_id, week, max(weekly_units) AS weekly_units
    FROM clean
    WHERE store_id IS NOT NULL AND sku_id IS NOT NULL AND week IS NOT NULL
    GROUP BY 1, 2, 3
),
forecast AS (
    SELECT store_id, sku_id, week, weekly_units,
           count(weekly_units) OVER w4 AS n_prev,
           CASE WHEN count(weekly_units) OVER w4 = 4 THEN 1 + avg(weekly_units) OVER w4 ELSE 1.0 END AS forecast
    FROM history
    WINDOW w4 AS (PARTITION BY store_id, sku_id ORDER BY week ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)
)"""

_COVERAGE = _WEEKLY_TABLE + """,
coverage AS (
    SELECT store_id, sku_id, CAST(count(*) AS BIGINT) AS weeks_observed,
           100.0 * count(*) / (SELECT count(*) FROM (SELECT DISTINCT week FROM weekly)) AS coverage_pct
    FROM (SELECT DISTINCT store_id, sku_id, week FROM weekly)
    GROUP BY 1, 2
)"""

# Trimmed, lower-cased, composed region per store; null when listings disagree.
_REGIONS = """
store_regions AS (
    SELECT store_id,
           CASE WHEN count(DISTINCT r) = 1 AND count(*) = count(r) THEN max(r) END AS region
    FROM (SELECT store_id, nfc_normalize(lower(trim(region))) AS r FROM store_catalog)
    GROUP BY store_id
)"""


def _nearest_rank(values_sql: str, value: str, quantiles: dict[str, float]) -> str:
    picks = ",\n".join(
        f"max(CASE WHEN pos = floor((n - 1) * {q} + 0.5) THEN {value} END) AS {name}"
        for name, q in quantiles.items()
    )
    return f"""(
    SELECT {picks}
    FROM (SELECT {value}, row_number() OVER (ORDER BY {value}) - 1 AS pos, count(*) OVER () AS n
          FROM ({values_sql}) WHERE {value} IS NOT NULL)
)"""


WEEKLY_UNITS_BY_STORE_PRODUCT_WEEK = "WITH" + _WEEKLY_UNITS + "\nSELECT * FROM weekly_units"

WEEKLY_UNITS_SUNDAY_LABEL = """
SELECT store_id, sku_id, CAST(date_trunc('week', sale_date) - INTERVAL 1 DAY AS DATE) AS week,
       CAST(COALESCE(SUM(units), 0) AS BIGINT) AS weekly_units
FROM store_sales_daily GROUP BY 1, 2, 3
"""

WEEKLY_UNITS_FIRST_TEN = "WITH" + _WEEKLY_UNITS + """
SELECT * FROM weekly_units
ORDER BY store_id NULLS FIRST, sku_id NULLS FIRST, week NULLS FIRST LIMIT 10
"""

WEEKLY_TABLE = "WITH" + _WEEKLY_TABLE + "\nSELECT * FROM weekly"

WEEKLY_TABLE_WITH_STOCK = "WITH" + _WEEKLY_UNITS + """
SELECT w.store_id, w.sku_id, w.week, w.weekly_units,
       p.price, p.unit_cost, p.shelf_life_days, p.pack_size, k.opening_stock, s.region, s.market
FROM weekly_units w
LEFT JOIN sku_catalog p ON w.sku_id = p.sku_id
LEFT JOIN store_stock k ON w.store_id = k.store_id AND w.sku_id = k.sku_id
LEFT JOIN store_catalog s ON w.store_id = s.store_id
"""

PRODUCT_CAPS = "WITH" + _CAPS + "\nSELECT * FROM caps"

CLEAN_WEEKLY_TABLE = "WITH" + _CLEAN + "\nSELECT * FROM clean"

ROWS_ABOVE_CAP = "WITH" + _CAPS + """
SELECT CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE w.sku_id IS NOT NULL AND w.weekly_units > c.cap) AS BIGINT) AS n_above_cap,
       CASE WHEN count(*) > 0 THEN
           100.0 * count(*) FILTER (WHERE w.sku_id IS NOT NULL AND w.weekly_units > c.cap) / count(*) END AS pct_above_cap
FROM weekly w LEFT JOIN caps c ON w.sku_id = c.sku_id
"""

PAIR_COVERAGE = "WITH" + _COVERAGE + "\nSELECT * FROM coverage"

COVERAGE_DESCRIPTION = "WITH" + _COVERAGE + """,
q AS """ + _nearest_rank("SELECT coverage_pct FROM coverage", "coverage_pct", {"q25": 0.25, "q50": 0.5, "q75": 0.75}) + """
SELECT CAST(count(*) AS BIGINT) AS count, round(avg(coverage_pct), 9) AS mean,
       round(stddev_samp(coverage_pct), 9) AS std,
       min(coverage_pct) AS min, (SELECT q25 FROM q) AS q25, (SELECT q50 FROM q) AS q50,
       (SELECT q75 FROM q) AS q75, max(coverage_pct) AS max
FROM coverage
"""

LOW_COVERAGE_PAIRS = "WITH" + _COVERAGE + """
SELECT CAST(count(*) AS BIGINT) AS n_pairs, CAST(count(*) FILTER (WHERE coverage_pct < 10) AS BIGINT) AS n_low
FROM coverage
"""

BASELINE_FORECAST = "WITH" + _CLEAN + "\nSELECT store_id, sku_id, week, weekly_units, forecast FROM forecast"

HORIZON_WEEKS = "WITH" + _CLEAN + """
SELECT CAST(row_number() OVER (ORDER BY week) AS INTEGER) AS horizon_index, week
FROM (SELECT DISTINCT week FROM history ORDER BY week DESC LIMIT 12)
"""

FORECAST_ERROR_BY_PRODUCT = "WITH" + _CLEAN + """
SELECT sku_id, CAST(count(*) AS BIGINT) AS n_rows, avg(abs(forecast - weekly_units)) AS mae,
       avg(forecast - weekly_units) AS bias, sum(weekly_units) AS actual_total, sum(forecast) AS forecast_total
FROM forecast WHERE n_prev = 4 GROUP BY sku_id
"""

SALES_OVERVIEW = """
SELECT min(sale_date) AS first_date, max(sale_date) AS last_date,
       CAST((SELECT count(*) FROM (SELECT DISTINCT store_id FROM store_sales_daily)) AS BIGINT) AS n_stores,
       CAST((SELECT count(*) FROM (SELECT DISTINCT sku_id FROM store_sales_daily)) AS BIGINT) AS n_skus,
       CAST(count(*) AS BIGINT) AS n_rows
FROM store_sales_daily
"""

SALES_NULL_COUNTS = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count "
    "FROM store_sales_daily"
    for c in ["store_id", "sku_id", "sale_date", "units", "source_file", "loaded_at"]
)

UNITS_DISTRIBUTION = "WITH q AS " + _nearest_rank(
    "SELECT units FROM store_sales_daily", "units", {"p95": 0.95, "p99": 0.99}
) + """
SELECT round(avg(units), 9) AS mean, median(units) AS median, round(stddev_samp(units), 9) AS std,
       min(units) AS min, max(units) AS max,
       CAST((SELECT p95 FROM q) AS INTEGER) AS p95, CAST((SELECT p99 FROM q) AS INTEGER) AS p99
FROM store_sales_daily
"""

WEEKLY_UNITS_DESCRIPTION = "WITH" + _WEEKLY_TABLE + """,
q AS """ + _nearest_rank("SELECT weekly_units FROM weekly", "weekly_units", {"q25": 0.25, "q50": 0.5, "q75": 0.75}) + """
SELECT CAST(count(weekly_units) AS BIGINT) AS count,
       CAST(count(*) FILTER (WHERE weekly_units IS NULL) AS BIGINT) AS null_count,
       round(avg(weekly_units), 9) AS mean, round(stddev_samp(weekly_units), 9) AS std,
       CAST(min(weekly_units) AS BIGINT) AS min,
       CAST((SELECT q25 FROM q) AS BIGINT) AS q25, CAST((SELECT q50 FROM q) AS BIGINT) AS q50,
       CAST((SELECT q75 FROM q) AS BIGINT) AS q75, CAST(max(weekly_units) AS BIGINT) AS max
FROM weekly
"""

WEEKLY_OVERVIEW = "WITH" + _WEEKLY_TABLE + """
SELECT CAST(count(*) AS BIGINT) AS n_rows, min(week) AS first_week, max(week) AS last_week,
       CAST((SELECT count(*) FROM (SELECT DISTINCT week FROM weekly)) AS BIGINT) AS n_weeks,
       CAST((SELECT count(*) FROM (SELECT DISTINCT store_id FROM weekly)) AS BIGINT) AS n_stores,
       CAST((SELECT count(*) FROM (SELECT DISTINCT sku_id FROM weekly)) AS BIGINT) AS n_skus
FROM weekly
"""

CATALOG_TABLE_SIZES = """
SELECT 'sku_catalog' AS table_name, CAST(count(*) AS BIGINT) AS n_rows, 5 AS n_columns FROM sku_catalog
UNION ALL SELECT 'store_catalog', CAST(count(*) AS BIGINT), 3 FROM store_catalog
UNION ALL SELECT 'store_stock', CAST(count(*) AS BIGINT), 3 FROM store_stock
"""

PAIR_CENSUS = """
WITH c AS (
    SELECT (SELECT count(*) FROM (SELECT DISTINCT store_id, sku_id FROM store_sales_daily)) AS sales_pairs,
           (SELECT count(*) FROM (SELECT DISTINCT store_id, sku_id FROM store_stock)) AS stock_pairs,
           (SELECT count(DISTINCT sku_id) FROM sku_catalog) * (SELECT count(DISTINCT store_id) FROM store_catalog)
               AS possible_pairs
)
SELECT CAST(sales_pairs AS BIGINT) AS sales_pairs, CAST(stock_pairs AS BIGINT) AS stock_pairs,
       CAST(possible_pairs AS BIGINT) AS possible_pairs,
       CASE WHEN possible_pairs > 0 THEN 100.0 * sales_pairs / possible_pairs END AS sales_pct,
       CASE WHEN possible_pairs > 0 THEN 100.0 * stock_pairs / possible_pairs END AS stock_pct
FROM c
"""

STOCKED_PAIRS_WITHOUT_SALES = """
SELECT store_id, sku_id, CAST(count(*) AS BIGINT) AS n_stock_rows, sum(opening_stock) AS total_stock
FROM store_stock k
WHERE NOT EXISTS (SELECT 1 FROM store_sales_daily s WHERE s.store_id = k.store_id AND s.sku_id = k.sku_id)
GROUP BY 1, 2
"""

SALES_PAIRS = """
SELECT store_id, sku_id, min(sale_date) AS first_date, max(sale_date) AS last_date, CAST(count(*) AS BIGINT) AS n_rows
FROM store_sales_daily GROUP BY 1, 2
"""

REPEATED_SALE_KEYS = """
WITH v AS (
    SELECT * FROM store_sales_daily WHERE store_id IS NOT NULL AND sku_id IS NOT NULL AND sale_date IS NOT NULL
),
d AS (
    SELECT store_id, sku_id, sale_date, count(*) AS n_distinct_rows
    FROM (SELECT DISTINCT * FROM v) GROUP BY 1, 2, 3
)
SELECT v.store_id, v.sku_id, v.sale_date, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT v.units) + max(CASE WHEN v.units IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct_units,
       CAST(count(DISTINCT v.source_file) AS BIGINT) AS n_files,
       CAST(count(*) - max(d.n_distinct_rows) AS BIGINT) AS n_exact_repeats,
       CAST(COALESCE(sum(v.units), 0) AS BIGINT) AS total_units
FROM v JOIN d ON v.store_id = d.store_id AND v.sku_id = d.sku_id AND v.sale_date = d.sale_date
GROUP BY 1, 2, 3 HAVING count(*) > 1
"""

STOCK_CENSUS = """
SELECT CAST(count(*) AS BIGINT) AS n_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT store_id, sku_id FROM store_stock)) AS BIGINT) AS n_pairs,
       CAST(count(*) FILTER (WHERE opening_stock IS NULL) AS BIGINT) AS n_null,
       CAST(count(*) FILTER (WHERE opening_stock < 0) AS BIGINT) AS n_negative,
       CAST(count(*) FILTER (WHERE opening_stock = 0) AS BIGINT) AS n_zero,
       CAST(count(*) FILTER (WHERE opening_stock > 0) AS BIGINT) AS n_positive,
       CAST(count(*) FILTER (WHERE opening_stock <> floor(opening_stock)) AS BIGINT) AS n_fractional,
       COALESCE(sum(opening_stock) FILTER (WHERE opening_stock > 0), 0.0) AS total_positive
FROM store_stock
"""

SHELF_LIFE_FREQUENCIES = """
SELECT shelf_life_days, CAST(count(*) AS BIGINT) AS n_products FROM sku_catalog
GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

PACK_SIZE_FREQUENCIES = """
SELECT pack_size, CAST(count(*) AS BIGINT) AS n_products FROM sku_catalog
GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

_MARGIN = """CASE WHEN price IS NOT NULL AND price <> 0 AND unit_cost IS NOT NULL
             THEN (price - unit_cost) / price * 100 END"""

PRODUCT_MARGINS = f"SELECT sku_id, price, unit_cost, {_MARGIN} AS margin_pct FROM sku_catalog"

TOP_FIVE_MARGINS = f"""
SELECT CAST(rank AS INTEGER) AS rank, sku_id, price, unit_cost, margin_pct FROM (
    SELECT row_number() OVER (ORDER BY margin_pct DESC NULLS LAST, sku_id, price DESC) AS rank, *
    FROM (SELECT sku_id, price, unit_cost, {_MARGIN} AS margin_pct FROM sku_catalog)
) WHERE rank <= 5
"""

CATALOG_KEY_CONFLICTS = """
WITH p AS (
    SELECT sku_id, count(*) AS n_rows FROM sku_catalog GROUP BY 1 HAVING count(*) > 1
), pd AS (
    SELECT sku_id, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM sku_catalog) GROUP BY 1
), s AS (
    SELECT store_id, count(*) AS n_rows FROM store_catalog GROUP BY 1 HAVING count(*) > 1
), sd AS (
    SELECT store_id, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM store_catalog) GROUP BY 1
), k AS (
    SELECT store_id, sku_id, count(*) AS n_rows FROM store_stock GROUP BY 1, 2 HAVING count(*) > 1
), kd AS (
    SELECT store_id, sku_id, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM store_stock) GROUP BY 1, 2
)
SELECT 'sku_catalog' AS table_name, CAST(NULL AS BIGINT) AS store_id, p.sku_id,
       CAST(n_rows AS BIGINT) AS n_rows, CAST(n_distinct AS BIGINT) AS n_distinct, n_distinct > 1 AS conflicting
FROM p JOIN pd USING (sku_id)
UNION ALL
SELECT 'store_catalog', s.store_id, CAST(NULL AS BIGINT), CAST(n_rows AS BIGINT), CAST(n_distinct AS BIGINT), n_distinct > 1
FROM s JOIN sd USING (store_id)
UNION ALL
SELECT 'store_stock', k.store_id, k.sku_id, CAST(n_rows AS BIGINT), CAST(n_distinct AS BIGINT), n_distinct > 1
FROM k JOIN kd USING (store_id, sku_id)
"""

PRODUCT_ROW_ISSUES = """
SELECT sku_id, 'price_missing' AS issue FROM sku_catalog WHERE price IS NULL OR price = 0
UNION ALL SELECT sku_id, 'cost_missing' FROM sku_catalog WHERE unit_cost IS NULL
UNION ALL SELECT sku_id, 'cost_not_below_price' FROM sku_catalog WHERE price > 0 AND unit_cost >= price
UNION ALL SELECT sku_id, 'pack_missing' FROM sku_catalog WHERE pack_size IS NULL OR pack_size = 0
UNION ALL SELECT sku_id, 'shelf_life_missing' FROM sku_catalog WHERE shelf_life_days IS NULL OR shelf_life_days = 0
"""

WEEKLY_UNITS_BY_REGION = "WITH" + _REGIONS + """
SELECT r.region, CAST(date_trunc('week', s.sale_date) AS DATE) AS week,
       CAST(COALESCE(sum(s.units), 0) AS BIGINT) AS units,
       CAST(count(DISTINCT s.store_id) AS BIGINT) AS n_stores, CAST(count(DISTINCT s.sku_id) AS BIGINT) AS n_skus
FROM store_sales_daily s LEFT JOIN store_regions r ON s.store_id = r.store_id
WHERE s.sale_date IS NOT NULL
GROUP BY 1, 2
"""

PRODUCT_WEEKLY_UNITS = """
SELECT sku_id, CAST(date_trunc('week', sale_date) AS DATE) AS week,
       CAST(COALESCE(sum(units), 0) AS BIGINT) AS units,
       CAST(count(DISTINCT store_id) AS BIGINT) AS n_stores, CAST(count(*) AS BIGINT) AS n_rows
FROM store_sales_daily WHERE sku_id IS NOT NULL AND sale_date IS NOT NULL
GROUP BY 1, 2
"""

PAIR_WEEK_GAPS = "WITH" + _WEEKLY_UNITS + """,
w AS (
    SELECT store_id, sku_id, week,
           datediff('day', lag(week) OVER (PARTITION BY store_id, sku_id ORDER BY week), week) / 7 - 1 AS gap
    FROM weekly_units WHERE store_id IS NOT NULL AND sku_id IS NOT NULL AND week IS NOT NULL
)
SELECT store_id, sku_id, min(week) AS first_week, max(week) AS last_week,
       CAST(datediff('day', min(week), max(week)) / 7 + 1 AS BIGINT) AS weeks_in_span,
       CAST(count(*) AS BIGINT) AS weeks_observed,
       CAST(datediff('day', min(week), max(week)) / 7 + 1 - count(*) AS BIGINT) AS weeks_missing,
       CAST(COALESCE(max(gap), 0) AS BIGINT) AS longest_gap
FROM w GROUP BY 1, 2
"""

# Raw extract lines, bound by header name, with the first failing check.
_TEXT_LINES = """
t AS (
    SELECT file_name, line_no, line, regexp_replace(line, '\\r$', '') AS txt FROM sales_text_lines
),
h AS (
    SELECT file_name, list_transform(string_split(txt, '|'), lambda x: trim(x)) AS header FROM t WHERE line_no = 1
),
d AS (
    SELECT t.file_name, t.line_no, t.line, string_split(t.txt, '|') AS f, h.header,
           COALESCE(list_position(h.header, 'Loc'), 0) AS p_loc, COALESCE(list_position(h.header, 'Sku'), 0) AS p_sku,
           COALESCE(list_position(h.header, 'Fecha'), 0) AS p_day, COALESCE(list_position(h.header, 'Uni'), 0) AS p_uni
    FROM t LEFT JOIN h ON t.file_name = h.file_name
    WHERE t.line_no <> 1 AND trim(t.txt) <> ''
),
v AS (
    SELECT *, trim(f[p_loc]) AS loc, trim(f[p_sku]) AS sku, trim(f[p_day]) AS day, trim(f[p_uni]) AS uni FROM d
),
c AS (
    SELECT file_name, line_no, line,
           CASE WHEN regexp_full_match(loc, '-?[0-9]+') THEN TRY_CAST(loc AS BIGINT) END AS store_id,
           CASE WHEN regexp_full_match(sku, '-?[0-9]+') THEN TRY_CAST(sku AS BIGINT) END AS sku_id,
           CASE WHEN regexp_full_match(day, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(day, '%Y-%m-%d') AS DATE) END AS sale_date,
           CASE WHEN regexp_full_match(uni, '-?[0-9]+') THEN TRY_CAST(uni AS INTEGER) END AS units,
           header IS NOT NULL AND p_loc > 0 AND p_sku > 0 AND p_day > 0 AND p_uni > 0 AS header_ok,
           len(f) = len(header) AS count_ok, uni
    FROM v
),
classified AS (
    SELECT *, CASE
        WHEN NOT header_ok THEN 'bad_header'
        WHEN NOT count_ok THEN 'field_count'
        WHEN store_id IS NULL THEN 'bad_store'
        WHEN sku_id IS NULL THEN 'bad_sku'
        WHEN sale_date IS NULL THEN 'bad_date'
        WHEN uni <> '' AND units IS NULL THEN 'bad_units'
    END AS reason
    FROM c
)"""

SALES_TEXT_VALID_ROWS = "WITH" + _TEXT_LINES + """
SELECT file_name, CAST(line_no AS INTEGER) AS line_no, store_id, sku_id, sale_date, units
FROM classified WHERE reason IS NULL
"""

SALES_TEXT_REJECTED_LINES = "WITH" + _TEXT_LINES + """
SELECT file_name, CAST(line_no AS INTEGER) AS line_no, reason, line FROM classified WHERE reason IS NOT NULL
"""

WEEKLY_TABLE_FROM_TEXT = "WITH" + _TEXT_LINES + """,
wu AS (
    SELECT store_id, sku_id, CAST(date_trunc('week', sale_date) AS DATE) AS week,
           CAST(COALESCE(sum(units), 0) AS BIGINT) AS weekly_units
    FROM classified WHERE reason IS NULL GROUP BY 1, 2, 3
)
SELECT w.store_id, w.sku_id, w.week, w.weekly_units,
       p.price, p.unit_cost, p.shelf_life_days, p.pack_size, s.region, s.market
FROM wu w
LEFT JOIN sku_catalog p ON w.sku_id = p.sku_id
LEFT JOIN store_catalog s ON w.store_id = s.store_id
"""

FORECAST_ERROR_BY_HORIZON_WEEK = "WITH" + _CLEAN + """,
horizon AS (SELECT DISTINCT week FROM history ORDER BY week DESC LIMIT 12)
SELECT week, CAST(count(*) AS BIGINT) AS n_rows, avg(abs(forecast - weekly_units)) AS mae,
       avg(forecast - weekly_units) AS bias, sum(weekly_units) AS actual_total, sum(forecast) AS forecast_total
FROM forecast WHERE n_prev = 4 AND week IN (SELECT week FROM horizon) GROUP BY week
"""

# The ledger as a recursive query over horizon weeks, tracking units received
# so far (as a list, for the expiry look-back) and units gone. Catalog rows
# are numbered in scan order, which for these single-row-group files is the
# order they are stored in; the later listing wins.
_LEDGER = _CLEAN + """,
horizon AS (
    SELECT week, CAST(row_number() OVER (ORDER BY week) AS INTEGER) AS idx
    FROM (SELECT DISTINCT week FROM history ORDER BY week DESC LIMIT 12)
),
pairs AS (SELECT DISTINCT store_id, sku_id FROM history),
numbered_products AS (SELECT *, row_number() OVER () AS rn FROM sku_catalog),
products AS (
    SELECT sku_id, price, unit_cost, shelf_life_days, pack_size FROM (
        SELECT *, row_number() OVER (PARTITION BY sku_id ORDER BY rn DESC) AS k FROM numbered_products
        WHERE sku_id IS NOT NULL
    ) WHERE k = 1
),
numbered_stock AS (SELECT *, row_number() OVER () AS rn FROM store_stock),
stock AS (
    SELECT store_id, sku_id, opening_stock FROM (
        SELECT *, row_number() OVER (PARTITION BY store_id, sku_id ORDER BY rn DESC) AS k FROM numbered_stock
    ) WHERE k = 1
),
grid AS (
    SELECT p.store_id, p.sku_id, h.idx, h.week,
           COALESCE(f.forecast, 1.0) AS forecast, COALESCE(f.weekly_units, 0.0) AS demand,
           CAST(COALESCE(NULLIF(pr.pack_size, 0), 1) AS INTEGER) AS pack_size,
           CAST(greatest(1, ceil(COALESCE(NULLIF(pr.shelf_life_days, 0), 7) / 7.0)) AS INTEGER) AS life_weeks,
           COALESCE(pr.price, 0.0) AS price, COALESCE(pr.unit_cost, 0.0) AS unit_cost,
           COALESCE(s.opening_stock, 0.0) AS opening_stock
    FROM pairs p CROSS JOIN horizon h
    LEFT JOIN forecast f ON f.store_id = p.store_id AND f.sku_id = p.sku_id AND f.week = h.week
    LEFT JOIN products pr ON pr.sku_id = p.sku_id
    LEFT JOIN stock s ON s.store_id = p.store_id AND s.sku_id = p.sku_id
),
replay AS (
    SELECT store_id, sku_id, 0 AS idx, [greatest(opening_stock, 0.0)] AS received, CAST(0 AS DOUBLE) AS gone,
           CAST(NULL AS DATE) AS week, CAST(NULL AS DOUBLE) AS forecast, CAST(NULL AS BIGINT) AS order_qty,
           CAST(NULL AS DOUBLE) AS demand, CAST(NULL AS DOUBLE) AS sold, CAST(NULL AS DOUBLE) AS waste,
           CAST(NULL AS DOUBLE) AS price, CAST(NULL AS DOUBLE) AS unit_cost
    FROM grid WHERE idx = 1
    UNION ALL
    SELECT r.store_id, r.sku_id, g.idx, list_append(r.received, r.received[-1] + o.q), r.gone + s.sold + w.waste,
           g.week, g.forecast, o.q, g.demand, s.sold, w.waste, g.price, g.unit_cost
    FROM replay r
    JOIN grid g ON g.store_id = r.store_id AND g.sku_id = r.sku_id AND g.idx = r.idx + 1,
    LATERAL (SELECT CAST(ceil(greatest(0.0, g.forecast - (r.received[-1] - r.gone)) / g.pack_size) * g.pack_size
                         AS BIGINT) AS q) o,
    LATERAL (SELECT least(greatest(g.demand, 0.0), r.received[-1] + o.q - r.gone) AS sold) s,
    LATERAL (SELECT CASE WHEN g.idx >= g.life_weeks
                         THEN greatest(0.0, list_append(r.received, r.received[-1] + o.q)[g.idx - g.life_weeks + 2]
                                            - r.gone - s.sold)
                         ELSE 0.0 END AS waste) w
),
ledger AS (
    SELECT store_id, sku_id, week, round_even(forecast, 2) AS forecast, order_qty, demand, sold, waste,
           received[-1] - gone AS closing_stock,
           round_even(sold * (price - unit_cost) - waste * unit_cost, 2) AS profit
    FROM replay WHERE idx > 0
)"""

LEDGER = "WITH RECURSIVE" + _LEDGER + "\nSELECT * FROM ledger"

PLANNING_GRID = "WITH RECURSIVE" + _LEDGER + """
SELECT store_id, sku_id, week, forecast, demand, opening_stock, pack_size, life_weeks, price, unit_cost FROM grid
"""

POLICY_TOTALS = "WITH RECURSIVE" + _LEDGER + """
SELECT COALESCE(sum(demand), 0.0) AS demand, COALESCE(sum(sold), 0.0) AS sold,
       COALESCE(sum(waste), 0.0) AS waste, COALESCE(round(sum(profit), 2), 0.0) AS profit,
       100.0 * COALESCE(sum(sold), 0.0) / greatest(1.0, COALESCE(sum(demand), 0.0)) AS fill_rate_pct
FROM ledger
"""

LEDGER_TOTALS_BY_PRODUCT = "WITH RECURSIVE" + _LEDGER + """
SELECT sku_id, CAST(count(DISTINCT store_id) AS BIGINT) AS n_pairs, sum(demand) AS demand, sum(sold) AS sold,
       sum(waste) AS waste, round(sum(profit), 2) AS profit, 100.0 * sum(sold) / greatest(1.0, sum(demand)) AS fill_rate_pct
FROM ledger GROUP BY sku_id
"""

LEDGER_TOTALS_BY_REGION = "WITH RECURSIVE" + _LEDGER + "," + _REGIONS + """
SELECT r.region, CAST(count(DISTINCT l.store_id) AS BIGINT) AS n_stores, sum(demand) AS demand, sum(sold) AS sold,
       sum(waste) AS waste, round(sum(profit), 2) AS profit, 100.0 * sum(sold) / greatest(1.0, sum(demand)) AS fill_rate_pct
FROM ledger l LEFT JOIN store_regions r ON l.store_id = r.store_id GROUP BY r.region
"""

LEDGER_TOTALS_BY_WEEK = "WITH RECURSIVE" + _LEDGER + """
SELECT week, CAST(sum(order_qty) AS BIGINT) AS orders, sum(closing_stock) AS closing_stock, sum(demand) AS demand,
       sum(sold) AS sold, sum(waste) AS waste, round(sum(profit), 2) AS profit,
       100.0 * sum(sold) / greatest(1.0, sum(demand)) AS fill_rate_pct
FROM ledger GROUP BY week
"""

LEDGER_TOTALS_BY_PAIR = "WITH RECURSIVE" + _LEDGER + """
SELECT store_id, sku_id, CAST(sum(order_qty) AS BIGINT) AS orders, arg_max(closing_stock, week) AS final_stock,
       sum(demand) AS demand, sum(sold) AS sold, sum(waste) AS waste, round(sum(profit), 2) AS profit,
       100.0 * sum(sold) / greatest(1.0, sum(demand)) AS fill_rate_pct
FROM ledger GROUP BY store_id, sku_id
"""

DORMANT_PAIRS = "WITH RECURSIVE" + _LEDGER + """
SELECT h.store_id, h.sku_id, max(h.week) AS last_week,
       (SELECT CAST(sum(order_qty) AS BIGINT) FROM ledger l WHERE l.store_id = h.store_id AND l.sku_id = h.sku_id) AS orders,
       (SELECT sum(waste) FROM ledger l WHERE l.store_id = h.store_id AND l.sku_id = h.sku_id) AS waste,
       (SELECT round(sum(profit), 2) FROM ledger l WHERE l.store_id = h.store_id AND l.sku_id = h.sku_id) AS profit
FROM history h GROUP BY h.store_id, h.sku_id
HAVING count(*) FILTER (WHERE h.week IN (SELECT week FROM horizon)) = 0
"""

PRODUCT_PARAMETERS = """
WITH numbered AS (SELECT *, row_number() OVER () AS rn FROM sku_catalog),
last_row AS (
    SELECT sku_id, price, unit_cost, shelf_life_days, pack_size FROM (
        SELECT *, row_number() OVER (PARTITION BY sku_id ORDER BY rn DESC) AS k FROM numbered WHERE sku_id IS NOT NULL
    ) WHERE k = 1
),
everyone AS (
    SELECT sku_id FROM store_sales_daily WHERE sku_id IS NOT NULL
    UNION SELECT sku_id FROM last_row
)
SELECT e.sku_id, l.sku_id IS NOT NULL AS listed,
       CAST(COALESCE(NULLIF(l.pack_size, 0), 1) AS INTEGER) AS pack_size,
       CAST(COALESCE(NULLIF(l.shelf_life_days, 0), 7) AS INTEGER) AS shelf_life_days,
       CAST(greatest(1, ceil(COALESCE(NULLIF(l.shelf_life_days, 0), 7) / 7.0)) AS INTEGER) AS life_weeks,
       COALESCE(l.price, 0.0) AS price, COALESCE(l.unit_cost, 0.0) AS unit_cost
FROM everyone e LEFT JOIN last_row l ON e.sku_id = l.sku_id
"""

WASTE_BY_SHELF_LIFE = "WITH RECURSIVE" + _LEDGER + """,
lives AS (
    SELECT sku_id, CAST(greatest(1, ceil(COALESCE(NULLIF(shelf_life_days, 0), 7) / 7.0)) AS INTEGER) AS life_weeks
    FROM products
),
tagged AS (SELECT l.*, COALESCE(v.life_weeks, 1) AS life_weeks FROM ledger l LEFT JOIN lives v ON l.sku_id = v.sku_id)
SELECT life_weeks, CAST(count(DISTINCT sku_id) AS BIGINT) AS n_skus, CAST(sum(order_qty) AS BIGINT) AS orders,
       sum(demand) AS demand, sum(sold) AS sold, sum(waste) AS waste, round(sum(profit), 2) AS profit,
       CASE WHEN sum(order_qty) > 0 THEN 100.0 * sum(waste) / sum(order_qty) END AS waste_pct_of_orders,
       100.0 * sum(sold) / greatest(1.0, sum(demand)) AS fill_rate_pct
FROM tagged GROUP BY life_weeks
"""


def _window_totals(window: int) -> str:
    """Ledger totals with the forecast averaging ``window`` previous rows."""
    body = _LEDGER.replace(
        "ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING", f"ROWS BETWEEN {window} PRECEDING AND 1 PRECEDING"
    ).replace("OVER w4 = 4 THEN", f"OVER w4 = {window} THEN")
    return f"""(WITH RECURSIVE{body}
    SELECT CAST({window} AS INTEGER) AS window, CAST(sum(order_qty) AS BIGINT) AS orders, sum(demand) AS demand,
           sum(sold) AS sold, sum(waste) AS waste, round(sum(profit), 2) AS profit,
           100.0 * sum(sold) / greatest(1.0, sum(demand)) AS fill_rate_pct
    FROM ledger)"""


FORECAST_WINDOW_TOTALS = "\nUNION ALL\n".join(_window_totals(w) for w in (2, 4, 8, 12))

WEEKLY_UNITS_STATES = """
WITH loads AS (
    SELECT DISTINCT store_id, sku_id, CAST(date_trunc('week', sale_date) AS DATE) AS week, loaded_at FROM store_sales_daily
),
sums AS (
    SELECT l.store_id, l.sku_id, l.week, l.loaded_at, CAST(COALESCE(sum(s.units), 0) AS BIGINT) AS weekly_units
    FROM loads l JOIN store_sales_daily s
      ON s.store_id IS NOT DISTINCT FROM l.store_id AND s.sku_id IS NOT DISTINCT FROM l.sku_id
     AND CAST(date_trunc('week', s.sale_date) AS DATE) IS NOT DISTINCT FROM l.week AND s.loaded_at <= l.loaded_at
    GROUP BY ALL
),
states AS (
    SELECT *, lag(weekly_units) OVER (PARTITION BY store_id, sku_id, week ORDER BY loaded_at) AS before FROM sums
)
SELECT store_id, sku_id, week, loaded_at AS valid_from,
       lead(loaded_at) OVER (PARTITION BY store_id, sku_id, week ORDER BY loaded_at) AS valid_to, weekly_units
FROM states WHERE before IS NULL OR before <> weekly_units
"""

_PLACES = """
places AS (
    SELECT store_id, CASE WHEN count(DISTINCT r) = 1 AND count(*) = count(r) THEN max(r) END AS region,
           CASE WHEN count(DISTINCT m) = 1 AND count(*) = count(m) THEN max(m) END AS market
    FROM (SELECT store_id, nfc_normalize(lower(trim(region))) AS r, nfc_normalize(lower(trim(market))) AS m FROM store_catalog)
    GROUP BY store_id
),
placed AS (
    SELECT s.*, CAST(date_trunc('week', sale_date) AS DATE) AS week, region, market
    FROM store_sales_daily s LEFT JOIN places p ON s.store_id = p.store_id
)"""


def _level_totals(level: str, places: str, by_sku: bool, by_week: bool) -> str:
    region, market = ("region" if places else "NULL::VARCHAR"), ("market" if "market" in places else "NULL::VARCHAR")
    return f"""SELECT '{level}' AS place_level, {by_sku} AS by_sku, {by_week} AS by_week, {region} AS region, {market} AS market,
       {"sku_id" if by_sku else "NULL::BIGINT"} AS sku_id, {"week" if by_week else "NULL::DATE"} AS week,
       CAST(COALESCE(sum(units), 0) AS BIGINT) AS units, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT store_id) AS BIGINT) AS n_stores
FROM placed GROUP BY ALL"""


SALES_TOTALS_BY_LEVEL = "WITH" + _PLACES + "\n" + "\nUNION ALL\n".join(
    _level_totals(level, places, by_sku, by_week)
    for level, places in (("all", ""), ("region", "region"), ("market", "region, market"))
    for by_sku in (False, True) for by_week in (False, True)
)


def _unlisted(kind: str, key: str, catalog: str) -> str:
    return f"""SELECT '{kind}' AS kind, {key} AS id, CAST(sum(sold) AS BIGINT) AS n_sales_rows,
       CAST(COALESCE(sum(units), 0) AS BIGINT) AS units, CAST(sum(1 - sold) AS BIGINT) AS n_stock_rows
FROM (SELECT {key}, units, 1 AS sold FROM store_sales_daily UNION ALL SELECT {key}, NULL, 0 FROM store_stock)
WHERE {key} IS NOT NULL AND {key} NOT IN (SELECT {key} FROM {catalog}) GROUP BY {key}"""


UNLISTED_KEYS = _unlisted("store", "store_id", "store_catalog") + "\nUNION ALL\n" + _unlisted("product", "sku_id", "sku_catalog")

RECONCILED_FORECASTS = "WITH" + _CLEAN + "," + _REGIONS + """,
placed AS (SELECT h.*, r.region FROM history h LEFT JOIN store_regions r ON h.store_id = r.store_id),
series AS (
    SELECT 'store' AS level, sku_id, region, store_id, week, weekly_units FROM placed
    UNION ALL SELECT 'region', sku_id, region, NULL, week, sum(weekly_units) FROM placed GROUP BY ALL
    UNION ALL SELECT 'product', sku_id, NULL, NULL, week, sum(weekly_units) FROM placed GROUP BY ALL
),
base AS (
    SELECT level, sku_id, region, store_id, CASE WHEN count(*) = 4 THEN avg(weekly_units) ELSE 0.0 END AS b
    FROM (SELECT * FROM series QUALIFY row_number() OVER (PARTITION BY level, sku_id, region, store_id ORDER BY week DESC) <= 4)
    GROUP BY ALL
),
-- Setting the derivative for each store to zero gives each region's forecast from the product's, and that from its sums.
regions AS (
    SELECT r.sku_id, r.region, r.b AS r, sum(s.b) AS total, count(*) AS n
    FROM base r JOIN base s ON s.level = 'store' AND s.sku_id = r.sku_id AND s.region IS NOT DISTINCT FROM r.region
    WHERE r.level = 'region' GROUP BY ALL
),
products AS (
    SELECT p.sku_id, p.b AS p, (sum((total + n * r) / (1 + n)) + p.b * sum(n / (1 + n))) / (1 + sum(n / (1 + n))) AS x
    FROM base p JOIN regions USING (sku_id) WHERE p.level = 'product' GROUP BY p.sku_id, p.b
),
region_forecasts AS (SELECT g.*, p, x, (total + n * r - n * (x - p)) / (1 + n) AS y FROM regions g JOIN products USING (sku_id))
SELECT 'store' AS level, s.sku_id, s.region, s.store_id, s.b AS base_forecast, s.b - (y - r) - (x - p) AS forecast
FROM base s JOIN region_forecasts g ON s.sku_id = g.sku_id AND s.region IS NOT DISTINCT FROM g.region WHERE s.level = 'store'
UNION ALL SELECT 'region', sku_id, region, NULL, r, y FROM region_forecasts
UNION ALL SELECT 'product', sku_id, NULL, NULL, p, x FROM products
"""
