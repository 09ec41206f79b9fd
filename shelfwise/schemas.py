"""Names of the input tables and the column layout of every stored table."""

SALES = "store_sales_daily"
SALES_TEXT = "sales_text_lines"
PRODUCTS = "sku_catalog"
STORES = "store_catalog"
STOCK = "store_stock"
WORKBOOKS = "catalog_workbooks"

PAIR = ["store_id", "sku_id"]

SALES_COLUMNS = ["store_id", "sku_id", "sale_date", "units", "source_file", "loaded_at"]
PRODUCT_COLUMNS = ["sku_id", "price", "unit_cost", "shelf_life_days", "pack_size"]
STORE_COLUMNS = ["store_id", "region", "market"]
STOCK_COLUMNS = ["store_id", "sku_id", "opening_stock"]

WEEKLY_COLUMNS = [
    "store_id", "sku_id", "week", "weekly_units",
    "price", "unit_cost", "shelf_life_days", "pack_size", "region", "market",
]

LEDGER_COLUMNS = [
    "store_id", "sku_id", "week", "forecast", "order_qty", "demand",
    "sold", "waste", "closing_stock", "profit",
]
