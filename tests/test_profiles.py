"""Profiles and catalog checks on small made-up tables, with results worked out by hand."""

import datetime

import pytest

from shelfwise.operators import catalogs, profiling, quality, series

D = datetime.date


@pytest.fixture(scope="module")
def made(spark):
    """Made-up tables with nulls, exact repeats and keys listed twice."""
    return {
        "sales": spark.createDataFrame([(1, 1), (1, 1), (1, 2), (None, 1), (None, 1)], "store_id bigint, sku_id bigint"),
        "stock": spark.createDataFrame(
            [(1, 1, 4.0), (2, 1, None), (2, 2, 1.5), (2, 2, None), (3, 1, -1.0), (3, 1, -1.0), (3, 2, 0.0)],
            "store_id bigint, sku_id bigint, opening_stock double",
        ),
        "products": spark.createDataFrame(
            [(1, 10.0, 5.0, 7, 1), (1, 12.0, 5.0, 7, 1), (2, 0.0, 5.0, None, 0), (3, 4.0, 4.0, 7, 1), (4, 8.0, None, 0, None), (5, 8.0, 2.0, 7, 1)],
            "sku_id bigint, price double, unit_cost double, shelf_life_days int, pack_size int",
        ),
        "stores": spark.createDataFrame([(1, "a", None), (1, "a", None), (2, "b", "m")], "store_id bigint, region string, market string"),
    }


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_pairs_sold_and_stocked_against_possible_ones(made):
    row = profiling.pair_census(made["sales"], made["stock"], made["products"], made["stores"]).first()
    assert tuple(row) == (3, 5, 10, 30.0, 50.0)


def test_stocked_pairs_that_never_sold(made):
    assert _rows(profiling.stock_without_sales(made["stock"], made["sales"])) == [
        (2, 1, 1, None), (2, 2, 2, 1.5), (3, 1, 2, -2.0), (3, 2, 1, 0.0),
    ]


def test_stock_rows_by_sign(made):
    assert tuple(profiling.stock_census(made["stock"]).first()) == (7, 5, 2, 2, 1, 2, 1, 5.5)


def test_keys_listed_twice(made):
    assert _rows(catalogs.catalog_key_conflicts(made["products"], made["stores"], made["stock"])) == [
        ("sku_catalog", None, 1, 2, 2, True),
        ("store_catalog", 1, None, 2, 1, False),
        ("store_stock", 2, 2, 2, 2, True),
        ("store_stock", 3, 1, 2, 1, False),
    ]


def test_product_rows_with_issues(made):
    assert _rows(catalogs.price_cost_issues(made["products"])) == [
        (2, "pack_missing"), (2, "price_missing"), (2, "shelf_life_missing"), (3, "cost_not_below_price"),
        (4, "cost_missing"), (4, "pack_missing"), (4, "shelf_life_missing"),
    ]


def test_best_margins(made):
    got = catalogs.top_margin_products(made["products"]).orderBy("rank").collect()
    assert [(r["rank"], r.sku_id, r.price) for r in got] == [(1, 5, 8.0), (2, 1, 12.0), (3, 1, 10.0), (4, 3, 4.0), (5, 2, 0.0)]
    assert got[0].margin_pct == 75.0 and got[4].margin_pct is None


def test_weeks_observed_and_missing(spark):
    # Made-up weeks: one pair with a gap of two and one repeated row, one without a week.
    weeks = [D(2019, 5, 6), D(2019, 5, 6), D(2019, 5, 13), D(2019, 6, 3)]
    rows = [(1, 1, w) for w in weeks] + [(2, 1, None), (None, 1, D(2019, 5, 6))]
    weekly = spark.createDataFrame(rows, "store_id bigint, sku_id bigint, week date")
    assert _rows(series.pair_week_gaps(weekly)) == [(1, 1, D(2019, 5, 6), D(2019, 6, 3), 5, 3, 2, 2)]
    assert _rows(quality.pair_coverage(weekly)) == [(1, 1, 3, 75.0), (2, 1, 1, 25.0), (None, 1, 1, 25.0)]
