"""Spreadsheet files as a data source: reading, writing and the stock plan delivered as workbooks."""

import pathlib

import pytest

from shelfwise.operators.catalogs import store_regions
from shelfwise.plans import queries
from shelfwise.sources import tables, workbook_files, workbooks


def _files(folder) -> list[str]:
    return sorted(p.name for p in pathlib.Path(folder).glob("*.xlsx"))


def test_files_give_the_same_cells_as_a_table_of_workbooks(spark, sf0001, scratch_dir):
    books = spark.read.parquet(tables.table_path(sf0001, "catalog_workbooks")).select("file_name", "content")
    for row in books.collect():
        path = pathlib.Path(scratch_dir, row.file_name)
        path.parent.mkdir(exist_ok=True)
        path.write_bytes(row.content)
    wanted = workbooks.workbook_cells(books)
    got = workbook_files.read_cells(spark, scratch_dir)
    assert got.rdd.getNumPartitions() == books.count()
    assert sorted(got.collect()) == sorted(wanted.collect())
    one = workbook_files.read_cells(spark, scratch_dir, "CatSku")
    assert sorted(one.collect()) == sorted(wanted.where("sheet = 'CatSku'").collect())
    sheet, columns = workbooks.PRODUCT_SHEET
    table = workbook_files.read_table(spark, scratch_dir, columns, sheet).drop("sheet")
    assert sorted(map(repr, table.collect())) == sorted(map(repr, workbooks.workbook_products(wanted).collect()))


def test_written_rows_come_back_in_order_over_several_sheets(spark, scratch_dir):
    # Made-up names and values that are awkward in XML or as file names.
    names = [None, "a/b", "A & <B>", "..", "Bajío ", "x" * 5000, "x" * 5001, "(none)", ""]
    rows = [(name, i, i / 3 if i % 4 else None, f" {i}\r\n<&>\"'\t") for name in names for i in range(7)]
    df = spark.createDataFrame(rows, "name string, n long, share double, note string").repartition(5)
    workbook_files.write_workbooks(df, f"{scratch_dir}/out", "name", ["n"], sheet_rows=4)
    assert len(_files(f"{scratch_dir}/out")) == len(names)
    columns = {"name": ("name", "string"), "n": ("n", "bigint"), "share": ("share", "double"), "note": ("note", "string")}
    got = workbook_files.read_table(spark, f"{scratch_dir}/out", columns).collect()
    assert sorted(map(repr, (tuple(r)[3:] for r in got))) == sorted(repr((name or None, *rest)) for name, *rest in rows)
    assert all((r.sheet, r.row_no) == (f"Sheet{r.n // 3 + 1}", r.n % 3 + 2) for r in got)


def test_nothing_to_write_gives_a_folder_without_workbooks(spark, scratch_dir):
    empty = spark.createDataFrame([], "name string, n long")
    workbook_files.write_workbooks(empty, f"{scratch_dir}/out", "name", ["n"])
    assert workbook_files.read_cells(spark, f"{scratch_dir}/out").count() == 0


def test_rows_of_one_file_must_lie_together(spark, scratch_dir):
    spark.dataSource.register(workbook_files.WorkbookFiles)
    apart = spark.createDataFrame([("a", 1), ("b", 2), ("a", 3)], "name string, n long").coalesce(1)
    with pytest.raises(Exception, match="must follow each other"):
        apart.write.format("workbooks").option("fileColumn", "name").mode("append").save(f"{scratch_dir}/out")
