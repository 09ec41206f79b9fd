import datetime
import io
import os
import pathlib
import subprocess
import sys
import zipfile

from pyspark.sql import functions as F

from shelfwise.plans import queries, stages
from shelfwise.sources import sinks, text, workbooks

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


def _sheet(rows_xml: str) -> str:
    return f'<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="{MAIN_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'


def make_workbook() -> bytes:
    """A small made-up workbook built by hand for the test."""
    shared = ["Sku", "Precio", "TamañoSurtido", "Norte Centro", " norte centro  "]
    sst = "".join(f"<si><t>{s}</t></si>" for s in shared)
    sheets = {
        "CatSku": _sheet(
            '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c>'
            '<c r="C1" t="inlineStr"><is><t>Costo</t></is></c><c r="D1" t="inlineStr"><is><t>TiempoVida</t></is></c>'
            '<c r="E1" t="s"><v>2</v></c></row>'
            '<row r="2"><c r="A2"><v>101</v></c><c r="B2"><f>C2*1.25</f><v>12.5</v></c><c r="C2"><v>10</v></c>'
            '<c r="D2"><v>7</v></c><c r="E2"><v>6</v></c></row>'
            '<row r="3"><c r="A3"><v>102</v></c><c r="C3"><v>4.25</v></c><c r="D3"/><c r="E3"><v>12</v></c></row>'
            '<row r="5"><c r="A5"><v>101</v></c><c r="B5"><v>13</v></c></row>'
        ),
        "CatLoc": _sheet(
            '<row r="1"><c r="A1" t="inlineStr"><is><t>LOC</t></is></c><c r="B1" t="inlineStr"><is><t>REGION</t></is></c>'
            '<c r="C1" t="inlineStr"><is><t>PLAZA</t></is></c></row>'
            '<row r="2"><c r="A2"><v>7</v></c><c r="B2" t="s"><v>3</v></c><c r="C2" t="inlineStr"><is><t>Alánhior</t></is></c></row>'
            '<row r="3"><c r="A3"><v>8</v></c><c r="B3" t="s"><v>4</v></c></row>'
        ),
        "Inventario": _sheet(
            '<row r="1"><c r="A1" t="inlineStr"><is><t>Loc</t></is></c><c r="B1" t="s"><v>0</v></c>'
            '<c r="C1" t="inlineStr"><is><t>Inventario</t></is></c></row>'
            '<row r="2"><c r="A2"><v>7</v></c><c r="B2"><v>101</v></c><c r="C2"><v>-2</v></c></row>'
            '<row r="3"><c r="A3"><v>7</v></c><c r="B3"><v>102</v></c><c r="C3"><v>2.5</v></c></row>'
        ),
    }
    workbook = (
        f'<?xml version="1.0" encoding="UTF-8"?><workbook xmlns="{MAIN_NS}" xmlns:r="{REL_NS}"><sheets>'
        + "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, n in enumerate(sheets))
        + "</sheets></workbook>"
    )
    rels = (
        f'<?xml version="1.0" encoding="UTF-8"?><Relationships xmlns="{PKG_NS}">'
        + "".join(
            f'<Relationship Id="rId{i + 1}" Type="worksheet" Target="worksheets/sheet{i + 1}.xml"/>'
            for i in range(len(sheets))
        )
        + "</Relationships>"
    )
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", workbook)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN_NS}">{sst}</sst>')
        for i, body in enumerate(sheets.values()):
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml", body)
    return buf.getvalue()


def test_workbook_cells_and_typed_sheets(spark):
    books = spark.createDataFrame([("book.xlsx", bytearray(make_workbook()))], "file_name string, content binary")
    cells = workbooks.workbook_cells(books).cache()
    got = {(r.sheet, r.row_no, r.col_no): r.value for r in cells.collect()}
    assert got[("CatSku", 1, 5)] == "TamañoSurtido"
    assert got[("CatSku", 2, 2)] == "12.5"  # cached formula value, not the formula
    assert ("CatSku", 3, 4) not in got  # blank cell
    assert got[("CatLoc", 3, 2)] == " norte centro  "  # kept exactly
    products = {r.row_no: r for r in workbooks.workbook_products(cells).collect()}
    assert products[2].sku_id == 101 and products[2].price == 12.5 and products[2].pack_size == 6
    assert products[3].price is None and products[3].shelf_life_days is None and products[3].unit_cost == 4.25
    assert products[5].sku_id == 101 and products[5].price == 13.0  # repeated key stays a row
    stores = {r.row_no: r for r in workbooks.workbook_stores(cells).collect()}
    assert stores[2].market == "Alánhior" and stores[3].market is None
    stock = sorted((r.sku_id, r.opening_stock) for r in workbooks.workbook_inventory(cells).collect())
    assert stock == [(101, -2.0), (102, 2.5)]


def test_text_scan_binds_by_header(spark):
    # Made-up extract lines for the test: two files with different field orders.
    lines = [
        ("a.txt", 1, "Loc|Sku|Fecha|Uni"),
        ("a.txt", 2, "1|10|2019-05-06|3"),
        ("a.txt", 3, " 2 |20|2019-05-07|"),
        ("a.txt", 4, ""),
        ("a.txt", 5, "3|30|2019-02-30|1"),
        ("a.txt", 6, "4|40|2019-05-06|3.0"),
        ("a.txt", 7, "5|50|2019-05-06|1|extra"),
        ("a.txt", 8, "|60|2019-05-06|1"),
        ("a.txt", 9, "6|60|2019-05-06|99999999999"),
        ("b.txt", 1, "Uni|Fecha|Canal|Sku|Loc\r"),
        ("b.txt", 2, "7|2019-05-08|web|11|1\r"),
        ("b.txt", 3, "7|2019-05-08|web|11|1\r"),
        ("c.txt", 1, "Loc|Sku|Fecha"),
        ("c.txt", 2, "1|2|2019-05-08"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no int, line string")
    valid = sorted(tuple(r) for r in text.scan_sales_text(df).collect())
    d = datetime.date
    assert valid == [
        ("a.txt", 2, 1, 10, d(2019, 5, 6), 3),
        ("a.txt", 3, 2, 20, d(2019, 5, 7), None),
        ("b.txt", 2, 1, 11, d(2019, 5, 8), 7),
        ("b.txt", 3, 1, 11, d(2019, 5, 8), 7),
    ]
    rejected = {(r.file_name, r.line_no): r.reason for r in text.quarantine(df).collect()}
    assert rejected == {
        ("a.txt", 5): "bad_date",
        ("a.txt", 6): "bad_units",
        ("a.txt", 7): "field_count",
        ("a.txt", 8): "bad_store",
        ("a.txt", 9): "bad_units",
        ("c.txt", 2): "bad_header",
    }


def test_large_files_are_read_in_splits_and_rejects_keep_their_place(spark, scratch_dir):
    # Made-up extract files for the test.
    folder = os.path.join(scratch_dir, "new files")
    os.mkdir(folder)
    good = [f"1|10|2019-05-06|{i}\n" for i in range(300)]
    with open(os.path.join(folder, "a.txt"), "w") as f:
        f.write("Loc|Sku|Fecha|Uni\n" + "".join(good[:200]) + "1|10|2019-05-06|x\n\n" + "".join(good[200:]) + "1||2019-05-06|1\nLoc|Sku|Fecha|Uni\n")
    with open(os.path.join(folder, "b.txt"), "w") as f:
        f.write("Fecha|Uni|Canal|Sku|Loc\r\n2019-05-07|4|web|10|1\r\n")
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for key in before:
            spark.conf.set(key, "1000")
        text.parse_sales_files(spark, folder).write.parquet(f"{scratch_dir}/parsed")
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    parsed = spark.read.parquet(f"{scratch_dir}/parsed")
    assert parsed.select("file_name", "split_start").distinct().count() > 4
    valid = parsed.where("reason is null")
    assert sorted(r.units for r in valid.where("sale_date = '2019-05-06'").collect()) == list(range(300))
    other = valid.where("sale_date = '2019-05-07'").first()
    assert (other.store_id, other.sku_id, other.units) == (1, 10, 4)
    rejected = sorted((r.line_no, r.reason, r.line) for r in text.numbered_rejects(parsed).collect())
    assert rejected == [
        (202, "bad_units", "1|10|2019-05-06|x"),
        (304, "bad_sku", "1||2019-05-06|1"),
        (305, "bad_store", "Loc|Sku|Fecha|Uni"),
    ]


def test_ledger_from_text_and_workbooks(spark, scratch_dir):
    # Made-up sales: four units in each of five weeks; the workbook lists the product at 13, its stock below zero.
    with open(f"{scratch_dir}/sales.txt", "w") as f:
        f.write("Fecha|Uni|Sku|Loc\n" + "".join(f"2019-05-{d:02d}|4|101|7\n" for d in (6, 13, 20, 27)) + "2019-06-03|4|101|7\n|4|101|7\n")
    books = spark.createDataFrame([("book.xlsx", bytearray(make_workbook()))], "file_name string, content binary")
    books.write.parquet(f"{scratch_dir}/books")
    run = lambda: queries.ledger_from_raw_files(spark, f"{scratch_dir}/sales.txt", f"{scratch_dir}/books", f"{scratch_dir}/work")
    rows = run().orderBy("week").collect()
    assert [(r.order_qty, r.sold, r.profit) for r in rows] == [(1, 1.0, 13.0)] * 4 + [(5, 4.0, 52.0)]
    files = sorted(str(p) for p in pathlib.Path(f"{scratch_dir}/work").rglob("*.parquet"))
    assert run().count() == 5
    assert files == sorted(str(p) for p in pathlib.Path(f"{scratch_dir}/work").rglob("*.parquet"))


def test_write_once_skips_complete_and_redoes_interrupted(spark, scratch_dir):
    path = os.path.join(scratch_dir, "out")
    first, written = sinks.write_once(spark.range(5), path)
    assert written
    again, written = sinks.write_once(spark.range(7), path)
    assert not written and again == first
    assert spark.read.parquet(again).count() == 5
    os.remove(os.path.join(first, "_SUCCESS"))  # as if the write had been interrupted
    assert sinks.complete_attempt(spark, path) is None
    redo, written = sinks.write_once(spark.range(7), path)
    assert written and redo != first
    assert spark.read.parquet(redo).count() == 7
    assert os.path.exists(first)  # the interrupted attempt is left in place


def test_chain_resumes_and_second_run_changes_nothing(spark, sf0001, scratch_dir):
    first = stages.replenishment_chain(spark, sf0001, scratch_dir, report=False)
    before = spark.read.parquet(first["ledger"]).collect()
    os.remove(os.path.join(first["ledger"], "_SUCCESS"))  # a stop during the ledger write
    second = stages.replenishment_chain(spark, sf0001, scratch_dir, report=False)
    assert second["weekly"] == first["weekly"] and second["clean"] == first["clean"]
    assert second["ledger"] != first["ledger"]
    after = spark.read.parquet(second["ledger"]).collect()
    assert sorted(map(tuple, after)) == sorted(map(tuple, before))
    third = stages.replenishment_chain(spark, sf0001, scratch_dir, report=False)
    assert third == second


def test_clean_stage_requires_weekly_input(spark, scratch_dir):
    import pytest

    with pytest.raises(FileNotFoundError):
        stages.clean_stage(spark, os.path.join(scratch_dir, "missing"), scratch_dir)


def test_work_folder_falls_back_to_warehouse(spark, monkeypatch):
    monkeypatch.setattr(sinks, "checkpoint_root", lambda session: None)
    folder = sinks.work_folder(spark, "job", "/some/tables")
    assert folder.startswith(spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/shelfwise/job-")
    assert sinks.work_folder(spark, "job", "/some/tables", "/given").startswith("/given/shelfwise/job-")


def test_a_second_process_writes_nothing_and_a_changed_log_is_read_anew(spark, sf0001, scratch_dir):
    base, work = f"{scratch_dir}/tables", f"{scratch_dir}/work"
    for name in ("store_sales_daily", "sku_catalog", "store_catalog"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{base}/{name}.parquet")
    first = stages.weekly_stage(spark, base, work, report=False)
    code = (
        "import sys; from shelfwise.plans import stages; from shelfwise.session import build_session; "
        "print('at', stages.weekly_stage(build_session('local[2]', 'second'), sys.argv[1], sys.argv[2], report=False))"
    )
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    second = subprocess.run(
        [sys.executable, "-c", code, base, work], cwd=root, env=os.environ | {"PYTHONPATH": root}, capture_output=True, text=True
    )
    assert f"at {first}" in second.stdout, second.stderr[-2000:]

    spark.read.parquet(f"{sf0001}/store_sales_daily.parquet").limit(10).write.mode("append").parquet(f"{base}/store_sales_daily.parquet")
    assert stages.weekly_stage(spark, base, work, report=False) != first


def test_single_text_file_is_written_by_several_tasks(spark, scratch_dir):
    rows = spark.range(0, 1000, 1, 7).selectExpr("id Loc", "nullif(id % 3, 0) Uni")
    seen = spark.sparkContext.accumulator(0)
    many = spark.createDataFrame(rows.rdd.mapPartitions(lambda part: (seen.add(1), part)[1]), rows.schema)
    sinks.write_single_csv(many, f"{scratch_dir}/extract", "|", nullValue="")
    assert seen.value == 7 and sinks.is_complete(spark, f"{scratch_dir}/extract")
    (file,) = pathlib.Path(scratch_dir, "extract").glob("part-*")
    header, *lines = file.read_text().splitlines()
    assert header == "Loc|Uni" and sorted(lines) == sorted(f"{i}|{i % 3 or ''}" for i in range(1000))
    assert [p.name for p in pathlib.Path(scratch_dir).iterdir()] == ["extract"]


def test_stored_tables_lie_in_files_of_few_rows(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(sinks, "FILE_ROWS", 10)
    sinks.write_parquet(spark.range(35).coalesce(1), f"{scratch_dir}/t")
    stored = spark.read.parquet(f"{scratch_dir}/t")
    sizes = [r["count"] for r in stored.groupBy("_metadata.file_path").count().collect()]
    assert sorted(sizes) == [5, 10, 10, 10] and stored.distinct().count() == 35


def test_large_tables_are_read_in_parts_of_few_rows(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(sinks, "READ_ROWS", 1000)
    table, setting = f"{scratch_dir}/t", "spark.sql.files.maxPartitionBytes"
    spark.range(40_000).repartition(40).write.parquet(table)
    before = spark.conf.get(setting)
    with sinks.short_reads(spark, table):
        parts = spark.read.parquet(table).groupBy(F.spark_partition_id()).count().collect()
    assert max(r["count"] for r in parts) <= 1100 and sum(r["count"] for r in parts) == 40_000
    assert spark.conf.get(setting) == before
