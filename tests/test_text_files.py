"""Text exports: both dialects read back exactly; foreign files load with rejects."""

import os
import tempfile

from pyspark.sql import functions as F

from salesmart.operators.positions import file_order, file_order_column
from salesmart.plans.loads import load_product_types_rows, load_products_rows
from salesmart.schemas import PRODUCT_TYPES, PRODUCTS, SALES_ORDERS
from salesmart.sources import text_files


def _write(content: bytes) -> str:
    folder = tempfile.mkdtemp(prefix="salesmart-text-")
    with open(os.path.join(folder, "part-00000.csv"), "wb") as handle:
        handle.write(content)
    return folder


def test_crlf_file_with_numeric_last_column(spark):
    folder = _write(b"product_id,type_id,size,price\r\na_s,t_a,S,10\r\na_l,t_a,L,20.5\r\n")
    rows = text_files.read_tolerant(spark, folder, PRODUCTS, text_files.PLAIN).orderBy("source_row").collect()
    assert [(r["product_id"], r["price"], r["_malformed"]) for r in rows] == [("a_s", 10.0, None), ("a_l", 20.5, None)]


def test_quoted_windows_1252_file(spark):
    # Made-up menu row: a quoted comma, an e-acute (0xE9) and a left single quote (0x91).
    folder = _write(b'type_id,name,category,ingredients\r\n"t_x","Caf\xe9","Veg","Ham, \x91Cheese"\r\n')
    row = text_files.read_tolerant(spark, folder, PRODUCT_TYPES, text_files.QUOTED).first()
    assert row["name"] == "Café"
    assert row["ingredients"] == "Ham, ‘Cheese"


def test_repeated_null_and_malformed_rows_are_rejected(spark):
    folder = _write(b"product_id,type_id,size,price\na_s,t_a,S,10\na_s,t_a,S,11\n,t_b,M,5\nb_m,t_b,M,abc\n")
    audit = load_products_rows(text_files.read_tolerant(spark, folder, PRODUCTS, text_files.PLAIN))
    rows = sorted(audit.collect(), key=lambda r: r["source_row"])
    assert [(r["status"], r["reason"]) for r in rows] == [
        ("kept", None), ("rejected", "duplicate_key"), ("rejected", "null_key"), ("rejected", "malformed")]
    assert rows[0]["price"] == 10.0


def test_windows_1252_round_trip(spark):
    df = spark.createDataFrame([(1, "t_q", "“Quoted” – Crème", "Veg", "Olives €")],
                               "source_row long, type_id string, name string, category string, ingredients string")
    folder = tempfile.mkdtemp(prefix="salesmart-text-")
    text_files.export(df, folder + "/types", text_files.QUOTED)
    raw = b"".join(open(os.path.join(folder, "types", f), "rb").read()
                   for f in sorted(os.listdir(folder + "/types")) if f.endswith(".csv"))
    assert b"\x93Quoted\x94 \x96 Cr\xe8me" in raw and raw.endswith(b"\r\n")
    back = text_files.read_back(spark, folder + "/types", PRODUCT_TYPES, text_files.QUOTED).first()
    assert back["name"] == "“Quoted” – Crème" and back["ingredients"] == "Olives €"
    assert load_product_types_rows(text_files.read_back(spark, folder + "/types", PRODUCT_TYPES,
                                                        text_files.QUOTED)).first()["status"] == "kept"


def test_warehouse_from_text_exports_equals_parquet_build(spark):
    from salesmart.jobs import context, loads, warehouse_runs
    from salesmart.sources.tables import read_input
    from tests.compare import assert_same_rows
    from tests.fixtures import EDGE_TABLES, write_tables

    parquet_dir = write_tables(EDGE_TABLES)
    text_dir = tempfile.mkdtemp(prefix="salesmart-exports-")
    for name, dialect in warehouse_runs.TEXT_DIALECTS.items():
        text_files.export(read_input(spark, parquet_dir, name, source_row=True), f"{text_dir}/{name}", dialect)
    wh = warehouse_runs.build_from_text_exports(spark, text_dir)
    expected = loads.build_sales_fact(spark, parquet_dir)
    got = context.fact_rows(wh)
    assert_same_rows(got.collect(), expected.collect(), got.columns)


def test_plain_export_writes_bare_values(spark):
    # Made-up times: one typed with a carriage return, one empty, one missing.
    df = spark.createDataFrame([(1, 7, None, "9:5:7\r"), (2, 8, None, ""), (3, 9, None, None)],
                               "source_row long, order_id long, order_date date, order_time string")
    folder = tempfile.mkdtemp(prefix="salesmart-text-") + "/orders"
    text_files.export(df.repartition(3), folder, text_files.PLAIN)
    files = [open(os.path.join(folder, f), "rb").read() for f in sorted(os.listdir(folder)) if f.startswith("part-")]
    assert all(f.startswith(b"order_id,order_date,order_time\n") for f in files if f)
    assert b"".join(files).replace(b"order_id,order_date,order_time\n", b"") == b"7,,9:5:7\r\n8,,\n9,,\n"
    back = text_files.read_back(spark, folder, SALES_ORDERS, text_files.PLAIN).orderBy("source_row").collect()
    assert [(r["order_id"], r["order_time"]) for r in back] == [(7, "9:5:7\r"), (8, None), (9, None)]


def test_part_numbers_order_files(spark):
    paths = ["/x/part-100000-a.csv", "/x/part-99999-b.csv", "/x/part-00001-c.csv", "/w/other.csv"]
    by_name = spark.createDataFrame([(p,) for p in paths], "path string").orderBy(file_order_column(F.col("path")))
    expected = ["/w/other.csv", "/x/part-00001-c.csv", "/x/part-99999-b.csv", "/x/part-100000-a.csv"]
    assert [r["path"] for r in by_name.collect()] == sorted(paths, key=file_order) == expected


def test_positions_are_numbers_in_file_order(spark):
    folder = tempfile.mkdtemp(prefix="salesmart text é%-")
    for part in (100000, 99999, 7):
        with open(f"{folder}/part-{part:05d}-x.csv", "w") as out:
            out.write(f"order_id,order_date,order_time\n{part},,\n{part + 1000000},,\n")
    for read in (text_files.read_back, text_files.read_tolerant):
        back = read(spark, folder, SALES_ORDERS, text_files.PLAIN)
        assert {f.dataType.typeName() for f in back.schema["source_row"].dataType} <= {"integer", "long"}
        assert [r["order_id"] for r in back.orderBy("source_row").collect()] == [
            7, 1000007, 99999, 1099999, 100000, 1100000]
