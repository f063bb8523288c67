"""JSON, CSV and XML readers on small files written by the tests (made-up rows)."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.plans import jobs
from orderlake.sources import files

OBJ1 = ('{"feed_seq": 1, "order_id": 7, "customer_id": 3, "product_id": 10, "quantity": "2", '
        '"price": " 19.99 ", "order_date": "2024-01-05", "channel": "web", '
        '"note": "line\\nbreak ü", "source_file": "f1.json", '
        '"ingested_at": "2024-01-05T10:00:00.123456+00:00"}')
OBJ2 = ('{"feed_seq": 2, "order_id": null, "customer_id": null, "product_id": 11, '
        '"quantity": "abc", "price": null, "order_date": "2024-1-5", "channel": null, '
        '"note": null, "source_file": "f1.json", "ingested_at": "2024-01-05T11:00:00Z"}')


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_json_layouts_agree_without_phantom_rows(spark, workdir):
    write(f"{workdir}/array/f1.json", "[\n  " + OBJ1 + ",\n  " + OBJ2 + "\n]\n")
    write(f"{workdir}/lines/f1.json", OBJ1 + "\n" + OBJ2 + "\n")
    a = files.read_orders_json(spark, f"{workdir}/array", layout="array")
    b = files.read_orders_json(spark, f"{workdir}/lines", layout="lines")
    assert "_corrupt_record" not in a.columns
    ra, rb = sorted(a.collect()), sorted(b.collect())
    assert ra == rb and len(ra) == 2
    assert ra[0]["note"] == "line\nbreak ü" and ra[0]["price"] == " 19.99 "


def test_json_malformed_line_fails_or_is_dropped(spark, workdir):
    write(f"{workdir}/bad/f.json", OBJ1 + "\nnot json\n")
    with pytest.raises(Exception):
        files.read_orders_json(spark, f"{workdir}/bad", layout="lines").collect()
    kept = files.read_orders_json(spark, f"{workdir}/bad", layout="lines", drop_malformed=True)
    assert kept.count() == 1


def test_csv_binds_by_header_name_per_file(spark, workdir):
    write(f"{workdir}/c/a.csv",
          "customer_id,first_name,last_name,email,signup_date,age,export_file,exported_at\n"
          '1, Ann ,"Lee, Jr.",a@x,2020-01-01,35.0,a.csv,2024-01-01T00:00:00Z\n'
          '2,,"multi\nline ""q""",,bad,,a.csv,2024-01-01T00:00:00Z\n')
    write(f"{workdir}/c/b.csv",
          "extra,exported_at,export_file,age,signup_date,email,last_name,first_name,customer_id\n"
          "zzz,2024-02-01T00:00:00Z,b.csv,41,2019-05-05,b@x,Kim,Bo,3\n")
    got = {r["customer_id"]: r for r in files.read_customers_csv(spark, f"{workdir}/c").collect()}
    assert set(got) == {1, 2, 3}
    assert got[1]["first_name"] == " Ann " and got[1]["last_name"] == "Lee, Jr."
    assert got[2]["first_name"] is None and got[2]["last_name"] == 'multi\nline "q"'
    assert got[3]["first_name"] == "Bo" and got[3]["age"] == "41"
    assert str(got[3]["exported_at"]).startswith("2024-02-01")


PRODUCTS = """<?xml version="1.0" encoding="UTF-8"?>
<products>
  <product><product_id>007</product_id><product_name>  Mug &amp; Co </product_name>
    <category></category><price>1,299.00</price><listed_at>2024-01-01T00:00:00Z</listed_at></product>
  <product><product_id>x</product_id><price> 5 </price><price>6</price>
    <listed_at>2024-01-02T00:00:00Z</listed_at></product>
</products>
"""


def test_xml_keeps_text_exactly(spark, workdir):
    write(f"{workdir}/x/catalog_file=c1.xml/p.xml", PRODUCTS)
    rows = sorted(files.read_products_xml(spark, f"{workdir}/x").collect(),
                  key=lambda r: r["product_id"])
    assert rows[0]["product_id"] == "007" and rows[0]["product_name"] == "  Mug & Co "
    assert rows[0]["category"] == "" and rows[0]["catalog_file"] == "c1.xml"
    assert rows[1]["product_name"] is None and rows[1]["price"] == " 5 "


def test_xml_malformed_document_fails(spark, workdir):
    write(f"{workdir}/bad/p.xml", "<products><product><product_id>1</product_id></products>")
    with pytest.raises(Exception):
        files.read_products_xml(spark, f"{workdir}/bad").collect()


def test_csv_loses_no_file(spark, workdir):
    # Made-up exports: one without the age column, one with other capitals, a wide one.
    names = "customer_id,first_name,last_name,email,signup_date,age,export_file,exported_at"
    values = ["Ann", "Lee", "a@x", "2020-01-01", "30", "a.csv", "2024-01-01T00:00:00Z"]
    wide = ",".join(f"x{k}" for k in range(200))
    write(f"{workdir}/c/a.csv", f"{names}\n{','.join(['1', *values])}\n")
    write(f"{workdir}/c/b.csv", f"{names.replace(',age', '')}\n{','.join(['2', *values[:4], *values[5:]])}\n")
    write(f"{workdir}/c/c.csv", f"{names.replace('email', 'Email')}\n{','.join(['3', *values])}\n")
    write(f"{workdir}/c/d.csv", f"{wide},{names}\n{wide},{','.join(['4', *values])}\n")
    got = {r["customer_id"]: r for r in files.read_customers_csv(spark, f"{workdir}/c").collect()}
    assert set(got) == {1, 2, 3, 4}
    assert got[2]["age"] is None and got[3]["email"] == "a@x" and got[4]["age"] == "30"
    write(f"{workdir}/n/a.csv", ",".join(["1", *values]) + "\n")
    with pytest.raises(Exception, match="no header row"):
        files.read_customers_csv(spark, f"{workdir}/n").collect()


def test_csv_text_that_looks_like_a_header_stays(spark, workdir):
    # Made-up exports whose first names hold a column name and very many quoted commas.
    names = "first_name,customer_id,last_name"
    commas = "," * 5000
    write(f"{workdir}/c/a.csv", f'{names}\n customer_id ,1,Lee\n"{commas}",2,Kim\ncustomer_id,3,a,b,c,d\n')
    got = files.read_customers_csv(spark, f"{workdir}/c")
    assert {r["customer_id"]: (r["first_name"], r["last_name"]) for r in got.collect()} == {
        1: (" customer_id ", "Lee"), 2: (commas, "Kim"), 3: ("customer_id", "a")}
    assert got._jdf.queryExecution().optimizedPlan().toString().count("_c") < 100


# Made-up messages: each file has other fields, one of them nested, one with another spelling.
EVOLVED = ([('{"order_id": 1, "quantity": "2", "price": "1.5", "order_date": "2024-01-05", "seq": "001"}', "old"),
            ('{"order_id": 2, "customer_id": 9007199254740993, "price": null, "Gift": {"wrap": true}, "total": 1e1}', "new"),
            ('{"note": " two\\nlines ü ", "order_id": "x", "gift": "no", "seq": null, "product_id": 5}', "other")])


@pytest.mark.parametrize("layout", files.LAYOUTS)
def test_json_fields_nobody_declared_pass_through(spark, workdir, layout):
    for text, name in EVOLVED:
        write(f"{workdir}/in/{name}.json", text + "\n" if layout == "lines" else f"[\n{text}\n]")
    write(f"{workdir}/in/empty.json", "" if layout == "lines" else "[]")
    rows = spark.read.parquet(jobs.ingest_order_files(spark, f"{workdir}/in", f"{workdir}/out", layout=layout))
    assert rows.columns == [*schemas.ORDER_FIELDS, "Gift", "note", "seq", "total"]
    got = {r["seq"] or r["note"] or r["Gift"]: r for r in rows.collect()}
    assert len(got) == 3
    assert (got["001"]["total_amount"], got["001"]["order_month"], got["001"]["note"]) == (3.0, 1, None)
    nested = got['{"wrap":true}']
    assert nested["customer_id"] == 9007199254740993 and float(nested["total"]) == 10
    late = got[" two\nlines ü "]
    assert (late["order_id"], late["Gift"], late["product_id"]) == (None, "no", 5)
    read = files.read_evolving_json(spark, f"{workdir}/in", layout=layout).inputFiles()
    assert {name.rsplit("/", 1)[-1] for name in read} == {"old.json", "new.json", "other.json", "empty.json"}
    write(f"{workdir}/in/bad.json", "{not json")
    with pytest.raises(Exception):
        files.read_evolving_json(spark, f"{workdir}/in", layout=layout)
