"""Readers and writers: CSV deliveries bound by header name, table writes."""

from __future__ import annotations

import os

import pytest

from refinery.operators import pages
from refinery.sources import catalog
from refinery.sources.documents import read_document_folder
from refinery.sources.landing import read_landing_csv

HEADER = "Age,Height,Weight,TotalMoney,Edu,Sex,Avgbpm,Person_ID,date,Y"


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(text)


def test_csv_deliveries_bind_by_name(spark, tmp_path):
    # Made-up deliveries for the test, one with its columns in another order.
    drop = str(tmp_path / "landing" / "drop_00001")
    _write(drop, "dataset1.csv", HEADER + "\n30,50,70,100.5,MSc,M,60,p1,2023-01-02,1.5\n31,,71,NaN,\"a,b\",F,61,p2,2023-01-03,\n")
    reordered = "Y,date,Person_ID,Avgbpm,Sex,Edu,TotalMoney,Weight,Height,Age"
    _write(drop, "dataset02.csv", reordered + "\n9.5,2023-02-01,p3,62,M, Ba,200,72,55,40\n")
    _write(drop, "Dataset3.csv", HEADER + "\n1,1,1,1,MSc,M,1,x,2023-01-01,1\n")
    _write(drop, "dataset4.csv.bak", HEADER + "\n1,1,1,1,MSc,M,1,x,2023-01-01,1\n")
    _write(drop, "dataset5.csv", HEADER + "\n")
    rows = {r.Person_ID: r for r in read_landing_csv(spark, str(tmp_path / "landing" / "*")).collect()}
    assert set(rows) == {"p1", "p2", "p3"}
    assert rows["p3"].Age == 40.0 and rows["p3"].Y == 9.5 and rows["p3"].Edu == " Ba"
    assert rows["p2"].Height is None and rows["p2"].TotalMoney != rows["p2"].TotalMoney and rows["p2"].Edu == "a,b"
    assert rows["p1"].source_file.endswith("/drop_00001/dataset1.csv") and rows["p1"].landed_at is not None


def test_csv_header_mismatch_fails(spark, tmp_path):
    # Made-up deliveries for the test; dataset2.csv has a misspelt header.
    drop = str(tmp_path / "landing" / "drop_00002")
    _write(drop, "dataset1.csv", HEADER + "\n30,50,70,100,MSc,M,60,p1,2023-01-02,1.5\n")
    _write(drop, "dataset2.csv", HEADER.replace("Avgbpm", "AvgBpm") + "\n30,50,70,100,MSc,M,60,p9,2023-01-02,1.5\n")
    with pytest.raises(ValueError, match="dataset2.csv"):
        read_landing_csv(spark, str(tmp_path / "landing" / "*"))


def test_table_write_replaces_data_and_schema(spark):
    first = spark.createDataFrame([(1, "a")], "x int, y string")
    catalog.write_table(first, "sources_test.t1", comment="first", quality="bronze")
    second = spark.createDataFrame([(2.5,), (3.5,)], "z double")
    stored = catalog.write_table(second, "sources_test.t1", quality="silver")
    assert stored.columns == ["z"] and stored.count() == 2
    assert catalog.table_properties(spark, "sources_test.t1")["quality"] == "silver"


def test_numbered_table_family(spark):
    for n in (10, 2):
        catalog.write_table(spark.createDataFrame([(n,)], "v int"), f"family_test.gold_{n}")
    catalog.write_table(spark.createDataFrame([(0,)], "v int"), "family_test.gold_x")
    found = catalog.tables_with_prefix(spark, "family_test", "gold_")
    assert list(found) == [2, 10]
    with pytest.raises(RuntimeError):
        catalog.tables_with_prefix(spark, "family_test", "silver_")


def test_document_folder_listing(spark, tmp_path):
    # Made-up files for the test.
    folder = tmp_path / "papers"
    (folder / "archive").mkdir(parents=True)
    (folder / "a.pdf").write_bytes("one\ftwo".encode())
    (folder / "b.PDF").write_bytes(b"x")
    (folder / "archive" / "c.pdf").write_bytes(b"y")
    listing = read_document_folder(spark, str(folder))
    rows = {r.path.rsplit("/", 1)[-1]: r for r in listing.collect()}
    assert rows["a.pdf"].length == 7 and bytes(rows["a.pdf"].content) == "one\ftwo".encode()
    assert "c.pdf" not in rows
    picked = pages.select_folder_files(listing, str(folder)).collect()
    assert [r.filename for r in picked] == ["a.pdf"]


def test_jobs_read_a_landing_folder_of_deliveries(spark, tmp_path):
    from refinery.plans import tabular

    # Made-up deliveries for the test.
    landing = tmp_path / "landing"
    rows = "\n".join(f"{20 + i},{40 + i},70,{100 * i},MSc,{'M' if i % 2 else 'F'},60,p{i},2023-01-0{1 + i % 9},{1.5 * i}"
                     for i in range(30))
    _write(str(landing / "drop_00001"), "dataset1.csv", HEADER + "\n" + rows + "\n")
    _write(str(landing / "drop_00002"), "Dataset1.csv", HEADER + "\n" + rows + "\n")
    stats = tabular.stats_rows(tabular._accepted(spark, str(landing))).collect()
    assert [(r.t, r.n_bronze, r.n_silver) for r in stats] == [(1, 30, 30)]
    inventory = tabular.landing_file_inventory(spark, str(landing)).collect()
    assert sorted(r.file_name for r in inventory) == ["dataset1.csv"]


def test_document_jobs_read_the_paper_folder(spark, tmp_path):
    from refinery.plans import documents

    # Made-up files for the test.
    folder = tmp_path / "papers"
    folder.mkdir()
    (folder / "a.pdf").write_bytes(" ".join(f"w{i}" for i in range(200)).encode() + b"\f\fREFERENCES\n1. x")
    (folder / "b.txt").write_bytes(b"not selected")
    chunks = documents.silver_chunks(spark, str(tmp_path / "no-tables"), database="folder_test", folder=str(folder))
    assert sorted(r.chunk_id for r in chunks.collect()) == ["a.pdf_1_0", "a.pdf_1_1", "a.pdf_3_0"]
    report = documents.bibliography_report(spark, str(tmp_path / "no-tables"), folder=str(folder)).collect()
    assert [(r.filename, r.heading_page, r.heading_line, r.pages_dropped) for r in report] == [("a.pdf", 3, 1, 1)]
