"""Files on disk: delimited sources, the catalog file, link lists and the registry.

Every file below is made up for these tests.
"""

from __future__ import annotations

import csv
import os
import tempfile

import pytest

from lapak.operators.labels import label_registry
from lapak.sources import files
from lapak.sources.listings import scan_sources


def _write(path, rows, delimiter="|", bom=False):
    with open(path, "w", encoding="utf-8", newline="") as fh:
        if bom:
            fh.write("﻿")
        csv.writer(fh, delimiter=delimiter, lineterminator="\r\n").writerows(rows)


def test_read_source_files_by_header(spark):
    d = tempfile.mkdtemp(prefix="lapak-src-")
    _write(f"{d}/a.csv", [["link", "title", "price", "description", "timestamp"],
                          ["/item/a-iid-1", "Phone | one", "Rp 1", 'multi\r\nline "quoted"', "2026-01-01"],
                          ["/item/a-iid-2", "two", "", "", ""]])
    _write(f"{d}/b.csv", [["title", "link", "description", "price"], ["reordered", "/item/b-iid-3", "desc", "Rp 3"]],
           delimiter=",")
    _write(f"{d}/c.csv", [["link", "title", "price", "description"], ["/item/c-iid-4", "bom", "Rp 4", "d"]], bom=True)
    _write(f"{d}/ignored.CSV", [["link", "title", "price", "description"], ["x", "y", "z", "w"]])
    rows = {(r["file_name"], r["line_no"]): r for r in files.read_source_files(spark, d).collect()}
    assert set(rows) == {("a.csv", 1), ("a.csv", 2), ("b.csv", 1), ("c.csv", 1)}
    assert rows[("a.csv", 1)]["description"] == 'multi\r\nline "quoted"'
    assert rows[("a.csv", 1)]["title"] == "Phone | one"
    assert (rows[("b.csv", 1)]["link"], rows[("b.csv", 1)]["title"]) == ("/item/b-iid-3", "reordered")
    assert rows[("b.csv", 1)]["timestamp"] is None
    assert rows[("c.csv", 1)]["link"] == "/item/c-iid-4"
    cleaned = {r["source"]: r for r in scan_sources(files.read_source_files(spark, d)).collect()}
    assert cleaned["b.csv"]["timestamp"] == ""


def test_source_file_missing_column_is_reported(spark):
    d = tempfile.mkdtemp(prefix="lapak-src-")
    _write(f"{d}/bad.csv", [["link", "price"], ["/item/x-iid-1", "Rp 1"]])
    with pytest.raises(ValueError, match="bad.csv is missing required columns: description, title"):
        scan_sources(files.read_source_files(spark, d))


def test_catalog_file_and_missing_catalog(spark):
    d = tempfile.mkdtemp(prefix="lapak-cat-")
    _write(f"{d}/catalog.csv", [["link", "title", "extra"], ["l1", "t1", "x"], ["l2", "", "y"]])
    got = [tuple(r) for r in files.read_catalog_file(spark, f"{d}/catalog.csv").orderBy("seq").collect()]
    assert got[0][:3] == (0, "l1", "t1") and got[1][:3] == (1, "l2", "")
    with pytest.raises(FileNotFoundError):
        files.read_catalog_file(spark, f"{d}/none.csv")


def test_link_lists_and_registry_round_trip(spark):
    d = tempfile.mkdtemp(prefix="lapak-links-")
    os.makedirs(f"{d}/links/marketplace=pasar_b")
    with open(f"{d}/links/marketplace=pasar_b/part.txt", "w") as fh:
        fh.write("https://www.pasar-b.example/item/a-iid-1\r\n\njunk\n")
    lines = {(r["marketplace"], r["line"]) for r in files.read_link_lists(spark, f"{d}/links").collect()}
    assert ("pasar_b", "https://www.pasar-b.example/item/a-iid-1") in lines
    assert files.read_link_lists(spark, f"{d}/absent").count() == 0
    with open(f"{d}/labels.json", "w") as fh:
        fh.write(files.registry_document(["Unknown", "iPhone 11", "IPHONE 11", "iPhone_12"], "made up"))
    reg = label_registry(files.read_label_registry(spark, f"{d}/labels.json"))
    out = files.write_label_registry(reg, path=f"{d}/saved")
    again = label_registry(files.read_label_registry(spark, out))
    assert [r["label"] for r in again.orderBy("ordinal").collect()] == ["Unknown", "iPhone 11", "iPhone_12"]
    assert files.read_label_registry(spark, f"{d}/none.json").count() == 0
