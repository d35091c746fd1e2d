"""The delivery jobs, called with command-line arguments on small made-up files."""

from __future__ import annotations

import csv
import glob
import os

import pytest

from feedloom.jobs import main


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)


def test_flatten_job(spark, scratch):
    _write(f"{scratch}/in/shop.json", '{"id":1,"tags":["x","y"]}\n{"id":2,"tags":[]}\n')
    main(["flatten", f"{scratch}/in/shop.json", f"{scratch}/out", f"{scratch}/dest", "--date", "2024-01-31"])
    assert sorted(os.listdir(f"{scratch}/dest")) == ["shop_part00000_20240131.json.meta", "shop_part00000_20240131.json.snappy"]
    assert open(f"{scratch}/dest/shop_part00000_20240131.json.meta").read().split("\t")[2] == "3"


def test_daily_feed_job(spark, scratch):
    _write(f"{scratch}/in/20240131/shop/a.json", '{"id":1}\n{"id":2}\n')
    main(["daily-feed", f"{scratch}/in", f"{scratch}/out", f"{scratch}/dest", f"{scratch}/audit", "shop", "2024-01-31"])
    assert "shop_20240131.meta" in os.listdir(f"{scratch}/dest/shop")
    assert spark.read.json(f"{scratch}/audit").where("status = 'FAILED'").count() == 0


def test_json_to_csv_job(spark, scratch):
    _write(f"{scratch}/in/export.json", '[\n {"id": 1, "name": " a, b "},\n {"id": 2, "name": "say \\"x\\""}\n]')
    main(["json-to-csv", f"{scratch}/in", f"{scratch}/json", f"{scratch}/csv"])
    rows = []
    for path in glob.glob(f"{scratch}/csv/part-*.csv"):
        with open(path, newline="") as f:
            rows += csv.DictReader(f, escapechar="\\", doublequote=False)
    assert sorted((r["id"], r["name"]) for r in rows) == [("1", " a, b "), ("2", 'say "x"')]


def test_unknown_job_stops():
    with pytest.raises(SystemExit):
        main(["publish"])
