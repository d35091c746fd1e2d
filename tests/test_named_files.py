"""Single files of chosen names: made-up exports with awkward texts, and the given ones against a flattened read."""

from __future__ import annotations

import csv
import json
import os

import pytest

from feedloom.jobs import main
from feedloom.operators.flatten import flatten

EXPORTS = "file_id long, content string, json_file string, csv_file string"


def _read(folder, stem):
    with open(f"{folder}/{stem}.json", encoding="utf-8", newline="") as f:
        rows = [json.loads(line) for line in f.read().split("\n")[:-1]]
    with open(f"{folder}/{stem}.csv", encoding="utf-8", newline="") as f:
        return rows, list(csv.reader(f))


def test_named_export_job(spark, scratch):
    with open(f"{scratch}/in.json", "w") as f:
        f.write('[\n {"id": 1},\n {"id": 2}\n]')
    main(["named-export", f"{scratch}/in.json", f"{scratch}/out", "shop.json", "shop.csv"])
    assert sorted(os.listdir(f"{scratch}/out")) == ["shop.csv", "shop.json"]
    assert open(f"{scratch}/out/shop.csv").read() == "id\n1\n2\n"
