"""Each report against its reference SQL, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import pytest
from feedloom.plans import flights, ratings


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_csv_reader_agrees_with_inferred_types(spark, tables):
    from compare import data_dir

    folder = f"{data_dir()}/{tables}"
    predicted = [tuple(r) for r in flights.flights_schema_inference(spark, folder).orderBy("position").collect()]
    read_back = [tuple(r) for r in flights.flights_csv_inferred_types(spark, folder).orderBy("position").collect()]
    assert predicted == read_back
