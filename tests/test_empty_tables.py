"""Test that every query runs on empty input tables."""

import inspect

import pyarrow.parquet as pq
import pytest

from gridloom.queries import files, layers, places, regridding, streams, vegetation
from gridloom.sources.datasets import SCHEMAS, table_path
from tests.support.made_up import make_arrow_table

QUERIES = [
    query
    for module in (files, regridding, layers, places, vegetation, streams)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
]
AGGREGATE_ROW_COUNTS = {
    files.find_time_range: 1,
    files.ingested_total_mean: 2,
    layers.total_max: 1,
    layers.total_mean: 1,
}


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("empty"))
    for name in SCHEMAS:
        pq.write_table(make_arrow_table(name, []), table_path(data_dir, name))
    return data_dir


@pytest.mark.parametrize("query", QUERIES)
def test_query_handles_empty_input(spark, empty_dir, query):
    assert len(query(spark, empty_dir).collect()) == AGGREGATE_ROW_COUNTS.get(query, 0)
