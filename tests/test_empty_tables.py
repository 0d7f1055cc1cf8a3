"""Check that queries run on empty input tables and return no rows, except for the default year ranges."""

import pytest

from spokeline.queries import (
    discovery,
    enrichment,
    estimates,
    files,
    graphs,
    ingestion,
)
from tests.support.queries import find_queries, started_ahead
from tests.support.tables import write_tables

QUERIES = [
    *find_queries(discovery, enrichment, estimates, files, graphs, ingestion),
]


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def answer(spark, empty_dir):
    with started_ahead(spark, QUERIES, [empty_dir]) as get_result:
        yield get_result


@pytest.mark.parametrize("query", QUERIES)
def test_query_handles_empty_tables(answer, empty_dir, query):
    expected_count = 4 * 15 if query is discovery.expand_year_ranges else 0
    assert len(answer(query, empty_dir).collect()) == expected_count
