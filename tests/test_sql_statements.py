"""Compare every query that has a SQL equivalent with DuckDB's result on the same tables."""

import pytest

from recordferry.plans.catalog import queries as catalog
from recordferry.plans.contracts import queries as contracts
from recordferry.plans.dictionary import queries as dictionary
from recordferry.plans.dictionary import step_queries
from recordferry.plans.records import queries as records
from recordferry.plans.sales import queries as sales
from recordferry.plans.workbooks import queries as workbooks
from tests.support import assert_query_matches_sql, find_queries_with_sql

QUERIES = find_queries_with_sql(
    catalog, contracts, dictionary, step_queries, records, sales, workbooks
)


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_query_matches_sql(spark, query, data_dir)
