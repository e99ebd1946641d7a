"""Compare each query that has a SQL equivalent against that SQL, row by row."""

import pytest
from medtally.queries.catalogue import all_queries
from medtally.queries.statements import has_sql
from tests.support.comparing import assert_same_rows, run_sql


@pytest.mark.parametrize("name", [name for name in all_queries() if has_sql(name)])
def test_query_matches_reference_sql(results, data_dir, name):
    expected = run_sql(data_dir, name)
    assert expected, "the tables give this query nothing to find"
    assert_same_rows(results[name].result(), expected)
