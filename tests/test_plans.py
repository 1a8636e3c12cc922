"""Compare each query with its DuckDB reference SQL."""

import importlib

import pytest

from tallymill.plans.catalog import discover_queries
from tests.comparing import assert_matches_sql


def _get_sql_statement(name: str) -> str | None:
    module, function = name.split(".")
    return getattr(
        importlib.import_module(f"tallymill.plans.{module}_sql"), function.upper(), None
    )


SQL_QUERY_NAMES = [name for name in discover_queries() if _get_sql_statement(name)]


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_query_matches_reference_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(
        discover_queries()[name](spark, data_dir), data_dir, _get_sql_statement(name)
    )
