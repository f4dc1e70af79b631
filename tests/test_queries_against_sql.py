"""Check that each query with an exact result matches its reference SQL in schema and rows."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from care_trends.plans.catalog import named_queries
from tests.support import assert_matches_sql

QUERIES = named_queries()


def get_reference_sql(query_name):
    module_name = f"{QUERIES[query_name].__module__}_sql"
    return (
        getattr(import_module(module_name), query_name.upper(), None)
        if find_spec(module_name)
        else None
    )


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_query_matches_reference_sql(spark, request, tables, name):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(
        QUERIES[name](spark, data_dir), get_reference_sql(name), data_dir
    )
