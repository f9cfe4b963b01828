"""Test that each named query with a reference SQL statement matches DuckDB's result for that statement."""

import importlib
import pkgutil

import pytest

from staygauge import plans
from tests.support import assert_same_rows, run_sql


def _discover_queries_with_sql():
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        if module.name.endswith("_sql"):
            statements = vars(importlib.import_module(module.name))
            for name, query in vars(
                importlib.import_module(module.name.removesuffix("_sql"))
            ).items():
                if f"{name.upper()}_SQL" in statements:
                    yield pytest.param(
                        query, statements[f"{name.upper()}_SQL"], id=name
                    )


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize(("query", "statement"), list(_discover_queries_with_sql()))
def test_query_matches_sql(spark, request, folder, query, statement):
    input_dir = request.getfixturevalue(folder)
    assert_same_rows(query(spark, input_dir).toArrow(), run_sql(input_dir, statement))
