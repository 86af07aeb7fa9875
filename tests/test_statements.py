"""Each query with a DuckDB statement returns exactly the statement's rows."""

import os

import pytest

from crosstally import statements
from tests.compare import diff
from tests.queries import query_function


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", statements.names())
def test_query_matches_statement(spark, data_root, name, scale):
    folder = os.path.join(data_root, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    df = query_function(name)(spark, folder)
    problems = diff(df, statements.statement(name), folder)
    assert not problems, "\n".join(problems)
