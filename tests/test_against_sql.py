"""Each job with a DuckDB statement must return exactly the statement's rows."""

import pytest

from galecast.plans import jobs
from galecast.sql import duckdb_statements
from tests.conftest import data_root, duck_rows, rows_of

SQL = duckdb_statements()
JOBS = {
    "latest_model_outputs": jobs.latest_model_outputs,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_sql(spark, duck, name, scale):
    folder = data_root(scale) if scale != "odd" else data_root("odd")
    job = JOBS.get(name) or getattr(jobs, name)
    df = job(spark, folder)
    assert rows_of(df) == duck_rows(duck(folder), SQL[name], df.columns)
