"""Test that every job with a reference SQL query returns exactly the same result as that query."""

import importlib
import importlib.util

import pytest

from offerlens import schemas
from offerlens.cli import jobs
from tests.builders import write_data_dir
from tests.comparison import assert_same_table, run_sql


def get_sql_statement(job) -> str | None:
    module_name = f"{job.__module__}_sql"
    return importlib.util.find_spec(module_name) and getattr(
        importlib.import_module(module_name), job.__name__.upper(), None
    )


JOBS_WITH_SQL = {name: job for name, job in jobs().items() if get_sql_statement(job)}
JOBS_REQUIRING_ARGUMENTS = {"analyze", "compact_store", "export_store"}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_data_dir(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(schemas.TABLES, [])
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "tiny_dir"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, request, name, folder):
    job = JOBS_WITH_SQL[name]
    data_dir = request.getfixturevalue(folder)
    expected = run_sql(get_sql_statement(job), data_dir)
    assert expected.num_rows > 0
    assert_same_table(job(spark, data_dir), expected)


@pytest.mark.parametrize(
    "name", [name for name in jobs() if name not in JOBS_REQUIRING_ARGUMENTS]
)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert jobs()[name](spark, empty_dir).collect() == []
