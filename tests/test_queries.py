"""Test every named query against an independent reference implementation in SQL or plain Python."""

import importlib
import importlib.util
from pathlib import Path

import duckdb
import pytest

from heatrun.plans.catalog import all_queries
from heatrun.sources.tables import SCHEMAS
from tests.awkward_tables import write_awkward_tables
from tests.brute_force import files, models, signals, studies
from tests.builders import write_tables
from tests.support import (
    SMALL_LIMIT_SETTINGS,
    assert_same_rows,
    collect_rows,
    session_settings,
)

QUERIES = all_queries()
RESULT_SCHEMAS = dict(
    line.split(": ")
    for line in Path(__file__).with_name("result_schemas.txt").read_text().splitlines()
)
BRUTE_FORCE = {
    name: member
    for module in (files, models, signals, studies)
    for name, member in vars(module).items()
}


def pytest_generate_tests(metafunc):
    datasets = metafunc.config.getoption("--tables") or ["sf0.01", "awkward-cramped"]
    metafunc.parametrize("data_dir", datasets, indirect=True, scope="module")


@pytest.fixture(scope="module")
def data_dir(request, spark, tmp_path_factory):
    dataset = request.param.removesuffix("-cramped")
    with session_settings(
        spark, SMALL_LIMIT_SETTINGS if dataset != request.param else {}
    ):
        if dataset in ("awkward", "empty"):
            yield (write_awkward_tables if dataset == "awkward" else write_tables)(
                tmp_path_factory.mktemp(dataset)
            )
        else:
            yield f"{request.getfixturevalue('data_root')}/{dataset}"


def get_reference_sql(query):
    module_name = f"{query.__module__}_sql"
    return importlib.util.find_spec(module_name) and getattr(
        importlib.import_module(module_name), query.__name__.upper(), None
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference(spark, data_dir, name):
    result_df = QUERIES[name](spark, data_dir)
    assert ", ".join(map(" ".join, result_df.dtypes)) == RESULT_SCHEMAS[name]
    rows = collect_rows(result_df)
    if reference_sql := get_reference_sql(QUERIES[name]):
        with duckdb.connect() as conn:
            for table in SCHEMAS:
                conn.execute(
                    f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
                )
            expected = conn.sql(reference_sql)
            assert result_df.columns == list(expected.columns)
            assert_same_rows(rows, expected.fetchall())
    elif name in BRUTE_FORCE:
        assert_same_rows(rows, BRUTE_FORCE[name](data_dir))
    else:
        BRUTE_FORCE[f"check_{name}"](rows, data_dir)
