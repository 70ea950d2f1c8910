"""Compare queries that have an exact expected result with their brute-force and SQL reference implementations."""

from concurrent.futures import ThreadPoolExecutor
from importlib.resources import files

import duckdb
import pytest

from tests.brute_force import audit as slow_audit
from tests.brute_force import daily as slow_daily
from tests.brute_force import loads as slow_loads
from tests.brute_force import snapshots as slow_snapshots
from tests.brute_force import trends as slow_trends
from tests.helpers import assert_same_rows, rows
from tests.hostile_tables import read_tables
from vitalspark.queries import load_duckdb_sql
from vitalspark.queries.catalog import QUERIES
from vitalspark.schemas import INPUT_TABLES

BRUTE_FORCE = {
    name: getattr(module, name)
    for module in (slow_audit, slow_daily, slow_loads, slow_snapshots, slow_trends)
    for name in QUERIES
    if hasattr(module, name)
}

SQL_FILES = [
    path.name.removesuffix(".sql")
    for path in files("vitalspark.queries").joinpath("sql").iterdir()
]
STATEMENTS = {
    **{name: name for name in sorted(SQL_FILES) if name in QUERIES},
    "stream_daily_refresh": "daily_from_records",
    "stream_fatigue_alerts": "all_alerts",
    "stream_fetch_health": "fetch_health",
}


@pytest.fixture(scope="module", params=["hostile", "sf0.01"])
def data_dir(request, hostile_dir):
    return (
        hostile_dir
        if request.param == "hostile"
        else f"{request.getfixturevalue('data_root')}/{request.param}"
    )


@pytest.fixture(scope="module")
def tables(data_dir):
    return read_tables(data_dir)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run the selected queries concurrently, since each leaves most cores idle on such small inputs."""
    module_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    selected_names = {item.callspec.params["name"] for item in module_tests}
    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(lambda query=query: rows(query(spark, data_dir)))
            for name, query in QUERIES.items()
            if name in selected_names
        }


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_duckdb_sql(name, results, data_dir):
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        relation = connection.sql(load_duckdb_sql(STATEMENTS[name]))
        expected = [
            dict(zip(relation.columns, row, strict=True)) for row in relation.fetchall()
        ]
    assert_same_rows(results[name].result(), expected)
