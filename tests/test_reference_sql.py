"""Every query with reference SQL returns the same rows as DuckDB does."""

import importlib

import pytest

from salesmart.plans.reference_sql import all_reference_sql
from tests.compare import assert_same_rows, duckdb_over

JOB_MODULES = ["salesmart.jobs.loads", "salesmart.jobs.marts", "salesmart.jobs.reports",
               "salesmart.jobs.ingest", "salesmart.jobs.warehouse_runs", "salesmart.jobs.baskets",
               "salesmart.jobs.approx", "salesmart.jobs.forecast", "salesmart.jobs.streams",
               "salesmart.jobs.corrections"]


def job(name):
    for module_name in JOB_MODULES:
        try:
            module = importlib.import_module(module_name)
        except ModuleNotFoundError:
            continue
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.fixture(scope="module")
def duck(sf001):
    return duckdb_over(sf001)


@pytest.fixture(scope="module")
def duck_odd(odd_dir):
    return duckdb_over(odd_dir)


@pytest.mark.parametrize("name", sorted(all_reference_sql()))
def test_matches_duckdb(spark, sf001, duck, name):
    df = job(name)(spark, sf001)
    expected = duck.execute(all_reference_sql()[name])
    duck_columns = [d[0] for d in expected.description]
    assert df.columns == duck_columns
    assert_same_rows(df.collect(), expected.fetchall(), df.columns)


@pytest.mark.parametrize("name", sorted(all_reference_sql()))
def test_matches_duckdb_on_odd_rows(spark, odd_dir, duck_odd, name):
    """The same on a copy of the tables with extra NULLs, repeated rows and repeated keys."""
    df = job(name)(spark, odd_dir)
    expected = duck_odd.execute(all_reference_sql()[name])
    duck_columns = [d[0] for d in expected.description]
    assert df.columns == duck_columns
    assert_same_rows(df.collect(), expected.fetchall(), df.columns)
