"""Every job that has reference SQL returns the same rows as DuckDB over the same tables."""

import importlib
import os

import pytest

from tests.helpers import assert_same, duck
from veritable.reference_sql import REFERENCE_SQL

PLAN_MODULES = ["profiling", "cleaning", "payments", "history", "rules", "insights", "uploads", "records",
                "streams", "exports", "ledger"]


def job(name):
    for m in PLAN_MODULES:
        try:
            mod = importlib.import_module(f"veritable.plans.{m}")
        except ImportError:
            continue
        if hasattr(mod, name):
            return getattr(mod, name)
    raise LookupError(name)


@pytest.fixture(scope="module")
def con(sf01):
    return duck(sf01)


@pytest.fixture(scope="module")
def odd_dir(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the scale folders")
    return path


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, sf01, con, name):
    assert_same(job(name)(spark, sf01), con, REFERENCE_SQL[name])


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql_on_odd_tables(spark, odd_dir, name):
    assert_same(job(name)(spark, odd_dir), duck(odd_dir), REFERENCE_SQL[name])
