"""Every query with a SQL statement of its result matches it, on regular and on odd data."""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import paysight.plans
from paysight.sql_specs import spec_files
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck_views


def _plan_functions():
    found = {}
    for mod in pkgutil.iter_modules(paysight.plans.__path__):
        module = importlib.import_module(f"paysight.plans.{mod.name}")
        for name, fn in vars(module).items():
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_"):
                found.setdefault(name, fn)
    return found


PLANS = _plan_functions()
SPECS = sorted(spec_files())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", SPECS)
def test_query_matches_sql(spark, name, folder):
    if name not in PLANS:
        pytest.skip(f"{name} has no job function")
    folder = data_dir(folder)
    got = PLANS[name](spark, folder).collect()
    con = duck_views(folder)
    expected = con.execute(spec_files()[name].read_text()).fetchall()
    assert_same_rows(got, expected)
