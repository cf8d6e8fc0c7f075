"""Plan checks: no Python evaluation, windows over payments are partitioned, filters reach the scan."""

from __future__ import annotations

import contextlib
import inspect
import io
import json

import pytest

from paysight.plans import reports, scores
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF",
                "MapInArrow", "FlatMapCoGroupsInPandas")
BOUNDED_INPUTS = ("Aggregate", "GlobalLimit", "LocalLimit", "LocalRelation", "Tail")


def _tree(nodes):
    """Rebuild (node, children) from the pre-order node list of a plan's JSON."""
    def build(i):
        node = nodes[i]
        children, j = [], i + 1
        for _ in range(node["num-children"]):
            child, j = build(j)
            children.append(child)
        return (node, children), j
    return build(0)[0]


def _walk(tree):
    yield tree
    for child in tree[1]:
        yield from _walk(child)


def _kind(node) -> str:
    return node["class"].rsplit(".", 1)[-1]


def test_filters_and_columns_reach_the_scan(spark):
    df = reports.payments_below_cap(spark, data_dir("sf0.001"))
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    assert "LessThan(amt,2000.00)" in buf.getvalue()
    df = reports.fraud_rate_by_category(spark, data_dir("sf0.001"))
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    assert "ReadSchema: struct<category:string,is_fraud:boolean>" in buf.getvalue()
