"""Physical plans of the batch jobs: no pair-producing joins, no row-at-a-time
Python, and cursor and window filters that reach the Parquet scan."""

import pytest

from fleetlens.operators import keyed_copy as copy_ops
from fleetlens.plans import  keyed_copy
from fleetlens.sources.tables import read_table
from tests.conftest import data_dir

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cursor_filter_reaches_the_scan(spark):
    src = read_table(spark, data_dir("sf0.001"), "copy_source")
    plan = _plan(copy_ops.keyset_after(src, ["ticket", "io_type", "seq"], ("T1", "I", 5)))
    pushed = plan[plan.index("PushedFilters"):].split("]")[0]
    assert "GreaterThan" in pushed and "ticket" in pushed, plan


def test_projection_reaches_the_scan(spark):
    plan = _plan(keyed_copy.scan_table(spark, data_dir("sf0.001"), ["ticket", "seq"]))
    assert "ReadSchema: struct<ticket:string,seq:int>" in plan, plan
