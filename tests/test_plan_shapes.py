"""Physical-plan properties the jobs rely on at scale (broadcasts disabled)."""

import inspect

import pytest

from churnwise.operators import features as fe
from churnwise.operators import reporting as rp
from churnwise.plans import reads
from churnwise.sources.tables import BankTables


@pytest.fixture()
def at_scale(spark):
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")
    saved = {k: spark.conf.get(k) for k in keys}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield spark
    for k, v in saved.items():
        spark.conf.set(k, v)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_read_jobs_have_no_cartesian_or_python_steps(at_scale, sf01):
    jobs = [f for name, f in inspect.getmembers(reads, inspect.isfunction)
            if not name.startswith("_") and f.__module__ == reads.__name__]
    assert len(jobs) > 25
    for job in jobs:
        plan = _plan(job(at_scale, sf01))
        for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                    "ArrowEvalPython"):
            assert bad not in plan, (job.__name__, bad)


def test_feature_build_shuffles_each_input_once(at_scale, sf01):
    plan = _plan(fe.model_features(BankTables.from_folder(at_scale, sf01)))
    # customers, holders (distinct), accounts, links by customer, cards, behaviour
    assert plan.count("Exchange hashpartitioning") <= 7
    assert plan.count("SortMergeJoin") == 4


def test_pages_rank_only_touched_ranges_and_broadcast_page(at_scale, sf01):
    plan = _plan(rp.customer_list(BankTables.from_folder(at_scale, sf01), "Low"))
    # Rows are numbered inside one score's id range, never over all candidates.
    assert "row_number()" in plan and "_range" in plan and "BroadcastExchange" in plan
