import uuid

import pytest
from builders import D, customer

from oracle import assert_same

from churnwise.functions.sql_text import utc_naive
from churnwise.operators.reporting import customer_list
from churnwise.plans import customer_pages as cp
from churnwise.plans.scoring_runs import targeted_run
from churnwise.sources.schemas import SCHEMAS
from churnwise.sources.store import SnapshotStore


def _store(spark, folder=None):
    root = f"{spark.sparkContext.getCheckpointDir()}/pages-{uuid.uuid4().hex}"
    return SnapshotStore.create(spark, root, folder)


@pytest.fixture(scope="module")
def published(spark, sf01):
    store = _store(spark, sf01)
    cp.publish_ranking(store)
    return store


def test_ranking_equals_the_numbered_list(published, duck01):
    sql = utc_naive(cp.CUSTOMER_RANKING_SQL, ("score_updated_at",))
    assert assert_same(published.read_any(cp.RANKING), duck01, sql) > 0


@pytest.mark.parametrize("band, limit, offset", [
    (None, 50, 0), (None, 70, 333), ("High", 20, 5), ("Medium", 30, 10), ("Low", 40, 100),
    ("High", 10, 10_000_000)])
def test_published_pages_equal_ranked_ones(published, band, limit, offset):
    page = cp.customer_page(published, band, limit, offset)
    assert page.collect() == customer_list(published.tables(), band, limit, offset).collect()


def test_a_page_reads_only_its_range_of_the_published_list(published):
    plan = cp.customer_page(published, None, 50, 200)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(position,201)" in plan and "LessThanOrEqual(position,250)" in plan
    assert "Join" not in plan and plan.count("FileScan") == 1


def test_pages_follow_later_scores(spark):
    store = _store(spark)
    store.commit({
        "bank_customers": spark.createDataFrame([customer(i) for i in (1, 2, 3, 4)],
                                                SCHEMAS["bank_customers"]),
        "churn_predictions": spark.createDataFrame(
            [(1, D("80.00"), None), (2, D("90.00"), None), (3, None, None)],
            SCHEMAS["churn_predictions"])})

    def ids(*page):
        return [r["customer_id"] for r in cp.customer_page(store, *page).collect()]

    assert ids() == [2, 1, 3, 4]            # nothing published yet
    cp.publish_ranking(store)
    assert ids() == [2, 1, 3, 4]
    assert ids("High", 1, 1) == [1] and ids("Medium") == [] and ids("Low") == [3, 4]
    targeted_run(store, [2])                # the rules give customer 2 a lower score
    assert ids()[0] == 1
    cp.publish_ranking(store)
    assert ids() == [r["customer_id"] for r in customer_list(store.tables()).collect()]


def test_pages_of_an_empty_bank(spark):
    store = _store(spark)
    assert cp.publish_ranking(store).count() == 0
    assert cp.customer_page(store).count() == 0
    with pytest.raises(ValueError):
        cp.customer_page(store, "high")
