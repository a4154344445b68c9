"""Ids, pages and concurrent jobs where Spark only samples the data."""

import pytest

from churnwise.operators import reporting, state
from churnwise.operators.ids import with_sequential_ids
from churnwise.plans import publish, scoring_runs
from churnwise.sources.tables import BankTables
from churnwise.streaming import logins


def test_ids_are_a_global_rank_for_wide_rows(spark):
    rows = spark.range(300_000).selectExpr(
        "(id * 7919) % 300007 as k", "uuid() as a", "repeat('x', int(id % 50)) as b")
    found = with_sequential_ids(rows, "k", 10, "new_id", partitions=8).select("k", "new_id", "a")
    numbers = found.selectExpr("count(distinct new_id)", "min(new_id)", "max(new_id)").first()
    assert tuple(numbers) == (300_000, 11, 300_010)
    pairs = found.orderBy("k").select("new_id").limit(1000).collect()
    assert [r.new_id for r in pairs] == list(range(11, 1011))


@pytest.mark.parametrize("offset", [0, 2000, 6000, 9900])
def test_pages_are_whole_at_any_depth(spark, data_root, offset):
    tables = BankTables.from_folder(spark, f"{data_root}/sf0.1")
    ranked = reporting._ranked_candidates(tables, None).select("customer_id", "risk_score").collect()
    ranked.sort(key=lambda r: (-r.risk_score, r.customer_id))
    page = reporting.customer_list(tables, limit=500, offset=offset).collect()
    assert [r.customer_id for r in page] == [r.customer_id for r in ranked[offset:offset + 500]]


def test_actioned_alerts_survive_a_run_that_read_them_open(spark, sf01, monkeypatch):
    store = scoring_runs.new_store(spark, sf01, "overtaken")
    merge, calls = scoring_runs.merge_predictions, []

    def overtaken(*args):
        if not calls:  # the bank team acts while the run is under way
            ids = store.tables().alerts.where("alert_sent = 0").select("customer_id")
            publish.publish_alerts_mark_actioned(store, ids)
        calls.append(1)
        return merge(*args)

    monkeypatch.setattr(scoring_runs, "merge_predictions", overtaken)
    recent = store.tables().alerts.where("alert_sent = 0").select("customer_id").limit(5)
    run = scoring_runs.score_and_publish(store, recent)
    assert len(calls) == 2
    touched = recent.select("customer_id").collect()
    reopened = run.alerts.where("alert_sent = 0").select("customer_id").collect()
    assert {r[0] for r in reopened} <= {r[0] for r in touched}


def test_a_new_checkpoint_is_not_a_replay(spark, sf01):
    store = scoring_runs.new_store(spark, sf01, "two-streams")
    feed = logins.login_stream(spark, sf01)
    for name in ("first", "second"):
        before = store.latest()
        logins.run_login_rescore(store, feed, f"{store.root}/_checkpoints/{name}")
        assert store.latest() > before
    before = store.latest()
    logins.run_login_rescore(store, feed, f"{store.root}/_checkpoints/second")
    assert store.latest() == before


def test_impossible_scores_stop_the_rescaling(spark):
    rows = spark.sql("select 7L as customer_id, cast(-12 as decimal(5,2)) as risk_score, "
                     "timestamp'2024-01-01' as last_updated")
    with pytest.raises(Exception, match="customer 7"):
        state.normalize_scores(rows).collect()
