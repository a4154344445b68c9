import datetime as dt
import uuid

import pytest
from oracle import assert_same

from churnwise.functions.columns import AS_OF
from churnwise.operators import features as fe
from churnwise.operators import scoring as sc
from churnwise.operators import state as st
from churnwise.plans import scoring_runs as sr
from churnwise.plans.customer_ops import delete_customers
from churnwise.sources.store import SnapshotStore, StaleRead


def _store(spark, folder):
    root = f"{spark.sparkContext.getCheckpointDir()}/test-store-{uuid.uuid4().hex}"
    return SnapshotStore.create(spark, root, folder)


def test_versions_publish_atomically_and_old_versions_stay_readable(spark, sf01):
    store = _store(spark, sf01)
    assert store.versions() == [0]
    before = store.read("churn_predictions", 0).count()
    v = store.commit({"churn_predictions": store.read("churn_predictions").limit(5)})
    assert store.versions() == [0, v] and store.read("churn_predictions").count() == 5
    assert store.read("churn_predictions", 0).count() == before
    assert store.manifest()["tables"]["bank_customers"].endswith("bank_customers.parquet")


def test_nightly_run_matches_reference_sql_and_rerun_changes_nothing(spark, sf01, duck01):
    store = _store(spark, sf01)
    first = sr.nightly_run(store)
    scores_sql = sc.CHURN_SCORES_SQL.format(
        encoded=sc.FEATURES_ENCODED_SQL.format(features=fe.MODEL_FEATURES_SQL))
    assert assert_same(first.predictions, duck01,
                       st.PREDICTIONS_UPSERT_SQL.format(scores=scores_sql)) == 1000
    assert first.summary.first()["scored"] == 1000
    second = sr.nightly_run(store)
    assert second.predictions.exceptAll(first.predictions).count() == 0
    assert second.alerts.exceptAll(first.alerts).count() == 0
    assert first.alerts.exceptAll(second.alerts).count() == 0


def test_hourly_run_skips_without_recent_logins(spark, sf01):
    import datetime as dt
    store = _store(spark, sf01)
    result = sr.hourly_run(store, as_of=dt.datetime(2030, 1, 1))
    assert result.version is None and store.versions() == [0]


def test_alert_table_created_when_missing(spark, sf01):
    store = SnapshotStore.create(
        spark, f"{spark.sparkContext.getCheckpointDir()}/bare-{uuid.uuid4().hex}")
    v0 = store.manifest()
    tables = {k: p for k, p in v0["tables"].items()}
    assert tables == {}
    store.commit({"bank_customers": spark.read.parquet(f"{sf01}/bank_customers.parquet")})
    sr.ensure_alert_table(store)
    assert "churn_alerts" in store.manifest()["tables"]
    assert store.read("churn_alerts").count() == 0


def test_cascade_publishes_one_version(spark, sf01):
    store = _store(spark, sf01)
    churned = store.tables().behavior.where("churn_label = 1").select("customer_id")
    out = delete_customers(store, churned)
    assert store.versions() == [0, out.version]
    counts = {r["table_name"]: r for r in out.counts.collect()}
    assert len(counts) == 12
    assert store.read("bank_customers").count() == counts["bank_customers"]["rows_after"]


def test_staged_folders_are_removed_after_publishing(spark, sf01):
    import os
    store = _store(spark, sf01)
    sr.nightly_run(store)
    staging = os.path.join(store.root.replace("file:", ""), "_staging")
    leftovers = [f for f in os.listdir(staging) if not f.endswith(".json")] \
        if os.path.isdir(staging) else []
    assert leftovers == []


def test_customer_360_is_published_for_point_lookups(spark, sf01, duck01):
    from churnwise.operators.reporting import customer_360_sql
    from churnwise.plans.publish import publish_customer_360
    store = _store(spark, sf01)
    table = publish_customer_360(store)
    assert assert_same(table, duck01, customer_360_sql()) == 1000
    cid = table.orderBy("customer_id").first()["customer_id"]
    lookup = table.where(f"customer_id = {cid}")
    assert lookup.count() == 1
    plan = lookup._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(customer_id," in plan


def test_stopped_run_exposes_nothing_and_rerun_matches_clean_run(spark, sf01, monkeypatch):
    store = _store(spark, sf01)
    before = store.versions()

    def stop(*args, **kwargs):
        raise RuntimeError("stopped before publishing")

    monkeypatch.setattr(store, "_publish", stop)
    try:
        sr.nightly_run(store)
    except RuntimeError:
        pass
    monkeypatch.undo()
    assert store.versions() == before            # nothing partial became visible
    rerun = sr.nightly_run(store)
    clean = sr.nightly_run(_store(spark, sf01))
    assert sorted(map(tuple, rerun.predictions.collect())) == \
        sorted(map(tuple, clean.predictions.collect()))
    assert sorted(map(tuple, rerun.alerts.collect())) == sorted(map(tuple, clean.alerts.collect()))


def test_stopped_run_leaves_no_folders_of_its_own(spark, sf01, monkeypatch):
    import os
    store = _store(spark, sf01)
    monkeypatch.setattr(store, "_publish", lambda *a, **k: (_ for _ in ()).throw(
        RuntimeError("stopped before publishing")))
    try:
        sr.nightly_run(store)
    except RuntimeError:
        pass
    root = store.root.replace("file:", "")
    data = os.path.join(root, "data")
    staged = os.path.join(root, "_staging")
    assert not os.path.isdir(data) or all(not os.listdir(os.path.join(data, d))
                                          for d in os.listdir(data))
    assert not os.path.isdir(staged) or \
        [f for f in os.listdir(staged) if not f.endswith(".json")] == []


def test_score_version_drift_accounts_for_every_scored_customer(spark, sf01):
    from churnwise.plans.publish import score_version_drift
    store = _store(spark, sf01)
    run = sr.nightly_run(store)
    drift = score_version_drift(store, 0, run.version)
    from pyspark.sql import functions as F
    totals = drift.agg(F.sum("customers_before"), F.sum("customers_after")).first()
    customers = store.read("bank_customers").select("customer_id")
    before = store.read("churn_predictions", 0).join(customers, "customer_id").count()
    after = store.read("churn_predictions", run.version).join(customers, "customer_id").count()
    assert (totals[0], totals[1]) == (before, after)
    assert drift.where("change <> customers_after - customers_before").count() == 0


def test_a_small_run_leaves_the_stored_scores_alone(spark, sf01):
    store = _store(spark, sf01)
    sr.nightly_run(store)
    stored = store.manifest()["tables"]["churn_predictions"]
    later = AS_OF + dt.timedelta(hours=1)
    some = [r[0] for r in store.tables().customers.select("customer_id").take(3)]
    run = sr.targeted_run(store, some, later)
    now = store.manifest()["tables"]
    assert now["churn_predictions"] == stored and "recent_predictions" in now
    assert run.predictions.count() == run.predictions.select("customer_id").distinct().count()
    assert {r["customer_id"] for r in run.predictions.where("last_updated > '2024-01-31'").collect()
            } == set(some)
    sr.nightly_run(store, later)      # takes the recent scores in
    assert "recent_predictions" not in store.manifest()["tables"]
    # A run that did not see the recent scores must not overwrite them.
    base = store.latest()
    old = store.tables(base).predictions
    sr.targeted_run(store, some, later)
    with pytest.raises(StaleRead):
        store.commit({"churn_predictions": old}, since=base)
