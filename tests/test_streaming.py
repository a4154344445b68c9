import uuid

from pyspark.sql import functions as F

from oracle import assert_same, duck_connection

from churnwise.operators import features as fe
from churnwise.operators import scoring as sc
from churnwise.operators import state as st
from churnwise.sources.schemas import LOGIN_ACTIVITY
from churnwise.sources.store import SnapshotStore
from churnwise.streaming import alerts as sa
from churnwise.streaming import logins as sl


def _store(spark, folder):
    root = f"{spark.sparkContext.getCheckpointDir()}/stream-{uuid.uuid4().hex}"
    return SnapshotStore.create(spark, root, folder)


def test_hourly_active_stream_equals_batch_counts(spark, odd):
    store = _store(spark, odd)
    out = sl.run_hourly_active(store, sl.login_stream(spark, odd), f"{store.root}/_ck")
    assert assert_same(out, duck_connection(odd), sl.HOURLY_ACTIVE_SQL) > 0


def test_hourly_active_late_files_and_restart(spark, sf01, duck01):
    # Split the login table into three files: the last one holds the rows that
    # arrive late, some of them for hours already published.
    store = _store(spark, sf01)
    feed = f"{store.root}/_feed"
    logins = spark.read.schema(LOGIN_ACTIVITY).parquet(f"{sf01}/login_activity.parquet")
    parts = logins.randomSplit([0.5, 0.3, 0.2], seed=7)
    for i, part in enumerate(parts[:2]):
        part.coalesce(1).write.parquet(f"{feed}/part-{i}")
    source = f"{feed}/part-*/*.parquet"
    checkpoint = f"{store.root}/_ck"
    stream = (spark.readStream.schema(LOGIN_ACTIVITY).option("maxFilesPerTrigger", 1)
              .parquet(source))
    sl.run_hourly_active(store, stream, checkpoint)
    published = len(store.versions())
    # Restart with nothing new: no new version.
    sl.run_hourly_active(store, stream, checkpoint)
    assert len(store.versions()) == published
    parts[2].coalesce(1).write.parquet(f"{feed}/part-2")
    out = sl.run_hourly_active(store, stream, checkpoint)
    assert assert_same(out, duck01, sl.HOURLY_ACTIVE_SQL) > 0


def test_replayed_batch_changes_nothing(spark, sf01):
    store = _store(spark, sf01)
    sink = sl._merge_hourly(store, "replay")
    batch = spark.createDataFrame([("2024-01-01 10:00:00", 3)], "window_start string, "
                                  "active_customers long").selectExpr(
        "cast(window_start as timestamp) window_start", "active_customers")
    sink(batch, 0)
    versions = store.versions()
    sink(batch, 0)
    assert store.versions() == versions


def test_login_rescore_stream_equals_targeted_upsert(spark, sf01, duck01):
    store = _store(spark, sf01)
    out = sl.run_login_rescore(store, sl.login_stream(spark, sf01), f"{store.root}/_ck")
    scores_sql = sc.CHURN_SCORES_SQL.format(
        encoded=sc.FEATURES_ENCODED_SQL.format(features=fe.MODEL_FEATURES_SQL))
    targeted = (f"SELECT * FROM ({scores_sql}) s WHERE s.customer_id IN "
                "(SELECT customer_id FROM login_activity)")
    assert assert_same(out, duck01, st.PREDICTIONS_UPSERT_SQL.format(scores=targeted)) > 0


def test_alert_stream_end_state_does_not_depend_on_the_split(spark, sf01):
    results = []
    for batches in (1, 3):
        store = _store(spark, sf01)
        t = store.tables()
        scores = sc.churn_scores(sc.encode_features(fe.model_features(t)))
        feed = f"{store.root}/_scores"
        ranged = scores.repartitionByRange(batches, "customer_id").withColumn(
            "_b", F.spark_partition_id())
        ranged.write.parquet(f"{feed}/all")
        staged = spark.read.parquet(f"{feed}/all")
        for b in range(batches):
            staged.where(f"_b = {b}").drop("_b").coalesce(1).write.parquet(f"{feed}/b{b}")
        stream = sa.score_stream(spark, f"{feed}/b*/*.parquet")
        alerts = sa.run_alert_maintenance(store, stream, f"{store.root}/_ck")
        results.append(sorted(map(tuple, alerts.collect()), key=repr))
        full = st.apply_alert_actions(t.alerts, st.alert_actions(
            t.predictions, t.alerts, t.customers, scores))
        assert results[-1] == sorted(map(tuple, full.collect()), key=repr)
    assert results[0] == results[1]


def test_hourly_active_with_a_lateness_horizon(spark, sf01, duck01):
    store = _store(spark, sf01)
    out = sl.run_hourly_active(store, sl.login_stream(spark, sf01), f"{store.root}/_ck",
                               max_lateness="3 days")
    # One file is one micro-batch, so nothing is late here: the counts stay exact.
    assert assert_same(out, duck01, sl.HOURLY_ACTIVE_SQL) > 0


def test_long_running_hourly_query_processes_and_stops(spark, sf01, duck01):
    store = _store(spark, sf01)
    query = sl.start_hourly_active(store, sl.login_stream(spark, sf01), f"{store.root}/_ck",
                                   every="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert assert_same(sl.hourly_active_table(store), duck01, sl.HOURLY_ACTIVE_SQL) > 0


def test_hourly_counts_keep_no_stream_state(spark, sf01):
    store = _store(spark, sf01)
    query = sl.start_hourly_active(store, sl.login_stream(spark, sf01), f"{store.root}/_ck", every=None)
    query.awaitTermination()
    assert query.lastProgress is not None and not query.lastProgress.stateOperators
