"""Streaming jobs over the login feed.

``hourly_active_customers`` keeps a count of distinct customers per UTC hour
current as logins arrive.  Every login counts however late it arrives, and yet the
stream keeps no state: each (hour, customer) pair goes to a table partitioned by week, and
a micro-batch counts the hours it touched again from the weeks they lie in.  A pair
written twice counts once, so a replayed micro-batch does no harm.  The sink merges the
counts into a versioned table and skips a micro-batch it has already published.

``login_rescore`` treats each login as a request to rescore its customer:
every micro-batch scores the distinct known customers in it against the
latest snapshot and publishes scores and alerts, idempotently per batch id.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F

from churnwise.functions.columns import AS_OF
from churnwise.plans.scoring_runs import new_store, score_and_publish
from churnwise.sources.schemas import LOGIN_ACTIVITY
from churnwise.sources.store import SnapshotStore

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
HOURLY_TABLE = "hourly_active_customers"


def login_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None
                 ) -> DataFrame:
    """login_activity files of ``folder`` read as a stream with the declared schema."""
    reader = spark.readStream.schema(LOGIN_ACTIVITY)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder.rstrip('/')}/login_activity*.parquet")


def _use_rocksdb(spark: SparkSession) -> None:
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def hourly_counts(logins: DataFrame, max_lateness: str | None = None) -> DataFrame:
    """Streaming count of distinct customers per one-hour window (update mode).

    The (hour, customer) pairs are kept as stream state.  With a horizon such as ``"3 days"``
    the state of hours older than the watermark is dropped, and logins arriving later than
    that are no longer counted.
    """
    rows = logins.where(F.col("login_time").isNotNull())
    if max_lateness:
        rows = rows.withWatermark("login_time", max_lateness)
    pairs = (rows.select(F.window("login_time", "1 hour").alias("window"), "customer_id")
             .dropDuplicates(["window", "customer_id"]))
    return (pairs.groupBy("window")
            .agg(F.count("customer_id").alias("active_customers"))
            .select(F.col("window.start").alias("window_start"), "active_customers"))


def _merge_hourly(store: SnapshotStore, label: str):
    def sink(batch: DataFrame, batch_id: int) -> None:
        mark = store.stream_mark(label, batch_id)
        if store.has_mark(mark):
            return
        current = store.read_any(HOURLY_TABLE)
        updates = batch.select("window_start", "active_customers")
        merged = (updates if current is None else
                  current.join(updates.select("window_start"), "window_start", "left_anti")
                  .unionByName(updates))
        store.commit({HOURLY_TABLE: merged}, marks=[mark])
    return sink


def _count_hours(store: SnapshotStore, label: str):
    """A sink that keeps the pairs by week and merges the counts of the hours it touched."""
    pairs_folder, merge = f"{store.root}/_streams/{label}-pairs", _merge_hourly(store, label)
    columns = "window_start timestamp, customer_id long, week date"

    def sink(batch: DataFrame, batch_id: int) -> None:
        if store.has_mark(store.stream_mark(label, batch_id)):
            return
        hour = F.date_trunc("hour", "login_time")
        pairs = store.stage(batch.where("login_time IS NOT NULL").select(
            hour.alias("window_start"), "customer_id", F.to_date(F.date_trunc("week", "login_time")).alias("week"))
            .distinct(), f"pairs-{batch_id}")
        try:
            weeks = [r[0] for r in pairs.select("week").distinct().collect()]
            pairs.repartition("week").write.partitionBy("week").mode("append").parquet(pairs_folder)
            known = (batch.sparkSession.read.schema(columns).parquet(pairs_folder)
                     .where(F.col("week").isin(weeks)))
            counts = (known.join(pairs.select("window_start").distinct(), "window_start", "left_semi")
                      .groupBy("window_start")
                      .agg(F.countDistinct("customer_id").alias("active_customers")))
            merge(counts, batch_id)
        finally:
            store.release_staged()
    return sink


def start_hourly_active(store: SnapshotStore, logins: DataFrame, checkpoint: str,
                        label: str = "hourly-active", max_lateness: str | None = None,
                        every: str | None = "1 minute") -> StreamingQuery:
    """Start the hourly count as a long-running query (micro-batch ``every``);
    ``every=None`` processes what is available now and stops.

    With ``max_lateness`` the pairs are kept as stream state instead of a table, and later
    logins are dropped (see :func:`hourly_counts`)."""
    if max_lateness:
        _use_rocksdb(store.spark)
        writer = (hourly_counts(logins, max_lateness).writeStream.outputMode("update")
                  .foreachBatch(_merge_hourly(store, label)))
    else:
        writer = logins.writeStream.foreachBatch(_count_hours(store, label))
    writer = writer.option("checkpointLocation", checkpoint)
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.trigger(**trigger).start()


def hourly_active_table(store: SnapshotStore) -> DataFrame:
    """The published hourly counts with their window bounds."""
    table = store.read_any(HOURLY_TABLE)
    if table is None:
        table = store.spark.createDataFrame(
            [], "window_start timestamp, active_customers bigint")
    return table.select(
        "window_start",
        (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        "active_customers")


def run_hourly_active(store: SnapshotStore, logins: DataFrame, checkpoint: str,
                      label: str = "hourly-active", max_lateness: str | None = None
                      ) -> DataFrame:
    """Drive the hourly count over everything available now; return the table."""
    start_hourly_active(store, logins, checkpoint, label, max_lateness,
                        every=None).awaitTermination()
    return hourly_active_table(store)


def stream_hourly_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    store = new_store(spark, folder, "hourly-active")
    return run_hourly_active(store, login_stream(spark, folder),
                             f"{store.root}/_checkpoints/hourly-active")


def start_login_rescore(store: SnapshotStore, logins: DataFrame, checkpoint: str,
                        as_of: dt.datetime = AS_OF, label: str = "login-rescore",
                        every: str | None = "1 minute") -> StreamingQuery:
    """Start login-driven rescoring as a long-running query (micro-batch ``every``);
    ``every=None`` processes what is available now and stops."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        mark = store.stream_mark(label, batch_id)
        if store.has_mark(mark):
            return
        tables = store.tables()
        due = (batch.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
               .join(tables.customers.select("customer_id"), "customer_id", "left_semi"))
        try:
            due = store.stage(due, f"due-{batch_id}")
            if due.isEmpty():
                store.commit({}, marks=[mark])
            else:
                score_and_publish(store, due, as_of, marks=[mark])
        finally:
            store.release_staged()

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (logins.writeStream.foreachBatch(sink)
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger).start())


def run_login_rescore(store: SnapshotStore, logins: DataFrame, checkpoint: str,
                      as_of: dt.datetime = AS_OF, label: str = "login-rescore") -> DataFrame:
    """Rescore the customers of each login micro-batch; return the final scores."""
    start_login_rescore(store, logins, checkpoint, as_of, label, every=None).awaitTermination()
    return store.read("churn_predictions")


def stream_login_rescore(spark: SparkSession, folder: str) -> DataFrame:
    store = new_store(spark, folder, "login-rescore")
    return run_login_rescore(store, login_stream(spark, folder),
                             f"{store.root}/_checkpoints/login-rescore-{uuid.uuid4().hex[:6]}")


# Reference SQL (DuckDB): the same hourly counts over the whole table at once.
HOURLY_ACTIVE_SQL = """
SELECT date_trunc('hour', login_time) AS window_start,
       date_trunc('hour', login_time) + INTERVAL 1 HOUR AS window_end,
       CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS active_customers
FROM login_activity WHERE login_time IS NOT NULL
GROUP BY 1
"""
