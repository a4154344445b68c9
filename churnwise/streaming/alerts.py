"""Keep the alert table current from a stream of new customer scores.

Each micro-batch of score rows (customer_id, risk_score, ...) is compared
with the stored scores as they stand after the previous batch: the alert
decisions are taken, the alert table and the score table are updated and
both are published together.  A customer appears once in the stream, so the
end state does not depend on how the stream is cut into batches; a replayed
batch finds its mark in the store and changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from churnwise.functions.columns import AS_OF
from churnwise.operators.state import apply_alert_actions
from churnwise.plans.scoring_runs import ensure_alert_table, recent_scores, stage_actions
from churnwise.sources.store import SnapshotStore

SCORE_ROW = T.StructType([
    T.StructField("customer_id", T.LongType(), True),
    T.StructField("churn_prob", T.DoubleType(), True),
    T.StructField("risk_score", T.DoubleType(), True),
    T.StructField("predicted_churn", T.IntegerType(), True),
])


def score_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Score rows arriving as Parquet files in ``folder``."""
    return (spark.readStream.schema(SCORE_ROW).option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder))


def run_alert_maintenance(store: SnapshotStore, scores: DataFrame, checkpoint: str,
                          as_of: dt.datetime = AS_OF, label: str = "alert-stream") -> DataFrame:
    """Apply every available score batch; return the final alert table."""
    ensure_alert_table(store)

    def sink(batch: DataFrame, batch_id: int) -> None:
        mark = store.stream_mark(label, batch_id)
        if store.has_mark(mark):
            return

        def apply(base: int) -> int:
            tables = store.tables(base)
            staged = store.stage(batch, f"scores-{batch_id}")
            actions = stage_actions(store, tables, staged)
            return store.commit(
                {"churn_alerts": apply_alert_actions(tables.alerts, actions, as_of)}
                | recent_scores(store, base, staged, as_of),
                marks=[mark], since=base)

        store.run(apply)

    query = (scores.writeStream.foreachBatch(sink)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return store.read("churn_alerts")
