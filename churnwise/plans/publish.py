"""Jobs that publish one new table version: score merge, alert update,
legacy rescale, alert actioning and the customer-360 lookup table.

Library form: functions over a :class:`SnapshotStore`.  The ``(spark,
folder)`` forms start a fresh store whose version 0 is the raw folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from churnwise.functions.columns import AS_OF
from churnwise.operators.features import Ids, id_frame, model_features
from churnwise.operators.reporting import customer_360 as build_customer_360
from churnwise.operators.scoring import churn_scores, encode_features
from churnwise.operators.state import (apply_alert_actions, mark_actioned,
                                       merge_predictions, normalize_scores)
from churnwise.plans.scoring_runs import ensure_alert_table, new_store, stage_actions
from churnwise.sources.store import SnapshotStore
from churnwise.sources.tables import BankTables


def _staged_scores(store: SnapshotStore, tables: BankTables, ids: Ids) -> DataFrame:
    scores = churn_scores(encode_features(model_features(tables, id_frame(tables, ids))))
    return store.stage(scores, "scores")


def publish_predictions_upsert(store: SnapshotStore, ids: Ids = None,
                               as_of: dt.datetime = AS_OF) -> DataFrame:
    """Merge a scoring run into the stored scores and publish them."""
    def upsert(base: int) -> int:
        tables = store.tables(base)
        scores = _staged_scores(store, tables, ids)
        return store.commit(
            {"churn_predictions": merge_predictions(tables.predictions, scores, as_of)},
            sort_by={"churn_predictions": "customer_id"}, since=base)

    return store.read("churn_predictions", store.run(upsert))


def publish_alerts_after_scoring(store: SnapshotStore, ids: Ids = None,
                                 as_of: dt.datetime = AS_OF) -> DataFrame:
    """Apply a scoring run's alert decisions and publish the alert table."""
    ensure_alert_table(store)

    def decide(base: int) -> int:
        tables = store.tables(base)
        actions = stage_actions(store, tables, _staged_scores(store, tables, ids))
        return store.commit({"churn_alerts": apply_alert_actions(tables.alerts, actions, as_of)},
                            since=base, reads=["churn_predictions"])

    return store.read("churn_alerts", store.run(decide))


def publish_scores_normalized(store: SnapshotStore) -> DataFrame:
    """Rescale old 0-1 scores to 0-100 and publish (run only on request)."""
    version = store.run(lambda base: store.commit(
        {"churn_predictions": normalize_scores(store.tables(base).predictions)}, since=base))
    return store.read("churn_predictions", version)


def publish_alerts_mark_actioned(store: SnapshotStore, ids: DataFrame,
                                 as_of: dt.datetime = AS_OF) -> DataFrame:
    """Mark the open alerts of ``ids`` as actioned and publish the alert table."""
    version = store.run(lambda base: store.commit(
        {"churn_alerts": mark_actioned(store.tables(base).alerts, ids, as_of)}, since=base))
    return store.read("churn_alerts", version)


def publish_customer_360(store: SnapshotStore) -> DataFrame:
    """Build the customer-360 table and publish it sorted by customer_id.

    Range-partitioned, sorted files keep Parquet min/max statistics tight, so a
    point lookup ``customer_id = x`` reads one row group.
    """
    version = store.commit({"customer_360": build_customer_360(store.tables())},
                           sort_by={"customer_360": "customer_id"})
    return store.read_any("customer_360", version)


def predictions_upsert(spark: SparkSession, folder: str) -> DataFrame:
    return publish_predictions_upsert(new_store(spark, folder, "upsert"))


def alerts_after_scoring(spark: SparkSession, folder: str) -> DataFrame:
    return publish_alerts_after_scoring(new_store(spark, folder, "alerts"))


def scores_normalized(spark: SparkSession, folder: str) -> DataFrame:
    return publish_scores_normalized(new_store(spark, folder, "normalize"))


def customer_360(spark: SparkSession, folder: str) -> DataFrame:
    return publish_customer_360(new_store(spark, folder, "c360"))


def score_version_drift(store: SnapshotStore, before: int, after: int) -> DataFrame:
    """Stored-score bands per country in two published versions, side by side.

    One row per (country, risk_band) present in either version: customers in
    the band before and after, and the change.  Scores are banded as stored
    (null = Low); customers are matched to their country in the later version.
    """
    from pyspark.sql import functions as F

    from churnwise.functions.columns import risk_band
    people = store.read("bank_customers", after).select("customer_id", "country")

    def bands(version: int, tag: str) -> DataFrame:
        return (store.read("churn_predictions", version)
                .join(people, "customer_id")
                .groupBy(F.col("country").alias(f"{tag}_country"),
                         risk_band("risk_score").alias(f"{tag}_band"))
                .agg(F.count(F.lit(1)).alias(f"customers_{tag}")))

    old, new = bands(before, "before"), bands(after, "after")
    keys = (F.col("before_country").eqNullSafe(F.col("after_country"))
            & (F.col("before_band") == F.col("after_band")))
    joined = old.join(new, keys, "full_outer")
    zero = F.lit(0).cast("bigint")
    b = F.coalesce(F.col("customers_before"), zero)
    a = F.coalesce(F.col("customers_after"), zero)
    return joined.select(
        F.coalesce(F.col("before_country"), F.col("after_country")).alias("country"),
        F.coalesce(F.col("before_band"), F.col("after_band")).alias("risk_band"),
        b.alias("customers_before"), a.alias("customers_after"), (a - b).alias("change"))
