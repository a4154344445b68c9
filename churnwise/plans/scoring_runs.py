"""Scoring runs: nightly full, on-demand targeted, and hourly incremental.

A run reads one snapshot version, builds features for the selected customers,
scores them, and publishes the merged score table, the alert table after the
run's alert decisions and the run counts together as the next version.  The
scores are staged once in the shared folder because three outputs read them.

Reruns at the same ``as_of`` are harmless: a customer scored again with
unchanged data keeps its score, and an unchanged score causes no alert action.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.functions.columns import AS_OF
from churnwise.operators.features import Ids, id_frame, model_features
from churnwise.operators.reporting import recent_login_ids
from churnwise.operators.scoring import churn_scores, encode_features, run_summary
from churnwise.operators.state import alert_actions, apply_alert_actions, merge_predictions
from churnwise.session import configure, shared_folder
from churnwise.sources.schemas import SCHEMAS
from churnwise.sources.store import RECENT, SnapshotStore
from churnwise.sources.tables import BankTables

Scorer = Callable[[DataFrame], DataFrame]


@dataclass
class RunResult:
    version: int | None
    predictions: DataFrame
    alerts: DataFrame
    summary: DataFrame | None


def new_store(spark: SparkSession, raw_folder: str, label: str = "run") -> SnapshotStore:
    """A fresh snapshot store in the shared folder whose version 0 is ``raw_folder``."""
    configure(spark)
    root = f"{shared_folder(spark)}/churnwise-stores/{label}-{uuid.uuid4().hex}"
    return SnapshotStore.create(spark, root, raw_folder)


def ensure_alert_table(store: SnapshotStore) -> None:
    """Publish an empty alert table when the snapshot has none."""
    if "churn_alerts" not in store.manifest()["tables"]:
        empty = store.spark.createDataFrame([], SCHEMAS["churn_alerts"])
        store.commit({"churn_alerts": empty})


def stage_actions(store: SnapshotStore, tables: BankTables, scores: DataFrame) -> DataFrame:
    """The alert decisions that change something, computed once for all their readers."""
    actions = alert_actions(tables.predictions, tables.alerts, tables.customers, scores)
    return store.stage(actions.where(F.col("action") != "none"), "actions")


def recent_scores(store: SnapshotStore, base: int, scores: DataFrame,
                  as_of: dt.datetime = AS_OF) -> dict[str, DataFrame]:
    """What a small run writes: its scores beside the stored ones, which stay untouched."""
    return {RECENT["churn_predictions"]: merge_predictions(
        store.recent("churn_predictions", base), scores, as_of)}


def score_and_publish(store: SnapshotStore, ids: Ids = None, as_of: dt.datetime = AS_OF,
                      marks: list[str] | None = None, scorer: Scorer = churn_scores) -> RunResult:
    """Score the selected customers (all when ``ids`` is absent or empty) and publish.

    ``scorer`` turns encoded features into scores: the rules unless a trained
    model is given (see ``learning.model_scorer``).
    """
    ensure_alert_table(store)

    def score(base: int) -> int:
        tables = store.tables(base)
        selected = id_frame(tables, ids)
        encoded = encode_features(model_features(tables, selected), keep=("country",))
        scores = store.stage(scorer(encoded), "scores")
        actions = stage_actions(store, tables, scores)
        frames = {"churn_alerts": apply_alert_actions(tables.alerts, actions, as_of),
                  "run_summary": run_summary(scores)}
        if selected is None:
            frames["churn_predictions"] = merge_predictions(tables.predictions, scores, as_of)
        else:
            frames |= recent_scores(store, base, scores, as_of)
        return store.commit(frames, marks=marks, sort_by={"churn_predictions": "customer_id"},
                            since=base, reads=["bank_customers"])

    version = store.run(score)
    return RunResult(version, store.read("churn_predictions", version),
                     store.read("churn_alerts", version), store.read_any("run_summary", version))


def nightly_run(store: SnapshotStore, as_of: dt.datetime = AS_OF,
                scorer: Scorer = churn_scores) -> RunResult:
    """Score every customer."""
    return score_and_publish(store, None, as_of, scorer=scorer)


def targeted_run(store: SnapshotStore, ids: Ids, as_of: dt.datetime = AS_OF) -> RunResult:
    """Score the listed customers; an empty or absent list means everyone."""
    return score_and_publish(store, ids, as_of)


def hourly_run(store: SnapshotStore, as_of: dt.datetime = AS_OF) -> RunResult:
    """Rescore customers who logged in during the hour before ``as_of``.

    With no such customer nothing is scored or written (never a full run).
    """
    tables = store.tables()
    try:
        recent = store.stage(recent_login_ids(tables, as_of).join(
            tables.customers.select("customer_id"), "customer_id", "left_semi"), "recent")
        if recent.isEmpty():
            return RunResult(None, tables.predictions, tables.alerts, None)
        return score_and_publish(store, recent, as_of)
    finally:
        store.release_staged()


# (spark, folder) entry points: each run starts a fresh store over the raw folder.
def nightly_full_scoring(spark: SparkSession, raw_folder: str) -> DataFrame:
    return nightly_run(new_store(spark, raw_folder, "nightly")).predictions


def hourly_incremental_scoring(spark: SparkSession, raw_folder: str) -> DataFrame:
    return hourly_run(new_store(spark, raw_folder, "hourly")).predictions
