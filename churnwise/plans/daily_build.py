"""The whole daily retention run, from raw extracts to alerts.

It loads and cleans the raw tables, derives behaviour from raw activity, scores
every customer, merges scores and maintains alerts.  Each step publishes a
version of the store and reads only what the steps before published, so a run repeated
after a stop gives the same tables.  From the second build of a store on, the load only
takes in new activity; customers, scores and alerts are the store's own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.functions.columns import AS_OF, risk_band
from churnwise.operators.features import model_features
from churnwise.operators.state import alert_actions
from churnwise.plans.model_register import scorer_in_use
from churnwise.plans.quality_jobs import publish_behavior
from churnwise.plans.scoring_runs import new_store, nightly_run
from churnwise.plans.snapshot_load import load_snapshot
from churnwise.sources.store import SnapshotStore


def daily_build(store: SnapshotStore, raw_folder: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Run all steps and return one row per loaded customer with its new risk and alert action.

    The store then also holds the load and run counts, the quarantined rows and the
    returned rows (``retention_daily``).
    """
    load_snapshot(store, raw_folder)
    behavior = publish_behavior(store, as_of)
    before = store.tables(store.latest())
    run = nightly_run(store, as_of, scorer_in_use(store))
    scores = run.predictions.join(before.customers.select("customer_id"), "customer_id",
                                  "left_semi")
    actions = alert_actions(before.predictions, before.alerts, before.customers, scores)
    risk = F.col("new_score")
    rows = (model_features(before).select("customer_id", "balance", "active_member")
            .join(behavior, "customer_id").join(actions.drop("risk_band"), "customer_id")
            .select("customer_id", "txn_count_30d", "login_frequency", "complaint_count", "balance",
                    "active_member", "old_score", risk.alias("risk_score"),
                    risk_band(risk).alias("risk_band"), "action"))
    return store.read_any("retention_daily", store.commit({"retention_daily": rows}))


def retention_daily_build(spark: SparkSession, folder: str) -> DataFrame:
    return daily_build(new_store(spark, folder, "daily"), folder)
