"""Replay a mixed log of customer operations as if applied one after another.

The log holds updates, deletions, actioned alerts and rescoring requests.  What a request
does depends on the requests before it for the same customer, and on nothing another
customer's requests change: a deletion takes transactions off shared accounts, but no
score is made from those.  So the log is ordered per customer, and running windows give
every request's outcome, the customer's values after it, and each new score.  Deletions
are then carried out together.

Alerts pass through many states while a log is replayed.  A raise always leaves an open
alert.  After it, the first action or clearing score decides, and later ones find no open
alert.  So the log is cut into stretches that begin with a raise, each stretch is reduced
to its first such event, and the last stretch gives the alert.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.columns import AS_OF, as_timestamp
from churnwise.operators.features import model_features
from churnwise.operators.ids import max_id, with_sequential_ids
from churnwise.operators.maintenance import PATCHABLE
from churnwise.operators.quality import failed_rules
from churnwise.operators.scoring import churn_scores, encode_features
from churnwise.operators.state import (ALERT_COLUMNS, RAISES, SCORE, alert_decision, alert_message,
                                       raised_band)
from churnwise.sources.schemas import BANK_CUSTOMERS
from churnwise.sources.tables import BankTables

UPDATE, DELETE, ACTION, RESCORE = "update", "delete", "action_alert", "rescore"
OPERATIONS = (UPDATE, DELETE, ACTION, RESCORE)

#: Customer fields under the names that the model features give them.
FEATURE_NAMES = {"prd_number": "products_number", "salary": "estimated_salary"}


def outcomes(customers: DataFrame, requests: DataFrame) -> DataFrame:
    """Every request with its place in the customer's log, outcome and the values after it.

    Requests: request_id, customer_id, operation, created_at and any updatable fields.
    They take effect by created_at (nulls first), then request_id.  Adds ``place``,
    ``outcome``, ``exists`` (before the request) and ``left`` (after it), and holds the
    customer's fields as they are after the request.
    """
    fields = {c: F.col(c) if c in requests.columns else F.lit(None).cast(BANK_CUSTOMERS[c].dataType)
              for c in PATCHABLE}
    log = requests.select("request_id", F.col("customer_id").cast("long").alias("customer_id"),
                          "operation", "created_at", *(x.alias(c) for c, x in fields.items()))
    valid = F.col("operation").isin(*OPERATIONS) & ((F.col("operation") != UPDATE) | (
        (F.size(failed_rules(partial=True)) == 0) & F.coalesce(*(
            F.when(F.col(c).isNotNull(), True) for c in PATCHABLE), F.lit(False))))
    log = log.withColumn("valid", F.coalesce(valid, F.lit(False)))
    stored = customers.select("customer_id", F.lit(True).alias("known"),
                              *(F.col(c).alias(f"stored_{c}") for c in PATCHABLE))
    joined = log.join(stored, "customer_id", "left")
    # Requests for nobody are spread, as they have nothing in common.
    own = Window.partitionBy("customer_id", F.when(F.col("customer_id").isNull(), F.col("request_id"))
                             ).orderBy(F.asc_nulls_first("created_at"), "request_id")
    until = own.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = own.rowsBetween(Window.unboundedPreceding, -1)
    operation = F.col("operation")
    deleted = F.coalesce(F.max(operation == DELETE).over(before), F.lit(False))
    rows = joined.select("*", F.row_number().over(own).alias("place"),
                         (F.coalesce("known", F.lit(False)) & ~deleted).alias("exists"))
    applied = (operation == UPDATE) & F.col("valid") & F.col("exists")
    outcome = (F.when(~F.col("valid"), F.lit("invalid"))
               .when(operation.isin(UPDATE, DELETE) & ~F.col("exists"), F.lit("not_found"))
               .otherwise(F.lit("done")))
    after = {c: F.coalesce(F.last(F.when(applied, F.col(c)), ignorenulls=True).over(until),
                           F.col(f"stored_{c}")) for c in PATCHABLE}
    return rows.select("request_id", "customer_id", "operation", "created_at", "place",
                       outcome.alias("outcome"), "exists",
                       (F.col("exists") & (operation != DELETE)).alias("left"),
                       *(x.alias(c) for c, x in after.items()))


def new_scores(tables: BankTables, log: DataFrame) -> DataFrame:
    """The risk score that every update and rescoring request leads to.

    ``log`` comes from :func:`outcomes`.  Adds ``new_score`` to the requests that score.
    """
    scoring = log.where(F.col("exists") & (F.col("outcome") == "done")
                        & F.col("operation").isin(UPDATE, RESCORE))
    renamed = {FEATURE_NAMES.get(c, c): c for c in PATCHABLE}
    facts = model_features(tables, log.select("customer_id").distinct())
    facts = facts.select("customer_id", *(c for c in facts.columns[1:] if c not in renamed))
    # The request travels through the scorer in place of the customer's id.
    request = F.struct("customer_id", "place", "name", "country").alias("customer_id")
    events = scoring.join(facts, "customer_id").select(
        request, *(F.col(c).alias(name) for name, c in renamed.items() if name != "name"),
        *facts.columns[1:])
    return churn_scores(encode_features(events)).select(
        "customer_id.*", F.col("risk_score").cast(SCORE).alias("new_score"))


@dataclass
class AlertReplay:
    touched: DataFrame     # customers whose alert may have changed
    alerts: DataFrame      # their alerts afterwards; alert_id is null for a new one


def replay_alerts(tables: BankTables, log: DataFrame, scores: DataFrame,
                  as_of: dt.datetime = AS_OF) -> AlertReplay:
    """The alerts of the log's customers after all its scores and actions."""
    own = Window.partitionBy("customer_id").orderBy("place")
    stored = tables.predictions.select("customer_id", F.col("risk_score").alias("stored_score"),
                                       F.lit(True).alias("has_stored"))
    scored = scores.join(stored, "customer_id", "left")
    first = F.row_number().over(own) == 1
    scored = scored.withColumn("old_score", F.when(first, F.col("stored_score"))
                               .otherwise(F.lag("new_score").over(own)))
    scored = scored.withColumn("has_old", ~first | F.coalesce("has_stored", F.lit(False)))
    # Whether an alert is open is settled below.
    action = alert_decision(F.col("has_old"), F.col("old_score"), F.col("new_score"), F.lit(True))
    scored = scored.withColumn("action", action).select(
        "customer_id", "place", "action", F.col("new_score").alias("risk_score"),
        alert_message(F.col("action"), F.col("customer_id"), F.col("name"), F.col("country"),
                      F.col("old_score"), F.col("new_score")).alias("alert_message"))
    acted = log.where((F.col("operation") == ACTION) & F.col("customer_id").isNotNull()).select(
        "customer_id", "place", F.lit("act").alias("action"), F.lit(None).cast(SCORE).alias("risk_score"),
        F.lit(None).cast("string").alias("alert_message"))
    events = scored.where("action != 'none'").unionByName(acted)

    raised = F.col("action").isin(*RAISES)
    stretch = F.count(F.when(raised, 1)).over(own.rowsBetween(Window.unboundedPreceding, 0))
    stretches = events.withColumn("stretch", stretch).groupBy("customer_id", "stretch").agg(
        F.min_by(F.when(~raised, F.col("action")), F.when(~raised, F.col("place"))).alias("then"),
        F.max(F.when(raised, F.struct("risk_score", "alert_message"))).alias("raise"))
    kept = tables.alerts.select("customer_id", F.struct(
        *(c for c in ALERT_COLUMNS if c != "customer_id")).alias("old"))
    was_open = (F.col("stretch") > 0) | F.coalesce(F.col("old.alert_sent") == 0, F.lit(False))
    ended = F.when(was_open, F.col("then"))
    final = (stretches.join(kept, "customer_id", "left").withColumn("ended", ended)
             .groupBy("customer_id").agg(
                 F.max_by(F.struct("stretch", "ended", "raise"), "stretch").alias("last"),
                 F.max(F.when(F.col("ended") == "clear", F.col("stretch"))).alias("cleared"),
                 F.max(F.when(F.col("ended") == "act", F.col("stretch"))).alias("acted"),
                 F.first("old").alias("old")))
    now, same = as_timestamp(as_of), F.col("cleared").isNull()
    fresh = F.col("last.stretch") > 0
    old = {c: F.when(same, F.col(f"old.{c}")) for c in ("alert_id", "actioned_at")}
    stamped = F.col("acted") > F.coalesce("cleared", F.lit(-1))
    is_acted = F.coalesce(F.col("last.ended") == "act", F.lit(False))
    score = F.col("last.raise.risk_score")
    alerts = final.where((fresh | F.col("old").isNotNull())
                         & ~F.coalesce(F.col("last.ended") == "clear", F.lit(False))).select(
        old["alert_id"].alias("alert_id"), "customer_id",
        F.when(fresh, score).otherwise(F.col("old.risk_score")).alias("risk_score"),
        F.when(fresh, raised_band(score)).otherwise(F.col("old.risk_band")).alias("risk_band"),
        F.when(fresh, F.col("last.raise.alert_message")).otherwise(F.col("old.alert_message"))
        .alias("alert_message"),
        F.when(is_acted, F.lit(1)).when(fresh, F.lit(0)).otherwise(F.col("old.alert_sent"))
        .alias("alert_sent"),
        F.when(fresh, now).otherwise(F.col("old.created_at")).alias("created_at"),
        F.when(stamped, now).otherwise(old["actioned_at"]).alias("actioned_at"))
    return AlertReplay(final.select("customer_id"), alerts)


def with_replayed_alerts(alerts: DataFrame, replay: AlertReplay) -> DataFrame:
    """The whole alert table; new alerts get ids above every stored one."""
    new = with_sequential_ids(replay.alerts.where("alert_id IS NULL").drop("alert_id"),
                              "customer_id", max_id(alerts, "alert_id"), "alert_id")
    return (alerts.join(replay.touched, "customer_id", "left_anti").select(*ALERT_COLUMNS)
            .unionByName(replay.alerts.where("alert_id IS NOT NULL").select(*ALERT_COLUMNS))
            .unionByName(new.select(*ALERT_COLUMNS)))
