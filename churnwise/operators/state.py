"""Score and alert state transitions as DataFrame-to-DataFrame functions.

A scoring run produces new scores; these functions turn (old state, new
scores) into the new state: the merged score table, one alert decision per
scored customer, and the alert table after those decisions.  They are pure,
so a run can be replayed, tested row by row, and driven batch by batch from a
stream with the same code.

Alert decisions (scores compared as decimal(5,2)):

* no stored score row and new >= 40                        -> raise_new
* stored score, not null, differs from new, new >= 40      -> raise_update
* stored score differs from new, new < 40, an open alert   -> clear
* anything else                                            -> none
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.functions.columns import AS_OF, HIGH_RISK, MEDIUM_RISK, as_timestamp, score_text
from churnwise.operators.features import ids_frame
from churnwise.operators.ids import max_id, with_sequential_ids

SCORE = T.DecimalType(5, 2)
ALERT_COLUMNS = ("alert_id", "customer_id", "risk_score", "risk_band", "alert_message",
                 "alert_sent", "created_at", "actioned_at")
RAISES = ("raise_new", "raise_update")


def new_score_rows(scores: DataFrame) -> DataFrame:
    """customer_id, new_score as decimal(5,2) from a scorer's output."""
    return scores.select("customer_id", F.col("risk_score").cast(SCORE).alias("new_score"))


def merge_predictions(predictions: DataFrame, scores: DataFrame,
                      as_of: dt.datetime = AS_OF) -> DataFrame:
    """New score table: scored customers get the new score and ``as_of``.

    Written as (stored rows of customers not scored) UNION (scored rows): the
    anti join lets AQE broadcast a small scored set (hourly or targeted runs)
    and stream the stored table past it without shuffling it, which a full
    outer join would always do; a full run degrades to one sort-merge join.
    """
    new = new_score_rows(scores).select(
        "customer_id", F.col("new_score").alias("risk_score"),
        as_timestamp(as_of).alias("last_updated"))
    kept = predictions.join(new.select("customer_id"), "customer_id", "left_anti")
    return kept.select("customer_id", "risk_score", "last_updated").unionByName(new)


def _message_new(name: Column, cid: Column, country: Column, new: Column, band: Column) -> Column:
    return F.concat(F.lit("Customer "), name, F.lit(" (ID: "), cid.cast("string"),
                    F.lit(") from "), country, F.lit(" has a churn risk score of "),
                    score_text(new), F.lit("% — classified as "), band, F.lit(" risk."))


def _message_update(name: Column, cid: Column, old: Column, new: Column, band: Column) -> Column:
    return F.concat(F.lit("Score updated for "), name, F.lit(" (ID: "), cid.cast("string"),
                    F.lit("): "), score_text(old), F.lit("% → "), score_text(new),
                    F.lit("% ("), band, F.lit(")"))


def alert_decision(has_old: Column, old: Column, new: Column, has_open: Column) -> Column:
    """What a new score does to the customer's alert (see the module docstring)."""
    differs = F.coalesce(old != new, F.lit(False))
    return (F.when(~has_old & (new >= MEDIUM_RISK), F.lit("raise_new"))
            .when(has_old & differs & (new >= MEDIUM_RISK), F.lit("raise_update"))
            .when(differs & (new < MEDIUM_RISK) & has_open, F.lit("clear"))
            .otherwise(F.lit("none")))


def raised_band(new: Column) -> Column:
    return F.when(new >= HIGH_RISK, F.lit("High")).otherwise(F.lit("Medium"))


def alert_message(action: Column, cid: Column, name: Column, country: Column, old: Column,
                  new: Column) -> Column:
    """The text of a raised or updated alert; null for other actions."""
    band = raised_band(new)
    return (F.when(action == "raise_new", _message_new(name, cid, country, new, band))
            .when(action == "raise_update", _message_update(name, cid, old, new, band)))


def alert_actions(predictions: DataFrame, alerts: DataFrame, customers: DataFrame,
                  scores: DataFrame) -> DataFrame:
    """One alert decision per scored customer (see the module docstring)."""
    new = new_score_rows(scores)
    old = predictions.select("customer_id", F.col("risk_score").alias("old_score"),
                             F.lit(True).alias("_has_old"))
    open_alerts = (alerts.where(F.col("alert_sent") == 0)
                   .select("customer_id", F.lit(True).alias("_open")).distinct())
    people = customers.select("customer_id", "name", "country")
    j = (new.join(old, "customer_id", "left")
         .join(open_alerts, "customer_id", "left")
         .join(people, "customer_id", "left"))
    old_s, new_s, action = F.col("old_score"), F.col("new_score"), F.col("action")
    j = j.withColumn("action", alert_decision(F.coalesce("_has_old", F.lit(False)), old_s, new_s,
                                              F.coalesce("_open", F.lit(False))))
    message = alert_message(action, F.col("customer_id"), F.col("name"), F.col("country"), old_s, new_s)
    return j.select("customer_id", "old_score", "new_score", "action",
                    F.when(action.isin(*RAISES), raised_band(new_s)).alias("risk_band"),
                    message.alias("alert_message"))


def apply_alert_actions(alerts: DataFrame, actions: DataFrame,
                        as_of: dt.datetime = AS_OF) -> DataFrame:
    """The alert table after a run's raise and clear decisions.

    Raised customers with an alert keep its alert_id and actioned_at and are
    re-opened with the new score; raised customers without one get a fresh
    alert_id above every existing id.  Cleared customers lose their alert.
    Everything else is copied unchanged.
    """
    raises = (actions.where(F.col("action").isin(*RAISES))
              .select("customer_id", F.col("new_score").alias("risk_score"), "risk_band",
                      "alert_message"))
    touched = (actions.where(F.col("action").isin("clear", *RAISES))
               .select("customer_id"))
    # Alerts of customers the run did not touch are copied as they are.
    untouched = alerts.join(touched, "customer_id", "left_anti")
    previous = alerts.select("customer_id", "alert_id", "actioned_at")
    reopened = raises.join(previous, "customer_id", "left").select(
        "alert_id", "customer_id", "risk_score", "risk_band", "alert_message",
        F.lit(0).alias("alert_sent"), as_timestamp(as_of).alias("created_at"), "actioned_at")
    existing = reopened.where(F.col("alert_id").isNotNull())
    fresh = reopened.where(F.col("alert_id").isNull()).drop("alert_id")
    numbered = with_sequential_ids(fresh, "customer_id", max_id(alerts, "alert_id"), "alert_id")
    return (untouched.select(*ALERT_COLUMNS)
            .unionByName(existing.select(*ALERT_COLUMNS))
            .unionByName(numbered.select(*ALERT_COLUMNS)))


def mark_actioned(alerts: DataFrame, ids, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Open alerts of the given customers (DataFrame or list of ids) become
    actioned at ``as_of``."""
    chosen = (ids_frame(alerts.sparkSession, ids).distinct()
              .withColumn("_chosen", F.lit(True)))
    j = alerts.join(chosen, "customer_id", "left")
    hit = F.coalesce(F.col("_chosen"), F.lit(False)) & F.coalesce(F.col("alert_sent") == 0,
                                                                  F.lit(False))
    return j.select(
        "alert_id", "customer_id", "risk_score", "risk_band", "alert_message",
        F.when(hit, F.lit(1)).otherwise(F.col("alert_sent")).alias("alert_sent"),
        "created_at",
        F.when(hit, as_timestamp(as_of)).otherwise(F.col("actioned_at")).alias("actioned_at"))


def normalize_scores(predictions: DataFrame) -> DataFrame:
    """Rescale scores stored on the old 0-1 scale (below 1.01) to 0-100.

    Decimal rounding is half away from zero.  Not idempotent: scores still
    below 1.01 after one pass are rescaled again by a second pass, so the job
    runs only when asked for.  A score of -10 or less cannot be rescaled
    within decimal(5,2): it stops the job with a message that names the customer.
    """
    s = F.col("risk_score")
    rescale = s < F.lit(1.01).cast(SCORE)
    impossible = F.raise_error(F.concat(
        F.lit("risk_score "), s.cast("string"), F.lit(" of customer "),
        F.col("customer_id").cast("string"), F.lit(" does not fit the 0-100 scale")))
    return predictions.select(
        "customer_id",
        F.when(s <= F.lit(-10).cast(SCORE), impossible.cast(SCORE))
        .when(rescale, F.round(s * F.lit(100), 2).cast(SCORE))
        .otherwise(s).alias("risk_score"),
        "last_updated")


# Reference SQL (DuckDB) for the state transitions.  {scores} is the SQL of
# the run's scores (customer_id, risk_score double).
PREDICTIONS_UPSERT_SQL = """
WITH n AS (SELECT customer_id, CAST(risk_score AS DECIMAL(5,2)) AS new_score FROM ({scores}))
SELECT COALESCE(p.customer_id, n.customer_id) AS customer_id,
       CASE WHEN n.customer_id IS NOT NULL THEN n.new_score ELSE p.risk_score END AS risk_score,
       CASE WHEN n.customer_id IS NOT NULL THEN TIMESTAMPTZ '2024-01-31 00:00:00+00'
            ELSE p.last_updated END AS last_updated
FROM churn_predictions p FULL OUTER JOIN n ON n.customer_id = p.customer_id
"""

ALERT_ACTIONS_SQL = """
WITH n AS (SELECT customer_id, CAST(risk_score AS DECIMAL(5,2)) AS new_score FROM ({scores})),
j AS (
  SELECT n.customer_id, p.risk_score AS old_score, n.new_score,
         p.customer_id IS NOT NULL AS has_old,
         EXISTS (SELECT 1 FROM churn_alerts a WHERE a.customer_id = n.customer_id
                 AND a.alert_sent = 0) AS has_open,
         c.name, c.country
  FROM n LEFT JOIN churn_predictions p ON p.customer_id = n.customer_id
  LEFT JOIN bank_customers c ON c.customer_id = n.customer_id
), a AS (
  SELECT *, CASE
      WHEN NOT has_old AND new_score >= 40 THEN 'raise_new'
      WHEN has_old AND old_score IS NOT NULL AND old_score <> new_score AND new_score >= 40
        THEN 'raise_update'
      WHEN old_score IS NOT NULL AND old_score <> new_score AND new_score < 40 AND has_open
        THEN 'clear'
      ELSE 'none' END AS action
  FROM j
), b AS (
  SELECT *, CASE WHEN action IN ('raise_new', 'raise_update')
                 THEN CASE WHEN new_score >= 75 THEN 'High' ELSE 'Medium' END END AS risk_band
  FROM a
)
SELECT customer_id, old_score, new_score, action, risk_band,
       CASE WHEN action = 'raise_new' THEN
              'Customer ' || name || ' (ID: ' || CAST(customer_id AS VARCHAR) || ') from '
              || country || ' has a churn risk score of ' || CAST(new_score AS VARCHAR)
              || '% — classified as ' || risk_band || ' risk.'
            WHEN action = 'raise_update' THEN
              'Score updated for ' || name || ' (ID: ' || CAST(customer_id AS VARCHAR) || '): '
              || CAST(old_score AS VARCHAR) || '% → ' || CAST(new_score AS VARCHAR) || '% ('
              || risk_band || ')'
       END AS alert_message
FROM b
"""

ALERTS_AFTER_SCORING_SQL = """
WITH act AS ({actions}),
r AS (SELECT * FROM act WHERE action IN ('raise_new', 'raise_update')),
kept AS (
  SELECT * FROM churn_alerts a
  WHERE NOT EXISTS (SELECT 1 FROM act WHERE act.customer_id = a.customer_id
                    AND act.action = 'clear')
), merged AS (
  SELECT k.alert_id, COALESCE(k.customer_id, r.customer_id) AS customer_id,
         CASE WHEN r.customer_id IS NOT NULL THEN r.new_score ELSE k.risk_score END AS risk_score,
         CASE WHEN r.customer_id IS NOT NULL THEN r.risk_band ELSE k.risk_band END AS risk_band,
         CASE WHEN r.customer_id IS NOT NULL THEN r.alert_message ELSE k.alert_message END
           AS alert_message,
         CASE WHEN r.customer_id IS NOT NULL THEN 0 ELSE k.alert_sent END AS alert_sent,
         CASE WHEN r.customer_id IS NOT NULL THEN TIMESTAMPTZ '2024-01-31 00:00:00+00'
              ELSE k.created_at END AS created_at,
         k.actioned_at
  FROM kept k FULL OUTER JOIN r ON r.customer_id = k.customer_id
)
SELECT COALESCE(alert_id, (SELECT COALESCE(MAX(alert_id), 0) FROM churn_alerts)
                + ROW_NUMBER() OVER (PARTITION BY alert_id IS NULL ORDER BY customer_id))
         AS alert_id,
       customer_id, risk_score, risk_band, alert_message, alert_sent, created_at, actioned_at
FROM merged
"""

SCORES_NORMALIZED_SQL = """
SELECT customer_id,
       CASE WHEN risk_score < 1.01 AND risk_score > -10
            THEN CAST(round(risk_score * 100, 2) AS DECIMAL(5,2))
            ELSE risk_score END AS risk_score,
       last_updated
FROM churn_predictions
"""
