"""Score and balance history: drift, quality of past score versions, deposit outflow.

A score version at an instant holds, per customer, the latest score written at or
before it.  All instants of a report are taken in one aggregation per customer, so
the history is shuffled once however many versions are compared.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.functions.columns import AS_OF, as_timestamp, is_value, risk_band
from churnwise.operators.features import per_primary_link
from churnwise.operators.scoring import CHURN_THRESHOLD
from churnwise.sources.tables import BankTables


def month_starts(first: dt.datetime, as_of: dt.datetime = AS_OF) -> list[dt.datetime]:
    """The first day of each month from ``first`` to before ``as_of``, then ``as_of``."""
    days, day = [], first
    while day < as_of:
        days.append(day)
        day = dt.datetime(day.year + day.month // 12, day.month % 12 + 1, 1)
    return days + [as_of]


def score_versions(history: DataFrame, instants: Sequence[dt.datetime]) -> DataFrame:
    """customer_id, version_at, risk_score: each customer's latest score at each instant."""
    latest = [F.max(F.when(F.col("scored_at") <= as_timestamp(t),
                           F.struct("scored_at", "risk_score"))) for t in instants]
    per_customer = history.groupBy("customer_id").agg(F.array(*[
        F.struct(as_timestamp(t).alias("version_at"), score.alias("score"))
        for t, score in zip(instants, latest)]).alias("versions"))
    return (per_customer.select("customer_id", F.inline("versions"))
            .where(F.col("score").isNotNull())
            .select("customer_id", "version_at", F.col("score.risk_score").alias("risk_score")))


def _ratio(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part.cast("double") / whole.cast("double"))


def score_drift(history: DataFrame, customers: DataFrame, before: dt.datetime,
                after: dt.datetime) -> DataFrame:
    """Customers and their share per country and risk band in two score versions."""
    old = F.col("version_at") == as_timestamp(before)
    counts = (score_versions(history, [before, after])
              .join(customers.select("customer_id", "country"), "customer_id")
              .groupBy("country", risk_band("risk_score").alias("risk_band"))
              .agg(F.count(F.when(old, 1)).alias("old_customers"),
                   F.count(F.when(~old, 1)).alias("new_customers")))
    country = Window.partitionBy("country")   # three bands at most
    shares = counts.select(
        "*", _ratio(F.col("old_customers"), F.sum("old_customers").over(country))
        .alias("old_share"),
        _ratio(F.col("new_customers"), F.sum("new_customers").over(country)).alias("new_share"))
    return shares.withColumn("share_change", F.col("new_share") - F.col("old_share"))


def score_version_quality(history: DataFrame, behavior: DataFrame,
                          instants: Sequence[dt.datetime]) -> DataFrame:
    """Per score version: how well it ranks churned customers above those who stayed.

    Customers are first counted per distinct score, of which there are few, so the
    ranking needs no sort of customers.
    """
    labels = behavior.where(F.col("churn_label").isNotNull()).select(
        "customer_id", (F.col("churn_label") == 1).alias("churned"))
    per_score = (score_versions(history, instants).where(F.col("risk_score").isNotNull())
                 .join(labels, "customer_id").groupBy("version_at", "risk_score")
                 .agg(F.count(F.when(F.col("churned"), 1)).alias("gone"),
                      F.count(F.when(~F.col("churned"), 1)).alias("stayed")))
    below = F.sum("stayed").over(Window.partitionBy("version_at").orderBy("risk_score")
                                 .rowsBetween(Window.unboundedPreceding, 0))
    # Twice the pairs won: stayed customers below count 2, those with equal score 1.
    wide = T.DecimalType(19, 0)
    won = F.col("gone").cast(wide) * (2 * F.col("below") - F.col("stayed")).cast(wide)
    called = F.col("risk_score") >= 100 * CHURN_THRESHOLD
    totals = per_score.withColumn("below", below).groupBy("version_at").agg(
        F.sum("gone").alias("gone"), F.sum("stayed").alias("stayed"), F.sum(won).alias("won"),
        F.sum(F.when(called, F.col("gone")).otherwise(0)).alias("hits"),
        F.sum(F.when(called, F.col("gone") + F.col("stayed")).otherwise(0)).alias("called"))
    every = history.sparkSession.range(1).select(
        F.explode(F.array(*[as_timestamp(t) for t in instants])).alias("version_at"))
    gone, stayed = F.col("gone"), F.col("stayed")
    return every.join(totals, "version_at", "left").select(
        "version_at", F.coalesce(gone + stayed, F.lit(0)).cast("long").alias("customers"),
        F.coalesce(gone, F.lit(0)).cast("long").alias("churners"),
        _ratio(F.col("won"), 2 * gone.cast("double") * stayed.cast("double")).alias("auc"),
        _ratio(F.col("hits"), F.col("called")).alias("precision"),
        _ratio(F.col("hits"), gone).alias("recall"))


def balance_history(tables: BankTables, instants: Sequence[dt.datetime]) -> DataFrame:
    """Deposits per customer at each instant, the last one being that of stored balances.

    Successful transactions since an instant are undone from the stored balance.  They
    are summed per account for all instants at once before any join.
    """
    when, end = F.col("txn_date"), as_timestamp(instants[-1])
    txns = (tables.txns.where(is_value("status", "success") & F.col("amount").isNotNull()
                              & (when >= as_timestamp(instants[0])) & (when < end))
            .select("txn_id", "account_id", "reference_account", "txn_type", "amount", "txn_date")
            .dropDuplicates(["txn_id"]))
    amount, transfer = F.col("amount"), is_value("txn_type", "transfer")
    own = (F.when(is_value("txn_type", "credit"), amount)
           .when(is_value("txn_type", "debit") | transfer, -amount))
    moves = txns.select("txn_date", F.inline(F.array(
        F.struct(F.col("account_id").alias("account_id"), own.alias("change")),
        F.struct(F.col("reference_account").cast("long").alias("account_id"),
                 F.when(transfer, amount).alias("change")))))
    since = (moves.where(F.col("account_id").isNotNull() & F.col("change").isNotNull())
             .groupBy("account_id")
             .agg(*[F.sum(F.when(when >= as_timestamp(t), F.col("change"))).alias(f"since_{i}")
                    for i, t in enumerate(instants)]))
    money = T.DecimalType(23, 2)
    accounts = tables.accounts.select("account_id", "balance").join(since, "account_id", "left")
    per_account = accounts.select("account_id", *[
        (F.col("balance") - F.coalesce(F.col(f"since_{i}"), F.lit(0))).cast(money)
        .alias(f"at_{i}") for i in range(len(instants))])
    totals = (per_primary_link(tables, per_account).groupBy("customer_id")
              .agg(*[F.sum(f"at_{i}").cast(money).alias(f"at_{i}")
                     for i in range(len(instants))]))
    rows = totals.select("customer_id", F.inline(F.array(*[
        F.struct(as_timestamp(t).alias("balance_at"), F.col(f"at_{i}").alias("balance"),
                 (F.col(f"at_{i - 1}") if i else F.lit(None).cast(money)).alias("previous"))
        for i, t in enumerate(instants)])))
    previous = F.col("previous")
    return rows.select("customer_id", "balance_at", "balance",
                       _ratio(previous - F.col("balance"), previous).alias("drop_rate"))


# Reference SQL (DuckDB): drift between the versions of 31 October 2023 and 31 January 2024.
SCORE_DRIFT_SQL = """
WITH v AS (
  SELECT t.side, h.customer_id, arg_max(COALESCE(h.risk_score, -1), h.scored_at) AS score
  FROM score_history h
  JOIN (VALUES (0, TIMESTAMPTZ '2023-10-31 00:00:00+00'),
               (1, TIMESTAMPTZ '2024-01-31 00:00:00+00')) t(side, instant) ON h.scored_at <= t.instant
  GROUP BY ALL
), n AS (
  SELECT c.country,
         CASE WHEN score >= 75 THEN 'High' WHEN score >= 40 THEN 'Medium' ELSE 'Low' END
           AS risk_band,
         COUNT(*) FILTER (WHERE side = 0) AS old_customers,
         COUNT(*) FILTER (WHERE side = 1) AS new_customers
  FROM v JOIN bank_customers c USING (customer_id) GROUP BY ALL
), s AS (
  SELECT *, old_customers / NULLIF(SUM(old_customers) OVER (PARTITION BY country), 0) AS old_share,
         new_customers / NULLIF(SUM(new_customers) OVER (PARTITION BY country), 0) AS new_share
  FROM n
)
SELECT *, new_share - old_share AS share_change FROM s
"""
