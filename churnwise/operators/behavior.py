"""Derive the per-customer behaviour summary from raw activity.

Each metric is aggregated on its own table first and only the per-customer
results are joined:

* transactions are counted per account (distinct txn_id, so re-delivered
  copies count once) before they meet the holder links — the pooled
  settlement account that carries a tenth of all rows is reduced by the
  partial aggregation of its own map tasks and never lands whole in one task;
* logins and tickets are counted per customer with a two-phase distinct
  aggregation, so the scripted client's flood of logins is spread by
  (customer_id, login_id) before the final count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.functions.columns import AS_OF, as_timestamp, cents_total, is_value, mean_half_up
from churnwise.operators.features import per_primary_link
from churnwise.sources.tables import BankTables

WINDOW_DAYS = 30


def activity_counts(tables: BankTables, as_of: dt.datetime = AS_OF,
                    window_days: int = WINDOW_DAYS) -> list[DataFrame]:
    """txn_count_30d, complaint_count and login_frequency per customer, one table each."""
    end = as_timestamp(as_of)
    start = as_timestamp(as_of - dt.timedelta(days=window_days))

    def in_window(col: str):
        return (F.col(col) >= start) & (F.col(col) < end)

    txns = (tables.txns.where(is_value("status", "success") & in_window("txn_date"))
            .groupBy("account_id").agg(F.countDistinct("txn_id").alias("_n")))
    txn_count = (per_primary_link(tables, txns).groupBy("customer_id")
                 .agg(F.sum("_n").alias("txn_count_30d")))
    complaints = (tables.tickets
                  .where(is_value("sentiment", "negative") & (F.col("created_at") < end))
                  .groupBy("customer_id")
                  .agg(F.countDistinct("ticket_id").alias("complaint_count")))
    logins = (tables.logins.where(in_window("login_time"))
              .groupBy("customer_id").agg(F.countDistinct("login_id").alias("login_frequency")))
    return [txn_count, complaints, logins]


def derive_behavior(tables: BankTables, as_of: dt.datetime = AS_OF, window_days: int = WINDOW_DAYS,
                    counts: list[DataFrame] | None = None) -> DataFrame:
    """One behaviour row per customer as of ``as_of`` over [as_of - 30 days, as_of).

    ``counts`` takes the place of :func:`activity_counts`, for callers that keep them.
    """
    active = (tables.accounts.where(is_value("status", "active"))
              .select("account_id", "balance"))
    balances = (per_primary_link(tables, active)
                .groupBy("customer_id")
                .agg(cents_total("balance").alias("_cents"), F.count("balance").alias("_nb"))
                .select("customer_id",
                        mean_half_up(F.col("_cents"), F.col("_nb"), 12).alias("avg_balance")))
    kept = tables.behavior.select("customer_id", "balance_drop_rate", "churn_label")
    zero = F.lit(0).cast(T.LongType())
    rows = tables.customers.select("customer_id")
    for part in (*(counts or activity_counts(tables, as_of, window_days)), balances, kept):
        rows = rows.join(part, "customer_id", "left")
    return (rows.select("customer_id",
                    F.coalesce(F.col("txn_count_30d").cast(T.LongType()), zero)
                    .alias("txn_count_30d"),
                    "avg_balance", "balance_drop_rate",
                    F.coalesce(F.col("complaint_count"), zero).alias("complaint_count"),
                    F.coalesce(F.col("login_frequency"), zero).alias("login_frequency"),
                    "churn_label"))


# Reference SQL (DuckDB) of the derivation at 2024-01-31 00:00:00 UTC.
BEHAVIOR_DERIVED_SQL = """
WITH links AS (
  SELECT DISTINCT account_id, customer_id FROM account_holders
  WHERE lower(trim(role)) = 'primary'
), t AS (
  SELECT l.customer_id, COUNT(DISTINCT x.txn_id) AS n
  FROM links l JOIN account_txns x ON x.account_id = l.account_id
  WHERE lower(trim(x.status)) = 'success'
    AND x.txn_date >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
    AND x.txn_date < TIMESTAMPTZ '2024-01-31 00:00:00+00'
  GROUP BY l.customer_id
), b AS (
  SELECT l.customer_id,
         SUM(CAST(a.balance * 100 AS BIGINT)) AS cents, COUNT(a.balance) AS n
  FROM links l JOIN accounts a ON a.account_id = l.account_id
  WHERE lower(trim(a.status)) = 'active'
  GROUP BY l.customer_id
), k AS (
  SELECT customer_id, COUNT(DISTINCT ticket_id) AS n FROM support_tickets
  WHERE lower(trim(sentiment)) = 'negative'
    AND created_at < TIMESTAMPTZ '2024-01-31 00:00:00+00'
  GROUP BY customer_id
), g AS (
  SELECT customer_id, COUNT(DISTINCT login_id) AS n FROM login_activity
  WHERE login_time >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
    AND login_time < TIMESTAMPTZ '2024-01-31 00:00:00+00'
  GROUP BY customer_id
)
SELECT c.customer_id,
       CAST(COALESCE(t.n, 0) AS BIGINT) AS txn_count_30d,
       CASE WHEN b.n > 0 THEN CAST(sign(b.cents) * ((2 * abs(b.cents) + b.n) // (2 * b.n))
                                   / 100.0 AS DECIMAL(12,2)) END AS avg_balance,
       s.balance_drop_rate,
       CAST(COALESCE(k.n, 0) AS BIGINT) AS complaint_count,
       CAST(COALESCE(g.n, 0) AS BIGINT) AS login_frequency,
       s.churn_label
FROM bank_customers c
LEFT JOIN t ON t.customer_id = c.customer_id
LEFT JOIN b ON b.customer_id = c.customer_id
LEFT JOIN k ON k.customer_id = c.customer_id
LEFT JOIN g ON g.customer_id = c.customer_id
LEFT JOIN behavior_summary s ON s.customer_id = c.customer_id
"""
