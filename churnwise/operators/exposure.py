"""Retention exposure reports: risk per branch and dormant high-value customers.

Both are built from per-key pre-aggregates: account facts are reduced per
account before they are grouped per branch, and branch customer counts are
two-phase distinct aggregations, so a branch holding a large share of all
accounts is reduced in the map tasks before its single final group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.functions.columns import (AS_OF, HIGH_RISK, as_timestamp, cents_total, is_value,
                                        mean_half_up, risk_band)
from churnwise.operators.features import active_primary_balance, per_primary_link, primary_links
from churnwise.sources.tables import BankTables

DORMANT_MIN_BALANCE = 100_000
DORMANT_DAYS = 30


def branch_risk(tables: BankTables) -> DataFrame:
    """Per branch: accounts, active balance, primary customers, stored risk and
    the active balance held on accounts whose primary holder is high risk."""
    scores = tables.predictions.select("customer_id", "risk_score")
    high_holder = (primary_links(tables).join(scores, "customer_id")
                   .groupBy("account_id")
                   .agg(F.max(F.when(F.col("risk_score") >= HIGH_RISK, 1).otherwise(0))
                        .alias("_high")))
    active = is_value("status", "active")
    accounts = (tables.accounts.select("account_id", "branch_id", "balance",
                                       active.alias("_active"))
                .join(high_holder, "account_id", "left"))
    money = T.DecimalType(22, 2)
    per_accounts = accounts.groupBy("branch_id").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count(F.when(F.col("_active"), 1)).alias("active_accounts"),
        F.coalesce(F.sum(F.when(F.col("_active"), F.col("balance"))), F.lit(0))
        .cast(money).alias("active_balance"),
        F.coalesce(F.sum(F.when(F.col("_active") & (F.col("_high") == 1), F.col("balance"))),
                   F.lit(0)).cast(money).alias("balance_at_risk"))
    branch_of = tables.accounts.select("account_id", "branch_id")
    people = (primary_links(tables).join(branch_of, "account_id")
              .select("branch_id", "customer_id").distinct()
              .join(scores, "customer_id", "left"))
    per_people = (people.groupBy(F.col("branch_id").alias("_branch")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count("risk_score").alias("scored_customers"),
        F.count(F.when(F.col("risk_score") >= HIGH_RISK, 1)).alias("high_risk_customers"),
        cents_total("risk_score").alias("_cents"), F.count("risk_score").alias("_n")))
    joined = per_accounts.join(per_people, per_accounts.branch_id.eqNullSafe(F.col("_branch")),
                               "left")
    zero = F.lit(0).cast(T.LongType())
    return joined.select(
        "branch_id", "accounts", "active_accounts", "active_balance",
        F.coalesce(F.col("customers"), zero).alias("customers"),
        F.coalesce(F.col("scored_customers"), zero).alias("scored_customers"),
        F.coalesce(F.col("high_risk_customers"), zero).alias("high_risk_customers"),
        mean_half_up(F.col("_cents"), F.col("_n")).alias("avg_risk"),
        "balance_at_risk")


def dormant_high_value(tables: BankTables, as_of: dt.datetime = AS_OF,
                       min_balance: int = DORMANT_MIN_BALANCE,
                       days: int = DORMANT_DAYS) -> DataFrame:
    """Customers with at least ``min_balance`` on active primary accounts and no
    login and no successful transaction on a primary account in the ``days``
    before ``as_of``: the most valuable silent churn candidates."""
    end = as_timestamp(as_of)
    start = as_timestamp(as_of - dt.timedelta(days=days))
    rich = (active_primary_balance(tables)
            .where(F.col("balance_sum") >= min_balance)
            .select("customer_id", F.col("balance_sum").cast(T.DecimalType(22, 2))
                    .alias("balance")))
    txns = (tables.txns.where(is_value("status", "success") & (F.col("txn_date") < end))
            .groupBy("account_id").agg(F.max("txn_date").alias("_last")))
    last_txn = (per_primary_link(tables, txns).groupBy("customer_id")
                .agg(F.max("_last").alias("last_txn_at")))
    last_login = (tables.logins.where(F.col("login_time") < end)
                  .groupBy("customer_id").agg(F.max("login_time").alias("last_login_at")))
    quiet = ((F.col("last_login_at").isNull() | (F.col("last_login_at") < start))
             & (F.col("last_txn_at").isNull() | (F.col("last_txn_at") < start)))
    people = tables.customers.select("customer_id", "name", "country")
    scores = tables.predictions.select("customer_id", "risk_score")
    return (rich.join(people, "customer_id")
            .join(last_login, "customer_id", "left")
            .join(last_txn, "customer_id", "left")
            .where(quiet)
            .join(scores, "customer_id", "left")
            .select("customer_id", "name", "country", "balance", "last_login_at",
                    "last_txn_at", "risk_score",
                    risk_band("risk_score").alias("risk_band")))


# Reference SQL (DuckDB) of both reports.
BRANCH_RISK_SQL = """
WITH links AS (
  SELECT DISTINCT account_id, customer_id FROM account_holders
  WHERE lower(trim(role)) = 'primary'
), hh AS (
  SELECT l.account_id, MAX(CASE WHEN p.risk_score >= 75 THEN 1 ELSE 0 END) AS high
  FROM links l JOIN churn_predictions p ON p.customer_id = l.customer_id
  GROUP BY l.account_id
), a AS (
  SELECT x.branch_id, COUNT(*) AS accounts,
         COUNT(*) FILTER (WHERE lower(trim(x.status)) = 'active') AS active_accounts,
         CAST(COALESCE(SUM(x.balance) FILTER (WHERE lower(trim(x.status)) = 'active'), 0)
              AS DECIMAL(22,2)) AS active_balance,
         CAST(COALESCE(SUM(x.balance) FILTER (WHERE lower(trim(x.status)) = 'active'
                                             AND hh.high = 1), 0) AS DECIMAL(22,2))
           AS balance_at_risk
  FROM accounts x LEFT JOIN hh ON hh.account_id = x.account_id
  GROUP BY x.branch_id
), bp AS (
  SELECT DISTINCT x.branch_id, l.customer_id
  FROM links l JOIN accounts x ON x.account_id = l.account_id
), c AS (
  SELECT bp.branch_id, COUNT(*) AS customers, COUNT(p.risk_score) AS scored,
         COUNT(*) FILTER (WHERE p.risk_score >= 75) AS high,
         SUM(CAST(p.risk_score * 100 AS BIGINT)) AS cents
  FROM bp LEFT JOIN churn_predictions p ON p.customer_id = bp.customer_id
  GROUP BY bp.branch_id
)
SELECT a.branch_id, CAST(a.accounts AS BIGINT) AS accounts,
       CAST(a.active_accounts AS BIGINT) AS active_accounts, a.active_balance,
       CAST(COALESCE(c.customers, 0) AS BIGINT) AS customers,
       CAST(COALESCE(c.scored, 0) AS BIGINT) AS scored_customers,
       CAST(COALESCE(c.high, 0) AS BIGINT) AS high_risk_customers,
       CASE WHEN c.scored > 0 THEN CAST(sign(c.cents) * ((2 * abs(c.cents) + c.scored)
            // (2 * c.scored)) / 100.0 AS DECIMAL(9,2)) END AS avg_risk,
       a.balance_at_risk
FROM a LEFT JOIN c ON c.branch_id IS NOT DISTINCT FROM a.branch_id
"""

DORMANT_HIGH_VALUE_SQL = """
WITH links AS (
  SELECT DISTINCT account_id, customer_id FROM account_holders
  WHERE lower(trim(role)) = 'primary'
), rich AS (
  SELECT l.customer_id, CAST(SUM(a.balance) AS DECIMAL(22,2)) AS balance
  FROM links l JOIN accounts a ON a.account_id = l.account_id
  WHERE lower(trim(a.status)) = 'active'
  GROUP BY l.customer_id HAVING SUM(a.balance) >= 100000
), lt AS (
  SELECT l.customer_id, MAX(t.txn_date) AS last_txn_at
  FROM links l JOIN account_txns t ON t.account_id = l.account_id
  WHERE lower(trim(t.status)) = 'success' AND t.txn_date < TIMESTAMPTZ '2024-01-31 00:00:00+00'
  GROUP BY l.customer_id
), ll AS (
  SELECT customer_id, MAX(login_time) AS last_login_at FROM login_activity
  WHERE login_time < TIMESTAMPTZ '2024-01-31 00:00:00+00' GROUP BY customer_id
)
SELECT r.customer_id, c.name, c.country, r.balance, ll.last_login_at, lt.last_txn_at,
       p.risk_score,
       CASE WHEN p.risk_score IS NULL THEN 'Low' WHEN p.risk_score >= 75 THEN 'High'
            WHEN p.risk_score >= 40 THEN 'Medium' ELSE 'Low' END AS risk_band
FROM rich r JOIN bank_customers c ON c.customer_id = r.customer_id
LEFT JOIN ll ON ll.customer_id = r.customer_id
LEFT JOIN lt ON lt.customer_id = r.customer_id
LEFT JOIN churn_predictions p ON p.customer_id = r.customer_id
WHERE (ll.last_login_at IS NULL OR ll.last_login_at < TIMESTAMPTZ '2024-01-01 00:00:00+00')
  AND (lt.last_txn_at IS NULL OR lt.last_txn_at < TIMESTAMPTZ '2024-01-01 00:00:00+00')
"""


AGE_BUCKETS = ((1, "0-1 days"), (7, "2-7 days"), (30, "8-30 days"))


def alert_aging(tables: BankTables, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Open alerts by risk band and age (days since raised, as of ``as_of``).

    One row per (risk_band, age_bucket) with open alerts: how many, and when
    the oldest was raised.  Alerts without a creation time form 'unknown'.
    """
    age = F.datediff(as_timestamp(as_of), F.col("created_at"))
    bucket = F.when(F.col("created_at").isNull(), F.lit("unknown"))
    for limit, label in AGE_BUCKETS:
        bucket = bucket.when(age <= limit, F.lit(label))
    bucket = bucket.otherwise(F.lit("31+ days"))
    return (tables.alerts.where(F.col("alert_sent") == 0)
            .groupBy("risk_band", bucket.alias("age_bucket"))
            .agg(F.count(F.lit(1)).alias("open_alerts"),
                 F.min("created_at").alias("oldest_created_at")))


ALERT_AGING_SQL = """
SELECT risk_band,
       CASE WHEN created_at IS NULL THEN 'unknown'
            WHEN date_diff('day', CAST(timezone('UTC', created_at) AS DATE), DATE '2024-01-31') <= 1
              THEN '0-1 days'
            WHEN date_diff('day', CAST(timezone('UTC', created_at) AS DATE), DATE '2024-01-31') <= 7
              THEN '2-7 days'
            WHEN date_diff('day', CAST(timezone('UTC', created_at) AS DATE), DATE '2024-01-31') <= 30
              THEN '8-30 days'
            ELSE '31+ days' END AS age_bucket,
       CAST(COUNT(*) AS BIGINT) AS open_alerts,
       MIN(created_at) AS oldest_created_at
FROM churn_alerts WHERE alert_sent = 0
GROUP BY 1, 2
"""


def txn_velocity_drop(tables: BankTables, as_of: dt.datetime = AS_OF,
                      days: int = 30) -> DataFrame:
    """Customers whose successful transactions on primary accounts in the last
    ``days`` fell to half or less of the ``days`` before (and were not zero).

    Re-delivered copies of a transaction are dropped first.  Transactions are
    then counted per account and window, and summed over each customer's
    primary accounts: the busiest account is reduced in its own map tasks.
    """
    end = as_timestamp(as_of)
    mid = as_timestamp(as_of - dt.timedelta(days=days))
    start = as_timestamp(as_of - dt.timedelta(days=2 * days))
    t = F.col("txn_date")
    txns = (tables.txns.where(is_value("status", "success") & (t >= start) & (t < end))
            .select("txn_id", "account_id", "txn_date").dropDuplicates(["txn_id"])
            .groupBy("account_id")
            .agg(F.count(F.when(t >= mid, 1)).alias("_recent"),
                 F.count(F.when(t < mid, 1)).alias("_prior")))
    per_customer = (per_primary_link(tables, txns).groupBy("customer_id")
                    .agg(F.sum("_recent").alias("txns_recent"),
                         F.sum("_prior").alias("txns_prior")))
    return (per_customer
            .where((F.col("txns_prior") > 0) & (F.col("txns_recent") * 2 <= F.col("txns_prior")))
            .join(tables.customers.select("customer_id"), "customer_id", "left_semi")
            .select("customer_id", F.col("txns_prior").cast(T.LongType()).alias("txns_prior"),
                    F.col("txns_recent").cast(T.LongType()).alias("txns_recent"),
                    (F.col("txns_recent") / F.col("txns_prior")).alias("ratio")))


TXN_VELOCITY_DROP_SQL = """
WITH links AS (
  SELECT DISTINCT account_id, customer_id FROM account_holders
  WHERE lower(trim(role)) = 'primary'
), t AS (
  SELECT account_id,
         COUNT(DISTINCT CASE WHEN txn_date >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
                             THEN txn_id END) AS recent,
         COUNT(DISTINCT CASE WHEN txn_date < TIMESTAMPTZ '2024-01-01 00:00:00+00'
                             THEN txn_id END) AS prior
  FROM account_txns
  WHERE lower(trim(status)) = 'success'
    AND txn_date >= TIMESTAMPTZ '2023-12-02 00:00:00+00'
    AND txn_date < TIMESTAMPTZ '2024-01-31 00:00:00+00'
  GROUP BY account_id
), c AS (
  SELECT l.customer_id, SUM(t.recent) AS recent, SUM(t.prior) AS prior
  FROM links l JOIN t ON t.account_id = l.account_id
  GROUP BY l.customer_id
)
SELECT c.customer_id, CAST(c.prior AS BIGINT) AS txns_prior,
       CAST(c.recent AS BIGINT) AS txns_recent,
       CAST(c.recent AS DOUBLE) / c.prior AS ratio
FROM c
WHERE c.prior > 0 AND c.recent * 2 <= c.prior
  AND c.customer_id IN (SELECT customer_id FROM bank_customers)
"""


def retention_call_list(tables: BankTables, limit: int = 100,
                        as_of: dt.datetime = AS_OF) -> DataFrame:
    """High-risk customers (stored score >= 75) ranked by active primary balance
    at stake (highest first, ties by id), with their open alert, last login and
    last ticket before ``as_of``: the list the retention team calls first.

    Balances are summed only for high-risk customers (semi join on their
    ids); the page of at most ``limit`` ids is chosen by a bounded top-k and
    only that page is enriched, through a broadcast of the page.
    """
    if not 1 <= limit <= 5000:
        raise ValueError(f"limit must be between 1 and 5000, got {limit}")
    end = as_timestamp(as_of)
    high = (tables.predictions.where(F.col("risk_score") >= HIGH_RISK)
            .select("customer_id", "risk_score")
            .join(tables.customers.select("customer_id", "name", "country"), "customer_id"))
    stake = active_primary_balance(tables, high.select("customer_id"))
    ranked = (high.join(stake, "customer_id", "left")
              .withColumn("balance_at_stake", F.coalesce(F.col("balance_sum"), F.lit(0))
                          .cast(T.DecimalType(22, 2))))
    order = (F.col("balance_at_stake").desc(), F.col("customer_id").asc())
    page = F.broadcast(ranked.orderBy(*order).limit(limit))
    ids = page.select("customer_id")
    alerts = (tables.alerts.where(F.col("alert_sent") == 0).join(ids, "customer_id", "left_semi")
              .select("customer_id", F.col("alert_id").alias("open_alert_id"),
                      F.col("created_at").alias("alert_raised_at")))
    logins = (tables.logins.where(F.col("login_time") < end).join(ids, "customer_id", "left_semi")
              .groupBy("customer_id").agg(F.max("login_time").alias("last_login_at")))
    tickets = (tables.tickets.where(F.col("created_at") < end)
               .join(ids, "customer_id", "left_semi")
               .groupBy("customer_id").agg(F.max("created_at").alias("last_ticket_at")))
    return (page.join(alerts, "customer_id", "left").join(logins, "customer_id", "left")
            .join(tickets, "customer_id", "left")
            .select("customer_id", "name", "country", "risk_score", "balance_at_stake",
                    "open_alert_id", "alert_raised_at", "last_login_at", "last_ticket_at")
            .orderBy(*order))


RETENTION_CALL_LIST_SQL = """
WITH links AS (
  SELECT DISTINCT account_id, customer_id FROM account_holders
  WHERE lower(trim(role)) = 'primary'
), bal AS (
  SELECT l.customer_id, SUM(a.balance) AS s
  FROM links l JOIN accounts a ON a.account_id = l.account_id
  WHERE lower(trim(a.status)) = 'active' GROUP BY l.customer_id
), page AS (
  SELECT p.customer_id, c.name, c.country, p.risk_score,
         CAST(COALESCE(bal.s, 0) AS DECIMAL(22,2)) AS balance_at_stake
  FROM churn_predictions p JOIN bank_customers c ON c.customer_id = p.customer_id
  LEFT JOIN bal ON bal.customer_id = p.customer_id
  WHERE p.risk_score >= 75
  ORDER BY balance_at_stake DESC, p.customer_id ASC
  LIMIT 100
)
SELECT page.*, a.alert_id AS open_alert_id, a.created_at AS alert_raised_at,
       (SELECT MAX(login_time) FROM login_activity g WHERE g.customer_id = page.customer_id
          AND g.login_time < TIMESTAMPTZ '2024-01-31 00:00:00+00') AS last_login_at,
       (SELECT MAX(created_at) FROM support_tickets k WHERE k.customer_id = page.customer_id
          AND k.created_at < TIMESTAMPTZ '2024-01-31 00:00:00+00') AS last_ticket_at
FROM page LEFT JOIN churn_alerts a ON a.customer_id = page.customer_id AND a.alert_sent = 0
ORDER BY page.balance_at_stake DESC, page.customer_id ASC
"""
