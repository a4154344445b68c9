"""Households: customers connected through jointly held accounts.

Every account links its holders to the smallest of them, so an account with many
holders gives as many links as holders, never all pairs.  Connected components
of these links are the households.  All holders of an account belong to one
household, so its balance counts once through that smallest holder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.functions.columns import HIGH_RISK, is_value
from churnwise.operators.components import connected_components
from churnwise.sources.staging import stage
from churnwise.sources.tables import BankTables


def household_risk(tables: BankTables) -> DataFrame:
    """One row per customer with the household's id, size, joint balance and risk.

    Holders that are no customers link nobody.  A customer without joint accounts
    is a household alone.  Balances are those of active accounts.
    """
    customers = tables.customers.select("customer_id")
    holders = (tables.holders.select("account_id", "customer_id")
               .join(customers, "customer_id", "left_semi"))
    first = holders.groupBy("account_id").agg(F.min("customer_id").alias("first_holder"))
    links = (holders.join(first, "account_id")
             .where(F.col("customer_id") != F.col("first_holder")))
    groups = connected_components(links, "customer_id", "first_holder")
    members = stage(
        customers.join(groups, F.col("customer_id") == F.col("node"), "left")
        .select("customer_id", F.coalesce("component_id", "customer_id").alias("household_id")),
        "households")

    # Each household is summed from one row per customer, so the last join has one row per side.
    accounts = tables.accounts.where(is_value("status", "active")).select("account_id", "balance")
    balances = (first.join(accounts, "account_id")
                .groupBy(F.col("first_holder").alias("customer_id"))
                .agg(F.sum("balance").alias("held")))
    scores = tables.predictions.select("customer_id", "risk_score")
    totals = (members.join(balances, "customer_id", "left").join(scores, "customer_id", "left")
              .groupBy("household_id")
              .agg(F.count(F.lit(1)).alias("members"),
                   F.coalesce(F.sum("held"), F.lit(0)).cast(T.DecimalType(22, 2))
                   .alias("household_balance"),
                   F.max("risk_score").alias("max_risk_score"),
                   F.count(F.when(F.col("risk_score") >= HIGH_RISK, 1)).alias("high_risk_members")))
    return members.join(totals, "household_id").select(
        "customer_id", "household_id", "members", "household_balance", "max_risk_score",
        "high_risk_members")


# Reference SQL (DuckDB): households by walking the links from every customer.
HOUSEHOLD_RISK_SQL = """
WITH RECURSIVE held AS (
  SELECT DISTINCT h.account_id, h.customer_id
  FROM account_holders h JOIN bank_customers c ON c.customer_id = h.customer_id
), reached AS (
  SELECT customer_id, customer_id AS other FROM bank_customers
  UNION
  SELECT r.customer_id, b.customer_id
  FROM reached r JOIN held a ON a.customer_id = r.other JOIN held b ON b.account_id = a.account_id
), home AS (
  SELECT customer_id, MIN(other) AS household_id FROM reached GROUP BY customer_id
), owned AS (
  SELECT DISTINCT m.household_id, a.account_id, a.balance
  FROM home m JOIN held h ON h.customer_id = m.customer_id
  JOIN accounts a ON a.account_id = h.account_id
  WHERE lower(trim(a.status)) = 'active'
), money AS (
  SELECT household_id, SUM(balance) AS balance FROM owned GROUP BY household_id
), risk AS (
  SELECT m.household_id, COUNT(*) AS members, MAX(p.risk_score) AS max_risk_score,
         COUNT(*) FILTER (WHERE p.risk_score >= 75) AS high_risk_members
  FROM home m LEFT JOIN churn_predictions p ON p.customer_id = m.customer_id
  GROUP BY m.household_id
)
SELECT m.customer_id, m.household_id, r.members,
       CAST(COALESCE(b.balance, 0) AS DECIMAL(22,2)) AS household_balance,
       r.max_risk_score, r.high_risk_members
FROM home m JOIN risk r ON r.household_id = m.household_id
LEFT JOIN money b ON b.household_id = m.household_id
"""
