"""Daily activity per customer, kept up to date delivery by delivery.

Counts per day can be added up, so behaviour over any span needs a few small rows per
customer instead of all transactions ever made.

:class:`DailyActivity` keeps two tables, both partitioned by day.  ``events`` holds the
few columns that count of every delivered row, ``daily`` the sums.  A delivery is appended
to the events, and only the days it touches are summed again.  An event that is delivered
again, or appended twice because a run was stopped, is still one event, so deliveries can
come late, repeat and arrive in any order.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.functions.columns import AS_OF, as_timestamp, is_value
from churnwise.operators.behavior import WINDOW_DAYS, derive_behavior
from churnwise.operators.features import per_primary_link
from churnwise.operators.history import balance_history
from churnwise.session import small_tasks
from churnwise.sources.tables import BankTables

MONEY = T.DecimalType(22, 2)
EVENTS = ("kind string, event_id long, owner_id long, money_in decimal(12,2), "
          "money_out decimal(12,2), day date")


def activity_events(tables: BankTables) -> DataFrame:
    """The rows that count: successful transactions (owner: the account), logins and negative
    tickets (owner: the customer)."""
    nothing = F.lit(None).cast("decimal(12,2)")

    def events(df: DataFrame, kind: str, key: str, owner: str, at: str, money_in=nothing,
               money_out=nothing) -> DataFrame:
        return df.where(F.col(at).isNotNull()).select(
            F.lit(kind).alias("kind"), F.col(key).alias("event_id"), F.col(owner).alias("owner_id"),
            money_in.alias("money_in"), money_out.alias("money_out"), F.to_date(at).alias("day"))

    spent = is_value("txn_type", "debit") | is_value("txn_type", "transfer")
    txns = events(tables.txns.where(is_value("status", "success")), "txn", "txn_id", "account_id",
                  "txn_date", F.when(is_value("txn_type", "credit"), F.col("amount")),
                  F.when(spent, F.col("amount")))
    logins = events(tables.logins, "login", "login_id", "customer_id", "login_time")
    complaints = events(tables.tickets.where(is_value("sentiment", "negative")), "complaint",
                        "ticket_id", "customer_id", "created_at")
    return txns.unionByName(logins).unionByName(complaints)


def daily_activity(tables: BankTables, events: DataFrame) -> DataFrame:
    """One row per known customer and day with at least one event."""
    once = events.dropDuplicates(["day", "kind", "event_id"])
    sums = once.groupBy("kind", "owner_id", "day").agg(
        F.count(F.lit(1)).alias("n"), F.sum("money_in").alias("money_in"),
        F.sum("money_out").alias("money_out"))
    txns = per_primary_link(tables, sums.where("kind = 'txn'").withColumnRenamed(
        "owner_id", "account_id")).drop("account_id")
    others = sums.where("kind != 'txn'").withColumnRenamed("owner_id", "customer_id")
    known = tables.customers.select("customer_id")

    def count(kind: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("n"))), F.lit(0)).cast("long")

    def money(col: str) -> Column:
        return F.coalesce(F.sum(col), F.lit(0)).cast(MONEY).alias(col)

    return (txns.unionByName(others).join(known, "customer_id", "left_semi")
            .groupBy("customer_id", "day").agg(
                count("txn").alias("txn_count"), money("money_in"), money("money_out"),
                count("login").alias("login_count"), count("complaint").alias("complaint_count")))


class DailyActivity:
    """The two tables under ``folder``."""

    def __init__(self, spark, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def read(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/daily").select(
            "customer_id", "day", "txn_count", "money_in", "money_out", "login_count",
            "complaint_count")

    def add(self, tables: BankTables) -> DataFrame:
        """Take in a delivery of transactions, logins and tickets; return the days it touched.

        ``tables`` also holds the customers and account holders as they are now.
        """
        new = f"{self.folder}/events"
        delivered = activity_events(tables)
        with small_tasks(self.spark):
            delivered.repartition("day").write.partitionBy("day").mode("append").parquet(new)
        days = delivered.select("day").distinct()
        touched = [r["day"] for r in days.collect()]     # one row per day
        events = self.spark.read.schema(EVENTS).parquet(new).where(F.col("day").isin(touched))
        with small_tasks(self.spark, events.count()):
            (daily_activity(tables, events).repartition("day").write.partitionBy("day")
             .option("partitionOverwriteMode", "dynamic").mode("overwrite")
             .parquet(f"{self.folder}/daily"))
        return days


def behavior_from_days(tables: BankTables, daily: DataFrame, as_of: dt.datetime = AS_OF,
                       window_days: int = WINDOW_DAYS) -> DataFrame:
    """The behaviour summary at the midnight ``as_of``, from daily activity instead of raw rows."""
    start = F.lit((as_of - dt.timedelta(days=window_days)).date())
    past = daily.where(F.col("day") < F.lit(as_of.date()))
    recent = past.where(F.col("day") >= start).groupBy("customer_id").agg(
        F.sum("txn_count").alias("txn_count_30d"), F.sum("login_count").alias("login_frequency"))
    complaints = past.where("complaint_count > 0").groupBy("customer_id").agg(
        F.sum("complaint_count").alias("complaint_count"))
    return derive_behavior(tables, as_of, window_days, counts=[recent, complaints])


def training_set(tables: BankTables, daily: DataFrame, instants: Sequence[dt.datetime],
                 balances_from: Sequence[dt.datetime], horizon: int = 90) -> DataFrame:
    """Customers as they were at each midnight of ``instants``, and whether they left afterwards.

    A customer counts at an instant if active in the ``horizon`` days before it, and churned
    if not active in as many days from it on.  Features never see the instant or later.
    ``balances_from`` are the instants of the balance history, which hold these.
    """
    day, active = F.col("day"), (F.col("txn_count") > 0) | (F.col("login_count") > 0)

    def at(t: dt.datetime) -> Column:
        def span(first: int, last: int) -> Column:
            return day.between(F.lit((t + dt.timedelta(first)).date()), F.lit((t + dt.timedelta(last)).date()))

        month = span(-WINDOW_DAYS, -1)
        return F.struct(
            as_timestamp(t).alias("snapshot_at"),
            F.coalesce(F.sum(F.when(month, F.col("txn_count"))), F.lit(0)).alias("txn_count_30d"),
            F.coalesce(F.sum(F.when(month, F.col("login_count"))), F.lit(0)).alias("login_frequency"),
            F.coalesce(F.sum(F.when(day < F.lit(t.date()), F.col("complaint_count"))), F.lit(0))
            .alias("complaint_count"),
            F.coalesce(F.max(active & span(-horizon, -1)), F.lit(False)).alias("was_active"),
            F.when(F.max(active & span(0, horizon - 1)), 0).otherwise(1).alias("churned"))

    rows = (daily.groupBy("customer_id").agg(F.array(*map(at, instants)).alias("at"))
            .select("customer_id", F.inline("at")).where("was_active"))
    money = balance_history(tables, balances_from).withColumnRenamed("balance_at", "snapshot_at")
    return (rows.join(tables.customers, "customer_id")
            .join(money, ["customer_id", "snapshot_at"], "left").select(
                "customer_id", "snapshot_at", "credit_score", "country", "gender", "age", "tenure",
                F.col("prd_number").alias("products_number"), F.col("salary").alias("estimated_salary"),
                "txn_count_30d", "login_frequency", "complaint_count", "balance", "drop_rate", "churned"))
