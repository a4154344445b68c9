"""History reports over a folder of raw tables: each takes (spark, folder)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from churnwise.functions.columns import AS_OF
from churnwise.operators import activity, history, retention
from churnwise.session import configure
from churnwise.sources.staging import work_folder
from churnwise.sources.tables import BankTables

DRIFT_FROM = dt.datetime(2023, 10, 31)


def _scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every score ever stored: customer_id, risk_score, scored_at."""
    return configure(spark).read.parquet(f"{folder.rstrip('/')}/score_history.parquet")


def score_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Change of the score distribution per country over the last three months."""
    return history.score_drift(_scores(spark, folder),
                               BankTables.from_folder(spark, folder).customers, DRIFT_FROM, AS_OF)


def score_version_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Ranking quality of each month's stored scores."""
    return history.score_version_quality(
        _scores(spark, folder), BankTables.from_folder(spark, folder).behavior,
        history.month_starts(dt.datetime(2023, 3, 1)))


def customer_balance_history(spark: SparkSession, folder: str) -> DataFrame:
    """Deposits of every customer month by month over the last year."""
    return history.balance_history(BankTables.from_folder(configure(spark), folder),
                                   history.month_starts(dt.datetime(2023, 2, 1)))


def alert_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Every period in which a customer had an open alert."""
    return retention.alert_episodes(_scores(spark, folder))


def _daily(tables: BankTables, label: str) -> DataFrame:
    table = activity.DailyActivity(tables.spark, work_folder(tables.spark, label))
    table.add(tables)
    return table.read()


def customer_activity_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Activity per customer and day, taken in as one delivery."""
    return _daily(BankTables.from_folder(configure(spark), folder), "activity")


def churn_training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Half a year of monthly customer snapshots with what happened in the 90 days after."""
    tables = BankTables.from_folder(configure(spark), folder)
    instants = history.month_starts(dt.datetime(2023, 5, 1), dt.datetime(2023, 11, 1))
    return activity.training_set(tables, _daily(tables, "training"), instants,
                                 history.month_starts(dt.datetime(2023, 2, 1)))
