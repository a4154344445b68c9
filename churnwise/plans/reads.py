"""Entry points of the read-only jobs: each takes (spark, folder of raw tables).

They read the bank tables with their declared schemas and return the lazy
result DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnwise.operators import (exposure, features, households, reporting, retention, scoring,
                                 state)
from churnwise.session import configure
from churnwise.sources.tables import BankTables


def _tables(spark: SparkSession, folder: str) -> BankTables:
    return BankTables.from_folder(configure(spark), folder)


def _scores(tables: BankTables) -> DataFrame:
    return scoring.churn_scores(scoring.encode_features(features.model_features(tables)))


# -- features and scoring -------------------------------------------------------
def model_features(spark: SparkSession, folder: str) -> DataFrame:
    return features.model_features(_tables(spark, folder))


def model_features_exact(spark: SparkSession, folder: str) -> DataFrame:
    return features.model_features(_tables(spark, folder), fan_out=False)


def primary_balance(spark: SparkSession, folder: str) -> DataFrame:
    return features.primary_balance(_tables(spark, folder))


def has_credit_card(spark: SparkSession, folder: str) -> DataFrame:
    return features.has_credit_card(_tables(spark, folder))


def loan_summary(spark: SparkSession, folder: str) -> DataFrame:
    return features.loan_summary(_tables(spark, folder))


def features_encoded(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.encode_features(features.model_features(_tables(spark, folder)))


def churn_scores(spark: SparkSession, folder: str) -> DataFrame:
    return _scores(_tables(spark, folder))


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.run_summary(_scores(_tables(spark, folder)))


def heuristic_eval(spark: SparkSession, folder: str) -> DataFrame:
    tables = _tables(spark, folder)
    return scoring.heuristic_eval(_scores(tables), tables.behavior)


# -- dashboards and lists -------------------------------------------------------
def dashboard_stats(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.dashboard_stats(_tables(spark, folder))


def risk_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.risk_distribution(_tables(spark, folder))


def country_risk(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.country_risk(_tables(spark, folder))


def country_band_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.country_band_matrix(_tables(spark, folder))


def customer_list(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.customer_list(_tables(spark, folder))


def customer_list_high(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.customer_list(_tables(spark, folder), "High")


def customer_list_medium(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.customer_list(_tables(spark, folder), "Medium")


def customer_list_low(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.customer_list(_tables(spark, folder), "Low")


def customer_card(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.customer_card(_tables(spark, folder))


def dashboard_json_rows(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.dashboard_json_rows(_tables(spark, folder))


def alert_queue(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.alert_queue(_tables(spark, folder))


def alert_queue_all(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.alert_queue_all(_tables(spark, folder))


def alert_queue_enriched(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.alert_queue_enriched(_tables(spark, folder))


def recent_login_ids(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.recent_login_ids(_tables(spark, folder))


def score_band_transitions(spark: SparkSession, folder: str) -> DataFrame:
    tables = _tables(spark, folder)
    return reporting.score_band_transitions(tables, _scores(tables))


def risk_score_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.risk_score_percentiles(_tables(spark, folder))


def approx_daily_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.approx_daily_active_customers(_tables(spark, folder))


# -- decisions of a full run (no writes) ------------------------------------------
def alert_actions(spark: SparkSession, folder: str) -> DataFrame:
    tables = _tables(spark, folder)
    return state.alert_actions(tables.predictions, tables.alerts, tables.customers,
                               _scores(tables))


# -- retention exposure --------------------------------------------------------------
def branch_risk(spark: SparkSession, folder: str) -> DataFrame:
    return exposure.branch_risk(_tables(spark, folder))


def dormant_high_value(spark: SparkSession, folder: str) -> DataFrame:
    return exposure.dormant_high_value(_tables(spark, folder))


def alert_aging(spark: SparkSession, folder: str) -> DataFrame:
    return exposure.alert_aging(_tables(spark, folder))


def txn_velocity_drop(spark: SparkSession, folder: str) -> DataFrame:
    return exposure.txn_velocity_drop(_tables(spark, folder))


def retention_call_list(spark: SparkSession, folder: str) -> DataFrame:
    return exposure.retention_call_list(_tables(spark, folder))


def household_risk(spark: SparkSession, folder: str) -> DataFrame:
    return households.household_risk(_tables(spark, folder))


def churn_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Each rule that adds to a customer's score, for the agent who calls."""
    return retention.churn_reasons(features_encoded(spark, folder))


def retention_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with an actioned alert beside similar ones with an open alert."""
    return retention.retention_effect(_tables(spark, folder)).drop("risk_band")
