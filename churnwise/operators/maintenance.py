"""Bulk customer maintenance: create, seed behaviour, patch, cascade delete.

Requests arrive as DataFrames (one row per request) and every operation is
set-based: validation is a column expression, new ids come from a ranked
assignment above the current maximum, and deletes are anti joins, so a batch
of a million requests costs the same few shuffles as a batch of one.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.functions.columns import AS_OF, as_date
from churnwise.operators.features import ids_frame
from churnwise.operators.ids import max_id, with_sequential_ids
from churnwise.operators.quality import check_customers, failed_rules
from churnwise.sources.schemas import BANK_CUSTOMERS, BEHAVIOR_SUMMARY
from churnwise.sources.tables import BankTables

CUSTOMER_FIELDS = ("name", "age", "gender", "country", "salary", "tenure", "prd_number",
                   "credit_score", "created_at")
PATCHABLE = ("name", "age", "gender", "country", "salary", "tenure", "prd_number",
             "credit_score")


def validate_requests(requests: DataFrame) -> DataFrame:
    """request_id, accepted, failed_rules for creation requests."""
    return (check_customers(requests, partial=False, key="request_id")
            .withColumnRenamed("valid", "accepted"))


def insert_customers(customers: DataFrame, requests: DataFrame,
                     as_of: dt.datetime = AS_OF) -> DataFrame:
    """Accepted creation requests as new customer rows, plus their request_id.

    ``requests`` holds ``request_id`` (unique) and the customer fields.  New
    customer ids are max(existing id) + 1, + 2, ... in request_id order.
    """
    # Validation is a per-row expression: filter in place, no join back.
    accepted = requests.where(F.size(failed_rules(partial=False)) == 0)
    numbered = with_sequential_ids(accepted, "request_id", max_id(customers, "customer_id"),
                                   "customer_id")
    return numbered.select(
        "request_id", "customer_id",
        *[F.col(c) for c in CUSTOMER_FIELDS if c != "created_at"],
        F.coalesce(F.col("created_at"), as_date(as_of)).alias("created_at"))


def seed_behavior(behavior: DataFrame, ids) -> DataFrame:
    """New behaviour table: a zeroed row for each id that has none (insert-ignore).

    ``ids`` is a DataFrame (first column) or a list of customer ids.
    """
    wanted = ids_frame(behavior.sparkSession, ids).distinct()
    missing = wanted.join(behavior.select("customer_id"), "customer_id", "left_anti")
    zero_money = F.lit(0).cast(T.DecimalType(12, 2))
    zeros = missing.select(
        "customer_id", F.lit(0).alias("txn_count_30d"), zero_money.alias("avg_balance"),
        F.lit(0).cast(T.DecimalType(5, 2)).alias("balance_drop_rate"),
        F.lit(0).alias("complaint_count"), F.lit(0).alias("login_frequency"),
        F.lit(0).alias("churn_label"))
    return behavior.unionByName(zeros).select(*BEHAVIOR_SUMMARY.fieldNames())


@dataclass
class PatchResult:
    customers: DataFrame   # the full new customer table
    updated_ids: DataFrame  # customers whose accepted patch changed at least one field


def patch_customers(customers: DataFrame, patches: DataFrame) -> PatchResult:
    """Apply partial updates: whitelisted, non-null, valid fields replace stored values.

    ``patches`` holds customer_id plus any of the patchable fields (missing
    columns count as null).  A patch with any non-null field that breaks an
    update rule is rejected whole.  At most one patch per customer.
    """
    cols = {c: (F.col(c) if c in patches.columns else F.lit(None).cast(
        BANK_CUSTOMERS[c].dataType)).alias(c) for c in PATCHABLE}
    shaped = patches.select(F.col("customer_id").cast(T.LongType()), *cols.values())
    any_field = F.lit(False)
    for c in PATCHABLE:
        any_field = any_field | F.col(c).isNotNull()
    accepted = (shaped.where((F.size(failed_rules(partial=True)) == 0) & any_field)
                .select("customer_id", *[F.col(c).alias(f"_new_{c}") for c in PATCHABLE],
                        F.lit(True).alias("_patched")))
    joined = customers.join(accepted, "customer_id", "left")
    new_table = joined.select(
        "customer_id",
        *[F.coalesce(F.col(f"_new_{c}"), F.col(c)).alias(c) for c in PATCHABLE],
        "created_at").select(*BANK_CUSTOMERS.fieldNames())
    updated = accepted.join(customers.select("customer_id"), "customer_id", "left_semi")
    return PatchResult(new_table, updated.select("customer_id"))


@dataclass
class CascadeResult:
    tables: BankTables          # every table after the delete
    counts: DataFrame           # table_name, rows_before, rows_after
    removed_accounts: DataFrame  # account_id, reason
    dangling_cards: DataFrame   # surviving cards whose account was removed
    deleted: DataFrame          # customer_id, deleted (one row per distinct requested id)


CASCADE_ORDER = ("churn_alerts", "churn_predictions", "behavior_summary", "login_activity",
                 "support_tickets", "loan_payments", "loans", "credit_cards", "account_txns",
                 "account_holders", "accounts", "bank_customers")


def cascade_delete(tables: BankTables, ids) -> CascadeResult:
    """Delete customers with every dependent row, then sweep holderless accounts.

    Dependents go in order: alerts, scores, behaviour, logins, tickets, loan
    payments (through the customers' loans), loans, cards, transactions of
    every account the customers hold in any role, holder rows; then every
    account without any remaining holder, and the customers.  The sweep is
    recomputed from the surviving holders, so deleting a set equals deleting
    its members one at a time.  Cards left pointing at a removed account are
    reported, not deleted.  ``ids`` is a DataFrame (first column) or a list.
    """
    doomed = ids_frame(tables.spark, ids).distinct()

    def drop_customers(df: DataFrame) -> DataFrame:
        return df.join(doomed, "customer_id", "left_anti")

    doomed_loans = tables.loans.join(doomed, "customer_id", "left_semi").select("loan_id")
    held = (tables.holders.join(doomed, "customer_id", "left_semi")
            .select("account_id").distinct())
    holders_after = drop_customers(tables.holders)
    accounts_after = tables.accounts.join(
        holders_after.select("account_id").distinct(), "account_id", "left_semi")
    after = {
        "churn_alerts": drop_customers(tables.alerts),
        "churn_predictions": drop_customers(tables.predictions),
        "behavior_summary": drop_customers(tables.behavior),
        "login_activity": drop_customers(tables.logins),
        "support_tickets": drop_customers(tables.tickets),
        "loan_payments": tables.payments.join(doomed_loans, "loan_id", "left_anti"),
        "loans": drop_customers(tables.loans),
        "credit_cards": drop_customers(tables.cards),
        "account_txns": tables.txns.join(held, "account_id", "left_anti"),
        "account_holders": holders_after,
        "accounts": accounts_after,
        "bank_customers": drop_customers(tables.customers),
    }
    after_tables = tables.replace(**after)
    reports = cascade_reports(tables, after_tables, doomed)
    return CascadeResult(after_tables, *reports)


REMOVED_ROWS = "removed_rows"


def removed_rows(before: BankTables, ids, earlier: DataFrame | None = None) -> DataFrame:
    """table_name, id of deleted customers and of the transactions that went with them.

    Loads leave these out when the core systems deliver them again.  ``earlier`` holds
    the rows of former deletions.
    """
    doomed = ids_frame(before.spark, ids).distinct()
    held = before.holders.join(doomed, "customer_id", "left_semi").select("account_id").distinct()
    txns = before.txns.join(held, "account_id", "left_semi").select("txn_id").distinct()
    rows = (doomed.select(F.lit("bank_customers").alias("table_name"), F.col("customer_id").alias("id"))
            .unionByName(txns.select(F.lit("account_txns").alias("table_name"),
                                     F.col("txn_id").alias("id"))))
    return rows if earlier is None else earlier.unionByName(rows)


def cascade_reports(before: BankTables, after: BankTables, ids
                    ) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """counts, removed accounts, dangling cards and per-id outcome of a cascade.

    Derived from the tables before and after the delete, so when ``after`` has
    been written the counts read Parquet metadata instead of re-running the
    anti joins.
    """
    doomed = ids_frame(before.spark, ids).distinct()
    counts = _row_counts(before, after)
    held = (before.holders.join(doomed, "customer_id", "left_semi")
            .select("account_id").distinct().withColumn("_held", F.lit(True)))
    removed = (before.accounts.select("account_id")
               .join(after.accounts.select("account_id"), "account_id", "left_anti")
               .join(held, "account_id", "left")
               .select("account_id",
                       F.when(F.col("_held"), F.lit("held_by_deleted"))
                       .otherwise(F.lit("no_holder")).alias("reason")))
    dangling = after.cards.join(removed.select("account_id"), "account_id", "left_semi")
    existed = before.customers.select("customer_id", F.lit(True).alias("_existed"))
    deleted = (doomed.join(existed, "customer_id", "left")
               .select("customer_id", F.coalesce(F.col("_existed"), F.lit(False))
                       .alias("deleted")))
    return counts, removed, dangling, deleted


def _row_counts(before: BankTables, after: BankTables) -> DataFrame:
    """table_name, rows_before, rows_after per table, from one global count each."""
    counts = [tables.table(name).agg(F.count(F.lit(1)).alias("n"))
              .select(F.lit(name).alias("table_name"), F.lit(state).alias("state"), "n")
              for name in CASCADE_ORDER for state, tables in (("before", before), ("after", after))]
    return (reduce(DataFrame.unionByName, counts).groupBy("table_name")
            .agg(F.sum(F.when(F.col("state") == "before", F.col("n"))).alias("rows_before"),
                 F.sum(F.when(F.col("state") == "after", F.col("n"))).alias("rows_after")))
