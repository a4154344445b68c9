"""Take over a bought bank's customers from its SQL seed files.

``load_seeds`` adds the rows of all seed tables to a store; ``take_over`` also scores
the newcomers, raises their alerts and lists them for a first call.  Everything a run
does appears in the store as one version, so children never show without their parents.

The store remembers which statements it has taken in.  A later run reads new ones only,
so running it again takes over nobody twice.  Rows whose key the store already has are
left out.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.functions.columns import AS_OF
from churnwise.operators.features import model_features, per_primary_link
from churnwise.operators.ids import max_id, with_sequential_ids
from churnwise.operators.scoring import churn_scores, encode_features
from churnwise.operators.state import SCORE, apply_alert_actions, merge_predictions
from churnwise.plans.scoring_runs import new_store, stage_actions
from churnwise.sources.schemas import SCHEMAS
from churnwise.sources.seed_sql import (NUMBERED, SEED_TABLES, seed_key, seed_rows, seed_schema,
                                        typed_rows)
from churnwise.sources.store import SnapshotStore
from churnwise.sources.tables import BankTables

TAKEN, REJECTED, COUNTS, CALLS = ("seed_statements_taken", "seed_statements_rejected",
                                  "seed_load_counts", "takeover_calls")


@dataclass
class SeedLoad:
    seeds: dict[str, DataFrame]      # rows of the new statements, by table
    changed: dict[str, DataFrame]    # the store's tables with the new rows, and the reports


def read_seeds(store: SnapshotStore, base: int, statements: DataFrame) -> SeedLoad:
    """Rows of the statements that version ``base`` of the store has not taken in yet."""
    taken = store.read_any(TAKEN, base)
    if taken is not None:
        statements = statements.join(taken, "statement_id", "left_anti")
    rows = store.stage(seed_rows(statements), "seed-rows", by="table_name")

    def prepare(table: str) -> tuple[DataFrame, DataFrame, DataFrame]:
        stored = store.read(table, base) if table in SCHEMAS else store.read_any(table, base)
        if stored is None:
            stored = store.spark.createDataFrame([], seed_schema(table))
        key, own = seed_key(table), typed_rows(rows, table)
        if table in NUMBERED:   # ids above all stored and delivered ones
            start = max(max_id(stored, key[0]), max_id(own, key[0]))
            numbered = with_sequential_ids(own.where(F.col(key[0]).isNull()).drop(key[0]),
                                           [F.col("statement_id"), F.col("position")], start, key[0])
            own = own.where(F.col(key[0]).isNotNull()).unionByName(numbered)
        seed = store.stage(own.select(seed_schema(table).fieldNames()), table)
        new = seed.join(stored.select(key), key, "left_anti")
        counts = (rows.where(F.col("table_name") == table)
                  .agg(F.count(F.lit(1)).alias("rows_read"))
                  .join(new.agg(F.count(F.lit(1)).alias("rows_loaded")))   # one row each
                  .select(F.lit(table).alias("table_name"), "rows_read", "rows_loaded"))
        return seed, stored.unionByName(new), counts

    names = list(SEED_TABLES.values())
    with ThreadPoolExecutor(max_workers=len(names)) as pool:   # tables are independent
        seeds, tables, counts = zip(*pool.map(prepare, names))
    changed = dict(zip(names, tables))
    seen = rows.select("statement_id").distinct()
    changed[TAKEN] = seen if taken is None else taken.unionByName(seen)
    changed[REJECTED] = rows.where("problem IS NOT NULL").select(
        "statement_id", "file_name", "statement_no", "problem")
    changed[COUNTS] = reduce(DataFrame.unionByName, counts)
    return SeedLoad(dict(zip(names, seeds)), changed)


def load_seeds(store: SnapshotStore, statements: DataFrame) -> DataFrame:
    """Add the statements' rows to the store; rows read and loaded per table."""
    version = store.run(lambda base: store.commit(read_seeds(store, base, statements).changed,
                                                  since=base))
    return store.read_any(COUNTS, version)


def first_calls(seeds: BankTables, newcomers: DataFrame, scores: DataFrame) -> DataFrame:
    """One row per newcomer with the facts an agent needs for a first call."""
    txns = (per_primary_link(seeds, seeds.txns.groupBy("account_id").agg(F.count(F.lit(1)).alias("n")))
            .groupBy("customer_id").agg(F.sum("n").alias("transactions")))
    tickets = seeds.tickets.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.max(F.struct("created_at", "description")).alias("latest"))
    facts = model_features(seeds).select("customer_id", "balance", "active_member")
    old = seeds.predictions.select("customer_id", F.col("risk_score").alias("old_score"))
    rows = newcomers.select("customer_id", "name", "country")
    for more in (facts, old, scores, txns, tickets):
        rows = rows.join(more, "customer_id", "left")
    return rows.select(
        "customer_id", "name", "country", "balance", "active_member", "old_score",
        F.col("risk_score").cast(SCORE).alias("risk_score"),
        F.coalesce("transactions", F.lit(0)).cast("long").alias("transactions"),
        F.coalesce("tickets", F.lit(0)).cast("long").alias("tickets"),
        F.col("latest.description").alias("last_ticket"))


def take_over(store: SnapshotStore, statements: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Load the statements, score the newcomers, raise their alerts; return the call list."""

    def run(base: int) -> int:
        before, load = store.tables(base), read_seeds(store, base, statements)
        seeds = BankTables.from_frames(store.spark, load.seeds)
        newcomers = store.stage(seeds.customers.join(
            before.customers.select("customer_id"), "customer_id", "left_anti"), "newcomers")
        scores = store.stage(churn_scores(encode_features(model_features(seeds))).join(
            newcomers.select("customer_id"), "customer_id", "left_semi"), "scores")
        after = before.replace(**{t: load.changed[t] for t in ("bank_customers",
                                                               "churn_predictions")})
        actions = stage_actions(store, after, scores)
        return store.commit(load.changed | {
            "churn_predictions": merge_predictions(after.predictions, scores, as_of),
            "churn_alerts": apply_alert_actions(before.alerts, actions, as_of),
            CALLS: first_calls(seeds, newcomers, scores)}, since=base)

    return store.read_any(CALLS, store.run(run))


def _statements(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/seed_statements.parquet")


def seed_sql_load(spark: SparkSession, folder: str) -> DataFrame:
    return load_seeds(new_store(spark, folder, "seeds"), _statements(spark, folder))


def takeover_load(spark: SparkSession, folder: str) -> DataFrame:
    return take_over(new_store(spark, folder, "takeover"), _statements(spark, folder))
