"""Customer maintenance jobs over a snapshot store.

* onboarding: validate creation requests, insert accepted ones with new ids,
  seed their behaviour rows, report every request's outcome;
* patch and rescore: apply partial updates, then rescore exactly the updated
  customers (a failed rescore never undoes the update);
* cascade delete: remove customers and everything that depends on them in one
  published version, sweep holderless accounts, report per-table counts and
  cards left pointing at removed accounts;
* a mixed log of such operations: apply it in order, report each request's outcome.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.functions.columns import AS_OF
from churnwise.operators import changes
from churnwise.operators.features import ids_frame
from churnwise.operators.maintenance import (CASCADE_ORDER, REMOVED_ROWS, CascadeResult,
                                             cascade_delete, cascade_reports, insert_customers,
                                             patch_customers, removed_rows, seed_behavior,
                                             validate_requests)
from churnwise.operators.state import merge_predictions
from churnwise.plans.scoring_runs import RunResult, ensure_alert_table, score_and_publish
from churnwise.sources.schemas import BANK_CUSTOMERS, TABLE_NAMES
from churnwise.sources.store import SnapshotStore
from churnwise.sources.tables import BankTables

log = logging.getLogger(__name__)


@dataclass
class OnboardingResult:
    version: int
    outcomes: DataFrame   # request_id, accepted, failed_rules, new_customer_id
    customers: DataFrame
    behavior: DataFrame


def onboard_customers(store: SnapshotStore, requests: DataFrame,
                      as_of: dt.datetime = AS_OF) -> OnboardingResult:
    """Insert accepted requests and seed their behaviour rows in one version."""
    def insert(base: int) -> int:
        tables = store.tables(base)
        inserted = store.stage(insert_customers(tables.customers, requests, as_of), "inserted")
        outcomes = (validate_requests(requests)
                    .join(inserted.select("request_id", F.col("customer_id")
                                          .alias("new_customer_id")), "request_id", "left")
                    .select("request_id", "accepted", "failed_rules", "new_customer_id"))
        customers = tables.customers.unionByName(inserted.select(*BANK_CUSTOMERS.fieldNames()))
        behavior = seed_behavior(tables.behavior, inserted.select("customer_id"))
        return store.commit({"bank_customers": customers, "behavior_summary": behavior,
                             "onboarding_outcomes": outcomes}, since=base)

    version = store.run(insert)
    return OnboardingResult(version, store.read_any("onboarding_outcomes", version),
                            store.read("bank_customers", version),
                            store.read("behavior_summary", version))


@dataclass
class PatchRescoreResult:
    patched_version: int
    run: RunResult | None
    customers: DataFrame
    predictions: DataFrame


def patch_and_rescore(store: SnapshotStore, patches: DataFrame,
                      as_of: dt.datetime = AS_OF) -> PatchRescoreResult:
    """Publish the patched customers, then rescore exactly the updated ids."""
    def patch(base: int) -> int:
        result = patch_customers(store.tables(base).customers, patches)
        return store.commit({"bank_customers": result.customers,
                             "updated_customers": result.updated_ids}, since=base)

    version = store.run(patch)
    updated, run = store.read_any("updated_customers", version), None
    try:
        if not updated.isEmpty():
            run = score_and_publish(store, updated, as_of)
    except Exception:
        # The update stands even when the rescore fails; the next run picks it up.
        log.exception("rescoring after customer update failed")
    return PatchRescoreResult(version, run, store.read("bank_customers", version),
                              store.read("churn_predictions"))


@dataclass
class CascadeOutcome:
    version: int
    deleted: DataFrame
    counts: DataFrame
    removed_accounts: DataFrame
    dangling_cards: DataFrame


def delete_customers(store: SnapshotStore, ids) -> CascadeOutcome:
    """Cascade-delete ``ids`` and publish every changed table as one version.

    The surviving tables are written once; the per-table counts and reports
    are then derived from the written files (row counts from Parquet
    metadata), and tables and reports are published together.
    """
    def delete(base: int) -> int:
        before = store.tables(base)
        doomed = store.stage(ids_frame(store.spark, ids), "doomed")
        result: CascadeResult = cascade_delete(before, doomed)
        written = store.write_tables({n: result.tables.table(n) for n in CASCADE_ORDER})
        after = BankTables.from_frames(store.spark, {
            name: store.read_folder(name, folder) for name, folder in written.items()})
        counts, removed, dangling, deleted = cascade_reports(before, after, doomed)
        removals = removed_rows(before, doomed, store.read_any(REMOVED_ROWS, base))
        return store.commit({REMOVED_ROWS: removals,
                             "cascade_counts": counts, "cascade_removed_accounts": removed,
                             "cascade_dangling_cards": dangling, "cascade_deleted": deleted},
                            written=written, since=base)

    version = store.run(delete)
    return CascadeOutcome(version, store.read_any("cascade_deleted", version),
                          store.read_any("cascade_counts", version),
                          store.read_any("cascade_removed_accounts", version),
                          store.read_any("cascade_dangling_cards", version))


CHANGES = "customer_changes"


def apply_changes(store: SnapshotStore, requests: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Apply a mixed log of operations in order; one row with the outcome per request.

    All tables it changes are published as one version, together with the outcomes.
    Requests that the store has an outcome for are not applied again.
    """

    def replay(base: int) -> int:
        tables, earlier = store.tables(base), store.read_any(CHANGES, base)
        new = requests if earlier is None else requests.join(
            earlier.select("request_id"), "request_id", "left_anti")
        log = store.stage(changes.outcomes(tables.customers, new), "changes")
        doomed = store.stage(log.where("operation = 'delete' AND outcome = 'done'")
                             .select("customer_id"), "doomed")
        kept = log.join(doomed, "customer_id", "left_anti")
        scores = store.stage(changes.new_scores(tables, kept), "change-scores")
        last = scores.groupBy("customer_id").agg(F.max_by("new_score", "place").alias("risk_score"))
        alerts = changes.replay_alerts(tables, kept, scores, as_of)
        alerts.alerts = store.stage(alerts.alerts, "change-alerts")
        values = [c for c in BANK_CUSTOMERS.fieldNames() if c not in ("customer_id", "created_at")]
        updated = (kept.where("exists AND operation = 'update' AND outcome = 'done'")
                   .groupBy("customer_id").agg(F.max_by(F.struct(*values), "place").alias("new")))
        customers = tables.customers.join(updated, "customer_id", "left").select(*(
            F.when(F.col("new").isNotNull(), F.col("new")[c]).otherwise(F.col(c)).alias(c)
            if c in values else F.col(c) for c in BANK_CUSTOMERS.fieldNames()))
        frames = {"bank_customers": customers,
                  "churn_predictions": merge_predictions(tables.predictions, last, as_of),
                  "churn_alerts": changes.with_replayed_alerts(tables.alerts, alerts)}
        if not doomed.isEmpty():   # a deletion also sweeps accounts that nobody holds
            after = cascade_delete(tables.replace(**frames), doomed).tables
            frames = {name: after.table(name) for name in CASCADE_ORDER} | {
                REMOVED_ROWS: removed_rows(tables, doomed, store.read_any(REMOVED_ROWS, base))}
        outcome = log.select("request_id", "customer_id", "operation", "outcome",
                             F.when(F.col("left"), F.col("credit_score")).alias("credit_score"))
        frames[CHANGES] = outcome if earlier is None else earlier.unionByName(outcome)
        return store.commit(frames, since=base, reads=TABLE_NAMES)

    ensure_alert_table(store)
    done = store.read_any(CHANGES, store.run(replay))
    return done.join(requests.select("request_id").distinct(), "request_id", "left_semi")
