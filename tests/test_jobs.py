import datetime as dt
import uuid
from decimal import Decimal as D

from builders import customer, tables
from oracle import assert_same, duck_connection

from churnwise.operators.behavior import BEHAVIOR_DERIVED_SQL, derive_behavior
from churnwise.plans.customer_ops import onboard_customers, patch_and_rescore
from churnwise.plans.snapshot_load import SNAPSHOT_LOAD_COUNTS_SQL, load_snapshot
from churnwise.sources.store import SnapshotStore
from churnwise.sources.tables import BankTables

T0 = dt.datetime(2024, 1, 20, 10)


def _store(spark, folder=None):
    root = f"{spark.sparkContext.getCheckpointDir()}/jobs-{uuid.uuid4().hex}"
    return SnapshotStore.create(spark, root, folder)


def test_behavior_derivation_by_hand(spark):
    t = tables(
        spark,
        bank_customers=[customer(1), customer(2)],
        accounts=[(10, 1, "savings", D("100.00"), "active", None),
                  (11, 1, "savings", D("0.01"), "ACTIVE ", None),
                  (12, 1, "savings", D("500.00"), "closed", None)],
        account_holders=[(10, 1, "primary"), (10, 1, "primary"), (11, 1, "Primary"),
                         (12, 1, "primary"), (10, 2, "secondary")],
        account_txns=[(1, 10, "credit", D("1.00"), T0, "success", None),
                      (1, 10, "credit", D("1.00"), T0, "success", None),     # copy
                      (2, 12, "debit", D("1.00"), T0, " SUCCESS", None),     # closed account counts
                      (3, 10, "debit", D("1.00"), T0, "failed", None),
                      (4, 10, "debit", D("1.00"), dt.datetime(2023, 12, 1), "success", None),
                      (5, 10, "debit", D("1.00"), None, "success", None)],
        support_tickets=[(1, 1, "card", "x", "Negative", "open", T0, None),
                         (2, 1, "card", "x", "negative", "open", dt.datetime(2024, 2, 1), None),
                         (3, 2, "card", "x", "neutral", "open", T0, None)],
        login_activity=[(1, 1, T0), (1, 1, T0), (2, 1, dt.datetime(2024, 1, 31)),
                        (3, 2, T0), (4, 2, None)],
        behavior_summary=[(1, 9, D("1.00"), D("0.25"), 9, 9, 1)],
    )
    rows = {r["customer_id"]: r for r in derive_behavior(t).collect()}
    assert rows[1]["txn_count_30d"] == 2
    assert rows[1]["avg_balance"] == D("50.01")   # (100.00 + 0.01) / 2 = 50.005 -> half up
    assert rows[1]["complaint_count"] == 1 and rows[1]["login_frequency"] == 1
    assert rows[1]["balance_drop_rate"] == D("0.25") and rows[1]["churn_label"] == 1
    assert rows[2]["txn_count_30d"] == 0 and rows[2]["avg_balance"] is None
    assert rows[2]["login_frequency"] == 1 and rows[2]["churn_label"] is None


def test_behavior_derivation_matches_reference_sql(spark, odd):
    t = BankTables.from_folder(spark, odd)
    assert assert_same(derive_behavior(t), duck_connection(odd), BEHAVIOR_DERIVED_SQL) == 1000


def test_snapshot_load_counts_and_cleaning(spark, odd):
    store = _store(spark, odd)
    counts = load_snapshot(store, odd)
    assert assert_same(counts, duck_connection(odd), SNAPSHOT_LOAD_COUNTS_SQL) == 12
    loaded = store.tables()
    genders = {r[0] for r in loaded.customers.select("gender").distinct().collect()}
    assert genders <= {"male", "female", "other", None}
    holders = loaded.holders
    assert holders.count() == holders.distinct().count()
    quarantine = store.read_any("load_quarantine")
    bad = quarantine.where("table_name = 'bank_customers'").first()
    assert bad is None or bad["failing_columns"] == ["gender"]


def test_onboarding_and_patch_rescore(spark, sf01):
    store = _store(spark, sf01)
    requests = store.tables().customers.limit(30).withColumnRenamed("customer_id", "request_id")
    out = onboard_customers(store, requests)
    outcomes = out.outcomes.collect()
    accepted = [r for r in outcomes if r["accepted"]]
    assert len(outcomes) == 30 and all(r["new_customer_id"] for r in accepted)
    assert all(r["new_customer_id"] is None and r["failed_rules"] for r in outcomes
               if not r["accepted"])
    assert out.customers.count() == 1000 + len(accepted)
    new_ids = [r["new_customer_id"] for r in accepted]
    seeded = out.behavior.where(out.behavior.customer_id.isin(new_ids))
    assert seeded.count() == len(new_ids)

    before = {r["customer_id"]: r for r in store.read("churn_predictions").collect()}
    target = store.tables().customers.where("credit_score BETWEEN 400 AND 880").limit(3)
    ids = [r["customer_id"] for r in target.collect()]
    patches = target.selectExpr("customer_id", "credit_score + 15 AS credit_score")
    result = patch_and_rescore(store, patches)
    after = {r["customer_id"]: r for r in result.predictions.collect()}
    changed = {c for c in after if c not in before or tuple(after[c]) != tuple(before[c])}
    assert changed == set(ids)
    assert all(after[c]["last_updated"] == dt.datetime(2024, 1, 31) for c in ids)


def test_snapshot_load_of_an_empty_table(spark, sf01):
    import os
    from churnwise.sources.schemas import SCHEMAS, TABLE_NAMES
    folder = os.path.join(spark.sparkContext.getCheckpointDir(), f"empty-{uuid.uuid4().hex}")
    for name in TABLE_NAMES:
        src = spark.read.schema(SCHEMAS[name]).parquet(f"{sf01}/{name}.parquet")
        (src.limit(0) if name == "churn_alerts" else src).write.parquet(f"{folder}/{name}.parquet")
    store = _store(spark, folder)
    counts = {r["table_name"]: r for r in load_snapshot(store, folder).collect()}
    assert counts["churn_alerts"]["rows_read"] == 0 and counts["churn_alerts"]["rows_loaded"] == 0
    assert store.read("churn_alerts").count() == 0
    assert store.read("bank_customers").count() == counts["bank_customers"]["rows_loaded"]


def test_hot_keys_give_exact_results(spark):
    # Made-up skewed tables: account 1 carries a third of all transactions,
    # customer 1 a third of all logins, and one holder row is delivered 500 times.
    from churnwise.operators.features import model_features
    from churnwise.operators.quality import fk_orphans
    n = 3000
    rows = dict(
        bank_customers=[customer(i) for i in range(1, 301)],
        accounts=[(a, 1, "savings", D("10.00"), "active", None) for a in range(1, 301)],
        account_holders=[(1, 1, "primary")] * 500 + [(a, a, "primary") for a in range(2, 301)],
        account_txns=[(i, 1 if i % 3 == 0 else (i % 299) + 2, "debit", D("1.00"),
                       T0, "success", None) for i in range(n)],
        login_activity=[(i, 1 if i % 3 == 0 else (i % 299) + 2, T0) for i in range(n)],
    )
    t = tables(spark, **{k: v for k, v in rows.items()})
    derived = {r["customer_id"]: r for r in derive_behavior(t).collect()}
    assert derived[1]["txn_count_30d"] == n // 3 and derived[1]["login_frequency"] == n // 3
    assert sum(r["txn_count_30d"] for r in derived.values()) == n
    features = {r["customer_id"]: r for r in model_features(t).collect()}
    assert features[1]["balance"] == D("10.00")
    orphans = {r["child"]: r["orphan_rows"] for r in fk_orphans(t).collect()}
    assert orphans["account_txns.account_id"] == 0
