"""SQL seed files: every form of statement, loading, and taking over their customers."""

import datetime as dt
from decimal import Decimal as D

import pytest
from builders import customer, tables
from hypothesis import given, settings
from hypothesis import strategies as st

from churnwise.plans import takeover
from churnwise.plans.scoring_runs import new_store
from churnwise.sources.seed_sql import parse_insert
from churnwise.sources.store import SnapshotStore

STATEMENTS = "statement_id long, file_name string, statement_no int, sql_text string"

# Made-up seed statements in all the forms that seed files use.
SEEDS = [
    "INSERT INTO Bank VALUES (1, 'A (small), bank; really', 'A''1', 'Main\nStreet')",
    "insert into branch(branch_id,bank_id) values (7, 1);",
    "INSERT INTO Customer (customer_id, name, age, gender, country, salary, tenure, prd_number, "
    "credit_score) VALUES\n(501, 'Ann O''Néil \\\\ Co', 50, 'female', 'India', 10.5, 1, 4, 450),\n"
    "(502, 'Bo', 30, 'male', 'Spain', NULL, 5, 1, 700), (1, 'Known', 30, 'male', 'UK', 1, 1, 1, 1),"
    "(502, 'Second Bo', 30, 'male', 'Spain', NULL, 5, 1, 700);",
    "INSERT INTO Account VALUES (90, 7, 'savings', 25.00, 'active', '2020-01-01'), "
    "(91, 7, 'savings', 5.00, 'closed', '2020-01-01');",
    "INSERT INTO Account_Holders (customer_id, account_id, role) VALUES (501, 90, 'primary'), "
    "(501, 91, 'primary'), (502, 90, 'secondary');",
    "INSERT INTO Transactions (account_id, txn_type, amount) VALUES (90, 'credit', 1), "
    "(90, 'credit', 2), (91, 'debit', 3), (17, 'debit', 3);",
    "INSERT INTO Support_Tickets (customer_id, description, created_at) VALUES "
    "(501, 'b', '2023-01-02 10:00:00'), (501, 'a', '2023-01-02 10:00:00'), (501, 'z', NULL);",
    "INSERT INTO Behavior_Summary (customer_id, txn_count_30d, login_frequency) VALUES (501, 2, 2);",
    "INSERT INTO Churn_Predictions VALUES (501, 80.5, '2023-01-02 10:00:00')",
    "INSERT INTO Loan (loan_id, customer_id) VALUES (3, 501), (4, 50",
    "INSERT INTO Login_Activity (customer_id) VALUES (501),",
    "INSERT INTO Nowhere VALUES (1);",
    None,
]


def rows(spark, seeds=SEEDS):
    return spark.createDataFrame([(i, "seed.sql", i + 1, s) for i, s in enumerate(seeds)], STATEMENTS)


@pytest.fixture()
def store(spark):
    start = tables(spark, bank_customers=[customer(1)])
    store = new_store(spark, "/nowhere", "takeover-test")
    store.commit({n: start.table(n) for n in ("bank_customers", "support_tickets", "churn_alerts")})
    return store


@pytest.mark.parametrize("sql, problem", [
    ("INSERT INTO Bank VALUES (1, 'a", "broken"), ("INSERT INTO Bank VALUES (1, 'a', 'b', 'c'", "broken"),
    ("INSERT INTO Bank VALUES (1, 'a', 'b', 'c') x", "broken"), ("INSERT INTO Bank (bank_id", "not an"),
    ("INSERT INTO Bank VALUES (1)", "1 values"), ("INSERT INTO Bank (x) VALUES (1)", "unknown or"),
    ("INSERT INTO Bank (name) VALUES (abc)", "neither"), ("DELETE FROM Bank", "not an"), ("", "not an")])
def test_unreadable_statements_are_rejected(sql, problem):
    with pytest.raises(ValueError, match=problem):
        parse_insert(sql)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.integers(), st.none() | st.text("ab'\\(),;\n é", max_size=9)), min_size=1,
                max_size=5))
def test_any_text_survives_quoting(values):
    def quoted(text):
        return "NULL" if text is None else "'" + text.replace("\\", "\\\\").replace("'", "''") + "'"

    sql = "INSERT INTO bank (bank_id, name) VALUES " + ",".join(f"({i}, {quoted(t)})" for i, t in values)
    assert parse_insert(sql) == ("banks", [[str(i), t, None, None] for i, t in values])


def test_newcomers_are_loaded_scored_and_listed_once(spark, store):
    found = {r[0]: tuple(r) for r in takeover.take_over(store, rows(spark)).collect()}
    assert found[501] == (501, "Ann O'Néil \\ Co", "India", D("25.00"), 1, D("80.50"), D("70.00"), 3, 3, "b")
    assert found[502][1:6] == ("Bo", "Spain", D("0.00"), 0, None) and len(found) == 2
    after = store.tables()
    assert {r["customer_id"]: r["name"] for r in after.customers.collect()} == {
        1: "Test Person", 501: "Ann O'Néil \\ Co", 502: "Bo"}
    assert [(r["customer_id"], r["alert_sent"]) for r in after.alerts.collect()] == [(501, 0)]
    assert {r["customer_id"]: r["risk_score"] for r in after.predictions.collect()} == {
        k: v[6] for k, v in found.items()}
    assert sorted(r["txn_id"] for r in after.txns.collect()) == [1, 2, 3, 4]
    rejected = store.read_any(takeover.REJECTED).collect()
    assert sorted(r["statement_no"] for r in rejected) == [10, 11, 12, 13]
    # Again, with one more statement: only that one is read.
    more = rows(spark, [*SEEDS, "INSERT INTO Customer (customer_id, name) VALUES (600, 'Cy'), (501, 'X')"])
    assert [r["customer_id"] for r in takeover.take_over(store, more).collect()] == [600]
    assert store.tables().txns.count() == 4 and store.tables().customers.count() == 4


def test_load_counts_and_odd_tables(spark, store, odd):
    counts = {r[0]: tuple(r)[1:] for r in takeover.load_seeds(store, rows(spark)).collect()}
    assert counts["bank_customers"] == (4, 2) and counts["account_txns"] == (4, 4)
    assert counts["loans"] == (0, 0) and len(counts) == 14
    bank = store.read_any("banks").first()
    assert tuple(bank) == (1, "A (small), bank; really", "A'1", "Main\nStreet")
    assert takeover.takeover_load(spark, odd).count() > 0
