"""History reports on small made-up rows, and scoring runs driven by another scorer."""

import datetime as dt
from decimal import Decimal as D

import pytest
from builders import customer, tables
from oracle import assert_same, duck_connection

from churnwise.operators import history
from churnwise.operators.exposure import txn_velocity_drop
from churnwise.plans import history_reports

T1, T2, T3 = (dt.datetime(2023, m, 1) for m in (10, 11, 12))


def scores(spark, *rows):
    return spark.createDataFrame([(c, None if s is None else D(s), t) for c, s, t in rows],
                                 "customer_id long, risk_score decimal(5,2), scored_at timestamp")


def test_month_starts_cross_the_year():
    found = history.month_starts(dt.datetime(2023, 11, 1), dt.datetime(2024, 1, 31))
    assert found == [dt.datetime(2023, 11, 1), dt.datetime(2023, 12, 1),
                     dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 31)]


def test_drift_counts_each_version_once_per_customer(spark):
    rows = scores(spark, (1, "80.00", T1), (1, "80.00", T1), (1, "50.00", T3), (2, None, T1),
                  (3, "90.00", T3), (9, "90.00", T1))
    people = tables(spark, bank_customers=[customer(1, country="UK"), customer(2, country="UK"),
                                           customer(3, country=None)]).customers
    found = {(r[0], r[1]): tuple(r)[2:] for r in
             history.score_drift(rows, people, T2, T3).collect()}
    assert found == {("UK", "High"): (1, 0, 0.5, 0.0, -0.5), ("UK", "Medium"): (0, 1, 0.0, 0.5, 0.5),
                     ("UK", "Low"): (1, 1, 0.5, 0.5, 0.0), (None, "High"): (0, 1, None, 1.0, None)}


def test_quality_counts_ties_half_and_keeps_empty_versions(spark):
    rows = scores(spark, (1, "80.00", T2), (2, "60.00", T2), (3, "60.00", T2), (4, "10.00", T2),
                  (5, None, T2), (6, "99.00", T2))
    labels = spark.createDataFrame([(1, 1), (2, 1), (3, 0), (4, 2), (5, 1), (6, None)],
                                   "customer_id long, churn_label int")
    early, late = history.score_version_quality(rows, labels, [T1, T3]).orderBy(
        "version_at").collect()
    assert tuple(early)[1:] == (0, 0, None, None, None)
    assert tuple(late)[1:] == (4, 2, 3.5 / 4, 2 / 3, 1.0)


def test_balance_history_undoes_transactions(spark):
    def txn(i, account, kind, amount, when, other=None, status="success"):
        return (i, account, kind, None if amount is None else D(amount), when, status, other)

    t = tables(
        spark,
        accounts=[(1, 1, "savings", D("100.00"), "active", None),
                  (2, 1, "savings", D("50.00"), "closed", None),
                  (3, 1, "savings", None, "active", None)],
        account_holders=[(1, 10, "primary"), (1, 10, "primary"), (2, 20, " Primary"),
                         (3, 30, "primary"), (2, 10, "secondary")],
        account_txns=[txn(1, 1, "credit", "30.00", T1), txn(1, 1, "credit", "30.00", T1),
                      txn(2, 1, "Transfer", "20.00", T2, 2), txn(3, 1, "debit", "5.00", T3),
                      txn(4, 1, "debit", "7.00", T1, status="failed"),
                      txn(5, 2, "debit", None, T2)])
    found = {(r[0], r[1]): (r[2], r[3]) for r in
             history.balance_history(t, [T1, T2, T3]).collect()}
    assert found == {
        (10, T1): (D("90.00"), None), (10, T2): (D("120.00"), pytest.approx(-30 / 90)),
        (10, T3): (D("100.00"), pytest.approx(20 / 120)),
        (20, T1): (D("30.00"), None), (20, T2): (D("30.00"), 0.0),
        (20, T3): (D("50.00"), pytest.approx(-20 / 30)),
        (30, T1): (None, None), (30, T2): (None, None), (30, T3): (None, None)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_drift_matches_reference_sql(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    con = duck_connection(path)
    con.sql(f"CREATE VIEW score_history AS FROM read_parquet('{path}/score_history.parquet')")
    assert assert_same(history_reports.score_drift(spark, path), con, history.SCORE_DRIFT_SQL) > 0


def test_repeated_transactions_count_once_in_velocity(spark):
    old, new = dt.datetime(2023, 12, 10), dt.datetime(2024, 1, 10)
    row = (1, 1, "debit", D("1.00"), old, "success", None)
    t = tables(spark, bank_customers=[customer(10)], account_holders=[(1, 10, "primary")],
               account_txns=[row, row, (2, *row[1:]), (3, 1, "debit", D("1.00"), new, "success",
                                                       None)])
    assert [tuple(r) for r in txn_velocity_drop(t).collect()] == [(10, 2, 1, 0.5)]
