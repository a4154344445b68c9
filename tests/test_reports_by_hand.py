"""Reports over one small made-up bank, against figures worked out by hand."""

import datetime as dt
from decimal import Decimal as D

import pytest
from builders import customer, tables

from churnwise.operators import exposure, reporting
from churnwise.sources.schemas import SCHEMAS

NIGHT = dt.datetime(2024, 1, 30, 12)
OLD = dt.datetime(2023, 12, 1)


@pytest.fixture(scope="module")
def bank(spark):
    def rows(name, *given):
        return [tuple(r.get(c) for c in SCHEMAS[name].fieldNames()) for r in given]

    def at(hour, minute=0, day=30):
        return dt.datetime(2024, 1, day, hour, minute)

    return tables(
        spark,
        bank_customers=[customer(1, "Ana", 30, country="UK"), customer(2, "Bob", 50, country="USA"),
                        customer(3, "Cy", 70, country="UK")],
        accounts=rows("accounts", *({"account_id": a, "branch_id": b, "balance": D(m), "status": s}
                                    for a, b, m, s in ((10, 1, "100", "active"), (11, 1, "50", "closed"),
                                                       (12, 2, "30", "active")))),
        account_holders=[(10, 1, "primary"), (11, 2, "primary"), (12, 3, "primary"), (10, 3, "secondary")],
        credit_cards=rows("credit_cards", *({"card_id": i, "customer_id": 1, "status": "active"}
                                            for i in (1, 2))),
        behavior_summary=rows("behavior_summary", {"customer_id": 1, "txn_count_30d": 2,
                                                   "login_frequency": 3, "complaint_count": 1}),
        churn_predictions=[(1, D("80.00"), OLD), (2, None, OLD), (3, D("50.00"), OLD)],
        churn_alerts=rows("churn_alerts", *(
            {"alert_id": a, "customer_id": c, "risk_score": D(s), "risk_band": b, "alert_sent": sent,
             "created_at": t} for a, c, s, b, sent, t in (
                (500, 1, "80", "High", 0, NIGHT), (501, 3, "50", "Medium", 0, OLD),
                (502, 2, "90", "High", 1, OLD), (503, 77, "95", "High", 0, None)))),
        login_activity=[(1, 1, at(23, 30)), (2, 3, at(22, 59)), (3, 2, None), (4, 1, at(23, 45)),
                        (5, 3, dt.datetime(2024, 1, 31, 0, 10))],
        loans=rows("loans", {"loan_id": 7, "customer_id": 1, "amount": D("1000"), "status": "active"}),
        loan_payments=rows("loan_payments", {"payment_id": 1, "loan_id": 7, "amount": D("200")}),
        support_tickets=rows("support_tickets", {"ticket_id": 1, "customer_id": 1, "created_at": OLD}))


def listed(df):
    return [tuple(r) for r in df.collect()]


def test_recent_logins_count_from_the_last_hour_on(bank):
    assert sorted(listed(reporting.recent_login_ids(bank))) == [(1,), (3,)]


def test_bands_per_country(bank):
    assert sorted(listed(reporting.country_band_matrix(bank))) == [
        ("UK", "High", 1), ("UK", "Medium", 1), ("USA", "Low", 1)]


def test_band_transitions(bank, spark):
    new = spark.createDataFrame([(1, 20.0), (2, 76.0), (3, 55.0), (4, 40.0)],
                                "customer_id long, risk_score double")
    assert sorted(listed(reporting.score_band_transitions(bank, new))) == [
        ("High", "Low", 1), ("Medium", "Medium", 1), ("None", "High", 1), ("None", "Medium", 1)]


def test_customer_card(bank):
    found = {r["customer_id"]: r for r in reporting.customer_card(bank).collect()}
    # Two active cards count the balance twice; a closed account leaves nothing to sum.
    assert [found[i]["balance"] for i in (1, 2, 3)] == [D("200.00"), None, D("30.00")]
    assert [found[i]["risk_score"] for i in (1, 2, 3)] == [D("80.00"), None, D("50.00")]
    assert [found[i]["active_member"] for i in (1, 2, 3)] == [1, 0, 0]


def test_open_alerts_of_known_customers(bank):
    queue = reporting.alert_queue_all(bank).collect()
    assert [(r["alert_id"], r["name"], r["country"], r["age"]) for r in queue] == [
        (500, "Ana", "UK", 30), (501, "Cy", "UK", 70)]
    rich = reporting.alert_queue_enriched(bank).collect()
    assert [(r["alert_id"], r["balance"], r["credit_card"], r["outstanding_loans"], r["total_loans"])
            for r in rich] == [(500, D("200.00"), 1, D("800.00"), 1), (501, D("30.00"), 0, D("0.00"), 0)]


def test_alert_backlog_by_age(bank):
    assert sorted(listed(exposure.alert_aging(bank)), key=str) == sorted([
        ("High", "0-1 days", 1, NIGHT), ("Medium", "31+ days", 1, OLD), ("High", "unknown", 1, None)],
        key=str)


def test_risk_per_branch(bank):
    assert sorted(listed(exposure.branch_risk(bank))) == [
        (1, 2, 1, D("100.00"), 2, 1, 1, D("80.00"), D("100.00")),
        (2, 1, 1, D("30.00"), 1, 1, 0, D("50.00"), D("0.00"))]


def test_call_list(bank):
    assert listed(exposure.retention_call_list(bank)) == [
        (1, "Ana", "UK", D("80.00"), D("100.00"), 500, NIGHT, dt.datetime(2024, 1, 30, 23, 45), OLD)]
