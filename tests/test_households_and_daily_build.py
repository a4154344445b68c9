"""Households through joint accounts, and the daily run from raw extracts."""

from decimal import Decimal as D

from builders import customer, tables
from oracle import assert_same

from churnwise.operators.households import HOUSEHOLD_RISK_SQL, household_risk
from churnwise.plans import customer_ops, reads
from churnwise.plans.daily_build import daily_build
from churnwise.plans.publish import publish_alerts_mark_actioned
from churnwise.plans.scoring_runs import new_store
from churnwise.sources.schemas import SCHEMAS


def rows_of(name, *rows):
    """Table rows from partial dicts; columns not named are null."""
    return [tuple(r.get(c) for c in SCHEMAS[name].fieldNames()) for r in rows]


def test_a_chain_of_joint_accounts_is_one_household(spark):
    links = [(10, 1), (10, 2), (11, 2), (11, 3), (11, 3), (12, 3), (12, 99), (13, 5), (13, 99)]
    t = tables(
        spark, bank_customers=[customer(i) for i in (1, 2, 3, 4, 5)],
        account_holders=rows_of("account_holders", *(
            {"account_id": a, "customer_id": c, "role": "secondary"} for a, c in links)),
        accounts=rows_of("accounts", *(
            {"account_id": a, "balance": b, "status": s} for a, b, s in (
                (10, D("5.00"), " Active"), (11, D("7.50"), "active"), (12, None, "active"),
                (13, D("9.00"), "closed")))),
        churn_predictions=rows_of("churn_predictions",
                                  {"customer_id": 2, "risk_score": D("75.00")},
                                  {"customer_id": 3, "risk_score": D("20.00")}))
    found = {r[0]: tuple(r)[1:] for r in household_risk(t).collect()}
    family = (1, 3, D("12.50"), D("75.00"), 1)
    # Customer 99 does not exist, so accounts 12 and 13 do not join 3 and 5.
    assert found == {1: family, 2: family, 3: family, 4: (4, 1, D("0.00"), None, 0),
                     5: (5, 1, D("0.00"), None, 0)}


def test_households_equal_a_walk_over_all_links(spark, sf01, duck01):
    assert_same(reads.household_risk(spark, sf01), duck01, HOUSEHOLD_RISK_SQL)


def test_daily_build_covers_loaded_customers_and_repeats(spark, odd):
    store = new_store(spark, odd, "daily-test")
    first = {tuple(r) for r in daily_build(store, odd).collect()}
    loaded = store.tables()
    scores = {tuple(r) for r in loaded.predictions.collect()}
    assert {r[0] for r in first} == {r[0] for r in loaded.customers.collect()}
    assert all(r[8] == ("High" if r[7] >= 75 else "Medium" if r[7] >= 40 else "Low")
               for r in first)
    open_ = {r["customer_id"] for r in loaded.alerts.where("alert_sent = 0").collect()}
    assert {r[0] for r in first if r[9].startswith("raise")} <= open_
    assert not {r[0] for r in first if r[9] == "clear"} & open_
    # The next build compares with the scores of this one, so nothing changes.
    again = daily_build(store, odd).collect()
    assert {tuple(r)[:6] + tuple(r)[7:9] for r in again} == {r[:6] + r[7:9] for r in first}
    assert all(r["old_score"] == r["risk_score"] and r["action"] == "none" for r in again)
    assert {tuple(r) for r in store.tables().predictions.collect()} == scores


def test_daily_build_keeps_what_happened_between_two_builds(spark, odd):
    store = new_store(spark, odd, "daily-twice")
    daily_build(store, odd)
    before = store.tables()
    open_ = [r[0] for r in before.alerts.where("alert_sent = 0").select("customer_id").take(4)]
    gone = [r[0] for r in before.tickets.join(before.customers, "customer_id", "left_semi")
            .select("customer_id").distinct().take(3) if r[0] not in open_]
    publish_alerts_mark_actioned(store, open_)
    request = spark.createDataFrame(      # a made-up customer
        [(1, "New Person", 40, "female", "India", D("1000.00"), 1, 1, 700, None)],
        "request_id long, name string, age int, gender string, country string, "
        "salary decimal(12,2), tenure int, prd_number int, credit_score int, created_at date")
    new = customer_ops.onboard_customers(store, request).outcomes.first()["new_customer_id"]
    customer_ops.delete_customers(store, gone)
    built = {r["customer_id"] for r in daily_build(store, odd).collect()}
    after = store.tables()
    assert new in built and not set(gone) & built
    assert {r["customer_id"] for r in after.alerts.where("alert_sent = 1").collect()} >= set(open_)
    for table in (after.tickets, after.logins, after.predictions, after.alerts, after.behavior):
        assert table.where(table.customer_id.isin(gone)).count() == 0
    assert after.tickets.count() > 0
