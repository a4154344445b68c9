import datetime as dt
from decimal import Decimal as D

from builders import customer, tables

from churnwise.operators.maintenance import (cascade_delete, insert_customers, patch_customers,
                                             seed_behavior)
from churnwise.sources.schemas import TABLE_NAMES

T0 = dt.datetime(2024, 1, 10)


def _bank(spark):
    return tables(
        spark,
        bank_customers=[customer(1), customer(2), customer(3), customer(4)],
        accounts=[(10, 1, "savings", D("1.00"), "active", None),   # joint: 1 primary, 2 secondary
                  (20, 1, "savings", D("1.00"), "active", None),   # 2 only
                  (30, 1, "savings", D("1.00"), "active", None),   # 3 only
                  (40, 1, "savings", D("1.00"), "active", None)],  # no holder at all
        account_holders=[(10, 1, "primary"), (10, 2, "secondary"), (20, 2, "primary"),
                         (30, 3, "primary"), (30, 3, "primary")],
        account_txns=[(1, 10, "credit", D("5.00"), T0, "success", None),
                      (2, 20, "debit", D("5.00"), T0, "success", None),
                      (3, 30, "debit", D("5.00"), T0, "success", None),
                      (4, None, "debit", D("5.00"), T0, "success", None)],
        credit_cards=[(100, 3, 30, "visa", D("1.00"), D("0.00"), "active", None),
                      (101, 4, 20, "visa", D("1.00"), D("0.00"), "active", None)],
        loans=[(7, 1, "home", D("100.00"), D("7.00"), "active"),
               (8, 4, "car", D("100.00"), D("7.00"), "active")],
        loan_payments=[(1, 7, D("1.00"), None), (2, 8, D("1.00"), None)],
        login_activity=[(1, 1, T0), (2, 2, T0), (3, None, T0)],
        churn_predictions=[(1, D("50.00"), T0), (2, D("10.00"), T0)],
        churn_alerts=[(1, 1, D("50.00"), "Medium", "m", 0, T0, None)],
        behavior_summary=[(1, 1, None, None, 0, 1, 1), (9, 1, None, None, 0, 1, 1)],
    )


def _snapshot(t):
    return {name: sorted(map(tuple, t.table(name).collect()), key=repr) for name in TABLE_NAMES}


def test_cascade_delete_removes_dependents_and_sweeps_accounts(spark):
    t = _bank(spark)
    ids = spark.createDataFrame([(2,), (2,), (77,)], "customer_id long")
    r = cascade_delete(t, ids)
    counts = {x["table_name"]: (x["rows_before"], x["rows_after"]) for x in r.counts.collect()}
    assert counts["account_holders"] == (5, 3)
    assert counts["account_txns"] == (4, 2)        # accounts 10 and 20 were held by 2
    assert counts["accounts"] == (4, 2)            # 20 lost its holder, 40 never had one
    assert counts["login_activity"] == (3, 2)      # null customer rows stay
    removed = {x["account_id"]: x["reason"] for x in r.removed_accounts.collect()}
    assert removed == {20: "held_by_deleted", 40: "no_holder"}
    assert [x["card_id"] for x in r.dangling_cards.collect()] == [101]
    assert {x["customer_id"]: x["deleted"] for x in r.deleted.collect()} == {2: True, 77: False}


def test_cascade_set_equals_one_at_a_time(spark):
    t = _bank(spark)
    ids = [1, 3, 9]
    together = cascade_delete(t, spark.createDataFrame([(i,) for i in ids], "customer_id long"))
    step = t
    for i in ids:
        step = cascade_delete(step, spark.createDataFrame([(i,)], "customer_id long")).tables
    assert _snapshot(together.tables) == _snapshot(step)


def test_insert_customers_assigns_fresh_ids_and_defaults_date(spark):
    # Requests below are made up for the test.
    t = tables(spark, bank_customers=[customer(5), customer(40)])
    requests = spark.createDataFrame(
        [(3, "A", 30, "male", "UK", D("1.00"), 1, 1, 500, None),
         (1, "B", 30, "female", "UK", D("1.00"), 1, 1, 500, dt.date(2023, 5, 1)),
         (2, "", 30, "female", "UK", D("1.00"), 1, 1, 500, None)],
        "request_id long, name string, age int, gender string, country string, "
        "salary decimal(12,2), tenure int, prd_number int, credit_score int, created_at date")
    rows = {r["request_id"]: r for r in insert_customers(t.customers, requests).collect()}
    assert sorted(rows) == [1, 3]
    assert rows[1]["customer_id"] == 41 and rows[3]["customer_id"] == 42
    assert rows[3]["created_at"] == dt.date(2024, 1, 31)
    assert rows[1]["created_at"] == dt.date(2023, 5, 1)


def test_patch_is_whitelisted_validated_and_null_keeps(spark):
    # Names and values below are made up for the test.
    t = tables(spark, bank_customers=[customer(1, name=" Ann "), customer(2), customer(3)])
    patches = spark.createDataFrame(
        [(1, "Ann", None, 700), (2, "Bo", "m", 700), (3, None, None, None), (9, "X", None, 1)],
        "customer_id long, name string, gender string, credit_score int")
    r = patch_customers(t.customers, patches)
    rows = {x["customer_id"]: x for x in r.customers.collect()}
    assert rows[1]["name"] == "Ann" and rows[1]["credit_score"] == 700
    assert rows[1]["gender"] == "male"                   # null field keeps the stored value
    assert rows[2]["name"] == "Test Person"              # invalid gender rejects the whole patch
    assert sorted(x[0] for x in r.updated_ids.collect()) == [1]
    assert len(rows) == 3


def test_behavior_seed_is_insert_ignore_and_idempotent(spark):
    t = tables(spark, behavior_summary=[(1, 5, D("2.00"), D("0.10"), 1, 2, 1),
                                        (99, 5, D("2.00"), D("0.10"), 1, 2, 1)])
    ids = spark.createDataFrame([(1,), (2,), (2,)], "customer_id long")
    once = seed_behavior(t.behavior, ids)
    rows = {r["customer_id"]: tuple(r) for r in once.collect()}
    assert rows[1] == (1, 5, D("2.00"), D("0.10"), 1, 2, 1)
    assert rows[2] == (2, 0, D("0.00"), D("0.00"), 0, 0, 0) and 99 in rows
    assert once.count() == 3
    assert sorted(map(tuple, seed_behavior(once, ids).collect())) == \
        sorted(map(tuple, once.collect()))


def test_bulk_operations_accept_plain_id_lists(spark):
    from churnwise.operators.reporting import customers_exist
    from churnwise.operators.state import mark_actioned
    t = _bank(spark)
    exist = {r["customer_id"]: r["customer_exists"]
             for r in customers_exist(t, [1, 1, 99, None]).collect()}
    assert exist == {1: True, 99: False}
    marked = {r["alert_id"]: r["alert_sent"] for r in mark_actioned(t.alerts, [1]).collect()}
    assert marked == {1: 1}
    assert seed_behavior(t.behavior, [3]).where("customer_id = 3").count() == 1
    listed = cascade_delete(t, [2, 77])
    framed = cascade_delete(t, spark.createDataFrame([(2,), (77,)], "customer_id long"))
    assert _snapshot(listed.tables) == _snapshot(framed.tables)
