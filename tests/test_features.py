from decimal import Decimal as D

import pytest
from builders import customer, tables
from oracle import assert_same

from churnwise.operators import features as fe
from churnwise.session import TASK_SIZE, configure
from churnwise.sources.tables import BankTables


def _by_id(df):
    return {r["customer_id"]: r for r in df.collect()}


def test_balance_fan_out_and_roles(spark):
    t = tables(
        spark,
        bank_customers=[customer(1), customer(2), customer(3), customer(4)],
        accounts=[(10, 1, "savings", D("100.00"), "active", None),
                  (11, 1, "current", D("50.00"), " Active ", None),
                  (20, 1, "savings", D("70.00"), "active", None),
                  (30, 1, "savings", D("999.00"), "closed", None),
                  (40, 1, "savings", None, "active", None)],
        account_holders=[(10, 1, "primary"), (11, 1, "PRIMARY"), (10, 1, "primary"),
                         (20, 2, "secondary"), (30, 3, "primary"), (40, 4, "primary")],
        credit_cards=[(100, 1, 10, "visa", D("1.00"), D("0.00"), "active", None),
                      (101, 1, 11, "visa", D("1.00"), D("0.00"), "ACTIVE", None),
                      (102, 1, 11, "visa", D("1.00"), D("0.00"), "blocked", None),
                      (103, 3, 30, "visa", D("1.00"), D("0.00"), "active", None)],
        behavior_summary=[(1, 3, None, None, 0, 2, 0), (2, 0, None, None, 0, 5, 0)],
    )
    fan = _by_id(fe.model_features(t))
    exact = _by_id(fe.model_features(t, fan_out=False))
    # Two active primary accounts (150.00), a repeated holder row counted once,
    # two active cards: the historical balance doubles.
    assert exact[1]["balance"] == D("150.00")
    assert fan[1]["balance"] == D("300.00")
    assert fan[1]["credit_card"] == 1 and fan[1]["active_member"] == 1
    # Secondary-only holder, closed account, null balance: all zero.
    assert fan[2]["balance"] == D("0.00") and fan[2]["active_member"] == 0
    assert fan[3]["balance"] == D("0.00") and fan[3]["credit_card"] == 1
    assert fan[4]["balance"] == D("0.00") and fan[4]["credit_card"] == 0


def test_targeted_ids(spark):
    t = tables(spark, bank_customers=[customer(1), customer(2), customer(3)])
    assert sorted(_by_id(fe.model_features(t, [2, 2, 99]))) == [2]
    assert sorted(_by_id(fe.model_features(t, []))) == [1, 2, 3]
    assert sorted(_by_id(fe.model_features(t, None))) == [1, 2, 3]
    ids = spark.createDataFrame([(3,), (3,), (7,)], "customer_id long")
    assert sorted(_by_id(fe.model_features(t, ids))) == [3]
    empty = spark.createDataFrame([], "customer_id long")
    assert sorted(_by_id(fe.model_features(t, empty))) == [1, 2, 3]


def test_loan_summary_payments_preaggregated(spark):
    t = tables(
        spark,
        loans=[(1, 7, "home", D("1000.00"), D("7.00"), "active"),
               (2, 7, "car", D("500.00"), D("7.00"), " ACTIVE"),
               (3, 7, "car", D("400.00"), D("7.00"), "closed"),
               (4, 8, "car", None, D("7.00"), "active")],
        loan_payments=[(1, 1, D("100.00"), None), (2, 1, D("100.00"), None),
                       (3, 3, D("50.00"), None), (4, 9, D("1.00"), None)],
    )
    rows = _by_id(fe.loan_summary(t))
    assert rows[7]["total_loans"] == 2 and rows[7]["outstanding"] == D("1300.00")
    assert rows[8]["total_loans"] == 1 and rows[8]["outstanding"] is None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feature_queries_match_reference_sql(spark, data_root, folder):
    from oracle import duck_connection
    path = f"{data_root}/{folder}"
    t, con = BankTables.from_folder(spark, path), duck_connection(path)
    assert assert_same(fe.model_features(t), con, fe.MODEL_FEATURES_SQL) > 0
    assert assert_same(fe.model_features(t, fan_out=False), con, fe.MODEL_FEATURES_EXACT_SQL) > 0
    assert assert_same(fe.primary_balance(t), con, fe.PRIMARY_BALANCE_SQL) > 0
    assert assert_same(fe.has_credit_card(t), con, fe.HAS_CREDIT_CARD_SQL) > 0
    assert assert_same(fe.loan_summary(t), con, fe.LOAN_SUMMARY_SQL) > 0


def test_feature_plan_pre_aggregates_without_cartesian(spark, sf01):
    plan = fe.model_features(BankTables.from_folder(spark, sf01))._jdf.queryExecution() \
        .executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_feature_view_answers_sql(spark, sf01):
    t = BankTables.from_folder(spark, sf01)
    names = fe.register_views(t)
    assert "vw_model_features" in names and "bank_customers" in names
    ids = [r[0] for r in t.customers.orderBy("customer_id").limit(3).collect()]
    via_sql = spark.sql("SELECT * FROM vw_model_features WHERE customer_id IN "
                        f"({', '.join(map(str, ids))})")
    direct = fe.model_features(t, ids)
    assert sorted(map(tuple, via_sql.collect())) == sorted(map(tuple, direct.collect()))


def test_repeated_ids_are_dropped_before_the_joins(spark):
    t = tables(spark, bank_customers=[customer(1), customer(2), customer(3)])
    ids = spark.createDataFrame([(1,)] * 50 + [(3,), (9,), (None,)], "customer_id long")
    assert fe.id_frame(t, ids).count() == 4
    assert sorted(r[0] for r in fe.model_features(t, ids).select("customer_id").collect()) == [1, 3]


def test_tasks_are_small_unless_the_session_says_otherwise(spark):
    before = spark.conf.get(TASK_SIZE, None)
    try:
        spark.conf.unset(TASK_SIZE)
        assert configure(spark).conf.get(TASK_SIZE) == "8m"
        spark.conf.set(TASK_SIZE, "256m")
        assert configure(spark).conf.get(TASK_SIZE) == "256m"
    finally:
        spark.conf.unset(TASK_SIZE) if before is None else spark.conf.set(TASK_SIZE, before)
