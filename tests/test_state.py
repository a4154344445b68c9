import datetime as dt
from decimal import Decimal as D

from builders import customer, tables
from oracle import assert_same

from churnwise.functions.columns import AS_OF
from churnwise.operators import features as fe
from churnwise.operators import scoring as sc
from churnwise.operators import state as st
from churnwise.operators.ids import with_sequential_ids
from churnwise.sources.tables import BankTables

T0 = dt.datetime(2024, 1, 10)
T1 = dt.datetime(2024, 1, 12)


def _scores(spark, rows):
    return spark.createDataFrame(rows, "customer_id long, risk_score double")


def test_alert_decision_table(spark):
    # Customers, scores and alert texts below are made up for the test.
    t = tables(
        spark,
        bank_customers=[customer(i, name=f"Person {i}", country="UK") for i in range(1, 11)],
        churn_predictions=[
            (2, D("55.00"), T0),   # unchanged -> none
            (3, D("30.00"), T0),   # rises to 80 -> raise_update High
            (4, D("60.00"), T0),   # falls to 20, open alert -> clear
            (5, D("60.00"), T0),   # falls to 20, actioned alert -> none
            (6, None, T0),         # null old score -> none
            (7, D("39.99"), T0),   # to 40.00 -> raise_update Medium
            (8, D("74.99"), T0),   # to 75.00 -> raise_update High
        ],
        churn_alerts=[
            (50, 3, D("30.00"), "Low", "old", 1, T0, T1),
            (51, 4, D("60.00"), "Medium", "old", 0, T0, None),
            (52, 5, D("60.00"), "Medium", "old", 1, T0, T1),
            (53, 10, D("90.00"), "High", "stale", 0, T0, None),
        ],
    )
    new = _scores(spark, [(1, 45.0), (2, 55.0), (3, 80.0), (4, 20.0), (5, 20.0), (6, 90.0),
                          (7, 40.0), (8, 75.0), (9, 10.0)])
    actions = {r["customer_id"]: r for r in
               st.alert_actions(t.predictions, t.alerts, t.customers, new).collect()}
    assert actions[1]["action"] == "raise_new" and actions[1]["risk_band"] == "Medium"
    assert actions[1]["alert_message"] == (
        "Customer Person 1 (ID: 1) from UK has a churn risk score of 45.00% — classified as "
        "Medium risk.")
    assert actions[2]["action"] == "none" and actions[2]["alert_message"] is None
    assert actions[3]["action"] == "raise_update" and actions[3]["risk_band"] == "High"
    assert actions[3]["alert_message"] == ("Score updated for Person 3 (ID: 3): 30.00% → "
                                           "80.00% (High)")
    assert actions[4]["action"] == "clear"
    assert actions[5]["action"] == "none"
    assert actions[6]["action"] == "none"
    assert actions[7]["action"] == "raise_update" and actions[7]["risk_band"] == "Medium"
    assert actions[8]["action"] == "raise_update" and actions[8]["risk_band"] == "High"
    assert actions[9]["action"] == "none"

    after = {r["customer_id"]: r for r in st.apply_alert_actions(
        t.alerts, st.alert_actions(t.predictions, t.alerts, t.customers, new)).collect()}
    # re-raise keeps alert_id and actioned_at, re-opens the alert
    assert after[3]["alert_id"] == 50 and after[3]["actioned_at"] == T1
    assert after[3]["alert_sent"] == 0 and after[3]["created_at"] == AS_OF
    assert 4 not in after                       # unactioned alert cleared
    assert after[5]["alert_sent"] == 1          # actioned alert kept
    assert after[10]["risk_band"] == "High"     # stale alert untouched
    fresh = sorted((after[c]["alert_id"], c) for c in (1, 7, 8))
    assert [a for a, _ in fresh] == [54, 55, 56] and [c for _, c in fresh] == [1, 7, 8]
    assert after[1]["actioned_at"] is None


def test_merge_predictions_keeps_unscored_rows_and_is_idempotent(spark):
    t = tables(spark, churn_predictions=[(1, D("0.50"), T0), (2, None, T0), (3, D("70.00"), T0)])
    new = _scores(spark, [(3, 12.34), (4, 99.0)])
    once = st.merge_predictions(t.predictions, new)
    rows = {r["customer_id"]: r for r in once.collect()}
    assert rows[1]["risk_score"] == D("0.50") and rows[1]["last_updated"] == T0
    assert rows[2]["risk_score"] is None
    assert rows[3]["risk_score"] == D("12.34") and rows[3]["last_updated"] == AS_OF
    assert rows[4]["risk_score"] == D("99.00")
    twice = st.merge_predictions(once, new)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_mark_actioned_and_normalize(spark):
    t = tables(spark,
               churn_alerts=[(1, 1, D("80.00"), "High", "m", 0, T0, None),
                             (2, 2, D("80.00"), "High", "m", 1, T0, T1),
                             (3, 3, D("80.00"), "High", "m", None, T0, None)],
               churn_predictions=[(1, D("0.50"), T0), (2, D("0.01"), T0), (3, D("1.01"), T0),
                                  (4, None, T0)])
    ids = spark.createDataFrame([(1,), (2,), (3,), (99,)], "customer_id long")
    rows = {r["alert_id"]: r for r in st.mark_actioned(t.alerts, ids).collect()}
    assert rows[1]["alert_sent"] == 1 and rows[1]["actioned_at"] == AS_OF
    assert rows[2]["actioned_at"] == T1 and rows[3]["alert_sent"] is None
    norm = {r["customer_id"]: r["risk_score"] for r in st.normalize_scores(t.predictions).collect()}
    assert norm == {1: D("50.00"), 2: D("1.00"), 3: D("1.01"), 4: None}
    again = {r["customer_id"]: r["risk_score"]
             for r in st.normalize_scores(st.normalize_scores(t.predictions)).collect()}
    assert again[2] == D("100.00")  # the rescale is not idempotent below 1.01


def test_sequential_ids_equal_a_global_rank(spark):
    df = spark.range(0, 5000).selectExpr("id * 7 + 3 AS k").repartition(13)
    out = with_sequential_ids(df, "k", 100, "new_id", partitions=6).collect()
    got = sorted((r["k"], r["new_id"]) for r in out)
    assert [i for _, i in got] == list(range(101, 5101))


def test_state_transitions_match_reference_sql(spark, sf01, duck01):
    t = BankTables.from_folder(spark, sf01)
    scores_sql = sc.CHURN_SCORES_SQL.format(
        encoded=sc.FEATURES_ENCODED_SQL.format(features=fe.MODEL_FEATURES_SQL))
    scores = sc.churn_scores(sc.encode_features(fe.model_features(t)))
    assert assert_same(st.merge_predictions(t.predictions, scores), duck01,
                       st.PREDICTIONS_UPSERT_SQL.format(scores=scores_sql)) == 1000
    actions = st.alert_actions(t.predictions, t.alerts, t.customers, scores)
    actions_sql = st.ALERT_ACTIONS_SQL.format(scores=scores_sql)
    assert assert_same(actions, duck01, actions_sql) == 1000
    assert assert_same(st.apply_alert_actions(t.alerts, actions), duck01,
                       st.ALERTS_AFTER_SCORING_SQL.format(actions=actions_sql)) > 0
    assert assert_same(st.normalize_scores(t.predictions), duck01,
                       st.SCORES_NORMALIZED_SQL) > 0


def test_normalize_rescales_small_negative_scores(spark):
    # Made-up malformed scores: -0.50 still fits decimal(5,2) after rescaling.
    t = tables(spark, churn_predictions=[(1, D("-9.99"), T0), (2, D("-0.50"), T0)])
    rows = {r["customer_id"]: r["risk_score"] for r in st.normalize_scores(t.predictions).collect()}
    assert rows == {1: D("-999.00"), 2: D("-50.00")}
