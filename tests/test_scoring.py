from decimal import Decimal as D

from builders import customer, tables
from oracle import assert_same

from churnwise.operators import features as fe
from churnwise.operators import scoring as sc
from churnwise.sources.tables import BankTables


def test_worked_example_and_encoding(spark):
    t = tables(
        spark,
        bank_customers=[
            customer(1, age=25, country="France", credit=720, tenure=2, prd=2, gender="Male"),
            customer(2, country="france", gender="MALE"),
            customer(3, country=None, gender="other", age=None, credit=None, salary=None),
            customer(4, country="Spain", gender=" female"),
        ],
        accounts=[(10, 1, "savings", D("20000.00"), "active", None)],
        account_holders=[(10, 1, "primary")],
    )
    enc = {r["customer_id"]: r for r in sc.encode_features(fe.model_features(t)).collect()}
    assert (enc[1]["country_code"], enc[1]["gender_code"]) == (0, 0)
    assert (enc[2]["country_code"], enc[2]["gender_code"]) == (-1, -1)
    assert (enc[3]["country_code"], enc[3]["gender_code"], enc[3]["age"]) == (-1, -1, 0)
    assert enc[3]["credit_score"] == 0 and enc[3]["estimated_salary"] == 0.0
    assert (enc[4]["country_code"], enc[4]["gender_code"]) == (2, -1)
    scores = {r["customer_id"]: r for r in
              sc.churn_scores(sc.encode_features(fe.model_features(t))).collect()}
    # credit 720, age 25, tenure 2, products 2, balance 20000, inactive -> 21.5
    assert scores[1]["risk_score"] == 21.5
    assert scores[1]["churn_prob"] == 0.215 and scores[1]["predicted_churn"] == 0


def test_run_summary_on_empty_run_is_one_zero_row(spark):
    t = tables(spark)
    rows = sc.run_summary(sc.churn_scores(sc.encode_features(fe.model_features(t)))).collect()
    assert [tuple(r) for r in rows] == [(0, 0, 0, 0)]


def test_scoring_matches_reference_sql_and_stays_in_the_jvm(spark, sf01, duck01):
    t = BankTables.from_folder(spark, sf01)
    enc_sql = sc.FEATURES_ENCODED_SQL.format(features=fe.MODEL_FEATURES_SQL)
    scores_sql = sc.CHURN_SCORES_SQL.format(encoded=enc_sql)
    scores = sc.churn_scores(sc.encode_features(fe.model_features(t)))
    assert assert_same(sc.encode_features(fe.model_features(t)), duck01, enc_sql) == 1000
    assert assert_same(scores, duck01, scores_sql) == 1000
    assert assert_same(sc.run_summary(scores), duck01,
                       sc.RUN_SUMMARY_SQL.format(scores=scores_sql)) == 1
    assert assert_same(sc.heuristic_eval(scores, t.behavior), duck01,
                       sc.HEURISTIC_EVAL_SQL.format(scores=scores_sql)) == 1
    plan = scores._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_heuristic_eval_laws(spark, sf01):
    t = BankTables.from_folder(spark, sf01)
    r = sc.heuristic_eval(sc.churn_scores(sc.encode_features(fe.model_features(t))),
                          t.behavior).first()
    assert r["tp"] + r["fp"] + r["tn"] + r["fn"] == r["n"]
