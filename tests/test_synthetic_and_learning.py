from pyspark.sql import functions as F

from churnwise.operators import features as fe
from churnwise.operators import scoring as sc
from churnwise.plans import learning
from churnwise.plans.synthetic import generate
from churnwise.sources.tables import BankTables


def test_generated_tables_keep_their_invariants(spark, sf01):
    customers = BankTables.from_folder(spark, sf01).customers
    g = generate(customers)
    n = customers.count()
    assert g["accounts"].count() == n and g["credit_cards"].count() == n
    holders = g["account_holders"]
    primary = holders.where("role = 'primary'")
    assert primary.count() == primary.select("account_id").distinct().count() == n
    second = holders.where("role <> 'primary'")
    assert 0.1 < second.count() / n < 0.25
    assert second.select("account_id").distinct().count() == second.count()
    assert second.join(customers, "customer_id", "left_anti").count() == 0
    assert second.join(primary, ["account_id", "customer_id"]).count() == 0
    cards = g["credit_cards"]
    assert cards.where("outstanding_balance > credit_limit * 0.85").count() == 0
    active = cards.where("status = 'active'").count() / n
    assert 0.85 < active < 0.97
    txns = g["account_txns"]
    per_account = txns.groupBy("account_id").count()
    assert per_account.agg(F.min("count"), F.max("count")).first() == (10, 15)
    assert txns.where("(txn_type = 'transfer') <> (reference_account IS NOT NULL)").count() == 0
    assert txns.select("txn_id").distinct().count() == txns.count()
    tickets = g["support_tickets"]
    assert tickets.where("(status = 'closed') <> (resolved_at IS NOT NULL)").count() == 0
    lag = tickets.where("resolved_at IS NOT NULL").select(
        F.datediff("resolved_at", "created_at").alias("d"))
    assert lag.agg(F.min("d"), F.max("d")).first() == (1, 3)
    hours = g["login_activity"].select(F.hour("login_time").alias("h"))
    assert hours.agg(F.min("h"), F.max("h")).first()[0] >= 7
    assert hours.agg(F.max("h")).first()[0] <= 22
    again = generate(customers)["account_txns"]
    assert again.exceptAll(txns).count() == 0


def test_generated_tables_feed_the_scoring_job(spark, sf01):
    customers = BankTables.from_folder(spark, sf01).customers
    frames = generate(customers)
    frames["bank_customers"] = customers
    t = BankTables.from_frames(spark, frames)
    scores = sc.churn_scores(sc.encode_features(fe.model_features(t)))
    assert scores.count() == customers.count()


def test_model_training_scoring_and_held_out_evaluation(spark, sf01):
    t = BankTables.from_folder(spark, sf01)
    rows = learning.labelled_rows(t)
    held = rows.where("held_out").count()
    assert 0 < held < rows.count()
    # Few trees keep the unit test quick; the job itself uses 250.
    model = learning.train_model(rows, dict(maxIter=5, maxDepth=3, stepSize=0.1, seed=1))
    ev = learning.evaluate(model, rows).first()
    assert ev["n"] == held and ev["tp"] + ev["fp"] + ev["tn"] + ev["fn"] == held
    scored = learning.score_with_model(model, sc.encode_features(fe.model_features(t)))
    assert scored.count() == t.customers.count()
    assert scored.where("risk_score < 0 OR risk_score > 100").count() == 0
    assert scored.where("(churn_prob >= 0.6) <> (predicted_churn = 1)").count() <= \
        scored.where("abs(churn_prob - 0.6) < 0.0001").count()


def test_customer_population_meets_quotas_exactly(spark):
    from churnwise.plans.synthetic import generate_customers
    first = generate_customers(spark, 10000)
    counts = {c: dict(map(tuple, first.groupBy(c).count().collect()))
              for c in ("gender", "country", "prd_number")}
    assert counts["gender"] == {"male": 5500, "female": 4500}
    assert counts["country"] == {"France": 5000, "Germany": 2500, "Spain": 2500}
    assert counts["prd_number"] == {1: 5000, 2: 4500, 3: 400, 4: 100}
    r = first.selectExpr("min(age)", "max(age)", "min(tenure)", "max(tenure)",
                         "min(credit_score)", "max(credit_score)",
                         "sum(CASE WHEN year(created_at) = 2024 - tenure THEN 0 ELSE 1 END)",
                         "min(salary) >= 11.58 AND max(salary) <= 199992.48").first()
    assert tuple(r)[:6] == (18, 92, 0, 10, 350, 850) and r[6] == 0 and r[7]
    second = generate_customers(spark, 999, first_id=10001)
    both = first.unionByName(second)
    assert both.select("customer_id").distinct().count() == 10999
    assert dict(map(tuple, second.groupBy("country").count().collect())) == \
        {"France": 499, "Germany": 250, "Spain": 250}


def test_compare_scorers_lines_up_both_scores(spark, sf01):
    t = BankTables.from_folder(spark, sf01)
    enc = sc.encode_features(fe.model_features(t))
    rules = sc.churn_scores(enc)
    rows = learning.labelled_rows(t)
    model = learning.train_model(rows, dict(maxIter=3, maxDepth=2, seed=3))
    both = learning.compare_scorers(rules, learning.score_with_model(model, enc))
    assert both.count() == rules.count()
    assert both.where("bands_agree <> (rule_band = model_band)").count() == 0
    joined = both.join(rules, "customer_id").where("rule_score <> risk_score")
    assert joined.count() == 0


def test_trees_grow_over_few_partitions(spark, monkeypatch):
    assert [learning.training_partitions(n, 12) for n in (0, 6_000, 60_000, 10**6, 10**7)] == \
        [1, 1, 3, 12, 50]
    seen = []

    class Recorder:
        def __init__(self, stages):
            pass

        def fit(self, rows):
            seen.append((rows.rdd.getNumPartitions(), rows.count()))

    monkeypatch.setattr(learning, "Pipeline", Recorder)
    learning.train_model(spark.range(0, 300, 1, 40).selectExpr(
        "id AS customer_id", "CAST(id % 2 AS double) AS label", "id % 3 = 0 AS held_out"))
    assert seen == [(1, 200)]
