"""Retrained models: calibrated, compared with the one in use, and used by the next run."""

from decimal import Decimal as D

import numpy as np
import pytest
from builders import customer, tables
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from churnwise.operators.scoring import churn_scores, encode_features
from churnwise.operators.features import model_features
from churnwise.plans import model_register as register
from churnwise.plans.scoring_runs import new_store, nightly_run
from churnwise.sources.schemas import TABLE_NAMES


@pytest.fixture(scope="module")
def bank(spark):
    """A made-up bank where one country's customers leave far more often than others."""
    rng = np.random.default_rng(4)
    people, behavior = [], []
    for i in range(1, 2401):
        country = ("Norland", " norland", "Southland", "India", None)[i % 5]
        people.append(customer(i, country=country, age=int(rng.integers(20, 70)),
                               credit=int(rng.integers(400, 800))))
        gone = int(rng.random() < (0.8 if country and "norland" in country.lower() else 0.15))
        behavior.append((i, 5, D("1.00"), None, 0, 5, None if i % 9 == 0 else gone))
    return tables(spark, bank_customers=people, behavior_summary=behavior)


@pytest.fixture()
def store(spark, bank):
    store = new_store(spark, "/nowhere", "retrain-test")
    store.commit({n: bank.table(n) for n in TABLE_NAMES})
    return store


def test_a_better_model_is_used_and_a_worse_one_refused(spark, store):
    learner = LogisticRegression(maxIter=1, regParam=50.0)     # hardly learns anything
    rules = {r["customer_id"]: r["risk_score"] for r in nightly_run(store).predictions.collect()}
    first = register.retrain(store).first()
    assert first["accepted"] and first["ranking"] > 0.7 > first["ranking_in_use"]
    bands = store.read_any(register.BANDS).collect()
    assert sum(b["customers"] for b in bands) > 300
    assert all(abs(b["predicted_share"] - b["real_share"]) < 0.03 + 1.5 / b["customers"] ** 0.5
               for b in bands), bands

    shuffled = register.labelled(store.tables()).withColumn(   # made-up labels: nothing to learn
        "label", F.when(register.part_of(F.col("customer_id"), 5) == 0, F.col("label"))
        .otherwise((F.pmod(F.xxhash64("customer_id"), F.lit(2)) == 0).cast("double")))
    second = register.retrain(store, learner=learner, rows=shuffled).orderBy("number").collect()
    assert [r["accepted"] for r in second] == [True, False]
    assert register.model_in_use(store) == first["path"]
    run = nightly_run(store, scorer=register.scorer_in_use(store))
    scores = {r["customer_id"]: r["risk_score"] for r in run.predictions.collect()}
    assert len(scores) == 2400 and scores != rules
    # Customers of the country that leaves (ids 5k and 5k + 1) score higher.
    leaving, others = ([float(s) for i, s in scores.items() if (i % 5 in (0, 1)) == x] for x in (True, False))
    assert np.mean(leaving) > np.mean(others) + 40


def test_expected_loss_rests_on_calibrated_probabilities(spark, sf01):
    from churnwise.sources.tables import BankTables
    t = BankTables.from_folder(spark, sf01)
    rows = register.deposits_at_risk(t).join(
        register.labelled(t).select("customer_id", "label"), "customer_id", "left").collect()
    assert len(rows) == t.customers.count()
    assert all(0 <= r["churn_probability"] <= 1 for r in rows)
    assert all(r["expected_loss"] == pytest.approx(r["churn_probability"] * max(0, float(r["balance"])))
               for r in rows)
    known = sorted((r["churn_probability"], r["customer_id"], r["label"])
                   for r in rows if r["label"] is not None)
    for group in np.array_split(np.array(known), 10):
        assert abs(group[:, 0].mean() - group[:, 2].mean()) <= 0.03 + 1.5 / len(group) ** 0.5


def test_without_labels_the_rules_are_taken(spark):
    t = tables(spark, bank_customers=[customer(1), customer(2, credit=400)])
    found = {r[0]: r[1] for r in register.deposits_at_risk(t).collect()}
    rules = churn_scores(encode_features(model_features(t))).collect()
    assert found == {r["customer_id"]: r["churn_prob"] for r in rules}
    store = new_store(spark, "/nowhere", "no-labels")
    store.commit({n: t.table(n) for n in TABLE_NAMES})
    assert register.retrain(store).count() == 0
    assert register.scorer_in_use(store) is churn_scores
