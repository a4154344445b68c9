"""Nightly runs driven by a trained model."""

import datetime as dt

from pyspark.sql import functions as F

from churnwise.plans import learning
from churnwise.sources.tables import BankTables


def test_nightly_run_publishes_model_scores(spark, data_root, monkeypatch):
    folder = f"{data_root}/sf0.001"
    monkeypatch.setattr(learning, "_trained", {})
    monkeypatch.setitem(learning.GBT_SETTINGS, "maxIter", 3)
    stored = learning.nightly_model_scoring(spark, folder)
    model = learning.churn_scores_model(spark, folder).select(
        "customer_id", F.col("risk_score").cast("decimal(5,2)").alias("model"))
    assert len(learning._trained) == 1
    scored = stored.join(model, "customer_id")
    assert scored.count() == BankTables.from_folder(spark, folder).customers.count()
    new = dt.datetime(2024, 1, 31)
    assert scored.where((F.col("risk_score") != F.col("model")) | (F.col("last_updated") != new)
                        | F.col("risk_score").isNull()).count() == 0


def test_without_a_model_the_rules_score():
    assert learning.model_scorer(None) is learning.churn_scores
