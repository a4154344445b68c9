"""Retrain the churn model, keep a register of models, and price what churn would cost.

A model here is one saved Spark ML pipeline: every country as a category, boosted trees
that also see what the rules say, and an isotonic calibration on customers the trees have not seen.  Its probabilities can
be taken at their word: of customers with 0.60, about 60 in 100 leave.

``retrain`` compares a new model with the one in use on held-out customers.  Only a better
one takes its place; the register in the store lists both with their figures.  Nightly
runs score with ``scorer_in_use``.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import partial

from pyspark import StorageLevel
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.functions.columns import AS_OF, as_timestamp, folded, risk_band, round_half_even
from churnwise.operators.features import model_features
from churnwise.operators.scoring import (CHURN_THRESHOLD, churn_probability, churn_scores,
                                         encode_features)
from churnwise.plans.learning import FEATURES
from churnwise.plans.scoring_runs import Scorer, new_store
from churnwise.session import configure, shared_folder
from churnwise.sources.store import SnapshotStore
from churnwise.sources.tables import BankTables

REGISTER, BANDS = "churn_models", "churn_model_bands"
BOOSTING = dict(maxIter=20, maxDepth=3, stepSize=0.1, subsamplingRate=0.8, seed=42)
INPUTS = ("rules", *(f if f != "country_code" else "country_number" for f in FEATURES))
STEPS, STEP_ROWS = 1000, 50     # levels of a calibration: how many at most, and customers in each


def encoded(tables: BankTables) -> DataFrame:
    """Encoded features of every customer, with the country itself beside its code."""
    return encode_features(model_features(tables), keep=("country",))


def labelled(tables: BankTables) -> DataFrame:
    """Encoded features and label (1.0 churned, 0.0 stayed) of customers with a label."""
    labels = tables.behavior.where("churn_label IS NOT NULL").select(
        "customer_id", (F.col("churn_label") == 1).cast("double").alias("label"))
    return encoded(tables).join(labels, "customer_id")


def part_of(customer_id: Column, parts: int) -> Column:
    """A stable part from 0 to ``parts`` - 1 for every customer."""
    return F.pmod(F.xxhash64(F.lit("part"), customer_id), F.lit(parts))


def has_both(rows: DataFrame, least: int = 2) -> bool:
    """Whether enough customers churned and enough stayed to learn from."""
    gone, total = rows.agg(F.coalesce(F.sum("label"), F.lit(0.0)), F.count(F.lit(1))).first()
    return gone >= least and total - gone >= least


def _prepared(rows: DataFrame) -> DataFrame:
    """The rules' probability as one more input, and the country as a category.

    Countries compare without case and outer blanks; null is one of them.
    """
    return rows.withColumns({"country_name": F.coalesce(folded("country"), F.lit("")),
                             "rules": churn_probability(rows)})


def fit(train: DataFrame, calibrate: DataFrame, learner: Estimator | None = None) -> PipelineModel:
    """A pipeline that learns from ``train`` and calibrates its ``churn_probability``.

    Trees must be calibrated on other customers than they learnt from.  ``learner`` is any classifier with probabilities; boosted trees unless given.
    """
    train, calibrate = _prepared(train), _prepared(calibrate)
    country = StringIndexer(inputCol="country_name", outputCol="country_number",
                            handleInvalid="keep").fit(train)
    learner = learner or GBTClassifier(maxBins=max(32, len(country.labels) + 2), **BOOSTING)
    scorer = Pipeline(stages=[country, VectorAssembler(inputCols=list(INPUTS), outputCol="features"),
                              learner]).fit(train)
    # Averaged over steps of probability first, so that the calibration reads few rows.
    p = vector_to_array(F.col("probability"))[1]
    steps = max(1, min(STEPS, calibrate.count() // STEP_ROWS))
    shares = scorer.transform(calibrate).groupBy(F.floor(p * steps)).agg(
        F.avg(p).alias("p"), F.avg("label").alias("label"),
        F.count(F.lit(1)).cast("double").alias("weight"))
    isotonic = IsotonicRegression(featuresCol="probability", featureIndex=1, labelCol="label",
                                  weightCol="weight", predictionCol="churn_probability")
    level = isotonic.fit(shares.withColumn("probability", array_to_vector(F.array(1 - F.col("p"), "p"))))
    return PipelineModel([*scorer.stages, level])


def probabilities(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with ``churn_probability``.

    The trees' own probability breaks ties that calibration leaves, by a thousandth at most.
    """
    order = vector_to_array(F.col("probability"))[1]
    level = F.col("churn_probability") * 0.999 + order * 0.001
    return model.transform(_prepared(rows)).select(*rows.columns, F.least(F.lit(1.0), F.greatest(
        F.lit(0.0), level)).alias("churn_probability"))


def model_scores(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Scores of encoded features, in the form that scoring runs publish."""
    p = F.col("churn_probability")
    return probabilities(model, rows).select(
        "customer_id", round_half_even(p, 4).alias("churn_prob"),
        round_half_even(p * 100.0, 2).alias("risk_score"),
        F.when(p >= CHURN_THRESHOLD, 1).otherwise(0).alias("predicted_churn"))


def model_in_use(store: SnapshotStore) -> str | None:
    """Where the accepted model is saved; none before the first."""
    register = store.read_any(REGISTER)
    last = None if register is None else register.where("accepted").orderBy(F.desc("number")).first()
    return last["path"] if last else None


def scorer_in_use(store: SnapshotStore) -> Scorer:
    """The accepted model as the scorer of a run; the rules before the first."""
    path = model_in_use(store)
    if path is None:
        return churn_scores
    return partial(model_scores, PipelineModel.load(path))


def ranking(rows: DataFrame, score: str) -> float:
    """How often a churned customer scores above one who stayed (0.5: no better than chance)."""
    return BinaryClassificationEvaluator(rawPredictionCol=score, labelCol="label",
                                         numBins=0).evaluate(rows)


def band_shares(rows: DataFrame) -> DataFrame:
    """Predicted and real share of churned customers per risk band."""
    return rows.groupBy(risk_band(F.col("churn_probability") * 100).alias("risk_band")).agg(
        F.count(F.lit(1)).alias("customers"), F.avg("churn_probability").alias("predicted_share"),
        F.avg("label").alias("real_share"))


def retrain(store: SnapshotStore, as_of: dt.datetime = AS_OF, learner: Estimator | None = None,
            rows: DataFrame | None = None) -> DataFrame:
    """Train a model and put it to use if it ranks held-out customers better; the register.

    Customers are split by id: three fifths train, one calibrates, one compares.  Without
    labels of both kinds nothing is trained.
    """
    tables = store.tables()
    rows = (labelled(tables) if rows is None else rows).withColumn(
        "part", part_of(F.col("customer_id"), 5)).persist(StorageLevel.MEMORY_AND_DISK)
    register = store.read_any(REGISTER)
    try:
        test, learn, level = rows.where("part = 0"), rows.where("part > 1"), rows.where("part = 1")
        if has_both(test) and has_both(learn) and has_both(level):
            model = fit(learn, level, learner)
            tested = probabilities(model, test)
            old = scorer_in_use(store)(encoded(tables)).select("customer_id", "risk_score")
            new_rank, old_rank = ranking(tested, "churn_probability"), ranking(
                test.join(old, "customer_id"), "risk_score")
            path = f"{shared_folder(store.spark)}/churnwise-models/retrained-{uuid.uuid4().hex}"
            model.write().save(path)
            number = 1 if register is None else 1 + register.count()
            entry = store.spark.range(1).select(
                F.lit(number).alias("number"), as_timestamp(as_of).alias("trained_at"),
                F.lit(path).alias("path"), F.lit(new_rank).alias("ranking"),
                F.lit(old_rank).alias("ranking_in_use"), F.lit(new_rank > old_rank).alias("accepted"))
            register = entry if register is None else register.unionByName(entry)
            version = store.commit({REGISTER: register, BANDS: band_shares(tested)})
            return store.read_any(REGISTER, version)
    finally:
        rows.unpersist()
    return register if register is not None else store.spark.createDataFrame(
        [], "number int, trained_at timestamp, path string, ranking double, ranking_in_use double, "
            "accepted boolean")


def deposits_at_risk(tables: BankTables, parts: int = 4) -> DataFrame:
    """customer_id, churn_probability, balance and expected_loss of every customer.

    Each part of the customers is scored by a model made from the other parts, so nobody's own
    label counts.  The learner has only a dozen numbers to fit: small banks have enough labels
    for it, and it can be calibrated on the customers it learnt from.  With too few labels even
    so, the rules' probability is taken.
    """
    money = model_features(tables, fan_out=False).select("customer_id", "balance")
    everyone, rows = encoded(tables), labelled(tables).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        own = part_of(F.col("customer_id"), parts)
        held = [rows.where(own == k) for k in range(parts)]
        if all(has_both(h) for h in held):
            found = None
            for k in range(parts):
                others = rows.where(own != k)
                model = fit(others, others, LogisticRegression(regParam=0.01))
                scored = probabilities(model, everyone.where(own == k))
                found = scored if found is None else found.unionByName(scored)
        else:
            found = churn_scores(everyone).withColumnRenamed("churn_prob", "churn_probability")
    finally:
        rows.unpersist()
    loss = F.col("churn_probability") * F.greatest(F.col("balance").cast("double"), F.lit(0.0))
    return found.select("customer_id", "churn_probability").join(money, "customer_id").select(
        "customer_id", "churn_probability", "balance", loss.alias("expected_loss"))


# (spark, folder) entry points.
def churn_model_retrain(spark: SparkSession, folder: str) -> DataFrame:
    return retrain(new_store(spark, folder, "retrain"))


def deposits_at_risk_report(spark: SparkSession, folder: str) -> DataFrame:
    return deposits_at_risk(BankTables.from_folder(configure(spark), folder))
