"""Train, apply and evaluate a churn classifier with Spark ML.

The classifier is a gradient-boosted tree ensemble over the ten encoded model
features (250 trees, depth 5, learning rate 0.05, 80 % of features per
tree), trained on customers whose behaviour row carries a churn label.
Customers are split 80/20 into training and held-out rows by a hash of their
id, so the split is stable across runs and cluster sizes.  Positive rows are
up-weighted by the class ratio.  Scoring keeps the rule-based scorer's output
format: probability rounded to 4 decimals, 0-100 risk score rounded half
to even, churn predicted at probability >= 0.60.

Training is distributed by Spark ML (each boosting round is a set of
aggregations over the partitioned rows); scoring is a map-only transform.
"""

from __future__ import annotations

import math
import uuid
from functools import partial

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.functions.columns import risk_band, round_half_even
from churnwise.operators.features import model_features
from churnwise.operators.scoring import CHURN_THRESHOLD, churn_scores, encode_features
from churnwise.plans.scoring_runs import Scorer, new_store, nightly_run
from churnwise.session import configure, shared_folder
from churnwise.sources.tables import BankTables

FEATURES = ("credit_score", "country_code", "gender_code", "age", "tenure", "balance",
            "products_number", "credit_card", "active_member", "estimated_salary")
GBT_SETTINGS = dict(maxIter=250, maxDepth=5, stepSize=0.05, featureSubsetStrategy="0.8",
                    seed=42)
HOLDOUT_BUCKETS = 5  # one hash bucket in five is held out
# Rows of one partition while trees grow: at least, and at most once every core has one.
LEAST_ROWS, MOST_ROWS = 20_000, 200_000


def labelled_rows(tables: BankTables) -> DataFrame:
    """Encoded features + label (1 churned, else 0) + split flag, labelled customers only."""
    encoded = encode_features(model_features(tables))
    labels = (tables.behavior.where(F.col("churn_label").isNotNull())
              .select("customer_id",
                      F.when(F.col("churn_label") == 1, 1.0).otherwise(0.0).alias("label")))
    bucket = F.pmod(F.xxhash64("customer_id"), F.lit(HOLDOUT_BUCKETS))
    return (encoded.join(labels, "customer_id")
            .withColumn("held_out", bucket == 0))


def training_partitions(rows: int, cores: int) -> int:
    """How many partitions to grow trees over.

    A tree takes about ten short stages, and every partition answers the driver in each of
    them.  So small banks get few partitions, and large ones no more than their rows need.
    """
    return max(1, min(math.ceil(rows / LEAST_ROWS), max(cores, math.ceil(rows / MOST_ROWS))))


def train_model(rows: DataFrame, settings: dict | None = None) -> PipelineModel:
    """Fit assembler + GBT on the training rows (class-weighted)."""
    train = rows.where(~F.col("held_out"))
    counts = train.agg(F.sum("label").alias("pos"), F.count(F.lit(1)).alias("n")).first()
    pos, n = float(counts["pos"] or 0.0), float(counts["n"] or 0.0)
    ratio = (n - pos) / pos if pos > 0 else 1.0
    # Persisted once: the fit makes several passes (label metadata, instance
    # extraction), which would otherwise each re-run the feature joins.
    weighted = train.withColumn("weight", F.when(F.col("label") == 1.0, F.lit(ratio))
                                .otherwise(F.lit(1.0)))
    parts = training_partitions(int(n), rows.sparkSession.sparkContext.defaultParallelism)
    weighted = weighted.repartition(parts, "customer_id").persist(StorageLevel.MEMORY_AND_DISK)
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features",
                                handleInvalid="keep")
    gbt = GBTClassifier(featuresCol="features", labelCol="label", weightCol="weight",
                        **(settings or GBT_SETTINGS))
    try:
        return Pipeline(stages=[assembler, gbt]).fit(weighted)
    finally:
        weighted.unpersist()


def score_with_model(model: PipelineModel, encoded: DataFrame) -> DataFrame:
    """customer_id, churn_prob, risk_score, predicted_churn from model probabilities."""
    p = vector_to_array(F.col("probability"))[1]
    scored = model.transform(encoded).select("customer_id", p.alias("_p"))
    return scored.select(
        "customer_id",
        round_half_even(F.col("_p"), 4).alias("churn_prob"),
        round_half_even(F.col("_p") * F.lit(100.0), 2).alias("risk_score"),
        F.when(F.col("_p") >= F.lit(CHURN_THRESHOLD), 1).otherwise(0).alias("predicted_churn"))


def evaluate(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Confusion counts, accuracy, precision, recall on the held-out rows."""
    held = rows.where(F.col("held_out"))
    scored = score_with_model(model, held).join(held.select("customer_id", "label"),
                                                "customer_id")
    pos, pred = F.col("label") == 1.0, F.col("predicted_churn") == 1
    c = scored.agg(F.count(F.lit(1)).alias("n"),
                   F.count(F.when(pos & pred, 1)).alias("tp"),
                   F.count(F.when(~pos & pred, 1)).alias("fp"),
                   F.count(F.when(~pos & ~pred, 1)).alias("tn"),
                   F.count(F.when(pos & ~pred, 1)).alias("fn"))

    def ratio(a, b):
        return F.when(b > 0, a.cast(T.DoubleType()) / b.cast(T.DoubleType()))

    return c.select("n", "tp", "fp", "tn", "fn",
                    ratio(F.col("tp") + F.col("tn"), F.col("n")).alias("accuracy"),
                    ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
                    ratio(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"))


_trained: dict[tuple, str] = {}


def trained_model(spark: SparkSession, folder: str) -> tuple[PipelineModel, DataFrame, str]:
    """Train once per process and content of the labelled rows; the model is saved in
    the shared folder."""
    tables = BankTables.from_folder(configure(spark), folder)
    rows = labelled_rows(tables)
    content = tuple(rows.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*rows.columns).cast(
        "decimal(38,0)"))).first())
    path = _trained.get(content)
    if path is None:
        model = train_model(rows)
        path = f"{shared_folder(spark)}/churnwise-models/gbt-{uuid.uuid4().hex}"
        model.write().save(path)
        _trained[content] = path
    return PipelineModel.load(path), rows, path


def model_scorer(path: str | None) -> Scorer:
    """The scorer of the model saved at ``path``; the rules when there is no model."""
    if path is None:
        return churn_scores
    return partial(score_with_model, PipelineModel.load(path))


def nightly_model_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Nightly run with a trained model, or with the rules when the training labels do
    not hold both churned and remaining customers."""
    rows = labelled_rows(BankTables.from_folder(configure(spark), folder))
    seen = rows.where(~F.col("held_out")).agg(F.min("label"), F.max("label")).first()
    path = trained_model(spark, folder)[2] if seen[0] != seen[1] else None
    store = new_store(spark, folder, "nightly-model")
    return nightly_run(store, scorer=model_scorer(path)).predictions


def churn_model_train(spark: SparkSession, folder: str) -> DataFrame:
    """One row describing the trained model: where it is, its settings and row counts."""
    model, rows, path = trained_model(spark, folder)
    gbt = model.stages[-1]
    split = rows.agg(F.count(F.when(~F.col("held_out"), 1)).alias("train_rows"),
                     F.count(F.when(F.col("held_out"), 1)).alias("held_out_rows"))
    importances = gbt.featureImportances.toArray().tolist()
    return split.select(
        F.lit(path).alias("model_path"),
        F.lit(gbt.getNumTrees).cast("int").alias("trees"),
        F.lit(gbt.getOrDefault("maxDepth")).cast("int").alias("max_depth"),
        F.lit(gbt.getOrDefault("stepSize")).cast("double").alias("step_size"),
        "train_rows", "held_out_rows",
        F.create_map(*[x for name, imp in zip(FEATURES, importances)
                       for x in (F.lit(name), F.lit(float(imp)))]).alias("feature_importance"))


def churn_scores_model(spark: SparkSession, folder: str) -> DataFrame:
    model, _, _ = trained_model(spark, folder)
    encoded = encode_features(model_features(BankTables.from_folder(spark, folder)))
    return score_with_model(model, encoded)


def churn_model_eval(spark: SparkSession, folder: str) -> DataFrame:
    model, rows, _ = trained_model(spark, folder)
    return evaluate(model, rows)


def compare_scorers(rules: DataFrame, model: DataFrame) -> DataFrame:
    """Per customer: rule-based and model scores and bands, and whether the bands agree."""
    r = rules.select("customer_id", F.col("risk_score").alias("rule_score"),
                     F.col("predicted_churn").alias("rule_churn"))
    m = model.select("customer_id", F.col("risk_score").alias("model_score"),
                     F.col("predicted_churn").alias("model_churn"))
    joined = r.join(m, "customer_id")
    return joined.select(
        "customer_id", "rule_score", "model_score",
        risk_band("rule_score").alias("rule_band"), risk_band("model_score").alias("model_band"),
        "rule_churn", "model_churn",
        (risk_band("rule_score") == risk_band("model_score")).alias("bands_agree"))


def model_vs_rules(spark: SparkSession, folder: str) -> DataFrame:
    model, _, _ = trained_model(spark, folder)
    encoded = encode_features(model_features(BankTables.from_folder(spark, folder)))
    return compare_scorers(churn_scores(encoded), score_with_model(model, encoded))
