"""Feature encoding and the rule-based churn scorer, as column expressions.

The scorer adds fixed risk weights in a fixed order in double arithmetic, adds
a small deterministic jitter and clips to [0, 0.99].  Written with ``when``
and ``pmod`` it runs inside whole-stage code generation, so scoring a billion
customers is a single map-only stage after the feature build.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.functions.columns import HIGH_RISK, MEDIUM_RISK, round_half_even

# Country and gender codes the model was trained with (exact, case-sensitive match).
COUNTRY_CODES = {"France": 0, "Germany": 1, "Spain": 2}
GENDER_CODES = {"Male": 0, "male": 0, "Female": 1, "female": 1}

CHURN_THRESHOLD = 0.60
MAX_PROBABILITY = 0.99


def _code(col: str, codes: dict[str, int]) -> Column:
    expr = None
    for value, code in codes.items():
        cond = F.col(col) == F.lit(value)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr.otherwise(F.lit(-1))


def encode_features(features: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Model-ready numeric features: codes, nulls to zero, flags to integers.

    Columns named in ``keep`` stay beside them as they are.
    """
    zero_int = F.lit(0)
    return features.select(
        "customer_id",
        F.coalesce(F.col("credit_score"), zero_int).cast(T.IntegerType()).alias("credit_score"),
        _code("country", COUNTRY_CODES).alias("country_code"),
        _code("gender", GENDER_CODES).alias("gender_code"),
        F.coalesce(F.col("age"), zero_int).cast(T.IntegerType()).alias("age"),
        F.coalesce(F.col("tenure"), zero_int).cast(T.IntegerType()).alias("tenure"),
        F.coalesce(F.col("balance").cast(T.DoubleType()), F.lit(0.0)).alias("balance"),
        F.coalesce(F.col("products_number"), zero_int).cast(T.IntegerType()).alias("products_number"),
        F.coalesce(F.col("credit_card"), zero_int).cast(T.IntegerType()).alias("credit_card"),
        F.coalesce(F.col("active_member"), zero_int).cast(T.IntegerType()).alias("active_member"),
        F.coalesce(F.col("estimated_salary").cast(T.DoubleType()), F.lit(0.0)).alias("estimated_salary"),
        *keep,
    )


def risk_rules() -> dict[str, tuple[Column, float]]:
    """What adds to a customer's churn probability: feature -> (condition, weight)."""
    return {
        "credit_score": (F.col("credit_score") < 500, 0.25),
        "age": (F.col("age") > 45, 0.15),
        "balance": (F.col("balance") == 0.0, 0.15),
        "products_number": (F.col("products_number") > 3, 0.2),
        "active_member": (F.col("active_member") == 0, 0.15),
        "tenure": (F.col("tenure") < 2, 0.1),
    }


def churn_probability(encoded: DataFrame, without: str | None = None) -> Column:
    """Unrounded heuristic churn probability over encoded feature columns.

    The rule named by ``without`` adds nothing.
    """
    p = F.lit(0.0)
    for name, (condition, weight) in risk_rules().items():
        weight = 0.0 if name == without else weight
        p = p + F.when(condition, F.lit(weight)).otherwise(F.lit(0.0))
    jitter = F.pmod(F.col("credit_score").cast(T.LongType()) * 7
                    + F.col("age").cast(T.LongType()) * 13, F.lit(100)).cast(T.DoubleType())
    p = p + jitter / F.lit(1000.0)
    return F.greatest(F.lit(0.0), F.least(F.lit(MAX_PROBABILITY), p))


def churn_scores(encoded: DataFrame) -> DataFrame:
    """customer_id, churn_prob, risk_score (0-100), predicted_churn."""
    scored = encoded.select("customer_id", churn_probability(encoded).alias("_p"))
    return scored.select(
        "customer_id",
        round_half_even(F.col("_p"), 4).alias("churn_prob"),
        round_half_even(F.col("_p") * F.lit(100.0), 2).alias("risk_score"),
        F.when(F.col("_p") >= F.lit(CHURN_THRESHOLD), 1).otherwise(0).alias("predicted_churn"),
    )


def run_summary(scores: DataFrame) -> DataFrame:
    """One row of run counts; a global aggregate yields one row even on no input."""
    s = F.col("risk_score")
    return scores.agg(
        F.count(F.lit(1)).alias("scored"),
        F.count(F.when(s >= HIGH_RISK, 1)).alias("high_risk"),
        F.count(F.when((s >= MEDIUM_RISK) & (s < HIGH_RISK), 1)).alias("medium_risk"),
        F.count(F.when(s < MEDIUM_RISK, 1)).alias("low_risk"),
    )


def heuristic_eval(scores: DataFrame, behavior: DataFrame) -> DataFrame:
    """Confusion counts and ratios of predicted_churn against churn_label."""
    labelled = (scores.join(behavior.where(F.col("churn_label").isNotNull())
                            .select("customer_id", "churn_label"), "customer_id"))
    pos = F.col("churn_label") == 1
    pred = F.col("predicted_churn") == 1
    counts = labelled.agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(pos & pred, 1)).alias("tp"),
        F.count(F.when(~pos & pred, 1)).alias("fp"),
        F.count(F.when(~pos & ~pred, 1)).alias("tn"),
        F.count(F.when(pos & ~pred, 1)).alias("fn"),
    )

    def ratio(num: Column, den: Column) -> Column:
        return F.when(den > 0, num.cast(T.DoubleType()) / den.cast(T.DoubleType()))

    return counts.select(
        "n", "tp", "fp", "tn", "fn",
        ratio(F.col("tp") + F.col("tn"), F.col("n")).alias("accuracy"),
        ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        ratio(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"),
    )


# Reference SQL (DuckDB) restating encoding and scoring; {features}, {encoded}
# and {scores} take the SQL of the relation each step reads.
FEATURES_ENCODED_SQL = """
SELECT customer_id,
       CAST(COALESCE(credit_score, 0) AS INTEGER) AS credit_score,
       CASE country WHEN 'France' THEN 0 WHEN 'Germany' THEN 1 WHEN 'Spain' THEN 2 ELSE -1 END AS country_code,
       CASE gender WHEN 'Male' THEN 0 WHEN 'male' THEN 0 WHEN 'Female' THEN 1 WHEN 'female' THEN 1 ELSE -1 END AS gender_code,
       CAST(COALESCE(age, 0) AS INTEGER) AS age,
       CAST(COALESCE(tenure, 0) AS INTEGER) AS tenure,
       COALESCE(CAST(balance AS DOUBLE), 0.0) AS balance,
       CAST(COALESCE(products_number, 0) AS INTEGER) AS products_number,
       CAST(COALESCE(credit_card, 0) AS INTEGER) AS credit_card,
       CAST(COALESCE(active_member, 0) AS INTEGER) AS active_member,
       COALESCE(CAST(estimated_salary AS DOUBLE), 0.0) AS estimated_salary
FROM ({features})
"""

CHURN_SCORES_SQL = """
WITH p0 AS (
  SELECT customer_id,
         0.0e0
         + CASE WHEN credit_score < 500 THEN 0.25e0 ELSE 0.0e0 END
         + CASE WHEN age > 45 THEN 0.15e0 ELSE 0.0e0 END
         + CASE WHEN balance = 0 THEN 0.15e0 ELSE 0.0e0 END
         + CASE WHEN products_number > 3 THEN 0.2e0 ELSE 0.0e0 END
         + CASE WHEN active_member = 0 THEN 0.15e0 ELSE 0.0e0 END
         + CASE WHEN tenure < 2 THEN 0.1e0 ELSE 0.0e0 END
         + CAST(((CAST(credit_score AS BIGINT) * 7 + CAST(age AS BIGINT) * 13) % 100 + 100) % 100 AS DOUBLE) / 1000.0e0
         AS p
  FROM ({encoded})
), p1 AS (
  SELECT customer_id, greatest(0.0e0, least(0.99e0, p)) AS p FROM p0
)
SELECT customer_id,
       round_even(p * 10000.0e0, 0) / 10000.0e0 AS churn_prob,
       round_even(p * 100.0e0 * 100.0e0, 0) / 100.0e0 AS risk_score,
       CASE WHEN p >= 0.6e0 THEN 1 ELSE 0 END AS predicted_churn
FROM p1
"""

RUN_SUMMARY_SQL = """
SELECT CAST(COUNT(*) AS BIGINT) AS scored,
       CAST(COUNT(*) FILTER (WHERE risk_score >= 75) AS BIGINT) AS high_risk,
       CAST(COUNT(*) FILTER (WHERE risk_score >= 40 AND risk_score < 75) AS BIGINT) AS medium_risk,
       CAST(COUNT(*) FILTER (WHERE risk_score < 40) AS BIGINT) AS low_risk
FROM ({scores})
"""

HEURISTIC_EVAL_SQL = """
WITH e AS (
  SELECT s.predicted_churn, b.churn_label FROM ({scores}) s
  JOIN behavior_summary b ON b.customer_id = s.customer_id
  WHERE b.churn_label IS NOT NULL
), c AS (
  SELECT CAST(COUNT(*) AS BIGINT) AS n,
         CAST(COUNT(*) FILTER (WHERE churn_label = 1 AND predicted_churn = 1) AS BIGINT) AS tp,
         CAST(COUNT(*) FILTER (WHERE churn_label <> 1 AND predicted_churn = 1) AS BIGINT) AS fp,
         CAST(COUNT(*) FILTER (WHERE churn_label <> 1 AND predicted_churn <> 1) AS BIGINT) AS tn,
         CAST(COUNT(*) FILTER (WHERE churn_label = 1 AND predicted_churn <> 1) AS BIGINT) AS fn
  FROM e
)
SELECT n, tp, fp, tn, fn,
       CASE WHEN n > 0 THEN CAST(tp + tn AS DOUBLE) / n END AS accuracy,
       CASE WHEN tp + fp > 0 THEN CAST(tp AS DOUBLE) / (tp + fp) END AS "precision",
       CASE WHEN tp + fn > 0 THEN CAST(tp AS DOUBLE) / (tp + fn) END AS recall
FROM c
"""
