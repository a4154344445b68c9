"""Why customers are at risk, how long risk lasts, and whether retention calls help."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.columns import MEDIUM_RISK, folded, risk_band, round_half_even
from churnwise.operators.scoring import churn_probability, risk_rules
from churnwise.operators.state import SCORE
from churnwise.sources.tables import BankTables


def churn_reasons(encoded: DataFrame) -> DataFrame:
    """One row per customer and rule that holds for them, with the score without that rule."""
    def score(without: str | None = None):
        return round_half_even(churn_probability(encoded, without) * F.lit(100.0), 2).cast(SCORE)

    reasons = F.array_compact(F.array(*(F.when(condition, F.struct(
        F.lit(name).alias("reason"), F.lit(round(100 * weight)).alias("points"),
        score(name).alias("score_without"))) for name, (condition, weight) in risk_rules().items())))
    rows = encoded.select("customer_id", score().alias("risk_score"), F.explode(reasons).alias("r"))
    return rows.select("customer_id", "r.reason", "r.points", "risk_score", "r.score_without",
                       (risk_band("risk_score") != risk_band(F.col("r.score_without"))).alias("lowers_band"))


def alert_episodes(history: DataFrame) -> DataFrame:
    """Every period with an open alert, rebuilt from all scores ever stored.

    Only scores that change something count; an alert lasts from the first of them at 40 or
    more to the next below 40.
    """
    own = Window.partitionBy("customer_id").orderBy("scored_at")
    score, before = F.col("risk_score"), F.col("before")
    acts = (history.dropDuplicates(["customer_id", "scored_at"])
            .select("customer_id", "scored_at", "risk_score", F.row_number().over(own).alias("n"),
                    F.lag("risk_score").over(own).alias("before"))
            .where(F.when(F.col("n") == 1, score >= MEDIUM_RISK).otherwise(score != before))
            .withColumn("up", score >= MEDIUM_RISK))
    begins = F.col("up") & ~F.coalesce(F.lag("up").over(own), F.lit(False))
    numbered = acts.withColumn("begins", begins).withColumn(
        "episode", F.count(F.when(F.col("begins"), 1)).over(own.rowsBetween(Window.unboundedPreceding, 0)))
    at, up = F.col("scored_at"), F.col("up")
    return numbered.where("episode > 0").groupBy("customer_id", "episode").agg(
        F.min(F.when(up, at)).alias("raised_at"), F.min(F.when(~up, at)).alias("cleared_at"),
        (F.count(F.when(up, 1)) - 1).alias("updates"), F.max(F.when(up, score)).alias("peak_score"),
        F.max_by(F.when(up, score), F.when(up, at)).alias("last_score"))


def retention_effect(tables: BankTables, reach: int = 5) -> DataFrame:
    """Customers whose alert was actioned beside similar ones whose alert is still open.

    Similar: same country and a risk score at most ``reach`` apart.  Alerts are first counted
    per country and score, of which there are few, so no pairs of customers are formed.
    """
    labels = tables.behavior.where("churn_label IS NOT NULL").select(
        "customer_id", F.when(F.col("churn_label") == 1, 1).otherwise(0).alias("churned"))
    country = tables.customers.select("customer_id", folded("country").alias("country"))
    alerts = (tables.alerts.where("alert_sent IN (0, 1)").join(labels, "customer_id")
              .join(country, "customer_id", "left")
              .select("alert_id", "customer_id", "churned", "alert_sent", "risk_band",
                      F.coalesce("country", F.lit("")).alias("country"),
                      (F.col("risk_score") * 100).cast("int").alias("cents")))
    is_open = F.col("alert_sent") == 0
    counts = alerts.where("cents IS NOT NULL").groupBy("country", "cents").agg(
        F.count(F.when(is_open, 1)).alias("open"), F.sum(F.when(is_open, F.col("churned"))).alias("gone"))
    near = Window.partitionBy("country").orderBy("cents").rangeBetween(-100 * reach, 100 * reach)
    counts = counts.select("country", "cents", F.sum("open").over(near).alias("controls"),
                           F.sum("gone").over(near).alias("gone"))
    share = F.when(F.col("controls") > 0, F.col("gone") / F.col("controls"))
    return alerts.where("alert_sent = 1").join(counts, ["country", "cents"], "left").select(
        "alert_id", "customer_id", "churned", F.coalesce("controls", F.lit(0)).alias("controls"),
        share.alias("control_churn_share"), (share - F.col("churned")).alias("effect"), "risk_band")


def effect_per_band(effects: DataFrame) -> DataFrame:
    """Mean effect of the calls per risk band; above 0 speaks for them."""
    return effects.groupBy("risk_band").agg(F.count("effect").alias("compared"),
                                            F.avg("effect").alias("mean_effect"))
