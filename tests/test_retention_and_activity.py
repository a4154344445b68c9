"""Daily activity, training snapshots, alert episodes, reasons and call effects."""

import datetime as dt
import uuid
from decimal import Decimal as D

from builders import customer, tables
from oracle import assert_same
from pyspark.sql import functions as F

from churnwise import session
from churnwise.operators import activity, retention
from churnwise.operators.behavior import BEHAVIOR_DERIVED_SQL
from churnwise.operators.history import month_starts
from churnwise.operators.scoring import churn_scores, encode_features
from churnwise.operators.features import model_features
from churnwise.plans import history_reports, reads
from churnwise.sources.tables import BankTables

DAILY_SQL = """
WITH links AS (
  SELECT DISTINCT account_id, customer_id FROM account_holders WHERE lower(trim(role)) = 'primary'
), e AS (
  SELECT l.customer_id, CAST(txn_date AS DATE) AS day, 1 AS t, 0 AS l, 0 AS c,
         CASE WHEN lower(trim(txn_type)) = 'credit' THEN amount END AS money_in,
         CASE WHEN lower(trim(txn_type)) IN ('debit', 'transfer') THEN amount END AS money_out
  FROM (SELECT DISTINCT * FROM account_txns) x JOIN links l USING (account_id)
  WHERE lower(trim(status)) = 'success'
  UNION ALL SELECT customer_id, CAST(login_time AS DATE), 0, 1, 0, NULL, NULL
  FROM (SELECT DISTINCT * FROM login_activity)
  UNION ALL SELECT customer_id, CAST(created_at AS DATE), 0, 0, 1, NULL, NULL
  FROM (SELECT DISTINCT * FROM support_tickets) WHERE lower(trim(sentiment)) = 'negative'
)
SELECT customer_id, day, CAST(SUM(t) AS BIGINT) AS txn_count,
       CAST(COALESCE(SUM(money_in), 0) AS DECIMAL(22,2)) AS money_in,
       CAST(COALESCE(SUM(money_out), 0) AS DECIMAL(22,2)) AS money_out,
       CAST(SUM(l) AS BIGINT) AS login_count, CAST(SUM(c) AS BIGINT) AS complaint_count
FROM e SEMI JOIN bank_customers USING (customer_id) WHERE day IS NOT NULL GROUP BY ALL
"""

EFFECT_SQL = """
WITH a AS (
  SELECT a.*, CASE WHEN b.churn_label = 1 THEN 1 ELSE 0 END AS churned,
         COALESCE(lower(trim(c.country)), '') AS land
  FROM churn_alerts a JOIN behavior_summary b USING (customer_id)
  LEFT JOIN bank_customers c USING (customer_id) WHERE b.churn_label IS NOT NULL
)
SELECT t.alert_id, t.customer_id, t.churned, COUNT(k.alert_id) AS controls,
       AVG(k.churned) AS control_churn_share, AVG(k.churned) - t.churned AS effect
FROM a t LEFT JOIN a k ON k.alert_sent = 0 AND k.land = t.land AND abs(k.risk_score - t.risk_score) <= 5
WHERE t.alert_sent = 1 GROUP BY t.alert_id, t.customer_id, t.churned
"""


def folder(spark):
    return f"{spark.sparkContext.getCheckpointDir()}/activity-{uuid.uuid4().hex}"


def test_deliveries_in_any_order_give_the_same_days(spark, sf01, duck01):
    whole = BankTables.from_folder(spark, sf01)
    table = activity.DailyActivity(spark, folder(spark))

    def part(df, key, k):   # overlapping parts: some rows are delivered twice
        return df.where(F.pmod(F.xxhash64(key), F.lit(3)).isin(k, (k + 1) % 3))

    for k in (2, 0):
        table.add(whole.replace(account_txns=part(whole.txns, "txn_id", k),
                                login_activity=part(whole.logins, "login_id", k),
                                support_tickets=part(whole.tickets, "ticket_id", k)))
    assert assert_same(table.read(), duck01, DAILY_SQL) > 0
    assert assert_same(activity.behavior_from_days(whole, table.read()), duck01, BEHAVIOR_DERIVED_SQL) > 0


def test_a_daily_delivery_reads_only_its_own_day(spark, sf01):
    whole = BankTables.from_folder(spark, sf01)
    table = activity.DailyActivity(spark, folder(spark))
    table.add(whole)
    before = {f for f in table.read().inputFiles()}
    late = whole.replace(account_txns=whole.txns.limit(0), support_tickets=whole.tickets.limit(0),
                         login_activity=spark.createDataFrame(
                             [(1, whole.customers.first()[0], dt.datetime(2023, 12, 5, 8))],
                             whole.logins.schema))
    assert [r[0] for r in table.add(late).collect()] == [dt.date(2023, 12, 5)]
    new = {f for f in table.read().inputFiles()} - before
    assert new and all("day=2023-12-05" in f for f in new)


def test_days_are_summed_in_small_tasks(spark, monkeypatch):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    count = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    before, seen = (spark.conf.get(size, None), spark.conf.get(count, None)), []
    plain = activity.daily_activity
    monkeypatch.setattr(session, "TASK_ROWS", 2)
    monkeypatch.setattr(activity, "daily_activity", lambda *a: seen.append(
        (spark.conf.get(size), spark.conf.get(count))) or plain(*a))
    logins = [(i, 1, dt.datetime(2023, 6, 1, i % 24)) for i in range(60)]
    table = activity.DailyActivity(spark, folder(spark))
    table.add(tables(spark, bank_customers=[customer(1)], login_activity=logins))
    assert seen == [("4m", "30")] and table.read().first()["login_count"] == 60
    assert (spark.conf.get(size, None), spark.conf.get(count, None)) == before


def test_snapshots_know_nothing_of_the_future(spark):
    day = dt.datetime(2023, 6, 1)

    def login(number, who, days):
        return number, who, day + dt.timedelta(days)

    logins = [login(1, 1, -1), login(2, 1, -40), login(3, 1, 0), login(4, 2, -90), login(5, 2, 90),
              login(6, 3, -91), login(7, 3, 89), login(3, 1, 0)]
    t = tables(spark, bank_customers=[customer(i) for i in (1, 2, 3)], login_activity=logins)
    daily = activity.daily_activity(t, activity.activity_events(t))
    rows = activity.training_set(t, daily, [day], month_starts(dt.datetime(2023, 2, 1))).collect()
    found = {r["customer_id"]: (r["login_frequency"], r["txn_count_30d"], r["churned"]) for r in rows}
    assert found == {1: (1, 0, 0), 2: (0, 0, 1)}


def test_training_set_covers_seven_months(spark, sf01):
    rows = history_reports.churn_training_set(spark, sf01)
    per_month = {r[0]: r[1] for r in rows.groupBy("snapshot_at").agg(F.avg("churned")).collect()}
    assert len(per_month) == 7 and all(0 <= share < 1 for share in per_month.values())
    assert rows.count() == rows.select("customer_id", "snapshot_at").distinct().count()


def plain_episodes(scores):
    """Alert periods of one customer, score by score."""
    done, now, before = [], None, None
    for i, (at, score) in enumerate(sorted(set(scores))):
        acts = score is not None and (i == 0 or before is not None and before != score)
        if acts and score >= 40:
            if now is None:
                now = [len(done) + 1, at, None, -1, score, score]
                done.append(now)
            now[3], now[4], now[5] = now[3] + 1, max(now[4], score), score
        elif acts and now:
            now[2], now = at, None
        before = score
    return [tuple(d) for d in done]


def test_episodes_equal_a_walk_through_the_scores(spark, sf01):
    path = f"{sf01}/score_history.parquet"
    by = {}
    for r in spark.read.parquet(path).collect():
        by.setdefault(r["customer_id"], []).append((r["scored_at"], r["risk_score"]))
    expected = {(c, *e) for c, scores in by.items() for e in plain_episodes(scores)}
    found = {tuple(r) for r in history_reports.alert_episodes(spark, sf01).collect()}
    assert found == expected and len(found) > 100


def test_reasons_explain_the_score(spark, sf01):
    t = BankTables.from_folder(spark, sf01)
    scores = {r["customer_id"]: r for r in churn_scores(encode_features(model_features(t))).collect()}
    for r in reads.churn_reasons(spark, sf01).collect():
        assert float(r["risk_score"]) == scores[r["customer_id"]]["risk_score"]
        gap = r["risk_score"] - r["score_without"]
        assert abs(gap - r["points"]) <= D("0.01") or r["risk_score"] == 99
        bands = [(s >= 40) + (s >= 75) for s in (r["score_without"], r["risk_score"])]
        assert r["lowers_band"] == (bands[0] < bands[1])


def test_effects_equal_comparing_all_pairs(spark, sf01, duck01):
    assert assert_same(reads.retention_effect(spark, sf01), duck01, EFFECT_SQL) > 0
    bands = retention.effect_per_band(retention.retention_effect(BankTables.from_folder(spark, sf01)))
    assert {r["risk_band"] for r in bands.collect()} <= {"High", "Medium", "Low", None}
