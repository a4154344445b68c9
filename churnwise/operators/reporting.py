"""Reporting reads over stored scores and customer facts.

Ranked pages are computed in two steps: the page of customer ids is chosen
from the narrow (customer_id, score) relation with a bounded top-k
(``TakeOrderedAndProject``), and only then are the expensive per-customer
facts built, restricted to that page by a broadcast of at most ``limit`` ids.
A page therefore never shuffles the account, card or behaviour tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.functions.columns import (AS_OF, HIGH_RISK, MEDIUM_RISK, as_timestamp, cents_total,
                                        mean_half_up, risk_band)
from churnwise.operators.features import (CUSTOMER_FACTS_CTE, LOAN_SUMMARY_SQL, Ids, Selection,
                                          customer_facts, id_frame, ids_frame, loan_summary,
                                          restrict)
from churnwise.sources.tables import BankTables

LIST_COLUMNS = (
    "customer_id", "name", "age", "gender", "country", "credit_score", "tenure",
    "estimated_salary", "products_number", "balance", "credit_card", "active_member",
    "txn_count_30d", "avg_balance", "complaint_count", "login_frequency",
    "risk_score", "risk_band", "score_updated_at",
)
BANDS = ("High", "Medium", "Low")
MAX_PAGE = 5000
MAX_ALERT_PAGE = 100
# Width of the id ranges that a page's candidates are counted in; a task ranks at
# most this many customers of one score.
PAGE_RANGE = 50_000


def check_page(limit: int, offset: int, max_limit: int = MAX_PAGE) -> None:
    if not 1 <= limit <= max_limit:
        raise ValueError(f"limit must be between 1 and {max_limit}, got {limit}")
    if offset < 0:
        raise ValueError(f"offset must be >= 0, got {offset}")


def _stored_scores(tables: BankTables) -> DataFrame:
    return tables.predictions.select(
        "customer_id", F.col("risk_score").alias("stored_score"), "last_updated")


def dashboard_stats(tables: BankTables) -> DataFrame:
    """Customers, customers per stored band and the mean stored score (one row)."""
    s = F.col("stored_score")
    joined = (tables.customers.select("customer_id")
              .join(_stored_scores(tables), "customer_id", "left"))
    totals = joined.agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count(F.when(s >= HIGH_RISK, 1)).alias("high_risk"),
        F.count(F.when((s >= MEDIUM_RISK) & (s < HIGH_RISK), 1)).alias("medium_risk"),
        F.count(F.when(s < MEDIUM_RISK, 1)).alias("low_risk"),
        cents_total(s).alias("_cents"), F.count(s).alias("_n"),
    )
    return totals.select(
        "total_customers", "high_risk", "medium_risk", "low_risk",
        mean_half_up(F.col("_cents"), F.col("_n")).alias("avg_risk_score"))


def risk_distribution(tables: BankTables) -> DataFrame:
    """Stored scores per band, over stored scores only (null scores are Low)."""
    return (tables.predictions
            .groupBy(risk_band("risk_score").alias("risk_band"))
            .agg(F.count(F.lit(1)).alias("count")))


def _scored_customers(tables: BankTables) -> DataFrame:
    return (tables.customers.select("customer_id", "country")
            .join(_stored_scores(tables), "customer_id"))


def country_risk(tables: BankTables) -> DataFrame:
    """Mean stored score and scored customers per country, highest mean first."""
    return (_scored_customers(tables)
            .groupBy("country")
            .agg(cents_total("stored_score").alias("_cents"), F.count("stored_score").alias("_n"),
                 F.count(F.lit(1)).alias("customer_count"))
            .select("country", mean_half_up(F.col("_cents"), F.col("_n")).alias("avg_risk"),
                    "customer_count")
            .orderBy(F.col("avg_risk").desc_nulls_last(), F.col("country").asc_nulls_first()))


def country_band_matrix(tables: BankTables) -> DataFrame:
    """Scored customers per (country, stored band)."""
    return (_scored_customers(tables)
            .groupBy("country", risk_band("stored_score").alias("risk_band"))
            .agg(F.count(F.lit(1)).alias("customer_count")))


def _ranked_candidates(tables: BankTables, band: str | None) -> DataFrame:
    """customer_id, stored_score, last_updated, order score, for one band or all."""
    scores = _stored_scores(tables)
    customers = tables.customers.select("customer_id")
    s = F.col("stored_score")
    if band is None:
        ranked = customers.join(scores, "customer_id", "left")
    elif band == "High":
        ranked = customers.join(scores.where(s >= HIGH_RISK), "customer_id")
    elif band == "Medium":
        ranked = customers.join(scores.where((s >= MEDIUM_RISK) & (s < HIGH_RISK)), "customer_id")
    elif band == "Low":
        ranked = (customers.join(scores, "customer_id", "left")
                  .where(s.isNull() | (s < MEDIUM_RISK)))
    else:
        raise ValueError(f"band must be one of {BANDS}, got {band!r}")
    return ranked.withColumn(
        "risk_score", F.coalesce(s, F.lit(0)).cast(T.DecimalType(5, 2)))


def _list_columns() -> list[Column]:
    return [
        F.col("customer_id"), F.col("name"), F.col("age"), F.col("gender"), F.col("country"),
        F.col("credit_score"), F.col("tenure"), F.col("salary").alias("estimated_salary"),
        F.col("prd_number").alias("products_number"), F.col("balance"), F.col("credit_card"),
        F.col("active_member"), F.col("txn_count_30d"), F.col("avg_balance"),
        F.col("complaint_count"), F.col("login_frequency"), F.col("risk_score"),
        risk_band("stored_score").alias("risk_band"),
        F.col("last_updated").alias("score_updated_at"),
    ]


def _list_rows(facts: DataFrame) -> DataFrame:
    return facts.select(*_list_columns())


def _page(candidates: DataFrame, limit: int, offset: int) -> DataFrame:
    """The candidates ranked offset + 1 to offset + limit.

    Candidates are counted per score, then per id range of the scores that the page
    touches.  Only rows of the touched ranges are ranked, each from the number of
    rows before its range.  There are at most as many scores as decimal(5,2) has
    values and as many touched ranges as the page has rows, so both are broadcast.
    """
    def touched(counts: DataFrame, start: Column, window) -> DataFrame:
        before = start + F.coalesce(F.sum("_n").over(
            window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        return (counts.withColumn("_before", before)
                .where((F.col("_before") < offset + limit)
                       & (F.col("_before") + F.col("_n") > offset)).drop("_n"))

    ranged = candidates.withColumn("_range", F.floor(F.col("customer_id") / PAGE_RANGE))
    # Counted once: both steps below read the same exchange.
    counts = ranged.groupBy("risk_score", "_range").agg(F.count(F.lit(1)).alias("_n"))
    scores = touched(counts.groupBy("risk_score").agg(F.sum("_n").alias("_n")), F.lit(0),
                     Window.orderBy(F.col("risk_score").desc()))
    ranges = touched(counts.join(F.broadcast(scores), "risk_score"), F.col("_before"),
                     Window.partitionBy("risk_score").orderBy("_range"))
    rank = F.col("_before") + F.row_number().over(
        Window.partitionBy("risk_score", "_range").orderBy("customer_id"))
    return (ranged.join(F.broadcast(ranges), ["risk_score", "_range"])
            .withColumn("_rank", rank)
            .where((F.col("_rank") > offset) & (F.col("_rank") <= offset + limit))
            .select(*candidates.columns))


def customer_list(tables: BankTables, band: str | None = None, limit: int = 500,
                  offset: int = 0) -> DataFrame:
    """One page of customers ranked by stored score (desc), ties by id (asc).

    The cost does not depend on how deep the page lies (see :func:`_page`).
    """
    check_page(limit, offset)
    order = (F.col("risk_score").desc(), F.col("customer_id").asc())
    candidates = _ranked_candidates(tables, band)
    page = _page(candidates, limit, offset)
    # The page holds at most ``limit`` (<= 5000) rows: a proven bound, so it is
    # broadcast into every branch of the fact build.
    page_ids = F.broadcast(page)
    facts = customer_facts(tables, page_ids.select("customer_id"))
    return (_list_rows(facts.join(page_ids, "customer_id"))
            .orderBy(*order))


def customer_360(tables: BankTables, ids: Selection = None) -> DataFrame:
    """Every customer's list row plus active-card details and active-loan totals."""
    facts = customer_facts(tables, ids)
    scores = restrict(_stored_scores(tables), ids)
    loans = loan_summary(tables, ids)
    joined = (facts.join(scores, "customer_id", "left")
              .join(loans, "customer_id", "left")
              .withColumn("risk_score", F.coalesce(F.col("stored_score"), F.lit(0))
                          .cast(T.DecimalType(5, 2))))
    zero_loans = F.lit(0).cast(T.DecimalType(23, 2))
    return joined.select(
        *_list_columns(), "credit_limit", "card_outstanding", "card_type",
        F.coalesce(F.col("outstanding"), zero_loans).alias("outstanding_loans"),
        F.coalesce(F.col("total_loans"), F.lit(0).cast(T.LongType())).alias("total_loans"))


def customer_detail(tables: BankTables, customer_id: int) -> DataFrame:
    """The customer-360 row of one customer, or no row for an unknown id.

    The id becomes an equality filter pushed into every customer-keyed scan.
    """
    return customer_360(tables, (int(customer_id),))


def customer_card(tables: BankTables, ids: Ids = None) -> DataFrame:
    """All stored customer fields, balance (null when nothing summed), raw score."""
    selected = id_frame(tables, ids)
    facts = customer_facts(tables, selected)
    scores = restrict(tables.predictions.select("customer_id", "risk_score", "last_updated"),
                      selected)
    return (facts.join(scores, "customer_id", "left")
            .select("customer_id", "name", "age", "gender", "country", "salary", "tenure",
                    "prd_number", "credit_score", "created_at",
                    F.col("balance_raw").alias("balance"), "credit_card", "active_member",
                    "txn_count_30d", "avg_balance", "complaint_count", "login_frequency",
                    "risk_score", "last_updated"))


def open_alerts(tables: BankTables) -> DataFrame:
    """Open alerts (alert_sent = 0) of known customers, with name, country, age."""
    alerts = tables.alerts.where(F.col("alert_sent") == 0)
    people = tables.customers.select("customer_id", "name", "country", "age")
    return alerts.join(people, "customer_id").select(
        "alert_id", "customer_id", "name", "country", "age", "risk_score", "risk_band",
        "alert_message", "created_at")


def _alert_order() -> tuple[Column, Column]:
    return F.col("risk_score").desc_nulls_last(), F.col("customer_id").asc()


def alert_queue(tables: BankTables, limit: int = 20) -> DataFrame:
    """The ``limit`` highest-risk open alerts (bounded top-k, no global sort)."""
    check_page(limit, 0, MAX_ALERT_PAGE)
    return open_alerts(tables).orderBy(*_alert_order()).limit(limit)


def alert_queue_all(tables: BankTables) -> DataFrame:
    """Every open alert, highest risk first (a range-partitioned global sort)."""
    return open_alerts(tables).orderBy(*_alert_order())


def alert_queue_enriched(tables: BankTables) -> DataFrame:
    """Every open alert with the customer's 360 balance, product, activity and loan facts."""
    queue = open_alerts(tables)
    ids = queue.select("customer_id")
    facts = customer_360(tables, ids).select(
        "customer_id", "balance", "products_number", "credit_card", "active_member",
        "complaint_count", "outstanding_loans", "total_loans")
    return queue.join(facts, "customer_id", "left").select(
        "alert_id", "customer_id", "name", "country", "age", "risk_score", "risk_band",
        "alert_message", "created_at", "balance", "products_number", "credit_card",
        "active_member", "complaint_count", "outstanding_loans", "total_loans",
    ).orderBy(*_alert_order())


def dashboard_json_rows(tables: BankTables, limit: int = 500, offset: int = 0) -> DataFrame:
    """The customer list page as JSON text records (nulls kept as JSON null)."""
    page = customer_list(tables, None, limit, offset)
    shaped = page.withColumn(
        "score_updated_at", F.date_format("score_updated_at", "yyyy-MM-dd HH:mm:ss"))
    record = F.to_json(F.struct(*[F.col(c) for c in LIST_COLUMNS]),
                       {"ignoreNullFields": "false"})
    return shaped.select("customer_id", record.alias("record"))


def recent_login_ids(tables: BankTables, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Distinct customers with a login at or after as_of minus one hour (no upper bound)."""
    since = as_timestamp(as_of) - F.expr("INTERVAL 1 HOUR")
    return (tables.logins
            .where((F.col("login_time") >= since) & F.col("customer_id").isNotNull())
            .select("customer_id").distinct())


def customers_exist(tables: BankTables, ids: Ids) -> DataFrame:
    """For each distinct requested id: does a customer with that id exist?"""
    wanted = ids_frame(tables.spark, ids).distinct()
    known = tables.customers.select("customer_id", F.lit(True).alias("_known"))
    return (wanted.join(known, "customer_id", "left")
            .select("customer_id",
                    F.coalesce(F.col("_known"), F.lit(False)).alias("customer_exists")))


def score_band_transitions(tables: BankTables, new_scores: DataFrame) -> DataFrame:
    """Customers per (old stored band, new band); 'None' when nothing was stored."""
    old = _stored_scores(tables).select("customer_id", "stored_score")
    return (new_scores.select("customer_id", "risk_score")
            .join(old, "customer_id", "left")
            .groupBy(risk_band("stored_score", missing="None").alias("old_band"),
                     risk_band("risk_score", missing="None").alias("new_band"))
            .agg(F.count(F.lit(1)).alias("customers")))


PERCENTILES = (0.25, 0.5, 0.75, 0.9, 0.99)


def risk_score_percentiles(tables: BankTables, accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of stored scores (rank error <= n/accuracy).

    ``percentile_approx`` keeps a bounded Greenwald-Khanna summary per task and
    merges them, so the cost does not grow with the number of customers.
    """
    qs = F.array(*[F.lit(q) for q in PERCENTILES])
    values = tables.predictions.agg(
        F.percentile_approx(F.col("risk_score").cast(T.DoubleType()),
                            list(PERCENTILES), accuracy).alias("v"))
    filled = F.coalesce(F.col("v"), F.array_repeat(F.lit(None).cast(T.DoubleType()),
                                                    len(PERCENTILES)))
    return (values.select(F.explode(F.arrays_zip(qs.alias("q"), filled.alias("risk_score")))
                          .alias("z"))
            .select(F.col("z.q").alias("q"), F.col("z.risk_score").alias("risk_score")))


def approx_daily_active_customers(tables: BankTables, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct customers logging in per UTC day (HLL sketches).

    Each task builds a fixed-size HLL sketch per day and sketches are merged
    across tasks, so memory per day stays bounded however many customers log
    in.  The sketch counts small sets exactly (its list and set modes keep
    every distinct hash), and with lg_config_k = 14 the relative error of
    large counts stays far below 5 %.
    """
    logins = (tables.logins.where(F.col("login_time").isNotNull())
              .select(F.to_date("login_time").alias("login_day"), "customer_id"))
    return (logins.groupBy("login_day")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_config_k))
                 .alias("active_customers")))


# Reference SQL (DuckDB) for the reporting reads.  Ranked lists restate the
# customer facts with the literal four-way join of CUSTOMER_FACTS_CTE.
# Exact half-up mean of a scale-2 decimal, in integer cents (DuckDB's avg of
# decimals is a double).
MEAN_SQL = """CASE WHEN COUNT({s}) > 0 THEN CAST(
    sign(SUM(CAST({s} * 100 AS BIGINT)))
    * ((2 * abs(SUM(CAST({s} * 100 AS BIGINT))) + COUNT({s})) // (2 * COUNT({s})))
    / 100.0 AS DECIMAL(9,2)) END"""

DASHBOARD_STATS_SQL = f"""
SELECT CAST(COUNT(*) AS BIGINT) AS total_customers,
       CAST(COUNT(*) FILTER (WHERE p.risk_score >= 75) AS BIGINT) AS high_risk,
       CAST(COUNT(*) FILTER (WHERE p.risk_score >= 40 AND p.risk_score < 75) AS BIGINT) AS medium_risk,
       CAST(COUNT(*) FILTER (WHERE p.risk_score < 40) AS BIGINT) AS low_risk,
       {MEAN_SQL.format(s='p.risk_score')} AS avg_risk_score
FROM bank_customers c LEFT JOIN churn_predictions p ON p.customer_id = c.customer_id
"""

BAND_SQL = """CASE WHEN {s} IS NULL THEN 'Low' WHEN {s} >= 75 THEN 'High'
                   WHEN {s} >= 40 THEN 'Medium' ELSE 'Low' END"""

RISK_DISTRIBUTION_SQL = f"""
SELECT {BAND_SQL.format(s='risk_score')} AS risk_band, CAST(COUNT(*) AS BIGINT) AS count
FROM churn_predictions GROUP BY 1
"""

COUNTRY_RISK_SQL = f"""
SELECT c.country, {MEAN_SQL.format(s='p.risk_score')} AS avg_risk,
       CAST(COUNT(*) AS BIGINT) AS customer_count
FROM bank_customers c JOIN churn_predictions p ON p.customer_id = c.customer_id
GROUP BY c.country
ORDER BY avg_risk DESC NULLS LAST, c.country ASC NULLS FIRST
"""

COUNTRY_BAND_MATRIX_SQL = f"""
SELECT c.country, {BAND_SQL.format(s='p.risk_score')} AS risk_band,
       CAST(COUNT(*) AS BIGINT) AS customer_count
FROM bank_customers c JOIN churn_predictions p ON p.customer_id = c.customer_id
GROUP BY 1, 2
"""

LIST_SELECT_SQL = f"""
SELECT f.customer_id, f.name, f.age, f.gender, f.country, f.credit_score, f.tenure,
       f.salary AS estimated_salary, f.prd_number AS products_number, f.balance,
       f.credit_card, f.active_member, f.txn_count_30d, f.avg_balance, f.complaint_count,
       f.login_frequency, CAST(COALESCE(p.risk_score, 0) AS DECIMAL(5,2)) AS risk_score,
       {BAND_SQL.format(s='p.risk_score')} AS risk_band,
       p.last_updated AS score_updated_at
"""

BAND_FILTERS_SQL = {
    None: "TRUE",
    "High": "p.risk_score >= 75",
    "Medium": "p.risk_score >= 40 AND p.risk_score < 75",
    "Low": "(p.risk_score IS NULL OR p.risk_score < 40)",
}


def customer_list_sql(band: str | None = None, limit: int = 500, offset: int = 0) -> str:
    """Reference SQL of one ranked customer-list page."""
    return (CUSTOMER_FACTS_CTE + LIST_SELECT_SQL + f"""
FROM facts f LEFT JOIN churn_predictions p ON p.customer_id = f.customer_id
WHERE {BAND_FILTERS_SQL[band]}
ORDER BY COALESCE(p.risk_score, 0) DESC, f.customer_id ASC
LIMIT {int(limit)} OFFSET {int(offset)}
""")


def customer_360_sql(where: str = "TRUE") -> str:
    """Reference SQL of the customer-360 table (optionally filtered)."""
    cte = CUSTOMER_FACTS_CTE.rstrip()
    return (cte + f""", loan_sum AS ({LOAN_SUMMARY_SQL}), card AS (
  SELECT customer_id, MAX(credit_limit) AS credit_limit,
         MAX(outstanding_balance) AS card_outstanding, MAX(card_type) AS card_type
  FROM credit_cards WHERE lower(trim(status)) = 'active' GROUP BY customer_id
)""" + LIST_SELECT_SQL + """,
       k.credit_limit, k.card_outstanding, k.card_type,
       CAST(COALESCE(l.outstanding, 0) AS DECIMAL(23,2)) AS outstanding_loans,
       CAST(COALESCE(l.total_loans, 0) AS BIGINT) AS total_loans
FROM facts f LEFT JOIN churn_predictions p ON p.customer_id = f.customer_id
LEFT JOIN card k ON k.customer_id = f.customer_id
LEFT JOIN loan_sum l ON l.customer_id = f.customer_id
WHERE """ + where + "\n")


def customer_card_sql() -> str:
    return CUSTOMER_FACTS_CTE + """
SELECT f.customer_id, f.name, f.age, f.gender, f.country, f.salary, f.tenure, f.prd_number,
       f.credit_score, f.created_at, f.balance_raw AS balance, f.credit_card, f.active_member,
       f.txn_count_30d, f.avg_balance, f.complaint_count, f.login_frequency,
       p.risk_score, p.last_updated
FROM facts f LEFT JOIN churn_predictions p ON p.customer_id = f.customer_id
"""


OPEN_ALERTS_SQL = """
SELECT a.alert_id, a.customer_id, c.name, c.country, c.age, a.risk_score, a.risk_band,
       a.alert_message, a.created_at
FROM churn_alerts a JOIN bank_customers c ON c.customer_id = a.customer_id
WHERE a.alert_sent = 0
ORDER BY a.risk_score DESC NULLS LAST, a.customer_id ASC
"""

ALERT_QUEUE_SQL = OPEN_ALERTS_SQL + "LIMIT 20\n"


def alert_queue_enriched_sql() -> str:
    return ("WITH q AS (" + OPEN_ALERTS_SQL + "), x AS (" + customer_360_sql() + """)
SELECT q.*, x.balance, x.products_number, x.credit_card, x.active_member, x.complaint_count,
       x.outstanding_loans, x.total_loans
FROM q LEFT JOIN x ON x.customer_id = q.customer_id
ORDER BY q.risk_score DESC NULLS LAST, q.customer_id ASC
""")


RECENT_LOGIN_IDS_SQL = """
SELECT DISTINCT customer_id FROM login_activity
WHERE login_time >= TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 1 HOUR
  AND customer_id IS NOT NULL
"""

SCORE_BAND_TRANSITIONS_SQL = """
SELECT CASE WHEN p.risk_score IS NULL THEN 'None' WHEN p.risk_score >= 75 THEN 'High'
            WHEN p.risk_score >= 40 THEN 'Medium' ELSE 'Low' END AS old_band,
       CASE WHEN s.risk_score >= 75 THEN 'High' WHEN s.risk_score >= 40 THEN 'Medium'
            ELSE 'Low' END AS new_band,
       CAST(COUNT(*) AS BIGINT) AS customers
FROM ({scores}) s LEFT JOIN churn_predictions p ON p.customer_id = s.customer_id
GROUP BY 1, 2
"""


def dashboard_json_sql(limit: int = 500, offset: int = 0) -> str:
    """Reference SQL of the JSON records; compare as JSON values, not as text."""
    members = ", ".join(
        f"'{c}': " + (f"strftime(timezone('UTC', {c}), '%Y-%m-%d %H:%M:%S')"
                      if c == "score_updated_at" else c) for c in LIST_COLUMNS)
    return (f"SELECT customer_id, CAST(to_json({{{members}}}) AS VARCHAR) AS record "
            f"FROM ({customer_list_sql(None, limit, offset)})")
