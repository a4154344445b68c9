"""Per-customer feature build: balances, card and loan facts, model features.

Every branch (accounts over primary holder links, active cards, behaviour,
loans) is aggregated to one row per ``customer_id`` *before* it meets the
customer table.  That keeps each join one-to-one, makes the card fan-out an
explicit multiplier instead of a row explosion, and lets all branches share
one hash partitioning on ``customer_id`` so the final joins add no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.functions.columns import is_value
from churnwise.sources.schemas import TABLE_NAMES
from churnwise.sources.tables import BankTables

Ids = Iterable[int] | DataFrame | None
# An explicit id list becomes an IN filter, which Catalyst pushes into every
# customer-keyed Parquet scan; a selection that Spark computes stays a DataFrame.
Selection = DataFrame | tuple[int, ...] | None


def id_frame(tables: BankTables, ids: Ids) -> Selection:
    """Normalise an id selection: None for "all", a tuple of ids, or a DataFrame.

    An absent or empty selection means every customer.  A DataFrame selection
    is tested for emptiness with a one-row probe, never collected.  Its repeats are
    dropped before they are shuffled, so an id named very often fills no task.
    """
    if ids is None:
        return None
    if isinstance(ids, DataFrame):
        frame = ids.select(F.col(ids.columns[0]).cast(T.LongType()).alias("customer_id"))
        return None if frame.isEmpty() else frame.distinct()
    values = tuple(sorted({int(i) for i in ids}))
    return values or None


def ids_frame(spark, ids: Iterable[int] | DataFrame) -> DataFrame:
    """Requested ids as a one-column ``customer_id`` DataFrame (nulls dropped).

    Accepts a DataFrame (its first column) or any iterable of ids; repeats are
    kept, as the caller sent them.
    """
    if isinstance(ids, DataFrame):
        frame = ids.select(F.col(ids.columns[0]).cast(T.LongType()).alias("customer_id"))
    else:
        schema = T.StructType([T.StructField("customer_id", T.LongType(), True)])
        frame = spark.createDataFrame([(None if i is None else int(i),) for i in ids], schema)
    return frame.where(F.col("customer_id").isNotNull())


def restrict(df: DataFrame, ids: Selection) -> DataFrame:
    """Keep rows whose customer_id is selected (IN filter or semi join)."""
    if ids is None:
        return df
    if isinstance(ids, tuple):
        return df.where(F.col("customer_id").isin(*ids))
    return df.join(ids, "customer_id", "left_semi")



def primary_links(tables: BankTables, ids: Selection = None) -> DataFrame:
    """Distinct (account_id, customer_id) pairs held in the primary role.

    Re-delivered holder rows are exact copies; the distinct collapses them in
    the map tasks (partial aggregation) before any shuffle, so even a group of
    copies holding a large share of the table never lands in one task.
    """
    links = (tables.holders.where(is_value("role", "primary"))
             .select("account_id", "customer_id").distinct())
    return restrict(links, ids)


def per_primary_link(tables: BankTables, per_account: DataFrame,
                     ids: Selection = None) -> DataFrame:
    """Attach per-account values (one row per account_id) to each primary link."""
    return primary_links(tables, ids).join(per_account, "account_id")


def active_primary_balance(tables: BankTables, ids: Selection = None) -> DataFrame:
    """customer_id, balance_sum: sum of active primary account balances (null if none)."""
    active = (tables.accounts.where(is_value("status", "active"))
              .select("account_id", "balance"))
    return (per_primary_link(tables, active, ids)
            .groupBy("customer_id")
            .agg(F.sum("balance").alias("balance_sum")))


def active_card_facts(tables: BankTables, ids: Selection = None) -> DataFrame:
    """customer_id, active_cards, credit_limit, card_outstanding, card_type over active cards."""
    cards = restrict(tables.cards.where(is_value("status", "active")), ids)
    return (cards.groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("active_cards"),
                 F.max("credit_limit").alias("credit_limit"),
                 F.max("outstanding_balance").alias("card_outstanding"),
                 F.max("card_type").alias("card_type")))


def _fan_out(balance_sum: Column, active_cards: Column) -> Column:
    """The card fan-out: a balance counted once per active card when there are 2+."""
    multiplier = F.when(active_cards >= 2, active_cards).otherwise(F.lit(1))
    return (balance_sum * multiplier).cast(T.DecimalType(22, 2))


def customer_facts(tables: BankTables, ids: Selection = None,
                   fan_out: bool = True) -> DataFrame:
    """One row per customer with the derived facts every report shares.

    Columns: the bank_customers columns, ``balance_raw`` (null when nothing is
    summed), ``balance`` (0 instead of null), ``credit_card``, ``active_member``,
    the behaviour metrics and the active-card details.
    """
    customers = restrict(tables.customers, ids)
    balances = active_primary_balance(tables, ids)
    cards = active_card_facts(tables, ids)
    behavior = restrict(tables.behavior, ids).select(
        "customer_id", "txn_count_30d", "avg_balance", "complaint_count", "login_frequency")
    joined = (customers.join(balances, "customer_id", "left")
              .join(cards, "customer_id", "left")
              .join(behavior, "customer_id", "left"))
    cards_n = F.coalesce(F.col("active_cards"), F.lit(0))
    raw = (_fan_out(F.col("balance_sum"), cards_n) if fan_out
           else F.col("balance_sum").cast(T.DecimalType(22, 2)))
    active_member = ((F.col("login_frequency") > 0) & (F.col("txn_count_30d") > 0))
    return (joined
            .withColumn("balance_raw", raw)
            .withColumn("balance", F.coalesce(F.col("balance_raw"),
                                              F.lit(0).cast(T.DecimalType(22, 2))))
            .withColumn("credit_card", F.when(cards_n > 0, 1).otherwise(0))
            .withColumn("active_member",
                        F.when(F.coalesce(active_member, F.lit(False)), 1).otherwise(0)))


def model_features(tables: BankTables, ids: Ids = None, fan_out: bool = True) -> DataFrame:
    """One model-feature row per customer (optionally only the given ids).

    ``fan_out=True`` reproduces the historical balance, which multiplies the
    active primary balance by the number of active cards when there are two or
    more; ``fan_out=False`` gives the plain sum.
    """
    selected = id_frame(tables, ids)
    facts = customer_facts(tables, selected, fan_out=fan_out)
    return facts.select(
        "customer_id", "credit_score", "country", "gender", "age", "tenure", "balance",
        F.col("prd_number").alias("products_number"), "credit_card", "active_member",
        F.col("salary").alias("estimated_salary"))


def primary_balance(tables: BankTables) -> DataFrame:
    """Total balance per customer over primary-role accounts, any account status."""
    accounts = tables.accounts.select("account_id", "balance")
    return (per_primary_link(tables, accounts)
            .groupBy("customer_id")
            .agg(F.sum("balance").alias("total_balance")))


def has_credit_card(tables: BankTables) -> DataFrame:
    """1 when any card row exists for the customer, whatever its status."""
    owners = (tables.cards.where(F.col("customer_id").isNotNull())
              .groupBy("customer_id").agg(F.lit(1).alias("credit_card")))
    return (tables.customers.select("customer_id")
            .join(owners, "customer_id", "left")
            .select("customer_id",
                    F.coalesce(F.col("credit_card"), F.lit(0)).alias("credit_card")))


def loan_summary(tables: BankTables, ids: Selection = None) -> DataFrame:
    """Active loans per customer and the outstanding amount after all payments.

    Payments are summed per loan first, so the join to loans is one-to-one and
    a loan with many payments never multiplies its amount.  With ``ids``, only
    payments on the selected customers' loans are summed.
    """
    active = (restrict(tables.loans, ids).where(is_value("status", "active") & F.col("customer_id").isNotNull())
              .select("loan_id", "customer_id", "amount"))
    payments = tables.payments.where(F.col("loan_id").isNotNull())
    if ids is not None:
        payments = payments.join(active.select("loan_id"), "loan_id", "left_semi")
    paid = (payments.groupBy("loan_id").agg(F.sum("amount").alias("paid")))
    per_customer = (active.join(paid, "loan_id", "left")
                    .groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("total_loans"),
                         F.sum("amount").alias("amount"),
                         F.sum("paid").alias("paid")))
    outstanding = (F.col("amount") - F.coalesce(F.col("paid"), F.lit(0)))
    return per_customer.select(
        "customer_id", "total_loans",
        outstanding.cast(T.DecimalType(23, 2)).alias("outstanding"))


# Reference SQL for the feature queries, as DuckDB runs it over the raw tables.
# It states the historical four-way join literally (accounts x cards inside
# each customer), so comparing it with the pre-aggregated plan proves the
# fan-out rewrite.  CUSTOMER_FACTS_CTE ends with a ``facts`` relation: one row
# per customer with balance_raw (null when nothing is summed), balance,
# credit_card, active_member and the behaviour metrics.
CUSTOMER_FACTS_CTE = """
WITH links AS (
  SELECT DISTINCT account_id, customer_id FROM account_holders
  WHERE lower(trim(role)) = 'primary'
), acc AS (
  SELECT account_id, balance FROM accounts WHERE lower(trim(status)) = 'active'
), cc AS (
  SELECT card_id, customer_id FROM credit_cards WHERE lower(trim(status)) = 'active'
), fan AS (
  SELECT c.customer_id,
         SUM(a.balance) AS balance_sum,
         MAX(CASE WHEN cc.card_id IS NOT NULL THEN 1 ELSE 0 END) AS credit_card
  FROM bank_customers c
  LEFT JOIN links l ON l.customer_id = c.customer_id
  LEFT JOIN acc a ON a.account_id = l.account_id
  LEFT JOIN cc ON cc.customer_id = c.customer_id
  GROUP BY c.customer_id
), facts AS (
  SELECT c.customer_id, c.name, c.age, c.gender, c.country, c.salary, c.tenure,
         c.prd_number, c.credit_score, c.created_at,
         CAST(f.balance_sum AS DECIMAL(22,2)) AS balance_raw,
         CAST(COALESCE(f.balance_sum, 0) AS DECIMAL(22,2)) AS balance,
         f.credit_card,
         CASE WHEN b.login_frequency > 0 AND b.txn_count_30d > 0 THEN 1 ELSE 0 END AS active_member,
         b.txn_count_30d, b.avg_balance, b.complaint_count, b.login_frequency
  FROM bank_customers c
  JOIN fan f ON f.customer_id = c.customer_id
  LEFT JOIN behavior_summary b ON b.customer_id = c.customer_id
)
"""

MODEL_FEATURES_SQL = CUSTOMER_FACTS_CTE + """
SELECT customer_id, credit_score, country, gender, age, tenure, balance,
       prd_number AS products_number, credit_card, active_member,
       salary AS estimated_salary
FROM facts
"""

MODEL_FEATURES_EXACT_SQL = """
WITH links AS (
  SELECT DISTINCT account_id, customer_id FROM account_holders
  WHERE lower(trim(role)) = 'primary'
), bal AS (
  SELECT l.customer_id, SUM(a.balance) AS balance_sum
  FROM links l JOIN accounts a ON a.account_id = l.account_id
  WHERE lower(trim(a.status)) = 'active'
  GROUP BY l.customer_id
), cc AS (
  SELECT DISTINCT customer_id FROM credit_cards WHERE lower(trim(status)) = 'active'
)
SELECT c.customer_id, c.credit_score, c.country, c.gender, c.age, c.tenure,
       CAST(COALESCE(bal.balance_sum, 0) AS DECIMAL(22,2)) AS balance,
       c.prd_number AS products_number,
       CASE WHEN cc.customer_id IS NOT NULL THEN 1 ELSE 0 END AS credit_card,
       CASE WHEN b.login_frequency > 0 AND b.txn_count_30d > 0 THEN 1 ELSE 0 END AS active_member,
       c.salary AS estimated_salary
FROM bank_customers c
LEFT JOIN bal ON bal.customer_id = c.customer_id
LEFT JOIN cc ON cc.customer_id = c.customer_id
LEFT JOIN behavior_summary b ON b.customer_id = c.customer_id
"""

PRIMARY_BALANCE_SQL = """
WITH links AS (
  SELECT DISTINCT account_id, customer_id FROM account_holders
  WHERE lower(trim(role)) = 'primary'
)
SELECT l.customer_id, CAST(SUM(a.balance) AS DECIMAL(22,2)) AS total_balance
FROM links l JOIN accounts a ON a.account_id = l.account_id
GROUP BY l.customer_id
"""

HAS_CREDIT_CARD_SQL = """
SELECT c.customer_id,
       CASE WHEN EXISTS (SELECT 1 FROM credit_cards k WHERE k.customer_id = c.customer_id)
            THEN 1 ELSE 0 END AS credit_card
FROM bank_customers c
"""

LOAN_SUMMARY_SQL = """
WITH paid AS (
  SELECT loan_id, SUM(amount) AS paid FROM loan_payments GROUP BY loan_id
)
SELECT l.customer_id, CAST(COUNT(*) AS BIGINT) AS total_loans,
       CAST(SUM(l.amount) - COALESCE(SUM(p.paid), 0) AS DECIMAL(23,2)) AS outstanding
FROM loans l LEFT JOIN paid p ON p.loan_id = l.loan_id
WHERE lower(trim(l.status)) = 'active' AND l.customer_id IS NOT NULL
GROUP BY l.customer_id
"""


FEATURE_VIEW = "vw_model_features"


def register_views(tables: BankTables, feature_view: str = FEATURE_VIEW) -> list[str]:
    """Register the bank tables and the model-feature view as temporary views.

    SQL users can then write ``SELECT * FROM vw_model_features WHERE
    customer_id IN (...)``; Catalyst pushes the id filter through the view's
    aggregation onto the customer-keyed branches.  Re-registering replaces the
    previous definitions.  Returns the registered names.
    """
    for name in TABLE_NAMES:
        tables.table(name).createOrReplaceTempView(name)
    model_features(tables).createOrReplaceTempView(feature_view)
    return [*TABLE_NAMES, feature_view]
