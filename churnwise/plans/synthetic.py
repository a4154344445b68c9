"""Generate related synthetic bank tables for a customer population.

For every customer row the generator derives one account with its primary
holder and in one case of six a secondary one, one credit card, 10-15 transactions, one
loan with one payment, 1-2 support tickets, 2-4 logins, a behaviour row and a
score.  Every value is a pure function of (customer_id, table, row number)
through a 64-bit hash, so the output is identical on every run and cluster
size.  Customers are numbered once; secondary holders and counter-accounts are
other customers' numbers, looked up with a join of just the rows that have one.
Row counts per customer come from ``explode(sequence(1, n))``.

Invariants: card outstanding <= 85 % of the limit, ~92 % of cards active,
transaction types weighted 35/45/20 (credit/debit/transfer) unless told
otherwise, with another generated account as counter-account on transfers only, 90 % of transactions successful, tickets
resolved 1-3 days after creation exactly when closed, logins between 07:00
and 22:59, scores on the 0-100 scale.
"""

from __future__ import annotations

import datetime as dt
import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.functions.columns import AS_OF, as_timestamp
from churnwise.operators.ids import max_id, with_sequential_ids
from churnwise.plans.scoring_runs import new_store
from churnwise.sources.schemas import SCHEMAS
from churnwise.sources.store import SnapshotStore
from churnwise.sources.tables import BankTables

TXN_TYPES = (("credit", 0.35), ("debit", 0.45), ("transfer", 0.20))
LATER_TXN_TYPES = (("credit", 0.30), ("debit", 0.50), ("transfer", 0.20))
SPAN_DAYS = 364  # activity falls in the year before the run instant

# Population quotas of the customer generator: (value, share in basis points),
# shares add to 10,000.
GENDER_QUOTAS = (("male", 5500), ("female", 4500))
COUNTRY_QUOTAS = (("France", 5000), ("Germany", 2500), ("Spain", 2500))
PRODUCT_QUOTAS = ((1, 5000), (2, 4500), (3, 400), (4, 100))
# Multipliers for the per-attribute permutations of customer positions.
PERMUTATION_PRIMES = (7919, 104729, 1299709, 15485863, 179424673)
NAME_SYLLABLES = ("ka", "lo", "mi", "ra", "sen", "to", "vi", "dan", "el", "ni", "or", "sa")


def _u(cid: Column, salt: str, k: Column | int = 0) -> Column:
    """Uniform integer in [0, 1_000_000) from (customer, salt, row)."""
    kk = k if isinstance(k, Column) else F.lit(k)
    return F.pmod(F.xxhash64(cid, F.lit(salt), kk), F.lit(1_000_000))


def _pick(u: Column, choices: list[tuple[str, float]]) -> Column:
    """Weighted choice by cut points on a uniform [0, 1e6) value."""
    expr, cut = None, 0.0
    for value, weight in choices[:-1]:
        cut += weight * 1_000_000
        cond = u < F.lit(int(cut))
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr.otherwise(F.lit(choices[-1][0]))


def _cents(cid: Column, salt: str, low: int, high: int) -> Column:
    """Uniform money amount in [low, high] cents, exact to the cent."""
    cents = F.lit(low) + F.pmod(F.xxhash64(cid, F.lit(salt)), F.lit(high - low + 1))
    return (cents.cast(T.DecimalType(20, 0)) / F.lit(100)).cast(T.DecimalType(12, 2))


def _money(u: Column, low: float, high: float) -> Column:
    return (F.lit(low) + u.cast("double") / 1_000_000 * (high - low)).cast(T.DecimalType(12, 2))


def _instant(cid: Column, salt: str, k: Column | int, as_of: dt.datetime) -> Column:
    """A timestamp in the year before ``as_of``, between 07:00 and 22:59."""
    day = F.pmod(_u(cid, salt + "d", k), F.lit(SPAN_DAYS)) + 1
    second = F.lit(7 * 3600) + F.pmod(_u(cid, salt + "s", k), F.lit(16 * 3600))
    base = F.unix_seconds(as_timestamp(as_of)) - day * 86400 + second
    return F.timestamp_seconds(base)


def _permutation(n: int, salt: int) -> tuple[int, int]:
    """(a, b) with gcd(a, n) = 1, so position -> (position * a + b) mod n is a bijection."""
    for prime in PERMUTATION_PRIMES[salt:] + PERMUTATION_PRIMES[:salt]:
        if math.gcd(prime, n) == 1:
            return prime, (salt * 7 + 3) % max(n, 1)
    return 1, 0


def _quota(position: Column, n: int, quotas, salt: int) -> Column:
    """Assign categories with exact counts: n * cumulative share // 10,000 cut
    points over a bijective permutation of positions (integer arithmetic)."""
    a, b = _permutation(n, salt)
    rank = F.pmod(position * F.lit(a) + F.lit(b), F.lit(n))
    expr, share = None, 0
    for value, weight in quotas[:-1]:
        share += weight
        cond = rank < F.lit(n * share // 10_000)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr.otherwise(F.lit(quotas[-1][0]))


def generate_customers(spark: SparkSession, n: int, first_id: int = 1) -> DataFrame:
    """A population of ``n`` customers with ids first_id .. first_id + n - 1.

    Gender, country and product counts meet their quotas exactly (for
    n = 10,000: 5,500 / 4,500 by gender, 5,000 / 2,500 / 2,500 by country,
    5,000 / 4,500 / 400 / 100 by products) because each attribute ranks the
    positions through its own bijective permutation and cuts the ranks at the
    quota boundaries; no shuffle and no sort is involved.  Other fields come
    from a per-id hash: age 18-92, salary 11.58-199,992.48, tenure 0-10,
    credit score 350-850, created on 1 January of 2024 minus tenure.  Later
    batches use a disjoint id range and are appended with ``unionByName``.
    """
    ids = spark.range(first_id, first_id + n).withColumnRenamed("id", "customer_id")
    cid = F.col("customer_id")
    position = cid - F.lit(first_id)
    syllables = F.array(*[F.lit(x) for x in NAME_SYLLABLES])

    def word(salt: str) -> Column:
        parts = [F.element_at(syllables, (F.pmod(_u(cid, f"{salt}{i}"), F.lit(len(
            NAME_SYLLABLES))) + 1).cast("int")) for i in range(3)]
        return F.initcap(F.concat(*parts))

    tenure = F.pmod(_u(cid, "tenure"), F.lit(11)).cast("int")
    frame = ids.select(
        cid,
        F.concat(word("first"), F.lit(" "), word("last")).alias("name"),
        (F.lit(18) + F.pmod(_u(cid, "age"), F.lit(75))).cast("int").alias("age"),
        _quota(position, n, GENDER_QUOTAS, 0).alias("gender"),
        _quota(position, n, COUNTRY_QUOTAS, 1).alias("country"),
        _cents(cid, "salary", 1158, 19999248).alias("salary"),
        tenure.alias("tenure"),
        _quota(position, n, PRODUCT_QUOTAS, 2).cast("int").alias("prd_number"),
        (F.lit(350) + F.pmod(_u(cid, "credit"), F.lit(501))).cast("int").alias("credit_score"),
        F.make_date(F.lit(2024) - tenure, F.lit(1), F.lit(1)).alias("created_at"))
    return frame.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS["bank_customers"].fields])


def _with_other(rows: DataFrame, numbered: DataFrame, n: int, salt: str,
                k: Column | int = 0) -> DataFrame:
    """Add ``other``: a customer drawn from all but the row's own."""
    number = F.pmod(F.col("number") + 1 + F.pmod(
        F.xxhash64("customer_id", F.lit(salt), k if isinstance(k, Column) else F.lit(k)),
        F.lit(n - 1)), F.lit(n))
    others = numbered.select(F.col("customer_id").alias("other"),
                             F.col("number").alias("other_number"))
    return rows.withColumn("other_number", number).join(others, "other_number")


def generate(customers: DataFrame, as_of: dt.datetime = AS_OF,
             txn_types: tuple[tuple[str, float], ...] = TXN_TYPES,
             amounts: tuple[int, int] = (10, 50_000)) -> dict[str, DataFrame]:
    """Synthetic related tables for the given customers (all twelve but customers).

    A lone customer has nobody to share or transfer with, so its transfers are debits.
    """
    c = with_sequential_ids(
        customers.select("customer_id").where(F.col("customer_id").isNotNull()),
        "customer_id", -1, "number")
    n = max_id(c, "number") + 1
    cid = F.col("customer_id")
    acct = cid * 10 + 1
    accounts = c.select(
        acct.alias("account_id"), F.pmod(_u(cid, "branch"), F.lit(40)).alias("branch_id"),
        _pick(_u(cid, "atype"), [("savings", 0.6), ("current", 0.4)]).alias("account_type"),
        _money(_u(cid, "bal"), 0, 250_000).alias("balance"),
        _pick(_u(cid, "astat"), [("active", 0.93), ("closed", 0.07)]).alias("status"),
        F.date_sub(F.lit(as_of.date()), F.pmod(_u(cid, "aday"), F.lit(3650)).cast("int"))
        .alias("created_at"))
    holders = c.select(acct.alias("account_id"), cid, F.lit("primary").alias("role"))
    if n > 1:
        shared = _with_other(c.where(_u(cid, "joint") < F.lit(1_000_000 // 6)), c, n, "holder")
        holders = holders.unionByName(shared.select(
            acct.alias("account_id"), F.col("other").alias("customer_id"),
            F.lit("secondary").alias("role")))
    limit = _money(_u(cid, "limit"), 10_000, 500_000)
    cards = c.select(
        (cid * 10 + 2).alias("card_id"), cid, acct.alias("account_id"),
        _pick(_u(cid, "ctype"), [("visa", 0.4), ("mastercard", 0.4), ("rupay", 0.2)])
        .alias("card_type"),
        limit.alias("credit_limit"),
        (limit * (_u(cid, "out").cast("double") / 1_000_000 * 0.85)).cast(T.DecimalType(12, 2))
        .alias("outstanding_balance"),
        _pick(_u(cid, "cstat"), [("active", 0.92), ("blocked", 0.08)]).alias("status"),
        F.date_add(F.lit(as_of.date()), F.pmod(_u(cid, "exp"), F.lit(1500)).cast("int"))
        .alias("expiry_date"))
    n_txn = F.lit(10) + F.pmod(_u(cid, "ntxn"), F.lit(6))
    t = c.select(cid, "number", F.explode(F.sequence(F.lit(1), n_txn.cast("int"))).alias("k"))
    k = F.col("k")
    t = t.withColumn("txn_type", _pick(_u(cid, "ttype", k), list(txn_types)))
    transfer = F.col("txn_type") == "transfer"
    if n > 1:
        t = t.where(~transfer).withColumn("other", F.lit(None).cast("long")).unionByName(
            _with_other(t.where(transfer), c, n, "counter", k).drop("other_number"))
    else:
        t = (t.withColumn("txn_type", F.when(transfer, F.lit("debit")).otherwise(
            F.col("txn_type"))).withColumn("other", F.lit(None).cast("long")))
    txns = t.select(
        (cid * 100 + k).alias("txn_id"), acct.alias("account_id"), "txn_type",
        _money(_u(cid, "tamt", k), *amounts).alias("amount"),
        _instant(cid, "tts", k, as_of).alias("txn_date"),
        _pick(_u(cid, "tstat", k), [("success", 0.9), ("failed", 0.1)]).alias("status"),
        (F.col("other") * 10 + 1).alias("reference_account"))
    loans = c.select(
        (cid * 10 + 3).alias("loan_id"), cid,
        _pick(_u(cid, "ltype"), [("home", 0.3), ("car", 0.3), ("personal", 0.3),
                                 ("education", 0.1)]).alias("loan_type"),
        _money(_u(cid, "lamt"), 50_000, 2_000_000).alias("amount"),
        (F.lit(6.0) + F.pmod(_u(cid, "lrate"), F.lit(601)) / 100.0).cast(T.DecimalType(5, 2))
        .alias("interest_rate"),
        _pick(_u(cid, "lstat"), [("active", 0.7), ("closed", 0.3)]).alias("status"))
    payments = c.select(
        (cid * 10 + 4).alias("payment_id"), (cid * 10 + 3).alias("loan_id"),
        _money(_u(cid, "pamt"), 1_000, 50_000).alias("amount"),
        F.to_date(_instant(cid, "pday", 0, as_of)).alias("payment_date"))
    tk = c.select(cid, F.explode(F.sequence(F.lit(1), (F.lit(1) + F.pmod(_u(cid, "ntk"),
                                                                        F.lit(2))).cast("int")))
                  .alias("k"))
    closed = _u(cid, "kstat", k) < F.lit(600_000)
    created = _instant(cid, "kts", k, as_of)
    tickets = tk.select(
        (cid * 10 + k + 4).alias("ticket_id"), cid,
        _pick(_u(cid, "issue", k), [("card", 0.3), ("loan", 0.2), ("account", 0.3),
                                    ("app", 0.2)]).alias("issue_type"),
        F.lit("generated ticket").alias("description"),
        _pick(_u(cid, "sent", k), [("negative", 0.3), ("neutral", 0.4), ("positive", 0.3)])
        .alias("sentiment"),
        F.when(closed, F.lit("closed")).otherwise(F.lit("open")).alias("status"),
        created.alias("created_at"),
        F.when(closed, created + F.make_interval(
            days=(F.lit(1) + F.pmod(_u(cid, "res", k), F.lit(3))).cast("int")))
        .alias("resolved_at"))
    lg = c.select(cid, F.explode(F.sequence(F.lit(1), (F.lit(2) + F.pmod(_u(cid, "nlg"),
                                                                        F.lit(3))).cast("int")))
                  .alias("k"))
    logins = lg.select((cid * 10 + k).alias("login_id"), cid,
                       _instant(cid, "lts", k, as_of).alias("login_time"))
    behavior = c.select(
        cid, F.pmod(_u(cid, "bt"), F.lit(40)).cast("int").alias("txn_count_30d"),
        _money(_u(cid, "bavg"), 0, 200_000).alias("avg_balance"),
        (F.pmod(_u(cid, "bdr"), F.lit(51)) / 100.0).cast(T.DecimalType(5, 2))
        .alias("balance_drop_rate"),
        F.pmod(_u(cid, "bc"), F.lit(6)).cast("int").alias("complaint_count"),
        F.pmod(_u(cid, "bl"), F.lit(31)).cast("int").alias("login_frequency"),
        F.when(_u(cid, "label") < F.lit(200_000), 1).otherwise(0).alias("churn_label"))
    scores = c.select(cid, (F.pmod(_u(cid, "score"), F.lit(10_000)) / 100.0)
                      .cast(T.DecimalType(5, 2)).alias("risk_score"),
                      (as_timestamp(as_of) - F.expr("INTERVAL 1 DAY")).alias("last_updated"))
    frames = {"accounts": accounts, "account_holders": holders, "credit_cards": cards,
              "account_txns": txns, "loans": loans, "loan_payments": payments,
              "support_tickets": tickets, "login_activity": logins,
              "behavior_summary": behavior, "churn_predictions": scores}
    return {name: df.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS[name].fields])
            for name, df in frames.items()}


def publish_synthetic(store: SnapshotStore, customers: DataFrame,
                      as_of: dt.datetime = AS_OF) -> DataFrame:
    """Publish generated tables as one version; return rows per generated table."""
    version = store.commit(generate(customers, as_of))
    counts = [store.read(name, version).agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(name).alias("table_name"), "rows")
              for name in ("accounts", "account_holders", "credit_cards", "account_txns",
                           "loans", "loan_payments", "support_tickets", "login_activity",
                           "behavior_summary", "churn_predictions")]
    return reduce(DataFrame.unionByName, counts)


def synth_bank_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Generate related tables for every customer of ``folder``'s customer table."""
    store = new_store(spark, folder, "synth")
    return publish_synthetic(store, BankTables.from_folder(spark, folder).customers)


def population_like(spark: SparkSession, folder: str) -> DataFrame:
    """A synthetic population as large as ``folder``'s customer table, with ids
    above its largest id (for load tests next to the real customers)."""
    customers = BankTables.from_folder(spark, folder).customers
    size = customers.agg(F.count(F.lit(1)).alias("n"),
                         F.max("customer_id").alias("top")).first()
    return generate_customers(spark, int(size["n"]), int(size["top"] or 0) + 1)


def synth_customers(spark: SparkSession, folder: str) -> DataFrame:
    return population_like(spark, folder)


def synth_bank_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions of an invented bank that grows by a second batch of customers.

    Each batch has as many customers as ``folder``.  The second one has other
    transaction weights and is appended to the tables of the first.
    """
    store = new_store(spark, folder, "synth-batches")
    real = store.tables().customers
    size, first = real.count(), max_id(real, "customer_id") + 1
    names = ("accounts", "account_holders", "account_txns")
    version = None
    for batch, types in enumerate((TXN_TYPES, LATER_TXN_TYPES)):
        people = generate_customers(spark, size, first + batch * size)
        made = generate(people, dt.datetime(2024, 12, 31), types, (500, 50_001))
        new = {"bank_customers": people} | {name: made[name] for name in names}
        if version is not None:
            new = {name: store.read(name, version).unionByName(df) for name, df in new.items()}
        version = store.commit(new)
    holders = store.read("account_holders", version)
    primary = holders.where("role = 'primary'").select("account_id", "customer_id")
    second = holders.where("role = 'secondary'").select(
        "account_id", F.col("customer_id").alias("secondary_customer_id"))
    return (store.read("account_txns", version).join(primary, "account_id")
            .join(second, "account_id", "left")
            .select(F.when(F.col("customer_id") < first + size, 1).otherwise(2).alias("batch"),
                    "txn_id", "account_id", "customer_id", "secondary_customer_id", "txn_type",
                    "amount", "txn_date", "status", "reference_account"))


def quota_counts(population: DataFrame) -> DataFrame:
    """attribute, value, customers for the quota attributes of a population."""
    parts = [population.groupBy(F.col(c).cast("string").alias("value")).count()
             .select(F.lit(label).alias("attribute"), "value",
                     F.col("count").alias("customers"))
             for label, c in (("gender", "gender"), ("country", "country"),
                              ("products", "prd_number"))]
    return reduce(DataFrame.unionByName, parts)


def synth_customer_quotas(spark: SparkSession, folder: str) -> DataFrame:
    return quota_counts(population_like(spark, folder))


def _quota_sql(attribute: str, quotas) -> str:
    rows, share = [], 0
    for i, (value, weight) in enumerate(quotas):
        low = f"(n * {share} // 10000)" if i else "0"
        share += weight
        high = f"(n * {share} // 10000)" if i < len(quotas) - 1 else "n"
        rows.append(f"SELECT '{attribute}' AS attribute, '{value}' AS value, "
                    f"CAST({high} - {low} AS BIGINT) AS customers FROM c WHERE {high} - {low} > 0")
    return "\nUNION ALL\n".join(rows)


# Reference SQL (DuckDB): exact quota counts for a population of the customer table's size.
SYNTH_CUSTOMER_QUOTAS_SQL = ("WITH c AS (SELECT COUNT(*) AS n FROM bank_customers)\n"
                             + "\nUNION ALL\n".join([
                                 _quota_sql("gender", GENDER_QUOTAS),
                                 _quota_sql("country", COUNTRY_QUOTAS),
                                 _quota_sql("products", PRODUCT_QUOTAS)]))
