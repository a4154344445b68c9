"""Load the raw bank extracts into one typed, cleaned snapshot version.

Per table, in one pass: rows are grouped on every column (dropping exact
re-deliveries and counting them), each distinct row is checked against the
enumerated-column domains after folding case and blanks, enum values take
the domain's spelling, and rows outside a domain go to a quarantine table
with their table and failing columns named.  The grouped rows are staged once
in the shared folder, so the counts, the loaded table and the quarantine all
read the same files.  All twelve tables are published together as one
version; a stopped load publishes nothing and a rerun gives the same result.

A store that has tables of its own keeps them: customers created or deleted, alerts
actioned and scores written since are not undone by the next delivery.  Only activity
(transactions, logins, tickets) is loaded anew, without what was deleted together with
its customer.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators.maintenance import REMOVED_ROWS
from churnwise.plans.scoring_runs import new_store
from churnwise.sources.schemas import ENUM_DOMAINS, SCHEMAS, TABLE_NAMES
from churnwise.sources.store import RECENT, SnapshotStore
from churnwise.sources.tables import read_table

#: Tables that every delivery replaces, and by which column deleted rows are known.
ACTIVITY = {"account_txns": ("account_txns", "txn_id"),
            "login_activity": ("bank_customers", "customer_id"),
            "support_tickets": ("bank_customers", "customer_id")}


def _domains(table: str) -> list[tuple[str, tuple[str, ...]]]:
    return [(col, domain) for t, col, domain in ENUM_DOMAINS if t == table]


def _canonical(col: str, domain: tuple[str, ...]) -> Column:
    """The domain spelling of a folded value (null when outside the domain)."""
    folded = F.lower(F.trim(F.col(col)))
    expr = None
    for value in domain:
        cond = folded == F.lit(value.lower())
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr


def load_snapshot(store: SnapshotStore, raw_folder: str) -> DataFrame:
    """Clean and publish the raw tables; return the load counts of each table loaded.

    Each table is grouped on all columns once and written once, partitioned
    by a quarantine flag: the clean partition is published as the table
    itself (read back with the declared schema, which leaves the bookkeeping
    columns behind), the other partition feeds the quarantine table, and the
    counts come from the same files.
    """
    version = store.run(lambda base: _load(store, raw_folder, base))
    return store.read_any("load_counts", version)


def _load(store: SnapshotStore, raw_folder: str, base: int) -> int:
    spark = store.spark
    stored = store.manifest(base)["tables"]
    own = {t for t, path in stored.items() if path.startswith(store.root)}
    own |= {t for t, recent in RECENT.items() if recent in own}
    loaded = [t for t in TABLE_NAMES if t not in own or t in ACTIVITY]
    removed = store.read_any(REMOVED_ROWS, base)

    def prepare(table: str) -> tuple[str, str, DataFrame, DataFrame]:
        raw = read_table(spark, raw_folder, table)
        if removed is not None and table in ACTIVITY:
            of, key = ACTIVITY[table]
            gone = removed.where(F.col("table_name") == of).select(F.col("id").alias(key))
            raw = raw.join(gone, key, "left_anti").select(raw.columns)
        columns = raw.columns
        grouped = raw.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
        failing = []
        for col, domain in _domains(table):
            bad = F.col(col).isNotNull() & _canonical(col, domain).isNull()
            failing.append(F.when(bad, F.lit(col)))
        fails = F.array_compact(F.array(*failing)) if failing else F.array().cast("array<string>")
        flagged = grouped.withColumn("_failing", fails)
        ok = F.size("_failing") == 0
        enum_cols = {col: domain for col, domain in _domains(table)}
        # Enumerated values take the domain spelling on loaded rows only;
        # quarantined rows keep their values as delivered.
        out = flagged.select(
            *[F.when(ok, _canonical(c, enum_cols[c])).otherwise(F.col(c)).alias(c)
              if c in enum_cols else F.col(c) for c in columns],
            "_copies", "_failing", (~ok).alias("_quarantined"))
        folder = f"{store.root}/data/{table}/load-{uuid.uuid4().hex[:8]}"
        out.write.partitionBy("_quarantined").parquet(folder)
        clean = f"{folder}/_quarantined=false"
        if not store.exists(clean):
            spark.createDataFrame([], SCHEMAS[table]).write.parquet(clean)
        staged = spark.read.schema(out.schema).parquet(folder)
        quarantine = staged.where(F.col("_quarantined")).select(
            F.lit(table).alias("table_name"), F.col("_failing").alias("failing_columns"),
            F.to_json(F.struct(*columns)).alias("row"))
        counts = staged.agg(
            F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("rows_read"),
            F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).cast("bigint")
            .alias("duplicates_dropped"),
            F.count(F.when(F.col("_quarantined"), 1)).alias("rows_quarantined"),
        ).select(F.lit(table).alias("table_name"), "rows_read", "duplicates_dropped",
                 "rows_quarantined",
                 (F.col("rows_read") - F.col("duplicates_dropped") - F.col("rows_quarantined"))
                 .alias("rows_loaded"))
        return table, clean, quarantine, counts

    # Tables are independent: load them as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=len(loaded)) as pool:
        prepared = list(pool.map(prepare, loaded))
    written = {table: clean for table, clean, _, _ in prepared}
    frames = {"load_quarantine": reduce(DataFrame.unionByName, [q for *_, q, _ in prepared]),
              "load_counts": reduce(DataFrame.unionByName, [c for *_, c in prepared])}
    return store.commit(frames, written=written, since=base)


def bank_snapshot_load(spark: SparkSession, folder: str) -> DataFrame:
    return load_snapshot(new_store(spark, folder, "load"), folder)


def _counts_sql(table: str) -> str:
    cols = [c for t, c, _ in ENUM_DOMAINS if t == table]
    bad = " OR ".join(
        f"({c} IS NOT NULL AND lower(trim({c})) NOT IN "
        f"({', '.join(repr(d.lower()) for t, cc, dom in ENUM_DOMAINS if t == table and cc == c for d in dom)}))"
        for c in cols) or "FALSE"
    return f"""SELECT '{table}' AS table_name,
  CAST((SELECT COUNT(*) FROM {table}) AS BIGINT) AS rows_read,
  CAST((SELECT COUNT(*) FROM {table}) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {table}))
       AS BIGINT) AS duplicates_dropped,
  CAST((SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {table}) WHERE {bad}) AS BIGINT)
    AS rows_quarantined,
  CAST((SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {table}) WHERE NOT ({bad})) AS BIGINT)
    AS rows_loaded"""


# Reference SQL (DuckDB) of the load counts.
SNAPSHOT_LOAD_COUNTS_SQL = "\nUNION ALL\n".join(_counts_sql(t) for t in TABLE_NAMES)
