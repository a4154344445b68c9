"""The ranked customer list as a published table, from which a page reads only its own rows.

Ranking the customers anew for every page joins all customers with all scores.  Here
every customer's list row is written once with its position in the list, in files that
follow the positions, so a page is a short range of one column and Parquet's statistics
lead to it.  Risk bands follow each other in the list: a page of one band is the same
kind of range, counted from the band's first position.

The table of bands also names the files that the list was made from.  Once any of them
has been replaced, pages are ranked from the tables until the list is published again,
so a page never shows old scores.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators.ids import with_sequential_ids
from churnwise.operators.reporting import (BANDS, LIST_COLUMNS, check_page, customer_360,
                                           customer_360_sql, customer_list)
from churnwise.plans.scoring_runs import new_store
from churnwise.sources.store import RECENT, SnapshotStore

RANKING, RANKING_BANDS = "customer_ranking", "customer_ranking_bands"
SOURCES = ("bank_customers", "account_holders", "accounts", "credit_cards", "behavior_summary",
           "churn_predictions", RECENT["churn_predictions"])

CUSTOMER_RANKING_SQL = f"""
SELECT {", ".join(LIST_COLUMNS)},
       row_number() OVER (ORDER BY risk_score DESC, customer_id) AS position
FROM ({customer_360_sql()})
"""


def _made_from(store: SnapshotStore, version: int) -> str:
    """The files that hold the list's source tables in a version."""
    files = store.manifest(version)["tables"]
    return json.dumps([files.get(name) for name in SOURCES])


def publish_ranking(store: SnapshotStore) -> DataFrame:
    """Publish every customer's list row with its ``position`` (from 1); return the rows."""
    def publish(base: int) -> int:
        rows = customer_360(store.tables(base)).select(*LIST_COLUMNS)
        order = [F.col("risk_score").desc(), F.col("customer_id").asc()]
        ranked = with_sequential_ids(rows, order, 0, "position").select(*LIST_COLUMNS, "position")
        bands = (ranked.groupBy("risk_band")
                 .agg(F.min("position").alias("first"), F.max("position").alias("last"))
                 .withColumn("made_from", F.lit(_made_from(store, base))))
        return store.commit({RANKING: ranked, RANKING_BANDS: bands}, since=base, reads=SOURCES)

    return store.read_any(RANKING, store.run(publish))


def customer_page(store: SnapshotStore, band: str | None = None, limit: int = 500,
                  offset: int = 0) -> DataFrame:
    """The page that ``reporting.customer_list`` gives, read from the published list.

    Without a list that is up to date, the page is ranked from the tables.
    """
    check_page(limit, offset)
    if band not in (None, *BANDS):
        raise ValueError(f"band must be one of {BANDS}, got {band!r}")
    version = store.latest()
    stored = store.read_any(RANKING_BANDS, version)
    bands = {} if stored is None else {r["risk_band"]: r for r in stored.collect()}  # at most three
    if not bands or {r["made_from"] for r in bands.values()} != {_made_from(store, version)}:
        return customer_list(store.tables(version), band, limit, offset)
    own = [r for name, r in bands.items() if band in (None, name)]
    start = min((r["first"] for r in own), default=1) + offset
    end = min(start + limit - 1, max((r["last"] for r in own), default=0))
    return (store.read_any(RANKING, version).where(F.col("position").between(start, end))
            .orderBy("position").select(*LIST_COLUMNS))


def customer_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return publish_ranking(new_store(spark, folder, "ranking"))
