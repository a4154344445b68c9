"""Entry points of the data-quality reports and the behaviour derivation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from churnwise.functions.columns import AS_OF
from churnwise.operators import quality
from churnwise.operators.behavior import derive_behavior
from churnwise.plans.scoring_runs import new_store
from churnwise.session import configure
from churnwise.sources.schemas import BEHAVIOR_SUMMARY
from churnwise.sources.store import SnapshotStore
from churnwise.sources.tables import BankTables


def dq_customer_rules(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_customers(BankTables.from_folder(configure(spark), folder).customers)


def dq_patch_rules(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_customers(BankTables.from_folder(configure(spark), folder).customers,
                                   partial=True)


def dq_pk_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return quality.pk_duplicates(BankTables.from_folder(configure(spark), folder))


def dq_enum_domains(spark: SparkSession, folder: str) -> DataFrame:
    return quality.enum_domains(BankTables.from_folder(configure(spark), folder))


def dq_fk_orphans(spark: SparkSession, folder: str) -> DataFrame:
    return quality.fk_orphans(BankTables.from_folder(configure(spark), folder))


def publish_behavior(store: SnapshotStore, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Derive behaviour from raw activity and publish it as the behaviour table."""
    def publish(base: int) -> int:
        derived = store.stage(derive_behavior(store.tables(base), as_of), "behavior")
        typed = derived.select(*[derived[f.name].cast(f.dataType).alias(f.name)
                                 for f in BEHAVIOR_SUMMARY.fields])
        return store.commit({"behavior_summary": typed, "behavior_derived": derived}, since=base,
                            reads=["bank_customers"])

    return store.read_any("behavior_derived", store.run(publish))


def behavior_derived(spark: SparkSession, folder: str) -> DataFrame:
    return publish_behavior(new_store(spark, folder, "behavior"))
