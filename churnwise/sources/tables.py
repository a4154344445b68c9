"""Typed access to the bank tables of one snapshot folder.

``BankTables`` hands out one lazily read DataFrame per table.  Each scan uses
the declared schema, so Catalyst can prune columns and push filters into the
Parquet reader; nothing is read until a query needs it.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from churnwise.sources.schemas import SCHEMAS


def read_jdbc_table(spark: SparkSession, url: str, name: str, properties: dict[str, str],
                    source_name: str | None = None, partitions: int = 0,
                    bounds: tuple[int, int] | None = None) -> DataFrame:
    """Read one bank table from a relational database with the declared schema.

    With ``partitions`` and ``bounds`` the read is split into parallel range
    queries on the table's first (id) column; the values are then cast to the
    declared types, so downstream jobs see the same schema as from Parquet.
    Connection details (user, password, driver) come in ``properties``.
    """
    schema = SCHEMAS[name]
    key = schema.fieldNames()[0]
    reader = spark.read.format("jdbc").option("url", url).option(
        "dbtable", source_name or name)
    for k, v in properties.items():
        reader = reader.option(k, v)
    if partitions and bounds:
        reader = (reader.option("partitionColumn", key).option("numPartitions", partitions)
                  .option("lowerBound", bounds[0]).option("upperBound", bounds[1]))
    raw = reader.load()
    return raw.select(*[raw[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the table's declared schema."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    return spark.read.schema(SCHEMAS[name]).parquet(path)


class BankTables:
    """The twelve bank tables, read on first use.

    Build it from a folder of ``<table>.parquet`` files (:meth:`from_folder`),
    from a database over JDBC (:meth:`from_jdbc`) or from ready DataFrames
    (:meth:`from_frames`: tests, snapshots, or the output of an earlier job).
    ``replace`` returns a copy with some tables swapped, which is how jobs
    chain their state changes.  Tables never given read as empty.
    """

    def __init__(self, spark: SparkSession, frames: Mapping[str, DataFrame] | None = None,
                 loader: Callable[[str], DataFrame] | None = None):
        self.spark = spark
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self._loader = loader

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "BankTables":
        return cls(spark, loader=lambda name: read_table(spark, folder, name))

    @classmethod
    def from_jdbc(cls, spark: SparkSession, url: str, properties: dict[str, str],
                  names: dict[str, str] | None = None) -> "BankTables":
        """Tables read over JDBC on first use (``names`` maps a table to its source name)."""
        names = names or {}
        return cls(spark, loader=lambda name: read_jdbc_table(spark, url, name, properties,
                                                              names.get(name)))

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: Mapping[str, DataFrame]) -> "BankTables":
        return cls(spark, frames=frames)

    def table(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise KeyError(f"unknown bank table {name!r}")
        if name not in self._frames:
            if self._loader is None:
                self._frames[name] = self.spark.createDataFrame([], SCHEMAS[name])
            else:
                self._frames[name] = self._loader(name)
        return self._frames[name]

    def replace(self, **frames: DataFrame) -> "BankTables":
        merged = dict(self._frames)
        merged.update(frames)
        return BankTables(self.spark, frames=merged, loader=self._loader)

    # Named accessors keep call sites short and readable.
    @property
    def customers(self) -> DataFrame:
        return self.table("bank_customers")

    @property
    def accounts(self) -> DataFrame:
        return self.table("accounts")

    @property
    def holders(self) -> DataFrame:
        return self.table("account_holders")

    @property
    def cards(self) -> DataFrame:
        return self.table("credit_cards")

    @property
    def txns(self) -> DataFrame:
        return self.table("account_txns")

    @property
    def loans(self) -> DataFrame:
        return self.table("loans")

    @property
    def payments(self) -> DataFrame:
        return self.table("loan_payments")

    @property
    def tickets(self) -> DataFrame:
        return self.table("support_tickets")

    @property
    def logins(self) -> DataFrame:
        return self.table("login_activity")

    @property
    def behavior(self) -> DataFrame:
        return self.table("behavior_summary")

    @property
    def predictions(self) -> DataFrame:
        return self.table("churn_predictions")

    @property
    def alerts(self) -> DataFrame:
        return self.table("churn_alerts")
