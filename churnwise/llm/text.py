"""Column expressions and settings shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: ASCII white space: blank, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The runs of characters between ASCII white space; null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS), "")


def run_hashes(tokens: str, length: int) -> Column:
    """A 64-bit hash of the ``length`` tokens from each place on; empty for fewer tokens.

    Tokens are read one by one because a slice would copy the whole array each time.
    """
    count = F.size(tokens) - length + 1
    return F.when(count >= 1, F.transform(
        F.sequence(F.lit(0), count - 1),
        lambda i: F.xxhash64(*(F.get(tokens, i + k) for k in range(length))))
    ).otherwise(F.array().cast("array<long>"))


def bound_batches(spark: SparkSession, rows: int = 500, size: int = 2 << 20) -> None:
    """From now on, send at most ``rows`` rows or ``size`` bytes at a time to Python.

    For operators that return before their texts are read.  Smaller settings stay.
    """
    for key, most in (("maxRecordsPerBatch", rows), ("maxBytesPerBatch", size)):
        key = f"spark.sql.execution.arrow.{key}"
        now = int(spark.conf.get(key).rstrip("b"))
        if now <= 0 or now > most:
            spark.conf.set(key, str(most))


@contextmanager
def arrow_rows(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """Send at most ``rows`` texts at a time to Python in the jobs run inside.

    Spark's 10,000 rows of whole texts take tens of MB in the JVM and again in
    every Python worker.  The session's own setting comes back afterwards.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, str(rows))
    try:
        yield
    finally:
        spark.conf.set(key, before)
