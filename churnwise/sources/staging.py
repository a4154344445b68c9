"""Intermediate results written once into the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from churnwise.session import shared_folder


def work_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder name under the session's shared checkpoint folder."""
    return f"{shared_folder(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


_staged: list[str] = []     # folders that stage() wrote in this process and nobody discarded


def staged_folders() -> int:
    """How many staged folders there are; marks a point for :func:`discard_staged`."""
    return len(_staged)


def discard_staged(spark: SparkSession, since: int, keep_last: bool = True) -> None:
    """Remove the folders staged after the point ``since``, once nothing reads them any more.

    The last one stays unless told otherwise: it usually holds the result.
    """
    gone = _staged[since:-1] if keep_last else _staged[since:]
    del _staged[since:since + len(gone)]
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    for folder in gone:
        path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(
            path(folder), True)


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once into the shared folder and read it back.

    Several later steps then read the files instead of repeating the work, and
    a lost executor costs only the tasks it ran.  The files live as long as the
    checkpoint folder, unless the caller discards them.
    """
    folder = work_folder(df.sparkSession, label)
    df.write.parquet(folder)
    _staged.append(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
