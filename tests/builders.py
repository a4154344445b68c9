"""Small hand-built bank tables for unit tests (all names and values are made up)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from churnwise.sources.schemas import SCHEMAS
from churnwise.sources.tables import BankTables

D = Decimal


def customer(cid, name="Test Person", age=30, gender="male", country="India", salary="50000.00",
             tenure=3, prd=2, credit=650, created=dt.date(2022, 1, 1)):
    return (cid, name, age, gender, country, None if salary is None else D(salary), tenure, prd,
            credit, created)


def tables(spark, **rows) -> BankTables:
    """BankTables from lists of row tuples; missing tables are empty."""
    frames = {name: spark.createDataFrame(rows.get(name, []), SCHEMAS[name])
              for name in SCHEMAS}
    return BankTables.from_frames(spark, frames)
