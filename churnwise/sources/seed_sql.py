"""Read SQL seed files: multi-row INSERT statements become typed table rows.

A statement is ``INSERT INTO table [(columns)] VALUES (...), (...);`` in any case of
letters.  Without a column list the values follow the table's columns.  A value is a
number, NULL or quoted text, in which ``''`` is a quote and a doubled backslash is one
backslash; brackets, commas, semicolons and line breaks inside quotes are text.  The last
semicolon may be missing.

A statement that is null, broken off, or names an unknown table or column is rejected
whole.  A value that does not fit its column's type is read as null.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.sources.schemas import SCHEMAS


def _texts(key: str, *fields: str) -> T.StructType:
    return T.StructType([T.StructField(f, T.LongType() if f.endswith("_id") or f == key
                                       else T.StringType()) for f in (key, *fields)])


#: Tables that only seed files deliver.
SEED_ONLY = {
    "banks": _texts("bank_id", "name", "code", "address"),
    "branches": _texts("branch_id", "bank_id", "name", "address"),
    "beneficiaries": T.StructType([T.StructField(f, T.LongType()) for f in (
        "beneficiary_id", "customer_id", "beneficiary_account")]),
}

#: Table names in seed files and here, parents before children.
SEED_TABLES = {
    "bank": "banks",
    "branch": "branches",
    "customer": "bank_customers",
    "account": "accounts",
    "account_holders": "account_holders",
    "credit_card": "credit_cards",
    "transactions": "account_txns",
    "loan": "loans",
    "loan_payments": "loan_payments",
    "support_tickets": "support_tickets",
    "login_activity": "login_activity",
    "beneficiary": "beneficiaries",
    "behavior_summary": "behavior_summary",
    "churn_predictions": "churn_predictions",
}

#: Tables whose rows get an id when they come without one.
NUMBERED = ("account_txns", "loan_payments", "support_tickets", "login_activity")

_HEAD = re.compile(r"\s*INSERT\s+INTO\s+`?(\w+)`?\s*(?:\(([^()]*)\)\s*)?VALUES\s*(?=\()", re.I)
_VALUE = re.compile(r"\s*(?:'((?:[^'\\]++|''|\\\\|\\)*+)'|([^\s'(),;]+))\s*([,)])")
_NUMBER = re.compile(r"[-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?")
_NEXT = re.compile(r"\s*,\s*(?=\()")
_END = re.compile(r"\s*;?\s*\Z")


def seed_schema(table: str) -> T.StructType:
    return SEED_ONLY.get(table) or SCHEMAS[table]


def seed_key(table: str) -> list[str]:
    """The columns that identify a row."""
    return seed_schema(table).fieldNames()[:2 if table == "account_holders" else 1]


def parse_insert(sql: str | None) -> tuple[str, list[list[str | None]]]:
    """The table of a statement and its rows, every value as text in the table's column order."""
    head = _HEAD.match(sql or "")
    if not head:
        raise ValueError("not an INSERT statement")
    table = SEED_TABLES.get(head[1].lower())
    if table is None:
        raise ValueError(f"unknown table {head[1]}")
    columns = seed_schema(table).fieldNames()
    given = columns if head[2] is None else [c.strip(" `\r\n\t").lower() for c in head[2].split(",")]
    if len(set(given)) < len(given) or not set(given) <= set(columns):
        raise ValueError(f"unknown or repeated column in {table}")
    rows, at = [], head.end()
    while True:
        row, last = [], ","
        at += 1   # the opening bracket
        while last == ",":
            value = _VALUE.match(sql, at)
            if not value:
                raise ValueError(f"broken off or unreadable at character {at}")
            text, bare, last = value.groups()
            if text is not None:
                row.append(re.sub(r"''|\\\\", lambda m: m[0][0], text))
            elif bare.upper() == "NULL":
                row.append(None)
            elif _NUMBER.fullmatch(bare):
                row.append(bare)
            else:
                raise ValueError(f"neither number, text nor NULL: {bare[:40]}")
            at = value.end()
        if len(row) != len(given):
            raise ValueError(f"{len(row)} values for {len(given)} columns")
        named = dict(zip(given, row))
        rows.append([named.get(c) for c in columns])
        more = _NEXT.match(sql, at)
        if not more:
            break
        at = more.end()
    if not _END.match(sql, at):
        raise ValueError(f"broken off or unreadable at character {at}")
    return table, rows


def seed_rows(statements: DataFrame) -> DataFrame:
    """Every row of the statements, and one row with a ``problem`` per rejected statement.

    Columns: table_name, statement_id, file_name, statement_no, position, fields (texts in
    the table's column order), problem.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 64):
                out = []
                for s in batch.slice(first, 64).to_pylist():
                    sql = s.pop("sql_text")
                    try:
                        table, rows = parse_insert(sql)
                    except ValueError as e:
                        out.append(s | {"table_name": "rejected", "problem": str(e)})
                        continue
                    out += [s | {"table_name": table, "position": i, "fields": row}
                            for i, row in enumerate(rows)]
                yield pa.RecordBatch.from_pylist(out, schema=shape)

    shape = pa.schema([("table_name", pa.string()), ("statement_id", pa.int64()),
                       ("file_name", pa.string()), ("statement_no", pa.int64()),
                       ("position", pa.int64()), ("fields", pa.list_(pa.string())),
                       ("problem", pa.string())])
    chosen = statements.select("statement_id", "file_name",
                               F.col("statement_no").cast("long").alias("statement_no"), "sql_text")
    return chosen.dropDuplicates(["statement_id"]).mapInArrow(
        read, "table_name string, statement_id long, file_name string, statement_no long, "
              "position long, fields array<string>, problem string")


def typed_rows(rows: DataFrame, table: str) -> DataFrame:
    """One table's rows with its declared types, after ``statement_id`` and ``position``.

    Of rows with one key only the first counts.  Rows that still need an id all stay.
    """
    schema, key = seed_schema(table), seed_key(table)
    typed = rows.where(F.col("table_name") == table).select("statement_id", "position", *(
        F.col("fields")[i].try_cast(f.dataType).alias(f.name) for i, f in enumerate(schema.fields)))
    known = typed.where(" AND ".join(f"{k} IS NOT NULL" for k in key))
    first = known.groupBy(*key).agg(F.min(F.struct("statement_id", "position", *(
        c for c in schema.fieldNames() if c not in key))).alias("row"))
    first = first.select("row.*", *key).select(typed.columns)
    return first.unionByName(typed.where(F.col(key[0]).isNull())) if table in NUMBERED else first
