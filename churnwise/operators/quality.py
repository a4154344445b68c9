"""Data-quality checks: request rules, key uniqueness, enum domains, orphans.

Each check is one aggregation per table (or one anti join per foreign key),
so a report over all twelve tables costs a handful of scans; the per-table
results are unioned into one small report.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.sources.schemas import ENUM_DOMAINS, FOREIGN_KEYS, KEYS
from churnwise.sources.tables import BankTables

GENDERS = ("male", "female", "other")


def _outside(col: str, low: float, high: float) -> Column:
    return (F.col(col) < low) | (F.col(col) > high)


def _length_outside(col: str, low: int, high: int) -> Column:
    n = F.char_length(F.col(col))
    return (n < low) | (n > high)


def _rules() -> list[tuple[str, str, Column]]:
    """(rule name, checked column, broken-when condition on a non-null value)."""
    return [
        ("name_length", "name", _length_outside("name", 1, 100)),
        ("age_range", "age", _outside("age", 18, 100)),
        ("gender_value", "gender", ~F.col("gender").isin(*GENDERS)),
        ("country_length", "country", _length_outside("country", 2, 50)),
        ("salary_min", "salary", F.col("salary") < 0),
        ("tenure_range", "tenure", _outside("tenure", 0, 50)),
        ("products_range", "prd_number", _outside("prd_number", 1, 10)),
        ("credit_range", "credit_score", _outside("credit_score", 300, 900)),
    ]


def failed_rules(partial: bool = False) -> Column:
    """Array of broken rule names, in rule order (empty when all pass).

    Creation requests (``partial=False``) fail a rule on a null value; update
    requests (``partial=True``) let a null field pass every rule.
    """
    checks = []
    for name, col, broken in _rules():
        if partial:
            fails = F.col(col).isNotNull() & broken
        else:
            fails = F.col(col).isNull() | broken
        checks.append(F.when(F.coalesce(fails, F.lit(True)), F.lit(name)))
    return F.array_compact(F.array(*checks))


def check_customers(requests: DataFrame, partial: bool = False,
                    key: str = "customer_id") -> DataFrame:
    """key, valid, failed_rules for each request row."""
    return (requests.select(key, failed_rules(partial).alias("failed_rules"))
            .select(key, (F.size("failed_rules") == 0).alias("valid"), "failed_rules"))


def pk_duplicates(tables: BankTables) -> DataFrame:
    """Per key: key values held by more than one row, and rows beyond one per value."""
    reports = []
    for table, cols in KEYS:
        df = tables.table(table).select(*cols)
        for c in cols:
            df = df.where(F.col(c).isNotNull())
        per_key = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
        reports.append(per_key.agg(
            F.count(F.when(F.col("_n") > 1, 1)).alias("duplicate_keys"),
            F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast(T.LongType()).alias("extra_rows"),
        ).select(F.lit(table).alias("table_name"), F.lit(",".join(cols)).alias("key_columns"),
                 "duplicate_keys", "extra_rows"))
    return reduce(DataFrame.unionByName, reports)


def enum_domains(tables: BankTables) -> DataFrame:
    """Per enumerated column: nulls, values outside the domain, exactly and folded."""
    by_table: dict[str, list[tuple[str, tuple[str, ...]]]] = {}
    for table, col, domain in ENUM_DOMAINS:
        by_table.setdefault(table, []).append((col, domain))
    reports = []
    for table, columns in by_table.items():
        counts = []
        for col, domain in columns:
            value = F.col(col)
            folded_domain = [d.lower() for d in domain]
            counts.append(F.struct(
                F.lit(col).alias("column_name"),
                F.count(F.when(value.isNull(), 1)).alias("null_rows"),
                F.count(F.when(value.isNotNull() & ~value.isin(*domain), 1)).alias("bad_rows"),
                F.count(F.when(value.isNotNull()
                               & ~F.lower(F.trim(value)).isin(*folded_domain), 1))
                .alias("bad_rows_folded")))
        # One row with all columns' counts, so each table is scanned once.
        reports.append(tables.table(table).agg(F.array(*counts).alias("counts"))
                       .select(F.lit(table).alias("table_name"), F.inline("counts")))
    return reduce(DataFrame.unionByName, reports)


def fk_orphans(tables: BankTables) -> DataFrame:
    """Per foreign key: child rows whose non-null value finds no parent row."""
    reports = []
    for child, child_col, parent, parent_col in FOREIGN_KEYS:
        # Child rows are counted per distinct value first (map-side partial
        # aggregation), so a hot value costs one row in the anti join.
        values = (tables.table(child).select(F.col(child_col).alias("_k"))
                  .where(F.col("_k").isNotNull())
                  .groupBy("_k").agg(F.count(F.lit(1)).alias("_rows")))
        parents = tables.table(parent).select(F.col(parent_col).alias("_k")).distinct()
        orphans = values.join(parents, "_k", "left_anti")
        reports.append(orphans.agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast(T.LongType())
                                   .alias("orphan_rows")).select(
            F.lit(f"{child}.{child_col}").alias("child"),
            F.lit(f"{parent}.{parent_col}").alias("parent"), "orphan_rows"))
    return reduce(DataFrame.unionByName, reports)


# Reference SQL (DuckDB) for the quality reports.
def _rules_sql(partial: bool) -> str:
    rules = [
        ("name_length", "name", "length(name) < 1 OR length(name) > 100"),
        ("age_range", "age", "age < 18 OR age > 100"),
        ("gender_value", "gender", "gender NOT IN ('male', 'female', 'other')"),
        ("country_length", "country", "length(country) < 2 OR length(country) > 50"),
        ("salary_min", "salary", "salary < 0"),
        ("tenure_range", "tenure", "tenure < 0 OR tenure > 50"),
        ("products_range", "prd_number", "prd_number < 1 OR prd_number > 10"),
        ("credit_range", "credit_score", "credit_score < 300 OR credit_score > 900"),
    ]
    parts = []
    for name, col, broken in rules:
        cond = (f"({col} IS NOT NULL AND ({broken}))" if partial
                else f"({col} IS NULL OR ({broken}))")
        parts.append(f"CASE WHEN {cond} THEN '{name}' END")
    return "list_filter([" + ", ".join(parts) + "], lambda x: x IS NOT NULL)"


def customer_rules_sql(partial: bool = False) -> str:
    return f"""
SELECT customer_id, len(r) = 0 AS valid, r AS failed_rules
FROM (SELECT customer_id, {_rules_sql(partial)} AS r FROM bank_customers)
"""


def pk_duplicates_sql() -> str:
    parts = []
    for table, cols in KEYS:
        key = ", ".join(cols)
        nn = " AND ".join(f"{c} IS NOT NULL" for c in cols)
        parts.append(f"""SELECT '{table}' AS table_name, '{",".join(cols)}' AS key_columns,
  CAST(COUNT(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicate_keys,
  CAST(COALESCE(SUM(n - 1), 0) AS BIGINT) AS extra_rows
FROM (SELECT {key}, COUNT(*) AS n FROM {table} WHERE {nn} GROUP BY {key})""")
    return "\nUNION ALL\n".join(parts)


def enum_domains_sql() -> str:
    parts = []
    for table, col, domain in ENUM_DOMAINS:
        exact = ", ".join(f"'{d}'" for d in domain)
        folded = ", ".join(f"'{d.lower()}'" for d in domain)
        parts.append(f"""SELECT '{table}' AS table_name, '{col}' AS column_name,
  CAST(COUNT(*) FILTER (WHERE {col} IS NULL) AS BIGINT) AS null_rows,
  CAST(COUNT(*) FILTER (WHERE {col} IS NOT NULL AND {col} NOT IN ({exact})) AS BIGINT) AS bad_rows,
  CAST(COUNT(*) FILTER (WHERE {col} IS NOT NULL AND lower(trim({col})) NOT IN ({folded}))
       AS BIGINT) AS bad_rows_folded
FROM {table}""")
    return "\nUNION ALL\n".join(parts)


def fk_orphans_sql() -> str:
    parts = []
    for child, ccol, parent, pcol in FOREIGN_KEYS:
        parts.append(f"""SELECT '{child}.{ccol}' AS child, '{parent}.{pcol}' AS parent,
  CAST(COUNT(*) AS BIGINT) AS orphan_rows
FROM {child} c WHERE c.{ccol} IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pcol} = c.{ccol})""")
    return "\nUNION ALL\n".join(parts)
