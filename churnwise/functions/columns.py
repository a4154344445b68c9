"""Column expressions shared by every job.

All of them are built-in Catalyst expressions, so they stay inside whole-stage
code generation; none needs a Python worker.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The run instant every job uses for "now" unless told otherwise.
AS_OF = dt.datetime(2024, 1, 31, 0, 0, 0)

# Risk band cut points on the 0-100 score scale.
HIGH_RISK = 75
MEDIUM_RISK = 40


def folded(col: str | Column) -> Column:
    """Text compared the lenient way: surrounding blanks removed, lower case."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c))


def is_value(col: str | Column, value: str) -> Column:
    """``col`` equals ``value`` ignoring case and surrounding blanks; null is false."""
    return F.coalesce(folded(col) == F.lit(value.lower()), F.lit(False))


def risk_band(score: str | Column, missing: str | None = "Low") -> Column:
    """High (>= 75), Medium (>= 40), else Low; a null score gives ``missing``."""
    s = F.col(score) if isinstance(score, str) else score
    return (F.when(s.isNull(), F.lit(missing))
            .when(s >= HIGH_RISK, F.lit("High"))
            .when(s >= MEDIUM_RISK, F.lit("Medium"))
            .otherwise(F.lit("Low")))


def as_timestamp(value: dt.datetime | Column) -> Column:
    """A timestamp literal for a run instant (or the column unchanged).

    Built from text, so it is read in the session time zone (UTC for every
    job) whatever the time zone of the Python process.
    """
    if isinstance(value, Column):
        return value
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast(T.TimestampType())


def as_date(value: dt.datetime | dt.date) -> Column:
    day = value.date() if isinstance(value, dt.datetime) else value
    return F.lit(day).cast(T.DateType())


def round_half_even(col: Column, digits: int) -> Column:
    """Round a double to ``digits`` decimals, halves to even, as numpy does.

    ``rint(x * 10^d) / 10^d`` is the exact numpy recipe, which keeps scores
    bit-identical with the scorer the bank ran before.
    """
    scale = float(10 ** digits)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def decimal(col: Column, precision: int, scale: int) -> Column:
    return col.cast(T.DecimalType(precision, scale))


def score_text(col: Column) -> Column:
    """A decimal(5,2) score printed with two decimals, e.g. ``75.50``."""
    return decimal(col, 5, 2).cast(T.StringType())


def cents_total(col: str | Column) -> Column:
    """Aggregate: exact sum of a scale-2 decimal as whole cents (bigint)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum((c * F.lit(100)).cast(T.LongType()))


def mean_half_up(cents: Column, n: Column, precision: int = 9) -> Column:
    """Exact mean of cent amounts, rounded half away from zero to 2 decimals.

    Works on the (cents total, count) pair in integer arithmetic, so the
    rounding is exact for any group size; a plain ``avg`` over decimals rounds
    twice once groups hold millions of rows.  Null when ``n`` is 0.
    """
    magnitude = floor_div(F.abs(cents) * 2 + n, n * 2)
    rounded = F.signum(cents).cast(T.LongType()) * magnitude
    return F.when(n > 0, (rounded.cast(T.DecimalType(20, 0)) / F.lit(100))
                  .cast(T.DecimalType(precision, 2)))


def floor_div(a: Column, b: Column) -> Column:
    """Exact integer division of non-negative bigints (no detour through double)."""
    exact = (a - F.pmod(a, b)).cast(T.DecimalType(38, 0)) / b.cast(T.DecimalType(38, 0))
    return exact.cast(T.LongType())
