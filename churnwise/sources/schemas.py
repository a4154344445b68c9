"""Declared schemas, key and domain metadata of the twelve bank tables.

Every table is read with the schema declared here, never inferred, so a
malformed extract fails loudly at the scan instead of silently changing types
downstream.  Ids are 64-bit, money is decimal(12,2), rates and scores are
decimal(5,2), timestamps are UTC instants.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
RATE = T.DecimalType(5, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


BANK_CUSTOMERS = _schema(
    ("customer_id", T.LongType()),
    ("name", T.StringType()),
    ("age", T.IntegerType()),
    ("gender", T.StringType()),
    ("country", T.StringType()),
    ("salary", MONEY),
    ("tenure", T.IntegerType()),
    ("prd_number", T.IntegerType()),
    ("credit_score", T.IntegerType()),
    ("created_at", T.DateType()),
)

ACCOUNTS = _schema(
    ("account_id", T.LongType()),
    ("branch_id", T.LongType()),
    ("account_type", T.StringType()),
    ("balance", MONEY),
    ("status", T.StringType()),
    ("created_at", T.DateType()),
)

ACCOUNT_HOLDERS = _schema(
    ("account_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("role", T.StringType()),
)

CREDIT_CARDS = _schema(
    ("card_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("account_id", T.LongType()),
    ("card_type", T.StringType()),
    ("credit_limit", MONEY),
    ("outstanding_balance", MONEY),
    ("status", T.StringType()),
    ("expiry_date", T.DateType()),
)

ACCOUNT_TXNS = _schema(
    ("txn_id", T.LongType()),
    ("account_id", T.LongType()),
    ("txn_type", T.StringType()),
    ("amount", MONEY),
    ("txn_date", T.TimestampType()),
    ("status", T.StringType()),
    ("reference_account", T.LongType()),
)

LOANS = _schema(
    ("loan_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("loan_type", T.StringType()),
    ("amount", MONEY),
    ("interest_rate", RATE),
    ("status", T.StringType()),
)

LOAN_PAYMENTS = _schema(
    ("payment_id", T.LongType()),
    ("loan_id", T.LongType()),
    ("amount", MONEY),
    ("payment_date", T.DateType()),
)

SUPPORT_TICKETS = _schema(
    ("ticket_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("issue_type", T.StringType()),
    ("description", T.StringType()),
    ("sentiment", T.StringType()),
    ("status", T.StringType()),
    ("created_at", T.TimestampType()),
    ("resolved_at", T.TimestampType()),
)

LOGIN_ACTIVITY = _schema(
    ("login_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("login_time", T.TimestampType()),
)

BEHAVIOR_SUMMARY = _schema(
    ("customer_id", T.LongType()),
    ("txn_count_30d", T.IntegerType()),
    ("avg_balance", MONEY),
    ("balance_drop_rate", RATE),
    ("complaint_count", T.IntegerType()),
    ("login_frequency", T.IntegerType()),
    ("churn_label", T.IntegerType()),
)

CHURN_PREDICTIONS = _schema(
    ("customer_id", T.LongType()),
    ("risk_score", RATE),
    ("last_updated", T.TimestampType()),
)

CHURN_ALERTS = _schema(
    ("alert_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("risk_score", RATE),
    ("risk_band", T.StringType()),
    ("alert_message", T.StringType()),
    ("alert_sent", T.IntegerType()),
    ("created_at", T.TimestampType()),
    ("actioned_at", T.TimestampType()),
)

SCHEMAS: dict[str, T.StructType] = {
    "bank_customers": BANK_CUSTOMERS,
    "accounts": ACCOUNTS,
    "account_holders": ACCOUNT_HOLDERS,
    "credit_cards": CREDIT_CARDS,
    "account_txns": ACCOUNT_TXNS,
    "loans": LOANS,
    "loan_payments": LOAN_PAYMENTS,
    "support_tickets": SUPPORT_TICKETS,
    "login_activity": LOGIN_ACTIVITY,
    "behavior_summary": BEHAVIOR_SUMMARY,
    "churn_predictions": CHURN_PREDICTIONS,
    "churn_alerts": CHURN_ALERTS,
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)

# Primary and unique keys: (table, key columns).
KEYS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("bank_customers", ("customer_id",)),
    ("accounts", ("account_id",)),
    ("account_holders", ("account_id", "customer_id")),
    ("credit_cards", ("card_id",)),
    ("account_txns", ("txn_id",)),
    ("loans", ("loan_id",)),
    ("loan_payments", ("payment_id",)),
    ("support_tickets", ("ticket_id",)),
    ("login_activity", ("login_id",)),
    ("behavior_summary", ("customer_id",)),
    ("churn_predictions", ("customer_id",)),
    ("churn_alerts", ("alert_id",)),
    ("churn_alerts", ("customer_id",)),
)

# Enumerated text columns and their allowed values: (table, column, domain).
ENUM_DOMAINS: tuple[tuple[str, str, tuple[str, ...]], ...] = (
    ("bank_customers", "gender", ("male", "female", "other")),
    ("accounts", "account_type", ("savings", "current")),
    ("accounts", "status", ("active", "closed")),
    ("account_holders", "role", ("primary", "secondary")),
    ("account_txns", "txn_type", ("credit", "debit", "transfer")),
    ("account_txns", "status", ("success", "failed")),
    ("support_tickets", "sentiment", ("positive", "neutral", "negative")),
    ("support_tickets", "status", ("open", "closed")),
    ("loans", "status", ("active", "closed")),
    ("credit_cards", "card_type", ("visa", "mastercard", "rupay")),
    ("credit_cards", "status", ("active", "blocked")),
    ("churn_alerts", "risk_band", ("High", "Medium", "Low")),
)

# Foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("account_holders", "account_id", "accounts", "account_id"),
    ("account_holders", "customer_id", "bank_customers", "customer_id"),
    ("credit_cards", "customer_id", "bank_customers", "customer_id"),
    ("support_tickets", "customer_id", "bank_customers", "customer_id"),
    ("loans", "customer_id", "bank_customers", "customer_id"),
    ("login_activity", "customer_id", "bank_customers", "customer_id"),
    ("behavior_summary", "customer_id", "bank_customers", "customer_id"),
    ("churn_predictions", "customer_id", "bank_customers", "customer_id"),
    ("churn_alerts", "customer_id", "bank_customers", "customer_id"),
    ("credit_cards", "account_id", "accounts", "account_id"),
    ("account_txns", "account_id", "accounts", "account_id"),
    ("loan_payments", "loan_id", "loans", "loan_id"),
)
