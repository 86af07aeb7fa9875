"""Declared schemas of every input table.

Scans always use these instead of inferring, so a file with a missing or
differently typed column fails loudly or reads as null rather than silently
changing a count.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, typ, True) for name, typ in cols])


MERCHANTS = _schema(
    ("id", LongType()), ("name", StringType()), ("is_active", BooleanType()), ("is_deleted", BooleanType())
)

CRM_CREDENTIALS = _schema(
    ("id", LongType()),
    ("client_id", LongType()),
    ("crm_id", IntegerType()),
    ("crm_name", StringType()),
    ("created_at", TimestampNTZType()),
)

MERCHANT_STATUS = _schema(
    ("client_id", LongType()),
    ("timezone", StringType()),
    ("data_verified", BooleanType()),
    ("updated_at", TimestampNTZType()),
)

# Columns written by the landing job into every snapshot file.
LANDING_FILE_COLUMNS = ("ORDER_ID", "TRANSACTION_ID", "DATE_OF_SALE", "IS_TEST", "BILL_EMAIL")

LANDING_FILE = _schema(*[(c, StringType()) for c in LANDING_FILE_COLUMNS])

LANDING_SNAPSHOTS = _schema(
    ("client_id", LongType()),
    ("folder_day", DateType()),
    ("source", StringType()),
    ("file_path", StringType()),
    ("row_index", LongType()),
    *[(c, StringType()) for c in LANDING_FILE_COLUMNS],
)

ORDER_VERSIONS = _schema(
    ("client_id", LongType()),
    ("order_id", StringType()),
    ("date_of_sale", DateType()),
    ("end_date", DateType()),
    ("is_test", BooleanType()),
    ("is_exclude", BooleanType()),
    ("is_test_actual", StringType()),
    ("updated_at", TimestampNTZType()),
)

MIRROR_ORDERS = _schema(
    ("client_id", LongType()),
    ("order_id", StringType()),
    ("date_of_sale", DateType()),
    ("end_date", DateType()),
    ("is_test", ByteType()),
    ("is_exclude", ByteType()),
)

ENRICHED_ORDERS = _schema(
    ("client_id", LongType()),
    ("order_id", StringType()),
    ("kind", StringType()),
    ("row_kind", StringType()),
    ("refund_type", StringType()),
    ("date_of_sale", DateType()),
    ("date", DateType()),
    ("is_approved", BooleanType()),
    ("order_total", MONEY),
    ("is_test", ByteType()),
    ("is_exclude", ByteType()),
)

STAGING_ROWS = _schema(
    ("client_id", LongType()),
    ("feed", StringType()),
    ("txn_id", LongType()),
    ("txn_type", StringType()),
    ("created_at", TimestampNTZType()),
    ("end_date", DateType()),
)

FEED_RESPONSES = _schema(
    ("client_id", LongType()),
    ("feed", StringType()),
    ("day", DateType()),
    ("slice", StringType()),
    ("page", IntegerType()),
    ("http_status", IntegerType()),
    ("body", StringType()),
    ("fetched_at", TimestampNTZType()),
)

# A repeated fetch of a merchant-day; its number counts from 2.
FEED_REFETCHES = StructType([*FEED_RESPONSES.fields, StructField("attempt", IntegerType(), True)])

DISPUTE_EVENTS = _schema(
    ("event_id", LongType()),
    ("client_id", LongType()),
    ("kind", StringType()),
    ("event_date", DateType()),
    ("source", StringType()),
    ("recorded_at", TimestampNTZType()),
)

BILLING_SUBSCRIPTIONS = _schema(
    ("client_id", LongType()),
    ("customer_ref", StringType()),
    ("subscription_id", StringType()),
    ("body", StringType()),
)

ACCOUNT_RECORDS = _schema(("record_id", StringType()), ("position", LongType()), ("fields", StringType()))

TABLES: dict[str, StructType] = {
    "merchants": MERCHANTS,
    "crm_credentials": CRM_CREDENTIALS,
    "merchant_status": MERCHANT_STATUS,
    "landing_snapshots": LANDING_SNAPSHOTS,
    "order_versions": ORDER_VERSIONS,
    "mirror_orders": MIRROR_ORDERS,
    "enriched_orders": ENRICHED_ORDERS,
    "staging_rows": STAGING_ROWS,
    "feed_responses": FEED_RESPONSES,
    "feed_refetches": FEED_REFETCHES,
    "peak_responses": FEED_RESPONSES,
    "dispute_events": DISPUTE_EVENTS,
    "billing_subscriptions": BILLING_SUBSCRIPTIONS,
    "account_records": ACCOUNT_RECORDS,
}

# The per-merchant copy tables: a merchant with no row in one of these has no
# readable copy, so its counts there are unavailable rather than zero.
TENANT_TABLES = ("order_versions", "staging_rows", "mirror_orders", "enriched_orders")
