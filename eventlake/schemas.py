"""Declared schemas of the platform's source tables and of the broker payloads.

Sources are always read with these schemas, never inferred, so a drifted file fails
loudly instead of silently changing types downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _I, _B, _TS = T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType(), T.TimestampType()
MONEY = T.DecimalType(12, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


GATHERINGS = _struct(
    ("id", _L), ("workspace_id", _L), ("title", _S), ("description", _S), ("location", _S),
    ("start_time", _TS), ("end_time", _TS), ("status", _S), ("max_attendees", _I),
    ("current_attendees", _I), ("price", MONEY), ("currency", _S), ("is_public", _B),
    ("creator_id", _L), ("created_at", _TS), ("updated_at", _TS),
)

ACCOUNTS = _struct(
    ("id", _L), ("email", _S), ("name", _S), ("avatar", _S), ("role", _S), ("bio", _S),
    ("phone", _S), ("created_at", _TS), ("updated_at", _TS),
)

TICKETS = _struct(
    ("id", _L), ("event_id", _L), ("user_id", _L), ("tier", _S), ("price", MONEY), ("created_at", _TS),
)

REGISTRATIONS = _struct(("id", _L), ("event_id", _L), ("user_id", _L), ("created_at", _TS))

LEDGER = _struct(
    ("id", _L), ("account_id", _L), ("event_id", _L), ("amount", MONEY), ("type", _S),
    ("currency", _S), ("reference", _S), ("created_at", _TS),
)

ACTIVITY_METADATA = _struct(("page", _S), ("referrer", _S), ("device", _S), ("session_id", _S))

ACTIVITY_DOCS = _struct(
    ("_id", _S), ("event_id", _S), ("action", _S), ("user_id", _S), ("timestamp", _TS),
    ("metadata", ACTIVITY_METADATA),
)

TOPIC_LOG = _struct(
    ("topic", _S), ("partition", _I), ("offset", _L), ("key", _S), ("value", _S), ("timestamp", _TS),
)

ACCOUNT_IMAGE = _struct(
    ("id", _L), ("email", _S), ("name", _S), ("role", _S), ("phone", _S), ("updated_at", _TS),
)

ACCOUNT_CHANGES = _struct(
    ("lsn", _L), ("op", _S), ("committed_at", _TS), ("id", _L),
    ("before", ACCOUNT_IMAGE), ("after", ACCOUNT_IMAGE),
)

EVENT_VECTORS = _struct(
    ("event_id", _L), ("model", _S), ("embedding", T.ArrayType(T.FloatType(), True)), ("embedded_at", _TS),
)

SEARCH_QUERIES = _struct(
    ("query_id", _L), ("text", _S), ("embedding", T.ArrayType(T.FloatType(), True)), ("asked_at", _TS),
)

TABLES: dict[str, T.StructType] = {
    "gatherings": GATHERINGS,
    "accounts": ACCOUNTS,
    "tickets": TICKETS,
    "registrations": REGISTRATIONS,
    "ledger": LEDGER,
    "activity_docs": ACTIVITY_DOCS,
    "topic_log": TOPIC_LOG,
    "account_changes": ACCOUNT_CHANGES,
    "event_vectors": EVENT_VECTORS,
    "search_queries": SEARCH_QUERIES,
}

# Broker payload schemas per topic: (field, type, required). The analytics payload is an
# activity document with an ISO-8601 "timestamp" and a nested "metadata" object.
TOPIC_PAYLOADS: dict[str, list[tuple[str, T.DataType, bool]]] = {
    "analytics": [
        ("event_id", _S, True), ("action", _S, True), ("user_id", _S, False),
        ("timestamp", _TS, True), ("metadata", _struct(("page", _S), ("referrer", _S)), False),
    ],
    "tickets": [
        ("id", _L, True), ("event_id", _L, True), ("user_id", _L, False),
        ("price", MONEY, False), ("created_at", _TS, True),
    ],
    "events": [
        ("id", _L, True), ("status", _S, True), ("max_attendees", _I, False),
        ("current_attendees", _I, False), ("updated_at", _TS, True),
    ],
    "users": [
        ("id", _L, True), ("name", _S, False), ("email", _S, False), ("updated_at", _TS, True),
    ],
    "notifications": [
        ("user_id", _L, True), ("event_id", _L, False), ("channel", _S, True),
        ("template", _S, False), ("sent_at", _TS, True),
    ],
}
