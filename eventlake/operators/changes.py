"""Applying the account change log: current state, state as of a moment, and history.

A change is identified by its log sequence number; redelivered changes are identical rows.
Per account the change with the greatest sequence number decides, so the result does not
depend on arrival order, replays or how the log is split into batches. A delete stays in
effect (a tombstone) until a change with a greater sequence number arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions.frames import latest_per_key, next_in_sequence
from eventlake.functions.time import ts_lit

IMAGE_FIELDS = ["email", "name", "role", "phone", "updated_at"]
VERSION_OPS = ["r", "c", "u"]
DEFAULT_AS_OF = "2024-02-15 00:00:00"


def change_state(changes: DataFrame) -> DataFrame:
    """Per account id, the deciding change: ``id``, ``last_lsn``, ``deleted`` and the after
    image fields (NULL for a tombstone). Repeated rows count once by construction."""
    latest = latest_per_key(changes.select("id", "lsn", "op", "after"), ["id"], ["lsn"])
    return latest.select(
        "id", F.col("lsn").alias("last_lsn"), (F.col("op") == "d").alias("deleted"),
        *[F.when(F.col("op") != "d", F.col(f"after.{f}")).alias(f) for f in IMAGE_FIELDS])


def live_rows(state: DataFrame) -> DataFrame:
    """Drop tombstones and order the columns as the accounts table exposes them."""
    return state.where(~F.col("deleted")).select("id", *IMAGE_FIELDS, "last_lsn")


def apply_account_changes(changes: DataFrame) -> DataFrame:
    """The current accounts table rebuilt from the change log."""
    return live_rows(change_state(changes))


def accounts_as_of(changes: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The accounts table as it stood at ``as_of`` (changes committed at or before it)."""
    return apply_account_changes(changes.where(F.col("committed_at") <= ts_lit(as_of)))


def account_change_history(changes: DataFrame) -> DataFrame:
    """One row per version (snapshot read, insert or update) with its validity interval:
    from its commit to the commit of the account's next change of any kind. The "next
    change" is found per range of sequence numbers, so one very active account is spread
    over many tasks."""
    distinct = changes.dropDuplicates(["lsn"]).select("id", "lsn", "op", "committed_at", "after")
    return (next_in_sequence(distinct, "id", "lsn", "committed_at", "valid_to")
            .where(F.col("op").isin(*VERSION_OPS))
            .select("id", "lsn", "op", *[F.col(f"after.{f}").alias(f) for f in ["email", "name", "role", "phone"]],
                    F.col("committed_at").alias("valid_from"), "valid_to",
                    F.col("valid_to").isNull().alias("is_current")))


_LATEST = """
WITH d AS (SELECT DISTINCT ON (lsn) * FROM account_changes {where}),
w AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY lsn DESC) AS rn FROM d)
SELECT id, after.email AS email, after.name AS name, after.role AS role, after.phone AS phone,
       timezone('UTC', after.updated_at) AS updated_at, lsn AS last_lsn
FROM w WHERE rn = 1 AND op <> 'd'
"""

# What apply_account_changes returns.
APPLY_ACCOUNT_CHANGES_SQL = _LATEST.format(where="")

# What accounts_as_of returns for as_of 2024-02-15 00:00:00.
ACCOUNTS_AS_OF_SQL = _LATEST.format(where="WHERE committed_at <= TIMESTAMPTZ '2024-02-15 00:00:00+00'")

# What account_change_history returns.
ACCOUNT_CHANGE_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT ON (lsn) * FROM account_changes),
w AS (SELECT *, LEAD(committed_at) OVER (PARTITION BY id ORDER BY lsn) AS nxt FROM d)
SELECT id, lsn, op, after.email AS email, after.name AS name, after.role AS role, after.phone AS phone,
       timezone('UTC', committed_at) AS valid_from, timezone('UTC', nxt) AS valid_to, nxt IS NULL AS is_current
FROM w WHERE op IN ('r', 'c', 'u')
"""
