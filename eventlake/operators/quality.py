"""Data-quality checks: referential integrity, redelivery, row validation and duplicates."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions.frames import count_where
from eventlake.functions.keys import EVENT_PREFIX, USER_PREFIX

EVENT_STATUSES = ["published", "ongoing", "completed", "cancelled", "draft"]


# Reference columns checked by orphan_references: (source, table, column, parent kind).
REFERENCES = [
    ("gatherings.creator_id", "gatherings", "creator_id", "account"),
    ("tickets.user_id", "tickets", "user_id", "account"),
    ("registrations.user_id", "registrations", "user_id", "account"),
    ("ledger.account_id", "ledger", "account_id", "account"),
    ("tickets.event_id", "tickets", "event_id", "event"),
    ("registrations.event_id", "registrations", "event_id", "event"),
    ("ledger.event_id", "ledger", "event_id", "event"),
    ("activity_docs.event_id", "activity_docs", "event_id", "event_key"),
    ("activity_docs.user_id", "activity_docs", "user_id", "account_key"),
]


def orphan_references(gatherings: DataFrame, accounts: DataFrame, tickets: DataFrame,
                      registrations: DataFrame, ledger: DataFrame, activity: DataFrame) -> DataFrame:
    """For every reference column, the rows and distinct values naming no existing event
    or account. Documents name them as 'evt_' / 'usr_' plus the id's decimal digits.

    Each child table is scanned once: its rows emit (reference, value) pairs, which are
    counted per value (map-side combine, so a hot value is one row per task) and matched
    against the parent keys, tagged by kind, in a single join.
    """
    tables = {"gatherings": gatherings, "tickets": tickets, "registrations": registrations,
              "ledger": ledger, "activity_docs": activity}
    pairs = []
    for table, df in tables.items():
        refs = [r for r in REFERENCES if r[1] == table]
        pairs.append(df.select(F.explode(F.array(*[
            F.struct(F.lit(source).alias("source"), F.lit(kind).alias("kind"), F.col(col).cast("string").alias("v"))
            for source, _, col, kind in refs])).alias("p")).select("p.*"))
    values = (reduce(DataFrame.unionByName, pairs).where(F.col("v").isNotNull())
              .groupBy("source", "kind", "v").agg(F.count(F.lit(1)).alias("n")))
    parents = reduce(DataFrame.unionByName, [
        accounts.select(F.lit("account").alias("kind"), F.col("id").cast("string").alias("v")),
        gatherings.select(F.lit("event").alias("kind"), F.col("id").cast("string").alias("v")),
        gatherings.select(F.lit("event_key").alias("kind"),
                          F.concat(F.lit(EVENT_PREFIX), F.col("id").cast("string")).alias("v")),
        accounts.select(F.lit("account_key").alias("kind"),
                        F.concat(F.lit(USER_PREFIX), F.col("id").cast("string")).alias("v")),
    ]).where(F.col("v").isNotNull()).distinct().withColumn("found", F.lit(True))
    checked = values.join(parents, ["kind", "v"], "left").groupBy("source").agg(
        F.sum("n").cast("bigint").alias("checked"),
        F.coalesce(F.sum(F.when(F.col("found").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
        count_where(F.col("found").isNull()).alias("orphan_values"))
    sources = gatherings.sparkSession.createDataFrame([(r[0],) for r in REFERENCES], "source string")
    return sources.join(checked, "source", "left").select(
        "source", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ["checked", "orphan_rows", "orphan_values"]])


def _repeats(source: str, df: DataFrame, identity: list[str]) -> DataFrame:
    per_identity = df.groupBy(*identity).agg(F.count(F.lit(1)).alias("n"))
    return per_identity.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_records"),
        count_where(F.col("n") > 1).alias("identities_repeated"),
    ).select(F.lit(source).alias("source"), "rows", "distinct_records",
             (F.col("rows") - F.col("distinct_records")).alias("extra_copies"), "identities_repeated")


def duplicate_deliveries(activity: DataFrame, topic_log: DataFrame, changes: DataFrame) -> DataFrame:
    """How much each delivered source repeats itself: rows, distinct records, extra
    copies and identities seen more than once."""
    return reduce(DataFrame.unionByName, [
        _repeats("activity_docs", activity, ["_id"]),
        _repeats("topic_log", topic_log, ["topic", "partition", "offset"]),
        _repeats("account_changes", changes, ["lsn"]),
    ])


def validate_events(gatherings: DataFrame, accounts: DataFrame) -> DataFrame:
    """All event rows with ``failed_rules``: the names of the rules each breaks, in rule
    order (empty when the row is clean)."""
    known = accounts.select(F.col("id").alias("creator_id")).distinct().withColumn("_known", F.lit(True))
    checked = gatherings.join(known, "creator_id", "left")
    rules = [
        ("unknown_status", F.col("status").isNull() | ~F.col("status").isin(*EVENT_STATUSES)),
        ("bad_capacity", F.col("max_attendees").isNull() | (F.col("max_attendees") == 0)),
        ("overbooked", F.coalesce(F.col("current_attendees") > F.col("max_attendees"), F.lit(False))),
        ("bad_schedule", F.col("end_time").isNull() | (F.col("end_time") < F.col("start_time"))),
        ("unknown_creator", F.col("creator_id").isNull() | F.col("_known").isNull()),
    ]
    failed = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda x: x.isNotNull())
    return checked.withColumn("failed_rules", failed).select(*gatherings.columns, "failed_rules")


def event_row_validation(gatherings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Event rows breaking at least one rule, with the rules they break."""
    checked = validate_events(gatherings, accounts)
    return checked.where(F.size("failed_rules") > 0).select("id", "failed_rules")


def attendance_counter_drift(gatherings: DataFrame, registrations: DataFrame) -> DataFrame:
    """Per event: the stored attendance counter against distinct registered users."""
    regs = registrations.groupBy(F.col("event_id").alias("id")).agg(
        F.count_distinct("user_id").alias("registrants"), F.count(F.lit(1)).alias("registration_rows"))
    return (gatherings.select("id", "current_attendees").join(regs, "id", "left")
            .select("id", "current_attendees",
                    F.coalesce("registrants", F.lit(0)).cast("bigint").alias("registrants"),
                    F.coalesce("registration_rows", F.lit(0)).cast("bigint").alias("registration_rows"))
            .withColumn("drift", (F.col("current_attendees") - F.col("registrants")).cast("bigint")))


def shared_emails(accounts: DataFrame) -> DataFrame:
    """Emails held by two or more accounts once surrounding spaces and case are ignored,
    with the account ids ascending. Emails are counted first; only ids of shared ones are gathered."""
    norm = F.lower(F.trim(F.col("email")))
    named = accounts.where(F.col("email").isNotNull()).select(norm.alias("email_norm"), "id")
    shared = named.groupBy("email_norm").agg(F.count(F.lit(1)).alias("accounts")).where(F.col("accounts") >= 2)
    ids = named.join(shared, "email_norm", "left_semi").groupBy("email_norm").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    return shared.join(ids, "email_norm")


def repeat_attendees(registrations: DataFrame) -> DataFrame:
    """Users registered for two or more distinct events, with their first and last
    registration."""
    return (registrations.where(F.col("user_id").isNotNull()).groupBy("user_id")
            .agg(F.count_distinct("event_id").alias("events"), F.count(F.lit(1)).alias("registrations"),
                 F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at"))
            .where(F.col("events") >= 2))


def duplicate_registrations(registrations: DataFrame) -> DataFrame:
    """(event, user) pairs registered more than once, with the id to keep (earliest,
    then smallest id)."""
    return (registrations.where(F.col("user_id").isNotNull()).groupBy("event_id", "user_id")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.min(F.struct("created_at", "id"))["id"].alias("keep_id"),
                 F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at"))
            .where(F.col("copies") > 1))


def approx_unique_attendees_per_event(registrations: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Registration rows (exact) and approximate distinct users per event from
    fixed-size HyperLogLog++ sketches."""
    return registrations.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("registration_rows"),
        F.approx_count_distinct("user_id", rsd).alias("approx_attendees"))


# What orphan_references returns.
ORPHAN_REFERENCES_SQL = """
WITH acc AS (SELECT DISTINCT id AS k FROM accounts),
ev AS (SELECT DISTINCT id AS k FROM gatherings),
evk AS (SELECT DISTINCT 'evt_' || CAST(id AS VARCHAR) AS k FROM gatherings),
usk AS (SELECT DISTINCT 'usr_' || CAST(id AS VARCHAR) AS k FROM accounts),
refs AS (
  SELECT 'gatherings.creator_id' AS source, CAST(creator_id AS VARCHAR) AS v,
         creator_id IN (SELECT k FROM acc) AS found FROM gatherings WHERE creator_id IS NOT NULL
  UNION ALL SELECT 'tickets.user_id', CAST(user_id AS VARCHAR), user_id IN (SELECT k FROM acc)
    FROM tickets WHERE user_id IS NOT NULL
  UNION ALL SELECT 'registrations.user_id', CAST(user_id AS VARCHAR), user_id IN (SELECT k FROM acc)
    FROM registrations WHERE user_id IS NOT NULL
  UNION ALL SELECT 'ledger.account_id', CAST(account_id AS VARCHAR), account_id IN (SELECT k FROM acc)
    FROM ledger WHERE account_id IS NOT NULL
  UNION ALL SELECT 'tickets.event_id', CAST(event_id AS VARCHAR), event_id IN (SELECT k FROM ev)
    FROM tickets WHERE event_id IS NOT NULL
  UNION ALL SELECT 'registrations.event_id', CAST(event_id AS VARCHAR), event_id IN (SELECT k FROM ev)
    FROM registrations WHERE event_id IS NOT NULL
  UNION ALL SELECT 'ledger.event_id', CAST(event_id AS VARCHAR), event_id IN (SELECT k FROM ev)
    FROM ledger WHERE event_id IS NOT NULL
  UNION ALL SELECT 'activity_docs.event_id', event_id, event_id IN (SELECT k FROM evk)
    FROM activity_docs WHERE event_id IS NOT NULL
  UNION ALL SELECT 'activity_docs.user_id', user_id, user_id IN (SELECT k FROM usk)
    FROM activity_docs WHERE user_id IS NOT NULL)
SELECT source, COUNT(*) AS checked, COUNT(*) FILTER (WHERE NOT found) AS orphan_rows,
       COUNT(DISTINCT v) FILTER (WHERE NOT found) AS orphan_values
FROM refs GROUP BY source
"""

# What duplicate_deliveries returns.
DUPLICATE_DELIVERIES_SQL = """
SELECT 'activity_docs' AS source, COUNT(*) AS rows, COUNT(DISTINCT _id) AS distinct_records,
       COUNT(*) - COUNT(DISTINCT _id) AS extra_copies,
       (SELECT COUNT(*) FROM (SELECT _id FROM activity_docs GROUP BY 1 HAVING COUNT(*) > 1)) AS identities_repeated
FROM activity_docs
UNION ALL
SELECT 'topic_log', COUNT(*), COUNT(DISTINCT (topic, partition, "offset")),
       COUNT(*) - COUNT(DISTINCT (topic, partition, "offset")),
       (SELECT COUNT(*) FROM (SELECT 1 FROM topic_log GROUP BY topic, partition, "offset" HAVING COUNT(*) > 1))
FROM topic_log
UNION ALL
SELECT 'account_changes', COUNT(*), COUNT(DISTINCT lsn), COUNT(*) - COUNT(DISTINCT lsn),
       (SELECT COUNT(*) FROM (SELECT lsn FROM account_changes GROUP BY 1 HAVING COUNT(*) > 1))
FROM account_changes
"""

# What event_row_validation returns.
EVENT_ROW_VALIDATION_SQL = """
SELECT id, failed_rules FROM (
  SELECT g.id, list_filter([
      CASE WHEN g.status IS NULL OR g.status NOT IN ('published', 'ongoing', 'completed', 'cancelled', 'draft')
           THEN 'unknown_status' END,
      CASE WHEN g.max_attendees IS NULL OR g.max_attendees = 0 THEN 'bad_capacity' END,
      CASE WHEN g.current_attendees > g.max_attendees THEN 'overbooked' END,
      CASE WHEN g.end_time IS NULL OR g.end_time < g.start_time THEN 'bad_schedule' END,
      CASE WHEN g.creator_id IS NULL OR g.creator_id NOT IN (SELECT id FROM accounts WHERE id IS NOT NULL)
           THEN 'unknown_creator' END], lambda x: x IS NOT NULL) AS failed_rules
  FROM gatherings g)
WHERE len(failed_rules) > 0
"""

# What attendance_counter_drift returns.
ATTENDANCE_COUNTER_DRIFT_SQL = """
SELECT g.id, g.current_attendees, COALESCE(r.u, 0) AS registrants, COALESCE(r.n, 0) AS registration_rows,
       g.current_attendees - COALESCE(r.u, 0) AS drift
FROM gatherings g
LEFT JOIN (SELECT event_id, COUNT(DISTINCT user_id) AS u, COUNT(*) AS n FROM registrations GROUP BY 1) r
  ON r.event_id = g.id
"""

# What shared_emails returns.
SHARED_EMAILS_SQL = """
SELECT lower(trim(email)) AS email_norm, COUNT(*) AS accounts, list(id ORDER BY id) AS ids
FROM accounts WHERE email IS NOT NULL GROUP BY 1 HAVING COUNT(*) >= 2
"""

# What repeat_attendees returns.
REPEAT_ATTENDEES_SQL = """
SELECT user_id, COUNT(DISTINCT event_id) AS events, COUNT(*) AS registrations,
       timezone('UTC', MIN(created_at)) AS first_at, timezone('UTC', MAX(created_at)) AS last_at
FROM registrations WHERE user_id IS NOT NULL GROUP BY 1 HAVING COUNT(DISTINCT event_id) >= 2
"""

# What duplicate_registrations returns.
DUPLICATE_REGISTRATIONS_SQL = """
SELECT event_id, user_id, COUNT(*) AS copies, arg_min(id, (created_at, id)) AS keep_id,
       timezone('UTC', MIN(created_at)) AS first_at, timezone('UTC', MAX(created_at)) AS last_at
FROM registrations WHERE user_id IS NOT NULL GROUP BY 1, 2 HAVING COUNT(*) > 1
"""
