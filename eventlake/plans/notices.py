"""Telling everyone concerned that an event is cancelled, once."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.time import as_timestamp
from eventlake.operators import topics as topic_ops
from eventlake.operators.topics import verdict_sql
from eventlake.session import new_run_dir, use_utc
from eventlake.sources import lake
from eventlake.sources.tables import Tables
from eventlake.sources.topics import publish_messages, read_messages

DEFAULT_AS_OF = "2024-04-01 00:00:00"
TOPIC = "notifications"


def cancellation_recipients(records: DataFrame, registrations: DataFrame, tickets: DataFrame) -> DataFrame:
    """Each (event_id, user_id) once: known users with a registration or ticket for an event whose
    latest state on the events topic is ``cancelled``."""
    cancelled = topic_ops.latest_events_from_topic(records).where("status = 'cancelled'").select(F.col("id").alias("event_id"))
    people = registrations.select("event_id", "user_id").unionByName(tickets.select("event_id", "user_id"))
    return people.where("user_id IS NOT NULL").join(cancelled, "event_id", "left_semi").distinct()


def send_notices(spark: SparkSession, recipients: DataFrame, root: str, as_of=DEFAULT_AS_OF, fmt: str = "json",
                 options: dict | None = None) -> None:
    """Publish one message per event and recipient to the notifications topic, and never a second one.

    New notices are first written to the lake table ``notices`` with the id of this run, so each has
    exactly one run. Then every run without a receipt is published, and gets its receipt. After a stop
    between the two, the next call looks into the sink: a folder of files shows whether the run's
    messages arrived, since Spark makes a job's files visible at its end. Kafka does not tell; there
    such a run is sent again, and consumers have to drop the repeated key and event.
    """
    table, receipts, sink = f"{root}/notices", f"{root}/receipts", f"{root}/topics"
    lake.append_new(spark, table, recipients.select("event_id", "user_id", F.lit(uuid.uuid4().hex).alias("run_id"), F.lit(
        as_timestamp(as_of).isoformat() + "Z").alias("sent_at")), ["event_id", "user_id"])
    notices = lake.read_lake(spark, table)
    for (run_id,) in notices.select("run_id").distinct().collect():
        if lake.exists(spark, f"{receipts}/{run_id}"):
            continue
        if fmt == "kafka" or not lake.exists(spark, f"{sink}/topic={TOPIC}/run_id={run_id}"):
            value = F.to_json(F.struct("user_id", "event_id", F.lit("push").alias("channel"), F.lit("cancellation").alias("template"), "sent_at"))
            messages = notices.where(F.col("run_id") == run_id).select(F.col("user_id").cast("string").alias("key"), value.alias("value"))
            publish_messages(messages, TOPIC, sink, fmt, options, run_id)
        lake.touch(spark, f"{receipts}/{run_id}")


def cancellation_notices(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, root: str | None = None) -> DataFrame:
    """Notify the people of all cancelled events and return every message of the sink, decoded."""
    use_utc(spark)
    t, root = Tables(spark, base), root or new_run_dir(spark, "notices")
    send_notices(spark, cancellation_recipients(t.topic_log, t.registrations, t.tickets), root, as_of)
    if not lake.exists(spark, f"{root}/topics"):
        return spark.createDataFrame([], "key string, user_id long, event_id long, channel string, template string, sent_at timestamp")
    sent = read_messages(spark, f"{root}/topics", TOPIC)
    return sent.select("key", topic_ops.decoded(F.col("value"), TOPIC)["payload"].alias("p")).select(
        "key", "p.user_id", "p.event_id", "p.channel", "p.template", "p.sent_at")


# What cancellation_notices returns for as_of 2024-04-01.
CANCELLATION_NOTICES_SQL = f"""
WITH r AS (SELECT DISTINCT ON (partition, "offset") *, CASE WHEN json_valid(value) THEN value END AS j
           FROM topic_log WHERE topic = 'events'),
e AS (SELECT CAST(json_extract(j, '$.id') AS BIGINT) AS id, json_extract_string(j, '$.status') AS status,
             ROW_NUMBER() OVER (PARTITION BY CAST(json_extract(j, '$.id') AS BIGINT) ORDER BY
                 CAST(json_extract_string(j, '$.updated_at') AS TIMESTAMPTZ) DESC, timestamp DESC, partition DESC, "offset" DESC) AS rn
      FROM r WHERE {verdict_sql('events')} = 'ok'),
p AS (SELECT event_id, user_id FROM registrations UNION SELECT event_id, user_id FROM tickets)
SELECT CAST(user_id AS VARCHAR) AS key, user_id, event_id, 'push' AS channel, 'cancellation' AS template,
       TIMESTAMP '2024-04-01 00:00:00' AS sent_at
FROM p JOIN e ON e.id = p.event_id AND e.rn = 1 AND e.status = 'cancelled' WHERE user_id IS NOT NULL
"""
