"""Reprocessing quarantined topic records that only use a former field name."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.operators.topics import FORMER_NAMES, decoded, distinct_records, verdict_sql
from eventlake.schemas import TOPIC_PAYLOADS
from eventlake.session import ensure_checkpoint_dir, new_run_dir, use_utc
from eventlake.sources import lake
from eventlake.sources.tables import Tables

IDENTITY = ["topic", "partition", "offset"]


def rejected_records(records: DataFrame, topic: str) -> DataFrame:
    """A topic's records that do not decode, each once, with their verdict as published and the
    verdict and payload they get when former field names are understood."""
    judged = distinct_records(records.where(F.col("topic") == topic)).select(
        *IDENTITY, "value", decoded(F.col("value"), topic)["verdict"].alias("old_verdict"))
    return judged.where("old_verdict <> 'ok'").select(
        *IDENTITY, "value", "old_verdict", decoded(F.col("value"), topic, FORMER_NAMES).alias("repaired")).select(
        *IDENTITY, "value", "old_verdict", F.col("repaired.verdict").alias("new_verdict"), "repaired.payload")


def recover(spark: SparkSession, records: DataFrame, root: str) -> DataFrame:
    """Land the records that a former field name kept out of the lake, and return the verdicts of all
    rejected ones.

    Recovered records are appended, typed, to ``<root>/<topic>``; those that stay rejected are kept
    in ``<root>/quarantine`` with their new verdict. Both go by the records' identity, so a rerun, or
    one after a stop between the two, lands nothing twice.
    """
    ensure_checkpoint_dir(spark)
    verdicts = []
    for topic, fields in TOPIC_PAYLOADS.items():
        rejected = rejected_records(records, topic).checkpoint()
        times = [name for name, _, _ in fields if name in FORMER_NAMES]
        event_time = F.col(f"payload.{times[0]}") if times else F.lit(None)
        verdicts.append(rejected.select(*IDENTITY, "value", "old_verdict", "new_verdict", event_time.cast("timestamp").alias("event_time")))
        if times:
            lake.append_new(spark, f"{root}/{topic}", rejected.where("new_verdict = 'ok'").select("partition", "offset", "payload.*"),
                            ["partition", "offset"])
    every = reduce(DataFrame.unionByName, verdicts)
    lake.upsert(spark, f"{root}/quarantine", every.where("new_verdict <> 'ok'").select(*IDENTITY, "value", "new_verdict"), IDENTITY, IDENTITY)
    return every.drop("value")


def recover_rejected_records(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Reprocess all rejected records of the broker log into the lake below ``root``."""
    use_utc(spark)
    return recover(spark, Tables(spark, base).topic_log, root or new_run_dir(spark, "recovered"))


def _repaired_sql(topic: str) -> str:
    """DuckDB expression of a record's JSON with former field names in their place."""
    names = [name for name, _, _ in TOPIC_PAYLOADS[topic] if name in FORMER_NAMES]
    if not names:
        return "j"
    name, former = names[0], FORMER_NAMES[names[0]]
    return (f"CASE WHEN json_type(j) = 'OBJECT' AND COALESCE(json_type(j, '$.{name}'), 'NULL') = 'NULL' "
            f"AND json_type(j, '$.{former}') IS NOT NULL THEN json_merge_patch(j, json_object('{name}', json_extract(j, '$.{former}'))) ELSE j END")


def _topic_sql(topic: str) -> str:
    times = [name for name, _, _ in TOPIC_PAYLOADS[topic] if name in FORMER_NAMES]
    time = f"timezone('UTC', TRY_CAST(json_extract_string(j, '$.{times[0]}') AS TIMESTAMPTZ))" if times else "CAST(NULL AS TIMESTAMP)"
    return f"""
SELECT topic, partition, "offset", old_verdict, {verdict_sql(topic)} AS new_verdict,
       CASE WHEN {verdict_sql(topic)} = 'ok' THEN {time} END AS event_time
FROM (SELECT topic, partition, "offset", old_verdict, {_repaired_sql(topic)} AS j
      FROM (SELECT *, {verdict_sql(topic)} AS old_verdict FROM r WHERE topic = '{topic}') WHERE old_verdict <> 'ok')"""


# What recover_rejected_records returns.
RECOVER_REJECTED_RECORDS_SQL = (
    "WITH r AS (SELECT DISTINCT ON (topic, partition, \"offset\") *, CASE WHEN json_valid(value) THEN value END AS j FROM topic_log)"
    + " UNION ALL ".join(map(_topic_sql, TOPIC_PAYLOADS)))
