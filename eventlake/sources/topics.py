"""Publishing messages to a topic sink and reading them back.

With a broker, messages go to Kafka (``fmt="kafka"``, connection options from the caller).
Offline, the sink is a folder of JSON files partitioned by topic and run, so one run's
messages can be read back on their own and a rerun never mixes with an earlier one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("run_id", T.StringType()),
])


def publish_messages(messages: DataFrame, topic: str, path: str | None = None, fmt: str = "json",
                     options: dict | None = None, run_id: str | None = None) -> str:
    """Send ``key``/``value`` messages to ``topic``; returns the run id of this publish."""
    run_id = run_id or uuid.uuid4().hex
    if fmt == "kafka":
        (messages.select("key", "value").write.format("kafka").options(**(options or {}))
         .option("topic", topic).save())
        return run_id
    (messages.select("key", "value", F.lit(topic).alias("topic"), F.lit(run_id).alias("run_id"))
     .write.mode("append").partitionBy("topic", "run_id").format(fmt).options(**(options or {})).save(path))
    return run_id


def read_messages(spark: SparkSession, path: str, topic: str | None = None, run_id: str | None = None) -> DataFrame:
    """Messages held by an offline topic sink, optionally of one topic and one run."""
    df = spark.read.schema(MESSAGE_SCHEMA).json(path)
    if topic is not None:
        df = df.where(F.col("topic") == topic)
    if run_id is not None:
        df = df.where(F.col("run_id") == run_id)
    return df.select("topic", "key", "value")
