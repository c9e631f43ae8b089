"""Activity-document analytics: rollups, traffic, active users, funnels and cross-source joins.

A document delivered more than once carries the same ``_id``; every operator here counts
each ``_id`` once. Values keep their case ('PageView' is not 'page_view').
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions.frames import count_where, top_k
from eventlake.functions.keys import event_key, user_key
from eventlake.functions.time import utc_date


def distinct_documents(activity: DataFrame) -> DataFrame:
    """Each activity document once (redeliveries are exact copies with the same ``_id``)."""
    return activity.dropDuplicates(["_id"])


ROLLUP_DIMENSIONS = {"action": "action", "device": "metadata.device", "page": "metadata.page",
                     "referrer": "metadata.referrer", "event_id": "event_id"}


def activity_rollup(activity: DataFrame, grain: str = "day", dimensions: tuple[str, ...] = ("action", "device")
                    ) -> DataFrame:
    """Documents and distinct users per time bucket and dimensions, with subtotals that
    drop the dimensions from the right and a grand total; ``level`` is the grouping id
    (for day, action, device: 0, 1, 3, 7). ``grain`` is ``day``, ``week``, ``month`` or
    ``hour``; the bucket column is named after it.

    Documents are first reduced to one row per (bucket, dimensions, user) with their count,
    so the subtotal expansion runs over that much smaller frame.
    """
    docs = distinct_documents(activity.where(F.col("timestamp").isNotNull()))
    if grain == "day":
        bucket = utc_date("timestamp")
    elif grain == "hour":
        bucket = F.date_trunc("hour", "timestamp")
    else:
        bucket = F.trunc(utc_date("timestamp"), grain)
    dims = [F.col(ROLLUP_DIMENSIONS[d]).alias(d) for d in dimensions]
    base = docs.groupBy(bucket.alias(grain), *dims, "user_id").agg(F.count(F.lit(1)).alias("n"))
    return (base.rollup(grain, *dimensions)
            .agg(F.grouping_id().cast("int").alias("level"),
                 F.sum("n").cast("bigint").alias("events"),
                 F.count_distinct("user_id").alias("users"))
            .select("level", grain, *dimensions, "events", "users"))


def referrer_daily_views(activity: DataFrame) -> DataFrame:
    """Page views and distinct visitors per UTC day and referrer (NULL = direct traffic)."""
    views = distinct_documents(activity.where((F.col("action") == "page_view") & F.col("timestamp").isNotNull()))
    return views.groupBy(utc_date("timestamp").alias("day"), F.col("metadata.referrer").alias("referrer")).agg(
        F.count(F.lit(1)).alias("views"), F.count_distinct("user_id").alias("visitors"))


def daily_active_users(activity: DataFrame) -> DataFrame:
    """Exact distinct users, documents and anonymous documents per UTC day."""
    docs = distinct_documents(activity.where(F.col("timestamp").isNotNull()))
    return docs.groupBy(utc_date("timestamp").alias("day")).agg(
        F.count_distinct("user_id").alias("active_users"),
        F.count(F.lit(1)).alias("events"),
        count_where(F.col("user_id").isNull()).alias("anonymous_events"))


def approx_daily_active_users(activity: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Documents (exact) and approximate distinct users per UTC day from HyperLogLog++
    sketches, merged across tasks; ``rsd`` is the relative standard deviation."""
    docs = distinct_documents(activity.where(F.col("timestamp").isNotNull()))
    return docs.groupBy(utc_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct("user_id", rsd).alias("approx_active_users"))


def top_pages(activity: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` pages with most page views (ties by page), with distinct visitors."""
    views = distinct_documents(activity.where(F.col("action") == "page_view"))
    per_page = views.groupBy(F.col("metadata.page").alias("page")).agg(
        F.count(F.lit(1)).alias("views"), F.count_distinct("user_id").alias("visitors"))
    return top_k(per_page, k, [F.desc("views"), F.asc("page")]).select("rank", "page", "views", "visitors")


def registration_funnel(gatherings: DataFrame, activity: DataFrame, registrations: DataFrame,
                        tickets: DataFrame) -> DataFrame:
    """Per event: distinct viewers (page views by known users), registrants and buyers,
    and the overlaps viewed-and-registered and registered-and-bought.

    The three user sets are tagged and merged by (event, user) in one shuffle, then
    counted per event; nothing pairs users with each other.
    """
    views = (distinct_documents(activity.where(F.col("action") == "page_view"))
             .select(event_key("event_id").alias("id"), user_key("user_id").alias("user"))
             .where(F.col("id").isNotNull() & F.col("user").isNotNull())
             .select("id", "user", F.lit(1).alias("v"), F.lit(0).alias("r"), F.lit(0).alias("b")))
    regs = (registrations.where(F.col("user_id").isNotNull())
            .select(F.col("event_id").alias("id"), F.col("user_id").alias("user"),
                    F.lit(0).alias("v"), F.lit(1).alias("r"), F.lit(0).alias("b")))
    buys = (tickets.where(F.col("user_id").isNotNull())
            .select(F.col("event_id").alias("id"), F.col("user_id").alias("user"),
                    F.lit(0).alias("v"), F.lit(0).alias("r"), F.lit(1).alias("b")))
    per_user = (views.unionByName(regs).unionByName(buys)
                .groupBy("id", "user").agg(F.max("v").alias("v"), F.max("r").alias("r"), F.max("b").alias("b")))
    per_event = per_user.groupBy("id").agg(
        F.sum("v").alias("viewers"), F.sum("r").alias("registrants"), F.sum("b").alias("buyers"),
        F.sum(F.col("v") * F.col("r")).alias("viewed_and_registered"),
        F.sum(F.col("r") * F.col("b")).alias("registered_and_bought"))
    measures = ["viewers", "registrants", "buyers", "viewed_and_registered", "registered_and_bought"]
    return (gatherings.select("id").join(per_event, "id", "left")
            .select("id", *[F.coalesce(m, F.lit(0)).cast("bigint").alias(m) for m in measures]))


def cross_source_event_activity(gatherings: DataFrame, accounts: DataFrame, activity: DataFrame,
                                registrations: DataFrame) -> DataFrame:
    """Per event, from the relational tables and the documents together: creator name,
    page views, distinct visitors among them and registration rows."""
    views = (distinct_documents(activity.where(F.col("action") == "page_view"))
             .select(event_key("event_id").alias("id"), "user_id").where(F.col("id").isNotNull())
             .groupBy("id").agg(F.count(F.lit(1)).alias("page_views"),
                                F.count_distinct("user_id").alias("unique_visitors")))
    regs = registrations.groupBy(F.col("event_id").alias("id")).agg(F.count(F.lit(1)).alias("registrations"))
    names = accounts.select(F.col("id").alias("creator_id"), F.col("name").alias("creator_name"))
    return (gatherings.select("id", "title", "creator_id")
            .join(names, "creator_id", "left")
            .join(views, "id", "left").join(regs, "id", "left")
            .select("id", "title", "creator_name",
                    *[F.coalesce(m, F.lit(0)).cast("bigint").alias(m)
                      for m in ["page_views", "unique_visitors", "registrations"]]))


_DOCS = "(SELECT DISTINCT ON (_id) * FROM activity_docs)"


def _day(col: str) -> str:
    return f"CAST(timezone('UTC', {col}) AS DATE)"


# What activity_rollup returns.
ACTIVITY_ROLLUP_SQL = f"""
SELECT CAST(GROUPING(day, action, device) AS INTEGER) AS level, day, action, device,
       COUNT(*) AS events, COUNT(DISTINCT user_id) AS users
FROM (SELECT {_day('timestamp')} AS day, action, metadata.device AS device, user_id
      FROM {_DOCS} WHERE timestamp IS NOT NULL)
GROUP BY ROLLUP (day, action, device)
"""

# What referrer_daily_views returns.
REFERRER_DAILY_VIEWS_SQL = f"""
SELECT {_day('timestamp')} AS day, metadata.referrer AS referrer, COUNT(*) AS views,
       COUNT(DISTINCT user_id) AS visitors
FROM {_DOCS} WHERE action = 'page_view' AND timestamp IS NOT NULL GROUP BY 1, 2
"""

# What daily_active_users returns.
DAILY_ACTIVE_USERS_SQL = f"""
SELECT {_day('timestamp')} AS day, COUNT(DISTINCT user_id) AS active_users, COUNT(*) AS events,
       COUNT(*) FILTER (WHERE user_id IS NULL) AS anonymous_events
FROM {_DOCS} WHERE timestamp IS NOT NULL GROUP BY 1
"""

# What top_pages returns for k 20.
TOP_PAGES_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY views DESC, page ASC NULLS FIRST) AS INTEGER) AS rank, *
FROM (SELECT metadata.page AS page, COUNT(*) AS views, COUNT(DISTINCT user_id) AS visitors
      FROM {_DOCS} WHERE action = 'page_view' GROUP BY 1)
ORDER BY views DESC, page ASC NULLS FIRST LIMIT 20
"""

# What registration_funnel returns.
REGISTRATION_FUNNEL_SQL = f"""
WITH v AS (SELECT DISTINCT g.id, CAST(substr(d.user_id, 5) AS BIGINT) AS u
           FROM {_DOCS} d JOIN gatherings g ON d.event_id = 'evt_' || CAST(g.id AS VARCHAR)
           WHERE d.action = 'page_view' AND d.user_id ~ '^usr_[0-9]+$'
             AND d.user_id = 'usr_' || CAST(TRY_CAST(substr(d.user_id, 5) AS BIGINT) AS VARCHAR)),
r AS (SELECT DISTINCT event_id AS id, user_id AS u FROM registrations WHERE user_id IS NOT NULL),
b AS (SELECT DISTINCT event_id AS id, user_id AS u FROM tickets WHERE user_id IS NOT NULL)
SELECT g.id,
       (SELECT COUNT(*) FROM v WHERE v.id = g.id) AS viewers,
       (SELECT COUNT(*) FROM r WHERE r.id = g.id) AS registrants,
       (SELECT COUNT(*) FROM b WHERE b.id = g.id) AS buyers,
       (SELECT COUNT(*) FROM v JOIN r USING (id, u) WHERE v.id = g.id) AS viewed_and_registered,
       (SELECT COUNT(*) FROM r JOIN b USING (id, u) WHERE r.id = g.id) AS registered_and_bought
FROM gatherings g
"""

# What cross_source_event_activity returns.
CROSS_SOURCE_EVENT_ACTIVITY_SQL = f"""
WITH pv AS (SELECT event_id, COUNT(*) AS n, COUNT(DISTINCT user_id) AS u
            FROM {_DOCS} WHERE action = 'page_view' GROUP BY 1),
rg AS (SELECT event_id, COUNT(*) AS n FROM registrations GROUP BY 1)
SELECT g.id, g.title, a.name AS creator_name, COALESCE(pv.n, 0) AS page_views,
       COALESCE(pv.u, 0) AS unique_visitors, COALESCE(rg.n, 0) AS registrations
FROM gatherings g
LEFT JOIN accounts a ON a.id = g.creator_id
LEFT JOIN pv ON pv.event_id = 'evt_' || CAST(g.id AS VARCHAR)
LEFT JOIN rg ON rg.event_id = g.id
"""
