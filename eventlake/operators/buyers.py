"""Tickets seen with what was known of their buyers when they bought: profile and referrer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions.keys import user_key
from eventlake.functions.numeric import money_sum
from eventlake.functions.time import utc_date
from eventlake.functions.timeline import with_state


def ticket_sales_facts(tickets: DataFrame, gatherings: DataFrame, changes: DataFrame) -> DataFrame:
    """Every ticket with its event and the buyer's profile as it stood at the sale.

    Of the account changes committed up to the sale, the one with the greatest sequence number
    decides, as in ``accounts_as_of``; that need not be the latest in time. Guests, buyers without
    any change so far and deleted accounts have no profile. Events that do not exist leave their
    columns NULL.
    """
    sold = tickets.select(F.col("id").alias("ticket_id"), "event_id", "user_id", "tier", "price",
                          F.col("created_at").alias("sold_at"))
    profiles = changes.select(F.col("id").alias("user_id"), F.col("committed_at").alias("sold_at"), F.struct(
        "lsn", "op", F.col("after.name").alias("name"), F.col("after.role").alias("role")).alias("_buyer"))
    known = with_state(sold, profiles, "user_id", "sold_at", "_buyer")
    events = gatherings.select(F.col("id").alias("event_id"), "workspace_id", F.col("title").alias("event_title"),
                               F.col("start_time").alias("event_start"), "currency")
    there = F.col("_buyer.op") != "d"
    return known.join(events, "event_id", "left").select(
        "ticket_id", "event_id", "user_id", "tier", "price", "sold_at", utc_date("sold_at").alias("sale_date"),
        "workspace_id", "event_title", "event_start", "currency",
        *[F.when(there, F.col(f"_buyer.{f}")).alias(f"buyer_{f}") for f in ("name", "role", "lsn")])


def referrer_ticket_attribution(tickets: DataFrame, documents: DataFrame) -> DataFrame:
    """Tickets, buyers and revenue per UTC day and referrer, each sale credited to the referrer of
    its buyer's latest visit that had one; among visits at the same moment the greatest ``_id``
    counts. Sales without such a visit, guests included, are credited to no referrer (NULL)."""
    visits = documents.select(user_key("user_id").alias("user_id"), F.col("timestamp").alias("created_at"), F.when(
        F.col("metadata.referrer").isNotNull(), F.struct("timestamp", "_id", "metadata.referrer")).alias("_visit"))
    credited = with_state(tickets.select("user_id", "created_at", "price"), visits.where("_visit IS NOT NULL"),
                          "user_id", "created_at", "_visit")
    return credited.groupBy(utc_date("created_at").alias("day"), F.col("_visit.referrer").alias("referrer")).agg(
        F.count(F.lit(1)).alias("tickets"), F.count_distinct("user_id").alias("buyers"), money_sum("price").alias("revenue"))


# What ticket_sales_facts returns.
TICKET_SALES_FACTS_SQL = """
WITH c AS (SELECT DISTINCT ON (lsn) * FROM account_changes),
b AS (SELECT t.id AS ticket_id, c.lsn, c.op, c.after,
             ROW_NUMBER() OVER (PARTITION BY t.id ORDER BY c.lsn DESC) AS rn
      FROM tickets t JOIN c ON c.id = t.user_id AND c.committed_at <= t.created_at)
SELECT t.id AS ticket_id, t.event_id, t.user_id, t.tier, t.price, timezone('UTC', t.created_at) AS sold_at,
       CAST(t.created_at AS DATE) AS sale_date, g.workspace_id, g.title AS event_title,
       timezone('UTC', g.start_time) AS event_start, g.currency,
       CASE WHEN b.op <> 'd' THEN b.after.name END AS buyer_name,
       CASE WHEN b.op <> 'd' THEN b.after.role END AS buyer_role,
       CASE WHEN b.op <> 'd' THEN b.lsn END AS buyer_lsn
FROM tickets t LEFT JOIN gatherings g ON g.id = t.event_id LEFT JOIN b ON b.ticket_id = t.id AND b.rn = 1
"""

# What referrer_ticket_attribution returns.
REFERRER_TICKET_ATTRIBUTION_SQL = """
WITH v AS (SELECT _id, user_id, timestamp, metadata.referrer AS referrer FROM activity_docs
           WHERE metadata.referrer IS NOT NULL),
m AS (SELECT t.id, v.referrer, ROW_NUMBER() OVER (PARTITION BY t.id ORDER BY v.timestamp DESC, v._id DESC) AS rn
      FROM tickets t JOIN v ON v.user_id = 'usr_' || t.user_id AND v.timestamp <= t.created_at)
SELECT CAST(t.created_at AS DATE) AS day, m.referrer, COUNT(*) AS tickets, COUNT(DISTINCT t.user_id) AS buyers,
       CAST(COALESCE(SUM(t.price), 0) AS DECIMAL(22,2)) AS revenue
FROM tickets t LEFT JOIN m ON m.id = t.id AND m.rn = 1
GROUP BY 1, 2
"""
