"""Sales and finance views over tickets, the ledger and events.

Amounts are added in their stored decimals whatever their currency (no conversion), with
NULL amounts skipped. Child tables are aggregated to one row per event before they meet
the events table, so a hot event is combined map-side instead of crowding one join task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions.frames import count_where, top_k
from eventlake.functions.numeric import money_sum
from eventlake.functions.time import as_timestamp, ts_lit, utc_date

DEFAULT_AS_OF = "2024-02-15 12:00:00"


def _ticket_totals(tickets: DataFrame) -> DataFrame:
    """Per event: ticket rows and the sum of their non-NULL prices (NULL when none)."""
    return tickets.groupBy(F.col("event_id").alias("id")).agg(
        F.count(F.lit(1)).alias("tickets_sold"), F.sum("price").alias("ticket_revenue"))


def _ledger_totals(ledger: DataFrame, kind: str, name: str) -> DataFrame:
    return (ledger.where((F.col("type") == kind) & F.col("event_id").isNotNull())
            .groupBy(F.col("event_id").alias("id")).agg(F.sum("amount").alias(name)))


def _zero(col: str, precision: int = 22):
    return F.coalesce(F.col(col), F.lit(0)).cast(f"decimal({precision},2)").alias(col)


def event_daily_sales(tickets: DataFrame) -> DataFrame:
    """Tickets, revenue and comps (price exactly 0.00) per event and UTC day of sale."""
    return tickets.groupBy("event_id", utc_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("tickets_sold"),
        money_sum("price").alias("ticket_revenue"),
        count_where(F.col("price") == F.lit(0)).alias("comp_tickets"),
    )


def event_revenue_comparison(gatherings: DataFrame, tickets: DataFrame, ledger: DataFrame) -> DataFrame:
    """The three meanings of revenue per event: list price times tickets, summed ticket
    prices, and ledger credits naming the event."""
    return (gatherings.select("id", "price")
            .join(_ticket_totals(tickets), "id", "left")
            .join(_ledger_totals(ledger, "credit", "ledger_credits"), "id", "left")
            .select("id",
                    F.coalesce("tickets_sold", F.lit(0)).cast("bigint").alias("tickets_sold"),
                    (F.coalesce("tickets_sold", F.lit(0)).cast("decimal(20,0)") * F.col("price"))
                    .cast("decimal(38,2)").alias("list_revenue"),
                    _zero("ticket_revenue"), _zero("ledger_credits")))


def cancelled_event_exposure(gatherings: DataFrame, tickets: DataFrame, ledger: DataFrame) -> DataFrame:
    """Money taken for each cancelled event: ticket revenue, ledger refunds naming the
    event, and what is still owed. Tickets and refunds are summed per event before they meet the
    events, so a hot event's rows are combined in every task."""
    cancelled = gatherings.where(F.col("status") == "cancelled").select("id", "currency")
    return (cancelled
            .join(_ticket_totals(tickets), "id", "left")
            .join(_ledger_totals(ledger, "refund", "refunded"), "id", "left")
            .select("id", "currency",
                    F.coalesce("tickets_sold", F.lit(0)).cast("bigint").alias("tickets_sold"),
                    _zero("ticket_revenue"), _zero("refunded"))
            .withColumn("outstanding", (F.col("ticket_revenue") - F.col("refunded")).cast("decimal(23,2)")))


def organizer_leaderboard(gatherings: DataFrame, accounts: DataFrame, tickets: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` organizers whose events took the most ticket revenue (ties by creator id),
    with their event and ticket counts and name when the account is known."""
    events = gatherings.where(F.col("creator_id").isNotNull()).select("id", "creator_id")
    per_creator = (events.join(_ticket_totals(tickets), "id", "left")
                   .groupBy("creator_id")
                   .agg(F.count(F.lit(1)).alias("events"),
                        F.coalesce(F.sum("tickets_sold"), F.lit(0)).cast("bigint").alias("tickets_sold"),
                        money_sum("ticket_revenue").alias("ticket_revenue")))
    ranked = top_k(per_creator, k, [F.desc("ticket_revenue"), F.asc("creator_id")])
    names = accounts.select(F.col("id").alias("creator_id"), F.col("name").alias("creator_name"))
    return (ranked.join(names, "creator_id", "left")
            .select("rank", "creator_id", "creator_name", "events", "tickets_sold", "ticket_revenue"))


def workspace_daily_summary(gatherings: DataFrame, tickets: DataFrame) -> DataFrame:
    """Per workspace and UTC day: events created, and tickets sold for the workspace's
    events with their revenue. Tickets of unknown events are left out.

    Tickets are first reduced to (event, day) totals, then mapped to workspaces.
    """
    created = (gatherings.groupBy("workspace_id", utc_date("created_at").alias("day"))
               .agg(F.count(F.lit(1)).alias("events_created")))
    per_event_day = (tickets.groupBy(F.col("event_id").alias("id"), utc_date("created_at").alias("day"))
                     .agg(F.count(F.lit(1)).alias("tickets_sold"), F.sum("price").alias("ticket_revenue")))
    sold = (per_event_day.join(gatherings.select("id", "workspace_id"), "id", "inner")
            .groupBy("workspace_id", "day")
            .agg(F.sum("tickets_sold").alias("tickets_sold"), F.sum("ticket_revenue").alias("ticket_revenue")))
    return (created.unionByName(sold, allowMissingColumns=True)
            .groupBy("workspace_id", "day")
            .agg(F.coalesce(F.sum("events_created"), F.lit(0)).cast("bigint").alias("events_created"),
                 F.coalesce(F.sum("tickets_sold"), F.lit(0)).cast("bigint").alias("tickets_sold"),
                 money_sum("ticket_revenue").alias("ticket_revenue")))


def ledger_daily_totals(ledger: DataFrame) -> DataFrame:
    """Transactions and their amount per UTC day, currency and type (as stored)."""
    return ledger.groupBy(utc_date("created_at").alias("day"), "currency", "type").agg(
        F.count(F.lit(1)).alias("transactions"), money_sum("amount").alias("amount"))


def daily_kpi_series(registrations: DataFrame, ledger: DataFrame) -> DataFrame:
    """Registration rows and credit revenue per UTC day with either."""
    regs = registrations.groupBy(utc_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("registrations"))
    credits = (ledger.where(F.col("type") == "credit")
               .groupBy(utc_date("created_at").alias("day")).agg(F.sum("amount").alias("credit_revenue")))
    return (regs.unionByName(credits, allowMissingColumns=True).groupBy("day")
            .agg(F.coalesce(F.sum("registrations"), F.lit(0)).cast("bigint").alias("registrations"),
                 F.coalesce(F.sum("credit_revenue"), F.lit(0)).cast("double").alias("credit_revenue")))


def ticket_price_stats(tickets: DataFrame) -> DataFrame:
    """Per event: tickets, priced tickets, and min, max, mean and median of paid prices
    (comps included; the median interpolates between the two middle values)."""
    return tickets.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count("price").alias("priced"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg(F.col("price").cast("double")).alias("avg_price"),
        F.percentile(F.col("price").cast("double"), F.lit(0.5)).alias("median_price"),
    )


def approx_ticket_price_quantiles(tickets: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile paid prices per event, each an actual
    price, from mergeable quantile sketches (rank error about 1/accuracy)."""
    q = F.percentile_approx("price", [0.5, 0.9, 0.99], accuracy)
    return (tickets.where(F.col("price").isNotNull()).groupBy("event_id").agg(q.alias("q"))
            .select("event_id", *[F.col("q")[i].cast("decimal(12,2)").alias(n)
                                  for i, n in enumerate(["p50", "p90", "p99"])]))


def upcoming_events_capacity(gatherings: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Published or ongoing events starting within seven days of ``as_of``, with seats
    left (negative when overbooked) and whether they are sold out."""
    start = as_timestamp(as_of)
    remaining = (F.col("max_attendees") - F.col("current_attendees")).cast("int")
    return (gatherings
            .where((F.col("start_time") >= ts_lit(start)) & (F.col("start_time") < ts_lit(start + dt.timedelta(days=7)))
                   & F.col("status").isin("published", "ongoing"))
            .select("id", "title", "start_time", "status", "max_attendees", "current_attendees",
                    remaining.alias("remaining_seats"), (remaining <= 0).alias("sold_out")))


# The tickets of an event that sold at least CROWDED are dealt over SALTS parts.
SALTS, CROWDED = 16, 1_000_000


def event_sales_velocity(gatherings: DataFrame, tickets: DataFrame, days: int = 7, crowded: int = CROWDED) -> DataFrame:
    """Per event: tickets sold in the ``days`` days before it starts, all its tickets, and
    the share of capacity the last stretch sold (percent, NULL without capacity).

    Each ticket is tagged with whether it falls in its event's final stretch by a join on the
    event id, then aggregated per event. The tickets of an event with ``crowded`` or more are
    dealt over ``SALTS`` parts and its start is copied to each, so they never meet in one task;
    these events are few, and the start of every other event stays a single row.
    """
    hot = F.broadcast(tickets.groupBy("event_id").count().where(F.col("count") >= crowded).select("event_id", F.lit(SALTS).alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    starts = gatherings.select(F.col("id").alias("event_id"), "start_time").join(hot, "event_id", "left").select(
        "event_id", "start_time", F.explode(F.sequence(F.lit(0), parts - 1)).alias("salt"))
    window_start = F.col("start_time") - F.make_dt_interval(F.lit(days))
    dealt = tickets.select("event_id", "created_at", F.xxhash64("id").alias("hash")).join(hot, "event_id", "left").select(
        "event_id", "created_at", F.pmod("hash", parts).cast("int").alias("salt"))
    tagged = dealt.join(starts, ["event_id", "salt"]).select(
        "event_id", ((F.col("created_at") >= window_start) & (F.col("created_at") < F.col("start_time")))
        .alias("late_sale"))
    per_event = tagged.groupBy("event_id").agg(
        count_where(F.col("late_sale")).alias("tickets_last_week"), F.count(F.lit(1)).alias("tickets_total"))
    return (gatherings.select(F.col("id").alias("event_id"), "start_time", "max_attendees")
            .join(per_event, "event_id", "left")
            .select("event_id", "start_time", "max_attendees",
                    F.coalesce("tickets_last_week", F.lit(0)).cast("bigint").alias("tickets_last_week"),
                    F.coalesce("tickets_total", F.lit(0)).cast("bigint").alias("tickets_total"))
            .withColumn("share_of_capacity",
                        F.round(F.try_divide(F.col("tickets_last_week").cast("double"),
                                             F.col("max_attendees").cast("double")) * F.lit(100.0), 2)))


def _day(col: str) -> str:
    return f"CAST(timezone('UTC', {col}) AS DATE)"


# What event_daily_sales returns.
EVENT_DAILY_SALES_SQL = f"""
SELECT event_id, {_day('created_at')} AS day, COUNT(*) AS tickets_sold,
       CAST(COALESCE(SUM(price), 0) AS DECIMAL(22,2)) AS ticket_revenue,
       COUNT(*) FILTER (WHERE price = 0) AS comp_tickets
FROM tickets GROUP BY 1, 2
"""

# What event_revenue_comparison returns.
EVENT_REVENUE_COMPARISON_SQL = """
SELECT g.id,
       (SELECT COUNT(*) FROM tickets t WHERE t.event_id = g.id) AS tickets_sold,
       CAST((SELECT COUNT(*) FROM tickets t WHERE t.event_id = g.id) * g.price AS DECIMAL(38,2)) AS list_revenue,
       CAST(COALESCE((SELECT SUM(price) FROM tickets t WHERE t.event_id = g.id), 0) AS DECIMAL(22,2))
           AS ticket_revenue,
       CAST(COALESCE((SELECT SUM(amount) FROM ledger l WHERE l.event_id = g.id AND l.type = 'credit'), 0)
            AS DECIMAL(22,2)) AS ledger_credits
FROM gatherings g
"""

# What cancelled_event_exposure returns.
CANCELLED_EVENT_EXPOSURE_SQL = """
WITH x AS (
  SELECT g.id, g.currency,
         (SELECT COUNT(*) FROM tickets t WHERE t.event_id = g.id) AS tickets_sold,
         CAST(COALESCE((SELECT SUM(price) FROM tickets t WHERE t.event_id = g.id), 0) AS DECIMAL(22,2))
             AS ticket_revenue,
         CAST(COALESCE((SELECT SUM(amount) FROM ledger l WHERE l.event_id = g.id AND l.type = 'refund'), 0)
              AS DECIMAL(22,2)) AS refunded
  FROM gatherings g WHERE g.status = 'cancelled')
SELECT *, CAST(ticket_revenue - refunded AS DECIMAL(23,2)) AS outstanding FROM x
"""

# What organizer_leaderboard returns for k 10.
ORGANIZER_LEADERBOARD_SQL = """
WITH ev AS (
  SELECT g.creator_id,
         (SELECT COUNT(*) FROM tickets t WHERE t.event_id = g.id) AS n,
         (SELECT SUM(price) FROM tickets t WHERE t.event_id = g.id) AS rev
  FROM gatherings g WHERE g.creator_id IS NOT NULL),
per AS (SELECT creator_id, COUNT(*) AS events, CAST(SUM(n) AS BIGINT) AS tickets_sold,
               CAST(COALESCE(SUM(rev), 0) AS DECIMAL(22,2)) AS ticket_revenue FROM ev GROUP BY 1),
top AS (SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY ticket_revenue DESC, creator_id) AS INTEGER) AS rank FROM per)
SELECT top.rank, top.creator_id, a.name AS creator_name, top.events, top.tickets_sold, top.ticket_revenue
FROM top LEFT JOIN accounts a ON a.id = top.creator_id WHERE top.rank <= 10
"""

# What workspace_daily_summary returns.
WORKSPACE_DAILY_SUMMARY_SQL = f"""
WITH c AS (SELECT workspace_id, {_day('created_at')} AS day, COUNT(*) AS n FROM gatherings GROUP BY 1, 2),
s AS (SELECT g.workspace_id, {_day('t.created_at')} AS day, COUNT(*) AS n, SUM(t.price) AS rev
      FROM tickets t JOIN gatherings g ON g.id = t.event_id GROUP BY 1, 2)
SELECT COALESCE(c.workspace_id, s.workspace_id) AS workspace_id, COALESCE(c.day, s.day) AS day,
       COALESCE(c.n, 0) AS events_created, COALESCE(s.n, 0) AS tickets_sold,
       CAST(COALESCE(s.rev, 0) AS DECIMAL(22,2)) AS ticket_revenue
FROM c FULL OUTER JOIN s ON c.workspace_id = s.workspace_id AND c.day = s.day
"""

# What ledger_daily_totals returns.
LEDGER_DAILY_TOTALS_SQL = f"""
SELECT {_day('created_at')} AS day, currency, type, COUNT(*) AS transactions,
       CAST(COALESCE(SUM(amount), 0) AS DECIMAL(22,2)) AS amount
FROM ledger GROUP BY 1, 2, 3
"""

# What daily_kpi_series returns.
DAILY_KPI_SERIES_SQL = f"""
WITH r AS (SELECT {_day('created_at')} AS day, COUNT(*) AS n FROM registrations GROUP BY 1),
c AS (SELECT {_day('created_at')} AS day, SUM(amount) AS v FROM ledger WHERE type = 'credit' GROUP BY 1)
SELECT COALESCE(r.day, c.day) AS day, COALESCE(r.n, 0) AS registrations,
       CAST(COALESCE(c.v, 0) AS DOUBLE) AS credit_revenue
FROM r FULL OUTER JOIN c ON r.day = c.day
"""

# What ticket_price_stats returns.
TICKET_PRICE_STATS_SQL = """
SELECT event_id, COUNT(*) AS tickets, COUNT(price) AS priced, MIN(price) AS min_price, MAX(price) AS max_price,
       AVG(CAST(price AS DOUBLE)) AS avg_price,
       quantile_cont(CAST(price AS DOUBLE), 0.5) AS median_price
FROM tickets GROUP BY event_id
"""

# What upcoming_events_capacity returns for as_of 2024-02-15 12:00:00.
UPCOMING_EVENTS_CAPACITY_SQL = """
SELECT id, title, timezone('UTC', start_time) AS start_time, status, max_attendees, current_attendees,
       max_attendees - current_attendees AS remaining_seats,
       max_attendees - current_attendees <= 0 AS sold_out
FROM gatherings
WHERE start_time >= TIMESTAMPTZ '2024-02-15 12:00:00+00' AND start_time < TIMESTAMPTZ '2024-02-22 12:00:00+00'
  AND status IN ('published', 'ongoing')
"""

# What event_sales_velocity returns: tickets in the seven days before each event starts.
EVENT_SALES_VELOCITY_SQL = """
SELECT g.id AS event_id, timezone('UTC', g.start_time) AS start_time, g.max_attendees,
       COUNT(t.id) FILTER (WHERE t.created_at >= g.start_time - INTERVAL 7 DAY AND t.created_at < g.start_time)
           AS tickets_last_week,
       COUNT(t.id) AS tickets_total,
       round(CAST(COUNT(t.id) FILTER (WHERE t.created_at >= g.start_time - INTERVAL 7 DAY
                                      AND t.created_at < g.start_time) AS DOUBLE)
             / NULLIF(g.max_attendees, 0) * 100, 2) AS share_of_capacity
FROM gatherings g LEFT JOIN tickets t ON t.event_id = g.id
GROUP BY g.id, g.start_time, g.max_attendees
"""
