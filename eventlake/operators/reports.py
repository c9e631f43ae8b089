"""Daily, weekly and calendar-period reports.

Money in reports is the sum of ticket prices actually paid (NULL prices skipped, currencies
added as they are), computed in decimals and turned into a double only at the end.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.functions.frames import combine_one_row, count_where, top_k, top_k_per_group
from eventlake.functions.time import as_date, as_timestamp, iso_micros, on_day, ts_lit, utc_date

COUNTED_STATUSES = ["published", "ongoing", "completed", "cancelled"]
DEFAULT_DS = "2024-02-15"
DEFAULT_WEEK_AS_OF = "2024-03-01 00:00:00"
TOP_EVENT = T.StructType([T.StructField("id", T.LongType()), T.StructField("title", T.StringType()),
                          T.StructField("registrations", T.LongType())])
REPORT_SCHEMA = T.StructType([
    T.StructField("report_date", T.DateType()),
    T.StructField("report_type", T.StringType()),
    T.StructField("generated_at", T.StringType()),
    T.StructField("events_created", T.LongType()),
    T.StructField("new_registrations", T.LongType()),
    T.StructField("tickets_sold", T.LongType()),
    T.StructField("ticket_revenue", T.DoubleType()),
    T.StructField("top_events", T.ArrayType(TOP_EVENT)),
])


def default_report_as_of(ds) -> dt.datetime:
    """Reports for a day are generated at 02:00 UTC the next day."""
    d = as_date(ds)
    return dt.datetime(d.year, d.month, d.day) + dt.timedelta(days=1, hours=2)


def _status_counts(status: Column) -> list[Column]:
    return [count_where(status == s).alias(s) for s in COUNTED_STATUSES]


def daily_status_counts(gatherings: DataFrame, ds=DEFAULT_DS) -> DataFrame:
    """Events created on ``ds`` per counted status (exact, case-sensitive match) and their
    sum ``events_created``; other and NULL statuses are in no column."""
    counts = gatherings.where(on_day("created_at", ds)).agg(*_status_counts(F.col("status")))
    return counts.withColumn("events_created", sum((F.col(s) for s in COUNTED_STATUSES), F.lit(0)).cast("bigint"))


def daily_registrations(registrations: DataFrame, ds=DEFAULT_DS) -> DataFrame:
    """Registration rows created on ``ds``; repeats and guests count."""
    return registrations.where(on_day("created_at", ds)).agg(F.count(F.lit(1)).alias("new_registrations"))


def daily_ticket_sales(tickets: DataFrame, ds=DEFAULT_DS) -> DataFrame:
    """Tickets created on ``ds`` and the sum of their non-NULL prices (0.0 when none)."""
    return tickets.where(on_day("created_at", ds)).agg(
        F.count(F.lit(1)).alias("tickets_sold"),
        F.coalesce(F.sum("price"), F.lit(0)).cast("double").alias("ticket_revenue"),
    )


def _registrations_of(registrations: DataFrame, events: DataFrame) -> DataFrame:
    """All-time registration rows per event, for the given events only (0 when none).

    The registrations are counted before they meet the events, so a hot event's rows are
    combined in every task before the shuffle.
    """
    per_event = registrations.groupBy(F.col("event_id").alias("id")).agg(F.count(F.lit(1)).alias("registrations"))
    return (events.join(per_event, "id", "left")
            .withColumn("registrations", F.coalesce("registrations", F.lit(0)).cast("bigint")))


def top_events_of_day(gatherings: DataFrame, registrations: DataFrame, ds=DEFAULT_DS, k: int = 10) -> DataFrame:
    """The ``k`` events starting on ``ds`` with the most registration rows of all time,
    ties by ascending id, ranked from 1."""
    candidates = gatherings.where(on_day("start_time", ds)).select("id", "title")
    scored = _registrations_of(registrations, candidates)
    return top_k(scored, k, [F.desc("registrations"), F.asc("id")]).select("rank", "id", "title", "registrations")


GRAINS = {"day": ("daily", "1 day"), "month": ("monthly", "1 month")}


def calendar_reports(gatherings: DataFrame, registrations: DataFrame, tickets: DataFrame,
                     first, last, grain: str = "day", as_of=None, k: int = 10) -> DataFrame:
    """The report of every calendar day or month from ``first`` to ``last`` in one job.

    Each period: events created with a counted status, registration rows, tickets and
    their revenue created in it, and the ``k`` events starting in it with most
    registrations of all time (an empty array when none starts). ``report_date`` is the
    period's first day. ``generated_at`` is ``as_of`` when given, else 02:00 UTC on the day
    after the period ends. Each table is scanned once for the whole range.
    """
    report_type, step = GRAINS[grain]
    d0, d1 = as_date(first), as_date(last)
    if grain == "month":
        d0 = d0.replace(day=1)
        d1 = (d1.replace(day=1) + dt.timedelta(days=32)).replace(day=1) - dt.timedelta(days=1)
    lo = ts_lit(dt.datetime(d0.year, d0.month, d0.day))
    hi = ts_lit(dt.datetime(d1.year, d1.month, d1.day) + dt.timedelta(days=1))

    def in_range(c: str) -> Column:
        return (F.col(c) >= lo) & (F.col(c) < hi)

    def period(c: str) -> Column:
        return (utc_date(c) if grain == "day" else F.trunc(utc_date(c), "month")).alias("report_date")

    events = (gatherings.where(in_range("created_at")).groupBy(period("created_at"))
              .agg(count_where(F.col("status").isin(*COUNTED_STATUSES)).alias("events_created")))
    regs = (registrations.where(in_range("created_at")).groupBy(period("created_at"))
            .agg(F.count(F.lit(1)).alias("new_registrations")))
    sales = (tickets.where(in_range("created_at")).groupBy(period("created_at"))
             .agg(F.count(F.lit(1)).alias("tickets_sold"), F.sum("price").alias("revenue")))

    candidates = gatherings.where(in_range("start_time")).select("id", "title", period("start_time"))
    ranked = top_k_per_group(_registrations_of(registrations, candidates), ["report_date"], k,
                             [F.desc("registrations"), F.asc("id")], "id")
    top = (ranked
           .groupBy("report_date")
           .agg(F.sort_array(F.collect_list(F.struct("rank", "id", "title", "registrations"))).alias("top")))

    periods = gatherings.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(d0), F.lit(d1) if grain == "day" else F.trunc(F.lit(d1), "month"),
                             F.expr(f"INTERVAL {step}"))).alias("report_date"))
    if as_of is None:
        period_end = F.add_months("report_date", 1) if grain == "month" else F.date_add("report_date", 1)
        generated = F.date_format(F.to_timestamp(period_end) + F.expr("INTERVAL 2 HOURS"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    else:
        generated = F.lit(iso_micros(as_of))

    def element(e: Column) -> Column:
        return F.struct(e["id"].alias("id"), e["title"].alias("title"), e["registrations"].alias("registrations"))

    return (periods.join(events, "report_date", "left").join(regs, "report_date", "left")
            .join(sales, "report_date", "left").join(top, "report_date", "left")
            .select(
                F.col("report_date"),
                F.lit(report_type).alias("report_type"),
                generated.alias("generated_at"),
                F.coalesce("events_created", F.lit(0)).cast("bigint").alias("events_created"),
                F.coalesce("new_registrations", F.lit(0)).cast("bigint").alias("new_registrations"),
                F.coalesce("tickets_sold", F.lit(0)).cast("bigint").alias("tickets_sold"),
                F.coalesce("revenue", F.lit(0)).cast("double").alias("ticket_revenue"),
                F.coalesce(F.transform("top", element),
                           F.array().cast(T.ArrayType(TOP_EVENT)))
                .alias("top_events"),
            ))


def daily_reports(gatherings: DataFrame, registrations: DataFrame, tickets: DataFrame,
                  first, last, as_of=None, k: int = 10) -> DataFrame:
    """The daily report of every day from ``first`` to ``last`` in one job."""
    return calendar_reports(gatherings, registrations, tickets, first, last, "day", as_of, k)


def monthly_reports(gatherings: DataFrame, registrations: DataFrame, tickets: DataFrame,
                    first, last, as_of=None, k: int = 10) -> DataFrame:
    """The monthly report of every calendar month touching ``first`` to ``last``: the daily
    report's measures over the whole month and the ``k`` events starting in it with most
    registrations, generated at 02:00 UTC on the first day of the next month."""
    return calendar_reports(gatherings, registrations, tickets, first, last, "month", as_of, k)


def daily_report(gatherings: DataFrame, registrations: DataFrame, tickets: DataFrame,
                 ds=DEFAULT_DS, as_of=None, k: int = 10) -> DataFrame:
    """The one-row daily report for ``ds`` (``as_of`` defaults to 02:00 UTC the next day)."""
    return daily_reports(gatherings, registrations, tickets, ds, ds,
                         as_of if as_of is not None else default_report_as_of(ds), k)


def weekly_report(gatherings: DataFrame, registrations: DataFrame, tickets: DataFrame,
                  as_of=DEFAULT_WEEK_AS_OF, corrected: bool = False) -> DataFrame:
    """The weekly report over events created since ``as_of`` minus seven days.

    By default it reproduces the legacy totals, in which joining both child tables before
    aggregating counts a event's registrations once per ticket and its ticket revenue once
    per registration: sum of a * max(t, 1) and s * max(a, 1). It computes them from
    per-event partial aggregates, without forming the product. ``corrected=True`` gives
    the plain totals.
    """
    start = as_timestamp(as_of) - dt.timedelta(days=7)
    week = gatherings.where(F.col("created_at") >= ts_lit(start)).select("id")
    ids = week.select(F.col("id").alias("event_id")).distinct()
    # one (event, user) aggregation of the registrations feeds both the per-event row counts and
    # the distinct attendees; both child tables are combined per event before any join
    pairs = (registrations.groupBy("event_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
             .join(ids, "event_id", "left_semi"))
    a = pairs.groupBy(F.col("event_id").alias("id")).agg(F.sum("n").alias("a"))
    t = tickets.groupBy(F.col("event_id").alias("id")).agg(F.count(F.lit(1)).alias("t"), F.sum("price").alias("s"))
    per_event = week.join(a, "id", "left").join(t, "id", "left").select(
        "id", F.coalesce("a", F.lit(0)).alias("a"), F.coalesce("t", F.lit(0)).alias("t"), "s")
    if corrected:
        regs_total, revenue_total = F.sum("a"), F.sum("s")
    else:
        regs_total = F.sum(F.col("a") * F.greatest(F.col("t"), F.lit(1)))
        revenue_total = F.sum(F.col("s") * F.greatest(F.col("a"), F.lit(1)).cast("decimal(20,0)"))
    totals = per_event.agg(
        F.count(F.lit(1)).alias("total_events"),
        F.coalesce(regs_total, F.lit(0)).cast("bigint").alias("total_registrations"),
        F.coalesce(revenue_total, F.lit(0)).cast("double").alias("total_revenue"),
    )
    attendees = pairs.agg(F.count_distinct("user_id").alias("unique_attendees"))
    return combine_one_row(totals, attendees).select(
        F.lit("weekly").alias("report_type"),
        F.lit(iso_micros(start)).alias("week_start"),
        F.lit(iso_micros(as_of)).alias("generated_at"),
        "total_events", "unique_attendees", "total_registrations", "total_revenue",
    )


def period_reports(gatherings: DataFrame, registrations: DataFrame, tickets: DataFrame) -> DataFrame:
    """The daily report's four measures for every UTC day, Monday-based week and month.

    Each table is aggregated once to days; weeks and months are rolled up from the day
    rows, which are few, so the source tables are scanned a single time.
    """
    g = (gatherings.where(F.col("created_at").isNotNull())
         .groupBy(utc_date("created_at").alias("day"))
         .agg(count_where(F.col("status").isin(*COUNTED_STATUSES)).alias("events_created")))
    r = (registrations.where(F.col("created_at").isNotNull())
         .groupBy(utc_date("created_at").alias("day")).agg(F.count(F.lit(1)).alias("new_registrations")))
    t = (tickets.where(F.col("created_at").isNotNull())
         .groupBy(utc_date("created_at").alias("day"))
         .agg(F.count(F.lit(1)).alias("tickets_sold"), F.sum("price").alias("revenue")))
    days = g.unionByName(r, allowMissingColumns=True).unionByName(t, allowMissingColumns=True)
    periods = days.select(
        F.explode(F.array(
            F.struct(F.lit("day").alias("grain"), F.col("day").alias("period_start")),
            F.struct(F.lit("week").alias("grain"), F.trunc("day", "week").alias("period_start")),
            F.struct(F.lit("month").alias("grain"), F.trunc("day", "month").alias("period_start")),
        )).alias("p"), "events_created", "new_registrations", "tickets_sold", "revenue")
    return (periods.groupBy(F.col("p.grain").alias("grain"), F.col("p.period_start").alias("period_start"))
            .agg(F.coalesce(F.sum("events_created"), F.lit(0)).cast("bigint").alias("events_created"),
                 F.coalesce(F.sum("new_registrations"), F.lit(0)).cast("bigint").alias("new_registrations"),
                 F.coalesce(F.sum("tickets_sold"), F.lit(0)).cast("bigint").alias("tickets_sold"),
                 F.coalesce(F.sum("revenue"), F.lit(0)).cast("double").alias("ticket_revenue")))


def _day(col: str) -> str:
    return f"CAST(timezone('UTC', {col}) AS DATE)"


# What daily_status_counts returns for ds 2024-02-15.
DAILY_STATUS_COUNTS_SQL = f"""
SELECT COUNT(*) FILTER (WHERE status = 'published') AS published,
       COUNT(*) FILTER (WHERE status = 'ongoing') AS ongoing,
       COUNT(*) FILTER (WHERE status = 'completed') AS completed,
       COUNT(*) FILTER (WHERE status = 'cancelled') AS cancelled,
       COUNT(*) FILTER (WHERE status IN ('published', 'ongoing', 'completed', 'cancelled')) AS events_created
FROM gatherings WHERE {_day('created_at')} = DATE '2024-02-15'
"""

# What daily_registrations returns for ds 2024-02-15.
DAILY_REGISTRATIONS_SQL = f"""
SELECT COUNT(*) AS new_registrations FROM registrations WHERE {_day('created_at')} = DATE '2024-02-15'
"""

# What daily_ticket_sales returns for ds 2024-02-15.
DAILY_TICKET_SALES_SQL = f"""
SELECT COUNT(*) AS tickets_sold, CAST(COALESCE(SUM(price), 0) AS DOUBLE) AS ticket_revenue
FROM tickets WHERE {_day('created_at')} = DATE '2024-02-15'
"""

# What top_events_of_day returns for ds 2024-02-15 and k 10.
TOP_EVENTS_OF_DAY_SQL = f"""
WITH c AS (
  SELECT g.id, g.title, (SELECT COUNT(*) FROM registrations r WHERE r.event_id = g.id) AS registrations
  FROM gatherings g WHERE {_day('g.start_time')} = DATE '2024-02-15')
SELECT CAST(ROW_NUMBER() OVER (ORDER BY registrations DESC, id) AS INTEGER) AS rank, id, title, registrations
FROM c ORDER BY registrations DESC, id LIMIT 10
"""

# What daily_report returns for ds 2024-02-15 generated at 2024-02-16 02:00:00.
DAILY_REPORT_SQL = f"""
WITH top AS ({TOP_EVENTS_OF_DAY_SQL})
SELECT DATE '2024-02-15' AS report_date, 'daily' AS report_type,
       '2024-02-16T02:00:00.000000' AS generated_at,
       s.events_created, r.new_registrations, t.tickets_sold, t.ticket_revenue,
       COALESCE((SELECT list({{'id': id, 'title': title, 'registrations': registrations}} ORDER BY rank) FROM top),
                []) AS top_events
FROM ({DAILY_STATUS_COUNTS_SQL}) s, ({DAILY_REGISTRATIONS_SQL}) r, ({DAILY_TICKET_SALES_SQL}) t
"""

# What weekly_report returns for as_of 2024-03-01 00:00:00, from each event's a registrations, t
# tickets and ticket revenue s: a * max(t, 1) registrations and s * max(a, 1) revenue.
WEEKLY_REPORT_SQL = """
WITH new_events AS (SELECT id FROM gatherings WHERE created_at >= TIMESTAMPTZ '2024-02-23 00:00:00+00'),
signups AS (SELECT event_id, user_id FROM registrations WHERE event_id IN (FROM new_events)),
measures AS (
    SELECT id, (SELECT COUNT(*) FROM signups WHERE event_id = new_events.id) AS a,
           (SELECT COUNT(*) FROM tickets WHERE event_id = new_events.id) AS t,
           (SELECT SUM(price) FROM tickets WHERE event_id = new_events.id) AS s
    FROM new_events)
SELECT 'weekly' AS report_type, '2024-02-23T00:00:00.000000' AS week_start,
       '2024-03-01T00:00:00.000000' AS generated_at, COUNT(*) AS total_events,
       (SELECT COUNT(DISTINCT user_id) FROM signups) AS unique_attendees,
       CAST(COALESCE(SUM(a * greatest(t, 1)), 0) AS BIGINT) AS total_registrations,
       CAST(COALESCE(SUM(s * greatest(a, 1)), 0) AS DOUBLE) AS total_revenue
FROM measures
"""

# What weekly_report_corrected returns for as_of 2024-03-01 00:00:00.
WEEKLY_REPORT_CORRECTED_SQL = """
WITH e AS (SELECT id FROM gatherings WHERE created_at >= TIMESTAMPTZ '2024-02-23 00:00:00+00')
SELECT 'weekly' AS report_type, '2024-02-23T00:00:00.000000' AS week_start,
       '2024-03-01T00:00:00.000000' AS generated_at,
       (SELECT COUNT(*) FROM e) AS total_events,
       (SELECT COUNT(DISTINCT user_id) FROM registrations WHERE event_id IN (SELECT id FROM e)) AS unique_attendees,
       (SELECT COUNT(*) FROM registrations WHERE event_id IN (SELECT id FROM e)) AS total_registrations,
       (SELECT CAST(COALESCE(SUM(price), 0) AS DOUBLE) FROM tickets WHERE event_id IN (SELECT id FROM e))
           AS total_revenue
"""

# What period_reports returns: the four measures per day, ISO week and month.
PERIOD_REPORTS_SQL = f"""
WITH d AS (
  SELECT {_day('created_at')} AS day,
         COUNT(*) FILTER (WHERE status IN ('published', 'ongoing', 'completed', 'cancelled')) AS ev,
         0 AS rg, 0 AS tk, CAST(0 AS DECIMAL(22,2)) AS rv
  FROM gatherings WHERE created_at IS NOT NULL GROUP BY 1
  UNION ALL
  SELECT {_day('created_at')}, 0, COUNT(*), 0, 0 FROM registrations WHERE created_at IS NOT NULL GROUP BY 1
  UNION ALL
  SELECT {_day('created_at')}, 0, 0, COUNT(*), COALESCE(SUM(price), 0)
  FROM tickets WHERE created_at IS NOT NULL GROUP BY 1),
p AS (
  SELECT 'day' AS grain, day AS period_start, * FROM d
  UNION ALL SELECT 'week', CAST(date_trunc('week', day) AS DATE), * FROM d
  UNION ALL SELECT 'month', CAST(date_trunc('month', day) AS DATE), * FROM d)
SELECT grain, period_start, CAST(SUM(ev) AS BIGINT) AS events_created, CAST(SUM(rg) AS BIGINT) AS new_registrations,
       CAST(SUM(tk) AS BIGINT) AS tickets_sold, CAST(SUM(rv) AS DOUBLE) AS ticket_revenue
FROM p GROUP BY grain, period_start
"""

# What report_table_refresh returns: the daily report of every day from 2024-01-01 to
# 2024-03-31, each generated at 02:00 UTC the next day.
REPORT_TABLE_REFRESH_SQL = f"""
WITH days AS (SELECT CAST(d AS DATE) AS report_date
              FROM generate_series(DATE '2024-01-01', DATE '2024-03-31', INTERVAL 1 DAY) t(d)),
ev AS (SELECT {_day('created_at')} AS report_date,
              COUNT(*) FILTER (WHERE status IN ('published', 'ongoing', 'completed', 'cancelled')) AS n
       FROM gatherings GROUP BY 1),
rg AS (SELECT {_day('created_at')} AS report_date, COUNT(*) AS n FROM registrations GROUP BY 1),
tk AS (SELECT {_day('created_at')} AS report_date, COUNT(*) AS n, SUM(price) AS rev FROM tickets GROUP BY 1),
per_event AS (SELECT event_id, COUNT(*) AS registrations FROM registrations GROUP BY 1),
cand AS (SELECT {_day('g.start_time')} AS report_date, g.id, g.title,
                COALESCE(p.registrations, 0) AS registrations
         FROM gatherings g LEFT JOIN per_event p ON p.event_id = g.id),
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY report_date ORDER BY registrations DESC, id) AS rk FROM cand),
top AS (SELECT report_date,
               list({{'id': id, 'title': title, 'registrations': registrations}} ORDER BY rk) AS top_events
        FROM ranked WHERE rk <= 10 GROUP BY 1)
SELECT d.report_date, 'daily' AS report_type,
       strftime(CAST(d.report_date AS TIMESTAMP) + INTERVAL 26 HOUR, '%Y-%m-%dT%H:%M:%S.%f') AS generated_at,
       COALESCE(ev.n, 0) AS events_created, COALESCE(rg.n, 0) AS new_registrations,
       COALESCE(tk.n, 0) AS tickets_sold, CAST(COALESCE(tk.rev, 0) AS DOUBLE) AS ticket_revenue,
       COALESCE(top.top_events, []) AS top_events
FROM days d LEFT JOIN ev USING (report_date) LEFT JOIN rg USING (report_date)
LEFT JOIN tk USING (report_date) LEFT JOIN top USING (report_date)
"""

# What monthly_report returns for January to March 2024, each generated at 02:00 UTC on the
# second day of the following month.
MONTHLY_REPORT_SQL = f"""
WITH times AS (SELECT unnest([created_at, start_time]) AS moment FROM gatherings
               UNION ALL SELECT created_at FROM registrations UNION ALL SELECT created_at FROM tickets),
months AS (SELECT CAST(unnest(generate_series(date_trunc('month', MIN({_day('moment')})), date_trunc('month', MAX({_day('moment')})),
                                              INTERVAL 1 MONTH)) AS DATE) AS report_date FROM times),
ev AS (SELECT CAST(date_trunc('month', {_day('created_at')}) AS DATE) AS report_date,
              COUNT(*) FILTER (WHERE status IN ('published', 'ongoing', 'completed', 'cancelled')) AS n
       FROM gatherings GROUP BY 1),
rg AS (SELECT CAST(date_trunc('month', {_day('created_at')}) AS DATE) AS report_date, COUNT(*) AS n
       FROM registrations GROUP BY 1),
tk AS (SELECT CAST(date_trunc('month', {_day('created_at')}) AS DATE) AS report_date, COUNT(*) AS n,
              SUM(price) AS rev FROM tickets GROUP BY 1),
per_event AS (SELECT event_id, COUNT(*) AS registrations FROM registrations GROUP BY 1),
cand AS (SELECT CAST(date_trunc('month', {_day('g.start_time')}) AS DATE) AS report_date, g.id, g.title,
                COALESCE(p.registrations, 0) AS registrations
         FROM gatherings g LEFT JOIN per_event p ON p.event_id = g.id),
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY report_date ORDER BY registrations DESC, id) AS rk FROM cand),
top AS (SELECT report_date,
               list({{'id': id, 'title': title, 'registrations': registrations}} ORDER BY rk) AS top_events
        FROM ranked WHERE rk <= 10 GROUP BY 1)
SELECT m.report_date, 'monthly' AS report_type,
       strftime(CAST(m.report_date + INTERVAL 1 MONTH AS TIMESTAMP) + INTERVAL 2 HOUR,
                '%Y-%m-%dT%H:%M:%S.%f') AS generated_at,
       COALESCE(ev.n, 0) AS events_created, COALESCE(rg.n, 0) AS new_registrations,
       COALESCE(tk.n, 0) AS tickets_sold, CAST(COALESCE(tk.rev, 0) AS DOUBLE) AS ticket_revenue,
       COALESCE(top.top_events, []) AS top_events
FROM months m LEFT JOIN ev USING (report_date) LEFT JOIN rg USING (report_date)
LEFT JOIN tk USING (report_date) LEFT JOIN top USING (report_date)
"""
