import datetime as dt

import pytest
from helpers import assert_same_rows, duck
from pyspark.sql import functions as F

from eventlake.operators import activity as activity_ops
from eventlake.operators import quality as quality_ops
from eventlake.operators import sales as sales_ops
from eventlake.plans import activity, quality, sales

CASES = [
    (sales, sales_ops, "event_daily_sales"),
    (sales, sales_ops, "event_revenue_comparison"),
    (sales, sales_ops, "cancelled_event_exposure"),
    (sales, sales_ops, "organizer_leaderboard"),
    (sales, sales_ops, "workspace_daily_summary"),
    (sales, sales_ops, "ledger_daily_totals"),
    (sales, sales_ops, "daily_kpi_series"),
    (sales, sales_ops, "ticket_price_stats"),
    (sales, sales_ops, "upcoming_events_capacity"),
    (activity, activity_ops, "activity_rollup"),
    (activity, activity_ops, "referrer_daily_views"),
    (activity, activity_ops, "daily_active_users"),
    (activity, activity_ops, "top_pages"),
    (activity, activity_ops, "registration_funnel"),
    (activity, activity_ops, "cross_source_event_activity"),
    (quality, quality_ops, "orphan_references"),
    (quality, quality_ops, "duplicate_deliveries"),
    (quality, quality_ops, "event_row_validation"),
    (quality, quality_ops, "attendance_counter_drift"),
    (quality, quality_ops, "shared_emails"),
    (quality, quality_ops, "repeat_attendees"),
    (quality, quality_ops, "duplicate_registrations"),
]


@pytest.mark.parametrize("plans,ops,name", CASES, ids=[c[2] for c in CASES])
def test_matches_sql(spark, sf01, plans, ops, name):
    df = getattr(plans, name)(spark, sf01)
    assert assert_same_rows(df, duck(sf01), getattr(ops, f"{name.upper()}_SQL")) > 0


@pytest.mark.parametrize("plans,ops,name", CASES, ids=[c[2] for c in CASES])
def test_odd_rows_match_sql(spark, odd, plans, ops, name):
    df = getattr(plans, name)(spark, odd)
    assert_same_rows(df, duck(odd), getattr(ops, f"{name.upper()}_SQL"))


def _within(approx, exact, rel=0.10, small=20, slack=2):
    if exact < small:
        return abs(approx - exact) <= slack
    return abs(approx - exact) <= rel * exact


def test_approx_daily_active_users_bounds(spark, sf01):
    exact = {r.day: r for r in activity.daily_active_users(spark, sf01).collect()}
    approx = activity.approx_daily_active_users(spark, sf01).collect()
    assert len(approx) == len(exact)
    for r in approx:
        assert r.events == exact[r.day].events
        assert _within(r.approx_active_users, exact[r.day].active_users)


def test_approx_unique_attendees_bounds(spark, sf01):
    exact = {r.id: r for r in quality.attendance_counter_drift(spark, sf01).collect()}
    approx = quality.approx_unique_attendees_per_event(spark, sf01).collect()
    rows = 0
    for r in approx:
        if r.event_id in exact:
            rows += 1
            assert r.registration_rows == exact[r.event_id].registration_rows
            assert _within(r.approx_attendees, exact[r.event_id].registrants)
    assert rows > 0


def test_approx_quantiles_rank_bounds(spark, sf01):
    out = sales.approx_ticket_price_quantiles(spark, sf01)
    tickets = spark.read.parquet(f"{sf01}/tickets.parquet").where(F.col("price").isNotNull())
    prices = {}
    for r in tickets.select("event_id", "price").collect():
        prices.setdefault(r.event_id, []).append(r.price)
    rows = out.collect()
    assert len(rows) == len(prices)
    for r in rows:
        values = prices[r.event_id]
        n = len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            assert sum(x < v for x in values) <= (q + 0.01) * n
            assert sum(x <= v for x in values) >= (q - 0.01) * n


def test_quarantine_and_pass_split(spark, sf01, tmp_path):
    from eventlake.sources.tables import Tables
    t = Tables(spark, sf01)
    passed = quality.validate_and_quarantine(spark, t.gatherings, t.accounts, str(tmp_path / "q"))
    bad = spark.read.parquet(str(tmp_path / "q"))
    assert passed.count() + bad.count() == t.gatherings.count()
    assert passed.columns == t.gatherings.columns


@pytest.mark.parametrize("sf", ["sf01", "odd"])
def test_sales_velocity_matches_sql(spark, request, sf):
    base = request.getfixturevalue(sf)
    df = sales.event_sales_velocity(spark, base)
    assert assert_same_rows(df, duck(base), sales_ops.EVENT_SALES_VELOCITY_SQL) > 0


def test_rollup_by_month_and_page_matches_day_totals(spark, sf01):
    from eventlake.operators import activity as ops
    from eventlake.sources.tables import Tables
    docs = Tables(spark, sf01).activity_docs
    months = ops.activity_rollup(docs, "month", ("page",)).where("level = 3")
    days = ops.activity_rollup(docs).where("level = 7").first()
    assert months.agg(F.sum("events")).first()[0] == days.events
    assert set(months.columns) == {"level", "month", "page", "events", "users"}


def test_sales_velocity_of_crowded_and_quiet_events(spark):
    start = dt.datetime(2024, 3, 10, tzinfo=dt.timezone.utc)
    events = spark.createDataFrame([(1, start, 50), (2, start, 10), (3, start, None)], "id long, start_time timestamp, max_attendees int")
    sold = [(i, 1, start - dt.timedelta(days=i % 10, seconds=1)) for i in range(40)] + [(40, 2, start), (41, 2, start - dt.timedelta(days=7)), (42, None, start)]
    tickets = spark.createDataFrame(sold, "id long, event_id long, created_at timestamp")
    for crowded in (2, 3, 1000):
        got = sales_ops.event_sales_velocity(events, tickets, crowded=crowded).orderBy("event_id").collect()
        assert [(r.event_id, r.tickets_last_week, r.tickets_total, r.share_of_capacity) for r in got] == [
            (1, 28, 40, 56.0), (2, 1, 2, 10.0), (3, 0, 0, None)]
