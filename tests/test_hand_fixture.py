"""Hand-sized tables with known answers: rounding ties, overbooking, zero and NULL capacity,
unknown creators, open upper bounds and rows one second outside a window."""

import datetime as dt
from decimal import Decimal

import pytest

from eventlake import schemas
from eventlake.operators import ingest, reports

DS = "2024-01-15"
AS_OF = "2024-01-15 12:00:00"


def ts(s):
    return dt.datetime.fromisoformat(s)


def _event(i, status, cap, cur, price, creator, created, updated, start):
    return (i, 1, f"event {i}", None, None, ts(start), None, status, cap, cur,
            None if price is None else Decimal(price), "USD", True, creator, ts(created), ts(updated))


@pytest.fixture()
def tables(spark):
    gatherings = spark.createDataFrame([
        _event(1, "published", 32, 1, "10.00", 1, "2024-01-15 00:00:00", "2024-01-15 00:00:00", "2024-01-15 18:00:00"),
        _event(2, "ongoing", 10, 12, "20.00", 99, "2024-01-15 09:00:00", "2024-01-15 09:00:00", "2024-01-15 10:00:00"),
        _event(3, "draft", 0, 0, "5.00", 2, "2024-01-15 10:00:00", "2024-01-15 10:00:00", "2024-01-15 23:59:59"),
        _event(4, "cancelled", None, 3, None, None, "2024-01-16 00:00:00", "2024-01-16 00:00:00", "2024-01-20 00:00:00"),
        _event(5, "completed", 100, 50, "8.00", 2, "2024-01-08 11:59:59", "2024-01-13 23:59:59", "2024-01-10 00:00:00"),
    ], schemas.GATHERINGS)
    tickets = spark.createDataFrame([
        (1, 1, None, "ga", Decimal("10.00"), ts("2024-01-15 00:00:00")),
        (2, 1, None, "ga", Decimal("8.00"), ts("2024-01-15 23:59:59")),
        (3, 2, None, "ga", Decimal("20.00"), ts("2024-01-16 00:00:00")),
        (4, 5, None, "ga", Decimal("8.00"), ts("2024-01-09 00:00:00")),
    ], schemas.TICKETS)
    registrations = spark.createDataFrame([
        (1, 1, 1, ts("2024-01-15 00:00:00")),
        (2, 1, 1, ts("2024-01-15 00:00:00")),
        (3, 1, 2, ts("2024-01-15 00:00:00")),
        (4, 4, 2, ts("2024-01-16 00:00:00")),
        (5, 4, None, ts("2024-01-16 00:00:00")),
    ], schemas.REGISTRATIONS)
    accounts = spark.createDataFrame([
        (1, None, "one", None, None, None, None, ts("2024-01-01 00:00:00"), ts("2024-01-14 00:00:00")),
        (2, None, "two", None, None, None, None, ts("2024-01-01 00:00:00"), ts("2024-01-13 23:59:59")),
    ], schemas.ACCOUNTS)
    ledger = spark.createDataFrame([
        (1, 1, None, Decimal("15.00"), "credit", "USD", "r1", ts("2024-01-15 00:00:00")),
        (2, 1, None, Decimal("5.00"), "debit", "USD", "r2", ts("2024-01-15 00:00:00")),
        (3, 1, None, Decimal("7.00"), "credit", "USD", "r3", ts("2024-01-14 00:00:00")),
    ], schemas.LEDGER)
    return {"g": gatherings, "t": tickets, "r": registrations, "a": accounts, "l": ledger}


def test_incremental_extracts(tables):
    events = {r.id: r.creator_name for r in ingest.ingest_events(tables["g"], tables["a"], DS).collect()}
    assert events == {1: "one", 2: None, 3: "two", 4: None}
    assert [r.id for r in ingest.ingest_users(tables["a"], DS).collect()] == [1]


def test_daily_scalars(tables):
    status = reports.daily_status_counts(tables["g"], DS).first()
    assert (status.published, status.ongoing, status.completed, status.cancelled, status.events_created) == (
        1, 1, 0, 0, 2)
    assert reports.daily_registrations(tables["r"], DS).first().new_registrations == 3
    sales = reports.daily_ticket_sales(tables["t"], DS).first()
    assert (sales.tickets_sold, sales.ticket_revenue) == (2, 18.0)


def test_top_events_and_daily_report(tables):
    top = [(r.id, r.registrations) for r in
           reports.top_events_of_day(tables["g"], tables["r"], DS).orderBy("rank").collect()]
    assert top == [(1, 3), (2, 0), (3, 0)]
    report = reports.daily_report(tables["g"], tables["r"], tables["t"], DS).first()
    assert (report.events_created, report.new_registrations, report.tickets_sold, report.ticket_revenue) == (
        2, 3, 2, 18.0)
    assert [(e.id, e.registrations) for e in report.top_events] == [(1, 3), (2, 0), (3, 0)]
    assert report.generated_at == "2024-01-16T02:00:00.000000"


def test_weekly_reports(tables):
    legacy = reports.weekly_report(tables["g"], tables["r"], tables["t"], AS_OF).first()
    assert (legacy.total_events, legacy.unique_attendees, legacy.total_registrations, legacy.total_revenue) == (
        4, 2, 8, 74.0)
    fixed = reports.weekly_report(tables["g"], tables["r"], tables["t"], AS_OF, corrected=True).first()
    assert (fixed.total_events, fixed.unique_attendees, fixed.total_registrations, fixed.total_revenue) == (
        4, 2, 5, 38.0)
