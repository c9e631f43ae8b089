import datetime as dt

import pytest
from helpers import assert_same_rows, duck
from pyspark.sql import functions as F

from eventlake.operators import reports as ops
from eventlake.plans import reports as plans

SQL_CHECKED = ["daily_status_counts", "daily_registrations", "daily_ticket_sales", "top_events_of_day",
               "daily_report", "weekly_report", "weekly_report_corrected", "period_reports"]


@pytest.mark.parametrize("name", SQL_CHECKED)
def test_matches_sql(spark, sf01, name):
    df = getattr(plans, name)(spark, sf01)
    assert assert_same_rows(df, duck(sf01), getattr(ops, f"{name.upper()}_SQL")) > 0


@pytest.mark.parametrize("name", ["daily_report", "weekly_report", "period_reports"])
def test_odd_rows_match_sql(spark, odd, name):
    df = getattr(plans, name)(spark, odd)
    assert_same_rows(df, duck(odd), getattr(ops, f"{name.upper()}_SQL"))


def test_refresh_matches_sql_and_keeps_other_days(spark, sf01, tmp_path):
    table = str(tmp_path / "reports")
    plans.daily_report(spark, sf01, ds="2023-12-25", table=table)
    out = plans.report_table_refresh(spark, sf01, table=table)
    assert assert_same_rows(out, duck(sf01), ops.REPORT_TABLE_REFRESH_SQL) == 91
    again = plans.report_table_refresh(spark, sf01, table=table)
    assert again.count() == 91
    stored = plans.read_reports(spark, table)
    assert stored.count() == 92
    assert stored.where(F.col("report_date") == dt.date(2023, 12, 25)).count() == 1


def test_weekly_laws(spark, sf01):
    legacy = plans.weekly_report(spark, sf01).first()
    fixed = plans.weekly_report_corrected(spark, sf01).first()
    assert fixed.total_registrations <= legacy.total_registrations
    assert fixed.total_revenue <= legacy.total_revenue
    assert (fixed.total_events, fixed.unique_attendees) == (legacy.total_events, legacy.unique_attendees)
    assert legacy.week_start == "2024-02-23T00:00:00.000000"


def test_period_laws(spark, sf01):
    periods = plans.period_reports(spark, sf01).cache()
    days = periods.where("grain = 'day'")
    months = periods.where("grain = 'month'")
    rolled = (days.groupBy(F.trunc("period_start", "month").alias("period_start"))
              .agg(F.sum("events_created").alias("e"), F.sum("new_registrations").alias("r"),
                   F.sum("tickets_sold").alias("t"), F.sum("ticket_revenue").alias("v")))
    joined = months.join(rolled, "period_start").collect()
    assert joined and len(joined) == months.count()
    for row in joined:
        assert (row.events_created, row.new_registrations, row.tickets_sold) == (row.e, row.r, row.t)
        assert abs(row.ticket_revenue - row.v) < 1e-6 * max(1.0, abs(row.v))
    report = plans.daily_report(spark, sf01).first()
    day = days.where(F.col("period_start") == dt.date(2024, 2, 15)).first()
    assert (day.events_created, day.new_registrations, day.tickets_sold) == (
        report.events_created, report.new_registrations, report.tickets_sold)
    weeks = periods.where("grain = 'week'").select(F.dayofweek("period_start").alias("dow")).distinct().collect()
    assert [w.dow for w in weeks] == [2]


def test_day_without_events_gives_zeros_and_empty_top(spark, sf01):
    row = plans.daily_report(spark, sf01, ds="2031-06-01").first()
    assert (row.events_created, row.new_registrations, row.tickets_sold, row.ticket_revenue) == (0, 0, 0, 0.0)
    assert row.top_events == []
    assert row.generated_at == "2031-06-02T02:00:00.000000"


@pytest.mark.parametrize("sf", ["sf01", "odd"])
def test_monthly_report_matches_sql(spark, request, sf):
    base = request.getfixturevalue(sf)
    df = plans.monthly_report(spark, base)
    assert assert_same_rows(df, duck(base), ops.MONTHLY_REPORT_SQL) > 3


def test_monthly_measures_sum_their_days(spark, sf01):
    months = {r.report_date: r for r in plans.monthly_report(spark, sf01, "2024-01-01", "2024-03-31").collect()}
    days = plans.report_table_refresh(spark, sf01).collect()
    for m, row in months.items():
        mine = [d for d in days if (d.report_date.year, d.report_date.month) == (m.year, m.month)]
        assert row.events_created == sum(d.events_created for d in mine)
        assert row.new_registrations == sum(d.new_registrations for d in mine)
        assert row.tickets_sold == sum(d.tickets_sold for d in mine)
        assert abs(row.ticket_revenue - sum(d.ticket_revenue for d in mine)) < 1e-6 * max(1.0, row.ticket_revenue)


@pytest.mark.parametrize("daily_first", [True, False])
def test_daily_and_monthly_rows_share_a_table(spark, sf01, tmp_path, daily_first):
    table = str(tmp_path / "reports")
    jobs = [lambda: plans.report_table_refresh(spark, sf01, table=table), lambda: plans.monthly_report(spark, sf01, table=table)]
    counts = [job().count() for job in (jobs if daily_first else jobs[::-1])]
    stored = {r.report_type: r["count"] for r in plans.read_reports(spark, table).groupBy("report_type").count().collect()}
    assert stored["daily"] == 91 and sum(stored.values()) >= max(counts) and stored["monthly"] > 3
    january = plans.read_reports(spark, table).where("report_type = 'monthly' and report_date = '2024-01-01'").first()
    assert january.generated_at == "2024-02-01T02:00:00.000000"
