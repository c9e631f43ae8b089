"""Physical plans keep the properties the operators are written for."""

import pytest

from eventlake.operators import  reports
from eventlake.sources.tables import Tables

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def t(spark, sf001):
    return Tables(spark, sf001)


def test_day_filters_reach_the_scan(t):
    plan = _plan(reports.daily_ticket_sales(t.tickets, "2024-02-15"))
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at" in plan
    assert "LessThan(created_at" in plan


def test_scans_read_only_needed_columns(t):
    plan = _plan(reports.daily_registrations(t.registrations, "2024-02-15"))
    assert "ReadSchema: struct<created_at:timestamp>" in plan
