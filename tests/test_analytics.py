import datetime as dt
import json
from decimal import Decimal

import pytest

from eventlake import schemas
from eventlake.plans import analytics as plans


def _frame(spark, schema, rows):
    return spark.createDataFrame(rows, schema)


def ts(s):
    return dt.datetime.fromisoformat(s)


@pytest.fixture()
def hand(spark):
    """Hand-sized tables exercising rounding ties, overbooking, zero and NULL capacity."""
    g = [
        (1, 1, "A ", None, None, ts("2024-01-15 18:00:00"), None, "published", 32, 1, Decimal("10.00"), "USD", True, 1, ts("2024-01-15 00:00:00"), ts("2024-01-15 00:00:00")),
        (2, 1, "B", None, None, ts("2024-01-15 10:00:00"), None, "ongoing", 10, 12, Decimal("20.00"), "USD", True, 99, ts("2024-01-15 09:00:00"), ts("2024-01-15 09:00:00")),
        (3, 1, "C", None, None, ts("2024-01-15 23:59:59"), None, "draft", 0, 0, Decimal("5.00"), "USD", True, 2, ts("2024-01-15 10:00:00"), ts("2024-01-15 10:00:00")),
        (4, 1, None, None, None, ts("2024-01-20 00:00:00"), None, "cancelled", None, 3, None, None, False, None, ts("2024-01-16 00:00:00"), ts("2024-01-16 00:00:00")),
        (5, 1, "E", None, None, ts("2024-01-10 00:00:00"), None, "completed", 100, 50, Decimal("8.00"), "USD", True, 2, ts("2024-01-08 11:59:59"), ts("2024-01-13 23:59:59")),
    ]
    t = [
        (11, 1, 1, "ga", Decimal("10.00"), ts("2024-01-15 00:00:00")),
        (12, 1, None, "ga", Decimal("8.00"), ts("2024-01-15 23:59:59")),
        (13, 2, 3, "ga", Decimal("20.00"), ts("2024-01-16 00:00:00")),
        (14, 5, 3, "ga", Decimal("8.00"), ts("2024-01-09 00:00:00")),
        (15, 77, 3, "ga", None, ts("2024-01-15 01:00:00")),
    ]
    r = [
        (1, 1, 1, ts("2024-01-15 00:00:00")),
        (2, 1, 1, ts("2024-01-15 00:00:00")),
        (3, 1, 2, ts("2024-01-15 00:00:00")),
        (4, 4, 2, ts("2024-01-16 00:00:00")),
        (5, 4, None, ts("2024-01-16 00:00:00")),
    ]
    return (_frame(spark, schemas.GATHERINGS, g), _frame(spark, schemas.TICKETS, t),
            _frame(spark, schemas.REGISTRATIONS, r))


def test_plan_has_no_python_and_no_expand(spark, sf001):
    df = plans.event_metrics(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Expand" not in plan


def test_run_dirs_live_under_the_shared_folder(spark):
    from eventlake.session import new_run_dir, shared_dir
    root = shared_dir(spark)
    a, b = new_run_dir(spark, "x"), new_run_dir(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)
