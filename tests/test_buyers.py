import datetime as dt
import random

import pytest
from helpers import assert_same_rows, duck
from pyspark.sql import functions as F

from eventlake.functions.timeline import with_state
from eventlake.operators import buyers as ops
from eventlake.plans import buyers, changes, reports


@pytest.mark.parametrize("name", ["ticket_sales_facts", "referrer_ticket_attribution"])
@pytest.mark.parametrize("sf", ["sf01", "odd"])
def test_matches_sql(spark, request, sf, name):
    base = request.getfixturevalue(sf)
    assert assert_same_rows(getattr(buyers, name)(spark, base), duck(base), getattr(ops, f"{name.upper()}_SQL")) > 0


def test_state_is_carried_over_ranges(spark):
    draw = random.Random(4)
    start = dt.datetime(2024, 1, 1)
    rows = [(i, draw.choice([1, 1, 1, 2, None]), start + dt.timedelta(minutes=draw.randrange(600))) for i in range(400)]
    seen = [(draw.choice([1, 2, 3, None]), draw.choice([None, start + dt.timedelta(minutes=draw.randrange(600))]), draw.randrange(90))
            for _ in range(60)]
    got = with_state(spark.createDataFrame(rows, "id long, k long, t timestamp"),
                     spark.createDataFrame(seen, "k long, t timestamp, best long"), "k", "t", "best", range_seconds=1800)
    assert got.columns == ["id", "k", "t", "best"]
    expected = {i: max((b for k2, t2, b in seen if k is not None and k2 == k and t2 and t2 <= t), default=None) for i, k, t in rows}
    assert {r.id: r.best for r in got.collect()} == expected and got.count() == len(rows)


def test_profiles_equal_the_accounts_of_that_moment(spark, sf01):
    facts = buyers.ticket_sales_facts(spark, sf01).where("user_id IS NOT NULL")
    for sale in facts.orderBy(F.xxhash64("ticket_id")).limit(4).collect():
        found = changes.accounts_as_of(spark, sf01, sale.sold_at).where(F.col("id") == sale.user_id).collect()
        assert [(r.name, r.role, r.last_lsn) for r in found] == (
            [(sale.buyer_name, sale.buyer_role, sale.buyer_lsn)] if sale.buyer_lsn is not None else [])


def test_a_rerun_keeps_the_sales_table(spark, sf001, tmp_path):
    first = sorted(map(repr, buyers.ticket_sales_facts(spark, sf001, str(tmp_path / "sales")).collect()))
    assert sorted(map(repr, buyers.ticket_sales_facts(spark, sf001, str(tmp_path / "sales")).collect())) == first


def test_referrers_of_a_day_add_up_to_its_sales(spark, sf01):
    credited = buyers.referrer_ticket_attribution(spark, sf01)
    for day in ("2024-02-15", "2024-03-31"):
        total = credited.where(F.col("day") == day).agg(F.sum("tickets"), F.sum("revenue").cast("double")).first()
        sold = reports.daily_ticket_sales(spark, sf01, day).first()
        assert total[0] == sold["tickets_sold"] and abs(total[1] - float(sold["ticket_revenue"])) < 1e-6
