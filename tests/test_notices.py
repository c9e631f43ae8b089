import pytest
from helpers import assert_same_rows, duck

from eventlake.plans import notices

FIRST, SECOND = [(1, 10), (1, 11), (2, 10)], [(1, 11), (2, 12)]


@pytest.mark.parametrize("sf", ["sf01", "odd"])
def test_matches_sql(spark, request, sf):
    base = request.getfixturevalue(sf)
    assert assert_same_rows(notices.cancellation_notices(spark, base), duck(base), notices.CANCELLATION_NOTICES_SQL) > 0


def test_a_rerun_sends_nothing(spark, sf01, tmp_path):
    first = notices.cancellation_notices(spark, sf01, root=str(tmp_path)).collect()
    assert sorted(notices.cancellation_notices(spark, sf01, root=str(tmp_path), as_of="2024-05-01").collect()) == sorted(first)


@pytest.mark.parametrize("stop", ["publish_messages", "touch"])
def test_a_stop_loses_and_repeats_no_notice(spark, tmp_path, monkeypatch, stop):
    def sent():
        return sorted(r.value for r in notices.read_messages(spark, f"{tmp_path}/topics").collect())

    def stopped(*args):
        raise RuntimeError("stopped on purpose for this test")

    owner = notices if stop == "publish_messages" else notices.lake
    people = [spark.createDataFrame(rows, "event_id long, user_id long") for rows in (FIRST, SECOND)]
    with monkeypatch.context() as patch:
        if stop == "publish_messages":
            patch.setattr(owner, stop, stopped)
        else:
            made = owner.touch
            patch.setattr(owner, stop, lambda spark, path, content=b"": stopped() if "receipts" in path else made(spark, path, content))
        with pytest.raises(RuntimeError):
            notices.send_notices(spark, people[0], str(tmp_path))
    for some in (people[1], people[0]):
        notices.send_notices(spark, some, str(tmp_path))
        assert len(sent()) == len(set(sent())) == 4
