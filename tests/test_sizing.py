"""Test that broadcast size and per-task workload stay bounded as the input grows."""

import re

import pytest
from marginbook.jobs import JOBS
from marginbook.operators import schedule
from marginbook.operators.relational import join_lookup
from marginbook.schemas import DAY_KEY
from tests.support import get_final_plan, values, write_tables


class ProbeInterrupt(Exception):
    """Raised to abort a job at its first read, with the state captured at that point."""


@pytest.fixture(scope="module")
def many_days(spark, tmp_path_factory):
    """Write three million tenant-days (well under 1 MB on disk) and return the path."""
    path = str(tmp_path_factory.mktemp("days") / "rows")
    columns = (
        "string(id DIV 60) AS tenant",
        "date_from_unix_date(int(id % 60)) AS load_date",
    )
    spark.range(3_000_000).selectExpr(*columns).write.parquet(path)
    return path


def test_scan_filter_broadcasts_millions_of_days_as_bitmaps(spark, many_days):
    columns = "string(id) AS tenant", "date_from_unix_date(5) AS load_date"
    df = spark.range(49_999, 50_001).selectExpr(*columns)
    filtered_df = schedule.build_scan_filter(spark.read.parquet(many_days))(df)
    assert values(filtered_df, "tenant") == {("49999",): 1}
    assert re.search(r"BroadcastHashJoin.*bitmap", get_final_plan(filtered_df))


@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
@pytest.mark.parametrize("most", [0, 100, 1000])
def test_filter_by_days_matches_plain_join(spark, monkeypatch, how, most):
    monkeypatch.setattr(schedule, "MAX_BROADCAST_DAYS", most)
    df = spark.range(-70, 70).selectExpr(
        "explode(array('a', 'b', 'b', NULL)) AS tenant",
        "date_from_unix_date(int(nullif(id, 9))) AS load_date",
        "id",
    )
    days_df = df.filter("id % 5 = 0 OR (id % 3 = 0 AND NOT tenant <=> 'a')").select(
        *DAY_KEY
    )
    assert values(schedule.filter_by_days(df, days_df, how)) == values(
        join_lookup(df, days_df, DAY_KEY, how)
    )
