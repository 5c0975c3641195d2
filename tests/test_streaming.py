"""Streaming must match batch results regardless of arrival order, batch boundaries or restarts."""

import random
from pathlib import Path

import pytest

from marginbook.jobs import JOBS
from marginbook.streaming.runner import SourceRewrittenError
from tests import support
from tests.support import (
    multiset,
    fetch,
    append_input_files,
    night_after,
    values,
    write_tables,
)

# Job name -> (streaming source tables, output table whose write is interrupted).
STREAMS = {
    "stream_ledger_totals": (["ledger_lines"], "ledger_totals"),
    "stream_latest_lines": (["ledger_lines"], "latest_lines"),
    "stream_ad_charge_windows": (["ad_charges"], "ad_charge_windows"),
    "stream_charged_campaign_spend": (["ad_charges", "ad_stats"], "campaign_spend"),
    "stream_day_readiness": (["fetch_log"], "day_readiness"),
    "stream_fetch_sessions": (["fetch_log"], "fetch_sessions"),
    "stream_payload_ingest": (["feed_payloads"], "ledger"),
    "stream_refresh": (["ledger_lines", "fetch_log"], "daily_pnl"),
}


def test_late_fetch_merges_two_sessions(spark, data_dir, output_dir):
    def ingest_and_get_sessions(*minutes):
        append_input_files(
            data_dir,
            fetch_log=[fetch(1, at=night_after(1, minutes=n)) for n in minutes],
        )
        sessions_df = JOBS["stream_fetch_sessions"](spark, data_dir, output_dir)
        return values(sessions_df, "started_at", "n_fetches")

    assert ingest_and_get_sessions(0, 20) == multiset(
        (night_after(1), 1), (night_after(1, minutes=20), 1)
    )
    assert ingest_and_get_sessions(10) == multiset((night_after(1), 3))
    assert ingest_and_get_sessions(-10, 30.001) == multiset(
        (night_after(1, minutes=-10), 4), (night_after(1, minutes=30.001), 1)
    )


def test_single_file_source_is_processed_exactly_once(spark, data_dir, output_dir):
    write_tables(data_dir, fetch_log=[fetch(1, 500) for _ in range(7)])
    for _ in range(2):
        readiness_df = JOBS["stream_day_readiness"](spark, data_dir, output_dir)
        assert values(readiness_df, "waiting_for", "n_failures") == multiset(
            ("ads,ledger,storage", 7)
        )
    write_tables(data_dir, fetch_log=[fetch(1)])
    with pytest.raises(SourceRewrittenError, match="fetch_log"):
        JOBS["stream_day_readiness"](spark, data_dir, output_dir)


@pytest.mark.parametrize("name", ["stream_ledger_totals", "stream_latest_lines"])
def test_stream_starts_with_empty_source_directory(spark, data_dir, output_dir, name):
    Path(data_dir, "ledger_lines.parquet").mkdir(parents=True)
    assert JOBS[name](spark, data_dir, output_dir).isEmpty()
    append_input_files(data_dir, ledger_lines=[support.make_sale(1, 1)])
    assert JOBS[name](spark, data_dir, output_dir).count() == 1


def test_retried_storage_fetch_recomputes_affected_day(spark, data_dir, output_dir):
    def refresh_and_get_measures():
        return values(
            JOBS["stream_refresh"](spark, data_dir, output_dir), "storage", "payout"
        )

    initial_fetches = [fetch(1), fetch(1, 500, "storage")]
    append_input_files(
        data_dir, ledger_lines=[support.make_sale(1, 1)], fetch_log=initial_fetches
    )
    write_tables(data_dir, tenants=[support.make_tenant()])
    assert refresh_and_get_measures() == multiset((0, 80))
    write_tables(data_dir, storage_fees=[support.make_storage_fee(1, 1, 30)])
    append_input_files(data_dir, fetch_log=[fetch(1, 200, "storage")])
    assert refresh_and_get_measures() == multiset((30, 50))
