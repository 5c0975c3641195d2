"""Incrementally refresh the profit report from ledger lines and fetch events.

A single new line changes the ad allocation of every row for its day, so days are always recomputed
in full. Incoming data is stored as partial aggregates, partitioned by date, and each batch reads
back only the days it affects.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import when

from marginbook.functions.numbers import cast_decimals_to_double, sum_columns
from marginbook.operators import fetches
from marginbook.operators.ledger import add_line_measures
from marginbook.operators.profit import ProfitInputs, build_profit_report
from marginbook.operators.relational import join_lookup, union_by_name
from marginbook.operators.schedule import build_scan_filter
from marginbook.plans.reports import read_effective_inputs, get_report_table
from marginbook.schemas import DAY_KEY, LEDGER_MEASURES, REPORT_GRAIN
from marginbook.session import run_concurrently
from marginbook.sizing import sized_to_input
from marginbook.sources.files import materialize, materialized
from marginbook.sources.store import OutputStore
from marginbook.streaming.runner import catch_up, read_streams


def refresh_days(
    static: ProfitInputs, output: OutputStore, events: DataFrame, batch: int
) -> None:
    """Persist a batch of lines and fetch events, then recompute the loaded days it affects."""
    arrivals_table = output.table(
        "ledger_arrivals", partition_by=["load_date"], sort_by=["kind"]
    )
    aggregated = events.groupBy(*REPORT_GRAIN, "kind").agg(
        *sum_columns(*LEDGER_MEASURES)
    )
    with materialized(aggregated) as batch_totals:
        arrivals = arrivals_table.append(
            batch_totals.filter("kind != 'other fetch'"), batch
        ).read()
        affected_days = batch_totals.select(*DAY_KEY).distinct()
        ledger_fetches = build_scan_filter(affected_days)(
            arrivals.filter("kind = 'ledger fetch'").select(*DAY_KEY)
        )
        loaded_days = fetches.filter_configured_tenants(
            join_lookup(affected_days, ledger_fetches, DAY_KEY, "left_semi"),
            static.rates,
        )
        with materialized(loaded_days) as days:
            inputs = replace(static, lines=arrivals.filter("kind = 'line'")).on_days(
                days
            )
            get_report_table(output).replace(build_profit_report(inputs), days, batch)


def _load_static_inputs(data_dir: str, output: OutputStore) -> ProfitInputs:
    """Load the report inputs, materializing those that every batch reads in full."""
    inputs = read_effective_inputs(data_dir, output)
    return replace(
        inputs, cards=materialize(inputs.cards), costs=materialize(inputs.costs)
    )


@sized_to_input
def stream_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the stored profit report with all available ledger lines and fetch events.

    A day is reported only after a successful ledger fetch, and late lines are never dropped. Any
    fetch recomputes its day, which is how a retried storage or ads feed reaches the report.
    """
    output = OutputStore(spark, output_dir)
    (lines, fetch_log), static_inputs = run_concurrently(
        spark,
        lambda: read_streams(data_dir, output, "ledger_lines", "fetch_log"),
        lambda: _load_static_inputs(data_dir, output),
    )
    fetch_kind = when(fetches.is_successful_ledger_fetch(), "ledger fetch").otherwise(
        "other fetch"
    )
    events = union_by_name(
        add_line_measures(lines).selectExpr(
            *REPORT_GRAIN, *LEDGER_MEASURES, "'line' AS kind"
        ),
        fetch_log.select(*DAY_KEY, fetch_kind.alias("kind")),
    )
    catch_up(events, output, "refresh", partial(refresh_days, static_inputs, output))
    return cast_decimals_to_double(get_report_table(output).read())
