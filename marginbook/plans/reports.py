"""The profit report and the single-feed reports that go into it."""

from dataclasses import replace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from marginbook.defaults import AS_OF
from marginbook.functions.dates import is_before
from marginbook.functions.numbers import (
    cast_decimals_to_double,
    safe_ratio,
    sum_columns,
)
from marginbook.operators import ads, catalog, costs, fees, fetches, ledger, profit
from marginbook.operators.profit import ProfitInputs
from marginbook.operators.relational import (
    join_lookup,
    get_latest_records,
    upsert_rows,
    union_by_name,
)
from marginbook.plans.landed import StandIns
from marginbook.schemas import DAY_KEY, LEDGER_MEASURES, REPORT_AMOUNTS, REPORT_GRAIN
from marginbook.sizing import sized_to_input
from marginbook.sources.feeds import read_table, read_tables
from marginbook.sources.files import materialize
from marginbook.sources.store import DailyTable, TableLayout, OutputStore, Table


def read_profit_inputs(
    spark: SparkSession, data_dir: str, cutoff: datetime | None = None
) -> ProfitInputs:
    """Read and validate the profit report's eight input tables, for all loaded days.

    If ``cutoff`` (UTC) is given, only ledger lines and fetches from before it are included.
    """
    lines, pages, fetch_log, tenants, storage_fees, ad_charges, ad_stats, unit_costs = (
        read_tables(
            spark,
            data_dir,
            "ledger_lines",
            "catalog_pages",
            "fetch_log",
            "tenants",
            "storage_fees",
            "ad_charges",
            "ad_stats",
            "unit_costs",
        )
    )
    return ProfitInputs(
        days=fetches.get_loaded_days(
            fetch_log.filter(is_before("fetched_at", cutoff)), tenants
        ),
        rates=tenants,
        lines=ledger.add_line_measures(lines.filter(is_before("landed_at", cutoff))),
        cards=catalog.get_current_cards(pages),
        storage=fees.aggregate_daily_storage(storage_fees),
        ad_spend=ads.campaign_spend(ad_charges, ad_stats),
        costs=costs.compute_mean_costs(unit_costs),
    )


def get_cost_table(output: OutputStore) -> Table:
    """Return the unit cost table as of the last merge. Only ``uploaded`` rows remain in effect."""
    return output.table("unit_costs")


def get_effective_costs(base_costs: DataFrame, output: OutputStore) -> DataFrame:
    """Return the mean unit costs, overridden for tenants whose uploaded workbook was merged."""
    base_costs = base_costs.withColumn("uploaded", lit(False))
    cost_table = get_cost_table(output)
    if not cost_table.exists():
        return base_costs
    return costs.apply_cost_uploads(base_costs, cost_table.read().filter("uploaded"))


def read_effective_inputs(data_dir: str, output: OutputStore) -> ProfitInputs:
    """Read the input tables, applying stored cost uploads and landed responses as overrides."""
    inputs = read_profit_inputs(output.spark, data_dir)
    overrides = StandIns.stored(output)
    inputs = replace(inputs, costs=get_effective_costs(inputs.costs, output))
    return overrides.over(inputs, data_dir) if overrides else inputs


def merge_ledger_corrections(
    deduplicated_lines: DataFrame, output: OutputStore
) -> DataFrame:
    """Add measures to a deduplicated ledger and merge in the output store's landed lines."""
    lines = ledger.add_line_measures(deduplicated_lines)
    overrides = StandIns.stored(output)
    return overrides.merged_into(lines) if overrides else lines


def get_change_log(output: OutputStore, name: str) -> Table:
    """Return a change log table, keyed and partitioned by the version the changes replace."""
    version_key = ["replaced_version"]
    return output.table(name, key=version_key, partition_by=version_key, clustered=True)


def read_corrected_inputs(data_dir: str, output: OutputStore) -> ProfitInputs:
    """Apply ledger corrections to :func:`read_effective_inputs`, so reruns don't revert them."""
    inputs = read_effective_inputs(data_dir, output)
    change_log = get_change_log(output, "report_changes")
    if not change_log.exists():
        return inputs
    stored_lines = output.table("ledger").read().withColumn("stored", lit(True))
    line_versions = union_by_name(
        stored_lines, read_table(output.spark, data_dir, "ledger_lines")
    )
    lines = merge_ledger_corrections(
        get_latest_records(line_versions, ["rrd_id"], ["landed_at", "stored"]), output
    )
    corrected_days = change_log.read().select(*DAY_KEY).distinct()
    return replace(
        inputs,
        lines=upsert_rows(
            inputs.lines,
            join_lookup(lines, corrected_days, DAY_KEY, "left_semi"),
            corrected_days,
        ),
    )


def get_report_table(output: OutputStore, name: str = "daily_pnl") -> Table:
    """Return the profit report table: partitioned by day, sorted by tenant, upserted by tenant-day.

    The table tracks the key of every reported day, including days with no rows.
    """
    layout = TableLayout(
        key=DAY_KEY,
        partition_by=["load_date"],
        sort_by=["tenant"],
        sparse=REPORT_AMOUNTS,
        remembers_keys=True,
        clustered=True,
    )
    return DailyTable(output.spark, output.path(name), layout)


@sized_to_input
def daily_pnl(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Compute and store each tenant's daily profit and loss per product.

    Covers every day with a loaded ledger, for every tenant with tax rates, optionally limited to
    ``first_day`` through ``last_day``. A rerun overwrites those days in the ``daily_pnl`` table
    and leaves other days unchanged.
    """
    output = OutputStore(spark, output_dir)
    inputs = read_corrected_inputs(data_dir, output).between(first_day, last_day)
    table = get_report_table(output).replace(
        profit.build_profit_report(inputs), inputs.days
    )
    return cast_decimals_to_double(table.read())


@sized_to_input
def daily_pnl_conserved(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute and store the profit report with every storage fee deducted exactly once."""
    output = OutputStore(spark, output_dir)
    inputs = read_corrected_inputs(data_dir, output)
    table = get_report_table(output, "daily_pnl_conserved")
    report_df = profit.build_profit_report(inputs, conserve_storage=True)
    return cast_decimals_to_double(table.replace(report_df, inputs.days).read())


def ledger_line_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report's line-level detail: cleaned, classified and signed settlement lines.

    One row per line, including duplicates. Non-integer IDs become null, and lines without a valid
    date fall back to their ``load_date``.
    """
    lines = ledger.add_line_measures(read_table(spark, data_dir, "ledger_lines"))
    detail_columns = ["barcode", "brand", "size_name", "op_class"]
    return cast_decimals_to_double(
        lines.select("rrd_id", *REPORT_GRAIN, *detail_columns, *LEDGER_MEASURES)
    )


@sized_to_input
def daily_ledger_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the ledger by tenant, day and product, zero-filling idle catalog products.

    These are the report's first sixteen columns, before any fee, tax or cost. A product has several
    rows in a day if its lines differ in date, currency or category.
    """
    lines, pages, fetch_log, tenants = read_tables(
        spark, data_dir, "ledger_lines", "catalog_pages", "fetch_log", "tenants"
    )
    days = fetches.get_loaded_days(fetch_log, tenants)
    cards = catalog.get_current_cards(pages)
    # Materialize now: a lazy result would be computed after the input-size tuning is reverted.
    return materialize(
        cast_decimals_to_double(
            profit.build_ledger_report(ledger.add_line_measures(lines), cards, days)
        )
    )


def current_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each tenant's products and their categories from its latest catalog snapshot.

    One row per product card. Duplicates caused by pagination are kept.
    """
    return catalog.get_current_cards(read_table(spark, data_dir, "catalog_pages"))


def mean_unit_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's mean purchase cost from the tenant's cost sheet.

    Null costs are skipped, so ``n_costs`` may be less than ``n_rows``. Zeros and outliers are kept.
    """
    return cast_decimals_to_double(
        costs.compute_mean_costs(read_table(spark, data_dir, "unit_costs"))
    )


def storage_by_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum warehouse storage fees per tenant, day and product.

    Corrections and duplicate lines are included. Fees with no product are grouped under a null SKU.
    """
    return cast_decimals_to_double(
        fees.aggregate_daily_storage(read_table(spark, data_dir, "storage_fees"))
    )


def acceptance_by_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the fees for inbound deliveries per tenant, day and product.

    The profit report takes these fees from the ledger instead; ``acceptance_reconciliation``
    compares the two.
    """
    return cast_decimals_to_double(
        fees.aggregate_daily_acceptance(read_table(spark, data_dir, "acceptance_fees"))
    )


def ad_spend_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each tenant's daily ad spend over the campaigns that were charged that day.

    One row per day with a charge. The amount comes from the campaign statistics, not from the
    charges, and is the total that the profit report allocates across products.
    """
    return cast_decimals_to_double(
        ads.daily_ad_totals(*read_tables(spark, data_dir, "ad_charges", "ad_stats"))
    )


def ad_spend_by_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the actual ad spend per product and day across all charged campaigns."""
    spend = ads.charged_spend(*read_tables(spark, data_dir, "ad_charges", "ad_stats"))
    return cast_decimals_to_double(ads.spend_by_product(spend))


def charged_campaign_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the ad cost into each charged campaign's daily spend per product."""
    spend = ads.charged_spend(*read_tables(spark, data_dir, "ad_charges", "ad_stats"))
    return cast_decimals_to_double(
        spend.groupBy(*ads.CAMPAIGN_DAY_KEY, "sku").agg(*sum_columns("spend"))
    )


def paid_ad_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each business day's ad charges into tenant-paid and bonus-funded amounts.

    Business days use UTC+3. Charges without a timestamp fall back to their ``load_date``.
    """
    return cast_decimals_to_double(
        ads.paid_by_business_day(read_table(spark, data_dir, "ad_charges"))
    )


def ad_allocation_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loaded day's net sales, ad spend and ad allocation method.

    ``allocation`` is ``none`` without spend, ``pro_rata`` if sales are positive, and otherwise
    ``residual``.
    """
    lines, fetch_log, tenants, ad_charges, ad_stats = read_tables(
        spark,
        data_dir,
        "ledger_lines",
        "fetch_log",
        "tenants",
        "ad_charges",
        "ad_stats",
    )
    allocation = profit.compute_ad_allocation(
        fetches.get_loaded_days(fetch_log, tenants),
        ledger.add_line_measures(lines),
        ads.campaign_spend(ad_charges, ad_stats),
    )
    return cast_decimals_to_double(
        allocation.withColumn("ad_ratio", safe_ratio("ad_total", "total_sales"))
    )


def feed_status(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return each feed's daily status: ok, empty, failed or never requested.

    The profit report shows a failed storage or ads feed as zero cost. Use this status to
    distinguish true zeros from missing data.
    """
    fetch_log, tenants = read_tables(spark, data_dir, "fetch_log", "tenants")
    return fetches.compute_daily_feed_status(
        fetch_log, tenants, as_of - timedelta(days=1)
    )


def feed_outages(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """List the date ranges for which a feed needs a backfill.

    One row per tenant, feed and date range. ``ongoing`` flags outages that extend to the day before
    ``as_of``.
    """
    return fetches.find_outages(
        feed_status(spark, data_dir, as_of), as_of - timedelta(days=1)
    )
