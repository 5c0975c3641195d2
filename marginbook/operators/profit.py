"""Compute daily profit and loss per account and product as a single lazy query plan.

Ledger lines and storage fees are pre-aggregated before the shuffle. Daily totals reuse that shuffle
and are joined back, so the ledger is scanned once and no task holds an entire account or day. The
rows are then repartitioned once, by date period and product hash bucket. Zero-activity rows,
storage fees and unit costs are all computed within that partitioning, where each group is one
product's aggregated rows. Each task ends up with only a few dates, so the much larger and wider
output can be written partitioned by date without another shuffle.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    expr,
    floor,
    inline,
    lag,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    unix_date,
    when,
    xxhash64,
)

from marginbook.functions.numbers import pro_rata, sum_or_zero
from marginbook.operators.ledger import aggregate_daily_measures
from marginbook.operators.relational import join_lookup, union_by_name
from marginbook.operators.schedule import build_scan_filter
from marginbook.schemas import (
    AMOUNT_TYPE,
    DAY_KEY,
    LEDGER_AMOUNTS,
    LEDGER_COUNTS,
    LEDGER_MEASURES,
    REPORT_AMOUNTS,
    REPORT_GRAIN,
)
from marginbook.session import get_shuffle_partitions

# Default currency for rows that are not backed by a ledger line.
HOME_CURRENCY = "RUB"

# Values of the origin column. They also break ties when sorting rows with equal dimensions.
BOOKED, IDLE, STORAGE, RESIDUAL, COST = range(5)

# Repartitioning granularity: days per period, and shuffle partitions per product hash bucket.
_PERIOD_DAYS = 4
_PARTITIONS_PER_BUCKET = 16

_SLICE_KEY = ["period", "share"]
_PRODUCT_KEY = ["sku", "tenant", *_SLICE_KEY]


@dataclass(frozen=True)
class ProfitInputs:
    """Input DataFrames for the profit report. Extra columns are ignored.

    Attributes:
        days: distinct ``tenant, load_date`` pairs to report. Every account must have rates.
        rates: ``tenant, tax_rate, vat_rate``.
        lines: ledger lines with their measures, or partial aggregates of them.
        cards: ``tenant, sku, subject`` of the current catalog.
        storage: one ``storage`` fee per ``tenant, load_date, sku``.
        ad_spend: ``tenant, load_date, spend`` of charged campaigns, at any grain.
        costs: one ``unit_cost`` per ``tenant, sku``.
        editions: ``tenant, load_date, edition`` for days with their own catalog version. If set,
            ``cards`` also has an ``edition`` column, which is null for the cards of all other days.
    """

    days: DataFrame
    rates: DataFrame
    lines: DataFrame
    cards: DataFrame
    storage: DataFrame
    ad_spend: DataFrame
    costs: DataFrame
    editions: DataFrame | None = None

    def between(self, first_day: date | None, last_day: date | None) -> Self:
        """Restrict the report and daily feed scans to a date range with optional inclusive bounds."""
        in_range = col("load_date") >= first_day if first_day else lit(True)
        if last_day:
            in_range &= col("load_date") <= last_day
        return self._limit(
            self.days.filter(in_range), lambda feed: feed.filter(in_range)
        )

    def on_days(self, days: DataFrame) -> Self:
        """Restrict the report and daily feed scans to the given account-days."""
        return self._limit(days, build_scan_filter(days))

    def _limit(
        self, days: DataFrame, feed_filter: Callable[[DataFrame], DataFrame]
    ) -> Self:
        feeds = {
            name: feed_filter(getattr(self, name))
            for name in ("lines", "storage", "ad_spend")
        }
        return replace(self, days=days, **feeds)


def compute_ad_allocation(
    days: DataFrame, lines: DataFrame, ad_spend: DataFrame
) -> DataFrame:
    """Return the net sales, ad spend and ad allocation method for each account-day."""
    combined = union_by_name(
        days.selectExpr(*DAY_KEY, "true AS reported"),
        lines.select(*DAY_KEY, "sales").filter("sales != 0"),
        ad_spend.select(*DAY_KEY, "spend"),
    )
    daily_totals = combined.groupBy(*DAY_KEY).agg(
        F.max("reported").alias("reported"),
        sum_or_zero("sales").alias("total_sales"),
        sum_or_zero("spend").alias("ad_total"),
    )
    return daily_totals.filter("reported").selectExpr(
        *DAY_KEY,
        "total_sales",
        "ad_total",
        """CASE WHEN ad_total = 0 THEN 'none' WHEN total_sales > 0 THEN 'pro_rata'
                ELSE 'residual' END AS allocation""",
    )


def build_tax_columns(revenue_col: str) -> list[Column]:
    """Build ``tax`` and ``vat`` as realized revenue times the account's rates, to six decimals."""
    return [
        expr(f"CAST({revenue_col} * {tax}_rate AS {AMOUNT_TYPE}) AS {tax}")
        for tax in ("tax", "vat")
    ]


def _aggregate_packed_measures(lines: DataFrame) -> DataFrame:
    """Aggregate the ledger by day and pack the measures into the struct column ``booked``.

    Shuffles, sorts and windows copy a struct as raw bytes instead of decoding each high-precision
    decimal, and the many rows without measures store only a single null.
    """
    amount_exprs = [
        f"CAST({name} AS {AMOUNT_TYPE}) AS {name}" for name in LEDGER_AMOUNTS
    ]
    struct_expr = f"struct({', '.join([*LEDGER_COUNTS, *amount_exprs])}) AS booked"
    return aggregate_daily_measures(lines).selectExpr(
        *REPORT_GRAIN, struct_expr, f"{BOOKED} AS origin"
    )


def apply_daily_terms(
    rows: DataFrame, allocation: DataFrame, rates: DataFrame
) -> DataFrame:
    """Filter to reported days and add the ``levied`` struct of taxes and allocated ad spend.

    Ad spend is allocated pro rata by net sales. If a day's sales aren't positive, the full amount
    goes to an extra residual row with SKU 0.
    """
    ad_cost = pro_rata(col("ad_total"), col("booked.sales"), col("total_sales"))
    charges = struct(
        when(expr("allocation = 'pro_rata' AND booked.sales != 0"), ad_cost).alias(
            "ad_cost"
        ),
        *build_tax_columns("booked.realized"),
    )
    allocation_with_rates = join_lookup(allocation, rates, ["tenant"])
    with_charges = join_lookup(rows, allocation_with_rates, DAY_KEY).select(
        *rows.columns,
        when(expr(f"origin = {BOOKED}"), charges).alias("levied"),
        expr("allocation = 'residual' AS residual_day"),
    )
    residual_rows = allocation.filter("allocation = 'residual'").selectExpr(
        *DAY_KEY,
        "0L AS sku",
        "struct(ad_total AS ad_cost) AS levied",
        f"{RESIDUAL} AS origin",
    )
    return union_by_name(with_charges, residual_rows)


def _period_index() -> Column:
    return floor(unix_date("load_date") / _PERIOD_DAYS).alias("period")


def _build_catalog_calendars(days: DataFrame, catalog_key: Sequence[str]) -> DataFrame:
    """Collect each catalog's ``periods``, each with a sorted ``calendar`` array of its dates."""
    calendar = sort_array(collect_list("load_date")).alias("calendar")
    periods = collect_list(struct("period", "calendar")).alias("periods")
    by_period = (
        days.repartition(*catalog_key)
        .groupBy(*catalog_key, _period_index())
        .agg(calendar)
    )
    return by_period.groupBy(*catalog_key).agg(periods)


def _attach_costs_to_cards(
    products: DataFrame, catalog_key: Sequence[str]
) -> DataFrame:
    """Copy each product's unit cost to its cards, keeping the cost row only if it has no cards."""
    product_window = Window.partitionBy(*catalog_key, "sku")
    window_cols = {
        "unit_cost": F.max("unit_cost").over(product_window),
        "kept": F.min("origin").over(product_window),
    }
    return products.withColumns(window_cols).filter("origin = kept").drop("kept")


def add_catalog(
    rows: DataFrame,
    cards: DataFrame,
    days: DataFrame,
    editions: DataFrame | None = None,
    costs: DataFrame | None = None,
) -> DataFrame:
    """Add a row per period for each card and unit cost, then repartition by period and bucket."""
    catalog_key = ["tenant"]
    if editions is not None:
        days = join_lookup(days, editions, DAY_KEY, "left")
        catalog_key = ["tenant", "edition"]
    calendars = _build_catalog_calendars(days, catalog_key)
    products = join_lookup(
        cards.select(*catalog_key, "sku", "subject").distinct(), calendars, catalog_key
    )
    products = products.selectExpr(
        "*", f"'{HOME_CURRENCY}' AS currency", f"{IDLE} AS origin"
    )
    if costs is not None:
        cost_rows = costs.selectExpr("tenant", "sku", "unit_cost", f"{COST} AS origin")
        products = union_by_name(
            products, join_lookup(cost_rows, calendars, ["tenant"])
        )
    n_buckets = 2 + get_shuffle_partitions(rows.sparkSession) // _PARTITIONS_PER_BUCKET
    # Repartition by product before exploding the periods to avoid skew from large accounts.
    products = products.repartition(4 * n_buckets, "tenant", "sku")
    if costs is not None:
        products = _attach_costs_to_cards(products, catalog_key)
    products = products.select("*", inline("periods"))
    products = products.withColumn(
        "calendar", expr(f"if(origin = {IDLE}, calendar, NULL)")
    )
    combined = union_by_name(
        rows.select("*", _period_index()), products.drop("periods")
    )
    bucket = pmod(xxhash64("tenant", "sku"), n_buckets)
    return combined.withColumn("share", bucket).repartition(*_SLICE_KEY)


def add_unit_costs(rows: DataFrame) -> DataFrame:
    """Copy the unit costs from :func:`add_catalog` to each product's rows and drop the cost rows."""
    unit_cost = F.max("unit_cost").over(Window.partitionBy(*_PRODUCT_KEY))
    return rows.withColumn("unit_cost", unit_cost).filter(f"origin != {COST}")


def _product_day_window() -> WindowSpec:
    """Return a product-day window ordered by dimensions, with storage and residual rows last."""
    sort_cols = (
        asc_nulls_last(name) for name in ("report_date", "currency", "subject")
    )
    return Window.partitionBy(*_PRODUCT_KEY, "load_date").orderBy(*sort_cols, "origin")


def spread_over_days(rows: DataFrame) -> DataFrame:
    """Explode cards to daily rows, flagged ``redundant`` if a ledger row has the same dimensions."""
    dimensions = struct("report_date", "currency", "subject")
    is_duplicate = lag(dimensions).over(_product_day_window()).eqNullSafe(dimensions)
    return (
        rows.withColumn(
            "load_date", expr("explode(coalesce(calendar, array(load_date)))")
        )
        .withColumn("report_date", expr(f"if(origin = {IDLE}, load_date, report_date)"))
        .withColumn("redundant", expr(f"origin = {IDLE}") & is_duplicate)
    )


def charge_storage(rows: DataFrame, conserve: bool) -> DataFrame:
    """Assign each storage fee to its product's rows, keeping the fee row only if there are none.

    The default matches sellers' existing reports, which charge the full fee to every row of the
    product and deduct an unmatched fee only on days with a residual row. With ``conserve``, every
    fee is deducted exactly once.
    """
    product_day_window = _product_day_window()
    unbounded_window = product_day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = rows.withColumns(
        {
            "position": row_number().over(product_day_window),
            "storage": F.max("storage").over(unbounded_window),
        }
    )
    is_charged = "position = 1" if conserve else f"origin != {RESIDUAL}"
    is_deducted = "true" if conserve else f"origin != {STORAGE} OR residual_day"
    return ranked.filter(f"origin != {STORAGE} OR position = 1").withColumns(
        {
            "storage": expr(f"if({is_charged}, storage, NULL)"),
            "deducted": expr(is_deducted),
        }
    )


def _unpack_struct(struct_col: str, field_names: Sequence[str]) -> list[str]:
    return [f"coalesce({struct_col}.{name}, 0) AS {name}" for name in field_names]


def settle(rows: DataFrame) -> DataFrame:
    """Compute payout, cost of goods sold, profit and commission, and select the report columns."""
    filled = rows.selectExpr(
        *DAY_KEY,
        "coalesce(report_date, load_date) AS report_date",
        f"if(origin = {RESIDUAL}, '{HOME_CURRENCY}', currency) AS currency",
        "subject",
        "sku",
        *_unpack_struct("booked", LEDGER_MEASURES),
        *_unpack_struct("levied", ["ad_cost", "tax", "vat"]),
        "coalesce(storage, 0) AS storage",
        "coalesce(unit_cost, 0) AS unit_cost",
        "deducted",
        f"origin = {RESIDUAL} AS residual",
    )
    with_profit = filled.selectExpr(
        "*",
        "if(deducted, payable - logistics - penalties - storage - ad_cost - acceptance, 0) payout",
        "unit_cost * sold_qty AS cogs",
        "payout - cogs - tax AS profit_before_vat",
        "profit_before_vat - vat AS profit_after_vat",
        "sales - payable AS commission",
    )
    return with_profit.selectExpr(
        *REPORT_GRAIN, *LEDGER_COUNTS, *REPORT_AMOUNTS, "residual"
    )


def build_ledger_report(
    lines: DataFrame, cards: DataFrame, days: DataFrame
) -> DataFrame:
    """Return the twelve ledger measures per day and product, zero-filled for inactive products."""
    return (
        join_lookup(_aggregate_packed_measures(lines), days, DAY_KEY, "left_semi")
        .transform(add_catalog, cards, days)
        .transform(spread_over_days)
        .filter("NOT redundant")
        .selectExpr(*REPORT_GRAIN, *_unpack_struct("booked", LEDGER_MEASURES))
    )


def build_profit_report(
    inputs: ProfitInputs, conserve_storage: bool = False
) -> DataFrame:
    """Build the profit report with exact decimal amounts. See :func:`charge_storage` for the flag."""
    storage_fees = inputs.storage.selectExpr(
        *DAY_KEY, "sku", "storage", f"{STORAGE} AS origin"
    )
    ledger_totals = _aggregate_packed_measures(inputs.lines)
    # Selecting booked.sales directly would prune the other aggregates from this branch. Its shuffle
    # would then differ from the main branch's, and Spark would rescan the ledger instead of reusing it.
    sales = ledger_totals.selectExpr(
        *DAY_KEY, "element_at(array(booked), 1).sales AS sales"
    )
    allocation = compute_ad_allocation(inputs.days, sales, inputs.ad_spend)
    return (
        union_by_name(ledger_totals, storage_fees)
        .transform(apply_daily_terms, allocation, inputs.rates)
        .transform(
            add_catalog, inputs.cards, inputs.days, inputs.editions, inputs.costs
        )
        .transform(add_unit_costs)
        .transform(spread_over_days)
        .transform(charge_storage, conserve_storage)
        .filter("NOT redundant")
        .transform(settle)
    )
