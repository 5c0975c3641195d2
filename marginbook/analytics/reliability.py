"""Report reliability checks: missing costs, late-arriving lines, duplicates and currencies."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, expr, lit, when

from marginbook.functions.dates import calendar_day_window, month_start
from marginbook.functions.numbers import (
    cast_decimals_to_double,
    safe_ratio,
    sum_or_zero,
    sum_if,
    sum_columns,
)
from marginbook.operators import ads, fetches
from marginbook.operators.ledger import add_line_measures
from marginbook.operators.profit import HOME_CURRENCY, build_profit_report
from marginbook.operators.relational import (
    join_lookup,
    get_latest_records,
    union_by_name,
)
from marginbook.plans.ingest import read_existing_report_rows, deduplicate_report_rows
from marginbook.plans.reports import read_profit_inputs
from marginbook.schemas import DAY_KEY, LEDGER_COUNTS, REPORT_AMOUNTS
from marginbook.sources.feeds import read_table, read_tables
from marginbook.sources.files import materialize

# Lookback window for estimating a missing cost. Only days on which the feed arrived are used.
COMPARABLE_DAYS = 14

# Existing reports were computed in floating point, so differences below one kopeck are ignored.
FORMULA_TOLERANCE = "0.01"
FORMULAS = {
    "realized": "gross_realized + returns",
    "payout": "payable - logistics - penalties - storage - ad_cost - acceptance",
    "cogs": "unit_cost * sold_qty",
    "profit_before_vat": "payout - cogs - tax",
    "profit_after_vat": "profit_before_vat - vat",
    "commission": "sales - payable",
}


def provisional_profit_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """List reported days whose profit is overstated because the storage or ads feed is missing.

    For a missing feed, ``usual_storage`` or ``usual_ads`` is the mean cost over recent days on
    which the feed arrived, for comparison with the amount booked in the report.
    """
    fetch_log, tenants, storage_fees, *ad_feeds = read_tables(
        spark,
        data_dir,
        "fetch_log",
        "tenants",
        "storage_fees",
        "ad_charges",
        "ad_stats",
    )
    facts = union_by_name(
        fetch_log.filter(fetches.is_successful_fetch()).select(*DAY_KEY, "feed"),
        storage_fees.selectExpr(*DAY_KEY, "warehouse_price AS booked_storage"),
        ads.campaign_spend(*ad_feeds).selectExpr(*DAY_KEY, "spend AS booked_ads"),
    )
    feeds = ("ledger", "storage", "ads")
    daily_status = facts.groupBy(*DAY_KEY).agg(
        *(expr(f"count_if(feed = '{feed}') = 0 AS {feed}_missing") for feed in feeds),
        *sum_columns("booked_storage", "booked_ads"),
    )

    def estimate_missing_cost(feed: str) -> Column:
        is_missing = col(f"{feed}_missing")
        lookback_window = calendar_day_window(["tenant"], -COMPARABLE_DAYS, -1)
        known_cost = when(~is_missing, col(f"booked_{feed}"))
        return when(
            is_missing,
            safe_ratio(
                F.sum(known_cost).over(lookback_window),
                count(known_cost).over(lookback_window),
            ),
        )

    return cast_decimals_to_double(
        fetches.filter_configured_tenants(daily_status, tenants)
        .withColumns(
            {
                "usual_storage": estimate_missing_cost("storage"),
                "usual_ads": estimate_missing_cost("ads"),
            }
        )
        .filter("NOT ledger_missing AND (storage_missing OR ads_missing)")
        .drop("ledger_missing")
    )


def ledger_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of ledger arrival lag, which shows when a day's data is complete.

    Returns one row per seller and ``lag_days``, the days from a line's ``load_date`` to its
    arrival. ``share_landed`` is the cumulative share of lines.
    """
    lag_days = datediff(col("landed_at").cast("date"), "load_date").alias("lag_days")
    lag_counts = (
        add_line_measures(read_table(spark, data_dir, "ledger_lines"))
        .groupBy("tenant", lag_days)
        .agg(count("*").alias("n_lines"), *sum_columns("sales"))
    )
    tenant_window = Window.partitionBy("tenant")
    cumulative_window = tenant_window.orderBy("lag_days")
    cumulative_share = safe_ratio(
        F.sum("n_lines").over(cumulative_window), F.sum("n_lines").over(tenant_window)
    )
    return cast_decimals_to_double(
        lag_counts.withColumn("share_landed", cumulative_share)
    )


def repeated_line_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much the report overstates by counting duplicate and superseded ledger lines.

    The excess is the sum over all records of each duplicated line, minus the sum over the latest
    record of each.
    """
    lines = read_table(spark, data_dir, "ledger_lines")
    duplicate_ids = lines.groupBy("rrd_id").count().filter("count > 1").select("rrd_id")
    measures = ["sold_qty", "sales", "payable", "logistics"]
    duplicates = add_line_measures(
        join_lookup(lines, duplicate_ids, ["rrd_id"], "left_semi")
    )
    duplicates = duplicates.select("rrd_id", "landed_at", *DAY_KEY, *measures)
    signed_lines = union_by_name(
        duplicates.withColumn("sign", lit(1)),
        get_latest_records(duplicates, ["rrd_id"], ["landed_at"]).withColumn(
            "sign", lit(-1)
        ),
    )
    excess = signed_lines.groupBy("tenant", month_start("load_date")).agg(
        sum_or_zero("sign").alias("n_superseded"),
        *(
            sum_or_zero(col("sign") * col(name)).alias(f"excess_{name}")
            for name in measures
        ),
    )
    return cast_decimals_to_double(excess.filter("n_superseded > 0"))


def foreign_currency_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly foreign-currency sales, which the report includes without conversion.

    Returns one row per seller, month and currency label that is not exactly ``RUB``, including a
    missing label.
    """
    currency_totals = (
        add_line_measures(read_table(spark, data_dir, "ledger_lines"))
        .groupBy("tenant", month_start("report_date"), "currency")
        .agg(count("*").alias("n_lines"), *sum_columns("sales", "payable"))
    )
    month_sales = F.sum("sales").over(Window.partitionBy("tenant", "month_start"))
    with_share = currency_totals.withColumn(
        "share_of_sales", safe_ratio("sales", month_sales)
    )
    return cast_decimals_to_double(
        with_share.filter(~col("currency").eqNullSafe(HOME_CURRENCY))
    )


def report_formula_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find derived metrics in existing CSV reports that are inconsistent with their formulas.

    Returns one row per seller and metric. ``net_difference`` is the reported amount minus the
    amount recomputed from the same row.
    """
    differences = read_existing_report_rows(spark, data_dir).selectExpr(
        "tenant",
        "line_no",
        *(f"{name} - ({sql}) AS {name}" for name, sql in FORMULAS.items()),
    )
    is_mismatch = expr(f"abs(difference) >= {FORMULA_TOLERANCE}")
    findings = (
        differences.unpivot(
            ["tenant", "line_no"], list(FORMULAS), "figure", "difference"
        )
        .groupBy("tenant", "figure")
        .agg(
            count("difference").alias("n_checked"),
            count_if(is_mismatch).alias("n_wrong"),
            sum_if(is_mismatch, "difference").alias("net_difference"),
            F.min(when(is_mismatch, col("line_no"))).alias("first_line_no"),
        )
    )
    return cast_decimals_to_double(findings.filter("n_wrong > 0"))


def compare_reports(
    old_report: DataFrame, new_report: DataFrame, loaded_days: DataFrame
) -> DataFrame:
    """Diff two reports by tenant, date and product, listing the metrics whose totals differ."""
    metric_cols = [
        name for name in [*LEDGER_COUNTS, *REPORT_AMOUNTS] if name != "unit_cost"
    ]
    signed_rows = union_by_name(
        old_report.withColumn("sign", lit(-1)), new_report.withColumn("sign", lit(1))
    )
    deltas = signed_rows.groupBy(
        "tenant", "report_date", expr("coalesce(sku, 0) AS sku")
    ).agg(
        *(expr(f"sum(sign * {name}) AS {name}") for name in metric_cols),
        expr(
            "sum(coalesce(profit_after_vat, 0)) FILTER (WHERE sign < 0) AS old_profit"
        ),
        expr(
            "sum(coalesce(profit_after_vat, 0)) FILTER (WHERE sign > 0) AS new_profit"
        ),
    )
    mismatch_exprs = ", ".join(
        f"if(abs({name}) > {FORMULA_TOLERANCE}, '{name}', NULL)" for name in metric_cols
    )
    differing_expr = f"if(isnull(old_profit) OR isnull(new_profit), NULL, concat_ws(',', {mismatch_exprs}))"
    loaded_flags = loaded_days.selectExpr(
        "tenant", "load_date AS report_date", "true AS loaded"
    )
    comparison = join_lookup(deltas, loaded_flags, ["tenant", "report_date"], "left")
    return comparison.withColumn("differing", expr(differing_expr)).selectExpr(
        "tenant",
        "report_date",
        "sku",
        """CASE WHEN loaded IS NULL THEN 'not_loaded'
                WHEN new_profit IS NULL THEN 'only_old' WHEN old_profit IS NULL THEN 'only_new'
                WHEN differing != '' THEN 'differs' ELSE 'equal' END AS status""",
        "differing",
        "old_profit",
        "new_profit",
    )


def report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the sellers' existing CSV reports with the report recomputed from the feeds.

    Returns one row per seller, product and date covered by an existing report. ``differing`` lists
    the metrics that differ by more than one kopeck. If a side is missing, ``status`` says which.
    """
    inputs = read_profit_inputs(spark, data_dir)
    old_report = materialize(
        deduplicate_report_rows(read_existing_report_rows(spark, data_dir))
    )
    report_dates = old_report.select("tenant", "report_date").distinct()
    # A report date depends on its own load date and on any other with ledger lines backdated to it.
    backdated_lines = inputs.lines.select(*DAY_KEY, "report_date").filter(
        "report_date != load_date"
    )
    date_mapping = union_by_name(
        inputs.days.selectExpr(*DAY_KEY, "load_date AS report_date"), backdated_lines
    ).distinct()
    required_days = join_lookup(
        date_mapping, report_dates, report_dates.columns, "left_semi"
    )
    days_to_recompute = materialize(
        join_lookup(inputs.days, required_days, DAY_KEY, "left_semi")
    )
    new_report = join_lookup(
        build_profit_report(inputs.on_days(days_to_recompute)),
        report_dates,
        report_dates.columns,
        "left_semi",
    )
    return cast_decimals_to_double(compare_reports(old_report, new_report, inputs.days))
