"""Financial statements derived from the profit report.

Each statement is a transformation of the report DataFrame. Jobs read the report from the table at
``report_dir`` if provided, and otherwise compute it from the input feeds.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lag, lit, row_number, trunc, year

from marginbook.functions.dates import month_start, week_start
from marginbook.functions.numbers import (
    cast_decimals_to_double,
    safe_ratio,
    sum_or_zero,
    sum_columns,
)
from marginbook.operators import fetches, ledger, profit
from marginbook.operators.relational import join_lookup
from marginbook.plans.reports import read_profit_inputs
from marginbook.schemas import DAY_KEY, PRODUCT_KEY
from marginbook.sources.feeds import read_tables
from marginbook.sources.store import Table

TOP_N_PRODUCTS = 5

_STATEMENT_COLUMNS = [
    "sold_qty",
    "sales",
    "commission",
    "logistics",
    "penalties",
    "acceptance",
    "storage",
    "ad_cost",
    "payout",
    "tax",
    "vat",
    "cogs",
    "profit_after_vat",
]


def _build_pnl_report(
    spark: SparkSession, data_dir: str, report_dir: str | None
) -> DataFrame:
    if report_dir:
        return Table(spark, report_dir).read()
    return profit.build_profit_report(read_profit_inputs(spark, data_dir))


def monthly_statement(report: DataFrame) -> DataFrame:
    """Roll up the report by tenant, month and category; ``grain`` gives each row's rollup level."""
    keys = ["tenant", "month_start", "subject"]
    sum_exprs = sum_columns(*_STATEMENT_COLUMNS)
    # Pre-aggregate so the rollup doesn't expand every report row into four copies.
    category_totals = report.groupBy(
        "tenant", month_start("report_date"), "subject"
    ).agg(*sum_exprs)
    grain = expr("""CASE WHEN grouping(subject) = 0 THEN 'subject'
                WHEN grouping(month_start) = 0 THEN 'month'
                WHEN grouping(tenant) = 0 THEN 'tenant' ELSE 'all' END AS grain""")
    margin = safe_ratio("profit_after_vat", "sales").alias("margin")
    rolled_up = category_totals.rollup(*keys).agg(grain, *sum_exprs)
    return rolled_up.select("grain", *keys, *_STATEMENT_COLUMNS, margin)


def monthly_pnl_statement(
    spark: SparkSession, data_dir: str, report_dir: str | None = None
) -> DataFrame:
    """Build the monthly P&L statement by category, with subtotals and a grand total.

    ``grain`` is ``subject``, ``month``, ``tenant`` or ``all``. It is the only way to distinguish a
    subtotal from a row with a null category.
    """
    return cast_decimals_to_double(
        monthly_statement(_build_pnl_report(spark, data_dir, report_dir))
    )


def unit_economics(report: DataFrame) -> DataFrame:
    """Compute each product's revenue and costs per net unit sold."""
    metric_exprs = {
        "price": "sales",
        "fees": "commission + logistics + penalties + acceptance + storage",
        "ads": "ad_cost",
        "taxes": "tax + vat",
        "cost": "cogs",
        "profit": "profit_after_vat",
    }
    product_totals = (
        report.filter("NOT residual AND sku IS NOT NULL")
        .groupBy(*PRODUCT_KEY)
        .agg(
            *sum_columns("sold_qty"),
            *(sum_or_zero(expr(sql)).alias(name) for name, sql in metric_exprs.items()),
        )
    )
    return product_totals.select(
        *PRODUCT_KEY,
        "sold_qty",
        col("price").alias("sales"),
        "profit",
        *(
            safe_ratio(name, "sold_qty").alias(f"{name}_per_unit")
            for name in metric_exprs
        ),
        safe_ratio("profit", "price").alias("margin"),
        safe_ratio("profit", "cost").alias("return_on_cost"),
    )


def sku_unit_economics(
    spark: SparkSession, data_dir: str, report_dir: str | None = None
) -> DataFrame:
    """Compute per-unit revenue and costs, margin and return on cost for each product.

    Returns one row per product, aggregated over all reported days. Per-unit metrics are null unless
    more units were sold than returned.
    """
    return cast_decimals_to_double(
        unit_economics(_build_pnl_report(spark, data_dir, report_dir))
    )


def compute_break_even_prices(report: DataFrame) -> DataFrame:
    """Compute the break-even price of each product with sales, assuming constant volume.

    Commission and taxes scale with the price. All other costs are treated as fixed.
    """
    product_totals = (
        report.filter("sku != 0")
        .groupBy(*PRODUCT_KEY)
        .agg(
            *sum_columns("sold_qty", "sales", "profit_after_vat"),
            sum_or_zero(expr("payable - tax - vat")).alias("retained"),
        )
        .filter("sold_qty > 0 AND sales > 0")
    )
    mean_price = safe_ratio("sales", "sold_qty")
    other_costs = expr("retained - profit_after_vat")
    return product_totals.select(
        *PRODUCT_KEY,
        "sold_qty",
        mean_price.alias("mean_price"),
        safe_ratio("retained", "sales").alias("retained_share"),
        safe_ratio(other_costs, "sold_qty").alias("costs_per_unit"),
        (mean_price * safe_ratio(other_costs, "retained")).alias("break_even_price"),
        safe_ratio("profit_after_vat", "retained").alias("room_to_discount"),
    )


def break_even_prices(
    spark: SparkSession, data_dir: str, report_dir: str | None = None
) -> DataFrame:
    """Compute each product's break-even price and maximum discount before it sells at a loss.

    Returns one row per product with sales. ``room_to_discount`` is the maximum discount as a
    fraction of the price, and is negative for a product that is already unprofitable.
    """
    return compute_break_even_prices(_build_pnl_report(spark, data_dir, report_dir))


def rank_top_and_bottom_products(
    report: DataFrame, top_n: int = TOP_N_PRODUCTS
) -> DataFrame:
    """Return the ``top_n`` products by profit and by loss for each tenant and month."""
    product_totals = (
        report.filter("sku != 0")
        .groupBy("tenant", month_start("report_date"), "sku")
        .agg(sum_or_zero("profit_after_vat").alias("profit"), *sum_columns("sales"))
        .filter("profit != 0")
        .withColumn("side", expr("if(profit > 0, 'best', 'worst')"))
    )
    partition_keys = ["tenant", "month_start", "side"]
    # Spark applies the top-N limit per task before the shuffle, so no task ranks an entire tenant.
    rank = row_number().over(
        Window.partitionBy(*partition_keys).orderBy(F.abs("profit").desc(), "sku")
    )
    ranked = product_totals.select(
        *partition_keys, rank.alias("place"), "sku", "profit", "sales"
    )
    return ranked.filter(col("place") <= top_n)


def best_and_worst_skus(
    spark: SparkSession, data_dir: str, report_dir: str | None = None
) -> DataFrame:
    """List the five most profitable and five most loss-making products per tenant and month.

    Profit is after VAT, and ties go to the lower SKU. Rows without a product are excluded from the
    ranking.
    """
    return cast_decimals_to_double(
        rank_top_and_bottom_products(_build_pnl_report(spark, data_dir, report_dir))
    )


def weekly_transfers(report: DataFrame) -> DataFrame:
    """Compute weekly payouts, carrying a negative balance forward as debt.

    Transfers are never reversed, so the amount transferred to date is the running maximum of the
    cumulative balance, and the debt is that maximum minus the current balance.
    """
    tenant_window = Window.partitionBy("tenant").orderBy("week_start")
    return (
        report.groupBy("tenant", week_start("load_date"))
        .agg(*sum_columns("payout"))
        .withColumn("balance", F.sum("payout").over(tenant_window))
        .withColumn(
            "transferred_to_date",
            greatest(F.max("balance").over(tenant_window), lit(0)),
        )
        .withColumn("debt_out", expr("transferred_to_date - balance"))
        .withColumn("debt_in", lag("debt_out", default=0).over(tenant_window))
        .selectExpr(
            "tenant",
            "week_start",
            "payout",
            "debt_in",
            "greatest(payout - debt_in, 0) AS transferred",
            "debt_out",
            "transferred_to_date",
        )
    )


def payout_debt_carry(
    spark: SparkSession, data_dir: str, report_dir: str | None = None
) -> DataFrame:
    """Compute each tenant's weekly bank transfers, carrying negative payouts forward as debt.

    Returns one row per tenant and week, starting on Monday. ``debt_in`` is repaid from the week's
    payout before anything is transferred, and ``debt_out`` is the remaining debt.
    """
    return cast_decimals_to_double(
        weekly_transfers(_build_pnl_report(spark, data_dir, report_dir))
    )


def quarterly_tax_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute turnover tax and VAT per tenant and quarter, with year-to-date totals for filing.

    Both are based on the quarter's realized revenue over loaded days, and are negative when
    returns exceed sales.
    """
    lines, tenants, fetch_log = read_tables(
        spark, data_dir, "ledger_lines", "tenants", "fetch_log"
    )
    revenue_sums = sum_columns("gross_realized", "returns", "realized")
    quarter_start = trunc("report_date", "quarter").alias("quarter_start")
    daily_revenue = (
        ledger.add_line_measures(lines)
        .groupBy(*DAY_KEY, quarter_start)
        .agg(*revenue_sums)
    )
    loaded_revenue = join_lookup(
        daily_revenue, fetches.get_loaded_days(fetch_log, tenants), DAY_KEY, "left_semi"
    )
    quarterly_revenue = loaded_revenue.groupBy("tenant", "quarter_start").agg(
        *revenue_sums
    )
    with_taxes = quarterly_revenue.join(tenants, "tenant").select(
        *quarterly_revenue.columns, *profit.build_tax_columns("realized")
    )
    ytd_window = Window.partitionBy("tenant", year("quarter_start")).orderBy(
        "quarter_start"
    )
    ytd_cols = {
        f"{name}_ytd": F.sum(name).over(ytd_window)
        for name in ("realized", "tax", "vat")
    }
    return cast_decimals_to_double(with_taxes.withColumns(ytd_cols))
