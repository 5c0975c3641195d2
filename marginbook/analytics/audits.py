"""Data quality checks and feed reconciliations, with their impact on the profit report."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    expr,
    lit,
    lower,
    nullif,
    regexp_replace,
    split,
    trim,
    when,
)

from marginbook.functions.dates import iso_date, month_start
from marginbook.functions.numbers import (
    cast_decimals_to_double,
    sum_or_zero,
    sum_if,
    sum_columns,
    whole_number,
)
from marginbook.operators import ads, catalog, costs, fetches, ledger, profit
from marginbook.operators.ledger import is_operation
from marginbook.operators.relational import join_lookup, union_by_name
from marginbook.schemas import DAY_KEY, PRODUCT_KEY, REPORT_GRAIN
from marginbook.sources.feeds import read_table, read_tables
from marginbook.sources.store import OutputStore

# Charges are rounded at the source, so they may differ from the statistics by this much.
AD_CHARGE_TOLERANCE = 2


def _line_checks() -> dict[str, Column]:
    """Map each check name to a predicate that is true when a raw ledger line fails the check."""
    line_date = iso_date(col("date_from"))
    amount_cols = (
        "quantity",
        "retail_price_withdisc_rub",
        "retail_amount",
        "ppvz_for_pay",
    )
    has_null_amount = expr(" OR ".join(f"{name} IS NULL" for name in amount_cols))
    return {
        "bad_sku": whole_number(col("nm_id")).isNull(),
        "bad_date": line_date.isNull(),
        "other_date": line_date != col("load_date"),
        "not_rub": ~col("currency_name").eqNullSafe(profit.HOME_CURRENCY),
        "missing_amount": is_operation("sale", "return") & has_null_amount,
        "late": ledger.is_late(),
    }


def ledger_quality_checks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the ledger lines that fail data quality checks, per seller and month.

    Failing lines are written to the ``flagged_lines`` table with the names of the failed checks.
    """
    lines = read_table(spark, data_dir, "ledger_lines")
    checks = _line_checks()
    failed_checks = concat_ws(
        ",", *(when(condition, name) for name, condition in checks.items())
    )
    flagged = lines.filter(failed_checks != "").withColumn(
        "failed_checks", split(failed_checks, ",")
    )
    flagged = (
        OutputStore(spark, output_dir).table("flagged_lines").overwrite(flagged).read()
    )

    month_key = ["tenant", month_start("load_date")]
    failure_counts = flagged.groupBy(*month_key).agg(
        *(
            expr(f"count_if(array_contains(failed_checks, '{name}')) n_{name}")
            for name in checks
        ),
        count("*").alias("n_flagged"),
    )
    rows_per_id = lines.groupBy(*month_key, "rrd_id").agg(count("*").alias("n_rows"))
    count_aggs = sum_columns(
        "n_rows", *(f"n_{name}" for name in checks), "n_flagged", "n_repeats"
    )
    combined = union_by_name(
        rows_per_id.withColumn("n_repeats", col("n_rows") - 1), failure_counts
    )
    return combined.groupBy("tenant", "month_start").agg(*count_aggs)


def unbooked_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the amounts that the report excludes because of a line's operation name.

    ``likely_class`` identifies names that match a booked operation after trimming and lowercasing.
    """
    operation_name = col("supplier_oper_name")
    operation_totals = (
        read_table(spark, data_dir, "ledger_lines")
        .groupBy("tenant", operation_name)
        .agg(
            count("*").alias("n_lines"),
            *sum_columns("ppvz_for_pay", "retail_amount", "delivery_rub"),
        )
    )
    lowercase_names = {
        op_class: op_name.lower() for op_class, op_name in ledger.OPERATIONS.items()
    }
    class_cols = {
        "op_class": ledger.classify_operation(operation_name),
        "likely_class": ledger.classify_operation(
            lower(trim(operation_name)), lowercase_names
        ),
    }
    return cast_decimals_to_double(
        operation_totals.withColumns(class_cols).selectExpr(
            "tenant",
            "supplier_oper_name",
            *class_cols,
            "n_lines",
            "if(op_class IN ('logistics', 'other'), ppvz_for_pay, 0) AS unbooked_payable",
            "if(op_class IN ('sale', 'return'), 0, retail_amount) AS unbooked_retail",
            "if(op_class = 'logistics', 0, delivery_rub) AS unbooked_logistics",
        )
    )


def _count_report_rows_per_fee(
    line_measures: DataFrame, cards: DataFrame, storage: DataFrame
) -> DataFrame:
    """Return each daily ``fee`` with the number ``n`` of report rows for its product.

    ``n`` is the product's catalog cards plus its distinct ledger keys that match no card, which
    avoids generating the report's zero-activity rows.
    """
    cards = cards.select(*PRODUCT_KEY, "subject").distinct()
    card_counts = cards.groupBy(*PRODUCT_KEY).agg(count("*").alias("n_cards"))
    ledger_keys = line_measures.select(*REPORT_GRAIN).distinct()
    ledger_keys = join_lookup(
        ledger_keys,
        cards.withColumn("listed", lit(True)),
        [*PRODUCT_KEY, "subject"],
        "left",
    )
    matches_card = (
        f"listed AND report_date = load_date AND currency = '{profit.HOME_CURRENCY}'"
    )
    product_days = (
        union_by_name(ledger_keys.filter(f"({matches_card}) IS NOT TRUE"), storage)
        .groupBy(*DAY_KEY, "sku")
        .agg(count("report_date").alias("n_other"), F.sum("storage").alias("fee"))
        .filter("fee IS NOT NULL")
    )
    with_card_counts = join_lookup(product_days, card_counts, PRODUCT_KEY, "left")
    return with_card_counts.selectExpr(
        *DAY_KEY, "fee", "n_other + coalesce(n_cards, 0) AS n"
    )


def storage_charge_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the profit misstatement caused by double-counted or omitted storage fees.

    Returns one row per seller and month. ``profit_overstated`` is ``not_deducted`` minus
    ``charged_again``, which equals the difference between ``daily_pnl`` and
    ``daily_pnl_conserved``.
    """
    table_names = [
        "ledger_lines",
        "catalog_pages",
        "storage_fees",
        "fetch_log",
        "tenants",
    ]
    lines, pages, storage_fees, fetch_log, tenants, *ad_feeds = read_tables(
        spark, data_dir, *table_names, "ad_charges", "ad_stats"
    )
    line_measures = ledger.add_line_measures(lines)
    loaded_days = fetches.get_loaded_days(fetch_log, tenants)
    allocation = profit.compute_ad_allocation(
        loaded_days, line_measures, ads.campaign_spend(*ad_feeds)
    )
    storage = storage_fees.selectExpr(
        *DAY_KEY, "nm_id sku", "coalesce(warehouse_price, 0) storage"
    )
    product_days = _count_report_rows_per_fee(
        line_measures, catalog.get_current_cards(pages), storage
    )
    monthly_totals = (
        join_lookup(product_days, allocation, DAY_KEY)
        .groupBy("tenant", month_start("load_date"))
        .agg(
            sum_or_zero("fee").alias("billed"),
            sum_if(expr("n > 1"), expr("fee * (n - 1)")).alias("charged_again"),
            sum_if(expr("n = 0 AND allocation != 'residual'"), "fee").alias(
                "not_deducted"
            ),
        )
    )
    return cast_decimals_to_double(
        monthly_totals.selectExpr(
            "*", "not_deducted - charged_again AS profit_overstated"
        )
    )


def acceptance_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the acceptance fees booked in the ledger with the separate acceptance report.

    The ledger often books a fee some days later, so the two are compared per product and month.
    """
    lines, acceptance_fees = read_tables(
        spark, data_dir, "ledger_lines", "acceptance_fees"
    )
    booked_fees = ledger.add_line_measures(lines.filter("acceptance != 0"))
    combined = union_by_name(
        booked_fees.selectExpr(*DAY_KEY, "sku", "acceptance AS booked"),
        acceptance_fees.filter("total != 0").selectExpr(
            *DAY_KEY, "nm_id AS sku", "total AS reported"
        ),
    )
    monthly_totals = combined.groupBy("tenant", month_start("load_date"), "sku").agg(
        F.sum("booked").alias("booked"), F.sum("reported").alias("reported")
    )
    return cast_decimals_to_double(
        monthly_totals.selectExpr(
            "tenant",
            "month_start",
            "sku",
            "coalesce(booked, 0) AS ledger_fee",
            "coalesce(reported, 0) AS report_fee",
            "ledger_fee - report_fee AS difference",
            """CASE WHEN reported IS NULL THEN 'ledger_only' WHEN booked IS NULL THEN 'report_only'
                    WHEN difference = 0 THEN 'matched' ELSE 'differs' END AS status""",
        )
    )


def ad_charge_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each campaign's daily charges with the spend in its statistics.

    ``status`` is ``matched`` or ``differs``, or ``charge_only`` or ``stats_only`` if one side is
    missing.
    """
    campaigns = ads.combine_charges_and_stats(
        *read_tables(spark, data_dir, "ad_charges", "ad_stats")
    )
    return cast_decimals_to_double(
        campaigns.filter("advert_id IS NOT NULL").selectExpr(
            *ads.CAMPAIGN_DAY_KEY,
            "charged",
            "paid",
            "spend",
            "charged - spend AS difference",
            f"""CASE WHEN n_stats = 0 THEN 'charge_only' WHEN n_charges = 0 THEN 'stats_only'
                     WHEN abs(difference) <= {AD_CHARGE_TOLERANCE} THEN 'matched'
                     ELSE 'differs' END AS status""",
        )
    )


def sku_master_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List products that have sales or storage fees but are missing a catalog card or a unit cost.

    The report treats a missing cost as zero, so it overstates the profit of such products.
    """
    lines, storage_fees, pages, unit_costs = read_tables(
        spark, data_dir, "ledger_lines", "storage_fees", "catalog_pages", "unit_costs"
    )
    sales_and_returns = ledger.get_product_lines(lines, "sale", "return")
    facts = union_by_name(
        sales_and_returns.select(*DAY_KEY, "sku", "sold_qty", "sales"),
        storage_fees.selectExpr(*DAY_KEY, "nm_id AS sku", "warehouse_price AS storage"),
        catalog.get_current_cards(pages).selectExpr(*PRODUCT_KEY, "true AS is_card"),
        costs.compute_mean_costs(unit_costs).select(*PRODUCT_KEY, "unit_cost"),
    )
    products = facts.groupBy(*PRODUCT_KEY).agg(
        expr("count(is_card) > 0 AS in_catalog"),
        expr("count_if(unit_cost > 0) > 0 AS has_cost"),
        *sum_columns("sold_qty", "sales", "storage"),
        F.max("load_date").alias("last_seen"),
    )
    active_products = products.filter("sku IS NOT NULL AND last_seen IS NOT NULL")
    return cast_decimals_to_double(
        active_products.filter("NOT (in_catalog AND has_cost)")
    )


def penalty_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate penalties by free-text reason, normalizing case, whitespace and numbers.

    Returns one row per seller and reason with the charged, reversed and net amounts, so that a
    seller can see which mistakes cost the most.
    """
    normalized_reason = regexp_replace(lower("bonus_type_name"), "[0-9]+", "#")
    normalized_reason = trim(regexp_replace(normalized_reason, r"[ \t\n\r]+", " "))
    penalties = read_table(spark, data_dir, "ledger_lines").filter("penalty != 0")
    return cast_decimals_to_double(
        penalties.groupBy(
            "tenant", nullif(normalized_reason, lit("")).alias("reason")
        ).agg(
            count("*").alias("n_lines"),
            sum_if(col("penalty") > 0, "penalty").alias("charged"),
            sum_if(col("penalty") < 0, "penalty").alias("reversed"),
            sum_or_zero("penalty").alias("net_penalty"),
            F.min("load_date").alias("first_date"),
            F.max("load_date").alias("last_date"),
        )
    )
