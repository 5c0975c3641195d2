"""Assortment analytics: ABC/XYZ classes, dead stock, launch cohorts and duplicate listings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    expr,
    lag,
    lit,
)

from marginbook.functions.dates import month_start, week_start
from marginbook.functions.numbers import (
    cast_decimals_to_double,
    safe_ratio,
    sum_or_zero,
    sum_if,
    sum_columns,
)
from marginbook.operators import ledger
from marginbook.operators.components import (
    MAX_LINKS_PER_TASK,
    label_connected_components,
    relabel,
)
from marginbook.operators.relational import join_lookup, union_by_name
from marginbook.operators.running import aggregate_preceding_rows
from marginbook.schemas import DAY_KEY, PRODUCT_KEY
from marginbook.sources.feeds import read_table, read_tables
from marginbook.sources.files import materialize

MIN_IDLE_DAYS = 14
# Maximum gap between idle days in one idle period, so that a short feed outage doesn't split it.
MAX_IDLE_GAP_DAYS = 3

# A product first sold less than this many days into its tenant's ledger probably predates it.
NEW_PRODUCT_AFTER_DAYS = 14


def _ledger_date_ranges(lines: DataFrame) -> DataFrame:
    return lines.groupBy("tenant").agg(
        F.min("load_date").alias("first_day"), F.max("load_date").alias("last_day")
    )


def abc_xyz_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products by share of sales (A, B, C) and weekly demand variability (X, Y, Z).

    A product is class A if higher-ranked products make up less than 80% of the seller's sales, and
    B if less than 95%. The coefficient of variation of weekly units is at most 0.5 for class X and
    at most 1 for Y.
    """
    lines = read_table(spark, data_dir, "ledger_lines")
    weekly_units = sum_if(col("op_class") == "sale", "sold_qty").cast("decimal(19,0)")
    products = (
        ledger.get_product_lines(lines, "sale", "return")
        .groupBy(*PRODUCT_KEY, week_start("load_date"))
        .agg(*sum_columns("sales"), weekly_units.alias("units"))
        .groupBy(*PRODUCT_KEY)
        .agg(
            *sum_columns("sales", "units"), expr("sum(units * units) AS squared_units")
        )
        .filter("sales > 0")
    )
    sort_order = [desc("sales"), "sku"]
    ranked = aggregate_preceding_rows(
        products, ["tenant"], sort_order, F.sum, "sales", into="ahead"
    )
    n_weeks = datediff(week_start("last_day"), week_start("first_day")) / 7 + 1
    tenant_totals = join_lookup(
        ranked.groupBy("tenant").agg(sum_or_zero("sales").alias("all_sales")),
        _ledger_date_ranges(lines).select(
            "tenant", n_weeks.cast("int").alias("n_weeks")
        ),
        ["tenant"],
    )
    # Weeks without sales contribute nothing to either sum, so there is no need to zero-fill them.
    variation = safe_ratio(
        expr("sqrt(n_weeks * squared_units - units * units)"), "units"
    )
    preceding_sales = coalesce("ahead", lit(0))
    product_metrics = join_lookup(
        ranked, tenant_totals, ["tenant"], "left"
    ).withColumns(
        {
            "ahead": preceding_sales,
            "share_before": safe_ratio(preceding_sales, "all_sales"),
            "variation": F.round(variation, 6),
        }
    )
    return cast_decimals_to_double(
        product_metrics.selectExpr(
            *PRODUCT_KEY,
            "sales",
            "share_before",
            """CASE WHEN 100 * ahead < 80 * all_sales THEN 'A'
                    WHEN 100 * ahead < 95 * all_sales THEN 'B' ELSE 'C' END AS abc""",
            "variation",
            "CASE WHEN variation <= 0.5 THEN 'X' WHEN variation <= 1 THEN 'Y' ELSE 'Z' END AS xyz",
        )
    )


def idle_stock_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dead stock: periods of two weeks or more with storage fees but no sales for a product.

    Returns one row per idle period, with its storage fees and the date of the preceding sale. A
    sale ends an idle period; a return doesn't.
    """
    storage_fees, lines = read_tables(spark, data_dir, "storage_fees", "ledger_lines")
    events = union_by_name(
        storage_fees.selectExpr(*DAY_KEY, "nm_id AS sku", "warehouse_price AS storage"),
        ledger.get_product_lines(lines, "sale").selectExpr(
            *DAY_KEY, "sku", "load_date AS sold_on"
        ),
    )
    product_window = Window.partitionBy(*PRODUCT_KEY).orderBy("load_date")
    gap_days = datediff("load_date", lag("load_date").over(product_window))
    idle_days = (
        events.filter("sku IS NOT NULL")
        .groupBy(*PRODUCT_KEY, "load_date")
        .agg(*sum_columns("storage"), F.max("sold_on").alias("sold_on"))
        .withColumn("last_sale_date", F.max("sold_on").over(product_window))
        .filter("storage > 0 AND sold_on IS NULL")
        .withColumn("after_gap", gap_days > MAX_IDLE_GAP_DAYS)
        .withColumn("gaps", count_if("after_gap").over(product_window))
    )
    idle_periods = idle_days.groupBy(*PRODUCT_KEY, "last_sale_date", "gaps").agg(
        F.min("load_date").alias("first_date"),
        F.max("load_date").alias("last_date"),
        count("*").alias("idle_days"),
        *sum_columns("storage"),
    )
    output_cols = ["first_date", "last_date", "idle_days", "storage", "last_sale_date"]
    return cast_decimals_to_double(
        idle_periods.filter(col("idle_days") >= MIN_IDLE_DAYS).select(
            *PRODUCT_KEY, *output_cols
        )
    )


def storage_by_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate storage fees by seller, month and warehouse, with the mean fee per product-day."""
    group_cols = ["tenant", "month_start", "warehouse"]
    warehouses = (
        read_table(spark, data_dir, "storage_fees")
        .withColumn("month_start", month_start("load_date"))
        .groupBy(*group_cols, "nm_id")
        # Count distinct days with a bitmask (a month fits in one long) to avoid an extra shuffle.
        .agg(
            expr("bit_count(bit_or(shiftleft(1L, day(load_date)))) AS product_days"),
            sum_or_zero("warehouse_price").alias("storage"),
        )
        .groupBy(*group_cols)
        .agg(count("nm_id").alias("n_skus"), *sum_columns("product_days", "storage"))
    )
    return cast_decimals_to_double(
        warehouses.withColumn("daily_fee", safe_ratio("storage", "product_days"))
    )


def sku_launch_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and sales by age for weekly product launch cohorts.

    A launch is a product's first sale, provided it is at least two weeks into its seller's ledger.
    Returns one row per launch week and age in weeks, across all sellers.
    """
    lines = read_table(spark, data_dir, "ledger_lines")
    product_weeks = (
        ledger.get_product_lines(lines, "sale")
        .groupBy(*PRODUCT_KEY, "load_date")
        .agg(sum_or_zero("sold_qty").alias("units"), *sum_columns("sales"))
        .withColumn("launch", F.min("load_date").over(Window.partitionBy(*PRODUCT_KEY)))
        .groupBy(
            *PRODUCT_KEY,
            "launch",
            expr("int(datediff(load_date, launch) DIV 7) AS age_weeks"),
        )
        .agg(*sum_columns("units", "sales"))
    )
    cohorts = (
        join_lookup(product_weeks, _ledger_date_ranges(lines), ["tenant"])
        .filter(datediff("launch", "first_day") >= NEW_PRODUCT_AFTER_DAYS)
        .groupBy(week_start("launch").alias("cohort_week"), "age_weeks")
        .agg(count("*").alias("n_selling"), *sum_columns("units", "sales"))
        # Every product has a sale at age 0, so the maximum count is the cohort size.
        .withColumn(
            "cohort_size", F.max("n_selling").over(Window.partitionBy("cohort_week"))
        )
    )
    retention_cols = [
        "cohort_size",
        "n_selling",
        safe_ratio("n_selling", "cohort_size").alias("selling_share"),
    ]
    return cast_decimals_to_double(
        cohorts.select("cohort_week", "age_weeks", *retention_cols, "units", "sales")
    )


def group_products_by_barcode(
    lines: DataFrame, max_links: int = MAX_LINKS_PER_TASK
) -> DataFrame:
    """Group each tenant's products into connected components linked by shared barcodes."""
    listings = materialize(
        ledger.add_line_measures(lines)
        .groupBy(*PRODUCT_KEY, "barcode")
        .agg(*sum_columns("sales"))
    ).filter("sku != 0")
    # Link each product to its barcode's smallest SKU to connect them without generating all pairs.
    barcoded_listings = listings.filter("barcode != 0")
    hubs = barcoded_listings.groupBy("tenant", "barcode").agg(
        F.min("sku").alias("hub"), count("*").alias("n")
    )
    edges = join_lookup(
        barcoded_listings, hubs.filter("n > 1"), ["tenant", "barcode"]
    ).filter("sku != hub")
    edges = edges.selectExpr("tenant", "hub AS left", "sku AS right").distinct()

    products = (
        listings.groupBy(*PRODUCT_KEY)
        .agg(*sum_columns("sales"))
        .withColumn("group", col("sku"))
    )
    members = relabel(products, "group", label_connected_components(edges, max_links))
    groups = members.groupBy("tenant", "group").agg(
        F.min("sku").alias("group_sku"),
        count("*").alias("group_size"),
        sum_or_zero("sales").alias("group_sales"),
    )
    return join_lookup(members.drop("sales"), groups, ["tenant", "group"]).drop("group")


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the SKUs of a relisted product to one group, so sales can be tracked across listings.

    Two SKUs of a seller are the same product if shared barcodes connect them, directly or
    transitively. Each SKU is returned with its group's smallest SKU, size and total sales.
    """
    return cast_decimals_to_double(
        group_products_by_barcode(read_table(spark, data_dir, "ledger_lines"))
    )
