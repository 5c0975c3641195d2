"""Estimating a product's purchase cost from its price, its category and its seller.

    log(cost / price) = intercept + category effect + seller effect

Each term is the median residual of the preceding terms, which makes it robust to mistyped costs.
Effects are shrunk toward 0 for groups with few known costs. Predictions are out-of-fold: each
fold's terms are fitted on the other folds, so a product's own cost never leaks into its estimate.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    explode,
    expr,
    get,
    lit,
    lower,
    max_by,
    median,
    percentile_approx,
    pmod,
    struct,
    trim,
)

from marginbook.functions.numbers import safe_ratio, sum_columns
from marginbook.models.fitting import report_metrics
from marginbook.operators.costs import compute_mean_costs
from marginbook.operators.ledger import get_priced_sales
from marginbook.operators.relational import join_lookup
from marginbook.schemas import PRODUCT_KEY
from marginbook.sources.feeds import read_tables
from marginbook.sources.files import materialize
from marginbook.sources.store import OutputStore

MIN_KNOWN_COSTS = 20
N_FOLDS = 10

# The number of known costs at which a group's median is shrunk by half.
_SHRINKAGE = {"subject": 0.5, "tenant": 4.0}


def product_prices(lines: DataFrame, unit_costs: DataFrame) -> DataFrame:
    """Return the mean price, main category and known cost, if any, of each product with sales."""
    products = (
        get_priced_sales(lines)
        .groupBy(*PRODUCT_KEY, "subject")
        .agg(*sum_columns("sales", "sold_qty"))
        .groupBy(*PRODUCT_KEY)
        .agg(
            safe_ratio(F.sum("sales"), F.sum("sold_qty")).alias("mean_price"),
            lower(trim(max_by("subject", struct("sold_qty", "subject")))).alias(
                "subject"
            ),
        )
    )
    known_costs = compute_mean_costs(unit_costs).filter("unit_cost > 0")
    known_costs = known_costs.selectExpr(
        *PRODUCT_KEY, "double(unit_cost) AS known_cost"
    )
    return products.join(known_costs, PRODUCT_KEY, "left")


def _quantized_median(value: Column | str) -> Column:
    """Return the exact median after rounding to 0.001, so Spark keeps one count per rounded value."""
    return median(F.round(value, 3))


def estimate_costs(products: DataFrame) -> DataFrame:
    """Add ``predicted_cost``, which is null for all rows if too few costs are known to train on."""
    products = products.withColumn("fold", pmod(F.hash(*PRODUCT_KEY), lit(N_FOLDS)))
    other_folds = explode(array_remove(lit(list(range(N_FOLDS))), col("fold")))
    training = products.filter("known_cost IS NOT NULL").select(
        *_SHRINKAGE,
        other_folds.alias("fold"),
        expr("ln(known_cost / mean_price) AS unexplained")
    )
    fold_stats = (
        training.groupBy("fold")
        .agg(_quantized_median("unexplained"), F.count("*"))
        .collect()
    )
    if sum(count for _, _, count in fold_stats) < MIN_KNOWN_COSTS * (N_FOLDS - 1):
        return products.withColumn("predicted_cost", lit(None).cast("double"))

    intercept_by_fold = {fold: intercept for fold, intercept, _ in fold_stats}
    intercept = get(
        lit([intercept_by_fold.get(fold, 0.0) for fold in range(N_FOLDS)]), "fold"
    )
    training = training.withColumn("unexplained", col("unexplained") - intercept)
    products = products.withColumn("log_ratio", intercept)
    for group_col, shrinkage in _SHRINKAGE.items():
        keys = ["fold", group_col]
        weight = F.count("*") / (F.count("*") + shrinkage)
        effects = training.groupBy(*keys).agg(
            (_quantized_median("unexplained") * weight).alias("effect")
        )
        training = join_lookup(training, effects, keys, "left")
        training = training.withColumn(
            "unexplained", expr("unexplained - effect")
        ).drop("effect")
        products = join_lookup(products, effects, keys, "left").fillna(0, "effect")
        products = products.withColumn("log_ratio", expr("log_ratio + effect")).drop(
            "effect"
        )
    return products.withColumn("predicted_cost", expr("mean_price * exp(log_ratio)"))


def evaluate_cost_estimates(estimates: DataFrame) -> DataFrame:
    """Compute the median relative error of the model and a constant cost-to-price baseline."""
    labeled = estimates.filter("known_cost IS NOT NULL")
    (median_ratio,) = labeled.agg(
        expr("percentile_approx(known_cost / mean_price, 0.5)")
    ).first()

    def median_relative_error(estimate: Column) -> Column:
        return percentile_approx(F.abs(estimate / col("known_cost") - 1), 0.5)

    return labeled.agg(
        F.count("*").alias("n_known"),
        median_relative_error(col("predicted_cost")).alias("model_error"),
        median_relative_error(col("mean_price") * lit(median_ratio)).alias(
            "baseline_error"
        ),
    )


def impute_unit_costs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate unit costs from comparable products to impute missing values and detect typos.

    Writes the tables ``cost_estimates`` and ``cost_estimate_errors``.
    """
    output = OutputStore(spark, output_dir)
    products = product_prices(
        *read_tables(spark, data_dir, "ledger_lines", "unit_costs")
    )
    estimates = estimate_costs(materialize(products))
    estimates = estimates.select(
        *PRODUCT_KEY, "mean_price", "known_cost", "predicted_cost"
    )
    estimates = output.table("cost_estimates").overwrite(estimates).read()
    report_metrics(output, "cost_estimate_errors", evaluate_cost_estimates(estimates))
    return estimates
