"""Own-price elasticity of demand."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, ln, regr_sxx, regr_sxy, try_divide, when

from marginbook.functions.dates import week_start
from marginbook.functions.numbers import safe_ratio, sum_columns
from marginbook.operators.ledger import get_priced_sales
from marginbook.schemas import PRODUCT_KEY
from marginbook.sources.feeds import read_table

# Below this sum of squared deviations in log price, the slope would only fit noise.
MIN_PRICE_VARIATION = 1e-6


def fit_elasticities(lines: DataFrame) -> DataFrame:
    """Regress log weekly units on log price, with a slope per category and product fixed effects.

    The slope is the sum of the per-product Sxy divided by the sum of the per-product Sxx, so all
    categories are fitted in three aggregations.
    """
    weekly_sales = (
        get_priced_sales(lines.filter("subject_name IS NOT NULL"))
        .groupBy("subject", *PRODUCT_KEY, week_start("load_date"))
        .agg(
            ln(safe_ratio(F.sum("sales"), F.sum("sold_qty"))).alias("x"),
            ln(F.sum("sold_qty")).alias("y"),
        )
    )
    product_stats = weekly_sales.groupBy("subject", *PRODUCT_KEY).agg(
        count("*").alias("n_observations"),
        regr_sxx("y", "x").alias("variation"),
        regr_sxy("y", "x").alias("covariation"),
    )
    variation = F.sum("variation")
    slope = when(
        variation >= MIN_PRICE_VARIATION, try_divide(F.sum("covariation"), variation)
    )
    return (
        product_stats.filter("n_observations >= 2")
        .groupBy("subject")
        .agg(
            count("*").alias("n_products"),
            *sum_columns("n_observations"),
            F.round(slope, 6).alias("elasticity"),
        )
    )


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the own-price elasticity of weekly unit sales for each category.

    An ``elasticity`` of −2 means that a 1% higher price sells about 2% fewer units. It is null
    for categories with no price variation.
    """
    return fit_elasticities(read_table(spark, data_dir, "ledger_lines"))
