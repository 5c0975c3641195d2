"""Clustering products by volume, price and return rate."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, greatest, least, lit

from marginbook.functions.numbers import safe_ratio, sum_or_zero, sum_if
from marginbook.models.fitting import save_parameters
from marginbook.operators.ledger import get_product_lines
from marginbook.schemas import PRODUCT_KEY
from marginbook.sources.feeds import read_table
from marginbook.sources.files import materialize
from marginbook.sources.store import OutputStore

N_SEGMENTS = 6

# Clustering features. Volume and price span orders of magnitude, so they are log-transformed.
FEATURES = {
    "log_units": "ln(units)",
    "log_price": "ln(mean_price)",
    "return_rate": "return_rate",
}

# A standard deviation below this is floating-point noise on a constant feature.
_MIN_STDDEV = 1e-12


def build_product_profiles(lines: DataFrame) -> DataFrame:
    """Compute units sold, mean price and return rate for each product with sales."""
    is_sale = col("op_class") == "sale"
    units = sum_if(is_sale, "sold_qty")
    return_rate = least(
        greatest(safe_ratio(sum_or_zero("returned_qty"), units), lit(0.0)), lit(1.0)
    )
    return (
        get_product_lines(lines, "sale", "return")
        .groupBy(*PRODUCT_KEY)
        .agg(
            units.alias("units"),
            safe_ratio(sum_if(is_sale, "sales"), units).alias("mean_price"),
            return_rate.alias("return_rate"),
        )
        .filter("mean_price > 0")
    )


def _compute_scaling_stats(profiles: DataFrame) -> list[dict]:
    """Return each feature's mean and standard deviation, or an empty list for empty input."""
    moments = [
        expr(f"struct(avg({sql}), stddev_pop({sql}))") for sql in FEATURES.values()
    ]
    return [
        {"trait": feature, "mean": mean, "deviation": stddev}
        for feature, (mean, stddev) in zip(FEATURES, profiles.agg(*moments).first())
        if mean is not None
    ]


def segment_products(profiles: DataFrame, output: OutputStore) -> DataFrame:
    """Add a k-means ``segment`` column, and write ``segment_scaling`` and ``segment_centres``."""
    scaling_stats = _compute_scaling_stats(profiles)
    if not scaling_stats:
        return profiles.withColumn("segment", lit(0))
    standardized = [
        (
            (expr(FEATURES[stats["trait"]]) - stats["mean"]) / stats["deviation"]
            if stats["deviation"] > _MIN_STDDEV
            else lit(0.0)
        )
        for stats in scaling_stats
    ]
    features_df = profiles.withColumn("features", array_to_vector(array(*standardized)))
    model = KMeans(
        k=N_SEGMENTS, predictionCol="segment", seed=1, maxIter=100, tol=0.01
    ).fit(features_df)

    centroids = [
        {"segment": segment, **dict(zip(FEATURES, centroid.tolist()))}
        for segment, centroid in enumerate(model.clusterCenters())
    ]
    save_parameters(output, "segment_scaling", scaling_stats)
    save_parameters(output, "segment_centres", centroids)
    return model.transform(features_df).drop("features")


def sku_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster all products with sales into six segments by volume, price and return rate.

    Returns one row per product. The saved scaling statistics and centroids (in standardized units)
    allow new products to be assigned to a segment without refitting.
    """
    profiles = materialize(
        build_product_profiles(read_table(spark, data_dir, "ledger_lines"))
    )
    return segment_products(profiles, OutputStore(spark, output_dir))
