"""Order return probability, modelled by logistic regression on features of the sale."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    floor,
    isnotnull,
    least,
    lit,
    struct,
    when,
)

from marginbook.defaults import RETURN_RISK_CUTOFF
from marginbook.models.fitting import report_metrics
from marginbook.operators.ledger import is_operation
from marginbook.operators.relational import union_by_name
from marginbook.sources.feeds import read_table
from marginbook.sources.files import materialize
from marginbook.sources.store import OutputStore

# Nearly all returns arrive within this many days of the sale.
RETURN_WINDOW_DAYS = 21

# Feature hashing needs no vocabulary, and null or unseen values contribute nothing.
_FEATURE_COLUMNS = ["subject", "size_name", "price_band", "days_watched"]
_HASH_BUCKETS = 2**15


def build_order_features(lines: DataFrame) -> DataFrame:
    """Build one row per order with the features of its first sale and its first return date."""
    sale = struct(
        col("load_date").alias("sale_date"),
        "rrd_id",
        "landed_at",
        "subject_name",
        "ts_name",
        col("retail_price_withdisc_rub").alias("price"),
    )
    orders = (
        lines.filter(is_operation("sale", "return") & isnotnull("rid"))
        .groupBy("rid", "tenant")
        .agg(
            F.min(when(is_operation("sale"), sale)).alias("sale"),
            F.min(when(is_operation("return"), col("load_date"))).alias("return_date"),
        )
    )
    return orders.filter("sale IS NOT NULL").selectExpr(
        "tenant",
        "rid",
        "sale.sale_date",
        "return_date",
        "lower(trim(sale.subject_name)) AS subject",
        "lower(trim(sale.ts_name)) AS size_name",
        "string(floor(2 * ln(sale.price))) AS price_band",
    )


def _with_features(df: DataFrame) -> DataFrame:
    hasher = FeatureHasher(
        inputCols=_FEATURE_COLUMNS, outputCol="features", numFeatures=_HASH_BUCKETS
    )
    return hasher.transform(df)


def fit_return_risk(orders: DataFrame, cutoff: date) -> LogisticRegressionModel:
    """Fit the return classifier on the data available as of the cutoff.

    Recent orders are right-censored: they may still be returned. Their age is a feature, so they
    contribute without biasing the risk of recent products downward. Identical examples are
    aggregated into counts first, so the iterative fit runs on a small table at any order volume.
    """
    age_days = datediff(lit(cutoff), "sale_date")
    age_bucket = when(age_days < RETURN_WINDOW_DAYS, floor(age_days / 3).cast("string"))
    is_returned = (col("return_date") <= lit(cutoff)).eqNullSafe(True)
    training = (
        orders.filter(age_days >= 0)
        .withColumns({"days_watched": age_bucket, "label": is_returned.cast("bigint")})
        .groupBy(*_FEATURE_COLUMNS, "label")
        .count()
    )
    # One null-feature example per class keeps the fit defined on single-class or empty data.
    prior = orders.sparkSession.range(2, numPartitions=1).selectExpr(
        "id AS label", "1L AS count"
    )
    # A deterministic row order makes the fit reproducible.
    training = (
        union_by_name(training, prior)
        .hint("rebalance", *_FEATURE_COLUMNS)
        .sortWithinPartitions(*training.columns)
    )
    regression = LogisticRegression(
        weightCol="count", regParam=1e-4, standardization=False, maxIter=30, tol=1e-4
    )
    return regression.fit(_with_features(materialize(training)))


def score_orders(model: LogisticRegressionModel, orders: DataFrame) -> DataFrame:
    """Predict each order's probability of eventual return, alongside the outcome observed so far."""
    uncensored_orders = orders.withColumn("days_watched", lit(None).cast("string"))
    return model.transform(_with_features(uncensored_orders)).select(
        "tenant",
        "rid",
        "sale_date",
        isnotnull("return_date").alias("returned"),
        F.round(vector_to_array("probability")[1], 6).alias("risk"),
    )


def area_under_roc(scores: DataFrame) -> DataFrame:
    """Compute ROC AUC and class counts. AUC is null unless both classes are present."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk", numBins=0)
    auc = evaluator.evaluate(scores.selectExpr("risk", "double(returned) AS label"))
    n_returned = count_if("returned")
    n_kept = count_if(~col("returned"))
    return scores.agg(
        when(least(n_returned, n_kept) > 0, auc).alias("area_under_roc"),
        n_returned.alias("n_returned"),
        n_kept.alias("n_kept"),
    )


def return_risk_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = RETURN_RISK_CUTOFF,
) -> DataFrame:
    """Train the return model and score post-cutoff orders, so sellers can reserve for refunds.

    Saves the model under ``return_risk_models`` and writes the scores and ``return_risk_quality``.
    """
    output = OutputStore(spark, output_dir)
    orders = materialize(
        build_order_features(read_table(spark, data_dir, "ledger_lines"))
    )
    model_dir = output.next_folder("return_risk_models")
    fit_return_risk(orders, cutoff).save(model_dir)

    holdout_orders = orders.filter(col("sale_date") > lit(cutoff))
    scores = score_orders(LogisticRegressionModel.load(model_dir), holdout_orders)
    scores = output.table("return_risk").overwrite(scores).read()
    report_metrics(output, "return_risk_quality", area_under_roc(scores))
    return scores
