"""Purchase costs per unit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, try_divide, try_sum

from marginbook.operators.relational import join_lookup, upsert_rows, union_by_name
from marginbook.schemas import COST_TYPE, PRODUCT_KEY


def compute_mean_costs(cost_rows: DataFrame) -> DataFrame:
    """Compute the unweighted mean unit cost per product; null if all of its costs are null."""
    # Spark's avg keeps only ten decimal places, so rounding it to six risks double-rounding errors.
    mean_cost = try_divide(
        try_sum("unit_cost").try_cast("decimal(38,18)"), count("unit_cost")
    )
    return cost_rows.groupBy(*PRODUCT_KEY).agg(
        mean_cost.try_cast(COST_TYPE).alias("unit_cost"),
        count("*").alias("n_rows"),
        count("unit_cost").alias("n_costs"),
    )


def apply_cost_uploads(costs: DataFrame, uploads: DataFrame) -> DataFrame:
    """Replace each uploading tenant's entire cost list with its upload, keeping other tenants."""
    return upsert_rows(costs, uploads, uploads.select("tenant"))


def compare_costs(costs: DataFrame, uploads: DataFrame) -> DataFrame:
    """Return each product's cost before and after the uploads, with its ``merge_action``."""
    combined = union_by_name(
        costs.selectExpr(*PRODUCT_KEY, "unit_cost AS old_cost", "true AS stored"),
        uploads.selectExpr(*PRODUCT_KEY, "unit_cost AS new_cost", "true AS uploaded"),
    )
    products = combined.groupBy(*PRODUCT_KEY).agg(
        *(
            F.max(name).alias(name)
            for name in ("old_cost", "new_cost", "stored", "uploaded")
        )
    )
    tenants_with_uploads = uploads.selectExpr("tenant", "true AS has_upload").distinct()
    return join_lookup(products, tenants_with_uploads, ["tenant"], "left").selectExpr(
        *PRODUCT_KEY,
        "old_cost",
        "if(has_upload, new_cost, old_cost) AS new_cost",
        """CASE WHEN has_upload IS NULL THEN 'kept'
                WHEN stored IS NULL THEN 'inserted'
                WHEN uploaded IS NULL THEN 'deleted'
                WHEN old_cost <=> new_cost THEN 'unchanged'
                ELSE 'updated' END AS merge_action""",
    )
