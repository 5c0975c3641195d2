"""Storage and acceptance fees per product and day."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from marginbook.functions.numbers import sum_or_zero
from marginbook.schemas import DAY_KEY


def _aggregate_daily_fees(
    fees: DataFrame, amount_col: str, output_col: str
) -> DataFrame:
    return fees.groupBy(*DAY_KEY, col("nm_id").alias("sku")).agg(
        sum_or_zero(amount_col).alias(output_col), count("*").alias("n_lines")
    )


def aggregate_daily_storage(storage_fees: DataFrame) -> DataFrame:
    """Sum storage fees per product and day across all warehouses."""
    return _aggregate_daily_fees(storage_fees, "warehouse_price", "storage")


def aggregate_daily_acceptance(acceptance_fees: DataFrame) -> DataFrame:
    """Sum inbound delivery acceptance fees per product and day across all boxes."""
    return _aggregate_daily_fees(acceptance_fees, "total", "acceptance_fee")
