"""Product catalog transformations: current cards and their SCD Type 2 history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lag, lead, max_by

from marginbook.functions.numbers import sum_columns
from marginbook.operators.relational import join_lookup, union_by_name
from marginbook.schemas import PRODUCT_KEY


def get_latest_snapshot(df: DataFrame, date_col: str = "snapshot_date") -> DataFrame:
    """Return the rows of each tenant's latest snapshot."""
    latest_dates = df.groupBy("tenant").agg(F.max(date_col).alias(date_col))
    return join_lookup(df, latest_dates, ["tenant", date_col], "left_semi")


def explode_cards(pages: DataFrame) -> DataFrame:
    """Explode catalog pages into one row per product card, keeping duplicates."""
    cards = pages.selectExpr("tenant", "snapshot_date", "explode(cards) AS card")
    return cards.filter("card IS NOT NULL").selectExpr(
        "tenant", "snapshot_date", "card.nm_id AS sku", "card.subject_name AS subject"
    )


def get_current_cards(pages: DataFrame) -> DataFrame:
    """Return the cards in each tenant's latest snapshot, even if that snapshot is empty."""
    return explode_cards(get_latest_snapshot(pages))


def _filter_new_pages(pages: DataFrame, history: DataFrame) -> DataFrame:
    high_water_marks = history.groupBy("tenant").agg(
        F.max(coalesce("valid_to", "last_seen")).alias("seen")
    )
    return join_lookup(pages, high_water_marks, ["tenant"], "left").filter(
        "seen IS NULL OR snapshot_date > seen"
    )


def _merge_adjacent_periods(periods: DataFrame) -> DataFrame:
    """Merge a product's contiguous validity periods that have the same subject."""
    window = Window.partitionBy(*PRODUCT_KEY, "subject").orderBy("valid_from")
    is_contiguous = lag("valid_to").over(window).eqNullSafe(col("valid_from"))
    return (
        periods.withColumn("starts", ~is_contiguous)
        .withColumn("run", count_if("starts").over(window))
        .groupBy(*PRODUCT_KEY, "subject", "run")
        .agg(
            F.min("valid_from").alias("valid_from"),
            max_by("valid_to", "valid_from").alias("valid_to"),
            *sum_columns("n_snapshots"),
            F.max("last_seen").alias("last_seen"),
        )
        .select(
            *PRODUCT_KEY,
            "valid_from",
            "valid_to",
            "subject",
            "n_snapshots",
            "last_seen",
        )
    )


def compute_history_changes(
    pages: DataFrame, history: DataFrame | None = None
) -> DataFrame:
    """Return the SCD Type 2 rows opened, extended or closed by snapshots newer than ``history``.

    A row covers consecutive snapshots in which a product's subject is unchanged. ``valid_to`` is
    the date of the tenant's next snapshot after them, or null while the row is open.
    """
    if history is not None:
        pages = _filter_new_pages(pages, history)
    next_snapshot_date = lead("valid_from").over(
        Window.partitionBy("tenant").orderBy("valid_from")
    )
    snapshots = pages.selectExpr("tenant", "snapshot_date AS valid_from").distinct()
    product_snapshots = (
        explode_cards(pages)
        .filter("sku IS NOT NULL")
        .groupBy(*PRODUCT_KEY, col("snapshot_date").alias("valid_from"))
        .agg(F.min("subject").alias("subject"))
        .selectExpr("*", "1L AS n_snapshots", "valid_from AS last_seen")
    )
    periods = join_lookup(
        product_snapshots,
        snapshots.withColumn("valid_to", next_snapshot_date),
        ["tenant", "valid_from"],
    )
    if history is not None:
        first_new_dates = snapshots.groupBy("tenant").agg(
            F.min("valid_from").alias("valid_to")
        )
        open_periods = history.filter("valid_to IS NULL").drop("valid_to")
        periods = union_by_name(
            periods, join_lookup(open_periods, first_new_dates, ["tenant"])
        )
    return _merge_adjacent_periods(periods)
