"""Maintain a manifest of the landing folder and report received, invalid and missing deliveries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    lit,
    sha2,
    sort_array,
    struct,
)

from marginbook.defaults import LANDED_FIRST_DAY, LANDED_LAST_DAY
from marginbook.functions.dates import explode_date_range
from marginbook.functions.numbers import sum_or_zero
from marginbook.operators.relational import join_lookup, union_by_name
from marginbook.schemas import DAY_KEY
from marginbook.sources import files, landing, payloads
from marginbook.sources.feeds import read_table
from marginbook.sources.json_pieces import read_bodies
from marginbook.sources.store import OutputStore, Table

# Feeds expected for every account-day. Ad statistics are expected only if a campaign was charged.
EXPECTED_FEEDS = ("ledger", "storage", "ad_charges")

_FILE_VERSION_COLUMNS = ["file", "size", "modified"]


def inspect_response_files(listing: DataFrame, folder: str) -> DataFrame:
    """Validate the listed response files and add ``verdict``, ``n_records`` and ``digest``.

    ``names_campaign`` flags valid ad charge responses in which any charge has a campaign ID.
    """
    chunks = payloads.validate_payloads(read_bodies(listing, folder)).select(
        *listing.columns,
        "verdict",
        "n_records",
        struct("first_record", sha2("body", 256).alias("digest")).alias("piece"),
        payloads.any_record_has("ad_charges", "advert_id").alias("names_campaign"),
    )
    file_summaries = chunks.groupBy(*listing.columns).agg(
        payloads.worst_chunk_verdict().alias("verdict"),
        F.sum("n_records").alias("n_records"),
        sort_array(collect_list("piece")).alias("pieces"),
        bool_or("names_campaign").alias("names_campaign"),
    )
    return file_summaries.selectExpr(
        *listing.columns,
        "verdict",
        "if(verdict = 'ok', n_records, 0) AS n_records",
        "sha2(array_join(pieces.digest, ''), 256) AS digest",
        "verdict = 'ok' AND names_campaign AS names_campaign",
    )


def update_manifest(output: OutputStore, folder: str) -> Table:
    """Update ``landing_manifest`` to one row per file, reading only new or changed files."""
    table = output.table(
        "landing_manifest", key=["load_date", "file"], partition_by=["load_date"]
    )
    listing = landing.list_responses(output.spark, folder)
    if not table.exists():
        return table.create(inspect_response_files(listing, folder))
    listing = files.materialize(listing)
    manifest = table.read()
    changed_files = files.materialize(
        join_lookup(listing, manifest, _FILE_VERSION_COLUMNS, "left_anti")
    )
    stale_entries = files.materialize(
        join_lookup(manifest, listing, _FILE_VERSION_COLUMNS, "left_anti")
    )
    if changed_files.isEmpty() and stale_entries.isEmpty():
        return table
    return table.replace(inspect_response_files(changed_files, folder), stale_entries)


def compute_delivery_status(
    manifest: DataFrame, tenants: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return the status of each account, day and feed that is expected or is in the manifest."""
    days = tenants.select(
        "tenant", explode_date_range(lit(first_day), lit(last_day)).alias("load_date")
    )
    charged_days = join_lookup(
        days, manifest.filter("names_campaign"), DAY_KEY, "left_semi"
    )
    expected = union_by_name(
        days.withColumn("feed", explode(lit(list(EXPECTED_FEEDS)))),
        charged_days.withColumn("feed", lit("ad_stats")),
    )
    combined = union_by_name(manifest, expected.withColumn("expected", lit(True)))
    counts = combined.groupBy(*DAY_KEY, "feed").agg(
        expr("count(expected) > 0 AS expected"),
        count("file").alias("n_files"),
        sum_or_zero("size").alias("n_bytes"),
        count_if(col("verdict").isin(*payloads.REJECTED_VERDICTS)).alias("n_rejected"),
        expr("count_if(verdict = 'ok') AS n_ok"),
        expr("count(DISTINCT if(verdict = 'ok', digest, NULL)) AS n_contents"),
    )
    return counts.selectExpr(
        *DAY_KEY,
        "feed",
        "expected",
        """CASE WHEN n_files = 0 THEN 'missing' WHEN n_rejected = n_files THEN 'failed'
                WHEN n_rejected > 0 THEN 'partial' WHEN n_ok > 0 THEN 'ok'
                ELSE 'empty' END AS status""",
        "n_files",
        "n_bytes",
        "n_rejected",
        "n_ok - n_contents AS n_copies",
    )


def check_landing(
    spark: SparkSession,
    data_dir: str,
    responses_dir: str,
    output_dir: str | None,
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Check a landing folder for missing, failed, partially failed or duplicate deliveries.

    Every account in the table ``tenants`` is expected to deliver from ``first_day`` through
    ``last_day``. A zero-byte file counts as an empty delivery, not a missing one. ``n_copies`` counts
    valid files that are byte-for-byte duplicates of another and so are double-counted in the report.
    The table ``landing_manifest`` stores each file's verdict for the next run.
    """
    tenants = read_table(spark, data_dir, "tenants")
    manifest = update_manifest(OutputStore(spark, output_dir), responses_dir)
    return compute_delivery_status(manifest.read(), tenants, first_day, last_day)


def landing_manifest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_day: date = LANDED_FIRST_DAY,
    last_day: date = LANDED_LAST_DAY,
) -> DataFrame:
    """Write the saved responses to the output's ``landing`` folder and check their delivery status.

    If an external process already lands the files, schedule :func:`check_landing` instead.
    """
    output = OutputStore(spark, output_dir)
    folder = output.path("landing")
    landing.land_responses(read_table(spark, data_dir, "feed_payloads"), folder)
    return check_landing(spark, data_dir, folder, output.folder, first_day, last_day)
