"""Validate raw JSON responses and parse them into typed rows, entirely in the JVM.

A large body may span several rows, as chunks produced by :mod:`marginbook.sources.json_pieces`.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    coalesce,
    col,
    count,
    count_distinct,
    exists,
    explode,
    expr,
    inline,
    lit,
    map_entries,
    map_keys,
    posexplode,
    posexplode_outer,
    size,
    struct,
    when,
)

from marginbook.functions import json_text
from marginbook.functions.json_text import SCALAR_MARKER
from marginbook.functions.numbers import safe_ratio, sum_columns
from marginbook.functions.text import parse_as
from marginbook.operators.relational import join_lookup
from marginbook.schemas import DAY_KEY, MONEY_TYPE, SETTLEMENT_FIELDS
from marginbook.sources.files import materialize


@dataclass(frozen=True)
class Field:
    """Mapping from a JSON key in a feed's records to a typed output column."""

    key: str
    column: str
    kind: str
    required: bool = True


# The declared schema of each feed. Keys are spelled as in the marketplace API.
FEED_FIELDS = {
    "ledger": [
        Field("rrd_id", "rrd_id", "bigint", required=False),
        *(
            Field(name, name, data_type)
            for name, data_type in SETTLEMENT_FIELDS.items()
        ),
        Field("rid", "rid", "bigint", required=False),
        Field("bonus_type_name", "bonus_type_name", "string", required=False),
    ],
    "storage": [
        Field("nmId", "sku", "bigint"),
        Field("warehousePrice", "fee", MONEY_TYPE),
    ],
    "acceptance": [Field("nmId", "sku", "bigint"), Field("total", "fee", MONEY_TYPE)],
    "ad_charges": [
        Field("advertId", "advert_id", "bigint"),
        Field("updTime", "upd_time", "timestamp_ntz", required=False),
        Field("paymentType", "payment_type", "string"),
        Field("updSum", "upd_sum", MONEY_TYPE),
    ],
    "ad_stats": [
        Field("advertId", "advert_id", "bigint"),
        Field("days", "days", "array"),
    ],
    "catalog": [
        Field("nmID", "sku", "bigint"),
        Field("subjectName", "subject", "string"),
    ],
}
AD_PRODUCT_FIELDS = [Field("nmId", "sku", "bigint"), Field("sum", "spend", MONEY_TYPE)]

REJECTED_VERDICTS = ("malformed", "wrong_shape")
PAYLOAD_COLUMNS = ["payload_id", *DAY_KEY, "feed"]

_UNTYPED_RECORDS_SCHEMA = "array<map<string,string>>"


def _extract_records_text(marked_body: Column) -> Column:
    """Return the JSON text of the records: ``cards`` for a catalog page, else the whole body."""
    cards = json_text.get_field(marked_body, "cards")
    return when(col("feed") == "catalog", coalesce(cards, lit("[]"))).otherwise(
        marked_body
    )


def _first_record_offset(payloads: DataFrame) -> Column:
    """Return the offset of a chunk's first record in its body, or null for an unchunked body."""
    return expr(
        "first_record" if "first_record" in payloads.columns else "CAST(NULL AS bigint)"
    )


def validate_payloads(payloads: DataFrame) -> DataFrame:
    """Add ``verdict`` and ``n_records`` columns to each payload. Invalid bodies never raise.

    The verdict is ``empty`` for a response with no records, ``malformed`` for invalid JSON,
    ``wrong_shape`` for valid JSON that isn't a list of records (such as an error message), and
    ``ok`` otherwise.
    """
    body = col("body")
    is_catalog = col("feed") == "catalog"
    # Only catalog pages need marking here, to distinguish a cards array from a string that looks
    # like one.
    records_text = _extract_records_text(
        when(is_catalog, json_text.mark_strings(body)).otherwise(body)
    )
    n_found = col("n_found")
    verdict = (
        when(json_text.is_blank(body), "empty")
        .when(
            _first_record_offset(payloads).isNotNull() & json_text.is_empty_array(body),
            "malformed",
        )
        .when(
            (is_catalog | n_found.isNull()) & ~json_text.is_single_json_value(body),
            "malformed",
        )
        .when(
            n_found.isNull() | (is_catalog & ~json_text.starts_with_bracket(body, "{")),
            "wrong_shape",
        )
        .when(n_found == 0, "empty")
        .otherwise("ok")
    )
    validation_result = struct(verdict.alias("verdict"), n_found)
    return (
        payloads.withColumn("listing", records_text)
        .withColumn("n_found", json_text.count_objects(col("listing")))
        # The generator blocks predicate pushdown, which would parse the body a second time.
        .select(*payloads.columns, inline(array(validation_result)))
        .selectExpr(
            *payloads.columns, "verdict", "if(verdict = 'ok', n_found, 0L) AS n_records"
        )
    )


def worst_chunk_verdict() -> Column:
    """Return an aggregate expression for the most severe ``verdict`` among a body's chunks."""
    return expr(
        "max_by(verdict, array_position(array('wrong_shape', 'malformed'), verdict))"
    )


def propagate_file_verdicts(judged: DataFrame) -> DataFrame:
    """Apply each ``file``'s overall verdict to all of its chunks. Scans the input twice."""
    chunks = judged.filter(_first_record_offset(judged).isNotNull())
    if chunks.select("verdict").isEmpty():
        return judged
    file_verdicts = materialize(
        chunks.groupBy("file").agg(worst_chunk_verdict().alias("of_whole"))
    )
    joined = join_lookup(judged, file_verdicts, ["file"], "left")
    n_records = expr("if(of_whole != 'ok', 0, n_records)")
    updated_columns = {
        "verdict": coalesce("of_whole", "verdict"),
        "n_records": n_records,
    }
    return joined.withColumns(updated_columns).drop("of_whole")


def validate_and_materialize(responses: DataFrame) -> DataFrame:
    """Validate responses from known feeds and materialize them partitioned by feed.

    Partitioning lets each parser scan only its own feed.
    """
    return propagate_file_verdicts(materialize(validate_payloads(responses), "feed"))


def rejected(judged: DataFrame) -> DataFrame:
    """Return the rejected payloads with their verdicts and raw bodies.

    A chunked payload is reported once, with a null body.
    """
    offset = _first_record_offset(judged)
    is_rejected = col("verdict").isin(*REJECTED_VERDICTS)
    rejected_df = judged.filter(is_rejected & (coalesce(offset, lit(0)) == 0))
    return rejected_df.select(
        *PAYLOAD_COLUMNS, "verdict", when(offset.isNull(), col("body")).alias("body")
    )


def completeness(judged: DataFrame) -> DataFrame:
    """Return each payload's verdict, record count and number of records missing a required key."""
    required_keys_by_feed = [
        when(
            col("feed") == feed,
            lit([SCALAR_MARKER + f.key for f in fields if f.required]),
        )
        for feed, fields in FEED_FIELDS.items()
    ]
    records = json_text.parse(
        _extract_records_text(json_text.mark_strings(col("body"))),
        _UNTYPED_RECORDS_SCHEMA,
    )
    incomplete_records = F.filter(
        records, lambda record: size(array_except("required", map_keys(record))) > 0
    )
    n_incomplete = when(col("verdict") == "ok", size(incomplete_records)).otherwise(0)
    counts = judged.withColumn("required", coalesce(*required_keys_by_feed)).select(
        *PAYLOAD_COLUMNS, "verdict", "n_records", n_incomplete.alias("n_incomplete")
    )
    return counts.groupBy(*PAYLOAD_COLUMNS, "verdict").agg(
        *sum_columns("n_records", "n_incomplete")
    )


def _cast_fields(record_col: str, fields: list[Field]) -> list[Column]:
    columns = []
    for field in fields:
        value = col(record_col)[SCALAR_MARKER + field.key]
        if field.kind == "array":
            value = json_text.parse(value, "array<string>")
        else:
            value = parse_as(json_text.scalar_text(value), field.kind)
        columns.append(value.alias(field.column))
    return columns


def any_record_has(feed: str, column: str) -> Column:
    """Return a predicate matching the feed's ``ok`` payloads with any valid ``column`` value."""
    (field,) = (field for field in FEED_FIELDS[feed] if field.column == column)
    records_text = _extract_records_text(json_text.mark_scalars(col("body")))
    records = json_text.parse(
        records_text, f"array<{json_text.marked_struct_schema([field.key])}>"
    )

    def has_valid_value(record: Column) -> Column:
        return parse_as(
            json_text.scalar_text(record[SCALAR_MARKER + field.key]), field.kind
        ).isNotNull()

    return (
        (col("feed") == feed)
        & (col("verdict") == "ok")
        & exists(records, has_valid_value)
    )


def _flatten_ad_stats(campaigns: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """Explode one nesting level at a time, so a malformed element never affects its siblings."""

    def explode_field(parent_col: str, field_name: str) -> Column:
        return posexplode(
            json_text.get_field(col(parent_col), field_name, "array<string>")
        )

    schema = json_text.marked_struct_schema(field.key for field in AD_PRODUCT_FIELDS)
    position_columns = ["payload_id", "record_no", "day_pos", "app_pos", "nm_pos"]
    return (
        campaigns.select("*", posexplode_outer("days").alias("day_pos", "day"))
        .select("*", explode_field("day", "apps").alias("app_pos", "app"))
        .select("*", explode_field("app", "nms").alias("nm_pos", "nm"))
        .filter(col("nm").startswith("{"))
        .withColumn("product", json_text.parse("nm", schema))
        .select(
            *position_columns,
            *DAY_KEY,
            *keep,
            "advert_id",
            *_cast_fields("product", AD_PRODUCT_FIELDS),
        )
    )


def parse(judged: DataFrame, feed: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse a feed's ``ok`` payloads into typed rows, passing through the columns in ``keep``.

    Keys are case-sensitive. A missing or invalid value nulls only its own column.
    """
    fields = FEED_FIELDS[feed]
    records_text = _extract_records_text(json_text.mark_scalars(col("body")))
    schema = f"array<{json_text.marked_struct_schema(field.key for field in fields)}>"
    records = posexplode(json_text.parse(records_text, schema)).alias(
        "record_no", "record"
    )
    record_offset = (
        coalesce(_first_record_offset(judged), lit(0)).cast("int").alias("n_earlier")
    )
    record_no = expr("n_earlier + record_no AS record_no")
    parsed = (
        judged.filter((col("feed") == feed) & (col("verdict") == "ok"))
        .select("payload_id", *DAY_KEY, *keep, record_offset, records)
        .select(
            "payload_id", record_no, *DAY_KEY, *keep, *_cast_fields("record", fields)
        )
    )
    return _flatten_ad_stats(parsed, keep) if feed == "ad_stats" else parsed


def _last_value_per_key(record: Column) -> Column:
    keys = map_keys(record)
    entries = map_entries(record)
    deduplicated = F.filter(
        entries,
        lambda entry, i: ~array_contains(F.slice(keys, i + 2, size(keys)), entry.key),
    )
    return when(size(array_distinct(keys)) == size(keys), entries).otherwise(
        deduplicated
    )


def profile_field_types(judged: DataFrame) -> DataFrame:
    """Count how often each field name occurs with each JSON type in each feed's records."""
    records_text = _extract_records_text(json_text.mark_strings(col("body")))
    entries = posexplode_outer(_last_value_per_key(col("record"))).alias(
        "position", "entry"
    )
    field_stats = materialize(
        judged.filter("verdict = 'ok'")
        .select(
            *PAYLOAD_COLUMNS,
            explode(json_text.parse(records_text, _UNTYPED_RECORDS_SCHEMA)).alias(
                "record"
            ),
        )
        .select(*PAYLOAD_COLUMNS, entries)
        .groupBy(
            "feed",
            json_text.scalar_text(col("entry.key")).alias("field_name"),
            json_text.json_type(col("entry.value")).alias("json_type"),
        )
        .agg(
            count("*").alias("n_records"),
            count_distinct("payload_id").alias("n_payloads"),
            F.min("load_date").alias("first_date"),
            F.max("load_date").alias("last_date"),
            # Each record has exactly one row at position 0 (null if it has no keys), so these
            # counts sum to the number of records.
            expr("count_if(coalesce(position, 0) = 0) AS n_first"),
        )
    )
    feed_totals = field_stats.groupBy("feed").agg(
        F.sum("n_first").alias("n_feed_records")
    )
    return join_lookup(
        field_stats.filter("field_name IS NOT NULL"), feed_totals, ["feed"], "left"
    ).select(
        "feed",
        "field_name",
        "json_type",
        "n_records",
        "n_payloads",
        safe_ratio("n_records", "n_feed_records").alias("share"),
        "first_date",
        "last_date",
    )
