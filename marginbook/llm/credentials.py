"""Detect credentials by linking their parts, using only built-in Spark functions.

A username, host or short password is weak evidence by itself, but two of them close together can
grant access. The scan locates every candidate part, joins secrets to nearby identifiers and
endpoints in the same scope, and reports a weak part only if that join links it to another part.

Texts are read once and never shuffled; only candidate positions are. The range join is implemented
as an equi-join on bins of ``reach`` characters. Matches of the same kind don't overlap, so each bin
holds few parts, however long or repetitive the document is.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    expr,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from marginbook.llm.credential_parts import (
    CREDENTIAL_PATTERNS,
    SCOPE_DELIMITER,
    SECRET,
    CredentialPattern,
)
from marginbook.operators.relational import union_by_name
from marginbook.sources.files import materialize

_SPAN_FIELDS = ["start", "rank", "end", "kind", "role", "strong"]


def _match_pattern(part: CredentialPattern, rank: int) -> Column:
    """Return a pattern's metadata and, for each match, the lengths needed to derive its offset.

    Spark has no function that returns all match offsets, but splitting on the pattern gives the
    gaps between matches.
    """
    pattern = f"(?:{part.lead})({part.pattern})"

    def measure_match(match: Column) -> Column:
        return struct(
            (length(match["gap"]) + length(match["whole"])).alias("advance"),
            length(match["own"]).alias("length"),
            match["own"].rlike(part.check).alias("passes"),
        )

    def measure_matches(full_matches: Column) -> Column:
        gaps = F.slice(split("text", pattern), 1, size(full_matches)).alias("gap")
        captures = regexp_extract_all("text", lit(pattern), 1).alias("own")
        zipped = arrays_zip(gaps, full_matches.alias("whole"), captures)
        return when(size(full_matches) > 0, transform(zipped, measure_match))

    # Bind the matches to a lambda argument so they are evaluated once, and the remaining regex
    # passes run only on texts that have a match.
    matches = transform(
        array(regexp_extract_all("text", lit(pattern), 0)), measure_matches
    )[0]
    metadata = {
        "rank": rank,
        "kind": part.kind,
        "role": part.role,
        "strong": part.strong,
    }
    return struct(
        *(lit(value).alias(name) for name, value in metadata.items()),
        lit(list(part.completed_by)).cast("array<string>").alias("completed_by"),
        matches.alias("matches"),
    )


def _scan(
    docs: DataFrame, parts: Sequence[CredentialPattern], scope_break: str
) -> DataFrame:
    """Return each row's ``number``, the patterns ``found`` and, if any, its scope ``breaks``."""
    results = array(*(_match_pattern(part, rank) for rank, part in enumerate(parts)))
    matched = F.filter(results, lambda result: result["matches"].isNotNull()).alias(
        "found"
    )
    breaks = when(
        size("found") > 0, _match_pattern(CredentialPattern("", "", scope_break), -1)
    ).alias("breaks")
    # Use a generator so Spark doesn't re-evaluate the regexes for the second reference to "found".
    rows = docs.select("doc_id", "text", inline(array(struct(matched))))
    row_id = monotonically_increasing_id().alias("number")
    return materialize(rows.select(row_id, "doc_id", "found", breaks))


def _find_candidates(scanned: DataFrame) -> DataFrame:
    """Return one row per match that passes validation, with its span and scope index."""
    results = scanned.filter("size(found) > 0").repartition("number")
    results = results.select("number", inline(array_append("found", col("breaks"))))
    matches = results.select("*", posexplode("matches").alias("index", "match")).drop(
        "matches"
    )
    end = F.sum("match.advance").over(
        Window.partitionBy("number", "rank").orderBy("index")
    )
    with_offsets = matches.withColumn("end", end).withColumn(
        "start", expr("end - match.length")
    )
    scope = count_if(col("rank") < 0).over(
        Window.partitionBy("number").orderBy("start")
    )
    with_scope = with_offsets.withColumn("scope", scope).filter(
        "rank >= 0 AND match.passes"
    )
    return with_scope.select(
        "number", "scope", "completed_by", struct(*_SPAN_FIELDS).alias("span")
    )


def _link_candidates(candidates: DataFrame, reach: int) -> DataFrame:
    """Join each secret to every complementary part within ``reach`` characters on either side."""

    def explode_bins(df: DataFrame, span_name: str, margin: int) -> DataFrame:
        bin_width = max(reach, 1)
        bins = f"sequence((span.start - {margin}) DIV {bin_width}, (span.end + {margin}) DIV {bin_width})"
        return df.withColumn("cell", explode(expr(bins))).withColumnRenamed(
            "span", span_name
        )

    is_secret = col("span.role") == SECRET
    secrets = explode_bins(candidates.filter(is_secret), "secret", reach)
    non_secrets = explode_bins(
        candidates.filter(~is_secret).drop("completed_by"), "other", 0
    )
    gap = expr("greatest(other.start - secret.end, secret.start - other.end)")
    pairs = secrets.join(non_secrets, ["number", "scope", "cell"])
    return pairs.filter(
        expr("array_contains(completed_by, other.role)") & gap.between(0, reach)
    )


def scan_credentials(
    docs: DataFrame,
    parts: Sequence[CredentialPattern] = CREDENTIAL_PATTERNS,
    reach: int = 200,
    scope_break: str = SCOPE_DELIMITER,
) -> DataFrame:
    """Scan ``doc_id, text`` and return ``doc_id, spans`` with all strong and linked weak parts.

    A secret is linked to a complementary part if they are at most ``reach`` characters apart with
    no ``scope_break`` between them. Overlapping parts are not linked to each other.

    Each span has a ``start`` and an exclusive ``end`` in code points; the ``rank`` (index) of its
    pattern in ``parts``, with that pattern's ``kind``, ``role`` and ``strong``; and its linked
    ``partners``, each with a ``start`` and a ``kind``. Spans are sorted by start, then by rank.

    Null and empty texts have no spans, and long texts are not truncated. Each input row produces
    one output row, even if its id is null or duplicated, so empty input gives empty output. Other
    columns are ignored.
    """
    if reach < 0 or not parts:
        raise ValueError("a scan needs a part to look for, and a reach of 0 or more")
    scanned = _scan(docs, parts, scope_break)
    candidates = materialize(_find_candidates(scanned))
    symmetric_links_expr = """inline(array(
        named_struct('span', secret, 'partner', struct(other.start, other.kind)),
        named_struct('span', other, 'partner', struct(secret.start, secret.kind))))"""
    linked = _link_candidates(candidates, reach).selectExpr(
        "number", symmetric_links_expr
    )
    reported = union_by_name(
        candidates.filter("span.strong").select("number", "span"), linked
    )
    spans = reported.groupBy("number", "span").agg(
        collect_set("partner").alias("partners")
    )
    span = col("span").withField("partners", sort_array("partners"))
    spans_by_row = spans.groupBy("number").agg(
        sort_array(collect_list(span)).alias("spans")
    )
    joined = scanned.select("number", "doc_id").join(spans_by_row, "number", "left")
    return joined.select("doc_id", coalesce("spans", array()).alias("spans"))
