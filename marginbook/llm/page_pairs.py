"""Pair each page with the nearest page on the same host that is not a near-duplicate of it.

Pages are sorted by path, and each is compared once, with its predecessor. Near-duplicates and pages
with the same path form runs, and a page's neighbours are the two pages just outside its run. This
is computed with running aggregates over ranges of the sort order, so neither a large host nor a
long run of duplicates lands in a single task, and the work is linear in the number of pages.

Pages are compared by outline only: one integer per line, encoding its hash and length.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_max,
    coalesce,
    col,
    collect_list,
    desc,
    exists,
    explode,
    expr,
    lit,
    size,
    struct,
    transform,
    when,
)
from xxhash import xxh3_64_intdigest

from marginbook.operators.relational import join_lookup
from marginbook.operators.running import aggregate_preceding_rows
from marginbook.sources.files import materialize

_LENGTH_MASK = (1 << 20) - 1
_SORT_COLUMNS = ["path", "key"]


def build_outline(texts: Iterable[str]) -> list[int]:
    """Return a hash of each line, with the line's length packed into the low bits."""
    return [
        xxh3_64_intdigest(t.encode()) >> 1 & ~_LENGTH_MASK | min(len(t), _LENGTH_MASK)
        for t in texts
    ]


def _line_lengths(lines: Column) -> Column:
    return transform(lines, lambda line: line.bitwiseAND(_LENGTH_MASK))


def _sum_lengths(lengths: Column, min_length: Column | int = 0) -> Column:
    filtered = F.filter(lengths, lambda length: length >= min_length)
    return aggregate(filtered, lit(0).cast("long"), lambda acc, length: acc + length)


def is_copy(
    page: Column, other: Column, site_wide: Column, max_shared: float
) -> Column:
    """Check whether subtracting ``other`` would remove the page's article, not just its template.

    This is true if both outlines have the same lines. Otherwise ``other`` must share over
    ``max_shared`` of the page's characters, and the shared text that is not site-wide must be
    longer than the remaining text. Shared lines under half the length of the longest remaining line
    are treated as menus and excluded from that last comparison.
    """
    shared = array_intersect(page, other)
    remaining = _line_lengths(array_except(page, other))

    def shares_article(max_length: Column) -> Column:
        return _sum_lengths(
            _line_lengths(array_except(shared, site_wide)), max_length / 2
        ) > _sum_lengths(remaining)

    same_lines = (size(remaining) == 0) & (size(array_except(other, page)) == 0)
    high_overlap = _sum_lengths(_line_lengths(shared)) > max_shared * _sum_lengths(
        _line_lengths(array_distinct(page))
    )
    # Pass the maximum length as a lambda argument so it is computed once rather than per line.
    max_remaining = array(coalesce(array_max(remaining), lit(0)))
    return same_lines | (high_overlap & exists(max_remaining, shares_article))


def _find_site_wide_lines(pages: DataFrame) -> DataFrame:
    """Collect the lines common to all pages of each host; its shortest page bounds their count."""
    lines = pages.select("host", explode(array_distinct("outline")).alias("line"))
    page_counts = pages.groupBy("host").count()
    common_lines = page_counts.join(
        lines.groupBy("host", "line").count(), ["host", "count"], "left"
    )
    return materialize(
        common_lines.groupBy("host").agg(collect_list("line").alias("site_wide"))
    )


def _mark_run_starts(
    pages: DataFrame, site_wide_df: DataFrame, max_shared: float
) -> DataFrame:
    """Return each page's sort key, adding ``first`` and the previous run's ``end`` at run starts."""
    current = pages.withColumn("own", struct(*_SORT_COLUMNS, "outline")).drop("outline")
    with_previous = aggregate_preceding_rows(
        current, ["host"], _SORT_COLUMNS, F.max, "own", "last"
    )
    joined = join_lookup(with_previous, site_wide_df, ["host"])
    curr = col("own.outline")
    prev = col("last.outline")
    site_wide = col("site_wide")
    is_duplicate = is_copy(curr, prev, site_wide, max_shared) | is_copy(
        prev, curr, site_wide, max_shared
    )
    is_run_start = (col("last.path") != col("path")) & ~is_duplicate
    boundary = expr(
        "struct(struct(last.path, last.key) AS end, struct(path, key) AS first)"
    )
    marked = materialize(
        joined.select(
            "host", *_SORT_COLUMNS, when(is_run_start, boundary).alias("border")
        )
    )
    return marked.select("host", *_SORT_COLUMNS, "border.*")


def pair_pages(pages: DataFrame, max_shared: float) -> DataFrame:
    """Add usable ``neighbours`` to materialized, distinct ``host, path, key, outline`` rows.

    The array holds the ``path``, ``key`` and ``outline`` of the pages before and after the page's
    run, in that order, excluding any that is a near-duplicate of this particular page.
    """
    site_wide_df = _find_site_wide_lines(pages)
    bounds = _mark_run_starts(pages, site_wide_df, max_shared)
    bounds = aggregate_preceding_rows(
        bounds, ["host"], _SORT_COLUMNS, F.max, "end", "earlier_end"
    )
    bounds = bounds.selectExpr(
        "host", *_SORT_COLUMNS, "first", "coalesce(end, earlier_end).key AS before"
    )
    descending = [desc(name) for name in _SORT_COLUMNS]
    bounds = aggregate_preceding_rows(
        bounds, ["host"], descending, F.min, "first", "next"
    )
    paired = pages.join(bounds.selectExpr("key", "before", "next.key AS after"), "key")
    for side in ("before", "after"):
        lookup = pages.selectExpr(
            f"key AS {side}", f"struct(path, key, outline) AS page_{side}"
        )
        paired = join_lookup(paired, lookup, [side], "left")

    def is_usable(other: Column) -> Column:
        is_duplicate = is_copy(
            col("outline"), other["outline"], col("site_wide"), max_shared
        )
        return other.isNotNull() & ~is_duplicate

    neighbours = F.filter(array("page_before", "page_after"), is_usable).alias(
        "neighbours"
    )
    return join_lookup(paired, site_wide_df, ["host"]).select(
        *pages.columns, neighbours
    )
