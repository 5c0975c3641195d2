"""Remove boilerplate lines that a site repeats on many of its pages.

Line frequency is measured per site, not across the corpus: a footer on every page of a small site
is boilerplate, while a proverb quoted once on each of many sites is not.

Only line hashes are shuffled for counting, and they are pre-aggregated within each task. However
many pages a site has, its boilerplate has at most ``1 / max_ratio`` times as many lines as its
average page, so it is joined to the pages as a single sorted array.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_join,
    array_size,
    arrays_zip,
    btrim,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode_outer,
    get,
    lit,
    log2,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from marginbook.llm.simhash import simhash_fingerprint, label_fingerprints
from marginbook.operators.relational import join_lookup
from marginbook.sources.files import materialize


def _line_hash(line: Column) -> Column:
    """Hash a line, ignoring surrounding whitespace. Return null for a blank line."""
    trimmed = btrim(line, lit(" \t\r"))
    return when(trimmed != "", xxhash64(trimmed))


def _sorted_array_contains(value: Column, sorted_array: Column) -> Column:
    """Test membership by binary search, which avoids quadratic time on very long pages."""

    def advance(index: Column, bit: Column) -> Column:
        next_index = index + call_function("shiftleft", lit(1), bit)
        return when(get(sorted_array, next_index) <= value, next_index).otherwise(index)

    bits = sequence(log2(array_size(sorted_array)).cast("int") + 1, lit(0))
    return coalesce(
        get(sorted_array, aggregate(bits, lit(0), advance)) == value, lit(False)
    )


def find_boilerplate(
    docs: DataFrame,
    site: Column | str = "source",
    max_ratio: float = 0.01,
    min_pages: int = 3,
    copies_once: bool = False,
    near_copies_once: bool = False,
) -> DataFrame:
    """Find lines that appear on more than ``max_ratio`` of a site's pages.

    Returns ``site, line_hash, n_pages, site_pages``. A line must also appear on at least
    ``min_pages`` pages; otherwise every line of a small site would be boilerplate.

    With ``copies_once``, a site's pages with the same lines are deduplicated before counting, so an
    article that was crawled many times isn't mistaken for boilerplate and removed from every copy.
    With ``near_copies_once``, its near-duplicate pages in the same SimHash group also count as one
    page, such as pages that differ only in a view counter.
    """
    if max_ratio <= 0:
        raise ValueError("max_ratio must be positive")
    hashes = array_distinct(transform(split("text", "\n"), _line_hash))
    pages = docs.select(site, hashes).toDF("site", "hashes")
    n_pages = count("*")
    if near_copies_once:
        pages = docs.select(site, hashes, simhash_fingerprint("text")).toDF(
            *pages.columns, "fingerprint"
        )
        pages = label_fingerprints(materialize(pages))
        n_pages = count_distinct("label")
    elif copies_once:
        pages = pages.withColumn("hashes", sort_array(array_compact("hashes")))
        pages = materialize(pages.distinct())
    # With a plain explode, Spark adds a filter on the array size, which hashes every page again.
    lines = pages.withColumn("line_hash", explode_outer("hashes")).dropna(
        subset="line_hash"
    )
    line_counts = lines.groupBy("site", "line_hash").agg(n_pages.alias("n_pages"))
    site_totals = pages.groupBy("site").agg(n_pages.alias("site_pages"))
    repeated_lines = join_lookup(
        line_counts.filter(col("n_pages") >= min_pages), site_totals, ["site"]
    )
    return repeated_lines.filter(col("n_pages") / col("site_pages") > max_ratio)


def strip_boilerplate(
    docs: DataFrame,
    site: Column | str = "source",
    max_ratio: float = 0.01,
    min_pages: int = 3,
    count_as: str | None = None,
    copies_once: bool = False,
    near_copies_once: bool = False,
) -> DataFrame:
    """Remove lines found by :func:`find_boilerplate` from ``text``, keeping all rows and columns.

    If ``count_as`` is set, that column is added or replaced with the number of lines removed.

    Each row counts as a page, including duplicates unless ``copies_once`` or ``near_copies_once``
    is set. Pages with a null site are grouped as one site. Lines exactly at the ratio are kept, as
    are blank lines and lines repeated only within one page. A null text stays null, a page with
    only boilerplate becomes empty, long texts are not truncated, and empty input gives empty
    output.
    """
    options = max_ratio, min_pages, copies_once, near_copies_once
    lines_by_site = find_boilerplate(docs, site, *options).groupBy("site")
    site_hashes = materialize(
        lines_by_site.agg(sort_array(collect_list("line_hash")).alias("boilerplate"))
    )
    pages = join_lookup(
        docs.select(site, struct("*")).toDF("site", "row"),
        site_hashes,
        ["site"],
        "left",
    )
    hashed_lines = arrays_zip("lines", transform("lines", _line_hash).alias("hash"))
    kept_lines = F.filter(
        hashed_lines,
        lambda line: ~_sorted_array_contains(line["hash"], col("boilerplate")),
    )["lines"]
    pages = pages.withColumn("lines", split("row.text", "\n")).withColumn(
        "kept", kept_lines
    )
    row = col("row").withField("text", array_join("kept", "\n"))
    if count_as:
        n_removed = coalesce(array_size("lines") - array_size("kept"), lit(0))
        row = row.withField(count_as, n_removed.cast("long"))
    return pages.select(row.alias("row")).select("row.*")
