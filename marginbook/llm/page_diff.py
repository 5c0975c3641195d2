"""Main-text extraction that diffs each web page against the page with the nearest URL.

Pages that are close in a site's URL tree use the same template, so the lines that two of them
share in the same order are boilerplate, and the rest is content.

The first pass reduces pages to outlines of eight bytes per line, which are paired (see
:mod:`marginbook.llm.page_pairs`) and aligned. The second pass extracts the lines again and removes
the shared ones. HTML is never shuffled or stored, and the compressed text is shuffled once.
"""

import os
import zlib
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema
from pyspark.sql.types import StructType

from marginbook.llm.alignment import longest_common_subsequence
from marginbook.llm.html_lines import FURNITURE, UNMARKED, Line, extract_lines
from marginbook.llm.page_pairs import build_outline, pair_pages
from marginbook.llm.tasks import map_texts
from marginbook.session import using_settings
from marginbook.sources.files import materialize

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_ROWS_PER_CHUNK = 256


def _map_html(func: Callable[[str | None], object], return_type: pa.DataType) -> Column:
    def map_batch(pages: pa.Array) -> pa.Array:
        return pa.array([func(html) for html in pages.to_pylist()], return_type)

    return map_texts(map_batch, from_arrow_type(return_type).simpleString(), "html")


def _map_rows(func: Callable[..., tuple], df: DataFrame, schema: str) -> DataFrame:
    """Map each row to a row of ``schema``, deserializing each Arrow batch in small chunks."""
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), _ROWS_PER_CHUNK):
                results = [
                    func(**row)
                    for row in batch.slice(offset, _ROWS_PER_CHUNK).to_pylist()
                ]
                yield pa.RecordBatch.from_struct_array(pa.array(results, row_type))

    return df.mapInArrow(map_batches, schema)


def _with_page_keys(pages: DataFrame) -> DataFrame:
    """Add ``host``, ``path`` (with the query string) and a ``key`` of page id and content hash."""
    url = regexp_replace(coalesce("url", lit("")), r"[\x00-\x20]", "")
    url_pattern = r"^(?:[^:/?#]*:?//)?(?:[^/?#]*@)?([^/?#]*)([^#]*)"
    return pages.select(col("page_id").cast("long"), "url", "html").withColumns(
        {
            "host": lower(regexp_extract(url, url_pattern, 1)),
            "path": regexp_extract(url, url_pattern, 2),
            "key": struct("page_id", xxhash64("url", "html").alias("digest")),
        }
    )


def _html_outline(html: str | None) -> list[int]:
    return build_outline(line.text for line in extract_lines(html))


def _align_with_neighbour(
    key: dict, path: str, outline: list[int], neighbours: list[dict]
) -> tuple:
    """Pick the neighbour with the longest common path prefix and find the lines shared with it."""
    nearest = max(
        neighbours, key=lambda page: len(os.path.commonprefix([path, page["path"]]))
    )
    return (
        key,
        nearest["key"]["page_id"],
        longest_common_subsequence(outline, nearest["outline"]),
    )


def _find_shared_lines(pages: DataFrame, max_shared: float) -> DataFrame:
    """Return the ``neighbour_id`` and ``shared`` line indices for each paired page ``key``."""
    outline = _map_html(_html_outline, pa.list_(pa.int64())).alias("outline")
    outlines = (
        pages.filter("host != ''").select("host", "path", "key", outline).distinct()
    )
    paired = pair_pages(materialize(outlines).filter("size(outline) > 0"), max_shared)
    schema = (
        "key struct<page_id long, digest long>, neighbour_id long, shared array<int>"
    )
    paired = paired.filter("size(neighbours) > 0").drop("host")
    return materialize(_map_rows(_align_with_neighbour, paired, schema))


def _serialize_lines(markup: bool, html: str | None) -> bytes:
    """Compress a page's role-prefixed lines. Marked-up boilerplate keeps only a placeholder."""

    def encode_line(line: Line) -> str:
        role = line.role if markup else UNMARKED
        return role if role == FURNITURE else role + line.text

    return zlib.compress("\n".join(map(encode_line, extract_lines(html))).encode(), 3)


def _remove_shared_lines(
    key: dict,
    url: str | None,
    packed: bytes,
    neighbour_id: int | None,
    shared: list[int] | None,
) -> tuple:
    lines = [line for line in zlib.decompress(packed).decode().split("\n") if line]
    to_remove = {i for i in shared or () if lines[i][0] == UNMARKED}
    content = (
        line[1:]
        for i, line in enumerate(lines)
        if line != FURNITURE and i not in to_remove
    )
    return (
        key["page_id"],
        url,
        "\n".join(content),
        neighbour_id,
        len(lines),
        len(shared or ()),
    )


def extract_main_text(
    pages: DataFrame, max_shared: float = 0.9, trust_markup: bool = True
) -> DataFrame:
    """Transform ``page_id, url, html`` into ``page_id, url, text`` with one text block per line.

    Each host's pages are sorted by path. Consecutive pages that have the same path, or where one is
    a near-duplicate of the other, form a run of any length. A page is paired with the page just
    before or after its run, whichever shares the longer path prefix (the earlier one on a tie),
    reported as ``neighbour_id``. Of the page's ``n_lines``, the ``n_shared_lines`` in a longest
    common subsequence with that neighbour are removed.

    A near-duplicate either has the same lines, or shares over ``max_shared`` of the page's
    characters, including an article that some other page of the host lacks. Lines on every page of
    a host count as its template, however little other text there is, so a large template alone does
    not make pages near-duplicates.

    With ``trust_markup``, the page's own markup overrides the diff: lines in an ``<article>`` are
    kept even if shared, and lines marked up as menus, adverts, comments or similar boilerplate are
    removed even if they differ between pages.

    Each input row produces one output row, including duplicates; empty input gives empty output.
    Pages with null or empty HTML get empty text and are never used as neighbours. Long pages are
    not truncated. A page with no URL or no usable neighbour has no shared lines. Other columns are
    ignored.
    """
    pages = _with_page_keys(pages)
    with using_settings(pages.sparkSession, _SHUFFLE_CLEANUP_CONF):
        shared_lines = _find_shared_lines(pages, max_shared)
    packed = _map_html(partial(_serialize_lines, trust_markup), pa.binary()).alias(
        "packed"
    )
    # Both sides have one row per page, so neither is safe to broadcast, however small on disk.
    joined = pages.select("key", "url", packed).join(
        shared_lines.hint("merge"), "key", "left"
    )
    stats_ddl = "neighbour_id long, n_lines long, n_shared_lines long"
    return _map_rows(
        _remove_shared_lines,
        joined,
        f"page_id long, url string, text string, {stats_ddl}",
    )
