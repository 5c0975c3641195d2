import os
import random
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marginbook.llm import alignment
from marginbook.llm.html_lines import ARTICLE, FURNITURE, UNMARKED, extract_lines
from marginbook.llm.page_diff import extract_main_text
from tests.llm.corpus import make_documents_df, generate_text, to_sorted_tuples

PAGE_SCHEMA = "page_id long, url string, html string"


def content(html):
    return [line.text for line in extract_lines(html) if line.role != FURNITURE]


def make_unstructured_page(section, *paragraphs):
    """Build a page whose markup does not distinguish the template from the article."""
    body = "".join(f"<div>{text}</div>" for text in paragraphs)
    return f"<div>Home</div><div>All about {section}</div>{body}<div>Imprint</div>"


def reference_lcs_length(left, right):
    row = [0] * (len(right) + 1)
    for item in left:
        prev_row, row = row, [0]
        for i, other in enumerate(right):
            row.append(
                prev_row[i] + 1 if item == other else max(prev_row[i + 1], row[i])
            )
    return row[-1]


@pytest.mark.parametrize("strip", [3, alignment.STRIP])
@given(*[st.lists(st.integers(0, 5), max_size=40)] * 2)
@settings(deadline=None)
def test_alignment_is_a_longest_common_subsequence(strip, left, right):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(alignment, "STRIP", strip)
        positions = alignment.longest_common_subsequence(left, right)
    remaining = iter(right)
    assert positions == sorted(set(positions)) and all(
        left[i] in remaining for i in positions
    )
    assert len(positions) == reference_lcs_length(left, right)


@pytest.mark.parametrize(
    "html, expected",
    [
        ("<p>a &amp;\n  <b>b</b>c&#33;<p>d<br>e", ["a & bc!", "d", "e"]),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- c -->seen",
            ["seen"],
        ),
        ("<nav>m</nav><header>h</header>text<aside>s</aside><form>f</form>", ["text"]),
        (
            "out<article><header>title</header><p>in<div id=comments><p>no</div>",
            ["title", "in"],
        ),
        (
            "<div class='has-sidebar'><p>kept <span class=ad>buy</span> whole</div>",
            ["kept whole"],
        ),
        ("<div class=cookie-notice>ok?</div><main>body</main><p>outside", ["body"]),
        ("<p hidden>no<p style='display: none'>no<p class=loaded>yes", ["yes"]),
        ("<ul><li class=ad>buy<li>item</ul></div></p>", ["item"]),
        ("<![odd]>a&#" + "9" * 5000 + ";", ["a�"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
        (
            "<div class=content-sidebar-wrap><article>story</article><p class=sidebar>s",
            ["story"],
        ),
        (
            "<article class='post comments-open'>story<p class=comment-list>no",
            ["story"],
        ),
        ("<form><nav>m</nav><p>story</form>", ["story"]),
        (
            "skip<form><p>out<article>story<form>reply</form></article></form>",
            ["story"],
        ),
        (
            "<article><p id=social-impact>a<p id=related-work>b<p id=market-share>c",
            list("abc"),
        ),
        ("<article>story<article>reply</article>end</article>", ["story", "end"]),
        (
            "<article><article><p itemprop=articleBody>story</article></article>",
            ["story"],
        ),
        (
            "<aside><article>teaser</article></aside><div class=site-header>h</div>story",
            ["story"],
        ),
    ],
    ids=range(18),
)
def test_splits_blocks_and_detects_boilerplate_from_markup(html, expected):
    assert content(html) == expected


def test_ambiguous_article_blocks_are_left_unmarked():
    lines = extract_lines(
        "<article>story<p class=share-price>up 3%<p class=share-buttons>mail"
    )
    assert [line.role for line in lines] == [ARTICLE, UNMARKED, FURNITURE]


@pytest.mark.parametrize("n_ranges", ["1", "7"])
def test_removes_section_specific_templates(spark, configure, n_ranges):
    configure({"spark.sql.shuffle.partitions": n_ranges})
    sections = ["news"] * 6 + ["shop"] * 6
    rows = [
        (
            n,
            f"http{'s' * (n % 2)}://Site.example/{name}/{n:02}#top",
            make_unstructured_page(name, generate_text(n, 20)),
        )
        for n, name in enumerate(sections)
    ]
    actual = sorted(
        extract_main_text(make_documents_df(spark, rows, PAGE_SCHEMA)).collect()
    )
    assert [row.text for row in actual] == [generate_text(n, 20) for n in range(12)]
    assert [row.neighbour_id for row in actual] == [
        1,
        0,
        1,
        2,
        3,
        4,
        7,
        6,
        7,
        8,
        11,
        10,
    ]
    assert {(row.n_lines, row.n_shared_lines) for row in actual} == {(4, 3)}


def test_pages_are_not_diffed_against_duplicates_or_other_hosts(spark):
    page = make_unstructured_page("news", generate_text(1, 20))
    urls = ["a.example/1", "a.example/2", "a.example/3", "b.example/3"]
    rows = list(
        zip(
            range(4),
            urls,
            [page, page, make_unstructured_page("news", generate_text(2, 20)), page],
        )
    )
    full_text = f"Home\nAll about news\n{generate_text(1, 20)}\nImprint"
    actual = sorted(
        extract_main_text(make_documents_df(spark, rows, PAGE_SCHEMA)).collect()
    )
    assert [row.text for row in actual] == [
        generate_text(1, 20),
        generate_text(1, 20),
        generate_text(2, 20),
        full_text,
    ]


@pytest.mark.parametrize("n_ranges", ["1", "13"])
def test_neighbour_search_skips_long_runs_of_duplicates(spark, configure, n_ranges):
    configure({"spark.sql.shuffle.partitions": n_ranges})
    article = generate_text(1, 80)
    pages = [(f"a.example/1?ref={n}", [article]) for n in range(30)]
    pages += [(f"b.example/1?ref={n}", [article, f"visit {n}"]) for n in range(30)]
    pages += [("c.example/1", [generate_text(n, 20)]) for n in range(30)]
    pages += [(f"{host}.example/2/{n}", []) for host in "abc" for n in range(20)]
    pages += [(f"{host}.example/3", [generate_text(host, 20)]) for host in "abc"]
    rows = [
        (n, url, make_unstructured_page("news", *lines) if lines else "")
        for n, (url, lines) in enumerate(pages)
    ]
    actual = sorted(
        extract_main_text(make_documents_df(spark, rows, PAGE_SCHEMA)).collect()
    )
    assert [row.text for row in actual] == ["\n".join(lines) for _, lines in pages]


@pytest.mark.parametrize("n_ranges", ["1", "23"])
def test_neighbours_and_texts_match_sequential_scan_of_each_host(
    spark, configure, n_ranges
):
    configure({"spark.sql.shuffle.partitions": n_ranges})
    rng, pages = random.Random(5), []
    for n in range(100, 500):
        (article_id,) = rng.choices("xyz", [40, 1, 1])
        lines = [
            f"{article_id}{i:03}" if rng.random() < 0.98 else f"e{n}" for i in range(25)
        ]
        (n_lines,) = rng.choices([25, 23, 0], [8, 1, 2])
        lines = list(dict.fromkeys(lines[:n_lines]))
        pages.append((rng.choice("aaab"), f"/{int(rng.paretovariate(0.5))}", n, lines))
    pages.sort()

    def find_neighbours(site):
        sitewide_lines = set.intersection(*(set(page[3]) for page in site))

        def is_near_duplicate(page, other):
            page_lines = set(page[3])
            shared_lines = set(page[3]) & set(other[3])
            shares_article = len(shared_lines - sitewide_lines) > len(
                page_lines - shared_lines
            )
            return page_lines == set(other[3]) or (
                len(shared_lines) > 0.9 * len(page_lines) and shares_article
            )

        def find_next_distinct_page(ordered_pages):
            pairs = ((a, b) for a, b in pairwise(ordered_pages) if a[1] != b[1])
            return next(
                (
                    b
                    for a, b in pairs
                    if not (is_near_duplicate(a, b) or is_near_duplicate(b, a))
                ),
                None,
            )

        for i, page in enumerate(site):
            adjacent_pages = filter(
                None, map(find_next_distinct_page, [site[i::-1], site[i:]])
            )
            candidates = [
                other for other in adjacent_pages if not is_near_duplicate(page, other)
            ]
            candidates.sort(
                key=lambda other: -len(os.path.commonprefix([page[1], other[1]]))
            )
            yield from ((page[2], other) for other in candidates[:1])

    sites = ([page for page in pages if page[0] == host and page[3]] for host in "ab")
    neighbour_by_id = dict(pair for site in sites for pair in find_neighbours(site))

    def build_expected_row(page_id, lines):
        """Drop all shared lines: they are unique and consistently ordered, so all are in the LCS."""
        _, _, neighbour_id, neighbour_lines = neighbour_by_id.get(
            page_id, (None, None, None, [])
        )
        return (
            page_id,
            neighbour_id,
            "\n".join(line for line in lines if line not in neighbour_lines),
        )

    rows = [
        (n, f"{host}.example{path}", "<p>".join(lines))
        for host, path, n, lines in pages
    ]
    actual = extract_main_text(make_documents_df(spark, rows, PAGE_SCHEMA))
    actual = actual.select("page_id", "neighbour_id", "text").collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        build_expected_row(*page[2:]) for page in pages
    )
    assert len(neighbour_by_id) > 300


def test_extracts_articles_of_any_length(spark):
    menu = [f"Department {n:03}" for n in range(200)]
    articles = [
        (length, letter * length) for length in (1, 79, 80, 5000) for letter in "xyz"
    ]
    rows = [
        (n, f"{length}.example/{n}", make_unstructured_page("news", *menu, article))
        for n, (length, article) in enumerate(articles)
    ]
    actual = sorted(
        extract_main_text(make_documents_df(spark, rows, PAGE_SCHEMA)).collect()
    )
    assert [row.text for row in actual] == [article for _, article in articles]


def test_preserves_text_of_thousands_of_near_duplicates_with_one_line_edits(spark):
    article = [generate_text(n, 4) for n in range(60)]
    texts = [
        [*article[: n % 60], f"edit {n}", *article[n % 60 + 1 :]] for n in range(4000)
    ]
    texts.append(["another story"])
    rows = [
        (n, f"a.example/{n:04}", make_unstructured_page("news", *lines))
        for n, lines in enumerate(texts)
    ]
    actual = sorted(
        extract_main_text(make_documents_df(spark, rows, PAGE_SCHEMA)).collect()
    )
    assert [row.text for row in actual] == ["\n".join(lines) for lines in texts]


@pytest.mark.parametrize("n_ranges", ["1", "7"])
def test_removes_large_template_from_short_articles(spark, configure, n_ranges):
    configure({"spark.sql.shuffle.partitions": n_ranges})
    menu = [f"Department {n:03}" for n in range(200)] + [generate_text("terms", 60)]
    articles = [generate_text(n, 35) for n in range(7)]
    rows = [
        (n, f"{host}.example/{n}", make_unstructured_page("news", *menu, articles[n]))
        for n, host in enumerate("aabbbbb")
    ]
    rows.append(
        (
            7,
            "b.example/other",
            make_unstructured_page("shop", menu[-1], generate_text(7, 35)),
        )
    )
    actual = sorted(
        extract_main_text(make_documents_df(spark, rows, PAGE_SCHEMA)).collect()
    )
    assert [row.text for row in actual] == [
        *articles,
        f"All about shop\n{generate_text(7, 35)}",
    ]


@pytest.mark.parametrize(
    "n_menu, n_lines, n_words", [(0, 5, 100), (0, 40, 15), (300, 1, 35)]
)
def test_preserves_article_in_near_duplicates_with_different_teasers(
    spark, n_menu, n_lines, n_words
):
    menu = [f"Department {n:03}" for n in range(n_menu)]
    article = [generate_text(f"line {n}", n_words) for n in range(n_lines)]
    texts = [[*article, generate_text(n, 20)] for n in range(6)] + [
        [generate_text("other", 35)]
    ]
    rows = [
        (n, f"a.example/{n}", make_unstructured_page("news", *menu, *lines))
        for n, lines in enumerate(texts)
    ]
    actual = sorted(
        extract_main_text(make_documents_df(spark, rows, PAGE_SCHEMA)).collect()
    )
    assert [row.text for row in actual] == ["\n".join(lines) for lines in texts]


def test_markup_roles_override_diff(spark):
    html = "<div class=ad>offer {0}</div><article><p>shared<p>story {0}</article>"
    pages_df = make_documents_df(
        spark, [(n, f"//a.example/{n}", html.format(n)) for n in (1, 2)], PAGE_SCHEMA
    )
    assert min(extract_main_text(pages_df).collect()).text == "shared\nstory 1"
    assert (
        min(extract_main_text(pages_df, trust_markup=False).collect()).text
        == "offer 1\nstory 1"
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    lines = [f"line {n}" for n in range(30_000)]
    rows = [
        (1, None, "<p>x"),
        (None, "::", ""),
        (2, "a.example", None),
        (2, "a.example", None),
    ]
    rows.append((3, "a.example/long", "<p>".join(lines)))
    actual = (
        extract_main_text(make_documents_df(spark, rows, PAGE_SCHEMA))
        .select("page_id", "text")
        .collect()
    )
    expected = [(1, "x"), (None, ""), (2, ""), (2, ""), (3, "\n".join(lines))]
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)
    assert extract_main_text(make_documents_df(spark, [], PAGE_SCHEMA)).collect() == []
