"""Extract the text lines of an HTML page and classify each one's role from the markup."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Line roles: marked up as article content, marked up as boilerplate, or neither.
ARTICLE, FURNITURE, UNMARKED = "a", "f", "u"

# Block-level, void (no end tag), invisible and boilerplate HTML elements.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p
    pre section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Keywords in a class, id or ARIA role that indicate boilerplate.
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related share sidebar social sponsor
    sponsored subscribe""".split()
)
# Qualifiers that only describe position or layout, as in "top-nav" or "comment-list".
_NAME_QUALIFIERS = frozenset(
    """area articles bar block body bottom box button buttons container form global icons inner item
    items left link links list main page panel posts primary reader right secondary section site
    slot stories top unit user widget wrap wrapper""".split()
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Line(NamedTuple):
    role: str
    text: str


def _match_boilerplate_names(
    attributes: dict[str, str | None], keywords: frozenset[str]
) -> tuple[bool, bool]:
    """Match an element's class, id and role against boilerplate keywords.

    Returns ``(full_match, class_match)``: whether any name consists only of keywords and optional
    qualifiers, and whether any class contains a keyword. Partial matches on ids are ignored because
    ids such as "market-share" are often generated from headings.
    """
    full_match = class_match = False
    for key in ("class", "id", "role"):
        for name in (attributes.get(key) or "").lower().split():
            words = set(re.findall("[a-z]+", name))
            if words & keywords:
                full_match |= words - keywords <= _NAME_QUALIFIERS
                class_match |= key == "class"
    return full_match, class_match


class _Place(NamedTuple):
    """The context of an open element, derived from its own markup and that of its ancestors.

    Article and main elements do not inherit ``doubtful`` (possible boilerplate) or ``form`` from
    page-level wrappers.
    """

    tag: str = ""
    unseen: bool = False
    furniture: bool = False
    doubtful: bool = False
    form: bool = False
    n_articles: int = 0
    main: bool = False

    def enter(self, tag: str, attributes: dict[str, str | None]) -> "_Place":
        in_content = self.n_articles or self.main
        full_match = False
        class_match = False
        hidden = False
        if attributes and tag not in ("html", "body"):
            keywords = (
                _BOILERPLATE_NAMES if in_content else _BOILERPLATE_NAMES | {"header"}
            )
            full_match, class_match = _match_boilerplate_names(attributes, keywords)
            hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
                attributes.get("style") or ""
            )
        is_main = tag == "main" or attributes.get("role") == "main"
        is_article_body = attributes.get("itemprop") == "articleBody"
        is_content = is_main or is_article_body or tag == "article"
        is_boilerplate = (
            full_match
            or tag in _BOILERPLATE_TAGS
            or (tag == "header" and not in_content)
        )
        return _Place(
            tag,
            self.unseen or tag in _INVISIBLE_TAGS or bool(hidden),
            (self.furniture or is_boilerplate) and not is_main,
            (self.doubtful or class_match) and not is_content,
            (self.form or tag == "form") and not is_content,
            max(self.n_articles + (tag == "article"), is_article_body),
            self.main or is_main,
        )


class _LineParser(HTMLParser):
    """Collects the text of each block along with the element context in which it starts."""

    def __init__(self):
        super().__init__()
        self.places = [_Place()]
        self.open_tags = Counter()
        self.pending: list[tuple[_Place, str]] = []
        self.blocks: list[tuple[_Place, str]] = []

    def handle_starttag(self, tag, attrs):
        if tag in _BLOCK_TAGS:
            self.end_block()
        if tag in _VOID_TAGS:
            return
        if tag in _BLOCK_TAGS:
            self.leave("p")
        while self.places[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
            self.leave(self.places[-1].tag)
        self.places.append(self.places[-1].enter(tag, dict(attrs)))
        self.open_tags[tag] += 1

    def handle_endtag(self, tag):
        if tag in _BLOCK_TAGS:
            self.end_block()
        self.leave(tag)

    def handle_data(self, data):
        if not self.places[-1].unseen:
            self.pending.append((self.places[-1], data))

    def leave(self, tag: str) -> None:
        """Close the innermost open ``tag`` element and any unclosed descendants."""
        while self.open_tags[tag]:
            closed_tag = self.places.pop().tag
            self.open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    def end_block(self) -> None:
        """Flush pending text as a line, dropping boilerplate within other text (e.g. inline ads)."""
        fragments, self.pending = self.pending, []
        if contexts := [context for context, data in fragments if data.strip()]:
            context = min(contexts, key=lambda context: context.furniture)
            texts = (
                data
                for ctx, data in fragments
                if ctx.furniture == context.furniture or data.isspace()
            )
            self.blocks.append((context, " ".join("".join(texts).split())))


def extract_lines(html: str | None) -> list[Line]:
    """Return a page's visible text blocks in order, with entities decoded and whitespace collapsed.

    If the page has an article, or failing that a main element, everything outside it is classified
    as boilerplate. So are nested articles, which are treated as replies, and forms, unless all of
    the page's text is inside a form.
    """
    parser = _LineParser()
    # Unlike browsers, HTMLParser rejects unknown "<![" sections and very long numeric references.
    html = re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", html or "").replace("<![", "<!")
    parser.feed(html)
    parser.close()
    parser.end_block()
    all_in_form = all(context.form for context, _ in parser.blocks)

    def is_boilerplate(context: _Place) -> bool:
        return context.furniture or (context.form and not all_in_form)

    content = [context for context, _ in parser.blocks if not is_boilerplate(context)]
    min_article_depth = min(
        (context.n_articles for context in content if context.n_articles), default=0
    )
    has_main = any(context.main for context in content)

    def get_role(context: _Place) -> str:
        if is_boilerplate(context) or context.n_articles != min_article_depth:
            return FURNITURE
        if min_article_depth:
            return UNMARKED if context.doubtful else ARTICLE
        return FURNITURE if has_main and not context.main else UNMARKED

    return [Line(get_role(context), text) for context, text in parser.blocks]
