"""Parse a web page into a flat list of text blocks with numeric features (based on Kohlschütter et al., 2010)."""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

FEATURES = {
    "words": "words in the block",
    "link_density": "the share of its characters that are inside links",
    "previous_words": "words in the block before",
    "previous_link_density": "link density of the block before",
    "next_words": "words in the block after",
    "next_link_density": "link density of the block after",
    "region": "what the markup calls its place: -1 furniture, 0 nothing, 1 the main column, 2 an article",
    "region_gap": "how far that is below the region of the core",
    "in_core": "1 inside the core: the element with the most prose, where a name or a leading headline weighs in",
    "core_has_menu": "1 if the core is unnamed and spans a whole page with links, and so tells nothing",
    "kind": "0 loose text, 1 a list item or cell, 2 a paragraph, quotation or subheading, 3 the headline",
    "prose_tag": "1 if its element is of the type that holds most of the core's prose",
    "depth_gap": "by how many elements it lies deeper than that prose",
    "before_headline": "1 before the headline that leads most of the core's prose",
    "after_prose": "1 after the last block of the core with the type and depth of its prose",
}

# HTML tag categories.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "button canvas iframe noscript object script select style svg template textarea title".split()
)
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody
    td tfoot th thead tr ul""".split()
)
_CLOSED_BY_SIBLING = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_CLOSED_BY_SIBLING["tr"] = ("td", "th", "tr")
_TAG_KINDS = {
    **dict.fromkeys("li dd dt td th caption figcaption".split(), 1),
    **dict.fromkeys("p blockquote pre h2 h3 h4 h5 h6".split(), 2),
    "h1": 3,
}

# Keywords in tags, roles, classes and ids that identify page regions.
_ASIDE_NAMES = frozenset(
    """aside comment commentlist comments complementary contentinfo discussion disqus footer nav navigation
    recommended related replies reply responses""".split()
)
_BOILERPLATE_NAMES = _ASIDE_NAMES | frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs consent cookie
    cookies copyright dialog disclaimer foot form gdpr legal login masthead menu modal navbar newsletter notice pager
    pagination popup promo rail search share sharing side sidebar signup social sponsor sponsored subscribe teaser
    toolbar topbar widget""".split()
)
_MAIN_CONTENT_NAMES = frozenset("content main".split())
_ARTICLE_NAMES = frozenset("article articlebody entry post story".split())
# Modifier classes such as "has-sidebar" or "category-social" do not describe the element's own role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<![a-z])(?:has|with|and|no|tag|category)[-_]\S*"
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

_ASIDE = -2
_FURNITURE = -1
_UNNAMED = 0
_COLUMN = 1
_ARTICLE = 2


@lru_cache(1 << 14)
def _classify_region(tag: str, labels: str, outer: int) -> int:
    """Classify an element's region from its tag, its labels and its parent's region ``outer``."""
    if outer == _ASIDE or tag in ("html", "body"):
        return outer
    names = {
        tag,
        *map(
            str.lower,
            _NAME_TOKEN_PATTERN.findall(_MODIFIER_CLASS_PATTERN.sub("", labels)),
        ),
    }
    if names & _ASIDE_NAMES:
        return _ASIDE
    if tag == "article" and not names & {"sponsored", "teaser"}:
        return _ARTICLE
    if names & _BOILERPLATE_NAMES or (
        "header" in names and outer != _ARTICLE and not names & _ARTICLE_NAMES
    ):
        return _FURNITURE
    # A form or layout element may wrap the whole page, so an article nested in boilerplate is still an article.
    if names & _ARTICLE_NAMES:
        return _ARTICLE
    if tag == "main" or (names & _MAIN_CONTENT_NAMES and outer != _FURNITURE):
        return max(outer, _COLUMN)
    return outer


@dataclass(slots=True)
class _Element:
    tag: str
    region: int
    unseen: bool
    first_block: int
    kind: int = 0
    position: tuple[int, int] = (0, 0)
    prose: float = 0


class Block(NamedTuple):
    text: str
    words: int
    link_density: float
    region: int
    kind: int
    tag: str
    depth: int


class _BlockParser(HTMLParser):
    """Single-pass parser that collects ``blocks`` and finds ``core``, the block range of the top-scoring container.

    ``furniture`` holds the block range and source position of each element marked up as boilerplate. The element at
    ``misnamed_position`` skips classification and inherits its parent's region.
    """

    def __init__(self, misnamed_position: tuple[int, int] | None = None) -> None:
        super().__init__()
        self._misnamed = misnamed_position
        self.furniture: list[tuple[range, tuple[int, int]]] = []
        self.blocks: list[Block] = []
        self.core = range(0)
        self.core_region = _UNNAMED
        self._core_score = 0.0
        self._open = [_Element("", _UNNAMED, False, 0)]
        self._open_tags = Counter()
        self._last_span = range(0)
        self._headlines: set[int] = set()
        self._parts: list[str] = []
        self._linked_chars = 0
        self._in_link = False
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            if self._after_break:
                self._end_block()
            self._parts.append(" ")
            self._after_break = True
        elif tag == "a":
            self._in_link = any(name == "href" for name, _ in attrs)
        elif tag in _BLOCK_TAGS:
            self._end_block()
            while self._open[-1].tag in ("p", *_CLOSED_BY_SIBLING.get(tag, ())):
                self._close()

        labels, is_hidden = "", tag in _SKIPPED_TAGS
        for name, value in attrs:
            if name in ("class", "id", "role", "itemprop"):
                labels += f" {value}"
            is_hidden |= name == "hidden" or (
                name == "style" and bool(_HIDDEN_STYLE_PATTERN.search(value or ""))
            )
        if tag not in _VOID_TAGS and (
            tag in _BLOCK_TAGS or is_hidden or self._open_tags[tag]
        ):
            parent = self._open[-1]
            position = self.getpos()
            in_hidden_subtree = is_hidden or parent.unseen
            region = (
                parent.region
                if position == self._misnamed
                else _classify_region(tag, labels, parent.region)
            )
            self._open.append(
                _Element(
                    tag,
                    region,
                    in_hidden_subtree,
                    len(self.blocks),
                    _TAG_KINDS.get(tag, 0),
                    position,
                )
            )
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif tag in _BLOCK_TAGS:
            self._end_block()
        if self._open_tags[tag]:
            while self._close() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._parts.append(data)
            self._after_break &= data.isspace()
            if self._in_link:
                self._linked_chars += len(data.strip())

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class would raise an error."""
        return self.parse_bogus_comment(start, report)

    def _end_block(self) -> None:
        if not self._parts or self._open[-1].unseen:
            return
        if words := "".join(self._parts).split():
            text, element = " ".join(words), self._open[-1]
            # For languages written without spaces, estimate one word per ten characters.
            word_count = max(len(words), len(text) // 10)
            link_density = min(self._linked_chars / len(text), 1)
            region = max(element.region, _FURNITURE)
            self.blocks.append(
                Block(
                    text,
                    word_count,
                    link_density,
                    region,
                    element.kind,
                    element.tag,
                    len(self._open),
                )
            )
            if element.region >= _UNNAMED:
                element.prose += word_count * (1 - link_density)
                if element.tag == "h1" and link_density < 1:
                    self._headlines.add(len(self.blocks) - 1)
            self._in_link = False
        self._parts, self._linked_chars = [], 0

    def _close(self) -> str:
        """Pop and score the current element, and return its tag.

        Its prose word count is added to its parent's, at half weight if it groups several children outside an article.
        """
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        span = range(element.first_block, len(self.blocks))
        is_article_like = element.region == _ARTICLE or (
            len(span) > 1 and element.first_block in self._headlines
        )
        score = (1 + element.region) * (
            4 * element.prose + 20 if is_article_like else element.prose
        )
        if element.prose and score >= self._core_score:
            self.core, self.core_region, self._core_score = span, element.region, score
        if self._open:
            should_downweight = (
                len(span) > 1
                and span != self._last_span
                and self._open[-1].region != _ARTICLE
            )
            self._open[-1].prose += (
                element.prose / 2 if should_downweight else element.prose
            )
            if element.region == _FURNITURE < self._open[-1].region:
                self.furniture.append((span, element.position))
        self._last_span = span or self._last_span
        return element.tag

    def close(self) -> None:
        super().close()
        while self._open:
            self._end_block()
            self._close()


# Python's int() rejects thousands of digits. An out-of-range reference stays out of range when truncated to eight.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


def _parse_html(
    html: str, misnamed_position: tuple[int, int] | None = None
) -> _BlockParser:
    """Parse ``html`` into text blocks.

    Some sites wrap the whole page in a form. If a boilerplate element contains a headline and nearly all blocks, the
    page is parsed again without treating that element as boilerplate.
    """
    parser = _BlockParser(misnamed_position)
    parser.feed(html)
    parser.close()
    for span, position in parser.furniture if misnamed_position is None else ():
        if len(span) > max(2, 0.8 * len(parser.blocks)) and any(
            parser.blocks[i].kind == _TAG_KINDS["h1"] for i in span
        ):
            return _parse_html(html, position)
    return parser


def _prose_similarity_features(blocks: list[Block], core: range) -> list[tuple]:
    """Compute features comparing each block's tag, depth and position with the main content in ``core``.

    Even without semantic markup, body paragraphs tend to share the same tag and depth.
    """
    words_by_style = Counter()
    words_by_headline = Counter()
    last_index_by_style = {}
    headline_index = core.start
    for i in core:
        block = blocks[i]
        if block.region >= _UNNAMED:
            headline_index = i if block.tag == "h1" else headline_index
            prose_words = block.words * (1 - block.link_density)
            words_by_style[block.tag, block.depth] += prose_words * (block.tag != "h1")
            words_by_headline[headline_index] += prose_words
            last_index_by_style[block.tag, block.depth] = i
    tag, depth = max(words_by_style, key=words_by_style.get, default=("", 0))
    start = max(words_by_headline, key=words_by_headline.get, default=0)
    end = last_index_by_style.get((tag, depth), -1)
    return [
        (block.tag == tag, block.depth - depth, i < start, i > end)
        for i, block in enumerate(blocks)
    ]


def flatten(html: str) -> tuple[list[str], list[tuple]]:
    """Return the text and :data:`FEATURES` of each visible block in page order. Malformed HTML is parsed best-effort.

    Character references are decoded and whitespace is collapsed. One ``<br>`` becomes a space; two in a row end a block.
    """
    page = _parse_html(_OVERLONG_CHARREF_PATTERN.sub(r"&#\1", html))
    has_menu = any(
        block.link_density > 0.5 and block.region == _UNNAMED for block in page.blocks
    )
    core_has_menu = (
        has_menu and page.core_region == _UNNAMED and len(page.core) == len(page.blocks)
    )
    text_stats = [
        (0, 0),
        *((block.words, block.link_density) for block in page.blocks),
        (0, 0),
    ]
    similarity_features = _prose_similarity_features(page.blocks, page.core)
    return [block.text for block in page.blocks], [
        (
            *text_stats[i + 1],
            *text_stats[i],
            *text_stats[i + 2],
            block.region,
            page.core_region - block.region,
        )
        + (i in page.core, core_has_menu, block.kind, *similarity_features[i])
        for i, block in enumerate(page.blocks)
    ]
