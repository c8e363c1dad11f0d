"""Parse an HTML page into flat text blocks, each with a word count, a link density and a zone."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# Page zones that a block can belong to:
#   FURNITURE  inside an element marked as boilerplate, such as a menu or an advert
#   OUTSIDE    outside the article, on a page with article markup
#   MARGIN     outside the element with the most text, on a page without article markup
#   FLAT       on a page with no distinguishing structure
#   CORE       inside the element with the most text, on a page without article markup
#   ARTICLE    inside an element marked as an article
FURNITURE, OUTSIDE, MARGIN, FLAT, CORE, ARTICLE = range(6)

# HTML tags grouped by purpose, and the class, id and role keywords that indicate boilerplate.
_NON_CONTENT_TAGS = frozenset(
    "button canvas iframe noscript object select svg template".split()
)
_TEXT_BLOCK_TAGS = frozenset(
    "address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre ul".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_CONTAINER_TAGS = _BOILERPLATE_TAGS.union(
    "article center details div fieldset form main section summary table td th tr".split()
)
_BOILERPLATE_KEYWORDS = _BOILERPLATE_TAGS.union(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright disclaimer foot form gdpr masthead
    modal navbar navigation newsletter notice pager pagination popup promo related replies reply
    share side sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
_ARTICLE_KEYWORDS = frozenset("article entry post story".split())

# Matches a comment, a raw text element, a tag or a declaration. Each may extend to the end of the
# input, so no match fails after a long scan and malformed pages also parse in linear time.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(?P<raw>script|style|textarea|title)(?=[\s>]).*?(?:</(?P=raw)\s*>|\Z)
    | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')?)*)>?
    | <[!?/][^>]*>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Python raises an error when parsing integers with thousands of digits.
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{99,};?")

# Main container scoring: the word bonus for a headline, and the weight of text one level deeper.
_MAX_HEADLINE_WORDS = 25
_NESTED_SHARE = 0.6


class TextBlock(NamedTuple):
    """The text between two block-level tags or line breaks."""

    text: str
    words: int
    link_density: float
    headline: bool
    zone: int


def parse_text_blocks(html: str) -> list[TextBlock]:
    """Return the page's blocks in order, with HTML entities decoded and whitespace normalised."""
    page, pos = _PageBuilder(), 0
    for markup in _MARKUP.finditer(html):
        page.add_text(html[pos : markup.start()])
        pos = markup.end()
        if markup["closing"]:
            page.end_tag(markup["tag"].lower())
        elif markup["tag"]:
            page.start_tag(markup["tag"].lower(), markup["attributes"])
    page.add_text(html[pos:])
    page.end_block()
    _assign_zones(page)
    is_flat = all(element.zone == CORE for _, element in page.blocks)
    return [
        block._replace(zone=FLAT if is_flat else element.zone)
        for block, element in page.blocks
    ]


@dataclass(eq=False, slots=True)
class _Element:
    tag: str
    parent: "_Element | None" = None
    # The nearest ancestor that is not a text block element (paragraph, heading, list, etc.).
    container: "_Element | None" = None
    furniture: bool = False
    unseen: bool = False
    # Whether the element contains an h1 or the page's main element.
    holds_headline: bool = False
    # Number of non-link words in the element, including its descendants.
    words: int = 0
    zone: int = MARGIN


class _PageBuilder:
    """Accumulates text blocks and their enclosing elements during parsing."""

    def __init__(self):
        self.elements = [_Element("")]
        self.blocks: list[tuple[TextBlock, _Element]] = []
        self._open = self.elements[0]
        self._open_tags = Counter()
        self._text = []
        self._link_text = []
        self._in_link = False

    def start_tag(self, tag: str, attributes: str):
        if tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag in ("br", "hr"):
            self.end_block()
        elif tag in _NON_CONTENT_TAGS and not attributes.endswith("/"):
            self._push(_Element(tag, unseen=True))
        elif tag in _TEXT_BLOCK_TAGS or tag in _CONTAINER_TAGS:
            self.end_block()
            if self._open.tag == "p" or (
                self._open.tag == tag and tag in ("li", "td", "th")
            ):
                self.end_tag(self._open.tag)
            in_article = self._open_tags["article"] + self._open_tags["main"] > 0
            self._push(
                _Element(tag, furniture=_is_boilerplate(tag, attributes, in_article))
            )

    def end_tag(self, tag: str):
        if tag == "a":
            self._in_link = False
        elif self._open_tags[tag]:
            if tag not in _NON_CONTENT_TAGS:
                self.end_block()
                self._in_link = False
            closed_tag = None
            while closed_tag != tag:
                closed_tag, self._open = self._open.tag, self._open.parent
                self._open_tags[closed_tag] -= 1

    def add_text(self, text: str):
        if text and not self._open.unseen:
            self._text.append(unescape(_OVERLONG_REFERENCE.sub("\ufffd", text)))
            if self._in_link:
                self._link_text.append(self._text[-1])

    def end_block(self):
        if not self._text or self._open.unseen:
            return
        words = "".join(self._text).split()
        num_link_words = len(" ".join(self._link_text).split())
        self._text, self._link_text = [], []
        if not words:
            return
        element = self._open
        num_link_words = min(num_link_words, len(words))
        block = TextBlock(
            " ".join(words),
            len(words),
            num_link_words / len(words),
            element.tag == "h1",
            MARGIN,
        )
        self.blocks.append((block, element))
        element.words += len(words) - num_link_words
        element.holds_headline |= block.headline

    def _push(self, element: _Element):
        parent = element.parent = self._open
        element.container = (
            parent.container if parent.tag in _TEXT_BLOCK_TAGS else parent
        )
        element.unseen |= parent.unseen
        self.elements.append(element)
        self._open = element
        self._open_tags[element.tag] += 1


def _is_boilerplate(tag: str, attributes: str, in_article: bool) -> bool:
    keywords = {tag}
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name == "hidden" or (
            name == "style" and re.search(r"display:\s*none", value)
        ):
            return True
        if name in ("class", "id", "role"):
            keywords.update(
                word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", value)
            )
    if in_article or keywords & _ARTICLE_KEYWORDS:
        keywords.discard("header")
    return not keywords.isdisjoint(_BOILERPLATE_KEYWORDS)


def _find_main_container(page: _PageBuilder) -> _Element:
    """Return the container with the most non-link text in itself or its direct child containers."""
    scores = Counter({page.elements[0]: 0})
    for block, element in page.blocks:
        if not element.furniture:
            score = (block.words + _MAX_HEADLINE_WORDS * block.headline) * (
                1 - block.link_density
            )
            nearest = element.container if element.tag in _TEXT_BLOCK_TAGS else element
            scores[nearest] += score
            if nearest.container:
                scores[nearest.container] += _NESTED_SHARE * score
    return max(scores, key=scores.get)


def _assign_zones(page: _PageBuilder) -> None:
    root, *descendants = page.elements
    for element in reversed(descendants):
        element.parent.words += element.words
        element.parent.holds_headline |= element.holds_headline or element.tag == "main"
    for element in descendants:
        # A form or an element with a class such as "with-sidebar" may wrap the whole page.
        wraps_page = element.holds_headline and element.words > root.words / 2
        if wraps_page and element.tag not in _BOILERPLATE_TAGS:
            element.furniture = False
        element.furniture |= element.parent.furniture
    content = [element for element in descendants if not element.furniture]
    articles = [
        element for element in content if element.tag == "article" and element.words
    ]
    articles = articles or [
        element for element in content if element.tag == "main" and element.words
    ]
    if articles:
        root.zone, max_words = OUTSIDE, max(element.words for element in articles)
        zone_overrides = {
            article: ARTICLE
            for article in articles
            if article.holds_headline or article.words > max_words / 2
        }
    else:
        zone_overrides = {_find_main_container(page): CORE}
    root.zone = zone_overrides.get(root, root.zone)
    for element in descendants:
        element.zone = (
            FURNITURE
            if element.furniture
            else zone_overrides.get(element, element.parent.zone)
        )
