"""Parse HTML, including malformed markup, into a flat list of visible text blocks."""

import re
from collections import Counter
from enum import IntEnum
from html.parser import HTMLParser
from typing import NamedTuple


class Zone(IntEnum):
    """A block's page region, inferred from markup. Higher values are more likely main content."""

    FURNITURE = 0
    UNMARKED = 1
    MAIN = 2
    ARTICLE = 3


class Block(NamedTuple):
    """A contiguous run of text, with the `tag` of its enclosing element."""

    text: str
    words: int
    linked_words: int
    tag: str
    zone: Zone


# Elements that break the flow of text, have no content, or have content that is not read as text.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre
    section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li td th".split())

# Elements, roles and class name keywords that indicate boilerplate or main content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog footer header masthead menu modal nav
    navbar navigation newsletter notice pagination popup promo related replies search share sidebar
    social sponsor sponsored subscribe widget""".split()
)
_CONTENT_WORDS = frozenset("article articlebody content entry main post story".split())

# Classes such as "has-sidebar" or "tag-cookies" do not identify the element's own role.
_DESCRIPTIVE_CLASS = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
_NAME_WORD = re.compile("[a-z]+")
_DISPLAY_NONE = re.compile(r"display\s*:\s*none", re.IGNORECASE)
# Python's integer string conversion limit rejects numbers with thousands of digits.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")


class _Element(NamedTuple):
    tag: str
    zone: Zone
    hidden: bool
    furniture_tag: str | None


def extract_text_blocks(html: str) -> list[Block]:
    """Return non-empty blocks in page order, with entities decoded and whitespace collapsed."""
    parser = _BlockReader()
    parser.feed(_OVERLONG_CHAR_REFERENCE.sub("�", html))
    parser.close()
    parser.end_block()
    return parser.blocks


class _BlockReader(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [_Element("", Zone.UNMARKED, False, None)]
        self._open_tags: Counter[str] = Counter()
        self._link_depth = 0
        self._text: list[str] = []
        self._linked: list[str] = []

    def handle_starttag(self, tag, attrs):
        attributes = dict(attrs)
        if tag in _BLOCK_TAGS:
            self.end_block()
            if self._open[-1].tag == "p":
                self._leave()
            if (
                tag in _IMPLICITLY_CLOSED_TAGS
                and self._open[-1].tag in _IMPLICITLY_CLOSED_TAGS
            ):
                self._leave()
        elif tag == "a":
            self._link_depth = len(self._open) if "href" in attributes else 0
        hidden = tag in _IGNORED_TAGS or _is_hidden(tag, attributes)
        if (
            hidden or tag in _BLOCK_TAGS or self._open_tags[tag]
        ) and tag not in _VOID_TAGS:
            self._open.append(
                _create_child_element(self._open[-1], tag, attributes, hidden)
            )
            self._open_tags[tag] += 1

    def handle_endtag(self, tag):
        if tag in _BLOCK_TAGS:
            self.end_block()
        elif tag == "a":
            self._link_depth = 0
        while self._open_tags[tag] and self._leave() != tag:
            pass

    def handle_data(self, data):
        if not self._open[-1].hidden:
            self._text.append(data)
            if self._link_depth:
                self._linked.append(data)

    def parse_marked_section(self, i, report=1):
        # Treat these as comments, as browsers do. The base class raises on an unknown keyword.
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        """Flush the buffered text into a block. Does nothing inside a hidden element."""
        parent = self._open[-1]
        if parent.hidden or not self._text:
            return
        if words := "".join(self._text).split():
            n_linked = min(len(" ".join(self._linked).split()), len(words))
            self.blocks.append(
                Block(" ".join(words), len(words), n_linked, parent.tag, parent.zone)
            )
        self._text, self._linked = [], []

    def close(self):
        super().close()
        while self._open[-1].hidden:
            self._leave()

    def _leave(self) -> str:
        if self._open[-1].tag in _BLOCK_TAGS:
            self.end_block()
        tag = self._open.pop().tag
        self._open_tags[tag] -= 1
        if len(self._open) < self._link_depth:
            self._link_depth = 0
        return tag


def _is_hidden(tag: str, attributes: dict[str, str | None]) -> bool:
    # Whole pages are often hidden until their scripts have run.
    if not attributes or tag in ("html", "body"):
        return False
    return "hidden" in attributes or bool(
        _DISPLAY_NONE.search(attributes.get("style") or "")
    )


def _create_child_element(
    parent: _Element, tag: str, attributes: dict, hidden: bool
) -> _Element:
    zone = _infer_zone(tag, attributes, parent.zone)
    hidden = hidden or parent.hidden
    if parent.zone is Zone.FURNITURE:
        # An article inside boilerplate is a teaser or a comment, but a form may wrap a whole page.
        if not (
            tag == "main" or parent.furniture_tag == "form" and zone > Zone.UNMARKED
        ):
            boilerplate_tag = tag if zone is Zone.FURNITURE else parent.furniture_tag
            return _Element(tag, Zone.FURNITURE, hidden, boilerplate_tag)
    elif zone is Zone.FURNITURE:
        return _Element(tag, zone, hidden, tag)
    return _Element(tag, max(zone, parent.zone), hidden, None)


def _infer_zone(tag: str, attributes: dict, parent_zone: Zone) -> Zone:
    words = set()
    if attributes and tag not in ("body", "main"):
        names = " ".join(
            attributes.get(name) or "" for name in ("class", "id", "role", "itemprop")
        )
        words.update(_NAME_WORD.findall(_DESCRIPTIVE_CLASS.sub("", names.lower())))
    boilerplate_hints = words & _BOILERPLATE_WORDS | {tag} & _BOILERPLATE_TAGS
    # A header inside an article holds the title, so it is not boilerplate.
    if boilerplate_hints and not (
        parent_zone is Zone.ARTICLE and boilerplate_hints == {"header"}
    ):
        return Zone.FURNITURE
    if tag == "article":
        return Zone.ARTICLE
    return Zone.MAIN if tag == "main" or words & _CONTENT_WORDS else Zone.UNMARKED
