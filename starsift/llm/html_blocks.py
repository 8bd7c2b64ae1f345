"""Fault-tolerant HTML parsing into an element tree and blocks of visible text."""

import html
import re
from dataclasses import dataclass
from functools import lru_cache

from starsift.functions.names import BYTE_ORDER_MARK

# Tags grouped by their role in a page.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre
    search section summary table tbody td tfoot th thead tr ul""".split()
)
_BREAK_TAGS = frozenset(["br", "hr"])
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_RAW_TEXT_TAG_PATTERN = "script|style|title|textarea|noscript|iframe|noembed|noframes"
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
_CONTENT_TAGS = frozenset(["article", "main"])
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CAPTION_TAGS = HEADING_TAGS | {"th", "thead"}

# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in class, id and role values that indicate boilerplate or main content.
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb
    breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies
    copyright dialog disclaimer discussion disqus foot footer gdpr header login masthead menu modal
    nav navbar navigation newsletter notice overlay pager pagination paywall popup promo
    recommended related replies reply respond search share sharing side sidebar signup skip social
    sponsor sponsored subscribe toolbar topbar trending widget""".split()
)
# Boilerplate keywords that remain unambiguous inside a compound word, such as "cookiebar".
_COMPOUND_BOILERPLATE_PATTERN = re.compile(
    "(advert|breadcrumb|comment(?!ar)|cookie|footer|newsletter|sidebar).*"
    "|.*(comments|footer|menu|nav|siteheader)"
)
_CONTENT_WORDS = frozenset("article content entry main post prose story".split())
# A class with one of these prefixes describes the layout, such as "has-sidebar".
_LAYOUT_WORDS = frozenset("category has no tag with without".split())

_ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_TOKEN_PATTERN = re.compile(
    rf"""(?P<text>(?:[^<]++|<(?![a-z!?/]))++)
    | <(?P<raw>{_RAW_TEXT_TAG_PATTERN})(?=[\s/>]){_ATTRIBUTE_LIST_PATTERN}(?<!/)>.*?(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z)
    | <(?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTE_LIST_PATTERN})>?
    | <!--(?:-?>|.*?(?:--!?>|\Z))
    | <[!?/][^>]*+>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NUMERIC_CHAR_REF_PATTERN = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass(frozen=True, slots=True)
class ElementHints:
    """Classification hints derived from an element's tag and attributes."""

    hidden: bool
    furniture: bool
    article: bool
    content: bool
    link: bool
    classes: str


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element. Inline elements only affect text visibility and link density."""

    tag: str
    hints: ElementHints
    parent: int
    depth: int


@dataclass(frozen=True, slots=True)
class Block:
    """The text between two block boundaries, with the index of its innermost element."""

    text: str
    element: int
    link_share: float


def _extract_name_words(tag: str, attributes: dict[str, str]) -> set[str]:
    """Extract role keywords from attributes. Heading ids are skipped, as they are just slugs."""
    if tag in ("html", "body"):
        return set()
    is_caption, words = tag in _CAPTION_TAGS, set()
    for key in (
        ("class", "role", "itemprop")
        if is_caption
        else ("class", "id", "role", "itemprop")
    ):
        for name in attributes.get(key, "").split():
            parts = [part.lower() for part in _NAME_WORD_PATTERN.findall(name)]
            if _LAYOUT_WORDS.isdisjoint(parts[:-1]):
                words.update(parts)
    return words - {"header"} if is_caption else words


@lru_cache(maxsize=4096)
def _parse_hints(tag: str, attribute_text: str) -> ElementHints:
    attributes = {
        name.lower(): "".join(values)
        for name, *values in _ATTRIBUTE_PATTERN.findall(attribute_text)
    }
    words = _extract_name_words(tag, attributes)
    return ElementHints(
        hidden=tag in _NON_TEXT_TAGS
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))),
        furniture=tag in _BOILERPLATE_TAGS
        or not _BOILERPLATE_WORDS.isdisjoint(words)
        or any(map(_COMPOUND_BOILERPLATE_PATTERN.fullmatch, words)),
        article=tag in _CONTENT_TAGS or attributes.get("role") in _CONTENT_TAGS,
        content=not _CONTENT_WORDS.isdisjoint(words),
        link=tag == "a" and "href" in attributes,
        classes=attributes.get("class", ""),
    )


def _unescape_html(text: str) -> str:
    """Decode character references, truncating decimal ones to eight significant digits.

    Python rejects integers with thousands of digits, and eight already exceed the Unicode range.
    """
    return (
        html.unescape(_NUMERIC_CHAR_REF_PATTERN.sub(r"&#\1", text))
        if "&" in text
        else text
    )


class Page:
    """A parsed page: ``blocks`` in document order and ``elements`` with parents before children."""

    def __init__(self, markup: str):
        self.elements = [Element("", _parse_hints("", ""), 0, 0)]
        self.blocks: list[Block] = []
        # Stack of open tags: (tag, innermost block element index, is_hidden, is_link).
        self._open = [("", 0, False, False)]
        self._open_counts: dict[str, int] = {}
        self._pieces: list[str] = []
        self._linked_chars = 0
        for text, _, slash, tag, attributes in _TOKEN_PATTERN.findall(
            markup.removeprefix(BYTE_ORDER_MARK)
        ):
            if text:
                self._add_text(text)
            elif slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._end_block()

    def _add_text(self, text: str) -> None:
        _, _, is_hidden, is_link = self._open[-1]
        if not is_hidden:
            self._pieces.append(text := _unescape_html(text))
            if is_link:
                self._linked_chars += len(text.strip())

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                link_density = min(1.0, self._linked_chars / len(text))
                self.blocks.append(Block(text, self._open[-1][1], link_density))
            self._pieces, self._linked_chars = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BREAK_TAGS:
            self._end_block()
            return
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self._end_block()
            tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
            while (
                open_tag := self.elements[self._open[-1][1]].tag
            ) == "p" or open_tag in tags_to_close:
                self._end(open_tag)
        elif tag == "a":
            self._end(tag)
        elif tag in _VOID_TAGS or attributes.endswith("/"):
            return
        hints = _parse_hints(tag, attributes)
        _, element_idx, is_hidden, is_link = self._open[-1]
        if is_block:
            self.elements.append(
                Element(tag, hints, element_idx, self.elements[element_idx].depth + 1)
            )
            element_idx = len(self.elements) - 1
        # Inside code, class names such as "comment" are for syntax highlighting, not boilerplate.
        in_code = self._open_counts.get("pre") or self._open_counts.get("code")
        is_link = (
            is_link or hints.link or (hints.furniture and not (is_block or in_code))
        )
        self._open.append((tag, element_idx, is_hidden or hints.hidden, is_link))
        self._open_counts[tag] = self._open_counts.get(tag, 0) + 1

    def _end(self, tag: str) -> None:
        """Close ``tag`` and any unclosed tags nested inside it."""
        if not self._open_counts.get(tag):
            if tag in ("p", "br"):
                self._end_block()
            return
        open_tag = None
        while open_tag != tag:
            open_tag = self._open[-1][0]
            if open_tag in _BLOCK_TAGS:
                self._end_block()
            self._open.pop()
            self._open_counts[open_tag] -= 1
