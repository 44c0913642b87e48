"""Parse an HTML page into visible text blocks linked to their DOM elements. Malformed markup is tolerated."""

import re
from collections import defaultdict
from html import unescape
from typing import NamedTuple

# HTML tags, grouped by how they affect text extraction.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big button cite code data del dfn em font i ins kbd label mark nobr q ruby s samp select "
    "small span strike strong sub sup svg time tt u var".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HIDDEN_TAGS = frozenset(
    "audio button canvas datalist noscript object select svg template video".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# Words in a class, id or role attribute that indicate boilerplate.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disclaimer footer gdpr header masthead menu modal nav navbar navigation newsletter "
    "notice pager pagination popup promo related replies reply share sharing sidebar signup social sponsor sponsored "
    "subscribe toolbar widget".split()
)
# Alongside one of these words, "header" refers to the article header rather than the page header.
ARTICLE_WORDS = frozenset("article entry post story".split())

# Maps a start tag to the open elements it implicitly closes when they are the innermost block.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
          | (?P<raw>script|style|textarea|title|iframe)(?=[\s/>]) [^>]*+>? (?P<inner>.*?)
            (?:</(?P=raw)\b[^>]*+>?|\Z)
          | (?P<end>/?) (?P<tag>[a-z][^\s/>]*+) (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+) >?
          | [!?/][^>]*+>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
# A numeric character reference long enough to risk exceeding Python's integer parsing limit.
_OVERSIZED_CHARREF_PATTERN = re.compile("&#[0-9]{1000,};?")
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Element:
    """A DOM node. ``box`` is the innermost block element enclosing its text, which may be the node itself."""

    def __init__(self, tag: str, attributes: str, parent: "Element | None"):
        self.tag, self.parent = tag, parent
        self.depth = parent.depth + 1 if parent else 0
        self.box = parent.box if tag in INLINE_TAGS else self
        self.is_link = bool(parent and parent.is_link)
        self.is_unseen = tag in HIDDEN_TAGS or bool(parent and parent.is_unseen)
        self.is_article = tag in ("article", "main")
        self.is_furniture = tag in BOILERPLATE_TAGS
        if attributes:
            self._read(
                {
                    name.lower(): "".join(value)
                    for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
                }
            )

    def _read(self, attributes: dict[str, str]) -> None:
        self.is_link |= self.tag == "a" and "href" in attributes
        self.is_unseen |= "hidden" in attributes or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        )
        self.is_article |= attributes.get("role") in ("main", "article")
        names = " ".join(
            [attributes[name] for name in ("class", "id", "role") if name in attributes]
        )
        words = set(map(str.lower, _NAME_WORD_PATTERN.findall(names)))
        self.is_furniture |= not BOILERPLATE_WORDS.isdisjoint(
            words - {"header"} if words & ARTICLE_WORDS else words
        )


class TextBlock(NamedTuple):
    """The text between two block boundaries, with its link density and enclosing element."""

    text: str
    link_share: float
    box: Element


class Page:
    """A parsed page with its ``title``, and its ``blocks`` and ``elements`` (root first) in document order."""

    def __init__(self, html: str):
        self.elements = [Element("", "", None)]
        self.blocks: list[TextBlock] = []
        self.title = ""
        self._current = self.elements[0]
        self._open = defaultdict(list)
        self._parts, self._linked = [], 0
        position = 0
        for markup in _MARKUP_PATTERN.finditer(html):
            if markup.start() > position:
                self._add_text(html[position : markup.start()])
            position = markup.end()
            is_end_tag, tag, attributes = markup.group("end", "tag", "attributes")
            if tag and (tag := tag.lower()) not in ("html", "head", "body"):
                self._end(tag) if is_end_tag else self._start(tag, attributes)
            elif not self.title and (markup["raw"] or "").lower() == "title":
                self.title = " ".join(unescape(markup["inner"]).split())
        self._add_text(html[position:])
        self._end_block()

    def _add_text(self, text: str) -> None:
        if not self._current.is_unseen:
            text = (
                unescape(_OVERSIZED_CHARREF_PATTERN.sub("\ufffd", text))
                if "&" in text
                else text
            )
            self._parts.append(text)
            if self._current.is_link:
                self._linked += len(text.strip())

    def _end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.blocks.append(
                    TextBlock(
                        text, min(1.0, self._linked / len(text)), self._current.box
                    )
                )
            self._parts, self._linked = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self._add_text(" ")
        elif tag == "hr":
            self._end_block()
        if tag in VOID_TAGS or (tag == "svg" and attributes.endswith("/")):
            return
        if tag == "a":
            self._end("a")
        elif (
            tag not in INLINE_TAGS
            and tag not in HIDDEN_TAGS
            and not self._inside_unseen_part()
        ):
            self._end_block()
            self._end("p")
            while self._current.box.tag in _IMPLICITLY_CLOSED_BY.get(tag, ()):
                self._end(self._current.box.tag)
        self._current = Element(tag, attributes, self._current)
        if self._current.is_unseen:
            self._current.box = self._current.parent.box
        self._open[tag].append(self._current)
        self.elements.append(self._current)

    def _inside_unseen_part(self) -> bool:
        return self._current.is_unseen and self._current.tag != "p"

    def _end(self, tag: str) -> None:
        """Close the innermost open element with this tag and its descendants. Formatting tags never close a block."""
        if not self._open[tag]:
            return
        element = self._open[tag][-1]
        if (
            tag in INLINE_TAGS
            and not element.is_link
            and element.box is not self._current.box
        ):
            return
        while self._current is not element.parent:
            closed = self._current
            if closed.box is closed:
                self._end_block()
            self._current = closed.parent
            self._open[closed.tag].pop()
