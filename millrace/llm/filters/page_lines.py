"""Parse HTML into text lines using the standard library's parser, without building a DOM tree.

A line is the text between two block boundaries, regardless of line breaks in the source.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser


def _word_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML tag categories: void elements, elements whose content is ignored, prose blocks, elements
# that only structure prose, block containers, and page boilerplate.
_VOID_TAGS = _word_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_IGNORED_TAGS = _word_set(
    "audio button canvas iframe noscript object script select style svg template textarea title"
    " video"
)
_PROSE_TAGS = _word_set("p h1 h2 h3 h4 h5 h6 pre blockquote")
_STRUCTURE_TAGS = _word_set(
    "address br caption dd dl dt figcaption figure hgroup hr li ol summary tbody tfoot th thead tr"
    " ul"
)
_CONTAINER_TAGS = _word_set(
    "article body center details div fieldset html main section table td"
)
_BOILERPLATE_TAGS = _word_set("aside dialog footer form header menu nav")
_BLOCK_TAGS = _PROSE_TAGS | _STRUCTURE_TAGS | _CONTAINER_TAGS | _BOILERPLATE_TAGS

# Maps elements with an optional end tag to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    "p": _BLOCK_TAGS - {"br"},
}

# Keywords in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = _word_set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies dialog disqus footer header masthead menu"
    " modal nav navbar navigation newsletter notice pagination popup promo related replies share"
    " sharing sidebar social sponsor sponsored subscribe toolbar"
)
# Modifier classes such as `has-sidebar` or `tag-ads` describe the layout or topic, not the element.
_MODIFIER_CLASS = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z0-9]+")
_DISPLAY_NONE = re.compile(r"display\s*:\s*none", re.IGNORECASE)
# Character references far outside the Unicode range, which may exceed Python's int parsing limit.
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element with its line range and the state inherited from its ancestors.

    Elements share a template `slot` if they have the same path of tags and classes from the root.
    """

    tag: str
    first_line: int
    end_line: int | None = None
    slot: int = 0
    unread: bool = False
    framing: bool = False
    linked: bool = False
    block: Element | None = None
    container: Element | None = None
    article: Element | None = None
    main: Element | None = None


@dataclass(slots=True)
class Line:
    """A line of text with its enclosing block and the number of tags since the previous line."""

    text: str
    link_length: int
    tags: int
    block: Element


def parse_page_lines(html: str, main_tag: str = "main") -> list[Line]:
    """Return the lines of visible text in document order. Malformed HTML is parsed best-effort.

    A `main_tag` element is never treated as boilerplate, regardless of its ancestors.
    """
    parser = _LineParser(main_tag)
    parser.feed(_OVERLONG_REFERENCE.sub("\ufffd", html))
    parser.close()
    return parser.lines


class _LineParser(HTMLParser):
    def __init__(self, main_tag: str):
        super().__init__()
        self._main_tag = main_tag
        root = Element("", first_line=0)
        root.block = root.container = root
        self.lines: list[Line] = []
        self._open = [root]
        self._open_tags = Counter()
        self._slots: dict[tuple, int] = {}
        self._parts: list[str] = []
        self._link_length = self._tags = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and not self._open[-1].unread:
            self._end_line()
        while tag in _IMPLICITLY_CLOSED_BY.get((block := self._open[-1].block).tag, ()):
            if self._open[-1].unread and not block.unread:
                break
            self._end_element(block.tag)
        self._tags += 1
        if tag not in _VOID_TAGS:
            self._open.append(self._element(tag, dict(attrs)))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if self._open_tags[tag]:
            self._end_element(tag)
        elif tag in _BLOCK_TAGS:
            self._end_line()

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.unread and element.framing == element.block.framing:
            self._parts.append(data)
            self._link_length += len(data.strip()) if element.linked else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip `<![...>` as browsers do; the base class raises on unknown section names."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_line()

    def _element(self, tag: str, attrs: dict[str, str | None]) -> Element:
        parent = self._open[-1]
        is_hidden = "hidden" in attrs or _DISPLAY_NONE.search(attrs.get("style") or "")
        is_main = tag == self._main_tag or attrs.get("role") == "main"
        path = parent.slot, tag, *(attrs.get("class") or "").split()[:1]
        element = Element(
            tag,
            first_line=len(self.lines),
            slot=self._slots.setdefault(path, len(self._slots) + 1),
            unread=parent.unread or tag in _IGNORED_TAGS or bool(is_hidden),
            framing=not is_main
            and (parent.framing or _is_boilerplate(tag, attrs, parent)),
            linked=parent.linked or tag == "a" and "href" in attrs,
            container=(
                parent.block
                if parent.block.tag in _CONTAINER_TAGS
                else parent.block.container
            ),
        )
        element.block = element if tag in _BLOCK_TAGS else parent.block
        element.article = parent.article or (element if tag == "article" else None)
        element.main = element if is_main else parent.main
        return element

    def _end_element(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with any unclosed descendants."""
        while True:
            element = self._open[-1]
            if element.block is element and not element.unread:
                self._end_line()
            self._open.pop()
            self._open_tags[element.tag] -= 1
            element.end_line = len(self.lines)
            if element.tag == tag:
                return

    def _end_line(self) -> None:
        if not self._parts:
            return
        if text := " ".join("".join(self._parts).split()):
            self.lines.append(
                Line(text, self._link_length, self._tags, self._open[-1].block)
            )
            self._tags = 0
        self._parts, self._link_length = [], 0


def _is_boilerplate(tag: str, attrs: dict[str, str | None], parent: Element) -> bool:
    """Check whether the tag or attributes indicate boilerplate. Article headers are exempt."""
    if tag in ("html", "body") or not (attrs or tag in _BOILERPLATE_TAGS):
        return False
    # Classes in code blocks are for syntax highlighting, and heading ids just repeat the heading.
    if parent.block.tag == "pre":
        return False
    attr_names = ("class", "role") if tag in _PROSE_TAGS else ("class", "role", "id")
    attr_text = _MODIFIER_CLASS.sub(
        "", " ".join(attrs.get(name) or "" for name in attr_names)
    )
    words = {
        word.lower().rstrip("0123456789") for word in _NAME_WORD.findall(attr_text)
    }
    markers = words & _BOILERPLATE_KEYWORDS | {tag} & _BOILERPLATE_TAGS
    return bool(markers - {"header"} if parent.article or parent.main else markers)
