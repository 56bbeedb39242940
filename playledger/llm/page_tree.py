"""Parse a web page into a tree of block elements, with node ids that are stable across the pages of a site."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

import xxhash

# Tags grouped by purpose: text flow, layout, hidden content and line breaks.
_FLOW_TAGS = frozenset(
    "blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre summary tr ul".split()
)
_LAYOUT_TAGS = frozenset(
    "address article aside center details dialog div fieldset footer form header hgroup main menu nav section table "
    "td th".split()
)
_HIDDEN_TAGS_PATTERN = (
    "button|iframe|noscript|script|select|style|svg|template|textarea|title"
)
_BREAK_TAGS = frozenset(["br", "hr"])

# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Tags, roles and class or id keywords that indicate boilerplate rather than main content.
BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies footer form header masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "promo related replies share sidebar social sponsor sponsored subscribe widget".split()
)

_TAG_BODY = r"""(?:=\s*"[^"]*+"|=\s*'[^']*+'|[^<>])*+"""
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?"
    rf"|<({_HIDDEN_TAGS_PATTERN})(?=[\s>]){_TAG_BODY}(?<!/)>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][^\s/<>]*+)({_TAG_BODY})(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile("[a-z]+")
_DISPLAY_NONE = re.compile(r"display\s*:\s*none")


@dataclass(slots=True)
class Element:
    """A block element. ``node`` is its id in the site style tree, and ``style`` hashes its layout children's labels."""

    tag: str
    label: str
    is_marked: bool = False
    children: list["Element"] = field(default_factory=list)
    node: int = 0
    parent: int = 0
    style: int = 0

    @property
    def is_flow(self) -> bool:
        """Whether this is a text flow element, which can occur any number of times, rather than a layout element."""
        return self.tag in _FLOW_TAGS

    @property
    def is_plain(self) -> bool:
        """Whether this is a text flow element without a class, id or role."""
        return self.is_flow and self.label == self.tag


class Page:
    """A parsed HTML page.

    ``elements`` is in document order, root first. ``blocks`` holds (element, text, link character count) tuples.
    """

    def __init__(self, host: str, html: str) -> None:
        self.elements = [Element("body", "body", node=short_hash(host))]
        self.blocks: list[tuple[Element, str, int]] = []
        self._open = [self.elements[0]]
        self._open_tags = Counter()
        self._run: list[str] = []
        self._in_link, self._linked = False, 0

        parts = _MARKUP.split(html)
        for text, closing, tag, attributes in zip(
            parts[::5], parts[2::5], parts[3::5], parts[4::5]
        ):
            self._add_text(text)
            if tag:
                self._add_tag(tag.lower(), bool(closing), attributes)
        self._add_text(parts[-1])
        self._end_block()
        for element in self.elements:
            if element.children:
                _assign_child_node_ids(element)

    def _add_text(self, text: str) -> None:
        if text:
            self._run.append(unescape(text))
            self._linked += len(self._run[-1]) if self._in_link else 0

    def _add_tag(self, tag: str, is_closing: bool, attributes: str) -> None:
        if tag == "a":
            self._in_link = not is_closing
        elif tag in _BREAK_TAGS:
            self._end_block()
        elif tag in _FLOW_TAGS or tag in _LAYOUT_TAGS:
            self._end_block()
            if not is_closing:
                self._start(tag, attributes)
            elif self._open_tags[tag]:
                while self._close() != tag:
                    pass

    def _start(self, tag: str, attributes: str) -> None:
        while (
            current_tag := self._open[-1].tag
        ) == "p" or current_tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._close()
        keywords, is_hidden = (
            _parse_attributes(attributes) if attributes else ([], False)
        )
        boilerplate_markers = _BOILERPLATE_WORDS.intersection(
            [tag, *keywords]
        ) | BOILERPLATE_TAGS.intersection([tag])
        if self._open_tags["article"]:
            boilerplate_markers -= {"header"}
        element = Element(
            tag, " ".join([tag, *keywords]), is_hidden or bool(boilerplate_markers)
        )
        self._open[-1].children.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1
        self.elements.append(element)

    def _close(self) -> str:
        tag = self._open.pop().tag
        self._open_tags[tag] -= 1
        self._in_link = False
        return tag

    def _end_block(self) -> None:
        if self._run:
            if text := " ".join("".join(self._run).split()):
                self.blocks.append((self._open[-1], text, min(self._linked, len(text))))
            self._run, self._linked = [], 0


def short_hash(text: str) -> int:
    """Return a hash that fits a signed long and is deterministic across processes."""
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1


def _parse_attributes(attributes: str) -> tuple[list[str], bool]:
    """Return an element's class, id and role keywords, without page-specific numbers, and whether it is hidden."""
    values = {
        name: "".join(value) for name, *value in _ATTRIBUTE.findall(attributes.lower())
    }
    keywords = _NAME_WORD.findall(
        " ".join(values.get(name, "") for name in ("class", "id", "role"))
    )
    return sorted(set(keywords)), "hidden" in values or bool(
        _DISPLAY_NONE.search(values.get("style", ""))
    )


def _assign_child_node_ids(element: Element) -> None:
    """Assign node ids under the parent's style. Layout children differ by position; flow children merge by label."""
    element.style = short_hash(
        "/".join(child.label for child in element.children if not child.is_flow)
    )
    position = 0
    for child in element.children:
        position += not child.is_flow
        node_key = (
            element.node,
            element.style,
            0 if child.is_flow else position,
            child.label,
            child.is_marked,
        )
        child.node, child.parent = short_hash(repr(node_key)), element.node
