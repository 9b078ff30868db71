"""Parse possibly malformed HTML into blocks of visible text, each linked to its enclosing element."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from dataclasses import dataclass
from typing import NamedTuple

# Element categories from the HTML standard.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav
    ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_MARKUP_PATTERN = re.compile(
    r"""<!(?=--).*?(?:-->|\Z) | <[!?][^>]*+>?
    | <(/?)([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) >?""",
    re.DOTALL | re.VERBOSE,
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier classes such as `has-comments` or `tag-social` describe state or topic, not an element's role.
_MODIFIER_PATTERN = re.compile(r"(?<!\S)(?:has|no|with|without|tag|category)[-_]\S*")


@dataclass(eq=False)
class Element:
    """A block-level element, with lowercase tokens from its class, id, role and itemprop attributes."""

    tag: str
    names: frozenset[str]
    parent: Element | None
    id: str = ""


@dataclass
class Block:
    """A run of text between block-level tags, with its link density (fraction of text inside links)."""

    text: str
    link_share: float
    element: Element


class _OpenTag(NamedTuple):
    name: str
    element: Element
    linked: bool
    hidden: bool


class Page:
    """A parsed HTML page with its `title`, and its `blocks` and `elements` in document order.

    Inline elements that match any of `skipped_names` are treated as hidden and excluded.
    """

    def __init__(
        self, source: str, skipped_names: frozenset[str] = frozenset()
    ) -> None:
        self.title = ""
        self.elements = [Element("", frozenset(), None)]
        self.blocks: list[Block] = []
        self._skipped_names = skipped_names
        self._open = [_OpenTag("", self.elements[0], linked=False, hidden=False)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._parts: list[str] = []
        self._linked_chars = 0

        pos = 0
        while markup := _MARKUP_PATTERN.search(source, pos):
            self._add_text(source[pos : markup.start()])
            pos, tag = markup.end(), (markup[2] or "").lower()
            if markup[1]:
                self._end_tag(tag)
            elif tag in _RAW_TEXT_END_PATTERNS and not markup[3].endswith("/"):
                end_match = _RAW_TEXT_END_PATTERNS[tag].search(source, pos)
                if tag == "title" and not self.title:
                    self.title = " ".join(
                        _decode_entities(source[pos : end_match.start()]).split()
                    )
                pos = end_match.end()
            elif tag:
                self._start_tag(tag, markup[3])
        self._add_text(source[pos:])
        self._end_block()

    def _start_tag(self, tag: str, attribute_text: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while (open_tag := self._open[-1].element.tag) in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._end_tag(open_tag)
        if tag in _VOID_TAGS or (
            attribute_text.endswith("/") and tag not in _BLOCK_TAGS | {"a"}
        ):
            self._add_text(" " * (tag == "br"))
            return
        _, element, linked, hidden = self._open[-1]
        names, attrs = frozenset(), {}
        if attribute_text:
            attrs = {
                k.lower(): v.strip("\"'")
                for k, v in _ATTRIBUTE_PATTERN.findall(attribute_text)
            }
            name_text = " ".join(
                attrs.get(name, "") for name in ("class", "id", "role", "itemprop")
            )
            if attrs.get("aria-label", "").isalpha():
                name_text += " " + attrs["aria-label"]
            names = frozenset(
                map(
                    str.lower,
                    _NAME_PART_PATTERN.findall(_MODIFIER_PATTERN.sub("", name_text)),
                )
            )
            linked = linked or (tag == "a" and "href" in attrs)
            hidden |= "hidden" in attrs or bool(
                _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
            )
        if tag in _BLOCK_TAGS:
            element = Element(tag, names, element, attrs.get("id", ""))
            self.elements.append(element)
        else:
            hidden = hidden or tag in _SKIPPED_TAGS or bool(names & self._skipped_names)
        self._depths[tag].append(len(self._open))
        self._open.append(_OpenTag(tag, element, linked, hidden))

    def _end_tag(self, tag: str) -> None:
        if not self._depths[tag]:
            self._add_text(" " * (tag == "br" or tag in _BLOCK_TAGS))
            return
        depth = self._depths[tag][-1]
        if tag in _BLOCK_TAGS:
            self._end_block()
        elif (
            self._open[depth].element is not self._open[-1].element
            and tag not in _SKIPPED_TAGS
        ):
            return
        while len(self._open) > depth:
            self._depths[self._open.pop()[0]].pop()

    def _add_text(self, raw_text: str) -> None:
        _, _, linked, hidden = self._open[-1]
        if raw_text and not hidden:
            self._parts.append(_decode_entities(raw_text))
            self._linked_chars += len(self._parts[-1].strip()) if linked else 0

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            link_share = min(self._linked_chars / len(text), 1)
            self.blocks.append(Block(text, link_share, self._open[-1].element))
        self._parts, self._linked_chars = [], 0


def _decode_entities(raw_text: str) -> str:
    if "&#" in raw_text:
        # Truncate numeric references: int() rejects thousands of digits, and code points need at most seven.
        raw_text = re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", raw_text)
    return html.unescape(raw_text)
