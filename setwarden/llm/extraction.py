"""Main-text extraction from HTML by minimum-cut labelling.

A linear classifier scores each text block with its log-odds of being content, which sets the
capacity of its edge from the source or to the sink. Blocks that are adjacent, or close in the DOM,
are connected by weighted smoothness edges. The minimum cut is then the optimal labelling of the
page: a short or linked line inside an article is kept, and a lone paragraph among menus is dropped.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from setwarden.llm.columns import valid_utf8_text
from setwarden.llm.kernels.html_blocks import Block, Element, Page
from setwarden.llm.kernels.min_cut import label_by_min_cut

# Tags, and words in classes, ids and ARIA roles, that commonly indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
AD_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement promo sponsor sponsored".split()
)
BOILERPLATE_NAMES = AD_NAMES | frozenset(
    """alert aside banner breadcrumb breadcrumbs byline comment comments complementary consent
    contentinfo cookie cookies copyright dialog discussion disqus foot footer gdpr header legal
    login masthead menu modal nav navbar navigation newsletter notice pager pagination popup
    recommended related replies reply respond search share sharing side sidebar signup social
    subscribe tags toolbar topbar widget""".split()
)
# Prefixes and suffixes often attached to those words, as in `mainmenu` and `commentlist`.
_AFFIX_PATTERN = re.compile(
    r"^(?:main|page|site|sub|top)|(?:area|bar|box|form|links|list|wrap|wrapper)$"
)
CONTENT_NAMES = frozenset("article content entry main post story".split())
NOTICE_PATTERN = re.compile(
    r"cookie|all rights reserved|©|privacy policy|subscribe|sign in|advertisement"
)
AD_LABELS = frozenset(
    "advertisement sponsored anzeige werbung publicité publicidad".split()
)
# Headings, in English, German, French and Spanish, of the sections that follow an article.
BOILERPLATE_HEADING_PATTERN = re.compile(
    r"(?:\d+ |reader )?(?:comments?|replies|kommentare|commentaires|comentarios)(?: \(\d+\))?"
    r"|leave a (?:comment|reply)|related(?: articles| posts| stories)?|share this(?: \w+)?"
    r"|you (?:may|might) also like"
)
HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")

# Linear classifier weights: each feature's contribution to a block's log-odds of being content.
FEATURE_WEIGHTS = {
    "bias": -3.2,
    "in_furniture": -15.0,
    "under_furniture_heading": -15.0,
    "advert_label": -15.0,
    "in_article": 5.2,
    "in_named_content": 1.5,
    "beside_declared_content": -3.0,
    "in_reply": -8.0,
    "in_densest_element": 4.2,
    "link_share": -9.0,
    "length": 0.6,
    "ends_sentence": 0.5,
    "headline": 5.0,
    "notice": -2.0,
}
# Multiplier for the prose score of an element that also contains a headline.
HEADING_BONUS = 5
# Smoothness penalties for assigning different labels to two related blocks.
ADJACENT, SIBLINGS, COUSINS = 0.4, 1.0, 0.4


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add a `text` column with the main content of each full `html` page, one line per block.

    Character references are decoded and whitespace is collapsed. Unclosed and stray tags are
    repaired. A null, empty or all-boilerplate page produces an empty string. Rows are processed
    independently, without a shuffle, so duplicate rows produce the same text.
    """

    @F.arrow_udf("string")
    def extract(sources: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(source.as_py()) for source in sources], pa.string()
        )

    return pages.withColumn("text", extract(valid_utf8_text("html")))


def extract_page_text(source: str) -> str:
    """Return the text of the blocks in one page that the minimum cut labels as content."""
    page = Page(source.removeprefix("\ufeff"), AD_NAMES)
    margins = [
        round(
            100 * sum(FEATURE_WEIGHTS[name] * value for name, value in features.items())
        )
        for features in _extract_block_features(page)
    ]
    edges = ((a, b, round(100 * cost)) for a, b, cost in _smoothness(page.blocks))
    labels = label_by_min_cut(margins, edges)
    return "\n".join(
        block.text for block, is_content in zip(page.blocks, labels) if is_content
    )


def _extract_block_features(page: Page) -> Iterator[dict[str, float]]:
    layout = _PageLayout(page)
    article = layout.declared(_is_article)
    named_content = layout.declared(_has_content_markup)
    declared_content = article or named_content
    replies = layout.replies()
    densest = layout.densest(declared_content)
    n_headlines = sum(
        e.tag == "h1" and e not in layout.furniture for e in page.elements
    )
    for block, in_boilerplate_section in zip(
        page.blocks, _flag_boilerplate_sections(page)
    ):
        text, element = block.text, block.element
        is_title = element in article or text[:30] in page.title or n_headlines == 1
        is_headline = element.tag == "h1" and is_title
        is_content_heading = element in declared_content and (
            is_headline or layout.heads_section(element)
        )
        yield {
            "bias": 1,
            "in_furniture": element in layout.furniture and not is_content_heading,
            "under_furniture_heading": in_boilerplate_section,
            "advert_label": element.tag != "h1" and text[:20].lower() in AD_LABELS,
            "in_article": element in article,
            "in_named_content": element in named_content,
            "beside_declared_content": bool(declared_content)
            and element not in declared_content
            and not is_headline,
            "in_reply": element in replies and element not in article,
            "in_densest_element": element in densest,
            "link_share": block.link_share**2,
            "length": min(max(math.log2(len(text) / 40), -2), 3),
            "ends_sentence": text[-1] in '.!?…。"”',
            "headline": is_headline,
            "notice": len(text) < 200 and bool(NOTICE_PATTERN.search(text.lower())),
        }


def _flag_boilerplate_sections(page: Page) -> Iterator[bool]:
    """Yield, for each block, whether it falls under a boilerplate heading such as "3 comments".

    A section ends with the heading's parent, or at the next heading of the same or a higher level.
    """
    positions = {element: position for position, element in enumerate(page.elements)}
    last_descendant = dict(positions)
    for element in reversed(page.elements[1:]):
        last_descendant[element.parent] = max(
            last_descendant[element.parent], last_descendant[element]
        )
    heading_tag, section_range = "", range(0)
    for block in page.blocks:
        element = block.element
        if (
            positions[element] not in section_range
            or element.tag in HEADING_TAGS
            and element.tag <= heading_tag
        ):
            section_range = range(0)
            is_subheading = element.tag in HEADING_TAGS[1:]
            if is_subheading and BOILERPLATE_HEADING_PATTERN.fullmatch(
                block.text.lower().rstrip(":")
            ):
                heading_tag = element.tag
                section_range = range(
                    positions[element.parent], last_descendant[element.parent] + 1
                )
        yield bool(section_range)


def _smoothness(blocks: list[Block]) -> Iterator[tuple[int, int, float]]:
    """Yield weighted edges from each block to the previous block, sibling and cousin."""
    last_seen = {}
    for index, block in enumerate(blocks):
        if index:
            yield index - 1, index, ADJACENT
        parent = block.element.parent
        for ancestor_key in ((parent, SIBLINGS), (parent and parent.parent, COUSINS)):
            if ancestor_key in last_seen and not _is_page_root(ancestor_key[0]):
                yield last_seen[ancestor_key], index, ancestor_key[1]
            last_seen[ancestor_key] = index


class _PageLayout:
    """Detects the regions of a page. Each region is a set of elements and all their descendants."""

    def __init__(self, page: Page) -> None:
        self._page = page
        self._headlines = self._totals(lambda block: block.element.tag == "h1")
        self._firsts = self._first_blocks()
        self.furniture = self._find_furniture()
        self._prose = self._totals(
            lambda b: _prose(b) * (b.element not in self.furniture)
        )

    def declared(self, is_marked: Callable[[Element], bool]) -> set[Element]:
        """Return the subtree of the highest-scoring element marked as content, ignoring teasers."""
        candidates = (
            e for e in self._page.elements if is_marked(e) and e not in self.furniture
        )
        scores = {
            element: self._prose[element]
            * (HEADING_BONUS if self._headlines[element] else 1)
            for element in candidates
            if self._prose[element]
            > (0 if self._headlines[element] else self._prose[None] / 3)
        }
        return self._within({max(scores, key=scores.get)} if scores else set())

    def densest(self, declared_content: set[Element]) -> set[Element]:
        """Return the subtrees of the element with the most nearby prose and its similar siblings."""
        scores, headline_parents = Counter(), set()
        for block in self._page.blocks:
            element = block.element
            if element not in self.furniture and (
                not declared_content or element in declared_content
            ):
                parent = element.parent or element
                for container, weight in (
                    (element, 0.9),
                    (parent, 1),
                    (parent.parent or parent, 0.5),
                ):
                    scores[container] += weight * _prose(block)
                headline_parents |= {parent} if element.tag == "h1" else set()
        if not scores:
            return set()
        best = max(
            scores,
            key=lambda e: scores[e] * (HEADING_BONUS if e in headline_parents else 1),
        )
        if not best.names and best.tag != "section":
            return self._within({best})
        return self._within(
            {
                element
                for element in scores
                if _element_signature(element) == _element_signature(best)
            }
        )

    def replies(self) -> set[Element]:
        """Find unmarked reader comments: three or more similar divs with a byline and short text."""
        block_counts = self._totals(lambda block: 1)
        candidates = [
            element
            for element, first_block in self._firsts.items()
            if element.tag == "div"
            and 2 <= block_counts[element] <= 5
            and _is_byline(first_block)
        ]
        signature_counts = Counter(map(_element_signature, candidates))
        return self._within(
            {
                div
                for div in candidates
                if signature_counts[_element_signature(div)] >= 3
            }
        )

    def heads_section(self, element: Element) -> bool:
        """Return whether the element is a heading in the `header` of a non-boilerplate section."""
        in_header = element.tag in HEADING_TAGS and element.parent.tag == "header"
        return in_header and element.parent.parent not in self.furniture

    def _first_blocks(self) -> dict[Element, Block]:
        first_blocks = {}
        for block in self._page.blocks:
            element = block.element
            while element and element not in first_blocks:
                first_blocks[element], element = block, element.parent
        return first_blocks

    def _is_link_target(self, element: Element) -> bool:
        """Return whether a section's id, such as `binary-search`, is just a slug of its heading."""
        first_block = self._firsts.get(element)
        if (
            not first_block
            or element.tag not in ("section", *HEADING_TAGS)
            or "-" not in element.id
        ):
            return False
        return (
            first_block.element.tag in HEADING_TAGS
            and first_block.text.lower().split() == element.id.split("-")
        )

    def _find_furniture(self) -> set[Element]:
        """Find boilerplate elements such as menus, ads and comments.

        Layout wrappers such as `<div class="sidebar-layout">` are excluded. A wrapper contains the
        headline or the main element, and most of the page's prose.
        """
        main_elements = self._within(
            {element for element in self._page.elements if element.tag == "main"}
        )
        main_block_counts = self._totals(lambda block: block.element in main_elements)
        prose_lengths = self._totals(_prose)

        def is_wrapper(element: Element) -> bool:
            has_content = (
                self._headlines[element]
                or main_block_counts[element]
                and element.parent not in main_elements
            )
            return (
                _is_page_root(element)
                or bool(has_content)
                and 2 * prose_lengths[element] > prose_lengths[None]
            )

        candidates = filter(_has_boilerplate_markup, self._page.elements)
        return self._within(
            {e for e in candidates if not (is_wrapper(e) or self._is_link_target(e))}
        )

    def _totals(
        self, weight_fn: Callable[[Block], float]
    ) -> dict[Element | None, float]:
        """Sum block weights over each element's subtree. The `None` key holds the page total."""
        totals = dict.fromkeys([None, *self._page.elements], 0)
        for block in self._page.blocks:
            totals[block.element] += weight_fn(block)
        for element in reversed(self._page.elements):
            totals[element.parent] += totals[element]
        return totals

    def _within(self, roots: set[Element]) -> set[Element]:
        subtree_elements = set(roots)
        for element in self._page.elements if roots else ():
            if element.parent in subtree_elements:
                subtree_elements.add(element)
        return subtree_elements


def _element_signature(element: Element) -> tuple:
    return element.parent, element.tag, element.names


def _is_byline(block: Block) -> bool:
    is_short = len(block.text) < 50 and block.text[-1] not in ".?!"
    return is_short and block.element.tag in ("div", "p")


def _prose(block: Block) -> float:
    return 0 if block.element.tag == "h1" else len(block.text) * (1 - block.link_share)


def _is_page_root(element: Element | None) -> bool:
    return element is None or element.tag in ("", "html", "body")


def _has_boilerplate_markup(element: Element) -> bool:
    names = element.names | {_AFFIX_PATTERN.sub("", name) for name in element.names}
    if element.tag in ("thead", "tr", "th"):
        names -= {"header"}
    return element.tag in BOILERPLATE_TAGS or bool(names & BOILERPLATE_NAMES)


def _is_article(element: Element) -> bool:
    return element.tag == "article" or element.names >= {"article", "body"}


def _has_content_markup(element: Element) -> bool:
    return (
        element.tag == "main"
        or bool(element.names & CONTENT_NAMES)
        and not _is_page_root(element)
    )
