"""Extract the main content of a web page by scoring its element tree.

Boilerplate is removed by tag, role and class. Each remaining paragraph is scored on its length and
comma count. Scores propagate to ancestors, whose totals are discounted by their link density. The
top-scoring container is selected, along with any siblings that score well or look like prose.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import starmap

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from gaugeline.functions.columns import ColumnNames
from gaugeline.llm.batches import map_texts, to_string_list

# HTML tags grouped by their role in a page.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS | frozenset(
    "p pre li dt dd caption figcaption address summary".split()
)
_GROUP_TAGS = frozenset("ul ol dl blockquote figure table thead tbody tfoot tr".split())
_CONTENT_TAGS = frozenset("article main".split())
_BOILERPLATE_BLOCK_TAGS = frozenset("nav menu header footer aside form dialog".split())
_BOILERPLATE_TAGS = _BOILERPLATE_BLOCK_TAGS | frozenset(
    "title script style noscript template iframe object svg canvas video audio button select textarea label".split()
)
_EXCLUDED_TAGS = _BOILERPLATE_TAGS - {"form"}
_CONTAINER_TAGS = frozenset("div section td th details center".split())
_BLOCK_TAGS = (
    _PARAGRAPH_TAGS
    | _GROUP_TAGS
    | _CONTENT_TAGS
    | _CONTAINER_TAGS
    | _BOILERPLATE_BLOCK_TAGS
    | {"hr"}
)
_IGNORED_TAGS = frozenset("html head body".split())
_TEXT_TAGS = _PARAGRAPH_TAGS | _GROUP_TAGS
_LINK_DENSITY_EXEMPT_TAGS = _PARAGRAPH_TAGS | {"tr", "td", "th"}
# Open elements that each start tag closes implicitly, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id or role that indicate boilerplate, content or a layout wrapper around content.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer header masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo related replies share sharing sidebar social "
    "sponsor sponsored subscribe toolbar widget".split()
)
_CONTENT_WORDS = frozenset("article body content entry main post story".split())
_LAYOUT_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")

_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_CONTENT_BONUS = 25
_MIN_SIBLING_SCORE_RATIO = 0.2
_MAX_SIBLING_LINK_DENSITY = 0.25
_FULL_PARAGRAPH_CHARS = 25
_MAX_LINK_DENSITY = 0.5
_MIN_UNWRAPPED_CHARS = 140


def extract_main_text(
    pages: DataFrame, html: str = "html", keep: ColumnNames = ("page_id", "url")
) -> DataFrame:
    """Return the ``keep`` columns, the main ``text`` and its ``n_chars`` for each row, without a shuffle.

    Text blocks are joined with a single space in document order. Null, empty and boilerplate-only
    pages yield an empty string. Markup may be malformed and of any length or depth. Ties between
    containers resolve to the first. Duplicate rows are preserved.
    """

    def extract_batch(html_batch: pa.Array) -> list[pa.Array]:
        return [pa.array(map(main_text, to_string_list(html_batch)), html_batch.type)]

    return map_texts(pages, html, keep, extract_batch, "text STRING").withColumn(
        "n_chars", length("text").cast("long")
    )


@dataclass(eq=False)
class _Element:
    """A block-level element. Character counts cover its whole subtree; ``listed_chars`` counts those in link lists.

    ``is_declared`` is true if it is, or belongs to, an ``article`` or ``main`` element that is not hidden or excluded.
    """

    tag: str
    parent: "_Element | None"
    is_content: bool = False
    is_declared: bool = False
    points: float = 0.0
    chars: int = 0
    link_chars: int = 0
    listed_chars: int = 0

    @property
    def link_density(self) -> float:
        return self.link_chars / max(self.chars, 1)

    @property
    def is_link_list(self) -> bool:
        """Whether the element is mostly link text after excluding nested link lists."""
        mostly_links = self.link_chars - self.listed_chars > _MAX_LINK_DENSITY * (
            self.chars - self.listed_chars
        )
        return mostly_links and self.tag not in _LINK_DENSITY_EXEMPT_TAGS

    @property
    def score(self) -> float:
        bonus = min(_CONTENT_BONUS, 4 * self.points) if self.is_content else 0
        return (self.points + bonus) * (1 - self.link_density)


def main_text(html: str) -> str:
    """Extract the main text of one page.

    If none is found, retry in case the whole page is inside a form or a misleadingly named wrapper.
    Short fallback text is discarded as a notice unless it is in an ``article`` or ``main`` element.
    """
    if blocks := _select_content_blocks(_Page(html, unwrap=False)):
        return " ".join(text for _, text in blocks)
    blocks = _select_content_blocks(_Page(html, unwrap=True))
    fallback_text = " ".join(text for _, text in blocks)
    is_declared = any(element.is_declared for element, _ in blocks)
    return (
        fallback_text
        if is_declared or len(fallback_text) >= _MIN_UNWRAPPED_CHARS
        else ""
    )


def _select_content_blocks(page: "_Page") -> list[tuple[_Element, str]]:
    for element, text in page.blocks:
        _propagate_score(element, text)
    for element in reversed(page.elements[1:]):
        element.parent.chars += element.chars
        element.parent.link_chars += element.link_chars
        element.parent.listed_chars += (
            element.chars if element.is_link_list else element.listed_chars
        )
    best = max(page.elements, key=lambda element: element.score)
    if best.score <= 0:
        return []
    selected = _with_siblings(best, page.elements)
    for element in page.elements:
        if element.parent in selected and not element.is_link_list:
            selected.add(element)
    return [(element, text) for element, text in page.blocks if element in selected]


def _propagate_score(element: _Element, text: str) -> None:
    """Add a paragraph's score to its ancestor containers, with weights that decay with distance."""
    points = (
        min(len(text) / _FULL_PARAGRAPH_CHARS, 1)
        + sum(map(text.count, ",，、،"))
        + min(len(text) / 100, 3)
    )
    points *= 1 - element.link_density
    for _ in _ANCESTOR_WEIGHTS:
        if element.tag in _TEXT_TAGS:
            element = element.parent
    for weight in _ANCESTOR_WEIGHTS:
        element.points += points * weight
        if (element := element.parent) is None:
            return


def _with_siblings(best: _Element, elements: list[_Element]) -> set[_Element]:
    """Return the ``article`` enclosing the best container, or else that container and its qualifying siblings."""
    ancestor = best
    while ancestor and ancestor.tag != "article":
        ancestor = ancestor.parent
    if ancestor:
        return {ancestor}
    threshold = _MIN_SIBLING_SCORE_RATIO * best.score
    while best.parent and best.parent.chars == best.chars and best.tag != "main":
        best = best.parent
    if best.tag == "main":
        return {best}
    max_subtree_score = {element: element.score for element in elements}
    for element in reversed(elements[1:]):
        max_subtree_score[element.parent] = max(
            max_subtree_score[element.parent], max_subtree_score[element]
        )
    siblings = (
        other
        for other in elements
        if other.parent is best.parent
        and other.link_density < _MAX_SIBLING_LINK_DENSITY
    )
    return {
        best,
        *(
            other
            for other in siblings
            if max_subtree_score[other] >= threshold or other.tag in _TEXT_TAGS
        ),
    }


@dataclass
class _OpenTag:
    tag: str
    block: _Element
    is_furniture: bool = False
    is_link: bool = False
    in_article: bool = False
    is_apart: bool = False


class _Page(HTMLParser):
    """Parse a page into block-level ``elements`` and non-boilerplate text ``blocks``, both in document order.

    With ``unwrap``, top-level forms and elements marked as content are not treated as boilerplate.
    """

    def __init__(self, html: str, unwrap: bool):
        super().__init__()
        self._unwrap = unwrap
        self.elements = [_Element("body", None)]
        self.blocks: list[tuple[_Element, str]] = []
        self._open = [_OpenTag("body", self.elements[0])]
        self._n_open = Counter()
        self._text = []
        self.feed(_repair_html(html))
        self.close()
        self._end_block()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while (
                current_tag := self._open[-1].block.tag
            ) == "p" or current_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(current_tag)
        elif tag == "br":
            self.handle_data(" ")
        elif tag == "a":
            self.handle_endtag("a")
        if tag in _VOID_TAGS or tag in _IGNORED_TAGS:
            return
        parent = self._open[-1]
        hints = _semantic_hints(tag, attrs)
        block = parent.block
        is_hidden = any(starmap(_is_hidden_attribute, attrs))
        is_excluded = parent.is_apart or is_hidden or tag in _EXCLUDED_TAGS
        is_boilerplate = (
            parent.is_furniture
            or is_hidden
            or _is_boilerplate(tag, hints, parent.in_article)
        )
        if tag in _BLOCK_TAGS:
            block = _Element(
                tag,
                parent.block,
                tag in _CONTENT_TAGS or not hints.isdisjoint(_CONTENT_WORDS),
            )
            block.is_declared = (
                tag in _CONTENT_TAGS
                and not is_excluded
                or parent.block.is_declared
                and not is_boilerplate
            )
            self.elements.append(block)
        if self._unwrap and (
            block is not parent.block
            and block.is_content
            or tag == "form"
            and len(self._open) == 1
        ):
            is_boilerplate = False
        is_link = parent.is_link or tag == "a" and "href" in dict(attrs)
        self._open.append(
            _OpenTag(
                tag,
                block,
                is_boilerplate,
                is_link,
                parent.in_article or tag == "article",
                is_excluded,
            )
        )
        self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        while self._n_open[tag]:
            closed_tag = self._open[-1].tag
            if closed_tag in _BLOCK_TAGS:
                self._end_block()
            self._open.pop()
            self._n_open[closed_tag] -= 1
            if closed_tag == tag:
                return

    def handle_data(self, data: str) -> None:
        parent = self._open[-1]
        if not parent.is_furniture:
            self._text.append(data)
            n_chars = len(data.strip())
            parent.block.chars += n_chars
            parent.block.link_chars += n_chars * parent.is_link

    def _end_block(self) -> None:
        if text := " ".join("".join(self._text).split()):
            self.blocks.append((self._open[-1].block, text))
        self._text.clear()


def _repair_html(html: str) -> str:
    """Repair markup that ``HTMLParser`` mishandles.

    It raises on unknown marked sections and oversized numeric character references, and treats a truncated tag as text.
    """
    if truncated_tag := re.compile("<[a-zA-Z/!]").search(html, html.rfind(">") + 1):
        html = html[: truncated_tag.start()]
    return re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", html.replace("<![", "<! ["))


def _semantic_hints(tag: str, attributes: list[tuple[str, str | None]]) -> set[str]:
    """Extract keywords from an element's class, role and id. Heading ids are skipped, as they only repeat the text."""
    hint_attributes = (
        ("class", "role") if tag in _HEADING_TAGS else ("class", "role", "id")
    )
    return {
        word.lower()
        for attribute, value in attributes
        if value and attribute in hint_attributes
        for name in value.split()
        if not name.startswith(_LAYOUT_PREFIXES)
        for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", name)
    }


def _is_hidden_attribute(attribute: str, value: str | None) -> bool:
    if attribute == "style":
        return bool(re.search(r"(?i)display:\s*none|visibility:\s*hidden", value or ""))
    return attribute == "hidden" or (attribute, value) == ("aria-hidden", "true")


def _is_boilerplate(tag: str, hints: set[str], in_article: bool) -> bool:
    """Check the tag and hints for boilerplate markers. A header in an article is exempt, as it holds the headline."""
    markers = hints & _BOILERPLATE_WORDS | {tag} & _BOILERPLATE_TAGS
    return bool(markers - {"header"} if in_article else markers)
