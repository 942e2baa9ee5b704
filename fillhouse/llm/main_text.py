"""Select a page's article using the slot statistics in its host's wrapper.

The article is the region with non-link text that varies across the host's pages. Slots with fixed text are template
boilerplate. If the wrapper is missing or does not cover a slot, the page's own statistics are used instead.
"""

from collections.abc import Container, Mapping
from dataclasses import dataclass

from fillhouse.llm.html_tokens import HEADING_TAGS, TextBlock
from fillhouse.llm.wrappers import GROUP, SLOT, Term, align, page_expression

_CONTAINER_TAGS = frozenset(
    "article main section div form center table tbody tr td".split()
)
_PROSE_TAGS = HEADING_TAGS | frozenset("p blockquote pre".split())
# Fixed text in these elements is kept only if the following text block is part of the article.
_CAPTION_TAGS = HEADING_TAGS - {"h1"} | frozenset("th dt caption".split())

# A slot whose link density exceeds this ratio is treated as a menu, unless it is in a prose element.
_MENU_LINK_RATIO = 0.8
# Sibling text is included with a container if it exceeds this fraction of the container's weight.
_SIBLING_TEXT_RATIO = 0.1
# Weight multipliers for containers with a headline, and with <article> or <main> markup.
_HEADLINE_BOOST, _MARKED_BOOST = 4, 8


@dataclass
class _Region:
    """A page subtree with noise removed. `weight` is the host's mean non-template prose length there, per page."""

    term: Term
    weight: float
    parts: list["_Region"]
    is_caption: bool = False

    @property
    def is_container(self) -> bool:
        tags = (
            [part.term.tag for part in self.parts]
            if self.term.tag == GROUP
            else [self.term.tag]
        )
        return _CONTAINER_TAGS.issuperset(tags)

    @property
    def is_marked(self) -> bool:
        return any(not region.term.repeated for region in self.find("article", "main"))

    @property
    def headlines(self) -> list[TextBlock]:
        return [text for heading in self.find("h1") for text in heading.texts()]

    def find(self, *tags: str) -> list["_Region"]:
        return (
            [self]
            if self.term.tag in tags
            else [region for part in self.parts for region in part.find(*tags)]
        )

    def texts(self) -> list[TextBlock]:
        return [text for slot in self.find(SLOT) for text in slot.term.texts]


def extract_article_text(
    html: str, wrapper: Term | None, fixed_keys: Container[int] = ()
) -> str:
    """Return the article's text blocks in document order, joined by blank lines.

    `fixed_keys` identifies the page's slots that were classified as fixed by counts computed outside the wrapper.
    """
    root = _score_region(
        page_expression(html),
        wrapper,
        "page",
        False,
        fixed_keys,
        (wrapper and wrapper.overflow) or {},
    )
    regions = _select_content_regions(root)
    texts = [text for region in regions for text in region.texts()]
    if texts and not any(region.headlines for region in regions):
        first_text = min(texts)
        texts += sorted(
            headline for headline in root.headlines if headline < first_text
        )[-1:]
    content_by_index = {text.place: text.content for text in sorted(texts)}
    caption_indices = (
        text.place
        for slot in root.find(SLOT)
        if slot.is_caption
        for text in slot.term.texts
    )
    for index in sorted(caption_indices, reverse=True):
        if index + 1 not in content_by_index:
            content_by_index.pop(index, None)
    return "\n\n".join(content_by_index.values())


def _score_region(
    term: Term,
    wrapper_term: Term | None,
    parent_tag: str,
    in_article: bool,
    fixed_keys: Container[int],
    overflow: Mapping[int, Term],
) -> _Region | None:
    """Align a page term with the wrapper and compute its weight.

    Returns None for noise, menus and fixed text other than captions and article headlines.
    """
    if term.noise:
        return None
    stats = wrapper_term or overflow.get(term.key, term)
    if term.label == SLOT:
        is_fixed = term.key in fixed_keys or (
            stats.is_fixed and term.contents <= stats.contents
        )
        if is_fixed and not (in_article and parent_tag == "h1"):
            return (
                _Region(term, 0, [], is_caption=True)
                if parent_tag in _CAPTION_TAGS
                else None
            )
        is_menu = (
            parent_tag not in _PROSE_TAGS
            and stats.link_chars
            > _MENU_LINK_RATIO * (stats.link_chars + stats.prose_chars)
        )
        return None if is_menu else _Region(term, stats.prose_chars / stats.pages, [])
    parent_tag, in_article = (
        parent_tag if term.tag == GROUP else term.tag
    ), in_article or term.tag == "article"
    pairs = align(wrapper_term.parts if wrapper_term else [], term.parts)
    scored = (
        _score_region(child, match, parent_tag, in_article, fixed_keys, overflow)
        for match, child in pairs
        if child
    )
    parts = [region for region in scored if region]
    return _Region(term, sum(part.weight for part in parts), parts)


def _select_content_regions(region: _Region) -> list[_Region]:
    """Recurse into the highest-weighted containers, stopping at an <article> or at significant sibling text."""
    containers = [part for part in region.parts if part.is_container]
    if region.term.tag == "article" or not containers:
        return [region]
    best = max(containers, key=_boosted_weight)
    selected = [
        container for container in containers if container.term.label == best.term.label
    ]
    sibling_weight = sum(
        part.weight
        for part in region.parts
        if not part.is_container and not part.headlines
    )
    is_standalone = best.is_marked or best.headlines
    if sibling_weight > (
        _boosted_weight(best)
        if is_standalone
        else _SIBLING_TEXT_RATIO * sum(container.weight for container in selected)
    ):
        return [region]
    return [
        subregion
        for container in selected
        for subregion in _select_content_regions(container)
    ]


def _boosted_weight(region: _Region) -> float:
    return (
        region.weight
        * (_HEADLINE_BOOST if region.headlines else 1)
        * (_MARKED_BOOST if region.is_marked else 1)
    )
