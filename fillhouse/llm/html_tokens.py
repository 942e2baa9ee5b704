"""Parse possibly malformed HTML into a tree of block elements and text blocks.

Inline markup is flattened into the surrounding text, and missing end tags are inferred.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

# Elements beyond this depth still end text blocks, but are no longer nested.
MAX_DEPTH = 64

# HTML tags, grouped by how the parser handles them.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_SEPARATOR_TAGS = frozenset("html head body hr".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed img input link meta param source track wbr".split()
)
_NOISE_TAGS = frozenset(
    "nav aside footer form menu dialog button select svg canvas audio video object".split()
)
_LAYOUT_TAGS = frozenset("div table tbody tr td".split())
# Maps a start tag to (open tags it implicitly closes, scope boundary tags that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}
# Words in a class, id, role or label that mark an element as noise rather than article content.
_NOISE_WORDS = frozenset(
    """nav navbar navigation menu menubar topbar breadcrumb breadcrumbs pagination pager masthead banner footer
    contentinfo sidebar complementary widget related recommended share sharing social newsletter subscribe signup
    login search cookie cookies consent gdpr notice alert popup modal dialog ad ads advert adverts advertisement
    advertising adslot adsbygoogle sponsor sponsored promo comment comments disqus reply replies respond
    copyright""".split()
)
# Names such as has-sidebar and comments-open describe an element's state, not its purpose.
_STATE_PREFIXES = ("has-", "with-", "no-", "is-", "tag-", "category-")
_STATE_SUFFIXES = ("-open", "-closed", "-enabled", "-disabled", "-free")

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_RE = re.compile(
    r"<(?:!--(?:-?>|.*?(?:-->|\Z))|[!?][^>]*+>?"
    rf"|(script|style|title|textarea|noscript|template|iframe)(?=[\s/>]){_ATTRIBUTES_PATTERN}(?<!/)>.*?(?:</\1\b[^>]*+>?|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD_RE = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_RE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class TextBlock(NamedTuple):
    """A text block with its index in the page (`place`) and the number of characters inside links."""

    place: int
    content: str
    link_chars: int


@dataclass
class Element:
    """A block element. `names` holds its classes, id and role, with digits stripped because they vary by page."""

    tag: str
    names: str = ""
    noise: bool = False
    children: list["Element | Text"] = field(default_factory=list)

    @property
    def label(self) -> str:
        """The alignment key. Unnamed layout elements are distinguished by their first child."""
        if (
            self.tag in _LAYOUT_TAGS
            and not self.names
            and self.children
            and isinstance(self.children[0], Element)
        ):
            return f"{self.tag} >{self.children[0].label}"
        return f"{self.tag} {self.names}"

    def descendants(self, within_noise: bool = True) -> list["Element | Text"]:
        nodes = list(self.children)
        for node in nodes:
            if isinstance(node, Element) and (within_noise or not node.noise):
                nodes.extend(node.children)
        return nodes


def parse_page(html: str) -> tuple[Element, list[TextBlock]]:
    """Parse a page in linear time and return its root element and all of its text blocks."""
    builder, offset = _TreeBuilder(), 0
    for match in _MARKUP_RE.finditer(html):
        if match.start() > offset:
            builder.characters(html[offset : match.start()])
        offset = match.end()
        _, slash, tag, attributes = match.groups()
        if slash:
            builder.end_tag(tag.lower())
        elif tag:
            builder.start_tag(tag.lower(), attributes)
    builder.characters(html[offset:])
    return builder.finish()


class _TreeBuilder:
    def __init__(self):
        self._open = [("page", Element("page"))]
        self._open_count = Counter()
        self._texts, self._suspects = [], []
        self._pieces = []
        self._link_chars = 0
        self._in_link = False
        self._in_code = False
        self._muted_by = None
        self._muted_nesting = 0
        self._muted_depth = 0

    def characters(self, raw_text: str) -> None:
        if not self._muted_by:
            self._pieces.append(_unescape_html(raw_text))
            self._link_chars += len(self._pieces[-1].strip()) if self._in_link else 0

    def start_tag(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._start_block(tag, attributes)
        elif tag in _SEPARATOR_TAGS:
            self._end_text()
        elif tag == "br":
            self.characters(" ")
        elif tag == self._muted_by:
            self._muted_nesting += 1
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        elif (
            tag not in _VOID_TAGS
            and not self._muted_by
            and not attributes.endswith("/")
        ):
            in_code = self._in_code or self._open_count["pre"]
            self._in_code |= tag == "code"
            if tag in _NOISE_TAGS or (
                attributes and not in_code and _classify_element(tag, attributes)[1]
            ):
                self._muted_by, self._muted_nesting, self._muted_depth = (
                    tag,
                    1,
                    len(self._open),
                )

    def end_tag(self, tag: str) -> None:
        self._in_code &= tag != "code"
        if tag in _BLOCK_TAGS or tag in _SEPARATOR_TAGS:
            self._end_text()
            self._close(
                self._open[-1][0]
                if tag in HEADING_TAGS and self._open[-1][0] in HEADING_TAGS
                else tag
            )
        elif tag == "a":
            self._in_link = False
        elif tag == self._muted_by:
            self._muted_nesting -= 1
            self._muted_by = tag if self._muted_nesting else None

    def finish(self) -> tuple[Element, list[TextBlock]]:
        """Flush pending text and return the root element and text blocks.

        A form or a misleadingly named element may wrap the whole article, in which case its noise flag is cleared.
        """
        self._end_text()
        page_prose_chars = _count_prose_chars(self._texts)
        for candidate in self._suspects:
            if article_tokens := _recover_article_tokens(candidate):
                candidate.noise = (
                    2 * _count_prose_chars(article_tokens) < page_prose_chars
                )
        return self._open[0][1], self._texts

    def _start_block(self, tag: str, attributes: str) -> None:
        self._end_text()
        if self._open[-1][0] == "p" or self._open[-1][0] in HEADING_TAGS:
            self._close(self._open[-1][0])
        if tag in _IMPLIED_END_TAGS:
            tags_to_close, scope_tags = _IMPLIED_END_TAGS[tag]
            nearest_tag = next(
                (
                    t
                    for t, _ in self._open[:-MAX_DEPTH:-1]
                    if t in tags_to_close or t in scope_tags
                ),
                None,
            )
            if nearest_tag in tags_to_close:
                self._close(nearest_tag)

        names, is_noise = (
            _classify_element(tag, attributes) if attributes else ("", False)
        )
        if tag == "header" or "header" in names.split() or "site-header" in names:
            is_noise = is_noise or not (
                self._open_count["article"] or self._open_count["main"]
            )
        element = Element(tag, names, is_noise or tag in _NOISE_TAGS)
        parent = self._open[-1][1]
        if len(self._open) < MAX_DEPTH or (element.noise and not parent.noise):
            parent.children.append(element)
            if element.noise and tag in ("form", "div", "section", "main", "article"):
                self._suspects.append(element)
        else:
            element = parent
        self._open.append((tag, element))
        self._open_count[tag] += 1

    def _close(self, tag: str) -> None:
        target_count = max(self._open_count[tag] - 1, 0)
        while self._open_count[tag] > target_count:
            self._open_count[self._open.pop()[0]] -= 1
            self._in_link = self._in_code = False
        if len(self._open) < self._muted_depth:
            self._muted_by = None

    def _end_text(self) -> None:
        if self._pieces:
            if content := " ".join("".join(self._pieces).split()):
                self._texts.append(
                    TextBlock(
                        len(self._texts), content, min(self._link_chars, len(content))
                    )
                )
                self._open[-1][1].children.append(self._texts[-1])
            self._pieces, self._link_chars = [], 0


def _unescape_html(raw_text: str) -> str:
    """Decode HTML character references, truncating numeric ones if they exceed Python's integer digit limit."""
    try:
        return unescape(raw_text)
    except ValueError:
        return unescape(re.sub("&#0*([0-9]{1,8})[0-9]*", r"&#\1", raw_text))


def _classify_element(tag: str, attributes: str) -> tuple[str, bool]:
    """Return an element's normalized names and whether it is noise, based on its names and visibility."""
    attrs = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_RE.findall(attributes)
    }
    names = " ".join(attrs.get(name, "") for name in ("class", "role")).split()
    # Heading IDs and long IDs are slugs of the element's text and do not indicate its purpose.
    names += (
        [attrs["id"]]
        if tag not in HEADING_TAGS and _is_short_name(attrs.get("id"))
        else []
    )
    labels = (
        [attrs["aria-label"]]
        if tag not in HEADING_TAGS and _is_short_name(attrs.get("aria-label"))
        else []
    )
    is_hidden = (
        "hidden" in attrs or _HIDDEN_STYLE_RE.search(attrs.get("style", "")) is not None
    )
    is_noise = (
        is_hidden
        or attrs.get("aria-modal") == "true"
        or bool(_find_noise_words(names + labels))
    )
    return re.sub("[0-9]+", "", " ".join(sorted(names))), is_noise


def _is_short_name(name: str | None) -> bool:
    return name is not None and 0 < len(_NAME_WORD_RE.findall(name)) <= 2


def _find_noise_words(names: list[str]) -> frozenset[str]:
    semantic_names = (
        name
        for name in names
        if not name.startswith(_STATE_PREFIXES) and not name.endswith(_STATE_SUFFIXES)
    )
    return _NOISE_WORDS.intersection(
        map(str.lower, _NAME_WORD_RE.findall(" ".join(semantic_names)))
    )


def _recover_article_tokens(candidate: Element) -> list[Element | TextBlock]:
    """Return the descendants of a noise element if it appears to contain the article, otherwise an empty list."""
    descendants = candidate.descendants()
    elements = [node for node in descendants if isinstance(node, Element)]
    tags = {element.tag for element in elements}
    if (
        "main" in tags
        or {"h1", "p"} <= tags
        or (candidate.tag == "form" and "article" in tags)
    ):
        return descendants
    # A name such as sidebar-right only describes the layout when a descendant is itself named sidebar.
    names = candidate.names.split()
    nested_names = {
        name for element in elements if element.noise for name in element.names.split()
    }.difference(names)
    if (
        nested_names
        and (noise_words := _find_noise_words(names))
        and noise_words <= nested_names
    ):
        return candidate.descendants(within_noise=False)
    return []


def _count_prose_chars(tokens: list) -> int:
    return sum(
        len(token.content) - token.link_chars
        for token in tokens
        if isinstance(token, TextBlock)
    )
