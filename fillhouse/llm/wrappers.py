"""Wrapper induction with union-free regular expressions (Crescenzi, Mecca and Merialdo, VLDB 2001).

An expression is a sequence of elements, groups and text slots, each of which may be optional or repeated; there is
no alternation. A page is an expression that matches only itself. Aligning two expressions generalizes them:
unmatched terms become optional, tandem repeats become a repeated term, and differing texts become a slot.
"""

import json
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from difflib import SequenceMatcher
from hashlib import blake2b
from itertools import count

from fillhouse.llm.html_tokens import Element, TextBlock, parse_page

SLOT, GROUP = "#text", "#group"

# Above this size a wrapper indexes its slots by path, so they can be stored independently.
MAX_TERMS = 2000
ARTICLES_PER_FIXED_TEXT = 3

_MAX_GROUP_WIDTH = 4


@dataclass
class Term:
    """A node in an expression tree, with statistics collected from `pages` pages.

    A slot counts its characters outside and inside links. It may also store hashes of its `contents` and of the
    `articles` they appeared with, to distinguish fixed text from variable text. Only single-page expressions hold
    the original `texts`. A slot's `key` is its path hash in a page, or its sequence number in a stored wrapper.
    A wrapper that exceeds `MAX_TERMS` replaces its parts with `overflow`, a mapping from path hash to slot.
    """

    label: str
    noise: bool = False
    optional: bool = False
    repeated: bool = False
    pages: int = 1
    prose_chars: int = 0
    link_chars: int = 0
    contents: set[int] | frozenset[int] = frozenset()
    articles: set[int] | frozenset[int] = frozenset()
    parts: list["Term"] = field(default_factory=list)
    texts: list[TextBlock] = field(default_factory=list)
    key: int = 0
    holds_article: bool = False
    overflow: dict[int, "Term"] | None = None

    @property
    def tag(self) -> str:
        return self.label.partition(" ")[0]

    @property
    def is_fixed(self) -> bool:
        """Whether the slot is boilerplate, with only a few distinct texts across many different articles."""
        return len(self.articles) >= ARTICLES_PER_FIXED_TEXT * len(self.contents) > 0

    def terms(self) -> list["Term"]:
        """Return this term and its descendants in breadth-first order."""
        nodes = [self]
        for term in nodes:
            nodes.extend(term.parts)
        return nodes

    def __str__(self) -> str:
        inner = "".join(map(str, self.parts))
        if self.label == SLOT:
            inner = "#fixed" if self.is_fixed else SLOT
        elif self.tag != GROUP:
            inner = f"<{self.label.partition(' >')[0].strip()}>{inner}</{self.tag}>"
        quantifier = ("", "+", "?", "*")[2 * self.optional + self.repeated]
        return f"({inner}){quantifier}" if quantifier else inner


def page_expression(html: str, hashed: bool = True) -> Term:
    """Parse a page into an expression, collapsing repeats and storing text blocks in slots.

    A wrapper built from `hashed` pages can detect its own fixed slots, but grows with every distinct text.
    """
    root, texts = parse_page(html)
    page = _token_to_term(root)
    if hashed:
        longest = max(texts, key=lambda text: len(text.content), default=None)
        article_hash = _digest(longest.content if longest else "")
        for path_hash, slot in _slots_by_path(page):
            slot.contents, slot.articles = {
                _digest("\n".join(text.content for text in slot.texts))
            }, {article_hash}
            slot.key, slot.holds_article = path_hash, longest in slot.texts
    return page


def generalise(wrapper: Term, other: Term) -> None:
    """Update `wrapper` in place to also match everything `other` matches. `other` must not be reused afterward."""
    if wrapper.overflow is None and other.overflow is None:
        _merge(wrapper, other, same_page=False)
        if len(wrapper.terms()) > MAX_TERMS:
            _spill_to_overflow(wrapper)
        return
    _spill_to_overflow(wrapper)
    _spill_to_overflow(other)
    wrapper.pages += other.pages
    for path_hash, slot in other.overflow.items():
        if (existing_slot := wrapper.overflow.setdefault(path_hash, slot)) is not slot:
            _merge(existing_slot, slot, same_page=False)


def align(
    left: list[Term], right: list[Term]
) -> Iterator[tuple[Term | None, Term | None]]:
    """Yield aligned (left, right) pairs in order, pairing unmatched terms with None."""
    if _keys(left) == _keys(right):
        yield from zip(left, right)
        return
    left, right = _regroup(left, right), _regroup(right, left)
    for opcode, start, end, right_start, right_end in SequenceMatcher(
        None, _keys(left), _keys(right)
    ).get_opcodes():
        if opcode == "equal":
            yield from zip(left[start:end], right[right_start:right_end])
        else:
            yield from ((term, None) for term in left[start:end])
            yield from ((None, term) for term in right[right_start:right_end])


def matched_slots(
    page_term: Term, wrapper_term: Term | None
) -> Iterator[tuple[Term, Term | None]]:
    """Yield each non-noise slot of a page with its aligned wrapper slot, or None if it has no match."""
    if page_term.label == SLOT:
        yield page_term, wrapper_term
    elif not page_term.noise:
        for wrapper_part, page_part in align(
            wrapper_term.parts if wrapper_term else [], page_term.parts
        ):
            if page_part:
                yield from matched_slots(page_part, wrapper_part)


def dump(wrapper: Term) -> bytes:
    def encode(t: Term) -> list:
        stats = [
            t.pages,
            t.prose_chars,
            t.link_chars,
            sorted(t.contents),
            sorted(t.articles),
        ]
        return [
            t.label,
            t.noise,
            t.optional,
            t.repeated,
            *stats,
            [encode(part) for part in t.parts],
        ]

    overflow = (
        None
        if wrapper.overflow is None
        else [[path, encode(slot)] for path, slot in wrapper.overflow.items()]
    )
    return zlib.compress(json.dumps([encode(wrapper), overflow]).encode())


def load(stored: bytes) -> Term:
    def decode(encoded: list) -> Term:
        *fields, contents, articles, parts = encoded
        hashes = [set(contents), set(articles)] if contents else []
        return Term(
            *fields,
            *hashes,
            key=next(key_counter),
            parts=[decode(part) for part in parts],
        )

    key_counter = count()
    tree, overflow = json.loads(zlib.decompress(stored))
    wrapper = decode(tree)
    wrapper.overflow = (
        None if overflow is None else {path: decode(slot) for path, slot in overflow}
    )
    return wrapper


def _spill_to_overflow(wrapper: Term) -> None:
    if wrapper.overflow is None:
        wrapper.overflow, wrapper.parts = dict(_slots_by_path(wrapper)), []


def _slots_by_path(term: Term, path: str = "") -> Iterator[tuple[int, Term]]:
    """Yield (label path hash, slot) for each non-noise slot.

    Siblings with the same label are disambiguated by the preceding label.
    """
    parts = [part for part in _flatten_groups(term) if not part.noise]
    label_counts = Counter(part.label for part in parts) if len(parts) > 1 else {}
    step_counts = {}
    for previous, part in zip([term, *parts], parts):
        step = (
            f"{part.label}\t{previous.label}"
            if label_counts.get(part.label, 1) > 1
            else part.label
        )
        step_counts[step] = step_counts.get(step, 0) + 1
        child_path = f"{path}\n{step}\t{step_counts[step]}"
        if part.label == SLOT:
            yield _digest(child_path), part
        else:
            yield from _slots_by_path(part, child_path)


def _flatten_groups(term: Term) -> list[Term]:
    return [
        node
        for part in term.parts
        for node in (_flatten_groups(part) if part.label.startswith(GROUP) else [part])
    ]


def _token_to_term(token: Element | TextBlock) -> Term:
    if isinstance(token, TextBlock):
        return Term(
            SLOT,
            prose_chars=len(token.content) - token.link_chars,
            link_chars=token.link_chars,
            texts=[token],
        )
    parts = [_token_to_term(child) for child in token.children]
    for width in range(1, min(_MAX_GROUP_WIDTH, len(parts) // 2) + 1):
        parts = _collapse_tandem_repeats(parts, width)
    return Term(token.label, token.noise, parts=parts)


def _collapse_tandem_repeats(parts: list[Term], width: int) -> list[Term]:
    """Collapse consecutive occurrences of the same `width` terms into one repeated term."""
    keys, collapsed, pos = _keys(parts), [], 0
    while pos < len(parts):
        pattern, end = keys[pos : pos + width], pos + width
        while keys[end : end + width] == pattern:
            end += width
        if end == pos + width:
            collapsed.append(parts[pos])
            pos += 1
            continue
        first, *others = (
            _make_group(parts[start : start + width])
            for start in range(pos, end, width)
        )
        for other in others:
            _merge(first, other, same_page=True)
        first.repeated = True
        collapsed.append(first)
        pos = end
    return collapsed


def _regroup(parts: list[Term], reference: list[Term]) -> list[Term]:
    """Group each run of `parts` that matches a group in `reference`, so the two sequences can be aligned."""
    for pattern in sorted(
        {
            tuple(_keys(t.parts))
            for t in reference
            if t.label.startswith(GROUP) and t.parts
        }
    ):
        keys, grouped, pos = tuple(_keys(parts)), [], 0
        while pos < len(parts):
            width = len(pattern) if keys[pos : pos + len(pattern)] == pattern else 1
            grouped.append(_make_group(parts[pos : pos + width]))
            pos += width
        parts = grouped
    return parts


def _merge(term: Term, other: Term, same_page: bool) -> None:
    term.optional |= other.optional
    term.repeated |= other.repeated
    term.pages += 0 if same_page else other.pages
    if term.label == SLOT:
        term.prose_chars += other.prose_chars
        term.link_chars += other.link_chars
        if same_page:
            term.texts += other.texts
        else:
            term.contents |= other.contents
            term.articles |= other.articles
        return
    parts = []
    for left, right in align(term.parts, other.parts):
        if left and right:
            _merge(left, right, same_page)
        else:
            (left or right).optional = True
        parts.append(left or right)
    term.parts = parts


def _make_group(parts: list[Term]) -> Term:
    return (
        parts[0]
        if len(parts) == 1
        else Term(f"{GROUP} {_checksum(repr(_keys(parts)))}", parts=parts)
    )


def _keys(parts: list[Term]) -> list[tuple[str, bool]]:
    return [(part.label, part.noise) for part in parts]


def _checksum(text: str) -> int:
    return zlib.crc32(text.encode())


def _digest(text: str) -> int:
    return int.from_bytes(blake2b(text.encode(), digest_size=8).digest(), signed=True)
