"""Infer a wrapper: a union-free regular expression that matches all pages of a host.

This follows RoadRunner (Crescenzi, Mecca and Merialdo, 2001). Each page is an expression, and two
expressions are generalised by aligning them. A text mismatch produces a slot. A tag mismatch
produces a repeated group if the tags repeat adjacent ones, and an optional group otherwise. Slots
track text statistics, so wrappers inferred from subsets of a host's pages can also be merged.
"""

import json
import zlib
from collections.abc import Iterable, Iterator
from difflib import SequenceMatcher
from typing import NamedTuple

from flowguard.llm.markup import Tag, Text

TEXT, PAGE = Tag("#text"), Tag("#page")
GROUP = "#group"
MAX_TERMS = 1000

_MAX_GROUP_WIDTH = 4


class Term(NamedTuple):
    """An element, text node or group of siblings, with statistics on the content it matched.

    ``literal`` is the text's digest if it was identical on all pages, or ``None`` for a slot.
    ``blocks`` holds the indices of the current page's text blocks matched by this term or its parts.
    """

    tag: Tag
    parts: tuple["Term", ...] = ()
    optional: bool = False
    repeated: bool = False
    pages: int = 1
    occurrences: int = 1
    chars: int = 0
    link_chars: int = 0
    literal: int | None = None
    blocks: tuple[int, ...] = ()

    def walk(self) -> Iterator["Term"]:
        """Yield this term and all its descendants in document order."""
        stack = [self]
        while stack:
            yield (term := stack.pop())
            stack += reversed(term.parts)

    def __str__(self) -> str:
        inner = "".join(map(str, self.parts))
        if self.tag == TEXT:
            inner = "#SLOT" if self.literal is None else "#FIXED"
        elif not self.tag.name.startswith("#"):
            inner = f"<{'.'.join(filter(None, self.tag[:2]))}>{inner}</{self.tag.name}>"
        quantifier = ("", "?", "+", "*")[self.optional + 2 * self.repeated]
        return f"({inner}){quantifier}" if quantifier else inner


OVERSIZED = Term(PAGE, pages=0)


def parse_page(tokens: Iterable[Tag | Text | None]) -> tuple[Term, list[str]]:
    """Parse a page into an expression and its text blocks, omitting elements without text."""
    texts: list[str] = []
    open_elements: list[tuple[Tag, list[Term]]] = [(PAGE, [])]
    for token in tokens:
        if isinstance(token, Tag):
            open_elements.append((token, []))
        elif isinstance(token, Text):
            text_stats = (
                len(token.text),
                token.link_chars,
                zlib.crc32(token.text.encode()),
            )
            open_elements[-1][1].append(
                Term(TEXT, (), False, False, 1, 1, *text_stats, (len(texts),))
            )
            texts.append(token.text)
        elif (element := open_elements.pop())[1]:
            open_elements[-1][1].append(
                _build_parent_term(element[0], _fold_tandem_repeats(element[1]))
            )
    return _build_parent_term(PAGE, _fold_tandem_repeats(open_elements[0][1])), texts


def align(left: Term, right: Term, same_page: bool = False) -> Term:
    """Merge two terms with the same tag into an expression that matches anything either matches.

    Across pages, only the ``blocks`` of ``right`` are kept; ``left`` is a wrapper and has none.
    """
    literal = left.literal
    if literal != right.literal:
        literal = hash((literal, right.literal)) % 2**32 if same_page else None
    return Term(
        left.tag,
        (
            _align_parts(left.parts, right.parts, same_page)
            if left.parts or right.parts
            else ()
        ),
        left.optional or right.optional,
        left.repeated or right.repeated,
        1 if same_page else left.pages + right.pages,
        left.occurrences + right.occurrences,
        left.chars + right.chars,
        left.link_chars + right.link_chars,
        literal,
        left.blocks + right.blocks if same_page else right.blocks,
    )


def generalise(
    wrapper: Term | None, other: Term, max_terms: int | None = MAX_TERMS
) -> Term:
    """Align a wrapper with a page or another wrapper.

    A wrapper is never truncated: once it exceeds ``max_terms`` it is permanently ``OVERSIZED``. Its
    pages should then be split by layout and their wrappers inferred again.
    """
    if OVERSIZED in (wrapper, other):
        return OVERSIZED
    wrapper = other if wrapper is None else align(wrapper, other)
    return OVERSIZED if max_terms and len(list(wrapper.walk())) > max_terms else wrapper


def to_json(wrapper: Term) -> str:
    """Serialize a wrapper to JSON, omitting the page-specific ``blocks``."""

    def serialize_term(term: Term) -> tuple:
        return term.tag, [serialize_term(part) for part in term.parts], *term[2:-1]

    return json.dumps(serialize_term(wrapper), separators=(",", ":"))


def from_json(text: str) -> Term:
    """Deserialize a wrapper produced by ``to_json``."""

    def deserialize_term(tag: list, parts: list, *fields) -> Term:
        return Term(
            Tag(*tag), tuple(deserialize_term(*part) for part in parts), *fields
        )

    return deserialize_term(*json.loads(text))


def _build_parent_term(tag: Tag, parts: list[Term]) -> Term:
    chars, link_chars, blocks = 0, 0, []
    for part in parts:
        chars = chars + part.chars
        link_chars = link_chars + part.link_chars
        blocks += part.blocks
    return Term(
        tag, tuple(parts), False, False, 1, 1, chars, link_chars, None, tuple(blocks)
    )


def _fold_tandem_repeats(terms: list[Term]) -> list[Term]:
    """Collapse consecutive repeats of a tag pattern into repeated terms, shortest patterns first."""
    for width in range(1, min(len(terms) // 2, _MAX_GROUP_WIDTH) + 1):
        terms = _fold_repeats(terms, width, same_page=True)
    return terms


def _fold_repeats(
    terms: list[Term],
    width: int,
    same_page: bool,
    known_pattern: list[Tag] | None = None,
) -> list[Term]:
    """Collapse each repeating pattern of ``width`` tags, or each occurrence of ``known_pattern``."""
    tags = [term.tag for term in terms]
    folded = []
    start = 0
    while start < len(terms):
        pattern = known_pattern or tags[start : start + width]
        stop = start
        while len(pattern) == width and tags[stop : stop + width] == pattern:
            stop += width
        if stop - start < (width if known_pattern else 2 * width):
            folded.append(terms[start])
            start += 1
            continue
        repeats = terms[start:stop]
        if width > 1:
            tag = Tag(GROUP, str(zlib.crc32(repr(pattern).encode())))
            repeats = [
                _build_parent_term(tag, repeats[i : i + width])._replace(
                    pages=repeats[i].pages
                )
                for i in range(0, len(repeats), width)
            ]
        while len(repeats) > 1:
            merged_pairs = [
                align(a, b, same_page) for a, b in zip(repeats[::2], repeats[1::2])
            ]
            repeats = merged_pairs + repeats[2 * len(merged_pairs) :]
        folded.append(repeats[0]._replace(repeated=True))
        start = stop
    return folded


def _align_parts(left: tuple, right: tuple, same_page: bool) -> tuple[Term, ...]:
    if [term.tag for term in left] == [term.tag for term in right]:
        return tuple([align(a, b, same_page) for a, b in zip(left, right)])
    groups = {term.tag: term for term in (*left, *right) if term.tag.name == GROUP}
    for pattern in ([part.tag for part in group.parts] for group in groups.values()):
        if len(pattern) > 1:
            left, right = (
                _fold_repeats(list(side), len(pattern), same_page, pattern)
                for side in (left, right)
            )
    matcher = SequenceMatcher(None, [t.tag for t in left], [t.tag for t in right])
    aligned: list[Term] = []
    for opcode, a_start, a_stop, b_start, b_stop in matcher.get_opcodes():
        if opcode == "equal":
            aligned += (
                align(x, y, same_page)
                for x, y in zip(left[a_start:a_stop], right[b_start:b_stop])
            )
        else:
            aligned += (
                t._replace(optional=True)
                for t in (*left[a_start:a_stop], *right[b_start:b_stop])
            )
    return tuple(aligned)
