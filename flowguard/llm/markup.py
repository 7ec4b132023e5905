"""Parse possibly malformed HTML into a balanced stream of block tags and text blocks."""

import re
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Block-level elements: those that hold prose, and the containers that group them.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADINGS | frozenset(
    """p pre blockquote ul ol li dl dt dd table caption thead tbody tfoot tr th td figure figcaption
    hgroup address details summary""".split()
)
_BOILERPLATE_TAGS = frozenset(
    "nav menu header footer aside form fieldset dialog search".split()
)
_BLOCK_TAGS = (
    PROSE_TAGS | _BOILERPLATE_TAGS | {"div", "section", "article", "main", "center"}
)
_BREAK_TAGS = frozenset("br hr html head body".split())
# Elements whose content isn't rendered as text. Unclosed code tags extend to the end of the page.
_CODE_TAGS = frozenset("script style".split())
_NON_TEXT_TAGS = _CODE_TAGS | frozenset(
    "title noscript template iframe object svg canvas audio video textarea select button".split()
)
# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl"})),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"tr", "table"})),
    "tr": ({"tr"}, {"table"}),
}
# Keywords in classes, ids and ARIA roles that commonly indicate boilerplate.
_ADVERT_NAMES = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo".split()
)
_BOILERPLATE_NAMES = _ADVERT_NAMES | frozenset(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination header masthead banner topbar
    footer contentinfo sidebar aside complementary widget related share sharing social comment
    comments reply replies disqus cookie cookies consent notice alert newsletter subscribe signup
    login popup modal dialog""".split()
)
# Classes with these prefixes describe a state or topic rather than the element's purpose.
_MODIFIER_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")
# Redundant nesting is flattened from this depth on, because wrappers are built recursively.
_FLAT_DEPTH = 64
# Plain containers are retained for this many more emitted levels, unless they repeat one another.
_LAYOUT_LEVELS = 16

_MARKUP_PATTERN = re.compile(
    r"""<!(?=--).*?(?:--!?>|\Z) | <[!?][^>]*+>?
      | <(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_NAME_PART_PATTERN = re.compile(
    r"[A-Z]?[a-z][a-z0-9]*|[A-Z0-9]+(?![a-z])|[0-9][a-z0-9]*"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Tag(NamedTuple):
    """A start tag and its role per the markup: main, article, furniture (boilerplate) or hidden."""

    name: str
    style: str = ""
    role: str = ""


class Text(NamedTuple):
    """A whitespace-normalised text block and the number of its characters inside links."""

    text: str
    link_chars: int


class _Element(NamedTuple):
    """An open element, with the roles and semantic signatures accumulated since ``_FLAT_DEPTH``."""

    name: str
    style: str = ""
    kept: bool = True
    roles: frozenset[str] = frozenset()
    meanings: frozenset[tuple] = frozenset()


def tokens(html: str) -> Iterator[Tag | Text | None]:
    """Yield the page's start tags and text blocks, and ``None`` for each matching end tag.

    Inline markup is stripped. End tag matching and roles apply at any depth. Deeply nested elements
    that are plain containers, or repeat an ancestor's semantics, only act as block separators.
    """
    stack: list[_Element] = []
    depths_by_tag: dict[str, list[int]] = {}
    for token in _tokenize_html(html):
        if isinstance(token, Text):
            yield token
            continue
        if is_start_tag := isinstance(token, Tag):
            depth = _depth_after_implied_ends(stack, depths_by_tag, token.name)
        else:
            depth = depths_by_tag[token][-1] if depths_by_tag.get(token) else len(stack)
        while len(stack) > depth:
            element = stack.pop()
            depths_by_tag[element.name].pop()
            if element.kept:
                yield None
        if is_start_tag:
            element = (
                _Element(token.name)
                if depth < _FLAT_DEPTH
                else _make_deep_element(token, stack[-1])
            )
            stack.append(element)
            depths_by_tag.setdefault(token.name, []).append(depth)
            if element.kept:
                yield token
    yield from (None for element in stack if element.kept)


def _make_deep_element(tag: Tag, parent: _Element) -> _Element:
    """Build a deeply nested element, kept only if its role, prose type or tag is new in context."""
    if tag.role:
        signature = tag.role, parent.roles
    elif tag.name in PROSE_TAGS:
        signature = tag.name, "article" in parent.roles
    else:
        signature = (
            (tag, parent.style) if len(parent.meanings) < _LAYOUT_LEVELS else None
        )
    if signature is None or signature in parent.meanings:
        return parent._replace(name=tag.name, style=tag.style, kept=False)
    roles = parent.roles | {tag.role} if tag.role else parent.roles
    return _Element(tag.name, tag.style, True, roles, parent.meanings | {signature})


def _tokenize_html(html: str) -> Iterator[Tag | Text | str]:
    """Yield text blocks, block start tags and block end tag names, without balancing the tags."""
    position = 0
    fragments = []
    link_chars = 0
    in_link = False
    unclosed_tags = set()
    while True:
        match = _MARKUP_PATTERN.search(html, position)
        if fragment := html[position : match.start() if match else None]:
            fragments.append(unescape(fragment))
            link_chars += in_link and len(" ".join(fragments[-1].split()))
        closing, name, attributes = match.groups("") if match else ("/", "html", "")
        name = name.lower()
        if fragments and (name in _BLOCK_TAGS or name in _BREAK_TAGS):
            if text := " ".join("".join(fragments).split()):
                yield Text(text, link_chars)
            fragments, link_chars = [], 0
        if not match:
            return
        position = match.end()
        if name in _BLOCK_TAGS:
            in_link &= not closing
            yield name if closing else _parse_tag(name, attributes)
        elif name == "a":
            in_link = not closing and "href" in attributes.lower()
        elif (
            name
            and not closing
            and name not in unclosed_tags
            and not attributes.endswith("/")
        ):
            if name in _NON_TEXT_TAGS or _parse_tag(name, attributes).role == "hidden":
                if end_match := _end_tag_pattern(name).search(html, position):
                    position = end_match.start()
                elif name in _CODE_TAGS:
                    position = len(html)
                else:
                    unclosed_tags.add(name)


def _depth_after_implied_ends(
    stack: list[_Element], depths_by_tag: dict[str, list[int]], name: str
) -> int:
    """Return the stack depth after applying the end tags implied by start tag ``name``."""
    depth = len(stack)
    if name in _IMPLIED_END_TAGS:
        close_depth, scope_depth = (
            _find_innermost_open(depths_by_tag, names)
            for names in _IMPLIED_END_TAGS[name]
        )
        depth = close_depth if close_depth > scope_depth else depth
    innermost = stack[depth - 1].name if depth else ""
    return depth - (innermost == "p" or (innermost in HEADINGS and name in PROSE_TAGS))


def _find_innermost_open(depths_by_tag: dict[str, list[int]], names: set[str]) -> int:
    """Return the stack index of the innermost open element in ``names``, or -1 if there is none."""
    return max(
        (depths_by_tag[name][-1] for name in names if depths_by_tag.get(name)),
        default=-1,
    )


@lru_cache(maxsize=256)
def _end_tag_pattern(name: str) -> re.Pattern:
    return re.compile(rf"</{re.escape(name)}[\s/>]", re.IGNORECASE)


@lru_cache(maxsize=4096)
def _parse_tag(name: str, attributes: str) -> Tag:
    """Parse a start tag and infer its style and role.

    The style is the first class, or a container's id, with page-specific numbers stripped.
    """
    attrs = {
        key.lower(): "".join(value)
        for key, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    labels = attrs.get("class", "").split()
    if name not in HEADINGS and name != "p":
        labels += attrs.get("id", "").split()
    role = attrs.get("role", "").lower()
    semantic_labels = [
        label for label in (*labels, role) if not label.startswith(_MODIFIER_PREFIXES)
    ]
    keywords = {
        word.lower() for word in _NAME_PART_PATTERN.findall(" ".join(semantic_labels))
    }
    style = re.sub(r"\d{3,}|[-_]\d+", "", labels[0])[:64] if labels else ""
    is_inline_ad = name not in _BLOCK_TAGS and keywords & _ADVERT_NAMES
    if (
        "hidden" in attrs
        or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
        or is_inline_ad
    ):
        return Tag(name, style, "hidden")
    if name == "main" or role == "main":
        return Tag(name, style, "main")
    if name in _BOILERPLATE_TAGS or (
        keywords & _BOILERPLATE_NAMES and name not in HEADINGS
    ):
        return Tag(name, style, "furniture")
    return Tag(name, style, "article" if "article" in (name, role) else "")
