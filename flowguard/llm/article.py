"""Select the wrapper slots that contain a page's article.

The body is the element whose slots contain the most prose, averaged over the host's pages, so a
short article still outranks long comments. Template text is down-weighted by its page count.
"""

from collections.abc import Iterator

from flowguard.llm.markup import HEADINGS, PROSE_TAGS
from flowguard.llm.wrappers import GROUP, PAGE, TEXT, Term

Path = tuple[Term, ...]

# A page is aligned with a wrapper that has already counted it, so 3 means one other page.
_MIN_TEMPLATE_PAGES = 3
# Maximum length of the short field, such as an author or date, that accompanies a user comment.
_NAME_CHARS = 40
_TABLE_TAGS = ("table", "tbody", "tr", "td")


def find_article_blocks(page: Term) -> list[int]:
    """Return the article's block indices for a page aligned with its host's wrapper."""
    page = _remove_boilerplate(page, page.chars, within_article=False)
    paths = list(_iter_body_candidates((page,)))
    landmark_paths = [path for path in paths if any(map(_is_landmark, path))]
    path = max(
        landmark_paths or paths,
        key=lambda path: _score_prose(path[-1]) / path[-1].occurrences,
    )
    body = path[-1]
    region = _find_article_region(path)
    # If even the body is constant, the host's pages are duplicates and no template can be inferred.
    body_varies = any(
        term.tag == TEXT and not _is_template(term) for term in body.walk()
    )
    blocks = sorted(_iter_content_blocks(region, path, body_varies))
    if blocks and not _has_title(region):
        blocks = _find_headline(page, blocks[0], body_varies) + blocks
    return blocks


def _remove_boilerplate(term: Term, page_chars: int, within_article: bool) -> Term:
    """Prune the parts of a term that are absent from this page, hidden or marked as boilerplate.

    Layout elements that wrap the article, and article titles, are kept despite boilerplate markup.
    """
    within_article |= term.tag.role in ("main", "article")
    parts = []
    for part in term.parts:
        if not part.blocks or part.tag.role == "hidden":
            continue
        if part.tag.role == "furniture" and not _wraps_article(part, page_chars):
            has_paragraphs = term.tag != PAGE and any(
                sibling.tag.name == "p" for sibling in term.parts
            )
            titles = (
                node for node in part.walk() if node.tag.name == "h1" and node.blocks
            )
            parts += (
                title
                for title in titles
                if within_article or has_paragraphs or _has_variable_text(title)
            )
        elif (
            not part.parts
            or (part := _remove_boilerplate(part, page_chars, within_article)).parts
        ):
            parts.append(part)
    term = term._replace(parts=tuple(parts))
    return (
        _convert_layout_table(term)
        if term.tag.name == "table" and _has_title(term)
        else term
    )


def _wraps_article(term: Term, page_chars: int) -> bool:
    tags = [part.tag for part in term.walk() if part.blocks]
    if any(tag.role == "main" for tag in tags):
        return True
    if not _has_title(term):
        return False
    if term.tag.name == "form" or any(tag.role == "article" for tag in tags):
        return True
    return 2 * term.chars > page_chars and any(tag.name == "p" for tag in tags)


def _has_title(term: Term) -> bool:
    return any(part.tag.name == "h1" and part.blocks for part in term.walk())


def _convert_layout_table(term: Term) -> Term:
    """Convert table elements to divs, since a table containing the page title is used for layout."""
    if term.tag.name not in _TABLE_TAGS:
        return term
    parts = (
        term.parts
        if term.tag.name == "td"
        else tuple(map(_convert_layout_table, term.parts))
    )
    return term._replace(tag=term.tag._replace(name="div"), parts=parts)


def _is_landmark(term: Term) -> bool:
    return term.tag.role in ("main", "article") and not term.repeated


def _has_variable_text(term: Term) -> bool:
    return any(slot.tag == TEXT and slot.literal is None for slot in term.walk())


def _is_template(slot: Term) -> bool:
    return slot.literal is not None and slot.pages >= _MIN_TEMPLATE_PAGES


def _is_running_text(term: Term) -> bool:
    """Return whether the term is part of its parent's text rather than a separate container."""
    if term.tag.name in PROSE_TAGS or term.tag.name in (TEXT.name, GROUP):
        return True
    return term.repeated and all(part.tag == TEXT for part in term.parts)


def _iter_body_candidates(path: Path) -> Iterator[Path]:
    """Yield the path to each element that could be the article body."""
    term = path[-1]
    if not _is_running_text(term):
        yield path
    for part in term.parts:
        if part.parts:
            yield from _iter_body_candidates((*path, part))


def _score_prose(term: Term) -> float:
    if term.tag == TEXT:
        return (term.chars - term.link_chars) / (
            term.pages if _is_template(term) else 1
        )
    return sum(_score_prose(part) for part in term.parts if _is_running_text(part))


def _find_article_region(body_path: Path) -> Term:
    """Return the enclosing article element, or else the body with its sibling sections and title."""
    for term in reversed(body_path):
        if term.tag.role == "article":
            return term
    depth = len(body_path) - 1
    while depth:
        term, parent = body_path[depth], body_path[depth - 1]
        is_section = term.tag.name == "section" or term.tag.style
        has_sibling_section = (
            is_section and sum(part.tag == term.tag for part in parent.parts) > 1
        )
        if not (term.repeated or parent.tag.name == GROUP or has_sibling_section):
            return _extend_to_title(parent, term) if depth > 1 else term
        depth -= 1
    return body_path[0]


def _extend_to_title(parent: Term, body: Term) -> Term:
    """If an untitled body follows a sibling title, extend it to that title and any continuation."""
    end = parent.parts.index(body) + 1
    title_indices = [
        i for i, part in enumerate(parent.parts[:end]) if part.tag.name == "h1"
    ]
    if not title_indices or _has_title(body):
        return body
    following = (
        p for p in parent.parts[end:] if _is_running_text(p) or p.tag == body.tag
    )
    return parent._replace(parts=(*parent.parts[title_indices[-1] : end], *following))


def _iter_content_blocks(
    term: Term, body_path: Path, body_varies: bool
) -> Iterator[int]:
    """Yield the region's block indices, skipping template notices, link lists and user comments."""
    if term.tag == TEXT:
        yield from term.blocks
    for i, part in enumerate(term.parts):
        if not any(part is node for node in body_path):
            slots = [node for node in part.walk() if node.tag == TEXT]
            is_container = not _is_running_text(part)
            is_standalone = is_container or (
                part.tag.style and part.tag.name not in (GROUP, *HEADINGS)
            )
            if body_varies and is_standalone and all(map(_is_template, slots)):
                continue
            if (
                is_container or part.tag.name in ("ul", "ol")
            ) and 3 * part.link_chars > 2 * part.chars:
                continue
            if is_container and _is_comment_section(
                part, term.parts[i + 1 :], body_path
            ):
                continue
        yield from _iter_content_blocks(part, body_path, body_varies)


def _is_comment_section(
    container: Term, next_siblings: tuple[Term, ...], body_path: Path
) -> bool:
    """Return whether a container after the prose lists untitled records, e.g. author and comment."""
    if any(map(_is_running_text, next_siblings)) or min(container.blocks) <= min(
        body_path[-1].blocks
    ):
        return False
    return any(
        term.repeated
        and len(term.parts) > 1
        and not _is_running_text(term)
        and term.tag.name != "section"
        and any(part.chars <= _NAME_CHARS * part.occurrences for part in term.parts)
        and all(term.tag != node.tag for node in body_path if node.repeated)
        and not any(part.tag.name in HEADINGS for part in term.parts)
        for term in container.walk()
    )


def _find_headline(page: Term, first_block: int, body_varies: bool) -> list[int]:
    """Find the last ``h1`` block before the body, ignoring template text such as the site name."""
    title_blocks = [
        block
        for heading in page.walk()
        if heading.tag.name == "h1"
        for slot in heading.walk()
        if slot.tag == TEXT and not (body_varies and _is_template(slot))
        for block in slot.blocks
        if block < first_block
    ]
    return sorted(title_blocks)[-1:]
