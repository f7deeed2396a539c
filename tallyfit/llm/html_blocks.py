"""Segment a web page into a flat list of text blocks with classification features.

Markup is often misleading: a content wrapper may be named "sidebar-left", or a user comment may be
an ``article``. Markup hints are therefore checked against the location of the page's non-link text
and headline.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

from tallyfit.llm.html_markup import ARTICLE, MAIN, Page, Passage, parse_page

# Boilerplate types that can contain a title, or nested articles, without being the main content.
_TITLE_CONTAINERS = {"banner", "header", "logo", "masthead"}
_ARTICLE_LIST_CONTAINERS = {
    "aside",
    "comment",
    "discussion",
    "related",
    "replies",
    "reply",
    "teaser",
}
# Comment section headings in English, German, French and Spanish.
_COMMENTS_HEADING_PATTERN = re.compile(
    r"(\d+ )?(readers?'? )?(comments?|replies|responses|kommentare|commentaires|comentarios)"
    r"[ :(\d)]*|leave a (comment|reply)",
    re.IGNORECASE,
)
# Minimum share of the page's non-link text needed to trust markup that identifies the article.
_MIN_BODY_SHARE = 0.1


class Block(NamedTuple):
    """A text block and its features.

    ``in_furniture`` flags boilerplate. If an article body is detected, every other block is either
    ``in_body`` or ``off_body``.
    """

    text: str
    words: int
    link_density: float
    is_heading: int
    is_paragraph: int
    in_furniture: int
    in_body: int
    off_body: int


def text_blocks(html: str) -> list[Block]:
    """Split a page's visible text at block-level elements. Malformed markup is tolerated."""
    page = parse_page(html)
    ranks = _compute_body_ranks(page, _find_boilerplate(page))
    body = _find_body_by_markup(page, ranks) or _find_body_by_headline(page, ranks)
    return [
        Block(
            passage.text,
            words=passage.text.count(" ") + 1,
            link_density=passage.linked / (passage.linked + passage.unlinked),
            is_heading=int(passage.is_heading),
            is_paragraph=int(passage.block == "p"),
            in_furniture=int(idx not in ranks),
            in_body=int(idx in body),
            off_body=int(bool(body) and idx in ranks and idx not in body),
        )
        for idx, passage in enumerate(page.passages)
    ]


def _find_boilerplate(page: Page) -> set[int]:
    """Return the indices of boilerplate elements such as menus, ads and comments."""
    boilerplate = {
        idx for idx, element in enumerate(page.elements) if element.furniture
    }
    boilerplate -= page.holders(_elements_with_rank(page, MAIN))
    boilerplate -= {*page.lineage(_find_article_wrapper(page, boilerplate))}
    h1_ancestors = page.holders(
        passage.element for passage in page.passages if passage.block == "h1"
    )
    boilerplate |= {*_find_comment_sections(page)} - h1_ancestors

    # If an article contains the headline, treat the other articles as comments or teasers.
    articles = _elements_with_rank(page, ARTICLE)
    containers = page.innermost(boilerplate | articles)
    main_articles = (articles & h1_ancestors) - boilerplate
    if any(
        containers[passage.element] in main_articles
        for passage in page.passages
        if not passage.is_heading
    ):
        boilerplate |= articles - h1_ancestors
    return boilerplate


def _elements_with_rank(page: Page, rank: int) -> set[int]:
    return {
        idx for idx, element in enumerate(page.elements) if element.body_rank == rank
    }


def _find_article_wrapper(page: Page, boilerplate: set[int]) -> int:
    """Return the index of the boilerplate element that wraps the article, or 0 if none does.

    The wrapper must have its own headline or ``article``, and more non-link text than the
    non-boilerplate part of the page.
    """
    kinds = {idx: page.elements[idx].furniture for idx in boilerplate}
    containers = page.innermost(boilerplate)
    nearest_article = page.innermost(_elements_with_rank(page, ARTICLE))
    headline_containers = page.innermost(
        {idx for idx in boilerplate if kinds[idx] not in _TITLE_CONTAINERS}
    )
    nearest_main = page.innermost(_elements_with_rank(page, MAIN))
    text_lengths = Counter()
    candidates = {0}
    for passage in page.passages:
        element_idx = passage.element
        container = containers[passage.element]
        if passage.block == "h1":
            candidates.add(headline_containers[element_idx])
        if not container and (
            nearest_article[element_idx]
            or (nearest_main[element_idx] and not passage.is_heading)
        ):
            return 0
        if passage.is_heading:
            continue
        if (
            nearest_article[element_idx] >= container
            and kinds.get(container) not in _ARTICLE_LIST_CONTAINERS
        ):
            candidates.add(container)
        text_lengths[container] += passage.unlinked
    return max(sorted(candidates), key=text_lengths.__getitem__)


def _find_comment_sections(page: Page) -> Iterator[int]:
    """Yield the indices of elements that start with a heading such as "3 comments"."""
    for previous, passage in pairwise(page.passages):
        if passage.is_heading and _COMMENTS_HEADING_PATTERN.fullmatch(passage.text):
            section_idx = page.elements[passage.element].parent
            if section_idx > previous.element:
                yield section_idx


def _compute_body_ranks(page: Page, boilerplate: set[int]) -> dict[int, int]:
    """Rank each non-boilerplate passage by how strongly the markup indicates main text.

    A heading inside an article's header is not treated as boilerplate.
    """
    in_boilerplate = page.innermost(boilerplate)
    in_non_header = page.innermost(
        {idx for idx in boilerplate if page.elements[idx].furniture != "header"}
    )
    element_ranks = [0] * len(page.elements)
    for idx, element in enumerate(page.elements):
        element_ranks[idx] = max(
            element_ranks[element.parent],
            0 if in_boilerplate[idx] else element.body_rank,
        )

    def is_content(passage: Passage) -> bool:
        is_body_heading = passage.is_heading and element_ranks[passage.element]
        return not (in_non_header if is_body_heading else in_boilerplate)[
            passage.element
        ]

    return {
        idx: element_ranks[passage.element]
        for idx, passage in enumerate(page.passages)
        if is_content(passage)
    }


def _find_body_by_markup(page: Page, ranks: dict[int, int]) -> set[int]:
    """Select passages at or above the highest rank with enough text, plus a preceding headline."""
    text_lengths = Counter()
    for idx, rank in ranks.items():
        for min_rank in range(rank + 1):
            text_lengths[min_rank] += page.passages[idx].unlinked
    best_rank = max(
        (
            rank
            for rank in text_lengths
            if text_lengths[rank] >= _MIN_BODY_SHARE * text_lengths[0]
        ),
        default=0,
    )
    body = {idx for idx, rank in ranks.items() if 0 < best_rank <= rank}
    if body and not page.passages[min(body)].is_heading:
        for idx in reversed(range(min(body))):
            if _is_menu(page.passages[idx]):
                break
            if idx in ranks and page.passages[idx].block == "h1":
                return body | {idx}
    return body


def _find_body_by_headline(page: Page, ranks: dict[int, int]) -> set[int]:
    """Select the passages in the container of the first headline that follows a menu.

    This is the fallback for pages without usable markup hints. The container is accepted only if
    it holds more than half of the page's non-link text.
    """
    menu_idx = None
    for idx, passage in enumerate(page.passages):
        if menu_idx is not None and idx in ranks and passage.block == "h1":
            in_container = page.innermost(
                {i for i in page.lineage(passage.element) if i > menu_idx}
            )
            body = {i for i in ranks if in_container[page.passages[i].element]}
            body_length, total_length = (
                sum(page.passages[i].unlinked for i in indices)
                for indices in (body, ranks)
            )
            return body if 2 * body_length > total_length else set()
        if _is_menu(passage):
            menu_idx = passage.element
    return set()


def _is_menu(passage: Passage) -> bool:
    return passage.linked > passage.unlinked
