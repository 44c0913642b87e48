"""Features and markup-derived labels for classifying text blocks as content or boilerplate."""

import re
from collections import Counter

from orgweave.llm.extraction.blocks import Element, Page

# Prior weight of each feature: what it adds to the log odds that a block is content, before any training.
FEATURE_PRIORS = {
    "any block": -5.5,
    "eight words or more": 1.0,
    "thirty words or more": 1.0,
    "some links": -1.0,
    "mostly links": -10.0,
    "ends a sentence": 0.5,
    "paragraph": 1.0,
    "heading": 0.5,
    "title": 6.5,
    "before the title": -3.0,
    "in the densest container": 7.0,
    "worded like a notice": -6.0,
}

# Block labels derived from the markup. FURNITURE marks boilerplate.
UNMARKED, IN_ARTICLE, BESIDE_ARTICLE, FURNITURE = range(4)

_NOTICE_PATTERN = re.compile(
    r"©|\b(?:all rights reserved|cookies|privacy policy|newsletter|subscribe|advertisement|sponsored|sign in|log in)\b"
)
_MAX_NOTICE_CHARACTERS = 250
_MIN_PROSE_CHARACTERS = 60
_OPENING_FACTOR = 5
_HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")


def extract_block_features(page: Page) -> list[tuple[int, int]]:
    """Return each block's feature bitmask, with bits in `FEATURE_PRIORS` order, and its markup label."""
    labels, title_idx = _label_blocks_from_markup(page)
    densest_subtree = _inside(page, {_find_densest_container(page, labels, title_idx)})
    block_features = []
    for idx, ((text, link_density, container), label) in enumerate(
        zip(page.blocks, labels)
    ):
        word_count = text.count(" ") + 1
        features = (
            True,
            word_count >= 8,
            word_count >= 30,
            link_density > 0.2,
            link_density > 0.6,
            text[-1] in '.!?…。”"',
            container.tag in ("p", "blockquote", "pre"),
            container.tag in _HEADING_TAGS,
            idx == title_idx,
            idx < title_idx,
            container in densest_subtree,
            len(text) <= _MAX_NOTICE_CHARACTERS
            and _NOTICE_PATTERN.search(text.lower()),
        )
        block_features.append(
            (sum([1 << bit for bit, present in enumerate(features) if present]), label)
        )
    return block_features


def _label_blocks_from_markup(page: Page) -> tuple[list[int], int]:
    """Return each block's markup label and the index of the title block (-1 if there is none).

    The article is the innermost article element enclosing a title candidate, falling back to any article element
    outside the boilerplate. An element that wraps that article, or a title candidate and most of the text, is never
    treated as boilerplate, regardless of its class.
    """
    containers = [block.box for block in page.blocks]
    title_candidates = _find_title_candidates(page)
    articles = {}
    for element in page.elements:
        articles[element] = (
            element if element.is_article else articles.get(element.parent)
        )
    title_idx = next((idx for idx in title_candidates if articles[containers[idx]]), -1)
    if title_idx >= 0:
        roots = {articles[containers[title_idx]]}
        wrappers = set(_get_ancestors(articles[containers[title_idx]]))
    else:
        roots = set(articles.values())
        wrappers = _find_page_wrappers(page, title_candidates)
    boilerplate = _inside(
        page, {element for element in page.elements if element.is_furniture} - wrappers
    )
    in_article = _inside(page, roots) - boilerplate
    if title_idx >= 0:
        in_article.add(containers[title_idx])
    else:
        title_idx = next(
            (idx for idx in title_candidates if containers[idx] not in boilerplate), -1
        )
    default = UNMARKED if in_article.isdisjoint(containers) else BESIDE_ARTICLE
    labels = [
        (
            IN_ARTICLE
            if node in in_article
            else FURNITURE if node in boilerplate else default
        )
        for node in containers
    ]
    return labels, title_idx


def _find_title_candidates(page: Page) -> list[int]:
    """Return candidate title block indices, most likely first: headings matching the page title, then any h1."""

    def matches_page_title(text: str) -> bool:
        return 2 * len(text) >= len(page.title) and text in page.title

    headings = [
        (idx, block)
        for idx, block in enumerate(page.blocks)
        if block.box.tag in _HEADING_TAGS
    ]
    title_matches = [
        idx
        for idx, block in headings
        if block.link_share < 1 and matches_page_title(block.text)
    ]
    return title_matches + [idx for idx, block in headings if block.box.tag == "h1"]


def _find_page_wrappers(page: Page, title_candidates: list[int]) -> set[Element]:
    """Return the elements that contain a title candidate and more than half of the page's remaining text."""
    lengths = Counter()
    title_containers = {page.blocks[idx].box for idx in title_candidates}
    for block in page.blocks:
        lengths[block.box] += 0 if block.box in title_containers else len(block.text)
    for element in reversed(page.elements):
        lengths[element.parent] += lengths[element]
        if element in title_containers:
            title_containers.add(element.parent)
    return {
        element
        for element in title_containers
        if 2 * lengths[element] > lengths[page.elements[0]]
    }


def _find_densest_container(page: Page, labels: list[int], title_idx: int) -> Element:
    """Return the element with the most non-link text, discounted by depth, or the title's parent if that encloses it.

    The parents of the title and of the first prose block after it are boosted, since comments may outweigh an article.
    """
    scores = dict.fromkeys(page.elements, 0.0)
    opening_parents = []
    for idx, ((text, link_density, container), label) in enumerate(
        zip(page.blocks, labels)
    ):
        if label in (UNMARKED, IN_ARTICLE):
            scores[container.parent or container] += (
                length := len(text) * (1 - link_density)
            )
            if (
                idx == title_idx
                or len(opening_parents) == 1
                and length >= _MIN_PROSE_CHARACTERS
            ):
                opening_parents.append(container.parent or container)
    for element in reversed(page.elements[1:]):
        scores[element.parent] += scores[element] / 2
    boosted = set(opening_parents) - {page.elements[0]}
    densest = max(
        scores,
        key=lambda element: scores[element]
        * (_OPENING_FACTOR if element in boosted else 1),
    )
    title_parent = page.blocks[title_idx].box.parent if title_idx >= 0 else densest
    return (
        title_parent
        if title_parent.parent and title_parent in _get_ancestors(densest)
        else densest
    )


def _get_ancestors(element: Element) -> list[Element]:
    ancestors = [element]
    while ancestors[-1].parent:
        ancestors.append(ancestors[-1].parent)
    return ancestors


def _inside(page: Page, containers: set[Element]) -> set[Element]:
    """Return the containers and all their descendants."""
    descendants = set()
    for element in page.elements:
        if element in containers or element.parent in descendants:
            descendants.add(element)
    return descendants
