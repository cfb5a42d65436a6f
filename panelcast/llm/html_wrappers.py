"""Wrapper induction: identify the content slots in a host's template and use them to classify page nodes.

Content is text near the headline that varies across pages. Class, id and role names are only a secondary signal.
"""

from collections.abc import Iterable
from itertools import pairwise
from typing import NamedTuple

from panelcast.llm.html_trees import (
    BOILERPLATE_TAGS,
    GROUPING_TAGS,
    PROSE_TAGS,
    Tree,
    is_boilerplate_label,
    is_ad_or_comment_label,
)

_MAX_LINK_DENSITY = 0.8
# Varying characters per page that qualify as an article, whatever follows. Shorter text may be a byline or lead.
_MIN_ARTICLE_CHARS = 250
# Weight applied during content selection to text inside a form or under a name like "sidebar".
_SUSPECTED_BOILERPLATE_WEIGHT = 1 / 3


class Wrapper(NamedTuple):
    """A host's extraction rules: the content slot, template slots and constant (slot, text hash) blocks."""

    content: int
    template_slots: list[int]
    constant_blocks: list[tuple[int, int]]


def induce_wrapper(
    template: Tree,
    chars: list[int],
    deduped_chars: list[int],
    constant_blocks: Iterable[tuple[int, int]],
    n_pages: int,
) -> Wrapper:
    """Build a wrapper from each slot's total and deduplicated character counts over ``n_pages`` distinct articles.

    A slot is a template slot if its ratio of unique text is at most half the main slot's, which also catches
    rotating ads and teasers. Plain paragraphs and headings are exempt: only their constant blocks are removed.
    """
    main_slot = find_main_slot(template, deduped_chars, n_pages)
    main_unique_ratio = deduped_chars[main_slot] / max(chars[main_slot], 1)
    repetitive_slots = [
        slot
        for slot, count in enumerate(chars)
        if 0 < 2 * deduped_chars[slot] <= main_unique_ratio * count
    ]
    template_slots = [
        slot for slot in repetitive_slots if not _is_plain_text_node(template, slot)
    ]
    return Wrapper(
        find_content_root(template, deduped_chars, n_pages),
        template_slots,
        sorted(constant_blocks),
    )


def find_main_slot(template: Tree, deduped_chars: list[int], n_pages: int) -> int:
    """Return the article slot with the most deduplicated text, breaking ties by document order."""
    return max(
        template.subtree(find_content_root(template, deduped_chars, n_pages)),
        key=deduped_chars.__getitem__,
    )


def find_content_root(tree: Tree, weights: list[float], n_pages: int = 1) -> int:
    """Return the article's root node, given each node's count of varying characters over ``n_pages`` pages.

    Prefer the ``article`` element containing the headline. Otherwise, start at the headline and take the
    first node whose direct weight reaches the minimum article length or half the largest direct weight, so
    that longer comments further down are not selected. Then expand it to cover the rest of the article.
    """
    weights = _downweight_boilerplate(tree, weights, n_pages)
    preorder = tree.subtree(0)
    # Skip headings shared by all pages, which weigh less than a few characters per page.
    headlines = [
        node
        for node in preorder
        if tree.tags[node] == "h1" and weights[node] > 3 * (n_pages - 1)
    ]
    headline = max(headlines, key=weights.__getitem__, default=-1)
    totals = tree.totals(weights)
    direct_weights = _direct_weights(tree, weights)
    headline_path = tree.ancestors(headline)

    following = preorder[preorder.index(headline) :] if headlines else []
    candidates = [node for node in headline_path + following if direct_weights[node]]
    threshold = _MIN_ARTICLE_CHARS * n_pages if candidates else totals[0]
    threshold = min(
        threshold, max(direct_weights[node] for node in candidates or preorder) / 2
    )
    seed_node = next(
        node for node in candidates or preorder if direct_weights[node] >= threshold
    )

    seed_path = tree.ancestors(seed_node)
    for node in headline_path + seed_path:
        if tree.tags[node] == "article":
            return node
    # Expand to the parent if the nearest additional text is in siblings with the same label.
    for node, parent in pairwise(seed_path):
        if totals[parent] > totals[seed_node]:
            same_label_nodes = [
                sibling
                for sibling in tree.namesakes[parent, tree.labels[node]]
                if totals[sibling]
            ]
            return (
                parent
                if len(same_label_nodes) > 1
                and tree.labels[node] not in ("div", "td", "tr")
                else seed_node
            )
    return seed_node


def flag_boilerplate_nodes(tree: Tree, weights: list[float]) -> list[bool]:
    """Flag each node whose own tag or names indicate boilerplate.

    Article headers and elements that wrap the page are exempt, regardless of their names.
    """
    totals = tree.totals(weights)
    has_main, has_headline = (
        tree.totals([tag == target for tag in tree.tags]) for target in ("main", "h1")
    )
    is_boilerplate = [False]
    for node, parent in enumerate(tree.parents[1:], 1):
        has_marker = tree.tags[node] in BOILERPLATE_TAGS or is_boilerplate_label(
            tree.labels[node]
        )
        is_article_header = tree.tags[node] == "header" and tree.tags[parent] in (
            "article",
            "main",
        )
        has_most_text = 2 * totals[node] > totals[0] and tree.tags[node] != "header"
        is_page_container = (
            has_main[node]
            or has_headline[node]
            and (has_most_text or tree.tags[node] == "article")
        )
        is_boilerplate.append(
            has_marker and not is_article_header and not is_page_container
        )
    return is_boilerplate


def flag_content_nodes(
    page: Tree,
    slots: list[int],
    wrapper: Wrapper,
    chars: list[int],
    link_chars: list[int],
) -> list[bool]:
    """Flag the content nodes of a page, given each node's matched slot and character counts.

    A page without the content slot uses a different layout, so its content root is detected from that page alone.
    """
    in_template = [slot in wrapper.template_slots for slot in slots]
    weights = [
        (n_chars - n_link_chars) * (not is_template)
        for n_chars, n_link_chars, is_template in zip(
            chars, link_chars, in_template, strict=True
        )
    ]
    content_root = slots.index(wrapper.content) if wrapper.content in slots else 0
    if (
        not content_root
        or not page.totals(weights)[content_root]
        and page.tags[content_root] != "article"
    ):
        content_root = find_content_root(page, weights)

    is_boilerplate = flag_boilerplate_nodes(page, weights)
    for node in page.ancestors(content_root):
        is_boilerplate[node] = False
    in_content = [node == content_root for node in range(len(slots))]
    for node, parent in enumerate(page.parents[1:], 1):
        is_boilerplate[node] |= is_boilerplate[parent]
        in_content[node] |= in_content[parent] and not is_boilerplate[node]
    headlines = [
        node
        for node, tag in enumerate(page.tags)
        if tag == "h1" and not is_boilerplate[node]
    ]
    if headlines and not any(in_content[node] for node in headlines):
        in_content[headlines[-1]] = weights[headlines[-1]] > 0
    article_start = next(
        (
            node
            for node, tag in enumerate(page.tags)
            if in_content[node] and weights[node] and tag in PROSE_TAGS
        ),
        0,
    )

    def is_navigation(node: int) -> bool:
        """Detect navigation by link density, exempting plain prose and plain lists after the article starts."""
        if link_chars[node] <= _MAX_LINK_DENSITY * chars[node]:
            return False
        in_article = (
            content_root
            and 0 < article_start < node
            and _is_plain_text_node(page, page.parents[node])
        )
        return (
            not _is_plain_text_node(page, node)
            or page.tags[node] == "li"
            and not in_article
        )

    return [
        is_candidate and not in_template[node] and not is_navigation(node)
        for node, is_candidate in enumerate(in_content)
    ]


def _downweight_boilerplate(
    tree: Tree, weights: list[float], n_pages: int
) -> list[float]:
    """Zero out boilerplate weights. Forms and named containers with enough varying prose are only downweighted."""
    prose_totals = tree.totals(
        [
            weight * (tag in PROSE_TAGS)
            for weight, tag in zip(weights, tree.tags, strict=True)
        ]
    )
    factors = []
    for node, is_boilerplate in enumerate(flag_boilerplate_nodes(tree, weights)):
        tag, parent_factor = tree.tags[node], (
            factors[tree.parents[node]] if node else 1.0
        )
        may_wrap_content = (
            tag == "form" or tag not in BOILERPLATE_TAGS
        ) and not is_ad_or_comment_label(tree.labels[node])
        has_prose = (
            prose_totals[node]
            >= _SUSPECTED_BOILERPLATE_WEIGHT * _MIN_ARTICLE_CHARS * n_pages
        )
        factors.append(
            parent_factor
            * _SUSPECTED_BOILERPLATE_WEIGHT
            * (may_wrap_content and has_prose)
            if is_boilerplate
            else parent_factor
        )
    # Normalize so that a uniform penalty, e.g. from a form wrapping the whole page, has no effect.
    max_factor = (
        max(
            (factor for factor, weight in zip(factors, weights, strict=True) if weight),
            default=0,
        )
        or 1
    )
    return [
        weight * factor / max_factor
        for weight, factor in zip(weights, factors, strict=True)
    ]


def _direct_weights(tree: Tree, weights: list[float]) -> list[float]:
    """Roll up the weights of paragraphs, lists and lines into their containers, excluding headlines."""
    direct_weights = [
        weight * (tag != "h1") for weight, tag in zip(weights, tree.tags, strict=True)
    ]
    for node in range(len(weights) - 1, 0, -1):
        is_leaf_div = tree.labels[node] == "div" and not tree.children[node]
        if (
            tree.tags[node] in PROSE_TAGS
            or tree.labels[node] in ("ul", "ol", "dl")
            or is_leaf_div
        ):
            direct_weights[tree.parents[node]] += direct_weights[node]
            direct_weights[node] = 0
    return direct_weights


def _is_plain_text_node(tree: Tree, node: int) -> bool:
    """Return whether a node is a headline, or a prose or grouping element with no class, id or role name."""
    return (
        tree.labels[node] in PROSE_TAGS
        or tree.labels[node] in GROUPING_TAGS
        or tree.tags[node] == "h1"
    )
