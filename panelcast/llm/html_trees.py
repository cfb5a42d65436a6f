"""Parse HTML into a tree of block elements and align trees using simple tree matching."""

import html
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Generator
from functools import cached_property
from typing import NamedTuple

# Elements that contain prose. Siblings with the same label collapse into a single node.
PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote figure figcaption caption address".split()
)
# Elements that group prose, such as lists and tables.
GROUPING_TAGS = frozenset("ul ol dl table thead tbody tfoot tr td th hgroup".split())
# Elements whose semantics indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    "nav aside footer header form menu dialog button select label".split()
)
# Keywords in a class, id or role that indicate ads or user comments.
_AD_AND_COMMENT_WORDS = frozenset(
    """ad ads adsbygoogle advert adverts advertisement advertising comment comments disqus replies reply
    sponsor sponsored""".split()
)
# All boilerplate keywords, including those for ads and comments.
_BOILERPLATE_WORDS = _AD_AND_COMMENT_WORDS | frozenset(
    """alert banner breadcrumb breadcrumbs byline complementary consent contentinfo cookie cookies copyright
    footer masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo related
    share sharing sidebar signup social subscribe toolbar widget""".split()
)
# Generic layout words that do not identify an element's purpose, such as "list" in "comment-list".
_LAYOUT_WORDS = frozenset(
    """area articles author bar block body bottom box button buttons container content form icons inner item
    items left link links list meta outer panel posts primary right secondary section slot stories text thread
    title top unit wrap wrapper""".split()
)
# A keyword qualified by one of these, as in "has-sidebar", does not describe the element itself.
_QUALIFIERS = frozenset("has no with without tag category".split())

_BLOCK_TAGS = (
    PROSE_TAGS
    | GROUPING_TAGS
    | BOILERPLATE_TAGS
    | frozenset("div section article main center details summary fieldset".split())
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS | {"p"}
# Open elements that each start tag implicitly closes, in addition to paragraphs.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"tr", "td", "th"}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    rf"|(script|style|title|textarea|noscript|template|svg|iframe|object|video|audio)(?=[\s>]){_ATTRIBUTES}(?<!/)>"
    r".*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)"
    r"|[!?/][^>]*+(?:>|\Z))",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([\w-]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class Tree:
    """An array-backed tree with parents indexed before children. A label is a tag plus class, id and role names."""

    def __init__(self, labels: list[str], parents: list[int]):
        self.labels, self.parents = labels, parents

    @cached_property
    def tags(self) -> list[str]:
        """The tag of each node."""
        return [label.partition(" ")[0] for label in self.labels]

    @cached_property
    def children(self) -> list[list[int]]:
        """The children of each node, in document order."""
        children = [[] for _ in self.labels]
        for node, parent in enumerate(self.parents[1:], 1):
            children[parent].append(node)
        return children

    @cached_property
    def namesakes(self) -> dict[tuple[int, str], list[int]]:
        """Nodes grouped by (parent, label), in document order."""
        nodes_by_key = {}
        for node, key in enumerate(zip(self.parents, self.labels, strict=True)):
            nodes_by_key.setdefault(key, []).append(node)
        return nodes_by_key

    def ancestors(self, node: int) -> list[int]:
        """Return the path from the node to the root, inclusive."""
        path = []
        while node >= 0:
            path.append(node)
            node = self.parents[node]
        return path

    def subtree(self, node: int) -> list[int]:
        """Return the node and its descendants, in document order."""
        preorder, stack = [], [node]
        while stack:
            preorder.append(stack.pop())
            stack += reversed(self.children[preorder[-1]])
        return preorder

    def totals(self, values: list[float]) -> list[float]:
        """Return the sum of the values in each node's subtree."""
        totals = list(values)
        for node in range(len(totals) - 1, 0, -1):
            totals[self.parents[node]] += totals[node]
        return totals


class TextBlock(NamedTuple):
    """A run of text with its containing node and the number of characters inside links."""

    node: int
    text: str
    linked: int


def is_boilerplate_label(label: str) -> bool:
    """Return whether a class, id or role in the label indicates boilerplate."""
    return not _BOILERPLATE_WORDS.isdisjoint(_label_keywords(label))


def is_ad_or_comment_label(label: str) -> bool:
    """Return whether the label indicates ads or user comments."""
    return not _AD_AND_COMMENT_WORDS.isdisjoint(_label_keywords(label))


def _label_keywords(label: str) -> tuple[str, ...]:
    """Return the last non-layout word of each unqualified name, e.g. "price" for "share-price".

    Names on headings are ignored because they are anchors generated from the heading text.
    """
    tag, *names = label.split()
    names = [] if tag in _HEADING_TAGS else [name.split("-") for name in names]
    names = [
        [word for word in words if word not in _LAYOUT_WORDS]
        for words in names
        if _QUALIFIERS.isdisjoint(words)
    ]
    return tuple(words[-1] for words in names if words)


def parse_page(markup: str) -> tuple[Tree, list[TextBlock]]:
    """Parse HTML into a tree and its visible text blocks in linear time, tolerating malformed markup."""
    builder = _TreeBuilder()
    parts = _MARKUP.split(markup)
    builder.text(parts[0])
    for closing, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5], strict=True
    ):
        if closing:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), attributes)
        if text:
            builder.text(text)
    builder.end_block()
    return Tree(builder.labels, builder.parents), builder.blocks


def align_trees(template: Tree, page: Tree, strict: bool = False) -> list[int]:
    """Map each page node to a template node (slot), or -1 if unmatched, using Yang's simple tree matching.

    The alignment maximizes the match score while preserving parent-child relationships and sibling order.
    Nodes need the same tag and either the same names (triple weight) or, unless ``strict``, matching descendants.
    """
    template_keys, page_keys = (
        (template.labels, page.labels) if strict else (template.tags, page.tags)
    )
    failed_embeddings = set()

    def embed_subtree(template_root: int, page_root: int) -> Generator:
        """Linear-time fast path for ``match_subtrees`` when the template subtree contains the page subtree."""
        score, chain, slot = 0, (), -1
        for node in page.children[page_root]:
            candidate_slots = template.namesakes.get(
                (template_root, page.labels[node]), []
            )
            for i in range(bisect_right(candidate_slots, slot), len(candidate_slots)):
                if child_match := (
                    yield embed_subtree(slot := candidate_slots[i], node)
                ):
                    break
            else:
                failed_embeddings.add((template_root, page_root))
                return None
            score = score + child_match[0] + 3
            chain = (chain, (slot, node), child_match[1])
        return score, chain

    def match_subtrees(template_root: int, page_root: int) -> Generator:
        """Return the match score and the matched pairs as a chain of (previous siblings, pair, descendants)."""
        if (template_root, page_root) not in failed_embeddings and (
            full_match := (yield embed_subtree(template_root, page_root))
        ):
            return full_match
        shared_keys = {template_keys[slot] for slot in template.children[template_root]}
        shared_keys &= {page_keys[node] for node in page.children[page_root]}
        nodes = [
            node for node in page.children[page_root] if page_keys[node] in shared_keys
        ]
        curr_row = [(0, ())] * (len(nodes) + 1)
        for slot in (
            slot
            for slot in template.children[template_root]
            if template_keys[slot] in shared_keys
        ):
            prev_row, curr_row = curr_row, [curr_row[0]]
            for i, node in enumerate(nodes):
                best = (
                    curr_row[i]
                    if curr_row[i][0] > prev_row[i + 1][0]
                    else prev_row[i + 1]
                )
                if template_keys[slot] == page_keys[node]:
                    score, descendants = yield match_subtrees(slot, node)
                    score += (
                        3 if template.labels[slot] == page.labels[node] else score > 0
                    )
                    if prev_row[i][0] + score > best[0]:
                        best = (
                            prev_row[i][0] + score,
                            (prev_row[i][1], (slot, node), descendants),
                        )
                curr_row.append(best)
        return curr_row[-1]

    slots = [0] + [-1] * (len(page.labels) - 1)
    chains = [_run_trampoline(match_subtrees(0, 0))[1]]
    while chains:
        if chain := chains.pop():
            prev_siblings, (slot, node), descendants = chain
            slots[node] = slot
            chains += [prev_siblings, descendants]
    return slots


def merge(template: Tree, page: Tree) -> Tree:
    """Return the template with each unmatched page subtree inserted after its matched predecessor.

    Uses strict label matching so that a host's different layouts get separate slots.
    """
    slots = align_trees(template, page, strict=True)
    if -1 not in slots:
        return template
    labels = list(template.labels)
    children = [list(child_slots) for child_slots in template.children]
    for parent, siblings in enumerate(page.children):
        sibling_slots = children[slots[parent]]
        insert_pos = 0
        for node in siblings:
            if slots[node] < 0:
                slots[node] = len(labels)
                labels.append(page.labels[node])
                children.append([])
                sibling_slots.insert(insert_pos, slots[node])
            insert_pos = sibling_slots.index(slots[node], insert_pos) + 1

    bfs_order, parents = [0], [-1]
    for new_index, node in enumerate(bfs_order):
        bfs_order += children[node]
        parents += [new_index] * len(children[node])
    return Tree([labels[node] for node in bfs_order], parents)


def _run_trampoline(call: Generator):
    """Run a generator that yields its recursive calls, using an explicit stack to avoid the recursion limit."""
    call_stack, result = [call], None
    while call_stack:
        try:
            call_stack.append(call_stack[-1].send(result))
            result = None
        except StopIteration as stop:
            call_stack.pop()
            result = stop.value
    return result


class _OpenElement(NamedTuple):
    tag: str
    node: int
    hidden: bool
    seen: dict[str, int]


class _TreeBuilder:
    """Builds nodes and text blocks from tags and text, inferring omitted end tags."""

    def __init__(self):
        self.labels = ["html"]
        self.parents = [-1]
        self.blocks = []
        self.nodes: dict[tuple[int, str, int], int] = {}
        self.stack = [_OpenElement("html", 0, False, {})]
        self.open_tags = Counter()
        self.pending = []
        self.linked = 0
        self.in_link = False

    def open(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS:
            self.text(" " if tag in ("br", "hr") else "")
            return
        self.in_link |= tag == "a" and "href" in attributes.lower()
        label, hidden = _build_label(tag, attributes) if attributes else (tag, False)
        if tag in _BLOCK_TAGS:
            while (
                current_tag := self.stack[-1].tag
            ) in _PARAGRAPH_TAGS or current_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.close(current_tag)
        elif tag in ("html", "body") or not (
            hidden or self.open_tags[tag] or is_boilerplate_label(label)
        ):
            return

        self.end_block()
        parent = self.stack[-1]
        parent.seen[label] = 0 if tag in PROSE_TAGS else parent.seen.get(label, 0) + 1
        node = self.nodes.setdefault(
            (parent.node, label, parent.seen[label]), len(self.labels)
        )
        if node == len(self.labels):
            self.labels.append(label)
            self.parents.append(parent.node)
        self.stack.append(_OpenElement(tag, node, hidden or parent.hidden, {}))
        self.open_tags[tag] += 1

    def close(self, tag: str) -> None:
        self.in_link &= tag != "a"
        if self.open_tags[tag]:
            self.end_block()
            closed_tag = None
            while closed_tag != tag:
                closed_tag = self.stack.pop().tag
                self.open_tags[closed_tag] -= 1
            self.in_link &= tag in _PARAGRAPH_TAGS
        elif tag in _BLOCK_TAGS:
            self.text(" ")

    def text(self, raw: str) -> None:
        if not self.stack[-1].hidden:
            # Python rejects integers with thousands of digits, and such character references are invalid anyway.
            self.pending.append(
                html.unescape(re.sub(r"&#\d{100,};?", "�", raw) if "&#" in raw else raw)
            )
            self.linked += self.in_link * len(self.pending[-1])

    def end_block(self) -> None:
        if self.pending:
            if text := " ".join("".join(self.pending).split()):
                self.blocks.append(
                    TextBlock(self.stack[-1].node, text, min(self.linked, len(text)))
                )
            self.pending, self.linked = [], 0


def _build_label(tag: str, attributes: str) -> tuple[str, bool]:
    """Return an element's label and whether it is hidden. Digits in names are dropped as they vary across pages."""
    attrs = {
        name: "".join(value) for name, *value in _ATTRIBUTE.findall(attributes.lower())
    }
    names = " ".join(attrs.get(name, "") for name in ("class", "id", "role")).split()
    names = ["-".join(words) for name in names if (words := re.findall("[a-z]+", name))]
    hidden = (
        "hidden" in attrs
        or "style" in attrs
        and bool(_INVISIBLE.search(attrs["style"]))
    )
    return " ".join([tag, *names]), hidden
