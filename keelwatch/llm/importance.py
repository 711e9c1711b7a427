"""Classify the subtrees of a page layout as main content or boilerplate, using the site style tree."""

from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from keelwatch.llm.dom import (
    ADVERT_WORDS,
    CONTAINER_TAGS,
    HEADING_TAGS,
    Block,
    Node,
    extract_attribute_words,
)

# Decay factor applied to the weight of a node's descendants for each style the node appears in.
ATTENUATION = 0.9
# A branch is noise if its importance is below this fraction of its parent's.
NOISE_SHARE = 0.3
# Minimum fraction of the parent's weighted text for a branch to be the main branch. The lower
# threshold applies if the branch also contains the page title.
MAIN_SHARE = 0.6
TITLED_SHARE = 0.25
# Importance multiplier for a branch whose attributes mark it as boilerplate.
DECLARED_SHARE = 0.5
# A titled block with at least this fraction of a page's text is used to detect duplicate pages.
COPIED_SHARE = 0.8

# Tags, and keywords in class, id and role attributes, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_WORDS = ADVERT_WORDS | frozenset(
    "alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies copyright disqus footer gdpr masthead menu modal nav navbar navigation newsletter "
    "notice pager pagination popup related replies reply respond share sharing sidebar signup "
    "social subscribe toolbar".split()
)
# Labels often repeat on every page, so they are kept or dropped with the surrounding text.
_LABEL_TAGS = frozenset("caption dt h2 h3 h4 h5 h6 summary th thead".split())


class LayoutNode(NamedTuple):
    """A layout node with statistics aggregated over all pages of the site."""

    parent: int
    tag: str
    names: str
    styles: int
    presentation: float
    chars: float
    content: float


def flag_main_content(nodes: Sequence[LayoutNode]) -> list[bool]:
    """Flag the nodes whose own text is main content. Parents must precede their children.

    Branches are pruned if their composite importance is far below their parent's, or if a sibling
    holds most of the important text. A page without any important text has no main content.

    Entropy cannot distinguish adverts and reader comments from an article, since all vary between
    pages. A branch marked as boilerplate is therefore removed, unless it is the main branch.
    """
    keep_mask = _flag_non_boilerplate(nodes)
    char_counts, weights = _compute_text_weights(nodes, keep_mask)
    if not weights[0]:
        return [False] * len(nodes)
    for idx, node in enumerate(nodes[1:], start=1):
        is_noise = (
            weights[idx] * char_counts[node.parent]
            < NOISE_SHARE * weights[node.parent] * char_counts[idx]
        )
        is_label = node.tag in _LABEL_TAGS and not node.names
        keep_mask[idx] = (
            keep_mask[idx] and keep_mask[node.parent] and (is_label or not is_noise)
        )

    for idx in _find_side_branches(nodes, keep_mask, weights):
        keep_mask[idx] = False
    return _propagate_flags_down(nodes, keep_mask)


def find_distinctive_nodes(nodes: Sequence[Node], blocks: Sequence[Block]) -> set[int]:
    """Return the indices of the nodes whose text identifies a page, regardless of its adverts.

    Uses the main block if there clearly is one, and otherwise all text outside declared boilerplate.
    """
    is_content = _propagate_flags_down(
        nodes, [not _is_declared_boilerplate(node) for node in nodes]
    )
    content_blocks = [block for block in blocks if is_content[block.node]]
    # If most of the text is marked as boilerplate, the article itself may be mislabelled.
    if 2 * sum(len(block.text) for block in content_blocks) > sum(
        len(block.text) for block in blocks
    ):
        blocks = content_blocks
    has_title = _propagate_flags_up(
        nodes, [node.tag in ("article", "h1") for node in nodes]
    )
    char_counts = [0] * len(nodes)
    for block in blocks:
        char_counts[block.node] += len(block.text)
    for idx in range(len(nodes) - 1, 0, -1):
        char_counts[nodes[idx].parent] += char_counts[idx]
    candidates = (
        idx
        for idx, count in enumerate(char_counts)
        if has_title[idx] and count >= COPIED_SHARE * char_counts[0]
    )
    main_idx = max(candidates, default=0)
    outside_main = _propagate_flags_down(
        nodes, [idx != main_idx for idx in range(len(nodes))]
    )
    return {block.node for block in blocks if not outside_main[block.node]}


def _is_declared_boilerplate(node: Node | LayoutNode) -> bool:
    return node.tag in _BOILERPLATE_TAGS or bool(
        extract_attribute_words(node.names) & _BOILERPLATE_WORDS
    )


def _compute_text_weights(
    nodes: Sequence[LayoutNode], keep_mask: list[bool]
) -> tuple[list[float], list[float]]:
    """Return each branch's mean character count per page, raw and weighted by composite importance."""
    char_counts = [node.chars * is_kept for node, is_kept in zip(nodes, keep_mask)]
    weights = [count * node.content for node, count in zip(nodes, char_counts)]
    for idx in range(len(nodes) - 1, 0, -1):
        node = nodes[idx]
        style_diversity = (1 - ATTENUATION**node.styles) * node.presentation
        weights[idx] += (
            style_diversity * (char_counts[idx] - weights[idx]) if weights[idx] else 0
        )
        char_counts[node.parent] += char_counts[idx]
        weights[node.parent] += weights[idx]
    return char_counts, weights


def _flag_non_boilerplate(nodes: Sequence[LayoutNode]) -> list[bool]:
    keep_mask = _propagate_flags_down(
        nodes, [node.tag not in _BOILERPLATE_TAGS for node in nodes]
    )
    outside_main = _propagate_flags_down(
        nodes, [node.tag not in ("article", "main") for node in nodes]
    )
    _, weights = _compute_text_weights(nodes, keep_mask)
    has_title = _propagate_flags_up(
        nodes, [is_kept and _is_title(node) for node, is_kept in zip(nodes, keep_mask)]
    )
    has_main = _propagate_flags_up(
        nodes,
        [is_kept and node.tag == "main" for node, is_kept in zip(nodes, keep_mask)],
    )

    ambiguous_nodes = set()
    for idx, node in enumerate(nodes):
        words = extract_attribute_words(node.names)
        is_page_header = (
            (node.tag == "header" or "header" in words)
            and outside_main[idx]
            and not has_title[idx]
        )
        # A wrapper of the article may be a form, or have a class such as "sidebar-layout".
        is_wrapper = (
            has_main[idx]
            or weights[idx] > weights[0] / 2
            and (has_title[idx] or node.tag == "form")
        )
        if (
            keep_mask[idx]
            and (_is_declared_boilerplate(node) or is_page_header or node.tag == "form")
            and not is_wrapper
        ):
            keep_mask[idx] = False
            if words & _BOILERPLATE_WORDS and words - _BOILERPLATE_WORDS:
                ambiguous_nodes.add(idx)

    while main_idx := _find_mislabelled_main_node(
        nodes, _propagate_flags_down(nodes, list(keep_mask)), ambiguous_nodes, weights
    ):
        keep_mask[main_idx] = True
        ambiguous_nodes.remove(main_idx)
    return _propagate_flags_down(nodes, keep_mask)


def _find_mislabelled_main_node(
    nodes: Sequence[LayoutNode],
    keep_mask: list[bool],
    ambiguous_nodes: set[int],
    weights: list[float],
) -> int | None:
    """Find a branch that partly matches boilerplate keywords but outweighs all retained content.

    It must precede every important paragraph, as an article precedes its comments.
    """
    _, retained_weights = _compute_text_weights(nodes, keep_mask)
    paragraphs = (
        idx
        for idx, node in enumerate(nodes)
        if node.tag == "p" and node.content >= NOISE_SHARE
    )
    first_paragraph = next((idx for idx in paragraphs if keep_mask[idx]), len(nodes))
    candidates = (
        idx
        for idx in sorted(ambiguous_nodes)
        if keep_mask[nodes[idx].parent] and idx < first_paragraph
    )
    main_idx = max(candidates, key=weights.__getitem__, default=None)
    return (
        main_idx
        if main_idx and DECLARED_SHARE * weights[main_idx] > retained_weights[0]
        else None
    )


def _find_side_branches(
    nodes: Sequence[LayoutNode], keep_mask: list[bool], weights: list[float]
) -> list[int]:
    """Walk the main branch down to the article and return the siblings on that path, except titles."""
    children = [[] for _ in nodes]
    for idx, node in enumerate(nodes[1:], start=1):
        if keep_mask[idx]:
            children[node.parent].append(idx)
    has_title = _propagate_flags_up(
        nodes, [is_kept and _is_title(node) for node, is_kept in zip(nodes, keep_mask)]
    )
    has_titled_article = _propagate_flags_up(
        nodes,
        [
            is_titled and node.tag == "article"
            for node, is_titled in zip(nodes, has_title)
        ],
    )
    has_paragraph = _propagate_flags_up(
        nodes, [is_kept and node.tag == "p" for node, is_kept in zip(nodes, keep_mask)]
    )

    def get_group_key(idx: int) -> tuple:
        """Return a key that groups sections, and siblings with the same class, as one text."""
        is_groupable = nodes[idx].names or nodes[idx].tag in ("article", "section")
        return nodes[idx].tag, nodes[idx].names, None if is_groupable else idx

    def find_main_children(idx: int) -> list[int]:
        containers = [
            child for child in children[idx] if nodes[child].tag in CONTAINER_TAGS
        ]
        shares = Counter()
        for child in containers:
            shares[get_group_key(child)] += weights[child] / (weights[idx] or 1)
        paragraph_weight = sum(
            weights[child] for child in children[idx] if nodes[child].tag == "p"
        )
        candidates = [child for child in containers if has_titled_article[child]]
        if not candidates and paragraph_weight <= weights[idx] / 10:
            titled_children = (
                child
                for child in containers
                if has_title[child] and has_paragraph[child]
            )
            candidates = [
                child
                for child in titled_children
                if shares[get_group_key(child)] >= TITLED_SHARE
            ]
            candidates = candidates or [
                child
                for child in containers
                if shares[get_group_key(child)] >= MAIN_SHARE
            ]
        main_group = max(map(get_group_key, candidates), key=shares.get, default=None)
        return [child for child in containers if get_group_key(child) == main_group]

    side_branches, idx = [], 0
    while nodes[idx].tag != "article" and (main_children := find_main_children(idx)):
        lacks_title = not any(has_title[main_child] for main_child in main_children)
        for child in set(children[idx]) - set(main_children):
            is_heading = (
                nodes[child].tag in HEADING_TAGS and nodes[child].content >= NOISE_SHARE
            )
            if not (
                lacks_title
                and (has_title[child] or is_heading and child < main_children[0])
            ):
                side_branches.append(child)
        if len(main_children) > 1:
            break
        idx = main_children[0]
    return side_branches


def _is_title(node: LayoutNode) -> bool:
    return node.tag == "h1" and node.content >= NOISE_SHARE


def _propagate_flags_down(nodes: Sequence[LayoutNode], flags: list[bool]) -> list[bool]:
    """AND each node's flag with those of all its ancestors, in place, and return ``flags``."""
    for idx, node in enumerate(nodes):
        flags[idx] = flags[idx] and flags[node.parent]
    return flags


def _propagate_flags_up(nodes: Sequence[LayoutNode], flags: list[bool]) -> list[bool]:
    """OR each node's flag with those of all its descendants, in place, and return ``flags``."""
    for idx in range(len(nodes) - 1, 0, -1):
        flags[nodes[idx].parent] |= flags[idx]
    return flags
