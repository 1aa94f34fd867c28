"""Wrapper induction: learn the tree shared by a site's pages and locate the main content in it.

Pages are aligned with the wrapper one at a time using simple tree matching (Yang, 1991), and
unmatched elements are inserted into it. Each wrapper slot collects the blocks found at that
position across pages. Text that is identical on nearly all pages is template text. Among the slots
that vary, the main content is the subtree with the headline and body text; the rest are dynamic
menus, ads and comments.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Set
from dataclasses import dataclass, field
from itertools import groupby

import xxhash

from daybook.llm.html_tree import HEADING_TAGS, PROSE_TAGS, Block, Element

# Text is part of the template if it appears in a slot on this fraction of the pages that populate it.
CONSTANT_SHARE = 0.8

# A page is a revision of an earlier one if at least this fraction of its text is duplicated.
REVISION_SHARE = 0.8

# Minimum pages needed to confirm template text in an article element or among variable paragraphs.
MIN_PAGES_IN_PROSE = 4

# A child holds the main content if it has this fraction of the variable text, or a smaller fraction
# plus the headline.
DOMINANT_SHARE = 0.6
HEADLINE_SHARE = 0.15

# Slots with a higher link density than this are treated as menus.
MAX_LINKED_SHARE = 0.7

# Above this limit, children are merged and matched by label to bound the cost of tree matching.
MAX_CHILDREN = 64

# Unnamed containers are identified by position.
_POSITIONAL_TAGS = ("div", "table", "td")


@dataclass
class Slot:
    """A wrapper tree node that holds the blocks at its position, keyed by page index."""

    tag: str
    label: str
    furniture: bool
    children: list[Slot]
    blocks: dict[int, list[Block]]
    template: set[str] = field(default_factory=set)
    proven: set[str] = field(default_factory=set)
    weight: float = 0.0

    def own_blocks(self, page_index: int) -> list[Block]:
        """Return the page's non-template blocks in this slot."""
        return [
            block
            for block in self.blocks.get(page_index, ())
            if block.text not in self.template
        ]


def extract_main_blocks(
    pages: list[Element],
    host: str = "",
    host_templates: Set[tuple[int, int]] = frozenset(),
) -> list[list[str]]:
    """Induce a wrapper from all pages and return each page's content blocks, in page order.

    Duplicates and revisions would make an article look like template text, so pages whose
    standalone content has the same first block and mostly overlaps count as one sample. With only
    one sample, template text comes solely from ``host_templates``, the (slot key, text hash) pairs
    confirmed across the whole ``host``.
    """
    trees = []
    distinct_pages = set()
    texts_by_first_block = {}
    for page_index, page in enumerate(pages):
        tree, content = parse_single_page(page, page_index)
        trees.append(tree)
        for slot_key, _, slot in iter_slot_keys(tree, host) if host_templates else ():
            texts = (block.text for block in slot.blocks[page_index])
            slot.proven.update(
                text for text in texts if (slot_key, hash_text(text)) in host_templates
            )
        seen_texts = texts_by_first_block.setdefault(tuple(content[:1]), set())
        n_duplicate_chars = sum(len(text) for text in content if text in seen_texts)
        if n_duplicate_chars < REVISION_SHARE * sum(map(len, content)):
            distinct_pages.add(page_index)
        seen_texts.update(content)
    wrapper, *other_trees = trees
    for tree in other_trees:
        _merge_into_wrapper(wrapper, tree, {})
    _learn_template(wrapper, distinct_pages)
    return [_extract_content(wrapper, page_index) for page_index in range(len(pages))]


def parse_single_page(page: Element, page_index: int) -> tuple[Slot, list[str]]:
    """Build a page's slot tree and extract its content blocks using only its own structure."""
    tree = _merge_siblings([page], page_index)
    _unmark_content_containers(tree, tree)
    _learn_template(tree, {page_index})
    return tree, _extract_content(tree, page_index)


def hash_text(text: str, seed: int = 0) -> int:
    """Return a hash that fits a signed 64-bit column."""
    return xxhash.xxh64_intdigest(text.encode(), seed) >> 1


def iter_slot_keys(tree: Slot, host: str) -> Iterator[tuple[int, int, Slot]]:
    """Yield (host-wide key, minimum distinct pages, slot) tuples for a page's non-empty slots.

    Each slot is keyed twice: by its path, and by its path plus the page layout (its set of
    containers). This keeps constant text detectable when containers are optional or when different
    layouts share a path.
    """
    paths = list(_iter_path_keys(tree, hash_text(host), 2))
    layout = str(
        hash_text(
            str(sorted({path for path, _, slot in paths if slot.tag not in PROSE_TAGS}))
        )
    )
    for path, min_pages, slot in paths:
        if any(slot.blocks.values()):
            yield path, min_pages, slot
            yield hash_text(layout, path), MIN_PAGES_IN_PROSE, slot


def _iter_path_keys(
    slot: Slot, path: int, min_pages: int
) -> Iterator[tuple[int, int, Slot]]:
    if slot.tag == "article":
        min_pages = MIN_PAGES_IN_PROSE
    yield path, min_pages, slot
    sibling_counts = Counter()
    for child in slot.children:
        # Index containers only, because the number of prose elements varies between pages.
        kind = f"{child.label} {child.furniture}"
        sibling_counts[kind] += child.tag not in PROSE_TAGS
        yield from _iter_path_keys(
            child, hash_text(f"{kind} {sibling_counts[kind]}", path), min_pages
        )


def _merge_siblings(elements: list[Element], page_index: int) -> Slot:
    """Merge a run of matching siblings into one slot so that lists of any length align."""
    children = [child for element in elements for child in element.children]
    runs = []
    for _, run in groupby(children, lambda child: (child.label, child.furniture)):
        run = list(run)
        runs += (
            [[child] for child in run] if run[0].label in _POSITIONAL_TAGS else [run]
        )
    if len(runs) > MAX_CHILDREN:
        by_kind = {}
        for index, child in enumerate(children):
            position = index if child.label in _POSITIONAL_TAGS else None
            by_kind.setdefault((child.label, child.furniture, position), []).append(
                child
            )
        runs = by_kind.values()
    first = elements[0]
    blocks = {page_index: [block for element in elements for block in element.blocks]}
    return Slot(
        first.tag,
        first.label,
        first.furniture,
        [_merge_siblings(run, page_index) for run in runs],
        blocks,
    )


def _tree_match_size(target: Slot, source: Slot, match_tables: dict) -> int:
    """Return the size of the maximum matching of two trees that preserves ancestry and order."""
    if target.label != source.label or target.furniture != source.furniture:
        return 0
    if len(source.children) > MAX_CHILDREN:
        pairs = match_tables[id(target), id(source)] = _pair_children_by_label(
            target, source
        )
        return 1 + sum(
            _tree_match_size(target_child, source_child, match_tables)
            for target_child, source_child in pairs
            if target_child
        )
    table = [[0] * (len(source.children) + 1)]
    for target_child in target.children:
        prev_row, row = table[-1], [0]
        for column, source_child in enumerate(source.children):
            match_size = prev_row[column] + _tree_match_size(
                target_child, source_child, match_tables
            )
            row.append(max(row[-1], prev_row[column + 1], match_size))
        table.append(row)
    match_tables[id(target), id(source)] = table
    return 1 + table[-1][-1]


def _pair_children_by_label(
    target: Slot, source: Slot
) -> list[tuple[Slot | None, Slot]]:
    """Pair each source child with the next unmatched target child of the same label, or None."""
    unmatched = {}
    for child in reversed(target.children):
        unmatched.setdefault((child.label, child.furniture), []).append(child)
    candidates = (
        unmatched.get((child.label, child.furniture)) for child in source.children
    )
    return [
        (stack.pop() if stack else None, child)
        for stack, child in zip(candidates, source.children)
    ]


def _merge_into_wrapper(target: Slot, source: Slot, match_tables: dict) -> None:
    """Merge a page's matched slots into the wrapper and insert its unmatched slots in order."""
    if not match_tables:
        _tree_match_size(target, source, match_tables)
    table = match_tables[id(target), id(source)]
    target.blocks |= source.blocks
    target.proven |= source.proven
    if len(source.children) > MAX_CHILDREN:
        for target_child, source_child in table:
            if target_child:
                _merge_into_wrapper(target_child, source_child, match_tables)
            else:
                target.children.append(source_child)
        return
    row = len(target.children)
    column = len(source.children)
    merged = []
    while row or column:
        if column and table[row][column] == table[row][column - 1]:
            column -= 1
            merged.append(source.children[column])
            continue
        if table[row][column] != table[row - 1][column]:
            column -= 1
            _merge_into_wrapper(
                target.children[row - 1], source.children[column], match_tables
            )
        row -= 1
        merged.append(target.children[row])
    target.children = merged[::-1]


def _iter_subtree(slot: Slot) -> Iterator[Slot]:
    yield slot
    for child in slot.children:
        yield from _iter_subtree(child)


def _count_plain_chars(slot: Slot) -> int:
    block_lists = (
        blocks for node in _iter_subtree(slot) for blocks in node.blocks.values()
    )
    return sum(block.n_plain for blocks in block_lists for block in blocks)


def _unmark_content_containers(slot: Slot, root: Slot) -> None:
    """Clear the boilerplate flag on elements of any name that wrap the article and most of the text."""
    half_page_chars = _count_plain_chars(root) / 2
    for child in slot.children:
        if _count_plain_chars(child) > half_page_chars:
            if child.furniture and child.tag != "header":
                child_tags, page_tags = (
                    Counter(node.tag for node in _iter_subtree(tree))
                    for tree in (child, root)
                )
                has_all_articles = (
                    0 < child_tags["article"] == page_tags["article"]
                    and not page_tags["h1"]
                )
                child.furniture = not (
                    child_tags["main"] or child_tags["h1"] or has_all_articles
                )
            _unmark_content_containers(child, root)


def _learn_template(slot: Slot, distinct_pages: set[int], min_pages: int = 2) -> None:
    """Set each slot's ``template`` and ``weight`` (its subtree's variable text length per page)."""
    samples = [
        blocks
        for page_index, blocks in slot.blocks.items()
        if blocks and page_index in distinct_pages
    ]
    all_blocks = [block for blocks in slot.blocks.values() for block in blocks]
    if slot.tag == "article":
        min_pages = MIN_PAGES_IN_PROSE
    slot.template = _constant_texts(samples) if len(samples) >= min_pages else set()
    slot.template |= slot.proven
    link_chars = sum(block.n_linked for block in all_blocks)
    if slot.tag not in ("h1", "p") and link_chars > MAX_LINKED_SHARE * sum(
        len(b.text) for b in all_blocks
    ):
        slot.template = {block.text for block in all_blocks}
    variable_chars = sum(
        block.n_plain for block in all_blocks if block.text not in slot.template
    )
    for child in slot.children:
        _learn_template(child, distinct_pages, min_pages)
        variable_chars += 0 if child.furniture else child.weight * len(child.blocks)
    slot.weight = variable_chars / len(slot.blocks)


def _constant_texts(samples: list[list[Block]]) -> set[str]:
    page_counts = Counter(
        text for blocks in samples for text in {block.text for block in blocks}
    )
    constant = {
        text for text, n in page_counts.items() if n >= CONSTANT_SHARE * len(samples)
    }
    n_constant_pages = sum(
        all(block.text in constant for block in blocks) for blocks in samples
    )
    if n_constant_pages >= CONSTANT_SHARE * len(samples):
        return constant
    # Revisions of an article share most of their paragraphs, which must not count as template text.
    char_counts = {text: len(text) * n for text, n in page_counts.items()}
    is_minority = 2 * sum(char_counts[text] for text in constant) < sum(
        char_counts.values()
    )
    return constant if is_minority and len(samples) >= MIN_PAGES_IN_PROSE else set()


def _extract_content(wrapper: Slot, page_index: int) -> list[str]:
    """Descend to the slot that holds the page's article and return its subtree's variable text."""
    slot, continuations, in_article = wrapper, [], False
    while article_child := _find_article_child(slot, page_index):
        siblings = [
            child
            for child in slot.children
            if child is not article_child and page_index in child.blocks
        ]
        in_article |= any(child.tag == "h1" and child.weight for child in siblings)
        if in_article:
            continuations += [
                child for child in siblings if _is_continuation(child, article_child)
            ]
        slot = article_child
    blocks = [
        block
        for part in (*continuations, slot)
        for block in _iter_variable_blocks(part, page_index, slot is not wrapper)
    ]
    return [block.text for block in sorted(blocks, key=lambda block: block.place)]


def _is_continuation(sibling: Slot, article_child: Slot) -> bool:
    """Return whether a sibling continues the article: it is prose, or both are same-label leaves."""
    both_leaves = not sibling.children and not article_child.children
    return (
        sibling.tag in PROSE_TAGS
        or both_leaves
        and sibling.label == article_child.label
    )


def _find_article_child(slot: Slot, page_index: int) -> Slot | None:
    """Return the child that contains the article, or None if no single child does."""
    if slot.tag == "article":
        return None
    page_children = [
        child
        for child in slot.children
        if page_index in child.blocks and not child.furniture
    ]
    containers = [
        child for child in page_children if child.tag not in PROSE_TAGS and child.weight
    ]
    own_chars = sum(len(block.text) for block in slot.own_blocks(page_index))
    total_weight = own_chars + sum(child.weight for child in page_children)

    def score_child(child: Slot) -> tuple[int, float]:
        markers = _find_article_markers(child, page_index)
        share = child.weight / total_weight
        return (
            len(markers) * (share >= HEADLINE_SHARE or {"article", "h1"} <= markers),
            share,
        )

    best = max(containers, key=score_child, default=None)
    return best if best and score_child(best) >= (0, DOMINANT_SHARE) else None


def _find_article_markers(slot: Slot, page_index: int) -> set[str]:
    """Return the article marker tags that have variable text in this subtree of the page."""
    if slot.furniture or not slot.weight or page_index not in slot.blocks:
        return set()
    markers = {slot.tag} & {"article", "h1", "main"}
    return markers.union(
        *(_find_article_markers(child, page_index) for child in slot.children)
    )


def _iter_variable_blocks(
    slot: Slot, page_index: int, in_article: bool
) -> Iterator[Block]:
    if slot.furniture:
        # An article header mixes the headline with bylines and buttons, so keep only headings.
        if in_article and "header" in slot.label.lower():
            for node in _iter_subtree(slot):
                if node.tag in HEADING_TAGS:
                    yield from node.own_blocks(page_index)
    elif page_index in slot.blocks:
        yield from slot.own_blocks(page_index)
        for child in slot.children:
            yield from _iter_variable_blocks(child, page_index, in_article)
