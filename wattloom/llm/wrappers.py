"""Wrapper induction: learn a site's page template by aligning the DOM trees of its pages.

Text that recurs at the same label path is template text. All other text is a variable slot. Page
outlines are merged into one tree by simple tree matching (Yang, 1991), and the smallest subtree
containing most of the variable text is the site's main content. Both steps support partial
aggregation over subsets of a site, so they scale to any number of pages.
"""

import json
from bisect import bisect_left
from collections import Counter, defaultdict, deque
from collections.abc import Container, Iterable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import xxhash

from wattloom.llm.dom import PROSE_TAGS, TEXT, Node

_EQUAL_TEXT_BONUS = 2
# If both child lists are longer than this, align them by lookup instead of dynamic programming.
_LONG_LIST = 64
CONSTANT_FRACTION = 0.8
_CONTENT_FRACTION = 0.6
_HEADLINE_WEIGHT = 4
_MAX_SLOTS_PER_LABEL = 3
_MAX_CONTAINERS_PER_LABEL = 32
_MENU_LINK_DENSITY = 0.8
_BYLINE_MAX_CHARS = 60
_SUBHEADINGS = ("h2", "h3", "h4")
# Branches found on fewer than one in this many pages do not affect the choice of content slot.
_RARE_BRANCH_RATIO = 32
_RARE_BRANCH_LABEL = "#quirks"

Alignment = tuple[tuple[int, int, tuple], ...]


class TemplateVote(NamedTuple):
    """An occurrence of `key` on a page: text at a path, or a named element (its own `anchor`).

    Text is template text if it occurs on at least `least` pages and on most pages containing the
    anchor. If pages disagree on the anchor, the minimum vote is used, which selects the outermost.
    """

    key: int
    depth: int
    anchor: int
    least: int


@dataclass(slots=True, eq=False)
class Pattern:
    """A merged tree node with its page count, constant text hashes and variable text length."""

    label: str
    children: list["Pattern"] = field(default_factory=list)
    texts: frozenset[int] = frozenset()
    full_name: str = ""
    prose: int = 0
    n_signed: int = 0
    n_pages: int = 1
    is_content: bool = False
    source: Node | None = None

    @property
    def tag(self) -> str:
        """The label without its CSS class."""
        return self.label.partition(".")[0]

    @property
    def has_headline(self) -> bool:
        """Whether the subtree has variable text inside an `h1`, `article` or `main` element."""
        return self.prose > 0 and (
            self.tag in ("h1", "article", "main")
            or any(c.has_headline for c in self.children)
        )

    def to_json(self) -> str:
        """Serialize the tree as nested lists. A wrapper's root lists all constant text hashes."""

        def encode_node(p: Pattern) -> list:
            counts = p.prose, p.n_signed, p.n_pages
            return [
                p.label,
                p.children,
                sorted(p.texts),
                p.full_name,
                *counts,
                p.is_content,
            ]

        return json.dumps(self, default=encode_node, separators=(",", ":"))

    @classmethod
    def from_json(cls, text: str) -> "Pattern":
        """Deserialize a tree written by `to_json`."""

        def build(
            label: str, children: list, texts: list[int], *other_fields
        ) -> Pattern:
            return cls(
                label,
                [build(*child) for child in children],
                frozenset(texts),
                *other_fields,
            )

        return build(*json.loads(text))


class PageSummary(NamedTuple):
    """A page's structure and text hashes. Duplicate articles have the same `digest`."""

    digest: int
    layout: int
    votes: list[TemplateVote]
    outline: Pattern


def align(pattern: Pattern, node: Pattern) -> tuple[int, Alignment]:
    """Return the best score and alignment that preserve order and ancestry (simple tree matching).

    The roots must have equal labels. Each matched node scores 1, plus a bonus for matching text.
    The alignment lists `(pattern child index, page child index, child alignment)`.
    """
    if not node.children:
        return 1 + _EQUAL_TEXT_BONUS * bool(node.texts & pattern.texts), ()
    if min(len(pattern.children), len(node.children)) > _LONG_LIST:
        return _align_by_lookup(pattern, node)
    prev_row = [(1, ())] * (len(node.children) + 1)
    for i, left in enumerate(pattern.children):
        row = [prev_row[0]]
        for k, right in enumerate(node.children):
            best = row[k] if row[k][0] >= prev_row[k + 1][0] else prev_row[k + 1]
            if left.label == right.label:
                score, child_alignment = align(left, right)
                if prev_row[k][0] + score > best[0]:
                    best = prev_row[k][0] + score, (
                        *prev_row[k][1],
                        (i, k, child_alignment),
                    )
            row.append(best)
        prev_row = row
    return prev_row[-1]


def summarise(page: Node) -> PageSummary:
    """Extract the page features needed for wrapper induction."""
    layout, votes = layout_of(page), {}
    for vote in _iter_votes(page, 0, 0, TemplateVote(0, 0, 0, 2)):
        votes[vote.key] = min(vote, votes.get(vote.key, vote))
    digest = _hash_text(
        "\n".join(sorted({block.text for block in _iter_text_blocks(page)}))
    )
    return PageSummary(digest, layout, [*votes.values()], _build_outline(page))


def layout_of(page: Node) -> int:
    """Hash a page's container structure, ignoring text and repeated containers."""

    def children_signature(node: Node) -> str:
        containers = (
            c for c in node.children if c.children and c.tag not in PROSE_TAGS
        )
        return ",".join(
            dict.fromkeys(node_signature(c) for c in containers if not c.is_furniture)
        )

    def node_signature(node: Node) -> str:
        has_text = node.tag == "article" or any(
            child.tag == "p" for child in node.children
        )
        return node.label if has_text else f"{node.label}({children_signature(node)})"

    return _hash_text(children_signature(_unflag_false_boilerplate(page)))


def keep_constants(outline: Pattern, constants: Container[int]) -> Pattern:
    """Reduce a page outline in place to its constant text hashes and variable text lengths."""
    _keep_constants(outline, constants)
    return outline


def merge(trees: Iterable[Pattern]) -> Pattern:
    """Align and merge reduced outlines or previously merged trees. Mutates the input trees."""
    merged = Pattern("body", n_pages=0)
    for tree in trees:
        _merge(merged, tree, align(merged, tree)[1])
    _pool_rare_branches(merged, merged.n_pages / _RARE_BRANCH_RATIO)
    return merged


def build_wrapper(merged: Pattern, constants: Iterable[int]) -> Pattern:
    """Build a wrapper from the merged tree of all pages."""
    _find_content_slot(merged).is_content = merged.n_pages > 1
    _prune(merged)
    merged.texts = frozenset(constants)
    return merged


def induce_wrapper(pages: Iterable[Node]) -> Pattern:
    """Induce a wrapper from pages that fit in memory, deduplicating them by content."""
    summaries = {s.digest: s for s in map(summarise, pages)}.values()
    votes_by_key = defaultdict(list)
    for summary in summaries:
        for vote in summary.votes:
            votes_by_key[vote.key].append(vote)
    constants = {
        key
        for key, _, anchor, min_pages in map(min, votes_by_key.values())
        if key != anchor
        and len(votes_by_key[key])
        >= max(min_pages, CONSTANT_FRACTION * len(votes_by_key[anchor]))
    }
    return build_wrapper(
        merge(keep_constants(s.outline, constants) for s in summaries), constants
    )


def main_text(wrapper: Pattern, page: Node, site_constants: Container[int] = ()) -> str:
    """Extract the headline and the content slot's text, excluding template text and boilerplate.

    Hashes in `site_constants` also count as template text. If the page has no matching slot (it is
    the site's only page, or has a different layout), the same heuristic runs on its own tree.
    """
    outline = _build_outline(_unflag_false_boilerplate(page))
    keep_constants(outline, set(_mark_template(outline, wrapper.texts, site_constants)))
    content = _find_content(wrapper, outline, align(wrapper, outline)[1])
    if content is None or not any(_iter_text_blocks(content)):
        content = _find_content_slot(outline).source
    blocks = [
        *_find_preceding_headline(content, page),
        *_iter_text_blocks(content, skip_menus=True),
    ]
    return "\n".join(block.text for block in blocks)


def _hash_text(text: str, path_hash: int = 0) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(), path_hash) >> 1


def _align_by_lookup(pattern: Pattern, node: Pattern) -> tuple[int, Alignment]:
    """Match children by signature, keeping the longest order-preserving sequence of pairs.

    A signature that occurs exactly once in each list is a landmark. Matching of the other
    signatures restarts after each landmark.
    """
    left, right = (
        [
            (child.label, bool(child.prose), child.has_headline)
            for child in tree.children
        ]
        for tree in (pattern, node)
    )
    left_counts = Counter(left)
    right_counts = Counter(right)

    def iter_match_keys(signatures: list[tuple]) -> Iterator[tuple]:
        landmark = None
        for signature in signatures:
            landmark = (
                signature
                if left_counts[signature] == right_counts[signature] == 1
                else landmark
            )
            yield landmark, signature

    indices_by_key = defaultdict(deque)
    for i, key in enumerate(iter_match_keys(left)):
        indices_by_key[key].append(i)
    # For each length, the linked list `(i, j, prev)` of pairs that ends earliest in the pattern.
    chains = [(-1, -1, None)]
    for j, key in enumerate(iter_match_keys(right)):
        if candidates := indices_by_key[key]:
            length = bisect_left(chains, (candidates[0],))
            chains[length : length + 1] = [
                (candidates.popleft(), j, chains[length - 1])
            ]
    total, pairs, (i, j, prev) = 1, [], chains[-1]
    while prev:
        score, child_alignment = align(pattern.children[i], node.children[j])
        pairs.append((i, j, child_alignment))
        total, (i, j, prev) = total + score, prev
    return total, tuple(reversed(pairs))


def _iter_text_blocks(node: Node, skip_menus: bool = False) -> Iterator[Node]:
    for child in node.children:
        if child.is_furniture or (skip_menus and _is_menu(child)):
            continue
        if child.text:
            yield child
        else:
            yield from _iter_text_blocks(child, skip_menus)


def _is_menu(node: Node) -> bool:
    if node.tag in ("p", "article", "main") or (
        len(node.children) < 2 and node.tag != "div"
    ):
        return False
    blocks = list(_iter_text_blocks(node))
    return sum(b.n_linked for b in blocks) > _MENU_LINK_DENSITY * sum(
        len(b.text) for b in blocks
    )


def _unflag_false_boilerplate(page: Node) -> Node:
    """Clear the boilerplate flag on containers of the whole article, e.g. `class="with-sidebar"`."""
    stack = [page]
    while stack:
        node = stack.pop()
        if node.is_furniture and any(
            descendant.tag in ("main", "h1") for descendant in node.walk()
        ):
            node_chars, page_chars = (
                sum(len(n.text) for n in root.walk()) for root in (node, page)
            )
            node.is_furniture = (
                node.tag in ("header", "nav", "footer") or 2 * node_chars <= page_chars
            )
        if not node.is_furniture and node.tag not in PROSE_TAGS:
            stack += node.children
    return page


def _iter_votes(
    node: Node, path_hash: int, depth: int, parent_vote: TemplateVote
) -> Iterator[TemplateVote]:
    """Yield the template votes of a subtree. Text nodes inherit the anchor of `parent_vote`.

    An element with a class of its own may be optional, such as a notice. Any other element must be
    identical on most pages containing its parent, since articles can share a paragraph by chance.
    """
    if not depth or "." in node.label:
        yield TemplateVote(path_hash, depth, path_hash, 2)
    label_counts = (
        Counter(child.label for child in node.children)
        if len(node.children) > 1
        else {}
    )
    for child in node.children:
        if child.is_furniture:
            continue
        child_hash = _hash_text(child.label, path_hash)
        if child.text:
            yield TemplateVote(_hash_text(child.text, child_hash), *parent_vote[1:])
        elif "." in child.label and label_counts.get(child.label, 1) == 1:
            yield from _iter_votes(
                child,
                child_hash,
                depth + 1,
                TemplateVote(child_hash, depth + 1, child_hash, 2),
            )
        else:
            min_pages = 3 if child.tag in PROSE_TAGS else parent_vote.least
            yield from _iter_votes(
                child, child_hash, depth + 1, TemplateVote(*parent_vote[:3], min_pages)
            )


def _build_outline(node: Node, path_hash: int = 0) -> Pattern:
    """Convert a DOM subtree to a single-page pattern, initially treating all text as variable."""
    outline = Pattern(node.label, full_name=node.full_name, source=node)
    if node.is_furniture:
        return outline
    if node.text:
        outline.texts = frozenset([_hash_text(node.text, path_hash)])
        outline.prose = len(node.text) - node.n_linked
    else:
        outline.children = [
            _build_outline(child, _hash_text(child.label, path_hash))
            for child in node.children
        ]
        outline.prose = sum(child.prose for child in outline.children)
        outline.n_signed = int(_has_byline(node))
    return outline


def _keep_constants(outline: Pattern, constants: Container[int]) -> bool:
    """Collapse similar paragraphs into a few slots. Return whether the subtree has constant text."""
    if not outline.children:
        if any(key in constants for key in outline.texts):
            outline.prose = 0
        else:
            outline.texts = frozenset()
        return bool(outline.texts)
    constant_flags = [_keep_constants(child, constants) for child in outline.children]
    outline.prose = sum(child.prose for child in outline.children)
    slots, retained_children = defaultdict(list), []
    for child, has_constant in zip(outline.children, constant_flags, strict=True):
        if not has_constant and (child.tag in PROSE_TAGS or child.label == TEXT):
            similar_slots = slots[child.label, bool(child.prose)]
            if len(similar_slots) == _MAX_SLOTS_PER_LABEL:
                similar_slots[-1].prose += child.prose
                similar_slots[-1].n_signed &= child.n_signed
                continue
            similar_slots.append(child)
        retained_children.append(child)
    outline.children = retained_children
    return any(constant_flags)


def _merge(pattern: Pattern, other: Pattern, alignment: Alignment) -> None:
    """Merge `other` into `pattern`, inserting unmatched children at their relative positions."""
    pattern.n_pages += other.n_pages
    pattern.n_signed += other.n_signed
    pattern.prose += other.prose
    pattern.texts |= other.texts
    matched = {j: (i, child_alignment) for i, j, child_alignment in alignment}
    merged, next_index = [], 0
    for j, child in enumerate(other.children):
        if j in matched:
            i, child_alignment = matched[j]
            merged += pattern.children[next_index : i + 1]
            next_index = i + 1
            _merge(merged[-1], child, child_alignment)
        else:
            merged.append(child)
    pattern.children = merged + pattern.children[next_index:]


def _pool_rare_branches(pattern: Pattern, min_pages: float) -> None:
    """Pool branches found on fewer than `min_pages` pages into one slot to bound the tree size."""
    frequent = [
        c
        for c in pattern.children
        if c.n_pages >= min_pages and c.label != _RARE_BRANCH_LABEL
    ]
    rare_chars = sum(c.prose for c in pattern.children) - sum(c.prose for c in frequent)
    for child in frequent:
        _pool_rare_branches(child, min_pages)
    pattern.children = (
        [*frequent, Pattern(_RARE_BRANCH_LABEL, prose=rare_chars)]
        if rare_chars
        else frequent
    )


def _is_on_nearly_all_pages(n_pages: int, pattern: Pattern) -> bool:
    return (pattern.n_pages - n_pages) * _RARE_BRANCH_RATIO < pattern.n_pages


def _find_content_slot(pattern: Pattern) -> Pattern:
    """Descend while one container has most of the variable text and is not part of a series."""

    def weight(child: Pattern) -> int:
        return child.prose * (
            _HEADLINE_WEIGHT if child.has_headline and _has_body(child) else 1
        )

    while pattern.tag != "article" and pattern.prose:
        candidates = [child for child in pattern.children if child.prose]
        if any(map(_is_whole_article, candidates)):
            candidates = [
                child for child in candidates if not _is_comment_thread(child)
            ]
        best = max(candidates, key=weight)
        siblings = [child for child in candidates if child is not best]
        if (
            best.tag in PROSE_TAGS | {TEXT}
            or not _has_body(best)
            or weight(best) < _CONTENT_FRACTION * sum(map(weight, candidates))
            or any(
                sibling.tag == "p" or _is_continuation(sibling, best, pattern)
                for sibling in siblings
            )
        ):
            break
        pattern = best
    return pattern


def _has_body(pattern: Pattern) -> bool:
    """Return whether the subtree has variable text outside the headline."""
    if pattern.tag == "h1" or not pattern.prose:
        return False
    return pattern.tag == TEXT or any(map(_has_body, pattern.children))


def _is_whole_article(pattern: Pattern) -> bool:
    return (
        pattern.has_headline and _has_body(pattern) and not _is_comment_thread(pattern)
    )


def _is_comment_thread(pattern: Pattern) -> bool:
    """Return whether a container consists of repeated records that each start with a byline."""
    records = [
        child
        for child in pattern.children
        if child.prose and child.tag not in _SUBHEADINGS
    ]
    if len(records) == 1:
        return _is_comment_thread(records[0])
    if len(records) < 3 or len({record.label for record in records}) > 1:
        return False
    return all(_is_on_nearly_all_pages(record.n_signed, record) for record in records)


def _has_byline(record: Node) -> bool:
    if record.tag not in ("div", "li", "article") or len(record.children) < 2:
        return False
    first_child = record.children[0]
    is_short = (
        0 < sum(len(node.text) for node in first_child.walk()) <= _BYLINE_MAX_CHARS
    )
    return is_short and not any(node.tag in _SUBHEADINGS for node in first_child.walk())


def _is_continuation(sibling: Pattern, best: Pattern, parent: Pattern) -> bool:
    """Return whether two containers are sections of the same text rather than layout columns."""
    if best.tag != "section" and _is_whole_article(best):
        return bool(best.full_name) and (sibling.tag, sibling.full_name) == (
            best.tag,
            best.full_name,
        )
    is_optional = not _is_on_nearly_all_pages(sibling.n_pages, parent)
    is_text_only = all(
        child.tag in (TEXT, _RARE_BRANCH_LABEL) for child in best.children
    )
    is_series = (
        "." in best.label or best.tag == "section" or is_optional or is_text_only
    )
    return sibling.label == best.label and is_series


def _prune(pattern: Pattern) -> bool:
    """Prune repeated slots to keep the wrapper small. Return whether the subtree is required."""
    required_flags = [_prune(child) for child in pattern.children]
    label_counts, retained_children = Counter(), []
    for child, is_required in zip(pattern.children, required_flags, strict=True):
        label_counts[child.label] += 1
        is_layout = child.tag not in PROSE_TAGS | {TEXT} and child.n_pages > 1
        max_count = _MAX_CONTAINERS_PER_LABEL if is_layout else _MAX_SLOTS_PER_LABEL
        if is_required or label_counts[child.label] <= max_count:
            retained_children.append(child)
    pattern.children = retained_children
    return any(required_flags) or pattern.is_content or bool(pattern.texts)


def _mark_template(outline: Pattern, *constant_sets: Container[int]) -> Iterator[int]:
    """Flag a page's template text nodes as boilerplate and yield their keys."""
    for key in outline.texts:
        if any(key in constants for constants in constant_sets):
            outline.source.is_furniture = True
            yield key
    for child in outline.children:
        yield from _mark_template(child, *constant_sets)


def _find_content(
    pattern: Pattern, outline: Pattern, alignment: Alignment
) -> Node | None:
    """Return the DOM node aligned with the content slot, if any."""
    if outline.source.is_furniture:
        return None
    matches = (
        _find_content(pattern.children[i], outline.children[j], a)
        for i, j, a in alignment
    )
    return outline.source if pattern.is_content else next(filter(None, matches), None)


def _find_preceding_headline(content: Node, page: Node) -> list[Node]:
    """Return the blocks of the last headline before the content, unless the content has its own."""
    if any(node.tag == "h1" for node in content.walk()):
        return []
    headline, stack = [], [page]
    while (node := stack.pop()) is not content:
        if node.tag == "h1" and not node.is_furniture:
            headline = list(_iter_text_blocks(node))
        if not node.is_furniture:
            stack += reversed(node.children)
    return headline
