"""Select the text slots of a wrapper that contain the article, using statistics from all its pages.

A slot's weight is the per-page length of its distinct non-link text. Boilerplate repeats across
pages, so its weight is negligible on all but the smallest sites. With a single page, selection
relies on text length and markup alone.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

from platerank.llm.markup import (
    ARTICLE,
    FURNITURE,
    MAIN,
    PROSE_TAGS,
    SUSPECT,
    is_plain,
    get_kind,
    get_role,
    get_tag,
)
from platerank.llm.wrappers import SLOT, Term

# Minimum fractions of a region's weight needed to select as the article either an element with
# article markup or a title, or the region's own paragraphs, respectively.
_MARKED_FRACTION = 0.2
_OWN_PROSE_FRACTION = 0.1
_MAX_LINK_DENSITY = 0.8
# A slot is boilerplate if its texts repeat this many times as often as the highest-weight slot's.
_TEMPLATE_REPEATS = 2
# Text repeated on at least this fraction of pages is never attributed to duplicate articles.
_TEMPLATE_PAGE_FRACTION = 0.9


class SlotStats(NamedTuple):
    """Per-slot counts of pages, blocks, distinct texts, and the characters in those texts."""

    pages: int
    blocks: int
    texts: int
    chars: int
    link_chars: int


class _Branch(NamedTuple):
    """Summary of the path to a term, starting where it diverges from the path to the body slot."""

    first: Term
    all_plain: bool
    in_list_of_boxes: bool


class _LayoutTree:
    """The subtree of a wrapper used by one layout, with a weight for each term."""

    def __init__(self, root: Term, slot_stats: dict[Term, SlotStats]) -> None:
        self.root, self.evidence = root, slot_stats
        # Map each term to its enclosing element, skipping group nodes.
        self.parents: dict[Term, Term] = {}
        for term in root.walk():
            for child in term.children:
                self.parents[child] = self.parents[term] if term.is_group else term
        slot_weights = {
            slot: (s.chars - s.link_chars) / s.pages for slot, s in slot_stats.items()
        }
        total = sum(slot_weights.values())
        raw_weights = {}
        has_main = {}
        self.titled = {}
        self.weight = {}
        self.furniture = set()
        for term in reversed(list(root.walk())):
            tag = get_tag(term)
            role = get_role(term)
            children = term.children
            raw_weights[term] = slot_weights.get(term, 0) + sum(
                map(raw_weights.get, children)
            )
            has_main[term] = role == MAIN or any(map(has_main.get, children))
            self.titled[term] = tag == "h1" or any(map(self.titled.get, children))
            # A form or a "sidebar-layout" element may wrap the whole page.
            wraps_page = (self.titled[term] or tag == "form") and 2 * raw_weights[
                term
            ] > total
            if (
                role == FURNITURE
                or role == SUSPECT
                and not (wraps_page or has_main[term])
            ):
                self.furniture.add(term)
            self.weight[term] = (slot_weights.get(term, 0) + self.weigh(children)) * (
                term not in self.furniture
            )

    def weigh(self, terms: Iterable[Term]) -> float:
        return sum(map(self.weight.get, terms))

    def parts(self, terms: Iterable[Term]) -> Iterator[Term]:
        """Yield the non-boilerplate children of ``terms``, flattening group nodes."""
        for child in (child for term in terms for child in term.children):
            if child.is_group:
                yield from self.parts([child])
            elif child not in self.furniture:
                yield child

    def outermost(self, term: Term, role_or_tag: str) -> Iterator[Term]:
        """Yield the outermost descendants with the given role or tag."""
        stack = list(self.parts([term]))[::-1]
        while stack:
            node = stack.pop()
            if role_or_tag in (get_role(node), get_tag(node)):
                yield node
            else:
                stack += list(self.parts([node]))[::-1]

    def best_kind(
        self, terms: Iterable[Term], total: float
    ) -> tuple[bool, float, list[Term]]:
        """Group terms by kind and return the best group as ``(has_title, weight, terms)``.

        Prefers a titled group with sufficient weight, and otherwise the highest-weight group.
        """
        terms_by_kind = defaultdict(list)
        for term in terms:
            terms_by_kind[get_kind(term)].append(term)
        candidates = (
            (
                weight >= _MARKED_FRACTION * total and any(map(self.titled.get, group)),
                weight,
                group,
            )
            for group in terms_by_kind.values()
            for weight in [self.weigh(group)]
        )
        return max(
            candidates, key=lambda candidate: candidate[:2], default=(False, 0, [])
        )

    def region(self) -> list[Term]:
        """Return the elements that contain the article.

        Prefers explicit article markup, and otherwise descends until no child group dominates.
        """
        region = list(self.outermost(self.root, MAIN)) or [self.root]
        total = self.weigh(region)
        articles = list(self.outermost(self.root, ARTICLE))
        _, weight, articles = self.best_kind(
            [*filter(self.titled.get, articles)] or articles, total
        )
        if articles and (
            self.titled[articles[0]] or weight >= _MARKED_FRACTION * total
        ):
            return articles
        visited_kinds, skipped_prose = {}, 0
        while total:
            children = list(self.parts(region))
            containers = [
                c for c in children if c.label != SLOT and get_tag(c) not in PROSE_TAGS
            ]
            has_title, weight, group = self.best_kind(containers, total)
            own_prose = total - self.weigh(
                containers + [c for c in children if get_tag(c) == "h1"]
            )
            if not has_title and (
                own_prose >= _OWN_PROSE_FRACTION * total or 2 * weight <= total
            ):
                break
            region, total = group, weight
            # Unclosed containers of the same kind parse as nested, so sum their paragraph weights.
            skipped_prose += own_prose
            if has_title:
                visited_kinds.clear()
            outer, prose_at_entry = visited_kinds.setdefault(
                get_kind(group[0]), (group, skipped_prose)
            )
            if skipped_prose - prose_at_entry >= _OWN_PROSE_FRACTION * self.weigh(
                outer
            ):
                return outer
        return region

    def slots_in(self, subtree: Term) -> Iterator[Term]:
        """Yield the slots outside boilerplate elements, plus headline slots inside a header."""
        # Treat an article nested in another article as a comment.
        excluded_role = ARTICLE if get_role(subtree) == ARTICLE else None
        stack = [(child, False) for child in reversed(subtree.children)]
        while stack:
            term, in_header = stack.pop()
            if term.label == SLOT:
                if not in_header or get_tag(self.parents[term]) == "h1":
                    yield term
            elif term not in self.furniture and get_role(term) != excluded_role:
                stack += ((child, in_header) for child in reversed(term.children))
            elif "header" in term.label and subtree is not self.root:
                stack += ((child, True) for child in reversed(term.children))

    def article(self) -> set[Term]:
        """Return the slots that contain the article."""
        slot_roots = {
            slot: root for root in self.region() for slot in self.slots_in(root)
        }
        if not slot_roots:
            return set()
        region = _ArticleRegion(
            slot_roots,
            self.parents,
            max(slot_roots, key=self.weight.get),
            self.evidence,
        )
        selected = region.article()
        if "h1" not in region.tags.values():
            titles = (
                slot
                for title in self.outermost(self.root, "h1")
                for slot in title.slots()
            )
            selected.update(
                s for s in titles if not (region.repeats(s) or region.is_linked(s))
            )
        return selected


class _ArticleRegion:
    """Candidate slots and their root elements around ``body``, the highest-weight slot."""

    def __init__(
        self,
        slot_roots: dict[Term, Term],
        parents: dict[Term, Term],
        body: Term,
        slot_stats: dict[Term, SlotStats],
    ) -> None:
        self.tops = slot_roots
        self.body = body
        self.evidence = slot_stats
        self.tags = {slot: get_tag(parents[slot]) for slot in slot_roots}
        body_path, term = set(slot_roots.values()), body
        while (term := parents[term]) not in body_path:
            body_path.add(term)
        self.branches: dict[Term, _Branch] = {}
        for term in (term for root in set(slot_roots.values()) for term in root.walk()):
            if term in body_path or term.is_group:
                continue
            if parents[term] in body_path:
                self.branches[term] = _Branch(term, is_plain(term), False)
            else:
                branch_root, all_plain, in_list = self.branches[parents[term]]
                in_list = in_list or term.repeated and get_tag(term) == "div"
                self.branches[term] = _Branch(
                    branch_root, all_plain and is_plain(term), in_list
                )

    def repeats(self, slot: Term) -> bool:
        """Return whether the slot's texts repeat far more than the body's, as boilerplate does."""
        stats = self.evidence[slot]
        body = self.evidence[self.body]
        baseline_repeats = body.blocks / body.texts
        return (
            stats.pages > 1
            and stats.blocks >= _TEMPLATE_REPEATS * baseline_repeats * stats.texts
        )

    def is_copied(self, slot: Term) -> bool:
        """Return whether only some articles have the slot and duplicates can explain its repeats."""
        stats = self.evidence[slot]
        body = self.evidence[self.body]
        explained_by_duplicates = stats.pages - stats.texts <= body.blocks - body.texts
        return (
            explained_by_duplicates
            and stats.pages < _TEMPLATE_PAGE_FRACTION * body.pages
        )

    def is_linked(self, slot: Term) -> bool:
        return (
            self.evidence[slot].link_chars
            > _MAX_LINK_DENSITY * self.evidence[slot].chars
        )

    def is_menu(self, slot: Term) -> bool:
        return self.tags[slot] not in PROSE_TAGS and self.is_linked(slot)

    def is_comment(self, slot: Term) -> bool:
        """Return whether the slot is in a repeated ``div`` in its own container after the body."""
        return self.branches[slot].in_list_of_boxes and slot.members > self.body.members

    def is_headline(self, slot: Term) -> bool:
        return self.tags[slot] == "h1" and get_role(self.tops[slot]) == ARTICLE

    def running_text(self, slots: Iterable[Term]) -> set[Term]:
        """Return the plain slots around the body that belong to the article, even if they repeat.

        This keeps recurring headings between article paragraphs and recurring cells in its tables.
        """
        plain_slots = [slot for slot in slots if self.branches[slot].all_plain]
        content = [
            self.body,
            *(s for s in plain_slots if not self.repeats(s) or self.is_copied(s)),
        ]
        branch_roots = {self.branches[slot].first for slot in content}
        first = min(slot.members for slot in content)
        last = max(slot.members for slot in content)
        return {
            s
            for s in plain_slots
            if self.branches[s].first in branch_roots or first < s.members < last
        }

    def article(self) -> set[Term]:
        """Return the slots that are not boilerplate, menus or comments."""
        slots = [
            slot
            for slot in self.tops
            if not (self.is_menu(slot) or self.is_comment(slot))
        ]
        non_repeating = (slot for slot in slots if not self.repeats(slot))
        return {
            *filter(self.is_headline, self.tops),
            *non_repeating,
            *self.running_text(slots),
        }


def select_article_slots(
    wrapper: Term, slot_stats: Sequence[SlotStats], slot_maps: Iterable[Sequence[int]]
) -> Iterator[list[bool]]:
    """Yield a boolean mask for each layout, marking the slots that contain the article.

    Each layout is given as the indices of the wrapper slots it fills. Layouts are evaluated
    independently because a host may use several page designs for its articles.
    """
    slots = wrapper.slots()
    parents = {child: term for term in wrapper.walk() for child in term.children}

    def copy_with_ancestors(term: Term, copies: dict[Term, Term]) -> Term:
        path = [term]
        while path[-1] not in copies:
            path.append(parents[path[-1]])
        for node in reversed(path[:-1]):
            copies[node] = Term(node.label, repeated=node.repeated)
            copies[parents[node]].children.append(copies[node])
        return copies[term]

    for slot_map in slot_maps:
        copies = {wrapper: Term(wrapper.label)}
        layout_slots = {
            index: copy_with_ancestors(slots[index], copies)
            for index in sorted(slot_map)
        }
        for index, slot in layout_slots.items():
            slot.members = [index]
        tree = _LayoutTree(
            copies[wrapper], {slot: slot_stats[i] for i, slot in layout_slots.items()}
        )
        selected = tree.article()
        yield [layout_slots[index] in selected for index in slot_map]
