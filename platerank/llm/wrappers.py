"""Wrapper induction: union-free regular expressions over the tokens of a site's pages.

An expression is a sequence of terms. A term is a text slot, an element (its start tag, an inner
sequence and its end tag) or a group, and may be optional or repeated; there is no alternation.
Aligning two expressions resolves each mismatch into one of those forms, producing an expression
that matches the pages of both (Crescenzi, Mecca and Merialdo, "RoadRunner", 2001).

Elements can be nested arbitrarily deep, so all traversals are iterative rather than recursive.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher

SLOT = "#text"
# Maximum number of terms in a repeated group. Repeats with a longer period are not collapsed.
_MAX_PERIOD = 4


class Term:
    """An expression tree node. A slot's ``members`` collects the values aligned to that slot."""

    def __init__(
        self, label: str, children=(), members=(), optional=False, repeated=False
    ) -> None:
        self.label = label
        self.children: list[Term] = list(children)
        self.members: list = list(members)
        self.optional = optional
        self.repeated = repeated

    @property
    def is_group(self) -> bool:
        """Whether this term is a group rather than an element or text slot."""
        return self.label[0] == "("

    def walk(self) -> Iterator[Term]:
        """Yield this term and its descendants in pre-order."""
        stack = [self]
        while stack:
            yield (term := stack.pop())
            stack += reversed(term.children)

    def slots(self) -> list[Term]:
        """Return the text slots in pre-order. A slot's number is its index in this list."""
        return [term for term in self.walk() if term.label == SLOT]

    def absorb(self, other: Term) -> None:
        """Generalize this term in place to also match ``other``, which must have the same label."""
        stack = [(self, other)]
        while stack:
            target, other = stack.pop()
            target.optional |= other.optional
            target.repeated |= other.repeated
            target.members += other.members
            if target.children or other.children:
                target.children, matched_pairs = _align(target.children, other.children)
                stack += matched_pairs

    def __str__(self) -> str:
        stack = []
        for term in reversed(list(self.walk())):
            body = "".join(stack.pop() for _ in term.children)
            if not term.is_group:
                body = SLOT if term.label == SLOT else f"<{term.label}>{body}</>"
            quantifier = ("", "?", "+", "*")[term.optional + 2 * term.repeated]
            stack.append(f"({body}){quantifier}" if quantifier else body)
        return stack.pop()


def to_json(term: Term) -> str:
    """Serialize an expression as a flat JSON list of terms, omitting ``members``."""
    flattened = [
        (t.label, t.optional + 2 * t.repeated, len(t.children)) for t in term.walk()
    ]
    return json.dumps(flattened, separators=(",", ":"))


def from_json(text: str) -> Term:
    """Deserialize an expression produced by ``to_json``."""
    stack = []
    for label, flags, num_children in reversed(json.loads(text)):
        children = [stack.pop() for _ in range(num_children)]
        stack.append(Term(label, children, optional=flags % 2 == 1, repeated=flags > 1))
    return stack.pop()


def append_and_fold(terms: list[Term], term: Term) -> None:
    """Append a term in place, collapsing any tandem repeat it completes into a repeated term."""
    terms.append(term)
    period = 1
    while period < len(terms) and period <= _MAX_PERIOD:
        prev_term = terms[-period - 1]
        tail = terms[-period:]
        prev_block = terms[-2 * period : -period]
        if prev_term.label == tail[-1].label and _get_labels(prev_block) == _get_labels(
            tail
        ):
            terms[-2 * period :] = [_group_terms(prev_block)]
        elif prev_term.is_group and _get_labels(prev_term.children) == _get_labels(
            tail
        ):
            del terms[-period:]
        else:
            period += 1
            continue
        terms[-1].absorb(_group_terms(tail))
        terms[-1].repeated = True
        period = 1


def _get_labels(terms: Sequence[Term]) -> list[str]:
    return [term.label for term in terms]


def _group_terms(terms: Sequence[Term]) -> Term:
    return (
        terms[0]
        if len(terms) == 1
        else Term(f"({' '.join(_get_labels(terms))})", terms)
    )


def _align(
    left: list[Term], right: list[Term]
) -> tuple[list[Term], list[tuple[Term, Term]]]:
    """Return the aligned sequence and the matched ``(left, right)`` pairs still to be merged."""
    if _get_labels(left) == _get_labels(right):
        return left, list(zip(left, right))

    left, right = _wrap_single_occurrences(left, like=right), _wrap_single_occurrences(
        right, like=left
    )
    matcher = SequenceMatcher(None, _get_labels(left), _get_labels(right))
    aligned, matched_pairs = [], []
    for opcode, left_start, left_end, right_start, right_end in matcher.get_opcodes():
        if opcode == "equal":
            aligned += left[left_start:left_end]
            matched_pairs += zip(
                left[left_start:left_end], right[right_start:right_end]
            )
            continue
        for unmatched in left[left_start:left_end] + right[right_start:right_end]:
            unmatched.optional = True
            aligned.append(unmatched)
    return aligned, matched_pairs


def _wrap_single_occurrences(terms: list[Term], like: list[Term]) -> list[Term]:
    """Wrap each run of terms in a group if it matches a repeated group in ``like``."""
    group_labels = {tuple(_get_labels(term.children)) for term in like if term.is_group}
    wrapped: list[Term] = []
    for term in terms:
        wrapped.append(term)
        for period in range(2, _MAX_PERIOD + 1):
            if tuple(_get_labels(wrapped[-period:])) in group_labels:
                wrapped[-period:] = [_group_terms(wrapped[-period:])]
                break
    return wrapped


def induce_wrapper(layouts: Sequence[Term]) -> tuple[Term, list[list[int]]]:
    """Return a wrapper matching all layouts, and a map from each layout's slots to wrapper slots."""
    slot_maps = []
    for layout_index, layout in enumerate(layouts):
        slots = layout.slots()
        slot_maps.append([0] * len(slots))
        for slot_index, slot in enumerate(slots):
            slot.members = [(layout_index, slot_index)]

    wrapper, *other_layouts = layouts
    for layout in other_layouts:
        wrapper.absorb(layout)
    for wrapper_slot, slot in enumerate(wrapper.slots()):
        for layout_index, slot_index in slot.members:
            slot_maps[layout_index][slot_index] = wrapper_slot
    return wrapper, slot_maps
