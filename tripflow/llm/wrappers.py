"""Wrapper induction: describe a site's pages as union-free regular expressions over tags and text.

Each page starts as its own wrapper. Two wrappers are generalised by aligning them and resolving
each mismatch (Crescenzi, Mecca and Merialdo, "RoadRunner", 2001). Differing text becomes a slot, an
element missing from one side becomes optional, and differing counts of the same kind of element
become a repetition. Alternating elements form one repeated group in which each is optional.
"""

import json
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence
from difflib import SequenceMatcher
from functools import reduce
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple
from zlib import crc32

from tripflow.llm.html_tokens import TEXT_TAG, Node

_GROUP = "()"
_GAP = "..."
_kind = attrgetter("kind")


class Term(NamedTuple):
    """An element or text node in a wrapper, with aggregate statistics for its matches.

    `constant` is the text's checksum if it was identical in every match, or None for a slot.
    """

    kind: str
    children: Sequence["Term"]
    constant: int | None
    chars: int
    link_chars: int
    matches: int = 1
    pages: int = 1
    optional: bool = False
    repeated: bool = False
    in_group: bool = False


Part = Term | Node


def build_page_wrapper(
    node: Node, is_boilerplate: Callable[[Node], bool] = lambda node: False
) -> Term:
    """Build a page's wrapper. Link lists become repetitions and boilerplate nodes become leaves."""
    children = []
    if node.children and not is_boilerplate(node):
        for _, run in groupby(node.children, _kind):
            nodes = list(run)
            terms = [build_page_wrapper(child, is_boilerplate) for child in nodes]
            children += (
                [merge_repeated_terms(terms)]
                if all(map(_is_menu_entry, nodes))
                else terms
            )
    return Term(
        node.kind, children, crc32(node.text.encode()), node.chars, node.link_chars
    )


def _is_menu_entry(node: Node) -> bool:
    return node.tag == "li" and all(
        child.link_chars == child.chars for child in node.children
    )


def generalise(one: Term, other: Term, same_pages: bool = False) -> Term:
    """Merge two terms into one that matches anything either of them matches.

    Set `same_pages` for repeats within a page so that pages are not double-counted.
    """
    children = []
    for left, right, in_group in align_siblings(one.children, other.children):
        if left and right:
            child = generalise(
                merge_repeated_terms(left), merge_repeated_terms(right), same_pages
            )
        else:
            child = merge_repeated_terms(left or right)._replace(optional=True)
        children.append(
            child._replace(optional=True, in_group=True) if in_group else child
        )
    return Term(
        one.kind,
        children,
        one.constant if one.constant == other.constant else None,
        one.chars + other.chars,
        one.link_chars + other.link_chars,
        one.matches + other.matches,
        max(one.pages, other.pages) if same_pages else one.pages + other.pages,
        one.optional or other.optional,
        one.repeated or other.repeated,
    )


def merge_repeated_terms(terms: Sequence[Term]) -> Term:
    """Merge terms of the same kind into one repeated term. A single term is returned unchanged."""
    if len(terms) == 1:
        return terms[0]
    return reduce(lambda one, other: generalise(one, other, True), terms)._replace(
        repeated=True
    )


def align_siblings(
    left: Sequence[Term], right: Sequence[Part]
) -> Iterator[tuple[list, list, bool]]:
    """Align two sibling sequences, yielding (left, right, in_group). One side may be empty."""
    grouped_kinds = {
        part.kind
        for part in (*left, *right)
        if isinstance(part, Term) and part.in_group
    }
    if not grouped_kinds and [*map(_kind, left)] == [*map(_kind, right)]:
        yield from (([term], [part], False) for term, part in zip(left, right))
        return
    grouped_kinds |= _alternating_kinds(left) | _alternating_kinds(right)
    for key, left_run, right_run in _pair_runs(
        _split_into_runs(left, grouped_kinds), _split_into_runs(right, grouped_kinds)
    ):
        if key == _GROUP:
            members_by_kind = defaultdict(lambda: ([], []))
            for side, parts in enumerate((left_run, right_run)):
                for part in parts:
                    members_by_kind[part.kind][side].append(part)
            yield from ((*sides, True) for sides in members_by_kind.values())
        elif len(left_run) == len(right_run):
            yield from (
                ([term], [part], False) for term, part in zip(left_run, right_run)
            )
        else:
            yield left_run, right_run, False


def _alternating_kinds(parts: Sequence[Part]) -> set[str]:
    run_counts = Counter(kind for kind, _ in groupby(parts, _kind))
    return {kind for kind, count in run_counts.items() if count > 2}


def _split_into_runs(
    parts: Sequence[Part], grouped_kinds: set[str]
) -> list[tuple[str, list]]:
    """Split `parts` into consecutive runs of the same kind.

    Everything from the first to the last part whose kind is in `grouped_kinds` forms a single run.
    """
    group_indices = [
        index for index, part in enumerate(parts) if part.kind in grouped_kinds
    ]
    if not group_indices:
        return [(kind, list(run)) for kind, run in groupby(parts, _kind)]
    start = group_indices[0]
    end = group_indices[-1] + 1
    group = (_GROUP, list(parts[start:end]))
    return [
        *_split_into_runs(parts[:start], grouped_kinds),
        group,
        *_split_into_runs(parts[end:], grouped_kinds),
    ]


def _pair_runs(left_runs: list, right_runs: list) -> Iterator[tuple[str, list, list]]:
    keys = ([key for key, _ in runs] for runs in (left_runs, right_runs))
    for opcode, *bounds in SequenceMatcher(None, *keys, autojunk=False).get_opcodes():
        left, right = left_runs[slice(*bounds[:2])], right_runs[slice(*bounds[2:])]
        if opcode == "equal":
            yield from (
                (key, left_run, right_run)
                for (key, left_run), (_, right_run) in zip(left, right)
            )
        else:
            yield from ((key, run, []) for key, run in left)
            yield from ((key, [], run) for key, run in right)


def compacted(wrapper: Term) -> Term:
    """Compact a finished wrapper by replacing each run of elements seen only once with a gap.

    These terms can be rebuilt from their source page with `build_page_wrapper`. Without compaction,
    names that differ on every page would make the wrapper grow with the size of the site.
    """
    kind_counts = Counter(map(_kind, wrapper.children))
    children = []
    for seen_once, terms in groupby(
        wrapper.children, lambda t: t.matches == kind_counts[t.kind] == 1
    ):
        children += (
            [Term(_GAP, [], None, 0, 0, optional=True)]
            if seen_once
            else map(compacted, terms)
        )
    return wrapper._replace(children=children)


def to_json(wrapper: Term) -> str:
    return json.dumps(wrapper, separators=(",", ":"))


def from_json(text: str) -> Term:
    def parse_term(fields: list) -> Term:
        fields[1] = [parse_term(child) for child in fields[1]]
        return Term._make(fields)

    return parse_term(json.loads(text))


def expression(term: Term) -> str:
    """The wrapper written out, as in `<ul>(<li>#slot</li>)+</ul>(<p>#fixed</p>)?`."""
    if term.kind == TEXT_TAG:
        body = "#slot" if term.constant is None else "#fixed"
    else:
        fragments = (
            (in_group, "".join(map(expression, terms)))
            for in_group, terms in groupby(term.children, attrgetter("in_group"))
        )
        inner = "".join(
            f"({text})+" if in_group else text for in_group, text in fragments
        )
        body = f"<{term.kind}>{inner}</{term.kind}>"
    quantifier = (
        ("*" if term.optional else "+") if term.repeated else "?" * term.optional
    )
    return f"({body}){quantifier}" if quantifier else body
