"""Parse an English question to determine which measures it asks to be high or low."""

import re
from typing import NamedTuple

MEASURES = ("demand", "fare", "duration")


def _compile_word_pattern(alternatives: str) -> re.Pattern:
    return re.compile(rf"\b(?:{'|'.join(alternatives.split())})\b")


# Keywords that imply both a measure and a direction.
_POLARITY_PATTERNS = {
    ("demand", 1): _compile_word_pattern(
        r"bus(y|ier|iest) crowd\w* rush\w* hectic livel\w+ packed popular"
    ),
    ("demand", -1): _compile_word_pattern(
        r"quiet\w* calm\w* lulls? empt(y|ier|iest) deserted idle slack"
    ),
    ("fare", 1): _compile_word_pattern(
        r"expensive costl\w+ pric(e?y|ier|iest) overpriced dear(er|est)?"
    ),
    ("fare", -1): _compile_word_pattern(
        r"cheap\w* affordable inexpensive bargains? budget discount\w*"
    ),
    ("duration", 1): _compile_word_pattern(
        r"long(er|est)? length(y|ier|iest) slow(er|est)? drag\w* forever"
    ),
    ("duration", -1): _compile_word_pattern(
        r"short(er|est)? brief\w* quick\w* fast(er|est)? speed(y|ier|iest)"
    ),
}
# Keywords that imply only a direction. The first matching pattern wins, so "hardly any spikes" is low.
_DEGREE_PATTERNS = {
    -1: _compile_word_pattern(
        r"""low(er|est)? least less few(er|est)? little hardly barely scarce\w* small\w* minim\w+
        drop\w* dips? dipped slump\w* fell bottom\w* weak\w*"""
    ),
    1: _compile_word_pattern(
        r"""high(er|est)? most more many much lots? large\w* big\w* great\w* maxim\w+ top peak\w*
        spik\w+ surg\w+ soar\w* jump\w* rose steep\w* strong\w* heav\w+ record"""
    ),
}
# Keywords that imply only a measure, most specific first.
_MEASURE_PATTERNS = {
    "duration": _compile_word_pattern(
        r"""durations? lengths? (trip|ride|travel|journey)\stimes?
        (takes?|took|taking|spend|spent|lasted)(\s\w+){0,3}\s(time|minutes)"""
    ),
    "fare": _compile_word_pattern(
        r"fares? pric(es?|ing) costs? pa(y|ys|ying|id) charg\w+ spen[dt] money"
    ),
    "demand": _compile_word_pattern(
        r"demand volume traffic activity riders? rides trips requests bookings"
    ),
}
_NEGATION_PATTERN = _compile_word_pattern("least less not never")
_CLAUSE_BREAK_PATTERN = _compile_word_pattern("and but while yet")


class Intent(NamedTuple):
    """A direction (+1, -1 or 0) for each of `MEASURES`, and the remaining lowercased question text."""

    directions: tuple[int, ...]
    rest: str


def parse_intent(question: str | None) -> Intent:
    text = (question or "").lower()
    directions = dict.fromkeys(MEASURES, 0)
    for clause in _CLAUSE_BREAK_PATTERN.split(text):
        clause_directions = {
            measure: (
                -sign
                if _NEGATION_PATTERN.search(clause, endpos=match.start())
                else sign
            )
            for (measure, sign), pattern in _POLARITY_PATTERNS.items()
            if (match := pattern.search(clause))
        }
        measures = (
            measure
            for measure, pattern in _MEASURE_PATTERNS.items()
            if pattern.search(clause)
        )
        signs = (
            sign for sign, pattern in _DEGREE_PATTERNS.items() if pattern.search(clause)
        )
        directions |= clause_directions or dict(list(zip(measures, signs))[:1])
    for pattern in (*_POLARITY_PATTERNS.values(), *_DEGREE_PATTERNS.values()):
        text = pattern.sub(" ", text)
    return Intent(tuple(directions.values()), text)
