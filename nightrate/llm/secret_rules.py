"""Regex rules that find candidate secrets. Some are high-confidence; the rest need a classifier."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nightrate.llm.char_network import AFTER, BEFORE


@dataclass(frozen=True)
class Rule:
    """Matches a value of at least ``shortest`` characters: ``opening``, then a run of ``alphabet``.

    The value must follow ``lead``. Matching is leftmost and non-overlapping, and matches that are
    too short still consume their text.
    """

    kind: str
    certain: bool
    alphabet: str
    shortest: int
    lead: str = ""
    opening: str = ""

    def may_match(self, texts: pa.Array) -> np.ndarray:
        """Prefilter texts in linear time so that most can skip the exact search."""
        has_match = pc.match_substring_regex(
            texts, self._pattern(self.shortest - len(self.opening))
        )
        return has_match.fill_null(False).to_numpy(zero_copy_only=False)

    def spans(self, text: str) -> Iterator[tuple[int, int, int]]:
        """Yield the ``(start, value_start, end)`` offsets of each match."""
        # Without a ``lead``, a short match cannot consume the start of a longer one.
        pattern = self._pattern(1 if self.lead else self.shortest - len(self.opening))
        matches = re.finditer(pattern, text, re.ASCII)
        return ((m.start(), *m.span(1)) for m in matches if len(m[1]) >= self.shortest)

    def _pattern(self, min_repeats: int) -> str:
        return f"{self.lead}({self.opening}{self.alphabet}{{{min_repeats},}})"


_ASSIGNMENT_PATTERN = r"""["']? *[:=] *["']?"""
_CERTAIN_NAMES = "(?i:password|passwd|secret|token|api_?key)"
_LIKELY_NAMES = "(?i:pass(?:word|wd|phrase)?|pwd|secret|token|key|auth|credentials?)"
RULES = (
    Rule(
        "assign",
        True,
        "[A-Za-z0-9+/_.=-]",
        6,
        lead=_CERTAIN_NAMES + _ASSIGNMENT_PATTERN,
    ),
    Rule("access", True, "[A-Z0-9]", 20, opening="AKIA"),
    Rule("hex", True, "[0-9a-f]", 24),
    Rule("keyed", False, "[!#-&(-~]", 6, lead=_LIKELY_NAMES + _ASSIGNMENT_PATTERN),
    Rule("login", False, "[!#-&(-.0-?A-~]", 6, lead="://[A-Za-z0-9_-]{1,64}:"),
    Rule("opaque", False, "[A-Za-z0-9+/_-]", 20),
)


class Candidate(NamedTuple):
    """A full match, including the rule's ``lead``. Sorts by row, start, then order in ``RULES``.

    ``finding`` is the model input: the text before the value, the value and the text after it.
    """

    row: int
    start: int
    rule: int
    end: int
    value_start: int
    finding: tuple[str, str, str]


def candidates(texts: pa.Array) -> list[Candidate]:
    """Return the rule matches in ``texts``, sorted.

    High-confidence matches are always kept. Any other match is dropped if its value lies within
    the value of a high-confidence match.
    """
    matches = []
    for rule_index, rule in enumerate(RULES):
        for row in np.flatnonzero(rule.may_match(texts)).tolist():
            text = texts[row].as_py()
            for start, value_start, end in rule.spans(text):
                finding = (
                    text[max(value_start - BEFORE, 0) : value_start],
                    text[value_start:end],
                    text[end : end + AFTER],
                )
                matches.append(
                    Candidate(row, start, rule_index, end, value_start, finding)
                )

    selected, covered_until = [], (-1, 0)
    for candidate in sorted(matches, key=lambda c: (c.row, c.value_start, c.rule)):
        end_position = candidate.row, candidate.end
        if RULES[candidate.rule].certain:
            covered_until = max(covered_until, end_position)
        elif end_position <= covered_until:
            continue
        selected.append(candidate)
    return sorted(selected)
