"""Licence notice detection using a word-level generalised suffix automaton built from templates.

A single pass over a text produces its matching statistics: for each word, the longest sequence
ending there that occurs in any template. Long matches that appear in the same order in the text and
a template are chained into a span, allowing gaps for names, dates and rewording.
"""

import tomllib
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from importlib.resources import files
from typing import NamedTuple

from pyspark.sql import DataFrame

from martworks.llm.columns import apply_row_udf, text_or_empty, with_struct_fields

# Licence names keyed by label. Every occurrence is reported as a mention.
PHRASES = {
    "mit": ["mit license"],
    "apache": ["apache license"],
    "gpl": ["general public license"],
}

Templates = Mapping[str, Sequence[str]]

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    b if b > 127 or bytes([b]).isalnum() else 32 for b in range(256)
).lower()

_SCAN_RESULT_SCHEMA = """
    n_words long,
    mentions array<struct<label: string, word: long>>,
    notices array<struct<
        label: string, first_word: long, end_word: long,
        template_first: int, template_end: int, coverage: double
    >>
"""


def _extract_words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def load_standard_notices() -> Templates:
    """Load the bundled notice templates for common public licences, keyed by label."""
    return tomllib.loads(
        (files("martworks.llm") / "licence_notices.toml").read_text("utf-8")
    )


@dataclass(frozen=True)
class ChainingConfig:
    """Minimum match length and maximum gap (both in words), and minimum template coverage."""

    min_match: int = 4
    max_gap: int = 20
    min_coverage: float = 0.7


class Match(NamedTuple):
    """A match of `length` words, with exclusive end offsets in the text and the template."""

    end: int
    template_end: int
    length: int


class SuffixAutomaton:
    """Minimal automaton that accepts every contiguous word sequence in any template."""

    def __init__(self, templates: list[list[bytes]], min_match: int):
        self.templates = templates
        self.needed = [min(min_match, len(words)) for words in templates]
        self.moves: list[dict[bytes, int]] = [{}]
        self.links, self.lengths = [-1], [0]
        for words in templates:
            state = 0
            for word in words:
                state = self._extend(state, word)

        self.ends: list[list[tuple[int, int]]] = [[] for _ in self.moves]
        for template_id, words in enumerate(templates):
            for end, state, _ in self.statistics(words):
                while self.lengths[state] >= self.needed[template_id]:
                    self.ends[state].append((template_id, end))
                    state = self.links[state]

    def _new_state(
        self, length: int, suffix_link: int, transitions: dict[bytes, int]
    ) -> int:
        self.moves.append(transitions)
        self.links.append(suffix_link)
        self.lengths.append(length)
        return len(self.moves) - 1

    def _exact_target(self, state: int, word: bytes) -> int:
        """Return the target state for `word`, cloning it if it also represents longer sequences."""
        target = self.moves[state][word]
        length = self.lengths[state] + 1
        if self.lengths[target] == length:
            return target
        clone = self._new_state(length, self.links[target], dict(self.moves[target]))
        self.links[target] = clone
        while state >= 0 and self.moves[state].get(word) == target:
            self.moves[state][word] = clone
            state = self.links[state]
        return clone

    def _extend(self, state: int, word: bytes) -> int:
        if word in self.moves[state]:
            return self._exact_target(state, word)
        new_state = self._new_state(self.lengths[state] + 1, 0, {})
        while state >= 0 and word not in self.moves[state]:
            self.moves[state][word] = new_state
            state = self.links[state]
        if state >= 0:
            self.links[new_state] = self._exact_target(state, word)
        return new_state

    def statistics(self, words: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """Yield (end, state, length) for the longest match, if any, at each exclusive end offset."""
        root_transitions = self.moves[0]
        state = 0
        length = 0
        for end, word in enumerate(words, start=1):
            if word not in root_transitions:
                state = length = 0
                continue
            while word not in self.moves[state]:
                state = self.links[state]
                length = self.lengths[state]
            state = self.moves[state][word]
            length = length + 1
            yield end, state, length

    def long_matches(self, words: list[bytes]) -> dict[int, list[Match]]:
        """Return maximal matches that meet the minimum length, per template and in text order."""
        matches_by_template = defaultdict(list)
        min_length = min(self.needed, default=1)
        for end, state, length in self.statistics(words):
            if length < min_length:
                continue
            longest_by_position = {}
            while length >= min_length:
                for position in self.ends[state]:
                    longest_by_position.setdefault(position, length)
                state = self.links[state]
                length = self.lengths[state]
            for (
                template_id,
                template_end,
            ), match_length in longest_by_position.items():
                lookahead = self.templates[template_id][template_end : template_end + 1]
                can_extend = lookahead and lookahead == words[end : end + 1]
                if match_length >= self.needed[template_id] and not can_extend:
                    matches_by_template[template_id].append(
                        Match(end, template_end, match_length)
                    )
        return matches_by_template


def _find_best_chains(
    matches: list[Match], max_gap: int
) -> list[tuple[int, Match, Match]]:
    """Return the best chain ending at each match as (words covered, first match, last match)."""
    chains = []
    for match in matches:
        best = (match.length, match, match)
        for n_covered, first, last in reversed(chains):
            end_deltas = match.end - last.end, match.template_end - last.template_end
            if end_deltas[0] - match.length > max_gap:
                break
            total_covered = n_covered + min(match.length, *end_deltas)
            if (
                min(end_deltas) > 0
                and end_deltas[1] - match.length <= max_gap
                and total_covered > best[0]
            ):
                best = (total_covered, first, match)
        chains.append(best)
    return chains


def _resolve_overlapping_spans(candidates: list[tuple], n_words: int) -> list[tuple]:
    """Greedily select non-overlapping spans from (rank, span) pairs, lowest rank first.

    The selected spans are returned in text order.
    """
    occupied, spans = bytearray(n_words), []
    for _, span in sorted(candidates):
        _, start, end, *_ = span
        if occupied.find(1, start, end) < 0:
            occupied[start:end] = b"\1" * (end - start)
            spans.append(span)
    return sorted(spans, key=lambda span: span[1])


def scan_licences(
    documents: DataFrame,
    notices: Templates | None = None,
    phrases: Templates = PHRASES,
    chaining: ChainingConfig = ChainingConfig(),
    text: str = "text",
) -> DataFrame:
    """Add `n_words`, phrase `mentions` and detected licence `notices` to each row.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Word
    offsets are zero-based. Each notice has a `label`, end-exclusive word ranges in the text and the
    template, and its `coverage` of the template. Overlapping notices are resolved by most covered
    words, then highest coverage, then label order.

    Null or empty text has no words and no matches. Duplicate rows are preserved.
    """
    notices = load_standard_notices() if notices is None else notices
    entries = [
        (label, words, is_phrase)
        for is_phrase, group in ((False, notices), (True, phrases))
        for label, variants in group.items()
        for variant in variants
        if (words := _extract_words(variant.encode()))
    ]
    automaton = SuffixAutomaton([words for _, words, _ in entries], chaining.min_match)

    def scan(content: bytes) -> tuple:
        words, mentions, candidates = _extract_words(content), [], []
        for template_id, matches in automaton.long_matches(words).items():
            label, template_words, is_phrase = entries[template_id]
            if is_phrase:
                mentions += [
                    (m.end - m.length, label)
                    for m in matches
                    if m.length == len(template_words)
                ]
                continue
            for n_covered, first, last in _find_best_chains(matches, chaining.max_gap):
                if (
                    coverage := n_covered / len(template_words)
                ) >= chaining.min_coverage:
                    text_range = first.end - first.length, last.end
                    template_range = (
                        first.template_end - first.length,
                        last.template_end,
                    )
                    span = (label, *text_range, *template_range, coverage)
                    candidates.append(((-n_covered, -coverage), span))
        sorted_mentions = [(label, offset) for offset, label in sorted(mentions)]
        return (
            len(words),
            sorted_mentions,
            _resolve_overlapping_spans(candidates, len(words)),
        )

    return with_struct_fields(
        documents,
        apply_row_udf(scan, _SCAN_RESULT_SCHEMA, text_or_empty(text).cast("binary")),
    )
