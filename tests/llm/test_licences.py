"""Tests for the suffix automaton against brute force, and for notice coverage by match chains."""

import random
import re

import pytest

from martworks.llm.corpus import read_table
from martworks.llm.licences import PHRASES, SuffixAutomaton, scan_licences
from martworks.llm.queries import licence_findings


def compute_expected_mentions(text):
    lowered = (text or "").encode().lower().decode()
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    mentions = [
        (pos, label)
        for label, (phrase,) in PHRASES.items()
        for pos in range(len(words))
        if words[pos : pos + len(phrase.split())] == phrase.split()
    ]
    starts = [pos for pos, _ in mentions]
    labels = ",".join(sorted({label for _, label in mentions}))
    return (
        len(words),
        len(mentions),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def common_suffix_length(first, second):
    pairs = enumerate(zip(reversed(first), reversed(second), strict=False))
    return next((i for i, (a, b) in pairs if a != b), min(len(first), len(second)))


def test_matching_statistics_and_long_matches_agree_with_brute_force():
    rng = random.Random(1)
    for _ in range(200):
        templates = [rng.choices("abc", k=rng.randint(1, 12)) for _ in range(3)]
        text, automaton = rng.choices("aabbcd", k=30), SuffixAutomaton(templates, 3)
        matches = [
            (
                template_id,
                end,
                template_end,
                common_suffix_length(text[:end], words[:template_end]),
            )
            for template_id, words in enumerate(templates)
            for end in range(1, len(text) + 1)
            for template_end in range(1, len(words) + 1)
        ]
        longest = dict(sorted((end, length) for _, end, _, length in matches if length))
        assert {end: length for end, _, length in automaton.statistics(text)} == longest
        actual = automaton.long_matches(text)
        assert {
            (template_id, *match)
            for template_id in actual
            for match in actual[template_id]
        } == {
            (template_id, end, template_end, length)
            for template_id, end, template_end, length in matches
            if length >= min(3, len(templates[template_id]))
            and (
                template_end == len(templates[template_id])
                or text[end : end + 1] != [templates[template_id][template_end]]
            )
        }
