"""Synthetic documents and shared helpers for the LLM tests."""

import random

from pyspark.sql import DataFrame

from tests.comparison import get_executed_plan

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string"

# Two synthetic languages, each as (function words, syllables used to generate other words).
_LANGUAGES = {
    "en": ("the of and to in a is it", "th er on an re he in ed nd ha at es"),
    "de": (
        "der die und den zu das mit ist",
        "sch ein ung ber ge keit ü ach ver pf tz ö",
    ),
}


def generate_prose(seed: object, n_words: int, language: str = "en") -> str:
    """Generate deterministic text from a seed. About a third of the words are function words."""
    rng = random.Random(f"{seed}{language}")
    function_words, syllables = map(str.split, _LANGUAGES[language])

    def generate_word() -> str:
        if rng.random() < 0.33:
            return rng.choice(function_words)
        return "".join(rng.choices(syllables, k=rng.randint(2, 4)))

    return " ".join(generate_word() for _ in range(n_words))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "12 34 !!",
    "x",
    "Tie tie TIE\n\ntie tie\nTie tie TIE\n \n ",
    "😀 naïve ÉCOLE İΣ 李雷\x00   <|endoftext|>",
    "a" * 20_000,
    "again and " * 10_000,
    generate_prose("long", 60_000),
]

# The edge-case texts, plus a duplicate row, a row with a null language and one with a null ID.
EDGE_CASE_ROWS = [(doc_id, text, "en") for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
EDGE_CASE_ROWS += [(50, generate_prose(50, 80), "en")] * 2
EDGE_CASE_ROWS += [
    (51, generate_prose(51, 80), None),
    (None, generate_prose(52, 80), "en"),
]


def index_by_doc_id(df: DataFrame) -> dict:
    """Collect the rows into a dict keyed by `doc_id`."""
    return {row.doc_id: row for row in df.collect()}


def assert_no_python_or_cross_join(df: DataFrame) -> None:
    """Assert that the physical plan has no Python execution nodes or nested loop joins."""
    plan = get_executed_plan(df)
    assert not [
        node for node in ("Python", "Pandas", "Arrow", "NestedLoop") if node in plan
    ]
