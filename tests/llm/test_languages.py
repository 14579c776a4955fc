"""Tests for the forward algorithm against brute-force segmentation, and for held-out accuracy."""

import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from martworks.llm.corpus import read_table
from martworks.llm.languages import (
    Lattice,
    Vocabulary,
    fit_language_model,
    identify_languages,
)
from martworks.llm.queries import document_languages

LONGER_PIECES = [
    b" a",
    b"aa",
    b"ab",
    b"aba",
    b" abab",
    b"bb",
    "é".encode(),
    "aé".encode(),
]
PIECES = [bytes([byte]) for byte in range(256)] + LONGER_PIECES
VOCABULARY = Vocabulary.of(LONGER_PIECES)


def enumerate_segmentations(text):
    if not text:
        return [[]]
    prefix_ids = [
        piece_id for piece_id, piece in enumerate(PIECES) if text.startswith(piece)
    ]
    return [
        [piece_id, *rest]
        for piece_id in prefix_ids
        for rest in enumerate_segmentations(text[len(PIECES[piece_id]) :])
    ]


def test_lattice_sums_over_all_segmentations():
    rng = random.Random(1)
    words = ["".join(rng.choices("aabé😀", k=rng.randint(1, 8))) for _ in range(60)] + [
        "abab"
    ]
    probs = np.random.default_rng(1).dirichlet(np.ones(len(PIECES)))
    counts = np.arange(1, 62)
    likelihoods = []
    expected_counts = np.zeros(len(PIECES))
    for word, count in zip(words, counts, strict=True):
        paths = enumerate_segmentations(f" {word}".encode())
        likelihoods.append(sum(probs[path].prod() for path in paths))
        for path in paths:
            np.add.at(
                expected_counts, path, count * probs[path].prod() / likelihoods[-1]
            )

    lattice = Lattice(pa.array(words), VOCABULARY, pd.Index(VOCABULARY.steps))
    assert lattice.log_likelihoods(np.log(probs)) == pytest.approx(np.log(likelihoods))
    assert lattice.expected_uses(np.log(probs), counts) == pytest.approx(
        expected_counts
    )
