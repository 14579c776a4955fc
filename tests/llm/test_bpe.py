"""Tests that encoding deduplicated chunks matches the `tokenizers` library on whole texts."""

import hashlib
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from martworks.llm.bpe import ByteTokenizer, find_chunk_boundaries, encode_documents
from martworks.llm.corpus import BYTE_VOCABULARY, read_table, get_tokenizer_path
from martworks.llm.queries import token_digests
from tests.llm.corpus import generate_prose

TOKENIZER = ByteTokenizer(get_tokenizer_path(BYTE_VOCABULARY))
REFERENCE_TOKENIZER = Tokenizer.from_file(get_tokenizer_path(BYTE_VOCABULARY))

EDGE_CASE_FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    " ",
    "'",
    "'ll",
    "s",
    "the",
    " a",
    "7",
    "é",
    "😀",
    "<|endoftext|>",
]


def encode_with_reference(text):
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


def test_joined_chunks_match_reference_for_arbitrary_splits():
    rng = random.Random(1)
    for _ in range(1500):
        text = "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, 40)))
        boundaries = [
            0,
            *sorted(rng.choices(range(len(text) + 1), k=rng.randint(0, 6))),
            len(text),
        ]
        chunks = [
            TOKENIZER.encode(text[start:end].encode())
            for start, end in zip(boundaries, boundaries[1:], strict=False)
        ]
        assert TOKENIZER.joined(chunks).tolist() == encode_with_reference(text), (
            text,
            boundaries,
        )


@pytest.mark.parametrize("length", [255, 256, 257, 258, 512, 513, 1_100_000])
def test_long_whitespace_runs_match_reference(length):
    text = "a" + "\n" * length + "b" + "\n" * min(length, 600)
    assert np.array_equal(TOKENIZER.encode(text.encode()), encode_with_reference(text))


def test_chunk_boundaries_are_shift_invariant():
    passage = generate_prose("passage", 3000, "de").encode()
    original = find_chunk_boundaries(passage, 256)
    shifted = find_chunk_boundaries(b"x" * 77 + passage, 256)
    assert len(original) > 30 and set(original[2:]) <= {
        boundary - 77 for boundary in shifted
    }


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level BPE"):
        ByteTokenizer(get_tokenizer_path("word_bpe_49k.json"))
