"""Language identification using unigram models that sum over all segmentations of a text.

All languages share one public SentencePiece vocabulary, each with its own piece probabilities. The
forward algorithm computes a text's likelihood: the product of piece probabilities, summed over all
segmentations. Pieces never span words, so the likelihood is a product over words and each task
scores a distinct word only once per batch.

The probabilities are fitted by expectation maximisation (EM), with one Spark job per iteration.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from martworks.llm.columns import text_or_empty, with_struct_fields
from martworks.llm.sampling import count_rows_per_class, sample_per_class
from martworks.storage import materialize

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"

_TEXT_BATCH_BYTES = 5_000_000
_WORD_BATCH_BYTES = 100_000
_SMOOTHING = 0.05


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """Subword pieces stored as a byte-level trie.

    `steps[n]` is the transition into node n + 1, encoded as `256 * parent_node + byte`.
    `piece_at` holds the ID of the piece ending at each node, or -1 if there is none.
    """

    steps: np.ndarray
    piece_at: np.ndarray
    size: int

    @classmethod
    def of(cls, pieces: list[bytes]) -> "Vocabulary":
        """Build a vocabulary from `pieces`, prepending all 256 bytes so any text can be encoded."""
        pieces = list(dict.fromkeys([*(bytes([byte]) for byte in range(256)), *pieces]))
        transitions, terminal_nodes = {}, []
        for piece in pieces:
            node = 0
            for byte in piece:
                node = transitions.setdefault(256 * node + byte, len(transitions) + 1)
            terminal_nodes.append(node)
        piece_at = np.full(len(transitions) + 1, -1, np.int32)
        piece_at[terminal_nodes] = np.arange(len(pieces))
        return cls(np.array(list(transitions)), piece_at, len(pieces))

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load the pieces of a SentencePiece model that can occur in a lowercase word."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        regular_pieces = (
            model.id_to_piece(piece_id).replace("▁", " ")
            for piece_id in range(len(model))
            if not (
                model.is_control(piece_id)
                or model.is_unknown(piece_id)
                or model.is_byte(piece_id)
            )
        )
        return cls.of(
            [p.encode() for p in regular_pieces if p == p.lower() and " " not in p[1:]]
        )


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Per-language unigram models. `log_probabilities` has shape (pieces, languages)."""

    vocabulary: Vocabulary
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


class Lattice:
    """Segmentation lattice for a batch of words, with pieces as edges between byte positions.

    A cut is a position that no edge spans. Every segmentation passes through it, so forward sums
    restart there. Edges are sorted by the distance from the previous cut to their end, so each
    vectorized step advances all words by one byte.
    """

    def __init__(self, words: pa.Array, vocabulary: Vocabulary, transitions: pd.Index):
        prefixed_words = pc.binary_join_element_wise("", words, " ").cast(
            pa.large_binary()
        )
        self.word_starts = np.frombuffer(prefixed_words.buffers()[1], np.int64)[
            : len(words) + 1
        ]
        data = np.frombuffer(prefixed_words.buffers()[2], np.uint8)[
            : self.word_starts[-1]
        ]
        positions = np.arange(len(data) + 1)

        pieces_by_length, max_ends = [], positions.copy()
        starts = positions[:-1]
        nodes = np.zeros(len(data), np.int64)
        while len(starts):
            length = len(pieces_by_length) + 1
            nodes = transitions.get_indexer(256 * nodes + data[starts + length - 1]) + 1
            pieces = vocabulary.piece_at[nodes]
            pieces_by_length.append(np.full(len(positions), -1, np.int32))
            pieces_by_length[-1][starts + length] = pieces
            max_ends[starts[pieces >= 0]] = starts[pieces >= 0] + length
            is_active = (nodes > 0) & (starts + length < len(data))
            starts = starts[is_active]
            nodes = nodes[is_active]

        is_cut = np.append(True, np.maximum.accumulate(max_ends)[:-1] == positions[1:])
        depth = positions[1:] - np.maximum.accumulate(positions * is_cut)[:-1]
        self.cuts = np.flatnonzero(is_cut)[1:]
        self.nodes = np.argsort(depth, kind="stable") + 1
        piece_table = np.stack(pieces_by_length, axis=1)[self.nodes]
        row, column = np.nonzero(piece_table >= 0)
        self.pieces, self.ends = piece_table[row, column], self.nodes[row]
        self.starts = self.ends - column - 1
        self.starts[is_cut[self.starts]] = 0
        self.first_edge = np.append(0, np.cumsum(np.bincount(row)))
        self.levels = np.cumsum(np.bincount(depth))

    def _levels(self) -> list[tuple[int, int]]:
        return list(
            zip(self.levels[:-1].tolist(), self.levels[1:].tolist(), strict=True)
        )

    def _forward(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each position's forward log probability over all paths from the previous cut."""
        log_alpha = np.zeros((len(self.nodes) + 1, *log_probabilities.shape[1:]))
        for low, high in self._levels():
            edges = slice(self.first_edge[low], self.first_edge[high])
            path_scores = (
                log_alpha[self.starts[edges]] + log_probabilities[self.pieces[edges]]
            )
            group_offsets = self.first_edge[low:high] - edges.start
            log_alpha[self.nodes[low:high]] = np.logaddexp.reduceat(
                path_scores, group_offsets
            )
        return log_alpha

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return log likelihoods with one row per word and one column per language."""
        first_cuts = np.searchsorted(self.cuts, self.word_starts[:-1], side="right")
        return np.add.reduceat(self._forward(log_probabilities)[self.cuts], first_cuts)

    def expected_uses(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece for one language, weighted by `word_counts`."""
        log_alpha = self._forward(log_probabilities)
        edge_flow = np.exp(
            log_alpha[self.starts]
            + log_probabilities[self.pieces]
            - log_alpha[self.ends]
        )
        node_flow = np.zeros(len(log_alpha))
        node_flow[self.cuts] = word_counts[
            np.searchsorted(self.word_starts, self.cuts) - 1
        ]
        for low, high in reversed(self._levels()):
            edges = slice(self.first_edge[low], self.first_edge[high])
            edge_flow[edges] *= node_flow[self.ends[edges]]
            node_flow[self.starts[edges]] += edge_flow[edges]
        return np.bincount(self.pieces, edge_flow, len(log_probabilities))


def _iter_batch_slices(strings: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Return slices that split an array into chunks of roughly `target_bytes` bytes."""
    chunk_ids = np.cumsum(pc.binary_length(strings).to_numpy()) // target_bytes
    boundaries = [
        *np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(),
        len(strings),
    ]
    return map(slice, boundaries, boundaries[1:])


def _extract_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded lowercase words and the index of each word's source text."""
    tokens = pc.utf8_split_whitespace(pc.utf8_lower(texts.cast(pa.string())))
    is_non_empty = pc.not_equal(tokens.flatten(), "")
    text_indices = pc.list_parent_indices(tokens).filter(is_non_empty).to_numpy()
    return tokens.flatten().filter(is_non_empty).dictionary_encode(), text_indices


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield (language, word) rows, deduplicated per document so repetitive text cannot dominate."""
    for batch in batches:
        for chunk in _iter_batch_slices(batch["text"], _TEXT_BATCH_BYTES):
            words, text_indices = _extract_words(batch["text"][chunk])
            text_indices, word_ids = np.divmod(
                np.unique(text_indices << 32 | words.indices.to_numpy()), 1 << 32
            )
            columns = [
                batch["language"][chunk].take(text_indices),
                words.dictionary.take(word_ids),
            ]
            yield pa.record_batch(columns, ["language", "word"])
            pa.default_memory_pool().release_unused()


def _run_em_step(word_counts_df: DataFrame, model: LanguageModel) -> np.ndarray:
    """Run one EM iteration over (`language`, `word`, `count`) and return new log probabilities."""
    shape = model.log_probabilities.shape
    vocabulary = model.vocabulary

    def compute_expected_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        expected_counts = np.zeros(shape)
        transitions = pd.Index(vocabulary.steps)
        for batch in batches:
            for i, language in enumerate(model.languages):
                language_rows = batch.filter(pc.equal(batch["language"], language))
                for chunk in _iter_batch_slices(
                    language_rows["word"], _WORD_BATCH_BYTES
                ):
                    expected_counts[:, i] += Lattice(
                        language_rows["word"][chunk], vocabulary, transitions
                    ).expected_uses(
                        model.log_probabilities[:, i],
                        language_rows["count"][chunk].to_numpy(),
                    )
        cells = np.flatnonzero(expected_counts)
        yield pa.record_batch([cells, expected_counts.ravel()[cells]], ["cell", "uses"])

    partial_counts_df = word_counts_df.mapInArrow(
        compute_expected_counts, "cell long, uses double"
    )
    cells, expected_counts = (
        partial_counts_df.groupBy("cell").sum("uses").toArrow().columns
    )
    smoothed_counts = np.full(shape, _SMOOTHING)
    smoothed_counts.ravel()[cells.to_numpy()] += expected_counts.to_numpy()
    return np.log(smoothed_counts / smoothed_counts.sum(axis=0))


def fit_language_model(
    documents: DataFrame,
    vocabulary: Vocabulary,
    key: str = "doc_id",
    text: str = "text",
    language: str = "lang",
    documents_per_language: int = 2000,
    iterations: int = 3,
) -> LanguageModel:
    """Fit a model on the full text of up to `documents_per_language` rows per language.

    `key` is used only for sampling. Rows with a null language are ignored and duplicate rows count
    once. A language is omitted if its sampled documents contain no words.
    """
    labelled_df = documents.select(
        col(key).alias("key"),
        col(language).cast("string").alias("language"),
        make_valid_utf8(text_or_empty(text)).alias("text"),
    )
    row_counts = count_rows_per_class(labelled_df, "language")
    sample_df = sample_per_class(
        labelled_df, "key", "language", row_counts, documents_per_language
    )
    words_df = sample_df.mapInArrow(_count_words, "language string, word string")
    words_df = materialize(words_df.groupBy("language", "word").count())

    languages = list(count_rows_per_class(words_df, "language"))
    priors = np.array([row_counts[lang] for lang in languages], float)
    uniform = np.full((vocabulary.size, len(languages)), -np.log(vocabulary.size))
    model = LanguageModel(vocabulary, languages, np.log(priors / priors.sum()), uniform)
    for _ in range(iterations if languages else 0):
        model = LanguageModel(
            vocabulary, languages, model.log_priors, _run_em_step(words_df, model)
        )
    return model


def _predict(
    texts: pa.Array, model: LanguageModel, transitions: pd.Index
) -> pa.StructArray:
    predictions = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    has_letter = pc.match_substring_regex(texts, LETTER_PATTERN).to_numpy(
        zero_copy_only=False
    )
    if model.languages and has_letter.any():
        words, text_indices = _extract_words(texts.filter(has_letter))
        distinct_words = words.dictionary
        word_ids = words.indices.to_numpy()
        lattices = (
            Lattice(distinct_words[chunk], model.vocabulary, transitions)
            for chunk in _iter_batch_slices(distinct_words, _WORD_BATCH_BYTES)
        )
        word_log_likelihoods = np.concatenate(
            [lattice.log_likelihoods(model.log_probabilities) for lattice in lattices]
        )
        text_log_likelihoods = [
            np.bincount(text_indices, column[word_ids])
            for column in word_log_likelihoods.T
        ]
        log_joint = np.stack(text_log_likelihoods, axis=1) + model.log_priors
        predictions[has_letter] = np.array(model.languages, object)[
            log_joint.argmax(axis=1)
        ]
        scores[has_letter] = 1 / np.exp(
            log_joint - log_joint.max(axis=1, keepdims=True)
        ).sum(axis=1)
    fields = [pa.array(predictions, pa.string()), scores]
    return pa.StructArray.from_arrays(fields, ["lang_pred", "score"])


def identify_languages(
    documents: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add the most likely language, `lang_pred`, and its probability, `score`, to each row.

    The result is `und` with a score of 0 if the text is null or contains no letters, or if the
    model has no languages. Ties are broken by language name. Duplicate rows are preserved.
    """

    @arrow_udf("lang_pred string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transitions = pd.Index(model.vocabulary.steps)
        for texts in batches:
            for chunk in _iter_batch_slices(texts, _TEXT_BATCH_BYTES):
                yield _predict(texts[chunk], model, transitions)
                pa.default_memory_pool().release_unused()

    return with_struct_fields(documents, predict(make_valid_utf8(text_or_empty(text))))
