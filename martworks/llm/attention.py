"""Attention-based document quality classifier trained on document-level labels.

Each document is a bag of passages. Passages are encoded, pooled with gated attention, and the
pooled vector is scored (Ilse et al., "Attention-based Deep Multiple Instance Learning", 2018).
Unlike mean pooling, this lets a single low-quality passage dominate a long document's score.

The model is trained on a bounded sample. Scoring reads every passage and requires no shuffle.
"""

import itertools
import string
from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, length

from martworks.llm.columns import apply_row_udf, text_or_empty, with_struct_fields
from martworks.llm.sampling import count_rows_per_class, sample_per_class

PASSAGE_BYTES = 512

# ASCII character classes. Unlisted ASCII maps to class 0; non-ASCII bytes get their own class.
_CHAR_CLASSES = (
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".,;:",
    "!?",
    "\"'()-",
)
_N_CLASSES = len(_CHAR_CLASSES) + 2
_WORD_BUCKETS = 128
_WORD_LENGTHS = 16
_MEASURES = 3
_BYTE_TO_CLASS = np.array(
    [
        sum(i * (chr(b) in chars) for i, chars in enumerate(_CHAR_CLASSES, 1))
        for b in range(128)
    ]
    + [_N_CLASSES - 1] * 128
)
N_FEATURES = _N_CLASSES**2 + _WORD_BUCKETS + _WORD_LENGTHS + _MEASURES

_PASSAGE_BATCH_SIZE = 256

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and training hyperparameters.

    For each label, the sample holds at most `documents_per_class` whole documents and
    `passages_per_class` passages. Documents exceeding a tenth of the passage limit are excluded.
    """

    documents_per_class: int = 3000
    passages_per_class: int = 40_000
    hidden: int = 24
    steps: int = 1500
    batch: int = 64
    learning_rate: float = 0.01
    weight_decay: float = 2e-4
    seed: int = 1


def _featurize_passages(passages: list[bytes]) -> np.ndarray:
    n_passages = len(passages)

    def histogram(sizes: list[int], values: np.ndarray, bins: int) -> np.ndarray:
        flat_indices = np.repeat(np.arange(n_passages) * bins, sizes) + values
        counts = np.bincount(flat_indices, minlength=n_passages * bins).reshape(
            n_passages, bins
        )
        return np.sqrt(counts / np.maximum(sizes, 1)[:, None])

    classes = _BYTE_TO_CLASS.take(np.frombuffer(b" " + b"".join(passages), np.uint8))
    tokenized = [passage.lower().split() for passage in passages]
    words = list(itertools.chain.from_iterable(tokenized))
    word_counts = list(map(len, tokenized))
    word_hashes = np.fromiter(map(xxhash.xxh32_intdigest, words), np.int64, len(words))
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    scalar_features = [
        (
            len(set(tokens)) / max(len(tokens), 1),
            len(set(itertools.pairwise(tokens))) / max(len(tokens) - 1, 1),
            len(passage) / PASSAGE_BYTES,
        )
        for passage, tokens in zip(passages, tokenized, strict=True)
    ]
    class_bigrams = classes[:-1] * _N_CLASSES + classes[1:]
    return np.hstack(
        [
            histogram(list(map(len, passages)), class_bigrams, _N_CLASSES**2),
            histogram(word_counts, word_hashes % _WORD_BUCKETS, _WORD_BUCKETS),
            histogram(
                word_counts, np.minimum(word_lengths, _WORD_LENGTHS) - 1, _WORD_LENGTHS
            ),
            scalar_features,
        ],
        dtype=np.float32,
    )


def passage_features(text: bytes) -> np.ndarray:
    """Split text into equal-length passages and return one feature row per passage.

    Features are the square roots of the relative frequencies of character-class bigrams, hashed
    words and word lengths, followed by the distinct word and word bigram ratios and the passage
    length. Empty text yields one empty passage.
    """
    n_passages = max(-(-len(text) // PASSAGE_BYTES), 1)
    boundaries = (len(text) * i // n_passages for i in range(n_passages + 1))
    passages = [text[start:end] for start, end in itertools.pairwise(boundaries)]
    batch_starts = range(0, n_passages, _PASSAGE_BATCH_SIZE)
    return np.vstack(
        [
            _featurize_passages(passages[i : i + _PASSAGE_BATCH_SIZE])
            for i in batch_starts
        ]
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


class Pass:
    """Forward pass over a batch of bags, each a matrix returned by `passage_features`."""

    def __init__(self, weights: Weights, bags: list[np.ndarray]):
        sizes = list(map(len, bags))
        self.weights = weights
        self.features = np.vstack(bags, dtype=np.float32)
        self.starts = np.cumsum([0, *sizes[:-1]])
        self.bag = np.repeat(range(len(bags)), sizes)

        self.encoded = np.tanh(
            self.features @ weights["encode"] + weights["encode_bias"]
        )
        self.content = np.tanh(self.encoded @ weights["content"])
        self.gate = _sigmoid(self.encoded @ weights["gate"])
        logits = (self.content * self.gate) @ weights["attend"]
        exp_logits = np.exp(logits - np.maximum.reduceat(logits, self.starts)[self.bag])
        self.attention = exp_logits / np.add.reduceat(exp_logits, self.starts)[self.bag]
        self.pooled = np.add.reduceat(
            self.attention[:, None] * self.encoded, self.starts
        )
        self.scores = _sigmoid(self.pooled @ weights["score"] + weights["score_bias"])

    def gradients(self, labels: np.ndarray) -> Weights:
        """Return the gradient of the mean cross-entropy loss with respect to each weight."""
        weights = self.weights
        error = (self.scores - labels) / len(labels)
        grad_pooled = np.outer(error, weights["score"])[self.bag]
        deviation = self.encoded - self.pooled[self.bag]
        grad_logits = self.attention * (deviation * grad_pooled).sum(axis=1)
        grad_product = np.outer(grad_logits, weights["attend"])
        grad_content = grad_product * self.gate * (1 - self.content**2)
        grad_gate = grad_product * self.content * self.gate * (1 - self.gate)
        grad_encoded = self.attention[:, None] * grad_pooled
        grad_encoded += (
            grad_content @ weights["content"].T + grad_gate @ weights["gate"].T
        )
        grad_encoded *= 1 - self.encoded**2
        return {
            "encode": self.features.T @ grad_encoded,
            "encode_bias": grad_encoded.sum(axis=0),
            "content": self.encoded.T @ grad_content,
            "gate": self.encoded.T @ grad_gate,
            "attend": (self.content * self.gate).T @ grad_logits,
            "score": self.pooled.T @ error,
            "score_bias": error.sum(keepdims=True),
        }


def initial_weights(config: TrainingConfig, prior: float) -> Weights:
    """Return randomly initialised weights that score every document as `prior`."""
    rng = np.random.default_rng(config.seed)
    hidden_size = config.hidden

    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[0] ** -0.5, shape)

    return {
        "encode": sample_normal(N_FEATURES, hidden_size),
        "encode_bias": np.zeros(hidden_size),
        "content": sample_normal(hidden_size, hidden_size),
        "gate": sample_normal(hidden_size, hidden_size),
        "attend": sample_normal(hidden_size),
        "score": np.zeros(hidden_size),
        "score_bias": np.log([prior / (1 - prior)]),
    }


def _train(
    bags: list[np.ndarray], labels: np.ndarray, prior: float, config: TrainingConfig
) -> Weights:
    """Train with Adam, drawing label 1 with probability `prior` to match the full dataset."""
    weights = initial_weights(config, prior)
    if len(set(labels)) < 2:
        return weights
    sampling_probs = np.where(
        labels, prior / labels.sum(), (1 - prior) / (1 - labels).sum()
    )
    rng = np.random.default_rng(config.seed)
    batches = rng.choice(len(bags), (config.steps, config.batch), p=sampling_probs)
    first_moments = dict.fromkeys(weights, 0.0)
    second_moments = dict.fromkeys(weights, 0.0)
    for step, batch_indices in enumerate(batches, start=1):
        learning_rate = config.learning_rate * min(
            1, 2 * (1 - (step - 1) / config.steps)
        )
        gradients = Pass(weights, [bags[i] for i in batch_indices]).gradients(
            labels[batch_indices]
        )
        for name, gradient in gradients.items():
            gradient += config.weight_decay * weights[name]
            first_moments[name] = 0.9 * first_moments[name] + 0.1 * gradient
            second_moments[name] = 0.999 * second_moments[name] + 0.001 * gradient**2
            denominator = np.sqrt(second_moments[name] / (1 - 0.999**step)) + 1e-8
            weights[name] -= (
                learning_rate * first_moments[name] / (1 - 0.9**step) / denominator
            )
    return weights


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    key_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> Weights:
    """Fit the classifier on a sample of documents labelled 0 or 1, joined on `key_col`.

    Other labels and null keys are ignored, and duplicate labels count once. If the sample lacks
    either class, the model predicts the smoothed positive rate, which is 0.5 with no labels.
    """
    valid_labels = labels.filter(col(key_col).isNotNull() & col(label_col).isin(0, 1))
    valid_labels = valid_labels.select(
        col(key_col).alias("key"), col(label_col).cast("int").alias("label")
    )
    class_counts = count_rows_per_class(valid_labels, "label")
    sampled_labels = sample_per_class(
        valid_labels, "key", "label", class_counts, config.documents_per_class
    )

    text_bytes = text_or_empty(text_col).cast("binary")
    texts = documents.select(col(key_col).alias("key"), text_bytes.alias("text"))
    texts = texts.filter(
        length("text") <= PASSAGE_BYTES * config.passages_per_class // 10
    )
    features = apply_row_udf(
        lambda t: passage_features(t).astype("<f2").tobytes(), "binary", col("text")
    )
    bags = texts.join(broadcast(sampled_labels), "key").select(
        "label", "rank", features.alias("bag")
    )
    label_window = Window.partitionBy("label").orderBy("rank")
    bags = bags.withColumn(
        "passages", F.sum(length("bag") / (2 * N_FEATURES)).over(label_window)
    )
    bags = bags.filter(col("passages") <= config.passages_per_class)

    sample = sorted(bags.collect())
    return _train(
        [np.frombuffer(row.bag, "<f2").reshape(-1, N_FEATURES) for row in sample],
        np.array([row.label for row in sample]),
        (class_counts.get(1, 0) + 1) / (sum(class_counts.values()) + 2),
        config,
    )


def score_quality(
    documents: DataFrame, weights: Weights, text_col: str = "text"
) -> DataFrame:
    """Add `score` (0 to 1), `n_passages`, `top_passage` and `top_attention` columns.

    `top_passage` is the zero-based index of the highest-attention passage; ties go to the first.
    Null or empty text is scored as one empty passage. Duplicate rows are preserved.
    """

    def score_text(text: bytes) -> tuple:
        output = Pass(weights, [passage_features(text)])
        return (
            output.scores[0],
            len(output.attention),
            output.attention.argmax(),
            output.attention.max(),
        )

    schema = "score double, n_passages long, top_passage long, top_attention double"
    return with_struct_fields(
        documents,
        apply_row_udf(score_text, schema, text_or_empty(text_col).cast("binary")),
    )
