"""Detect and redact credentials using only built-in Spark functions.

Three regexes match well-known credential formats. Every other long token is scored by two
first-order character Markov models, one for random strings and one for ordinary identifiers, and
is reported if the log-likelihood ratio favours the random model.
"""

import math
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    explode,
    get,
    initcap,
    inline,
    instr,
    length,
    lit,
    lower,
    nvl,
    pmod,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    repeat,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
    zip_with,
)

from martworks.llm.columns import (
    let,
    sequence_from_one,
    prefix_sums,
    text_or_empty,
    total,
    with_struct_fields,
    word_windows,
)
from martworks.llm.sampling import sample_per_class

ASSIGNMENT_PATTERN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_CHARACTERS = 12
ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{14,}"
HEX_RUN_PATTERN = r"[0-9a-f]{16,}"
TOKEN_PATTERN = r"[A-Za-z0-9+/_-]{16,}"

# Tie-break order for spans with the same start offset.
SECRET_KINDS = ("assign", "access", "hex", "random")

# Markov states by character class. The first represents both the token start and any other byte.
_CHAR_CLASSES = (
    "^",
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
)
_STATES = "".join(_CHAR_CLASSES)
_STATE_TO_CLASS = [char_class for char_class in _CHAR_CLASSES for _ in char_class]
_CLASS_WEIGHT = 0.3


@dataclass(frozen=True)
class SecretModel:
    """Log-likelihood ratios (random string vs. identifier) for each state transition, in bits."""

    log_ratios: tuple[float, ...]

    def evidence(self, token: Column) -> Column:
        """Return a token's log-likelihood ratio in bits; positive means likely random."""
        # Passing one string to Spark is much faster than passing thousands of literals.
        ratios = split(lit(",".join(map(repr, self.log_ratios))), ",").cast(
            "array<double>"
        )
        return total(
            transform(_encode_transitions(token), lambda idx: get(ratios, idx)),
            "double",
        )


def _encode_transitions(token: Column) -> Column:
    """Encode each transition in a token as `previous state * number of states + state`."""

    def to_states(token_bytes: Column) -> Column:
        def state_at(pos: Column) -> Column:
            return instr(
                lit(_STATES[1:]), substring(token_bytes, pos, 1).cast("string")
            )

        return transform(sequence_from_one(length(token_bytes)), state_at)

    def to_transitions(states: Column) -> Column:
        return transform(
            states,
            lambda state, i: nvl(get(states, i - 1), lit(0)) * len(_STATES) + state,
        )

    return let(let(token.cast("binary"), to_states), to_transitions)


def _log_probabilities(counts: dict[int, int]) -> list[float]:
    """Compute smoothed log2 transition probabilities.

    State transitions are interpolated with character-class transitions, so bigrams absent from
    the training language do not make a word look random.
    """
    n_states = len(_STATES)
    state_totals = Counter()
    class_counts = Counter()
    class_totals = Counter()
    for transition, count in counts.items():
        from_state, to_state = divmod(transition, n_states)
        state_totals[from_state] += count
        class_counts[_STATE_TO_CLASS[from_state], _STATE_TO_CLASS[to_state]] += count
        class_totals[_STATE_TO_CLASS[from_state]] += count

    def probability(from_state: int, to_state: int) -> float:
        source = _STATE_TO_CLASS[from_state]
        target = _STATE_TO_CLASS[to_state]
        p_class = (class_counts[source, target] + 1) / (
            class_totals[source] + len(_CHAR_CLASSES)
        )
        p_class /= len(target)
        observed = counts.get(from_state * n_states + to_state, 0)
        p_state = (observed + n_states * p_class) / (
            state_totals[from_state] + n_states
        )
        return _CLASS_WEIGHT * p_class + (1 - _CLASS_WEIGHT) * p_state

    return [
        math.log2(probability(*divmod(idx, n_states)))
        for idx in range(n_states * n_states)
    ]


def fit_secret_model(
    samples: DataFrame, token_col: str = "token", label_col: str = "is_secret"
) -> SecretModel:
    """Fit the model from the transition counts of labelled samples, ignoring rows with nulls.

    If either class is missing, all log ratios are zero and the model flags nothing.
    """
    labelled = samples.select(
        col(label_col).cast("boolean").alias("is_secret"),
        explode(_encode_transitions(col(token_col))),
    )
    counts = {True: {}, False: {}}
    for is_secret, transition, count in (
        labelled.dropna().groupBy("is_secret", "col").count().collect()
    ):
        counts[is_secret][transition] = count
    if not all(counts.values()):
        return SecretModel((0.0,) * len(_STATES) ** 2)
    secret_logp = _log_probabilities(counts[True])
    identifier_logp = _log_probabilities(counts[False])
    return SecretModel(
        tuple(a - b for a, b in zip(secret_logp, identifier_logp, strict=True))
    )


def generate_labelled_samples(
    documents: DataFrame,
    key_col: str = "doc_id",
    text_col: str = "text",
    max_documents: int = 500,
) -> DataFrame:
    """Generate synthetic (`token`, `is_secret`) training samples from an unlabelled corpus.

    Samples up to `max_documents` documents. Each non-overlapping word trigram yields one
    identifier in a common naming style and one random string in a common key encoding.
    """
    texts = documents.select(key_col, text_col, lit(0)).toDF("key", "text", "all")
    sample = sample_per_class(
        texts, "key", "all", {0: texts.count() or 1}, max_documents
    )

    words = regexp_extract_all(lower("text"), lit(r"(?<![a-z0-9])[a-z]++(?![0-9])"), 0)
    trigrams = let(words, lambda words: word_windows(words, 3, step=3))
    seeds = sample.repartition("rank").select("rank", posexplode(trigrams))
    seeds = seeds.select(
        split("col", " ").alias("parts"),
        col("pos").alias("number"),
        sha2(concat_ws(":", "rank", "pos"), 256).alias("digest"),
    )

    parts, number, digest = map(col, seeds.columns)

    def repeat_char_from(characters: str) -> Column:
        """Repeat one character, chosen by hash, to mimic a separator line or placeholder."""
        pos = pmod(F.hash(digest), lit(len(characters))) + 1
        return repeat(substring(lit(characters), pos, 1), 12)

    capitalised = transform(parts, lambda word: initcap(word))
    identifiers = [
        concat_ws("_", parts),
        concat_ws("-", parts),
        concat_ws("/", parts),
        concat_ws("", parts),
        concat_ws("", capitalised),
        concat_ws("", parts[0], F.slice(capitalised, 2, 2)),
        upper(concat_ws("_", parts)),
        concat_ws("_", parts, number + 1900),
        concat_ws("", capitalised, number % 100),
        concat(parts[0], repeat_char_from(_CHAR_CLASSES[-1])),
        repeat_char_from(_STATES[1:]),
    ]
    base64 = substring(F.base64(unhex(digest)), 1, 40)
    base36 = concat(*(conv(substring(digest, start, 15), 16, 36) for start in (1, 16)))
    secrets = [
        base64,
        translate(base64, "+/", "-_"),
        translate(base64, "+/", ""),
        base36,
        lower(base36),
        substring(digest, 1, 32),
        upper(substring(digest, 1, 32)),
    ]

    def make_sample(styles: list[Column], is_secret: bool) -> Column:
        cases = [
            when(number % len(styles) == i, style) for i, style in enumerate(styles)
        ]
        return struct(
            coalesce(*cases).alias("token"), lit(is_secret).alias("is_secret")
        )

    return seeds.select(
        inline(array(make_sample(identifiers, False), make_sample(secrets, True)))
    )


def _find_matches(text: Column, pattern: str) -> Column:
    """Return the `value` and `end` code point offset of each leftmost non-overlapping match."""

    def with_end_offsets(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        lengths = zip_with(gaps, values, lambda gap, value: length(gap) + length(value))
        ends = when(size(values) > 0, prefix_sums(lengths)).otherwise(array())
        return zip_with(
            values, ends, lambda v, e: struct(v.alias("value"), e.alias("end"))
        )

    return let(regexp_extract_all(text, lit(pattern), 0), with_end_offsets)


def find_secret_spans(text: Column, model: SecretModel, min_bits: float) -> Column:
    """Return an array of (`kind`, `start`, `end`) sorted by start, then `SECRET_KINDS` order."""

    def meets_min_length(match: Column) -> Column:
        return (
            length(regexp_extract(match["value"], ASSIGNMENT_PATTERN, 1))
            >= MIN_ASSIGNED_CHARACTERS
        )

    def to_ranked_spans(matches: Column, rank: int) -> Column:
        def to_span(match: Column) -> Column:
            start = match["end"] - length(match["value"])
            end = match["end"].alias("end")
            return struct(start.alias("start"), lit(rank).alias("rank"), end)

        return transform(matches, to_span)

    def label_span(span: Column) -> Column:
        kind = get(lit(list(SECRET_KINDS)), span["rank"])
        return struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    matches_by_kind = (
        F.filter(_find_matches(text, ASSIGNMENT_PATTERN), meets_min_length),
        _find_matches(text, ACCESS_KEY_PATTERN),
        _find_matches(text, HEX_RUN_PATTERN),
        F.filter(
            _find_matches(text, TOKEN_PATTERN),
            lambda match: model.evidence(match["value"]) > min_bits,
        ),
    )
    spans = concat(
        *(
            to_ranked_spans(matches, rank)
            for rank, matches in enumerate(matches_by_kind)
        )
    )
    return transform(sort_array(spans), label_span)


def redact_spans(text: Column, spans: Column, mask: str) -> Column:
    """Replace each group of overlapping or adjacent spans with a single `mask`.

    When starts and ends are sorted independently, no span covers the text between end n and
    start n + 1.
    """

    def extract_gap(gap: Column) -> Column:
        return substring(text, gap["start"] + 1, gap["end"] - gap["start"])

    def is_nonempty_or_boundary(gap: Column, i: Column) -> Column:
        return (gap["start"] < gap["end"]) | (i == 0) | (i == size(spans))

    gaps = zip_with(
        array_prepend(sort_array(spans["end"]), 0),
        array_append(spans["start"], length(text)),
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )
    masked = array_join(
        transform(F.filter(gaps, is_nonempty_or_boundary), extract_gap), mask
    )
    return when(size(spans) > 0, masked).otherwise(text)


def scan_secrets(
    documents: DataFrame,
    model: SecretModel,
    text_col: str = "text",
    min_bits: float = 12.0,
    mask: str = "<SECRET>",
) -> DataFrame:
    """Scan each document and add `secrets` and `redacted_text` columns.

    Each secret is a (`kind`, `start`, `end`) span in code points, with an exclusive end. The kind
    `random` marks a token scoring above `min_bits`. Spans of different kinds may overlap.

    Null or empty text has no secrets and is left unchanged. Duplicate rows are preserved.
    """

    def build_result(spans: Column) -> Column:
        redacted = redact_spans(col(text_col), spans, mask)
        return struct(spans.alias("secrets"), redacted.alias("redacted_text"))

    return with_struct_fields(
        documents,
        let(find_secret_spans(text_or_empty(text_col), model, min_bits), build_result),
    )
