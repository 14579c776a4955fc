"""Quality rules that compare a text's histograms with those of ordinary text in some language.

Two histograms are taken: of character classes, and of a language's most common words with one bin
for all others. Shouting, symbol noise and number dumps move the first; keyword lists and stuffing
move the second. Only built-in functions are used, and scoring needs no shuffle.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_min,
    array_remove,
    col,
    concat,
    concat_ws,
    crc32,
    desc,
    get,
    greatest,
    least,
    length,
    lit,
    log2,
    lower,
    map_from_arrays,
    median,
    nvl,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    row_number,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from martworks.llm.columns import (
    let,
    sequence_from_one,
    text_or_empty,
    total,
    with_struct_fields,
)
from martworks.llm.sampling import count_rows_per_class

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE_PATTERN = r"[\x20\x09-\x0D]"
SYMBOL_PATTERN = r"[#*$%&|<>]"

# The words in a window that counts as repeated; a power of two.
REPEAT_WINDOW = 8

# A character counts for the first class that holds it, or else for one more bin.
CHARACTER_CLASSES = (
    SPACE_PATTERN,
    r"[\p{Ll}\p{Lo}\p{M}]",
    r"\p{L}",
    r"\p{N}",
    SYMBOL_PATTERN,
    r"\p{P}",
)

_TERM_PATTERN = r"[\p{L}\p{M}]+"


@dataclass(frozen=True)
class LanguageProfile:
    """Ordinary text of one language: the shares of the character classes and its common words."""

    language: str
    characters: tuple[float, ...]
    words: dict[str, float]


@dataclass(frozen=True)
class QualityRules:
    """When a text is rejected.

    A histogram of n items is noisy: it is not judged below its minimum count, and above that its
    distance may exceed the maximum by its `noise` over the root of n.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_character_distance: float = 0.14
    character_noise: float = 2.5
    min_counted_characters: int = 100
    max_word_distance: float = 0.2
    word_noise: float = 1.2
    min_counted_words: int = 50


def _class_counts(text: Column, classes: Sequence[str] = CHARACTER_CLASSES) -> Column:
    """Strip the classes one by one, so that later ones search only what is left.

    Spaces go first and without a pattern, which leaves few long runs of letters to match.
    """
    if not classes:
        return array(length(text))

    def counted(rest: Column) -> Column:
        return concat(
            array(length(text) - length(rest)), _class_counts(rest, classes[1:])
        )

    return let(regexp_replace(replace(text, lit(" ")), f"{classes[0]}+", ""), counted)


def _normalize_counts(counts: Column) -> Column:
    def divided(bins: Column) -> Column:
        return let(
            greatest(total(bins), lit(1)), lambda n: transform(bins, lambda c: c / n)
        )

    return let(counts, divided)


def _extract_terms(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(_TERM_PATTERN), 0)


def fit_profiles(
    documents: DataFrame,
    text: str = "text",
    language: str = "lang",
    common_words: int = 24,
) -> list[LanguageProfile]:
    """Profile every language from all of its documents that have a letter.

    A character class gets its median share, to a thousandth, so junk in the corpus does not shift
    it. Equally common words are taken in alphabetical order. Rows without a language are ignored.
    """
    labelled = documents.select(
        col(language).alias("language"), col(text).alias("text")
    )
    if not count_rows_per_class(labelled, "language"):
        return []
    labelled = labelled.filter(
        col("language").isNotNull() & col("text").rlike(_TERM_PATTERN)
    )

    shares = labelled.select(
        "language", posexplode(_normalize_counts(_class_counts(col("text"))))
    )
    medians = shares.groupBy("language", "pos").agg(median(F.round("col", 3)))
    characters = {}
    for name, _, share in sorted(medians.collect()):
        characters.setdefault(name, []).append(share)

    # An empty term closes each text and weighs its position, so it ranks first with the total.
    terms = labelled.select(
        "language", posexplode(array_append(_extract_terms(col("text")), ""))
    )
    weight = when(col("col") == "", col("pos")).otherwise(1)
    counts = terms.groupBy("language", "col").agg(F.sum(weight).alias("n"))
    rank = row_number().over(Window.partitionBy("language").orderBy(desc("n"), "col"))
    ranked = counts.select("language", rank.alias("rank"), "col", "n")
    words = {}
    for name, _, term, count in sorted(
        ranked.filter(col("rank") <= common_words + 1).collect()
    ):
        words.setdefault(name, {})[term] = count

    return [
        LanguageProfile(
            name,
            tuple(share / (sum(typical) or 1) for share in typical),
            {
                term: count / words[name][""]
                for term, count in words[name].items()
                if term
            },
        )
        for name, typical in characters.items()
    ]


def jensen_shannon_distance(observed: Column, expected: Column) -> Column:
    """The distance of two arrays of shares: 0 if they are equal, 1 if they share no bin."""

    def overlap(p: Column, q: Column) -> Column:
        shared = p * log2(p / (p + q)) + q * log2(q / (p + q))
        return when((p > 0) & (q > 0), shared).otherwise(0.0)

    divergence = 1 + total(zip_with(observed, expected, overlap), "double") / 2
    return sqrt(greatest(divergence, lit(0.0)))


def _count_sorted_values(ordered: Column) -> Column:
    """A map from each value of a sorted array to the length of its run."""
    ends = F.filter(
        sequence_from_one(size(ordered)),
        lambda end: ~ordered[end - 1].eqNullSafe(get(ordered, end)),
    )

    def lengths(ends: Column) -> Column:
        return transform(ends, lambda end, at: end - nvl(get(ends, at - 1), lit(0)))

    return map_from_arrays(array_distinct(ordered), let(ends, lengths))


def _find_nearest_profile(
    classes: Column, terms: Column, profiles: Sequence[LanguageProfile]
) -> Column:
    """The language whose two distances have the least sum, with those distances."""
    if not profiles:
        return lit(None).cast("struct<language:string,characters:double,words:double>")
    known = [
        struct(
            lit(profile.language).alias("language"),
            lit(list(profile.characters)).alias("characters"),
            lit(list(profile.words)).alias("terms"),
            lit([*profile.words.values(), 1 - sum(profile.words.values())]).alias(
                "words"
            ),
        )
        for profile in profiles
    ]
    vocabulary = sorted({term for profile in profiles for term in profile.words})
    common = sort_array(F.filter(terms, lambda term: term.isin(vocabulary)))
    histograms = struct(
        _normalize_counts(classes).alias("characters"),
        let(common, _count_sorted_values).alias("tally"),
    )

    def distances(seen: Column, profile: Column) -> Column:
        counts = transform(
            profile["terms"],
            lambda term: nvl(try_element_at(seen["tally"], term), lit(0)),
        )
        bins = let(counts, lambda c: concat(c, array(size(terms) - total(c, "int"))))
        return struct(
            profile["language"].alias("language"),
            jensen_shannon_distance(seen["characters"], profile["characters"]).alias(
                "characters"
            ),
            jensen_shannon_distance(_normalize_counts(bins), profile["words"]).alias(
                "words"
            ),
        )

    each = let(
        histograms, lambda seen: transform(array(*known), lambda p: distances(seen, p))
    )
    summed = transform(
        each, lambda d: struct(d["characters"] + d["words"], d.alias("found"))
    )
    return array_min(summed)["found"]


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(lines, lambda lines: size(lines) - size(array_distinct(lines)))


def _window_hashes(hashes: Column, width: int = 1) -> Column:
    """From a cheap hash of every run of `width` words, one of every window, by doubling."""
    if width == REPEAT_WINDOW:
        return hashes

    def doubled(runs: Column) -> Column:
        count = greatest(size(runs) - width, lit(0))
        halves = F.slice(runs, 1, count), F.slice(runs, width + 1, count)
        return zip_with(
            *halves, lambda left, right: shiftleft(left, width).bitwiseXOR(right)
        )

    return _window_hashes(let(hashes, doubled), 2 * width)


def _filter_to_duplicate_keys(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """The entries whose key occurs twice or more. They must sort by that key."""

    def beside_a_twin(ordered: Column) -> Column:
        def has_twin(entry: Column, at: Column) -> Column:
            before = get(ordered, at - 1)
            after = get(ordered, at + 1)
            return (key(entry) == key(before)) | (key(entry) == key(after))

        return F.filter(ordered, has_twin)

    return let(sort_array(entries), beside_a_twin)


def _count_repeated_words(words: Column) -> Column:
    """The words that lie in a window which occurs twice.

    Only the windows whose hash occurs twice are spelled out and compared.
    """

    def spelled(suspect: Column) -> Column:
        start = suspect.bitwiseAND(2**31 - 1).cast("int")
        window = concat_ws(
            " ", *(get(words, start + at) for at in range(REPEAT_WINDOW))
        )
        return struct(window.alias("window"), start.alias("start"))

    def covered(starts: Column) -> Column:
        def added(start: Column, at: Column) -> Column:
            return least(start - get(starts, at - 1), lit(REPEAT_WINDOW))

        return total(transform(starts, added))

    def counted(hashes: Column) -> Column:
        placed = transform(hashes, lambda value, at: shiftleft(value, 32).bitwiseOR(at))
        suspects = _filter_to_duplicate_keys(
            placed, lambda entry: shiftright(entry, 32)
        )
        repeated = _filter_to_duplicate_keys(
            transform(suspects, spelled), lambda entry: entry["window"]
        )
        any_twins = size(array_distinct(hashes)) < size(hashes)
        return when(any_twins, let(sort_array(repeated["start"]), covered)).otherwise(0)

    return let(_window_hashes(transform(words, lambda word: crc32(word))), counted)


def _compute_text_stats(text: Column, classes: Column) -> Column:
    def of_words(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": total(classes)
            - classes[CHARACTER_CLASSES.index(SPACE_PATTERN)],
            "n_symbols": classes[CHARACTER_CLASSES.index(SYMBOL_PATTERN)],
            "n_dup_lines": _count_duplicate_lines(text),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    spaced = regexp_replace(text, r"[\x09-\x0D]", " ")
    return let(array_remove(split(spaced, " "), ""), of_words)


def apply_quality_rules(
    documents: DataFrame,
    profiles: Sequence[LanguageProfile],
    rules: QualityRules = QualityRules(),
    text: str = "text",
) -> DataFrame:
    """Add to every row its counts, its distances to the nearest profile and the verdict `kept`.

    The counts are `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` and `n_repeat_words`.
    `base_failed` marks a text that is too short or too repetitive. Any other is kept unless its
    `character_distance` or `word_distance` to `nearest_language` is too great.

    A null text is empty, and so too short. Of equally near languages the first by name is taken.
    Without profiles the distances are null and reject nothing. Repeated rows stay repeated.
    """
    content = text_or_empty(text)

    def judged(counts: Column, terms: Column, nearest: Column) -> Column:
        n_words = counts["n_words"]
        repetitive = 100 * counts["n_repeat_words"] > rules.max_repeat_percent * n_words
        base_failed = (n_words < rules.min_words) | repetitive
        n_characters = length(content)
        n_terms = size(terms)
        odd_characters = (n_characters >= rules.min_counted_characters) & (
            (nearest["characters"] - rules.max_character_distance) * sqrt(n_characters)
            > rules.character_noise
        )
        odd_words = (n_terms >= rules.min_counted_words) & (
            (nearest["words"] - rules.max_word_distance) * sqrt(n_terms)
            > rules.word_noise
        )
        return (
            counts.withField("base_failed", base_failed)
            .withField(
                "kept", ~base_failed & ~nvl(odd_characters | odd_words, lit(False))
            )
            .withField("nearest_language", nearest["language"])
            .withField("character_distance", nearest["characters"])
            .withField("word_distance", nearest["words"])
        )

    def measured(seen: Column) -> Column:
        classes, terms = seen["classes"], seen["terms"]
        both = struct(
            _compute_text_stats(content, classes).alias("counts"),
            _find_nearest_profile(classes, terms, profiles).alias("nearest"),
        )
        return let(both, lambda found: judged(found["counts"], terms, found["nearest"]))

    seen = struct(
        _class_counts(content).alias("classes"), _extract_terms(content).alias("terms")
    )
    return with_struct_fields(documents, let(seen, measured))
