"""Finding benchmark items in documents by SimHash, with built-in functions alone.

1. Every item gets the widest of `WINDOW_SIZES` that fits it, and all its windows of that width are
   fingerprinted. Documents are fingerprinted at the same widths, at strides so short that one
   window always lies wholly inside a copy of an item.
2. Fingerprints are cut into `radius // 2 + 1` blocks. Two that differ in at most `radius` bits
   differ in at most one bit of some block, so an index of the items' blocks and their one-bit
   neighbours finds all of them by an equi-join (Norouzi et al., "Fast Search in Hamming Space with
   Multi-Index Hashing", 2012).
3. Each hit is widened to the item's full length, and that passage is compared with the item by the
   exact weighted Jaccard similarity of their shingles.

Documents are never shuffled; only candidate passages are.
"""

import math
import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_remove,
    bit_count,
    broadcast,
    col,
    concat_ws,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    min_by,
    nvl,
    octet_length,
    pmod,
    regexp_extract_all,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from martworks.llm.columns import (
    let,
    sequence_from_one,
    text_or_empty,
    total,
    word_windows,
)
from martworks.operators.joins import lookup_join
from martworks.storage import materialize

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# Odd, so that no bit's vote is tied, and each about 1.5 times the one before.
WINDOW_SIZES = (1, 3, 5, 7, 11, 17, 25, 37, 55)

# Four bits short of a long, so that the vote counters packed into one never reach its sign.
FINGERPRINT_BITS = 60

_SHORT_WORD_BYTES = 3


@dataclass(frozen=True)
class SearchConfig:
    """How close a passage must be. Items under `min_item_words` occur by chance and are skipped.

    The blocks of about `windows_per_pass` item windows, some 40 MB, are broadcast at once. A larger
    benchmark is searched in several passes, with the same result.
    """

    radius: int = 9
    shingle_words: int = 3
    min_similarity: float = 0.5
    min_item_words: int = 5
    windows_per_pass: int = 10_000


def _replicate_across_lanes(value: int, width: int) -> int:
    """The long that holds `value` in each of its lanes of `width` bits."""
    return sum(value << shift for shift in range(0, 64, width))


def simhash(hashes: Column, most: int) -> Column:
    """The bitwise majority of an array of up to `most` (under 64) hashes of `FINGERPRINT_BITS`.

    The votes for all bits are added side by side in the lanes of a few longs. Lanes are doubled in
    width before they can overflow: 3 votes fit into two bits, 15 into four and all into eight.
    """
    counters = {0: [nvl(get(hashes, at), lit(0)) for at in range(most)]}
    for width, group in ((1, 3), (2, 5), (4, 5)):
        mask, wider = _replicate_across_lanes(2**width - 1, 2 * width), {}
        for bit, sums in counters.items():
            for shift in (0, width):
                halves = [shiftright(value, shift).bitwiseAND(mask) for value in sums]
                groups = (
                    halves[at : at + group] for at in range(0, len(halves), group)
                )
                wider[bit + shift] = [
                    reduce(operator.add, members) for members in groups
                ]
        counters = wider

    # The bias carries a majority, and nothing less, into bit 6 of its lane.
    bias = (63 - shiftright(F.size(hashes), 1)).cast("long") * _replicate_across_lanes(
        1, 8
    )
    won = (
        shiftleft(
            shiftright(votes + bias, 6).bitwiseAND(_replicate_across_lanes(1, 8)), bit
        )
        for bit, (votes,) in counters.items()
    )
    return reduce(lambda bits, more: bits.bitwiseOR(more), won)


def _block_masks(radius: int) -> list[int]:
    count = radius // 2 + 1
    edges = [FINGERPRINT_BITS * block // count for block in range(count + 1)]
    return [
        (1 << high) - (1 << low) for low, high in zip(edges, edges[1:], strict=False)
    ]


def join_within_hamming_radius(
    windows: DataFrame, indexed: DataFrame, radius: int
) -> DataFrame:
    """Join windows to all `indexed` ones of their `size` with a `fingerprint` within `radius` bits.

    `indexed` is broadcast, so the caller bounds it. A pair comes once for each block that finds it.
    """
    masks = array(*(lit(mask).cast("long") for mask in _block_masks(radius)))
    flips = array(
        *(lit((1 << bit) >> 1).cast("long") for bit in range(FINGERPRINT_BITS + 1))
    )
    fingerprint = col("fingerprint")
    mask = col("mask")
    flip = col("flip")

    def block(bits: Column) -> Column:
        return xxhash64("size", mask, bits.bitwiseAND(mask))

    index = (
        indexed.withColumn("mask", explode(masks))
        .withColumn("flip", explode(flips))
        .filter(flip.bitwiseAND(mask) == flip)
        .withColumn("block", block(fingerprint.bitwiseXOR(flip)))
        .withColumnRenamed("fingerprint", "wanted")
        .drop("size", "mask", "flip")
    )
    probes = windows.withColumn("mask", explode(masks)).withColumn(
        "block", block(fingerprint)
    )
    near = bit_count(fingerprint.bitwiseXOR(col("wanted"))) <= radius
    return (
        probes.join(broadcast(index), "block")
        .filter(near)
        .drop("block", "mask", "wanted")
    )


def weighted_jaccard_similarity(first: Column, second: Column) -> Column:
    """The Jaccard similarity of two bags of shingles, in which each weighs its length."""

    def weight(shingles: Column) -> Column:
        return F.length(concat_ws("", shingles))

    def compared(bags: Column) -> Column:
        def in_both(shingle: Column) -> Column:
            times = [
                F.size(bags[b]) - F.size(array_remove(bags[b], shingle)) for b in "ab"
            ]
            return least(*times) * F.length(shingle)

        shared = total(transform(array_intersect(bags["a"], bags["b"]), in_both))
        return let(
            shared, lambda s: try_divide(s, weight(bags["a"]) + weight(bags["b"]) - s)
        )

    return let(struct(first.alias("a"), second.alias("b")), compared)


def _stride(size: int) -> int:
    return size // 3 + 1


def _extract_words(text: str) -> Column:
    return regexp_extract_all(lower(text_or_empty(text)), lit(WORD_PATTERN), 0)


def _feature_hashes(words: Column) -> Column:
    """A hash for every word but the last.

    Short words are so common that they would pull all fingerprints together, so each of them is
    hashed with the word after it.
    """

    def feature(at: Column) -> Column:
        follower = when(octet_length(words[at - 1]) <= _SHORT_WORD_BYTES, words[at])
        return shiftrightunsigned(
            xxhash64(words[at - 1], follower), 64 - FINGERPRINT_BITS
        )

    return transform(sequence_from_one(F.size(words) - 1), feature)


def _fingerprint_windows(texts: DataFrame, shapes: Column, most: int) -> DataFrame:
    """A row per `window` of `words` in each (size, stride), with its `start` and `fingerprint`."""
    starts = sequence_from_one(F.size("hashes") - col("size") + 1, col("stride"))
    return (
        texts.withColumn("hashes", _feature_hashes(col("words")))
        .select("*", inline(shapes))
        .withColumn("start", explode(starts))
        .withColumn("window", F.slice("hashes", col("start"), col("size")))
        .withColumn("fingerprint", simhash(col("window"), most))
        .drop("hashes", "stride")
    )


def _window_shape(size: Column, stride: int) -> Column:
    return struct(size.alias("size"), lit(stride).alias("stride"))


def _item_windows(items: DataFrame) -> DataFrame:
    """Each distinct window of an item at its first `offset`, so a repetitive item has but few."""
    length = F.size("words")
    fitting = [when(length >= size + _stride(size), size) for size in WINDOW_SIZES]
    windows = _fingerprint_windows(
        items, array(_window_shape(greatest(*fitting), 1)), WINDOW_SIZES[-1]
    )
    distinct = windows.groupBy(
        "item", length.alias("length"), "size", "window", "fingerprint"
    )
    return distinct.agg(F.min("start").alias("offset")).drop("window")


def _find_candidate_passages(
    texts: DataFrame, indexed: DataFrame, sizes: list[int], radius: int
) -> DataFrame:
    """The item-sized `passage` around every window that is near one of an item."""
    shapes = array(*(_window_shape(lit(size), _stride(size)) for size in sizes))
    hits = join_within_hamming_radius(
        _fingerprint_windows(texts, shapes, max(sizes)), indexed, radius
    )
    aligned = col("start") - col("offset")
    first = greatest(aligned, lit(0))
    passage = F.slice("words", first + 1, aligned + col("length") - first)
    return hits.select(
        "id", "item", first.alias("first_word"), passage.alias("passage")
    ).distinct()


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    search: SearchConfig = SearchConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """The best passage for each document and item of `benchmark` (`item_id`, `text`) found in it.

    Returns `key`, `item_id`, `similarity`, `first_word` (from 0) and `n_words`. Case, punctuation
    and spacing are ignored. A whole copy is always found, and an edited or partial one if one of
    its windows stays within the radius. Of equally good passages the first is taken.

    Null and empty texts match nothing. Rows with the same key, null included, are one document.
    """
    items = benchmark.select("item_id", _extract_words("text").alias("words"))
    items = items.filter(F.size("words") >= max(search.min_item_words, 2))
    items = materialize(items.distinct().withColumn("item", xxhash64("words")))
    indexed = materialize(_item_windows(items.drop("item_id").distinct()))
    windows = dict(indexed.groupBy("size").count().collect()) or {WINDOW_SIZES[0]: 1}

    texts = documents.select(col(key).alias("id"), _extract_words(text).alias("words"))
    passes = math.ceil(sum(windows.values()) / search.windows_per_pass)
    turn = pmod(xxhash64("item", "offset"), lit(passes))
    found = (
        materialize(
            _find_candidate_passages(
                texts, indexed.filter(turn == at), sorted(windows), search.radius
            )
        )
        for at in range(passes)
    )
    passages = lookup_join(reduce(DataFrame.union, found), items, "item", "inner")

    shingles = (
        word_windows(col(side), search.shingle_words) for side in ("passage", "words")
    )
    similarity = weighted_jaccard_similarity(*shingles)
    place = struct(
        similarity.alias("similarity"),
        (-col("first_word")).alias("earliness"),
        "first_word",
        F.size("passage").alias("n_words"),
    )
    return (
        passages.groupBy("id", "item_id")
        .agg(F.max(place).alias("best"))
        .select(col("id").alias(key), "item_id", "best.*")
        .filter(col("similarity") >= search.min_similarity)
        .drop("earliness")
    )


def summarize_contamination(
    documents: DataFrame, leaks: DataFrame, key: str = "doc_id"
) -> DataFrame:
    """For every row: `key`, `contaminated`, `n_items`, and the closest `item_id` and `similarity`.

    A clean document has no item and a similarity of 0. Ties go to the least item.
    """
    closest = min_by("item_id", struct(-col("similarity"), "item_id"))
    summary = leaks.groupBy(struct(key).alias("document")).agg(
        F.count("*").alias("n_items"),
        closest.alias("item_id"),
        F.max("similarity").alias("best"),
    )
    keys = documents.select(struct(key).alias("document"))
    return lookup_join(keys, summary, "document").select(
        "document.*",
        col("n_items").isNotNull().alias("contaminated"),
        nvl("n_items", lit(0)).alias("n_items"),
        "item_id",
        nvl("best", lit(0.0)).alias("similarity"),
    )
