"""Cluster near-duplicate documents with MinHash LSH, verified on the full shingle sets.

Documents with identical shingle sets are deduplicated first. The rest are assigned to one bucket
per signature band. Buckets are never expanded into all of their pairs:

1. Each member is compared with the bucket's lowest-id document, which connects a cluster of near
   duplicates of any size in linear work.
2. Buckets that still contain multiple components are searched in bounded-size tiles. Each document
   selects its top candidates from other components, and the limit grows each round until all have
   been checked. Most of these pairs fall just below the threshold and are pruned within the tile
   by a bitmap filter.

Candidate pairs must pass a signature comparison before their texts are joined in to check the exact
Jaccard similarity. Connected components are computed by alternating large-star and small-star steps.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from martworks.llm.columns import apply_row_udf, text_or_empty
from martworks.operators.components import connected_components
from martworks.operators.joins import broadcast_if_small, lookup_join
from martworks.storage import materialize

_SHINGLE_BATCH_SIZE = 256
_MAX_BITMAP_BITS = 2**16


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity criteria and LSH banding parameters for near-duplicate detection.

    With the defaults, the false negative rate is 1 in 50,000 for a pair at the threshold and 1 in
    8 million for a pair with similarity 0.8.

    The last two fields only control how the work is split. `tile_side` is the approximate number of
    documents per tile side. `proposals` is both the initial candidate limit per document and the
    factor by which that limit grows each round.
    """

    shingle_words: int = 5
    threshold: float = 0.75
    bands: int = 40
    band_rows: int = 5
    seed: int = 1
    tile_side: int = 1024
    proposals: int = 64

    @property
    def hashes(self) -> int:
        """The number of hash values in a signature."""
        return self.bands * self.band_rows

    @property
    def min_agreement(self) -> int:
        """Required signature matches: five standard deviations below the mean at the threshold."""
        std_dev = math.sqrt(self.hashes * self.threshold * (1 - self.threshold))
        return math.floor(self.hashes * self.threshold - 5 * std_dev)

    @cached_property
    def _exact_threshold(self) -> tuple[int, int]:
        return Fraction(str(self.threshold)).as_integer_ratio()

    def allows(self, diff_size: int, total_size: int) -> bool:
        """Return whether two sets meet the Jaccard similarity threshold.

        `diff_size` is the size of their symmetric difference and `total_size` the sum of their sizes.
        """
        numerator, denominator = self._exact_threshold
        return (total_size - diff_size) * denominator >= (
            total_size + diff_size
        ) * numerator


def _shingles(text: bytes, shingle_size: int) -> set[tuple[bytes, ...]]:
    words = text.lower().split()
    return set(
        zip(
            *(words[offset:] for offset in range(min(shingle_size, len(words)))),
            strict=False,
        )
    )


def _shingle_hashes(text: bytes, shingle_size: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of the shingles defined by `_shingles`."""
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
    )
    if not len(word_hashes):
        return word_hashes
    shingle_size = min(shingle_size, len(word_hashes))
    hashes = np.zeros(len(word_hashes) - shingle_size + 1, np.uint64)
    for offset in range(shingle_size):
        hashes += word_hashes[offset : offset + len(hashes)]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(32)
    hashes.sort()
    return hashes[np.append(True, hashes[1:] != hashes[:-1])]


def _compute_minhash_sketch(text: Column, config: MinHashConfig) -> Column:
    """Compute the size, digest and MinHash signature (16 bits per hash) of a text's shingle set.

    The hash functions are (a * x + b) mod 2^64 on 32-bit keys. Their upper 32 bits are strongly
    universal (Dietzfelbinger, 1996).
    """
    rng = np.random.default_rng(config.seed)
    multipliers, offsets = rng.integers(0, 2**64, (2, config.hashes), np.uint64)

    def compute_sketch(text: bytes) -> tuple:
        shingles = _shingle_hashes(text, config.shingle_words)
        if not len(shingles):
            return 0, None, None
        keys = shingles >> np.uint64(32)
        min_hashes = np.full(config.hashes, 2**64 - 1, np.uint64)
        for start in range(0, len(keys), _SHINGLE_BATCH_SIZE):
            values = keys[start : start + _SHINGLE_BATCH_SIZE, None] * multipliers
            values += offsets
            np.minimum(min_hashes, values.min(axis=0), out=min_hashes)
        signature = (min_hashes >> np.uint64(32)).astype("<u2")
        return len(shingles), xxhash.xxh3_128_digest(shingles), signature.tobytes()

    return apply_row_udf(
        compute_sketch, "n_shingles long, digest binary, signature binary", text
    )


def _build_shingle_bitmap(text: bytes, shingle_size: int) -> bytes:
    """Build an XOR bitmap sized at 16 to 32 bits per shingle, capped at `_MAX_BITMAP_BITS`."""
    shingles = _shingle_hashes(text, shingle_size)
    n_bits = min(16 << len(shingles).bit_length(), _MAX_BITMAP_BITS)
    flip_counts = np.bincount(
        (shingles % np.uint64(n_bits)).astype(np.int64), minlength=n_bits
    )
    return np.packbits(flip_counts & 1).tobytes()


def _symmetric_difference_lower_bound(left_bitmap: bytes, right_bitmap: bytes) -> int:
    """Return a lower bound on the size of the symmetric difference of two shingle sets.

    Shared shingles cancel out under XOR. The longer bitmap is folded to the width of the shorter.
    See Sandes et al., "Bitmap filter: Speeding up exact set similarity joins with bitwise
    operations" (2020).
    """
    diff_bits = int.from_bytes(left_bitmap) ^ int.from_bytes(right_bitmap)
    min_width, width = sorted((8 * len(left_bitmap), 8 * len(right_bitmap)))
    while width > min_width:
        width //= 2
        diff_bits = (diff_bits >> width) ^ (diff_bits & ((1 << width) - 1))
    return diff_bits.bit_count()


def _find_candidate_buckets(sketches: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return (`id`, `bucket`, `pivot`) for LSH buckets with more than one member.

    `pivot` is the bucket's minimum id. `bucket` modulo the number of bands is the band index.
    """
    band_bytes = 2 * config.band_rows
    band = col("band")
    band_hash = pmod(
        xxhash64(substring("signature", band * band_bytes + 1, band_bytes)),
        2**63 - 2**16,
    )
    members = sketches.select(
        "id", "signature", explode(lit(list(range(config.bands)))).alias("band")
    ).select("id", (band_hash - band_hash % config.bands + band).alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.min("id").alias("pivot"), F.count("*").alias("n")
    )
    return lookup_join(
        members, buckets.filter(col("n") > 1).drop("n"), "bucket", "inner"
    )


def _join_pair_values(pairs: DataFrame, values: DataFrame, column: str) -> DataFrame:
    """Join `column` onto both sides of each (`id`, `partner`) pair, as `own` and `other`."""
    left = values.select("id", col(column).alias("own"))
    right = values.select(col("id").alias("partner"), col(column).alias("other"))
    return lookup_join(
        lookup_join(pairs, left, "id", "inner"), right, "partner", "inner"
    )


def _filter_by_signature(
    pairs: DataFrame, candidate_docs: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Keep the pairs whose signatures match in at least `min_agreement` positions."""

    def signatures_match(left: bytes, right: bytes) -> bool:
        matches = np.frombuffer(left, "<u2") == np.frombuffer(right, "<u2")
        return np.count_nonzero(matches) >= config.min_agreement

    is_match = apply_row_udf(signatures_match, "boolean", col("own"), col("other"))
    return (
        _join_pair_values(pairs, candidate_docs, "signature")
        .filter(is_match)
        .select("id", "partner")
    )


def _filter_by_exact_similarity(
    pairs: DataFrame, candidate_docs: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Keep the pairs whose full shingle sets meet the Jaccard threshold, using exact arithmetic."""

    def meets_threshold(*texts: bytes) -> bool:
        left, right = (_shingles(text, config.shingle_words) for text in texts)
        return config.allows(len(left ^ right), len(left) + len(right))

    is_match = apply_row_udf(meets_threshold, "boolean", col("own"), col("other"))
    return (
        _join_pair_values(pairs, candidate_docs, "text")
        .filter(is_match)
        .select("id", "partner")
    )


def _with_component(df: DataFrame, components: DataFrame, key: str = "id") -> DataFrame:
    joined = lookup_join(df, components.withColumnRenamed("node", key), key)
    return joined.withColumn("component", coalesce("root", key)).drop("root")


def _find_unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of buckets that contain more than one component.

    Each row has the member's `component` and its bucket's `size`, largest component (`main`) and
    number of members outside that component (`strays`).
    """
    assigned = _with_component(members.select("id", "bucket"), components)
    component_sizes = assigned.groupBy("bucket", "component").count()
    buckets = component_sizes.groupBy("bucket").agg(
        F.sum("count").alias("size"),
        (F.sum("count") - F.max("count")).alias("strays"),
        F.max(struct("count", "component"))["component"].alias("main"),
    )
    return lookup_join(assigned, buckets.filter(col("strays") > 0), "bucket", "inner")


def _build_comparison_tiles(
    members: DataFrame, unresolved_docs: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Split each bucket's comparison matrix into tiles of (`band`, `probes`, `targets`).

    Probes are the members outside the bucket's largest component. Targets are all of its members.
    """
    n_rows, n_cols = (
        ceil(col(count_col) / config.tile_side) for count_col in ("strays", "size")
    )
    row_idx, col_idx = (pmod(xxhash64("id"), count) for count in (n_rows, n_cols))

    def assign_tiles(
        start: Column, step: Column, count: Column, is_probe: bool
    ) -> Column:
        tiles = sequence(start, start + step * (count - 1), step)
        return transform(
            tiles, lambda t: struct(t.alias("tile"), lit(is_probe).alias("probe"))
        )

    target_tiles = assign_tiles(col_idx, n_cols, n_rows, False)
    target_and_probe_tiles = concat(
        target_tiles, assign_tiles(row_idx * n_cols, lit(1), n_cols, True)
    )
    assignments = when(col("component") == col("main"), target_tiles).otherwise(
        target_and_probe_tiles
    )
    member = struct("id", "component", "n_shingles", "bitmap", "signature").alias(
        "member"
    )
    return (
        lookup_join(members, unresolved_docs, "id", "inner")
        .select("bucket", member, inline(assignments))
        .groupBy("bucket", "tile")
        .agg(
            collect_list(when(col("probe"), col("member"))).alias("probes"),
            collect_list(when(~col("probe"), col("member"))).alias("targets"),
        )
        .filter((F.size("probes") > 0) & (F.size("targets") > 0))
        .select((col("bucket") % config.bands).alias("band"), "probes", "targets")
    )


def _search_tile(
    band: int,
    probes: pa.StructArray,
    targets: pa.StructArray,
    config: MinHashConfig,
    max_candidates: int,
) -> Iterator[tuple]:
    """Yield each probe's top candidates among the targets in other components.

    A pair is only considered in the first band its signatures share.
    """

    def unpack_members(members: pa.StructArray) -> list[np.ndarray]:
        *fields, packed_signatures = (
            field.to_numpy(zero_copy_only=False) for field in members.flatten()
        )
        return [
            *fields,
            np.frombuffer(b"".join(packed_signatures), "<u2").reshape(len(members), -1),
        ]

    ids, components, sizes, bitmaps, signatures = unpack_members(targets)
    for probe_id, component, size, bitmap, signature in zip(
        *unpack_members(probes), strict=True
    ):
        matches = signatures == signature
        agreement = matches.sum(axis=1)
        target_indices = np.flatnonzero(
            (agreement >= config.min_agreement) & (components != component)
        )
        shared_bands = (
            matches[target_indices]
            .reshape(-1, config.bands, config.band_rows)
            .all(axis=2)
        )
        target_indices = target_indices[~shared_bands[:, :band].any(axis=1)]
        candidates = (
            (agreement[idx], ids[idx])
            for idx in target_indices[
                np.argsort(-agreement[target_indices], kind="stable")
            ]
            if config.allows(
                _symmetric_difference_lower_bound(bitmap, bitmaps[idx]),
                int(size + sizes[idx]),
            )
        )
        if top_candidates := list(itertools.islice(candidates, max_candidates)):
            yield probe_id, top_candidates


def _rank_candidate_pairs(
    tiles: DataFrame, config: MinHashConfig, max_candidates: int
) -> DataFrame:
    """Return up to `max_candidates` (`id`, `partner`, `rank`) rows per document.

    Candidates are ranked by descending signature agreement.
    """
    key_type = tiles.schema["probes"].dataType.elementType["id"].dataType.simpleString()

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrow_key_type = (
                batch.schema.field("probes").type.value_type.field("id").type
            )
            candidate_type = pa.struct(
                [("agreement", pa.int64()), ("partner", arrow_key_type)]
            )
            results = [
                row
                for band, probes, targets in zip(*batch.columns, strict=True)
                for row in _search_tile(
                    band.as_py(), probes.values, targets.values, config, max_candidates
                )
            ]
            result_type = pa.struct(
                [("id", arrow_key_type), ("offers", pa.list_(candidate_type))]
            )
            yield pa.RecordBatch.from_struct_array(pa.array(results, result_type))

    schema = (
        f"id {key_type}, offers array<struct<agreement: long, partner: {key_type}>>"
    )
    candidates = tiles.mapInArrow(search_batches, schema).select("id", inline("offers"))
    rank = row_number().over(
        Window.partitionBy("id").orderBy(desc("agreement"), "partner")
    )
    return candidates.select("id", "partner", rank.alias("rank")).filter(
        col("rank") <= max_candidates
    )


def _merge_components(
    members: DataFrame,
    components: DataFrame,
    candidate_docs: DataFrame,
    config: MinHashConfig,
) -> DataFrame:
    """Merge `components` connected by a near-duplicate pair within the buckets of `members`."""
    bitmap = apply_row_udf(
        lambda text: _build_shingle_bitmap(text, config.shingle_words),
        "binary",
        col("text"),
    )
    unresolved_docs = candidate_docs.join(
        members.select("id").distinct(), "id", "left_semi"
    )
    unresolved_docs = materialize(unresolved_docs.withColumn("bitmap", bitmap))
    max_candidates = config.proposals
    while True:
        candidate_pairs = materialize(
            _rank_candidate_pairs(
                _build_comparison_tiles(members, unresolved_docs, config),
                config,
                max_candidates,
            )
        )
        edge_cols = greatest("id", "partner").alias("id"), least("id", "partner").alias(
            "partner"
        )
        edges = _filter_by_exact_similarity(
            candidate_pairs.select(*edge_cols).distinct(), unresolved_docs, config
        )
        components = connected_components(components.union(edges))
        if candidate_pairs.filter(col("rank") == max_candidates).isEmpty():
            return components
        members = _find_unresolved_members(members, components)
        max_candidates = max_candidates * max(config.proposals, 2)


def _find_connected_components(
    sketches: DataFrame, texts: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Return the component `root` of each connected `node`. Shingle sets must be distinct."""
    members = materialize(_find_candidate_buckets(sketches, config))
    candidate_ids = broadcast_if_small(members.select("id").distinct())
    signatures = sketches.join(candidate_ids, "id", "left_semi").drop("digest")
    candidate_texts = texts.join(candidate_ids, "id", "left_semi").distinct()
    candidate_docs = materialize(
        candidate_texts.withColumn("text_hash", xxhash64("text")).join(
            signatures, ["id", "text_hash"]
        )
    )

    pivot_pairs = members.select("id", col("pivot").alias("partner")).filter(
        "id <> partner"
    )
    pivot_pairs = _filter_by_signature(pivot_pairs.distinct(), candidate_docs, config)
    components = connected_components(
        _filter_by_exact_similarity(pivot_pairs, candidate_docs, config)
    )

    unresolved = materialize(_find_unresolved_members(members, components))
    return (
        components
        if unresolved.isEmpty()
        else _merge_components(unresolved, components, candidate_docs, config)
    )


def find_near_duplicates(
    documents: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per document with `key`, `n_shingles`, `component_id` and `kept`.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text shorter than the
    shingle size forms a single shingle. `component_id` is the minimum key in the document's
    connected component, and the document with that key is marked as `kept`.

    Null or blank texts have no shingles and match nothing. Rows with a null key are ignored.
    For duplicate keys, the row with the most shingles is used.
    """
    texts = documents.select(
        col(key).alias("id"), text_or_empty(text).cast("binary").alias("text")
    ).filter(col("id").isNotNull())
    sketch = _compute_minhash_sketch(col("text"), config).alias("sketch")
    sketches = materialize(
        texts.select("id", sketch, xxhash64("text").alias("text_hash"))
        .groupBy("id")
        .agg(F.max(struct("sketch", "text_hash")).alias("chosen"))
        .select("id", "chosen.sketch.*", "chosen.text_hash")
    )

    non_empty = sketches.filter(col("digest").isNotNull())
    digest_groups = non_empty.groupBy("digest").agg(
        F.min("id").alias("original"), F.count("*").alias("n")
    )
    duplicates = lookup_join(
        non_empty, digest_groups.filter(col("n") > 1), "digest", "inner"
    )
    duplicates = duplicates.filter(col("id") != col("original")).select(
        "id", "original"
    )
    duplicates = broadcast_if_small(duplicates)
    components = _find_connected_components(
        non_empty.join(duplicates, "id", "left_anti"), texts, config
    )

    canonical_id = coalesce("original", "id").alias("original")
    id_mapping = sketches.join(duplicates, "id", "left").select(
        "id", "n_shingles", canonical_id
    )
    return _with_component(id_mapping, components, "original").select(
        col("id").alias(key),
        "n_shingles",
        col("component").alias("component_id"),
        (col("id") == col("component")).alias("kept"),
    )
