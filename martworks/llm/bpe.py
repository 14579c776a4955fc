"""Byte-level BPE tokenization with chunk-level deduplication across documents.

1. Content-defined chunking with a rolling hash splits identical passages at the same boundaries,
   regardless of their offset.
2. Each chunk shared by multiple documents is extracted from one of them and encoded once.
3. Each document reuses the token ids of its shared chunks and encodes the rest. A boundary may fall
   inside a word, so a growing window around it is re-encoded until it matches the existing ids on
   both sides. The result is identical to encoding the whole text.

Only documents that may contain a shared chunk are shuffled.
"""

import json
from collections.abc import Sequence

import numpy as np
import tiktoken
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_or,
    broadcast,
    call_function,
    col,
    collect_set,
    explode,
    getbit,
    inline,
    lit,
    make_valid_utf8,
    nvl,
    pmod,
    shiftright,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
)

from martworks.llm.columns import apply_row_udf, text_or_empty, with_struct_fields
from martworks.operators.joins import lookup_join
from martworks.storage import materialize

# Byte-level pre-tokenization pattern. Whitespace is matched 256 characters at a time, because a
# plain `\s+(?!\S)` overflows the regex engine's stack on a run of a million characters.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
    r"|(?:\s{256})*\s{1,256}(?!\S)|\s+"
)

MIN_CHUNK_BYTES = 64
_GEAR = np.random.default_rng(0).integers(0, 2**16, 256, np.uint16)

# Maximum Bloom filter size in 64-bit words, capped so that it can always be broadcast.
_BITMAP_WORDS = 2**19


def _build_char_to_byte_map() -> dict[str, int]:
    """Map vocabulary characters to bytes.

    Vocabulary files store printable bytes as themselves and the rest as code points from U+0100.
    """
    printable = [byte for byte in range(256) if chr(byte).isprintable() and byte != 32]
    non_printable = sorted(set(range(256)).difference(printable))
    return {chr(b): b for b in printable} | {
        chr(256 + i): b for i, b in enumerate(non_printable)
    }


class ByteTokenizer:
    """Byte-level BPE tokenizer loaded from a `tokenizers` JSON file.

    Added tokens that appear in the input are encoded as their own ids.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
        if not self._is_supported(spec):
            raise ValueError(
                f"{path} is not a plain byte-level BPE with ids in merge order"
            )
        char_to_byte = _build_char_to_byte_map()
        ranks = {
            bytes(char_to_byte[character] for character in token): rank
            for token, rank in spec["model"]["vocab"].items()
            if token not in added_tokens
        }
        self._merges = tiktoken.Encoding(
            "byte-level",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=added_tokens,
        )
        self.id_type = np.min_scalar_type(self._merges.max_token_value)
        # A space before an ASCII letter or digit starts a new pre-token, regardless of context.
        self._starts_word = np.zeros(self._merges.n_vocab, bool)
        for token, rank in ranks.items():
            self._starts_word[rank] = token[:1] == b" " and token[1:2].isalnum()

    @staticmethod
    def _is_supported(spec: dict) -> bool:
        model = spec["model"]
        pre_tokenizer = spec["pre_tokenizer"] or {}
        if (
            model["type"] != "BPE"
            or pre_tokenizer.get("type") != "ByteLevel"
            or spec["normalizer"]
        ):
            return False
        tokens = ("".join(pair).replace(" ", "") for pair in model["merges"])
        merge_ids = [model["vocab"].get(token, -1) for token in tokens]
        return (
            pre_tokenizer.get("use_regex", True)
            and not (pre_tokenizer["add_prefix_space"] or model.get("dropout"))
            and merge_ids == sorted(set(merge_ids))
            and not any(
                token["lstrip"]
                or token["rstrip"]
                or token["single_word"]
                or token["content"][0].isalnum()
                or " " in token["content"]
                for token in spec["added_tokens"]
            )
        )

    def encode(self, text: bytes) -> np.ndarray:
        """Encode UTF-8 text as token ids."""
        return self._merges.encode_to_numpy(
            text.decode(), allowed_special="all"
        ).astype(np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        """Decode token ids to bytes, skipping out-of-vocabulary ids."""
        valid_ids = ids[(ids >= 0) & (ids < len(self._starts_word))]
        return self._merges.decode_bytes(valid_ids.tolist())

    def joined(self, segments: Sequence[np.ndarray]) -> np.ndarray:
        """Merge consecutive, independently encoded segments into the token ids of the full text.

        A growing window of whole words around each boundary is re-encoded until its outermost words
        are unchanged. No token spans the start of a word, so ids outside the window cannot differ.
        """
        ids = np.concatenate(segments)
        word_bounds = np.concatenate(
            [[0], np.flatnonzero(self._starts_word[ids[1:]]) + 1, [len(ids)]]
        )
        segment_bounds = np.cumsum([len(segment) for segment in segments[:-1]])
        merged = []
        cursor = 0
        n_words = len(word_bounds) - 1
        for word_index in (np.searchsorted(word_bounds, segment_bounds) - 1).tolist():
            if word_index < cursor:
                continue
            radius = 1
            while True:
                low = max(word_index - radius, cursor)
                high = min(word_index + 1 + radius, n_words)
                reencoded = self.encode(
                    self.decode(ids[word_bounds[low] : word_bounds[high]])
                )
                head = ids[word_bounds[low] : word_bounds[low + 1]]
                tail = ids[word_bounds[high - 1] : word_bounds[high]]
                head_matches = low == cursor or np.array_equal(
                    reencoded[: len(head)], head
                )
                if head_matches and (
                    high == n_words or np.array_equal(reencoded[-len(tail) :], tail)
                ):
                    break
                radius *= 2
            merged += [ids[word_bounds[cursor] : word_bounds[low]], reencoded]
            cursor = high
        return np.concatenate([*merged, ids[word_bounds[cursor] :]])


def find_chunk_boundaries(text: bytes, chunk_bytes: int) -> list[int]:
    """Return the byte offsets of content-defined chunk boundaries.

    Text is split between characters, where the hash of the previous 16 bytes is below a threshold.
    """
    data = np.frombuffer(text, np.uint8)
    hashes = _GEAR.take(data[:-1])
    for span in (1, 2, 4, 8):
        hashes[span:] += hashes[:-span] << span
    offsets = np.flatnonzero(hashes < 2**16 // chunk_bytes) + 1
    offsets = offsets[data[offsets] & 0xC0 != 0x80]
    return [
        0,
        *offsets[np.diff(offsets, prepend=0) >= MIN_CHUNK_BYTES].tolist(),
        len(text),
    ]


def _chunk_texts(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    """Return (`document`, `digest`, `start`, `length`) per chunk of at least `MIN_CHUNK_BYTES`."""

    def chunk_text(text: bytes) -> list[tuple[int, int, int]]:
        boundaries = find_chunk_boundaries(text, chunk_bytes)
        return [
            (xxhash.xxh3_64_intdigest(text[start:end]) >> 1, start, end - start)
            for start, end in zip(boundaries, boundaries[1:], strict=False)
            if end - start >= MIN_CHUNK_BYTES
        ]

    chunks = apply_row_udf(
        chunk_text, "array<struct<digest: long, start: int, length: int>>", col("text")
    )
    return texts.select("document", inline(chunks))


def _with_bloom_filter_flag(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Add a `marked` column that is true for rows whose `document` may be in `keys_df`.

    Uses a fixed-size, single-hash Bloom filter. There are no false negatives, but the false
    positive rate rises as the filter saturates.
    """
    word_index = pmod(shiftright("document", 6), lit(_BITMAP_WORDS)).alias("word")
    bit_index = pmod("document", lit(64)).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("long"), bit_index)
    bitmap = keys_df.groupBy(word_index).agg(bit_or(bit_mask).alias("bits"))
    joined = df.select("*", word_index).join(broadcast(bitmap), "word", "left")
    is_set = getbit(nvl("bits", lit(0)), bit_index) == 1
    return joined.select(*df.columns, is_set.alias("marked"))


def _encode_shared_chunks(
    texts: DataFrame, occurrences: DataFrame, tokenizer: ByteTokenizer
) -> DataFrame:
    """Encode the first occurrence of each shared chunk and return (`digest`, `ids`)."""
    first_occurrences = occurrences.filter("is_first").select(
        "document", "digest", "start", "length"
    )
    spans = collect_set(struct("digest", "start", "length")).alias("places")
    sources = (
        _with_bloom_filter_flag(texts, first_occurrences)
        .filter("marked")
        .dropDuplicates(["document"])
    )
    chunks = sources.join(first_occurrences.groupBy("document").agg(spans), "document")

    def extract_chunk(span: Column) -> Column:
        chunk = substring("text", span["start"] + 1, span["length"])
        return struct(span["digest"].alias("digest"), chunk.alias("chunk"))

    def encode_chunk(chunk: bytes) -> bytes:
        return tokenizer.encode(chunk).astype(tokenizer.id_type).tobytes()

    chunks = chunks.select(inline(transform("places", extract_chunk)))
    return chunks.select(
        "digest", apply_row_udf(encode_chunk, "binary", col("chunk")).alias("ids")
    )


def _assemble_token_ids(
    text: bytes, shared_chunks: list[dict] | None, tokenizer: ByteTokenizer
) -> tuple:
    """Return the text's token ids and the number of bytes reused from shared chunks.

    A chunk is reused only if it decodes to the text at its offset, so hash collisions are harmless.
    """
    segments, cursor, reused_bytes = [], 0, 0
    for chunk in shared_chunks or ():
        start = chunk["start"]
        ids = np.frombuffer(chunk["ids"], tokenizer.id_type)
        decoded = tokenizer.decode(ids)
        if start >= cursor and text.startswith(decoded, start):
            segments += (
                [tokenizer.encode(text[cursor:start]), ids] if start > cursor else [ids]
            )
            cursor = start + len(decoded)
            reused_bytes = reused_bytes + len(decoded)
    return tokenizer.joined([*segments, tokenizer.encode(text[cursor:])]), reused_bytes


def encode_documents(
    documents: DataFrame,
    tokenizer: ByteTokenizer,
    key_col: str = "doc_id",
    text_col: str = "text",
    chunk_bytes: int = 512,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize documents, adding `token_ids` and `reused_bytes` (bytes covered by shared chunks).

    `chunk_bytes` is the approximate mean chunk size. `round_trip` also adds `decoded`, as
    `decode_tokens` would, without serializing the ids to Python a second time.

    Null or empty text yields no ids. Duplicate rows are preserved. `key_col` only distinguishes
    rows with identical text, so null or duplicate keys do not affect the token ids.
    """

    def to_utf8_bytes(column: Column) -> Column:
        return make_valid_utf8(text_or_empty(column)).cast("binary")

    df = documents.select(
        struct("*").alias("row"), xxhash64(key_col, text_col).alias("document")
    )
    texts = df.select("document", to_utf8_bytes(col("row")[text_col]).alias("text"))

    chunks = materialize(_chunk_texts(texts, chunk_bytes))
    location = struct("document", "start")
    agg_exprs = F.min(location).alias("first"), F.max("document").alias("last")
    digest_stats = chunks.groupBy("digest").agg(*agg_exprs)
    shared_digests = digest_stats.filter(col("first.document") < col("last"))
    occurrences = lookup_join(chunks, shared_digests, "digest", "inner")
    occurrences = materialize(
        occurrences.select(
            *chunks.columns, (location == col("first")).alias("is_first")
        )
    )

    encoded_chunks = lookup_join(
        occurrences,
        _encode_shared_chunks(texts, occurrences, tokenizer),
        "digest",
        "inner",
    )
    encoded_chunks = encoded_chunks.groupBy("document").agg(
        sort_array(collect_set(struct("start", "ids"))).alias("shared")
    )
    df = _with_bloom_filter_flag(df, occurrences)
    with_chunks = df.filter("marked").join(encoded_chunks, "document", "left")
    with_chunks = with_chunks.unionByName(
        df.filter(~col("marked")), allowMissingColumns=True
    )

    def encode(text: bytes, shared_chunks: list[dict] | None) -> tuple:
        ids, reused_bytes = _assemble_token_ids(text, shared_chunks, tokenizer)
        return (
            (ids, reused_bytes, tokenizer.decode(ids))
            if round_trip
            else (ids, reused_bytes)
        )

    output_fields = {"token_ids": "array<int>", "reused_bytes": "long"} | (
        {"decoded": "string"} if round_trip else {}
    )
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in output_fields.items()
    )
    results = apply_row_udf(
        encode, schema, to_utf8_bytes(col("row")[text_col]), col("shared")
    )
    encoded = with_chunks.select(
        col("row").dropFields(*output_fields).alias("row"),
        explode(array(results)).alias("results"),
    )
    return encoded.select("row.*", "results.*")


def decode_tokens(
    df: DataFrame, tokenizer: ByteTokenizer, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token ids, including added tokens, into a `decoded` text column.

    Null and out-of-vocabulary ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """

    def decode(ids: list[int] | None) -> tuple[str]:
        return (
            tokenizer.decode(np.array(ids or [], np.int64)).decode(errors="replace"),
        )

    return with_struct_fields(
        df, apply_row_udf(decode, "decoded string", array_compact(ids_col))
    )
