"""Preprocess raw documents into token IDs for language model training.

Each stage consumes the full output of the previous one. Stage outputs are written to Parquet and
read back, so losing an executor recomputes at most one stage. Every stage except the last
preserves its input columns, including extra columns of any name. All stages accept an empty
DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, length, max_by, size, struct, when

from martworks.llm import bpe, decontamination, languages, minhash, secret_scan
from martworks.llm.corpus import (
    BYTE_VOCABULARY,
    PIECE_VOCABULARY,
    read_table,
    get_tokenizer_path,
    limit_arrow_batch_size,
)
from martworks.operators.joins import broadcast_if_small
from martworks.storage import materialize

MIN_LANGUAGE_SCORE = 0.5


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Select `text` and a `row` struct that protects the input columns from name collisions."""
    return docs.select(struct("*").alias("row"), "text")


def _exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join on `doc_id`, shuffling `docs` only if there are too many IDs to broadcast."""
    ids = broadcast_if_small(excluded_docs.select("doc_id").distinct())
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["doc_id"]), "left_anti")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or scores below `MIN_LANGUAGE_SCORE`.

    The model is trained on rows with a `lang` label and applied to all rows. If no row is
    labelled, every text containing a letter is kept. Duplicate rows are preserved.
    """
    limit_arrow_batch_size(spark)
    vocabulary = languages.Vocabulary.load(get_tokenizer_path(PIECE_VOCABULARY))
    model = languages.fit_language_model(docs, vocabulary)
    if not model.languages:
        return docs.filter(col("text").rlike(languages.LETTER_PATTERN))
    scored = languages.identify_languages(_pack_rows(docs), model)
    return scored.filter(col("score") >= MIN_LANGUAGE_SCORE).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near duplicates.

    Texts without words never count as duplicates. Rows with a null ID are dropped. Rows sharing
    an ID are deduplicated to the longest text, with ties going to the text that sorts last.
    """
    limit_arrow_batch_size(spark)
    keyed_docs = docs.filter(col("doc_id").isNotNull())
    duplicate_ids = (
        keyed_docs.groupBy("doc_id").agg(count("*").alias("n")).filter(col("n") > 1)
    )
    if not (
        duplicate_ids := broadcast_if_small(duplicate_ids.select("doc_id"))
    ).isEmpty():
        row = max_by(struct("*"), struct(length("text"), "text")).alias("row")
        longest = (
            keyed_docs.join(duplicate_ids, "doc_id", "left_semi")
            .groupBy("doc_id")
            .agg(row)
        )
        keyed_docs = _exclude_documents(keyed_docs, duplicate_ids).unionByName(
            longest.select("row.*")
        )
    return _exclude_documents(
        keyed_docs, minhash.find_near_duplicates(keyed_docs).filter(~col("kept"))
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table in `sf_dir`.

    Null and empty texts are kept. Rows with the same ID, even null, are kept or dropped together.
    """
    return _exclude_documents(
        docs, decontamination.find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update `n_chars`. All rows are kept; secret-free rows are unchanged."""
    model = secret_scan.fit_secret_model(secret_scan.generate_labelled_samples(docs))
    row = col("row").withField("text", col("redacted_text"))
    if "n_chars" in docs.columns:
        redacted_length = when(size("secrets") > 0, length("redacted_text"))
        row = row.withField("n_chars", redacted_length.otherwise(col("row.n_chars")))
    return (
        secret_scan.scan_secrets(_pack_rows(docs), model)
        .select(row.alias("row"))
        .select("row.*")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids` and `n_tokens`, keeping all rows. Null text has no tokens."""
    limit_arrow_batch_size(spark)
    encoded = bpe.encode_documents(
        docs, bpe.ByteTokenizer(get_tokenizer_path(BYTE_VOCABULARY))
    )
    with_counts = encoded.withColumn("n_tokens", size("token_ids").cast("long"))
    return with_counts.drop("text", "reused_bytes")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, materializing each in `spark.checkpoint.dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
