"""Queries that run each operator with its defaults on a full table and return per-row results."""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    lit,
    nvl,
    sha2,
    size,
    sort_array,
    transform,
    when,
)

from martworks.llm import (
    attention,
    bpe,
    decontamination,
    divergence,
    extraction,
    languages,
    licences,
    minhash,
    quotations,
    secret_scan,
)
from martworks.llm.corpus import (
    BYTE_VOCABULARY,
    PIECE_VOCABULARY,
    read_table,
    get_tokenizer_path,
    limit_arrow_batch_size,
)

# DuckDB equivalent of `near_duplicate_classes`, using an all-pairs comparison.
NEAR_DUPLICATE_CLASSES_SQL = (
    files("martworks.llm") / "sql" / "near_duplicate_classes.sql"
).read_text("utf-8")

GOOD_QUALITY_SCORE = 0.7


def _is_holdout() -> Column:
    """Flag the 25% of documents held out from training to evaluate model accuracy."""
    return nvl(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False)).alias(
        "held_out"
    )


def reply_ordered_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip quotes from the messages in `conversations` and position each after its parent."""
    limit_arrow_batch_size(spark)
    return quotations.link_quotations(read_table(spark, data_dir, "conversations"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents to keep based on length, diversity and divergence from language profiles."""
    documents = read_table(spark, data_dir, "documents")
    profiles = divergence.fit_profiles(documents)
    return divergence.apply_quality_rules(
        documents.select("doc_id", "text"), profiles
    ).drop("text")


def document_languages(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    limit_arrow_batch_size(spark)
    documents = read_table(spark, data_dir, "documents")
    vocabulary = languages.Vocabulary.load(
        get_tokenizer_path(PIECE_VOCABULARY, tokenizer_dir)
    )
    model = languages.fit_language_model(documents.filter(~_is_holdout()), vocabulary)
    predictions = languages.identify_languages(documents, model)
    return predictions.select("doc_id", _is_holdout(), "lang_pred", "score")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a `benchmark` item, along with the closest match."""
    documents = read_table(spark, data_dir, "documents")
    leaks = decontamination.find_leaks(
        documents, read_table(spark, data_dir, "benchmark")
    )
    return decontamination.summarize_contamination(documents, leaks)


def licence_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the positions of licence mentions and the licence notices found in each document.

    The score is the highest notice coverage, or 0.5 if a licence is mentioned without a notice.
    """
    limit_arrow_batch_size(spark)

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    mention_labels = col("mentions.label")
    fallback_score = when(size(mention_labels) > 0, 0.5).otherwise(0.0)
    return licences.scan_licences(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(mention_labels).cast("long").alias("n_base"),
        array_min("mentions.word").alias("first_word"),
        array_max("mentions.word").alias("last_word"),
        format_labels(mention_labels).alias("base_labels"),
        format_labels(concat(mention_labels, "notices.label")).alias("labels"),
        coalesce(array_max("notices.coverage"), fallback_score).alias("score"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each row in `pages` as plain text."""
    limit_arrow_batch_size(spark)
    pages = extraction.extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select("page_id", "url", "text", "n_chars")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the minimum id in its cluster of exact and near duplicates."""
    limit_arrow_batch_size(spark)
    return minhash.find_near_duplicates(read_table(spark, data_dir, "documents"))


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    limit_arrow_batch_size(spark)
    tokenizer = bpe.ByteTokenizer(get_tokenizer_path(BYTE_VOCABULARY, tokenizer_dir))
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    serialized_ids = array_join(col("token_ids").cast("array<string>"), ",")
    return bpe.encode_documents(documents, tokenizer, round_trip=True).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(serialized_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "reused_bytes",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model fitted on the training split of `labels`."""
    limit_arrow_batch_size(spark)
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").filter(~_is_holdout())
    scored = attention.score_quality(
        documents, attention.fit_quality_model(documents, labels)
    )
    predicted = (col("score") >= GOOD_QUALITY_SCORE).cast("int").alias("predicted")
    return scored.select(
        "doc_id", _is_holdout(), "score", predicted, "n_passages", "top_passage"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pattern match counts, a digest of the matches and all secret spans."""
    documents = read_table(spark, data_dir, "documents")
    model = secret_scan.fit_secret_model(
        secret_scan.generate_labelled_samples(documents)
    )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    pattern_kinds = ("assign", "access", "hex")
    return secret_scan.scan_secrets(documents, model).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )
