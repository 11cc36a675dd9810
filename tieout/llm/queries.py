"""Reports that each apply one corpus operator to a full table, using production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.llm import bpe, language, licenses, packing, quality, url_filter
from tieout.llm.batches import sanitize_text
from tieout.llm.embedding_dedup import find_near_duplicate_vectors
from tieout.llm.jaccard_join import jaccard_join
from tieout.llm.tables import read_table
from tieout.llm.token_counts import count_tokens
from tieout.llm.url_filter import Rule
from tieout.llm.vocabulary import resolve_tokenizer_path

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1
PAD_TOKEN_ID = 0
TOKEN_LIMIT = 512
MIN_QUALITY = 0.3
URL_RULES = (
    Rule("allow", "org"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with 25% ``held_out`` of training for evaluation."""
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _assign_fold(4) == 2
    )
    model = language.fit_languages(documents.filter("NOT held_out"))
    return language.identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``build_packing_layout`` on all documents."""
    return build_packing_layout(read_table(spark, data_dir, "documents"))


def build_packing_layout(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in 2048-token sequences and its token id checksum."""
    tokenizer_path = resolve_tokenizer_path(WORD_VOCABULARY, tokenizer_dir)
    chunks = packing.tokenize_and_chunk(documents, tokenizer_path, END_OF_DOCUMENT_ID)
    checksum = F.crc32("ids").alias("ids_crc32")
    return packing.pack_chunks(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def build_training_sequences(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into padded sequences of 2048 ``ids``, with their chunk ``lengths``.

    The padding id is also a valid token, so use the sum of the lengths to find where padding starts.
    """
    tokenizer_path = resolve_tokenizer_path(WORD_VOCABULARY, tokenizer_dir)
    chunks = packing.tokenize_and_chunk(documents, tokenizer_path, END_OF_DOCUMENT_ID)
    return packing.assemble_sequences(packing.pack_chunks(chunks), PAD_TOKEN_ID)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, with 20% ``held_out`` of training for evaluation."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(5) == 0
    model = fit_text_quality_model(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= MIN_QUALITY).cast("int")
    return quality.score_quality(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def fit_text_quality_model(
    documents: DataFrame, labels: DataFrame
) -> quality.QualityModel:
    """Fit a model with a size bucket as its only metadata, to avoid source or language bias."""
    size_bucket = F.length(F.bin(F.octet_length(sanitize_text("text"))))
    return quality.fit_quality(documents, labels, metadata=[size_bucket])


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by rule, falling back to trees trained on the rule-matched URLs."""
    pages = read_table(spark, data_dir, "pages")
    model = url_filter.fit_url_model(url_filter.apply_rules(pages, URL_RULES))
    return url_filter.classify_urls(pages, URL_RULES, model).select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    tokenizer_path = resolve_tokenizer_path(WORD_VOCABULARY, tokenizer_dir)
    return bpe.round_trip(
        read_table(spark, data_dir, "documents"), tokenizer_path
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed ``TOKEN_LIMIT``."""
    tokenizer_path = resolve_tokenizer_path(BYTE_VOCABULARY, tokenizer_dir)
    return count_tokens(
        read_table(spark, data_dir, "documents"), tokenizer_path
    ).select(
        "doc_id",
        F.octet_length(sanitize_text("text")).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licenses: exact-name matches (the baseline) and all matches.

    ``score`` is the best match score, or 0 if there is no match. ``matches`` holds the spans.
    """

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    license_names = [notice.wording for notice in licenses.LICENSE_NAMES]
    base_matches = F.filter(
        "matches", lambda match: match["notice"].isin(license_names)
    )
    return licenses.scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("bigint").alias("n_base"),
        F.array_min(base_matches["word"]).alias("first_word"),
        F.array_max(base_matches["word"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
        F.to_json("matches").alias("matches"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings that share a label and have a cosine similarity of at least 0.93."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def shingle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingle sets have a Jaccard similarity of at least 0.8."""
    return jaccard_join(read_table(spark, data_dir, "documents"))


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
