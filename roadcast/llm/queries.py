"""Report queries that run the corpus operators over full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    char_length,
    col,
    crc32,
    sha2,
    size,
    sort_array,
)

from roadcast.llm.bpe import ByteCodec, decode_documents, encode_documents
from roadcast.llm.html_text import extract_main_text
from roadcast.llm.jaccard import SimilaritySettings, jaccard_groups
from roadcast.llm.language import fit_language_model, identify_languages
from roadcast.llm.license_templates import BASE_PHRASES, TEMPLATES
from roadcast.llm.licenses import scan_licenses
from roadcast.llm.packing import chunk_documents, pack_pieces
from roadcast.llm.quality import with_host_quality_flags, check_documents
from roadcast.llm.token_counts import TokenCounter, count_tokens
from roadcast.llm.vocabulary import tokenizer_file
from roadcast.sources.tables import table_path, repartition_small_scan

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS, DOCUMENT_END_ID = 1024, 2


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the `documents`, `pages` or `conversations` table without enforcing a schema."""
    return repartition_small_scan(spark.read.parquet(table_path(data_dir, name)))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, its host's failure rate and whether it is kept."""
    checked_docs = check_documents(
        read_corpus_table(spark, data_dir).select("doc_id", "text", "source")
    )
    return with_host_quality_flags(checked_docs.drop("text", "source")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *(
            "base_failed",
            "kept",
            "rules_failed",
            "host",
            "host_failure_rate",
            "host_rejected",
        ),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs = read_corpus_table(spark, data_dir).withColumn(
        "held_out", held_out.eqNullSafe(True)
    )
    model = fit_language_model(docs.filter(~col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", size("lang_spans").alias("n_spans")
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return digests of its token ids and decoded text."""
    codec = ByteCodec(tokenizer_file(BYTE_TOKENIZER, tokenizer_dir))
    encoded = encode_documents(read_corpus_table(spark, data_dir), codec, packed=True)
    return decode_documents(encoded, codec).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def packing_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document piece's position in a training sequence and a checksum of its ids."""
    codec = ByteCodec(tokenizer_file(BYTE_TOKENIZER, tokenizer_dir))
    pieces = chunk_documents(docs, codec, SEQUENCE_TOKENS, DOCUMENT_END_ID)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def best_fit_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences using best-fit bin packing."""
    return packing_layout(read_corpus_table(spark, data_dir), tokenizer_dir)


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", char_length("text").cast("long").alias("n_chars")
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose 4-word shingle sets have a Jaccard similarity of at least 85%."""
    return jaccard_groups(
        read_corpus_table(spark, data_dir),
        SimilaritySettings(shingle_words=4, percent=85),
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    limit: int = 2048,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context `limit`."""
    counter = TokenCounter(tokenizer_file(WORD_TOKENIZER, tokenizer_dir))
    return count_tokens(read_corpus_table(spark, data_dir), counter).select(
        "doc_id", "n_bytes", "n_tokens", (col("n_tokens") > limit).alias("over_limit")
    )


def _join_distinct_labels(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and where the three base phrases occur in it."""
    base_templates = [TEMPLATES.index(phrase) for phrase in BASE_PHRASES]
    base_spans = F.filter("spans", lambda span: span["template"].isin(base_templates))
    return scan_licenses(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(base_spans).cast("long").alias("n_base"),
        array_min(base_spans["start"]).alias("first_word"),
        array_max(base_spans["start"]).alias("last_word"),
        _join_distinct_labels(base_spans["label"]).alias("base_labels"),
        _join_distinct_labels(col("labels")).alias("labels"),
        "score",
    )
