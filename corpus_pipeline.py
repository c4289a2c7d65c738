"""Corpus pipeline that filters, deduplicates and packs raw documents into training sequences."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roadcast.llm.columns import unwrap_rows, wrap_rows
from roadcast.llm.jaccard import drop_near_duplicates
from roadcast.llm.language import fit_language_model, identify_languages
from roadcast.llm.quality import with_host_quality_flags, check_documents
from roadcast.llm.queries import packing_layout, read_corpus_table
from roadcast.sources.scratch import materialize

MIN_LANGUAGE_SHARE = 0.5


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by document-level and host-level quality rules, dropping null and empty texts."""
    checked_df = check_documents(wrap_rows(docs, "text", "source"))
    return unwrap_rows(with_host_quality_flags(checked_df.drop("text")).filter("kept"))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents in which a single language accounts for at least half of the words.

    The model is fitted on documents with a `lang` label and classifies all documents by text only.
    Texts without letters are dropped. If no document has a `lang`, that is the only filter applied.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    scored_df = identify_languages(wrap_rows(docs, "text"), model)
    return unwrap_rows(scored_df.filter(col("score") >= MIN_LANGUAGE_SHARE))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest `doc_id` in each near-duplicate cluster.

    Documents are linked when their 5-word shingles have a Jaccard similarity of at least 0.8.
    Duplicate rows are kept once. Texts without words never match and are retained.
    """
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of every row into training sequences, treating null text as empty."""
    return packing_layout(docs)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_of_each_group),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the `documents` table in `sf_dir`, materializing each stage's output.

    The filter stages preserve all input columns and values. Empty input produces empty output.
    """
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
