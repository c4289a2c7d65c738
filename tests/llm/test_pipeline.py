"""Test that each stage's filtering is reflected in the packed output, using synthetic rows."""

import pytest

import corpus_pipeline
from roadcast.sources.scratch import materialize
from tests.llm.texts import make_words, stored, with_conflicting_columns

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_drops_expected_rows_and_keeps_clean_documents(spark, small_data):
    corpus = stored(small_data)
    words_by_lang = {
        lang: [
            word
            for doc in corpus
            if doc["lang"] == lang
            for word in doc["text"].split()
            if word.isalpha()
        ]
        for lang in ("en", "de", "fr")
    }
    clean_words = words_by_lang["en"][:3000:10]
    synthetic_docs = {
        1000: clean_words,
        1001: ["too", "short"],
        1002: map(str, range(100, 160)),
        1003: [
            word
            for lang_words in words_by_lang.values()
            for word in lang_words[1:1200:20]
        ],
        1004: clean_words,
        1005: clean_words[:-4],
    }
    rows = corpus + [
        {"doc_id": doc_id, "text": " ".join(words)}
        for doc_id, words in synthetic_docs.items()
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame([*rows, rows[-6], {"doc_id": 1006}], DOCUMENT_SCHEMA),
        "kept",
        "score",
        "host",
    )
    input_dtypes, ids_by_stage = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, small_data))
        first_chunks_df = docs.filter("piece = 0") if "piece" in docs.columns else docs
        ids_by_stage.append(
            sorted(
                row.doc_id for row in first_chunks_df.filter("doc_id >= 1000").collect()
            )
        )
    assert ids_by_stage == [
        [1000, 1000, 1002, 1003, 1004, 1005],
        [1000, 1000, 1004, 1005],
        [1000],
        [1000],
    ]


@pytest.mark.parametrize("texts", [[], [None, ""], [" ".join(make_words(1, 30))]])
def test_handles_empty_and_unlabelled_tables(spark, tmp_path, texts):
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
    spark.createDataFrame(rows, DOCUMENT_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == sum(map(bool, texts))
