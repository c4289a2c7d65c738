"""Word-level language identification for texts that may mix languages."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    char_length,
    col,
    create_map,
    greatest,
    lit,
    row_number,
    shiftrightunsigned,
    substring,
    xxhash64,
)

from roadcast.llm.batches import (
    make_batch_udf,
    to_list_array,
    lengths_to_parent_indices,
    run_start_mask,
    to_struct_array,
)
from roadcast.llm.columns import text_or_empty, with_struct_fields
from roadcast.llm.language_model import LanguageModel, split_words, train_language_model

UNDETERMINED = "und"
SAMPLE_TEXTS, EXCERPT_CHARS = 2_000, 2_000
_SPANS_SCHEMA = "array<struct<first_word: bigint, n_words: bigint, lang: string>>"


def _sample_training_texts(
    labelled_docs: DataFrame, sample_texts: int, excerpt_chars: int
) -> list[tuple]:
    """Sample distinct texts with an equal quota per language, picking rows and excerpts by hash."""
    valid_docs = labelled_docs.select(
        col("lang").cast("string"), text_or_empty("text").alias("text")
    )
    valid_docs = valid_docs.filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    valid_docs = valid_docs.withColumn("draw", shiftrightunsigned(xxhash64("text"), 11))
    lang_counts = (
        valid_docs.groupBy("lang")
        .agg(approx_count_distinct("draw"))
        .take(sample_texts + 1)
    )
    if len(lang_counts) > sample_texts:
        raise ValueError(
            f"sample_texts={sample_texts} leaves no text for some languages"
        )
    if not lang_counts:
        return []
    quota = sample_texts // len(lang_counts)
    # Prefilter to about twice the quota to bound the size of each language's window partition.
    hash_thresholds = create_map(
        *(
            lit(entry)
            for lang, count in lang_counts
            for entry in (lang, (2 * quota + 30) / count * 2**53)
        )
    )
    start = col("draw") % greatest(char_length("text") - excerpt_chars + 1, lit(1)) + 1
    sample = (
        valid_docs.filter(col("draw") <= hash_thresholds[col("lang")])
        .select("lang", "draw", substring("text", start, excerpt_chars).alias("text"))
        .distinct()
        .withColumn(
            "place", row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .filter(col("place") <= quota)
    )
    return sorted(sample.select("draw", "text", "lang").collect())


def fit_language_model(
    labelled_docs: DataFrame,
    sample_texts: int = SAMPLE_TEXTS,
    excerpt_chars: int = EXCERPT_CHARS,
) -> LanguageModel:
    """Fit a language identification model using only the `text` and `lang` columns.

    Trains on up to `sample_texts` excerpts of up to `excerpt_chars` characters, split evenly across
    languages. Rows with no label or no letters are skipped, and texts are deduplicated. If there
    are no valid rows, the model has no languages.
    """
    sample = _sample_training_texts(labelled_docs, sample_texts, excerpt_chars)
    return train_language_model([row[1] for row in sample], [row[2] for row in sample])


def _identify_batch(model: LanguageModel, texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    probabilities = model.word_probabilities(words)
    text_idx = lengths_to_parent_indices(np.diff(words.offsets))
    has_letter = (pc.binary_length(words.forms).to_numpy() > 0)[words.form]
    lang_scores = np.array(
        [np.bincount(text_idx, row * has_letter, len(texts)) for row in probabilities]
    )
    totals = lang_scores.sum(axis=0)
    lang_codes = pa.array([*model.languages, UNDETERMINED])

    word_labels = probabilities.argmax(axis=0)
    run_starts = np.flatnonzero(run_start_mask(word_labels) | run_start_mask(text_idx))
    has_prediction = totals[text_idx[run_starts]] > 0
    span_starts = run_starts[has_prediction]
    spans = to_struct_array(
        first_word=span_starts - words.offsets[text_idx[span_starts]],
        n_words=np.diff(run_starts, append=len(word_labels))[has_prediction],
        lang=lang_codes.take(word_labels[span_starts]),
    )
    return to_struct_array(
        lang_pred=lang_codes.take(
            np.where(totals > 0, lang_scores.argmax(axis=0), len(model.languages))
        ),
        score=lang_scores.max(axis=0) / np.where(totals > 0, totals, 1),
        lang_spans=to_list_array(spans, np.searchsorted(span_starts, words.offsets)),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, `score` and `lang_spans`, computed only from each row's full `text`.

    `lang_pred` is the language with the highest expected share of the words that contain a letter,
    and `score` is that share; ties are broken alphabetically. `lang_spans` lists the runs of
    whitespace-separated words with the same most likely language. If the text is null or has no
    letters, or the model has no languages, the result is `und`, score 0 and no spans. All rows are
    kept, and existing columns with these names are replaced.
    """
    if not model.languages:
        defaults = {"score": lit(0.0), "lang_spans": array().cast(_SPANS_SCHEMA)}
        return docs.withColumns({"lang_pred": lit(UNDETERMINED)} | defaults)
    schema = f"struct<lang_pred: string, score: double, lang_spans: {_SPANS_SCHEMA}>"
    return with_struct_fields(
        docs,
        make_batch_udf(partial(_identify_batch, model), schema)(text_or_empty("text")),
    )
