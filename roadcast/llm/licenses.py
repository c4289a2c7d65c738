"""License detection by n-gram matching and diagonal voting, using built-in Spark functions.

Each word trigram in a document is joined to the template trigrams on its hash. A match votes for a
diagonal: its position in the document minus its position in the template. An exact copy puts all
its votes on one diagonal, and each inserted or deleted word shifts later matches to an adjacent
one. Nearby diagonals are therefore merged into spans, which are then verified against their
template.
"""

import json
import re
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    flatten,
    from_json,
    get,
    inline,
    lag,
    least,
    lit,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from roadcast.llm.columns import text_or_empty
from roadcast.llm.license_templates import TEMPLATES, LicenseTemplate

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
NGRAM_SIZE = 3
# Diagonals of a notice are merged if they are at most this far apart.
MAX_DIAGONAL_GAP = 8
MIN_SCORE = 0.8
# Limit the total size of the templates because they are broadcast.
MAX_TEMPLATE_WORDS = 1_000_000
_DOCUMENT_COLUMNS = ("doc_id", "text_hash", "n_words")


def _tokenize(text: str) -> list[str]:
    return re.findall(
        WORD_PATTERN, text.translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )


def _word_ngrams(text: str) -> list[list[str]]:
    words = _tokenize(text)
    if len(words) < NGRAM_SIZE:
        raise ValueError(f"{text!r} has fewer than {NGRAM_SIZE} words")
    return [
        words[start : start + NGRAM_SIZE]
        for start in range(len(words) - NGRAM_SIZE + 1)
    ]


def _struct_array_literal(rows: list, schema: str) -> Column:
    return from_json(lit(json.dumps(rows)), f"array<struct<{schema}>>")


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    rows = [
        {"template": template_index, "place": position, "wording": ngram}
        for template_index, template in enumerate(templates)
        for position, ngram in enumerate(_word_ngrams(template.text))
    ]
    if len(rows) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"Scan for at most {MAX_TEMPLATE_WORDS} template words at a time"
        )
    ngrams = inline(
        _struct_array_literal(rows, "template: int, place: int, wording: array<string>")
    )
    return (
        spark.range(1, numPartitions=1)
        .select(ngrams)
        .withColumn("hash", xxhash64("wording"))
    )


def _template_metadata(templates: Sequence[LicenseTemplate]) -> Column:
    """Return the `label`, `words`, diagonal `gap` and `required` positions of a row's template."""
    metadata = []
    for template in templates:
        ngrams = _word_ngrams(template.text)
        is_phrase = template.key is None
        key_ngrams = [
            ngram
            for part in (template.key or "").split("...")
            if part
            for ngram in _word_ngrams(part)
        ]
        metadata.append(
            {
                "label": template.label,
                "words": len(ngrams) + NGRAM_SIZE - 1,
                "gap": 0 if is_phrase else MAX_DIAGONAL_GAP,
                "required": list(
                    range(len(ngrams)) if is_phrase else map(ngrams.index, key_ngrams)
                ),
            }
        )
    schema = "label: string, words: int, gap: int, required: array<int>"
    return get(_struct_array_literal(metadata, schema), col("template"))


def _match_template_ngrams(
    docs: DataFrame, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    """Collect the matched template positions (`places`) per document, template and diagonal.

    The first n-gram of each document is always kept, so documents without matches still get a row.
    """
    text = text_or_empty("text")
    words_expr = regexp_extract_all(
        translate(text, ascii_uppercase, ascii_lowercase), lit(WORD_PATTERN), 0
    )
    tokenized = docs.select(
        "doc_id",
        xxhash64(text).alias("text_hash"),
        explode(array(words_expr)).alias("words"),
    )
    words = col("words")
    ngrams = transform(
        words,
        lambda _, start: array(
            *(get(words, start + offset) for offset in range(NGRAM_SIZE))
        ),
    )
    doc_ngrams = tokenized.select(
        "doc_id",
        "text_hash",
        size(words).cast("long").alias("n_words"),
        ngrams.alias("grams"),
    ).select(*_DOCUMENT_COLUMNS, posexplode_outer("grams").alias("position", "gram"))
    template_ngrams = broadcast(_build_template_ngrams(docs.sparkSession, templates))
    return (
        doc_ngrams.join(template_ngrams, xxhash64("gram") == col("hash"), "left")
        .filter(col("template").isNotNull() | (coalesce("position", lit(0)) == 0))
        .groupBy(
            *_DOCUMENT_COLUMNS,
            "template",
            (col("position") - col("place")).alias("diagonal"),
        )
        .agg(
            collect_set(when(col("gram") == col("wording"), col("place"))).alias(
                "places"
            )
        )
    )


def _merge_diagonals_into_spans(matches: DataFrame, metadata: Column) -> DataFrame:
    """Merge nearby diagonals into word spans for each document and template."""
    diagonal = col("diagonal")
    diagonal_window = Window.partitionBy(*_DOCUMENT_COLUMNS, "template").orderBy(
        diagonal
    )
    is_span_start = diagonal - lag(diagonal).over(diagonal_window) > metadata["gap"]
    return (
        matches.repartition(*_DOCUMENT_COLUMNS)
        .withColumn("opens", is_span_start)
        .withColumn("band", count_if("opens").over(diagonal_window))
        .groupBy(*_DOCUMENT_COLUMNS, "template", "band")
        .agg(
            F.min(diagonal + array_min("places")).alias("start"),
            (F.max(diagonal + array_max("places")) + NGRAM_SIZE).alias("end"),
            array_distinct(flatten(collect_list("places"))).alias("places"),
        )
    )


def _verify_span(metadata: Column, min_score: float) -> Column:
    """Return the span if it contains the required words and reaches `min_score`, otherwise null."""
    word_positions = transform(
        "places", lambda start: sequence(start, start + NGRAM_SIZE - 1)
    )
    length = col("end") - col("start")
    n_matched = least(size(array_distinct(flatten(word_positions))), length)
    score = 2 * n_matched / (length + metadata["words"])
    span = struct(
        col("start").cast("long").alias("start"),
        col("end").cast("long").alias("end"),
        "template",
        metadata["label"].alias("label"),
        score.alias("score"),
    )
    has_required_ngrams = size(array_except(metadata["required"], "places")) == 0
    return when(has_required_ngrams & (score >= min_score), span)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Scan each full `text` and return `doc_id`, `n_words`, license `spans`, `labels` and `score`.

    Each span has zero-based `start` and `end` word offsets, its `template` index, that template's
    `label`, and a `score`: the fraction of the span's and the template's words that match. Spans
    are in text order and may overlap. `labels` are distinct and sorted, and `score` is the highest
    span score, or 0. Null and empty texts have no words and no spans. Rows are deduplicated on
    `doc_id` and text, a null `doc_id` is treated as a regular id, and other columns are ignored.
    Empty input produces empty output.
    """
    metadata = _template_metadata(templates)
    spans = sort_array(collect_list(_verify_span(metadata, min_score)))
    return (
        _merge_diagonals_into_spans(_match_template_ngrams(docs, templates), metadata)
        .groupBy(*_DOCUMENT_COLUMNS)
        .agg(spans.alias("spans"))
        .select(
            "doc_id",
            "n_words",
            "spans",
            sort_array(array_distinct("spans.label")).alias("labels"),
            coalesce(array_max("spans.score"), lit(0.0)).alias("score"),
        )
    )
