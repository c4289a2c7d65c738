"""Test license phrase matching against a naive search, and fuzzy matching on edited notices."""

import re
from random import Random

import pytest

from roadcast.llm import queries
from roadcast.llm.license_templates import NOTICES, TEMPLATES, LicenseTemplate
from roadcast.llm.licenses import scan_licenses
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    collect_sorted,
    make_words,
    stored,
    with_conflicting_columns,
)

LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
MIT = (
    next(notice for notice in NOTICES if notice.label == "mit")
    .text.replace("/", " ")
    .split()
)


def searched(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    matches = [
        (start, label)
        for phrase, label in LICENSE_PHRASES.items()
        for start in range(len(words))
        if words[start : start + phrase.count(" ") + 1] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_base_phrase_results_match_naive_search(spark, small_data, tmp_path):
    rng = Random(0)
    fragments = [
        "CC",
        "by",
        "NC",
        "cc-by-nc",
        "Under the",
        "MIT\nLicense",
        "Apache License,",
        "Version 2.0",
        "é",
    ]
    texts = [" ".join(rng.choices(fragments, k=14)) for _ in range(300)] + [
        doc["text"] for doc in stored(small_data)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "under the MİT license",
        "under the mit x the mit license",
        " ".join(make_words(1, 200_000)) + " CC BY-NC",
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = collect_sorted(queries.license_scan(spark, str(tmp_path)))
    assert [row[1:6] for row in rows] == list(map(searched, texts))
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")} for row in rows
    )
    assert all(row.score == bool(row.labels) for row in rows)


def test_each_template_matches_only_its_own_label(spark):
    rows = collect_sorted(
        scan_licenses(
            documents(
                spark, [f"one two {template.text} three" for template in TEMPLATES]
            )
        )
    )
    assert [(row.labels, row.score, row.spans[0].start) for row in rows] == [
        ([template.label], 1, 2) for template in TEMPLATES
    ]


def test_fuzzy_matching_tolerates_only_minor_edits(spark):
    edited = [
        *MIT[:15],
        "and",
        "all",
        "its",
        *MIT[15:30],
        *MIT[32:40],
        "other",
        *MIT[41:],
    ]
    split_notice = [*MIT[:25], *make_words(1, 60), *MIT[25:]]
    word_lists = [
        [*make_words(2, 10), *edited],
        MIT + MIT,
        split_notice,
        MIT[:20],
        [*MIT[:4], "for", "a", "fee", *MIT[7:]],
    ]
    edited_row, repeated_row, *unmatched_rows = collect_sorted(
        scan_licenses(documents(spark, list(map(" ".join, word_lists))))
    )
    assert [(span.start, span.end, span.label) for span in edited_row.spans] == [
        (10, 10 + len(edited), "mit")
    ]
    assert edited_row.score == pytest.approx(
        2 * (len(MIT) - 3) / (len(MIT) + len(edited))
    )
    assert [(span.start, span.score) for span in repeated_row.spans] == [
        (0, 1),
        (len(MIT), 1),
    ]
    assert [row.labels for row in unmatched_rows] == [[], [], []]


def test_handles_duplicates_null_ids_conflicting_columns_and_empty_input(spark):
    docs = spark.createDataFrame([(None, "a a a a")] * 2, "doc_id long, text string")
    [row] = scan_licenses(
        with_conflicting_columns(docs, "words", "template", "score"),
        [LicenseTemplate("own", "a a a")],
    ).collect()
    assert (row.doc_id, row.labels, [span.start for span in row.spans]) == (
        None,
        ["own"],
        [0, 1],
    )
    assert scan_licenses(docs.limit(0)).collect() == []


def test_scan_plan_has_no_python_operators(spark, small_data):
    plan = (
        queries.license_scan(spark, small_data)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search("Python|Arrow|Pandas|ExistingRDD", plan)
