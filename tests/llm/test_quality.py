"""Test document quality rules against reference counts, and host filtering on synthetic hosts."""

from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import lit

from roadcast.llm import queries
from roadcast.llm.quality import (
    with_host_quality_flags,
    check_documents,
    fit_beta_prior,
    host_name,
)
from roadcast.sql_checks import load_check_statements
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    reference_split_words,
    make_words,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

VALID_TEXT = " ".join(make_words(0, 40))


def counted(text):
    words = reference_split_words(text)
    lines = [line for line in (text or "").split("\n") if reference_split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def run_quality_checks(spark, rows):
    docs = spark.createDataFrame(
        [(n, *row) for n, row in enumerate(rows)],
        "doc_id long, source string, text string",
    )
    return collect_sorted(
        with_host_quality_flags(check_documents(docs)).select("doc_id", "*")
    )


def test_metrics_match_reference_counts(spark):
    passage = make_words(1, 15)
    long_passage = make_words(2, 150_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(["x"] * length) for length in (7, 8, 9, 19, 20)),
        " ".join([*passage, *make_words(3, 70), *passage]),
        " ".join([*passage, *make_words(3, 69), *passage]),
        "one #\none #\r\n \n \none #\n\n<|>",
        " ".join([*long_passage, *long_passage[:50]]),
    ]
    checked_df = check_documents(documents(spark, texts).withColumn("source", lit("s")))
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    assert [
        row[1:] for row in collect_sorted(checked_df.select("doc_id", *columns))
    ] == list(map(counted, texts))


def test_drops_valid_page_from_spam_host_but_not_from_low_volume_host(spark):
    baseline_rows = [
        (f"site{n % 30}", "junk" if n % 13 == 0 else VALID_TEXT) for n in range(900)
    ]
    spam_rows = [(f"https://www.spam.example/{n}", "junk") for n in range(90)]
    test_rows = [
        ("http://Spam.example:80/x", VALID_TEXT),
        ("small", VALID_TEXT),
        (None, VALID_TEXT),
        ("site1", VALID_TEXT + " ###" * 9),
    ]
    spam_host_row, small_host_row, null_host_row, symbol_heavy_row, *_ = (
        run_quality_checks(
            spark, [*test_rows, *[("small", "junk")] * 2, *baseline_rows, *spam_rows]
        )
    )
    assert (
        spam_host_row.rules_failed,
        spam_host_row.host_rejected,
        spam_host_row.kept,
    ) == (False, True, False)
    assert small_host_row.kept and 0.1 < small_host_row.host_failure_rate < 0.5
    assert null_host_row.kept and null_host_row.host_failure_rate is None
    assert not symbol_heavy_row.base_failed and not symbol_heavy_row.kept


def test_additional_rules_reject_low_quality_texts_that_pass_base_rules(spark):
    repetitive_text = " ".join(word for word in make_words(1, 20) for _ in range(3))
    low_quality_texts = [
        repetitive_text,
        VALID_TEXT + "\nmenu" * 4,
        " ".join(VALID_TEXT),
        " ".join(word * 3 for word in make_words(1, 30)),
    ]
    rows = run_quality_checks(
        spark, [(None, text) for text in [VALID_TEXT, *low_quality_texts]]
    )
    assert [(row.base_failed, row.kept) for row in rows] == [(False, True)] + [
        (False, False)
    ] * 4


def test_filter_results_match_quality_labels(spark, medium_data):
    labelled_df = queries.quality_rules(spark, medium_data).join(
        queries.read_corpus_table(spark, medium_data, "labels"), "doc_id"
    )
    assert (
        np.mean(
            [
                row.kept == row.quality
                for row in labelled_df.filter("NOT base_failed").collect()
            ]
        )
        > 0.99
    )


def test_single_host_is_not_rejected(spark):
    assert [
        row.kept
        for row in run_quality_checks(spark, [("s", VALID_TEXT)] + [("s", None)] * 9)
    ] == [True] + [False] * 9


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(5, 200, 4000)
    rows = list(
        zip(
            doc_counts.tolist(),
            rng.binomial(doc_counts, rng.beta(4, 16, 4000)).tolist(),
        )
    )
    prior = fit_beta_prior(spark.createDataFrame(rows, "documents long, failures long"))
    assert prior == pytest.approx((0.2, 20), rel=0.1)


def test_normalizes_host_names(spark):
    expected = {
        "HTTPS://u:p@WWW.A.org:8/x?y": "a.org",
        " Src1 ": "src1",
        "http://[::1]:2/": "[::1]",
        " ": None,
    }
    assert spark.range(1).select(
        *(host_name(lit(source)) for source in expected)
    ).first() == tuple(expected.values())


@pytest.mark.parametrize("threshold", ["-1", "10m"])
def test_handles_duplicates_and_conflicting_columns(spark, threshold):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    docs = session.createDataFrame(
        [(None, "s", VALID_TEXT)] * 3, "doc_id long, source string, text string"
    )
    result = with_host_quality_flags(
        check_documents(
            with_conflicting_columns(docs, "KEPT", "host", "n_words", "failures")
        )
    )
    assert (
        result.select("kept", "n_words", "failures", "record").collect()
        == [(True, 40, "clash", 2)] * 3
    )


def test_handles_empty_input(spark):
    assert run_quality_checks(spark, []) == []


def test_quality_rules_query_matches_reference_sql(spark, small_data):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{small_data}/documents.parquet'"
    )
    expected = connection.sql(
        load_check_statements("roadcast.llm")["quality_rules"]
    ).to_arrow_table()
    assert_same_rows(queries.quality_rules(spark, small_data), expected)
