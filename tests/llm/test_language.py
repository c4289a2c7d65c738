"""Test CRF inference against brute force, and language ID on held-out and code-switched texts."""

from itertools import pairwise, product
from random import Random
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from roadcast.llm import queries
from roadcast.llm.crf import forward_backward
from roadcast.llm.language import fit_language_model, identify_languages
from tests.llm.texts import documents, collect_sorted, stored, with_conflicting_columns

# Syllables for synthetic test languages. All languages share the word "na".
SYLLABLES = {
    "aa": "ka lo mi tu ne",
    "bb": "schr ung eit pf ach",
    "cc": "жи ло ва ск ий",
}


def make_language_sample(language, n_words, seed=0):
    rng = Random(seed)
    syllables = SYLLABLES[language].split()
    return " ".join(
        "na" if n % 7 == 3 else "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        for n in range(n_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (make_language_sample(lang, 60, seed), lang)
        for lang in SYLLABLES
        for seed in range(30)
    ]
    edge_cases = [(None, "dd"), ("123", "dd"), ("no label", None), *[rows[0]] * 500]
    return fit_language_model(
        spark.createDataFrame(rows + edge_cases, "text string, lang string")
    )


def test_marginals_and_transition_counts_match_brute_force():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(3, 9))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros((3, 9))
    counts = np.zeros((3, 3))
    for start, end in pairwise([0, 5, 6, 9]):
        paths = np.array(list(product(range(3), repeat=end - start)))
        positions = np.arange(start, end)
        weights = np.exp(
            scores[paths, positions].sum(1)
            + transitions[paths[:, :-1], paths[:, 1:]].sum(1)
        )
        probabilities = (weights / weights.sum())[:, None]
        np.add.at(marginals, (paths, positions), probabilities)
        np.add.at(counts, (paths[:, :-1], paths[:, 1:]), probabilities)
    actual = forward_backward(scores, np.isin(np.arange(9), [0, 5, 6]), transitions)
    assert actual[0] == pytest.approx(marginals) and actual[1] == pytest.approx(counts)


def test_strong_self_transitions_propagate_evidence_across_chain():
    scores = np.zeros((2, 2000))
    scores[1, 700] = np.log(9)
    marginals, _ = forward_backward(scores, np.arange(2000) == 0, 30 * np.eye(2))
    assert marginals[1] == pytest.approx(0.9)


def test_detects_language_spans_in_code_switched_text(spark, model):
    text = " ".join(
        [
            make_language_sample("aa", 30, 101),
            make_language_sample("cc", 12, 102),
            make_language_sample("bb", 58, 103),
        ]
    )
    row = identify_languages(documents(spark, [text]), model).first()
    assert row.lang_spans == [(0, 30, "aa"), (30, 12, "cc"), (42, 58, "bb")]
    assert (row.lang_pred, row.score) == ("bb", pytest.approx(0.58, abs=0.03))
    assert (model.transitions.argmax(axis=1) == range(3)).all()


def test_long_text_is_not_truncated(spark, model):
    row = identify_languages(
        documents(
            spark,
            [
                f"{make_language_sample('aa', 60_000)} {make_language_sample('bb', 140_000)}"
            ],
        ),
        model,
    ).first()
    assert (row.lang_pred, row.score) == ("bb", pytest.approx(0.7, abs=0.03))


@pytest.mark.parametrize("tasks", [1, 8])
def test_handles_non_alphabetic_texts_duplicates_and_conflicting_columns(
    spark, model, tasks
):
    texts = [None, "", " \n", "12 ?! ́", *[make_language_sample("cc", 9)] * 2, "字"]
    docs = with_conflicting_columns(
        documents(spark, texts).repartition(tasks), "lang", "score", "LANG_PRED"
    )
    rows = collect_sorted(identify_languages(docs, model))
    assert [(row.lang_pred, row.score, row.lang_spans) for row in rows[:4]] == [
        ("und", 0, [])
    ] * 4
    assert [(row.lang_pred, row.lang) for row in rows[4:6]] == [("cc", "clash")] * 2
    assert rows[6].lang_pred in model.languages == ["aa", "bb", "cc"]
    assert all(0 <= row.score <= 1 for row in rows)


def test_model_learns_rare_language(spark):
    rows = [(make_language_sample("aa", 20, seed), "aa") for seed in range(3000)] + [
        (make_language_sample("cc", 80), "cc")
    ]
    model = fit_language_model(
        spark.createDataFrame(rows, "text string, lang string"), sample_texts=20
    )
    assert (
        identify_languages(documents(spark, [make_language_sample("cc", 9, 1)]), model)
        .first()
        .lang_pred
        == "cc"
    )


def test_handles_empty_input_and_empty_training_set(spark, model):
    empty_df = spark.createDataFrame([], "text string, lang string")
    assert identify_languages(empty_df, model).collect() == []
    assert (
        identify_languages(documents(spark, ["abc"]), fit_language_model(empty_df))
        .first()
        .lang_pred
        == "und"
    )


def test_held_out_accuracy_does_not_depend_on_held_out_labels(
    spark, medium_data, tmp_path
):
    ground_truth = stored(medium_data)
    rows = collect_sorted(queries.language_id(spark, medium_data))
    assert [row.held_out for row in rows] == [
        crc32(str(doc["doc_id"]).encode()) % 4 == 2 for doc in ground_truth
    ]
    assert (
        np.mean(
            [
                row.lang_pred == doc["lang"]
                for row, doc in zip(rows, ground_truth)
                if row.held_out
            ]
        )
        > 0.98
    )

    is_held_out = col("doc_id").isin([row.doc_id for row in rows if row.held_out])
    docs = queries.read_corpus_table(spark, medium_data)
    docs.withColumn(
        "lang", when(is_held_out, "zz").otherwise(col("lang"))
    ).write.parquet(f"{tmp_path}/documents.parquet")
    rerun_rows = collect_sorted(queries.language_id(spark, str(tmp_path)))
    assert [row.score for row in rerun_rows] == pytest.approx(
        [row.score for row in rows], abs=1e-4
    )
