"""Test syncmer positions against a reference and similarity scores on texts with known edits."""

from functools import reduce

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from roadcast.llm.fingerprints import Syncmers, fingerprint_digest
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    make_words,
    with_conflicting_columns,
)

SYNCMERS = Syncmers()
TEXT = " ".join(make_words(1, 400))
OTHER = " ".join(make_words(2, 400))


def reference_hash(text):
    def update_hash(state, char):
        state = (state ^ ord(char)) * 0x9E3779B1 % 2**32
        return state ^ state >> 15

    return reduce(update_hash, text, 1)


def reference_syncmer_positions(text, k, s):
    padded = "\0" * (k - 1) + text + "\0" * (k - 1) if text else ""
    smer_hashes = [
        reference_hash(padded[start : start + s])
        for start in range(len(padded) - s + 1)
    ]
    windows = (
        smer_hashes[start : start + k - s + 1] for start in range(len(padded) - k + 1)
    )
    return [
        start + 1
        for start, window in enumerate(windows)
        if min(window) in (window[0], window[-1])
    ]


def compare_pairs(spark, pairs):
    pairs_df = spark.createDataFrame(
        [(n, *pair) for n, pair in enumerate(pairs)], "n int, a string, b string"
    )
    comparison = SYNCMERS.compare(SYNCMERS.fingerprint("a"), SYNCMERS.fingerprint("b"))
    return [row[1] for row in collect_sorted(pairs_df.select("n", comparison))]


@pytest.mark.parametrize(("k", "s"), [(24, 6), (5, 2), (9, 8)])
def test_anchors_match_reference_closed_syncmers(spark, k, s):
    texts = [*EDGE_CASE_TEXTS, TEXT]
    docs = with_conflicting_columns(documents(spark, texts), "hashes", "ends")
    rows = collect_sorted(docs.select("doc_id", Syncmers(k, s).fingerprint("text")))
    assert [row[1].ends for row in rows] == [
        reference_syncmer_positions(text, k, s) for text in texts
    ]
    assert np.diff(rows[-1][1].ends).max() <= k - s


def test_digests_map_one_to_one_to_distinct_texts(spark):
    long_text = " ".join(make_words(3, 200_000))
    texts = [*EDGE_CASE_TEXTS, "b", long_text, long_text, long_text[:-1] + "!"]
    digests_df = documents(spark, texts).select(
        "doc_id", fingerprint_digest(SYNCMERS.fingerprint("text"))
    )
    pairs = {
        (text or "", row[1]) for text, row in zip(texts, collect_sorted(digests_df))
    }
    assert (
        len(pairs)
        == len({text for text, _ in pairs})
        == len({digest for _, digest in pairs})
    )


def test_similarity_approximates_overlap_fraction(spark):
    pairs = [
        (TEXT, TEXT),
        (TEXT, TEXT[:2100] + OTHER[:700]),
        (TEXT, OTHER[:1400] + TEXT[:1400]),
        (TEXT, OTHER),
    ]
    assert [result.likeness for result in compare_pairs(spark, pairs)] == pytest.approx(
        [1, 0.75, 0.5, 0], abs=0.04
    )


def test_matching_runs_locate_moved_passage(spark):
    [(start, end, shift)] = compare_pairs(
        spark, [(TEXT, OTHER[:100] + TEXT[1000:2000] + OTHER[100:])]
    )[0].runs
    assert shift == -900 and 999 <= start <= 1018 and 1982 <= end <= 2001


def test_similarity_of_edge_case_texts(spark):
    results = compare_pairs(
        spark,
        [*zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS), (None, ""), ("", "a"), ("a", None)],
    )
    assert [result.likeness for result in results] == [1] * (
        len(EDGE_CASE_TEXTS) + 1
    ) + [0, 0]


def test_handles_null_fingerprints_and_empty_input(spark):
    fingerprints_df = documents(spark, ["a", TEXT]).select(
        "doc_id", SYNCMERS.fingerprint("text").alias("own")
    )
    similarity = SYNCMERS.compare("own", when(col("doc_id") > 0, col("own")))[
        "likeness"
    ]
    assert collect_sorted(fingerprints_df.select("doc_id", similarity)) == [
        (0, 0),
        (1, 1),
    ]
    assert compare_pairs(spark, []) == []
