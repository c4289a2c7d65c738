"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pytest

from roadcast.llm import queries
from roadcast.llm.jaccard import (
    SimilaritySettings,
    drop_near_duplicates,
    jaccard_groups,
)
from roadcast.llm.prefix_search import cheapest_prefix, link_tile
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    collect_sorted,
    reference_split_words,
    make_words,
    stored,
    with_conflicting_columns,
)


def brute_force_clusters(texts, shingle_size, threshold_pct):
    shingle_sets = [
        {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, 1))
        }
        - {()}
        for words in (reference_split_words(ascii_lower(text)) for text in texts)
    ]
    labels = np.arange(len(shingle_sets))
    degrees = [0] * len(shingle_sets)
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_pct * (
            len(left) + len(right) - overlap
        ):
            degrees[i], degrees[j] = degrees[i] + 1, degrees[j] + 1
            labels[np.isin(labels, labels[[i, j]])] = labels[[i, j]].min()
    return list(
        zip(range(len(shingle_sets)), map(len, shingle_sets), labels.tolist(), degrees)
    )


def apply_random_edits(rng, words, n_edits):
    words = list(words)
    for _ in range(n_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(2)] = [
            f"new{rng.randrange(40)}"
        ] * rng.randrange(2)
    return words


def make_near_duplicate_corpus():
    """Build a large near-threshold cluster, small clusters, a chain, boilerplate and edge cases."""
    rng = Random(0)
    boilerplate = make_words(1, 80)
    chain = make_words(2, 400)
    texts = [
        apply_random_edits(rng, make_words(3, 90), rng.randrange(5)) for _ in range(150)
    ]
    texts += [
        apply_random_edits(rng, make_words(n, n), rng.randrange(3))
        for n in range(4, 70)
        for _ in range(3)
    ]
    texts += [chain[start : start + 100] for start in range(0, 300, 6)]
    texts += [boilerplate + make_words(100 + n, n % 30) for n in range(90)]
    texts += [rng.choices("aAb", k=rng.randrange(12)) for _ in range(80)]
    texts = [*map(" ".join, texts), *EDGE_CASE_TEXTS, "É", "é", "x\ty\n", " X Y"]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "similarity",
    [
        SimilaritySettings(4, 85),
        SimilaritySettings(block_sets=16),
        SimilaritySettings(2, 50, block_shingles=3000),
        SimilaritySettings(1, 100),
    ],
    ids=str,
)
def test_link_counts_and_clusters_match_brute_force(spark, similarity):
    texts = make_near_duplicate_corpus()
    actual = collect_sorted(jaccard_groups(documents(spark, texts), similarity))
    assert actual == brute_force_clusters(
        texts, similarity.shingle_words, similarity.percent
    )


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    short = make_words(1, 103)
    other = make_words(2, 103)
    long = make_words(3, 60_000)
    word_lists = [
        short,
        short[:88],
        other,
        other[:87],
        long,
        long[:-20],
        long[:45_000] + make_words(4, 15_000),
    ]
    rows = collect_sorted(
        jaccard_groups(
            documents(spark, list(map(" ".join, word_lists))), SimilaritySettings(4, 85)
        )
    )
    assert [row.component_id for row in rows] == [0, 0, 2, 3, 4, 4, 6]


def test_links_are_counted_once_with_empty_blocks(spark):
    texts = [
        " ".join([*make_words(seed, 60), f"end{copy}"])
        for seed in range(4)
        for copy in range(6)
    ]
    actual = collect_sorted(
        jaccard_groups(documents(spark, texts), SimilaritySettings(block_sets=1))
    )
    assert actual == brute_force_clusters(texts, 5, 80)


def test_prefix_is_extended_only_when_it_reduces_cost():
    min_length = 41
    assert cheapest_prefix(np.array([1] * 50 + [9] * 150), min_length) == min_length
    assert cheapest_prefix(np.array([5] * 50 + [9000] * 150), min_length) == 50
    assert cheapest_prefix(np.array([5] * 200), min_length) > 50


def test_deduplication_keeps_one_row_per_cluster_with_all_columns(spark):
    first, second, third = (" ".join(make_words(seed, 99)) for seed in range(3))
    rows = [
        (7, first),
        (3, first + " x"),
        (3, first + " x"),
        (None, first),
        (7, second),
        (None, third),
        (8, None),
        (9, ""),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string"),
        "row_key",
        "size",
        "wanted_key",
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted((row[:2] for row in deduplicated_df.collect()), key=rows.index) == [
        rows[1],
        *rows[4:],
    ]
    expected = [
        (7, 95, 3, 3),
        *[(3, 96, 3, 3)] * 2,
        (None, 95, 3, 3),
        (7, 95, 7, 0),
        (None, 95, None, 0),
        (8, 0, 8, 0),
        (9, 0, 9, 0),
    ]
    assert sorted(jaccard_groups(docs).collect(), key=expected.index) == expected


def test_skew_handling_preserves_links_between_groups(spark):
    texts = make_near_duplicate_corpus()
    similarity = SimilaritySettings(block_sets=3, crowd_blocks=1)
    actual = collect_sorted(
        jaccard_groups(documents(spark, texts), similarity, count_links=False)
    )
    assert actual == [row[:3] for row in brute_force_clusters(texts, 5, 80)]


def test_deduplicating_large_cluster_uses_about_one_tile_per_block(spark, monkeypatch):
    tile_count = spark.sparkContext.accumulator(0)
    n_copies = 2000
    block_sets = 20

    def link_tile_spy(members, percent):
        tile_count.add(1)
        return link_tile(members, percent)

    monkeypatch.setattr("roadcast.llm.jaccard.link_tile", link_tile_spy)
    docs = documents(
        spark,
        [" ".join([*make_words(1, 60), f"end{copy}"]) for copy in range(n_copies)],
    )
    deduplicated_df = drop_near_duplicates(
        docs, SimilaritySettings(block_sets=block_sets)
    )
    assert [row.doc_id for row in deduplicated_df.collect()] == [0]
    assert n_copies / block_sets <= tile_count.value <= 3 * n_copies / block_sets


def test_handles_empty_input(spark):
    assert jaccard_groups(documents(spark, [])).collect() == []


def test_jaccard_join_query_with_broadcast_disabled(spark, small_data, monkeypatch):
    monkeypatch.setattr("roadcast.llm.columns.BROADCAST_KEYS", -1)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    texts = [doc["text"] for doc in stored(small_data)]
    assert collect_sorted(
        queries.jaccard_join(session, small_data)
    ) == brute_force_clusters(texts, 4, 85)
