"""Test that packing preserves tokens, respects capacity and nearly minimizes the sequence count."""

from collections import defaultdict
from itertools import accumulate
from random import Random
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from roadcast.llm import queries
from roadcast.llm.bpe import ByteCodec
from roadcast.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    chunk_documents,
    pack_pieces,
)
from roadcast.llm.vocabulary import tokenizer_file
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    make_words,
    stored,
    with_conflicting_columns,
)

TOKENIZER_PATH = tokenizer_file(queries.BYTE_TOKENIZER)
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)


def ended_ids(text):
    return [*REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids, 2]


def reference_best_fit(lengths, capacity):
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        if candidates := [load for load in bin_loads if load + length <= capacity]:
            bin_loads[bin_loads.index(max(candidates))] += length
        else:
            bin_loads.append(length)
    return sorted(bin_loads)


def validate_and_count_sequences(rows, capacity):
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for chunks in sequences.values():
        offsets, lengths = zip(*sorted(chunks))
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= capacity
    return len(sequences)


@pytest.mark.parametrize("seed", range(5))
def test_single_group_matches_reference_best_fit_decreasing(seed):
    lengths = np.random.default_rng(seed).integers(1, 101, 400)
    bin_loads = np.bincount(best_fit_decreasing(lengths, 100)[0], lengths)
    assert sorted(bin_loads[bin_loads > 0]) == reference_best_fit(lengths, 100)


def test_tree_merge_combines_underfilled_sequences_across_groups(spark):
    chunks_df = spark.createDataFrame([(10,)] * 400, "length long")
    rows = pack_pieces(chunks_df, 1000, group_pieces=16, fan_in=3).collect()
    assert len(rows) == 400 and validate_and_count_sequences(rows, 1000) <= 5


def test_distributed_packing_approximates_single_group_packing(spark):
    lengths = Random(1).choices(range(1, 65), k=3000)
    chunks_df = with_conflicting_columns(
        spark.createDataFrame(zip(lengths), "length int"),
        "item",
        "node",
        "offset",
        "sequence_id",
    )
    rows = pack_pieces(chunks_df, 100, group_pieces=300, fan_in=4).collect()
    assert sorted((row.length, row.item, row.node) for row in rows) == [
        (n, "clash", "clash") for n in sorted(lengths)
    ]
    assert validate_and_count_sequences(rows, 100) <= 1.02 * len(
        reference_best_fit(lengths, 100)
    )


def test_invalid_lengths_get_separate_sequences(spark):
    rows = pack_pieces(
        spark.createDataFrame([(None,), (-1,), (11,), (10,), (4,), (6,)], "length int"),
        10,
    ).collect()
    assert len({row.sequence_id for row in rows}) == 5


def test_documents_can_be_reconstructed_from_sequences(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(" a" * length for length in (14, 15, 16, 31, 32)),
        " ".join(make_words(1, 9000)),
    ]
    docs = with_conflicting_columns(documents(spark, texts), "ids", "piece", "length")
    packed_df = pack_pieces(chunk_documents(docs, ByteCodec(TOKENIZER_PATH), 16, 2), 16)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    ids_by_doc = defaultdict(list)
    for row in sorted(packed_df.collect()):
        assert row.start == len(ids_by_doc[row.doc_id]) and (
            row.piece == 0 or row.length == 16
        )
        ids_by_doc[row.doc_id] += sequences[row.sequence_id][row.offset :][
            : row.length
        ].tolist()
    assert list(ids_by_doc.values()) == list(map(ended_ids, texts))


@pytest.mark.parametrize("rows", [[], [(1, "a b"), (1, "a b"), (None, None)]])
def test_handles_duplicates_null_ids_and_empty_input(spark, rows):
    packed_rows = queries.packing_layout(
        spark.createDataFrame(rows, "doc_id long, text string")
    ).collect()
    assert len(packed_rows) == len(rows) and validate_and_count_sequences(
        packed_rows, 1024
    ) == bool(rows)


def test_best_fit_packing_query_matches_reference(spark, small_data):
    ids_by_doc = {
        doc["doc_id"]: np.array(ended_ids(doc["text"]), "<u4")
        for doc in stored(small_data)
    }
    rows = queries.best_fit_packing(spark, small_data).collect()
    total_tokens = sum(map(len, ids_by_doc.values()))
    assert all(
        row.ids_crc32 == crc32(ids_by_doc[row.doc_id][row.start :][: row.length])
        for row in rows
    )
    assert sum(row.length for row in rows) == total_tokens
    assert validate_and_count_sequences(rows, 1024) == len(
        reference_best_fit([row.length for row in rows], 1024)
    )
