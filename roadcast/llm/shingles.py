"""Sets of word shingles, represented as sorted 64-bit hashes."""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from roadcast.llm.batches import (
    make_batch_udf,
    to_list_array,
    distinct,
    flatten_lists,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    to_struct_array,
)
from roadcast.llm.columns import text_or_empty

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _shingle_sets(width: int, texts: pa.Array) -> pa.Array:
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    words, word_offsets = flatten_lists(pc.ascii_split_whitespace(trimmed))
    unique_words, word_indices = distinct(words.cast(pa.large_binary()))
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, unique_words.to_numpy(False)), np.uint64
    )[word_indices]

    n_words = np.diff(word_offsets)
    n_shingles = np.maximum(n_words - width + 1, 1) * (
        pc.binary_length(trimmed).to_numpy() > 0
    )
    # Zero-pad each text so that one shorter than `width` still yields a full shingle.
    word_hashes = np.insert(word_hashes, np.repeat(word_offsets[1:], width), 0)
    rolling_hashes = word_hashes[:-width].copy()
    for shift in range(1, width):
        rolling_hashes *= _ODD_MULTIPLIER
        rolling_hashes += word_hashes[shift : shift - width]
    starts = concat_ranges(lengths_to_offsets(n_words + width)[:-1], n_shingles)

    hashes, offsets = rolling_hashes[starts].view(np.int64), lengths_to_offsets(
        n_shingles
    )
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first_occurrence = run_start_mask(hashes)
    is_first_occurrence[offsets[:-1][n_shingles > 0]] = True
    hashes, offsets = (
        hashes[is_first_occurrence],
        lengths_to_offsets(is_first_occurrence)[offsets],
    )
    keys = [
        xxh3_128_digest(hashes[start:end]) for start, end in pairwise(offsets.tolist())
    ]
    return to_struct_array(
        set_key=pa.array(keys, pa.binary()), shingles=to_list_array(hashes, offsets)
    )


def shingle_set(text: Column | str, width: int) -> Column:
    """Return a text's distinct `shingles` in ascending order and their 128-bit hash, `set_key`.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    `width` words yields one shingle, and a null or blank text yields none.
    """
    schema = "struct<set_key: binary, shingles: array<bigint>>"
    return make_batch_udf(partial(_shingle_sets, width), schema)(text_or_empty(text))
