"""Byte-level BPE encoding and decoding, with the ids that the `tokenizers` library gives.

The different words of a batch lie in one flat array of symbols. Each pass merges the lowest-ranked
pair of every word at once, and ranks are found by binary search over the sorted keys of all pairs.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from roadcast.llm.batches import (
    make_batch_udf,
    to_binary_array,
    to_list_array,
    distinct,
    flatten_bytes,
    flatten_lists,
    lengths_to_offsets,
    concat_ranges,
    to_struct_array,
)
from roadcast.llm.columns import text_or_empty, with_struct_fields
from roadcast.llm.vocabulary import byte_alphabet, read_vocabulary, special_spans
from roadcast.llm.word_splitting import character_kinds, word_boundaries

PACKED_ID = np.dtype("<u4")
_PLAIN_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
# Follows each word in the flat array. No pair holds it, so no merge crosses it.
_WORD_END = np.iinfo(np.int32).max
_SIEVE_BITS = 19
_ODD_MULTIPLIER = 0x61C8864680B583EB


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _drop_overlapping_pairs(places: np.ndarray) -> np.ndarray:
    """Of pairs at consecutive places, as in `aaaa`, keep every other one from the left."""
    run_start = np.maximum.accumulate(places * (np.diff(places, prepend=-2) > 1))
    return places[(places - run_start) & 1 == 0]


def _hash_filter_slots(keys: np.ndarray) -> np.ndarray:
    return (keys * _ODD_MULTIPLIER >> (64 - _SIEVE_BITS)) & ((1 << _SIEVE_BITS) - 1)


class MergeTable:
    """Merge rules under sorted pair keys.

    Most searches are spared: the ranks of all pairs of bytes are found once, and a sieve of hashed
    keys turns away most of the later pairs that have no rule.
    """

    def __init__(self, merges: np.ndarray, byte_ids: np.ndarray) -> None:
        left, right, self.merged = merges.T.copy()
        self.byte_ids = byte_ids
        self.no_rank = len(merges)
        keys = np.append(_pair_keys(left, right), np.iinfo(np.int64).max)
        self.ranks = np.argsort(keys).astype(np.int32)
        self.keys = keys[self.ranks]
        self.sieve = np.zeros(1 << _SIEVE_BITS, bool)
        self.sieve[_hash_filter_slots(keys)] = True
        self.byte_pair_ranks = self._ranks_of(
            byte_ids.repeat(256), np.tile(byte_ids, 256)
        )

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = _pair_keys(left, right)
        ranks = np.full(len(left), self.no_rank, np.int32)
        likely = np.flatnonzero(self.sieve[_hash_filter_slots(keys)])
        found = np.searchsorted(self.keys, keys[likely])
        ranks[likely] = np.where(
            self.keys[found] == keys[likely], self.ranks[found], self.no_rank
        )
        return ranks

    def _unmerged(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Give the flat symbols of words of bytes, and the rank of the pair that each begins."""
        ranks = self.byte_pair_ranks.take(
            data.astype(np.uint16) << 8 | np.roll(data, -1)
        )
        ranks[offsets[1:] - 1] = self.no_rank
        symbols = np.insert(self.byte_ids.take(data), offsets[1:], _WORD_END)
        return symbols, np.insert(ranks, offsets[1:], self.no_rank)

    def merge_words(self, data: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Give each word's packed ids. Words leave the flat array once nothing in them merges."""
        symbols, ranks = self._unmerged(data, offsets)
        words = np.arange(len(offsets) - 1)
        done_words = [words[:0]]
        done_ids = [pa.array([], pa.large_binary())]
        while len(words):
            ends = np.flatnonzero(symbols == _WORD_END) + 1
            lengths = np.diff(ends, prepend=0)
            lowest = np.minimum.reduceat(ranks, ends - lengths)
            is_done = lowest == self.no_rank
            wanted = np.repeat(lowest, lengths)
            stays = wanted != self.no_rank
            final = symbols.compress(~stays & (symbols != _WORD_END)).astype(PACKED_ID)
            done_ids.append(
                to_binary_array(
                    final, lengths_to_offsets(lengths[is_done] - 1) * PACKED_ID.itemsize
                )
            )
            done_words.append(words[is_done])

            places = _drop_overlapping_pairs(np.flatnonzero(stays & (ranks == wanted)))
            symbols[places] = self.merged.take(ranks[places])
            ranks[places], stays[places + 1] = -1, False
            kept = np.flatnonzero(stays)
            symbols = symbols[kept]
            ranks = ranks[kept]
            words = words[~is_done]
            merged = np.flatnonzero(ranks < 0)
            stale = np.concatenate([np.maximum(merged - 1, 0), merged])
            ranks[stale] = self._ranks_of(symbols[stale], symbols[stale + 1])
        return pa.concat_arrays(done_ids).take(
            np.argsort(np.concatenate(done_words), stable=True)
        )


class ByteCodec:
    """A byte-level BPE tokenizer as a few arrays, which travel to the tasks that use it."""

    def __init__(self, tokenizer_path: str) -> None:
        vocabulary = read_vocabulary(tokenizer_path)
        splitting = {"use_regex": True} | (vocabulary.pre_tokenizer or {})
        is_plain = all(
            splitting.get(key) == value for key, value in _PLAIN_BYTE_LEVEL.items()
        )
        if vocabulary.normalizer or vocabulary.word_end or not is_plain:
            raise ValueError(f"{tokenizer_path} is not a lossless byte-level tokenizer")
        alphabet = byte_alphabet()
        byte_ids = np.array([vocabulary.ids[char] for char in alphabet], np.int32)
        self.merges = MergeTable(vocabulary.merges, byte_ids)
        self.special_ids = vocabulary.special_ids
        self.kinds = character_kinds()

        to_latin = {ord(char): byte for byte, char in enumerate(alphabet)}
        spellings = {number: token for token, number in self.special_ids.items()}
        for token, number in vocabulary.ids.items():
            if number not in spellings:
                spellings[number] = token.translate(to_latin).encode("latin-1")
        # The extra, empty spelling stands for every id outside the vocabulary.
        in_order = [spellings.get(number, b"") for number in range(max(spellings) + 2)]
        self.spellings = pa.array(in_order, pa.large_binary())
        self.never_joined = self._byte_pairs_in_no_token()

    def _byte_pairs_in_no_token(self) -> np.ndarray:
        data, offsets = flatten_bytes(self.spellings)
        inner = concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - 1, 0))
        absent = np.ones(1 << 16, bool)
        absent[data[inner].astype(np.uint16) << 8 | data[inner + 1]] = False
        return absent

    def _word_offsets(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        specials = special_spans(data, offsets, list(self.special_ids))
        boundary = word_boundaries(data, np.append(offsets, specials), self.kinds)
        # Cutting where no merge can reach changes no id, and keeps endless words short.
        boundary[1:-1] |= self.never_joined[data[:-1].astype(np.uint16) << 8 | data[1:]]
        start, end = specials.T
        boundary[concat_ranges(start + 1, end - start - 1)] = False
        return np.flatnonzero(boundary)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Give the ids of all texts in one array, with the offsets that divide it."""
        data, offsets = flatten_bytes(texts)
        cuts = self._word_offsets(data, offsets)
        words, occurrences = distinct(to_binary_array(data, cuts))
        merged = self.merges.merge_words(*flatten_bytes(words))

        specials = [
            np.array(number, PACKED_ID).tobytes()
            for number in self.special_ids.values()
        ]
        special = pc.index_in(words, pa.array(self.special_ids.keys(), words.type))
        entry = pc.coalesce(pc.add(special, len(words)), np.arange(len(words)))
        ids_by_word = pa.concat_arrays([merged, pa.array(specials, merged.type)])
        packed, word_starts = flatten_bytes(ids_by_word.take(entry.take(occurrences)))
        text_starts = word_starts[np.searchsorted(cuts, offsets)]
        return (
            packed.view(PACKED_ID).astype(np.int32),
            text_starts // PACKED_ID.itemsize,
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Give the text of each stretch of ids."""
        unknown = len(self.spellings) - 1
        known = np.where((ids >= 0) & (ids < unknown), ids, unknown)
        data, token_offsets = flatten_bytes(self.spellings.take(known))
        spelled = to_binary_array(data, token_offsets[offsets]).to_pylist()
        return pa.array(
            [text.decode("utf-8", "replace") for text in spelled], pa.string()
        )


def _encode_batch(codec: ByteCodec, packed: bool, texts: pa.Array) -> pa.Array:
    ids, offsets = codec.encode(texts)
    if packed:
        column = to_binary_array(
            ids.astype(PACKED_ID), offsets * PACKED_ID.itemsize
        ).cast(pa.binary())
    else:
        column = to_list_array(ids, offsets)
    return to_struct_array(ids=column, n_tokens=np.diff(offsets))


def _decode_batch(codec: ByteCodec, column: pa.Array) -> pa.Array:
    if pa.types.is_list(column.type):
        ids, offsets = flatten_lists(column)
        return codec.decode(ids.fill_null(-1).to_numpy(), offsets)
    data, offsets = flatten_bytes(column)
    return codec.decode(data.view(PACKED_ID), offsets // PACKED_ID.itemsize)


def encode_documents(
    docs: DataFrame, codec: ByteCodec, packed: bool = False
) -> DataFrame:
    """Add the `ids` of each whole `text`, and `n_tokens`.

    `ids` is an array of integers, or if `packed` a binary of little-endian unsigned 32-bit ones.
    Special strings in a text become their ids, and no other ids are added. Null and empty texts
    have no ids. Every row is encoded on its own, and input columns with these names are replaced.
    """
    schema = f"struct<ids: {'binary' if packed else 'array<int>'}, n_tokens: bigint>"
    encode = make_batch_udf(partial(_encode_batch, codec, packed), schema)
    return with_struct_fields(docs, encode(text_or_empty("text")))


def decode_documents(encoded: DataFrame, codec: ByteCodec) -> DataFrame:
    """Add or replace `decoded`, the text that `ids` spell in either form, special tokens included.

    Null and unknown ids spell nothing, and broken characters become U+FFFD.
    """
    decode = make_batch_udf(partial(_decode_batch, codec), "string")
    return encoded.withColumn("decoded", decode("ids"))
