"""Count BPE tokens without producing token ids.

Each word's symbols form a linked list, and a heap yields adjacent pairs in rank order. A word's
token count is its initial number of symbols minus the number of merges.
"""

import json
import re
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length, struct
from tokenizers import Tokenizer

from roadcast.llm.batches import (
    make_batch_udf,
    to_binary_array,
    distinct,
    flatten_bytes,
    lengths_to_offsets,
)
from roadcast.llm.columns import text_or_empty, with_struct_fields
from roadcast.llm.vocabulary import byte_alphabet, read_vocabulary, special_spans

COUNT_CACHE_SIZE = 1_300_000
_NO_SYMBOL = -1
# Fast path: a word of Latin-1 letters with optional trailing punctuation needs no pre-tokenizer.
_PLAIN_CHUNK = re.compile(r" ?([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)")
# Possible leading bytes of a UTF-8 encoded whitespace character.
_WHITE_SPACE_LEADS = list(b"\t\n\v\f\r \xc2\xe1\xe2\xe3")


def count_merges(
    symbols: list[int], ranks: list[dict[int, int]], merged_ids: list[int]
) -> int:
    """Count a word's BPE merges, applied by lowest `ranks[left][right]`, then leftmost first."""
    # Heap entries are encoded as rank * size + position. The last node is a sentinel that is never
    # part of a pair and terminates both ends of the list, since index -1 also points to it.
    nodes, size = [*symbols, _NO_SYMBOL], len(symbols)
    heap = [
        rank * size + position
        for position in range(size - 1)
        if (rank := ranks[nodes[position]].get(nodes[position + 1])) is not None
    ]
    heapify(heap)
    next_indices = [*range(1, size + 1)]
    prev_indices = [*range(-1, size)]
    n_merges = 0
    while heap:
        rank, left = divmod(heappop(heap), size)
        right = next_indices[left]
        if ranks[nodes[left]].get(nodes[right]) != rank:
            continue
        merged_id = merged_ids[rank]
        prev_index = prev_indices[left]
        next_index = next_indices[right]
        nodes[left], nodes[right] = merged_id, _NO_SYMBOL
        next_indices[left], prev_indices[next_index] = next_index, left
        n_merges += 1
        if (rank := ranks[nodes[prev_index]].get(merged_id)) is not None:
            heappush(heap, rank * size + prev_index)
        if (rank := ranks[merged_id].get(nodes[next_index])) is not None:
            heappush(heap, rank * size + left)
    return n_merges


class TokenCounter:
    """Counts tokens for a byte-level BPE tokenizer whose words never span a space.

    Words come from the tokenizer's own normalizer and pre-tokenizer. Texts are first split before
    each space that precedes a word, so each distinct chunk and word is processed only once.
    """

    def __init__(self, tokenizer_path: str) -> None:
        vocabulary = read_vocabulary(tokenizer_path)
        self.merges = vocabulary.merges
        self.n_ids = max(vocabulary.ids.values()) + 1
        self.inner_ids = [vocabulary.ids[char] for char in byte_alphabet()]
        self.final_ids = [
            vocabulary.ids[char + vocabulary.word_end] for char in byte_alphabet()
        ]
        self.specials = list(vocabulary.special_ids)
        self.word_forming = json.dumps(
            {
                "normalizer": vocabulary.normalizer,
                "pre_tokenizer": vocabulary.pre_tokenizer,
                "model": {"type": "BPE", "vocab": {}, "merges": []},
            }
        )
        self._chunk_tokens = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_chunk_tokens": None, "_known": None}

    def _start_counting(self, cache: dict[str | bytes, int]) -> None:
        tokenizer = Tokenizer.from_str(self.word_forming)
        normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        left_ids, right_ids, merged_ids = self.merges.T.tolist()
        ranks = [{} for _ in range(self.n_ids + 1)]
        for rank, (left, right) in enumerate(zip(left_ids, right_ids)):
            ranks[left][right] = rank
        char_to_byte = {ord(char): byte for byte, char in enumerate(byte_alphabet())}
        get_inner_id = self.inner_ids.__getitem__
        final_ids = self.final_ids
        lowercases_and_drops_spaces = [
            word for word, _ in pre_tokenize(normalize(" Ab!"))
        ] == ["ab", "!"]
        keeps_accents = normalize("Éß") == "éß"

        def count_word_tokens(word: bytes) -> int:
            if (n_tokens := cache.get(word)) is None:
                symbols = [*map(get_inner_id, word)]
                symbols[-1] = final_ids[word[-1]]
                n_tokens = cache[word] = len(word) - count_merges(
                    symbols, ranks, merged_ids
                )
            return n_tokens

        def count_chunk_tokens(chunk: str) -> int:
            if (
                lowercases_and_drops_spaces
                and keeps_accents
                and (plain_match := _PLAIN_CHUNK.fullmatch(chunk))
            ):
                word, punctuation = plain_match.groups()
                return count_word_tokens(word.lower().encode()) + (
                    count_word_tokens(punctuation.encode()) if punctuation else 0
                )
            if chunk.encode() in self.specials:
                return 1
            if (n_tokens := cache.get(chunk)) is None:
                words = [
                    word.translate(char_to_byte).encode("latin-1")
                    for word, _ in pre_tokenize(normalize(chunk))
                ]
                n_tokens = cache[chunk] = sum(map(count_word_tokens, words))
            return n_tokens

        self._separators = list(b" \n" if lowercases_and_drops_spaces else b" ")
        self._known = cache
        self._chunk_tokens = count_chunk_tokens

    def count(self, texts: pa.Array, cache: dict | None = None) -> pa.Array:
        """Return each text's token count. A shared `cache` can be supplied on the first call."""
        if self._chunk_tokens is None:
            self._start_counting({} if cache is None else cache)
        if len(self._known) > COUNT_CACHE_SIZE:
            self._known.clear()
        data, offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = np.isin(data[:-1], self._separators) & ~np.isin(
            data[1:], _WHITE_SPACE_LEADS
        )
        special_token_spans = special_spans(data, offsets, self.specials)
        for start, end in special_token_spans:
            is_boundary[start:end] = False
        forced_boundaries = np.append(offsets, special_token_spans)
        is_boundary[forced_boundaries - 1] = False
        is_boundary[forced_boundaries] = True

        chunk_offsets = np.flatnonzero(is_boundary)
        chunks, chunk_indices = distinct(
            to_binary_array(data, chunk_offsets).cast(pa.large_string())
        )
        n_tokens = np.fromiter(
            map(self._chunk_tokens, chunks.to_numpy(False)), np.int64, len(chunks)
        )
        return pa.array(
            np.diff(
                lengths_to_offsets(n_tokens[chunk_indices])[
                    np.searchsorted(chunk_offsets, offsets)
                ]
            )
        )


def count_tokens(docs: DataFrame, counter: TokenCounter) -> DataFrame:
    """Add `n_bytes` (UTF-8) and `n_tokens` for each full `text`.

    Each special token counts as one token, and no BOS or EOS tokens are added. Null and empty texts
    have zero counts. Rows are counted independently, and existing columns with the output names are
    overwritten.
    """
    text = text_or_empty("text")
    # Each worker retains its copy of a broadcast, so its tasks share this initially empty cache.
    cache = docs.sparkSession.sparkContext.broadcast({})
    n_tokens = make_batch_udf(
        lambda texts: counter.count(texts, cache.value), "bigint"
    )(text)
    n_bytes = octet_length(text).cast("long")
    return with_struct_fields(
        docs, struct(n_bytes.alias("n_bytes"), n_tokens.alias("n_tokens"))
    )
