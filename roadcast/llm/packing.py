"""Pack documents into training sequences with hierarchical best-fit bin packing.

Pieces are hash-partitioned into groups of bounded size, each packed with best-fit decreasing.
Nearly full sequences are final. Underfull ones are promoted up a tree of groups as single items
and repacked with those of sibling groups, until the root packs the remainder.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from functools import partial, reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from roadcast.llm.batches import (
    make_batch_udf,
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    to_struct_array,
)
from roadcast.llm.bpe import PACKED_ID, ByteCodec
from roadcast.llm.columns import text_or_empty
from roadcast.operators.rows import unique_column_name
from roadcast.sources.scratch import materialize

PIECES_PER_GROUP = 65_536
FAN_IN = 16
MIN_FILL_RATIO = 0.99
_PIECES_SCHEMA = "array<struct<piece: int, start: bigint, length: bigint, ids: binary>>"
_PLACEMENT_SCHEMA = "item bigint, length bigint, node bigint, sequence_id bigint, offset bigint, moves boolean"


def _chunk_batch(
    codec: ByteCodec, capacity: int, end_id: int, texts: pa.Array
) -> pa.Array:
    ids, offsets = codec.encode(texts)
    terminated_ids = np.insert(ids, offsets[1:], end_id).astype(PACKED_ID)
    n_full_pieces, remainder = np.divmod(np.diff(offsets), capacity)
    piece_offsets = lengths_to_offsets(n_full_pieces + 1)
    doc_indices = lengths_to_parent_indices(n_full_pieces + 1)
    lengths = np.full(piece_offsets[-1], capacity)
    lengths[piece_offsets[:-1]] = remainder + 1
    token_offsets = lengths_to_offsets(lengths)
    pieces = to_struct_array(
        piece=(np.arange(len(lengths)) - piece_offsets[doc_indices]).astype(np.int32),
        start=token_offsets[:-1] - token_offsets[piece_offsets[doc_indices]],
        length=lengths,
        ids=to_binary_array(terminated_ids, token_offsets * PACKED_ID.itemsize).cast(
            pa.binary()
        ),
    )
    return to_list_array(pieces, piece_offsets)


def chunk_documents(
    docs: DataFrame, codec: ByteCodec, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize and chunk `text` into rows of `doc_id`, `piece`, `start`, `length` and packed `ids`.

    `end_id` is appended to each document's token ids, so a null or empty text yields one piece with
    one id. Only documents longer than `capacity` are split: the first piece may be shorter and the
    rest are full. Each row is treated as a document, even with a null or duplicate `doc_id`. Other
    columns are ignored.
    """
    chunk_udf = make_batch_udf(
        partial(_chunk_batch, codec, capacity, end_id), _PIECES_SCHEMA
    )
    return docs.select("doc_id", inline(chunk_udf(text_or_empty("text"))))


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin id and offset in that bin. A bin's id is its first item's index."""
    bins = np.arange(len(lengths))
    offsets = np.zeros(len(lengths), np.int64)
    free_spaces = []
    bins_by_free_space = defaultdict(list)
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        best_fit_index = bisect_left(free_spaces, length)
        bin_id, free_space = item, capacity
        if best_fit_index < len(free_spaces):
            free_space = free_spaces[best_fit_index]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[best_fit_index]
        bins[item], offsets[item] = bin_id, capacity - free_space
        if not bins_by_free_space[free_space - length]:
            insort(free_spaces, free_space - length)
        bins_by_free_space[free_space - length].append(bin_id)
    return bins, offsets


def _pack_nodes(placements: DataFrame, capacity: int, max_promoted: int) -> DataFrame:
    """Repack each node's sequences as single items and flag underfull ones for promotion.

    After packing, no two sequences in a node fit together, so only the emptiest benefit from being
    repacked with those of other nodes. Promoting at most `max_promoted` bounds the parent's input
    size. The remaining sequences are final.
    """

    def pack_node(pieces: pa.Table) -> pa.Table:
        sequence_ids, sequence_indices = np.unique(
            pieces["sequence_id"].to_numpy(), return_inverse=True
        )
        lengths = np.bincount(sequence_indices, pieces["length"].to_numpy()).astype(
            np.int64
        )
        bins, offsets = best_fit_decreasing(lengths, capacity)
        bin_loads = np.bincount(bins, lengths)
        underfull = np.flatnonzero(
            (bin_loads > 0) & (bin_loads < MIN_FILL_RATIO * capacity)
        )
        promoted = underfull[
            np.argsort(bin_loads[underfull], kind="stable")[:max_promoted]
        ]
        return pa.table(
            {name: pieces[name] for name in ("item", "length", "node")}
            | {
                "sequence_id": sequence_ids[bins][sequence_indices],
                "offset": offsets[sequence_indices] + pieces["offset"].to_numpy(),
                "moves": np.isin(bins, promoted)[sequence_indices],
            }
        )

    return placements.groupBy("node").applyInArrow(pack_node, _PLACEMENT_SCHEMA)


def _place_items(
    items: DataFrame, capacity: int, group_pieces: int, fan_in: int
) -> DataFrame:
    n_nodes = max(ceil(items.count() / group_pieces), 1)
    pending = items.withColumns(
        {
            "node": pmod(xxhash64("item"), lit(n_nodes)),
            "sequence_id": col("item"),
            "offset": lit(0).cast("long"),
        }
    )
    finalized = []
    while n_nodes > 1:
        level = materialize(_pack_nodes(pending, capacity, ceil(group_pieces / fan_in)))
        finalized.append(level.filter(~col("moves")))
        n_nodes = ceil(n_nodes / fan_in)
        pending = level.filter("moves").withColumn("node", col("node") % n_nodes)
    placements = reduce(
        DataFrame.unionByName, finalized, _pack_nodes(pending, capacity, 0)
    )
    return placements.select("item", "sequence_id", "offset")


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    group_pieces: int = PIECES_PER_GROUP,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Pack rows contiguously into sequences by `length`, adding `sequence_id` and `offset`.

    Every row is placed exactly once, including duplicates. Ties in length are broken by stored
    order. A row whose length is null, negative or greater than `capacity` gets its own sequence.
    Empty input produces empty output, and existing columns with the output names are overwritten.
    Only lengths, not payload columns, are shuffled through the packing tree.
    """
    if capacity < 1 or group_pieces < 1 or fan_in < 2:
        raise ValueError(
            "capacity and group_pieces must be positive, and fan_in at least 2"
        )
    pieces = pieces.drop("sequence_id", "offset")
    item_col = unique_column_name(pieces.columns, "item")
    indexed = materialize(pieces.withColumn(item_col, monotonically_increasing_id()))
    is_packable = coalesce(col("length").between(0, capacity - 1), lit(False))

    packable = indexed.filter(is_packable)
    items = packable.select(col(item_col).alias("item"), col("length").cast("long"))
    placements = _place_items(items, capacity, group_pieces, fan_in).withColumnRenamed(
        "item", item_col
    )
    standalone = indexed.filter(~is_packable).withColumns(
        {"sequence_id": col(item_col), "offset": lit(0).cast("long")}
    )
    return packable.join(placements, item_col).unionByName(standalone).drop(item_col)


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate packed `ids` per `sequence_id` and list its pieces' `doc_ids` and `offsets`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
