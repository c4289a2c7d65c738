"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Collapse documents with identical shingle sets into a single set.
2. Screen sets using a hash-ordered prefix 1.5 times the basic prefix length, pruning those that
   share too few prefix shingles with all other sets combined. In most corpora few sets remain.
3. Sort each remaining set's shingles by frequency and choose its cheapest prefix length to search.
4. Assign each prefix shingle to a bucket (`home`), keyed by the lowest ID of the sets containing
   it, and replicate each set once to each of its buckets. Split large buckets into blocks; each
   pair of blocks is a separate tile.
5. In each tile, count prefix matches, verify the candidates and emit a spanning forest, not pairs.
6. If only groups are needed, skip pairs in a hot bucket that a first pass has already connected.

Shingles are compared by 64-bit hashes. Nothing is capped or sampled. Joins on skewed shingle or
bucket keys use materialized tables, so that adaptive query execution can split skewed partitions.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from roadcast.llm.batches import make_batch_udf
from roadcast.llm.columns import filter_by_keys, with_struct_fields
from roadcast.llm.prefix_search import link_tile, prefix_lengths
from roadcast.llm.shingles import shingle_set
from roadcast.operators.components import connected_components
from roadcast.operators.joins import lookup_join
from roadcast.operators.rows import cpu_bound_task_count, unique_column_name
from roadcast.sources.scratch import materialize, stores_only_result


@dataclass(frozen=True)
class SimilaritySettings:
    """Links documents with at least `percent` Jaccard similarity on `shingle_words`-word shingles.

    `block_sets` and `block_shingles` bound task memory by approximately limiting the sets and
    shingles in each block of a large bucket. A bucket with more than `crowd_blocks` blocks is hot,
    which justifies the extra jobs of a second pass. These three settings do not affect the result.
    """

    shingle_words: int = 5
    percent: int = 80
    block_sets: int = 512
    block_shingles: int = 400_000
    crowd_blocks: int = 16

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingle_words must be positive, and percent from 1 to 100"
            )

    def slack(self, size: Column) -> Column:
        """Return the maximum number of a set's shingles that can be missing from a similar set."""
        return floor(size.cast("long") * (100 - self.percent) / 100).cast("int")


def _row_key() -> Column:
    return xxhash64("doc_id", "text", col("text").isNull())


def _with_shingle_sets(docs: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    keyed = docs.select("doc_id", "text", _row_key().alias("row_key"))
    sets = with_struct_fields(keyed, shingle_set("text", similarity.shingle_words))
    return sets.drop("text").withColumn("size", F.size("shingles"))


def _screening_prefix_length(size: Column, similarity: SimilaritySettings) -> Column:
    return least(
        size, similarity.slack(size) + shiftright(similarity.slack(size), 1) + 1
    )


def _count_unshared_shingles(doc_prefixes: DataFrame) -> DataFrame:
    """Count the shingles that are unique to each set's screening prefix."""
    return (
        doc_prefixes.select(xxhash64("set_key").alias("owner"), "shingles")
        .select("owner", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("owner").alias("owner"), F.max("owner").alias("last_owner"))
        .filter(col("owner") == col("last_owner"))
        .groupBy("owner")
        .agg(count("*").alias("unshared"))
    )


def _materialize_candidate_sets(
    docs: DataFrame, doc_prefixes: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Materialize the distinct sets that pass screening, assigning each a `set_id`."""
    size = col("size")
    sets = doc_prefixes.filter(size > 0).groupBy("set_key", "size")
    sets = sets.agg(F.min("row_key").alias("row_key")).withColumn(
        "owner", xxhash64("set_key")
    )
    # Prefixes of similar sets overlap by at least the smaller set's prefix length minus its slack.
    min_size = size - similarity.slack(size)
    min_overlap = _screening_prefix_length(min_size, similarity) - similarity.slack(
        min_size
    )
    n_shared = _screening_prefix_length(size, similarity) - coalesce("unshared", lit(0))
    screened_sets = sets.join(
        _count_unshared_shingles(doc_prefixes), "owner", "left"
    ).filter(n_shared >= min_overlap)

    candidate_keys = materialize(screened_sets.select("row_key"))
    candidate_docs = filter_by_keys(
        docs.select("doc_id", "text"), _row_key(), candidate_keys, "semi"
    )
    candidate_sets = (
        _with_shingle_sets(candidate_docs, similarity)
        .drop("doc_id", "row_key")
        .dropDuplicates(["set_key"])
    )
    return materialize(
        candidate_sets.withColumn("set_id", monotonically_increasing_id())
    )


def _order_shingles_by_frequency(
    candidate_sets: DataFrame, set_stats: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Sort each set's shared shingles by frequency and add its `basic` and chosen `prefix` lengths.

    Sets whose basic prefix contains only unshared shingles cannot have links and are dropped.
    """
    postings = candidate_sets.select("set_id", explode("shingles").alias("shingle"))
    frequencies = materialize(
        postings.groupBy("shingle").count().filter(col("count") > 1)
    )
    basic_length = similarity.slack(col("size")) + 1 - (col("size") - F.size("ranked"))
    prefix_length_udf = make_batch_udf(prefix_lengths, "int")
    return (
        postings.join(frequencies, "shingle")
        .repartition("set_id")
        .groupBy("set_id")
        .agg(collect_list(struct("count", "shingle")).alias("ranked"))
        .join(set_stats, "set_id")
        .filter(basic_length > 0)
        .select(
            "set_id",
            "size",
            "copies",
            basic_length.alias("basic"),
            sort_array("ranked").alias("ranked"),
        )
        .withColumns(
            {
                "shingles": col("ranked.shingle"),
                "prefix": prefix_length_udf("ranked.count", "basic"),
            }
        )
        .drop("ranked")
    )


def _assign_buckets(ordered_sets: DataFrame) -> DataFrame:
    """Return each set's buckets (`home`) and the basic prefix positions (`places`) in each one."""
    basic_prefix = F.slice("shingles", 1, col("basic"))
    postings = ordered_sets.select(
        "set_id", "size", posexplode(basic_prefix).alias("place", "shingle")
    )
    shingle_stats = postings.groupBy("shingle").agg(
        F.min("set_id").alias("home"), count("*").alias("n")
    )
    shingle_buckets = materialize(shingle_stats.filter(col("n") > 1).drop("n"))
    assignments = postings.join(shingle_buckets, "shingle").groupBy(
        "home", "set_id", "size"
    )
    return assignments.agg(collect_list("place").alias("places"))


def _count_required_blocks(size: Column, similarity: SimilaritySettings) -> Column:
    """Return the number of blocks needed for a group of sets, ignoring null sizes."""
    return ceil(
        greatest(
            count(size) / similarity.block_sets, F.sum(size) / similarity.block_shingles
        )
    )


def _search_tiles(
    block_assignments: DataFrame,
    partner_blocks: Column,
    ordered_sets: DataFrame,
    similarity: SimilaritySettings,
) -> DataFrame:
    """Compare each `block` with its partner blocks; return `set_id`, `root` and `links` by tile."""

    def search_tile(tile_sets: pa.Table) -> pa.Table:
        return link_tile(tile_sets, similarity.percent)

    tile_id = shiftleft(least("block", "partner"), 32) + greatest("block", "partner")
    return materialize(
        block_assignments.drop("size")
        .join(ordered_sets.drop("basic"), "set_id")
        .withColumn("partner", explode(partner_blocks))
        .withColumn("tile", tile_id)
        .repartition(cpu_bound_task_count(ordered_sets.sparkSession), "home", "tile")
        .groupBy("home", "tile")
        .applyInArrow(search_tile, "set_id bigint, root bigint, links bigint")
    )


def _find_set_components(forest: DataFrame) -> DataFrame:
    edges = (
        forest.filter(col("set_id") != col("root"))
        .select("set_id", "root")
        .toDF("a", "b")
    )
    return connected_components(edges).withColumnRenamed("vertex", "set_id")


def _find_links_outside_largest_components(
    assignments: DataFrame,
    components: DataFrame,
    ordered_sets: DataFrame,
    similarity: SimilaritySettings,
) -> DataFrame:
    """Search all pairs in each bucket except those within its largest known component (`core`).

    Non-core sets go in the first blocks, which are compared with every block. Core blocks are
    compared only with non-core blocks.
    """
    labelled = assignments.join(components, "set_id", "left")
    labelled = materialize(
        labelled.withColumn("component", coalesce("component", "set_id"))
    )
    component_sizes = labelled.groupBy("home", "component").count()
    cores = materialize(
        component_sizes.groupBy("home").agg(max_by("component", "count").alias("core"))
    )
    is_non_core = col("component") != col("core")
    size = col("size")
    buckets = (
        lookup_join(labelled, cores, ["home"])
        .groupBy("home", "core")
        .agg(
            _count_required_blocks(when(is_non_core, size), similarity).alias(
                "loose_blocks"
            ),
            _count_required_blocks(when(~is_non_core, size), similarity).alias(
                "core_blocks"
            ),
        )
    )
    n_non_core_blocks = col("loose_blocks")
    n_core_blocks = col("core_blocks")
    set_hash = xxhash64("set_id")
    block_id = when(is_non_core, pmod(set_hash, n_non_core_blocks)).otherwise(
        n_non_core_blocks + pmod(set_hash, n_core_blocks)
    )
    block_assignments = labelled.join(
        materialize(buckets.filter(n_non_core_blocks > 0)), "home"
    ).withColumn("block", block_id)
    partner_blocks = sequence(
        lit(0), n_non_core_blocks + when(is_non_core, n_core_blocks).otherwise(0) - 1
    )
    return _search_tiles(block_assignments, partner_blocks, ordered_sets, similarity)


def _build_spanning_forest(
    ordered_sets: DataFrame, similarity: SimilaritySettings, count_links: bool
) -> DataFrame:
    """Return `set_id`, `root` and `links` rows that span each component of the similarity graph.

    Counting links requires searching every tile. Otherwise, each block of a hot bucket is first
    compared only with its two neighbours, which already connects most of a near-duplicate group.
    """
    assignments = materialize(_assign_buckets(ordered_sets))
    buckets = assignments.groupBy("home").agg(
        _count_required_blocks(col("size"), similarity).alias("blocks")
    )
    large_buckets = materialize(buckets.filter(col("blocks") > 1))
    n_blocks = coalesce("blocks", lit(1))
    block_assignments = assignments.join(large_buckets, "home", "left")
    block_assignments = block_assignments.withColumn(
        "block", pmod(xxhash64("set_id"), n_blocks)
    )
    all_blocks = sequence(lit(0), n_blocks - 1)
    is_hot = n_blocks > similarity.crowd_blocks
    if count_links or large_buckets.filter(is_hot).isEmpty():
        return _search_tiles(block_assignments, all_blocks, ordered_sets, similarity)

    adjacent_blocks = array_distinct(
        array(*(pmod(block_assignments.block + offset, n_blocks) for offset in (-1, 1)))
    )
    partner_blocks = when(is_hot, adjacent_blocks).otherwise(all_blocks)
    components = _find_set_components(
        _search_tiles(block_assignments, partner_blocks, ordered_sets, similarity)
    )
    hot_assignments = assignments.join(large_buckets.filter(is_hot), "home", "semi")
    star_edges = components.select(
        "set_id", col("component").alias("root"), lit(1).alias("links")
    )
    return star_edges.unionByName(
        _find_links_outside_largest_components(
            hot_assignments, components, ordered_sets, similarity
        )
    )


def _label_linked_sets(forest: DataFrame, set_stats: DataFrame) -> DataFrame:
    """Return each linked `set_key`, its `links` and its component's first row (`first_linked`)."""
    degrees = forest.groupBy("set_id").agg(F.sum("links").alias("links"))
    linked_sets = materialize(
        _find_set_components(forest).join(degrees, "set_id").join(set_stats, "set_id")
    )
    representatives = materialize(
        linked_sets.groupBy("component").agg(F.min("first_row").alias("first_linked"))
    )
    return linked_sets.join(representatives, "component").select(
        "set_key", "first_linked", "links"
    )


@stores_only_result
def _assign_duplicate_groups(
    docs: DataFrame, similarity: SimilaritySettings, count_links: bool
) -> DataFrame:
    """Return each row's `row_key`, `doc_id`, set `size`, `n_links` and its group's `first` row.

    If `count_links` is false, the groups are the same but `n_links` only shows whether links exist.
    """
    screening_prefix = F.slice(
        "shingles", 1, _screening_prefix_length(col("size"), similarity)
    )
    doc_prefixes = materialize(
        _with_shingle_sets(docs, similarity).withColumn("shingles", screening_prefix)
    )
    sort_key = struct(col("doc_id").isNull().alias("lacks_id"), "doc_id", "row_key")
    distinct_sets = doc_prefixes.filter(col("size") > 0).groupBy("set_key")
    distinct_sets = materialize(
        distinct_sets.agg(
            count("*").alias("copies"), F.min(sort_key).alias("first_row")
        )
    )

    candidate_sets = _materialize_candidate_sets(docs, doc_prefixes, similarity)
    set_stats = candidate_sets.drop("shingles").join(distinct_sets, "set_key")
    ordered_sets = _order_shingles_by_frequency(candidate_sets, set_stats, similarity)
    linked_sets = _label_linked_sets(
        _build_spanning_forest(materialize(ordered_sets), similarity, count_links),
        set_stats,
    )

    n_links = (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links")
    representative = coalesce("first_linked", "first_row").alias("first")
    duplicate_sets = distinct_sets.join(linked_sets, "set_key", "left").select(
        "set_key", n_links, representative
    )
    duplicate_sets = materialize(duplicate_sets.filter(col("n_links") > 0))
    return doc_prefixes.join(duplicate_sets, "set_key", "left").select(
        "row_key",
        "doc_id",
        "size",
        coalesce("n_links", lit(0)).alias("n_links"),
        coalesce("first", sort_key).alias("first"),
    )


def jaccard_groups(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    count_links: bool = True,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `n_links` for each input row.

    `n_links` is the number of other rows similar to this one, and `component_id` is the smallest
    `doc_id` in its connected component. The threshold is inclusive. Null texts and texts without
    words have no shingles or links. Texts are never truncated. Duplicate rows link to each other
    and each appear in the output. `component_id` is null only if every `doc_id` in the component is
    null. Other columns are ignored, and empty input produces empty output.

    If `count_links` is false, `n_links` is omitted and large near-duplicate groups cost far less.
    """
    groups = _assign_duplicate_groups(docs, similarity, count_links).select(
        "doc_id",
        col("size").cast("long").alias("n_shingles"),
        col("first.doc_id").alias("component_id"),
        "n_links",
    )
    return groups if count_links else groups.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each near-duplicate group, with all its columns.

    Ties between rows with the same `doc_id` and `text` are broken arbitrarily. Rows without words
    have no links and are always kept.
    """
    linked_rows = _assign_duplicate_groups(docs, similarity, count_links=False).filter(
        col("n_links") > 0
    )
    is_first = (col("row_key") == col("first.row_key")).alias("is_first")
    linked_rows = materialize(linked_rows.groupBy("row_key", is_first).count())
    is_unique_first = col("is_first") & (col("count") == 1)
    unique_docs = filter_by_keys(
        docs, _row_key(), linked_rows.filter(~is_unique_first).select("row_key"), "anti"
    )

    key_col = unique_column_name(docs.columns, "row_key")
    tied_keys = linked_rows.filter(col("is_first") & ~is_unique_first).select("row_key")
    tied_docs = filter_by_keys(docs, _row_key(), tied_keys, "semi").withColumn(
        key_col, _row_key()
    )
    return unique_docs.union(tied_docs.dropDuplicates([key_col]).drop(key_col))
