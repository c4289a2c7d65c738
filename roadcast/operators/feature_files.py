"""Parallel reader for FeatureCollection and newline-delimited GeoJSON files of any size.

A FeatureCollection is a single JSON value, which Spark would parse in one task. This module splits
it into *fragments* at each `{` instead. Running totals of quotes and braces give each fragment's
nesting depth, and the fragments from one opening brace at depth 1 to the next form a feature.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    bool_or,
    call_function,
    col,
    collect_list,
    concat,
    left,
    length,
    lit,
    ltrim,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from roadcast.operators.ordering import with_running_totals
from roadcast.sources.scratch import materialize, stores_only_result

_COLLECTION_MEMBERS = r'"type"\s*:\s*"FeatureCollection"', r'"features"\s*:\s*\['
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def _mask_escapes(text: Column) -> Column:
    return regexp_replace(text, r"(?s)\\.", "__")


def _count_occurrences(text: Column, character: str) -> Column:
    return octet_length(text) - octet_length(replace(text, lit(character)))


def _mask_quoted_braces(text: Column, starts_in_string: Column) -> Column:
    """Mask closing braces inside JSON strings, preserving character offsets."""

    def mask(part: Column, index: Column) -> Column:
        is_quoted = (index % 2 == 0) == starts_in_string
        return when(is_quoted, replace(part, lit("}"), lit("_"))).otherwise(part)

    return array_join(transform(split(_mask_escapes(text), '"'), mask), '"')


def _with_file_running_total(
    runs: DataFrame, output_col: str, value: Column
) -> DataFrame:
    return with_running_totals(
        materialize(runs), ["file"], "split", "place", {output_col: value}
    )


def _with_nesting_depth(runs: DataFrame) -> DataFrame:
    """Add JSON nesting columns to each fragment in `runs`.

    `opens` is whether the fragment starts an object, `depth` is the nesting depth just after its
    start, and `closes` is the number of objects it closes.
    """
    text = col("text")
    open_count = col("opens").cast("int")
    quote_count = _count_occurrences(_mask_escapes(text), '"')
    starts_in_string = (col("quotes") - quote_count) % 2 == 1
    brace_cols = {
        "opens": ~starts_in_string,
        "closes": _count_occurrences(_mask_quoted_braces(text, starts_in_string), "}"),
    }
    brace_counts_df = (
        _with_file_running_total(runs, "quotes", quote_count)
        .withColumns(brace_cols)
        .drop("quotes")
    )
    # Subtract 1 because the fragment before a file's first brace also counts as opening an object.
    depth = col("depth") + col("closes") - 1
    return _with_file_running_total(
        brace_counts_df, "depth", open_count - col("closes")
    ).withColumn("depth", depth)


@stores_only_result
def _extract_collection_features(runs: DataFrame) -> DataFrame:
    """Reassemble the objects in each FeatureCollection, keeping features and unclosed objects."""
    text, depth = col("text"), col("depth")
    starts_object = col("opens") & (depth == 2)
    ends_object = col("closes") >= depth - 1
    indexed_df = _with_file_running_total(
        _with_nesting_depth(runs).filter(depth > 1), "number", starts_object.cast("int")
    )
    text_before_close = call_function(
        "substring_index", _mask_quoted_braces(text, ~col("opens")), lit("}"), depth - 1
    )
    fragment = concat(
        lit("{"),
        when(ends_object, left(text, length(text_before_close) + 1)).otherwise(text),
    )
    sorted_fragments = sort_array(
        collect_list(struct("split", "place", fragment.alias("text")))
    )
    objects_df = indexed_df.groupBy("file", "number").agg(
        array_join(sorted_fragments.text, "").alias("feature_json"),
        bool_or(ends_object).alias("is_closed"),
    )
    is_feature = col("feature_json").rlike('"(?:Feature|geometry)"')
    return objects_df.filter(is_feature | ~col("is_closed")).select("feature_json")


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """Read each feature's raw JSON into `feature_json`, including malformed records.

    Files that declare a FeatureCollection with a `features` array are read as collections. All
    others are read as newline-delimited GeoJSON.
    """
    file_path = col("_metadata.file_path")
    text = col("value")
    fragments_df = spark.read.text(path, lineSep="{")
    has_member = [bool_or(text.rlike(pattern)) for pattern in _COLLECTION_MEMBERS]
    file_formats_df = fragments_df.groupBy(file_path.alias("file")).agg(
        (has_member[0] & has_member[1]).alias("is_collection")
    )
    # Safe to collect: one path per file, like the file listing Spark already keeps on the driver.
    is_collection = file_path.isin(
        [row.file for row in file_formats_df.filter("is_collection").collect()]
    )

    collection_fragments_df = fragments_df.filter(is_collection).select(
        xxhash64(file_path).alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("place"),
        text.alias("text"),
    )
    lines_df = spark.read.text(path).filter(~is_collection & text.rlike(r"\S"))
    return _extract_collection_features(collection_fragments_df).union(
        lines_df.select(ltrim(text, lit(_BYTE_ORDER_MARK)))
    )
