"""Format each conversation as a single training string, with its loss mask and attachments."""

from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    floor,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from roadcast.llm.batches import make_batch_udf
from roadcast.llm.chat_template import ChatTemplate, TurnWriter, typed_part
from roadcast.llm.columns import text_or_empty, with_struct_fields
from roadcast.operators.joins import lookup_join
from roadcast.operators.ordering import with_series_index
from roadcast.sources.scratch import materialize

SEGMENT_TURNS = 10_000
_FORMATTED_SCHEMA = (
    "struct<formatted: string, loss_spans: array<struct<start: bigint, length: bigint>>, "
    "attachments: array<struct<start: bigint, length: bigint, type: string, uri: string, "
    "n_tokens: bigint>>, attachment_tokens: bigint>"
)


def text_parts(text: Column | str) -> Column:
    """Build the content parts array for a text-only turn."""
    return array(struct(lit("text").alias("type"), text_or_empty(text).alias("text")))


def _format_turns(
    template: ChatTemplate, turns: list[dict[str, Any]]
) -> dict[str, Any]:
    chunks, offset, spans_by_field = [], 0, {"loss_spans": [], "attachments": []}
    for turn in turns:
        parts = map(typed_part, filter(None, turn["parts"] or ()))
        rendered = TurnWriter(template, turn["role"]).write(parts)
        for field, spans in spans_by_field.items():
            spans += [
                span | {"start": span["start"] + offset} for span in rendered[field]
            ]
        chunks.append(rendered["formatted"])
        offset += len(rendered["formatted"])
    attachment_tokens = sum(
        attachment["n_tokens"] for attachment in spans_by_field["attachments"]
    )
    return spans_by_field | {
        "formatted": "".join(chunks),
        "attachment_tokens": attachment_tokens,
    }


def _format_batch(
    template: ChatTemplate, kind: pa.DataType, conversations: pa.Array
) -> pa.Array:
    return pa.array(
        [_format_turns(template, turns) for turns in conversations.to_pylist()], kind
    )


def _assign_segments(turns_df: DataFrame, segment_turns: int) -> DataFrame:
    """Add `segment` and `n_segments`, indexing turns only in conversations over `segment_turns`."""
    turns_df = turns_df.withColumn("key", struct("conv_id"))
    segment_counts_df = turns_df.groupBy("key").agg(
        ceil(count("*") / segment_turns).alias("n_segments")
    )
    oversized_df = materialize(segment_counts_df.where(col("n_segments") > 1))
    single_segment_cols = {
        "segment": lit(0).cast("long"),
        "n_segments": lit(1).cast("long"),
    }
    if oversized_df.isEmpty():
        return turns_df.withColumns(single_segment_cols)
    indexed_df = with_series_index(
        lookup_join(turns_df, oversized_df, ["key"], "inner"), ["key"], ["content"]
    )
    segment = floor(col("idx") / segment_turns).alias("segment")
    segmented_df = indexed_df.select(*turns_df.columns, segment, "n_segments")
    return (
        lookup_join(turns_df, oversized_df, ["key"], "anti")
        .withColumns(single_segment_cols)
        .unionByName(segmented_df)
    )


def format_conversations(
    turns_df: DataFrame,
    parts: Column | None = None,
    template: ChatTemplate = ChatTemplate(),
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Return `formatted`, `loss_spans`, `attachments` and `attachment_tokens` for each `conv_id`.

    Input rows have `conv_id`, `turn`, `role` and either `text` or the column passed as `parts`: an
    array of structs with a `type` and, as needed, `text`, `uri`, `width`, `height`, `seconds` or
    `pages`. Spans are measured in code points, and loss spans cover only the trained role's text.

    Turns are sorted by `turn`, nulls last, with ties broken by role and content. Duplicate rows are
    kept. Null roles, texts and parts are treated as empty, and rows with a null `conv_id` form one
    conversation. A conversation longer than `segment_turns` is split into `n_segments` rows,
    indexed by `segment`, so that no task has to hold all of it in memory. Other columns are
    ignored, and empty input produces empty output.
    """
    content = struct(
        col("turn").isNull().alias("unnumbered"),
        "turn",
        text_or_empty("role").alias("role"),
        (text_parts("text") if parts is None else parts).alias("parts"),
    )
    segments_df = (
        _assign_segments(
            turns_df.select("conv_id", content.alias("content")), segment_turns
        )
        .groupBy("conv_id", "segment", "n_segments")
        .agg(sort_array(collect_list("content")).alias("turns"))
    )
    arrow_type = to_arrow_type(DataType.fromDDL(_FORMATTED_SCHEMA))
    format_udf = make_batch_udf(
        partial(_format_batch, template, arrow_type), _FORMATTED_SCHEMA
    )
    return with_struct_fields(segments_df, format_udf("turns")).drop("turns")
