"""Accident model features and predictions for half-hour slots of weather and accident labels."""

from collections.abc import Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    hour,
    lit,
    max_by,
    min_by,
    when,
)

from roadcast.functions import times
from roadcast.functions.text import recode
from roadcast.models.sequence_model import SequenceModel
from roadcast.models.training import TrainingData
from roadcast.operators import encoding
from roadcast.operators.joins import lookup_join
from roadcast.operators.metrics import actual_and_predicted
from roadcast.operators.ordering import with_series_index, with_global_index
from roadcast.operators.rows import drop_missing
from roadcast.operators.samples import SamplingSettings
from roadcast.operators.scaling import Scaler
from roadcast.plans.weather import STATION_KEY, VARIABLES
from roadcast.sources.scratch import materialize

# The labels of the day_night column.
DAY = "กลางวัน"
NIGHT = "กลางคืน"
BASE_FEATURES = (*VARIABLES, "hour_of_day", "day_of_week", "month_no", "is_day")
TARGETS = ("accident", "acc_lt4", "acc_eq4", "acc_gt4")
INDICATOR_PREFIX = "cond_"

_SLOT_ORDER = ["ts", "slot_id"]


def day_night_label(ts: Column) -> Column:
    """Label a timestamp as day or night based on its hour."""
    return when(times.is_daylight(hour(ts)), DAY).otherwise(NIGHT)


def typed_slots(raw: DataFrame) -> DataFrame:
    """Parse mixed-format date and time strings into `ts`, which is null if either is invalid."""
    day = times.parse_date(col("slot_date"), times.DateOrder.DAY_FIRST_IF_POSSIBLE)
    return raw.withColumn("ts", times.combine_date_time(day, col("slot_time")))


def with_row_numbers(slots: DataFrame) -> DataFrame:
    """Add `row_no` and `station_row_no` to all parsed slots, ordered by timestamp, nulls last."""
    indexed = with_series_index(
        with_global_index(slots, _SLOT_ORDER, "row_no"), STATION_KEY, ["row_no"]
    )
    return indexed.withColumnRenamed("idx", "station_row_no").drop("series_rows")


def with_calendar_features(slots: DataFrame) -> DataFrame:
    """Add calendar features from `ts`, and `is_day` from the `day_night` label, not the hour."""
    is_day = recode(col("day_night"), {DAY: 1, NIGHT: 0})
    return slots.withColumns({**times.calendar_fields(col("ts")), "is_day": is_day})


def get_valid_slots(slots: DataFrame) -> DataFrame:
    """Keep slots with a timestamp, day/night label and all numeric values, indexed per station."""
    labelled = slots.filter(col("day_night").isin(DAY, NIGHT)).drop(
        "slot_date", "slot_time"
    )
    complete = drop_missing(labelled.dropna(subset=[*VARIABLES, *TARGETS]), ["ts"])
    return with_calendar_features(with_series_index(complete, STATION_KEY, _SLOT_ORDER))


def build_indicator_vocabulary(slots: DataFrame) -> DataFrame:
    """Assign each condition a one-hot `position` and `name`, dropping the first as the baseline."""
    conditions = encoding.build_label_dictionary(slots, "condition_text").filter(
        col("code") > 0
    )
    return conditions.select(
        (col("code") - 1).alias("position"), _indicator_name(col("label")).alias("name")
    )


def _indicator_name(condition: Column) -> Column:
    return concat(lit(INDICATOR_PREFIX), condition)


def with_one_hot_indicator(slots: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add `hot_name` and `hot_position` from a stored vocabulary, or nulls if there is no match."""
    named = slots.withColumn("hot_name", _indicator_name(col("condition_text")))
    joined = lookup_join(
        named, vocabulary.toDF("hot_position", "hot_name"), ["hot_name"]
    )
    return joined.withColumn(
        "hot_name", when(col("hot_position").isNotNull(), col("hot_name"))
    )


def with_features(slots: DataFrame, names: Sequence[str]) -> DataFrame:
    """Assemble the named model inputs into `features`. Slots must already have calendar features.

    A single join looks up each slot's indicator, so the plan does not grow with the vocabulary.
    """
    lookup = pa.table(
        {"position": pa.array(range(len(names)), pa.int32()), "name": list(names)}
    )
    encoded = with_one_hot_indicator(
        slots, materialize(slots.sparkSession.createDataFrame(lookup))
    )
    segments = []
    for is_indicator, group in groupby(
        enumerate(names), lambda item: item[1].startswith(INDICATOR_PREFIX)
    ):
        positions, columns = zip(*group)
        if is_indicator:
            segments.append(
                encoding.one_hot(col("hot_position") - positions[0], len(columns))
            )
        else:
            segments.append(array(*columns))
    return encoded.select(
        *slots.columns, concat(*segments).cast("array<double>").alias("features")
    )


def build_training_data(valid_slots: DataFrame) -> TrainingData:
    """Build training data, fitting the vocabulary and scalers on all slots before any split."""
    scaler = Scaler.fit(valid_slots, [*BASE_FEATURES, *TARGETS])
    # The indicator names become part of the model, which stores one row of weights for each.
    indicators = [
        row.name for row in sorted(build_indicator_vocabulary(valid_slots).collect())
    ]
    input_scaler = scaler.only(BASE_FEATURES).with_indicators(indicators)
    return TrainingData(
        with_features(valid_slots, input_scaler.names),
        STATION_KEY,
        input_scaler,
        scaler.only(TARGETS),
    )


def summarize_batches(valid_slots: DataFrame, sampling: SamplingSettings) -> DataFrame:
    """Return the sample count, first and last slot IDs and accident count for each batch."""
    return (
        sampling.label(valid_slots)
        .groupBy(*STATION_KEY, "split_name", "batch_no")
        .agg(
            count("*").cast("int").alias("samples"),
            min_by("slot_id", "idx").alias("first_slot_id"),
            max_by("slot_id", "idx").alias("last_slot_id"),
            F.sum("accident").alias("accidents"),
        )
    )


def predict_labels(
    model: SequenceModel, valid_slots: DataFrame, sequence_length: int
) -> DataFrame:
    """Return actual and predicted values per `target` for slots with a full lookback window."""
    keys = ["slot_id", *STATION_KEY, "ts"]
    targets = model.outputs.names
    inputs = with_features(valid_slots, model.inputs.names)
    scored = model.score(
        inputs, STATION_KEY, col("features"), [*keys, *targets], sequence_length
    )
    predictions = {target: model.prediction(target) for target in targets}
    pairs = scored.select(*keys, actual_and_predicted("target", predictions))
    return pairs.select("slot_id", "target", *STATION_KEY, "ts", "actual", "predicted")


def predict_test_labels(
    model: SequenceModel, valid_slots: DataFrame, sampling: SamplingSettings
) -> DataFrame:
    """Run `predict_labels` on the test split only."""
    length = sampling.sequence_length
    return predict_labels(
        model, sampling.test_rows(valid_slots, context=length), length
    )
