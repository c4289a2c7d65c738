"""Jobs that prepare the training slots for the accident model and evaluate its baselines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roadcast.functions.times import month_name
from roadcast.jobs._inputs import read_slots, read_usable_slots
from roadcast.operators.encoding import one_hot
from roadcast.operators.samples import SamplingSettings, with_history
from roadcast.plans import baselines, slots
from roadcast.plans.weather import STATION_KEY
from roadcast.sources.outputs import resolve_output_folder, save_output, write_report
from roadcast.sources.scratch import materialize
from roadcast.sources.tables import table_path


def training_slots_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Parse mixed-format slot timestamps, add row numbers in time order and write `typed_slots`.

    With `strict`, any unparseable timestamp fails the job before anything is written.
    """
    slots_df = read_slots(spark, data_dir)
    if strict and (invalid_row := slots_df.filter(col("ts").isNull()).first()):
        raise ValueError(f"Slot {invalid_row.slot_id} has no readable time")
    saved_df = save_output(slots.with_row_numbers(slots_df), output_dir, "typed_slots")
    return saved_df.select("slot_id", *STATION_KEY, "ts", "row_no", "station_row_no")


def slot_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the date, hour, weekday, month and day-or-night flag of every slot."""
    return slots.with_calendar_features(read_slots(spark, data_dir)).select(
        "slot_id",
        col("ts").cast("date").alias("slot_day"),
        "hour_of_day",
        "day_of_week",
        "month_no",
        month_name(col("month_no")).alias("month_name"),
        "is_day",
    )


def condition_one_hot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode each slot's condition and save the vocabulary as `indicator_names`."""
    slots_df = read_slots(spark, data_dir).select("slot_id", "condition_text")
    vocab_df = save_output(
        slots.build_indicator_vocabulary(slots_df), output_dir, "indicator_names"
    )
    indicators = one_hot(col("hot_position"), vocab_df.count()).alias("indicators")
    return slots.with_one_hot_indicator(slots_df, vocab_df).select(
        "slot_id", indicators, "hot_name"
    )


def accident_feature_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each slot's scaled features and targets; save `feature_scaler` and `target_scaler`."""
    folder = resolve_output_folder(spark, output_dir)
    training_data = slots.build_training_data(read_usable_slots(spark, data_dir))
    training_data.inputs.save(spark, table_path(folder, "feature_scaler"))
    training_data.outputs.save(spark, table_path(folder, "target_scaler"))
    return training_data.scaled().select(
        "slot_id", *STATION_KEY, "idx", "features", "targets"
    )


def accident_sequences(
    spark: SparkSession, data_dir: str, sampling: SamplingSettings = SamplingSettings()
) -> DataFrame:
    """Build accident model samples: preceding feature rows as `x`, the slot's targets as `y`."""
    scaled_df = slots.build_training_data(read_usable_slots(spark, data_dir)).scaled()
    samples_df = sampling.label(
        with_history(scaled_df, STATION_KEY, "features", sampling.sequence_length)
    )
    return samples_df.select(
        "slot_id",
        *STATION_KEY,
        "sample_no",
        "split_name",
        "x",
        col("targets").alias("y"),
    )


def sequence_split_batches(
    spark: SparkSession, data_dir: str, sampling: SamplingSettings = SamplingSettings()
) -> DataFrame:
    """Split each station's samples by time into training and test sets of ordered batches."""
    return slots.summarize_batches(read_usable_slots(spark, data_dir), sampling)


def accident_baseline_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sampling: SamplingSettings = SamplingSettings(),
) -> DataFrame:
    """Report MAE and R2 of the accident model's naive baseline, which repeats the previous slot."""
    report_df = materialize(
        baselines.accident_report(read_usable_slots(spark, data_dir), sampling)
    )
    write_report(report_df, output_dir)
    return report_df


def batch_mean_loss(
    spark: SparkSession, data_dir: str, sampling: SamplingSettings = SamplingSettings()
) -> DataFrame:
    """Compute the naive baseline's loss as both a mean of batch means and an overall mean."""
    return baselines.accident_batch_losses(read_usable_slots(spark, data_dir), sampling)
