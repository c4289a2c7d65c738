"""Jobs that prepare features for the weather models and evaluate their baseline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roadcast.jobs._inputs import read_readings, read_series
from roadcast.operators import encoding
from roadcast.operators.samples import SamplingSettings, with_history
from roadcast.operators.scaling import Scaler
from roadcast.plans import baselines, weather, weather_features
from roadcast.plans.weather import OBSERVATION_COLUMNS, STATION_KEY, VARIABLES
from roadcast.sources.outputs import resolve_output_folder, save_output
from roadcast.sources.scratch import materialize
from roadcast.sources.tables import table_path


def weather_minmax_scale(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Min-max scale readings to [0, 1] across all stations and save `weather_scaler`."""
    series_df = materialize(weather.build_clean_series(read_readings(spark, data_dir)))
    scaler = Scaler.fit(series_df, VARIABLES)
    scaler.save(
        spark, table_path(resolve_output_folder(spark, output_dir), "weather_scaler")
    )
    scaled_df = series_df.select(*STATION_KEY, "ts", *scaler.scale_columns())
    return scaled_df.toDF(
        *STATION_KEY, "ts", "temperature_scaled", "humidity_scaled", "pressure_scaled"
    )


def weather_scale_train_only(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_fraction: float = SamplingSettings.train_fraction,
) -> DataFrame:
    """Fit `station_scalers` on the training split only, then scale and unscale each series."""
    series_df = read_series(spark, data_dir)
    fitted_df = weather_features.station_scalers(series_df, train_fraction)
    scalers_df = save_output(fitted_df, output_dir, "station_scalers")
    return weather_features.scale_per_station(series_df, scalers_df, train_fraction)


def weather_sequences(
    spark: SparkSession, data_dir: str, sampling: SamplingSettings = SamplingSettings()
) -> DataFrame:
    """Build weather model samples: preceding scaled readings as `x`, the next reading as `y`."""
    scaled_df = weather_features.build_training_data(
        read_series(spark, data_dir)
    ).scaled()
    samples_df = sampling.label(
        with_history(scaled_df, STATION_KEY, "features", sampling.sequence_length)
    )
    return samples_df.select(
        *STATION_KEY, "sample_no", "ts", "split_name", "x", col("features").alias("y")
    )


def condition_label_codes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save `condition_dictionary` and use it to label-encode and decode each condition."""
    parsed_df = weather.parse_readings(read_readings(spark, data_dir))
    fitted_df = encoding.build_label_dictionary(parsed_df, "condition_text")
    dictionary_df = save_output(fitted_df, output_dir, "condition_dictionary")
    readings_df = parsed_df.select("reading_id", "condition_text").distinct()
    encoded_df = encoding.encode_labels(
        readings_df, dictionary_df, "condition_text", "condition_code"
    )
    decoded_df = encoding.decode_labels(
        encoded_df, dictionary_df, "condition_code", "decoded"
    )
    return decoded_df.select("reading_id", "condition_code", "decoded")


def condition_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build random forest training rows by pairing each observed condition with lagged readings."""
    return weather_features.build_condition_examples(
        read_series(spark, data_dir, OBSERVATION_COLUMNS)
    )


def weather_baseline_errors(
    spark: SparkSession, data_dir: str, sampling: SamplingSettings = SamplingSettings()
) -> DataFrame:
    """Compute test errors for the naive weather baseline, which repeats the previous reading."""
    test_df = sampling.test_rows(read_series(spark, data_dir), context=1)
    errors_df = baselines.naive_forecast_errors(test_df, VARIABLES, "variable")
    return errors_df.select(*STATION_KEY, "variable", "samples", "mse", "mae")
