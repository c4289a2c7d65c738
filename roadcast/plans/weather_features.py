"""Weather model features, predictions and forecasts built from indexed weather series."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    lit,
    size,
    sort_array,
    struct,
)

from roadcast.functions.times import add_hours
from roadcast.models.sequence_model import SequenceModel
from roadcast.models.training import TrainingData
from roadcast.operators.joins import lookup_join
from roadcast.operators.metrics import actual_and_predicted
from roadcast.operators.ordering import split_into_overlapping_blocks, with_previous
from roadcast.operators.rows import explode_labeled_rows
from roadcast.operators.samples import SamplingSettings, last_window, leading_row_count
from roadcast.operators.scaling import Scaler, scale, unscale
from roadcast.plans.weather import STATION_KEY, VARIABLES

MODEL_NAME = "weather"
PREVIOUS_VARIABLES = [f"prev_{name}" for name in VARIABLES]
PREDICTION_NAMES = dict(
    zip(VARIABLES, ("temperature_pred", "humidity_pred", "pressure_pred"))
)


def build_training_data(series: DataFrame) -> TrainingData:
    """Use readings as features and targets, fitting the scaler on all stations before any split."""
    scaler = Scaler.fit(series, VARIABLES)
    return TrainingData(
        series.withColumn("features", array(*VARIABLES)), STATION_KEY, scaler, scaler
    )


def _is_training_row(train_fraction: float) -> Column:
    return col("idx") < leading_row_count(col("series_rows"), train_fraction)


def station_scalers(series: DataFrame, train_fraction: float) -> DataFrame:
    """Compute each variable's `minimum` and `maximum` over each station's leading training rows."""
    bounds = [
        struct(F.min(name).alias("minimum"), F.max(name).alias("maximum")).alias(
            f"{name}_range"
        )
        for name in VARIABLES
    ]
    return (
        series.filter(_is_training_row(train_fraction))
        .groupBy(*STATION_KEY)
        .agg(*bounds)
    )


def scale_per_station(
    series: DataFrame, scalers: DataFrame, train_fraction: float
) -> DataFrame:
    """Scale all readings with stored `station_scalers`, then inverse-transform them."""

    def scale_and_restore(name: str) -> dict[str, Column]:
        bounds = col(f"{name}_range.minimum"), col(f"{name}_range.maximum")
        scaled = scale(col(name), *bounds)
        restored = unscale(scaled, *bounds)
        return {
            "fitted": _is_training_row(train_fraction),
            "scaled": scaled,
            "restored": restored,
        }

    variables = explode_labeled_rows(
        "variable", {name: scale_and_restore(name) for name in VARIABLES}
    )
    return lookup_join(series, scalers, STATION_KEY, "inner").select(
        *STATION_KEY, "ts", variables
    )


def build_condition_examples(series: DataFrame) -> DataFrame:
    """Pair each observed condition with the previous row's readings."""
    lagged = with_previous(series, STATION_KEY, VARIABLES).filter(
        col("condition_text").isNotNull()
    )
    lag_columns = [
        col("previous")[name].alias(alias)
        for name, alias in zip(VARIABLES, PREVIOUS_VARIABLES)
    ]
    return lagged.select(*STATION_KEY, "ts", *lag_columns, "condition_text")


def prediction_columns(model: SequenceModel) -> list[Column]:
    """Return the model's three output columns, aliased to their `PREDICTION_NAMES`."""
    return [
        model.prediction(name).alias(alias) for name, alias in PREDICTION_NAMES.items()
    ]


def predict_one_step(
    model: SequenceModel, series: DataFrame, sequence_length: int
) -> DataFrame:
    """Add `predicted` to every reading that has a full lookback window."""
    columns = [*STATION_KEY, "ts", *VARIABLES]
    return model.score(
        series, STATION_KEY, array(*model.inputs.names), columns, sequence_length
    )


def predict_test_readings(
    model: SequenceModel, series: DataFrame, sampling: SamplingSettings
) -> DataFrame:
    """Return actual and predicted values per `variable` for the test samples."""
    length = sampling.sequence_length
    scored = predict_one_step(model, sampling.test_rows(series, context=length), length)
    predictions = {name: model.prediction(name) for name in VARIABLES}
    return scored.select(
        *STATION_KEY, "ts", actual_and_predicted("variable", predictions)
    )


def forecast_recursively(
    model: SequenceModel, series: DataFrame, sequence_length: int, steps: int
) -> DataFrame:
    """Return hourly forecasts (`step`, `ts`, `predicted`) for each series with enough history."""
    windows = last_window(
        series, STATION_KEY, array(*model.inputs.names), sequence_length
    )
    forecast = model.roll_forward(windows.drop("first_ts"), steps)
    ts = add_hours(col("last_ts"), col("step")).alias("ts")
    return forecast.select(*STATION_KEY, "step", ts, "predicted")


def forecast_with_history(
    model: SequenceModel,
    series: DataFrame,
    sequence_length: int,
    steps: int,
    history_rows: int,
) -> DataFrame:
    """Return the last `history_rows` readings as steps up to 0, then the recursive forecast."""
    step = (col("idx") - col("series_rows") + 1).alias("step")
    actuals = series.filter(
        (col("series_rows") >= sequence_length) & (step > -history_rows)
    ).select(
        *STATION_KEY, step.cast("int"), lit("actual").alias("kind"), "ts", *VARIABLES
    )
    forecast = forecast_recursively(model, series, sequence_length, steps).select(
        *STATION_KEY, "step", lit("forecast"), "ts", *map(model.prediction, VARIABLES)
    )
    return actuals.union(forecast)


def compute_horizon_errors(
    model: SequenceModel, series: DataFrame, sequence_length: int, steps: int
) -> DataFrame:
    """Backtest each block of `steps` rows from the preceding rows, and return errors by step.

    `baseline_mae` is the error of a persistence forecast: the last reading before the block.
    """
    feature_names = model.inputs.names
    # Rows before the first block get negative indices, so they are used only as context.
    shifted = series.withColumns(
        {name: col(name) - sequence_length for name in ("idx", "series_rows")}
    )
    vectors = sort_array(
        collect_list(struct("idx", array(*feature_names).alias("vector")))
    ).vector
    windows = (
        split_into_overlapping_blocks(shifted, sequence_length, steps)
        .filter(col("block") >= 0)
        .groupBy(*STATION_KEY, "block")
        .agg(
            F.slice(vectors, 1, sequence_length).alias("x"),
            F.slice(vectors, sequence_length, steps + 1).alias("known"),
        )
    )
    actuals = col("known")
    errors = {
        name: {
            "error": actuals[col("step")][i] - model.prediction(name),
            "baseline_error": actuals[col("step")][i] - actuals[0][i],
        }
        for i, name in enumerate(feature_names)
    }
    return (
        model.roll_forward(windows, steps)
        .filter(col("step") < size(actuals))
        .select("step", explode_labeled_rows("variable", errors))
        .groupBy("variable", "step")
        .agg(
            count("*").alias("samples"),
            avg(F.abs("error")).alias("mae"),
            avg(col("error") ** 2).alias("mse"),
            avg(F.abs("baseline_error")).alias("baseline_mae"),
        )
    )
