"""Persistence, batch scoring and autoregressive forecasting for an LSTM and its scalers."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from roadcast.models.arrays import build_output_schema, to_arrow_lists, flatten_to_numpy
from roadcast.models.lstm import Network
from roadcast.operators.ordering import split_into_overlapping_blocks
from roadcast.operators.rows import cpu_bound_task_count
from roadcast.operators.scaling import Scaler
from roadcast.sources import files
from roadcast.sources.tables import read_table, table_path

# Scoring is expensive per row, so small blocks balance the load across tasks with little overhead.
BLOCK_ROWS = 480


@dataclass(frozen=True)
class SequenceModel:
    """An LSTM network and the scalers that define the names and units of its inputs and outputs."""

    name: str
    inputs: Scaler
    outputs: Scaler
    network: Network

    def __post_init__(self) -> None:
        input_size = len(self.inputs.names)
        for layer_idx, layer in enumerate(self.network.layers):
            hidden_size = len(layer) // 4
            if layer.shape != (4 * hidden_size, input_size + hidden_size + 1):
                raise ValueError(
                    f"Layer {layer_idx} of model {self.name} does not fit {input_size} inputs"
                )
            input_size = hidden_size
        if not self.network.layers or self.network.head.shape != (
            len(self.outputs.names),
            input_size + 1,
        ):
            raise ValueError(
                f"The head of model {self.name} does not fit its layers and outputs"
            )

    @classmethod
    def load(
        cls, spark: SparkSession, directory: str, name: str
    ) -> "SequenceModel | None":
        """Load a model from the `saved_models` table and validate its shapes; None if not found."""
        models_df = read_table(spark, directory, "saved_models")
        row = models_df.filter(col("model_name") == name).first()
        if row is None:
            return None
        try:
            layers = [
                np.column_stack([layer.w_input, layer.w_hidden, layer.bias])
                for layer in row.layers
            ]
            head = np.column_stack([row.head_weights, row.head_bias])
        except ValueError as error:
            raise ValueError(
                f"The matrices of model {name} do not fit together"
            ) from error
        input_scaler = Scaler(row.input_names, row.input_min, row.input_max)
        output_scaler = Scaler(row.output_names, row.output_min, row.output_max)
        return cls(name, input_scaler, output_scaler, Network(layers, head))

    def save(self, spark: SparkSession, directory: str) -> None:
        """Write the model to the `saved_models` table, overwriting any model with the same name."""

        def serialize_layer(layer: np.ndarray) -> dict[str, list]:
            input_size = layer.shape[1] - len(layer) // 4 - 1
            params = {
                "w_input": layer[:, :input_size],
                "w_hidden": layer[:, input_size:-1],
                "bias": layer[:, -1],
            }
            return {name: values.tolist() for name, values in params.items()}

        row = {
            "model_name": self.name,
            "input_names": self.inputs.names,
            "input_min": self.inputs.minimum,
            "input_max": self.inputs.maximum,
            "output_names": self.outputs.names,
            "output_min": self.outputs.minimum,
            "output_max": self.outputs.maximum,
            "layers": [serialize_layer(layer) for layer in self.network.layers],
            "head_weights": self.network.head[:, :-1].tolist(),
            "head_bias": self.network.head[:, -1].tolist(),
        }
        path = f"{table_path(directory, 'saved_models')}/{self.name}.parquet"
        files.write_small_parquet(spark, path, pa.Table.from_pylist([row]))

    def prediction(self, output_name: str) -> Column:
        """Select a named output from the `predicted` column of `score` or `roll_forward`."""
        return col("predicted")[self.outputs.names.index(output_name)]

    def score(
        self,
        indexed_df: DataFrame,
        group_cols: Sequence[str],
        features: Column,
        passthrough_cols: Sequence[str],
        lookback: int,
        block_rows: int = BLOCK_ROWS,
    ) -> DataFrame:
        """Score each row that has `lookback` preceding rows, using their `features` as input.

        Returns `passthrough_cols` and `predicted`, in original units. Rows are shuffled once, in
        blocks; the sliding windows are only created as array views inside each task.
        """

        def score_block(block: pa.Table) -> pa.Table:
            block = block.sort_by("idx")
            scaled_features = self.inputs.scale_array(
                flatten_to_numpy(block["features"]).reshape(len(block), -1)
            )
            predicted = self.outputs.unscale_array(
                self.network.predict(lookback_windows(scaled_features, lookback))
            )
            return (
                block.select(passthrough_cols)
                .slice(lookback)
                .append_column("predicted", to_arrow_lists(predicted))
            )

        features_df = indexed_df.withColumn("features", features)
        blocks_df = split_into_overlapping_blocks(
            features_df, lookback, block_rows
        ).select(
            *dict.fromkeys([*group_cols, *passthrough_cols, "block", "idx", "features"])
        )
        schema = build_output_schema(
            indexed_df, passthrough_cols, "predicted array<double>"
        )
        repartitioned_df = blocks_df.repartition(
            cpu_bound_task_count(indexed_df.sparkSession), *group_cols, "block"
        )
        return repartitioned_df.groupBy(*group_cols, "block").applyInArrow(
            score_block, schema
        )

    def roll_forward(self, windows_df: DataFrame, horizon: int) -> DataFrame:
        """Forecast autoregressively from each window `x`, feeding scaled predictions back as input.

        Returns the other columns, a 1-based `step` and `predicted`, in original units.
        """
        if self.inputs.names != self.outputs.names:
            raise ValueError(f"Model {self.name} does not predict its own inputs")
        input_size = len(self.inputs.names)

        def forecast_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                history = self.inputs.scale_array(
                    flatten_to_numpy(batch["x"]).reshape(len(batch), -1, input_size)
                )
                series = np.pad(history, ((0, 0), (0, horizon), (0, 0)))
                lookback = history.shape[1]
                for step in range(horizon):
                    series[:, lookback + step] = self.network.predict(
                        series[:, step : lookback + step]
                    )
                forecast = to_arrow_lists(
                    self.outputs.unscale_array(series[:, lookback:])
                )
                yield batch.drop_columns("x").append_column("future", forecast)

        passthrough_cols = [name for name in windows_df.columns if name != "x"]
        repartitioned_df = windows_df.repartition(
            cpu_bound_task_count(windows_df.sparkSession), *passthrough_cols
        )
        forecast_df = repartitioned_df.mapInArrow(
            forecast_batches,
            build_output_schema(
                windows_df, passthrough_cols, "future array<array<double>>"
            ),
        )
        exploded_df = forecast_df.select(
            *passthrough_cols, posexplode("future").alias("step", "predicted")
        )
        return exploded_df.withColumn("step", col("step") + 1)


def lookback_windows(rows: np.ndarray, lookback: int) -> np.ndarray:
    """Return a (sample, step, input) view of the window before each row in `rows[lookback:]`."""
    if len(rows) <= lookback:
        return np.empty((0, lookback, rows.shape[1]), rows.dtype)
    return sliding_window_view(rows[:-1], lookback, axis=0).transpose(0, 2, 1)
