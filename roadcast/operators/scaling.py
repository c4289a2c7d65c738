"""Min-max scaling without clipping. A zero range is treated as 1, so constants scale to 0."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, from_json, lit, when, zip_with

from roadcast.sources import files


def _scaling_range(minimum: Column, maximum: Column) -> Column:
    return when(maximum == minimum, 1.0).otherwise(maximum - minimum)


def scale(value: Column, minimum: Column, maximum: Column) -> Column:
    """Min-max scale a value using bounds that may vary by row."""
    return (value - minimum) / _scaling_range(minimum, maximum)


def unscale(scaled: Column, minimum: Column, maximum: Column) -> Column:
    """Apply the inverse of `scale`."""
    return scaled * _scaling_range(minimum, maximum) + minimum


@dataclass(frozen=True)
class Scaler:
    """Min-max scaler holding the global minimum and maximum of each named variable."""

    names: list[str]
    minimum: list[float]
    maximum: list[float]

    def __post_init__(self) -> None:
        if not len(self.names) == len(self.minimum) == len(self.maximum):
            raise ValueError(
                f"The scaler needs one minimum and maximum for each of {self.names}"
            )

    @classmethod
    def fit(cls, df: DataFrame, names: Sequence[str]) -> "Scaler":
        """Compute each column's min and max in one aggregation, defaulting to 0 for empty input."""
        min_max_aggs = [
            array(*[coalesce(agg_fn(name).cast("double"), lit(0.0)) for name in names])
            for agg_fn in (F.min, F.max)
        ]
        return cls(list(names), *df.agg(*min_max_aggs).first())

    @property
    def spans(self) -> list[float]:
        """Return each variable's range (max - min), or 1 if the range is zero."""
        return [(high - low) or 1.0 for low, high in zip(self.minimum, self.maximum)]

    def only(self, names: Sequence[str]) -> "Scaler":
        """Return a scaler for the given subset of variables."""
        indices = [self.names.index(name) for name in names]
        return Scaler(
            list(names),
            [self.minimum[i] for i in indices],
            [self.maximum[i] for i in indices],
        )

    def with_indicators(self, names: Sequence[str]) -> "Scaler":
        """Return a scaler extended with indicator variables that have a fixed [0, 1] range."""
        count = len(names)
        return Scaler(
            [*self.names, *names],
            self.minimum + [0.0] * count,
            self.maximum + [1.0] * count,
        )

    def scale_columns(self) -> list[Column]:
        """Return a scaled column expression for each variable."""
        scaling_params = zip(self.names, self.minimum, self.spans)
        return [(col(name) - low) / span for name, low, span in scaling_params]

    def scale_vector(self, vector: Column) -> Column:
        """Scale an array column in a single expression, regardless of the number of variables."""
        params_json = json.dumps(list(zip(self.minimum, self.spans)))
        scaling_params = from_json(lit(params_json), "array<array<double>>")
        return zip_with(
            vector,
            scaling_params,
            lambda value, params: (value - params[0]) / params[1],
        )

    def scale_array(self, values: np.ndarray) -> np.ndarray:
        """Scale a NumPy array with the variables along its last axis."""
        return (values - self.minimum) / self.spans

    def unscale_array(self, scaled: np.ndarray) -> np.ndarray:
        """Apply the inverse of `scale_array`."""
        return scaled * self.spans + self.minimum

    def save(self, spark: SparkSession, path: str) -> None:
        """Write one Parquet row per variable, with its position."""
        columns = {
            "position": list(range(len(self.names))),
            "variable": self.names,
            "minimum": self.minimum,
            "maximum": self.maximum,
        }
        files.write_small_parquet(spark, path, pa.table(columns))
