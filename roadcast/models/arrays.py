"""Vectorised conversions between Arrow list columns and NumPy arrays."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def build_output_schema(
    df: DataFrame, passthrough_cols: Sequence[str], new_cols_ddl: str
) -> StructType:
    """Build an Arrow UDF's output schema from passthrough columns and DDL for the new columns."""
    return StructType(
        [
            *(df.schema[name] for name in passthrough_cols),
            *StructType.fromDDL(new_cols_ddl),
        ]
    )


def flatten_to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten an arbitrarily nested Arrow list column into a 1-D NumPy array."""
    return pc.list_flatten(column, recursive=True).to_numpy(zero_copy_only=False)


def to_arrow_lists(values: np.ndarray) -> pa.Array:
    """Convert a NumPy array to an Arrow column, with one list level per axis after the first."""
    column = pa.array(values.ravel())
    for width in reversed(values.shape[1:]):
        column = pa.ListArray.from_arrays(
            np.arange(0, len(column) + 1, width, np.int32), column
        )
    return column
