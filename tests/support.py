"""Helpers for building small test tables and comparing results."""

import csv
import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadcast.sources.tables import SCHEMAS
from roadcast.sql_checks import load_check_statements

STATEMENTS = load_check_statements("roadcast.jobs", "roadcast.streaming")
BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


def write_table(
    data_dir: Path | str, name: str, rows: Iterable[tuple], part: str = "part-0"
) -> str:
    """Write rows to a Parquet part file of a raw table and return the data directory."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    table_dir = Path(data_dir, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, table_dir / f"{part}.parquet")
    return str(data_dir)


def reading(reading_id: int, station_id: int, ts: datetime, *values: object) -> tuple:
    """Build a raw weather row from temperature, humidity, pressure and condition values."""
    temperature, humidity, pressure, condition = values
    time_str = f"{ts:%I:%M %p}"
    fetched_at = ts + timedelta(days=1)
    measurements = f"{temperature} °F", f"{humidity} %", "3 mph", f"{pressure} in"
    return (
        reading_id,
        station_id,
        f"{ts:%m/%d/%Y}",
        time_str,
        *measurements,
        condition,
        fetched_at,
    )


def read_parquet_rows(data_dir: Path | str, name: str) -> list[dict]:
    """Read a named Parquet table without Spark."""
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def read_csv_rows(directory: Path) -> list[dict]:
    """Recursively read all CSV files in a directory without Spark."""
    texts = [path.read_text("utf-8") for path in sorted(directory.rglob("*.csv"))]
    return [row for text in texts for row in csv.DictReader(text.splitlines())]


@contextmanager
def spark_setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Temporarily override a Spark session config value."""
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_expected_result(job_name: str, data_dir: str) -> pa.Table:
    """Compute a job's expected result by running its reference SQL."""
    return run_sql(STATEMENTS[job_name], data_dir)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL against the raw tables in a data directory."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_pattern)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def to_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return rows as tuples, sorted by non-double columns first to tolerate rounding errors."""
    table = result if isinstance(result, pa.Table) else result.toArrow()

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            (value is None, value)
            for value, is_exact in zip(row, exact_mask)
            if is_exact
        ]
        return exact_values, repr(row)

    exact_mask = ["double" not in str(field.type) for field in table.schema]
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_match(one: object, other: object) -> bool:
    if one == other:
        return True
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(one, (list, tuple)) and isinstance(other, (list, tuple)):
        return len(one) == len(other) and all(map(_values_match, one, other))
    return False


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that two results have the same columns and rows, ignoring row order."""
    assert actual.schema.names == expected.schema.names
    actual_rows = to_sorted_rows(actual)
    expected_rows = to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} differs from the expected {expected_row}"
    assert len(actual_rows) == len(expected_rows)
