"""Job output locations and writers for side outputs shared across jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from roadcast.functions.text import format_fixed_decimals
from roadcast.sources.csv_files import write_csv
from roadcast.sources.scratch import cached, new_scratch_path
from roadcast.sources.tables import read_table, save_table, table_path


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if set, otherwise a new scratch path."""
    return output_dir or new_scratch_path(spark)


def save_output(
    df: DataFrame, output_dir: str | None, name: str, partition_by: str | None = None
) -> DataFrame:
    """Write a named table to the output folder, overwriting any existing one, and read it back."""
    return save_table(
        df,
        table_path(resolve_output_folder(df.sparkSession, output_dir), name),
        partition_by,
    )


def save_raw_table(df: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Write a raw table to `data_dir`. Raw data cannot be rebuilt, so it is never overwritten."""
    df.write.parquet(table_path(data_dir, name), mode="errorifexists")
    return read_table(df.sparkSession, data_dir, name)


def quarantine_invalid_rows(
    validated: DataFrame, output_dir: str | None, name: str
) -> DataFrame:
    """Write rows with `faults` to `quarantine/` and the rest to `clean/`; return the invalid rows.

    The clean table keeps its raw schema and name, so `clean/` can be used as a data folder.
    """
    folder = resolve_output_folder(validated.sparkSession, output_dir)
    has_errors = size("faults") > 0
    with cached(validated):
        save_output(
            validated.filter(~has_errors).drop("faults"), f"{folder}/clean", name
        )
        return save_output(validated.filter(has_errors), f"{folder}/quarantine", name)


def write_report(report: DataFrame, output_dir: str | None) -> None:
    """Write metrics as CSV under `report/`, with MAE, MSE and R2 to four decimal places."""
    metrics = [name for name in ("mae", "mse", "r2") if name in report.columns]
    formatted = report.withColumns(
        {name: format_fixed_decimals(col(name), 4) for name in metrics}
    )
    write_csv(
        formatted, f"{resolve_output_folder(report.sparkSession, output_dir)}/report"
    )
