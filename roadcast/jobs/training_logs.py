"""Jobs that analyse training metric logs. A model directory can be passed as `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from roadcast.plans import training_logs
from roadcast.sources.tables import read_table


def training_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the metric log to one row per run and epoch, for loss charts and progress output."""
    return training_logs.get_learning_curves(
        read_table(spark, data_dir, "training_logs")
    )


def best_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's best epoch and its metrics."""
    return training_logs.find_best_epochs(read_table(spark, data_dir, "training_logs"))


def improving_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the epochs at which each run improved and would have saved a checkpoint."""
    return training_logs.find_improving_epochs(
        read_table(spark, data_dir, "training_logs")
    )
