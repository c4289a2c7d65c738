"""Queries over the metric logs of training runs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, max_by, min_by, struct, when

from roadcast.functions.numbers import finite_or_null
from roadcast.functions.text import format_fixed_decimals
from roadcast.models.checkpoints import METRIC_TAGS
from roadcast.operators.ordering import with_earlier_minimum


def get_epoch_metrics(logs: DataFrame) -> DataFrame:
    """Return one row per run and epoch with each metric's latest value, or null if not finite."""
    latest_metrics = [
        finite_or_null(
            max_by("metric_value", when(col("metric_tag") == tag, col("logged_at")))
        ).alias(name)
        for name, tag in METRIC_TAGS.items()
    ]
    return logs.groupBy("run_id", "epoch_no").agg(*latest_metrics)


def get_learning_curves(logs: DataFrame) -> DataFrame:
    """Return `get_epoch_metrics` plus the test loss and MAE formatted for progress messages."""
    formatted_metrics = {
        "test_loss_text": format_fixed_decimals(col("test_loss"), 6),
        "mae_text": format_fixed_decimals(col("mae"), 4),
    }
    return get_epoch_metrics(logs).withColumns(formatted_metrics)


def find_best_epochs(logs: DataFrame) -> DataFrame:
    """Return each run's earliest epoch with the lowest test loss, or nulls if none is finite."""
    columns = ["epoch_no", "test_loss", "train_loss", "mae", "r2"]
    sort_key = when(col("test_loss").isNotNull(), struct("test_loss", "epoch_no"))
    best = min_by(struct(*columns), sort_key).alias("best")
    return (
        get_epoch_metrics(logs).groupBy("run_id").agg(best).select("run_id", "best.*")
    )


def find_improving_epochs(logs: DataFrame) -> DataFrame:
    """Return the epochs with a lower test loss than all earlier epochs of the same run."""
    test_logs = logs.filter(col("metric_tag") == METRIC_TAGS["test_loss"])
    losses = (
        get_epoch_metrics(test_logs).select("run_id", "epoch_no", "test_loss").dropna()
    )
    with_prior_best = with_earlier_minimum(losses, ["run_id"], "epoch_no", "test_loss")
    improved = coalesce(col("test_loss") < col("earlier_minimum"), lit(True))
    return with_prior_best.filter(improved).withColumnRenamed(
        "earlier_minimum", "previous_best"
    )
