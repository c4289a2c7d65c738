"""Error metrics for naive (persistence) forecasts, used as baselines for model evaluation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit

from roadcast.operators import metrics
from roadcast.operators.ordering import with_previous
from roadcast.operators.samples import SamplingSettings
from roadcast.operators.scaling import Scaler
from roadcast.plans.slots import TARGETS
from roadcast.plans.weather import STATION_KEY


def naive_forecast_errors(
    indexed_df: DataFrame, columns: Sequence[str], label_col: str, lag: int = 1
) -> DataFrame:
    """Compute errors per station and column, using the value `lag` rows earlier as the forecast."""
    lagged_df = with_previous(indexed_df, STATION_KEY, columns, lag)
    predictions = {name: col("previous")[name] for name in columns}
    scored_df = lagged_df.select(
        *STATION_KEY, metrics.actual_and_predicted(label_col, predictions)
    )
    return metrics.error_metrics(scored_df, [*STATION_KEY, label_col])


def accident_report(
    usable_slots_df: DataFrame, sampling: SamplingSettings
) -> DataFrame:
    """Evaluate the previous-slot baseline on the test set, per target and averaged as 'all'."""
    target_metrics_df = naive_forecast_errors(
        sampling.test_rows(usable_slots_df, context=1), TARGETS, "target"
    )
    exploded_df = target_metrics_df.withColumn(
        "target", explode(array("target", lit("all")))
    )
    return metrics.mean_over_targets(exploded_df, [*STATION_KEY, "target"])


def accident_batch_losses(
    usable_slots_df: DataFrame, sampling: SamplingSettings
) -> DataFrame:
    """Compute the previous-slot baseline's loss as reported during training, in scaled units."""
    errors = [
        (col(target) - col("previous")[target]) / span
        for target, span in zip(TARGETS, Scaler.fit(usable_slots_df, TARGETS).spans)
    ]
    samples_df = sampling.label(with_previous(usable_slots_df, STATION_KEY, TARGETS))
    loss = sum(error * error for error in errors) / len(errors)
    return metrics.batch_losses(samples_df, [*STATION_KEY, "split_name"], loss)
