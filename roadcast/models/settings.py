"""Hyperparameters for each model type."""

from dataclasses import dataclass

from roadcast.operators.samples import SamplingSettings


@dataclass(frozen=True)
class LstmSettings:
    """LSTM architecture and training hyperparameters.

    `keep_best` keeps the epoch with the lowest test loss instead of the last one. `shards` model
    replicas train in parallel and are averaged every `sync_batches` batches and after each epoch.
    Both values affect the result, which is reproducible on any cluster; increase `shards` to use
    more cores.
    """

    hidden_size: int = 64
    layers: int = 1
    dropout: float = 0.0
    learning_rate: float = 0.001
    epochs: int = 50
    shuffle: bool = False
    keep_best: bool = False
    seed: int = 0
    shards: int = 8
    sync_batches: int = 512
    sampling: SamplingSettings = SamplingSettings()

    def __post_init__(self) -> None:
        sizes = (
            self.hidden_size,
            self.layers,
            self.epochs,
            self.shards,
            self.sync_batches,
        )
        if min(sizes) < 1 or not 0 <= self.dropout < 1:
            raise ValueError(f"Sizes must be positive and dropout below 1: {self}")


@dataclass(frozen=True)
class SarimaOrder:
    """The orders (p, d, q)(P, D, Q) and the period of a seasonal ARIMA without trend."""

    ar: int = 2
    differences: int = 1
    ma: int = 2
    seasonal_ar: int = 1
    seasonal_differences: int = 1
    seasonal_ma: int = 1
    period: int = 24

    @property
    def difference_lags(self) -> list[int]:
        """Return the lag of each differencing step, seasonal lags first."""
        return [self.period] * self.seasonal_differences + [1] * self.differences

    @property
    def memory(self) -> int:
        """Return the maximum AR or MA lag including seasonal terms, and at least 1."""
        period = self.period
        return max(
            self.ar + period * self.seasonal_ar, self.ma + period * self.seasonal_ma, 1
        )


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. Spark requires a `max_depth` of at most 30.

    Bootstrap sampling uses a fixed number of partitions, so the forest is reproducible on any
    cluster; increase `bootstrap_partitions` to use more cores.
    """

    trees: int = 100
    max_depth: int = 8
    max_bins: int = 32
    bootstrap_seed: int = 0
    bootstrap_partitions: int = 8
