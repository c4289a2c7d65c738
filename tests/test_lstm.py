"""Tests for LSTM scoring and training invariants, with a textbook reference implementation."""

import os
import threading
import tracemalloc
from dataclasses import replace
from functools import partial
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from roadcast.models import lstm
from roadcast.models.lstm import Adam, Network
from roadcast.models.sequence_model import SequenceModel
from roadcast.plans.weather import OBSERVATION_COLUMNS, VARIABLES
from roadcast.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    get_expected_result,
    to_sorted_rows,
    read_parquet_rows,
    write_table,
)

PREDICTION_COLUMNS = ["temperature_pred", "humidity_pred", "pressure_pred"]


def sigmoid(z):
    return 1 / (1 + np.exp(-z))


class ReferenceLstm:
    """Reference LSTM that evaluates a saved model one sample and one timestep at a time."""

    def __init__(self, data_dir, name):
        (self.row,) = (
            row
            for row in read_parquet_rows(data_dir, "saved_models")
            if row["model_name"] == name
        )
        self.layers = [
            [np.array(param) for param in layer.values()]
            for layer in self.row["layers"]
        ]

    def span(self, prefix):
        value_range = np.subtract(self.row[f"{prefix}_max"], self.row[f"{prefix}_min"])
        return np.where(value_range == 0, 1, value_range)

    def scale(self, values):
        return (np.array(values) - self.row["input_min"]) / self.span("input")

    def unscale(self, output):
        return (output * self.span("output") + self.row["output_min"]).tolist()

    def run(self, window):
        for w_input, w_hidden, bias in self.layers:
            h, c, outputs = np.zeros(len(bias) // 4), 0, []
            for x in window:
                i, f, g, o = (w_input @ x + w_hidden @ h + bias).reshape(4, -1)
                c = sigmoid(f) * c + sigmoid(i) * np.tanh(g)
                h = sigmoid(o) * np.tanh(c)
                outputs.append(h)
            window = outputs
        return self.row["head_weights"] @ window[-1] + self.row["head_bias"]


def weather_series(data_dir):
    rows = to_sorted_rows(
        get_expected_result("weather_series_index", data_dir).select(
            ["station_id", "ts", *VARIABLES]
        )
    )
    for station, group in groupby(rows, lambda row: row[0]):
        _, timestamps, *values = zip(*group)
        yield station, timestamps, np.column_stack(values)


def table(rows, column_names):
    return pa.table(list(map(list, zip(*rows))), column_names)


def measure_peak_bytes(fn):
    tracemalloc.start()
    try:
        fn()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    initial_network = Network.initial(3, 4, 2, 2, seed=1)
    weights = initial_network.flat().astype(float)
    windows = rng.random((5, 6, 3))
    targets = rng.random((5, 2))

    def loss_and_gradient(flat_weights):
        return initial_network.viewing(flat_weights).loss_and_gradient(
            windows, targets, 0.3, np.random.default_rng(5)
        )

    numerical_gradient = [
        (loss_and_gradient(weights + delta)[0] - loss_and_gradient(weights - delta)[0])
        / 2e-6
        for delta in 1e-6 * np.eye(len(weights))
    ]
    assert loss_and_gradient(weights)[1] == pytest.approx(numerical_gradient, abs=1e-8)


def test_adam_step_size_equals_learning_rate_for_constant_gradient():
    optimiser = Adam(np.zeros((3, 2)))
    for _ in range(3):
        optimiser.step(np.array([5.0, -0.01]), rate=0.1)
    assert optimiser.weights == pytest.approx([-0.3, 0.3], rel=1e-5)


@pytest.mark.parametrize("depth", [1, 2])
def test_training_step_peak_memory_is_close_to_gradient_size(depth):
    rng = np.random.default_rng(0)
    initial_network = Network.initial(18, 64, depth, 4, seed=0)
    optimiser = Adam.starting_from(initial_network)
    network = initial_network.viewing(optimiser.weights)
    windows = rng.random((32, 24, 18), np.float32)
    targets = rng.random((32, 4), np.float32)

    def train_step():
        optimiser.step(
            network.loss_and_gradient(windows, targets, 0.2, rng)[1], rate=0.001
        )

    train_step()
    tracemalloc.start()
    try:
        train_step()
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 1.5 * optimiser.weights.nbytes


def test_training_retains_bounded_memory_per_unit_and_timestep():
    rng = np.random.default_rng(0)
    network = Network.initial(3, 64, 1, 3, seed=0)
    windows = rng.random((32, 96, 3), np.float32)
    targets = rng.random((32, 3), np.float32)
    tracemalloc.start()
    try:
        network.loss_and_gradient(windows, targets, 0.0, rng)
        retained_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    # Allow 11 values per unit and timestep: 4 gates, their gradients, cell state, its tanh, output.
    assert retained_bytes < 12 * network.hidden_size * windows[:, :, 0].nbytes


def test_gate_gradients_allocate_no_extra_memory():
    rng = np.random.default_rng(0)
    network = Network.initial(3, 64, 1, 3, seed=0)
    windows = rng.random((32, 96, 3), np.float32)
    targets = rng.random((32, 3), np.float32)
    peak_bytes = measure_peak_bytes(
        lambda: network.loss_and_gradient(windows, targets, 0.0, rng)
    )
    # Allow 7 values per unit and timestep: 4 gates, cell state, its tanh, output.
    assert peak_bytes < 8 * network.hidden_size * windows[:, :, 0].nbytes


def test_partial_batches_reuse_full_batch_buffers():
    rng = np.random.default_rng(0)
    network = Network.initial(18, 64, 2, 4, seed=0)
    windows = rng.random((32, 24, 18), np.float32)
    targets = rng.random((32, 4), np.float32)

    def compute_gradient(model, size):
        return model.loss_and_gradient(windows[:size], targets[:size], 0.0, rng)[1]

    compute_gradient(network, 32)
    for size in (7, 32, 1, 31):
        assert (
            measure_peak_bytes(partial(compute_gradient, network, size))
            < 2 * network.flat().nbytes
        )
        fresh_network = network.viewing(network.flat())
        assert np.array_equal(
            compute_gradient(network, size), compute_gradient(fresh_network, size)
        )


@pytest.mark.parametrize("share", [0.0, 0.2, 0.9])
def test_dropout_keeps_inputs_with_uniform_draw_at_or_above_rate(share):
    inputs = np.ones((23, 31, 5), np.float32)
    layer = Network.initial(3, 5, 2, 1, 0)._runners[1]
    keep_mask = np.random.default_rng(7).random(inputs.shape, np.float32) >= share
    actual = layer.thinned(inputs, share, np.random.default_rng(7))
    assert actual == pytest.approx(keep_mask / (1 - share))


@pytest.mark.parametrize("samples", [16, 32, 48])
def test_tiled_weight_gradients_match_untiled_gradients(samples, monkeypatch):
    rng = np.random.default_rng(0)
    network = Network.initial(3, 64, 1, 3, seed=0)
    batch = rng.random((samples, 24, 3), np.float32), rng.random(
        (samples, 3), np.float32
    )
    original_matmul, multiply_counts = np.matmul, []

    def count_multiplications(left, right, out):
        multiply_counts.append(left.shape[-2] * left.shape[-1] * right.shape[-1])
        return original_matmul(left, right, out)

    monkeypatch.setattr(np, "matmul", count_multiplications)
    _, tiled_gradient = network.loss_and_gradient(*batch, 0.0, rng)
    assert max(multiply_counts) <= 1_000_000
    monkeypatch.setattr(lstm, "_TILE_UNITS", 0)
    _, untiled_gradient = network.loss_and_gradient(*batch, 0.0, rng)
    assert tiled_gradient == pytest.approx(untiled_gradient, abs=1e-6)


def test_scores_are_independent_of_block_size(spark, small_data):
    model = SequenceModel.load(spark, small_data, "weather")
    series_df = spark.range(90).selectExpr(
        "1 AS station",
        "id AS idx",
        "90 AS series_rows",
        "array(70 + sin(id), 80D, 30D) AS inputs",
    )
    single_block_df, multi_block_df = (
        model.score(series_df, ["station"], series_df.inputs, ["idx"], 24, size)
        for size in (90, 7)
    )
    assert single_block_df.count() == 66
    assert_same_rows(multi_block_df, single_block_df)


@pytest.mark.parametrize("column", ["input_names", "input_min", "layers", "head_bias"])
def test_load_rejects_model_with_mismatched_shapes(spark, small_data, tmp_path, column):
    row = ReferenceLstm(small_data, "accident").row
    data_dir = write_table(
        tmp_path, "saved_models", [(row | {column: row[column][1:]}).values()]
    )
    with pytest.raises(ValueError, match="fit|scaler"):
        SequenceModel.load(spark, data_dir, "accident")


def sample_batches(data_dir, split):
    samples = get_expected_result("accident_sequences", data_dir).sort_by(
        [("station_id", "ascending"), ("sample_no", "ascending")]
    )
    for _, group in groupby(samples.to_pylist(), lambda row: row["station_id"]):
        rows = [row for row in group if row["split_name"] == split]
        for start in range(0, len(rows), 32):
            yield start, *(
                np.array([row[key] for row in rows[start : start + 32]], np.float32)
                for key in "xy"
            )
