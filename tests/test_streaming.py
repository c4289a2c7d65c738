"""Tests that streaming matches batch results regardless of arrival order, batching or restarts."""

from datetime import datetime, timedelta
from random import Random

import pyarrow.parquet as pq
import pytest

from roadcast.cli import find_jobs
from roadcast.sources.tables import SCHEMAS
from roadcast.streaming.runner import StreamSettings
from tests.awkward import make_edge_case_tables
from tests.support import assert_same_rows, get_expected_result, reading, write_table

JOBS = find_jobs()
SETTINGS = StreamSettings(files_per_batch=1, period="month", buckets=2)


def write_input_batch(data_dir, batch_index):
    """Write one third of each streaming source table, with rows in random order."""
    tables = make_edge_case_tables()
    for name in ("weather_readings", "weather_pages", "accidents"):
        Random(5).shuffle(tables[name])
        write_table(data_dir, name, tables[name][batch_index::3], f"part-{batch_index}")


@pytest.mark.parametrize(
    "job", ["stream_daily_weather", "stream_accident_weather_match"]
)
def test_late_record_rewrites_only_affected_rows(spark, tmp_path, job):
    start = datetime(2024, 1, 1)
    output_dir = tmp_path / "output"
    readings = [
        reading(n, n % 7, start + timedelta(hours=n // 7), 70, 80, 30, "Fair")
        for n in range(7 * 168)
    ]
    for name in SCHEMAS:
        write_table(tmp_path, name, readings if name == "weather_readings" else [])
    write_table(
        tmp_path,
        "accidents",
        [(n, "1/1/2024", "0:10", "4", *[None] * 7, n) for n in range(7)],
    )
    JOBS[job](spark, str(tmp_path), str(output_dir))
    files_before = set(output_dir.rglob("*.parquet"))

    data_dir = write_table(
        tmp_path,
        "weather_readings",
        [reading(9999, 3, start, 99, 80, 30, "Rain")],
        "late",
    )
    assert_same_rows(
        JOBS[job](spark, data_dir, str(output_dir)), get_expected_result(job, data_dir)
    )
    assert [
        pq.read_metadata(path).num_rows
        for path in set(output_dir.rglob("*.parquet")) - files_before
    ] == [1, 1]
