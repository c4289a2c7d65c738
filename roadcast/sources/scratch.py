"""Intermediate tables in the cluster's shared checkpoint folder."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import lru_cache, wraps

from pyspark.sql import DataFrame, SparkSession

from roadcast.sources import files
from roadcast.sources.tables import save_table

_scoped_scratch_paths: ContextVar[list[str]] = ContextVar("made_in_scope")


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="roadcast-"))
    return sc.getCheckpointDir()


@lru_cache(maxsize=16)
def _get_session_folder(spark: SparkSession, shared_folder: str) -> str:
    return files.make_temporary_folder(spark, shared_folder)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared folder, valid for the lifetime of the application."""
    return (
        f"{_get_session_folder(spark, _get_checkpoint_dir(spark))}/{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, truncating its lineage.

    The written copy survives executor loss, freezes partition-dependent values, and has accurate
    size statistics.
    """
    path = new_scratch_path(df.sparkSession)
    _scoped_scratch_paths.get([]).append(path)
    return save_table(df, path, partition_by)


def stores_only_result[**P](build: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a function to materialize its result and then delete its intermediate tables."""

    @wraps(build)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        token = _scoped_scratch_paths.set(intermediate_paths := [])
        try:
            result_df = build(*args, **kwargs)
        finally:
            _scoped_scratch_paths.reset(token)
        materialized_df = materialize(result_df)
        for path in intermediate_paths:
            files.remove_scratch_folder(materialized_df.sparkSession, path)
        return materialized_df

    return wrapper


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a block. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()
