"""Parquet tables with atomic commits.

Overwriting Parquet in place loses data if the job fails mid-write. Here every change is written to
a new folder and becomes visible only once a small versioned manifest references it. Nothing is
deleted; `superseded_folders` lists the folders that a retention job can remove.
"""

import json
import uuid
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, desc, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from roadcast.functions.times import period_start
from roadcast.sources import files
from roadcast.sources.scratch import cached
from roadcast.sources.tables import estimate_task_count

MAX_LAYERS = 8
_VERSION = "_version"


@dataclass(frozen=True)
class Partitioning:
    """A partition spec that assigns each row to a folder. Its `value` must never be null."""

    description: str
    value: Column

    @classmethod
    def by_period(cls, column: str, period: str) -> "Partitioning":
        """Partition by the 'day', 'week' or 'month' of a date or timestamp column."""
        return cls(f"{period} of {column}", period_start(column, period).cast("string"))

    @classmethod
    def by_bucket(cls, column: str, buckets: int) -> "Partitioning":
        """Hash-partition by a key column into a fixed number of buckets."""
        bucket = pmod(xxhash64(column), buckets)
        return cls(f"{buckets} buckets of {column}", bucket.cast("string"))


class SnapshotTable:
    """A versioned table that supports a single writer and concurrent readers."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._manifest = {
            "version": 0,
            "schema": None,
            "layout": None,
            "keys": [],
            "folders": {},
        }
        if names := files.list_names(spark, f"{path}/manifests"):
            self._manifest = json.loads(
                files.read_bytes(spark, f"{path}/manifests/{names[-1]}")
            )

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        schema = StructType.fromJson(self._manifest["schema"]).add(_VERSION, "long")
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{name}" for name in folders)
        )

    def _newest(self, layers: DataFrame) -> DataFrame:
        """Return the highest-precedence rows per key, breaking ties by the latest layer."""
        ordering = map(desc, [*self._manifest.get("precedence", ()), _VERSION])
        rank = F.rank().over(
            Window.partitionBy(*self._manifest["keys"]).orderBy(*ordering)
        )
        return (
            layers.withColumn(_VERSION, rank).filter(col(_VERSION) == 1).drop(_VERSION)
        )

    def _flattened(self, folders: Iterable[str]) -> DataFrame:
        """Scan whole layers and apply `_newest`, repartitioning to keep task size bounded."""
        layers = self._scan(folders)
        if (num_tasks := estimate_task_count(layers)) > 1:
            parallelism = self.spark.sparkContext.defaultParallelism
            layers = layers.repartition(
                max(num_tasks, parallelism), *self._manifest["keys"]
            )
        return self._newest(layers)

    def read(self) -> DataFrame:
        """Read the table. Partitions with a single layer need no shuffle."""
        if not self._manifest["version"]:
            raise FileNotFoundError(f"No table has been published at {self.path}")
        partition_layers = self._manifest["folders"].values()
        single_layer_df = self._scan(
            layers[0] for layers in partition_layers if len(layers) == 1
        ).drop(_VERSION)
        folders_to_merge = [
            folder
            for layers in partition_layers
            if len(layers) > 1
            for folder in layers
        ]
        return (
            single_layer_df.union(self._flattened(folders_to_merge))
            if folders_to_merge
            else single_layer_df
        )

    def replace(self, df: DataFrame) -> None:
        """Atomically replace the table's contents with `df`."""
        folder = f"data/{uuid.uuid4().hex}/part=all"
        df.write.parquet(f"{self.path}/{folder}")
        self._commit(
            schema=df.schema.jsonValue(), layout=None, folders={"all": [folder]}
        )

    def superseded_folders(self) -> list[str]:
        """List the data folders that this version of the table does not reference."""
        all_folders = {
            f"data/{write_id}/{name}"
            for write_id in files.list_names(self.spark, f"{self.path}/data")
            for name in files.list_names(self.spark, f"{self.path}/data/{write_id}")
        }
        unreferenced = all_folders.difference(*self._manifest["folders"].values())
        return sorted(f"{self.path}/{folder}" for folder in unreferenced)

    def _commit(self, **updates: object) -> None:
        manifest = self._manifest | updates | {"version": self._manifest["version"] + 1}
        name = f"{manifest['version']:012d}.json"
        content = json.dumps(manifest).encode()
        files.publish_bytes(self.spark, f"{self.path}/manifests", name, content)
        self._manifest = manifest


class MergeTable(SnapshotTable):
    """A merge-on-read snapshot table that supports upserts. Created empty if it does not exist.

    An upsert writes only the new rows for its keys, adding a layer to each affected partition.
    When a partition has too many layers, its small recent layers are compacted, so an existing row
    is rewritten only after a comparable volume of newer data has accumulated. All rows for a key
    must belong to the same partition.

    If columns such as a fetch time identify a key's current rows, pass them as `precedence`. The
    highest values then win regardless of write order, so late data can be written without reading
    existing rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        partitioning: Partitioning,
        precedence: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, path)
        self.keys = list(keys)
        self.partitioning = partitioning
        if not self._manifest["version"]:
            self._commit(
                schema=schema.jsonValue(),
                layout=partitioning.description,
                keys=self.keys,
                precedence=list(precedence),
            )
        if (layout := self._manifest["layout"]) != partitioning.description:
            raise ValueError(
                f"{path} is partitioned by {layout}, not {partitioning.description}"
            )
        if (stored_precedence := self._manifest.get("precedence", [])) != list(
            precedence
        ):
            raise ValueError(
                f"{path} ranks its rows by {stored_precedence}, not {list(precedence)}"
            )

    def rows_for(self, keys_df: DataFrame) -> DataFrame:
        """Read the rows matching `keys_df`, whose key columns must determine the partition.

        Other partitions are pruned, and a range filter on the first column is pushed down.
        """
        first_column = keys_df.columns[0]
        partitions, min_value, max_value = keys_df.agg(
            collect_set(self.partitioning.value),
            F.min(first_column),
            F.max(first_column),
        ).first()
        layers = self._scan(
            name
            for partition in partitions
            for name in self._manifest["folders"].get(partition, ())
        )
        candidates_df = layers.filter(col(first_column).between(min_value, max_value))
        return self._newest(
            candidates_df.join(keys_df.distinct(), keys_df.columns, "left_semi")
        )

    def _write_layer(self, df: DataFrame) -> dict[str, str]:
        folder = f"data/{uuid.uuid4().hex}"
        metadata_columns = {
            _VERSION: lit(self._manifest["version"] + 1).cast("long"),
            "part": self.partitioning.value,
        }
        sorted_df = (
            df.withColumns(metadata_columns)
            .hint("rebalance", "part")
            .sortWithinPartitions("part", *self.keys)
        )
        sorted_df.write.parquet(f"{self.path}/{folder}", partitionBy="part")
        names = files.list_names(self.spark, f"{self.path}/{folder}")
        return {name.removeprefix("part="): f"{folder}/{name}" for name in names}

    def _settled_layers(self, layers: list[str]) -> int:
        """Count the oldest layers that compaction can skip, leaving at least two to merge.

        A layer is skipped only if it is larger than all newer layers combined.
        """
        sizes = [
            files.get_folder_size(self.spark, f"{self.path}/{folder}")
            for folder in layers
        ]
        small_layer_indices = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        return next(small_layer_indices, len(layers) - 2)

    def _compact(self, partitions: Collection[str]) -> None:
        partition_layers = self._manifest["folders"]
        num_skipped = {
            part: self._settled_layers(partition_layers[part]) for part in partitions
        }
        folders_to_merge = [
            folder
            for part in partitions
            for folder in partition_layers[part][num_skipped[part] :]
        ]
        compacted = self._write_layer(self._flattened(folders_to_merge))
        self._commit(
            folders=partition_layers
            | {
                part: [*partition_layers[part][: num_skipped[part]], compacted[part]]
                for part in num_skipped
            }
        )

    def put(self, df: DataFrame) -> DataFrame:
        """Upsert `df` and return the written rows.

        They replace all existing rows with the same keys, unless those have a higher precedence.
        """
        new_layer = self._write_layer(df)
        partition_layers = self._manifest["folders"]
        updated_layers = {
            part: [*partition_layers.get(part, ()), folder]
            for part, folder in new_layer.items()
        }
        if updated_layers:
            self._commit(folders=partition_layers | updated_layers)
        if partitions_to_compact := [
            part for part, layers in updated_layers.items() if len(layers) > MAX_LAYERS
        ]:
            self._compact(partitions_to_compact)
        return self._scan(new_layer.values()).drop(_VERSION)

    def merge(
        self, updates_df: DataFrame, resolve: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Merge updates with the existing rows for their keys and return the merged rows.

        `resolve` receives the union of existing and new rows and returns those to keep, at least
        one per key. If it is insensitive to order and duplicates, the merge is idempotent and can
        be replayed after a failure.
        """
        if not self._manifest["folders"]:
            return self.put(resolve(updates_df))
        with cached(updates_df):
            return self.put(
                resolve(
                    updates_df.unionByName(self.rows_for(updates_df.select(self.keys)))
                )
            )
