"""A versioned Parquet table that stays readable while its partitions are overwritten."""

import json
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from panelrisk import storage
from panelrisk.frames import create_local_df, union_by_name

Partition = int | str

_VERSION_PREFIX = "version-"
_INDEX_FILE = "_partitions.json"


@dataclass(frozen=True)
class VersionedTable:
    """A single-writer table that commits each change as a numbered version folder.

    Each version holds only the partitions it overwrote, plus a small index mapping every partition
    to its current version. Spark's built-in overwrite deletes before it renames; here an
    interrupted write leaves the previous version intact. Versions that the index no longer
    references are cleaned up with ``storage.retire``.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: str

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the current rows of ``partitions`` (default: all), pruning all other partitions."""
        _, index = self._current()
        partitions_by_version: dict[int, list[Partition]] = {}
        for partition, version in index.items():
            if partitions is None or partition in partitions:
                partitions_by_version.setdefault(version, []).append(partition)
        if not partitions_by_version:
            return create_local_df(self.spark, [], self.schema)
        return union_by_name(
            self.spark.read.schema(self.schema)
            .parquet(self._folder(version))
            .filter(col(self.partition_by).isin(values))
            .select(*self.schema.names)
            for version, values in partitions_by_version.items()
        )

    def replace(self, rows: DataFrame, partitions: Collection[Partition]) -> None:
        """Overwrite ``partitions`` with ``rows``. Listed partitions with no new rows become empty."""
        version, previous_index = self._current()
        index = previous_index | dict.fromkeys(partitions, version + 1)

        def write_version(folder: str) -> None:
            rows.select(*self.schema.names).write.partitionBy(
                self.partition_by
            ).parquet(folder)
            storage.write_text(
                self.spark, f"{folder}/{_INDEX_FILE}", json.dumps(list(index.items()))
            )

        storage.publish_atomically(self.spark, self._folder(version + 1), write_version)
        for obsolete_version in set(previous_index.values()) - set(index.values()):
            storage.retire(self.spark, self._folder(obsolete_version))

    def _current(self) -> tuple[int, dict[Partition, int]]:
        versions = storage.list_folder_numbers(self.spark, self.path, _VERSION_PREFIX)
        if not versions:
            return 0, {}
        index_json = storage.read_text(
            self.spark, f"{self._folder(versions[-1])}/{_INDEX_FILE}"
        )
        return versions[-1], dict(json.loads(index_json))

    def _folder(self, version: int) -> str:
        return f"{self.path}/{_VERSION_PREFIX}{version:06d}"
