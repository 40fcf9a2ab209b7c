"""A log-structured Parquet table whose ingestion cost scales with the size of each delivery."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from panelrisk import storage
from panelrisk.frames import create_local_df, union_by_name
from panelrisk.operators.joins import Lookup

_PREFIX = "deliveries-"


class _LogSegment(NamedTuple):
    first: int
    last: int


@dataclass(frozen=True)
class DeliveryLog:
    """A single-writer log of segments, each a folder that holds a range of deliveries.

    Without a ``key``, the log is append-only. With one, ``combine`` must reduce rows to one per
    key regardless of how they are batched, and reads apply it to the keys found in newer segments
    (merge-on-read).

    A segment is compacted with all newer ones once their total size reaches its own. This keeps
    the segment count low and the total size under twice that of the first segment, and each row is
    rewritten only a logarithmic number of times. Every segment is published atomically.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str] = ()
    combine: Callable[[DataFrame], DataFrame] | None = None
    partition_by: Sequence[str] = ()

    def add(self, df: DataFrame, delivery_no: int | None = None) -> None:
        """Append a delivery, skipping it if its zero-based ``delivery_no`` is already stored."""
        segments = self._live_parts()
        next_delivery_no = segments[-1].last + 1 if segments else 0
        delivery_no = next_delivery_no if delivery_no is None else delivery_no
        if delivery_no >= next_delivery_no:
            self._publish(
                _LogSegment(delivery_no, delivery_no), df.select(*self.schema.names)
            )
        self._compact()

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        segment_dfs = [self._rows(segment) for segment in self._live_parts()]
        if not self.key or len(segment_dfs) < 2:
            return union_by_name(
                segment_dfs or [create_local_df(self.spark, [], self.schema)]
            )

        base_df = segment_dfs[0]
        updates_df = union_by_name(segment_dfs[1:])
        updated_keys = Lookup(updates_df.select(*self.key).distinct())
        if not updated_keys.is_small:
            return self.combine(union_by_name(segment_dfs)).select(*self.schema.names)
        # Checkpoint these rows: ``combine`` may read them twice, and finding them is a full scan.
        versions_df = union_by_name(
            [updated_keys.join_to(base_df, self.key, "left_semi"), updates_df]
        )
        merged_df = self.combine(storage.checkpoint(versions_df))
        unchanged_df = updated_keys.join_to(base_df, self.key, "left_anti")
        return union_by_name([unchanged_df, merged_df]).select(*self.schema.names)

    def superseded(self) -> list[str]:
        """List obsolete segment folders. The table's owner must delete those from earlier runs."""
        live_segments = self._live_parts()
        return [
            self._folder(segment)
            for segment in self._parts()
            if segment not in live_segments
        ]

    def _compact(self) -> None:
        segments = self._live_parts()
        sizes = [
            storage.get_folder_size_bytes(self.spark, self._folder(segment))
            for segment in segments
        ]
        eligible_indices = (
            i for i in range(len(segments) - 1) if sizes[i] <= sum(sizes[i + 1 :])
        )
        if to_compact := segments[next(eligible_indices, len(segments)) :]:
            self._publish(
                _LogSegment(to_compact[0].first, to_compact[-1].last),
                union_by_name(map(self._rows, to_compact)),
            )
            for segment in to_compact:
                storage.retire(self.spark, self._folder(segment))

    def _publish(self, segment: _LogSegment, df: DataFrame) -> None:
        output_df = (
            self.combine(df) if self.key else df.hint("rebalance", *self.partition_by)
        )
        writer = output_df.write.partitionBy(list(self.partition_by))
        storage.publish_atomically(self.spark, self._folder(segment), writer.parquet)

    def _rows(self, segment: _LogSegment) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self._folder(segment))[
            self.schema.names
        ]

    def _parts(self) -> list[_LogSegment]:
        suffixes = storage.list_folder_suffixes(self.spark, self.path, _PREFIX)
        return [_LogSegment(*map(int, suffix.split("-"))) for suffix in suffixes]

    def _live_parts(self) -> list[_LogSegment]:
        live_segments: list[_LogSegment] = []
        for segment in sorted(
            self._parts(), key=lambda segment: (segment.first, -segment.last)
        ):
            if not live_segments or segment.first > live_segments[-1].last:
                live_segments.append(segment)
        return live_segments

    def _folder(self, segment: _LogSegment) -> str:
        return f"{self.path}/{_PREFIX}{segment.first:06d}-{segment.last:06d}"
