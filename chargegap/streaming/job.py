"""Shared streaming job infrastructure: a file source, a checkpoint, and tables versioned by batch.

Spark's checkpoint records which files belong to each micro-batch. A job's tables use the batch ID
as their version and are built from earlier versions only, so replaying a batch after a restart
is idempotent. There are no watermarks, so late records are never dropped.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from chargegap.operators.lookups import broadcast_if_small
from chargegap.session import temporary_settings
from chargegap.sources import filesystem, tables
from chargegap.sources.versioned import VersionedTable

_COALESCE_CACHED = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
# The monitors keep deduplication state for every distinct row, too much for the executor heaps.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and micro-batch size limits for a file stream.

    With an ``interval`` such as "1 minute" the query runs indefinitely; otherwise it stops after
    processing the available data. A backlog is split into micro-batches of ``files_per_batch``
    files if set, and of about ``bytes_per_batch`` bytes otherwise.
    """

    interval: str | None = None
    files_per_batch: int | None = None
    bytes_per_batch: int = 64 * 2**30


class StreamJob(ABC):
    """Base class for jobs that stream Parquet files into tables under ``output``."""

    source_schema: ClassVar[StructType]
    output_mode: ClassVar[str] = "append"

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.spark = spark
        self.output = str(output)

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""

    @abstractmethod
    def condense(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Reduce a micro-batch to the rows that are cached and passed to ``process``."""

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Apply a reduced micro-batch to the tables; must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the published table as of the last completed micro-batch."""

    def start(
        self,
        source: str,
        trigger_config: TriggerConfig = TriggerConfig(),
        export_csv: bool = False,
    ) -> StreamingQuery:
        """Start streaming the file or folder ``source``, resuming from the job's checkpoint.

        With ``export_csv``, every micro-batch also overwrites ``latest.csv``, a full export of the
        published table for dashboard tools.
        """

        def on_batch(batch: DataFrame, batch_id: int) -> None:
            self._process_cached(batch, batch_id)
            if export_csv:
                tables.write_table(
                    self.result(), filesystem.child(self.output, "latest.csv")
                )

        trigger = (
            {"processingTime": trigger_config.interval}
            if trigger_config.interval
            else {"availableNow": True}
        )
        writer = (
            self.prepare(self._read(str(source), trigger_config))
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", filesystem.child(self.output, "checkpoint"))
            .foreachBatch(on_batch)
            .trigger(**trigger)
        )
        with temporary_settings(self.spark, _ROCKSDB_STATE_SETTINGS):
            return writer.start()

    def run(
        self,
        source: str,
        trigger_config: TriggerConfig = TriggerConfig(),
        export_csv: bool = False,
    ) -> DataFrame:
        """Run until the query terminates, and return the published table."""
        self.start(source, trigger_config, export_csv).awaitTermination()
        return self.result()

    def table(
        self, name: str, schema: StructType, key: Sequence[str] = ()
    ) -> VersionedTable:
        """Return the versioned table ``name`` under the job's output folder."""
        return VersionedTable(
            self.spark, filesystem.child(self.output, name), schema, key
        )

    def _read(self, source: str, trigger_config: TriggerConfig) -> DataFrame:
        # By default Spark skips files more than a week older than the newest file.
        reader = self.spark.readStream.schema(self.source_schema).option(
            "maxFileAge", "36500d"
        )
        if trigger_config.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", trigger_config.files_per_batch)
        else:
            reader = reader.option("maxBytesPerTrigger", trigger_config.bytes_per_batch)
        if filesystem.is_file(self.spark, source):
            # The file source accepts a folder or a glob pattern, but not a plain file path.
            folder, slash, name = source.rpartition("/")
            source = f"{folder}{slash}{{{name}}}"
        return reader.parquet(source)

    def _process_cached(self, batch: DataFrame, batch_id: int) -> None:
        # The batch has its own session. Without this setting, even a tiny batch would be
        # cached, and then written, with the full number of shuffle partitions.
        batch.sparkSession.conf.set(_COALESCE_CACHED, True)
        reduced_batch = self.condense(batch, batch_id).persist()
        try:
            self.process(reduced_batch, batch_id)
        finally:
            reduced_batch.unpersist()


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first micro-batch containing it; requires update mode.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task, whereas an aggregation
    combines them before the shuffle. A row is new if it has been seen with only one batch timestamp.
    """
    return (
        stream.withColumn("_batch_time", current_timestamp())
        .groupBy(*stream.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def lookup_stored_rows(
    table: VersionedTable, batch: DataFrame, keys: Sequence[str], batch_id: int
) -> DataFrame:
    """Return the rows stored before this batch whose ``keys`` appear in the batch."""
    if batch_id == 0:
        return table.read(before=0)
    return table.read(
        before=batch_id, among=broadcast_if_small(batch.select(*keys).distinct())
    )


class IncrementalAggregationJob(StreamJob):
    """A job that aggregates ``deduplicate_stream`` output per key into its ``tallies`` table.

    Only the keys present in a batch are looked up and upserted.
    """

    output_mode = "update"
    # Columns aggregated with max instead of sum.
    maxima: ClassVar[tuple[str, ...]] = ()
    tallies: VersionedTable

    def condense(self, batch: DataFrame, batch_id: int) -> DataFrame:
        return self._added_up(batch)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        existing = lookup_stored_rows(self.tallies, batch, self.tallies.key, batch_id)
        self.tallies.upsert(
            self._added_up(existing.unionByName(batch)), batch_id, batch.count()
        )

    def _added_up(self, df: DataFrame) -> DataFrame:
        aggregations = [
            (F.max if name in self.maxima else F.sum)(name).alias(name)
            for name in self.tallies.schema.names
            if name not in self.tallies.key
        ]
        return df.groupBy(*self.tallies.key).agg(*aggregations)
