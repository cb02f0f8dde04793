"""Sources, triggers and idempotent sinks shared by all streaming jobs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from starmill import schemas
from starmill.functions.names import quoted
from starmill.session import temporary_settings
from starmill.sources import filesystem
from starmill.sources.parquet import COMPRESSION, MICRO_BATCH, VERSIONS_DIR, write_table

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"

_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"

# Unbounded state outgrows the heap. RocksDB keeps it on disk and checkpoints only the changelog.
# Row count tracking for progress metrics is disabled because it costs a lookup on every write.
_LARGE_STATE_SETTINGS = {
    _STATE_STORE: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Stream:
    """Source, target, checkpoint and trigger settings for a streaming job.

    Without ``interval``, the job processes the available data and stops; with one, such as ``"5 minutes"``, it
    keeps running. ``max_files`` limits the files per micro-batch, which helps when catching up on a large backlog.
    """

    spark: SparkSession
    source: str
    target: str
    checkpoint: str
    interval: str | None = None
    max_files: int | None = None

    def read(self, schema: StructType, partition_column: str) -> DataFrame:
        """Read the source as a stream of Parquet files partitioned by ``partition_column``."""
        # Micro-batches return the partition column last, even if no partition existed when the stream started.
        read_schema = StructType(
            sorted(schema, key=lambda field: field.name == partition_column)
        )
        return (
            self._reader(read_schema)
            .parquet(self.source)
            .select(*map(quoted, schema.names))
        )

    def read_file_names(self) -> DataFrame:
        """Stream the ``path`` of each source file without opening the files."""
        files = self._reader(_FILE_SCHEMA).load(
            self.source, "binaryFile", recursiveFileLookup=True
        )
        return files.select("path")

    def read_loads(self, whole: bool = False) -> DataFrame:
        """Read the source as a stream of Bronze loads. Set ``whole`` if a load must not span micro-batches."""
        if whole and self.max_files:
            raise ValueError("this job needs whole loads, which max_files would cut")
        return self.read(schemas.BRONZE_LOADS, "load_id")

    def append(self, rows: DataFrame) -> StreamingQuery:
        """Start a query that appends to the target. The file sink's log provides exactly-once semantics."""
        return self._start(
            rows.writeStream.format("parquet").options(
                path=self.target, compression=COMPRESSION
            )
        )

    def each_batch(
        self,
        rows: DataFrame,
        write_batch: Callable[[DataFrame, int], object],
        large_state: bool = False,
    ) -> StreamingQuery:
        """Start a query that calls ``write_batch`` with each micro-batch's updated rows and 1-based number.

        After a restart, the last call may be replayed with the same rows and number. With ``large_state``, the
        query uses RocksDB unless the session already configures a state store.
        """
        writer = rows.writeStream.outputMode("update").foreachBatch(
            lambda df, batch_id: write_batch(df, batch_id + 1)
        )
        use_rocksdb = large_state and self.spark.conf.get(_STATE_STORE, None) is None
        # A query copies the session config at startup, so a temporary override is enough.
        with temporary_settings(
            self.spark, _LARGE_STATE_SETTINGS if use_rocksdb else {}
        ):
            return self._start(writer)

    def append_batch(
        self, rows: DataFrame, batch_number: int, table_path: str | None = None
    ) -> None:
        """Write a micro-batch to its own partition of the target, or of ``table_path`` within it.

        A replay overwrites the same partition, so the write is idempotent.
        """
        write_table(rows, f"{table_path or self.target}/{MICRO_BATCH}={batch_number}")

    def _reader(self, schema: StructType | str) -> DataStreamReader:
        # Progress is tracked by file name, so a file must not be skipped for having an old modification time.
        reader = self.spark.readStream.schema(schema).option("maxFileAge", "36500d")
        return (
            reader.option("maxFilesPerTrigger", self.max_files)
            if self.max_files
            else reader
        )

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        # A new checkpoint restarts micro-batch numbering, which would overwrite or hide existing data.
        is_new_checkpoint = not filesystem.exists(
            self.spark, f"{self.checkpoint}/metadata"
        )
        data_paths = (self.target, f"{self.target}/{VERSIONS_DIR}/*")
        if is_new_checkpoint and any(
            filesystem.find_first_data_file(self.spark, path) for path in data_paths
        ):
            raise FileExistsError(
                f"{self.target} is not empty, and {self.checkpoint} holds no progress to resume"
            )
        filesystem.make_folder(self.spark, self.target)
        trigger_options = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger_options)
            .start()
        )
