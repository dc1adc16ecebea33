"""Write streams to archive tables with exactly-once semantics."""

import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tillbook.folders import literally
from tillbook.session import configured
from tillbook.sources.store import Archive, StoredTable

# Late rows are always accepted, so state never expires. Store it on disk in RocksDB rather than on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count metric would cost a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Use one state store per join and partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}
# Compact a table's latest batches once a read has to merge more than this many versions.
COMPACT_BEYOND = 32

_STARTING = threading.Lock()


@dataclass(frozen=True)
class AppendOnlyTable:
    """An append-only Parquet directory written by a stream."""

    spark: SparkSession
    folder: str
    schema: StructType

    def read(self) -> DataFrame:
        """Read the rows of all completed micro-batches."""
        return self.spark.read.schema(self.schema).parquet(literally(self.folder))

    def follow(self) -> DataFrame:
        """Read the table as a stream."""
        return self.spark.readStream.schema(self.schema).parquet(literally(self.folder))


@dataclass
class Upkeep:
    """Starts a job's streaming queries, checkpointing them in the archive so they can resume after a restart.

    By default each query processes the available data and stops, which suits scheduled runs. If `every` is set,
    e.g. to `"1 minute"`, the queries keep running and are accessible through `queries`. `state_partitions` is fixed
    on a query's first run; it defaults to `spark.sql.shuffle.partitions`, or to one per core if that is unset.
    """

    archive: Archive
    every: str | None = None
    state_partitions: int | None = None
    queries: list[StreamingQuery] = field(default_factory=list)

    def update(
        self,
        name: str,
        aggregate_df: DataFrame,
        key: Sequence[str],
        keep: Column | None = None,
    ) -> StoredTable:
        """Upsert a streaming aggregate into a table. If `keep` is given, rows that do not satisfy it are removed.

        Each micro-batch writes complete values for the keys it changed, so retries are idempotent.
        """
        table = self.archive.table(name, key)

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            if keep is None:
                table.replace(batch_df)
            else:
                table.replace(batch_df.persist().where(keep), keys=batch_df)
                batch_df.unpersist()
            table.compact(beyond=COMPACT_BEYOND)

        self._start(
            name,
            aggregate_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        )
        return table

    def append(self, name: str, rows: DataFrame) -> AppendOnlyTable:
        """Append each row of a stream to `journals/<name>` exactly once."""
        folder = f"{self.archive.folder}/journals/{name}"
        self._start(
            name,
            rows.writeStream.outputMode("append")
            .format("parquet")
            .option("path", folder),
        )
        return AppendOnlyTable(self.archive.spark, folder, rows.schema)

    def relay(
        self, name: str, rows: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> AppendOnlyTable:
        """Apply `transform` to each micro-batch and append the result to `journals/<name>` for other streams to read.

        Delivery is at-least-once: a batch may be appended twice after a restart, so consumers must tolerate duplicates.
        """
        spark = self.archive.spark
        folder = f"{self.archive.folder}/journals/{name}"
        empty_df = transform(spark.createDataFrame([], rows.schema).limit(0))
        empty_df.write.parquet(folder, mode="ignore")
        self._start(
            name,
            rows.writeStream.foreachBatch(
                lambda batch_df, _: transform(batch_df).write.parquet(folder, "append")
            ),
        )
        return AppendOnlyTable(spark, folder, empty_df.schema)

    def _start(self, name: str, writer: DataStreamWriter) -> None:
        spark = self.archive.spark
        num_partitions = self.state_partitions or spark.conf.get(
            "spark.sql.shuffle.partitions", None
        )
        num_partitions = num_partitions or spark.sparkContext.defaultParallelism
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = writer.trigger(**trigger).option(
            "checkpointLocation", f"{self.archive.folder}/progress/{name}"
        )
        # A streaming query copies the session configuration when it starts.
        with _STARTING, configured(
            spark,
            {**_STATE_SETTINGS, "spark.sql.shuffle.partitions": str(num_partitions)},
        ):
            self.queries.append(writer.start())
        if not self.every:
            self.queries[-1].awaitTermination()
