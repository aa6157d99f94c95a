"""Write a stream to tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from nearkin.settings import COMPACT_EVERY
from nearkin.sources.versions import VersionStore

MergeFunction = Callable[[DataFrame], DataFrame]

DEFAULT_BATCHES = 3


class StreamTables:
    """Streaming output tables with one committed version per micro-batch.

    Each batch writes only a delta. Tables with a merge function in `folds` are merged on read and periodically
    compacted into a full snapshot, so that a read never merges more than `compact_every` batches.
    """

    def __init__(
        self,
        store: VersionStore,
        merge_fns: Mapping[str, MergeFunction],
        compact_every: int = COMPACT_EVERY,
    ):
        self.store = store
        self.folds = merge_fns
        self.compact_every = compact_every

    def read(self, name: str) -> DataFrame:
        """Read a table as of the last committed batch."""
        df = self.read_unfolded(name)
        return self.folds[name](df) if name in self.folds else df

    def read_unfolded(self, name: str) -> DataFrame:
        """Read a table without merging, including superseded rows. Filters are pushed down to the file scan."""
        latest = self.store.latest()
        if latest is None:
            raise FileNotFoundError(f"no batch has been published at {self.store.path}")
        versions = (
            range(latest.facts["last_whole"], latest.number + 1)
            if name in self.folds
            else None
        )
        return self.store.read_all(name, latest.schemas[name], versions)

    def commit(self, batch_id: int, tables: Mapping[str, DataFrame]) -> None:
        """Atomically commit a batch to all tables, compacting when due."""
        latest = self.store.latest()
        last_snapshot_id = latest.facts["last_whole"] if latest else batch_id
        if batch_id - last_snapshot_id >= self.compact_every:
            compacted = {
                name: merge(self.read(name).unionByName(tables[name]))
                for name, merge in self.folds.items()
            }
            tables, last_snapshot_id = {**tables, **compacted}, batch_id
        self.store.publish(tables, {"last_whole": last_snapshot_id}, number=batch_id)


class StreamJob:
    """A streaming DataFrame, its micro-batch handler, and the directory for its output tables and checkpoint."""

    def __init__(
        self,
        stream: DataFrame,
        output_dir: str,
        process_batch: Callable[[DataFrame, StreamTables], Mapping[str, DataFrame]],
        merge_fns: Mapping[str, MergeFunction] | None = None,
    ):
        self.stream = stream
        self.folder = output_dir
        self.handle = process_batch
        self.tables = StreamTables(
            VersionStore(stream.sparkSession, f"{output_dir}/tables"), merge_fns or {}
        )

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the query or resume from its checkpoint, with a Spark trigger such as `processingTime="1 minute"`.

        A stateful query keeps the number of shuffle partitions that was configured when it first started.
        """
        writer = self.stream.writeStream.outputMode("update").option(
            "checkpointLocation", f"{self.folder}/progress"
        )
        return (
            (writer.trigger(**trigger) if trigger else writer)
            .foreachBatch(self._write)
            .start()
        )

    def catch_up(self) -> StreamTables:
        """Process all available data, then stop."""
        self.start(availableNow=True).awaitTermination()
        return self.tables

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in self.tables.store.numbers():
            # Already committed before a restart, but the batch must still run to update Spark's state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.tables.commit(batch_id, self.handle(batch_df, self.tables))


def replay(
    df: DataFrame, order_by: str, output_dir: str, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Replay a table as a file stream of about `batches` micro-batches. A resumed job reuses the same files."""
    spark = df.sparkSession
    store = VersionStore(spark, f"{output_dir}/source")
    version = store.latest()
    if version is None:
        n_files = max(df.rdd.getNumPartitions(), 2)
        version = store.publish(
            {"rows": df.repartitionByRange(batches * n_files, order_by)},
            {"files_per_batch": n_files},
        )
    reader = spark.readStream.schema(df.schema).option(
        "maxFilesPerTrigger", version.facts["files_per_batch"]
    )
    return reader.parquet(f"{version.path}/rows")
