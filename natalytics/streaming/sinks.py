"""Write streams to stored tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from natalytics.functions.columns import ColumnOrName
from natalytics.session import set_defaults
from natalytics.sources.scratch import new_scratch_path, scratch_scope
from natalytics.sources.stored import StoredTable

# Aggregation state holds one row per key, so use RocksDB to keep it on disk instead of on the executor heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamRun:
    """Manage a streaming job's checkpoint and tables, stored under ``output`` or in scratch space by default.

    If ``every`` is set to a trigger interval, such as '1 minute', the job polls for new files until stopped.
    Otherwise, it processes all available data and terminates.
    """

    def __init__(
        self, spark: SparkSession, output: str | None, every: str | None = None
    ) -> None:
        self.spark = spark
        self.output = output or new_scratch_path(spark, "stream")
        self._trigger = {"processingTime": every} if every else {"availableNow": True}
        self._tables: list[StoredTable] = []

    def table(
        self,
        name: str,
        schema: StructType | str | None = None,
        key: Sequence[str] = (),
        place: ColumnOrName | None = None,
    ) -> StoredTable:
        """Open a table for this job and register it for compaction between micro-batches to limit its segment count."""
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        table = StoredTable(
            self.spark,
            f"{self.output}/{name}",
            key,
            schema,
            place=place,
            sole_writer=True,
        )
        self._tables.append(table)
        return table

    def consume(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, str], None],
        output_mode: str = "append",
    ) -> None:
        """Run the stream, calling ``process_batch`` with each new micro-batch and its idempotency tag.

        An interrupted micro-batch is replayed with the same tag. Writing with that tag ensures that each
        stored table commits the micro-batch exactly once.
        """

        def run_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                process_batch(batch_df, f"batch-{batch_id}")
            for table in self._tables:
                table.tidy()

        set_defaults(self.spark, _STATE_STORE_SETTINGS)
        writer = stream_df.writeStream.outputMode(output_mode).option(
            "checkpointLocation", f"{self.output}/_progress"
        )
        writer.foreachBatch(run_batch).trigger(
            **self._trigger
        ).start().awaitTermination()

    def keep_current(
        self, name: str, stream_df: DataFrame, key: Sequence[str]
    ) -> DataFrame:
        """Upsert the updates from a streaming aggregation into a table with the same ``key``."""
        table = self.table(name, stream_df.schema, key)

        def upsert_batch(batch_df: DataFrame, tag: str) -> None:
            if table.tag == tag:
                # Spark commits a micro-batch's state only if the micro-batch is fully consumed.
                batch_df.write.format("noop").mode("append").save()
            table.add(batch_df, tag)

        self.consume(stream_df, upsert_batch, "update")
        return table.read()
