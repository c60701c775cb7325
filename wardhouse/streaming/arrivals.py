"""Read an extract's files as a stream and pass each micro-batch to a load function.

Spark's checkpoint tracks processed files and replays a batch if the job stopped before committing
it. Every load function used here is idempotent and skips rows it has already stored, so each row
takes effect exactly once.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from wardhouse.plans.tables import Table
from wardhouse.plans.warehouse import Warehouse
from wardhouse.sources.extracts import Extracts
from wardhouse.sources.schemas import SourceTable
from wardhouse.storage.folders import scratch_scope

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_REPORT_INTERVAL_SECONDS = 10


@dataclass(frozen=True)
class Arrivals:
    """Source location, trigger and batching options for a file stream.

    Attributes:
        landing_dir: Directory to monitor. Defaults to the extract's path in the source directory.
        every: Trigger interval, such as '5 minutes'. If unset, the job processes the available
            files and returns, which suits scheduled runs.
        files_per_batch: Maximum files per micro-batch, oldest first. Unlimited by default.
        state_partitions: Number of state store partitions, fixed permanently when the stream first starts.
            Each partition writes files in every batch. Defaults to the number of shuffle partitions.
    """

    landing_dir: str | None = None
    every: str | None = None
    files_per_batch: int | None = None
    state_partitions: int | None = None

    def read(self, source: Extracts, table: SourceTable) -> DataFrame:
        """Read an extract as a streaming DataFrame with its declared schema."""
        reader = source.spark.readStream.schema(table.columns)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # Use a glob so that the extract's path can be either a single file or a directory.
        return reader.parquet(
            self.landing_dir or f"{source.folder}/{{{table.name}}}.parquet"
        )

    def follow(
        self,
        stream_df: DataFrame,
        warehouse: Warehouse,
        table: Table,
        load_batch: Callable[[DataFrame], object],
        report: Callable[[StreamingQueryProgress], None] | None = None,
    ) -> None:
        """Run the stream, passing each batch of new or updated rows to `load_batch` and its progress to `report`.

        Scratch tables created by `load_batch` are cleaned up at the end of each batch.
        """

        def process_batch(batch_df: DataFrame, _: int) -> None:
            with scratch_scope():
                load_batch(batch_df)

        writer = (
            stream_df.writeStream.outputMode("update")
            .option("checkpointLocation", f"{warehouse.folder}/streams/{table.name}")
            .foreachBatch(process_batch)
            .trigger(
                **(
                    {"processingTime": self.every}
                    if self.every
                    else {"availableNow": True}
                )
            )
        )
        query = self._start(writer, stream_df.sparkSession)
        terminated, last_reported_batch_id = False, -1
        try:
            while not terminated:
                terminated = query.awaitTermination(_REPORT_INTERVAL_SECONDS)
                for progress in query.recentProgress if report else ():
                    if (
                        progress.numInputRows
                        and progress.batchId > last_reported_batch_id
                    ):
                        report(progress)
                        last_reported_batch_id = progress.batchId
        finally:
            query.stop()

    def _start(self, writer: DataStreamWriter, spark: SparkSession) -> StreamingQuery:
        if self.state_partitions is None:
            return writer.start()
        # A streaming query copies the session config at startup, so the setting can be restored afterward.
        original_partitions = spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)
        spark.conf.set(_SHUFFLE_PARTITIONS_SETTING, self.state_partitions)
        try:
            return writer.start()
        finally:
            spark.conf.set(_SHUFFLE_PARTITIONS_SETTING, original_partitions)


CATCH_UP = Arrivals()
