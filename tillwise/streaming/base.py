"""Base class for streaming jobs with an output directory, a checkpoint and an idempotent micro-batch handler."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwise import files


class StreamJob(ABC):
    """A streaming job that writes to tables under ``path``.

    On restart, Spark replays the uncommitted micro-batch with the same batch ID and the tables skip IDs they
    have already committed, giving exactly-once semantics. No job sets a watermark, so late rows are kept.

    Batch IDs restart from 0 if the ``progress`` checkpoint is lost, which would cause new rows to be skipped. To
    prevent this, the query ID is recorded alongside the tables and no other query may write to them.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def start(
        self, source_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``, or with ``availableNow`` if none is given."""
        owner_path = f"{self.path}/stream.json"
        if self._stream_id(owner_path) not in (
            None,
            self._stream_id(f"{self.path}/progress/metadata"),
        ):
            raise ValueError(
                f"the progress of the stream that fed {self.path} is lost; restore it or use a new folder"
            )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if not files.exists(self.spark, owner_path):
                files.write_json(
                    self.spark,
                    owner_path,
                    {"id": self._stream_id(f"{self.path}/progress/metadata")},
                )
            self.store(batch_df, batch_id)

        writer = (
            self.prepare(source_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(process_batch)
        )
        writer = (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        )
        return writer.option("checkpointLocation", f"{self.path}/progress").start()

    def run(self, source_df: DataFrame, trigger_interval: str | None = None) -> None:
        """Start the query and block until it has caught up or, given a trigger interval, until it is stopped."""
        self.start(source_df, trigger_interval).awaitTermination()

    @abstractmethod
    def prepare(self, source_df: DataFrame) -> DataFrame:
        """Apply the job's transformations to the source stream."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the transformed stream. Implementations must be idempotent."""

    def _stream_id(self, path: str) -> str | None:
        return (
            files.read_json(self.spark, path)["id"]
            if files.exists(self.spark, path)
            else None
        )
