"""Streaming job that responds to customer segment lookup requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, to_date, unix_date

from tillwise.functions.times import truncate_to_hour
from tillwise.operators.segments import prepare_segment_lookup
from tillwise.runtime import materialize
from tillwise.sources.batch_tables import AppendTable
from tillwise.streaming.base import StreamJob

RESPONSES_SCHEMA = (
    "request_id bigint, requested_at timestamp_ntz, customer_id bigint, segment int"
)


class SegmentLookupJob(StreamJob):
    """Appends one response per request, deduplicating retries regardless of how late they arrive.

    Requests are deduplicated against stored responses, which avoids unbounded streaming state. A retry has the same
    timestamp as the original request, so responses are partitioned by day and only the days in a micro-batch are read.
    """

    def __init__(self, spark: SparkSession, path: str, labels_df: DataFrame):
        super().__init__(spark, path)
        self._with_segments = prepare_segment_lookup(labels_df)
        self.answers = AppendTable(
            spark,
            f"{path}/answers",
            RESPONSES_SCHEMA,
            unix_date(to_date("requested_at")),
        )

    def prepare(self, source_df: DataFrame) -> DataFrame:
        return source_df.select("request_id", "requested_at", "customer_id")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        requests_df = materialize(batch_df.dropDuplicates(["request_id"]))
        new_requests_df = requests_df.join(
            self.answers.read(beside=requests_df), "request_id", "left_anti"
        )
        self.answers.append(self._with_segments(new_requests_df), batch_id)

    def hourly_counts(self) -> DataFrame:
        """Return request counts per hour and segment. Segment -1 indicates unknown customers."""
        by_hour = self.answers.read().groupBy(
            truncate_to_hour(col("requested_at")).alias("hour_start"), "segment"
        )
        return by_hour.agg(count("*").alias("requests"))
