"""Continuous ingestion of landed invoice CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from tillwise.operators import validation
from tillwise.operators.cleaning import with_total_spend
from tillwise.schemas import SOURCE_LINES_SCHEMA
from tillwise.sources.batch_tables import AppendTable
from tillwise.streaming.base import StreamJob

INGESTED_LINES_SCHEMA = f"file_name string, {SOURCE_LINES_SCHEMA}"
QUARANTINE_SCHEMA = "file_name string, text string, reject_reason string"


class LandingIngestJob(StreamJob):
    """Appends valid lines from ``stream_landed_lines`` to a typed table and quarantines the rest."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.lines = AppendTable(spark, f"{path}/lines", INGESTED_LINES_SCHEMA)
        self.quarantine = AppendTable(spark, f"{path}/quarantine", QUARANTINE_SCHEMA)

    def prepare(self, source_df: DataFrame) -> DataFrame:
        return validation.parse_landed_lines(source_df)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            self.lines.append(validation.get_accepted_lines(batch_df), batch_id)
            self.quarantine.append(validation.get_rejected_lines(batch_df), batch_id)
        finally:
            batch_df.unpersist()

    def ledger(self) -> DataFrame:
        """Return each file's accepted and rejected line counts and the total spend of its accepted lines."""
        return (
            with_total_spend(self.lines.read())
            .unionByName(self.quarantine.read(), allowMissingColumns=True)
            .groupBy("file_name")
            .agg(
                count_if(col("reject_reason").isNull()).alias("accepted"),
                count("reject_reason").alias("rejected"),
                coalesce(F.sum("total_spend"), lit(0))
                .cast("double")
                .alias("total_spend"),
            )
        )
