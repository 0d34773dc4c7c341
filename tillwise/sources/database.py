"""Read and write relational tables over JDBC."""

from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from itertools import pairwise
from typing import Literal

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, percentile
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from tillwise.runtime import make_scratch_path, make_unique_name

JDBC_URL_KEY = "spark.tillwise.jdbcUrl"
JDBC_BATCH_SIZE = 10_000
MAX_LOAD_ATTEMPTS = 3

_TEMPORAL_TYPES = (TimestampNTZType, TimestampType, DateType)
_EPOCH = datetime(1970, 1, 1)


@dataclass(frozen=True)
class Database:
    """A database defined by a JDBC URL, extra options such as credentials, and a concurrent connection limit."""

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16

    @classmethod
    def configured(cls, spark: SparkSession) -> "Database":
        """Return the database configured in ``spark.tillwise.jdbcUrl``."""
        if url := spark.conf.get(JDBC_URL_KEY, None):
            return cls(url)
        raise ValueError(
            f"set {JDBC_URL_KEY} to a database that all executors can reach"
        )

    @classmethod
    def configured_or_embedded(cls, spark: SparkSession) -> "Database":
        """Return the configured database, falling back to a new embedded Derby database.

        An embedded database is visible to only one process, so the fallback applies only in local mode.
        """
        if (
            spark.conf.get(JDBC_URL_KEY, None)
            or spark.sparkContext.master.partition("[")[0] != "local"
        ):
            return cls.configured(spark)
        db_path = make_scratch_path(spark, "database")
        if not db_path.startswith("file:"):
            return cls(
                f"jdbc:derby:memory:{make_unique_name('database')};create=true",
                connections=2,
            )
        db_path = db_path.removeprefix("file:")
        spark._jvm.System.setProperty("derby.stream.error.file", f"{db_path}.log")
        return cls(f"jdbc:derby:{db_path};create=true", connections=2)

    def load(
        self,
        df: DataFrame,
        table: str,
        mode: Literal["replace", "append"],
        column_types: str | None = None,
    ) -> None:
        """Bulk-load ``df``, creating the table if needed.

        Column types come from ``column_types``, falling back to the DataFrame's schema, where strings map to the
        database's unbounded text type. Appends are atomic: rows are written to a staging table and then
        inserted into the target in a single statement.
        """
        if mode not in ("replace", "append"):
            raise ValueError(f"the mode must be replace or append, not {mode}")
        if mode == "replace":
            self._fill(df, table, column_types)
            return
        spark = df.sparkSession
        staging_table = make_unique_name("staging")
        self._writer(df.limit(0), table, column_types).save(mode="append")
        self._fill(
            df.select(*self._reader(spark, table).load().columns),
            staging_table,
            column_types,
        )
        try:
            self._execute(spark, f"INSERT INTO {table} SELECT * FROM {staging_table}")
        finally:
            self._execute(spark, f"DROP TABLE {staging_table}")

    def read(
        self, spark: SparkSession, table: str, split_by: str | None = None
    ) -> DataFrame:
        """Read a full table in similarly sized partitions, split at the quantiles of a temporal or numeric column.

        ``split_by`` defaults to the first temporal column, then the first numeric one; a table with neither is read
        over a single connection. Nulls get their own partition. ``split_by`` is passed to the database verbatim, so
        quote it if it is case-sensitive. Avoid skewed columns, such as one dominated by the anonymous customer ID.
        """
        split_col = split_by or self._default_split(spark, table)
        if split_col is None:
            return self._reader(spark, table).load()
        predicates = [f"{split_col} IS NULL"]
        for lower, upper in pairwise(
            [None, *self._quantiles(spark, table, split_col), None]
        ):
            bounds = [
                f"{split_col} {op} {value}"
                for op, value in ((">", lower), ("<=", upper))
                if value
            ]
            predicates.append(" AND ".join(bounds) or f"{split_col} IS NOT NULL")
        return spark.read.jdbc(
            self.url, table, predicates=predicates, properties=self._read_options()
        )

    def _default_split(self, spark: SparkSession, table: str) -> str | None:
        schema = self._reader(spark, table).load().schema
        candidates = [
            col.name
            for types in (_TEMPORAL_TYPES, NumericType)
            for col in schema
            if isinstance(col.dataType, types)
        ]
        dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        return dialect.quoteIdentifier(candidates[0]) if candidates else None

    def _quantiles(self, spark: SparkSession, table: str, column: str) -> list[str]:
        """Return a column's distinct quantiles as ascending SQL literals. Value counts are pushed down to the database."""
        counts_query = f"(SELECT {column} AS split_value, COUNT(*) AS frequency FROM {table} GROUP BY {column}) counted"
        counts_df = self._reader(spark, counts_query).load().toDF("value", "frequency")
        data_type = counts_df.schema["value"].dataType
        value = F.col("value")
        if isinstance(data_type, _TEMPORAL_TYPES):
            value = (
                value.cast("timestamp_ntz")
                - lit(_EPOCH.isoformat()).cast("timestamp_ntz")
            ).cast("bigint")
        elif not isinstance(data_type, NumericType):
            raise ValueError(f"{column} is neither a time nor a number")
        num_partitions = max(self.connections - 1, 2)
        probabilities = [i / num_partitions for i in range(1, num_partitions)]
        quantiles = counts_df.agg(
            percentile(value, probabilities, F.col("frequency").cast("bigint"))
        ).first()[0]
        boundaries = sorted(set(quantiles or ()))
        if not isinstance(data_type, _TEMPORAL_TYPES):
            return [repr(boundary) for boundary in boundaries]
        escape_template = (
            "{{d '{:%Y-%m-%d}'}}"
            if isinstance(data_type, DateType)
            else "{{ts '{:%Y-%m-%d %H:%M:%S}'}}"
        )
        return [
            escape_template.format(_EPOCH + timedelta(seconds=boundary))
            for boundary in boundaries
        ]

    def _fill(self, df: DataFrame, table: str, column_types: str | None) -> None:
        """Overwrite a table, retrying on a row count mismatch: a task lost after committing is rerun and writes duplicates."""
        expected_count = df.count()
        for _ in range(MAX_LOAD_ATTEMPTS):
            self._writer(df, table, column_types).save(mode="overwrite")
            (loaded_count,) = self._summary(
                df.sparkSession, table, "COUNT(*) AS loaded"
            )
            if loaded_count == expected_count:
                return
        raise RuntimeError(
            f"{table} holds {loaded_count} rows instead of {expected_count} after {MAX_LOAD_ATTEMPTS} loads"
        )

    def _summary(self, spark: SparkSession, table: str, aggregates: str) -> Row:
        return (
            self._reader(spark, f"(SELECT {aggregates} FROM {table}) summary")
            .load()
            .first()
        )

    def _execute(self, spark: SparkSession, statement: str) -> None:
        properties = spark._jvm.java.util.Properties()
        properties.update(self.options)
        with closing(
            spark._jvm.java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.createStatement().executeUpdate(statement)

    def _read_options(self) -> dict[str, str]:
        return {
            **self.options,
            "fetchsize": str(JDBC_BATCH_SIZE),
            "preferTimestampNTZ": "true",
        }

    def _reader(self, spark: SparkSession, table: str) -> DataFrameReader:
        return spark.read.format("jdbc").options(
            **self._read_options(), url=self.url, dbtable=table
        )

    def _writer(
        self, df: DataFrame, table: str, column_types: str | None
    ) -> DataFrameWriter:
        writer = df.write.format("jdbc").options(
            **self.options, url=self.url, dbtable=table
        )
        writer = writer.options(
            batchsize=JDBC_BATCH_SIZE, numPartitions=self.connections
        )
        return (
            writer.option("createTableColumnTypes", column_types)
            if column_types
            else writer
        )
