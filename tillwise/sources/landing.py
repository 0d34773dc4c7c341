"""Landing zone I/O for raw invoice CSV files and full extracts of the source table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    replace,
    substr,
    substring,
    substring_index,
    url_decode,
    when,
)

from tillwise import files
from tillwise.runtime import make_unique_name
from tillwise.schemas import CSV_HEADER, SOURCE_COLUMNS, SOURCE_LINES_SCHEMA
from tillwise.sources.tables import create_file_stream_reader

# Multiline CSV files are not splittable, so cap each file at a size that a single task can read.
ROWS_PER_EXTRACT_FILE = 1_000_000

_EXTRACT_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

_FILE_PARTITION_PREFIX = "file_name="


def read_landed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read every line of the files under ``folder`` as ``file_name`` and undecoded ``raw_line``.

    Large files are split across tasks. A file may also arrive as part files in a ``file_name=<name>`` directory.
    """
    return _to_raw_lines(
        spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
    )


def stream_landed_lines(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the lines of incoming files in the same format as ``read_landed_lines``."""
    return _to_raw_lines(
        create_file_stream_reader(spark, files_per_batch).text(folder, lineSep="\n")
    )


def write_extract(lines: DataFrame, folder: str) -> None:
    """Write source lines as UTF-8 CSV files with the source system's header, overwriting the previous extract."""
    renamed_df = lines.select(*SOURCE_COLUMNS).toDF(*CSV_HEADER.split(","))
    writer = renamed_df.write.options(
        maxRecordsPerFile=ROWS_PER_EXTRACT_FILE, **_EXTRACT_CSV_OPTIONS
    )
    writer.csv(
        files.check_safe_to_overwrite(lines.sparkSession, folder), mode="overwrite"
    )


def read_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Read an extract losslessly, parsing an empty field as null and ``""`` as an empty string."""
    # Spark reads both as null unless nullValue is set to a string that never occurs in the data.
    reader = spark.read.schema(SOURCE_LINES_SCHEMA).options(
        nullValue=make_unique_name("null"), **_EXTRACT_CSV_OPTIONS
    )
    return reader.csv(folder, multiLine=True, mode="FAILFAST")


def _to_raw_lines(text_df: DataFrame) -> DataFrame:
    """Extract ``file_name`` and binary ``raw_line``. The text source does not validate encoding, so no bytes are lost."""
    parent_dir = _percent_decode(
        substring_index(substring_index("_metadata.file_path", "/", -2), "/", 1)
    )
    partition_value = when(
        parent_dir.startswith(_FILE_PARTITION_PREFIX),
        substr(parent_dir, lit(len(_FILE_PARTITION_PREFIX) + 1)),
    )
    with_name_df = text_df.withColumn(
        "name", coalesce(partition_value, "_metadata.file_name")
    )
    line = col("value").cast("binary")
    has_trailing_cr = substring(line, -1, 1) == lit(b"\r")
    return with_name_df.select(
        _percent_decode(col("name")).alias("file_name"),
        when(has_trailing_cr, substring(line, 1, octet_length(line) - 1))
        .otherwise(line)
        .alias("raw_line"),
    )


def _percent_decode(name: Column) -> Column:
    """Percent-decode a path component. Unlike form decoding, this does not convert plus signs to spaces."""
    return when(
        name.contains("%"), url_decode(replace(name, lit("+"), lit("%2B")))
    ).otherwise(name)
