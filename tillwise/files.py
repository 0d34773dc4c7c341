"""Helpers for directory listings and small control files on any Hadoop-compatible file system."""

import json
import re
import uuid
from collections.abc import Sequence
from pathlib import PurePosixPath

from pyspark.sql import SparkSession

# Expected contents of a Spark output directory: data files, batch or month partitions, markers and checksums.
_OUTPUT_GLOB = "{part-*,batch=*,sale_month=*,_*,.*.crc,.spark-staging-*}"


def glob(spark: SparkSession, folder: str, pattern: str) -> list[PurePosixPath]:
    """List the paths under ``folder`` that match a Hadoop glob pattern; empty if ``folder`` does not exist."""
    return [
        PurePosixPath(status.getPath().toString())
        for status in _glob_status(spark, folder, pattern)
    ]


def count(spark: SparkSession, folder: str, pattern: str) -> int:
    """Count the paths that ``glob`` would return. This is cheap even for very large directories."""
    return len(_glob_status(spark, folder, pattern))


def check_safe_to_overwrite(spark: SparkSession, folder: str) -> str:
    """Return ``folder`` if it contains only previous output, else raise, so a mistyped path cannot cause data loss."""
    fs, hadoop_path = _resolve(spark, folder)
    if fs.isFile(hadoop_path) or count(spark, folder, "*") > count(
        spark, folder, _OUTPUT_GLOB
    ):
        raise ValueError(f"{folder} is not an earlier output and will not be replaced")
    return folder


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def write_json(spark: SparkSession, path: str, content: object) -> None:
    """Write a small value, such as model parameters, as one line of JSON. New files are created atomically."""
    fs, hadoop_path = _resolve(spark, path)
    write_path = (
        hadoop_path
        if fs.exists(hadoop_path)
        else hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    )
    stream = fs.create(write_path, True)
    try:
        stream.write(bytearray(json.dumps(content).encode() + b"\n"))
    finally:
        stream.close()
    if write_path is not hadoop_path and not fs.rename(write_path, hadoop_path):
        raise OSError(f"{path} could not be put in place")


def read_json(spark: SparkSession, path: str) -> dict:
    """Read a file written by ``write_json``."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def _glob_status(spark: SparkSession, folder: str, pattern: str) -> Sequence:
    escaped_folder = re.sub(r"([*?\[\]{}\\])", r"\\\1", folder)
    fs, hadoop_path = _resolve(spark, f"{escaped_folder}/{pattern}")
    return fs.globStatus(hadoop_path) or []


def _resolve(spark: SparkSession, path: str) -> tuple:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
