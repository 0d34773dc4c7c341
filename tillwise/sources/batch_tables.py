"""Parquet tables with exactly-once batch writes, for incremental and streaming jobs.

A table is partitioned, for example by hash bucket or date. Each batch writes the affected partitions to its own
directory, followed by a numbered commit record. A replayed batch is detected and skipped. An interrupted batch has
no commit record, so it is invisible to readers and is rewritten on retry. A single writer at a time is assumed.

Each commit record tracks the latest commit for every partition. A batch therefore lists only its own directory and
reads only the partitions it requests, regardless of the length of the table's history.
"""

from collections.abc import Collection, Iterator, Sequence
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, pmod, xxhash64

from tillwise import files
from tillwise.operators.joins import semi_join
from tillwise.runtime import (
    materialize,
    get_shuffle_partitions,
    create_literal_df,
    make_unique_name,
)
from tillwise.schemas import cast_to_schema

MAX_LAYERS = 16


class _CommitLog:
    """A table's commit log. In each record, ``heads`` maps every partition to its latest commit and layer count."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._latest = 0
        self._records = {0: {"heads": {}}}

    def __getitem__(self, commit_id: int) -> dict:
        if commit_id not in self._records:
            self._records[commit_id] = files.read_json(
                self.spark, self._record_path(commit_id)
            )
        return self._records[commit_id]

    def latest(self) -> int:
        """Find the latest commit ID by exponential search. Return 0 if there are no commits."""
        step = 1
        while files.exists(self.spark, self._record_path(self._latest + step)):
            self._latest, step = self._latest + step, 2 * step
        while step := step // 2:
            self._latest += step * files.exists(
                self.spark, self._record_path(self._latest + step)
            )
        return self._latest

    def holds(self, batch_id: str | int) -> bool:
        """Return whether the commit claimed by this batch exists and belongs to it."""
        if not files.exists(self.spark, self._claim_path(batch_id)):
            return False
        commit_id = files.read_json(self.spark, self._claim_path(batch_id))["commit"]
        return commit_id <= self.latest() and self[commit_id]["batch"] == str(batch_id)

    def commit(
        self,
        df: DataFrame,
        batch_id: str | int,
        overwrite_partitions: Collection[int] = (),
        **metadata: int,
    ) -> None:
        """Commit ``df``, partitioned by ``part``, as a new layer. It replaces earlier layers in ``overwrite_partitions``."""
        commit_id = self.latest() + 1
        batch_dir = make_unique_name("batch")
        df.write.partitionBy("part").parquet(f"{self.path}/{batch_dir}")
        heads = dict(self[commit_id - 1]["heads"])
        for partition_dir in files.glob(
            self.spark, f"{self.path}/{batch_dir}", "part=*"
        ):
            partition = partition_dir.name.removeprefix("part=")
            heads[partition] = [
                commit_id,
                (
                    1
                    if int(partition) in overwrite_partitions or partition not in heads
                    else heads[partition][1] + 1
                ),
            ]
        files.write_json(self.spark, self._claim_path(batch_id), {"commit": commit_id})
        record = {
            "batch": str(batch_id),
            "folder": batch_dir,
            "heads": heads,
            **metadata,
        }
        files.write_json(self.spark, self._record_path(commit_id), record)

    def layers(self, partitions: Collection[int] | None = None) -> Iterator[str]:
        """Yield the active layer directories of the given partitions, or of all partitions by default."""
        heads = self[self.latest()]["heads"]
        for partition in (
            heads.keys() if partitions is None else heads.keys() & map(str, partitions)
        ):
            commit_id, num_layers = heads[partition]
            for remaining_layers in reversed(range(num_layers)):
                yield f"{self.path}/{self[commit_id]['folder']}/part={partition}"
                commit_id = (
                    remaining_layers and self[commit_id - 1]["heads"][partition][0]
                )

    def read(self, schema: str, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the active layers of the given partitions, or of all partitions by default."""
        paths = list(self.layers(partitions))
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_literal_df(self.spark, [], schema)
        )

    def _record_path(self, commit_id: int) -> str:
        return f"{self.path}/_commits/{commit_id}.json"

    def _claim_path(self, batch_id: str | int) -> str:
        return f"{self.path}/_claims/{quote(str(batch_id), safe='')}.json"


class AppendTable:
    """An append-only table. ``part`` is an optional integer partition expression with a bounded range, such as a day."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, part: Column | None = None
    ):
        self.schema = schema
        self.part = part
        self._commits = _CommitLog(spark, path)

    def holds(self, batch_id: str | int) -> bool:
        """Return whether the batch has been committed."""
        return self._commits.holds(batch_id)

    def append(self, df: DataFrame, batch_id: str | int) -> None:
        """Append ``df`` unless the batch has already been committed."""
        if not self.holds(batch_id):
            typed_df = cast_to_schema(df, self.schema)
            partitioned_df = (
                typed_df.withColumn("part", lit(0))
                if self.part is None
                else _rebalance_by_partition(typed_df, self.part)
            )
            self._commits.commit(partitioned_df, batch_id)

    def read(self, beside: DataFrame | None = None) -> DataFrame:
        """Read all committed batches. If ``beside`` is given, read only the partitions that its rows map to."""
        return self._commits.read(
            self.schema,
            None if beside is None else _collect_partition_ids(beside, self.part),
        )


class KeyedTable:
    """A merge-on-read table with one current row per key, hash-bucketed by the key columns in ``bucket_by``.

    An incoming row replaces the existing one, or is merged with it using the ``combine`` aggregates if given. Only the
    batch's rows are written, sorted by key, as a new layer in their buckets. A bucket that has reached ``max_layers``
    is compacted on its next write. The first batch fixes ``buckets``, which defaults to the shuffle partition count.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        combine: Sequence[Column] = (),
        bucket_by: Sequence[str] = (),
        buckets: int | None = None,
        max_layers: int = MAX_LAYERS,
    ):
        self.schema = schema
        self.key = key
        self.combine = combine
        self.max_layers = max_layers
        self.bucket_by = bucket_by or key
        self._first_buckets = buckets or get_shuffle_partitions(spark)
        self._commits = _CommitLog(spark, path)

    def holds(self, batch_id: str | int) -> bool:
        """Return whether the batch has been committed."""
        return self._commits.holds(batch_id)

    def upsert(self, df: DataFrame, batch_id: str | int) -> None:
        """Upsert ``df`` unless the batch has already been committed. Keys must be unique within the batch."""
        if self.holds(batch_id):
            return
        revision = self._commits.latest()
        updates_df = cast_to_schema(df, self.schema).withColumn(
            "_revision", lit(revision)
        )
        heads = self._commits[revision]["heads"]
        buckets_to_compact = {
            int(bucket)
            for bucket, (_, num_layers) in heads.items()
            if num_layers >= self.max_layers
        }
        if buckets_to_compact:
            updates_df = materialize(updates_df)
            buckets_to_compact &= _collect_partition_ids(updates_df, self._bucket())
            updates_df = self._merged(
                self._rows(buckets_to_compact).unionByName(updates_df)
            ).withColumn("_revision", lit(revision))
        self._commits.commit(
            _rebalance_by_partition(updates_df, self._bucket(), *self.key),
            batch_id,
            buckets_to_compact,
            buckets=self._buckets(),
        )

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the current row for each key, semi-joined to the key columns in ``matching`` if given.

        ``matching`` must include the ``bucket_by`` columns. Only the buckets that its rows map to are read.
        """
        if matching is None:
            return self._merged(self._rows())
        return self._merged(
            semi_join(
                self._rows(_collect_partition_ids(matching, self._bucket())), matching
            )
        )

    def superseded_paths(self) -> list[str]:
        """List the partition directories that reads no longer reference, for a retention policy to expire."""
        commit_log = self._commits
        active_paths = set(self._commits.layers())
        all_paths = files.glob(commit_log.spark, commit_log.path, "batch_*/part=*")
        return sorted(
            {f"{commit_log.path}/{path.parent.name}/{path.name}" for path in all_paths}
            - active_paths
        )

    def _buckets(self) -> int:
        return self._commits[self._commits.latest()].get("buckets", self._first_buckets)

    def _bucket(self) -> Column:
        return pmod(
            xxhash64(*[col(name).cast("string") for name in self.bucket_by]),
            self._buckets(),
        )

    def _rows(self, buckets: Collection[int] | None = None) -> DataFrame:
        return self._commits.read(f"{self.schema}, _revision int", buckets)

    def _merged(self, df: DataFrame) -> DataFrame:
        latest_value_aggs = (
            max_by(name, "_revision").alias(name) for name in df.drop(*self.key).columns
        )
        return cast_to_schema(
            df.groupBy(*self.key).agg(*(self.combine or latest_value_aggs)), self.schema
        )


def _rebalance_by_partition(
    df: DataFrame, partition_expr: Column, *sort_cols: str
) -> DataFrame:
    """Rebalance and sort rows by output partition for writing. Spark splits partitions too large for one task."""
    return (
        df.withColumn("part", partition_expr)
        .hint("rebalance", "part")
        .sortWithinPartitions("part", *sort_cols)
    )


def _collect_partition_ids(df: DataFrame, partition_expr: Column) -> set[int]:
    return {row[0] for row in df.select(partition_expr).distinct().collect()}
