"""SimHash near-duplicate detection (Charikar, 2002) using a byte-position inverted index with count filtering.

Fingerprints within Hamming distance d match in at least 8 - d of their eight bytes. The index has a posting list
for each byte position and value. Scanning the lists counts the matching bytes per pair; pairs with at least 8 - d
matches become candidates and are verified by exact Hamming distance.

In a single global index, each posting list would hold 1/256 of the corpus, so the index is sharded. A candidate
pair must match in three of the first d + 3 bytes, and there is one shard per combination of three such positions
and their values. A pair is found in the shard of its first three matching bytes, whose posting lists cover the
later positions. Pairs are never materialized as rows: each task reduces them to a union-find forest, and Spark
merges only the forests.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tillwise.llm.arrays import (
    slice_by_budget,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    lengths_to_row_indices,
    run_start_mask,
)
from tillwise.llm.components import connected_components, union_roots
from tillwise.llm.tasks import (
    materialize_to_storage,
    sanitize_text,
    rebatch_by_key,
    with_computed_columns,
)
from tillwise.llm.words import strings_to_bytes, split_words
from tillwise.operators.joins import join_dimension
from tillwise.runtime import make_unique_name

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

# Shards with more fingerprints than this are split into chunks, and each pair of chunks is searched in its own task.
CHUNK_ROWS = 4096

_BYTES = 8
_SHARD_BYTES = 3
_MATCHES_PER_STEP = 1_000_000
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def with_fingerprint(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add a 64-bit SimHash ``fingerprint`` of the full text. A bit is set if over half of the shingle hashes set it.

    Only ASCII letters are lowercased, and every occurrence of a shingle counts. A text shorter than a shingle is
    treated as one shingle. Null texts and texts without words get fingerprint 0.
    """
    return with_computed_columns(
        docs,
        sanitize_text(),
        "fingerprint bigint",
        lambda texts: [_compute_fingerprints(texts, shingle_words)],
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its group.

    Groups are the connected components of fingerprints within Hamming distance ``max_distance``. Texts without
    words form an ordinary group. Duplicate rows are preserved, null ids sort last within a group, and columns
    other than ``doc_id`` and ``text`` are ignored.
    """
    fingerprints = _materialize_fingerprints(docs, shingle_words)
    grouped = _with_group_representative(fingerprints, max_distance, chunk_rows)
    return grouped.select(
        "doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate each group from ``near_duplicate_groups`` to one row with the smallest id, preserving all columns.

    Rows are identified by id and text; ties on both are broken arbitrarily.
    """
    grouped = _with_group_representative(
        _materialize_fingerprints(docs, shingle_words), max_distance, CHUNK_ROWS
    )
    row_hash_col = make_unique_name("row")
    is_leader_col = make_unique_name("leads")
    # Hashes can collide across billions of rows, so the hash only distinguishes rows with the same id.
    is_leader = col("doc_id").eqNullSafe(col("leader.doc_id")) & (
        col("row") == col("leader.row")
    )
    duplicate_keys = materialize_to_storage(
        grouped.groupBy(
            "doc_id", col("row").alias(row_hash_col), is_leader.alias(is_leader_col)
        )
        .count()
        .filter(~col(is_leader_col) | (col("count") > 1))
    )
    flagged = join_dimension(
        docs.withColumn(row_hash_col, _row_hash()),
        duplicate_keys,
        "doc_id",
        row_hash_col,
        uses="count",
    )
    deduplicated = flagged.filter(col(is_leader_col).isNull())
    if not duplicate_keys.filter(is_leader_col).isEmpty():
        deduplicated = deduplicated.unionByName(
            flagged.filter(is_leader_col).dropDuplicates(["doc_id", row_hash_col])
        )
    return deduplicated.drop(row_hash_col, is_leader_col)


def build_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Return (``fingerprint``, ``root``) edges with the same connected components as all pairs within the distance.

    ``fingerprints`` must be distinct. The edge count is linear in the input size, even for dense groups.
    """
    if not 0 <= max_distance < _BYTES:
        raise ValueError(f"max_distance must be from 0 to {_BYTES - 1}")
    shard_bytes = min(_SHARD_BYTES, _BYTES - max_distance - 1)
    layouts = list(combinations(range(max_distance + shard_bytes), shard_bytes))
    first_indexed_byte = np.array(
        [max(positions, default=-1) + 1 for positions in layouts]
    )

    def build_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_key(batches, "cell"):
            cells = np.cumsum(run_start_mask(table["cell"].to_numpy()))
            in_multi_row_cell = np.bincount(cells)[cells] > 1
            hashes = table["fingerprint"].to_numpy()[in_multi_row_cell]
            start_positions = first_indexed_byte[
                table["layout"].to_numpy()[in_multi_row_cell]
            ]
            roots = np.arange(len(hashes))
            for left, right, match_counts in _count_shared_bytes(
                hashes, cells[in_multi_row_cell], start_positions
            ):
                is_candidate = shard_bytes + match_counts >= _BYTES - max_distance
                left = left[is_candidate]
                right = right[is_candidate]
                within_distance = (
                    np.bitwise_count((hashes[left] ^ hashes[right]).view(np.uint64))
                    <= max_distance
                )
                union_roots(roots, left[within_distance], right[within_distance])
            is_non_root = hashes != hashes[roots]
            yield pa.record_batch(
                {"fingerprint": hashes[is_non_root], "root": hashes[roots][is_non_root]}
            )

    entries = _build_index_entries(fingerprints, layouts, chunk_rows)
    return (
        entries.repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(build_partition_edges, "fingerprint bigint, root bigint")
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words, lengths = split_words(pc.ascii_lower(texts))
    word_bytes, offsets = strings_to_bytes(
        pc.binary_join_element_wise(words, *pa.array(["", " "], words.type))
    )
    shingle_counts = np.maximum(lengths - shingle_words + 1, lengths > 0)
    shingle_starts = concat_ranges(lengths_to_offsets(lengths)[:-1], shingle_counts)
    end_offsets = (
        offsets[
            shingle_starts
            + np.repeat(np.minimum(lengths, shingle_words), shingle_counts)
        ]
        - 1
    )
    data = word_bytes.tobytes()
    spans = zip(
        memoryview(offsets[shingle_starts]), memoryview(end_offsets), strict=True
    )
    hashes = np.fromiter(
        (xxh64_intdigest(data[start:end], HASH_SEED) for start, end in spans),
        np.uint64,
        len(shingle_starts),
    )

    bin_offsets = 256 * lengths_to_row_indices(shingle_counts)
    bit_counts = [
        np.bincount(bin_offsets + values, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for values in _bytes_by_position(hashes).T
    ]
    return (
        np.packbits(
            2 * np.hstack(bit_counts) > shingle_counts[:, None],
            axis=1,
            bitorder="little",
        )
        .view("<i8")
        .ravel()
    )


def _bytes_by_position(values: np.ndarray) -> np.ndarray:
    return values.astype("<u8").view(np.uint8).reshape(-1, _BYTES)


def _row_hash() -> Column:
    return xxhash64("doc_id", isnull("text"), "text")


def _materialize_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    hashed_docs = docs.select("doc_id", "text", _row_hash().alias("row"))
    return materialize_to_storage(
        with_fingerprint(hashed_docs, shingle_words).drop("text")
    )


def _with_group_representative(
    fingerprints: DataFrame, max_distance: int, chunk_rows: int
) -> DataFrame:
    """Add the id and row hash of each group's first row as ``leader``. Duplicate fingerprints are indexed once."""
    row_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "row")
    distinct = materialize_to_storage(
        fingerprints.groupBy("fingerprint").agg(
            F.min(row_key).alias("leader"), count("*").alias("copies")
        )
    )
    components = connected_components(
        build_fingerprint_edges(
            distinct.select("fingerprint"), max_distance, chunk_rows
        )
    )
    members = materialize_to_storage(
        distinct.join(components, col("fingerprint") == col("node"), "left")
        .filter(col("node").isNotNull() | (col("copies") > 1))
        .select(
            "fingerprint",
            "leader",
            "copies",
            coalesce("component", "fingerprint").alias("component"),
        )
    )
    leaders = members.groupBy("component").agg(
        F.min("leader").alias("leader"), count("*").alias("members")
    )
    leader_lookup = join_dimension(
        members.drop("leader"), leaders, "component", uses="members"
    ).drop("component")
    return join_dimension(
        fingerprints, leader_lookup, "fingerprint", uses="copies"
    ).withColumn("leader", coalesce("leader", row_key))


def _build_index_entries(
    fingerprints: DataFrame, layouts: list[tuple[int, ...]], chunk_rows: int
) -> DataFrame:
    """Return one row per fingerprint and search ``cell``, which is a shard or a chunk pair of an oversized shard."""
    masks = [
        sum(0xFF << 8 * position for position in positions) for positions in layouts
    ]
    shard_values = array([col("fingerprint").bitwiseAND(mask) for mask in masks])
    entries = fingerprints.select(
        "fingerprint", posexplode(shard_values).alias("layout", "shard")
    )
    oversized_shards = (
        entries.groupBy("layout", "shard").count().filter(col("count") > chunk_rows)
    )
    oversized_shards = oversized_shards.withColumn(
        "chunks", ceil(col("count") / chunk_rows)
    )
    num_chunks = coalesce("chunks", lit(1))
    chunk_id = pmod(xxhash64("fingerprint"), num_chunks)
    cell = xxhash64(
        "layout", "shard", least(chunk_id, "other"), greatest(chunk_id, "other")
    )
    return (
        join_dimension(entries, oversized_shards, "layout", "shard", uses="count")
        .withColumn("other", explode(sequence(lit(0), num_chunks - 1)))
        .select(cell.alias("cell"), "layout", "fingerprint")
    )


def _count_shared_bytes(
    fingerprints: np.ndarray, cells: np.ndarray, start_positions: np.ndarray
) -> Iterator[tuple]:
    """Yield bounded batches of row pairs that share a posting list within a cell, with the number of shared lists."""
    postings_per_row = _BYTES - start_positions
    rows = lengths_to_row_indices(postings_per_row)
    positions = concat_ranges(start_positions, postings_per_row)
    posting_keys = (cells[rows] * _BYTES + positions) * 256 + _bytes_by_position(
        fingerprints
    )[rows, positions]
    order = np.argsort(posting_keys, kind="stable")
    ranks = np.argsort(order)
    sorted_rows = rows[order]
    num_successors = (
        np.searchsorted(posting_keys[order], posting_keys, side="right") - ranks - 1
    )

    posting_offsets = lengths_to_offsets(postings_per_row)
    for batch in slice_by_budget(
        row_sums(num_successors, postings_per_row), _MATCHES_PER_STEP
    ):
        postings = slice(posting_offsets[batch.start], posting_offsets[batch.stop])
        left = np.repeat(rows[postings], num_successors[postings])
        right = sorted_rows[
            concat_ranges(ranks[postings] + 1, num_successors[postings])
        ]
        pairs, match_counts = np.unique(
            left * len(fingerprints) + right, return_counts=True
        )
        yield *np.divmod(pairs, len(fingerprints)), match_counts
