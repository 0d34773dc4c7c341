"""Mixing sources to target weights by weighted sampling without replacement (Efraimidis and Spirakis, 2006).

A source whose target exceeds its size is first repeated for as many full epochs as fit. To fill the remaining budget,
each document gets an exponentially distributed key divided by its quality weight. A source's documents are sorted by
key and selected while their cumulative size stays within the budget, which favours higher-quality documents.

To avoid sorting a whole source in one task, the search runs coarse to fine: the cumulative sum is computed over key
buckets, then over finer buckets within the one that exhausts the budget, and finally over the documents in that
bucket. The result is one cutoff key per source.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    log,
    log2,
    nanvl,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillwise.llm.arrays import lengths_to_offsets, row_sums, run_start_mask
from tillwise.llm.tasks import (
    materialize_to_storage,
    sanitize_text,
    with_computed_columns,
)
from tillwise.llm.words import Words
from tillwise.runtime import collect_bounded, create_literal_df, make_unique_name

# Source weights are configuration, so the source list is held in driver memory. Exceeding this limit is an error.
MAX_SOURCES = 100_000
MIN_WEIGHT = 0.01

# Bucket resolutions, coarse to fine. For any weights, a finest bucket holds about 1 in 2 million of a source's documents.
_BANDS_PER_DOUBLING = (2**3, 2**11, 2**19)

Source = str | None
SourceWeights = Mapping[Source, float]


def with_size_and_weight(
    docs: DataFrame, size: str = "size", weight: str = "weight"
) -> DataFrame:
    """Add each text's full word count and a cheap heuristic quality weight, for use when no better one is available.

    The weight is the fraction of words that are alphabetic, ignoring trailing punctuation, and differ from the
    preceding word. A null text has size 0 and weight 0. Existing columns with the same names are replaced.
    """

    def compute_size_and_weight(texts: pa.Array) -> list[np.ndarray]:
        words = Words.of(texts)
        is_alpha = pc.utf8_is_alpha(pc.ascii_rtrim(words.distinct, ".,;:")).to_numpy(
            zero_copy_only=False
        )
        is_run_start = run_start_mask(words.codes)
        is_run_start[lengths_to_offsets(words.lengths)[:-1][words.lengths > 0]] = True
        return [
            words.lengths,
            row_sums(is_alpha[words.codes] & is_run_start, words.lengths)
            / np.maximum(words.lengths, 1),
        ]

    return with_computed_columns(
        docs,
        sanitize_text(),
        f"`{size}` bigint, `{weight}` double",
        compute_size_and_weight,
    )


def round_robin_weights(*weights: float) -> Callable[[Sequence[Source]], SourceWeights]:
    """Return a function that assigns the weights to a sequence of sources in round-robin order."""
    return lambda sources: dict(zip(sources, cycle(weights)))


def allocate_source_budgets(
    sizes: Mapping[Source, int],
    weights: SourceWeights,
    total: Fraction,
    max_epochs: int,
) -> dict[Source, Fraction]:
    """Split ``total`` by weight, capping each source at ``max_epochs`` times its size and redistributing the excess."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("the weight of a source must not be negative")
    targets = dict.fromkeys(sizes, Fraction(0))
    active_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    remaining_weight = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda name: sizes[name] / active_weights[name]
    ):
        targets[source] = min(
            Fraction(max_epochs * sizes[source]),
            total * active_weights[source] / remaining_weight,
        )
        total = total - targets[source]
        remaining_weight = remaining_weight - active_weights[source]
    return targets


@dataclass(frozen=True)
class SamplingSpec:
    """Names of the ``size`` and quality ``weight`` columns, and the ``seed`` for the sampling key.

    Null or negative sizes are treated as 0. Weights that are null, NaN or below ``MIN_WEIGHT`` are clamped to that
    minimum. The key depends only on seed, id and weight, so sampling is deterministic, and rows that match on these
    are selected or dropped together.
    """

    size: str = "size"
    weight: str = "weight"
    seed: int = 0

    def amount(self) -> Column:
        """Return the document size, treating null and negative values as 0."""
        return greatest(col(self.size).cast("bigint"), lit(0))

    def key(self) -> Column:
        """Return the sampling key, an exponential variate whose rate is the document's weight."""
        uniform = (
            shiftrightunsigned(xxhash64(lit(self.seed), "doc_id"), 12) + 0.5
        ) / 2.0**52
        weight = nanvl(col(self.weight).cast("double"), lit(0.0))
        return -log(uniform) / least(greatest(weight, lit(MIN_WEIGHT)), lit(1e100))


@dataclass(frozen=True)
class Mixture:
    """Sampling plan per ``source``: ``source_size``, ``target``, full ``epochs`` and the partial epoch's key ``cutoff``."""

    sources: DataFrame
    draw: SamplingSpec

    @classmethod
    def plan(
        cls,
        docs: DataFrame,
        weights: SourceWeights | Callable[[Sequence[Source]], SourceWeights],
        fraction: float = 1.0,
        max_epochs: int = 3,
        draw: SamplingSpec = SamplingSpec(),
    ) -> "Mixture":
        """Plan a mixture of ``fraction`` times the total corpus size, subject to the ``max_epochs`` cap.

        ``weights`` maps sources to weights, or is a function that builds that mapping from the sources in code point
        order, null last. Null is treated as a regular source, and sources without a weight are excluded. Documents are
        never split, so each source ends up within half a document of its target.
        """
        spark = docs.sparkSession
        source_col = col("source").cast("string").alias("source")
        keyed_df = materialize_to_storage(
            docs.select(
                source_col, draw.amount().alias("size"), draw.key().alias("key")
            )
        )
        sizes = dict(
            collect_bounded(
                keyed_df.groupBy("source").sum("size"), MAX_SOURCES, "sources"
            )
        )
        sorted_sources = sorted(sizes, key=lambda name: (name is None, name))
        total = Fraction(fraction) * sum(sizes.values())
        targets = allocate_source_budgets(
            sizes,
            weights(sorted_sources) if callable(weights) else weights,
            total,
            max_epochs,
        )

        epoch_splits = {
            name: divmod(targets[name], sizes[name] or 1) for name in sorted_sources
        }
        budgets = [
            (name, float(remainder))
            for name, (_, remainder) in epoch_splits.items()
            if remainder
        ]
        cutoffs = dict(
            _compute_key_cutoffs(
                keyed_df,
                create_literal_df(spark, budgets, "source string, left double"),
            ).collect()
        )
        rows = [
            (
                name,
                sizes[name],
                float(targets[name]),
                epoch_splits[name][0],
                cutoffs.get(name),
            )
            for name in sorted_sources
        ]
        schema = "source string, source_size bigint, target double, epochs int, cutoff double"
        return cls(create_literal_df(spark, rows, schema), draw)

    def allot(self, docs: DataFrame) -> DataFrame:
        """Add the source's ``source_size`` and ``target``, the row's ``copies`` and their combined size ``taken``.

        Existing columns are preserved unless an output column has the same name. Sources not in the plan get 0 copies.
        """
        plan_name = make_unique_name("plan")
        plan = col(plan_name)
        copies = self._copies(col(plan_name))
        new_cols = {
            "source_size": plan["source_size"],
            "target": plan["target"],
            "copies": copies,
        }
        return (
            self._with_plan(docs, plan_name)
            .withColumns(new_cols | {"taken": copies * self.draw.amount()})
            .drop(plan_name)
        )

    def sample(self, docs: DataFrame) -> DataFrame:
        """Return the sampled mixture, emitting each row unchanged once per planned copy. Requires no shuffle."""
        plan_name = make_unique_name("plan")
        copy_name = make_unique_name("copy")
        repeats = explode(array_repeat(lit(0), self._copies(col(plan_name))))
        return (
            self._with_plan(docs, plan_name)
            .withColumn(copy_name, repeats)
            .drop(plan_name, copy_name)
        )

    def _with_plan(self, docs: DataFrame, name: str) -> DataFrame:
        plan_df = broadcast(self.sources.select(struct("*").alias(name)))
        return docs.join(
            plan_df,
            col("source").cast("string").eqNullSafe(col(name)["source"]),
            "left",
        )

    def _copies(self, plan: Column) -> Column:
        return zeroifnull(plan["epochs"]) + zeroifnull(
            (self.draw.key() <= plan["cutoff"]).cast("int")
        )


def _compute_key_cutoffs(keyed_df: DataFrame, budgets_df: DataFrame) -> DataFrame:
    """Return each source's cutoff: the key of the last document whose midpoint falls within the budget."""
    window = Window.partitionBy("source").orderBy("band")
    size, remaining = col("size"), col("left")
    boundary_df = budgets_df.withColumns(
        {"band": lit(0), "key_before": lit(None).cast("double")}
    )
    parent_bucket = lit(0)
    for bucket in [
        *(floor(log2("key") * resolution) for resolution in _BANDS_PER_DOUBLING),
        col("key"),
    ]:
        lookup_df = broadcast(
            boundary_df.select(col("source").alias("own"), "band", "left", "key_before")
        )
        boundary_df = (
            keyed_df.join(
                lookup_df,
                col("source").eqNullSafe(col("own")) & (parent_bucket == col("band")),
            )
            .groupBy("source", "left", "key_before", bucket.alias("band"))
            .agg(F.sum(size).alias("size"), F.max("key").alias("key"))
            .withColumn("left", remaining - (F.sum(size).over(window) - size))
            .withColumn("key_before", coalesce(lag("key").over(window), "key_before"))
            .filter((remaining > 0) & (remaining <= size))
        )
        parent_bucket = bucket
    return boundary_df.select(
        "source", when(size / 2 <= remaining, col("key")).otherwise(col("key_before"))
    )
