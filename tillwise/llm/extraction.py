"""Main-text extraction from web pages, using a minimum cut to remove boilerplate.

A linear classifier gives each block of a page the log-odds of being content. These become the block's source and sink
capacities in a graph whose edges connect adjacent blocks and blocks that share a parent. Maximum flow then finds the
minimum-cost labelling, so a short line between paragraphs is kept and a long line between links is dropped.

The classifier is weakly supervised and needs no manual labels. It trains on pages whose markup identifies the article,
with that markup masked, so that it generalizes to pages without it.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    inline,
    lit,
    size,
    try_divide,
    xxhash64,
)

from tillwise.functions.markup import Element
from tillwise.llm.block_features import (
    BlockFeatures,
    extract_block_features,
    build_training_examples,
)
from tillwise.llm.logistic import fit_logistic
from tillwise.llm.min_cut import min_cut_labels
from tillwise.llm.page_blocks import Block, parse_page_blocks, get_parent
from tillwise.llm.tasks import sanitize_text, with_computed_columns

MAX_TRAINING_PAGES = 1000
PRIOR_PRECISION = 20.0

# Capacities are integers, in hundredths of a log-odds unit, so that the flow is exact.
_COST_SCALE = 100

# Sample weight of a training page, split among its blocks. Integer weights keep the sums order-independent.
_WEIGHT_PER_PAGE = 10**9


@dataclass(frozen=True)
class ExtractionWeights:
    """Log-odds coefficients for the block features, and pairwise costs of labelling two blocks differently.

    The defaults are hand-tuned. Training starts from them and leaves the pairwise costs unchanged.
    """

    bias: float = -3.5
    length: float = 3.0
    sentence: float = 0.5
    heading: float = 0.5
    link_share: float = -7.0
    boxed_link_share: float = -5.0
    furniture: float = -16.0
    headline: float = 6.0
    in_landmark: float = 4.5
    outside_landmark: float = -6.0
    named_content: float = 1.5
    in_densest: float = 4.5

    adjacent: float = 0.4
    siblings: float = 1.2
    cousins: float = 0.3

    def of_features(self) -> list[float]:
        """Return the coefficients in ``BlockFeatures`` field order."""
        return [getattr(self, name) for name in BlockFeatures._fields]


def fit_weights(
    pages: DataFrame,
    prior: ExtractionWeights = ExtractionWeights(),
    precision: float = PRIOR_PRECISION,
    max_pages: int = MAX_TRAINING_PAGES,
) -> ExtractionWeights:
    """Train the classifier by logistic regression on at most ``max_pages`` pages, sampled by a hash of ``page_id``.

    Pages are weighted equally regardless of length and deduplicated by id, keeping the greatest ``html``. A higher
    ``precision`` regularizes more strongly towards ``prior``. The prior is returned if no sampled page has article
    markup (null and empty pages have none). Features are rounded to one decimal place, so only a few thousand
    aggregated rows are collected to the driver.
    """

    def build_examples(batch: pa.Array) -> list[list]:
        labelled_pages = (
            build_training_examples(parse_page_blocks(html))
            for html in batch.to_pylist()
        )
        return [
            [
                [
                    ([round(float(value), 1) for value in features], label)
                    for features, label in page
                ]
                for page in labelled_pages
            ]
        ]

    keyed_df = pages.select(xxhash64("page_id").alias("ticket"), "html")
    sampled_keys = (
        keyed_df.select("ticket").distinct().orderBy("ticket").limit(max_pages)
    )
    sample_df = (
        keyed_df.join(broadcast(sampled_keys), "ticket")
        .groupBy("ticket")
        .agg(F.max("html").alias("html"))
    )
    schema = "blocks array<struct<features: array<double>, label: boolean>>"
    counts_df = (
        with_computed_columns(sample_df, sanitize_text("html"), schema, build_examples)
        .select(
            inline("blocks"),
            ceil(try_divide(lit(_WEIGHT_PER_PAGE), size("blocks"))).alias("votes"),
        )
        .groupBy("features", "label")
        .sum("votes")
    )
    rows = sorted(
        (*features, label, weight / _WEIGHT_PER_PAGE)
        for features, label, weight in counts_df.collect()
    )
    matrix = np.array(rows).reshape(-1, len(BlockFeatures._fields) + 2)
    coefficients = fit_logistic(
        matrix[:, :-2],
        matrix[:, -2],
        matrix[:, -1],
        np.array(prior.of_features()),
        precision,
    )
    return replace(
        prior, **dict(zip(BlockFeatures._fields, coefficients.tolist(), strict=True))
    )


def with_main_text(
    pages: DataFrame, weights: ExtractionWeights = ExtractionWeights()
) -> DataFrame:
    """Add the main ``text`` extracted from the full ``html``, along with the total and retained block counts.

    Blocks are joined in page order with a blank line. Pages that are null, empty, unparseable or have no article
    yield an empty string. Rows are processed independently. Existing columns are preserved unless an output column
    has the same name.
    """

    def extract_batch(batch: pa.Array) -> list[tuple]:
        results = []
        for html in batch.to_pylist():
            blocks = parse_page_blocks(html)
            content_blocks = select_content_blocks(blocks, weights)
            results.append(
                (
                    "\n\n".join(block.text for block in content_blocks),
                    len(blocks),
                    len(content_blocks),
                )
            )
        return list(zip(*results, strict=True))

    return with_computed_columns(
        pages,
        sanitize_text("html"),
        "text string, n_blocks int, n_kept_blocks int",
        extract_batch,
    )


def select_content_blocks(
    blocks: list[Block], weights: ExtractionWeights = ExtractionWeights()
) -> list[Block]:
    """Return the blocks on the content side of the minimum cut."""
    coefficients = weights.of_features()
    unary_scores = [
        round(_COST_SCALE * math.sumprod(coefficients, features))
        for features in extract_block_features(blocks)
    ]
    edges = [
        (u, v, round(_COST_SCALE * cost))
        for u, v, cost in _build_block_edges(blocks, weights)
    ]
    return [
        block
        for block, is_content in zip(
            blocks, min_cut_labels(unary_scores, edges), strict=True
        )
        if is_content
    ]


def _build_block_edges(
    blocks: list[Block], weights: ExtractionWeights
) -> Iterator[tuple[int, int, float]]:
    """Yield edges linking each block to the previous block and to the latest ones sharing its parent or grandparent."""
    last_child: dict[Element | None, int] = {}
    last_grandchild: dict[Element | None, int] = {}
    for index, block in enumerate(blocks):
        if index:
            yield index - 1, index, weights.adjacent
        if block.setting.in_furniture:
            continue
        parent = get_parent(block.element)
        relations = (
            (parent, last_child, weights.siblings),
            (get_parent(parent), last_grandchild, weights.cousins),
        )
        for ancestor, last_by_ancestor, cost in relations:
            if ancestor in last_by_ancestor:
                yield last_by_ancestor[ancestor], index, cost
            last_by_ancestor[ancestor] = index
