"""A fixed-size summary of any number of points as a few hundred small Voronoi cells.

Each point is assigned to the cell of its nearest seed point. Half of the seeds are sampled by density and half are
weighted towards distant points, so outliers get their own cells. A group with fewer distinct points than cells is
represented exactly.
"""

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    broadcast,
    col,
    count,
    expr,
    log1p,
    pandas_udf,
    posexplode,
    struct,
    try_divide,
    var_pop,
)

from tillwise.functions.geometry import nearest_index
from tillwise.functions.numbers import deterministic_uniform
from tillwise.operators.ranking import top_n
from tillwise.runtime import MAX_GROUPS, collect_bounded, create_literal_df

MAX_CELLS = 100_000


class CellStats(NamedTuple):
    """The number of points in each cell, with their mean and variance per feature."""

    sizes: np.ndarray
    means: np.ndarray
    variances: np.ndarray


def summarise_cells(
    points: DataFrame,
    features: Sequence[str],
    group_col: str,
    cells_per_group: int,
    seed: int = 0,
) -> dict[int, CellStats]:
    """Compute cell statistics for each value of the integer column ``group_col``. Scans the points three times.

    The summary is collected to the driver, so requesting more than ``MAX_CELLS`` in total raises ``ValueError``.
    """
    seed_points = _sample_seed_points(
        points, features, group_col, cells_per_group, seed
    )

    @pandas_udf("int")
    def assign_cells(groups: pd.Series, values: pd.DataFrame) -> pd.Series:
        matrix = values.to_numpy(float)
        cell_ids = np.zeros(len(groups), np.int32)
        for group_id, row_indices in groups.groupby(groups).indices.items():
            cell_ids[row_indices] = nearest_index(
                matrix[row_indices], seed_points[group_id]
            )
        return pd.Series(cell_ids)

    summary = points.groupBy(
        group_col, assign_cells(group_col, struct(*features)).alias("cell")
    ).agg(count("*"), array(*map(avg, features)), array(*map(var_pop, features)))
    stats_by_group = defaultdict(list)
    for group_id, _, *cell_stats in sorted(summary.collect()):
        stats_by_group[group_id].append(cell_stats)
    return {
        group_id: CellStats(*map(np.array, zip(*stats, strict=True)))
        for group_id, stats in stats_by_group.items()
    }


def _sample_seed_points(
    points: DataFrame,
    features: Sequence[str],
    group_col: str,
    cells_per_group: int,
    seed: int,
) -> dict[int, np.ndarray]:
    """Draw weighted samples without replacement by taking the points with the smallest exponential draw / weight."""
    means = collect_bounded(
        points.groupBy(group_col).agg(array(*map(avg, features))), MAX_GROUPS, "groups"
    )
    if cells_per_group * len(means) > MAX_CELLS:
        raise ValueError(
            f"{len(means)} groups of {cells_per_group} cells are more than {MAX_CELLS}; ask for fewer cells"
        )
    centroids = create_literal_df(
        points.sparkSession, means, f"{group_col} bigint, centre array<double>"
    )
    squared_distance = expr(
        " + ".join(f"pow(`{name}` - centre[{i}], 2)" for i, name in enumerate(features))
    )
    candidates = (
        points.groupBy(group_col, *features)
        .count()
        .join(broadcast(centroids), group_col)
        .select(
            group_col,
            *features,
            posexplode(array("count", squared_distance * col("count"))).alias(
                "kind", "weight"
            ),
        )
        .withColumn(
            "draw",
            try_divide(
                -log1p(-deterministic_uniform(seed, "kind", *features)), "weight"
            ),
        )
    )
    sampled = top_n(
        candidates, cells_per_group, [asc_nulls_last("draw")], by=[group_col, "kind"]
    )
    seeds_by_group = defaultdict(list)
    for group_id, _, _, *values in sorted(
        sampled.select(group_col, "rank_no", "kind", *features).collect()
    ):
        seeds_by_group[group_id].append(tuple(values))
    return {
        group_id: np.array(list(dict.fromkeys(seeds))[:cells_per_group], float)
        for group_id, seeds in seeds_by_group.items()
    }
