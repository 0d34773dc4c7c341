"""Minimum-cost binary labelling of a graph's nodes, solved as a minimum cut (Greig et al., 1989)."""

from collections.abc import Iterable, Sequence


def min_cut_labels(
    unary_scores: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return the node labels that minimize the sum of unary and pairwise costs.

    A positive score is the cost of labelling its node false, and a negative score's magnitude is the cost of labelling
    it true; these are the capacities of its edges from the source and to the sink. Each edge ``(u, v, cost)`` gives the
    cost of labelling two nodes differently. Ties are broken in favour of the labelling with the fewest true labels.
    """
    source = len(unary_scores)
    sink = len(unary_scores) + 1
    residual: list[dict[int, int]] = [{} for _ in range(sink + 1)]
    for node, score in enumerate(unary_scores):
        start, end = (source, node) if score > 0 else (node, sink)
        residual[start][end], residual[end][start] = abs(score), 0
    for u, v, cost in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + cost

    while sink in (levels := _bfs_levels(residual, source)):
        _push_blocking_flow(residual, levels, source, sink)
    return [node in levels for node in range(source)]


def _bfs_levels(residual: list[dict[int, int]], source: int) -> dict[int, int]:
    """Return the BFS level of each node reachable from the source over edges with residual capacity."""
    levels, queue = {source: 0}, [source]
    for node in queue:
        for neighbour, capacity in residual[node].items():
            if capacity and neighbour not in levels:
                levels[neighbour] = levels[node] + 1
                queue.append(neighbour)
    return levels


def _push_blocking_flow(
    residual: list[dict[int, int]], levels: dict[int, int], source: int, sink: int
) -> None:
    """Run one phase of Dinic's algorithm: push flow along shortest augmenting paths until none remain."""
    level_graph = {
        node: [
            neighbour
            for neighbour in residual[node]
            if levels.get(neighbour) == level + 1
        ]
        for node, level in levels.items()
    }
    path = [source]
    while path:
        node = path[-1]
        if node == sink:
            edges = list(zip(path, path[1:], strict=False))
            flow = min(residual[start][end] for start, end in edges)
            for start, end in edges:
                residual[start][end] -= flow
                residual[end][start] += flow
            path = [source]
        elif not level_graph[node]:
            path.pop()
            if path:
                level_graph[path[-1]].pop()
        elif residual[node][level_graph[node][-1]]:
            path.append(level_graph[node][-1])
        else:
            level_graph[node].pop()
