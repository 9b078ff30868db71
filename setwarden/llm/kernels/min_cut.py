"""Binary labelling by minimum cut (Greig et al., 1989), computed with Dinic's max-flow algorithm."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

ResidualGraph = list[dict[int, int]]


def label_by_min_cut(
    margins: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return the minimum-cost labelling, breaking ties by the fewest true labels.

    A node costs `abs(margin)` if it has a positive margin and is labelled false, or a negative
    margin and is labelled true. These costs are the source and sink capacities, respectively. An
    edge `(u, v, weight)` costs `weight` if its endpoints have different labels.
    """
    source, sink = len(margins), len(margins) + 1
    residuals: ResidualGraph = [{} for _ in range(sink + 1)]
    terminal_edges = [
        (n, source if m > 0 else sink, abs(m)) for n, m in enumerate(margins) if m
    ]
    for u, v, weight in (*terminal_edges, *edges):
        residuals[u][v] = residuals[v][u] = residuals[u].get(v, 0) + weight
    while sink in (levels := _bfs_levels(residuals, source)):
        _push_blocking_flow(residuals, levels, source, sink)
    return [node in levels for node in range(source)]


def _bfs_levels(residuals: ResidualGraph, source: int) -> dict[int, int]:
    """Return the BFS distance of each node reachable from the source in the residual graph."""
    levels, queue = {source: 0}, [source]
    for node in queue:
        for neighbour, capacity in residuals[node].items():
            if capacity and neighbour not in levels:
                levels[neighbour] = levels[node] + 1
                queue.append(neighbour)
    return levels


def _push_blocking_flow(
    residuals: ResidualGraph, levels: dict[int, int], source: int, sink: int
) -> None:
    """Saturate every shortest path from the source to the sink."""
    level_graph = {
        node: [
            neighbour
            for neighbour in residuals[node]
            if levels.get(neighbour) == level + 1
        ]
        for node, level in levels.items()
    }
    path = [source]
    while path:
        node = path[-1]
        if node == sink:
            flow = min(residuals[u][v] for u, v in zip(path, path[1:]))
            for u, v in zip(path, path[1:]):
                residuals[u][v] -= flow
                residuals[v][u] += flow
            path = [source]
        elif not level_graph[node]:
            path.pop()
            if path:
                level_graph[path[-1]].pop()
        elif residuals[node][level_graph[node][-1]]:
            path.append(level_graph[node][-1])
        else:
            level_graph[node].pop()
