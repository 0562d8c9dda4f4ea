"""Minimum-cost binary labelling of a graph's nodes via max-flow/min-cut (Greig, Porteous and Seheult 1989)."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


def source_side(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of a minimum cut. Ties go to the smallest source side.

    A positive terminal capacity is an edge from the source to the node, and a negative one is an edge from
    the node to the sink. Its magnitude is the cost of assigning the node to the opposite side. An edge
    (u, v, cost) adds its cost if the cut separates its endpoints.
    """
    excess = list(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for u, v, cost in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + cost

    on_source_side = [False] * len(excess)
    for start in range(len(excess)):
        while excess[start] > 0 and not on_source_side[start]:
            parents, end = _find_augmenting_path(
                start, excess, residual, on_source_side
            )
            if end is None:
                # No later augmentation can make the sink reachable from these nodes, so future searches skip them.
                for node in parents:
                    on_source_side[node] = True
            else:
                _augment(start, end, parents, excess, residual)
    return on_source_side


def _find_augmenting_path(
    start: int,
    excess: list[int],
    residual: list[dict[int, int]],
    on_source_side: list[bool],
) -> tuple[dict[int, int], int | None]:
    """Run a breadth-first search for the nearest node with residual capacity to the sink."""
    parents, queue = {start: start}, [start]
    for node in queue:
        for neighbour, capacity in residual[node].items():
            if capacity and neighbour not in parents and not on_source_side[neighbour]:
                parents[neighbour] = node
                if excess[neighbour] < 0:
                    return parents, neighbour
                queue.append(neighbour)
    return parents, None


def _augment(
    start: int,
    end: int,
    parents: dict[int, int],
    excess: list[int],
    residual: list[dict[int, int]],
) -> None:
    path_edges, node = [], end
    while node != start:
        path_edges.append((parents[node], node))
        node = parents[node]
    flow = min(
        excess[start],
        -excess[end],
        *(residual[tail][head] for tail, head in path_edges),
    )
    excess[start] -= flow
    excess[end] += flow
    for tail, head in path_edges:
        residual[tail][head] -= flow
        residual[head][tail] += flow
