"""Binary labelling of a sparse graph by minimum cut (Greig, Porteous and Seheult, 1989)."""

from collections import defaultdict, deque
from collections.abc import Iterable, Sequence


def solve_min_cut(
    terminals: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of a minimum cut. Ties go to the source side.

    A positive terminal is the capacity from the source to that node, a negative one the capacity
    from the node to the sink. An edge `(u, v, capacity)` gives the cost of separating two nodes.

    Flow is pushed along shortest augmenting paths. If a search cannot reach the sink, neither can
    any node it visited, so those nodes are pruned from later searches.
    """
    excess = list(terminals)
    residual: list[dict[int, int]] = [defaultdict(int) for _ in excess]
    for u, v, capacity in edges:
        residual[u][v] += capacity
        residual[v][u] += capacity

    pruned: set[int] = set()
    for start in range(len(excess)):
        while excess[start] > 0 and start not in pruned:
            parents, end = _find_augmenting_path(start, excess, residual, pruned)
            if end is None:
                pruned.update(parents)
                break
            path, node = [], end
            while node != start:
                path.append((parents[node], node))
                node = parents[node]
            flow = min(excess[start], -excess[end], *(residual[a][b] for a, b in path))
            excess[start] -= flow
            excess[end] += flow
            for u, v in path:
                residual[u][v] -= flow
                residual[v][u] += flow

    reaches_sink = [remaining < 0 for remaining in excess]
    stack = [node for node, on_sink_side in enumerate(reaches_sink) if on_sink_side]
    while stack:
        node = stack.pop()
        for neighbour in residual[node]:
            if not reaches_sink[neighbour] and residual[neighbour][node]:
                reaches_sink[neighbour] = True
                stack.append(neighbour)
    return [not on_sink_side for on_sink_side in reaches_sink]


def _find_augmenting_path(
    start: int, excess: list[int], residual: list[dict[int, int]], pruned: set[int]
) -> tuple[dict[int, int], int | None]:
    """Run a breadth-first search for a node with residual capacity to the sink."""
    parents, queue = {start: start}, deque([start])
    while queue:
        node = queue.popleft()
        for neighbour, capacity in residual[node].items():
            if capacity and neighbour not in parents and neighbour not in pruned:
                parents[neighbour] = node
                if excess[neighbour] < 0:
                    return parents, neighbour
                queue.append(neighbour)
    return parents, None
