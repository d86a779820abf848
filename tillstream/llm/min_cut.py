"""Binary labelling of a small graph using a minimum s-t cut."""

from collections.abc import Iterable, Sequence

from tillstream.tasks import register_pickle_by_value


def find_source_side(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return a mask of the nodes on the source side of a minimum cut. Ties go to the smallest source side.

    A positive terminal capacity is an edge from the source to the node, and a negative one is an edge from the
    node to the sink. `edges` are undirected. Each pass runs a BFS from all nodes with remaining supply and
    augments flow along the BFS tree to every node with demand, until no augmenting path remains.
    """
    supply = list(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in supply]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity
    while True:
        queue = [node for node, amount in enumerate(supply) if amount > 0]
        parents = dict.fromkeys(queue)
        augmented = False
        for node in queue:
            if supply[node] < 0:
                augmented |= _augment(node, parents, supply, residual)
                continue
            for neighbour, capacity in residual[node].items():
                if capacity and neighbour not in parents:
                    parents[neighbour] = node
                    queue.append(neighbour)
        if not augmented:
            return [node in parents for node in range(len(supply))]


def _augment(
    target: int,
    parents: dict[int, int | None],
    supply: list[int],
    residual: list[dict[int, int]],
) -> bool:
    """Push the bottleneck flow along the BFS path to `target`, and return whether any flow was pushed."""
    path, node, flow = [], target, -supply[target]
    while flow and (parent := parents[node]) is not None:
        path.append((parent, node))
        node, flow = parent, min(flow, residual[parent][node])
    flow = flow and min(flow, supply[node])
    supply[node] -= flow
    supply[target] += flow
    for u, v in path:
        residual[u][v] -= flow
        residual[v][u] += flow
    return flow > 0


register_pickle_by_value(__name__)
