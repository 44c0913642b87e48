"""Maximum flow for small graphs, such as the blocks of one page or the sources of one mix."""


class FlowNetwork:
    """Dinic's algorithm over integer capacities. Capacities can be raised later without resetting the flow."""

    def __init__(self, num_nodes: int):
        self._arcs_from = [[] for _ in range(num_nodes)]
        # Arcs are stored in pairs, so the reverse of an arc is ``arc ^ 1``.
        self._head = []
        self._room = []

    def connect(
        self, tail: int, head: int, capacity: int, both_ways: bool = False
    ) -> int:
        """Add an arc and return its index."""
        arc = len(self._head)
        self._head += head, tail
        self._room += capacity, capacity if both_ways else 0
        self._arcs_from[tail].append(arc)
        self._arcs_from[head].append(arc + 1)
        return arc

    def widen(self, arc: int, capacity: int) -> None:
        """Raise the capacity of a directed arc to ``capacity``."""
        self._room[arc] = capacity - self.flow(arc)

    def flow(self, arc: int) -> int:
        """Return the current flow on a directed arc."""
        return self._room[arc ^ 1]

    def saturate(self, source: int, sink: int) -> list[bool]:
        """Augment to a maximum flow and return whether each node is on the source side of a minimum cut."""
        while (levels := self._levels(source))[sink] >= 0:
            self._block_shortest_paths(levels, source, sink)
        return [level >= 0 for level in levels]

    def _levels(self, source: int) -> list[int]:
        head, residual = self._head, self._room
        levels = [-1] * len(self._arcs_from)
        levels[source] = 0
        queue = [source]
        for node in queue:
            for arc in self._arcs_from[node]:
                if residual[arc] and levels[head[arc]] < 0:
                    levels[head[arc]] = levels[node] + 1
                    queue.append(head[arc])
        return levels

    def _block_shortest_paths(self, levels: list[int], source: int, sink: int) -> None:
        head, residual = self._head, self._room
        pending_arcs = [arcs.copy() for arcs in self._arcs_from]
        path, node = [], source
        while pending_arcs[source]:
            if node == sink:
                bottleneck = min(residual[arc] for arc in path)
                for arc in path:
                    residual[arc] -= bottleneck
                    residual[arc ^ 1] += bottleneck
                path, node = [], source
            elif not pending_arcs[node]:
                node = head[path.pop() ^ 1]
                pending_arcs[node].pop()
            elif (
                residual[arc := pending_arcs[node][-1]]
                and levels[head[arc]] == levels[node] + 1
            ):
                path.append(arc)
                node = head[arc]
            else:
                pending_arcs[node].pop()
