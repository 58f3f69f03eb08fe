"""Minimum-cost flow on small graphs, by successive shortest paths."""

from __future__ import annotations

from collections.abc import Hashable
from heapq import heappop, heappush


def min_cost_flow(
    arcs: list[tuple[Hashable, Hashable, int, int]], source: Hashable, sink: Hashable
) -> list[int]:
    """The largest flow from ``source`` to ``sink`` at the least cost.

    ``arcs`` are ``(from, to, capacity, cost)`` with whole, non-negative
    capacities and costs; the result is the flow on each.  Node potentials keep
    the reduced costs non-negative, so every path is found by Dijkstra's search.
    """
    out: dict[Hashable, list[int]] = {source: [], sink: []}
    to, room, price = [], [], []
    for a, b, capacity, cost in arcs:
        for x, y, r, c in ((a, b, capacity, cost), (b, a, 0, -cost)):
            out.setdefault(x, []).append(len(to))
            out.setdefault(y, [])
            to.append(y)
            room.append(r)
            price.append(c)
    potential = dict.fromkeys(out, 0)
    number = {node: i for i, node in enumerate(out)}
    while True:
        distance, arrived, heap = {source: 0}, {}, [(0, number[source], source)]
        done = set()
        while heap:
            d, _, node = heappop(heap)
            if node in done:
                continue
            done.add(node)
            for e in out[node]:
                far = d + price[e] + potential[node] - potential[to[e]]
                if room[e] > 0 and far < distance.get(to[e], float("inf")):
                    distance[to[e]], arrived[to[e]] = far, e
                    heappush(heap, (far, number[to[e]], to[e]))
        if sink not in distance:
            return [room[2 * i + 1] for i in range(len(arcs))]
        longest = max(distance.values())
        for node in potential:
            potential[node] += distance.get(node, longest)
        path, node = [], sink
        while node != source:
            path.append(arrived[node])
            node = to[arrived[node] ^ 1]
        push = min(room[e] for e in path)
        for e in path:
            room[e] -= push
            room[e ^ 1] += push
