"""Task-side part of the source mix: routing words from sets of sources to quotas."""

from __future__ import annotations

import pyarrow as pa

from factorkit.llm.flow import min_cost_flow


def route(patterns: dict[tuple, int], targets: dict[str | None, float], max_repeats: int = 3) -> dict[tuple, int]:
    """Words to take from each membership pattern, repeats counted.

    The flow runs from the patterns, which offer their words ``max_repeats``
    times at rising cost, through the sources they belong to, to the quotas.
    """
    arcs = []
    for p, words in patterns.items():
        arcs += [("start", ("pattern", p), words, repeat) for repeat in range(max_repeats)]
        arcs += [(("pattern", p), ("source", s), words * max_repeats, 0) for s in set(p)]
    arcs += [(("source", s), "end", round(t), 0) for s, t in targets.items()]
    taken = dict.fromkeys(patterns, 0)
    for (a, b, _, _), flow in zip(arcs, min_cost_flow(arcs, "start", "end"), strict=True):
        if a == "start":
            taken[b[1]] += flow
    return taken


def route_batches(max_repeats: int):
    """Arrow function: solves the flow of each row's ``shares``, the patterns and quotas that hang together."""

    def run(batches):
        for batch in batches:
            rows = []
            for shares in batch["shares"].to_pylist():
                members: dict[str, list] = {}
                for share in shares:
                    members.setdefault(share["group_key"], []).append(share["source"])
                sizes = {share["group_key"]: share["size"] for share in shares}
                targets = {share["source"]: share["target"] or 0.0 for share in shares}
                taken = route({tuple(m): sizes[key] for key, m in members.items()}, targets, max_repeats)
                rows += [(key, sizes[key], taken[tuple(m)]) for key, m in members.items()]
            keys, sizes, taken = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.string()), pa.array(sizes, pa.int64()), pa.array(taken, pa.int64())], ["group_key", "size", "taken"]
            )

    return run
