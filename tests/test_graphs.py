"""Tests that compare the graph operators with sequential reference implementations."""

import random
from itertools import pairwise

import pytest
from orgweave.operators.pointers import resolve_pointers
from orgweave.runtime import create_local_df
from tests.support import assert_same_rows

NODES = random.Random(1).sample(range(-500, 10**12), 3_000)
GRAPHS = {
    "chain": list(pairwise(NODES)),
    "hub": [(NODES[7], node) for node in NODES],
    "scatter": list(zip(NODES[:1_500], random.Random(2).choices(NODES, k=1_500))) * 2,
}


def test_pointers_resolve_to_terminal_node_or_cycle_minimum(spark):
    rng = random.Random(3)
    targets = {node: rng.choice(NODES[:300]) for node in NODES[:295]} | dict(
        pairwise([*NODES[300:340], NODES[310]])
    )
    targets = {node: target for node, target in targets.items() if node != target}

    def resolve_sequentially(start):
        path = [start]
        while path[-1] in targets and targets[path[-1]] not in path:
            path.append(targets[path[-1]])
        root = min(path[path.index(targets.get(path[-1], path[-1])) :])
        return start, root, path.index(root)

    pointers_df = create_local_df(spark, targets.items(), "node bigint, target bigint")
    assert_same_rows(resolve_pointers(pointers_df), map(resolve_sequentially, targets))
