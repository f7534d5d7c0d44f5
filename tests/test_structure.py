"""Strong components, spanning forests and cores against plain Python on small random graphs."""

import os
import random

import pytest

from propgraph.operators.iterate import Rounds

EDGES = "src bigint, dst bigint, weight int"


def random_edges(seed, vertices=40, edges=70):
    rng = random.Random(seed)
    made = [(rng.randrange(vertices), rng.randrange(vertices), rng.randrange(5)) for _ in range(edges)]
    return made + [(0, v, 1) for v in range(0, vertices, 4)] + made[:5]  # a hub and parallel edges


def reach(edges, start):
    found, todo = {start}, [start]
    while todo:
        u = todo.pop()
        for a, b, _ in edges:
            if a == u and b not in found:
                found.add(b)
                todo.append(b)
    return found


def test_rounds_delete_the_files_of_older_states(spark):
    loop, folders = Rounds(spark), []
    state = spark.range(10)
    for _ in range(5):
        state, n = loop.advance(state.selectExpr("id + 1 as id"))
        folders.append(os.path.dirname(state.inputFiles()[0]).removeprefix("file:").replace("///", "/"))
    assert n == 10 and min(r.id for r in state.collect()) == 5
    assert [os.path.exists(folder) for folder in folders] == [False] * 3 + [True] * 2
