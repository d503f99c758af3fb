"""Connected components of small made-up graphs."""

from __future__ import annotations

import random

import pytest

from pingstats.llm import components


@pytest.mark.parametrize("task_edges", [components.TASK_EDGES, 1])
def test_each_node_gets_the_smallest_one_it_is_linked_with(spark, monkeypatch, task_edges):
    monkeypatch.setattr(components, "TASK_EDGES", task_edges)
    rng = random.Random(5)
    edges = [(rng.randrange(-200, 200), rng.randrange(-200, 200)) for _ in range(180)] + [(1000 + i, 1001 + i) for i in range(40)] + [(7000, 7000)]
    want = {n: n for edge in edges[:-1] if edge[0] != edge[1] for n in edge}
    for _ in want:
        for a, b in edges[:-1]:
            if a != b:
                want[a] = want[b] = min(want[a], want[b])
    got = components.components(spark.createDataFrame(edges, "a long, b long").repartition(5)).collect()
    assert len(got) == len(want) and {r["node"]: r["component"] for r in got} == want
    assert components.components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_a_long_chain_takes_few_jobs(spark):
    chain = spark.range(3000).selectExpr("id AS a", "id + 1 AS b")
    spark.sparkContext.setJobGroup("chain", "chain")
    try:
        found = components.components(chain)
        jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("chain"))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert found.where("component <> 0").isEmpty() and jobs <= 8
