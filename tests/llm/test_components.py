"""Connected components against a plain search on small graphs."""

from __future__ import annotations

import random

import pytest

from tollgate.llm.components import components


@pytest.mark.parametrize(
    "links",
    [
        [],
        [(5, 5)],
        [(k, k + 1) for k in range(40)],
        [(1, k) for k in range(2, 20)] + [(30, 31), (31, 30), (30, 30)],
        [tuple(random.Random(k).sample(range(60), 2)) for k in range(45)],
    ],
    ids=["empty", "self-link", "chain", "stars", "random"],
)
def test_components_are_named_by_their_smallest_node(spark, links):
    expected = {n: n for link in links for n in link}
    for _ in links:
        for a, b in links:
            expected[a] = expected[b] = min(expected[a], expected[b])
    found = components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert len(found) == len(expected)
    assert {r.node: r.component for r in found} == expected
