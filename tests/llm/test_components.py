"""Components of chains, stars, cycles and random links."""

import random

from tablestakes.llm.components import components


def test_components(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(100, 160)] + [(300 + i, 300) for i in range(1, 50)] + [(5, 5), (7, None), (8, 9), (9, 8)]
    links += [(rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(140)]
    group = {x: x for p in links for x in p if None not in p and p[0] != p[1]}
    for _ in range(400):
        for a, b in links:
            if a != b and b is not None:
                group[a] = group[b] = min(group[a], group[b])
    got = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(got) == len(group) and dict(map(tuple, got)) == group
