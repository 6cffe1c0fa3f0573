"""Components of random links, long chains and stars."""

from __future__ import annotations

import random

from civicmart.operators.components import connected_components


def test_components_against_plain_search(spark):
    draw = random.Random(4)
    links = [(draw.randrange(1000), draw.randrange(1000)) for _ in range(450)]
    links += [(i, i + 1) for i in range(2000, 2060)] + [(3000, i) for i in range(3001, 3200)] + [(7, 7), (5, 9), (9, 5)]
    root = {n: n for link in links for n in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(root[a], root[b])
            if (root[a], root[b]) != (least, least):
                root[a] = root[b] = least
                changed = True
    linked = {n for a, b in links if a != b for n in (a, b)}
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted(map(tuple, got)) == sorted((n, root[n]) for n in linked)
