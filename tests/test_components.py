"""Links that join nothing new can go before components are sought."""

from __future__ import annotations

from kindred.operators.components import connected, spanning_links


def test_spanning_links_keep_the_components(spark):
    groups = [range(0, 12), range(20, 25), range(30, 32)]
    links = spark.createDataFrame([(a, b) for g in groups for a in g for b in g if a < b], "a long, b long").coalesce(1)
    kept = spanning_links(links)
    assert kept.count() == 11 + 4 + 1
    assert sorted(map(tuple, connected(kept).collect())) == [(n, g[0]) for g in groups for n in g[1:]]
