"""Connected components of long chains, stars and odd edges."""

from chairside.operators import components


def test_long_chain_takes_few_rounds(spark, monkeypatch):
    rounds = []
    state = components._are_stars
    monkeypatch.setattr(components, "_are_stars", lambda edges: rounds.append(1) or state(edges))
    edges = [(i, i + 1) for i in range(1, 300)] + [(300, 0)]  # the smallest node is at the far end
    edges += [(1000, i) for i in range(1001, 1200)] + [(5000, 5000), (6000, None), (1000, 1001)]
    found = dict(map(tuple, components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(301)} | {i: 1000 for i in range(1000, 1200)} | {5000: 5000}
    assert len(rounds) < 20


def test_no_edges(spark):
    assert components.connected_components(spark.createDataFrame([], "a string, b string")).collect() == []
