import datetime as dt

from pyspark.sql import functions as F

from ledgerloom.operators.components import _large_star, _small_star, _undirected, connected_components
from ledgerloom.plans.households import household_groups


def _union_find(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[ra] = rb
    return find


def test_households_match_union_find(spark, odd):
    got = {r.cust_id: (r.household_id, r.household_size) for r in household_groups(spark, odd).collect()}
    links = spark.read.parquet(f"{odd}/cust_acct.parquet").dropna(subset=["cust_id", "acct_id"]).collect()
    find = _union_find([("c" + r.cust_id, "a" + r.acct_id) for r in links])
    groups = {}
    for r in links:
        groups.setdefault(find("c" + r.cust_id), set()).add(r.cust_id)
    expected = {c: (min(g), len(g)) for g in groups.values() for c in g}
    assert got == expected


def test_components_on_a_long_chain(spark):
    # Made-up path graph 0-1-2-...-199 plus a separate pair.
    edges = [(f"n{i:04d}", f"n{i + 1:04d}") for i in range(199)] + [("x1", "x2")]
    comp = connected_components(spark.createDataFrame(edges, "u string, v string"))
    got = {r.node: r.component for r in comp.collect()}
    assert len(got) == 202
    assert {got[f"n{i:04d}"] for i in range(200)} == {"n0000"} and got["x2"] == "x1"


def test_a_round_of_components_adds_no_edges(spark):
    edges = _undirected(spark.createDataFrame([("a", "c"), ("b", "c")], "u string, v string"))
    after = {tuple(r) for r in _small_star(_large_star(edges)).collect()}
    assert after == {("a", "b"), ("b", "a"), ("a", "c"), ("c", "a")}
