"""Graph operators against straightforward Python versions on small graphs built here."""

from __future__ import annotations

import random
from collections import deque

import pytest

from ledgerframe.operators.graph import breadth_first, connected_components, follow_pointers


def union_find_labels(vertices, edges):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {}
    for v in vertices:
        comp.setdefault(find(v), []).append(v)
    return {v: min(members) for members in comp.values() for v in members}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_connected_components_random(spark, seed):
    rnd = random.Random(seed)
    vertices = list(range(60))
    edges = [(rnd.randrange(60), rnd.randrange(60)) for _ in range(45)]
    # a long path and a hub, the shapes that need the most rounds
    edges += [(100 + i, 101 + i) for i in range(20)] + [(200, 200 + i) for i in range(1, 15)]
    vertices += list(range(100, 121)) + list(range(200, 215))
    got = {
        r.id: r.component
        for r in connected_components(
            spark.createDataFrame([(v,) for v in vertices], "id long"), spark.createDataFrame(edges, "src long, dst long")
        ).collect()
    }
    assert got == union_find_labels(vertices, edges)


def walk(pointers, start):
    seen, node, depth = {}, start, 0
    while node is not None and node not in seen:
        seen[node] = depth
        node, depth = pointers.get(node), depth + 1
    return seen


@pytest.mark.parametrize("seed", [4, 5])
def test_follow_pointers_with_cycles_and_dead_ends(spark, seed):
    rnd = random.Random(seed)
    pointers = {i: i - 1 for i in range(1, 40)}  # a chain 39 -> 0
    pointers.update({50 + i: 51 + i for i in range(9)})
    pointers[59] = 53  # a cycle
    pointers.update({rnd.randrange(70, 90): rnd.randrange(0, 40) for _ in range(10)})
    df = spark.createDataFrame(list(pointers.items()), "node long, next long")
    for start in (39, 50, 0, 75):
        got = {r.node: r.depth for r in follow_pointers(df, spark.createDataFrame([(start,)], "node long")).collect()}
        assert got == walk(pointers, start)


def bfs(edges, seeds):
    adj = {}
    for a, b in edges:
        adj.setdefault(a, set()).add(b)
    dist = {s: 0 for s in seeds}
    q = deque(seeds)
    while q:
        x = q.popleft()
        for y in adj.get(x, ()):
            if y not in dist:
                dist[y] = dist[x] + 1
                q.append(y)
    return {k: v for k, v in dist.items() if v > 0}


def test_breadth_first_random(spark):
    rnd = random.Random(7)
    edges = [(rnd.randrange(80), rnd.randrange(80)) for _ in range(150)]
    seeds = [0, 1, 2]
    got = {
        r.node: r.hops
        for r in breadth_first(spark.createDataFrame(edges, "src long, dst long"), spark.createDataFrame([(s,) for s in seeds], "node long")).collect()
    }
    assert got == bfs(edges, seeds)


def test_breadth_first_shuffles_the_edges_once(spark, monkeypatch):
    """Of two sides joined in a hop, only the reached vertices move."""
    path = spark.createDataFrame([(i, i + 1) for i in range(4)], "src long, dst long")
    plans, join = [], type(path).join

    def noted(self, other, on=None, how=None):
        if self.columns == ["src", "dst"]:
            other = other.hint("merge")
            plans.append(join(self, other, on, how)._jdf.queryExecution().executedPlan().toString())
        return join(self, other, on, how)

    monkeypatch.setattr(type(path), "join", noted)
    got = {r.node: r.hops for r in breadth_first(path, spark.createDataFrame([(0,)], "node long")).collect()}
    assert got == {1: 1, 2: 2, 3: 3, 4: 4}
    assert len(plans) == 5
    for plan in plans:
        assert plan.count("ENSURE_REQUIREMENTS") == 1, plan


def test_breadth_first_leaves_visited_vertices_in_place(spark, monkeypatch):
    """A hop moves its frontier and what that leads to, but no vertex that earlier hops reached."""
    path = spark.createDataFrame([(i, i + 1) for i in range(6)] + [(3, 0), (5, 2)], "src long, dst long")
    plans, join = [], type(path).join

    def noted(self, other, on=None, how=None):
        joined = join(self, other, on, how)
        if how == "left_anti":
            plans.append(joined._jdf.queryExecution().executedPlan().toString())
        return joined

    monkeypatch.setattr(type(path), "join", noted)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = {r.node: r.hops for r in breadth_first(path, spark.createDataFrame([(0,)], "node long")).collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert got == {i: i for i in range(1, 7)}
    assert len(plans) >= 7
    for plan in plans:
        assert plan.count("ENSURE_REQUIREMENTS") == 2, plan


def test_daily_fee_counts(spark, sf001):
    from ledgerframe.plans import ledger

    fees = ledger.transaction_fees_job(spark, sf001).where("fee is not null")
    x = ledger.LegacyExport(spark, sf001)
    acc = x.transaction_times.where("accepted and block_time is not null")
    joined = fees.join(acc, "transaction_id")
    total = joined.selectExpr("count(*) n", "sum(fee) s").first()
    got = ledger.daily_fee_stats_job(spark, sf001).selectExpr("sum(transactions) n", "sum(total_fee) s").first()
    assert (got.n, got.s) == (total.n, total.s)


def test_balance_history_ends_at_unspent_totals(spark, sf001):
    from ledgerframe.plans import ledger

    history = ledger.address_balance_history_job(spark, sf001).collect()
    by_address = {}
    for r in history:
        by_address.setdefault(r.address, []).append(r)
    # the NULL day sorts first, then days ascending; the last row closes the history
    last = {a: sorted(rows, key=lambda r: (r.day is not None, r.day))[-1].balance for a, rows in by_address.items()}
    totals = {r.address: r.received - r.spent for r in ledger.address_received_spent_job(spark, sf001).collect()}
    assert last == totals
    balances = {r.address: r.balance for r in ledger.address_balances_job(spark, sf001).collect()}
    assert {a: b for a, b in totals.items() if b} == {a: b for a, b in balances.items() if b}
