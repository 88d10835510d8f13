"""Tainted coins and flows between owners against plain Python; the ledgers are made up."""

from __future__ import annotations

import random
import tracemalloc
from collections import defaultdict

import pandas as pd
import pytest

from ledgerframe.plans.flows import owner_flows, settle, tainted_balances, tainted_shares

INPUTS = "transaction_id binary, index smallint, previous_outpoint_hash binary, previous_outpoint_index smallint"
OUTPUTS = "transaction_id binary, index smallint, amount bigint, script_public_key_address string"


def name(n):
    return n.to_bytes(2, "big")


@pytest.mark.parametrize("seed,block_links", [(1, 10_000), (2, 25), (3, 7)])
def test_taint_follows_long_paths(spark, seed, block_links):
    rng = random.Random(seed)
    inputs, outputs, shares = [], {}, {}
    for n in range(120):
        amounts = [rng.choice([None, 0, rng.randrange(1, 99), rng.randrange(1, 99)]) for _ in range(rng.randint(1, 3))]
        spent = [(p, rng.randrange(3)) for p in {n - 1, rng.randrange(max(1, n))} if n and n % 17]
        inputs += [(name(n), i, name(p), k) for i, (p, k) in enumerate(spent)]
        known = [(outputs[o][0], 1.0 if outputs[o][1] == "a1" else shares[o[0]]) for o in spent if o in outputs and (outputs[o][0] or 0) > 0]
        shares[n] = sum(a * s for a, s in known) / sum(a for a, _ in known) if known else 0.0
        for k, amount in enumerate(amounts):
            outputs[n, k] = (amount, rng.choice([None, "a1", "a2", "a3", "a4", "a5", "a6", "a7", "a8"]))
    rows = [(name(n), k, *o) for (n, k), o in outputs.items()]
    ins, outs = spark.createDataFrame(inputs, INPUTS), spark.createDataFrame(rows, OUTPUTS)
    times = spark.createDataFrame([(name(n), n // 3 if n % 5 else None) for n in range(120)], "transaction_id binary, block_time bigint")
    marked = spark.createDataFrame([("a1",), ("a1",), ("unknown",)], "address string")
    found = tainted_shares(marked, times, ins, outs, block_links)
    assert {int.from_bytes(r[0], "big"): pytest.approx(r[1]) for r in found.collect()}.items() <= shares.items()
    wanted = defaultdict(lambda: [0, 0.0])
    for (n, _), (amount, address) in outputs.items():
        if address:
            wanted[address][0] += amount or 0
            wanted[address][1] += (amount or 0) * (1.0 if address == "a1" else shares[n])
    balances = tainted_balances(marked, found, outs.withColumnRenamed("script_public_key_address", "address"))
    assert {r[0]: [r[1], pytest.approx(r[2])] for r in balances.collect()} == dict(wanted)
    nobody = tainted_shares(marked.where("false"), times, ins, outs, block_links)
    assert {r["share"] for r in nobody.collect()} == {0.0}


def test_flows_between_owners(spark):
    # 1 creates coins; 2 pays a stranger and returns change to the sender's other address; 3 is not accepted
    outs = [(1, 0, 50, "a"), (1, 1, 7, "b"), (2, 0, 30, "c"), (2, 1, 5, "c"), (2, 2, 15, "b"), (2, 3, None, "d"), (2, 4, 1, None), (3, 0, 15, "a")]
    inputs = spark.createDataFrame([(name(2), 0, name(1), 0), (name(2), 1, name(1), 1), (name(3), 0, name(2), 0)], INPUTS)
    outputs = spark.createDataFrame([(name(n), *rest) for n, *rest in outs], OUTPUTS)
    clusters = spark.createDataFrame([("a", "a", 2), ("b", "a", 2), ("c", "c", 1), ("d", "d", 1)], "address string, cluster_id string, cluster_size bigint")
    known = spark.createDataFrame([("b", "Shop"), ("a", "Éclair"), ("c", "Shop"), ("x", "none")], "address string, name string")
    accepted = spark.createDataFrame([(name(1),), (name(2),)], "transaction_id binary")
    found = {tuple(r) for r in map(lambda r: (r[0], r[1], r[2], r[3], tuple(r[4]), tuple(r[5])), owner_flows(clusters, known, accepted, inputs, outputs).collect())}
    assert found == {("a", "c", 1, 35, ("Shop", "Éclair"), ("Shop",)), ("a", "d", 1, 0, ("Shop", "Éclair"), ())}


def test_settling_a_block_takes_little_memory():
    n = 20_000
    names = [i.to_bytes(32, "big") for i in range(n + 1)]
    links = pd.DataFrame({"block": 0, "child": names[1:], "parent": names[:-1], "weight": 1.0, "base": 0.0})
    outside = pd.DataFrame({"parent": names[:1], "share": [0.5]})
    tracemalloc.start()
    shares = settle(links, outside)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(shares) == n and (shares["share"] == 0.5).all()
    assert peak < 300 * n
