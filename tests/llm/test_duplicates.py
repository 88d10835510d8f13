import hashlib
import random

import numpy as np

from ledgerframe.llm.decontamination import mark_leaks, tile
from ledgerframe.llm.repeats import COVER, PERIOD, remove_repeats
from ledgerframe.llm.simhash import fingerprint, fuzzy_keys, near_copies


def _words(rng, n):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(n))


def test_fingerprints_within_two_bits_share_a_key():
    rng = np.random.default_rng(1)
    prints = rng.integers(0, 1 << 63, 400, dtype=np.uint64) * np.uint64(2) + rng.integers(0, 2, 400, dtype=np.uint64)
    near = prints ^ (np.uint64(1) << rng.integers(0, 64, 400).astype(np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, 400).astype(np.uint64))
    (a, ka), (b, kb) = fuzzy_keys(prints), fuzzy_keys(near)
    assert all(set(ka[a == k]) & set(kb[b == k]) for k in range(400))


def test_near_copies_match_all_pairs(documents):
    rng = random.Random(3)
    base = [_words(rng, 60) for _ in range(12)]
    rows = [(i, t) for i, t in enumerate([None, "", " \n", "one", "ONE", *base, *(t + " tail" for t in base), *base[:4] * 30])]
    rows += [(None, base[0]), (None, "alone here now"), (7, base[2])]
    prints = [fingerprint(t) for _, t in rows]
    group = list(range(len(rows)))
    for _ in rows:  # plain propagation until nothing changes
        new = [min(group[j] for j in range(len(rows)) if (prints[i] ^ prints[j]).bit_count() <= 2) for i in range(len(rows))]
        if new == group:
            break
        group = new
    low = {}
    for (doc, _), g in zip(rows, group, strict=True):
        if doc is not None:
            low[g] = min(low.get(g, doc), doc)
    wanted = sorted((str(d), p, str(low.get(g))) for (d, _), p, g in zip(rows, prints, group, strict=True))
    found = near_copies(documents(rows)).collect()
    assert sorted((str(r[0]), r[1] % (1 << 64), str(r[2])) for r in found) == wanted
    assert near_copies(documents([])).count() == 0


def test_the_cover_reaches_every_difference():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def test_repeated_passages_match_brute_force(documents):
    rng = random.Random(5)
    shared = [_words(rng, 30) for _ in range(4)]
    rows = [(i, _words(rng, rng.randint(0, 40)) + rng.choice(shared)[rng.randint(0, 30) :] + "é" * rng.randint(0, 3) + rng.choice(shared)) for i in range(40)]
    rows += [(50, None), (51, ""), (52, rows[3][1]), (53, rows[3][1]), (None, rows[4][1]), (54, "ab" * 200), (55, "ab" * 200), (55, "x" + rows[7][1]), (54, "short")]
    last, low = 1 << 62, {}
    for doc, text in rows:
        raw, doc = (text or "").encode(), last if doc is None else doc
        for k in range(len(raw) - 49):
            low[raw[k : k + 50]] = min(low.get(raw[k : k + 50], last), doc)
    wanted = []
    for doc, text in rows:
        raw, key = (text or "").encode(), last if doc is None else doc
        gone = {j for k in range(len(raw) - 49) if low[raw[k : k + 50]] < key for j in range(k, k + 50)}
        kept = bytes(b for k, b in enumerate(raw) if k not in gone)
        wanted.append((str(doc), len(raw), len(gone), sum(k - 1 not in gone for k in gone), hashlib.sha256(kept).hexdigest()))
    assert sorted((str(r[0]), *r[1:]) for r in remove_repeats(documents(rows)).collect()) == sorted(wanted)
    assert remove_repeats(documents([])).count() == 0


def test_tiles_are_longest_first_and_do_not_overlap():
    item, text = np.arange(1, 21, dtype=np.uint64), np.array([*range(11, 21), 0, *range(1, 11)], np.uint64)
    assert sorted(tile(item, text)) == [(0, 11, 10), (10, 0, 10)]


def test_leaks_in_any_order_are_found(spark, documents):
    rng = random.Random(9)
    item = [_words(rng, 10) for _ in range(2)]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, "too short"), (3, None)], "item_id long, text string")
    texts = [_words(rng, 50) + " " + item[0].upper() + "! " + item[1], item[1] + " and " + item[0], item[0], _words(rng, 500), None, "", "too short"]
    docs = documents([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, leaks_0 string")
    found = mark_leaks(docs, benchmark).orderBy("doc_id").collect()
    assert [[x["item_id"] for x in r["leaks"]] for r in found] == [[1], [1], [], [], [], [], [2]]
    assert all(r["leaks_0"] == "x" for r in found)
    assert all(not r["leaks"] for r in mark_leaks(docs, benchmark.where("false")).collect())


def test_leaks_of_short_items_and_scripts_without_spaces(spark, documents):
    items = ["Zebra Quartz", "水は何度で沸騰しますか。", "光合作用在哪里进行？", "?!"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    texts = ["a zebra, quartz!", "quartz zebra", "昨日の問題は「水は何度で沸騰しますか」でした。", "请问光合作用在哪里进行呢", "水は冷たい。光合作用", "zebra", None]
    found = mark_leaks(documents(list(enumerate(texts))), benchmark).orderBy("doc_id").collect()
    assert [[x["item_id"] for x in r["leaks"]] for r in found] == [[0], [], [1], [2], [], [], []]


def test_longest_shared_runs_are_marked_first():
    rng = np.random.default_rng(6)
    for _ in range(200):
        item, text = (rng.integers(1, 4, rng.integers(0, 40)).astype(np.uint64) for _ in range(2))
        free, used, wanted = [True] * len(item), [True] * len(text), []
        for n in range(min(len(item), len(text)), 2, -1):
            for j in range(len(text) - n + 1):
                for i in range(len(item) - n + 1):
                    if all(free[i : i + n]) and all(used[j : j + n]) and (item[i : i + n] == text[j : j + n]).all():
                        free[i : i + n] = used[j : j + n] = [False] * n
                        wanted.append((i, j, n))
        assert tile(item, text, 3) == wanted


def test_long_items_are_found_and_common_names_are_not(spark, documents):
    rng = random.Random(8)
    long, short = _words(rng, 5000).split(), "Photosynthesis converts sunlight"
    turned = " ".join(long[2500:] + ["between"] + long[:2500])
    docs = documents([(1, turned), (2, "We went to Paris."), (3, f"He said: {short.lower()}!"), (4, " ".join(long[:3000])), (5, None)])
    benchmark = spark.createDataFrame([(1, " ".join(long)), (2, "Paris"), (3, short), (4, None), (5, "")], "item_id long, text string")
    found = {r["doc_id"]: [x["item_id"] for x in r["leaks"]] for r in mark_leaks(docs, benchmark).collect()}
    assert found == {1: [1], 2: [], 3: [3], 4: [], 5: []}
