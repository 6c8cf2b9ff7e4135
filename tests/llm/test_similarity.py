"""Near-duplicates, fingerprints and neighbours against brute force."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import components, permutation_index, simhash, winnowing


def test_components_of_a_chain_a_star_and_a_pair(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(200, 260)]
    links = spark.createDataFrame([*chain, *star, (2, 1), (1, 2), (5, 5)], "a long, b long")
    found = {row["node"]: row["component"] for row in components.connected_components(links).collect()}
    assert found == {**{i: 100 for i in range(100, 161)}, **{i: 7 for i in (7, *range(200, 260))}, 1: 1, 2: 1}
    assert components.connected_components(links.where("false")).count() == 0


def test_fingerprint_by_bits():
    import xxhash

    text = "The cat\tsat ON the mat  and the cat sat on the mat"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(len(words) - 3)]
    want = sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))
    assert simhash.fingerprint(text) == want
    assert simhash.fingerprint("Two words") == xxhash.xxh64_intdigest("two words", 42)
    assert simhash.fingerprint(" \n") == 0


def test_links_connect_what_all_pairs_connect(spark):
    """Random fingerprints around a few centers, among them one dense group that must be split."""
    draw = random.Random(5)
    prints = set()
    for size in (1, 3, 40, 400):
        center = draw.getrandbits(64)
        for _ in range(size):
            prints.add(center ^ sum({1 << draw.randrange(64) for _ in range(draw.randrange(4))}))
    prints = np.array(sorted(prints), np.uint64)
    parent = {int(x): int(x) for x in prints}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for x in prints:
        for y in prints[np.bitwise_count(prints ^ x) <= 4]:
            parent[max(root(int(x)), root(int(y)))] = min(root(int(x)), root(int(y)))
    rows = spark.createDataFrame([(int(x),) for x in prints.view(np.int64)], "fingerprint long")
    links = simhash.link_fingerprints(rows, distance=4, group_rows=64).collect()
    assert all(((r["a"] ^ r["b"]) & (1 << 64) - 1).bit_count() <= 4 for r in links)
    mine = {int(x): int(x) for x in prints}

    def find(x):
        while mine[x] != x:
            x = mine[x]
        return x

    for r in links:
        a, b = find(r["a"] % (1 << 64)), find(r["b"] % (1 << 64))
        mine[max(a, b)] = min(a, b)
    assert {x: find(x) for x in mine} == {x: root(x) for x in parent}


def test_near_duplicates_with_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(400))
    rows = [(4, long), (2, long), (9, long + " end"), (3, None), (8, "  "), (5, "alone here"), (None, "alone here")]
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    groups = sorted((r["doc_id"] or -1, r["component_id"]) for r in found)
    assert groups == [(-1, 5), (2, 2), (3, 3), (4, 2), (5, 5), (8, 3), (9, 2)]


def test_winnowing_by_definition():
    text = "abracadabra abracadabra cadabra"
    k, window = 4, 6
    hashes = winnowing.kgram_hashes(text, k)
    assert len({int(h) for h, i in zip(hashes, range(99)) if text[i : i + k] == "abra"}) == 1
    want = []
    for start in range(len(hashes) - window + 1):
        part = hashes[start : start + window]
        at = start + window - 1 - int(np.argmin(part[::-1]))
        if at not in want:
            want.append(at)
    kept, positions = winnowing.winnow(text, k, window)
    assert positions.tolist() == want
    assert (kept.view(np.uint32) == hashes[want]).all()


def test_shared_passage_is_found(spark):
    draw = random.Random(1)
    noise = lambda n: "".join(draw.choice("abcdefgh ") for _ in range(n))
    passage = noise(48)
    rows = [(noise(500) + passage + noise(90), noise(70) + passage), (None, ""), ("short", "short"), ("😀é" * 40, "other")]
    rows = spark.createDataFrame(rows, "a string, b string")
    prints = rows.select(*[winnowing.fingerprint(F.col(c)).alias(c) for c in "ab"])
    near = [r[0] for r in prints.select(winnowing.likeness(F.col("a"), F.col("b"))).collect()]
    assert 0 < near[0] < 1 and near[1:] == [1.0, 1.0, 0.0]


def test_neighbours_reach_nine_tenths_of_brute_force(spark):
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(3000, 32))
    vectors[100:130] = vectors[5]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(9001, None, ""), (9002, [0.0] * 32, ""), (9003, [float("nan")] * 32, ""), (9004, [None] * 32, ""), (None, [9.0] * 32, "")]
    table = spark.createDataFrame([*rows, *odd, rows[7]], "vec_id long, embedding array<double>, score string")
    found = permutation_index.nearest_neighbours(table, table.where("vec_id % 20 = 0"), k=10, block_rows=1000).collect()
    hits = 0
    for query in range(0, 3000, 20):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        own = sorted((r for r in found if r["query_id"] == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 11))
        assert np.allclose([r["score"] for r in own], scores[[r["vec_id"] for r in own]], rtol=1e-12)
        hits += len({r["vec_id"] for r in own} & set(np.lexsort((np.arange(3000), -scores))[:10].tolist()))
    assert len(found) == 1500 and hits >= 0.9 * 1500
    assert permutation_index.nearest_neighbours(table.where("false"), table).count() == 0


def test_one_large_group_equals_all_pairs(spark):
    """10,000 fingerprints on a path of single-bit changes and some far ones; few shuffled keys may be frequent."""
    draw = random.Random(8)
    at, prints = draw.getrandbits(64), set()
    while len(prints) < 10_000:
        at ^= 1 << draw.randrange(64)
        prints.add(at)
    far = {draw.getrandbits(64) for _ in range(50)}
    rows = spark.createDataFrame([(x - (1 << 64) if x >> 63 else x,) for x in prints | far], "fingerprint long")
    parts = components.connected_components(simhash.link_fingerprints(rows)).collect()
    assert {r["node"] % (1 << 64) for r in parts} == prints
    assert len({r["component"] for r in parts}) == 1


@pytest.mark.parametrize("kind", ["unit", "lengths", "offset"])
def test_recall_on_any_vectors(spark, kind):
    """Unit vectors around some centers, the same with lognormal lengths, and with a common offset."""
    draw = np.random.default_rng(6)
    vectors = draw.normal(size=(40, 48))[draw.integers(0, 40, 2500)] + 0.8 * draw.normal(size=(2500, 48))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    if kind == "lengths":
        vectors *= draw.lognormal(0, 1, size=(2500, 1))
    if kind == "offset":
        vectors += draw.normal(size=48) / 3
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    hits = 0
    for r in permutation_index.nearest_neighbours(table, table.where("vec_id % 20 = 0")).groupBy("query_id").agg(F.collect_set("vec_id").alias("ids")).collect():
        scores = vectors @ vectors[r["query_id"]]
        scores[r["query_id"]] = -np.inf
        hits += len(set(r["ids"]) & set(np.argsort(-scores)[:20].tolist()))
    assert hits >= 0.9 * 20 * 125


def test_links_and_their_facts_are_never_broadcast(spark):
    """Small as they look when compressed, they may hold more rows than fit in the memory of Spark's driver."""
    numbers = spark.range(200)
    linked = simhash.link_fingerprints(numbers.select(F.col("id").alias("fingerprint")))
    least = components.with_least(numbers.select(F.col("id").alias("u"), (F.col("id") + 1).alias("v")))
    for found in (linked, least):
        assert found.collect()
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
