"""Jaccard joins, centroid clustering and importance resampling against plain Python.

All texts and vectors here are made up for the tests.
"""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rostermill.llm import centroids, jaccard_join, target_sampling


def words(n, seed):
    pick = random.Random(seed)
    return [pick.choice("abcdefgh") + pick.choice("aeiou") + pick.choice("klmnprst") for _ in range(n)]


def near_copies():
    """Odd texts, copies, a chain in which each text resembles only its neighbours, and two large
    groups of near copies that share a passage."""
    base = words(150, 1)
    found = [None, "", " \n", "one", "ONE", "two words", " ".join(base), " ".join(base).upper()]
    for k in range(6):
        found.append(" ".join(words(10 * k, 2) + base[10 * k:]))
    passage = words(60, 3)
    for group in range(2):
        own = words(40, 4 + group) + passage
        for k in range(25):
            changed = own.copy()
            changed[k] = f"changed{k}"
            found.append(" ".join(changed))
    return found + ["Ünïcode İ " * 40, " ".join(words(9_000, 7))]


def shingles(text, width):
    found = (text or "").encode().lower().split()
    width = min(width, len(found))
    return {tuple(found[i:i + width]) for i in range(len(found) - width + 1)} if width else set()


@pytest.mark.parametrize("leaders_first", [True, False])
def test_jaccard_join_equals_all_pairs(spark, monkeypatch, leaders_first):
    if leaders_first:
        monkeypatch.setattr(jaccard_join, "PAIRS_PER_KEY", 0)
    rows = list(enumerate(near_copies()))
    sets = {i: shingles(t, 5) for i, t in rows}
    root = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                root = {k: min(root[a], root[b]) if r in (root[a], root[b]) else r for k, r in root.items()}
    table = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS size", "2 AS id", "3 AS label")
    got = {r.id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_groups(table).collect()}
    assert got == {i: (len(sets[i]), root[i]) for i in sets}
    assert 1 < len({root[i] for i in range(14, 64)}) <= 50 and root[7] == 6


def test_jaccard_join_of_odd_and_empty_tables(spark):
    text = " ".join(words(30, 8))
    rows = [(None, text), (4, text), (4, text), (2, text), (3, None), (2, "another text"), (None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.id, r.component_id) for r in jaccard_join.similar_groups(table).collect()), key=str)
    assert got == [(2, 2), (2, 2), (3, 3), (4, 2), (None, 2), (None, None)]
    assert jaccard_join.similar_groups(table.limit(0)).count() == 0


def test_unlike_pairs_are_dropped_after_the_first_fragments(spark, monkeypatch):
    kept, store = {}, jaccard_join.stored

    def keep(df, purpose):
        kept[purpose] = store(df, purpose)
        return kept[purpose]
    monkeypatch.setattr(jaccard_join, "stored", keep)
    base, passage = words(300, 11), words(30, 12)
    texts = [base, base[:-1] + ["changed"], words(300, 13) + passage, words(300, 14) + passage]
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "id long, text string")
    pairs = spark.createDataFrame([(0, 1), (0, 2), (2, 3)], "a long, b long")
    assert [tuple(r) for r in jaccard_join.linked_pairs(pairs, table, 5, 80).collect()] == [(0, 1)]
    assert [(r.a, r.b) for r in kept["likely-pairs"].collect()] == [(0, 1)]


def plain_clusters(vectors, k, rounds):
    """Plain Python over {id: list of floats}; every distance is worked out."""
    whole = {i: [math.floor(256 * x) for x in v] for i, v in vectors.items()}
    order = sorted(whole, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())
    middles = [whole[i] for i in order[:k]]

    def assign():
        return {i: min((sum((a - b) ** 2 for a, b in zip(v, m)), c) for c, m in enumerate(middles))
                for i, v in whole.items()}
    for _ in range(rounds):
        chosen = assign()
        for c in range(len(middles)):
            mine = [whole[i] for i, (_, own) in chosen.items() if own == c]
            if mine:
                middles[c] = [sum(x) // len(mine) for x in zip(*mine)]
    return {i: (c, d) for i, (d, c) in assign().items()}, middles


def test_clusters_equal_full_comparison(spark):
    pick = np.random.default_rng(5)
    middles = pick.normal(size=(5, 8))
    vectors = {i: [float(np.float32(x)) for x in middles[i % 5] + 0.3 * pick.normal(size=8)] for i in range(300)}
    vectors[300] = vectors[7]                   # the same vector under another id
    vectors[301] = [1000.0] + [0.0] * 7         # far outside all cells
    bad = [(900, None), (901, []), (902, [1.0] * 7), (903, [None] + [1.0] * 7), (904, [float("nan")] * 8),
           (905, [float("-inf")] * 8)]
    table = spark.createDataFrame([*vectors.items(), *bad], "vec_id long, embedding array<float>") \
        .selectExpr("*", "1 AS id", "2 AS vector", "3 AS cells")
    got, found = centroids.cluster_vectors(table, clusters=9, dimensions=8)
    want, want_middles = plain_clusters(vectors, 9, 5)
    assert {r.id: (r.cluster, r.distance) for r in got.collect()} == want
    assert found.tolist() == want_middles
    few, found = centroids.cluster_vectors(table.filter("vec_id < 3"), clusters=9, dimensions=8)
    assert len(found) == 3 and sorted(r.distance for r in few.collect()) == [0, 0, 0]
    assert centroids.cluster_vectors(table.limit(0), dimensions=8)[0].count() == 0


def test_missing_ids_and_huge_components(spark):
    rows = [(None, [1e30, 0.0]), (1, [-1e30, 0.0]), (1, [0.5, 0.5]), (2, [0.5, 0.5])]
    got, found = centroids.cluster_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"),
                                           clusters=2, dimensions=2)
    assert got.count() == 4 and len(found) == 2


def plain_draw(docs, target, percent, min_words):
    def features(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        runs = found + [f"{a} {b}" for a, b in zip(found, found[1:])]
        return len(found), [zlib.crc32(r.encode()) % 10_000 for r in runs]
    source = Counter(f for _, text in docs for f in features(text)[1])
    wanted = Counter(f for text in target for f in features(text)[1])
    s_all, t_all = sum(source.values()) + 10_000, sum(wanted.values()) + 10_000
    rows = []
    for i, text in docs:
        n, found = features(text)
        gains = [math.floor(1000 * math.log((wanted[f] + 1) * s_all / ((source[f] + 1) * t_all))) for f in found]
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gains) // len(gains) if gains else 0
        rows.append((i, n, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))))
    able = sorted((r for r in rows if r[1] >= min_words), key=lambda r: (-r[4], r[0]))
    ranks = {r[0]: k + 1 for k, r in enumerate(able[:len(able) * percent // 100])}
    return {r[0]: (*r[1:], ranks.get(r[0])) for r in rows}


def test_draw_equals_plain_python(spark):
    docs = [(i, " ".join(words(5 + i % 40, i % 90))) for i in range(400)]
    docs += [(400, None), (401, ""), (402, "Ünïcode İSTANBUL x9y A" * 30), (403, "1 2 3"), (404, " ".join(words(5_000, 1)))]
    target = [" ".join(words(60, k)) for k in range(5)] + [None]
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS id", "2 AS rank", "3 AS score")
    goal = spark.createDataFrame([(t,) for t in target], "text string")
    got = target_sampling.draw_like(table, goal).collect()
    assert {r.id: (r.n_words, r.n_features, r.weight, r.score, r.rank) for r in got} == plain_draw(docs, target, 25, 20)


def test_draw_from_repeated_and_empty_rows(spark):
    text = " ".join(words(30, 1))
    table = spark.createDataFrame([(5, text)] * 40 + [(None, text)] * 3 + [(6, None)], "doc_id long, text string")
    goal = table.select("text").limit(0)
    got = target_sampling.draw_like(table, goal, percent=50).collect()
    assert len(got) == 44 and sorted(r.rank for r in got if r.rank) == list(range(1, 22))
    assert target_sampling.draw_like(table.limit(0), goal).count() == 0


@pytest.mark.parametrize("k", [1, 2, 57, 58, 300])
def test_kth_key_by_counting(spark, k):
    pick = random.Random(k)
    values = [pick.choice([7, pick.randrange(10_000)]) for _ in range(300)]
    table = spark.createDataFrame([(v,) for v in values], "v long")
    key = F.struct("v")
    last = target_sampling.kth_smallest(table, key, k)
    assert table.filter(key <= last).agg(F.max("v")).first()[0] == sorted(values)[k - 1]
