"""Near-duplicate groups against all pairs of brute-force shingle sets."""

import random
import re

import numpy as np

from airstar.llm import near_duplicates as nd
from airstar.llm.components import connected_components
from airstar.session import Scratch


def _sets(rows):
    out = {}
    for doc_id, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        out[doc_id] = {tuple(w[k:k + 5]) for k in range(len(w) - 4)} if len(w) >= 5 else ({tuple(w)} if w else set())
    return out


def _components(sets, percent=85):
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                a_root, b_root = find(a), find(b)
                root[max(a_root, b_root)] = min(a_root, b_root)
    return {i: find(i) for i in sets}


def test_groups_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK_SETS", 20)  # the large family below is dealt out as many pairs of blocks
    rng = random.Random(9)
    vocabulary = [f"w{i}" for i in range(400)]
    rows, doc_id = [], 0
    for copies in (70, 5, 4, 3, 2, 2, 1, 1, 1):
        base = rng.choices(vocabulary, k=rng.randrange(60, 200))
        for _ in range(copies):
            own = list(base)
            for _ in range(rng.randrange(6)):
                own[rng.randrange(len(own))] = rng.choice(vocabulary)
            rows.append((doc_id, " ".join(own)))
            doc_id += 7
    rows += [(-5, rows[3][1].upper()), (-6, None), (-7, ""), (-8, " \n"), (-9, "one two"), (-10, "ONE  two"), (-11, "one three")]
    rows += [(10_000, "a b c d e f g h i j"), (10_001, "a b c d e f g h i j k"), (10_002, "long " * 20_000)]
    df = spark.createDataFrame([(d, t, b"x", 1) for d, t in rows], "doc_id long, text string, digest binary, family int")
    got = nd.near_duplicate_groups(df, Scratch(spark)).collect()
    sets = _sets(rows)
    assert {r.doc_id: r.component_id for r in got} == _components(sets)
    assert all(r.n_shingles == len(sets[r.doc_id]) and r.kept == (r.doc_id == r.component_id) for r in got)
    assert len(got) == len(rows)


def test_empty_table(spark):
    assert nd.near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string"), Scratch(spark)).count() == 0


def test_registers_estimate_similarity_and_merge():
    rng = np.random.default_rng(1)
    pool = rng.integers(0, 2**63, 30_000, dtype=np.int64).astype(np.uint64)
    for n, m, shared in ((9_000, 9_000, 8_000), (900, 1_000, 700), (5_000, 12_000, 3_000)):
        a, b = np.sort(pool[:n]), np.sort(pool[n - shared:n - shared + m])
        x, y, union = nd.set_sketches([a, b, np.union1d(a, b)])
        assert (np.maximum(x, y) == union).all()
        j = nd.likely_similarity(np.array([(x > y).sum()]), np.array([(x < y).sum()]), np.array([n]), np.array([m]))[0]
        assert abs(j - shared / (n + m - shared)) < 0.12


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 100), (102, 101)], "a long, b long")
    got = {r.id: r.component for r in connected_components(edges, Scratch(spark)).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 101, 102: 101}
