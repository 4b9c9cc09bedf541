"""Phrases against a plain count in Python, and counting across block and stretch edges."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from airstar.llm import phrases as ph
from airstar.llm import words
from airstar.session import Scratch


def _pieces(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [re.findall("[^ \t]+", piece) for piece in re.split("[.,;:!?\n\v\f\r]", lower)]


def _expected(rows, top, min_count=10):
    counts, total = {}, Counter()
    for text, lang in rows:
        found = counts.setdefault(lang or "und", Counter())
        for piece in _pieces(text):
            total[lang or "und"] += len(piece)
            for size in (1, 2, 3):
                found.update(tuple(piece[i:i + size]) for i in range(len(piece) - size + 1))
    out = []
    for lang, f in counts.items():
        kept = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        ranked = []
        for p, a in kept.items():
            if any(len(q) > len(p) and p in (q[:2], q[1:]) and 100 * b >= 50 * a for q, b in kept.items()):
                continue
            score, cut = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        out += [(lang, i, p.decode(), -a, left, right, total[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


def _rows(n=400):
    random.seed(5)
    vocabulary = ["New", "york", "état", "ÉTAT", "the", "of", "x", "x", "日本", "san", "jose's", "a\u0000b"]
    marks = [" ", " ", "  ", "\t", "\r\n", ", ", ".", "   "]
    rows = [("".join(random.choice(vocabulary) + random.choice(marks) for _ in range(random.randrange(60))),
             random.choice(["en", "fr", None, "und"])) for _ in range(n)]
    return rows + [(None, "en"), ("", None), (" . ", "en"), ("x " * 3000, "en"), ("los angeles county " * 12, "es")] + rows[:3]


def test_equals_a_plain_count(spark):
    rows = _rows()
    docs = spark.createDataFrame([(t, lang, "clash", 1, 2) for t, lang in rows], "text string, lang string, word string, n int, w0 int")
    for top in (7, 2000):
        got = ph.mine_phrases(docs.repartition(3), Scratch(spark, "test"), top=top)
        assert sorted(tuple(r) for r in got.collect()) == _expected(rows, top)
    assert ph.mine_phrases(docs.where("false"), Scratch(spark, "test")).count() == 0


def test_phrases_are_counted_once_across_blocks_and_stretches(monkeypatch):
    monkeypatch.setattr(ph, "STRETCH_WORDS", 50)
    monkeypatch.setattr(words, "BLOCK_BYTES", 64)
    rows = _rows(60)
    batch = pa.RecordBatch.from_pydict({"text": [t for t, _ in rows], "lang": ["en"] * len(rows)})
    every = np.full(1 << (ph.FILTER_BITS - 5), 0xFFFFFFFF, np.uint32)
    for size in (2, 3):
        got = Counter()
        for part in ph._count_phrases(size, every, 0)(iter([batch, batch])):
            for *_, n in zip(*(c.to_pylist() for c in part.columns)):
                got["all"] += n
        assert got["all"] == 2 * sum(max(len(p) - size + 1, 0) for t, _ in rows for p in _pieces(t))


def test_full_and_sparse_tiles_count_alike(monkeypatch):
    rng = np.random.default_rng(2)
    left, right = (np.minimum(rng.geometric(0.02, 20_000), 300) for _ in range(2))
    want = Counter(zip(left.tolist(), right.tolist()))
    for tile in (4, 16, 1024):
        monkeypatch.setattr(ph, "TILE", tile)
        a, b, n = ph.count_pairs(left, right)
        assert len(a) == len(want) and dict(zip(zip(a.tolist(), b.tolist()), n.tolist())) == want
