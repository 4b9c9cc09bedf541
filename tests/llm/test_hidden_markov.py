"""The forward recursion against all state paths, the baseline against plain counting."""

import collections
import itertools
import math
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from airstar.llm import hidden_markov as hm
from airstar.llm import words
from airstar.session import Scratch


def test_likelihood_and_expected_counts_equal_a_sum_over_all_paths(monkeypatch):
    monkeypatch.setattr(hm, "STATES", 2)
    rng = np.random.default_rng(0)
    start, move, emit = rng.dirichlet([1, 1]), rng.dirichlet([1, 1], 2), rng.dirichlet([1] * 4, 2).T
    sequences = [[0, 1, 3], [3], [2, 2, 1, 0, 3], [1, 3], [0, 1, 3]]
    moves, emits, want = np.zeros((2, 2)), np.zeros((4, 2)), []
    for symbols in sequences:
        weights = {}
        for path in itertools.product(range(2), repeat=len(symbols)):
            weights[path] = start[path[0]] * math.prod(move[a, b] for a, b in zip(path, path[1:])) * math.prod(
                emit[s, k] for s, k in zip(symbols, path))
        total = sum(weights.values())
        want.append(math.log(total))
        for path, w in weights.items():
            for a, b in zip(path, path[1:]):
                moves[a, b] += w / total
            for s, k in zip(symbols, path):
                emits[s, k] += w / total
    model, flat = hm.Model(start, move, emit), np.concatenate(sequences)
    lengths = np.array([len(s) for s in sequences])
    assert np.allclose(model.forward(flat, lengths)[0], want)
    _, got_moves, got_emits = model.expected_counts(flat, lengths)
    assert np.allclose(got_moves, moves) and np.allclose(got_emits, emits)


def test_baseline_equals_counting_and_the_model_beats_it(spark):
    rng = random.Random(8)
    languages = [[f"{c}{rng.randrange(60)}" for _ in range(40)] for c in "abc"]
    rows = [(i, " ".join(rng.choices(languages[i % 3], k=rng.randrange(5, 80)))) for i in range(400)]
    rows += [(900, None), (901, ""), (902, "Unseen WORDS éa"), (None, "a1 b2"), (4, rows[4][1])]
    df = spark.createDataFrame([(d, t, 1) for d, t in rows], "doc_id long, text string, n long")
    got = hm.score_texts(df, Scratch(spark), symbols=30, head_words=50).collect()
    assert len(got) == len(rows)
    held = {d: d is None or zlib.crc32(str(d).encode()) % 10 == 0 for d, _ in rows}
    tokens = [(d, re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) + [None]) for d, t in rows]
    counts = collections.Counter(w for d, ws in tokens if not held[d] for w in ws)
    total, v = sum(counts.values()), len(counts)
    want = collections.Counter((
        d, held[d], len(ws), sum(counts[w] > 0 for w in ws), total,
        round(sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (v + 1))) for w in ws), 6)) for d, ws in tokens)
    assert collections.Counter((r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6))
                               for r in got) == want
    unseen = [r for r in got if r.held_out and r.doc_id is not None and r.doc_id < 400]
    assert sum(r.score for r in unseen) > 0.9 * sum(r.base_score for r in unseen)
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)
    assert all(r.score < 0 for r in got)


def test_empty_table(spark):
    assert hm.score_texts(spark.createDataFrame([], "doc_id long, text string"), Scratch(spark)).count() == 0


@pytest.mark.parametrize("lengths", [[3], [1, 1, 1], [2, 9, 4]])
def test_rows_are_laid_out_by_step(lengths):
    row, first, active, _ = hm.row_order(np.array(lengths))
    assert sorted(row.tolist()) == list(range(sum(lengths)))
    assert active.sum() == sum(lengths) and first[0] == 0


def test_long_texts_are_scored_in_stretches_with_the_same_result(monkeypatch):
    monkeypatch.setattr(hm, "STATES", 3)
    rng = np.random.default_rng(4)
    model = hm.Model(rng.dirichlet([1] * 3), rng.dirichlet([1] * 3, 3), rng.dirichlet([1] * 5, 3).T)
    sequences = [rng.integers(0, 5, n) for n in (7, 0, 1, 300, 7)]
    lengths = np.array([len(s) for s in sequences])
    filled = [s for s in sequences if len(s)]
    want = model.forward(np.concatenate(filled), lengths[lengths > 0])[0]
    ahead = np.tile(model.start, (5, 1))
    got, _ = model.likelihood(np.concatenate(sequences), lengths, ahead)
    assert np.allclose(got[lengths > 0], want) and got[1] == 0
    total, ahead = 0, ahead[:1]
    for stretch in np.split(sequences[3], [0, 50, 51, 200]):
        own, ahead = model.likelihood(stretch, np.array([len(stretch)]), ahead)
        total += own[0]
    assert np.isclose(total, got[3])


def test_a_long_text_is_cut_between_words():
    text = "añb " * 1000 + "x" * 500 + " end"
    cut = [p[0].as_py() for p in words.parts(pa.array([text]), 64)]
    assert "".join(cut) == text and len(cut) > 40
    assert sum(len(c.split()) for c in cut) == len(text.split())
    assert len(list(words.parts(pa.array([text, "b"]), 64))) == 1
