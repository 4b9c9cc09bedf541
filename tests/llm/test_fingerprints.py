"""Fingerprints and edited texts against a plain pass over the sorted documents."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from airstar.llm import fingerprints as fp
from airstar.llm import words


def _docs(n: int = 60):
    random.seed(4)
    vocabulary = ["stone", "river", "Été", "naïve", "x", "and", "the", "grass", "日本"]
    rows = [(i * 3 - 20, " ".join(random.choices(vocabulary, k=random.randrange(120)))) for i in range(n)]
    return rows + [(-20, rows[0][1]), (None, "no id here"), (500, None), (501, ""), (502, "word " * 3000)]


def test_every_document_meets_its_successor(spark):
    rows = _docs()
    df = spark.createDataFrame([(d, t, "x", 1) for d, t in rows], "doc_id long, text string, bucket string, at int")
    got = sorted(fp.fingerprint_edits(df, buckets=7).collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0))
    order = sorted(((d, t or "") for d, t in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    assert [r.doc_id for r in got] == [d for d, _ in order]
    for row, (_, text), (_, following) in zip(got, order, order[1:] + order[:1]):
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        assert row.n_chars == len(text)
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert row.fingerprint == fp.sketches([text])[0].text()
        assert row.edited_fingerprint == fp.sketches([edited])[0].text()
        assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1
        if text == following:
            assert row.near_next == 1


def test_one_document_follows_itself_and_no_document_gives_no_row(spark):
    schema = "doc_id long, text string"
    only = fp.fingerprint_edits(spark.createDataFrame([(1, "a b c d")], schema)).first()
    assert only.edited_sha256 == hashlib.sha256(b"a b a b").hexdigest()
    assert only.near_next == 1
    assert fp.fingerprint_edits(spark.createDataFrame([], schema)).count() == 0


def test_likeness_and_containment_follow_the_true_sets():
    random.seed(1)
    stream = [f"w{random.randrange(10**6)}" for _ in range(30_000)]
    whole, part = " ".join(stream), " ".join(stream[:6_000])
    a, b = fp.sketches([whole, part])
    assert b.contained_in(a) > 0.97
    assert a.likeness(b) == pytest.approx(0.2, abs=0.03)


def test_likeness_of_short_texts_is_that_of_their_shingles():
    random.seed(6)
    for size in range(10, 51):
        words_ = [f"w{random.randrange(10**6)}" for _ in range(size)]
        near = [*words_]
        near[random.randrange(size)] = "changed"
        sets = [{tuple(w[i:i + 5]) for i in range(size - 4)} for w in (words_, near)]
        a, b = fp.sketches([" ".join(words_), " ".join(near)], one_in=1)
        assert a.likeness(b) == pytest.approx(len(sets[0] & sets[1]) / len(sets[0] | sets[1]))
        assert a.contained_in(b) == pytest.approx(len(sets[0] & sets[1]) / len(sets[0]))


def _shingles(text):
    own = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text))
    return {tuple(own[i:i + 5]) for i in range(max(len(own) - 4, min(len(own), 1)))}


def _alike(one, other):
    return len(one & other) / len(one | other) if one | other else 1.0


def test_with_every_hash_kept_the_results_are_those_of_the_shingle_sets(spark):
    rows = _docs()
    got = fp.fingerprint_edits(spark.createDataFrame(rows, "doc_id long, text string"), buckets=3, one_in=1).collect()
    got.sort(key=lambda r: (r.doc_id is not None, r.doc_id or 0))
    texts = [t or "" for _, t in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))]
    for row, text, following in zip(got, texts, texts[1:] + texts[:1]):
        own, edited = _shingles(text), _shingles(fp.edited_text(text, following))
        assert int(row.fingerprint.split(".")[0]) == len(own)
        assert row.near_edited == pytest.approx(_alike(own, edited))
        assert row.near_next == pytest.approx(_alike(own, _shingles(following)))


def test_errors_on_short_texts_are_small_and_sketches_smaller_than_texts():
    random.seed(7)
    pairs, true = [], []
    for _ in range(3000):
        size = random.randrange(10, 51)
        own = [f"w{random.randrange(10**5)}" for _ in range(size)]
        near = own[:size // 2] + [f"v{random.randrange(10**5)}" for _ in range(size - size // 2)]
        pairs += [" ".join(own), " ".join(near)]
        true.append(_alike(*map(_shingles, pairs[-2:])))
    found = fp.sketches(pairs)
    errors = np.array([a.likeness(b) for a, b in zip(found[::2], found[1::2])]) - true
    assert abs(errors.mean()) < 0.01
    assert np.sqrt((errors**2).mean()) < 0.1
    assert sum(len(f.text()) for f in found) < 0.75 * sum(map(len, pairs))


def test_word_hashes_do_not_depend_on_block_size(monkeypatch):
    texts = pa.array(["one two\tthree  four", None, "", " ", "A b\nc d É e f g h", "x" * 90 + " y"])
    whole = words.word_hashes(texts)
    for size in (1, 16, 50):
        monkeypatch.setattr(words, "BLOCK_BYTES", size)
        cut = words.word_hashes(texts)
        assert all((a == b).all() for a, b in zip(whole, cut))
    assert whole[1].tolist() == [4, 0, 0, 0, 9, 2]
