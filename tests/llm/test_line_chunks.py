"""Shared passages are taken out whole, and everything else comes through unchanged."""

import random

from pyspark.sql import functions as F

from airstar.llm import line_chunks as lc
from airstar.session import Scratch


def _line(rng, n):
    return " ".join("".join(rng.choices("abcdefghijkl", k=5)) for _ in range(n))


def _text(rng, lines):
    return "\n".join(_line(rng, rng.randrange(1, 30)) for _ in range(lines))


def test_chunks_join_to_the_text(spark):
    rng = random.Random(1)
    texts = ["", "\n", "a", "a\n", "\n\na\n", None] + [_text(rng, rng.randrange(1, 30)) for _ in range(50)]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = [r[0] for r in df.select(lc.chunks(F.col("text"))).collect()]
    assert [None if g is None else "\n".join(g) for g in got] == texts
    assert any("\n" in chunk for g in got if g for chunk in g)


def test_later_copies_of_passages_go_and_the_rest_stays(spark):
    rng = random.Random(5)
    passage = [_line(rng, 20), _line(rng, 25), _line(rng, 15)]
    own = [[_line(rng, rng.randrange(2, 25)) for _ in range(8)] for _ in range(60)]
    rows, want = [], {}
    for i, lines in enumerate(own):
        at = rng.randrange(9)
        text = "\n".join([*lines[:at], *passage, *lines[at:]] if i % 2 else lines)
        rows.append((i, text, "kept", 3))
        want[i] = "\n".join(lines) if i % 2 and i > 1 else text
    header = _line(rng, 13)  # repeated, but too short to be a passage
    for i in range(100, 110):
        want[i] = header + "\n" + _line(rng, 9)
        rows.append((i, want[i], None, 3))
    rows += [(200, rows[7][1], "x", 3), (201, None, "x", 3), (202, "", "x", 3), (1, rows[1][1], "kept", 3),
             (203, "\n".join(_line(rng, 3) for _ in range(20_000)), "x", 3)]
    want |= {200: "", 201: None, 202: "", 203: rows[-1][1]}
    df = spark.createDataFrame(rows, "doc_id long, text string, chunk string, removed_chunks int")
    got = lc.remove_repeated_passages(df, Scratch(spark))
    assert got.columns == ["doc_id", "text", "chunk", "removed_chunks"]
    found = got.collect()
    assert len(found) == len(rows)
    assert {r.doc_id: r.text for r in found} == want
    assert {r.doc_id for r in found if r.removed_chunks} == {*range(3, 60, 2), 200}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert lc.remove_repeated_passages(docs, Scratch(spark)).count() == 0


def test_passages_of_over_fifty_words_are_found_whatever_stands_around_them(spark):
    rng = random.Random(12)
    rows = []
    for k in range(40):
        passage = [_line(rng, n) for n in rng.choice([(51,), (5, 46), (20, 26, 6), (7, 40, 7), (12, 13, 14, 13), (3, 52)])]
        for copy in range(2):
            around = [[_line(rng, rng.randrange(1, 12)) for _ in range(3)] for _ in range(2)]
            rows.append((2 * k + copy, "\n".join([*around[0], *passage, *around[1]])))
    got = {r.doc_id: r for r in lc.remove_repeated_passages(
        spark.createDataFrame(rows, "doc_id long, text string"), Scratch(spark)).collect()}
    assert all(got[i].removed_chunks > 0 for i in range(1, 80, 2))
    assert all(got[i].text == rows[i][1] for i in range(0, 80, 2))


def test_blank_lines_do_not_break_a_passage(spark):
    rng = random.Random(14)
    rows, want = [], {}
    for k in range(20):
        passage = [_line(rng, 30) for _ in range(3)]
        for copy, gap in enumerate(("\n\n", "\n \n\n")):
            before, after = _line(rng, 20), _line(rng, 20)
            rows.append((2 * k + copy, f"\n{before}\n\n{gap.join(passage)}\n\n{after}\n"))
            want[2 * k + copy] = f"\n{before}\n\n{after}\n" if copy else rows[-1][1]
    got = lc.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), Scratch(spark)).collect()
    assert {r.doc_id: r.text for r in got} == want


def test_passages_of_short_lines_are_taken_out_whole(spark):
    rng = random.Random(15)
    rows, want = [], {}
    for k in range(60):
        lines, n = rng.choice([(9, 6), (10, 7), (20, 5), (45, 1)])
        passage = [_line(rng, n) for _ in range(lines)]
        for copy in range(2):
            before, after = ([_line(rng, rng.randrange(1, 8)) for _ in range(4)] for _ in range(2))
            rows.append((2 * k + copy, "\n".join([*before, *passage, *after])))
            want[2 * k + copy] = "\n".join([*before, *after]) if copy else rows[-1][1]
    got = lc.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), Scratch(spark)).collect()
    assert {r.doc_id: r.text for r in got} == want


def _shared(spark, passage):
    """Whether the second of two documents around a passage loses exactly that passage."""
    rows = [(1, f"one before\n{passage}\none after"), (2, f"two before\n{passage}\ntwo after")]
    got = {r.doc_id: r.text for r in lc.remove_repeated_passages(
        spark.createDataFrame(rows, "doc_id long, text string"), Scratch(spark)).collect()}
    assert got[1] == rows[0][1]
    assert got[2] in (rows[1][1], "two before\ntwo after")
    return got[2] != rows[1][1]


def test_words_are_counted_whatever_parts_them(spark):
    rng = random.Random(16)
    assert not _shared(spark, " " * 60 + "}")
    assert not _shared(spark, "\n".join(" " * 20 + name + " " * 30 + "= 0;" for name in ("a", "bc", "def")))
    assert _shared(spark, _line(rng, 60).replace(" ", "\t"))
    assert _shared(spark, "".join(chr(rng.randrange(0x4E00, 0x9FA5)) for _ in range(520)))


def _plain_removal(texts, least):
    """Every pair of equal stretches of lines of at least ``least`` words, marked in the later place."""
    lines = [t.split("\n") for t in texts]
    gone = [set() for _ in texts]
    places = [(d, i) for d, own in enumerate(lines) for i in range(len(own))]
    for d, i in places:
        for e, j in places:
            if (e, j) >= (d, i):
                break
            size = 0
            while i + size < len(lines[d]) and j + size < len(lines[e]) and lines[d][i + size] == lines[e][j + size]:
                size += 1
            if sum(len(line.split()) for line in lines[d][i:i + size]) >= least:
                gone[d].update(range(i, i + size))
    return ["\n".join(line for i, line in enumerate(own) if i not in out) for own, out in zip(lines, gone)]


def test_removal_equals_comparing_all_stretches_of_lines(spark):
    rng = random.Random(17)
    pool = [_line(rng, rng.randrange(1, 16)) for _ in range(25)]
    texts = []
    for _ in range(60):
        at = rng.randrange(len(pool))
        texts.append("\n".join([*rng.choices(pool, k=rng.randrange(1, 6)), *pool[at:at + rng.randrange(1, 9)],
                                _line(rng, 5), *rng.choices(pool, k=rng.randrange(4))]))
    got = lc.remove_repeated_passages(spark.createDataFrame(enumerate(texts), "doc_id long, text string"), Scratch(spark), 30)
    assert [r.text for r in got.orderBy("doc_id").collect()] == _plain_removal(texts, 30)
