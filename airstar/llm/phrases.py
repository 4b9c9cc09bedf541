"""Find phrases of two or three words that occur together more often than their parts explain.

A phrase stands within a piece of text between punctuation marks or line ends. Its score is
that of its weakest cut: how often the whole occurs, squared, against how often the two
parts do. A phrase that mostly occurs inside a longer one is left to that one.

Tasks give the words of a stretch of text ids by falling frequency, so frequent pairs lie
together in a table of ids by ids. Full tiles of that table are counted by address, all others
as sorted codes. For three words, pairs are ranked like words and paired with the next word.
Spark adds up the counts of all tasks. Words travel as 64-bit hashes; that no two words share
one is checked, and another hash is taken if they do.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airstar.llm import words
from airstar.session import Scratch

MIN_COUNT = 10
COVERED_PERCENT = 50  # a phrase goes if a longer one makes up this much of its occurrences
TOP = 2000
STRETCH_WORDS = 2_000_000
TILE = 1024  # ids on each side of a tile
FILTER_BITS = 26  # a filter of frequent words or pairs has 2**26 bits, whatever the corpus

_WORD, _SPACE, _BREAK = 0, 1, 2
_KIND = np.zeros(256, np.uint8)
_KIND[[0x20, 0x09]] = _SPACE
_KIND[[*b".,;:!?", 0x0A, 0x0B, 0x0C, 0x0D]] = _BREAK
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _word_blocks(part: pa.RecordBatch, seed: int) -> Iterator[tuple]:
    """The words of all texts, block by block: hashes of language and word, whether a word goes on from the one before, and where it stands.

    Yields ``(keys, joined, text row, lower-case block, starts, stops)``. A block ends between words, so long texts need no more memory.
    """
    codes = words.mix(np.arange(256, dtype=np.uint64) + np.uint64(0x5851F42D4C957F2D + seed))
    langs = np.array([int.from_bytes(hashlib.blake2b(v.encode(), digest_size=8).digest(), "little")
                      for v in part.column("lang").to_pylist()], np.uint64)
    data, offsets = words.text_buffer(part.column("text"))
    at, going = 0, False
    while at < len(data):
        end = min(at + words.BLOCK_BYTES, len(data))
        limit = int(offsets[np.searchsorted(offsets, end)])
        while end < limit and _KIND[data[end]] == _WORD:
            rest = np.flatnonzero(_KIND[data[end:min(end + 4096, limit)]])
            end = end + int(rest[0]) if len(rest) else min(end + 4096, limit)
        block = _LOWER[data[at:end]]
        kind = _KIND[block]
        first = np.unique(offsets[np.searchsorted(offsets, at):np.searchsorted(offsets, end)]) - at
        change = kind == _BREAK
        change[first] = True
        piece = np.cumsum(change, dtype=np.int32)
        word = np.zeros(len(block) + 2, bool)
        word[1:-1] = kind == _WORD
        begins, ends = word[1:-1] & ~word[:-2], word[1:-1] & ~word[2:]
        begins[first] = word[1:-1][first]
        ends[first[first > 0] - 1] = word[1:-1][first[first > 0] - 1]
        start, stop = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        up, down = words.powers(len(block) + 1)
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(codes[block] * up[:len(block)], out=sums[1:])
        row = np.searchsorted(offsets, start + at, side="right") - 1
        joined = np.zeros(len(start), bool)
        if len(start):
            joined[0] = going and piece[start[0]] == 0
            joined[1:] = piece[start[1:]] == piece[start[:-1]]
            going = piece[-1] == piece[start[-1]]
        else:
            going = going and piece[-1] == 0
        yield words.mix((sums[stop] - sums[start]) * down[start] ^ langs[row]), joined, row, block, start, stop
        at = end


def _strings(block: np.ndarray, start: np.ndarray, stop: np.ndarray) -> pa.Array:
    """The stretches of a block as an Arrow array of strings."""
    ends = np.cumsum(stop - start)
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    taken = block[np.repeat(start - offsets[:-1], stop - start) + np.arange(offsets[-1])]
    return pa.Array.from_buffers(pa.string(), len(start), [None, pa.py_buffer(offsets), pa.py_buffer(taken)])


def _count_words(seed: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch):
                for keys, _, row, block, start, stop in _word_blocks(part, seed):
                    word, at, n = np.unique(keys, return_index=True, return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(word.view(np.int64)), part.column("lang").take(pa.array(row[at])),
                         _strings(block, start[at], stop[at]), pa.array(n)], ["w0", "lang", "word", "n"])
    return count


def _rank(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each value's id by falling frequency, and the distinct values in that order."""
    distinct, at, n = np.unique(values, return_inverse=True, return_counts=True)
    order = np.argsort(-n, kind="stable")
    ids = np.empty(len(distinct), np.int64)
    ids[order] = np.arange(len(distinct))
    return ids[at], distinct[order]


def count_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every distinct pair of ids and how often it occurs.

    A tile of the table of ids with many pairs is counted by address; the pairs of all others are sorted.
    """
    width = int(right.max(initial=0)) + 1
    across = width // TILE + 1
    tile = left // TILE * across + right // TILE
    present, at, sizes = np.unique(tile, return_inverse=True, return_counts=True)
    full = sizes * 8 >= TILE * TILE
    found = [np.unique((left * width + right)[~full[at]], return_counts=True)]
    order = np.argsort(at, kind="stable")
    ends = np.cumsum(sizes)
    for k in np.flatnonzero(full).tolist():
        own = order[ends[k] - sizes[k]:ends[k]]
        n = np.bincount(left[own] % TILE * TILE + right[own] % TILE)
        cell = np.flatnonzero(n)
        row, column = divmod(int(present[k]), across)
        found.append(((row * TILE + cell // TILE) * width + column * TILE + cell % TILE, n[cell]))
    code = np.concatenate([c for c, _ in found])
    return code // width, code % width, np.concatenate([n for _, n in found])


def _slots(keys: np.ndarray) -> np.ndarray:
    """The place of each word (one column) or pair (two columns) in a filter."""
    mixed = np.zeros(len(keys), np.uint64)
    for column in keys.T:
        mixed = words.mix(mixed * np.uint64(0xD6E8FEB86659FD93) + column)
    return (mixed & np.uint64((1 << FILTER_BITS) - 1)).astype(np.int64)


def _filter_of(phrases: DataFrame, size: int) -> np.ndarray:
    """A bit for every phrase of ``size`` words, as 8 MB of bytes. Others may share a set bit; they are counted and dropped later."""
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = np.unique(_slots(np.stack([c.to_numpy().view(np.uint64) for c in batch.columns], axis=1)))
            place, first = np.unique(slots >> 5, return_index=True)
            bits = np.bitwise_or.reduceat(1 << (slots & 31), first) if len(slots) else slots
            yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(bits)], ["place", "bits"])

    marked = (phrases.select(*[f"w{i}" for i in range(size)]).mapInArrow(mark, "place long, bits long")
              .groupBy("place").agg(F.bit_or("bits").alias("bits")).toArrow())
    bits = np.zeros(1 << (FILTER_BITS - 5), np.uint32)
    bits[marked["place"].to_numpy()] = marked["bits"].to_numpy()
    return bits


def _passes(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slots = _slots(keys)
    return (bits[slots >> 5] >> (slots & 31).astype(np.uint32) & 1).astype(bool)


def _count_phrases(size: int, bits: np.ndarray, seed: int):
    """Count phrases of ``size`` words whose parts of one word less pass the filter."""
    names = [*(f"w{i}" for i in range(size)), "n"]

    def counted(keys: np.ndarray, joined: np.ndarray, counted_before: int) -> pa.RecordBatch:
        last = np.arange(size - 1, len(keys))
        last = last[last >= counted_before]
        for back in range(size - 1):
            last = last[joined[last - back]]
        parts = np.stack([keys[i:len(keys) - size + 2 + i] for i in range(size - 1)], axis=1)
        frequent = _passes(bits, parts)
        last = last[frequent[last - size + 1] & frequent[last - size + 2]]
        ids, distinct = _rank(keys)
        left, pairs = ids[last - size + 1], None
        if size == 3:
            left, pairs = _rank(left * len(distinct) + ids[last - 1])
        left, right, n = count_pairs(left, ids[last])
        begin = [left] if pairs is None else list(np.divmod(pairs[left], len(distinct)))
        columns = [pa.array(distinct[c].view(np.int64)) for c in [*begin, right]]
        return pa.RecordBatch.from_arrays([*columns, pa.array(n.astype(np.int64))], names)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n, before = [], 0, 0
        for batch in batches:
            for part in words.slices(batch):
                for keys, joined, *_ in _word_blocks(part, seed):
                    held.append((keys, joined))
                    n += len(keys)
                    if n >= STRETCH_WORDS:
                        keys, joined = (np.concatenate(c) for c in zip(*held))
                        yield counted(keys, joined, before)
                        # The next stretch starts with the last words, for phrases that reach into it.
                        held, n = [(keys[1 - size:], joined[1 - size:])], 0
                        before = size - 1
        keys, joined = (np.concatenate(c) for c in zip(*held)) if held else (np.zeros(0, np.uint64), np.zeros(0, bool))
        if len(keys) >= size:
            yield counted(keys, joined, before)
    return count


def _score(whole: str, left: str, right: str) -> F.Column:
    """A million times whole² / (left · right), rounded down, exactly."""
    def exact(name):
        return F.col(name).cast("decimal(19,0)")
    return F.call_function("div", exact(whole) * exact(whole) * F.lit(1_000_000).cast("decimal(7,0)"), exact(left) * exact(right))


def mine_phrases(docs: DataFrame, scratch: Scratch, top: int = TOP, min_count: int = MIN_COUNT, seed: int = 0) -> DataFrame:
    """The ``top`` phrases of each language by score, as ``lang, rank, phrase, a, l, r, n, score``.

    ``docs`` needs ``text`` and ``lang``; other columns are ignored, and repeated rows count
    again. NULL text counts as empty, NULL lang as ``und``. ``a`` counts the phrase, ``l`` and
    ``r`` the parts of its lowest-scoring cut, ``n`` all words of the language. Equal scores
    rank by ``a``, then by phrase. Without phrases there are no rows.
    """
    docs = docs.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
                       F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"))
    every = scratch.put(docs.mapInArrow(_count_words(seed), "w0 long, lang string, word string, n long")
                        .groupBy("w0", "lang", "word").agg(F.sum("n").alias("n")), "words")
    if not every.groupBy("w0").count().where("count > 1").isEmpty():
        return mine_phrases(docs, scratch, top, min_count, seed + 1)
    single = every.where(F.col("n") >= min_count)

    def frequent(size: int, parts: DataFrame) -> DataFrame:
        names = [f"w{i}" for i in range(size)]
        counts = docs.mapInArrow(_count_phrases(size, _filter_of(parts, size - 1), seed),
                                 ", ".join(f"{c} long" for c in [*names, "n"]))
        return scratch.put(counts.groupBy(*names).agg(F.sum("n").alias("a")).where(F.col("a") >= min_count), f"phrases-{size}")

    pairs = frequent(2, single)
    triples = frequent(3, pairs)

    def word(i: int) -> DataFrame:
        return single.select(F.col("w0").alias(f"w{i}"), F.col("word").alias(f"word{i}"), F.col("n").alias(f"n{i}"),
                             *(["lang"] if i == 0 else []))

    covering = triples.select("w0", "w1", "a").union(triples.select("w1", "w2", "a")).groupBy("w0", "w1").agg(F.max("a").alias("longer"))
    of_two = (pairs.join(covering, ["w0", "w1"], "left")
              .where(F.col("longer").isNull() | (100 * F.col("longer") < COVERED_PERCENT * F.col("a")))
              .join(word(0), "w0").join(word(1), "w1")
              .select("lang", F.concat_ws(" ", "word0", "word1").alias("phrase"), "a", F.col("n0").alias("l"), F.col("n1").alias("r"),
                      _score("a", "n0", "n1").alias("score")))
    cuts = (triples.join(pairs.withColumnRenamed("a", "n01"), ["w0", "w1"])
            .join(pairs.select(F.col("w0").alias("w1"), F.col("w1").alias("w2"), F.col("a").alias("n12")), ["w1", "w2"])
            .join(word(0), "w0").join(word(1), "w1").join(word(2), "w2")
            .withColumn("first", _score("a", "n0", "n12")).withColumn("second", _score("a", "n01", "n2")))
    early = F.col("first") <= F.col("second")
    of_three = cuts.select(
        "lang", F.concat_ws(" ", "word0", "word1", "word2").alias("phrase"), "a", F.when(early, F.col("n0")).otherwise(F.col("n01")).alias("l"),
        F.when(early, F.col("n12")).otherwise(F.col("n2")).alias("r"), F.least("first", "second").alias("score"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), F.asc("phrase"))
    best = of_two.unionByName(of_three).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(every.groupBy("lang").agg(F.sum("n").alias("n")), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of all documents of a folder of tables."""
    return mine_phrases(spark.read.parquet(f"{folder}/documents.parquet"), Scratch(spark, "phrases"))
