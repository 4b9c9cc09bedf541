"""Encode texts as SentencePiece pieces with sampled segmentations, and decode them again.

Every way to cut a text into pieces is a path through the piece lattice. Forward filtering
sums the probability of all paths up to each character; sampling then walks backwards from
the end and picks each piece in proportion to the paths it stands for. Random numbers come
from the row's key, so a row gets the same pieces on every run and in any partitioning, and
another ``seed`` gives another segmentation of the same text.

Characters without a piece are spelled as bytes. A space is put before each text and taken
off again, so decoding returns every text exactly.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstar.llm import words

MODEL = "piece_bpe_32k.model"
CHUNK = 200_000  # segments that are worked on at once
_BYTES = 1 << 24  # edge numbers from here on spell a character as bytes
_SHIFT = np.uint64(44)  # a hash's upper 20 bits choose its slot
_SEGMENT = re.compile(r" *[^ \n]+| +|\n")


class Vocabulary:
    """The pieces of a SentencePiece model, ready to be shipped to tasks.

    Unigram models store log-probabilities. BPE models store merge ranks, which are read
    as the ranks of a Zipf distribution.
    """

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self.bytes = [b""] * len(ids)
        self.byte_ids = np.zeros(256, np.int32)
        pieces = []
        for i in ids:
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.bytes[i] = bytes([int(piece[3:5], 16)])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                piece = piece.replace("▁", " ")
                self.bytes[i] = piece.encode()
                pieces.append((piece, i, model.get_score(i)))
        if not self.byte_ids.all():
            raise ValueError("the model has no byte pieces, so it cannot encode every text")
        if any(len(p) > 1 and len(_SEGMENT.findall(p)) > 1 for p, _, _ in pieces):
            raise ValueError("the model has pieces that reach over the end of a word")
        score = np.array([s for _, _, s in pieces])
        if (score == np.round(score)).all():
            score = -np.log(2.0 - score)
            score -= np.log(np.exp(score).sum())
        hashes = _substrings("".join(p for p, _, _ in pieces))
        length = np.array([len(p) for p, _, _ in pieces])
        key = hashes(np.cumsum(length) - length, length)
        self.key, self.id, self.score = key, np.array([i for _, i, _ in pieces]), score
        self.longest = int(length.max())
        self.unknown = float(score.min()) - 10
        # The pieces of a slot are a chain; nearly all have one link.
        self.first, self.next = np.full(1 << 20, -1, np.int32), np.full(len(key), -1, np.int32)
        for k, slot in enumerate((self.key >> _SHIFT).tolist()):
            self.next[k], self.first[slot] = self.first[slot], k
        # Most substrings are neither a piece (1) nor the beginning of a longer one (2); one look-up tells.
        self.slots = np.zeros(1 << 20, np.uint8)
        self.slots[(key >> _SHIFT).astype(np.int64)] = 1
        for size in range(1, self.longest):
            begin = (np.cumsum(length) - length)[length > size]
            self.slots[(hashes(begin, size) >> _SHIFT).astype(np.int64)] |= 2


def _substrings(text: str):
    """A function that hashes substrings, given their starts and lengths."""
    code = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    up, down = words.powers(len(code) + 1)
    sums = np.zeros(len(code) + 1, np.uint64)
    np.cumsum(words.mix(code + np.uint64(1)) * up[:-1], out=sums[1:])
    return lambda start, length: (sums[start + length] - sums[start]) * down[start]


class Lattice:
    """All pieces in some distinct segments, with the share of paths that each edge carries into its end."""

    def __init__(self, segments: list[str], vocabulary: Vocabulary):
        v = vocabulary
        text = "".join(segments)
        lengths = np.array([len(s) for s in segments], np.int64)
        ends = np.cumsum(lengths)
        n = len(text)
        left = np.repeat(ends, lengths) - np.arange(n)  # characters from here to the segment's end
        hashes = _substrings(text)
        starts, stops, ids, scores = [], [], [], []
        alive = np.arange(n)
        for length in range(1, v.longest + 1):
            alive = alive[left[alive] >= length]
            key = hashes(alive, length)
            slot = v.slots[(key >> _SHIFT).astype(np.int64)]
            maybe = np.flatnonzero(slot & 1)
            start = alive
            alive = alive[slot > 1]
            key, start = key[maybe], start[maybe]
            at = v.first[(key >> _SHIFT).astype(np.int64)]
            while len(other := np.flatnonzero((v.key[at] != key) & (at >= 0))):
                at[other] = v.next[at[other]]
            at, start = at[at >= 0], start[at >= 0]
            starts.append(start)
            stops.append(start + length)
            ids.append(v.id[at])
            scores.append(v.score[at])
            if length == 1:
                spelled = np.ones(n, bool)
                spelled[start] = False
                spelled = np.flatnonzero(spelled)
                code = np.frombuffer(text.encode("utf-32-le"), np.uint32)[spelled].astype(np.int64)
                starts.append(spelled)
                stops.append(spelled + 1)
                ids.append(_BYTES + code)
                scores.append(np.full(len(spelled), v.unknown))
        start, stop, ids, score = map(np.concatenate, (starts, stops, ids, scores))
        order = np.argsort(stop, kind="stable")  # one ascending run for each length: quickly merged
        start, stop, ids, score = start[order], stop[order], ids[order], score[order]
        # Node k + 1 of a segment is the place behind its character k; node 0 is its beginning.
        place = np.repeat(ends - lengths, lengths)
        depth = stop - place[stop - 1]
        longest = int(lengths.max(initial=0))
        by_depth = np.argsort(depth.astype(np.uint16) if longest < 1 << 16 else depth, kind="stable")
        depth, path_score, into_node = depth[by_depth], score[by_depth], stop[by_depth]
        forward = np.zeros(n + 1)  # log-probability of all paths up to behind a character
        before = np.where(start == place[start], n, start - 1)[by_depth]  # forward[n] stays 0
        part = np.zeros(len(start))
        cuts = np.searchsorted(depth, np.arange(1, longest + 2))
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            if a == b:
                continue
            into = into_node[a:b]
            first = np.flatnonzero(np.r_[True, into[1:] != into[:-1]])
            size = np.diff(np.r_[first, b - a])
            path = path_score[a:b] + forward[before[a:b]]
            top = np.maximum.reduceat(path, first)
            mass = np.exp(path - np.repeat(top, size))
            total = np.add.reduceat(mass, first)
            forward[into[first] - 1] = top + np.log(total)
            part[a:b] = mass / np.repeat(total, size)
        share = np.empty_like(part)
        share[by_depth] = part
        self.start, self.id = start, ids
        # Sum up within each node alone, so that a word's draws do not depend on what else is in the batch.
        first = np.flatnonzero(np.r_[True, stop[1:] != stop[:-1]]) if len(stop) else np.zeros(0, np.int64)
        size, behind = np.diff(np.r_[first, len(stop)]), first + 1
        while len(behind := behind[size > 1]):
            size = size[size > 1] - 1
            share[behind] += share[behind - 1]
            behind = behind + 1
        share[np.r_[first[1:] - 1, len(stop) - 1]] = 1.0
        self.key = 2.0 * stop + np.minimum(share, 1.0)
        self.begin, self.end = ends - lengths, ends

    def sample(self, segment: np.ndarray, seed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Draw a path for each occurrence: its edges' ids in reading order, and their number."""
        at, begin = self.end[segment], self.begin[segment]
        # Equal segments side by side: the look-ups then walk through the lattice instead of jumping.
        todo, count, steps = np.argsort(segment, kind="stable"), np.zeros(len(segment), np.int64), []
        while len(todo):
            u = words.uniform(words.mix(seed[todo] + np.uint64(len(steps) * 0x9E3779B97F4A7C15 % (1 << 64))))
            edge = np.searchsorted(self.key, 2.0 * at[todo] + u)
            steps.append((todo, self.id[edge]))
            at[todo] = self.start[edge]
            count[todo] += 1
            todo = todo[at[todo] > begin[todo]]
        behind, ids = np.cumsum(count), np.zeros(int(count.sum()), np.int64)
        for k, (which, drawn) in enumerate(steps):
            ids[behind[which] - 1 - k] = drawn
        return ids, count


def _spell(ids: np.ndarray, count: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Replace the edges that stand for characters without a piece by their bytes' pieces."""
    spelled = np.flatnonzero(ids >= _BYTES)
    if not len(spelled):
        return ids.astype(np.int32), count
    code = ids[spelled] - _BYTES
    size = np.ones(len(ids), np.int64)
    size[spelled] = 1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF)
    out = np.repeat(ids, size)
    data = np.frombuffer("".join(map(chr, code.tolist())).encode(), np.uint8)
    out[np.repeat(ids >= _BYTES, size)] = vocabulary.byte_ids[data]
    owner = np.repeat(np.arange(len(count)), count)
    return out.astype(np.int32), np.bincount(owner, size, len(count)).astype(np.int64)


def encode_texts(texts: list[str], seeds: np.ndarray, vocabulary: Vocabulary) -> list[np.ndarray]:
    """Sampled piece ids of each text; ``seeds`` holds a 64-bit number per text."""
    segments = [_SEGMENT.findall(" " + t) if t else [] for t in texts]
    sizes = np.array([len(s) for s in segments], np.int64)
    flat = list(chain.from_iterable(segments))
    place = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    seed = words.mix(np.repeat(seeds, sizes) + place.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    ids, counts = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
    for at in range(0, len(flat), CHUNK):
        part = flat[at:at + CHUNK]
        distinct = list(dict.fromkeys(part))
        number = dict(zip(distinct, range(len(distinct))))
        which = np.fromiter(map(number.__getitem__, part), np.int64, len(part))
        drawn = Lattice(distinct, vocabulary).sample(which, seed[at:at + CHUNK])
        spelled = _spell(*drawn, vocabulary)
        ids.append(spelled[0])
        counts.append(spelled[1])
    reach = np.r_[0, np.cumsum(np.concatenate(counts))]
    ends = np.cumsum(sizes)
    return np.split(np.concatenate(ids), reach[ends][:-1]) if len(texts) else []


def decode_texts(pieces: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    """The texts of encoded rows, without the space that encoding put first; NULL stays NULL."""
    ids = pieces.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    sizes = pc.fill_null(pc.list_value_length(pieces), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(sizes)
    first = (ends - sizes)[sizes > 0]
    ids[first] += len(vocabulary.bytes)  # the second half of the table lacks the first byte, a space
    table = pa.array(vocabulary.bytes + [b[1:] for b in vocabulary.bytes], pa.large_binary())
    joined = table.take(pa.array(ids))
    _, places, data = joined.buffers()
    places = np.frombuffer(places, np.int64)[:len(ids) + 1] if len(ids) else np.zeros(1, np.int64)
    texts = pa.LargeStringArray.from_buffers(len(pieces), pa.py_buffer(places[np.r_[0, ends]]), data or pa.py_buffer(b""))
    return pc.if_else(pieces.is_valid(), texts, pa.scalar(None, pa.large_string())).cast(pa.string())


def encode(docs: DataFrame, vocabulary: Vocabulary, seed: int = 0) -> DataFrame:
    """Sampled pieces of every text as (doc_id, pieces, n_pieces).

    ``docs`` needs ``doc_id``, which seeds the sampling, and ``text``; other columns are
    ignored. NULL text has NULL pieces, an empty text has none. Rows that are equal get
    equal pieces; equal texts under other ids usually differ.
    """

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for part in words.slices(batch, limit=1 << 20):
                texts = part.column("text").to_pylist()
                keys = part.column("doc_id").fill_null(-1).to_numpy(zero_copy_only=False).astype(np.uint64)
                ids = encode_texts(texts, words.mix(keys + words.mix(np.full(1, seed, np.uint64))), vocabulary)
                sizes = np.array([len(i) for i in ids], np.int64)
                missing = pa.array([t is None for t in texts], pa.bool_())
                offsets = pa.array(np.r_[0, np.cumsum(sizes)].astype(np.int32), mask=np.r_[[t is None for t in texts], False])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(ids))),
                     pa.array(sizes, mask=missing.to_numpy(zero_copy_only=False))], ["doc_id", "pieces", "n_pieces"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")
                       ).mapInArrow(batches, "doc_id long, pieces array<int>, n_pieces long")


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """The texts of encoded documents: (doc_id, pieces, n_pieces, text)."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            ends = np.cumsum(batch.column("n_pieces").fill_null(0).to_numpy(zero_copy_only=False))
            at = 0
            while at < batch.num_rows:  # some rows at a time, as pieces take more room than their text
                end = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + CHUNK, side="right")))
                part = batch.slice(at, end - at)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(n) for n in ("doc_id", "pieces", "n_pieces")), decode_texts(part.column("pieces"), vocabulary)],
                    ["doc_id", "pieces", "n_pieces", "text"])
                at = end

    return encoded.select("doc_id", "pieces", "n_pieces").mapInArrow(
        batches, "doc_id long, pieces array<int>, n_pieces long, text string")


def default_vocabulary(folder: str | None = None) -> Vocabulary:
    """The vocabulary of the model file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return Vocabulary(os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents of a folder of tables, with the texts decoded from them."""
    vocabulary = default_vocabulary()
    return decode(encode(spark.read.parquet(f"{folder}/documents.parquet"), vocabulary), vocabulary)
