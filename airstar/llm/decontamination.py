"""Find benchmark items inside training documents with an inverted BM25 index.

The benchmark is the indexed side and every passage of every document is a query. Items
are cut into segments of up to 32 words; passages are windows of 64 words that overlap by
half, so each segment lies whole in some passage. A segment's BM25 score is divided by
the score of its own text, which makes 1 a full match and one threshold fit all.

With its common terms alone, a passage stays below the threshold. So a segment is posted
only under its rarer terms, from the pivot on where the weights reach the threshold, and
a passage scores only the segments that it meets there. Nothing above the threshold is
missed. Items found this way are
verified: their question and their answer must both overlap with the words around the
passage. They overlap by shared shingles, or by words in order, where punctuation at the
edges of words does not count and an answer stands behind its question.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstar.llm import words

SEGMENT_WORDS = 32
THRESHOLD = 0.6  # share of a segment's own score from which it is retrieved
OVERLAP = 0.8  # share of the question's and the answer's five-word shingles, or words in order, that must be near
INDEX_CHARS = 1 << 25  # text in one index, some 100,000 items; a larger benchmark is searched index by index
PORTION = 1 << 20  # postings or weights that are looked at in one step
ROUNDING = 1e-5  # pivots and scores are sums in another order
K1, B = 1.2, 0.75
_SLOTS = 1 << 18
_RESULT = "doc_id long, item_id long, word long, score double, question_overlap double, answer_overlap double"
_SENTENCE_END = re.compile(r"(?<=[.!?])\s+|\n+")
_AFTER_WORD = r"([^\t-\r \pP\pS])[\pP\pS]+([\t-\r ]|$)"
_BEFORE_WORD = r"(^|[\t-\r ])[\pP\pS]+([^\t-\r \pP\pS])"


def question_and_answer(text: str) -> tuple[str, str]:
    """What follows the last question mark, or else the last sentence, is the answer.

    A text of one sentence has no answer of its own; then both parts are the text.
    """
    question, mark, answer = text.rpartition("?")
    if mark and question.strip() and answer.strip():
        return question + mark, answer
    parts = [p for p in _SENTENCE_END.split(text) if p.strip()]
    if len(parts) < 2:
        return text, text
    cut = text.rindex(parts[-1])
    return text[:cut], text[cut:]


def bare_hashes(texts: pa.Array) -> np.ndarray:
    """The hash of every word without punctuation at its edges; words of nothing else stay whole."""
    for pattern in (_AFTER_WORD, _BEFORE_WORD):
        texts = pc.replace_substring_regex(texts, pattern, r"\1\2")
    return words.word_hashes(texts)[0]


@lru_cache(maxsize=1 << 12)
def _item_hashes(text: str) -> list[tuple[np.ndarray, np.ndarray]]:
    """The words of a whole item, its question and its answer, as they stand and bare."""
    texts = pa.array([text, *question_and_answer(text)], pa.large_string())
    hashes, counts = words.word_hashes(texts)
    cuts = np.cumsum(counts)[:-1]
    return list(zip(np.split(hashes, cuts), np.split(bare_hashes(texts), cuts)))


def _overlap(phrase: np.ndarray, around: np.ndarray) -> float:
    """The share of the phrase's shingles that occur in the words around it."""
    size = min(words.SHINGLE_WORDS, len(phrase))
    if not size or len(around) < size:
        return 0.0
    wanted, there = (np.unique(words.shingle_hashes(w, np.array([len(w)]), size)[0]) for w in (phrase, around))
    return len(np.intersect1d(wanted, there, assume_unique=True)) / len(wanted)


def _in_order(phrase: np.ndarray, around: np.ndarray) -> tuple[float, int]:
    """The share of the phrase's words that the most alike stretch keeps in order, and where that stretch ends.

    Changed, missing and added words count against it. Bits hold a column of the edit distances.
    """
    if not len(phrase):
        return 0.0, 0
    places: dict[int, int] = {}
    for i, word in enumerate(phrase.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    every, top = (1 << len(phrase)) - 1, 1 << (len(phrase) - 1)
    more, less, edits = every, 0, len(phrase)
    least, end = edits, 0
    for k, word in enumerate(around.tolist(), 1):
        same = places.get(word, 0)
        across = (((same & more) + more) ^ more) | same
        up, down = less | (every & ~(across | more)), more & across
        edits += bool(up & top) - bool(down & top)
        up, down, same = up << 1 & every, down << 1 & every, same | less
        more, less = down | (every & ~(same | up)), up & same
        if edits < least:
            least, end = edits, k
    return 1 - least / len(phrase), end


def _distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values, ascending; sorting beats the hash table of ``np.unique`` here."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def _spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places of all entries of lists that begin at ``starts``."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


def _portions(work: np.ndarray):
    """Cut rows into slices of about ``PORTION`` steps of work each."""
    share = np.cumsum(work) // PORTION
    cuts = [0, *(np.flatnonzero(np.diff(share)) + 1).tolist(), len(work)]
    return [slice(a, b) for a, b in zip(cuts, cuts[1:]) if a < b]


class Index:
    """An inverted index of the segments of a bounded number of items."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items = items
        texts = pa.array([t for _, t in items], pa.large_string())
        hashes, counts = bare_hashes(texts), words.word_hashes(texts)[1]
        self.terms, number = np.unique(hashes, return_inverse=True)
        if not len(hashes):
            return
        # Each item is cut into segments of equal length, give or take a word.
        pieces = -(-counts // SEGMENT_WORDS)
        self.segment_item = np.repeat(np.arange(len(counts)), pieces)
        owner = np.repeat(np.arange(len(counts)), counts)
        at = np.arange(len(hashes)) - (np.cumsum(counts) - counts)[owner]
        segment = (np.cumsum(pieces) - pieces)[owner] + at * pieces[owner] // counts[owner]
        pairs, times = np.unique(segment * len(self.terms) + number, return_counts=True)
        lengths = np.bincount(segment)
        segment, term = np.divmod(pairs, len(self.terms))
        seen = np.bincount(term)
        rarity = np.log1p((len(lengths) - seen + 0.5) / (seen + 0.5))
        weight = rarity[term] * times * (K1 + 1) / (times + K1 * (1 - B + B * lengths[segment] / lengths.mean()))
        weight /= np.bincount(segment, weight)[segment]
        self.starts = np.searchsorted(segment, np.arange(len(lengths) + 1))
        self.segment_terms, self.weights = term.astype(np.int32), weight.astype(np.float32)

        # From the commonest term of a segment on, the pivot is where the weights reach the threshold.
        order = np.lexsort((-seen[term], segment))
        sums = np.concatenate([[0.0], np.cumsum(weight[order])])
        posted = order[sums[1:] - sums[self.starts[segment[order]]] >= THRESHOLD - ROUNDING]
        posted = posted[np.argsort(term[posted], kind="stable")]
        self.posted = segment[posted].astype(np.int32)
        self.posting_starts = np.searchsorted(term[posted], np.arange(len(self.terms) + 1))
        self.slots = np.zeros(_SLOTS, bool)
        self.slots[(self.terms % np.uint64(_SLOTS)).astype(np.int64)] = True

    def term_numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Each word's number; most words of a corpus are sorted out by one look-up."""
        found = np.full(len(hashes), len(self.terms), np.int64)
        maybe = np.flatnonzero(self.slots[(hashes & np.uint64(_SLOTS - 1)).astype(np.int64)])
        at = np.minimum(np.searchsorted(self.terms, hashes[maybe]), len(self.terms) - 1)
        same = self.terms[at] == hashes[maybe]
        found[maybe[same]] = at[same]
        return found

    def _scores(self, passage: np.ndarray, segment: np.ndarray, held: np.ndarray) -> np.ndarray:
        """Each passage's score for a segment. ``held`` has passage * terms + term for all terms of all passages, ascending."""
        lengths = self.starts[segment + 1] - self.starts[segment]
        scores = [np.zeros(0)]
        for part in _portions(lengths):
            at = _spread(self.starts[segment[part]], lengths[part])
            wanted = np.repeat(passage[part] * len(self.terms), lengths[part]) + self.segment_terms[at]
            same = held[np.minimum(np.searchsorted(held, wanted), len(held) - 1)] == wanted
            scores.append(np.add.reduceat(self.weights[at] * same, np.cumsum(lengths[part]) - lengths[part], dtype=np.float64))
        return np.concatenate(scores)

    def retrieve(self, bare: np.ndarray, counts: np.ndarray) -> list[tuple[int, int, int, float]]:
        """All passages and segments that reach the threshold: (text, word where the passage begins, segment, score)."""
        if not len(self.terms) or not len(bare):
            return []
        size = len(self.terms)
        terms = self.term_numbers(bare)
        known = np.flatnonzero(terms < size)
        begins = np.cumsum(counts) - counts
        # A passage is a half window and its successor in the same text.
        halves = -(-counts // SEGMENT_WORDS)
        first_half = np.cumsum(halves) - halves
        text = np.searchsorted(begins + counts, known, side="right")
        within = (known - begins[text]) // SEGMENT_WORDS
        own = (first_half[text] + within) * size + terms[known]
        held = _distinct(np.concatenate([own, own[within > 0] - size]))
        passage, term = np.divmod(held, size)
        lengths = self.posting_starts[term + 1] - self.posting_starts[term]
        found = []
        for part in _portions(lengths):
            segments = self.posted[_spread(self.posting_starts[term[part]], lengths[part])]
            met = _distinct(np.repeat(passage[part], lengths[part]) * len(self.starts) + segments)
            near, segment = np.divmod(met, len(self.starts))
            score = self._scores(near, segment, held)
            enough = score >= THRESHOLD - ROUNDING
            near, segment, score = near[enough], segment[enough], score[enough]
            text = np.searchsorted(first_half + halves, near, side="right")
            start = begins[text] + (near - first_half[text]) * SEGMENT_WORDS
            found += zip(text.tolist(), start.tolist(), segment.tolist(), score.tolist())
        return sorted(set(found))

    def search(self, hashes: np.ndarray, counts: np.ndarray, bare: np.ndarray | None = None,
               ) -> list[tuple[int, int, int, float, float, float]]:
        """All verified items: (text, item id, word where the passage begins, score, question and answer overlap).

        ``bare`` has the ``bare_hashes`` of the same words; without it, words count as they stand.
        """
        bare = hashes if bare is None else bare
        ends = np.cumsum(counts)
        begins = ends - counts
        found: dict[tuple[int, int], list[tuple[float, int]]] = {}
        for text, start, segment, score in self.retrieve(bare, counts):
            found.setdefault((text, int(self.segment_item[segment])), []).append((score, start))
        hits = []
        for (text, number), places in found.items():
            item, body = self.items[number]
            whole, question, answer = _item_hashes(body)
            for score, start in sorted(places, key=lambda place: -place[0]):
                near = slice(max(begins[text], start - len(whole[0])),
                             min(ends[text], start + 2 * SEGMENT_WORDS + len(whole[0])))
                overlaps = _overlap(question[0], hashes[near]), _overlap(answer[0], hashes[near])
                if min(overlaps) < 1:
                    kept, end = _in_order(question[1], bare[near])
                    # One word more, as the question's last word may be changed.
                    behind = bare[near][end:end + len(answer[1]) + 1]
                    one_part = len(answer[1]) == len(whole[1])
                    overlaps = max(overlaps[0], kept), max(overlaps[1], kept if one_part else _in_order(answer[1], behind)[0])
                if min(overlaps) >= OVERLAP:
                    hits.append((text, item, int(start - begins[text]), score, *overlaps))
                    break
        return hits


def _search_batches(index: Index):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, limit=1 << 20):
                hits = index.search(*words.word_hashes(part.column("text")), bare_hashes(part.column("text")))
                if hits:
                    text, *rest = zip(*hits)
                    yield pa.RecordBatch.from_arrays(
                        [part.column("doc_id").take(pa.array(text)), *(
                            pa.array(c, t) for c, t in zip(rest, [pa.int64()] * 2 + [pa.float64()] * 3))],
                        [f.split()[0] for f in _RESULT.split(", ")])
    return search


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every benchmark item that a document holds, one row per document and item.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and ``text``;
    other columns are ignored. ``word`` is where the matching passage begins. NULL or blank
    texts hold nothing and are held by nothing. One index holds about ``INDEX_CHARS`` of the
    benchmark, so a benchmark of up to that size takes one pass over the documents; a larger
    one has more indexes, of which one at a time passes the driver.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")
                             ).where("text is not null and item_id is not null").distinct()
    shares = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // INDEX_CHARS
    share = F.pmod(F.xxhash64("item_id", "text"), F.lit(shares))
    found = [docs.mapInArrow(_search_batches(Index([tuple(r) for r in items.where(share == k).collect()])), _RESULT)
             for k in range(shares)]
    return reduce(DataFrame.union, found)


def document_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Items of the benchmark table inside all documents of a folder of tables."""
    return find_benchmark_items(spark.read.parquet(f"{folder}/documents.parquet"),
                                spark.read.parquet(f"{folder}/benchmark.parquet"))
