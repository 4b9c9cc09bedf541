"""Score texts with a hidden Markov language model trained on the corpus.

A text is its words and one end mark. Each word comes from a latent state, and states
follow each other as a Markov chain. Frequent words are symbols of their own; any other
word is the class of its last two letters, times the word's smoothed share of that class,
so every text has a probability. The model is trained by Baum-Welch: tasks compute the
expected counts of their documents, and Spark adds them up by symbol. The scaled forward
recursion gives each text's exact likelihood.

Next to it stands the score of a smoothed unigram model, as a baseline.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstar.llm import words
from airstar.llm.sampling import sample_rows
from airstar.llm.sequences import row_order
from airstar.session import Scratch

STATES = 8
SYMBOLS = 20_000  # most frequent words that are symbols of the model
HEAD = 200_000  # most frequent words whose counts every task holds; counts of rarer words are joined
CLASSES = 64  # classes of the words that are no symbols
WARM_DOCUMENTS, WARM_WORDS, WARM_ROUNDS = 3_000, 256, 15  # sample that the first model is fitted on
ROUNDS = 2  # Baum-Welch rounds over all training documents
SLICE_BYTES = 4 << 20  # text that a task scores at once; a longer text is scored stretch by stretch
LEARN_BYTES, LEARN_WORDS = 1 << 20, 1024  # text and sequence length that a task learns from at once
PRIOR = 0.1


class Model:
    """Start, transition and emission probabilities; symbols are words, word classes and the end."""

    def __init__(self, start: np.ndarray, move: np.ndarray, emit: np.ndarray):
        self.start, self.move, self.emit = start, move, emit

    @staticmethod
    def first(frequency: np.ndarray, seed: int = 1) -> Model:
        """Every state near the symbols' overall frequency, with a leaning of its own; states tend to stay."""
        rng = np.random.default_rng(seed)
        emit = frequency[:, None] * rng.gamma(1.0, 1.0, (len(frequency), STATES))
        return Model(np.full(STATES, 1 / STATES), np.full((STATES, STATES), 0.2 / STATES) + 0.8 * np.eye(STATES),
                     emit / emit.sum(axis=0))

    def forward(self, symbols: np.ndarray, lengths: np.ndarray):
        """Each sequence's natural log-likelihood, and what the backward pass needs."""
        row, first, active, order = row_order(lengths)
        by_row = np.empty(len(symbols), np.int64)
        by_row[row] = symbols
        emitted = self.emit[by_row]
        alpha, scale = np.empty_like(emitted), np.empty(len(symbols))
        now = np.broadcast_to(self.start, (len(lengths), STATES))
        for t, (a, n) in enumerate(zip(first.tolist(), active.tolist())):
            now = (now[:n] @ self.move if t else now[:n]) * emitted[a:a + n]
            total = now.sum(axis=1)
            now /= total[:, None]
            alpha[a:a + n], scale[a:a + n] = now, total
        owner = np.repeat(np.arange(len(lengths)), lengths)
        return np.bincount(owner, np.log(scale[row]), len(lengths)), (by_row, first, active, emitted, alpha, scale)

    def likelihood(self, symbols: np.ndarray, lengths: np.ndarray, ahead: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each sequence's natural log-likelihood, and the chances of the state after it.

        ``ahead`` has the chances of each sequence's first state, so a text can be scored in stretches. Only one step is held.
        """
        row, first, active, order = row_order(lengths)
        by_row = np.empty(len(symbols), np.int64)
        by_row[row] = symbols
        logs, ahead, back = np.zeros(len(lengths)), ahead[order], np.argsort(order)
        for a, n in zip(first.tolist(), active.tolist()):
            now = ahead[:n] * self.emit[by_row[a:a + n]]
            total = now.sum(axis=1)
            logs[:n] += np.log(total)
            ahead[:n] = now / total[:, None] @ self.move
        return logs[back], ahead[back]

    def expected_counts(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected starts, moves and emissions of the sequences, by the forward-backward recursion."""
        _, (by_row, first, active, emitted, alpha, scale) = self.forward(symbols, lengths)
        beta = np.ones_like(alpha)
        moves = np.zeros((STATES, STATES))
        for t in range(len(first) - 2, -1, -1):
            a, b, n = first[t], first[t + 1], active[t + 1]
            ahead = emitted[b:b + n] * beta[b:b + n] / scale[b:b + n, None]
            beta[a:a + n] = ahead @ self.move.T
            moves += alpha[a:a + n].T @ ahead
        gamma = alpha * beta
        emits = np.stack([np.bincount(by_row, gamma[:, k], len(self.emit)) for k in range(STATES)], axis=1)
        return gamma[:active[0] if len(active) else 0].sum(axis=0), moves * self.move, emits

    @staticmethod
    def from_counts(start: np.ndarray, moves: np.ndarray, emits: np.ndarray, frequency: np.ndarray) -> Model:
        """The likeliest model for the counts, with a little of the overall frequencies mixed in."""
        emit = emits + 20 * frequency[:, None]
        moves = moves + 0.1
        start = start + 0.1
        return Model(start / start.sum(), moves / moves.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))


class Lexicon:
    """Counts of the most frequent words, and totals of each class of the others."""

    def __init__(self, head: np.ndarray, counts: np.ndarray, classes: np.ndarray, symbols: int = SYMBOLS):
        self.symbols, self.end = symbols, symbols + CLASSES
        rank = np.argsort(head)
        self.words, self.counts = head[rank], counts[rank]
        self.symbol = np.where(rank < symbols, rank, -1)
        self.class_log = np.log10(classes[:, 0] + PRIOR * (classes[:, 1] + 1))
        self.slots = np.zeros(1 << 22, bool)
        self.slots[(self.words & np.uint64((1 << 22) - 1)).astype(np.int64)] = True

    def look_up(self, hashes: np.ndarray, endings: np.ndarray):
        """Each word's symbol, its count if it is in the head, and whether it is."""
        count, symbol = np.zeros(len(hashes), np.int64), self.symbols + word_class(endings)
        maybe = np.flatnonzero(self.slots[(hashes & np.uint64((1 << 22) - 1)).astype(np.int64)])
        if len(self.words):
            at = np.minimum(np.searchsorted(self.words, hashes[maybe]), len(self.words) - 1)
            same = self.words[at] == hashes[maybe]
            at, maybe = at[same], maybe[same]
            count[maybe] = self.counts[at]
            own = self.symbol[at] >= 0
            symbol[maybe[own]] = self.symbol[at[own]]
        return symbol, count, count > 0

    def sequences(self, texts: pa.Array, longest: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The symbols of all texts, each with its end, optionally cut into pieces of limited length."""
        hashes, counts, endings = words.hashed_words(texts)
        symbols = np.insert(self.look_up(hashes, endings)[0], np.cumsum(counts), self.end)
        lengths = counts + 1
        if longest:
            pieces = -(-lengths // longest)
            last = lengths - (pieces - 1) * longest
            lengths = np.full(int(pieces.sum()), longest)
            lengths[np.cumsum(pieces) - 1] = last
        return symbols, lengths


def word_class(endings: np.ndarray) -> np.ndarray:
    return (words.mix(endings.astype(np.uint64)) % np.uint64(CLASSES)).astype(np.int64)


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count words over many texts before they are shuffled."""

    def out(found):
        hashes, endings = np.concatenate([h for h, _, _ in found]), np.concatenate([e for _, e, _ in found])
        n = np.concatenate([c for _, _, c in found])
        word, first, at = np.unique(hashes, return_index=True, return_inverse=True)
        return word, endings[first], np.bincount(at, n, len(word)).astype(np.int64)

    found, size = [], 0
    for batch in batches:
        for part in words.slices(batch):
            hashes, _, endings = words.hashed_words(part.column("text"))
            word, first, count = np.unique(hashes, return_index=True, return_counts=True)
            found.append((word, endings[first], count))
            size += len(word)
            if size > 2_000_000:
                found = [out(found)]
                size = len(found[0][0])
                if size > 1_000_000:
                    yield _counted(*found[0])
                    found, size = [], 0
    if found:
        yield _counted(*out(found))


def _counted(word, ending, count):
    return pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(word_class(ending).astype(np.int32)),
                                       pa.array(count)], ["word", "class", "n"])


_SUMS = "symbol int, " + ", ".join(f"s{k} double" for k in range(STATES))


def _expect_batches(model: Model, lexicon: Lexicon):
    """Expected counts of a task's documents: one row per symbol, then the moves (-1 - state) and starts (-100)."""

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, moves, emits = np.zeros(STATES), np.zeros((STATES, STATES)), np.zeros_like(model.emit)
        for batch in batches:
            for part in words.slices(batch, limit=LEARN_BYTES):
                for texts in words.parts(part.column("text"), LEARN_BYTES):
                    for total, own in zip((start, moves, emits), model.expected_counts(*lexicon.sequences(texts, LEARN_WORDS))):
                        total += own
        used = np.flatnonzero(emits.any(axis=1))
        symbol = np.concatenate([used, -1 - np.arange(STATES), [-100]]).astype(np.int32)
        values = np.vstack([emits[used], moves, start])
        yield pa.RecordBatch.from_arrays([pa.array(symbol), *(pa.array(values[:, k]) for k in range(STATES))],
                                         ["symbol", *(f"s{k}" for k in range(STATES))])
    return expect


def train(docs: DataFrame, lexicon: Lexicon, frequency: np.ndarray) -> Model:
    """Warm up on a bounded sample, then run Baum-Welch rounds over every document."""
    model = Model.first(frequency)
    sample = sample_rows(docs, "doc_id", WARM_DOCUMENTS).mapInArrow(_cut_batches(lexicon), "symbols array<int>")
    cuts = [np.array(r[0]) for r in sample.collect()]
    if cuts:
        symbols, lengths = np.concatenate(cuts), np.array([len(c) for c in cuts])
        for _ in range(WARM_ROUNDS):
            model = Model.from_counts(*model.expected_counts(symbols, lengths), frequency)
    for _ in range(ROUNDS):
        sums = (docs.mapInArrow(_expect_batches(model, lexicon), _SUMS).groupBy("symbol")
                .agg(*(F.sum(f"s{k}").alias(f"s{k}") for k in range(STATES))).toPandas())
        rows = dict(zip(sums["symbol"].tolist(), sums.iloc[:, 1:].to_numpy()))
        emits = np.zeros_like(model.emit)
        own = [s for s in rows if s >= 0]
        if own:
            emits[own] = np.stack([rows[s] for s in own])
            moves = np.stack([rows[-1 - k] for k in range(STATES)])
            model = Model.from_counts(rows[-100], moves, emits, frequency)
    return model


def _cut_batches(lexicon: Lexicon):
    """One stretch of limited length from each document, at a place that its length decides."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch):
                symbols, lengths = lexicon.sequences(part.column("text"))
                ends = np.cumsum(lengths)
                begin = ends - lengths + (lengths * 7919 % np.maximum(lengths - WARM_WORDS + 1, 1))
                yield pa.RecordBatch.from_arrays([pa.array(
                    [symbols[a:min(a + WARM_WORDS, b)].astype(np.int32) for a, b in zip(begin, ends)],
                    pa.list_(pa.int32()))], ["symbols"])
    return cut


_SCORED = ("row long, doc_id long, held_out boolean, n_tokens long, n_known long, head_log double, other_log double,"
           " class_log double, sequence_log double, rare array<long>")


def _score_batches(model: Model, lexicon: Lexicon):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 36
        for batch in batches:
            for part in words.slices(batch, limit=SLICE_BYTES):
                yield scored(part, row)
                row += part.num_rows

    def scored(part: pa.RecordBatch, row: int) -> pa.RecordBatch:
        n = part.num_rows
        ahead, tokens, known_words = np.tile(model.start, (n, 1)), np.ones(n, np.int64), np.zeros(n, np.int64)
        head, other_words, classes, sequence = np.zeros((4, n))
        rare, rare_words = np.zeros(n, np.int64), []
        for texts in words.parts(part.column("text"), SLICE_BYTES):
            hashes, counts, endings = words.hashed_words(texts)
            symbol, count, known = lexicon.look_up(hashes, endings)
            owner = np.repeat(np.arange(n), counts)
            log = np.where(known, np.log10(count + PRIOR), 0)
            other = symbol >= lexicon.symbols
            logs, ahead = model.likelihood(symbol, counts, ahead)
            tokens += counts
            known_words += np.bincount(owner, known, n).astype(np.int64)
            head += np.bincount(owner, log, n)
            other_words += np.bincount(owner, log * other, n)
            classes += np.bincount(owner[other], lexicon.class_log[symbol[other] - lexicon.symbols], n)
            sequence += logs
            rare += np.bincount(owner[~known], minlength=n)
            rare_words.append(hashes[~known].view(np.int64))
        sequence += np.log(ahead @ model.emit[lexicon.end])
        columns = [
            pa.array(row + np.arange(n)), part.column("doc_id"), part.column("held_out"), pa.array(tokens), pa.array(known_words),
            pa.array(head), pa.array(other_words), pa.array(classes), pa.array(sequence / np.log(10)),
            pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(rare)].astype(np.int32)), pa.array(np.concatenate(rare_words)))]
        return pa.RecordBatch.from_arrays(columns, [f.split()[0] for f in _SCORED.split(", ")])
    return score


def most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """The words above the lowest count that at most ``limit`` words reach, by steps of a sixteenth of a doubling.

    Unlike a sort with a limit, this sends no more than the chosen words to the driver.
    """
    step = F.floor(F.log2("n") * 16)
    least, words_above = None, 0
    for level, size in sorted(counts.groupBy(step).count().collect(), reverse=True):
        words_above += size
        if words_above > limit:
            break
        least = level
    return counts.where(step >= least) if least is not None else counts.where("false")


def score_texts(docs: DataFrame, scratch: Scratch, symbols: int = SYMBOLS, head_words: int = HEAD) -> DataFrame:
    """The log10 probability of every text under a model of the corpus, and under a unigram baseline.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Documents whose
    crc32(doc_id as text) is divisible by 10, or that have no doc_id, are held out: they
    are scored, but nothing is learned from them. NULL text counts as empty; its only
    token is the end. ``n_known`` counts tokens that training documents hold,
    ``train_tokens`` all their tokens. Rows are scored one by one, so repeated rows repeat.
    """
    doc_id = F.col("doc_id").cast("long")
    docs = docs.select(doc_id.alias("doc_id"), F.col("text").cast("string").alias("text"),
                       F.coalesce(F.crc32(doc_id.cast("string")) % 10 == 0, F.lit(True)).alias("held_out"))
    training = docs.where("not held_out").select("doc_id", "text")
    counts = scratch.put(training.select("text").mapInArrow(_count_batches, "word long, class int, n long")
                         .groupBy("word").agg(F.min("class").alias("class"), F.sum("n").alias("n")), "counts")
    ends = training.count()
    head = most_frequent(counts, head_words).toPandas().sort_values(["n", "word"], ascending=[False, True])
    head_class, head_n = head["class"].to_numpy(np.int64), head["n"].to_numpy(np.int64)
    totals = np.zeros((CLASSES, 2))
    for r in counts.groupBy("class").agg(F.sum("n"), F.count("*")).collect():
        totals[r[0]] = r[1], r[2]
    train_tokens, distinct = int(totals[:, 0].sum()) + ends, int(totals[:, 1].sum()) + (ends > 0)
    np.subtract.at(totals, head_class[:symbols], np.stack([head_n[:symbols], np.ones(len(head_n[:symbols]))], axis=1))
    lexicon = Lexicon(head["word"].to_numpy(np.int64).view(np.uint64), head_n, totals, symbols)
    frequency = np.full(lexicon.end + 1, 1e-3)
    frequency[:len(head_n[:symbols])] += head_n[:symbols]
    frequency[symbols:lexicon.end] += totals[:, 0]
    frequency[lexicon.end] += ends
    model = train(training, lexicon, frequency / frequency.sum())

    scored = scratch.put(docs.mapInArrow(_score_batches(model, lexicon), _SCORED), "scored")
    rare = (scored.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word", "left")
            .groupBy("row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + PRIOR)).alias("rare_log"),
                                F.count("n").alias("rare_known")))
    unigram = float(np.log10(train_tokens + PRIOR * (distinct + 1)))
    end_log = float(np.log10(ends + PRIOR))
    rare_log = F.coalesce("rare_log", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("head_log") + rare_log + end_log - F.col("n_tokens") * unigram).alias("base_score"),
        (F.col("sequence_log") + F.col("other_log") + rare_log - F.col("class_log")).alias("score"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of all documents of a folder of tables."""
    return score_texts(spark.read.parquet(f"{folder}/documents.parquet"), Scratch(spark, "language-model"))
