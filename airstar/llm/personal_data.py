"""Find personal data in texts: by pattern, and by a skip-chain conditional random field.

Patterns find e-mail addresses, IP addresses, payment card numbers and international
phone numbers. The random field labels the tokens that could belong to one (those with a
digit or an @) with a kind or none. Its potentials join neighbouring tokens and, as skip
edges, distant tokens with the same letters and digits. Labels are found by loopy message
passing, so what is clearly a phone number in one place also counts as one where it is
written without its prefix. Weights are fitted by pseudo-likelihood on the patterns' own
matches in a bounded sample; what the field labels beyond those matches is added.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstar.llm import words
from airstar.llm.sampling import sample_rows
from airstar.llm.spans import Span, digest, joined, overlaps

KINDS = ("email", "ip", "card", "phone")
LABELS = len(KINDS) + 1  # 0 is none
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits is always taken whole, so a match never begins inside one.
_IP = re.compile(r"(?<![0-9])([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# Starts at the beginning of a word only, and gives a word without a mark up at once.
_TOKEN = re.compile(r"(?<![^\x09-\x0D\x20])[^\x09-\x0D\x200-9@]*+[0-9@][^\x09-\x0D\x20]*")
_MARKS = np.zeros(256, bool)
_MARKS[[*range(48, 58), 64]] = True
#: Lower-case beginnings of words that announce a kind of personal data.
CUES = ("mail", "e-mail", "contact", "ip", "host", "server", "card", "visa", "iban", "pay", "tel", "phone", "call", "fax")
SAMPLE_DOCUMENTS = 20_000
STEPS = 8  # rounds of message passing
CONFIDENT = 0.9  # probability from which a token beyond the patterns is reported

_RESULT = ("doc_id long, n_email long, n_ip long, n_card long, n_phone long, n_added long,"
           " base_sha256 string, spans string")


def passes_luhn(digits: str) -> bool:
    """The check sum of payment card numbers."""
    values = [int(c) for c in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    end = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (m := _DOMAIN.match(text, at)):
            end = m.end()
            yield "email", start, end
        at = text.find("@", max(at + 1, end))


def pattern_spans(text: str) -> list[Span]:
    """Leftmost non-overlapping pattern matches of each kind, by kind, then start."""
    found = list(_emails(text))
    found += [("ip", m.start(), m.end()) for m in _IP.finditer(text)
              if all(len(own := part.lstrip("0")) <= 3 and int(own or 0) <= 255 for part in m.groups())]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", m.start(), m.end()))
    if "+" in text:
        found += [("phone", m.start(), m.end()) for m in _PHONE.finditer(text)
                  if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


class Tokens:
    """The tokens with a digit or @ of some texts, as nodes of one graph."""

    def __init__(self):
        self.text: list[int] = []  # which text a node is of
        self.place: list[tuple[int, int]] = []
        self.features: list[list[int]] = []
        self.chain: list[tuple[int, int]] = []
        self.skip: list[tuple[int, int]] = []

    def add(self, number: int, text: str) -> None:
        last: dict[str, int] = {}
        for m in _TOKEN.finditer(text):
            token, node = m[0].strip(".,;:!?\"'"), len(self.text)
            start = m.start() + m[0].find(token)
            end = start + len(token)
            before = text[max(0, start - 14):start].lower()
            self.features.append(_features(token, before))
            if self.text and self.text[-1] == number and start - self.place[-1][1] <= 2:
                self.chain.append((node - 1, node))
            key = "".join(c for c in token.lower() if c.isalnum())
            if len(key) >= 6:
                if key in last:
                    self.skip.append((last[key], node))
                last[key] = node
            self.text.append(number)
            self.place.append((start, end))


FEATURES = 64


def _features(token: str, before: str) -> list[int]:
    """Numbers of the indicator features that hold: shape, lengths and the words before."""
    digits = sum(c.isdigit() for c in token)
    letters = sum(c.isalpha() for c in token)
    on = [0, 1 + min(digits, 19), 21 + min(letters, 9)]
    on += [31 + k for k, holds in enumerate((
        "@" in token, token.startswith("+"), token.startswith("("), token.endswith(")"), "-" in token, "/" in token,
        "=" in token, ":" in token, "@" in token and "." in token.rpartition("@")[2], token.count(".") == 1,
        token.count(".") == 2, token.count(".") == 3, token.count("-") == 3, digits and not letters)) if holds]
    return on + [45 + k for k, cue in enumerate(CUES) if cue in before]


def _matrix(features: list[list[int]]) -> np.ndarray:
    x = np.zeros((len(features), FEATURES))
    x[np.repeat(np.arange(len(features)), [len(f) for f in features]), [i for f in features for i in f]] = 1
    return x


def _labels(nodes: Tokens, spans: dict[int, list[Span]]) -> np.ndarray:
    """Each node's kind by the patterns' matches; a repetition of a matched token counts as matched too."""
    y = np.zeros(len(nodes.text), np.int64)
    for i, (number, (start, end)) in enumerate(zip(nodes.text, nodes.place)):
        for kind, s, e in spans[number]:
            if s < end and start < e:
                y[i] = KINDS.index(kind) + 1
                break
    for a, b in nodes.skip + nodes.skip[::-1]:
        y[a] = y[b] = y[a] or y[b]
    return y


def _neighbours(y: np.ndarray, edges: list[tuple[int, int]], back: bool) -> np.ndarray:
    out = np.zeros((len(y), LABELS))
    for a, b in edges:
        if back:
            out[b, y[a]] += 1
        else:
            out[a, y[b]] += 1
    return out


def fit(texts: list[str], rounds: int = 300, decay: float = 1e-3) -> dict[str, np.ndarray]:
    """Fit the field by pseudo-likelihood: each node's label given its features and its neighbours' labels."""
    nodes, spans = Tokens(), {}
    for number, text in enumerate(texts):
        nodes.add(number, text)
        spans[number] = pattern_spans(text)
    y = _labels(nodes, spans)
    x = np.hstack([_matrix(nodes.features), _neighbours(y, nodes.chain, True), _neighbours(y, nodes.chain, False),
                   _neighbours(y, nodes.skip, True) + _neighbours(y, nodes.skip, False)])
    w, speed, target = np.zeros((x.shape[1], LABELS)), np.zeros((x.shape[1], LABELS)), np.eye(LABELS)[y]
    for _ in range(rounds if len(y) else 0):
        score = x @ w
        p = np.exp(score - score.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        speed = 0.9 * speed + x.T @ (target - p) / len(y) - decay * w
        w += 0.5 * speed
    left, right, skip = (w[FEATURES + k * LABELS:FEATURES + (k + 1) * LABELS] for k in range(3))
    return {"node": w[:FEATURES], "chain": (left + right.T) / 2, "skip": (skip + skip.T) / 2}


def infer(nodes: Tokens, weights: dict[str, np.ndarray], steps: int = STEPS) -> np.ndarray:
    """Each node's label probabilities, by damped sum-product messages along all edges at once."""
    unary = _matrix(nodes.features) @ weights["node"]
    edges = np.array(nodes.chain + nodes.skip, np.int64).reshape(-1, 2)
    if len(edges):
        tables = np.concatenate([np.repeat(weights[k][None], len(e), 0)
                                 for k, e in (("chain", nodes.chain), ("skip", nodes.skip))])
        source, target = np.concatenate([edges[:, 0], edges[:, 1]]), np.concatenate([edges[:, 1], edges[:, 0]])
        tables = np.concatenate([tables, tables.transpose(0, 2, 1)])
        reverse = np.concatenate([np.arange(len(edges)) + len(edges), np.arange(len(edges))])
        messages = np.zeros((len(source), LABELS))
        for _ in range(steps):
            belief = unary.copy()
            np.add.at(belief, target, messages)
            given = (belief[source] - messages[reverse])[:, :, None] + tables
            top = given.max(axis=1, keepdims=True)
            new = np.log(np.exp(given - top).sum(axis=1)) + top[:, 0]
            messages = 0.5 * messages + 0.5 * (new - new.max(axis=1, keepdims=True))
        np.add.at(unary, target, messages)
    p = np.exp(unary - unary.max(axis=1, keepdims=True))
    return p / p.sum(axis=1, keepdims=True)


def _added(nodes: Tokens, labels: np.ndarray, sure: np.ndarray, base: dict[int, list[Span]]) -> dict[int, list[Span]]:
    """Runs of neighbouring tokens with one label that no pattern match touches."""
    found: dict[int, list[Span]] = {}
    chained = {b for _, b in nodes.chain}
    for i in np.flatnonzero((labels > 0) & sure).tolist():
        number, (start, end), kind = nodes.text[i], nodes.place[i], KINDS[labels[i] - 1]
        if overlaps(start, end, base[number]):
            continue
        own = found.setdefault(number, [])
        if own and i in chained and own[-1][0] == kind and own[-1][2] == nodes.place[i - 1][1]:
            own[-1] = (kind, own[-1][1], end)
        else:
            own.append((kind, start, end))
    return found


def scan_texts(texts: list[str], weights: dict[str, np.ndarray]) -> list[tuple[list[Span], list[Span]]]:
    """The pattern matches of each text, and all its spans by kind, then start."""
    data, offsets = words.text_buffer(pa.array(texts, pa.large_string()))
    marked = np.zeros(len(texts), bool)
    marked[np.searchsorted(offsets, np.flatnonzero(_MARKS[data]), side="right") - 1] = True
    nodes, base = Tokens(), {}
    for number in np.flatnonzero(marked).tolist():
        base[number] = pattern_spans(texts[number])
        nodes.add(number, texts[number])
    added = {}
    if nodes.text:
        p = infer(nodes, weights)
        added = _added(nodes, p.argmax(axis=1), p.max(axis=1) >= CONFIDENT, base)
    return [(b := base.get(i, []), sorted(b + added.get(i, []), key=lambda s: (KINDS.index(s[0]), s[1])))
            for i in range(len(texts))]


def fit_on_sample(docs: DataFrame, documents: int = SAMPLE_DOCUMENTS) -> dict[str, np.ndarray]:
    """Fit the field on at most 1.2 times so many documents that hold a digit or an @.

    Only the candidate tokens' surroundings reach the driver: texts are cut down to the
    40 characters around each candidate and to 100 candidates.
    """
    near = F.regexp_extract_all(F.col("text"), F.lit(r"(?:[^0-9@]{0,40}[0-9@][0-9@ ().+\w-]{0,60}\S{0,40})"), F.lit(0))
    sample = sample_rows(docs.where(F.col("text").rlike("[0-9@]")), "doc_id", documents)
    return fit([r[0] for r in sample.select(F.array_join(F.slice(near, 1, 100), " ")).collect()])


def find_personal_data(docs: DataFrame, weights: dict[str, np.ndarray] | None = None) -> DataFrame:
    """The personal data of every text: pattern matches by kind, their digest, and all spans.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. NULL text counts
    as empty and has no spans. Rows are answered one by one, so repeated rows repeat.
    ``weights`` come from ``fit_on_sample`` of the same documents unless given.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    weights = fit_on_sample(docs) if weights is None else weights
    names = [f.strip().split()[0] for f in _RESULT.split(",")]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch):
                rows = []
                for base, spans in scan_texts([t or "" for t in part.column("text").to_pylist()], weights):
                    kinds = [s[0] for s in base]
                    rows.append((*map(kinds.count, KINDS), len(spans) - len(base), digest(base), joined(spans)))
                columns = list(zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns[:5]),
                     *(pa.array(c, pa.string()) for c in columns[5:])], names)

    return docs.mapInArrow(scan, _RESULT)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents of a folder of tables."""
    return find_personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
