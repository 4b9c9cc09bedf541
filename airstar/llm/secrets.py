"""Find credentials in texts by pattern and by how badly they compress.

Patterns find assignments to secret-sounding names, access key ids and long hexadecimal
strings. Other candidates are letter-and-digit strings shortly after a sensitive word.
Each is judged by its novelty: the bytes that it adds when zstandard, primed with a
dictionary of common identifiers, compresses it behind its surrounding text. Names and
words repeat what is around them or in the dictionary and add little; a random string
adds nearly its full entropy and is reported as ``novel``.
"""

from __future__ import annotations

import builtins
import keyword
import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstar.llm import words
from airstar.llm.spans import Span, digest, joined, overlaps

KINDS = ("assign", "access", "hex", "novel")
_ASSIGN = re.compile(
    r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: Lower-case parts of words after which a random string is likely a credential.
SENSITIVE = ("passw", "passphrase", "pwd", "secret", "token", "api", "auth", "bearer", "credential", "private")
_NEAR = re.compile(r"(?ai:" + "|".join(SENSITIVE) + r")")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{12,}")
#: Words and numbers joined by signs, such as ``page_2_title``.
_NAME = re.compile("{0}(?:[+/_=-]{0})*".format(r"(?:[A-Za-z][a-z]+(?:[A-Z][a-z]+)*|[A-Z]+|[a-z])?[0-9]*"))
REACH = 48  # characters after a sensitive word in which a candidate may begin
AROUND = 256  # characters of surrounding text on either side that the compressor sees first
NOVELTY = 0.5  # bytes added per character from which a candidate is reported

_RESULT = "doc_id long, n_assign long, n_access long, n_hex long, n_novel long, base_sha256 string, spans string"


def pattern_spans(text: str) -> list[Span]:
    """Leftmost non-overlapping pattern matches of each kind, by start, then kind."""
    found, lower = [], text.lower()
    if any(word in lower for word in ("passw", "secret", "token", "api")):
        found += [("assign", m.start(), m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", m.start(), m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [("hex", m.start(), m.end()) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


class Novelty:
    """Marginal compressed size behind a context, with a dictionary of identifiers."""

    def __init__(self, identifiers: list[str] | None = None):
        names = identifiers or [*keyword.kwlist, *dir(builtins), *SENSITIVE]
        primer = zstandard.ZstdCompressionDict(" ".join(names).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self._compress = zstandard.ZstdCompressor(
            level=6, dict_data=primer, write_checksum=False, write_content_size=False).compress

    def __call__(self, text: str, start: int, end: int) -> float:
        """Bytes that ``text[start:end]`` adds per character.

        Other copies of it, or of a long part between equals signs, are blanked first: a
        credential that is repeated is no less random. Copies of names made of words stay.
        """
        own, size = text[start:end], end - start
        before, after = text[max(0, start - AROUND - size):start], text[end:end + AROUND + size]
        for part in own.split("="):
            if len(part) >= 12 and not _NAME.fullmatch(part):
                before, after = (side.replace(part, " " * len(part)) for side in (before, after))
        around, own = (before[-AROUND:] + after[:AROUND]).encode(), own.encode()
        return (len(self._compress(around + own)) - len(self._compress(around))) / max(len(own), 1)


def novel_spans(text: str, known: list[Span], novelty: Novelty) -> list[Span]:
    """Incompressible strings in a sensitive context that no pattern found."""
    lower, found, done = text.lower(), [], 0
    if not any(word in lower for word in SENSITIVE):
        return found
    for near in _NEAR.finditer(text):
        # A candidate of 12 characters that begins within reach ends within the searched stretch, or goes on behind it.
        while begins := _CANDIDATE.search(text, max(near.end(), done), near.end() + REACH + 12):
            m = _CANDIDATE.match(text, begins.start())
            done = m.end()
            mixed = any(c.isdigit() for c in m[0]) and any(c.isalpha() for c in m[0])
            if mixed and not overlaps(m.start(), m.end(), known) and novelty(text, m.start(), m.end()) >= NOVELTY:
                found.append(("novel", m.start(), m.end()))
    return found


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    novelty, names = Novelty(), [f.split()[0] for f in _RESULT.split(", ")]
    for batch in batches:
        for part in words.slices(batch):
            rows = []
            for text in part.column("text").to_pylist():
                base = pattern_spans(text or "")
                spans = sorted(base + novel_spans(text or "", base, novelty), key=lambda s: (s[1], KINDS.index(s[0])))
                kinds = [s[0] for s in spans]
                rows.append((*map(kinds.count, KINDS), digest(base), joined(spans)))
            columns = list(zip(*rows)) if rows else [[]] * 6
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns[:4]),
                 *(pa.array(c, pa.string()) for c in columns[4:])], names)


def find_secrets(docs: DataFrame) -> DataFrame:
    """The secrets of every text: counts by kind, a digest of the pattern matches and all spans.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. NULL text counts
    as empty and has no spans. Rows are answered one by one, so repeated rows repeat.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")
                       ).mapInArrow(_scan, _RESULT)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents of a folder of tables."""
    return find_secrets(spark.read.parquet(f"{folder}/documents.parquet"))
