"""Hash the words and word shingles of a whole Arrow batch of texts with numpy.

Words are the runs of bytes between ASCII white space (space and 0x09-0x0D), with
A-Z read as a-z. UTF-8 never uses those bytes inside a longer character, so words
can be found without decoding. Long texts are taken block by block, cut at word
ends, so scratch memory does not grow with the text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
SHINGLE_WORDS = 5

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every input bit affects every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def uniform(x: np.ndarray) -> np.ndarray:
    """Numbers above 0 and up to 1 from mixed 64-bit values."""
    return ((x >> np.uint64(11)).astype(np.float64) + 1.0) * 2.0**-53


_CODES = mix(_LOWER.astype(np.uint64) + np.uint64(0x5851F42D4C957F2D))


class _Powers:
    """Powers of the hash base and of its inverse, grown when a longer block needs them."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def of(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, BLOCK_BYTES + 4096)
            both = []
            for base in (_BASE, _INVERSE):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                both.append(np.multiply.accumulate(steps))
            self.up, self.down = both
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


def text_buffer(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the n + 1 offsets between them. NULL counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    if not len(texts):
        return data[:0], np.zeros(1, np.int64)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def _cut(data: np.ndarray, offsets: np.ndarray, at: int) -> int:
    """The first place from ``at`` on where no word is cut: white space or the end of a text."""
    end = int(offsets[np.searchsorted(offsets, at)])
    step = 256
    while at < end:
        found = np.flatnonzero(_SPACE[data[at:min(at + step, end)]])
        if len(found):
            return at + int(found[0])
        at, step = min(at + step, end), step * 4
    return end


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hash of every word in order, and the number of words of each text."""
    return hashed_words(texts)[:2]


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As ``word_hashes``, and each word's last two bytes as one number (0 stands before a single byte)."""
    data, offsets = text_buffer(texts)
    hashes, owners, endings, at = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
    while at < len(data):
        end = _cut(data, offsets, at + BLOCK_BYTES) if at + BLOCK_BYTES < len(data) else len(data)
        block = data[at:end]
        n = len(block)
        up, down = _POWERS.of(n + 1)
        word = np.zeros(n + 2, bool)
        word[1:-1] = ~_SPACE[block]
        begins, ends = word[1:-1] & ~word[:-2], word[1:-1] & ~word[2:]
        first = offsets[np.searchsorted(offsets, at):np.searchsorted(offsets, end)] - at
        begins[first] = word[1:-1][first]
        before = first[first > 0] - 1
        ends[before] = word[1:-1][before]
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_CODES[block] * up[:n], out=sums[1:])
        start, stop = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        hashes.append(mix((sums[stop] - sums[start]) * down[start]))
        owners.append(np.searchsorted(offsets, start + at, side="right") - 1)
        endings.append(_LOWER[block[stop - 1]] + 256 * np.where(stop - start > 1, _LOWER[block[stop - 2]], 0))
        at = end
    owner = np.concatenate(owners)
    return (np.concatenate(hashes), np.bincount(owner, minlength=len(offsets) - 1).astype(np.int64),
            np.concatenate(endings))


def shingle_hashes(words: np.ndarray, counts: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every run of ``size`` words within a text, and the runs of each text.

    A text with fewer words, but at least one, has its whole word sequence as its only shingle.
    """
    n, factor = len(words), np.uint64(0xD6E8FEB86659FD93)
    owner = np.repeat(np.arange(len(counts)), counts)
    runs = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
    if n >= size:
        rolled = np.zeros(n - size + 1, np.uint64)
        for k in range(size):
            rolled = rolled * factor + words[k:n - size + 1 + k]
        keep = owner[:n - size + 1] == owner[size - 1:]
        full, full_owner = mix(rolled[keep]), owner[:n - size + 1][keep]
    else:
        full, full_owner = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    starts = np.cumsum(counts) - counts
    parts, owners = [full], [full_owner]
    for length in range(1, size):
        short = np.flatnonzero(counts == length)
        if len(short):
            rolled = np.full(len(short), length, np.uint64)
            for k in range(length):
                rolled = rolled * factor + words[starts[short] + k]
            parts.append(mix(rolled ^ np.uint64(0xA5A5A5A5A5A5A5A5)))
            owners.append(short)
    every, every_owner = np.concatenate(parts), np.concatenate(owners)
    if len(parts) > 1:
        every = every[np.argsort(every_owner, kind="stable")]
    return every, runs


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Each text's distinct shingle hashes, ascending."""
    words, counts = word_hashes(texts)
    shingles, runs = shingle_hashes(words, counts, size)
    ends = np.cumsum(runs)
    return [np.unique(shingles[end - run:end]) for end, run in zip(ends.tolist(), runs.tolist())]


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = 4 << 20):
    """Cut a batch into runs of rows with about ``limit`` bytes of text each (one row at least)."""
    _, offsets = text_buffer(batch.column(column))
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
        yield batch.slice(at, end - at)
        at = end


def parts(texts: pa.Array, limit: int):
    """The texts as they are; or, if there is one only and it is longer, its stretches of about ``limit`` bytes, cut at white space."""
    data, offsets = text_buffer(texts)
    if len(texts) != 1 or len(data) <= limit:
        yield texts
        return
    at = 0
    while at < len(data):
        end = _cut(data, offsets, at + limit) if at + limit < len(data) else len(data)
        yield pa.Array.from_buffers(pa.large_string(), 1, [None, pa.py_buffer(np.array([0, end - at])), pa.py_buffer(data[at:end])])
        at = end


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of an odd hash base and of its inverse, both modulo 2**64."""
    return _POWERS.of(n)
