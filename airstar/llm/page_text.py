"""Extract the main text of web pages with a linear-chain conditional random field.

A page is read as a sequence of blocks: the texts between block-level tags. The field labels
each block as main text or not, from the tags and class names around it, from its own text
(length, links, punctuation) and from its neighbours' labels. Labels are decoded by Viterbi.

Training pages are labelled by their own semantic tags where they have them: what stands in
an article or main element and in no menu, notice or the like is main text. Every training
page is also shown without those two tags, so that the field can do without them.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstar.llm import words
from airstar.llm.sampling import sample_rows
from airstar.llm.sequences import row_order

SAMPLE_PAGES = 2_000  # pages that the field is fitted on, at most 1.2 times as many
SAMPLE_BLOCKS = 400  # blocks of a training page that are used, from a place that its length decides

_TAG = re.compile(r"""<(?:(!--)|(/?)([a-zA-Z][^\s/>]*)((?:[^<>"']|"[^"<]*"|'[^'<]*')*+)>|[a-zA-Z/!?][^>]*(?:>|$))""")
_UNSEEN = ("script", "style", "template", "noscript", "title", "textarea", "iframe", "svg", "select", "button", "object")
_UNSEEN_END = {t: re.compile(rf"</{t}\b[^>]*(?:>|$)", re.I) for t in _UNSEEN}
_INLINE = frozenset((
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike"
    " strong sub sup time tt u var wbr img input").split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
           "th": {"td", "th"}, "option": {"option"}}

#: Features that come from the tags around a block.
AROUND = ("article", "main", "section", "nav", "header", "footer", "aside", "form", "ul", "ol", "table", "figure",
          "blockquote", "boilerplate name", "comment name", "content name", "hidden")
#: Features of the block's own tag and text.
OWN = ("p", "h1", "h2", "h3", "li", "td", "div", "pre", "up to 20 characters", "up to 60", "up to 150", "up to 400", "longer",
       "mostly links", "some link", "ends a sentence", "copyright sign", "capital first", "first block", "always")
_BIT = {name: 1 << k for k, name in enumerate(AROUND + OWN)}
_NAMES = {  # parts of class and id names
    "boilerplate name": ("nav navbar navigation menu header footer sidebar aside ad ads advert advertisement banner sponsor"
                         " sponsored promo cookie consent notice popup modal newsletter subscribe share social related"
                         " breadcrumb breadcrumbs pagination widget toolbar login search").split(),
    "comment name": "comment comments reply replies respond disqus discussion".split(),
    "content name": "content article post entry story body text main".split(),
}
_NAME_BIT = {name: _BIT[kind] for kind, names in _NAMES.items() for name in names}
_ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""\shidden\b|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+")
_OUTSIDE = sum(_BIT[n] for n in ("nav", "footer", "aside", "form", "boilerplate name", "comment name", "hidden"))
_INSIDE = _BIT["article"] | _BIT["main"]


def _tag_bits(tag: str, attributes: str) -> int:
    bits = _BIT[tag] if tag in AROUND else 0
    if attributes and not attributes.isspace():
        for m in _ATTRIBUTE.finditer(attributes):
            for part in _NAME_PART.findall(m[2] or m[3] or m[4] or ""):
                bits |= _NAME_BIT.get(part.lower(), 0)
        if _HIDDEN.search(attributes):
            bits |= _BIT["hidden"]
    return bits


def page_blocks(page: str) -> tuple[list[str], list[int]]:
    """The texts of a page's blocks in order, and each block's features as one number.

    References are decoded and white space becomes one space. Scripts, styles and form
    controls have no text. An unclosed or cut-off tag ends where the page lets it.
    """
    texts, features = [], []
    stack: list[tuple[str, int]] = [("body", 0)]
    parts: list[str] = []
    linked = in_link = 0

    def flush() -> None:
        nonlocal linked
        if parts:
            text = " ".join("".join(parts).split())
            if text:
                tag, bits = stack[-1]
                n = len(text)
                bits |= _BIT[tag] if tag in OWN else 0
                bits |= _BIT["up to 20 characters" if n <= 20 else "up to 60" if n <= 60 else "up to 150" if n <= 150
                             else "up to 400" if n <= 400 else "longer"] | _BIT["always"]
                bits |= _BIT["mostly links"] * (2 * linked > n) | _BIT["some link"] * (linked > 0)
                bits |= _BIT["ends a sentence"] * (text[-1] in ".!?…\"”»") | _BIT["copyright sign"] * ("©" in text)
                bits |= _BIT["capital first"] * text[0].isupper() | _BIT["first block"] * (not texts)
                texts.append(text)
                features.append(bits)
            parts.clear()
        linked = 0

    at, end, opened = 0, len(page), Counter()  # how many elements of each tag are open
    while at < end:
        m = _TAG.search(page, at)
        text = page[at:m.start() if m else end]
        if text:
            parts.append(html.unescape(text))  # before joining: no reference goes on behind a tag
            linked += len(text) * (in_link > 0)
        if not m:
            break
        at = m.end()
        if m[1]:
            close = page.find("-->", m.start() + 4)
            at = end if close < 0 else close + 3
            continue
        if not m[3]:
            continue
        closing, tag = m[2], m[3].lower()
        if tag in _UNSEEN_END and not closing:
            if tag not in _INLINE:
                parts.append(" ")
            close = _UNSEEN_END[tag].search(page, at)
            at = close.end() if close else end
        elif tag == "br":
            parts.append(" ")
        elif tag in _INLINE:
            in_link = max(0, in_link + (-1 if closing else 1)) if tag == "a" else in_link
        else:
            flush()
            if closing:
                if opened[tag]:
                    in_link = 0
                    last = None
                    while last != tag:
                        last = stack.pop()[0]
                        opened[last] -= 1
            elif tag not in _VOID:
                while len(stack) > 1 and (stack[-1][0] == "p" or stack[-1][0] in _CLOSES.get(tag, ())):
                    opened[stack.pop()[0]] -= 1
                opened[tag] += 1
                stack.append((tag, stack[-1][1] | _tag_bits(tag, m[4])))
    flush()
    return texts, features


def semantic_labels(features: np.ndarray) -> np.ndarray | None:
    """1 for blocks in an article or main element and in nothing else that has another purpose; None without such an element."""
    inside = (features & _INSIDE) > 0
    return (inside & ((features & _OUTSIDE) == 0)).astype(np.int64) if inside.any() else None


def _matrix(features: np.ndarray) -> np.ndarray:
    return ((features[:, None] >> np.arange(len(_BIT))) & 1).astype(float)


class ChainField:
    """A linear-chain conditional random field with two labels."""

    def __init__(self, weights: np.ndarray, moves: np.ndarray):
        self.weights, self.moves = weights, moves

    @staticmethod
    def fit(pages: list[np.ndarray], labels: list[np.ndarray], rounds: int = 250, decay: float = 1e-4) -> ChainField:
        """Maximise the labels' likelihood by gradient steps over all pages at once."""
        field = ChainField(np.zeros((len(_BIT), 2)), np.zeros((2, 2)))
        if not pages:
            field.weights[[_BIT[n].bit_length() - 1 for n in ("article", "main", "p")], 1] = 2
            return field
        x, y = _matrix(np.concatenate(pages)), np.concatenate(labels)
        lengths = np.array([len(p) for p in pages])
        row, first, active, _ = row_order(lengths)
        ordered = np.empty_like(row)
        ordered[row] = np.arange(len(row))
        x, y = x[ordered], y[ordered]
        seen = np.zeros((2, 2))
        for a, b, n in zip(first, first[1:], active[1:]):
            np.add.at(seen, (y[a:a + n], y[b:b + n]), 1)
        target, speed, move_speed = np.eye(2)[y], np.zeros_like(field.weights), np.zeros((2, 2))
        for _ in range(rounds):
            node, moves = np.exp(np.clip(x @ field.weights, -30, 30)), np.exp(field.moves)
            alpha, beta, expected = np.empty_like(node), np.ones_like(node), np.zeros((2, 2))
            now = None
            for a, n in zip(first, active):
                now = node[a:a + n] if now is None else now[:n] @ moves * node[a:a + n]
                now = now / now.sum(axis=1, keepdims=True)
                alpha[a:a + n] = now
            for t in range(len(first) - 2, -1, -1):
                a, b, n = first[t], first[t + 1], active[t + 1]
                ahead = node[b:b + n] * beta[b:b + n]
                back = ahead @ moves.T
                beta[a:a + n] = back / back.sum(axis=1, keepdims=True)
                pair = alpha[a:a + n, :, None] * moves * ahead[:, None, :]
                expected += (pair / pair.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            p = alpha * beta
            p /= p.sum(axis=1, keepdims=True)
            speed = 0.9 * speed + x.T @ (target - p) / len(y) - decay * field.weights
            move_speed = 0.9 * move_speed + (seen - expected) / len(y) - decay * field.moves
            field.weights += 0.5 * speed
            field.moves += 0.5 * move_speed
        return field

    def label(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The likeliest labels of several pages' blocks, by Viterbi."""
        if not len(features):
            return np.zeros(0, np.int64)
        row, first, active, _ = row_order(lengths)
        score = np.empty((len(features), 2))
        score[row] = _matrix(features) @ self.weights
        came = np.zeros((len(features), 2), np.int64)
        for t in range(1, len(first)):
            a, b, n = first[t - 1], first[t], active[t]
            ways = score[a:a + n, :, None] + self.moves
            came[b:b + n] = ways.argmax(axis=1)
            score[b:b + n] += ways.max(axis=1)
        best = score.argmax(axis=1)
        for t in range(len(first) - 2, -1, -1):
            a, b, n = first[t], first[t + 1], active[t + 1]
            best[a:a + n] = came[np.arange(b, b + n), best[b:b + n]]
        return best[row]


def _feature_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for page in batch.column("html").to_pylist():
            own = page_blocks(page or "")[1]
            begin = len(own) * 7919 % max(len(own) - SAMPLE_BLOCKS + 1, 1)
            found.append(own[begin:begin + SAMPLE_BLOCKS])
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int64()))], ["features"])


def fit_on_sample(pages: DataFrame, sample: int = SAMPLE_PAGES) -> ChainField:
    """Fit the field on a bounded sample of pages, labelled by their semantic tags."""
    rows = sample_rows(pages, "page_id", sample).select("html").mapInArrow(_feature_batches, "features array<long>").collect()
    features = [np.array(r[0], np.int64) for r in sorted(rows) if r[0]]
    labelled = [(f, y) for f in features if (y := semantic_labels(f)) is not None]
    plain = [(f & ~_INSIDE, y) for f, y in labelled]
    return ChainField.fit(*map(list, zip(*labelled, *plain))) if labelled else ChainField.fit([], [])


def extract_text(pages: DataFrame, field: ChainField | None = None) -> DataFrame:
    """The main text of every page as (page_id, url, text, n_chars).

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored. Main
    blocks are joined by an empty line. A page without any, a NULL page among them, has an
    empty text. Rows are answered one by one, so repeated rows repeat. The field is fitted
    on a sample of the same pages unless given.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                         F.col("html").cast("string").alias("html"))
    field = fit_on_sample(pages) if field is None else field

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, "html"):
                blocks = [page_blocks(page or "") for page in part.column("html").to_pylist()]
                lengths = np.array([len(texts) for texts, _ in blocks], np.int64)
                main = field.label(np.array([f for _, own in blocks for f in own], np.int64), lengths)
                ends = np.cumsum(lengths)
                texts = ["\n\n".join(t for t, m in zip(own, main[end - len(own):end]) if m)
                         for (own, _), end in zip(blocks, ends)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()),
                     pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main texts of all pages of a folder of tables."""
    return extract_text(spark.read.parquet(f"{folder}/pages.parquet"))
