"""Spans of text: what was found, and from where to where in code points."""

from __future__ import annotations

import hashlib

Span = tuple[str, int, int]  # kind, start, end (exclusive)


def joined(spans: list[Span]) -> str:
    """``kind:start:end`` of each span, comma-joined in the given order."""
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def digest(spans: list[Span]) -> str:
    """The SHA-256 of the joined spans, in lower-case hexadecimal."""
    return hashlib.sha256(joined(spans).encode()).hexdigest()


def overlaps(start: int, end: int, spans: list[Span]) -> bool:
    return any(start < e and s < end for _, s, e in spans)
