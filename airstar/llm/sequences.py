"""Work on many sequences of unequal length at once."""

from __future__ import annotations

import numpy as np


def row_order(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lay sequences side by side, longest first: all first symbols, then all second ones, and so on.

    Returns each symbol's row, the first row and the number of sequences of each step,
    and the order of the sequences.
    """
    order = np.argsort(-lengths, kind="stable")
    rank = np.empty(len(lengths), np.int64)
    rank[order] = np.arange(len(lengths))
    active = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
    first = np.cumsum(active) - active
    step = np.arange(int(lengths.sum())) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    return first[step] + np.repeat(rank, lengths), first, active, order
