"""Suffix order of sequences of symbols in one array, by prefix doubling."""

from __future__ import annotations

import numpy as np

#: Two ranks and a place fit one 64-bit number up to this length.
PACKED = 1 << 21


def order_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Start places of all suffixes in sorted order.

    ``symbols`` holds sequences that each end with a 0, the lowest symbol. A suffix reaches to the
    end of its own sequence, and equal ones are in order of place. That order fits the
    Burrows-Wheeler transform: of two suffixes with the same symbol before them, the longer ones
    are in the same order.
    """
    size = len(symbols)
    places = np.arange(size)
    ends = np.flatnonzero(symbols == 0)
    left = ends[np.cumsum(symbols == 0) - (symbols == 0)] - places
    rank, step, classes = symbols.astype(np.int64), 1, 0
    while True:
        ahead = np.where(left >= step, rank[np.minimum(places + step, size - 1)], 0)
        if size < PACKED:
            keys = np.sort((rank << 42) | (ahead << 21) | places)
            order, keys = keys & (PACKED - 1), keys >> 21
            fresh = keys[1:] != keys[:-1]
        else:
            order = np.lexsort((ahead, rank))
            fresh = (rank[order][1:] != rank[order][:-1]) | (ahead[order][1:] != ahead[order][:-1])
        rank = np.empty(size, np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(fresh)])
        step *= 2
        if fresh.sum() == classes or step > left.max():
            return order
        classes = fresh.sum()


def next_ranks(bwt: np.ndarray) -> np.ndarray:
    """For each suffix in sorted order, the rank of the suffix that starts one symbol later.

    This inverts the transform's last-to-first mapping, by a stable sort of its symbols. Places
    of suffixes that start with a 0 have no meaning.
    """
    return np.sort((bwt.astype(np.int64) << 32) | np.arange(len(bwt))) & 0xFFFFFFFF
