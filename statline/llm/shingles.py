"""Sets of word shingles of whole texts, as sorted arrays of 64-bit hashes."""

from __future__ import annotations

import numpy as np

from statline.llm.text_arrays import LOWER_ASCII, TextBlock, hash_spans, mix, ranges, word_spans

SHINGLE_WORDS = 5
_STEP = np.uint64(0xA24BAED4963EE407)


def shingle_sets(block: TextBlock, words_each: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text: all hashes joined, sorted within a text, and each text's count.

    A-Z are lower-cased and words are runs without white space. A shingle is
    ``words_each`` words in a row; a text with fewer words has its whole sequence as
    its one shingle, and a text without words has none.
    """
    lowered = TextBlock(block.first, block.last, LOWER_ASCII[block.data], block.bounds)
    starts, ends, first = word_spans(lowered)
    words = hash_spans(lowered.data, starts, ends)
    n_words = np.diff(first)
    sizes = np.where(n_words >= words_each, n_words - words_each + 1, np.minimum(n_words, 1))
    begins = ranges(first[:-1], sizes)
    length = np.repeat(np.minimum(n_words, words_each), sizes)
    hashes = length.astype(np.uint64)
    for k in range(words_each):
        inside = length > k
        if inside.all():
            hashes = hashes * _STEP + words[begins + k]
        else:
            hashes[inside] = hashes[inside] * _STEP + words[begins[inside] + k]
    hashes = mix(mix(hashes))
    at = np.concatenate([[0], np.cumsum(sizes)])
    for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
        if b - a > 1:
            hashes[a:b].sort()
    if not len(hashes):
        return hashes, sizes
    fresh = np.ones(len(hashes), dtype=bool)
    fresh[1:] = hashes[1:] != hashes[:-1]
    fresh[at[:-1][sizes > 0]] = True
    total = np.concatenate([[0], np.cumsum(fresh)])
    return hashes[fresh], total[at[1:]] - total[at[:-1]]
