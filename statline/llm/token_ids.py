"""Token ids of whole texts with byte-level BPE vocabularies of the ``tokenizers`` library."""

from __future__ import annotations

import os

import numpy as np

from statline.llm.text_arrays import IS_SPACE, SpanEncoder, TextBlock, hash_spans, joined

#: UTF-8 lead bytes of white space outside ASCII, and the spaces that they begin.
_LEADS = np.zeros(256, dtype=bool)
_LEADS[[0xC2, 0xE1, 0xE2, 0xE3]] = True
_WIDE_SPACES = np.array(sorted(
    int.from_bytes(chr(c).encode().ljust(3, b"\0"), "big")
    for c in [0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))

_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[[c for c in range(0x21, 0x7F) if not chr(c).isalnum()]] = True


def _pretoken_starts(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Places where the byte-level split pattern always begins a new piece.

    The pattern joins one space with the word after it, splits the last character off white
    space before a word, and splits letters from symbols after them. Texts with white space
    outside ASCII or with ``<|``, as in special tokens, are left whole.
    """
    data, fresh = block.data, block.starts_mask()
    space = IS_SPACE[data]
    before, after = np.empty_like(space), np.empty_like(space)
    before[:1], before[1:] = False, space[:-1]
    after[-1:], after[:-1] = True, space[1:] | fresh[1:]
    blank_before = np.zeros_like(space)
    blank_before[1:] = data[:-1] == 0x20
    begin = fresh | (space & (~before | ~after)) | (~space & before & ~blank_before)
    begin[1:] |= _LETTER[data[:-1]] & _SYMBOL[data[1:]]
    whole = np.flatnonzero((data[:-1] == ord("<")) & (data[1:] == ord("|")))
    leads = np.flatnonzero(_LEADS[data])
    if len(leads):
        padded = np.concatenate([data, np.zeros(2, np.uint8)]).astype(np.int64)
        two = data[leads] == 0xC2
        codes = (padded[leads] << 16) | (padded[leads + 1] << 8) | np.where(two, 0, padded[leads + 2])
        whole = np.concatenate([whole, leads[np.isin(codes, _WIDE_SPACES)]])
    for text in np.unique(np.searchsorted(block.bounds, whole, side="right") - 1):
        begin[block.bounds[text] + 1:block.bounds[text + 1]] = False
    starts = np.flatnonzero(begin)
    return starts, np.append(starts[1:], len(data)).astype(np.int64)


class ByteBpe:
    """Encode blocks of texts with a byte-level BPE file; ids equal those of encoding each whole text."""

    JOIN = 1000

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        # Tokens are written with one character for each byte.
        self.widths = np.zeros(self.tokenizer.get_vocab_size(), dtype=np.int64)
        for token, i in self.tokenizer.get_vocab().items():
            self.widths[i] = len(token)
        self.spans = SpanEncoder(self._encode_spans)

    def _encode_spans(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode spans. Words with a space before them are joined, as one long text costs less than many short ones."""
        encode = lambda parts: joined([e.ids for e in self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)])
        is_word = np.fromiter((t[0] == " " and t[1:].isalnum() for t in texts), dtype=bool, count=len(texts))
        words = [t for t, x in zip(texts, is_word) if x]
        others, other_lengths = encode([t for t, x in zip(texts, is_word) if not x])
        ids, _ = encode(["".join(words[k:k + self.JOIN]) for k in range(0, len(words), self.JOIN)])
        ends = np.cumsum(np.fromiter((len(w.encode()) for w in words), dtype=np.int64, count=len(words)))
        word_lengths = np.diff(np.searchsorted(np.cumsum(self.widths[ids]), ends, side="right"), prepend=0)
        lengths = np.zeros(len(texts), dtype=np.int64)
        lengths[is_word], lengths[~is_word] = word_lengths, other_lengths
        from_word = np.repeat(is_word, lengths)
        result = np.zeros(len(from_word), dtype=np.int32)
        result[from_word], result[~from_word] = ids, others
        return result, lengths

    def encode(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of the block, joined, and the number of ids of each text."""
        if not len(block.data):
            return np.zeros(0, np.int32), np.zeros(len(block.bounds) - 1, np.int64)
        starts, ends = _pretoken_starts(block)
        ids, lengths = self.spans(block.data, starts, ends, hash_spans(block.data, starts, ends))
        total = np.concatenate([[0], np.cumsum(lengths)])[np.searchsorted(starts, block.bounds)]
        return ids, np.diff(total)
