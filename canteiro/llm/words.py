"""Word hashes of whole texts, computed for a batch at once.

A word is a run of characters other than the space, tab and line characters
(``[^\\x20\\x09-\\x0D]+``), with A-Z lower-cased. Hashing works on the UTF-8 bytes of an
Arrow string array, so no Python object is made for a word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time; bounds the temporary arrays to about 40 times this size.
SLAB = 1 << 20
_ODD = 0x9E3779B97F4A7C15
_INVERSE = pow(_ODD, -1, 1 << 64)


def _codes() -> np.ndarray:
    """Per byte: 0 for white space, else the lower-cased byte plus one."""
    codes = np.arange(1, 257, dtype=np.uint64)
    codes[65:91] += 32
    codes[[32, *range(9, 14)]] = 0
    return codes


def _powers(base: int, n: int = SLAB) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _kinds() -> np.ndarray:
    """Per byte: 0 for white space, 1 letter, 2 digit, 3 other ASCII, 4 apostrophe or non-ASCII."""
    kinds = np.full(256, 4, np.uint8)
    kinds[:128] = 3
    kinds[[32, *range(9, 14)]] = 0
    kinds[48:58] = 2
    kinds[[*range(65, 91), *range(97, 123)]] = 1
    kinds[ord("'")] = 4
    return kinds


def _cuts() -> np.ndarray:
    """Per pair of kinds: whether ``hash_words`` with ``parts`` cuts a word between them."""
    cuts = np.zeros((5, 5), bool)
    cuts[1:4, 1:4] = ~np.eye(3, dtype=bool)
    cuts[2, 2] = True
    return cuts.ravel()


KINDS = _kinds()
CUTS = _cuts()
CODES = _codes()
POWERS = _powers(_ODD)
INVERSE = _powers(_INVERSE)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of the texts on end, and where each text starts and the last ends.

    Null texts count as empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def hash_words(texts: pa.Array, parts: bool = False, exact: bool = False) -> tuple[np.ndarray, ...]:
    """Hashes of all words in order, the index of each text's first word (and the total at
    the end), and the byte at which each word starts.

    With ``parts``, words are also cut between ASCII letters, each digit and other ASCII
    characters; never beside an apostrophe or a non-ASCII character. With ``exact``, hashes
    tell upper from lower case and cover the white space behind a word, but none at the edges of
    a paragraph; a fourth array tells which words end one. Line breaks and texts' ends do.
    """
    data, offsets = text_bytes(texts)
    n = len(data)
    hashes, starts, ends = [], [], []
    breaks = np.zeros(n + 1, bool)
    breaks[offsets] = True
    lo, slab = 0, SLAB
    while lo < n:
        hi = min(lo + slab, n)
        codes = CODES[data[lo:hi]]
        word = codes != 0
        first = word.copy()
        first[1:] &= ~word[:-1] | breaks[lo + 1 : hi]
        if parts:
            kinds = KINDS[data[lo:hi]]
            first[1:] |= CUTS[kinds[:-1] * np.uint8(5) + kinds[1:]]
        at = np.flatnonzero(first)
        if hi < n:  # the last word may go on, so the next slab begins with it
            if len(at) < 2 and first[0]:
                slab *= 2
                continue
            if len(at):
                hi = lo + at[-1]
                at = at[:-1]
        slab = SLAB
        if len(at):
            powers, inverse = (POWERS, INVERSE) if hi - lo <= SLAB else (_powers(b, hi - lo) for b in (_ODD, _INVERSE))
            codes = codes[: hi - lo]
            if exact:
                edge = (data[lo:hi] == 10) | (data[lo:hi] == 13) | breaks[lo + 1 : hi + 1]
                ends.append(np.logical_or.reduceat(edge, at))
                kept = word[: hi - lo].copy()
                kept[at[0] :] |= np.repeat(~ends[-1], np.diff(np.append(at, hi - lo)))
                codes = np.where(kept, data[lo:hi] + np.uint64(1), np.uint64(0))
            hashes.append(mix(np.add.reduceat(codes * powers[: hi - lo], at) * inverse[at]))
            starts.append(at + lo)
        lo = hi
    if not hashes:
        none = np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), np.zeros(0, np.int64)
        return (*none, np.zeros(0, bool)) if exact else none
    start = np.concatenate(starts)
    found = np.concatenate(hashes), np.searchsorted(start, offsets), start
    return (*found, np.concatenate(ends)) if exact else found


def hash_shingles(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed shingles of each text, ascending, and where each text's begin.

    A text with fewer words than ``size`` has its whole sequence as its one shingle; a text
    without words has none.
    """
    count = np.diff(first)
    n = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    begins = np.concatenate([[0], np.cumsum(n)])
    at = np.arange(begins[-1]) - np.repeat(begins[:-1] - first[:-1], n)
    ends = np.repeat(first[1:], n)
    total = np.zeros(len(at), np.uint64)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    for k in range(size):
        value = padded[at + k]
        if k:
            value = np.where(at + k < ends, value, np.uint64(k))
        total = total * np.uint64(_ODD) + value
    total = mix(total)
    owner = np.repeat(np.arange(len(n)), n)
    order = np.lexsort((total, owner))
    total = total[order]
    keep = np.ones(len(total), bool)
    keep[1:] = (total[1:] != total[:-1]) | (owner[1:] != owner[:-1])
    return total[keep], np.searchsorted(owner[keep], np.arange(len(n) + 1))
