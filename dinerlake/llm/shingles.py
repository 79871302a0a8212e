"""Sets of five-word shingles and their MinHash signatures, for whole batches of texts."""

from __future__ import annotations

import numpy as np

from dinerlake.llm.word_arrays import mix, word_hashes

WORDS = 5
_STEPS = np.random.default_rng(7).integers(1, 1 << 63, WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text as sorted 64-bit hashes, and where each text's begin.

    A text of one to four words has its whole word sequence as its only
    shingle; a text without words has none.
    """
    words, firsts = word_hashes(data, offsets)
    counts = np.diff(firsts)
    sizes = np.where(counts >= WORDS, counts - WORDS + 1, np.minimum(counts, 1))
    begins = np.concatenate([[0], np.cumsum(sizes)])
    if not begins[-1]:
        return np.zeros(0, np.uint64), begins
    padded = np.concatenate([words, np.zeros(WORDS, np.uint64)])
    at = np.repeat(firsts[:-1] - begins[:-1], sizes) + np.arange(begins[-1])
    windows = np.zeros(len(words), np.uint64)
    for k in range(WORDS):
        windows += padded[k : k + len(words)] * _STEPS[k]
    out = windows[at]
    for i in np.flatnonzero((counts > 0) & (counts < WORDS)):
        own = words[firsts[i] : firsts[i + 1]]
        out[begins[i]] = np.sum(own * _STEPS[: len(own)]) + np.uint64(len(own))
    out = mix(out)
    for a, b in zip(begins[:-1].tolist(), begins[1:].tolist()):
        out[a:b].sort()
    new = np.ones(len(out), bool)
    new[1:] = out[1:] != out[:-1]
    new[begins[:-1][sizes > 0]] = True
    return out[new], np.concatenate([[0], np.cumsum(new)])[begins]


def minhash(shingles: np.ndarray, begins: np.ndarray, n_hashes: int) -> np.ndarray:
    """One row of ``n_hashes`` minima (unsigned 32-bit) per text that has shingles."""
    factors = np.random.default_rng(11).integers(1, 1 << 31, n_hashes, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    full = begins[:-1][np.diff(begins) > 0]
    low, high = shingles.astype(np.uint32), (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(full), n_hashes), np.uint32)
    for k, factor in enumerate(factors):
        out[:, k] = np.minimum.reduceat((low if k % 2 else high) * factor, full)
    return out
