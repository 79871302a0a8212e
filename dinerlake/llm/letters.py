"""Texts as arrays of small letter codes, for character models and word features.

Letters are lower-cased and numbered; every run of other characters is one gap,
and combining marks are dropped. Each text is preceded by PAD gaps, so no
context or word reaches into the text before it.
"""

from __future__ import annotations

from functools import cache

import numpy as np

BITS = 12
GAP = 1
PAD = 4
_PLANES = 0x30000


@cache
def _codes() -> np.ndarray:
    """Per code point: 0 dropped, 1 gap, else a letter. Letters below U+07F0 keep codes of their own."""
    table = np.full(0x110000, GAP, np.uint16)
    for point in range(_PLANES):
        char = chr(point)
        if char.isalpha():
            low = ord(char.lower()[0])
            table[point] = low + 2 if low < 2032 else 2034 + low % 2061
    table[0x300:0x370] = 0
    return table


def letter_codes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(codes, begins, ends): text i is ``codes[begins[i]:ends[i]]`` with PAD gaps before it."""
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), "<u4")
    lead = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    at = lead[offsets]
    codes = _codes()[points]
    keep = codes > GAP
    keep[1:] |= (codes[1:] == GAP) & (codes[:-1] != GAP)
    first = at[:-1][at[:-1] < at[1:]]
    keep[first] = codes[first] > GAP
    kept = np.concatenate([[0], np.cumsum(keep)])[at]
    sizes = np.diff(kept)
    pads = PAD * np.arange(1, len(sizes) + 1)
    out = np.full(kept[-1] + PAD * (len(sizes) + 1), GAP, np.uint64)
    out[np.arange(kept[-1]) + np.repeat(pads, sizes)] = codes[keep]
    return out, kept[:-1] + pads, kept[1:] + pads


def grams(codes: np.ndarray, order: int) -> np.ndarray:
    """The ``order`` codes that end at each position, packed into one number (first positions wrap to gaps)."""
    out = codes.copy()
    for back in range(1, order):
        out[back:] |= codes[:-back] << np.uint64(BITS * back)
    return out
