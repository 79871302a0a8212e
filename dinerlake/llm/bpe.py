"""Byte-pair encoding of whole batches of texts in numpy merge rounds.

Reads a public tokenizer file whose words carry an end mark: texts are composed
(NFC) and lower-cased, cut into contractions, letter runs, single digits and runs
of other signs, and each piece's UTF-8 bytes are merged. The pieces of a chunk
are hashed and only the different ones are encoded: their symbols lie in one flat
array, and each round merges the lowest-rank pair of every piece at once. Ranks
are found by binary search over the sorted pair keys.

The ids equal those of the file's own library (but for letters that only one of
the two Unicode versions knows), and decoding joins the tokens with
spaces, as the library does for a file without a decoder.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from dinerlake.llm.word_arrays import mix, text_chunks

_SPACE, _LETTER, _DIGIT, _OTHER = 0, 1, 2, 3
# Endings split off after an apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_NO_RANK = np.int64(1 << 40)


@cache
def _classes() -> np.ndarray:
    """White space, letter, digit or other, per code point."""
    table = np.full(0x110000, _OTHER, np.uint8)
    # Decoded in one go: a million single characters would take 90 MB in every worker.
    points = np.concatenate([np.arange(0xD800), np.arange(0xE000, 0x110000)])
    signs = points.astype("<u4").tobytes().decode("utf-32-le")
    for kind, pattern in ((_LETTER, r"\p{L}+"), (_DIGIT, r"\p{N}+")):
        for run in regex.finditer(pattern, signs):
            table[ord(run[0][0]) : ord(run[0][-1]) + 1] = kind
    table[[*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = _SPACE
    return table


def _byte_signs() -> list[str]:
    """The printable character that stands for each byte in the vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    signs, extra = {b: chr(b) for b in plain}, 256
    for b in range(256):
        if b not in signs:
            signs[b] = chr(extra)
            extra += 1
    return [signs[b] for b in range(256)]


@dataclass(frozen=True)
class Encoding:
    """Ids of a chunk of texts: text i has ``ids[begins[i]:begins[i + 1]]``."""

    ids: np.ndarray
    begins: np.ndarray


class PairEncoder:
    """A tokenizer file's vocabulary and merges as arrays."""

    def __init__(self, text: str):
        spec = json.loads(text)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        end = spec["model"]["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = np.empty(max(*vocab.values(), *self.special.values()) + 1, object)
        for token, i in [*vocab.items(), *self.special.items()]:
            self.tokens[i] = token
        signs = _byte_signs()
        self.first = np.array([vocab[s] for s in signs] + [vocab[s + end] for s in signs], np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in merges]
        keys = np.array([vocab[a] << 20 | vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        # Ranks of pairs of single bytes, which begin every piece.
        one, two = np.meshgrid(self.first, self.first, indexing="ij")
        self._byte_ranks = self._rank(one.ravel(), two.ravel())
        self._split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left << 20 | right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], _NO_RANK)

    def _merge(self, signs: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge rounds over pieces laid end to end; returns their ids and counts.

        ``signs`` holds bytes, plus 256 where one ends its piece.
        """
        symbols = self.first[signs]
        piece = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
        rank = np.full(len(symbols), _NO_RANK)
        inner = np.flatnonzero(piece[1:] == piece[:-1])
        rank[inner] = self._byte_ranks[signs[inner] << 9 | signs[inner + 1]]
        done, counts = [], np.zeros(len(begins) - 1, np.int64)
        while len(symbols):
            starts = np.flatnonzero(np.concatenate([[True], piece[1:] != piece[:-1]]))
            sizes = np.diff(np.append(starts, len(symbols)))
            low = np.minimum.reduceat(rank, starts)
            ready = low == _NO_RANK
            if ready.any():
                # Finished pieces leave the rounds.
                out = np.repeat(ready, sizes)
                done.append((piece[out], symbols[out]))
                counts[piece[starts[ready]]] = sizes[ready]
                piece, symbols, rank = piece[~out], symbols[~out], rank[~out]
                sizes, low = sizes[~ready], low[~ready]
                if not len(symbols):
                    break
                starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
            at = np.flatnonzero(rank == np.repeat(low, sizes))
            # The leftmost place of the lowest pair, one per piece and round.
            at = at[np.concatenate([[True], piece[at[1:]] != piece[at[:-1]]])]
            symbols[at] = self.merged[rank[at]]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            at = at - np.arange(len(at))
            piece, symbols, rank = piece[keep], symbols[keep], rank[keep]
            for left in (at[at > 0] - 1, at):
                right = np.minimum(left + 1, len(symbols) - 1)
                same = (piece[left] == piece[right]) & (left != right)
                rank[left] = np.where(same, self._rank(symbols[left], symbols[right]), _NO_RANK)
        if not done:
            return np.zeros(0, np.int64), counts
        piece, symbols = (np.concatenate(x) for x in zip(*done))
        return symbols[np.argsort(piece, kind="stable")], counts

    def _pieces(self, points: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Begins and ends, in code points, of the pieces that are encoded alone."""
        kind = _classes()[points]
        new = kind != _SPACE
        new[1:] &= (kind[1:] != kind[:-1]) | (kind[1:] == _DIGIT)
        first = offsets[:-1][offsets[:-1] < offsets[1:]]
        new[first] = kind[first] != _SPACE
        limit = np.repeat(offsets[1:], np.diff(offsets))
        padded = np.concatenate([points, np.zeros(3, points.dtype)])
        # An apostrophe begins a contraction only where it begins a run of signs.
        marks = np.flatnonzero((points == 39) & new)
        for ending in _CONTRACTIONS:
            hit = marks + len(ending) < limit[marks] if len(marks) else np.zeros(0, bool)
            for k, char in enumerate(ending):
                hit &= padded[marks + 1 + k] == ord(char)
            own, marks = marks[hit], marks[~hit]
            new[own + 1] = False
            after = own + 1 + len(ending)
            inside = after < limit[own] if len(own) else np.zeros(0, bool)
            after = after[inside]
            new[after] |= kind[after] != _SPACE
        begins = np.flatnonzero(new)
        # A piece ends where the next begins or white space or the text ends.
        stop = np.concatenate([np.flatnonzero(kind == _SPACE), offsets[1:], begins])
        edge = np.zeros(len(points) + 1, bool)
        edge[stop] = True
        edges = np.flatnonzero(edge)
        return begins, edges[np.searchsorted(edges, begins, "right")]

    def encode(self, texts: list[str]) -> Encoding:
        """Ids of each text, without added special tokens."""
        parts, owner, fixed = [], [], []
        for i, text in enumerate(texts):
            split = self._split.split(text) if self._split and "<|" in text else [text]
            for j, part in enumerate(split):
                fixed.append(self.special[part] if j % 2 else -1)
                parts.append("" if j % 2 else unicodedata.normalize("NFC", part).replace("Σ", "σ").lower())
                owner.append(i)
        raw = "".join(parts).encode("utf-8")
        points = np.frombuffer("".join(parts).encode("utf-32-le"), "<u4")
        offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64)
        begins, ends = self._pieces(points, offsets) if len(points) else (np.zeros(0, np.int64),) * 2
        data = np.frombuffer(raw, np.uint8)
        lead = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        begins, ends = lead[begins], lead[ends]
        part = np.searchsorted(lead[offsets[1:]], begins, "right")
        ids, counts = self._encode_pieces(data, begins, ends)
        per_part = np.bincount(part, counts, len(parts)).astype(np.int64)
        marks = np.flatnonzero(np.array(fixed, np.int64) >= 0)
        if len(marks):
            ids = np.insert(ids, np.cumsum(per_part)[marks], np.array(fixed)[marks])
            per_part[marks] = 1
        per_text = np.bincount(np.array(owner, np.int64), per_part, len(texts)).astype(np.int64)
        return Encoding(ids, np.concatenate([[0], np.cumsum(per_text)]))

    def _encode_pieces(self, data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(begins):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        size = ends - begins
        place = np.cumsum(size) - size
        at = np.repeat(begins - place, size) + np.arange(size.sum())
        # A piece's name: a 64-bit hash of its bytes and their places.
        terms = mix((np.arange(len(at), dtype=np.uint64) - np.repeat(place, size).astype(np.uint64)) * np.uint64(256) + data[at])
        names = np.add.reduceat(terms, place)
        _, first, which = np.unique(names, return_index=True, return_inverse=True)
        own = size[first]
        begin = np.concatenate([[0], np.cumsum(own)])
        source = np.repeat(begins[first] - begin[:-1], own) + np.arange(begin[-1])
        signs = data[source].astype(np.int64)
        signs[begin[1:] - 1] += 256
        ids, counts = self._merge(signs, begin)
        begin = np.concatenate([[0], np.cumsum(counts)])
        n = counts[which]
        place = np.cumsum(n) - n
        return ids[np.repeat(begin[which] - place, n) + np.arange(n.sum())], n

    def decode(self, ids: np.ndarray) -> str:
        """The tokens joined with spaces, special ones included."""
        return " ".join(self.tokens[ids].tolist())


def encoded_chunks(encoder: PairEncoder, column: pa.Array) -> Iterator[tuple[int, Encoding]]:
    """(first row, ids) of runs of rows of a text column; null texts are empty."""
    for row, data, offsets in text_chunks(column):
        raw = data.tobytes()
        cuts = offsets.tolist()
        yield row, encoder.encode([raw[a:b].decode("utf-8") for a, b in zip(cuts, cuts[1:])])


def load_encoder(path: str) -> PairEncoder:
    """The encoder of a tokenizer file."""
    with open(path, encoding="utf-8") as file:
        return PairEncoder(file.read())


def token_digests(docs: DataFrame, encoder: PairEncoder) -> DataFrame:
    """Per row: doc_id, n_tokens, and SHA-256 digests of its ids and of the text decoded from them.

    Ids are hashed as little-endian unsigned 32-bit numbers. Null texts are empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(encoder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value
        for batch in batches:
            for row, found in encoded_chunks(encoder, batch.column(1)):
                cuts = found.begins.tolist()
                data, tokens = memoryview(found.ids.astype("<u4")).cast("B"), encoder.tokens[found.ids].tolist()
                spans = list(zip(cuts, cuts[1:]))
                yield pa.record_batch(
                    [
                        batch.column(0).slice(row, len(spans)),
                        pa.array(np.diff(found.begins)),
                        pa.array([sha256(data[4 * a : 4 * b]).hexdigest() for a, b in spans], pa.string()),
                        pa.array([sha256(" ".join(tokens[a:b]).encode()).hexdigest() for a, b in spans], pa.string()),
                    ],
                    names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
