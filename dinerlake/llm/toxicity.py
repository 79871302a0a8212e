"""Toxic text by weak supervision: many small voters, a label model and a linear classifier.

The voters are patterns that mark toxic texts: whole words (a mined lexicon) and
word beginnings (stems of insults, in any language). They are chosen on a sample
of labelled documents. A generative model with the true class as its hidden
variable then estimates by expectation-maximisation how often each voter fires
in either class, how reliable the given labels are, and how far voters repeat
one another (their correlation given the class, by which their weight shrinks).
Its posterior labels train a logistic classifier over the voters, which scores
every whole text.

The sample holds about LABELLED_ROWS rows, taken by a hash of the id.

Defined results: null or empty texts get the score of a text on which no voter
fires; without any labelled row every score is 0; rows with a null label are not
learned from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinerlake.llm.letters import BITS, GAP, letter_codes
from dinerlake.llm.word_arrays import mix, text_chunks

LABELLED_ROWS = 20_000
VOTERS = 400
STEMS = (4, 5)
# A voter must fire in this many toxic documents, and this many times as often there as elsewhere.
LEAST_DOCUMENTS = 3
LEAST_RATIO = 8.0


def word_patterns(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(patterns, documents): each word's own pattern and those of its beginnings, with its text's index."""
    codes, begins, ends = letter_codes(data, offsets)
    letter = codes > GAP
    starts = np.flatnonzero(letter[1:] & ~letter[:-1]) + 1
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    stops = np.flatnonzero(letter[:-1] & ~letter[1:]) + 1
    if len(stops) < len(starts):
        stops = np.append(stops, len(codes))
    size = stops - starts
    owner = np.searchsorted(ends, starts, "right")
    padded = np.concatenate([codes, np.full(max(STEMS), GAP, np.uint64)])
    stem = np.zeros(len(starts), np.uint64)
    patterns, owners = [], []
    for k in range(max(STEMS)):
        stem = (stem << np.uint64(BITS)) | padded[starts + k]
        if k + 1 in STEMS:
            longer = size > k + 1
            patterns.append(mix(stem[longer] * np.uint64(8) + np.uint64(k + 1)))
            owners.append(owner[longer])
    # Letters past the stem decide between words of one beginning.
    weight = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
    place = np.arange(len(codes)) - np.repeat(np.concatenate([[0], starts]), np.diff(np.concatenate([[0], starts, [len(codes)]])))
    terms = np.where(letter, codes, 0).astype(np.uint64) * weight[place & 255]
    patterns.append(mix(np.add.reduceat(terms, starts) * np.uint64(8)))
    owners.append(owner)
    return np.concatenate(patterns), np.concatenate(owners)


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted patterns with their weights; ``base`` is the log-odds when none fires."""

    patterns: np.ndarray
    weights: np.ndarray
    base: float

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability per text that it is toxic; every voter counts once per text."""
        total = np.full(len(offsets) - 1, self.base)
        votes = _votes(self.patterns, data, offsets)
        np.add.at(total, votes[0], self.weights[votes[1]])
        return 1 / (1 + np.exp(-total))


def _votes(patterns: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, voter) pairs of the voters that fire."""
    found, owner = word_patterns(data, offsets)
    if not len(patterns) or not len(found):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(patterns, found), len(patterns) - 1)
    hit = patterns[at] == found
    both = np.unique(owner[hit] * len(patterns) + at[hit])
    return both // len(patterns), both % len(patterns)


def label_model(
    votes: np.ndarray, labels: np.ndarray, n: np.ndarray, rounds: int = 25
) -> tuple[np.ndarray, np.ndarray]:
    """Posterior probability of the toxic class per row, and each voter's independent share.

    ``votes`` is a boolean matrix of different vote patterns by voters, ``n`` the
    documents with each pattern; ``labels`` are the given 0/1 labels, themselves
    taken as a voter whose accuracy is estimated.
    """
    votes = votes.astype(float)
    posterior = np.where(labels == 1, 0.95, 0.05)
    share = np.ones(votes.shape[1])
    for _ in range(rounds):
        yes, no = n * posterior, n * (1 - posterior)
        toxic, clean = yes.sum() + 2, no.sum() + 2
        fires = (yes @ votes + 0.1) / toxic, (no @ votes + 0.1) / clean
        marked = (yes @ labels + 1) / toxic, (no @ labels + 1) / clean
        rest = votes - np.outer(posterior, fires[0]) - np.outer(1 - posterior, fires[1])
        rest *= np.sqrt(n)[:, None]
        spread = np.sqrt((rest**2).sum(axis=0) + 1e-9)
        together = np.clip((rest.T @ rest) / np.outer(spread, spread), 0, 1)
        np.fill_diagonal(together, 0)
        share = 1 / (1 + np.where(together > 0.1, together, 0).sum(axis=1))
        yes, no = np.log(fires[0] / fires[1]), np.log((1 - fires[0]) / (1 - fires[1]))
        odds = np.log(toxic / clean) + votes @ (share * (yes - no)) + (share * no).sum()
        odds += np.where(labels == 1, np.log(marked[0] / marked[1]), np.log((1 - marked[0]) / (1 - marked[1])))
        posterior = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return posterior, share


def train_classifier(
    votes: np.ndarray, posterior: np.ndarray, n: np.ndarray, penalty: float = 0.5
) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic classifier on soft labels, by Newton's method."""
    x = np.column_stack([votes.astype(float), np.ones(len(votes))])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve(
            (x * (n * (p * (1 - p) + 1e-6))[:, None]).T @ x + np.diag(ridge), x.T @ (n * (posterior - p)) - ridge * w
        )
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w[:-1], float(w[-1])


def _count_patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(pattern, toxic, clean): documents of each class in which a pattern occurs."""
    for batch in batches:
        toxic = batch.column(0).to_numpy(zero_copy_only=False) == 1
        for row, data, offsets in text_chunks(batch.column(1)):
            found, owner = word_patterns(data, offsets)
            order = np.lexsort((owner, found))
            found, owner = found[order], owner[order]
            new = np.ones(len(found), bool)
            new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
            found, mark = found[new], toxic[row + owner[new]]
            keys, at = np.unique(found, return_inverse=True)
            yes = np.bincount(at, mark, len(keys)).astype(np.int64)
            n = np.bincount(at, minlength=len(keys)).astype(np.int64)
            yield pa.record_batch(
                [pa.array(keys.view(np.int64)), pa.array(yes), pa.array(n - yes)], names=["pattern", "toxic", "clean"]
            )


def _vote_rows(patterns: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int32)
            for row, data, offsets in text_chunks(batch.column(1)):
                own, voter = _votes(patterns, data, offsets)
                cuts = np.searchsorted(own, np.arange(len(offsets))).astype(np.int32)
                yield pa.record_batch(
                    [
                        pa.array(labels[row : row + len(offsets) - 1]),
                        pa.ListArray.from_arrays(pa.array(cuts), pa.array(voter.astype(np.int32))),
                    ],
                    names=["toxic", "voters"],
                )

    return run


def learn(docs: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS) -> ToxicityModel:
    """Train on ``docs`` (doc_id, text) with ``labels`` (doc_id, toxic)."""
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "toxic")
    n = known.count()
    if not n:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -np.inf)
    place = F.pmod(F.xxhash64("doc_id", F.lit(2)), F.lit(1_000_003)) / F.lit(1_000_003.0)
    # About labelled_rows rows of two numbers at any size of the corpus, so they may be broadcast.
    chosen = F.broadcast(known.where(place < min(1.0, labelled_rows / n)))
    sample = docs.select("doc_id", "text").join(chosen, "doc_id").select("toxic", "text")
    counts = sample.groupBy("toxic").count().collect()
    size = {r["toxic"]: r["count"] for r in counts}
    toxic, clean = size.get(1, 0), size.get(0, 0)
    if not toxic:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -np.log(clean + 1.0))
    ratio = (F.col("toxic") / F.lit(toxic)) / ((F.col("clean") + F.lit(0.5)) / F.lit(clean + 1.0))
    voters = (
        sample.mapInArrow(_count_patterns, "pattern long, toxic long, clean long")
        .groupBy("pattern")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where((F.col("toxic") >= LEAST_DOCUMENTS) & (ratio >= LEAST_RATIO))
        .orderBy((F.col("toxic") * F.log(ratio)).desc(), "pattern")
        .limit(VOTERS)
    )
    patterns = np.sort(np.array([r["pattern"] for r in voters.collect()], np.int64).view(np.uint64))
    rows = sample.mapInArrow(_vote_rows(patterns), "toxic int, voters array<int>")
    # Few patterns of votes differ, so the documents are counted by pattern.
    rows = rows.groupBy("toxic", "voters").count().collect()
    n = np.array([r["count"] for r in rows], float)
    given = np.array([r["toxic"] for r in rows])
    votes = np.zeros((len(rows), len(patterns)), bool)
    for i, r in enumerate(rows):
        votes[i, r["voters"]] = True
    posterior, _ = label_model(votes, given, n)
    weights, base = train_classifier(votes, posterior, n)
    return ToxicityModel(patterns, weights, base)


def score(docs: DataFrame, model: ToxicityModel, keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns (doc_id) with score and predicted, per row of ``docs``, over whole texts."""
    keep = keep or ["doc_id"]
    shared = docs.sparkSession.sparkContext.broadcast(model)
    text = keep.index("text") if "text" in keep else len(keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_chunks(batch.column(text)):
                value = shared.value.scores(data, offsets)
                out = [batch.column(i).slice(row, len(value)) for i in range(len(keep))]
                out += [pa.array(value), pa.array((value >= 0.5).astype(np.int32))]
                yield pa.record_batch(out, names=[*keep, "score", "predicted"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema)
    return docs.select(*keep, *([] if "text" in keep else ["text"])).mapInArrow(run, f"{schema}, score double, predicted int")
