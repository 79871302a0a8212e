"""Language identification with interpolated Kneser-Ney character models.

One model per language gives the probability of each letter after the four
before it. All models share sorted arrays of packed letter sequences, so one
binary search finds a sequence's log-probability in every language. A text gets
the language with the lowest cross-entropy per letter; it is rejected when even
that exceeds what calibration texts of the language showed.

The models are fitted on a sample of about ROWS_PER_LANGUAGE labelled rows per
language, taken by a hash of the id; whole texts are used there and in scoring.

Defined results: null texts and texts without a letter get ``und``, score 0 and
are rejected; rows with a null language are never learned from; with nothing to
learn from every text is ``und``. Ties go to the language first in order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinerlake.llm.letters import BITS, grams, letter_codes
from dinerlake.llm.word_arrays import text_chunks

ORDER = 5
ROWS_PER_LANGUAGE = 1000
UNKNOWN = "und"
# Letters that a model can tell apart at all; the share of a letter never seen.
ALPHABET = 4096


def _mask(order: int) -> np.uint64:
    return np.uint64((1 << (BITS * order)) - 1)


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``wanted`` in sorted ``keys`` and whether each is there."""
    at = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
    return at, (keys[at] == wanted) if len(keys) else np.zeros(len(wanted), bool)


@dataclass(frozen=True)
class LanguageModels:
    """Per order: sorted sequences with log-probabilities, and contexts with log back-off weights.

    ``limits`` holds per language the median of calibration cross-entropies and their spread around it.
    """

    languages: list[str]
    sequences: list[tuple[np.ndarray, np.ndarray]]
    contexts: list[tuple[np.ndarray, np.ndarray]]
    limits: np.ndarray

    def log_probabilities(self, keys: np.ndarray, order: int = ORDER) -> np.ndarray:
        """(len(keys), languages) log-probabilities of each sequence's last letter."""
        if not order:
            return np.full((len(keys), len(self.languages)), -np.log(ALPHABET), np.float32)
        known, values = self.sequences[order - 1]
        at, hit = _find(known, keys)
        out = values[at]
        miss = np.flatnonzero(~hit)
        if len(miss):
            rest = self.log_probabilities(keys[miss] & _mask(order - 1), order - 1)
            known, weights = self.contexts[order - 1]
            at, hit = _find(known, keys[miss] >> np.uint64(BITS))
            out[miss] = rest + np.where(hit[:, None], weights[at], 0)
        return out

    def cross_entropies(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Letters and gaps per text, and the cross-entropy of each text in each language."""
        codes, begins, ends = letter_codes(data, offsets)
        sizes = ends - begins
        total = np.zeros((len(sizes), len(self.languages)))
        full = np.flatnonzero(sizes)
        if len(full) and self.languages:
            values = self.log_probabilities(grams(codes, ORDER))
            edges = np.stack([begins[full], ends[full]], axis=1).ravel()
            total[full] = np.add.reduceat(values, edges, axis=0, dtype=np.float64)[::2]
        return sizes, -total / np.maximum(sizes, 1)[:, None]


def fit(counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> LanguageModels:
    """Models from each language's longest sequences (packed, sorted) and their counts."""
    languages = sorted(counts)
    levels: dict[str, list] = {}
    for lang in languages:
        keys, n = counts[lang]
        rows = [(keys, n.astype(float))]
        for order in range(ORDER - 1, 0, -1):
            # Lower orders count the different letters seen before a sequence.
            keys, n = np.unique(rows[0][0] & _mask(order), return_counts=True)
            rows.insert(0, (keys, n.astype(float)))
        levels[lang] = rows
    sequences, contexts = [], []
    below = None
    for order in range(1, ORDER + 1):
        keys = np.unique(np.concatenate([levels[x][order - 1][0] for x in languages]))
        heads = np.unique(keys >> np.uint64(BITS))
        values = np.empty((len(keys), len(languages)))
        weights = np.empty((len(heads), len(languages)))
        for j, lang in enumerate(languages):
            own, n = levels[lang][order - 1]
            once, twice = (n == 1).sum(), (n == 2).sum()
            discount = once / (once + 2 * twice) if once and twice else 0.5
            place = np.searchsorted(heads, own >> np.uint64(BITS))
            total = np.bincount(place, n, len(heads))
            rest = np.where(total > 0, discount * np.bincount(place, minlength=len(heads)) / np.maximum(total, 1), 1)
            at, hit = _find(own, keys)
            head = np.searchsorted(heads, keys >> np.uint64(BITS))
            seen = np.where(hit, np.maximum(n[at] - discount, 0), 0) / np.maximum(total[head], 1)
            lower = 1 / ALPHABET if below is None else below[1][np.searchsorted(below[0], keys & _mask(order - 1)), j]
            values[:, j] = seen + rest[head] * lower
            weights[:, j] = rest
        below = (keys, values)
        sequences.append((keys, np.log(values).astype(np.float32)))
        contexts.append((heads, np.log(weights).astype(np.float32)))
    return LanguageModels(languages, sequences, contexts, np.zeros((len(languages), 2)))


def _count_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, sequence, n) summed within each chunk of texts."""
    for batch in batches:
        langs = np.array(batch.column(0).to_pylist(), object)
        for row, data, offsets in text_chunks(batch.column(1)):
            codes, begins, ends = letter_codes(data, offsets)
            keys = grams(codes, ORDER)
            own = langs[row : row + len(begins)]
            for lang in sorted(set(own)):
                parts = [keys[a:b] for a, b, x in zip(begins, ends, own) if x == lang]
                found, n = np.unique(np.concatenate(parts), return_counts=True)
                yield pa.record_batch(
                    [pa.array([lang] * len(found), pa.string()), pa.array(found.view(np.int64)), pa.array(n)],
                    names=["lang", "sequence", "n"],
                )


def learn(labelled: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE) -> LanguageModels:
    """Fit and calibrate models on ``labelled`` (doc_id, text, lang)."""
    rows = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text", "lang")
    totals = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not totals:
        return LanguageModels([], [], [], np.zeros((0, 2)))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / F.lit(1_000_003.0)
    share = F.lit(0.0)
    for lang, n in totals.items():
        share = F.when(F.col("lang") == lang, F.lit(min(1.0, rows_per_language / n))).otherwise(share)
    sample = rows.where(F.coalesce(place, F.lit(0.5)) < share)
    held = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(5)) == 0
    found = (
        sample.where(~held)
        .select("lang", "text")
        .mapInArrow(_count_sequences, "lang string, sequence long, n long")
        .groupBy("lang", "sequence")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    langs = found["lang"].combine_chunks().dictionary_encode()
    keys, n, counts = found["sequence"].to_numpy().view(np.uint64), found["n"].to_numpy(), {}
    for i, lang in enumerate(langs.dictionary.to_pylist()):
        own = np.flatnonzero(langs.indices.to_numpy() == i)
        own = own[np.argsort(keys[own])]
        counts[lang] = keys[own], n[own]
    if not counts:
        return LanguageModels([], [], [], np.zeros((0, 2)))
    models = fit(counts)
    trial = identify(sample.where(held), models, keep=["lang"]).where("lang = lang_pred")
    found = trial.select("lang", "cross_entropy", "n_letters").toArrow()
    langs, entropy, sizes = np.array(found["lang"].to_pylist(), object), found["cross_entropy"].to_numpy(), found["n_letters"].to_numpy()
    limits = np.tile([np.log(ALPHABET), 0.0], (len(models.languages), 1))
    for i, lang in enumerate(models.languages):
        own = langs == lang
        if own.any():
            mid = np.median(entropy[own])
            # Deviations from the middle shrink with the root of a text's length.
            limits[i] = mid, ((entropy[own] - mid) * np.sqrt(sizes[own])).std()
    return LanguageModels(models.languages, models.sequences, models.contexts, limits)


def identify(docs: DataFrame, models: LanguageModels, keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns with lang_pred, score, cross_entropy, n_letters and rejected, per row of ``docs``."""
    keep = keep or ["doc_id"]
    shared = docs.sparkSession.sparkContext.broadcast(models)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema)
    text = keep.index("text") if "text" in keep else len(keep)
    names = keep + ["lang_pred", "score", "cross_entropy", "n_letters", "rejected"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = shared.value
        labels = np.array([*models.languages, UNKNOWN], object)
        for batch in batches:
            for row, data, offsets in text_chunks(batch.column(text)):
                sizes, entropy = models.cross_entropies(data, offsets)
                best = entropy.argmin(axis=1) if models.languages else np.zeros(len(sizes), int)
                known = (sizes > 0) & bool(models.languages)
                low = np.where(known, entropy[np.arange(len(sizes)), best] if models.languages else 0, np.nan)
                # Long texts would all score 1; the evidence of 40 letters spreads the scores.
                odds = np.exp(-(entropy - np.where(known, low, 0)[:, None]) * np.minimum(sizes, 40)[:, None])
                score = np.where(known, 1 / np.maximum(odds.sum(axis=1), 1), 0)
                if models.languages:
                    mid, spread = models.limits[best].T
                    over = low > 1.25 * mid + 6 * spread / np.sqrt(np.maximum(sizes, 1))
                else:
                    over = np.ones(len(sizes), bool)
                out = [batch.column(i).slice(row, len(sizes)) for i in range(len(keep))]
                out += [
                    pa.array(labels[np.where(known, best, -1)], pa.string()),
                    pa.array(score),
                    pa.array(low, from_pandas=True),
                    pa.array(sizes.astype(np.int64)),
                    pa.array(~known | over),
                ]
                yield pa.record_batch(out, names=names)

    return docs.select(*keep, *([] if "text" in keep else ["text"])).mapInArrow(
        run, f"{schema}, lang_pred string, score double, cross_entropy double, n_letters long, rejected boolean"
    )
