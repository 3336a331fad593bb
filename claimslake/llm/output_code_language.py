"""Language identification with error-correcting output codes.

Every language has a codeword of bits.  For each bit a binary classifier over
hashed three-byte grams tells the languages with a one from those with a zero.
A text gets the language whose codeword lies nearest to the classifiers'
answers, each answer weighted by its confidence, so that a few wrong bits do
no harm.  A small distance to the runner-up marks the text as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimslake.llm.text import LOWER, text_chunks

BUCKETS = 1 << 15
#: Answers of a bit saturate as if a text had at most this many grams.
EVIDENCE_GRAMS = 200
AMBIGUOUS_BELOW = 0.75

_LETTERS = np.zeros(256, dtype=bool)
_LETTERS[65:91] = _LETTERS[97:123] = True


def _grams(data: np.ndarray) -> np.ndarray:
    """Bucket of the three bytes from each position on."""
    low = np.concatenate([LOWER[data], np.zeros(2, np.uint8)]).astype(np.uint32)
    packed = low[:-2] | low[1:-1] << np.uint32(8) | low[2:] << np.uint32(16)
    return (packed * np.uint32(2654435761)) >> np.uint32(17)


def codewords(n: int, seed: int = 7) -> np.ndarray:
    """``n`` codewords of +1 and -1: all splits for few languages, else well separated random ones."""
    if n <= 6:
        splits = np.arange(1, 2 ** max(n - 1, 0))
        return np.where(splits[None, :] >> np.arange(n)[:, None] & 1, 1.0, -1.0)
    rng, best, apart = np.random.default_rng(seed), None, -1
    bits = int(np.ceil(10 * np.log2(n)))
    for _ in range(50):
        code = rng.choice([-1.0, 1.0], size=(n, bits))
        code = code[:, np.abs(code.sum(axis=0)) < n]
        distance = (code.shape[1] - code @ code.T) / 2
        np.fill_diagonal(distance, np.inf)
        if distance.min() > apart:
            best, apart = code, distance.min()
    return best


def gram_counts(docs: DataFrame) -> DataFrame:
    """Grams per ``lang`` and bucket over all of ``docs``, summed first within each task."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            codes = batch.column(1).dictionary_encode()
            names, codes = codes.dictionary.to_pylist(), codes.indices.to_numpy()
            for first, end, data, bounds in text_chunks(batch.column(0)):
                bucket = _grams(data)
                for code in np.unique(codes[first:end]):
                    rows = np.flatnonzero(codes[first:end] == code)
                    parts = [bucket[bounds[r]:max(bounds[r], bounds[r + 1] - 2)] for r in rows]
                    sums = totals.setdefault(names[code], np.zeros(BUCKETS, np.int64))
                    sums += np.bincount(np.concatenate(parts), minlength=BUCKETS)
        for name, sums in totals.items():
            at = np.flatnonzero(sums)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(at), pa.string()), pa.array(at, pa.int32()),
                                              pa.array(sums[at])], names=["lang", "bucket", "n"])

    counted = docs.select("text", "lang").where("lang IS NOT NULL AND text IS NOT NULL") \
        .mapInArrow(count, "lang string, bucket int, n long")
    return counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))


class LanguageModel:
    """Bit classifiers and codewords of the languages seen in training."""

    def __init__(self, counts: pd.DataFrame):
        self.languages = sorted(counts["lang"].unique())
        share = np.full((len(self.languages), BUCKETS), 0.5)
        for i, name in enumerate(self.languages):
            own = counts[counts["lang"] == name]
            share[i, own["bucket"]] += own["n"]
        share /= share.sum(axis=1, keepdims=True)
        self.code = codewords(len(self.languages))
        self.weights = []
        for bit in self.code.T:
            ones, zeros = share[bit > 0].mean(axis=0), share[bit < 0].mean(axis=0)
            self.weights.append(np.log(ones / zeros).astype(np.float32))

    def predict(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the nearest codeword and its share of belief, per document."""
        n = len(bounds) - 1
        if len(self.languages) == 1:
            return np.zeros(n, np.int64), np.ones(n)
        bucket = _grams(data)
        stop = np.maximum(bounds[:-1], bounds[1:] - 2)
        size = np.maximum(stop - bounds[:-1], 1)
        answers = np.empty((n, len(self.weights)))
        sums = np.zeros(len(data) + 1)
        for j, weights in enumerate(self.weights):
            np.cumsum(weights[bucket], dtype=np.float64, out=sums[1:])
            answers[:, j] = (sums[stop] - sums[bounds[:-1]]) / size
        answers *= np.minimum(size, EVIDENCE_GRAMS)[:, None]
        sure = np.abs(answers) / np.maximum(np.abs(answers).sum(axis=1, keepdims=True), 1e-9)
        loss = np.stack([(sure * np.logaddexp(0, -answers * word)).sum(axis=1) for word in self.code], axis=1)
        belief = np.exp(loss.min(axis=1, keepdims=True) - loss)
        return loss.argmin(axis=1), belief.max(axis=1) / belief.sum(axis=1)


def train(docs: DataFrame) -> LanguageModel | None:
    """Fit on every row with a ``text`` and a ``lang``; None if there is none.

    The driver gets one number per language and bucket, whatever the input's size.
    """
    counts = gram_counts(docs).toPandas()
    return LanguageModel(counts) if len(counts) else None


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``ambiguous`` for each row of ``docs``.

    ``und`` with score 0 stands for a null text, a text without a letter, or a
    model without languages.  Columns other than ``doc_id`` and ``text`` are ignored.
    """
    def has_letter(raw: bytes) -> bool:
        return any(c.isalpha() for c in raw.decode("utf-8", "ignore"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*(model.languages if model else []), "und"], dtype=object)
        for batch in batches:
            for first, end, data, bounds in text_chunks(batch.column(1)):
                letters = np.concatenate([[0], np.cumsum(_LETTERS[data])])
                known = letters[bounds[1:]] > letters[bounds[:-1]]
                for i in np.flatnonzero(~known & (bounds[1:] > bounds[:-1])):
                    known[i] = has_letter(data[bounds[i]:bounds[i + 1]].tobytes())
                if model:
                    best, score = model.predict(data, bounds)
                else:
                    best, score, known = np.zeros(end - first, int), np.zeros(end - first), np.zeros(end - first, bool)
                score = np.where(known, score, 0.0)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first), pa.array(names[np.where(known, best, -1)], pa.string()),
                     pa.array(score), pa.array(score < AMBIGUOUS_BELOW)],
                    names=["doc_id", "lang_pred", "score", "ambiguous"])

    return docs.select("doc_id", "text").mapInArrow(
        decode, "doc_id long, lang_pred string, score double, ambiguous boolean")
