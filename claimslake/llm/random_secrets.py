"""Secrets in texts: known forms by pattern, unknown ones because they look random.

Keys and passwords made by machines are drawn evenly from an alphabet, words
are not.  Every long run of letters and digits is tested in the encoding that
its characters suggest: are all symbols equally frequent (chi-squared), do high
and low ones alternate as by chance (runs), is a symbol unrelated to the one
before it (serial correlation)?  The worst of the three, in standard
deviations, is the run's misfit.

Short names made of words can pass such tests by luck.  So the same tests run
on the words of the corpus, joined LikeThis to the same length, and tell how
many of the runs found would be words.  Every encoding and length gets the loosest limit that
keeps this share low (Benjamini-Hochberg with measured probabilities).
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimslake.llm.text import text_chunks

#: Kinds of spans in the order in which those with one start are listed, then those found by the tests.
KINDS = ("assign", "access", "hex", "random")
ASSIGNED = re.compile(rb"""(?i:(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""")
ACCESS_KEY = re.compile(rb"AKIA[A-Z0-9]{12,}")
HEX = re.compile(rb"[0-9a-f]{32,}")
LEAST_ASSIGNED = 8

#: Lengths of tested runs: from each bound up to the next.
LENGTHS = np.array([16, 24, 32, 48])
#: A run with a greater misfit never counts as random; three in a thousand random ones have it.
MAX_MISFIT = 3.0
#: At most so many of the runs found are words.
FALSE_SHARE = 0.05
_STEPS = 10  # histogram bins per unit of misfit
_BINS = int(MAX_MISFIT * _STEPS) + 1

# Character classes: digit, a-f, g-z, A-F, G-Z, other base64 characters, everything else that belongs to words.
_CLASS = np.zeros(256, dtype=np.uint8)
for _bit, _chars in enumerate((b"0123456789", b"abcdef", b"ghijklmnopqrstuvwxyz", b"ABCDEF", b"GHIJKLMNOPQRSTUVWXYZ", b"+/-_", bytes(range(128, 256)))):
    _CLASS[list(_chars)] = 1 << _bit
ALPHABETS = (16, 36, 64)  # hexadecimal, letters of one case and digits, base64
_VALUE = np.zeros((2, 256), dtype=np.int64)  # symbol values with one case, and with both
_VALUE[:, 48:58] = np.arange(10)
_VALUE[:, 65:91] = np.arange(10, 36)
_VALUE[0, 97:123] = np.arange(10, 36)
_VALUE[1, 97:123] = np.arange(36, 62)
_VALUE[1, list(b"+-")], _VALUE[1, list(b"/_")] = 62, 63


def _encoding(classes: np.ndarray) -> np.ndarray:
    """Number of the smallest alphabet for runs with these classes; -1 without both letters and digits, or for other text."""
    lower, upper = classes & 0b110 > 0, classes & 0b11000 > 0
    out = np.where(lower & upper | (classes & 0b100000 > 0), 2, np.where(classes & 0b10100 > 0, 1, 0))
    return np.where((classes & 1 > 0) & (lower | upper) & (classes < 64), out, -1)


def misfit(values: np.ndarray, starts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Each run's greatest deviation from randomness, in standard deviations.

    Run ``i`` has the ``values`` from ``starts[i]`` to the next start, drawn
    from ``symbols[i]`` different ones.
    """
    m = len(starts)
    if not m:
        return np.zeros(0)
    n = np.diff(np.append(starts, len(values))).astype(float)
    run = np.repeat(np.arange(m), n.astype(int))
    same = np.add.reduceat(np.bincount(run * 64 + values, minlength=m * 64) ** 2, np.arange(0, m * 64, 64))
    uneven = (symbols * same / n - n - (symbols - 1)) / np.sqrt(2 * (symbols - 1) * (n - 1) / n)

    within = run[1:] == run[:-1]
    high = values * 2 >= symbols[run]
    ones = np.bincount(run, weights=high, minlength=m)
    changes = np.bincount(run[1:], weights=within & (high[1:] != high[:-1]), minlength=m)
    expected = 2 * ones * (n - ones) / n
    spread = np.sqrt(np.maximum(expected * (expected - 1) / (n - 1), 1e-9))
    alternating = np.where(expected > 1, np.abs(changes - expected) / spread, np.sqrt(n))

    off = values - np.bincount(run, weights=values, minlength=m)[run] / n[run]
    power = np.bincount(run, weights=off * off, minlength=m)
    serial = np.bincount(run[1:], weights=off[1:] * off[:-1] * within, minlength=m) / np.maximum(power, 1e-9)
    return np.maximum(np.maximum(uneven, alternating), np.abs(serial * n + 1) / np.sqrt(n))


def _test(length: np.ndarray | int, encoding: np.ndarray | int) -> np.ndarray:
    return (np.searchsorted(LENGTHS, length, "right") - 1) * len(ALPHABETS) + encoding


def _bins(values: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(values * _STEPS), 0, _BINS - 1).astype(np.int64)


def _word_misfits(data: np.ndarray) -> np.ndarray:
    """Histogram of misfits per test for the words of a slice, joined LikeThis and cut to the tested lengths."""
    letter = (_CLASS[data] & 0b11110) > 0
    first = letter & ~np.append(False, letter[:-1])
    letters = np.where(first, data & 0xDF, data)[letter]
    counts = np.zeros((len(LENGTHS) * len(ALPHABETS), _BINS), dtype=np.int64)
    for length, part in zip(LENGTHS, np.array_split(letters, len(LENGTHS))):
        starts = np.arange(0, len(part) - length + 1, length)
        part = part[:len(starts) * length]
        counts[_test(length, 0), -1] = len(starts)  # words don't consist of hexadecimal digits
        for encoding in (1, 2):
            found = misfit(_VALUE[encoding - 1][part], starts, np.full(len(starts), ALPHABETS[encoding]))
            counts[_test(length, encoding)] = np.bincount(_bins(found), minlength=_BINS)
    return counts.ravel()


def _known(text: bytes) -> list[tuple[int, int, int]]:
    """Kind, start and end of every secret of a known form."""
    found = [(0, *m.span()) for m in ASSIGNED.finditer(text) if m.end(1) - m.start(1) >= LEAST_ASSIGNED]
    found += [(1, *m.span()) for m in ACCESS_KEY.finditer(text)]
    return found + [(2, *m.span()) for m in HEX.finditer(text)]


def _tested(data: np.ndarray, bounds: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, ...]:
    """Start, end, test and misfit of long runs outside the ``known`` spans."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = _CLASS[data] > 0
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    cuts = bounds[1:-1]
    cuts = np.unique(cuts[(cuts > 0) & (cuts < len(data))])
    cuts = cuts[(inside[cuts] > 0) & (inside[cuts + 1] > 0)]
    starts, ends = np.sort(np.append(starts, cuts)), np.sort(np.append(ends, cuts))
    covered = np.zeros(len(data) + 1, dtype=np.int64)
    np.add.at(covered, known[:, 1], 1)
    np.add.at(covered, known[:, 2], -1)
    covered = np.append(0, np.cumsum(np.cumsum(covered[:-1])))
    long = (ends - starts >= LENGTHS[0]) & (covered[ends] == covered[starts])
    starts, ends = starts[long], ends[long]
    if len(starts):
        encoding = _encoding(np.bitwise_or.reduceat(np.append(_CLASS[data], 0), np.stack([starts, ends], 1).ravel())[::2])
        starts, ends, encoding = starts[encoding >= 0], ends[encoding >= 0], encoding[encoding >= 0]
    if not len(starts):
        return starts, ends, starts, np.zeros(0)
    length = ends - starts
    first = np.append(0, np.cumsum(length)[:-1])
    run = np.repeat(np.arange(len(starts)), length)
    at = np.arange(len(run)) - first[run] + starts[run]
    values = _VALUE[(encoding == 2).astype(int)[run], data[at]]
    return starts, ends, _test(length, encoding), misfit(values, first, np.array(ALPHABETS)[encoding])


_SCHEMA = ("doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, "
           "spans array<struct<start: long, kind: int, end: long, test: int, misfit: double>>, words array<long>")


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, data, bounds in text_chunks(batch.column(1)):
            n, raw = end - first, data.tobytes()
            per_doc = [_known(raw[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
            doc = np.repeat(np.arange(n), [len(x) for x in per_doc])
            known = np.array([x for found in per_doc for x in found], dtype=np.int64).reshape(-1, 3)
            known[:, 1:] += bounds[doc][:, None]
            starts, ends, tests, misfits = _tested(data, bounds, known)
            doc = np.concatenate([doc, np.searchsorted(bounds, starts, "right") - 1])
            kind = np.concatenate([known[:, 0], np.full(len(starts), 3)])
            chars = np.append(0, np.cumsum((data & 0xC0) != 0x80))
            starts = chars[np.concatenate([known[:, 1], starts])] - chars[bounds[doc]]
            ends = chars[np.concatenate([known[:, 2], ends])] - chars[bounds[doc]]
            tests = np.concatenate([np.zeros(len(known), np.int64), tests])
            misfits = np.concatenate([np.full(len(known), -1.0), misfits])

            order = np.lexsort((kind, starts, doc))
            doc, kind, starts, ends = doc[order], kind[order], starts[order], ends[order]
            offsets = np.searchsorted(doc, np.arange(n + 1))
            names = [",".join(f"{KINDS[k]}:{s}:{e}" for k, s, e in zip(kind[a:b], starts[a:b], ends[a:b]) if k < 3)
                     for a, b in zip(offsets[:-1], offsets[1:])]
            spans = pa.StructArray.from_arrays(
                [pa.array(starts), pa.array(kind, pa.int32()), pa.array(ends), pa.array(tests[order], pa.int32()), pa.array(misfits[order])],
                names=["start", "kind", "end", "test", "misfit"])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, n)] + [pa.array(np.bincount(doc[kind == k], minlength=n)) for k in range(3)]
                + [pa.array([hashlib.sha256(x.encode()).hexdigest() for x in names]),
                   pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans),
                   pa.array([_word_misfits(data)] + [None] * (n - 1), pa.list_(pa.int64()))],
                names=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "words"])


def misfit_limits(found: np.ndarray, words: np.ndarray, share: float = FALSE_SHARE) -> np.ndarray:
    """The greatest misfit per test at which at most ``share`` of the runs found are words; -1 where there is none.

    Both tables have one histogram of misfits per test.
    """
    by_luck = (np.cumsum(words, axis=1) + 1) / (words.sum(axis=1, keepdims=True) + 1)
    false = by_luck * found.sum(axis=1, keepdims=True) / np.maximum(np.cumsum(found, axis=1), 1)
    good = (false <= share)[:, :-1]
    last = good.shape[1] - np.argmax(good[:, ::-1], axis=1)
    return np.where(good.any(axis=1), last / _STEPS, -1.0)


def _histogram(rows: DataFrame, test: Column, place: Column, n: Column) -> np.ndarray:
    out = np.zeros((len(LENGTHS) * len(ALPHABETS), _BINS), dtype=np.int64)
    for row in rows.groupBy(test.alias("test"), place.alias("bin")).agg(n.alias("n")).collect():  # one row a bin at most
        out[row["test"], row["bin"]] = row["n"]
    return out


def find_secrets(docs: DataFrame, share: float = FALSE_SHARE) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) with its secrets.

    ``n_assign``, ``n_access`` and ``n_hex`` count those of known forms,
    ``base_sha256`` is a digest of where they are.  ``spans`` lists all as
    ``kind:start:end`` in characters, those of kind ``random`` among them.
    A null or empty text has none; equal texts get equal results.  Where the
    corpus has too few ordinary words to compare with, only known forms are found.
    """
    rows = docs.select("doc_id", "text").mapInArrow(_search, _SCHEMA).checkpoint()
    runs = rows.select(F.explode("spans").alias("span")).where("span.kind = 3").select("span.*")
    place = F.least(F.floor(F.col("misfit") * _STEPS), F.lit(_BINS - 1)).cast("int")
    found = _histogram(runs, F.col("test"), F.greatest(place, F.lit(0)), F.count(F.lit(1)))
    words = rows.where("words IS NOT NULL").select(F.posexplode("words").alias("at", "n"))
    words = _histogram(words, F.floor(F.col("at") / _BINS).cast("int"), F.col("at") % _BINS, F.sum("n"))
    limits = F.array(*map(F.lit, misfit_limits(found, words, share).tolist()))
    secrets = F.filter("spans", lambda x: (x["kind"] < 3) | (x["misfit"] < F.get(limits, x["test"])))
    names = F.array(*map(F.lit, KINDS))
    return rows.select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256", F.array_join(F.transform(secrets, lambda x: F.concat_ws(
        ":", F.get(names, x["kind"]), x["start"].cast("string"), x["end"].cast("string"))), ",").alias("spans"))
