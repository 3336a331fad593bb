"""Quality rules from compression: text that zstandard packs far too well, or
hardly at all, is not prose.

Repeated phrases push the ratio of plain to packed bytes far above that of
prose, encoded or random data pulls it towards one.  Longer texts pack better,
so every length has limits of its own.  The ratio is taken over the whole text
and over fixed chunks, which finds a long repetitive stretch in a good text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from claimslake.llm.text import SpanHasher, ngram_hashes, per_document, mix, text_chunks, word_spans

# Up to so many bytes: the least and the greatest ratio of prose.
LENGTH_LIMITS = (
    (128, 0.0, 3.0),
    (512, 0.9, 2.6),
    (1024, 1.15, 2.8),
    (4096, 1.25, 3.2),
    (16384, 1.4, 3.6),
    (float("inf"), 1.5, 4.2),
)
CHUNK = 4096
#: A text goes when more than this share of its chunks is out of bounds.
MAX_BAD_CHUNKS = 0.25

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True

_SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "base_failed boolean, kept boolean, ratio double, bad_chunks double")


def limits_for(n_bytes: int, bands: tuple = LENGTH_LIMITS) -> tuple[float, float]:
    """The least and the greatest ratio allowed for a text of ``n_bytes``."""
    return next((low, high) for most, low, high in bands if n_bytes <= most)


def band_verdict(text: bytes, pack: zstandard.ZstdCompressor) -> tuple[float, float, bool]:
    """Ratio of the whole text, share of its chunks out of bounds, and verdict."""
    if not text:
        return 0.0, 0.0, False
    ratio = len(text) / len(pack.compress(text))
    low, high = limits_for(len(text))
    if len(text) <= CHUNK:
        return ratio, 0.0, low <= ratio <= high
    parts = [text[i:i + CHUNK] for i in range(0, len(text), CHUNK)]
    bad = 0
    for part in parts:
        least, most = limits_for(len(part))
        bad += not least <= len(part) / len(pack.compress(part)) <= most
    share = bad / len(parts)
    return ratio, share, low <= ratio <= high and share <= MAX_BAD_CHUNKS


def _repeats(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs twice or more."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    out = np.zeros(len(keys), dtype=bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def _base_counts(data: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """Words, characters in words, symbols, repeated lines, words in repeated windows."""
    n = len(bounds) - 1
    starts, ends, doc = word_spans(data, bounds)
    hasher = SpanHasher(data)
    n_words = np.bincount(doc, minlength=n)
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    word_chars = np.bincount(doc, weights=chars[ends] - chars[starts], minlength=n).astype(np.int64)

    breaks = np.flatnonzero(data == 10)
    line_end = np.sort(np.concatenate([breaks, bounds[1:]]))
    line_start = np.sort(np.concatenate([breaks + 1, bounds[:-1]]))
    words_before = np.searchsorted(starts, line_end) - np.searchsorted(starts, line_start)
    full = words_before > 0
    line_start, line_end = line_start[full], line_end[full]
    line_doc = np.searchsorted(bounds, line_start, "right") - 1
    keys = hasher(line_start, line_end) ^ mix(line_doc.astype(np.uint64))
    _, firsts = np.unique(keys, return_index=True)
    dup = np.ones(len(keys), dtype=bool)
    dup[firsts] = False

    grams, at = ngram_hashes(hasher(starts, ends), doc, 5)
    again = at[_repeats(grams ^ mix(doc[at].astype(np.uint64)))] if len(at) else at
    cover = np.zeros(len(starts) + 1, dtype=np.int64)
    np.add.at(cover, again, 1)
    np.add.at(cover, again + 5, -1)
    repeated = np.bincount(doc[np.cumsum(cover[:-1]) > 0], minlength=n)
    return [n_words, word_chars, per_document(_SYMBOL[data], bounds), np.bincount(line_doc[dup], minlength=n), repeated]


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pack = zstandard.ZstdCompressor(level=3)
    for batch in batches:
        for first, end, data, bounds in text_chunks(batch.column(1)):
            n_words, word_chars, symbols, dup_lines, repeated = _base_counts(data, bounds)
            failed = (n_words < 10) | (100 * repeated > 20 * n_words)
            raw = data.tobytes()
            ratio, share, good = zip(*(band_verdict(raw[a:b], pack) for a, b in zip(bounds[:-1], bounds[1:])))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, end - first)]
                + [pa.array(x, pa.int64()) for x in (n_words, word_chars, symbols, dup_lines, repeated)]
                + [pa.array(failed), pa.array(np.array(good) & ~failed), pa.array(ratio), pa.array(share)],
                names=[x.split()[0] for x in _SCHEMA.split(", ")])


def quality_by_compression(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) with the rule counts and ``kept``.

    ``base_failed`` marks texts under ten words, or with over a fifth of their
    words in repeated five-word windows.  Others are kept when the compression
    ratios stay within the limits of their length.  A null or empty text has
    no words and fails.  Equal rows get equal results; other columns of
    ``docs`` are ignored.
    """
    return docs.select("doc_id", "text").mapInArrow(_judge, _SCHEMA)
