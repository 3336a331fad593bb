"""Collocations against counting every phrase of texts made up for the test."""

import random
import re
import time
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from claimslake.llm import phrase_tries

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def _counted(rows, least, top):
    counts = defaultdict(Counter)
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n\v\f\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            for k in range(1, 5):
                counts[lang or "und"].update(zip(*[words[i:] for i in range(k)]))
    out = []
    for lang, n in counts.items():
        found = {p: a for p, a in n.items() if len(p) > 1 and a >= least}
        inside = {p[i:i + size] for p, a in found.items() for size in range(2, len(p)) for i in range(len(p) - size + 1)
                  if 100 * a >= 80 * n[p[i:i + size]]}
        scored = []
        for p in found.keys() - inside:
            score, _, left, right = min((2_000_000 * n[p] // (n[p[:k]] + n[p[k:]]), k, n[p[:k]], n[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -n[p], " ".join(p).encode(), left, right))
        total = sum(a for p, a in n.items() if len(p) == 1)
        out += [(lang, i + 1, p.decode(), -a, left, right, total, -score) for i, (score, a, p, left, right) in enumerate(sorted(scored)[:top])]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    words = ["the", "The", "claim", "été", "was", "paid", "in full", "x\x00y", "...", "a,b", "of, course", "new york city", "\n"]
    texts = [(" ".join(rng.choices(words, weights=range(13, 0, -1), k=rng.randrange(1, 80))), rng.choice(["en", "fr", None, "und"])) for _ in range(400)]
    return texts + [(None, "en"), ("", "fr"), (" \t\n", None), ("a", "en"), ("ha " * 20_000, "en"), ("once", "de")]


@pytest.mark.parametrize("trie_phrases", [phrase_tries.TRIE_PHRASES, 7])
def test_equals_counting_all_phrases(spark, rows, trie_phrases):
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], "text string, lang string, phrase string, n int")
    got = phrase_tries.collocations(docs, least=12, top=15, trie_phrases=trie_phrases)
    assert sorted(map(tuple, got.collect())) == _counted(rows, 12, 15)


def test_empty_table(spark):
    assert phrase_tries.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_trie_finds_its_phrases_and_no_others():
    rng = np.random.default_rng(3)
    words = rng.integers(0, 2**63, 300, dtype=np.uint64)
    phrases = np.unique(words[(300 * rng.random((5000, 3)) ** 3).astype(int)], axis=0)
    kept = rng.random(len(phrases)) < 0.5
    trie = phrase_tries.PhraseTrie(phrases[kept], np.flatnonzero(kept))
    at, ids = trie.accepted(phrases.ravel(), np.repeat(np.arange(len(phrases)), 3))
    assert (at == 3 * np.flatnonzero(kept)).all() and (ids == np.flatnonzero(kept)).all()


def test_large_tries_take_time_in_proportion():
    rng = np.random.default_rng(4)
    words = rng.integers(0, 2**63, 60_000, dtype=np.uint64)
    phrases = np.unique(words[(60_000 * rng.random((250_000, 3)) ** 3).astype(int)], axis=0)
    start = time.process_time()
    trie = phrase_tries.PhraseTrie(phrases, np.arange(len(phrases)))
    assert time.process_time() - start < 8  # seconds; finding common free places for all followers of a word took far longer
    at, ids = trie.accepted(phrases.ravel(), np.repeat(np.arange(len(phrases)), 3))
    assert (at == 3 * np.arange(len(phrases))).all() and (ids == np.arange(len(phrases))).all()


def test_words_of_large_batches_take_little_memory():
    texts = pa.array(["some words to count, again and again " * 50] * 4000)
    slices = phrase_tries._words(texts, pa.array([1] * len(texts)))
    tracemalloc.start()
    try:
        words = sum(len(hashes) for *_, hashes in slices)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert words == 7 * 50 * 4000
    assert peak < 100 << 20
