"""Toxicity from a lexicon that also catches misspelled terms.

Word beginnings over-represented in labelled toxic texts are the terms; a trie
holds them and the full words they stand for.  Intersected with the Levenshtein
automaton of one edit it becomes a finite automaton that reads each word once
and tells an exact term (inflected or not) from a misspelled word.

A window of words around each match tells quotation from abuse: quotation marks
that open before and close after it, verbs of reporting, and direct address.  A
small logistic model, fitted on the labelled texts, weighs these counts.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimslake.llm.text import IS_SPACE, LOWER, SpanHasher, text_chunks

#: Labelled texts that training reads at most, per label. They bound the lexicon and the model.
MAX_TRAINING_TEXTS = 10_000
MAX_TERMS = 500
MIN_STEM, MAX_STEM = 4, 10
#: Words shorter than this must be spelled right.
MIN_FUZZY = 5
THRESHOLD = 0.7

#: Words on either side of a term that tell how it is used.
WINDOW = 12
REPORTING = """say says said call calls called write writes wrote quote quotes quoted claim claimed shout shouted yell yelled tell told
    report reported reportedly according term termed sagt sagte sagten nennt nannte nannten schrieb schrieben rief riefen zitiert laut dit
    disait disent appelle appelait écrit écrivait crié selon cité dice dijo dijeron llamó llama escribió gritó según citó""".split()
ADDRESS = """you your yours yourself du dich dir dein deine deinen ihr euch euer tu te toi ton vous votre vos tú ti tus usted ustedes
    vosotros""".split()
FEATURES = ["exact", "misspelled", "quoted_exact", "quoted_misspelled", "reported", "addressed"]

_LETTER = np.zeros(256, dtype=bool)
_LETTER[97:123] = _LETTER[128:] = True
_NO_MATCH, _MISSPELLED, _EXACT = 0, 1, 2


def _words(text: str) -> list[str]:
    raw = bytes(LOWER[np.frombuffer(text.encode(), np.uint8)])
    return "".join(c if c.isalpha() else " " for c in raw.decode()).split()


def _stems(text: str) -> set[tuple[str, int]]:
    """Each lower-case word's beginnings and the word itself, with the word before it."""
    words, found = _words(text), set()
    for before, word in zip(["", *words], words):
        if len(word) >= MIN_STEM:
            context = zlib.crc32(before.encode())
            found.update((word[:n], context) for n in range(MIN_STEM, min(len(word), MAX_STEM) + 1))
    return found


def learn_terms(toxic: DataFrame, clean: DataFrame) -> list[str]:
    """Word beginnings that mark toxic texts far beyond chance, the shortest ones.

    A term's support is the number of different words it follows, so that many
    copies of one text count once.
    """
    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column(0).to_pylist():
                pairs = list(_stems(text or ""))
                yield pa.RecordBatch.from_arrays([pa.array([p[0] for p in pairs], pa.string()),
                                                  pa.array([p[1] for p in pairs], pa.int64())], names=["term", "context"])

    support = toxic.select("text").mapInArrow(contexts, "term string, context long").distinct() \
        .groupBy("term").count().where("count >= 5")
    # A text of the bounded sample offers few terms with five contexts, so this list is bounded too.
    hits = dict(support.toPandas().itertuples(index=False, name=None))

    def misses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                seen.update({term for term, _ in _stems(text or "")} & hits.keys())
        yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())],
                                         names=["term", "n"])

    against = dict(clean.select("text").mapInArrow(misses, "term string, n long").groupBy("term").agg(F.sum("n"))
                   .toPandas().itertuples(index=False, name=None)) if hits else {}
    chosen: list[str] = []
    for term in sorted(hits, key=lambda t: (len(t), -hits[t], t)):
        if against.get(term, 0) <= 0.02 * hits[term] and not any(term[:n] in chosen for n in range(MIN_STEM, len(term))):
            chosen.append(term)
    return sorted(sorted(chosen, key=lambda t: (-hits[t], t))[:MAX_TERMS])


def full_words(toxic: DataFrame, terms: list[str]) -> list[str]:
    """The words that begin with a term, in each form that follows two different words at least."""
    known = set(terms)

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column(0).to_pylist():
                words = _words(text or "")
                pairs = [(w, zlib.crc32(b.encode())) for b, w in zip(["", *words], words)
                         if any(w[:n] in known for n in range(MIN_STEM, min(len(w), MAX_STEM) + 1))]
                yield pa.RecordBatch.from_arrays([pa.array([p[0] for p in pairs], pa.string()),
                                                  pa.array([p[1] for p in pairs], pa.int64())], names=["word", "context"])

    found = toxic.select("text").mapInArrow(contexts, "word string, context long").distinct().groupBy("word").count().where("count > 1")
    return sorted(r["word"] for r in found.collect())


class TermAutomaton:
    """Trie of terms intersected with the Levenshtein automaton of one edit.

    A state is a set of (trie node, edits) pairs.  ``table[state, symbol]`` is
    the next state and ``verdict[state]`` what a word ending there is.  A word
    that begins with a term is exact; one within an edit of a whole one of
    ``words`` (the terms, if not given) is misspelled, unless it is among
    ``ordinary``, the hashes of words that clean texts use.
    """

    def __init__(self, terms: list[str], words: list[str] | None = None):
        self.ordinary = np.zeros(0, dtype=np.uint64)
        exact = {t.encode() for t in terms if t}
        whole = exact if words is None else {w.encode() for w in words}
        coded = sorted(exact | whole)
        self.symbol = np.zeros(256, dtype=np.int64)
        for i, byte in enumerate(sorted({b for t in coded for b in t}), 1):
            self.symbol[byte] = i
        n_symbols = int(self.symbol.max()) + 1
        self.children: list[dict[int, int]] = [{}]
        last, depth, spelled = [False], [0], [False]
        for term in coded:
            node = 0
            for byte in term:
                step = int(self.symbol[byte])
                if step not in self.children[node]:
                    self.children[node][step] = len(self.children)
                    self.children.append({})
                    last.append(False)
                    spelled.append(False)
                    depth.append(depth[node] + 1)
                node = self.children[node][step]
            last[node], spelled[node] = term in exact, term in whole
        full = frozenset({(-1, 0)})  # an exact term has been read; any ending may follow
        start = self._closed({(0, 0)})
        index, todo, rows = {frozenset(): 0, full: 1, start: 2}, [start], {0: [0] * n_symbols, 1: [1] * n_symbols}
        while todo:
            state = todo.pop()
            moves: list[set] = [set() for _ in range(n_symbols)]
            for node, edits in state:
                for step, child in self.children[node].items():
                    moves[step].add((child, edits))
                if edits == 0:
                    for step in range(n_symbols):
                        moves[step].add((node, 1))  # a letter too many
                        moves[step].update((child, 1) for child in self.children[node].values())  # a wrong letter
            row = []
            for move in moves:
                after = full if any(e == 0 and last[n] for n, e in move) else self._closed(move)
                if after not in index:
                    index[after] = len(index)
                    todo.append(after)
                row.append(index[after])
            rows[index[state]] = row
        self.table = np.array([rows[i] for i in range(len(index))], dtype=np.int32)
        self.verdict = np.array([_EXACT if s == full else
                                 _MISSPELLED if any(spelled[n] and depth[n] >= MIN_FUZZY for n, _ in s) else _NO_MATCH
                                 for s in index], dtype=np.int8)
        del self.children

    def _closed(self, state: set) -> frozenset:
        """With the nodes that a missing letter leads to; a pair with fewer edits replaces one with more."""
        state = state | {(child, 1) for node, edits in state if edits == 0 for child in self.children[node].values()}
        return frozenset(p for p in state if p[1] == 0 or (p[0], 0) not in state)

    def read(self, low: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The verdict on each word; all words advance by a letter at a time."""
        symbols = self.symbol[low]
        out = np.zeros(len(starts), dtype=np.int8)
        at, state, alive = starts.copy(), np.full(len(starts), 2, dtype=np.int32), np.arange(len(starts))
        while len(alive):
            state = self.table[state, symbols[at]]
            at = at + 1
            over = (at == ends[alive]) | (state <= 1)
            out[alive[over]] = self.verdict[state[over]]
            alive, at, state = alive[~over], at[~over], state[~over]
        return out


def _word_hashes(words: list[str]) -> np.ndarray:
    data = np.frombuffer("".join(words).encode(), np.uint8)
    ends = np.cumsum([len(w.encode()) for w in words])
    return SpanHasher(data)(np.append(0, ends[:-1]), ends)


def _letters(low: np.ndarray) -> np.ndarray:
    """Which bytes are part of a letter; curly and angle quotes, dashes and other marks beyond ASCII aren't."""
    letter = _LETTER[low]
    two = np.flatnonzero(low[:-1] == 0xC2)
    three = np.flatnonzero(((low[:-2] == 0xE2) & (low[1:-1] <= 0x81)) | ((low[:-2] == 0xE3) & (low[1:-1] == 0x80)))
    for at, size in ((two, 2), (three, 3)):
        for i in range(size):
            letter[at + i] = False
    return letter


def _quote_marks(data: np.ndarray, bounds: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Places of quotation marks and whether each opens, for double and single marks apart.

    A mark opens when white space or a bracket is before it and none after it; an
    apostrophe or a prime between or after letters and digits doesn't.
    """
    three = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x80))
    angle = np.flatnonzero((data[:-1] == 0xC2) & np.isin(data[1:], (0xAB, 0xBB)))
    gap = IS_SPACE | np.isin(np.arange(256), np.frombuffer(b"([{", np.uint8))
    out = []
    for plain, curly in ((34, (0x9C, 0x9D, 0x9E, 0x9F)), (39, (0x98, 0x99, 0x9A, 0x9B))):
        one, wide = np.flatnonzero(data == plain), three[np.isin(data[three + 2], curly)]
        at, after = np.concatenate([one, wide]), np.concatenate([one + 1, wide + 3])
        first, last = np.isin(at, bounds), np.isin(after, bounds)
        free_before = first | gap[data[at - 1]]
        free_after = last | ~_LETTER[LOWER[data[np.minimum(after, len(data) - 1)]]]
        opens = free_before & ~last & ~IS_SPACE[data[np.minimum(after, len(data) - 1)]]
        real = opens | free_after  # between letters it is an apostrophe
        at, opens = at[real], opens[real]
        if plain == 34:
            at, opens = np.concatenate([at, angle]), np.concatenate([opens, data[angle + 1] == 0xAB])
        order = np.argsort(at)
        out.append((at[order], opens[order]))
    return out


def _matches(automaton: TermAutomaton, low: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Start, end, document and verdict of every run of letters.

    A digit or symbol between letters may stand for one of them, so two runs
    around a single one are also read as one word, which then counts as the first.
    """
    inside = np.concatenate([[False], _letters(low), [False]])
    edge = np.diff(inside.astype(np.int8))
    cuts = bounds[1:-1][inside[bounds[1:-1]] & inside[bounds[1:-1] + 1]]  # two texts whose letters touch
    starts = np.sort(np.concatenate([np.flatnonzero(edge == 1), np.unique(cuts)]))
    ends = np.sort(np.concatenate([np.flatnonzero(edge == -1), np.unique(cuts)]))
    doc, kind = np.searchsorted(bounds, starts, "right") - 1, automaton.read(low, starts, ends)
    pair = np.flatnonzero((starts[1:] == ends[:-1] + 1) & (doc[1:] == doc[:-1]) & (kind[1:] == _NO_MATCH) & (kind[:-1] == _NO_MATCH))
    pair = pair[~IS_SPACE[low[ends[pair]]]]
    pair = pair[automaton.read(low, starts[pair], ends[pair + 1]) == _MISSPELLED]
    ends[pair], kind[pair] = ends[pair + 1], _MISSPELLED
    wrong = np.flatnonzero(kind == _MISSPELLED)
    if len(wrong) and len(automaton.ordinary):
        kind[wrong[np.isin(SpanHasher(low)(starts[wrong], ends[wrong]), automaton.ordinary)]] = _NO_MATCH
    return starts, ends, doc, kind


def match_features(automaton: TermAutomaton, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Per document: exact and misspelled terms in plain use, the same in quotation marks, then terms near reporting verbs and near direct address."""
    low, n = LOWER[data], len(bounds) - 1
    starts, ends, doc, kind = _matches(automaton, low, bounds)
    hit = np.flatnonzero(kind > 0)
    if not len(hit):
        return np.zeros((n, len(FEATURES)), dtype=np.int64)
    own, kind = doc[hit], kind[hit]
    left = np.maximum(hit - WINDOW, np.searchsorted(doc, own))
    right = np.minimum(hit + WINDOW + 1, np.searchsorted(doc, own, "right"))

    quoted = np.zeros(len(hit), dtype=bool)
    # A mark may stand before the window's first word or after its last one.
    begin, end = np.maximum(starts[left] - 3, bounds[own]), np.minimum(ends[right - 1] + 3, bounds[own + 1])
    for marks, opens in _quote_marks(data, bounds):
        if len(marks):
            after = np.searchsorted(marks, starts[hit])
            before, after_in = after - 1, np.minimum(after, len(marks) - 1)
            quoted |= (before >= 0) & (marks[before] >= begin) & opens[before] & (after < len(marks)) & (marks[after_in] < end) & ~opens[after_in]

    hashes, near = SpanHasher(low)(starts, ends), []
    for words in (REPORTING, ADDRESS):
        sums = np.concatenate([[0], np.cumsum(np.isin(hashes, _word_hashes(words)))])
        near.append(sums[right] > sums[left])
    groups = [(kind == k) & (quoted == q) for q in (False, True) for k in (_EXACT, _MISSPELLED)] + near
    return np.stack([np.bincount(own[g], minlength=n) for g in groups], axis=1)


def _fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Newton's method; the ridge keeps weights finite when the labels can be told apart exactly."""
    x = np.column_stack([np.ones(len(x)), x])
    w, keep = np.zeros(x.shape[1]), np.full(x.shape[1], ridge)
    keep[0] = 1e-3
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(keep), x.T @ (p - y) + keep * w)
    return w


class ToxicityModel:
    def __init__(self, automaton: TermAutomaton, weights: np.ndarray):
        self.automaton, self.weights = automaton, weights

    def score(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        x = np.log1p(match_features(self.automaton, data, bounds))
        return 1 / (1 + np.exp(-np.clip(self.weights[0] + x @ self.weights[1:], -30, 30)))


def _ordinary_words(sample: DataFrame, automaton: TermAutomaton) -> np.ndarray:
    """Hashes of words that look misspelled but occur in clean texts at least as often as in toxic ones."""
    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, data, bounds in text_chunks(batch.column(0)):
                low = LOWER[data]
                starts, ends, doc, kind = _matches(automaton, low, bounds)
                wrong = kind == _MISSPELLED
                found = np.unique(np.stack([doc[wrong].astype(np.uint64), SpanHasher(low)(starts[wrong], ends[wrong])]), axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(found[1].astype(np.int64)), batch.column(1).take(pa.array(found[0] + np.uint64(first))).cast(pa.int64())],
                                                 names=["word", "toxic"])

    seen = sample.mapInArrow(near, "word long, toxic long").groupBy("word") \
        .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")).where("clean > 1 AND clean >= toxic")
    return np.array([r["word"] for r in seen.collect()], dtype=np.int64).astype(np.uint64)


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on ``docs`` (``doc_id``, ``text``) whose ``labels.toxic`` is 0 or 1.

    At most ``MAX_TRAINING_TEXTS`` texts of each label take part, chosen by a
    hash of their id, so driver and broadcast sizes don't grow with the input.
    """
    def pick(value: int) -> DataFrame:
        return labels.where((F.col("toxic") == value) & F.col("doc_id").isNotNull()).select("doc_id").distinct() \
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_TRAINING_TEXTS).withColumn("toxic", F.lit(value))

    sample = docs.select("doc_id", "text").join(F.broadcast(pick(1).unionByName(pick(0))), "doc_id").select("text", "toxic")
    sample = sample.checkpoint()
    toxic = sample.where("toxic = 1")
    terms = learn_terms(toxic, sample.where("toxic = 0"))
    automaton = TermAutomaton(terms, full_words(toxic, terms))
    automaton.ordinary = _ordinary_words(sample, automaton)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, bounds in text_chunks(batch.column(0)):
                x = match_features(automaton, data, bounds)
                yield pa.RecordBatch.from_arrays([batch.column(1).slice(first, end - first).cast(pa.int64())]
                                                 + [pa.array(c) for c in x.T], names=["y", *FEATURES])

    seen: pd.DataFrame = sample.mapInArrow(features, ", ".join(f"{name} long" for name in ["y", *FEATURES])).toPandas()
    return ToxicityModel(automaton, _fit_logistic(np.log1p(seen[FEATURES].to_numpy(float)), seen["y"].to_numpy(float)))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` from 0 to 1 and ``predicted`` (1 from a score of 0.7 on) per row of ``docs``.

    A null or empty text has no terms and gets the model's lowest score.  Other
    columns of ``docs`` are ignored.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, bounds in text_chunks(batch.column(1)):
                out = model.score(data, bounds)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, end - first), pa.array(out),
                                                  pa.array((out >= THRESHOLD).astype(np.int32))],
                                                 names=["doc_id", "score", "predicted"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double, predicted int")
