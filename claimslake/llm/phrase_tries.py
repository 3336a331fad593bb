"""Collocations: phrases of two to four words that occur together more than their parts suggest.

A phrase can only be frequent if the phrase without its last word is.  So the
frequent phrases of each length become a trie that all tasks get.  They move
every position of their texts through it at once, level by level; a position
that ends in an accepting state makes a candidate one word longer, whose
occurrences are counted per task and then summed.

A trie holds at most ``TRIE_PHRASES`` phrases.  More are dealt out to several
tries, which read the texts one after the other, so memory stays bounded
whatever the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimslake.llm.text import BASE, LOWER, SpanHasher, mix, text_chunks, word_spans

MIN_COUNT = 30
MAX_WORDS = 4
#: A phrase goes when a longer one around it has this share of its occurrences, in hundredths.
COVERED = 80
PER_LANGUAGE = 2000
TRIE_PHRASES = 1 << 21

_ENDS_PIECE = np.zeros(256, dtype=bool)
_ENDS_PIECE[list(b".,;:!?\n\v\f\r")] = True
_BETWEEN = _ENDS_PIECE.copy()
_BETWEEN[list(b" \t")] = True


class _Level:
    """The edges of one trie level in a hash table: where ``owner`` is ``s`` and ``word`` is ``w``, ``w`` leads from state ``s`` to that place."""

    def __init__(self, state: np.ndarray, word: np.ndarray):
        self.room = 2 * len(word) + 1
        home = self._home(state, word)
        order = np.lexsort((word, state, home))
        home, state, word = home[order], state[order], word[order]
        new = np.ones(len(order), dtype=bool)
        new[1:] = (state[1:] != state[:-1]) | (word[1:] != word[:-1])
        # In order of their homes, edges take the first place from there on that the ones before leave.
        count = np.arange(np.count_nonzero(new))
        places = np.maximum.accumulate(home[new] - count) + count
        size = max(self.room, int(places[-1]) + 1 if len(places) else 0) + 1
        self.owner = np.full(size, -1, dtype=np.int32)
        self.word = np.zeros(size, dtype=np.uint64)
        self.owner[places], self.word[places] = state[new], word[new]

    def _home(self, state: np.ndarray, word: np.ndarray) -> np.ndarray:
        spread = mix(word + state.astype(np.uint64) * np.uint64(BASE)) >> np.uint64(32)
        return (spread * np.uint64(self.room) >> np.uint64(32)).astype(np.int64)

    def follow(self, state: np.ndarray, word: np.ndarray) -> np.ndarray:
        """The state that each word leads to, or -1."""
        found = np.full(len(word), -1, dtype=np.int32)
        left, place = np.arange(len(word)), self._home(state, word)
        while len(left):
            owner = self.owner[place]
            here = (owner == state) & (self.word[place] == word)
            found[left[here]] = place[here]
            more = ~here & (owner != -1)
            left, place, state, word = left[more], place[more] + 1, state[more], word[more]
        return found


class PhraseTrie:
    """Trie over word hashes, with one hash table of edges per level, so that it takes time and room in proportion to its phrases.

    ``phrases`` has one row of word hashes per phrase, all of one length and
    different; ``ids`` are the numbers that their accepting states report.
    """

    def __init__(self, phrases: np.ndarray, ids: np.ndarray):
        self.depth = phrases.shape[1]
        self.levels = []
        state = np.zeros(len(phrases), dtype=np.int32)
        for words in phrases.T:
            self.levels.append(_Level(state, words))
            state = self.levels[-1].follow(state, words)
        self.ids = np.full(len(self.levels[-1].owner), -1, dtype=np.int64)
        self.ids[state] = ids

    def accepted(self, words: np.ndarray, piece: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The positions where one of the phrases begins, and its number."""
        at = np.flatnonzero(piece[self.depth - 1:] == piece[:len(piece) - self.depth + 1])
        state = np.zeros(len(at), dtype=np.int32)
        for depth, level in enumerate(self.levels):
            state = level.follow(state, words[at + depth])
            at, state = at[state >= 0], state[state >= 0]
        return at, self.ids[state]


def _words(texts: pa.Array, langs: pa.Array) -> Iterator[tuple]:
    """Per slice: lower-case bytes, bounds of words, their document, piece and hash, which differs between languages."""
    for first, end, data, bounds in text_chunks(texts):
        data = LOWER[data]
        starts, ends, doc = word_spans(data, bounds, _BETWEEN)
        piece = (np.cumsum(_ENDS_PIECE[data])[starts] if len(starts) else starts) + doc
        lang = np.asarray(langs.slice(first, end - first), dtype=np.int64).astype(np.uint64)
        yield data, starts, ends, doc + first, piece, SpanHasher(data)(starts, ends) ^ mix(lang)[doc]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs = batch.column(1)
        for data, starts, ends, doc, _, words in _words(batch.column(0), batch.column(2)):
            hashes, firsts, n = np.unique(words, return_index=True, return_counts=True)
            raw = data.tobytes()
            yield pa.RecordBatch.from_arrays([
                langs.take(pa.array(doc[firsts])), pa.array([raw[a:b].decode() for a, b in zip(starts[firsts], ends[firsts])], pa.string()),
                pa.array(hashes.view(np.int64)), pa.array(n)], names=["lang", "phrase", "word", "n"])


def _count_extensions(trie) -> Callable:
    """Count every word that follows a phrase of the trie within its piece."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, _, _, piece, words in _words(batch.column(0), batch.column(2)):
                depth = trie.value.depth
                at, ids = trie.value.accepted(words, piece) if len(words) > depth else (np.zeros(0, np.int64),) * 2
                inner = at + depth < len(words)
                at, ids = at[inner], ids[inner]
                same = piece[at + depth] == piece[at]
                at, ids = at[same], ids[same]
                _, firsts, n = np.unique(words[at + depth] * np.uint64(BASE) ^ mix(ids.astype(np.uint64)), return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([
                    pa.array(ids[firsts]), pa.array(words[at[firsts] + depth].view(np.int64)), pa.array(n)], names=["id", "word", "n"])
    return count


def _extended(texts: DataFrame, phrases: DataFrame, words: DataFrame, length: int, least: int, trie_phrases: int) -> DataFrame:
    """The frequent phrases of one word more than ``phrases``, which have ``length`` words."""
    spark = texts.sparkSession
    tries = -(-phrases.count() // trie_phrases)
    shards = []
    for shard in range(tries):
        rows = phrases.where(F.pmod("id", F.lit(tries)) == shard).select("id", *[f"w{i}" for i in range(length)]).toArrow()
        columns = [rows.column(f"w{i}").to_numpy().view(np.uint64) for i in range(length)]
        trie = spark.sparkContext.broadcast(PhraseTrie(np.stack(columns, axis=1), rows.column("id").to_numpy()))
        shards.append(texts.mapInArrow(_count_extensions(trie), "id long, word long, n long")
                      .groupBy("id", "word").agg(F.sum("n").alias("n")).where(F.col("n") >= least).checkpoint())
        trie.destroy()
    found = shards[0] if shards else spark.createDataFrame([], "id long, word long, n long")
    for more in shards[1:]:
        found = found.unionByName(more)
    last = words.select("lang", F.col("w0").alias("word"), F.col("phrase").alias("last"))
    return found.join(phrases.drop("n"), "id").join(last, ["lang", "word"]).select(
        "lang", F.concat_ws(" ", "phrase", "last").alias("phrase"), "n", *[f"w{i}" for i in range(length)],
        F.col("word").alias(f"w{length}"), F.monotonically_increasing_id().alias("id")).checkpoint()


def frequent_phrases(docs: DataFrame, least: int = MIN_COUNT, longest: int = MAX_WORDS,
                     trie_phrases: int = TRIE_PHRASES) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``longest`` words that occur ``least`` times in a ``lang``, and the number of words per ``lang``.

    Texts are lower-cased (A-Z) and cut into pieces at ``.,;:!?`` and line
    ends; a phrase is a run of words of one piece.  A null language is
    ``und``, a null text has no words.  The first table has ``lang``,
    ``phrase`` (words joined by spaces), ``length`` and ``n``.
    """
    lang = F.coalesce("lang", F.lit("und"))
    texts = docs.select("text", lang.alias("lang"), F.xxhash64(lang).alias("seed"))
    counts = texts.mapInArrow(_count_words, "lang string, phrase string, word long, n long") \
        .groupBy("lang", "phrase", "word").agg(F.sum("n").alias("n")).checkpoint()
    total = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    words = counts.where(F.col("n") >= least).select(
        "lang", "phrase", "n", F.col("word").alias("w0"), F.monotonically_increasing_id().alias("id")).checkpoint()
    levels = [words]
    for length in range(1, longest):
        levels.append(_extended(texts, levels[-1], words, length, least, trie_phrases))
    found = [level.select("lang", "phrase", F.lit(i + 1).alias("length"), "n") for i, level in enumerate(levels)]
    phrases = found[0]
    for more in found[1:]:
        phrases = phrases.unionByName(more)
    return phrases, total


def _part(words: Column, start: int | Column, length: int | Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def collocations(docs: DataFrame, least: int = MIN_COUNT, top: int = PER_LANGUAGE, trie_phrases: int = TRIE_PHRASES) -> DataFrame:
    """The ``top`` phrases of every ``lang`` by how much their parts belong together.

    A phrase that occurs ``a`` times is cut in two after each word; with ``l``
    and ``r`` occurrences of the parts the score is 2,000,000 a / (l + r),
    rounded down, and the lowest-scoring cut counts (of equal ones the first).
    Phrases that mostly occur inside one longer frequent phrase are left out.
    ``n`` is the number of words in the language.  An empty table has none.
    """
    phrases, total = frequent_phrases(docs, least, trie_phrases=trie_phrases)
    several = phrases.where("length > 1").withColumn("words", F.split("phrase", " "))
    cuts = several.select("lang", "phrase", F.col("n").alias("a"), "words", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _part(F.col("words"), 1, F.col("k")).alias("left"),
                       _part(F.col("words"), F.col("k") + 1, F.size("words") - F.col("k")).alias("right"))
    parts = phrases.select("lang", "phrase", "n")
    scored = cuts.join(parts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"]) \
        .join(parts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"]) \
        .withColumn("score", F.expr("CAST(a AS DECIMAL(20,0)) * 2000000BD DIV (CAST(l AS DECIMAL(20,0)) + r)")) \
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = several.where("length > 2").select("lang", F.col("n").alias("around"), "words", F.explode(
        F.sequence(F.lit(2), F.col("length") - 1)).alias("size"))
    inner = inner.select("lang", "around", "words", "size", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)).alias("at")) \
        .groupBy("lang", _part(F.col("words"), F.col("at"), F.col("size")).alias("phrase")).agg(F.max("around").alias("around"))
    covered = F.expr(f"CAST(around AS DECIMAL(20,0)) * 100 >= CAST(a AS DECIMAL(20,0)) * {COVERED}")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return scored.join(inner, ["lang", "phrase"], "left").where(~F.coalesce(covered, F.lit(False))) \
        .select("lang", "phrase", "a", "cut.*").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top) \
        .join(total, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
