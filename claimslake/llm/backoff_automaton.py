"""Log-probabilities of texts from n-grams with weighted backoff.

A word's probability after its context is the discounted share of the context's
followers, plus what the discounts leave times the probability after the shorter
context, down to single words.  Every n-gram of the training texts counts.

Training may follow a frequent word by nearly always the same one, which makes
any other follower next to impossible.  A text is therefore as likely drawn from
the smoothed single words as from the n-grams, so that no score lies more than a
factor of two below that of single words.

A block of texts is scored by an automaton.  Its states are contexts that
training has, with an arc for each word seen there and a failure arc, weighted
with what the discounts leave, to the context without its first word.

Texts travel in compressed blocks.  A block asks the shards of the count table
for the counts of its own distinct n-grams and gets them back as one array, so
no machine needs the whole model, which grows with the corpus.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimslake.llm.text import BASE, LOWER, SpanHasher, mix, text_chunks, word_spans
from claimslake.session import shared_work_dir, stored

ORDER = 3
BLOCK_BYTES = 1 << 22
BLOCKS_PER_SHARD = 2
SPARE_BITS = 24  # n-gram keys are so much longer than numbers of all tokens; one n-gram in some ten million shares its key
LANE = 256
DISCOUNT = 0.75
END = np.uint64(0)  # no word has this hash, in effect


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pack = zstandard.ZstdCompressor(level=6)
    for batch in batches:
        ids, train = batch.column(0), batch.column(2).to_numpy(zero_copy_only=False)
        for first, end, data, bounds in text_chunks(batch.column(1), BLOCK_BYTES):
            sizes = pa.array([bounds.tolist()], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [pa.array([pack.compress(LOWER[data].tobytes())]), sizes, pa.array([ids.slice(first, end - first).to_pylist()], pa.list_(pa.int64())),
                 pa.array([train[first:end].tolist()], pa.list_(pa.bool_()))], names=["texts", "bounds", "doc_ids", "train"])


def _tokens(texts: bytes, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and document of each word, and of the end that follows a document's words."""
    data = np.frombuffer(zstandard.ZstdDecompressor().decompress(texts), np.uint8)
    starts, ends, doc = word_spans(data, bounds)
    n, all_docs = len(starts), np.arange(len(bounds) - 1)
    tokens, owner = np.full(n + len(all_docs), END), np.zeros(n + len(all_docs), dtype=np.int64)
    at = np.arange(n) + doc
    tokens[at], owner[at] = SpanHasher(data)(starts, ends), doc
    owner[np.searchsorted(doc, all_docs, "right") + all_docs] = all_docs
    return tokens, owner


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield tuple(column[i].as_py() for column in batch.columns)


def _gram_keys(tokens: np.ndarray, owner: np.ndarray, bits: int) -> np.ndarray:
    """Key of the n-gram that ends at each token, one row a length; 0 where it would begin in another text.

    A key has ``bits`` bits; the last two are the length.
    """
    keys, gram = np.zeros((ORDER, len(tokens)), dtype=np.uint64), tokens
    for n in range(1, ORDER + 1):
        if n > 1:
            gram = mix(np.append(END, gram[:-1])[:len(tokens)] * np.uint64(BASE) + tokens)
        inside = np.arange(len(tokens)) >= n - 1
        inside[n - 1:] &= owner[n - 1:] == owner[:max(0, len(owner) - n + 1)]
        keys[n - 1] = np.where(inside, gram >> np.uint64(64 - bits) & ~np.uint64(3) | np.uint64(n), 0)
    return keys


def _distinct_grams(texts: bytes, bounds: list, bits: int) -> tuple[np.ndarray, ...]:
    """Document of each token, keys as in ``_gram_keys``, the distinct ones in order and the place of each key among them."""
    tokens, owner = _tokens(texts, np.array(bounds))
    keys = _gram_keys(tokens, owner, bits)
    distinct, place = np.unique(keys.ravel(), return_inverse=True)
    return owner, keys, distinct, place.reshape(keys.shape)


def _pack(values: np.ndarray) -> bytes:
    """Compressed with all first bytes first, so that small numbers take little room."""
    return zstandard.ZstdCompressor(level=1).compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes())


def _unpack(packed: bytes, kind: type) -> np.ndarray:
    raw = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8)
    return np.ascontiguousarray(raw.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _deal(block: int, keys: np.ndarray, seen: np.ndarray, shards: int, bits: int) -> pa.RecordBatch:
    """A block's question to each shard: the steps between its sorted keys and what the block adds to their sums."""
    # Shards are ranges of the hash, so a block's answers come back in the order of its keys.
    cuts = np.searchsorted(keys, (np.arange(shards, dtype=np.float64) * (2.0**bits / shards)).astype(np.uint64))
    parts = list(zip(cuts, [*cuts[1:], len(keys)]))
    return pa.RecordBatch.from_arrays(
        [pa.array(range(shards), pa.int32()), pa.array([block] * shards, pa.int64()),
         pa.array([_pack(np.diff(keys[a:b], prepend=np.uint64(0))) for a, b in parts]),
         pa.array([_pack(seen[a:b].astype(np.int32)) for a, b in parts])],
        names=["shard", "block", "keys", "seen"])


def _ask_counts(shards: int, bits: int):
    """Each block's distinct n-grams and how often its training texts have them."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, texts, bounds, train in _rows(batches):
            owner, keys, distinct, place = _distinct_grams(texts, bounds, bits)
            learned = np.array(train)[owner] & (keys > 0)
            yield _deal(block, distinct, np.bincount(place[learned], minlength=len(distinct)), shards, bits)
    return ask


def _ask_followers(shards: int, bits: int):
    """Each block's contexts that training has more than once, with the followers that this block is the first to bring."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, texts, bounds, answers in _rows(batches):
            _, keys, distinct, place = _distinct_grams(texts, bounds, bits)
            counts, first = _joined(answers, "sums", np.int64), _joined(answers, "first", bool)
            where = np.zeros(len(distinct), dtype=np.int64)
            where[place.ravel()] = np.arange(place.size)
            longer = where[first & (distinct & np.uint64(3) > 1)]
            # The row above holds the n-grams one word shorter; the context ends one token earlier.
            followers = np.bincount(place.ravel()[longer - keys.shape[1] - 1], minlength=len(distinct))
            wanted = _has_followers_to_count(distinct, counts)
            yield _deal(block, distinct[wanted], followers[wanted], shards, bits)
    return ask


def _has_followers_to_count(distinct: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Contexts seen once have one follower."""
    return (counts > 1) & (distinct & np.uint64(3) < ORDER)


def _joined(answers: list, name: str, kind: type) -> np.ndarray:
    return np.concatenate([_unpack(a[name], kind) for a in answers])


def _answer(group: pd.DataFrame) -> pd.DataFrame:
    """Sums of a shard's keys for each block, which block is the first to add to them, and how many words (not longer n-grams) occur."""
    asked = [np.cumsum(_unpack(k, np.uint64), dtype=np.uint64) for k in group["keys"]]
    distinct, place = np.unique(np.concatenate(asked), return_inverse=True)
    seen = np.concatenate([_unpack(s, np.int32) for s in group["seen"]])
    sums = np.bincount(place, weights=seen, minlength=len(distinct)).astype(np.int64)
    adds = np.flatnonzero(seen)
    first = np.zeros(len(seen), dtype=bool)
    first[adds[np.unique(place[adds], return_index=True)[1]]] = True
    ends = np.cumsum([len(k) for k in asked])[:-1]
    known = int(np.count_nonzero(sums[distinct & np.uint64(3) == 1]))
    return pd.DataFrame({"shard": group["shard"], "block": group["block"], "sums": [_pack(p) for p in np.split(sums[place], ends)],
                         "first": [_pack(p) for p in np.split(first, ends)], "known": [known] + [0] * (len(group) - 1)})


def _exchange(questions: DataFrame) -> DataFrame:
    return stored(questions.groupBy("shard").applyInPandas(_answer, "shard int, block long, sums binary, first binary, known long"))


def _per_block(replies: DataFrame, name: str) -> DataFrame:
    return replies.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("shard", "sums", "first"))).alias(name))


def _arcs(place: np.ndarray, counts: np.ndarray, followers: np.ndarray, total: int, known: int) -> tuple[np.ndarray, np.ndarray]:
    """Probability of the arc that each n-gram stands for, and weight of the failure arc that leaves it as a context.

    ``followers`` counts the different words after each n-gram.  Known words pay
    a discount, which together is the chance of an unknown one.
    """
    weight = DISCOUNT * followers / np.maximum(counts, 1)
    arc = np.full(len(counts), DISCOUNT * known / max(total, 1))
    for n in range(ORDER):
        at = np.full(len(counts), -1)
        at[place[n]] = np.arange(place.shape[1])
        grams = np.flatnonzero((at >= 0) & (counts > 0))
        if not n:
            arc[grams] = (counts[grams] - DISCOUNT) / total
        else:
            context, shorter = place[n - 1, at[grams] - 1], place[n - 1, at[grams]]
            # A context occurs as often as what it begins, except where two n-grams share a key.
            arc[grams] = (counts[grams] - DISCOUNT) / np.maximum(counts[context], counts[grams]) + weight[context] * arc[shorter]
    return arc, weight


def _traverse(place: np.ndarray, begins: np.ndarray, seen: np.ndarray, arc: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Probability of each token; all lanes of ``LANE`` tokens advance one token a step.

    A state is told by how many of the last words it remembers.  As that is at
    most ``ORDER - 1``, a lane that starts so many tokens early is in the state
    that a walk from the text's beginning would have reached.
    """
    size = place.shape[1]
    out, starts = np.ones(size), np.arange(0, size, LANE)
    state = np.zeros(len(starts), dtype=np.int64)
    for step in range(1 - ORDER, LANE):
        at = np.clip(starts + step, 0, size - 1)
        state[begins[at]] = 0
        chance = np.ones(len(at))
        for _ in range(ORDER - 1):
            fails = np.flatnonzero((state > 0) & ~seen[place[state, at]])
            chance[fails] *= weight[place[state[fails] - 1, at[fails] - 1]]
            state[fails] -= 1
        taken = place[state, at]
        if step >= 0:
            inside = starts + step < size
            out[at[inside]] = (chance * arc[taken])[inside]
        state = np.minimum(state + seen[taken], ORDER - 1)
    return out


def _either(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """log10 probability of texts that come from one of two models with equal chance, from theirs under each."""
    return np.logaddexp(first * np.log(10), second * np.log(10)) / np.log(10) - np.log10(2)


def _score(total: int, known: int, bits: int):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, texts, bounds, answers, more in _rows(batches):
            doc, _, distinct, place = _distinct_grams(texts, bounds, bits)
            counts = _joined(answers, "sums", np.int64)
            followers = np.minimum(counts, 1)
            # A text's end follows its last word, so every context has a follower.
            followers[_has_followers_to_count(distinct, counts)] = np.maximum(_joined(more, "sums", np.int64), 1)
            words = counts[place[0]]
            base = (words + 0.5) / (total + 0.5 * (known + 1))
            begins = np.append(True, doc[1:] != doc[:-1])
            model = _traverse(place, begins, counts > 0, *_arcs(place, counts, followers, total, known)) if total else np.ones(len(doc))
            sums = lambda x: np.bincount(doc, weights=x, minlength=len(doc_ids))
            single = sums(np.log10(base))
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, pa.int64()), pa.array(np.bincount(doc, minlength=len(doc_ids))), pa.array(sums(words > 0).astype(np.int64)),
                 pa.array([total] * len(doc_ids), pa.int64()), pa.array(single),
                 pa.array(_either(sums(np.log10(model)), single))],
                names=["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])
    return score


def _stored_by_block(blocks: DataFrame) -> DataFrame:
    """``blocks`` as files bucketed by ``block``, so that answers come to the texts and texts never move again.

    Only the catalog can read files as buckets; the entry goes at once, the files stay for the result.
    """
    spark = blocks.sparkSession
    name = f"text_blocks_{uuid.uuid4().hex}"
    blocks.write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), "block") \
        .option("path", f"{shared_work_dir(spark)}/{name}").format("parquet").saveAsTable(name)
    stored = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return stored


def score_texts(docs: DataFrame, train: Column) -> DataFrame:
    """log10 probability of every text of ``docs`` (``doc_id``, ``text``), learned from the rows where ``train`` holds.

    Tokens are a text's words, ASCII case ignored, and one end.  Returns
    ``doc_id``, ``n_tokens``, ``n_known`` (tokens that training has),
    ``train_tokens``, ``base_score`` (single words, half a count added to each)
    and ``score`` (n-grams of up to three, or single words where those fit better).  A null text is an end alone.  Repeated rows
    count and score each for itself; without a training row all tokens are
    unknown.
    """
    blocks = _stored_by_block(docs.select("doc_id", "text", F.coalesce(train, F.lit(False)).alias("train")).mapInArrow(
        _blocks, "texts binary, bounds array<long>, doc_ids array<long>, train array<boolean>") \
        .withColumn("block", F.monotonically_increasing_id()))
    texts = blocks.select("block", "texts", "bounds", "train")

    def size(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, raw, bounds, learned in _rows(batches):
            _, doc = _tokens(raw, np.array(bounds))
            yield pa.RecordBatch.from_arrays([pa.array([int(np.array(learned)[doc].sum())], pa.int64())], names=["n"])

    sizes = texts.mapInArrow(size, "n long").agg(F.count(F.lit(1)).alias("blocks"), F.coalesce(F.sum("n"), F.lit(0)).alias("total")).first()
    shards = max(12, -(-sizes["blocks"] // BLOCKS_PER_SHARD))
    bits = min(64, int(sizes["total"]).bit_length() + SPARE_BITS)
    question = "shard int, block long, keys binary, seen binary"
    counted = _exchange(texts.mapInArrow(_ask_counts(shards, bits), question))
    known = counted.agg(F.coalesce(F.sum("known"), F.lit(0))).first()[0]
    answers = _per_block(counted, "answers")
    followed = _exchange(blocks.join(answers, "block").select("block", "texts", "bounds", "answers").mapInArrow(_ask_followers(shards, bits), question))
    return blocks.join(answers, "block").join(_per_block(followed, "more"), "block").select("doc_ids", "texts", "bounds", "answers", "more") \
        .mapInArrow(_score(sizes["total"], known, bits), "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
