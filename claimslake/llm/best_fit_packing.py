"""Pack tokenized texts into fixed-length training sequences.

Texts go from the longest to the shortest, each into the open sequence with the
least room that still holds it.  A segment tree over the possible remaining
capacities finds that sequence in logarithmic time.  Only texts longer than a
sequence are cut.  Packing runs over large random groups of pieces side by side,
which costs at most one part-filled sequence a group.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimslake.llm.text import CHUNK_BYTES, IS_SPACE, LOWER, SpanHasher, text_chunks

SEQUENCE_LENGTH = 4096
END_ID = 1
GROUP_PIECES = 200_000
CACHED_WORDS = 1_000_000

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


# Where bytes of class 1 and 2 meet, the tokenizer starts a new token in any case. An apostrophe may
# begin a contraction, and "<|" a special token, so these and non-ASCII bytes stay with their neighbours.
_CLASS = np.full(256, 4, dtype=np.uint8)
_CLASS[[b for b in range(33, 127) if chr(b) not in "'<|>"]] = 2
_CLASS[[b for b in range(128) if chr(b).isalnum()]] = 1
_CLASS[IS_SPACE] = 0


def _units(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and document of each stretch that can be tokenized by itself."""
    kind = np.zeros(len(data) + 1, dtype=np.uint8)
    kind[:-1] = _CLASS[data]
    cut = np.ones(len(data) + 1, dtype=bool)  # whether a stretch ends before this byte
    cut[1:-1] = (kind[1:-1] == 0) | (kind[:-2] == 0) | (kind[1:-1] + kind[:-2] == 3)
    cut[bounds] = True
    starts = np.flatnonzero(cut)
    starts, ends = starts[:-1], starts[1:]
    full = kind[starts] > 0
    return starts[full], ends[full], np.searchsorted(bounds, starts[full], "right") - 1


class WordTokenizer:
    """Token ids of texts whose tokenizer never joins text across white space.

    Each distinct word is tokenized once and remembered by its hash, up to
    ``CACHED_WORDS`` words.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.mark, self.mark_id = next((t.content, i) for i, t in self.tokenizer.get_added_tokens_decoder().items()
                                       if t.special)
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        self.ends_word[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        self.known: dict[int, int] = {}
        self.ids, self.offsets = np.zeros(1 << 16, np.uint32), np.zeros(1 << 16, np.int64)

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=np.uint32)

    def _split(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words and how many each has."""
        ids = self._encode(" ".join(words))
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        if len(ends) == len(words) and all(map(str.isalpha, words)):
            return ids, np.diff(ends, prepend=0)
        if any(self.mark in w for w in words):
            found = [self._encode(w) for w in words]
            return np.concatenate(found), np.array([len(f) for f in found])
        ids = self._encode(self.mark.join(words) + self.mark)
        ends = np.flatnonzero(ids == self.mark_id)
        return ids[ids != self.mark_id], np.diff(ends, prepend=-1) - 1

    def _learn(self, keys: list[int], words: list[str]) -> None:
        if not keys:
            return
        ids, lengths = self._split(words)
        n = len(self.known)
        used = int(self.offsets[n])
        while len(self.ids) < used + len(ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while len(self.offsets) < n + len(keys) + 1:
            self.offsets = np.concatenate([self.offsets, np.zeros_like(self.offsets)])
        self.ids[used:used + len(ids)] = ids
        self.offsets[n + 1:n + len(keys) + 1] = used + np.cumsum(lengths)
        self.known.update(zip(keys, range(n, n + len(keys))))

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts one after another, each text ended by ``END_ID``, and the bounds of each text's ids."""
        raw = data.tobytes()
        if b"<|" not in raw:  # special tokens are told apart by case
            data = LOWER[data]
            raw = data.tobytes()
        starts, ends, doc = _units(data, bounds)
        keys, first, word = np.unique(SpanHasher(data)(starts, ends), return_index=True, return_inverse=True)
        if len(self.known) > CACHED_WORDS:
            self._forget()
        listed = keys.tolist()
        at = list(map(self.known.get, listed))
        if None in at:
            new = [i for i, place in enumerate(at) if place is None]
            texts = [raw[a:b].decode() for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())]
            for plain in (True, False):
                chosen = [(listed[i], t) for i, t in zip(new, texts) if t.isalpha() == plain]
                self._learn([key for key, _ in chosen], [t for _, t in chosen])
            at = list(map(self.known.get, listed))
        at = np.array(at, dtype=np.int64)[word]
        begin = self.offsets[at]
        lengths = self.offsets[at + 1] - begin
        n = len(bounds) - 1
        sizes = np.bincount(doc, weights=lengths, minlength=n).astype(np.int64) + 1
        limits = np.concatenate([[0], np.cumsum(sizes)])
        source = np.repeat(begin - (np.cumsum(lengths) - lengths), lengths)
        source += np.arange(len(source))
        out = np.full(limits[-1], END_ID, dtype=np.uint32)
        body = np.ones(len(out), dtype=bool)
        body[limits[1:] - 1] = False
        out[body] = self.ids[source]
        return out, limits


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> WordTokenizer:
    """One for all tasks of a Python worker, so that later tasks find most words known."""
    return WordTokenizer(path)


def tokenize_pieces(docs: DataFrame, tokenizer_file: str, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Pieces of at most ``length`` ids of each row's text, with the crc32 of their little-endian ids.

    A null or empty text is a single end id.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_file)
        for batch in batches:
            doc_ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, end, data, bounds in text_chunks(batch.column(1), 2 * CHUNK_BYTES):
                ids, limits = tokenizer.encode(data, bounds)
                sizes = np.diff(limits)
                count = -(-sizes // length)
                row = np.repeat(np.arange(end - first), count)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
                size = np.minimum(length, sizes[row] - piece * length)
                raw, at = memoryview(ids.astype("<u4").tobytes()), (limits[row] + piece * length) * 4
                sums = [zlib.crc32(raw[a:a + 4 * n]) for a, n in zip(at.tolist(), size.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids[first:end][row], pa.int64(), from_pandas=True), pa.array(piece, pa.int32()),
                     pa.array(piece * length), pa.array(size), pa.array(sums, pa.int64())],
                    names=[c.split()[0] for c in _PIECES.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(cut, _PIECES)


class OpenBins:
    """Open bins by remaining capacity; a segment tree counts the bins below each node."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def put(self, bin_id: int, room: int) -> None:
        self.bins[room].append(bin_id)
        self._add(room, 1)

    def _add(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += change
            node >>= 1

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the bin with the least room of at least ``size``, and its room."""
        node = size + self.leaves
        while not self.count[node]:
            while node & 1:  # a right child: nothing larger below its parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node *= 2
            if not self.count[node]:
                node += 1
        room = node - self.leaves
        self._add(room, -1)
        return self.bins[room].pop(), room


def best_fit_decreasing(lengths: np.ndarray, capacity: int = SEQUENCE_LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each length."""
    open_bins, used = OpenBins(capacity), 0
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        found = open_bins.take_tightest(size)
        if found is None:
            found, used = (used, capacity), used + 1
        bins[i], offsets[i] = found[0], capacity - found[1]
        if found[1] > size:
            open_bins.put(found[0], found[1] - size)
    return bins, offsets


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` (with ``length``) with their ``sequence_id`` and ``offset``."""
    pieces = pieces.checkpoint()  # row numbers below rely on fixed partitions
    groups = max(1, -(-pieces.count() // group_pieces))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "piece", "row_no"])
        bins, offsets = best_fit_decreasing(group["length"].to_numpy(), capacity)
        return group.assign(sequence_id=group["pack_group"].astype("int64") * 2**32 + bins, offset=offsets) \
            .drop(columns=["row_no", "pack_group"])

    numbered = pieces.withColumn("row_no", F.monotonically_increasing_id()) \
        .withColumn("pack_group", F.pmod(F.xxhash64("row_no"), F.lit(groups)).cast("int"))
    schema = ", ".join(f"{name} {kind}" for name, kind in pieces.dtypes)
    return numbered.groupBy("pack_group").applyInPandas(pack, schema + ", sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """One row per piece of each row of ``docs`` (``doc_id``, ``text``) with its place in a sequence.

    ``tokenizer_file`` lies on every machine; the default is the word-based
    vocabulary in the folder that ``TOKENIZER_DIR`` names.  Repeated rows are
    packed each for itself; columns other than the two are ignored.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_pieces(tokenize_pieces(docs, path))
