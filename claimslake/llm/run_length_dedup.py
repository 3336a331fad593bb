"""Find and cut long passages that occur more than once, down to the byte.

A byte goes when a string of ``LENGTH`` bytes around it also starts elsewhere,
in another text or the same one.  Two steps find these strings in all texts:

1.  Every string contains an anchor, the piece of it with the smallest hash.
    Equal strings have equal anchors, so a text splits into segments, runs of
    strings around one anchor, and only segments with a common anchor can share
    a string.  Segments that are equal as a whole are done at this point.
2.  The others, the edges of repeated passages, meet by anchor in an index made
    of a run-compressed Burrows-Wheeler transform.  It stores match lengths
    only where a run begins or ends; streaming through the text from one of
    these samples to the next gives the match length of every position.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimslake.llm.text import SpanHasher, mix, text_chunks
from claimslake.session import stored

LENGTH = 400
ANCHOR = 48
#: An anchor with more different segments is resolved by counting string hashes instead of one index.
INDEXED_SEGMENTS = 20_000
INDEX_BYTES = 1 << 18  # sorts run several times faster within a processor's cache

_PLACE_BITS = np.uint64(28)
_SEGMENTS = "row_key long, anchor long, segment long, start long, size long"


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` values in a row, by their start."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, dtype=values.dtype)
    padded[:len(values)] = values
    rows = padded.reshape(-1, width)
    to_end = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    from_begin = np.minimum.accumulate(rows, axis=1).ravel()
    return np.minimum(to_end[:n], from_begin[width - 1:width - 1 + n])


def split_segments(data: np.ndarray, bounds: np.ndarray, length: int = LENGTH, anchor: int = ANCHOR) -> tuple[np.ndarray, ...]:
    """Document, anchor hash, content hash, start in the document and size of each segment."""
    n = len(data) - length + 1
    if n <= 0:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    hasher = SpanHasher(data)
    pieces = hasher.windows(anchor) if len(data) > anchor else np.zeros(1, np.uint64)
    pieces = np.append(pieces, hasher(np.array([len(data) - anchor]), np.array([len(data)])))[:len(data) - anchor + 1]
    ranked = (pieces >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(pieces), dtype=np.uint64)
    at = (_sliding_min(ranked, length - anchor + 1) & np.uint64((1 << 28) - 1)).astype(np.int64)
    crosses = np.zeros(len(data) + 2, dtype=np.int32)
    np.add.at(crosses, np.maximum(bounds[1:] - length + 1, bounds[:-1]), 1)
    np.add.at(crosses, bounds[1:], -1)
    starts = np.flatnonzero(np.cumsum(crosses)[:n] == 0)
    if not len(starts):
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    at = at[starts]
    new = np.flatnonzero(np.concatenate([[True], (np.diff(starts) != 1) | (np.diff(at) != 0)]))
    first, last = starts[new], starts[np.append(new[1:], len(starts)) - 1]
    size = last - first + length
    doc = np.searchsorted(bounds, first, "right") - 1
    return doc, pieces[at[new]], hasher(first, first + size) ^ mix(size.astype(np.uint64)), first - bounds[doc], size


class RunLengthIndex:
    """Match lengths within a bag of segments from the runs of its Burrows-Wheeler transform."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        n = len(data)
        self.stop = np.repeat(bounds[1:], np.diff(bounds))
        order = self._suffix_order(data)
        previous = np.full(n, -1, dtype=np.int64)
        previous[1:] = data[:-1]
        previous[bounds[:-1]] = -1 - np.arange(len(bounds) - 1)  # each segment has an end mark of its own
        transform = previous[order]
        run = np.concatenate([[True], transform[1:] != transform[:-1]])
        self.hasher, self.n = SpanHasher(data), n
        heads = np.flatnonzero(run)
        self.heads = self._sample(order[heads], order[heads - 1], heads > 0)
        tails = np.append(heads[1:], n) - 1
        self.tails = self._sample(order[tails], order[(tails + 1) % n], tails < n - 1)

    def _suffix_order(self, data: np.ndarray) -> np.ndarray:
        """Suffixes of the segments in order, equal ones by place; sorted by 7 bytes first, then twice as many each time."""
        n, place = len(data), np.arange(len(data))
        left = self.stop - place

        def ahead(values: np.ndarray, step: int) -> np.ndarray:
            """One more than the value ``step`` places on, and 0 beyond the segment's end."""
            out = np.zeros(n, dtype=np.uint64)
            out[:n - step] = values[step:] + np.uint64(1)
            out[left <= step] = 0
            return out

        letters = data.astype(np.uint64)
        rank = ahead(letters, 0)
        for i in range(1, 7):
            rank = rank << np.uint64(8) | ahead(letters, i)
        step, longest = 7, int(left.max(initial=0))
        while True:
            order = np.argsort(rank)
            ranked = rank[order]
            new = np.concatenate([[False], ranked[1:] != ranked[:-1]])
            dense = np.empty(n, dtype=np.uint64)
            dense[order] = np.cumsum(new, dtype=np.uint64)
            if np.count_nonzero(new) == n - 1:
                return order
            if step >= longest:
                return np.argsort(dense << np.uint64(32) | place.astype(np.uint64))
            rank = dense << np.uint64(32) | ahead(dense, step)
            step *= 2

    def _sample(self, place: np.ndarray, other: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in text order with the length that each has in common with its neighbour."""
        low = np.zeros(len(place), dtype=np.int64)
        high = np.where(real, np.minimum(self.stop[place] - place, self.stop[other] - other), 0)
        while np.any(low < high):
            middle = (low + high + 1) // 2
            same = self.hasher(place, place + middle) == self.hasher(other, other + middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        by_place = np.argsort(place)
        return place[by_place], low[by_place]

    def match_lengths(self) -> np.ndarray:
        """For every position, the longest string from there on that also starts elsewhere.

        Between two samples the neighbour stays the same, so the match shrinks by one a step.
        """
        here = np.arange(self.n)
        return np.maximum(*(length[at] - (here - place[at]) for place, length in (self.heads, self.tails)
                            for at in [np.searchsorted(place, here, "right") - 1]))


def _spans(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edge = np.diff(np.concatenate([[0], flags.astype(np.int8), [0]]))
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


def _index_segments(length: int):
    """Spans of repeated strings in segments that arrive sorted by anchor."""
    def resolve(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        data = np.frombuffer(b"".join(r[2] for r in rows), np.uint8)
        bounds = np.cumsum([0, *(len(r[2]) for r in rows)])
        first, last = _spans(RunLengthIndex(data, bounds).match_lengths() >= length)
        owner = np.searchsorted(bounds, first, "right") - 1
        # A hit is never a segment's last byte but one long string before it, so a span stays within its segment.
        return pa.RecordBatch.from_arrays(
            [pa.array([rows[i][0] for i in owner], pa.int64()), pa.array([rows[i][1] for i in owner], pa.int64()),
             pa.array(first - bounds[owner]), pa.array(last - first + length - 1)], names=["anchor", "segment", "at", "span"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, total = [], 0
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if total > INDEX_BYTES and row[0] != rows[-1][0]:
                    yield resolve(rows)
                    rows, total = [], 0
                rows.append(row)
                total += len(row[2])
        if rows:
            yield resolve(rows)
    return search


def _count_strings(segments: DataFrame, length: int) -> DataFrame:
    """The same spans for anchors with very many segments: one row a string, summed up before it is dealt out."""
    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, data, bounds in text_chunks(batch.column(2)):
                hasher = SpanHasher(data)
                for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:]), first):
                    at = np.arange(a, b - length + 1)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array([i] * len(at), pa.int64())), batch.column(1).take(pa.array([i] * len(at), pa.int64())),
                         pa.array(at - a), pa.array(hasher(at, at + length).astype(np.int64))], names=["anchor", "segment", "at", "string"])

    each = segments.mapInArrow(strings, "anchor long, segment long, at long, string long")
    again = each.groupBy("string").count().where("count > 1").select("string")
    return each.join(again, "string").select("anchor", "segment", "at", F.lit(length).cast("long").alias("span"))


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``row_key`` and ``spans`` (start and size in bytes) for each text of ``docs`` with repeated strings.

    ``docs`` has ``row_key``, equal only for equal rows, and ``text``.
    """
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, bounds in text_chunks(batch.column(1)):
                doc, anchor, content, start, size = split_segments(data, bounds, length)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(doc + first)), pa.array(anchor.astype(np.int64)), pa.array(content.astype(np.int64)),
                     pa.array(start), pa.array(size)], names=[c.split()[0] for c in _SEGMENTS.split(", ")])

    segments = stored(docs.mapInArrow(split, _SEGMENTS))
    common = segments.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.min("segment").alias("a"), F.max("segment").alias("b")) \
        .where("n > 1").select("anchor", (F.col("a") != F.col("b")).alias("differ"))
    segments = stored(segments.join(common, "anchor"))

    kinds = segments.groupBy("anchor", "segment").agg(
        F.count(F.lit(1)).alias("copies"), F.any_value("differ").alias("differ"), F.min(F.struct("row_key", "start", "size")).alias("one"))
    edges = kinds.where("differ").select("anchor", "segment", "one.*")
    per_anchor = edges.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"))
    wanted = edges.join(per_anchor, "anchor").groupBy("row_key").agg(F.collect_list(F.struct("anchor", "segment", "start", "size", "n")).alias("parts"))
    parts = stored(docs.join(wanted, "row_key").select(F.col("text").cast("binary").alias("text"), F.explode("parts").alias("part")) \
        .select("part.anchor", "part.segment", F.expr("substring(text, cast(part.start + 1 as int), cast(part.size as int))").alias("bytes"), "part.n") \
        .dropDuplicates(["anchor", "segment"]))
    few = parts.where(F.col("n") <= INDEXED_SEGMENTS).select("anchor", "segment", "bytes") \
        .repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_index_segments(length), "anchor long, segment long, at long, span long")
    many = _count_strings(parts.where(F.col("n") > INDEXED_SEGMENTS).select("anchor", "segment", "bytes"), length)
    partly = few.unionByName(many).groupBy("anchor", "segment").agg(F.collect_list(F.struct("at", "span")).alias("hits"))

    whole = F.array(F.struct(F.lit(0).cast("long").alias("at"), F.col("size").alias("span")))
    found = kinds.select("anchor", "segment", "copies").join(partly, ["anchor", "segment"], "left").where("copies > 1 OR hits IS NOT NULL")
    return segments.join(found, ["anchor", "segment"]) \
        .select("row_key", "start", F.explode(F.when(F.col("copies") > 1, whole).otherwise(F.col("hits"))).alias("hit")) \
        .groupBy("row_key").agg(F.collect_set(F.struct((F.col("start") + F.col("hit.at")).alias("at"), F.col("hit.span").alias("span"))).alias("spans"))


def _keep(raw: bytes, spans: pa.ListScalar) -> tuple[bytes, int]:
    """``raw`` without its spans, and the number of separate runs that went."""
    if not spans.is_valid:
        return raw, 0
    change = np.zeros(len(raw) + 1, dtype=np.int32)
    at, span = (spans.values.field(i).to_numpy() for i in (0, 1))
    np.add.at(change, at, 1)
    np.add.at(change, at + span, -1)
    gone = np.cumsum(change[:-1]) > 0
    return np.frombuffer(raw, np.uint8)[~gone].tobytes(), len(_spans(gone)[0])


def _with_spans(docs: DataFrame, length: int) -> DataFrame:
    """``docs`` with the spans to cut as last column."""
    keyed = docs.withColumn("_row_key", F.xxhash64("doc_id", "text"))
    spans = repeated_spans(keyed.select(F.col("_row_key").alias("row_key"), "text"), length)
    return keyed.join(spans.withColumnsRenamed({"row_key": "_row_key", "spans": "_spans"}), "_row_key", "left").drop("_row_key")


def measure_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """What cutting repeated strings does to each row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs)
    and ``kept_sha256`` of the remaining bytes.  All copies of a repeated string
    count, the first included.  Null texts count as empty; texts shorter than
    ``length`` bytes stay whole.  Other columns are ignored.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for text, spans in zip(batch.column(1), batch.column(2)):
                raw = text.as_buffer().to_pybytes() if text.is_valid else b""
                kept, runs = _keep(raw, spans)
                out.append((len(raw), len(raw) - len(kept), runs, hashlib.sha256(kept).hexdigest()))
            numbers = list(zip(*out)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.int64()) for c in numbers[:3]), pa.array(numbers[3], pa.string())],
                                             names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return _with_spans(docs.select("doc_id", "text"), length).mapInArrow(
        measure, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def cut_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with repeated strings cut out of ``text``; all columns stay.

    A cut within a character drops the rest of that character.  Texts of which
    nothing but white space is left go; null and empty texts stay as they are.
    """
    names = docs.columns
    at = names.index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, keep = [], []
            for text, spans in zip(batch.column(at), batch.column(batch.num_columns - 1)):
                kept = _keep(text.as_buffer().to_pybytes(), spans)[0].decode("utf-8", "ignore") if text.is_valid else None
                texts.append(kept)
                keep.append(not spans.is_valid or bool(kept.strip()))
            columns = batch.columns[:-1]
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, names=names).filter(pa.array(keep, pa.bool_()))

    return _with_spans(docs, length).mapInArrow(cut, docs.schema)
