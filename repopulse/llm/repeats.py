"""Remove long byte strings that occur more than once in a corpus.

Every window of the minimum length is assigned to the smallest hash of the short strings in it,
so equal windows have the same anchor. Only anchors that occur twice are looked at further. Equal
texts around them are repeats as a whole; the different ones are indexed by a Burrows-Wheeler transform: breadth-first backward extension
visits intervals of ever longer common prefixes, so prefix lengths between neighbouring suffixes
appear in increasing order. The search ends at the minimum length, and the neighbours that it has
not told apart by then are the repeats. Where one anchor has too many different texts for an index,
their windows are counted one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repopulse.llm import textscan as ts
from repopulse.llm.annotate import annotate
from repopulse.llm.staging import documents, staged

LENGTH = 200
ANCHOR = 32
# Bytes that are indexed together, about.
INDEXED = 2 << 20
# Different passages of one anchor that are indexed; of more than that the windows are counted.
CROWD = 2_000
# Between indexed texts; no UTF-8 text holds it.
BREAK = 0xFF
_PLACE_BITS = np.uint64(28)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbours, from minima towards both ends of blocks."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, dtype=values.dtype)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, axis=1).ravel()
    return np.minimum(ahead[:n], behind[width - 1:width - 1 + n])


def windows(s: ts.Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with one anchor: anchor hash, text, first start, last start."""
    none = np.zeros(0, dtype=np.int64)
    if len(s.data) < LENGTH:
        return none, none, none, none
    at = np.arange(len(s.data) - ANCHOR + 1)
    hashes = ts.range_hashes(ts.rolling_prefix(s.data), at, at + ANCHOR)
    place = (np.uint64(1) << _PLACE_BITS) - np.uint64(1)
    least = sliding_minimum((hashes & ~place) | at.astype(np.uint64), LENGTH - ANCHOR + 1) & place
    text = np.repeat(np.arange(s.n), np.diff(s.offsets))[:len(least)]
    inside = np.arange(len(least)) + LENGTH <= s.offsets[text + 1]
    first = np.flatnonzero(inside & np.concatenate(([True], (least[1:] != least[:-1]) | (text[1:] != text[:-1]))))
    last = np.flatnonzero(inside & np.concatenate(((least[1:] != least[:-1]) | (text[1:] != text[:-1]) | ~inside[1:], [True])))
    return hashes[least[first].astype(np.int64)].view(np.int64), text[first], first, last


def suffix_order(data: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes sorted by their first ``depth`` bytes at least."""
    n = len(data)
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    keys = np.zeros(n, dtype=np.uint64)
    for k in range(8):
        keys = (keys << np.uint64(8)) | padded[k:k + n]
    order, rank = np.empty(n, dtype=np.int64), np.zeros(n, dtype=np.int64)
    # Each round sorts only suffixes that are not yet alone with their first bytes; they keep their slots.
    slots, who, reach = np.arange(n), np.arange(n), 8
    while True:
        by_key = np.argsort(keys)
        who, keys = who[by_key], keys[by_key]
        order[slots] = who
        new = np.concatenate(([True], keys[1:] != keys[:-1], [True]))
        rank[who] = slots[np.maximum.accumulate(np.where(new[:-1], np.arange(len(slots)), 0))]
        some = ~(new[:-1] & new[1:])
        slots, who = slots[some], who[some]
        if reach >= depth or not len(slots):
            return order
        later = np.where(who + reach < n, rank[np.minimum(who + reach, n - 1)] + 1, 0)
        keys = (rank[who] << 32) | later
        reach *= 2


def repeated_starts(data: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Marks each place at which a string of ``length`` bytes begins that also begins elsewhere."""
    n = len(data)
    order = suffix_order(data, length)
    # The transform: the byte before each suffix, and where the suffix that begins with it is sorted.
    before, leading = data[order - 1], data[order]
    to = np.empty(n, dtype=np.int64)
    to[np.argsort(before, kind="stable")] = np.arange(n)
    apart = np.zeros(n + 1, dtype=bool)  # from the suffix above
    apart[[0, n]] = True
    low, high = np.array([0]), np.array([n])
    for _ in range(length):
        # All one-byte extensions of all intervals: positions grouped by interval and byte.
        size = high - low
        place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size - low, size)
        # Sorted by target, extensions of one interval by one byte are neighbours.
        key = np.sort((to[place] << 32) | np.repeat(np.arange(len(low)), size))
        target, interval = key >> 32, key & 0xFFFFFFFF
        byte = leading[target]
        begin = np.flatnonzero(np.concatenate(([True], (interval[1:] != interval[:-1]) | (byte[1:] != byte[:-1]))))
        low = target[begin]
        high = low + np.diff(np.concatenate((begin, [len(key)])))
        # An interval whose end is known already has nothing new to tell.
        new = ~apart[high]
        new |= ~apart[low]
        apart[high] = apart[low] = True
        low, high = low[new], high[new]
        if not len(low):
            break
    same = ~apart[1:n]
    out = np.zeros(n, dtype=bool)
    out[order[1:][same]] = out[order[:-1][same]] = True
    return out


def digest(data: bytes) -> bytes:
    """Names a string; different strings have different names."""
    return hashlib.blake2b(data, digest_size=16).digest()


def _anchor_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(anchor, n): runs of windows with each anchor."""
    for batch in batches:
        for s in ts.slices(batch.column("text")):
            anchor, n = np.unique(windows(s)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(anchor, pa.int64()), pa.array(n)], ["anchor", "n"])


def _run_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(anchor, row_key, start): runs of windows, by their first start in the text."""
    for batch in batches:
        keys = batch.column("row_key").to_numpy()
        for s in ts.slices(batch.column("text")):
            anchor, text, first, _ = windows(s)
            yield pa.RecordBatch.from_arrays([pa.array(anchor, pa.int64()), pa.array(keys[s.first + text], pa.int64()),
                                              pa.array(first - s.offsets[text], pa.int64())], ["anchor", "row_key", "start"])


def _passage_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(anchor, row_key, start, name, body): the bytes of the runs that are looked at further, and their digest."""
    for batch in batches:
        keys, starts = batch.column("row_key").to_numpy(), batch.column("starts")
        for s in ts.slices(batch.column("text")):
            anchor, text, first, last = windows(s)
            begin = first - s.offsets[text]
            wanted = starts.slice(s.first, s.n)
            size = wanted.value_lengths().to_numpy()
            asked = np.repeat(np.arange(s.n), size) << 40 | wanted.flatten().to_numpy()
            some = np.flatnonzero(np.isin(text << 40 | begin, asked))
            for part in np.array_split(some, len(some) // 20_000 + 1):
                body = [s.data[a:b + LENGTH].tobytes() for a, b in zip(first[part], last[part])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor[part], pa.int64()), pa.array(keys[s.first + text[part]], pa.int64()),
                     pa.array(begin[part], pa.int64()), pa.array(map(digest, body), pa.binary()), pa.array(body, pa.binary())],
                    ["anchor", "row_key", "start", "name", "body"])


def _window_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(window, row_key, first, n): the digest of every window of some passages, and where it starts."""
    for batch in batches:
        for at in range(0, batch.num_rows, 1_000):
            part = batch.slice(at, 1_000)
            bodies = part.column("body").to_pylist()
            size = np.array([len(b) - LENGTH + 1 for b in bodies], dtype=np.int64)
            own = np.repeat(np.arange(len(size)), size)
            place = np.arange(len(own)) - (np.cumsum(size) - size)[own]
            keys, starts, n = (part.column(x).to_numpy()[own] for x in ("row_key", "start", "n"))
            found = [digest(b[k:k + LENGTH]) for b in bodies for k in range(len(b) - LENGTH + 1)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), pa.array(keys), pa.array(starts + place), pa.array(n)],
                                             ["window", "row_key", "first", "n"])


def _repeats(copies: np.ndarray, keys: np.ndarray, starts: np.ndarray, bodies: list[bytes]) -> pa.RecordBatch:
    """(row_key, first, last): starts of repeated windows, in runs, in those of different passages that occur once."""
    size = np.array([len(b) for b in bodies], dtype=np.int64)
    begin = np.cumsum(size + 1) - size - 1
    marks = repeated_starts(np.frombuffer(b"\xff".join(bodies) + b"\xff", dtype=np.uint8))
    out: list[tuple] = []
    for i in np.flatnonzero(copies == 1):
        inside = marks[begin[i]:begin[i] + size[i] - LENGTH + 1]
        edge = np.flatnonzero(np.diff(np.concatenate(([0], inside.view(np.int8), [0]))))
        out += [(keys[i], starts[i] + a, starts[i] + b - 1) for a, b in edge.reshape(-1, 2)]
    columns = np.array(out, dtype=np.int64).reshape(-1, 3)
    return pa.RecordBatch.from_arrays([pa.array(columns[:, k]) for k in range(3)], ["row_key", "first", "last"])


def _index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index passages that come sorted by anchor, some whole anchors at a time."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.nbytes for b in held) >= INDEXED:
            rows = pa.Table.from_batches(held)
            anchors = rows["anchor"].to_numpy()
            whole = int(np.searchsorted(anchors, anchors[-1]))  # the last anchor may go on
            yield from _index(rows.slice(0, whole))
            held = rows.slice(whole).combine_chunks().to_batches()
    if held:
        yield from _index(pa.Table.from_batches(held))


def _index(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    anchors = rows["anchor"].to_numpy()
    # All windows of a passage differ, so one that is alone with its anchor repeats nothing.
    _, own, n = np.unique(anchors, return_inverse=True, return_counts=True)
    rows = rows.filter(pa.array(n[own] > 1))
    anchors, copies, keys, starts = (rows[x].to_numpy() for x in ("anchor", "n", "row_key", "start"))
    bodies = rows["body"].to_pylist()
    begin = 0
    while begin < len(anchors):
        end = begin + INDEXED // (LENGTH + 50)
        if end < len(anchors):
            whole = int(np.searchsorted(anchors, anchors[end]))  # the anchor there goes into the next index
            end = whole if whole > begin else int(np.searchsorted(anchors, anchors[end], side="right"))
        yield _repeats(copies[begin:end], keys[begin:end], starts[begin:end], bodies[begin:end])
        begin = end


FIELDS = T.StructType([T.StructField("n_bytes", T.LongType()), T.StructField("n_removed", T.LongType()),
                       T.StructField("n_spans", T.LongType()), T.StructField("kept_sha256", T.StringType()),
                       T.StructField("spans", T.ArrayType(T.LongType(), False))])


def cut_rows(rows: pa.Array) -> list:
    """Sizes, removed stretches (first byte, end, ...) and the digest of what is left of each text."""
    out: list[list] = [[], [], [], [], []]
    for row in rows.to_pylist():
        text, spans, digest, at = (row["text"] or "").encode(), [], hashlib.sha256(), 0
        for run in sorted((r["first"], r["last"] + LENGTH) for r in row["runs"] or []):
            if spans and run[0] <= spans[-1]:
                spans[-1] = max(spans[-1], run[1])
            else:
                spans += run
        for first, end in zip(spans[::2], spans[1::2]):
            digest.update(text[at:first])
            at = end
        digest.update(text[at:])
        removed = sum(spans[1::2]) - sum(spans[::2])
        for column, value in zip(out, (len(text), removed, len(spans) // 2, digest.hexdigest(), spans)):
            column.append(value)
    return out


def different_passages(passages: DataFrame, crowd: int = CROWD) -> tuple[DataFrame, DataFrame]:
    """Each different passage once, with its number of copies ``n`` and the place of one of them.

    Those in the first table have at most ``crowd`` passages to an anchor; the second has the others.
    """
    bodies = staged(passages.groupBy("anchor", "name", "body").agg(
        F.count("*").alias("n"), F.min("row_key").alias("row_key"), F.min("start").alias("start")), "bodies")
    # At most one anchor for every ``crowd`` passages.
    crowded = F.broadcast(staged(bodies.groupBy("anchor").agg(F.count("*").alias("many"))
                                 .where(F.col("many") > crowd).select("anchor"), "crowded"))
    return bodies.join(crowded, "anchor", "left_anti"), bodies.join(crowded, "anchor", "left_semi")


def repeated_runs(passages: DataFrame, crowd: int = CROWD) -> DataFrame:
    """(row_key, first, last): starts of all repeated windows, in runs."""
    few, many = different_passages(passages, crowd)
    copied = few.unionByName(many).where("n > 1").select("name")
    copied = (passages.join(copied, "name", "left_semi")
              .select("row_key", F.col("start").alias("first"), (F.col("start") + F.col("size") - LENGTH).alias("last")))
    indexed = (few.select("anchor", "n", "row_key", "start", "body").repartition("anchor").sortWithinPartitions("anchor")
               .mapInArrow(_index_batches, "row_key long, first long, last long"))
    # A window in several different passages is repeated; those of copied passages are known already.
    found = many.select("n", "row_key", "start", "body").mapInArrow(
        _window_batches, "window binary, row_key long, first long, n long")
    again = staged(found.groupBy("window").agg(F.count("*").alias("times")).where("times > 1").select("window"), "windows")
    counted = found.where("n = 1").join(again, "window", "left_semi").select("row_key", "first", F.col("first").alias("last"))
    return copied.unionByName(indexed).unionByName(counted)


def find_repeats(docs: DataFrame, text: str = "text", crowd: int = CROWD) -> DataFrame:
    """What is removed from each of ``docs`` (doc_id, text): every byte in a repeated 200-byte string.

    Texts are their UTF-8 bytes; a null is empty. Strings never cross documents, and repeats
    within one count. Repeated rows are documents of their own, so each repeats the other. At most
    ``crowd`` different passages of one anchor are indexed together.
    """
    rows = docs.select("doc_id", F.col(text).alias("text"), F.xxhash64("doc_id", text).alias("row_key"))
    shared = (rows.select("text").mapInArrow(_anchor_batches, "anchor long, n long")
              .groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1").select("anchor"))
    starts = (rows.select("row_key", "text").mapInArrow(_run_batches, "anchor long, row_key long, start long")
              .join(shared, "anchor", "left_semi").groupBy("row_key").agg(F.collect_set("start").alias("starts")))
    passages = staged(rows.select("row_key", "text").join(starts, "row_key")
                      .mapInArrow(_passage_batches, "anchor long, row_key long, start long, name binary, body binary")
                      .withColumn("size", F.octet_length("body")), "passages")
    runs = repeated_runs(passages, crowd).groupBy("row_key").agg(F.collect_set(F.struct("first", "last")).alias("runs"))
    found = rows.join(staged(runs, "runs"), "row_key", "left")
    return annotate(found.select("doc_id", F.struct("text", "runs").alias("row")), "row", FIELDS, cut_rows, ["doc_id"])


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    return find_repeats(documents(spark, data_dir))
