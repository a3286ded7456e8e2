"""Find benchmark passages in documents with a Wu-Manber search over words.

Test strings are windows of consecutive benchmark words. A shift table, indexed by a hash of two
neighbouring words, says how far the search may move ahead without missing a window; most
positions are never looked at. Where it says "stay", the hash of the last words selects a bucket
of test strings, and comparing all words confirms an occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repopulse.llm import textscan as ts
from repopulse.llm.annotate import annotate, numbered
from repopulse.llm.staging import documents, staged

WINDOW = 10
SUFFIX = 4
TABLE_BITS = 18

# Benchmarks are searched in blocks of at most this many bytes of text (one item at least), so
# what is sent to the executors is bounded however large the benchmark is.
BLOCK_BYTES = 16 << 20


def scan_words(s: ts.Slice) -> tuple[ts.Words, np.ndarray]:
    """Words of a slice and their hashes, with A-Z lower-cased."""
    low = ts.Slice(s.first, ts.LOWER[s.data], s.offsets)
    words = ts.find_words(low, ts.ALNUM_WORD)
    return words, ts.word_hashes(low.data, words)


@dataclass
class WindowSet:
    """Different test strings of one length, and the tables that find them."""

    strings: np.ndarray  # string x word
    suffixes: np.ndarray  # sorted; strings are in this order
    shifts: np.ndarray
    holders: np.ndarray  # (string, item) pairs, sorted by string
    block: int

    @classmethod
    def build(cls, strings: np.ndarray, items: np.ndarray) -> WindowSet:
        width = strings.shape[1]
        strings, own = np.unique(strings, axis=0, return_inverse=True)
        tail = min(SUFFIX, width)
        suffixes = _row_hashes(strings[:, width - tail:])
        order = np.argsort(suffixes, kind="stable")
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        holders = np.unique(np.stack([rank[own.ravel()], items], axis=1), axis=0)
        block = min(2, width)
        shifts = np.full(1 << TABLE_BITS, width - block + 1, dtype=np.uint8)
        for at in range(width - block + 1):
            np.minimum.at(shifts, _slots(_row_hashes(strings[:, at:at + block])), width - block - at)
        return cls(strings[order], suffixes[order], shifts, holders, block)

    def find(self, hashes: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First words and string numbers of all occurrences."""
        width = self.strings.shape[1]
        lead = width - self.block
        slots = _slots(ts.run_hashes(hashes, self.block))
        # Stretches as long as the largest shift are searched side by side.
        stride = lead + 1
        at = np.arange(lead, len(slots), stride)
        stop = np.minimum(at + stride, len(slots))
        found = []
        while len(at):
            shift = self.shifts[slots[at]]
            found.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            at, stop = at[at < stop], stop[at < stop]
        first = np.sort(np.concatenate(found)) - lead if found else np.zeros(0, np.int64)
        first = first[owners[first] == owners[first + width - 1]]

        tail = min(SUFFIX, width)
        keys = _row_hashes(np.stack([hashes[first + width - tail + k] for k in range(tail)], axis=1))
        low, high = (np.searchsorted(self.suffixes, keys, side=side) for side in ("left", "right"))
        first, string = expand(first, low, high)
        same = np.ones(len(first), dtype=bool)
        for k in range(width):
            same &= hashes[first + k] == self.strings[string, k]
        return first[same], string[same]


def _row_hashes(rows: np.ndarray) -> np.ndarray:
    """Hash each row of word hashes as :func:`textscan.run_hashes` does."""
    out = np.zeros(len(rows), dtype=np.uint64)
    for k in range(rows.shape[1]):
        out = out * ts._BASE + rows[:, k]
    return ts.mix(out)


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def expand(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each value with every number of its range ``[low, high)``."""
    n = high - low
    ends = np.cumsum(n)
    return np.repeat(values, n), np.arange(ends[-1] if len(n) else 0) - np.repeat(ends - n - low, n)


def build_index(texts: list[str | None], window: int = WINDOW) -> list[WindowSet]:
    """Test strings of some benchmark texts; items are numbered as given.

    A text with fewer words than ``window`` is one string; one without words has none.
    """
    by_width: dict[int, list] = {}
    for s in ts.slices(pa.array(texts, pa.large_string())):
        words, hashes = scan_words(s)
        for d, n in enumerate(words.counts):
            if n:
                width = min(int(n), window)
                own = np.lib.stride_tricks.sliding_window_view(hashes[words.bounds[d]:words.bounds[d + 1]], width)
                by_width.setdefault(width, []).append((own, np.full(len(own), s.first + d)))
    return [WindowSet.build(np.concatenate([a for a, _ in x]), np.concatenate([b for _, b in x]))
            for _, x in sorted(by_width.items())]


def benchmark_blocks(items: DataFrame, item_id: str, text: str, limit: int) -> Iterator[tuple[list, list]]:
    """Ids and texts of the benchmark, a bounded number of bytes at a time."""
    ids, texts, size = [], [], 0
    for row in items.select(F.col(item_id).cast("string"), text).toLocalIterator():
        if texts and size + len(row[1] or "") > limit:
            yield ids, texts
            ids, texts, size = [], [], 0
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1] or "")
    if texts:
        yield ids, texts


FIELDS = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("n_hit", T.LongType()),
    T.StructField("spans", T.ArrayType(T.LongType(), False)),
    T.StructField("items", T.ArrayType(T.StringType(), False)),
])


def search_texts(texts: pa.Array, index: list[WindowSet], ids: np.ndarray) -> list:
    """Per text: words, hit words, hit stretches (first word, end, first word, ...), items found."""
    n_words, n_hit, spans, found = [], [], [], []
    for s in ts.slices(texts):
        words, hashes = scan_words(s)
        owners = words.owners
        cover = np.zeros(len(hashes) + 1, dtype=np.int64)
        pairs = [np.zeros((0, 2), dtype=np.int64)]
        for strings in index:
            width = strings.strings.shape[1]
            if len(hashes) < width:
                continue
            first, string = strings.find(hashes, owners)
            np.add.at(cover, first, 1)
            np.add.at(cover, first + width, -1)
            if len(first):
                seen = np.unique(np.stack([owners[first], string], axis=1), axis=0)
                low, high = (np.searchsorted(strings.holders[:, 0], seen[:, 1], side=x) for x in ("left", "right"))
                text, holder = expand(seen[:, 0], low, high)
                pairs.append(np.stack([text, strings.holders[holder, 1]], axis=1))
        hit = np.cumsum(cover)[:-1] > 0
        n_words.append(words.counts)
        n_hit.append(np.diff(np.concatenate(([0], np.cumsum(hit)))[words.bounds]))

        # Hit stretches end with their text.
        edge = np.zeros(len(hashes) + 1, dtype=bool)
        edge[words.bounds] = True
        begin = np.flatnonzero(hit & (edge[:-1] | ~np.concatenate(([False], hit[:-1]))))
        end = np.flatnonzero(hit & (edge[1:] | ~np.concatenate((hit[1:], [False])))) + 1
        base = words.bounds[owners[begin]]
        flat = np.stack([begin - base, end - base], axis=1).ravel()
        spans += np.split(flat, 2 * np.searchsorted(begin, words.bounds[1:-1]))
        pairs = np.unique(np.concatenate(pairs), axis=0)
        for part in np.split(pairs[:, 1], np.searchsorted(pairs[:, 0], np.arange(1, s.n))):
            found.append(sorted({x for x in ids[part] if x is not None}) if len(part) else [])
    return [np.concatenate(n_words), np.concatenate(n_hit), spans, found]


def find_benchmark(docs: DataFrame, benchmark: DataFrame, keep: list[str] | None = None, text: str = "text",
                   item_id: str = "item_id", item_text: str = "text", window: int = WINDOW,
                   block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Mark the words of ``docs`` that lie in any benchmark window.

    Adds ``n_words``, ``n_hit``, ``spans`` (hit stretches as word positions: first, end, ...) and
    ``items`` (ids of items found, as sorted text). Texts that are null or have no words are never
    hit, nor do such items hit anything. An item without an id hits but isn't listed; repeated
    items are listed once. An empty benchmark hits nothing. A benchmark of more than
    ``block_bytes`` is searched in several passes, each over all documents.
    """
    spark = docs.sparkSession
    keep = docs.columns if keep is None else keep
    blocks = benchmark_blocks(benchmark, item_id, item_text, block_bytes)
    ids, texts = next(blocks, ([], []))
    following = next(blocks, None)
    rows, passes = docs, 0
    while True:
        sent = spark.sparkContext.broadcast((build_index(texts, window), np.array([*ids, None], dtype=object)))
        passes += 1
        last = following is None
        old = [f"{f.name}_before" for f in FIELDS] if passes > 1 else []
        rows = annotate(rows, text, FIELDS, lambda column, sent=sent: search_texts(column, *sent.value),
                        [*keep, *([] if last or text in keep else [text]), *old])
        if old:
            rows = rows.withColumns({
                "spans": merge_spans(F.col("spans_before"), F.col("spans")),
                "items": F.array_sort(F.array_union("items_before", "items"))}).drop(*old)
            rows = rows.withColumn("n_hit", F.expr(
                "aggregate(sequence(0, size(spans)), 0L, (n, i) -> n + CASE WHEN i >= size(spans) THEN 0L "
                "WHEN i % 2 = 0 THEN -spans[i] ELSE spans[i] END)"))
        if last:
            return rows.select(*[f"`{c}`" for c in keep if c.lower() not in {f.name for f in FIELDS}], *FIELDS.names)
        rows = staged(rows, "benchmark-pass").withColumnsRenamed({f.name: f"{f.name}_before" for f in FIELDS})
        ids, texts = following
        following = next(blocks, None)


@F.udf(T.ArrayType(T.LongType(), False))
def merge_spans(a, b):
    """The union of two lists of stretches."""
    out = []
    for first, end in sorted([*zip(a[::2], a[1::2]), *zip(b[::2], b[1::2])]):
        if out and first <= out[-1]:
            out[-1] = max(out[-1], end)
        else:
            out += [first, end]
    return out


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's hit words and found items against the whole benchmark."""
    benchmark = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    rows = find_benchmark(documents(spark, data_dir), benchmark, ["doc_id"])
    return rows.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                       (F.col("n_hit") > 0).alias("contaminated"), "spans")


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark window occurs, in their own columns."""
    rows, text = numbered(docs, "text")
    return find_benchmark(rows, benchmark, rows.columns, text).where("n_hit = 0").select(*rows.columns).toDF(*docs.columns)
