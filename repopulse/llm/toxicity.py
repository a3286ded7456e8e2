"""Score toxicity by maximum-scoring segments.

Every word has log-odds of toxic against clean text, learned from labelled documents. Its counts
are smoothed by a Dirichlet prior that its shorter beginnings supply, so an inflected or compound
form never seen before still inherits what is known of its beginning. A linear scan finds every
maximal segment of a text whose summed log-odds stand out. How high the best segments of clean
text rise by chance follows an extreme-value law, which turns the sums of all segments into one
probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repopulse.llm import textscan as ts
from repopulse.llm.annotate import annotate
from repopulse.llm.staging import documents

# Labelled documents that are learned from, at most; chosen by a seeded hash.
SAMPLE = 24_000

# Beginnings of words, in bytes, that pass their log-odds on to longer ones; the last level is the word.
BEGINNINGS = (3, 4, 5, 6, 7, 8)
LEVELS = len(BEGINNINGS) + 1
LEAST_DOCUMENTS = 3
PRIOR = 10.0

# Taken from each word's log-odds, so that a segment ends where the text turns ordinary.
DRIFT = 2.0
THRESHOLD = 0.7


@dataclass
class Vocabulary:
    """The different words of a slice, and which of them each word is."""

    words: ts.Words
    at: np.ndarray
    nodes: np.ndarray  # level x different word; 0 where the word ended before

    @classmethod
    def of(cls, s: ts.Slice) -> Vocabulary:
        low = ts.LOWER[s.data]
        words = ts.find_words(ts.Slice(0, low, s.offsets), ts.ALNUM_WORD)
        prefix = ts.rolling_prefix(low)
        _, first, at = np.unique(ts.range_hashes(prefix, words.starts, words.ends), return_index=True,
                                 return_inverse=True)
        starts, ends = words.starts[first], words.ends[first]
        nodes = np.zeros((LEVELS, len(first)), dtype=np.uint64)
        for level, size in enumerate(BEGINNINGS):
            longer = ends - starts > size
            nodes[level, longer] = ts.range_hashes(prefix, starts[longer], starts[longer] + size)
        # A whole word differs from the beginning that is spelled like it.
        nodes[-1] = ts.mix(ts.range_hashes(prefix, starts, ends) + np.uint64(1))
        return cls(words, at.ravel(), nodes)


def count_nodes(texts: pa.Array, toxic: np.ndarray) -> pa.Table:
    """Documents of each label that hold each word and beginning, with the next shorter beginning."""
    parts = []
    for s in ts.slices(texts):
        v = Vocabulary.of(s)
        pairs = np.unique(v.words.owners * len(v.nodes[0]) + v.at) if len(v.at) else np.zeros(0, np.int64)
        owner, word = np.divmod(pairs, max(1, v.nodes.shape[1]))
        parent = np.zeros(v.nodes.shape[1], dtype=np.uint64)
        for level in range(LEVELS):
            own = v.nodes[level][word]
            some = own != 0
            _, first = np.unique(own[some] ^ ts.mix(owner[some].astype(np.uint64) + np.uint64(7)), return_index=True)
            label = toxic[s.first + owner[some][first]]
            node, at, inverse = np.unique(own[some][first], return_index=True, return_inverse=True)
            parts.append(pa.table({
                "level": np.full(len(node), level, dtype=np.int32), "node": node.view(np.int64),
                "parent": parent[word[some][first]][at].view(np.int64),
                "toxic": np.bincount(inverse.ravel(), label, len(node)).astype(np.int64),
                "clean": np.bincount(inverse.ravel(), 1 - label, len(node)).astype(np.int64)}))
            parent = np.where(v.nodes[level] != 0, v.nodes[level], parent)
    return pa.concat_tables(parts)


@dataclass
class Model:
    """Log-odds by word or beginning, and the calibration of segment sums."""

    nodes: np.ndarray  # sorted
    odds: np.ndarray
    decay: float = 1.0  # of the extreme-value law of clean text: P(best sum > x) = 1 - exp(-scale n e^(-decay x))
    scale: float = 1.0
    offset: float = 0.0  # of the log-odds of a toxic label, by significance
    slope: float = 1.0

    @classmethod
    def learn(cls, counts: pa.Table, toxic: int, clean: int) -> Model:
        level, node, parent, t, c = (counts[x].to_numpy() for x in ("level", "node", "parent", "toxic", "clean"))
        base = (toxic + 0.5) / (toxic + clean + 1.0)
        known, share = np.zeros(1, dtype=np.int64), np.full(1, base)
        for k in range(LEVELS):
            here = level == k
            above = share[_find(known, parent[here])]
            new = (t[here] + PRIOR * above) / (t[here] + c[here] + PRIOR)
            known, share = np.concatenate([known, node[here]]), np.concatenate([share, new])
            order = np.argsort(known)
            known, share = known[order], share[order]
        odds = np.log(share / (1 - share)) - np.log(base / (1 - base))
        return cls(known, odds)

    def word_scores(self, v: Vocabulary) -> np.ndarray:
        """Log-odds less drift of each different word, from the longest beginning that is known."""
        out = np.zeros(v.nodes.shape[1])
        for level in range(LEVELS):
            nodes = v.nodes[level].view(np.int64)
            at = _find(self.nodes, nodes)
            known = (self.nodes[at] == nodes) & (nodes != 0)
            out[known] = self.odds[at[known]]
        return out - DRIFT

    def significance(self, sums: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        """How far a segment's sum lies beyond what clean text of that length reaches by chance."""
        return self.decay * sums - np.log(self.scale * np.maximum(n_words, 1))


def _find(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Where each value is in the sorted keys; a wrong place if it isn't there."""
    return np.minimum(np.searchsorted(keys, values), len(keys) - 1)


def segments(gaps: list[float], gains: list[float]) -> list[tuple[int, int, float]]:
    """All maximal scoring segments: first and last gain, and sum.

    The sequence is given as positive scores and the (negative) sum before each. A new segment
    joins an earlier one only if that begins lower and ends lower than it. Linear time: each segment
    remembers the last earlier one that begins lower, so those between are never looked at again.
    """
    found: list[tuple] = []  # first, last, total before, total after, place of the last one that begins lower
    total = 0.0
    for i, (gap, gain) in enumerate(zip(gaps, gains)):
        total += gap
        first, begin = i, total
        total += gain
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= begin:
                j = found[j][4]
            if j < 0 or found[j][3] >= total:
                break
            first, _, begin, *_ = found[j]
            del found[j:]
        found.append((first, i, begin, total, j))
    return [(a, b, right - left) for a, b, left, right, _ in found]


FIELDS = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("evidence", T.DoubleType()),
    T.StructField("best", T.DoubleType()),
    T.StructField("passages", T.ArrayType(T.LongType(), False)),
])


def scan_texts(texts: pa.Array, model: Model) -> list:
    """Per text: words, evidence of all significant segments, the best sum, and the segments.

    Segments are given as word positions (first, end, first, ...).
    """
    n_words, evidence, best, passages = [], [], [], []
    for s in ts.slices(texts):
        v = Vocabulary.of(s)
        scores = model.word_scores(v)[v.at]
        sums = np.concatenate(([0.0], np.cumsum(np.minimum(scores, 0))))
        gains = np.flatnonzero(scores > 0)
        limits = np.searchsorted(gains, v.words.bounds)
        counts = v.words.counts
        n_words.append(counts)
        for d in range(s.n):
            own = gains[limits[d]:limits[d + 1]]
            found = []
            if len(own):
                begin = v.words.bounds[d]
                before = sums[own] - sums[np.concatenate(([begin], own[:-1]))]
                found = segments(before.tolist(), scores[own].tolist())
            total = np.array([x[2] for x in found])
            beyond = model.significance(total, counts[d])
            evidence.append(float(np.maximum(beyond, 0).sum() + min(0.0, beyond.max())) if found
                            else float(model.significance(np.zeros(1), counts[d])[0]))
            best.append(float(total.max()) if found else 0.0)
            passages.append([int(x) for (a, b, _), z in zip(found, beyond) if z > 0
                             for x in (own[a] - begin, own[b] + 1 - begin)])
    return [np.concatenate(n_words), evidence, best, passages]


def scan(docs: DataFrame, model: Model, keep: list[str], text: str = "text") -> DataFrame:
    sent = docs.sparkSession.sparkContext.broadcast(model)
    return annotate(docs, text, FIELDS, lambda column: scan_texts(column, sent.value), keep)


def _count_batches(batches):
    for batch in batches:
        if batch.num_rows:
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False).astype(np.int64)
            yield from count_nodes(batch.column("text"), toxic).combine_chunks().to_batches()


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Learn from labelled documents: ``docs`` (doc_id, text), ``labels`` (doc_id, toxic).

    At most ``sample`` labelled documents are used, two thirds for the log-odds and one third for
    the calibration. Labels that are null, or that have no id, are left out; one with several
    labels counts as toxic if any says so. Without labels of both kinds every score is even.
    """
    chosen = (labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id")
              .agg(F.max("toxic").cast("int").alias("toxic"))
              .withColumn("order", F.xxhash64(F.lit(11), "doc_id")).orderBy("order", "doc_id").limit(sample)
              .select("doc_id", "toxic", (F.pmod("order", F.lit(3)) == 0).alias("calibrates")))
    # The sample's size is fixed, so it can go to every executor.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    sizes = {r["toxic"]: r["count"] for r in chosen.where("NOT calibrates").groupBy("toxic").count().collect()}
    counts = (rows.where("NOT calibrates").select("text", "toxic")
              .mapInArrow(_count_batches, "level int, node long, parent long, toxic long, clean long")
              .groupBy("level", "node").agg(F.first("parent").alias("parent"), F.sum("toxic").alias("toxic"),
                                            F.sum("clean").alias("clean"))
              .where(F.col("toxic") + F.col("clean") >= LEAST_DOCUMENTS))
    model = Model.learn(counts.toArrow(), sizes.get(1, 0), sizes.get(0, 0))
    seen = scan(rows.where("calibrates"), model, ["toxic"]).select("toxic", "n_words", "best").toArrow()
    return calibrate(model, rows, *(seen[x].to_numpy().astype(float) for x in ("toxic", "n_words", "best")))


def calibrate(model: Model, rows: DataFrame, toxic: np.ndarray, n_words: np.ndarray, best: np.ndarray) -> Model:
    """Fit the extreme-value law on clean documents, then the label's log-odds on all."""
    clean = (toxic == 0) & (best > 0)
    if clean.sum() >= 20:
        # Gumbel: the best sum less log(n) / decay has mean (log(scale) + gamma) / decay and deviation pi / (decay sqrt 6).
        sums, logs = best[clean], np.log(np.maximum(n_words[clean], 1))
        decay = 1.0
        for _ in range(50):
            # Bounds keep the law sensible where few clean documents have any segment.
            decay = np.clip(np.pi / np.sqrt(6) / max(1e-3, np.std(sums - logs / decay)), 0.2, 3.0)
        model.decay = float(decay)
        model.scale = float(np.exp(decay * np.mean(sums - logs / decay) - np.euler_gamma))
    if not 0 < toxic.sum() < len(toxic):
        return model
    seen = scan(rows.where("calibrates"), model, ["toxic"]).select("toxic", "evidence").toArrow()
    y, x = seen["toxic"].to_numpy().astype(float), seen["evidence"].to_numpy()
    model.offset, model.slope = fit_logistic(x, y)
    return model


def fit_logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Offset and slope of the log-odds of ``y``, lightly drawn to 0 so that they stay finite."""
    design = np.stack([np.ones_like(x), x], axis=1)
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        curve = design.T @ (design * (p * (1 - p))[:, None]) + 0.01 * np.eye(2)
        w = w + np.linalg.solve(curve, design.T @ (y - p) - 0.01 * w)
    return float(w[0]), float(w[1])


def fold(column: Column, folds: int) -> Column:
    """Which of ``folds`` parts an id belongs to, by the CRC-32 of its text; null has none."""
    return F.crc32(column.cast("string").cast("binary")) % folds


def score_documents(docs: DataFrame, model: Model, keep: list[str], text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1, higher for toxic text) and ``passages``, the toxic word ranges."""
    rows = scan(docs, model, [c for c in keep if c.lower() not in ("score", "passages")], text)
    odds = F.lit(model.offset) + F.lit(model.slope) * F.col("evidence")
    return rows.select(*[c for c in rows.columns if c not in FIELDS.names], (1 / (1 + F.exp(-odds))).alias("score"), "passages")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; a third of the labels, by id, is held out from learning."""
    docs = documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    model = train(docs, labels.where(fold(F.col("doc_id"), 3) != 1))
    rows = score_documents(docs, model, ["doc_id"])
    return rows.select("doc_id", F.coalesce(fold(F.col("doc_id"), 3) == 1, F.lit(False)).alias("held_out"), "score",
                       (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "passages")
