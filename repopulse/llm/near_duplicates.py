"""Join documents whose word shingles overlap by a Jaccard similarity of at least 0.8.

Documents with equal shingle sets share a node. A node's shingles are XOR-hashed into a sketch
that is divided into parts. A shingle changes one part only, so two sketches differ in at most as
many parts as the sets differ in shingles. Within a size band that number is known, and there are
more parts than that: similar documents have an equal part. Nodes meet on equal parts, the
Hamming distance of a short bit sketch rejects most false candidates, and the shingle sets decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repopulse.llm import textscan as ts
from repopulse.llm.annotate import annotate
from repopulse.llm.components import components
from repopulse.llm.staging import documents, staged

WORDS = 5

# Similar sets of sizes a and b differ in at most (a + b) / DIFFER shingles, and a >= SMALLEST * b.
SIMILAR = 0.8
DIFFER = (1 + SIMILAR) / (1 - SIMILAR)

SKETCH_WORDS = 8  # of 64 bits
# Members of a group that are compared with the others in the first turn; each turn takes 32 times as many.
PIVOTS = 2
# Ids sent to every executor, at most; beyond that they are joined by a shuffle.
SENT_IDS = 1_000_000
# Texts that are looked at for hot parts, about; and one text in how many makes a part hot.
SAMPLE = 20_000
COMMON = 1_000
# Rows of a hot part are spread over so many slices.
SLICES = 4_096
# Hashes by which a text is split in turn until enough parts have a shingle.
SALTS = 24


def shingle_sets(s: ts.Slice) -> tuple[np.ndarray, np.ndarray]:
    """Different shingles of each text: hashes, sorted within a text, and where each text begins."""
    low = ts.LOWER[s.data]
    words = ts.find_words(ts.Slice(0, low, s.offsets), ts.SPACED_WORD)
    hashes = ts.word_hashes(low, words)
    first = ts.full_runs(words, WORDS)
    runs, owners = ts.run_hashes(hashes, WORDS)[first], words.owners[first]
    # A text of fewer words is one shingle of them all.
    short = np.flatnonzero((words.counts > 0) & (words.counts < WORDS))
    whole = np.array([ts.run_hashes(hashes[words.bounds[d]:words.bounds[d + 1]], int(words.counts[d]))[0] + np.uint64(words.counts[d])
                      for d in short], dtype=np.uint64)
    runs, owners = np.concatenate([runs, whole]), np.concatenate([owners, short])
    order = np.lexsort((runs, owners))
    runs, owners = runs[order], owners[order]
    new = np.ones(len(runs), dtype=bool)
    new[1:] = (runs[1:] != runs[:-1]) | (owners[1:] != owners[:-1])
    return runs[new], np.searchsorted(owners[new], np.arange(s.n + 1))


def _by_text(ufunc, values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Reduce the values of each text; 0 for a text without any."""
    out = np.zeros(len(bounds) - 1, dtype=values.dtype)
    some = np.flatnonzero(np.diff(bounds))
    if len(some):
        out[some] = ufunc.reduceat(values, bounds[some])
    return out


def node_keys(runs: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One number per different shingle set."""
    mixed = ts.mix(runs + np.uint64(3))
    return ts.mix(_by_text(np.add, mixed, bounds) ^ ts.mix(_by_text(np.bitwise_xor, runs, bounds))
                  + np.diff(bounds).astype(np.uint64))


FIELDS = T.StructType([T.StructField("n_shingles", T.LongType()), T.StructField("node", T.LongType()),
                       T.StructField("sketch", T.ArrayType(T.LongType(), False))])


def describe_texts(texts: pa.Array) -> list:
    """Per text: shingles, node, and parity bits: each shingle flips one bit of the sketch."""
    sizes, nodes, sketches = [], [], []
    for s in ts.slices(texts):
        runs, bounds = shingle_sets(s)
        sizes.append(np.diff(bounds))
        nodes.append(node_keys(runs, bounds).view(np.int64))
        place = (runs >> np.uint64(6)) % np.uint64(SKETCH_WORDS)
        bit = np.uint64(1) << (runs & np.uint64(63))
        sketches.append(np.stack([_by_text(np.bitwise_xor, np.where(place == k, bit, np.uint64(0)), bounds)
                                  for k in range(SKETCH_WORDS)], axis=1).view(np.int64))
    flat = np.concatenate(sketches)
    return [np.concatenate(sizes), np.concatenate(nodes),
            pa.ListArray.from_arrays(pa.array(np.arange(len(flat) + 1, dtype=np.int32) * SKETCH_WORDS), pa.array(flat.ravel()))]


def parts(runs: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Keys of the sketch parts of each text, as (key, text, split, spare).

    Texts whose larger size has ``b`` binary digits use 2^(b - 2) parts. Similar texts differ in
    fewer parts than that, ``d`` at most. So in any ranking of parts by content, the first d + 1 of
    both have one in common, and a text can do without its last ``spare`` ones. Where too few
    parts have a shingle, the text is split once more by another hash, and so is every text
    similar to it that shares only parts without shingles.
    """
    sizes = np.diff(bounds)
    digits = np.frexp(sizes.astype(float))[1]
    found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for more in (0, 1):
        # A partner may be larger and lie in the next band.
        band = digits + more
        most = np.minimum(np.floor(sizes / SIMILAR + 1e-9), 2.0 ** band - 1)
        differ = np.floor((sizes + most) / DIFFER + 1e-9).astype(np.int64)
        left = np.flatnonzero((differ >= 1) & (most >= 2.0 ** (band - 1)) & (band >= 3))
        for salt in range(SALTS):
            if not len(left):
                break
            n = sizes[left]
            first = np.cumsum(n) - n
            text = np.repeat(np.arange(len(left)), n)
            at = np.arange(n.sum()) - np.repeat(first - bounds[left], n)
            own = ts.mix(runs[at] + np.uint64(101 * salt + 7))
            own = own[np.lexsort((own, text))]
            part = (own >> (np.uint64(64) - (band[left] - 2).astype(np.uint64))[text]).astype(np.int64)
            begin = np.flatnonzero(np.concatenate(([True], (part[1:] != part[:-1]) | (text[1:] != text[:-1]))))
            value = np.bitwise_xor.reduceat(ts.mix(own), begin)
            holder = text[begin]
            key = ts.mix(value ^ ts.mix((part[begin] * 64 + band[left][holder]).astype(np.uint64)
                                        * np.uint64(64) + np.uint64(salt)))
            filled = np.bincount(holder, minlength=len(left))
            spare = np.maximum(filled - differ[left] - 1, 0)
            found.append((key, left[holder], np.full(len(key), more * SALTS + salt), spare[holder]))
            left = left[filled <= differ[left]]
    return tuple(np.concatenate(column) for column in zip(*found))


def _part_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(part, n): texts that hold each part."""
    for batch in batches:
        for s in ts.slices(batch.column("text")):
            part, n = np.unique(parts(*shingle_sets(s))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(part.view(np.int64)), pa.array(n)], ["part", "n"])


def hot_parts(docs: DataFrame, nodes: DataFrame, text: str) -> np.ndarray:
    """Parts that at least one text in ``COMMON`` holds, by a sample of about ``SAMPLE`` texts.

    There are at most ``COMMON`` times as many as a text has on average, however large the table.
    They only decide which parts are looked at last, never which texts are similar.
    """
    share = min(1.0, SAMPLE / max(1, nodes.count()))
    chosen = F.pmod(row_key(docs, text), F.lit(1 << 20)) < int(share * (1 << 20))
    counts = (docs.where(chosen).select(F.col(text).alias("text")).mapInArrow(_part_counts, "part long, n long")
              .groupBy("part").agg(F.sum("n").alias("n")).where(F.col("n") >= max(4, SAMPLE * share // COMMON)))
    return np.sort(counts.select("part").toArrow()["part"].to_numpy().view(np.uint64))


def without_spare(found: tuple, hot: np.ndarray) -> tuple:
    """Leave out hot parts that their text can spare; returns (key, text, split, spare, is hot)."""
    key, owner, split, spare = found
    is_hot = np.zeros(len(key), dtype=bool)
    if len(hot):
        is_hot = hot[np.minimum(np.searchsorted(hot, key), len(hot) - 1)] == key
    at = np.flatnonzero(is_hot)
    group = owner * (2 * SALTS) + split
    at = at[np.lexsort((key[at], group[at]))]
    gone = at[np.arange(len(at)) - np.searchsorted(group[at], group[at]) < spare[at]]
    spare = spare - np.bincount(group[gone], minlength=int(group.max(initial=0)) + 1)[group]
    keep = np.ones(len(key), dtype=bool)
    keep[gone] = False
    return key[keep], owner[keep], split[keep], spare[keep], is_hot[keep]


PART_COLUMNS = "part long, node long, split int, spare int, slice int"


def _part_batches(batches: Iterator[pa.RecordBatch], hot: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Rows of ``PART_COLUMNS``; a node that a batch holds several times is sent once.

    ``slice`` is 0, but spreads the rows of a hot part by their nodes.
    """
    names = [column.split()[0] for column in PART_COLUMNS.split(", ")]
    for batch in batches:
        seen = np.zeros(0, dtype=np.uint64)
        for s in ts.slices(batch.column("text")):
            runs, bounds = shingle_sets(s)
            nodes = node_keys(runs, bounds)
            _, first = np.unique(nodes, return_index=True)
            new = np.zeros(s.n, dtype=bool)
            new[first] = ~np.isin(nodes[first], seen)
            seen = np.union1d(seen, nodes)
            keep = np.repeat(new, np.diff(bounds))
            key, owner, split, spare, is_hot = without_spare(
                parts(runs[keep], np.concatenate(([0], np.cumsum(np.diff(bounds)[new])))), hot)
            node = nodes[new][owner]
            spread = np.where(is_hot, node % np.uint64(SLICES) + np.uint64(1), np.uint64(0))
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.view(np.int64)), pa.array(node.view(np.int64)),
                 *[pa.array(column.astype(np.int32)) for column in (split, spare, spread)]], names)


def meeting_parts(docs: DataFrame, nodes: DataFrame, text: str) -> DataFrame:
    """(part, node) rows by which every two similar nodes meet at least once.

    Parts rank by the number of rows that hold them, those of a single node first. Each node
    leaves out its most frequent parts, as many as it can spare, so nodes that share only a
    widespread passage hardly ever meet.
    """
    hot = docs.sparkSession.sparkContext.broadcast(hot_parts(docs, nodes, text))
    holders = Window.partitionBy("part", "slice")
    shared = (docs.select(F.col(text).alias("text"))
              .mapInArrow(lambda batches: _part_batches(batches, hot.value), PART_COLUMNS)
              .withColumns({"least": F.min("node").over(holders), "most": F.max("node").over(holders),
                            "n": F.count("*").over(holders)})
              .where("slice > 0 OR least < most"))
    # Copies of a text in other batches repeat its rows; a dense rank counts them once.
    order = Window.partitionBy("node", "split").orderBy(F.desc("n"), "part")
    return (shared.select("part", "node", "split", "spare", "n").withColumn("nth", F.dense_rank().over(order))
            .where("nth > spare").select("part", "node").distinct())


def set_texts(texts: pa.Array) -> list:
    """Per text: its node and its shingles."""
    nodes, sets = [], []
    for s in ts.slices(texts):
        runs, bounds = shingle_sets(s)
        nodes.append(node_keys(runs, bounds).view(np.int64))
        sets.append(pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(runs.view(np.int64))))
    return [np.concatenate(nodes), pa.concat_arrays(sets)]


SET_FIELDS = T.StructType([T.StructField("node", T.LongType()),
                           T.StructField("shingles", T.ArrayType(T.LongType(), False))])


def may_be_similar(x: str, y: str) -> F.Column:
    """False where sizes or sketches alone show that two nodes, rows ``x`` and ``y``, are too different."""
    sizes = [F.col(f"{x}.n_shingles"), F.col(f"{y}.n_shingles")]
    distance = sum((F.bit_count(F.col(f"{x}.sketch")[k].bitwiseXOR(F.col(f"{y}.sketch")[k])) for k in range(SKETCH_WORDS)),
                   F.lit(0))
    return ((F.greatest(*sizes) * SIMILAR <= F.least(*sizes) + 1e-6)
            & (distance * DIFFER <= sizes[0] + sizes[1] + 1e-6))


def verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) of nodes whose shingles are similar."""
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("node").alias(side), F.col("shingles").alias(f"set_{side}")), side)
    both = F.size(F.array_intersect("set_a", "set_b"))
    either = F.size("set_a") + F.size("set_b") - both
    return pairs.where(100 * both >= round(100 * SIMILAR) * either).select("a", "b").distinct()


def similar_nodes(docs: DataFrame, nodes: DataFrame, text: str) -> DataFrame:
    """Component of every node that has a similar one, as (node, component).

    Nodes that share a part form a group. In each turn some members of every group, the pivots,
    are compared with all its members in other components. The first few pivots join most of a
    group into one component, whose members need no comparison among themselves; turns go on,
    with more pivots each, until all members outside a group's largest component were pivots.
    """
    within = Window.partitionBy("part")
    shared = staged(meeting_parts(docs, nodes, text), "parts")

    chosen = nodes.join(shared.select("node").distinct(), "node").groupBy("node").agg(
        F.min_by(F.struct("row_key", "n_shingles", "sketch"), "row_key").alias("row"))
    traits = staged(chosen.select("node", "row.*"), "traits")
    rows = traits.select("row_key")
    rows = F.broadcast(rows) if traits.count() <= SENT_IDS else rows
    rows = (docs.select(F.col(text).alias("text"), row_key(docs, text).alias("row_key"))
            .join(rows, "row_key", "left_semi"))
    sets = staged(annotate(rows, "text", SET_FIELDS, set_texts, []), "sets")
    members = staged(shared.join(traits.select("node", "n_shingles", "sketch"), "node"), "members")

    edges = found = done = None
    pivots = PIVOTS
    while True:
        open_ = members.withColumn("component", F.col("node"))
        if found is not None:
            open_ = members.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
        counts = open_.groupBy("part", "component").agg(F.count("*").alias("n"))
        groups = (counts.groupBy("part").agg(F.max(F.struct("n", "component"))["component"].alias("largest"),
                                             F.min("component").alias("low"), F.max("component").alias("high"))
                  .where("low < high").select("part", "largest"))
        open_ = staged(open_.join(groups, "part"), "open")
        outside = open_.where("component <> largest")
        if done is not None:
            outside = outside.join(done, ["part", "node"], "left_anti")
        outside = staged(outside.withColumn("nth", F.row_number().over(within.orderBy("node")))
                         .where(F.col("nth") <= pivots), "pivots")
        if outside.isEmpty():
            return components(members.selectExpr("node AS a", "node AS b").limit(0)) if found is None else found
        x, y = outside.alias("x"), open_.alias("y")
        near = x.join(y, (F.col("x.part") == F.col("y.part")) & (F.col("x.component") != F.col("y.component"))
                      & may_be_similar("x", "y"))
        near = near.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()
        new = staged(verified(near, sets), "similar")
        if not new.isEmpty():
            edges = new if edges is None else edges.unionByName(new)
            found = staged(components(edges), "found")
        turn = outside.select("part", "node")
        done = turn if done is None else done.unionByName(turn)
        pivots *= 32


def row_key(docs: DataFrame, text: str) -> F.Column:
    """Names a row by its content, null and repeated ids included."""
    return F.xxhash64(*[F.col(f"`{c}`") for c in dict.fromkeys(["doc_id", text]) if c in docs.columns])


def labelled_rows(docs: DataFrame, text: str) -> tuple[DataFrame, DataFrame]:
    """All rows with their nodes, and the component of each row that has words."""
    rows = docs.select("doc_id", F.col(text).alias("text"), row_key(docs, text).alias("row_key"))
    nodes = staged(annotate(rows, "text", FIELDS, describe_texts, ["doc_id", "row_key"]), "nodes")
    filled = nodes.where("n_shingles > 0")
    found = similar_nodes(docs, filled, text)
    labelled = filled.select("doc_id", "row_key", "n_shingles", "node").join(found, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    return nodes, staged(labelled.select("doc_id", "row_key", "n_shingles", "component"), "labelled")


def near_duplicates(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every document's number of shingles and component, as (doc_id, n_shingles, component_id).

    ``component_id`` is the smallest doc_id that can be reached over pairs of similar documents.
    A text that is null or has no words is linked with nothing. Rows without a doc_id take part;
    a component of such rows only has no id. Repeated rows are returned as often as they occur.
    """
    nodes, labelled = labelled_rows(docs, text)
    least = labelled.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    linked = labelled.join(least, "component").select("doc_id", "n_shingles", "component_id")
    alone = nodes.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return linked.unionByName(alone)


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return near_duplicates(documents(spark, data_dir))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each component, in the columns of ``docs``: that with the smallest id, or any if none has an id.

    Texts without words are linked with nothing, so all of them stay.
    """
    labelled = labelled_rows(docs, "text")[1]
    first = labelled.groupBy("component").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key"))["row_key"].alias("first"))
    gone = staged(labelled.join(first, "component").where("row_key <> first").select("row_key").distinct(), "gone")
    # Rows that are alike in id and text share a key; one of them is picked by its other columns.
    repeated = staged(labelled.groupBy("row_key").agg(F.count("*").alias("n")).where("n > 1").select("row_key"), "repeated")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), row_key(docs, "text").alias("row_key"))
    rows = rows.join(gone, "row_key", "left_anti")
    picked = (rows.join(repeated, "row_key", "left_semi").groupBy("row_key")
              .agg(F.min_by("row", F.xxhash64("row")).alias("row")))
    return rows.join(repeated, "row_key", "left_anti").select("row").unionByName(picked.select("row")).select("row.*")
