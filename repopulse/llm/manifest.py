"""A Merkle manifest of a dataset, written as an append log of nodes.

Every row is a leaf. Leaves of a tree are put in order, and every 16 neighbours are hashed into
one node until one is left, the tree's root; the roots of all trees are hashed the same way. A
builder takes an aligned block of 256 leaves and appends nodes in the order in which they are
complete (postorder), so each lies right behind its children. Where a node stands in the log
follows from the sizes of the subtrees before it. That is how the siblings of a proof are found,
without pointers. The tops of the blocks are the leaves of the next round of builders.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from repopulse.llm.staging import documents, staged

FAN_OUT = 16
# A builder closes this many levels over its block.
BLOCK_LEVELS = 2
BLOCK = FAN_OUT ** BLOCK_LEVELS
# Hexadecimal digits of a digest.
WIDTH = 64

PATH = "array<struct<left: string, right: string>>"


def digest(*values: Column) -> Column:
    """SHA-256 over values, each with its length in bytes before it; a null is a dash."""
    parts = []
    for value in values:
        text = value.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def height(leaves: int) -> int:
    """Levels above ``leaves`` nodes until one is left."""
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // FAN_OUT), levels + 1
    return levels


def position(level: int, place: int, leaves: int) -> int:
    """Where node ``place`` of ``level`` stands in the log of a block of ``leaves`` leaves.

    Before it are all nodes of its level and below that start no later than its last leaf, and
    those above it that ended before its first leaf.
    """
    first = place * FAN_OUT ** level
    last = min(first + FAN_OUT ** level, leaves)
    below = sum(-(-last // FAN_OUT ** k) for k in range(level + 1))
    return below + sum(first // FAN_OUT ** k for k in range(level + 1, BLOCK_LEVELS + 1)) - 1


def append_nodes(leaves: list[str], levels: int) -> list[str]:
    """The digests of a block's nodes in the order in which they are complete."""
    log, waiting = [], [[] for _ in range(levels)]
    for i, node in enumerate(leaves):
        log.append(node)
        for level in range(levels):
            waiting[level].append(node)
            if len(waiting[level]) < FAN_OUT and i < len(leaves) - 1:
                break
            node = hashlib.sha256("".join(waiting[level]).encode()).hexdigest()
            waiting[level] = []
            log.append(node)
    return log


def siblings(log: str, leaves: int, levels: int) -> list[list[tuple[str, str]]]:
    """For each level and node of a block, the digests left and right of it in its run."""
    out = []
    for level in range(levels):
        width, pairs = -(-leaves // FAN_OUT ** level), []
        for start in range(0, width, FAN_OUT):
            at = [WIDTH * position(level, i, leaves) for i in range(start, min(start + FAN_OUT, width))]
            run = [log[p:p + WIDTH] for p in at]
            pairs += [("".join(run[:i]), "".join(run[i + 1:])) for i in range(len(run))]
        out.append(pairs)
    return out


def place_leaves(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Number the leaves of each tree from 0 (``place``) and count them (``n``).

    Leaves are ordered by range partitions and the counts of those, so one tree may hold most
    rows. Leaves that are equal in ``order`` keep the order in which they are read.
    """
    keys = [*order, "arrival"]
    ranged = staged(leaves.withColumn("arrival", F.monotonically_increasing_id()).repartitionByRange("tree", *keys)
                    .withColumn("part", F.spark_partition_id()), "leaves")
    before = Window.partitionBy("tree").orderBy("part")
    parts = ranged.groupBy("tree", "part").agg(F.count("*").alias("some"))
    parts = parts.select("tree", "part", (F.sum("some").over(before) - F.col("some")).alias("offset"),
                         F.sum("some").over(Window.partitionBy("tree")).alias("n"))
    nth = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*keys))
    return (ranged.withColumn("nth", nth).join(parts, ["tree", "part"])
            .select("tree", "n", (F.col("offset") + F.col("nth") - 1).alias("place"), "digest", "item"))


def append_blocks(nodes: DataFrame) -> DataFrame:
    """Build the aligned blocks of ``nodes`` (tree, n, place, digest, item), a row with its log for each."""
    blocks = nodes.groupBy("tree", "n", F.floor(F.col("place") / BLOCK).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("place", "digest", "item"))).alias("leaves"))
    blocks = blocks.select("tree", "n", "block", F.col("leaves.item").alias("items"), F.col("leaves.digest").alias("log"))
    schema = T.StructType([*blocks.schema.fields[:-1], T.StructField("log", T.StringType())])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logs = ["".join(append_nodes(leaves, min(BLOCK_LEVELS, height(n))))
                    for n, leaves in zip(batch.column("n").to_pylist(), batch.column("log").to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(logs, pa.string())], names=batch.schema.names)

    return staged(blocks.mapInArrow(build, schema), "blocks")


def grow(leaves: DataFrame) -> tuple[list[DataFrame], list[DataFrame]]:
    """All blocks of all trees, a table for each round of builders, and the roots found in each round."""
    rounds, roots = [append_blocks(leaves)], []
    while True:
        tops = rounds[-1].select("tree", F.ceil(F.col("n") / BLOCK).alias("n"), F.col("block").alias("place"),
                                 F.right("log", F.lit(WIDTH)).alias("digest"), F.lit(None).cast("string").alias("item"))
        roots.append(tops.where("n = 1"))
        tops = tops.where("n > 1")
        if tops.isEmpty():
            return rounds, roots
        rounds.append(append_blocks(tops))


def extract_paths(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """The leaves of ``blocks`` with their paths: the siblings in the block, then those of its top.

    ``above`` has the path of every block's top (tree, place, subroot, path).
    """
    above = above.select("tree", F.col("place").alias("block"), "subroot", "path")
    rows = blocks.join(above, ["tree", "block"]).select("tree", "n", "block", "subroot", "items", "log", "path")
    item = blocks.schema["items"].dataType.elementType
    schema = T.StructType([T.StructField("tree", T.StringType()), T.StructField("place", T.LongType()),
                           T.StructField("subroot", T.StringType()), T.StructField("item", item),
                           T.StructField("digest", T.StringType()), T.StructField("path", rows.schema["path"].dataType)])
    arrow = to_arrow_schema(schema)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items = batch.column("items")
            for i, row in enumerate(batch.drop_columns(["items"]).to_pylist()):
                own = items.slice(i, 1).flatten()
                count, log = len(own), row["log"]
                near = siblings(log, count, min(BLOCK_LEVELS, height(row["n"])))
                far = [(step["left"], step["right"]) for step in row["path"]]
                steps = [step for k in range(count)
                         for step in (*(near[level][k // FAN_OUT ** level] for level in range(len(near))), *far)]
                depth = len(near) + len(far)
                pairs = pa.StructArray.from_arrays([pa.array([s[side] for s in steps], pa.string()) for side in (0, 1)],
                                                   fields=list(arrow.field("path").type.value_type))
                leaves = [log[at:at + WIDTH] for at in (WIDTH * position(0, k, count) for k in range(count))]
                yield pa.RecordBatch.from_arrays([
                    pa.array([row["tree"]] * count, pa.string()),
                    pa.array(range(row["block"] * BLOCK, row["block"] * BLOCK + count), pa.int64()),
                    pa.array([row["subroot"]] * count, pa.string()), own.cast(arrow.field("item").type),
                    pa.array(leaves, pa.string()),
                    pa.ListArray.from_arrays(pa.array(range(0, count * depth + 1, depth) if depth else [0] * (count + 1), pa.int32()),
                                             pairs, type=arrow.field("path").type)], schema=arrow)

    return rows.mapInArrow(extract, schema)


def all_paths(rounds: list[DataFrame], roots: list[DataFrame], top: DataFrame) -> DataFrame:
    """The path of every leaf, from the last round of builders down; ``top`` has those of the trees' roots."""
    above = None
    for blocks, ended in zip(reversed(rounds), reversed(roots)):
        ended = ended.select("tree", "place").join(top, "tree").select("tree", "place", "subroot", "path")
        above = ended if above is None else ended.unionByName(above.select("tree", "place", "subroot", "path"))
        above = extract_paths(blocks, above)
    return above


def manifest(rows: DataFrame, tree: str, order: list[str], item: list[str], leaf: str = "leaf") -> DataFrame:
    """Root and proof of every row, as (``item`` ..., leaf, subroot, root, path).

    ``leaf`` names the column that holds the digest of the row. Trees are made by the column
    ``tree``, a string; a null is a tree of its own and comes first. Leaves ascend by ``order``,
    nulls first, then by digest, so repeated rows need no order. ``path`` lists for each level,
    from the leaf to the root, the digests left and right of it; :func:`fold` turns a leaf and its
    path into the root. An empty table gives an empty result.
    """
    order = {f"key{i}": F.col(f"`{c}`") for i, c in enumerate(order)}
    leaves = rows.select(F.coalesce(F.concat(F.lit("="), F.col(f"`{tree}`")), F.lit("")).alias("tree"),
                         F.col(f"`{leaf}`").alias("digest"), F.struct(*[F.col(f"`{c}`") for c in item]).alias("item"),
                         *[column.alias(name) for name, column in order.items()])
    rounds, roots = grow(place_leaves(leaves, [*order, "digest"]))
    subroots = staged(_union(r.select("tree", "digest") for r in roots), "subroots")
    above, ends = grow(place_leaves(subroots.select(F.lit("").alias("tree"), "digest", F.col("tree").alias("item"),
                                                    F.col("tree").alias("key")), ["key"]))
    root = _union(ends).select("digest").first()
    root = F.lit(root[0] if root else None).cast("string")
    start = F.from_json(F.lit("[]"), PATH)
    top = all_paths(above, ends, subroots.select(F.lit("").alias("tree")).distinct().select(
        "tree", F.lit("").alias("subroot"), start.alias("path")))
    top = staged(top.select(F.col("item").alias("tree"), F.col("digest").alias("subroot"), "path"), "top")
    return all_paths(rounds, roots, top).select("item.*", F.col("digest").alias("leaf"), "subroot", root.alias("root"), "path")


def _union(frames) -> DataFrame:
    first, *rest = frames
    for frame in rest:
        first = first.unionByName(frame)
    return first


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and its path."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def proof_digest(path: Column) -> Column:
    """SHA-256 over all digests of a path, level by level and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def document_digest(text: Column | None = None) -> Column:
    """The leaf of a row of documents, or what it would be with another ``text``."""
    columns = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    return digest(*columns, F.col("text") if text is None else text)


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root and proof of every document, in a tree for each source."""
    docs = documents(spark, data_dir).withColumn("leaf", document_digest())
    return manifest(docs, "source", ["doc_id"], ["doc_id"])
